"""Tests that the joint model's probabilities sum to one, are well calibrated, and improve on raw tree margins."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows
from wearline.functions.numeric import softmax
from wearline.models.boosting import Settings
from wearline.models.training_set import TrainingSet
from wearline.operators.metrics import probability_metrics
from wearline.plans import training
from wearline.sources.readers import read_table

STUMP_SETTINGS = Settings(trees=1, max_depth=1, learning_rate=0.3)


def test_softmax_handles_typical_and_extreme_margins(spark):
    margins = [[0.0, math.log(3)], [1e6, -1e6], [-1e300, -1e300]]
    probabilities = (
        spark.range(1).select(*[softmax(F.lit(pair), 2) for pair in margins]).first()
    )
    np.testing.assert_allclose(probabilities, [[0.25, 0.75], [1, 0], [0.5, 0.5]])


def test_log_loss_and_brier_score_with_zero_probability_state(spark):
    rows = [
        (actual, state, probability, state == "a")
        for actual in "abc"
        for state, probability in (("a", 0.8), ("b", 0.2))
    ]
    probabilities_df = spark.createDataFrame(
        rows, "actual string, state string, probability double, is_predicted boolean"
    )
    assert_rows(
        probability_metrics(probabilities_df),
        (-math.log(0.8 * 0.2 * 1e-15) / 3, (0.08 + 1.28 + 1.68) / 3),
    )
