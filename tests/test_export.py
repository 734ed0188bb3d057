"""Tests for exporting fitted tree models as a table of leaves."""

import json

import numpy as np
import pyarrow.parquet as pq
import pytest
from wearline import schemas as S
from wearline.models.boosting import Settings
from wearline.models.search import RUL_SEARCH, STATE_SEARCH
from wearline.plans import training
from wearline.sources.readers import read_table

SMALL_SETTINGS = Settings(trees=3, max_depth=3, learning_rate=0.3, row_fraction=0.8)


def test_empty_training_data_exports_no_leaves(spark, empty_dir):
    leaves = training.model_export_job(spark, empty_dir)
    assert (leaves.schema, leaves.count()) == (S.MODEL_LEAVES_SCHEMA, 0)


def test_default_hyperparameters_are_within_search_space():
    for search, settings in (
        (RUL_SEARCH, training.EXPORTED_RUL_SETTINGS),
        (STATE_SEARCH, training.EXPORTED_STATE_SETTINGS),
    ):
        assert all(
            getattr(settings, name, None) in values
            for name, values in search.space.items()
        )
