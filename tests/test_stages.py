"""Tests that the library's stages work in Spark ML pipelines and tuners and can be saved and reloaded."""

import math

import pytest

from tests.support import to_pandas_df, run_sql
from wearline.models.boosting import Settings
from wearline.models.training_set import TrainingSet
from wearline.plans import ingest_sql, training
from wearline.sources.folders import materialize


def test_published_pipeline_scores_every_live_reading(spark, small_dir, tmp_path):
    result = training.ml_pipeline_job(
        spark, small_dir, tmp_path, Settings(trees=2, max_depth=3, learning_rate=0.3)
    )
    predictions = to_pandas_df(result)
    assert (
        len(predictions) == run_sql(ingest_sql.ASSEMBLED_TELEMETRY, small_dir).num_rows
    )
    assert predictions[["predicted_rul", "predicted_state"]].notna().all(axis=None)
    assert (predictions.predicted_state == predictions.tool_state)[
        predictions.tool_state.notna()
    ].mean() >= 0.95
    # The RUL prediction is present in the classifier's input but must not be used as a feature.
    (metadata_path,) = tmp_path.glob(
        "fleet_pipeline/stages/*StateClassi*/model/model.json"
    )
    assert "predicted_rul" not in metadata_path.read_text()
