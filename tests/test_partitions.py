"""Tests that partition counts scale with input size without changing results."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    WEAR_STUMP,
    assert_same_rows,
    physical_plan,
    make_run_to_failure_rows,
    write_tables,
)
from wearline import schemas as S
from wearline.models.learning_curve import learning_curve
from wearline.operators.cleaning import deduplicate
from wearline.operators.features import engineer_features
from wearline.plans import health, scoring
from wearline.settings import ROWS_PER_TASK

JOBS = [
    scoring.stored_model_rul_attributions,
    scoring.stored_model_rul_scores,
    scoring.stored_model_state_drivers,
    health.first_critical_lead_time,
    health.health_index_job,
    scoring.stored_model_state_scores,
    scoring.stored_model_error_slices,
    health.health_band_vs_wear_state,
]


@pytest.mark.parametrize("copies", [1, 200])
def test_deduplicate_keeps_partitions_small(table, configure, copies):
    configure(ROWS_PER_TASK.key, "20")
    rows = make_run_to_failure_rows(10)
    deduped_df = deduplicate(table("telemetry", rows + rows[:1] * copies))
    assert_same_rows(deduped_df, table("telemetry", rows))
    partition_ids = [
        partition_id
        for (partition_id,) in deduped_df.select(F.spark_partition_id()).collect()
    ]
    assert max(map(partition_ids.count, partition_ids)) <= 40
    assert ("Union" in physical_plan(deduped_df)) == (copies > 1)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_partition_count_scales_with_row_count(
    spark, tmp_path, configure, monkeypatch, job
):
    monkeypatch.setattr(f"{job.__module__}.write_table", lambda df, path: df)
    leaves = WEAR_STUMP + [
        {**leaf, "leaf_id": leaf["leaf_id"] + 2, "model_name": "state"}
        for leaf in WEAR_STUMP
    ]
    data_dir = write_tables(
        tmp_path, telemetry=make_run_to_failure_rows(4) * 2, model_leaves=leaves
    )
    expected = job(spark, data_dir).toArrow()
    configure(ROWS_PER_TASK.key, "20")
    result = job(spark, data_dir)
    partition_counts = re.findall(r"(\d+)\), REPARTITION_BY_NUM", physical_plan(result))
    assert partition_counts and min(map(int, partition_counts)) >= 260 / 20
    assert_same_rows(result, expected)


def test_feature_sort_partition_count_scales_with_row_count(table, configure):
    readings = table("telemetry", make_run_to_failure_rows(4))
    expected = engineer_features(readings).toArrow()
    configure(ROWS_PER_TASK.key, "10")
    features = engineer_features(readings)
    assert features.rdd.getNumPartitions() >= 130 / 10
    assert_same_rows(features, expected)


def test_learning_curve_aggregates_before_exploding(table):
    curve = learning_curve(
        table("telemetry", make_run_to_failure_rows(1)),
        table("model_leaves", WEAR_STUMP),
        [S.UNIT],
    )
    assert "Generate" not in physical_plan(curve).rsplit("HashAggregate", 1)[1]
    assert curve.select("trees", "n_rows").collect() == [(1, 31)]
