"""Tests that per-unit joins preserve rows, with or without a broadcast, and handle skewed units."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import collect_column, physical_plan, make_unit_rows
from wearline.operators import joins
from wearline.operators.assembly import join_job_conditions
from wearline.sources.folders import materialize


@pytest.fixture
def no_broadcast(configure, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")


def test_extreme_cycle_values_join_exactly_once(table):
    cycles = [-(2**63), -4097, -1, 0, 4096, 4096 * joins.NUM_SALTS, 2**63 - 1]
    joined_df = joins.with_unit_min_max(
        table("telemetry", make_unit_rows(cycle=cycles))
    )
    assert collect_column(joined_df, "cycle") == cycles
    assert set(collect_column(joined_df, "last_cycle")) == {2**63 - 1}


@pytest.mark.parametrize("stride", [1, 2**20])
def test_skewed_unit_is_spread_across_partitions(spark, no_broadcast, stride):
    readings = spark.range(400_000).selectExpr(
        "7L AS unit_id", f"id * {stride} AS cycle"
    )
    joined_df = joins.join_unit_aggregates(readings, joins.aggregate_by_unit(readings))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400_000
    assert max(partition_sizes) < 160_000


def _make_fleet(table):
    return table(
        "telemetry",
        [
            *make_unit_rows(1, rul=[1, 0]),
            *make_unit_rows(2, rul=[0]) * 2,
            *make_unit_rows(3, rul=[0]),
        ],
    )


@pytest.mark.parametrize(("keep", "expected"), [(True, [2, 2]), (False, [1, 1, 3])])
def test_filter_units_below_broadcast_limit(table, keep, expected):
    units_df = table("cutting_jobs", [{"unit_id": 2}, {"unit_id": 2}, {"unit_id": 9}])
    assert (
        collect_column(
            joins.filter_units(_make_fleet(table), units_df, keep), "unit_id"
        )
        == expected
    )


@pytest.mark.parametrize(("keep", "expected"), [(True, [2, 2]), (False, [1, 1, 3])])
def test_filter_units_above_broadcast_limit(table, no_broadcast, keep, expected):
    filtered_df = joins.filter_units(
        _make_fleet(table), table("cutting_jobs", [{"unit_id": 2}]), keep
    )
    assert "Broadcast" not in physical_plan(filtered_df)
    assert collect_column(filtered_df, "unit_id") == expected


@pytest.mark.parametrize("broadcast_limit", [1, 100])
def test_semi_join_is_null_safe(table, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    jobs = table(
        "cutting_jobs",
        [{"unit_id": 1}, {"unit_id": 2, "line_id": 5}, {"unit_id": 3, "line_id": 6}],
    )
    keys_df = table("shop_lines", [{}, {"line_id": 6}])
    assert collect_column(
        jobs.transform(joins.semi_join_filter(keys_df, ["line_id"])),
        "unit_id",
        ["unit_id"],
    ) == [1, 3]


def test_semi_join_pushes_down_key_ranges(spark, table, monkeypatch):
    monkeypatch.setattr(joins, "MAX_RANGES", 2)
    keys_df = table(
        "cutting_jobs", [{"unit_id": unit_id} for unit_id in (7, 9003, 9000, 9010)]
    )
    matched_df = materialize(spark.range(10_000).toDF("unit_id")).transform(
        joins.semi_join_filter(keys_df, ["unit_id"])
    )
    assert (
        "PushedFilters: [Or(And(GreaterThanOrEqual(unit_id,7),LessThanOrEqual(unit_id,7))"
        in physical_plan(matched_df)
    )
    assert collect_column(matched_df, "unit_id", ["unit_id"]) == [7, 9000, 9003, 9010]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_semi_join_is_exact_for_large_ids_and_dst_gap_timestamps(
    configure, table, ansi
):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 1)
    rows = [
        {
            "message_id": i,
            "unit_id": 2**62 + i,
            "measured_at": dst_gap_time + timedelta(hours=i),
        }
        for i in range(3)
    ]
    feed = materialize(table("sensor_feed", rows))
    configure("spark.sql.ansi.enabled", ansi)
    matched_df = feed.transform(
        joins.semi_join_filter(
            feed.filter("message_id != 1"), ["unit_id", "measured_at"]
        )
    )
    assert collect_column(matched_df, "message_id", ["message_id"]) == [0, 2]


def test_conditions_are_null_without_matching_job(table):
    readings = table(
        "sensor_feed", [{"unit_id": 1, "cycle": 1}, {"unit_id": 2, "cycle": 1}]
    )
    jobs = table(
        "cutting_jobs", [{"unit_id": 1, "rpm": 3000.0, "tool_diameter_mm": 10.0}]
    )
    assert collect_column(
        join_job_conditions(readings, jobs), "cutting_speed_m_min"
    ) == pytest.approx([94.247780, None])
