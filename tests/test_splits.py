"""Tests that splits are grouped by unit and independent of input row order."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_column, make_unit_rows
from wearline.operators import splits
from wearline.plans.splits import unit_holdout_split


def fleet(unit_sizes):
    return [
        row
        for unit_id, size in enumerate(unit_sizes, start=1)
        for row in make_unit_rows(unit_id, rul=range(size))
    ]


def test_holds_out_quarter_of_units_rounded_up(table):
    holdout_df = splits.assign_holdout_split(
        table("telemetry", fleet([2] * 45))
    ).filter("side = 'test'")
    assert collect_column(holdout_df, "unit_id", ["unit_id"]) == [
        3,
        5,
        6,
        8,
        15,
        19,
        26,
        27,
        38,
        40,
        43,
        45,
    ]


def test_float_error_does_not_inflate_holdout_size(table):
    assert (
        splits.assign_holdout_split(table("telemetry", fleet([1] * 100)), 0.07)
        .filter("side = 'test'")
        .count()
        == 7
    )


def test_folds_are_balanced_regardless_of_row_order_and_duplicates(table):
    rng = random.Random(3)
    rows = fleet([rng.randint(1, 60) for _ in range(30)])
    folds = splits.assign_folds(splits.assign_holdout_split(table("telemetry", rows)))
    training_units = folds.filter("side = 'train'").collect()
    fold_sizes = Counter()
    for unit in training_units:
        fold_sizes[unit.fold] += unit.n_rows
    assert sorted(fold_sizes) == [0, 1, 2, 3]
    assert max(fold_sizes.values()) - min(fold_sizes.values()) <= max(
        unit.n_rows for unit in training_units
    )
    shuffled_df = table("telemetry", rng.sample(rows, len(rows)) + rows[:100])
    assert_same_rows(
        splits.assign_folds(splits.assign_holdout_split(shuffled_df)), folds
    )


def test_sample_returns_all_rows_when_input_is_small(table):
    assert sorted(
        collect_column(
            splits.sample_readings(table("telemetry", fleet([2, 3]))), "draw_no"
        )
    ) == [1, 2, 3, 4, 5]


def test_sample_selects_rows_with_lowest_hashes(spark):
    readings = spark.range(50_000).selectExpr("7L AS unit_id", "id AS cycle")
    expected_cycles = sorted(
        range(50_000),
        key=lambda cycle: hashlib.md5(f"1:7:{cycle}".encode()).hexdigest(),
    )[:600]
    assert (
        collect_column(splits.sample_readings(readings), "cycle", ["draw_no"])
        == expected_cycles
    )


def test_written_train_and_test_sets_have_disjoint_units(spark, small_dir, tmp_path):
    assignments = unit_holdout_split(spark, small_dir, tmp_path).collect()
    for side in ("train", "test"):
        unit_counts_df = (
            spark.read.parquet(str(tmp_path / "split" / f"side={side}"))
            .groupBy("unit_id")
            .count()
        )
        assert dict(unit_counts_df.collect()) == {
            unit.unit_id: unit.n_rows for unit in assignments if unit.side == side
        }


def test_verify_split_detects_leakage_and_missing_rows(table):
    readings = table("telemetry", fleet([3] * 4))
    assignments = splits.assign_holdout_split(readings)
    split_df = splits.join_split_assignments(readings, assignments)
    leaked_df = split_df.withColumn(
        "side", F.when(F.col("cycle") == 1, "test").otherwise(F.col("side"))
    )
    for invalid_df in (leaked_df, split_df.filter("cycle > 1")):
        with pytest.raises(splits.SplitError):
            splits.verify_split(invalid_df, assignments)
