"""Tests for engineered feature values and their physical plans."""

import pytest

from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    collect_column,
    physical_plan,
    make_unit_rows,
)
from wearline import schemas as S
from wearline.operators.features import (
    backfill,
    cutting_mechanics,
    engineer_features,
    rolling_snr,
    rolling_trends,
)
from wearline.sources.readers import read_table
from wearline.validation import SchemaMismatchError


def close(values):
    return pytest.approx(values, abs=1e-6)


def test_cutting_mechanics(table):
    constant_cols = {
        S.FEED: [0.2] * 3,
        S.DEPTH: [1.0] * 3,
        S.RPM: [3000.0] * 3,
        S.SPEED: [100.0] * 3,
    }
    rows = make_unit_rows(
        **constant_cols, cutting_force_n=[600, 600, 440], motor_power_kw=[2, 0, None]
    )
    mechanics = cutting_mechanics(table("telemetry", rows))
    assert collect_column(mechanics, S.ENERGY)[2] == close(2199.989)
    assert collect_column(mechanics, S.REMOVAL_RATE) == close([600] * 3)
    assert collect_column(mechanics, S.EFFICIENCY) == close([0.5, 1.2, None])


def test_lag_differences_are_row_based_and_start_at_zero(table):
    wear = [0.10, 0.12, 0.17, 0.16]
    temperature = [8, NAN, 9, 12]
    rows = make_unit_rows(
        cycle=[1, 2, 50, 51], flank_wear_vb_mm=wear, spindle_temp_rise_c=temperature
    )
    trends = rolling_trends(table("telemetry", rows))
    assert collect_column(trends, S.WEAR_RATE) == close([0, 0.02, 0.05, -0.01])
    assert collect_column(trends, S.WEAR_ACCELERATION) == close([0, 0.02, 0.03, -0.06])
    assert collect_column(trends, S.THERMAL_GROWTH) == close([0, 0, 0, 3])


def test_rolling_statistics_allow_partial_windows(table):
    trends = rolling_trends(
        table("telemetry", make_unit_rows(vibration_rms_ms2=[1, 2, 3, 4, 5, 6]) * 2)
    )
    assert collect_column(trends, "vib_rms_roll_mean_5") == close(
        [1, 1.5, 2, 2.5, 3, 4]
    )
    assert collect_column(trends, "vib_rms_roll_std_5") == close(
        [0, 0.707107, 1, 1.290994, 1.581139, 1.581139]
    )


@pytest.mark.parametrize(
    ("vibration", "expected"),
    [
        (
            [1, 2, 3, 4, 5, 6],
            [6.532125, 6.532125, 6.020600, 5.740313, 5.563025, 8.061800],
        ),
        ([2, 2, 2, 4], [7.958800] * 4),
        ([-1, 1, 3], [-6.020600] * 3),
        ([1, None, 3], [3.010300] * 3),
        ([0.1] * 7, [0] * 7),
        ([5], [0]),
    ],
)
def test_undefined_snr_is_backfilled(table, vibration, expected):
    telemetry = table("telemetry", make_unit_rows(vibration_rms_ms2=vibration))
    assert collect_column(engineer_features(telemetry), S.SNR) == close(expected)
    assert collect_column(rolling_snr(telemetry, S.VIBRATION, "snr"), "snr") == close(
        expected
    )


def test_backfill_is_partitioned_by_unit_and_idempotent(table):
    rows = make_unit_rows(
        1, cutting_force_n=[None, 1, NAN, INF, 2, None]
    ) + make_unit_rows(2, cutting_force_n=[9])
    filled = backfill(table("telemetry", rows))
    assert collect_column(filled, S.FORCE) == [1, 1, 2, 2, 2, None, 9]
    assert collect_column(filled, "n_filled") == [1, 0, 1, 1, 0, 0, 0]
    assert_same_rows(
        backfill(filled.drop("n_filled")).drop("n_filled"), filled.drop("n_filled")
    )


def test_features_are_independent_across_units(spark, small_dir):
    telemetry = read_table(spark, small_dir, "telemetry")
    all_units = engineer_features(telemetry.repartition(7)).toArrow()
    single_unit = engineer_features(telemetry.filter("unit_id = 3"))
    assert_same_rows(
        single_unit,
        all_units.filter([unit_id == 3 for unit_id in all_units[S.UNIT].to_pylist()]),
    )


def test_rejects_missing_and_undeclared_columns(table):
    telemetry = table("telemetry", [])
    with pytest.raises(
        SchemaMismatchError, match="rpm is missing; spindle is not declared"
    ):
        engineer_features(telemetry.withColumnRenamed("rpm", "spindle"))


@pytest.mark.parametrize("ordered", [False, True])
def test_all_features_share_one_shuffle_and_one_sort(spark, small_dir, ordered):
    plan = physical_plan(
        engineer_features(read_table(spark, small_dir, "telemetry"), ordered=ordered)
    )
    assert plan.count("Exchange") == 1
    assert plan.count("Sort [") == 1
    assert "Python" not in plan


def test_trends_are_computed_once_for_segmented_units(
    spark, small_dir, tiny_segments, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = physical_plan(engineer_features(read_table(spark, small_dir, "telemetry")))
    plan_lines = plan.splitlines()
    assert sum("Window [" in line and "stddev" in line for line in plan_lines) == 1
    assert (
        sum(
            "Exchange hashpartitioning" in line and "_segment" in line
            for line in plan_lines
        )
        == 1
    )
