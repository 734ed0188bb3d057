"""Example-based tests for the machining formulas and grading rules."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import INF, NAN
from wearline import schemas as S
from wearline.functions import clock, grading, numeric, physics
from wearline.sources.readers import from_records


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on a list of values."""

    def evaluate(column_fn, values, data_type=S.DOUBLE):
        df = from_records(
            spark, [{"x": value} for value in values], S.make_schema(x=data_type)
        )
        return [result for (result,) in df.select(column_fn(F.col("x"))).collect()]

    return evaluate


def test_cutting_speed(apply):
    assert apply(
        lambda rpm: physics.cutting_speed(F.lit(10.0), rpm), [3000, None]
    ) == pytest.approx([94.24778, None])


def test_planned_cycles_are_clipped_and_require_positive_speed(apply):
    def planned_cycles_for_speed(speed):
        return physics.planned_cycles(physics.tool_life(speed, F.lit(0.15), F.lit(1.0)))

    assert apply(planned_cycles_for_speed, [70, 100, 200, 0, -1, None]) == [
        260,
        101,
        90,
        None,
        None,
        None,
    ]


def test_end_of_life_wear_exceeds_critical_threshold(apply):
    assert apply(physics.expected_wear, [0, 1, None]) == pytest.approx(
        [0, 0.329876, None], abs=1e-6
    )


def test_wear_thresholds_map_to_more_severe_state(apply):
    states = apply(grading.wear_state, [0.149, 0.15, 0.299, 0.30, None])
    assert states == ["Healthy", "Degraded", "Degraded", "Critical", None]


def test_health_thresholds_map_to_degraded_despite_float_error(apply):
    bands = apply(grading.health_band, [70.01, 70 + 1e-12, 40 - 1e-12, 39.99, None])
    assert bands == ["Healthy", "Degraded", "Degraded", "Critical", None]


def test_is_failure_ignores_case_and_surrounding_whitespace(apply):
    reasons = ["failure", " FAILURE  ", "no failure", "", None]
    assert apply(grading.is_failure, reasons, S.STRING) == [
        True,
        True,
        False,
        False,
        None,
    ]


def test_missing_values_are_neither_clipped_nor_binned(apply):
    values = [-0.5, 39.9, None, NAN, INF, 1e300]
    assert apply(lambda x: numeric.clip(numeric.finite_or_null(x), 0, 1), values) == [
        0,
        1,
        None,
        None,
        None,
        1,
    ]
    assert apply(lambda x: numeric.bin_start(x, 20), values) == [
        -20,
        20,
        None,
        None,
        None,
        None,
    ]


def test_timestamp_arithmetic_ignores_daylight_saving(apply):
    new_york_dst_gap = [datetime(2025, 3, 9, 2, 44, 59, 999999)]
    assert apply(
        lambda ts: clock.time_bucket_start(ts, 15), new_york_dst_gap, S.TIMESTAMP
    ) == [datetime(2025, 3, 9, 2, 30)]
    minutes_past_hour = apply(
        lambda ts: clock.minutes_between(clock.time_bucket_start(ts), ts),
        new_york_dst_gap,
        S.TIMESTAMP,
    )
    assert minutes_past_hour == pytest.approx([45 - 1e-6 / 60], abs=1e-12)
