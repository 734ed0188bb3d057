"""Example-based tests for the health index and unit lifetime analyses."""

import pytest

from tests.support import collect_column, physical_plan, make_unit_rows
from wearline import schemas as S
from wearline.operators import health, wear
from wearline.plans.health import first_critical_lead_time


def life(unit_id, wear_values, other_values):
    return make_unit_rows(
        unit_id,
        **{
            S.WEAR: wear_values,
            S.VIBRATION: other_values,
            S.TEMPERATURE: other_values,
            S.ACOUSTIC: other_values,
        }
    )


@pytest.mark.parametrize(
    ("wear_values", "others", "expected"),
    [
        ([1, 2, 3], [1, 2, 3], [100, 50, 0]),
        ([1, 2, 3], [3, 2, 1], [40, 50, 60]),
        ([1, 1, 1], [1, 2, 3], [None] * 3),
    ],
)
def test_health_index_is_normalized_per_unit(table, wear_values, others, expected):
    health_df = health.health_index(
        table("telemetry", life(1, wear_values, others) + life(2, [0, 99], [0, 99]))
    )
    assert collect_column(health_df, "health_index") == pytest.approx(
        [*expected, 100, 0]
    )


def test_health_index_accepts_custom_signals_and_weights(table):
    health_df = health.health_index(
        table("telemetry", make_unit_rows(cutting_force_n=[10, 15, 30])), {S.FORCE: 1.0}
    )
    assert collect_column(health_df, "health_index") == pytest.approx([100, 75, 0])


def test_recovery_does_not_reset_first_critical_cycle(table):
    readings = [0, 5, 10, 1, 10]
    (unit,) = health.critical_lead_times(
        table("telemetry", life(1, readings, readings))
    ).collect()
    assert (unit.first_degraded_cycle, unit.first_critical_cycle, unit.cycles_left) == (
        2,
        3,
        2,
    )


def test_unit_trajectory_is_ordered_by_cycle(table):
    telemetry = table(
        "telemetry",
        make_unit_rows(4, cycle=[1]) + make_unit_rows(5, cycle=[90, 7, 8, 7]),
    )
    trajectory = health.unit_trajectory(telemetry, 5).collect()
    assert [(row.step, row.cycle) for row in trajectory] == [(1, 7), (2, 8), (3, 90)]
    assert health.unit_trajectory(telemetry, 6).count() == 0


def test_null_state_does_not_end_episode(table):
    states = ["Healthy", None, "Healthy", "Degraded", "Healthy"]
    episodes = wear.build_wear_state_episodes(
        table("telemetry", make_unit_rows(tool_state=states))
    ).drop(S.UNIT)
    assert sorted(map(tuple, episodes.collect())) == [
        (1, "Healthy", 1, 3, 2, "Degraded"),
        (2, "Degraded", 4, 4, 1, "Healthy"),
        (3, "Healthy", 5, 5, 1, None),
    ]


def test_survival_curve_includes_censored_units(table):
    rows = [
        {"unit_id": 1, "cycle": 5, "rul": 15},
        {"unit_id": 2, "cycle": 30, "rul": 0},
    ]
    rows += [{"unit_id": 3, "cycle": 25}, {"unit_id": 4, "cycle": 900}]
    curve = wear.compute_survival_curve(table("telemetry", rows))
    assert collect_column(curve, "at_risk", ["through_cycle"]) == [4, 3, 1]
    assert collect_column(curve, "survival", ["through_cycle"]) == pytest.approx(
        [0.75, 0.45, 0.45]
    )


def test_lead_time_plan_prunes_unused_columns(spark, small_dir):
    plan = physical_plan(first_critical_lead_time(spark, small_dir))
    assert not any(name in plan for name in (S.FORCE, S.COOLANT, S.STATE, "Window"))


def test_readings_are_shuffled_once_without_broadcast(spark, small_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    readings_subplan = (
        physical_plan(first_critical_lead_time(spark, small_dir))
        .split("Join")[1]
        .split("FileScan")[0]
    )
    assert readings_subplan.count("Exchange") == 1
