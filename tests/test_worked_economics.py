"""Tests for business cases and backtests, using small inputs with hand-calculated results."""

from datetime import date, datetime

from tests.awkward import BASE_TIME, make_message, minutes
from tests.support import (
    NAN,
    WEAR_STUMP,
    assert_rows,
    make_prediction_rows,
    make_unit_rows,
)
from wearline import schemas as S
from wearline.plans import economics

MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)

# 100 planned hours, with 10 hours of downtime under TBM and none under CBM, costing 100 per hour. All else is equal.
ROUND_ASSUMPTIONS = {
    **dict.fromkeys(S.ASSUMPTIONS, 0.0),
    **{
        S.SHIFT_HOURS: 5.0,
        S.SHIFTS: 2.0,
        S.DAYS: 10.0,
        S.PART_SECONDS: 36.0,
        S.DOWNTIME_COST: 100.0,
    },
    **{
        S.FAILURES: 5.0,
        S.STOPPAGE_TBM: 2.0,
        S.PERFORMANCE_TBM: 1.0,
        S.PERFORMANCE_CBM: 1.0,
    },
}


def plan(scenario_id, line_id=1, month=MARCH, kind="baseline", **assumptions):
    key = {
        "scenario_id": scenario_id,
        "line_id": line_id,
        "plan_month": month,
        "plan_kind": kind,
    }
    return {**key, **ROUND_ASSUMPTIONS, **assumptions}


def test_sensitivity_varies_one_assumption_at_a_time(run):
    sensitivity_df = run(economics.oee_sensitivity, scenarios=[plan(1)]).drop(
        "scenario_id"
    )
    assert_rows(
        sensitivity_df.filter(
            sensitivity_df.assumption.isin(
                S.FAILURES, S.DOWNTIME_COST, S.PERFORMANCE_TBM, S.SCRAP
            )
        ),
        (S.FAILURES, 5, 10_800, 13_200, 9, 11),
        (S.DOWNTIME_COST, 100, 10_800, 13_200, 10, 10),
        (S.PERFORMANCE_TBM, 1, 12_000, 12_000, 19, 1),
        (S.SCRAP, 0, 12_000, 12_000, 10, 10),
    )


def test_rollup_weights_current_baselines_by_planned_hours(run):
    plans = [
        plan(1, **{S.FAILURES: 50.0}),
        plan(2),
        plan(3, kind="Baseline"),
        plan(4, 9, days_per_month=40.0),
    ]
    rollup_df = run(
        economics.savings_rollup,
        scenarios=[*plans, plan(5, None)],
        shop_lines=[{"line_id": 1, "plant": "N"}],
    )
    north = (1, 1, 10, 1000, 90, 100)
    unknown = (1, 1, 10, 1000, 97.5, 100)
    total = (2, 2, 20, 2000, 96, 100)
    assert_rows(
        rollup_df,
        *[("plant_month", "N", MARCH, *north), ("plant", "N", None, *north)],
        *[("plant_month", None, MARCH, *unknown), ("plant", None, None, *unknown)],
        *[("month", None, MARCH, *total), ("all", None, None, *total)],
    )


def test_best_scenario_is_ranked_by_oee_then_savings_then_id(run):
    high_cost_overrides = {"kind": "what-if", S.DOWNTIME_COST: 200.0}
    plans = [
        plan(1, performance_cbm=0.9),
        plan(2, kind=None),
        plan(3, **high_cost_overrides),
        plan(4, **high_cost_overrides),
    ]
    plans += [
        plan(5, month=APRIL, days_per_month=0.0),
        plan(6, month=APRIL, kind="x"),
        plan(7, 2, days_per_month=0.0),
    ]
    expected = [
        (1, MARCH, 4, 3, "what-if", 100, 2000, 1, 10),
        (1, APRIL, 1, 6, "x", 100, 1000, 5, None),
    ]
    assert_rows(run(economics.best_scenario_per_line, scenarios=plans), *expected)


def test_observed_oee_uses_logged_instead_of_assumed_failures(run):
    entries = [
        (1, "failure", 6.0, 100),
        (1, "failure", 50.0, 9),
        (2, " FAILURE", NAN, None),
        (3, "no failure", 9.0, 9),
    ]
    fields = ["unit_id", "reason", "stoppage_hours", "scrap_count"]
    observed_df = run(
        economics.observed_oee_by_line,
        scenarios=[
            plan(1, **{S.RESIDUAL_FAILURES: 3.0, S.STOPPAGE_CBM: 1.0}),
            plan(2, month=APRIL),
        ],
        tool_changes=[
            dict(zip(fields, entry), change_id=i, changed_at=BASE_TIME)
            for i, entry in enumerate(entries)
        ],
        cutting_jobs=[{"unit_id": unit, "line_id": 1} for unit in (1, 2, 3)],
    )
    assert_rows(observed_df, (1, MARCH, 1, 2, 8, 100, 92 * 0.99, 98 * 0.99, 600))


def test_alert_at_zero_rul_counts_as_miss(run):
    prediction_rows = make_prediction_rows(
        "a", 1, actual=[30.0, 8.0, 0.0], predicted=[40.0, 10.0, 5.0]
    )
    prediction_rows += make_prediction_rows(
        "a", 2, actual=[9.0, 4.0], predicted=[NAN, 15.0]
    )
    assert_rows(
        run(economics.cbm_alert_backtest, rul_predictions=prediction_rows * 2).drop(
            S.VERSION, "n_units"
        ),
        *[(2, 0, 2, 0, None, 7.5), (5, 0, 2, 0, None, 7.5), (10, 1, 1, 8, 8, 7.85)],
        *[(20, 2, 0, 12, 6, 8.2), (40, 2, 0, 34, 17, 8.2)],
    )


def test_tools_without_failure_are_censored_at_last_cycle(run):
    # Survival is 3/4 from cycle 10 on; after one tool is censored at cycle 20, it halves at cycle 30.
    last_reading_by_unit = {
        1: (4, 6),
        2: (20, None),
        3: (30, 0),
        4: (10**12, None),
        5: (0, None),
    }
    rows = [
        {"unit_id": unit, "cycle": cycle, "rul": rul}
        for unit, (cycle, rul) in last_reading_by_unit.items()
    ]
    result = run(
        lambda *args: economics.censored_interval_backtest(*args, [5, 10, 40]),
        telemetry=rows,
    )
    assert_rows(
        result,
        (5, 0, 0, 4, 0, 5, 80, True),
        (10, 1, 0, 3, 0.25, 10, 142.5, False),
        (40, 2, 1, 1, 0.625, 28.75, 2962.5 / 28.75, False),
    )


def test_policies_are_tuned_on_training_unit_and_backtested_on_holdout_unit(
    spark, run, tmp_path
):
    def make_lifecycle_rows(unit_id, cycles, wear):
        signals = dict.fromkeys([S.WEAR, S.VIBRATION, S.TEMPERATURE, S.ACOUSTIC], wear)
        return make_unit_rows(
            unit_id,
            cycle=cycles,
            rul=[cycles[-1] - cycle for cycle in cycles],
            **signals,
        )

    # Unit 3 is the holdout unit.
    rows = make_lifecycle_rows(
        1, [1, 50, 90, 100], [0.1, 0.15, 0.3, 0.33]
    ) + make_lifecycle_rows(3, [1, 10, 60], [0.1, 0.12, 0.3])
    result = run(
        lambda *args: economics.maintenance_policy_job(*args, tmp_path),
        telemetry=rows,
        model_leaves=WEAR_STUMP,
    )
    assert_rows(
        result,
        ("interval", 80, 5, 1, 0, 60, 4.5, 75),
        ("wear", 0.3, 400 / 90, 1, 0, 60, 0.75, 12.5),
        ("health", 40, 8, 0, 1, 10, 0.4, 40),
        ("model", 10, 400 / 90, 1, 0, 60, 0.75, 12.5),
    )
    assert spark.read.parquet(str(tmp_path / "policy_candidates")).count() == 29
    stop_cycles_df = spark.read.parquet(str(tmp_path / "policy_outcomes")).select(
        "policy", "stop_cycle"
    )
    assert_rows(
        stop_cycles_df, ("interval", 80), ("wear", 60), ("health", 10), ("model", 60)
    )


def test_availability_splits_sessions_at_midnight_and_includes_idle_days(run):
    event_times = [
        datetime(2025, 3, 30, 23, 45) + minutes(offset) for offset in (0, 15, 21)
    ] + [datetime(2025, 4, 2, 8)]
    availability_df = run(
        economics.machine_availability,
        sensor_feed=[
            make_message(i, 1, i, event_time)
            for i, event_time in enumerate(event_times)
        ],
        cutting_jobs=[
            {"unit_id": 1, "machine_id": 5, "line_id": 8},
            {"unit_id": 2, "machine_id": 5, "line_id": 1},
        ],
        scenarios=[plan(1), plan(2, 8, APRIL)],
    )
    default_availability = 100 * (1 - 27 / 624)
    assert_rows(
        availability_df.drop("machine_id"),
        (date(2025, 3, 30), 1, 1, 1, 0.25, 10, 2.5, 90, -87.5),
        (date(2025, 3, 31), 1, 1, 1, 0.1, 10, 1, 90, -89),
        (
            date(2025, 4, 1),
            1,
            None,
            0,
            0,
            24,
            0,
            default_availability,
            -default_availability,
        ),
        (
            date(2025, 4, 2),
            1,
            None,
            1,
            0,
            24,
            0,
            default_availability,
            -default_availability,
        ),
    )
