"""Tests for the OEE and cost savings calculations, using worked examples."""

import json
from datetime import date

import pytest

from tests.support import NAN, physical_plan, make_unit_rows, write_tables
from wearline import schemas as S
from wearline.operators import backtests, business_cases, oee
from wearline.plans.economics import (
    business_impact_job,
    model_driven_savings,
    oee_sensitivity,
)

TYPICAL_LINE = {
    "oee_tbm_baseline_pct": 82.71,
    "oee_cbm_predictive_pct": 90.22,
    "oee_improvement_pct_points": 7.52,
    "availability_tbm_pct": 95.67,
    "availability_cbm_pct": 99.56,
    "quality_tbm_pct": 99.36,
    "quality_cbm_pct": 99.59,
    "performance_tbm_pct": 87.0,
    "performance_cbm_pct": 91.0,
    "unplanned_downtime_hours_avoided_per_month": 24.25,
    "monthly_downtime_cost_savings_inr": 1_091_250,
    "monthly_scrap_cost_savings_inr": 101_150,
    "total_monthly_savings_inr": 1_192_400,
    "projected_annual_savings_inr": 14_308_800,
}


def test_blank_scenario_uses_default_assumptions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", scenarios=[{"scenario_id": 1, S.DAYS: NAN}]
    )
    (row,) = business_impact_job(spark, data_dir, tmp_path / "out").collect()
    assert row.asDict() == {"scenario_id": 1, **TYPICAL_LINE}
    (report_path,) = (tmp_path / "out" / "impact_report").glob("*.json")
    assert json.loads(report_path.read_text()) == {
        **row.asDict(),
        "assumptions": oee.DEFAULT_ASSUMPTIONS,
    }


def test_zero_operating_hours_yields_savings_but_null_oee(table):
    impact = oee.oee_impact(table("scenarios", [{"scenario_id": 1, S.DAYS: 0.0}]))
    assert impact.first().total_monthly_savings_inr == 1_192_400
    assert [tuple(row)[2:] for row in oee.oee_bridge(impact).collect()] == [
        ("Availability", None, None),
        ("Performance", 87.0, 91.0),
        ("Quality", None, None),
        ("OEE (overall)", None, None),
    ]


def test_model_savings_equal_assumed_savings_at_assumed_miss_rate(spark, table):
    scenario = {
        "scenario_id": 1,
        "line_id": 1,
        "plan_month": date(2025, 3, 1),
        "plan_kind": "baseline",
    }
    miss_rates = spark.sql("SELECT 'v' AS model_version, 1 / 6 AS miss_rate")
    scenarios = table("scenarios", [scenario])
    lines = table("shop_lines", [])
    (savings,) = business_cases.model_driven_savings(
        miss_rates, scenarios, lines
    ).collect()
    assert (savings.assumed_savings_inr, savings.model_savings_inr) == pytest.approx(
        (1_192_400, 1_192_400)
    )


def test_best_replacement_interval_ends_just_before_first_failure(table):
    telemetry = table(
        "telemetry",
        make_unit_rows(1, rul=[100])
        + make_unit_rows(2, rul=[119])
        + make_unit_rows(3, rul=[None]),
    )
    (best,) = backtests.interval_backtest(telemetry).filter("is_best").collect()
    assert (
        best.interval_cycles,
        best.failures,
        best.planned_swaps,
        best.cycles_wasted,
    ) == (100, 0, 2, 21)


def test_oee_sensitivity_avoids_shuffle(spark, small_dir):
    assert "Exchange" not in physical_plan(oee_sensitivity(spark, small_dir))


def test_model_driven_savings_avoids_cross_join(spark, small_dir):
    plan = physical_plan(model_driven_savings(spark, small_dir))
    assert "NestedLoop" not in plan and "Cartesian" not in plan
