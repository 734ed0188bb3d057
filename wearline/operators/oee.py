"""Overall equipment effectiveness (OEE) and cost under time-based (TBM) and condition-based (CBM) maintenance.

A scenario is one row of 15 assumptions about a month on a production line. Each step only adds columns, so there is
no shuffle. Values are not clamped: implausible assumptions produce implausible results. Monetary amounts are in INR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.functions.numeric import finite_or_null

# Typical values for a mid-size machining line, used for any assumptions that a planner left blank.
DEFAULT_ASSUMPTIONS = {
    S.SHIFT_HOURS: 8.0,
    S.SHIFTS: 3.0,
    S.DAYS: 26.0,
    S.PART_SECONDS: 42.0,
    S.DOWNTIME_COST: 45000.0,
    S.STOPPAGE_TBM: 4.5,
    S.STOPPAGE_CBM: 0.75,
    S.FAILURES: 6.0,
    S.RESIDUAL_FAILURES: 1.0,
    S.SCRAP_COST: 850.0,
    S.SCRAP_REDUCTION: 0.35,
    S.SCRAP: 340.0,
    S.SWAP_HOURS: 0.4,
    S.PERFORMANCE_TBM: 0.87,
    S.PERFORMANCE_CBM: 0.91,
}

# Maps each published metric to its source column in evaluate_scenarios(), scale factor and decimal places.
_PUBLISHED_METRIC_SPECS = {
    "oee_tbm_baseline_pct": ("oee_tbm", 100, 2),
    "oee_cbm_predictive_pct": ("oee_cbm", 100, 2),
    "oee_improvement_pct_points": ("oee_gain", 100, 2),
    "availability_tbm_pct": ("availability_tbm", 100, 2),
    "availability_cbm_pct": ("availability_cbm", 100, 2),
    "quality_tbm_pct": ("quality_tbm", 100, 2),
    "quality_cbm_pct": ("quality_cbm", 100, 2),
    "performance_tbm_pct": (S.PERFORMANCE_TBM, 100, 2),
    "performance_cbm_pct": (S.PERFORMANCE_CBM, 100, 2),
    "unplanned_downtime_hours_avoided_per_month": ("hours_avoided", 1, 2),
    "monthly_downtime_cost_savings_inr": ("downtime_savings", 1, 0),
    "monthly_scrap_cost_savings_inr": ("scrap_savings", 1, 0),
    "total_monthly_savings_inr": ("monthly_savings", 1, 0),
    "projected_annual_savings_inr": ("annual_savings", 1, 0),
}
IMPACT_METRICS = tuple(_PUBLISHED_METRIC_SPECS)

IMPACT_REPORT_SCHEMA = S.make_schema(
    scenario_id=S.LONG,
    **S.make_double_fields(IMPACT_METRICS),
    assumptions=S.make_schema(**S.make_double_fields(S.ASSUMPTIONS)),
)

_STRATEGIES = ("tbm", "cbm")


def with_defaults(scenarios: DataFrame) -> DataFrame:
    """Replace null, NaN or infinite assumptions with their defaults."""
    return scenarios.withColumns(
        {
            name: F.coalesce(finite_or_null(name), F.lit(default))
            for name, default in DEFAULT_ASSUMPTIONS.items()
        }
    )


def downtime(scenarios: DataFrame) -> DataFrame:
    """Add monthly ``planned_hours`` and downtime hours. Under CBM a predicted failure costs only a tool swap."""
    failures = F.col(S.FAILURES)
    residual = F.col(S.RESIDUAL_FAILURES)
    return scenarios.withColumns(
        {
            "planned_hours": F.col(S.SHIFT_HOURS) * F.col(S.SHIFTS) * F.col(S.DAYS),
            "downtime_tbm": failures * F.col(S.STOPPAGE_TBM),
            "downtime_cbm": residual * F.col(S.STOPPAGE_CBM)
            + (failures - residual) * F.col(S.SWAP_HOURS),
        }
    )


def availability(scenarios: DataFrame) -> DataFrame:
    """Add the fraction of planned hours in which the line runs. Apply after :func:`downtime`."""
    return scenarios.withColumns(
        {
            f"availability_{strategy}": 1
            - F.try_divide(f"downtime_{strategy}", "planned_hours")
            for strategy in _STRATEGIES
        }
    )


def quality(scenarios: DataFrame) -> DataFrame:
    """Add the fraction of planned parts that are not scrapped. Apply after :func:`downtime`."""
    planned_parts = F.try_divide(3600 * F.col("planned_hours"), S.PART_SECONDS)
    scrapped = {
        "tbm": F.col(S.SCRAP),
        "cbm": F.col(S.SCRAP) * (1 - F.col(S.SCRAP_REDUCTION)),
    }
    return scenarios.withColumns(
        {
            f"quality_{strategy}": 1 - F.try_divide(scrapped[strategy], planned_parts)
            for strategy in _STRATEGIES
        }
    )


def effectiveness(scenarios: DataFrame) -> DataFrame:
    """Add the OEE of both strategies and the gain from CBM. Apply after :func:`availability` and :func:`quality`."""
    oee = {
        f"oee_{strategy}": F.col(f"availability_{strategy}")
        * F.col(f"performance_{strategy}")
        * F.col(f"quality_{strategy}")
        for strategy in _STRATEGIES
    }
    return scenarios.withColumns(oee).withColumn(
        "oee_gain", F.col("oee_cbm") - F.col("oee_tbm")
    )


def savings(scenarios: DataFrame) -> DataFrame:
    """Add the downtime hours avoided by CBM and the downtime and scrap cost savings. Apply after :func:`downtime`."""
    hours_avoided = F.col("downtime_tbm") - F.col("downtime_cbm")
    downtime_savings = hours_avoided * F.col(S.DOWNTIME_COST)
    scrap_savings = F.col(S.SCRAP) * F.col(S.SCRAP_REDUCTION) * F.col(S.SCRAP_COST)
    return scenarios.withColumns(
        {
            "hours_avoided": hours_avoided,
            "downtime_savings": downtime_savings,
            "scrap_savings": scrap_savings,
            "monthly_savings": downtime_savings + scrap_savings,
            "annual_savings": 12 * (downtime_savings + scrap_savings),
        }
    )


def evaluate_scenarios(scenarios: DataFrame) -> DataFrame:
    """Add or overwrite all unrounded metrics. Expects scenarios with no missing assumptions."""
    for step in (downtime, availability, quality, effectiveness, savings):
        scenarios = scenarios.transform(step)
    return scenarios


def oee_impact(scenarios: DataFrame) -> DataFrame:
    """Apply the defaults, evaluate the scenarios and add the 14 published metrics, rounding only at the end."""
    metrics = {
        name: F.bround(F.col(source) * scale, decimals)
        for name, (source, scale, decimals) in _PUBLISHED_METRIC_SPECS.items()
    }
    return evaluate_scenarios(with_defaults(scenarios)).withColumns(metrics)


def impact_report(scenarios: DataFrame) -> DataFrame:
    """Return the published metrics per scenario, with the assumptions used as a struct column."""
    return (
        oee_impact(scenarios)
        .withColumn("assumptions", F.struct(*S.ASSUMPTIONS))
        .select(*IMPACT_REPORT_SCHEMA.names)
    )


def oee_bridge(impact: DataFrame) -> DataFrame:
    """Unpivot each row of :func:`oee_impact` into four rows: the three OEE factors and the overall OEE."""
    components = {
        "Availability": ("availability_tbm_pct", "availability_cbm_pct"),
        "Performance": ("performance_tbm_pct", "performance_cbm_pct"),
        "Quality": ("quality_tbm_pct", "quality_cbm_pct"),
        "OEE (overall)": ("oee_tbm_baseline_pct", "oee_cbm_predictive_pct"),
    }
    stack_args = []
    for component_no, (component, pct_cols) in enumerate(components.items(), start=1):
        stack_args += [F.lit(component_no), F.lit(component), *pct_cols]
    stacked = F.stack(F.lit(len(components)), *stack_args)
    return impact.select(
        "scenario_id", stacked.alias("component_no", "component", "tbm_pct", "cbm_pct")
    )


def oee_sensitivity(
    scenarios: DataFrame, low: float = 0.9, high: float = 1.1
) -> DataFrame:
    """Compute annual savings and OEE gain per scenario, scaling one assumption at a time by ``low`` and ``high``."""
    df = with_defaults(scenarios).select(
        "scenario_id", F.array(*S.ASSUMPTIONS).alias("base")
    )
    df = df.select("*", F.posexplode("base").alias("moved", "base_value"))
    for suffix, factor in (("low", low), ("high", high)):
        perturbed = {
            name: F.col("base")[i] * F.when(F.col("moved") == i, factor).otherwise(1.0)
            for i, name in enumerate(S.ASSUMPTIONS)
        }
        result_cols = {
            f"annual_savings_{suffix}": F.col("annual_savings"),
            f"oee_gain_{suffix}": 100 * F.col("oee_gain"),
        }
        df = evaluate_scenarios(df.withColumns(perturbed)).withColumns(result_cols)
    return df.select(
        "scenario_id",
        F.get(F.lit(list(S.ASSUMPTIONS)), "moved").alias("assumption"),
        "base_value",
        "annual_savings_low",
        "annual_savings_high",
        "oee_gain_low",
        "oee_gain_high",
    )
