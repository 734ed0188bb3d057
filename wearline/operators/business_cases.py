"""Business cases across scenarios: plant rollups, the best plan per line, and plans re-evaluated on observed data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.functions.grading import is_failure
from wearline.functions.numeric import finite_or_null
from wearline.operators.cleaning import get_latest_per_key
from wearline.operators.oee import (
    availability,
    downtime,
    evaluate_scenarios,
    oee_impact,
    with_defaults,
)
from wearline.sources.folders import materialize

LINE_MONTH_KEY = ("line_id", "plan_month")


def get_current_baselines(scenarios: DataFrame) -> DataFrame:
    """Return the baseline with the highest scenario ID for each line and month."""
    return get_latest_per_key(
        _filter_assigned_scenarios(scenarios).filter(_is_baseline()),
        LINE_MONTH_KEY,
        ["scenario_id"],
    )


def savings_rollup(scenarios: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate the published metrics of the current baselines by plant and month, by plant, by month, and overall.

    OEE averages are weighted by planned hours.
    """

    def hours_weighted_mean(metric_col: str) -> Column:
        weight = F.when(F.isnotnull(metric_col), F.col("planned_hours"))
        return F.try_divide(F.sum(weight * F.col(metric_col)), F.sum(weight))

    totals = (
        oee_impact(get_current_baselines(scenarios))
        .join(lines, "line_id", "left")
        .cube("plant", "plan_month")
        .agg(
            F.get(
                F.lit(["plant_month", "plant", "month", "all"]),
                F.grouping_id().cast("int"),
            ).alias("grain"),
            F.count("*").alias("n_plans"),
            F.count_distinct("line_id").alias("n_lines"),
            F.sum("unplanned_downtime_hours_avoided_per_month").alias("hours_avoided"),
            F.sum("total_monthly_savings_inr").alias("savings_inr"),
            hours_weighted_mean("oee_tbm_baseline_pct").alias("oee_tbm_pct"),
            hours_weighted_mean("oee_cbm_predictive_pct").alias("oee_cbm_pct"),
        )
    )
    return totals.select("grain", *totals.drop("grain").columns)


def select_best_scenarios(scenarios: DataFrame) -> DataFrame:
    """Return the plan with the highest CBM OEE for each line and month, with its gain over the current baseline.

    Ties are broken by highest savings, then by lowest scenario ID.
    """
    oee_col = "oee_cbm_predictive_pct"
    savings_col = "total_monthly_savings_inr"
    plan = F.struct("scenario_id", "plan_kind", oee_col, savings_col)
    ranking_key = F.struct(oee_col, savings_col, F.bitwise_not("scenario_id"))
    return (
        oee_impact(_filter_assigned_scenarios(scenarios))
        .groupBy(*LINE_MONTH_KEY)
        .agg(
            F.count(oee_col).alias("n_candidates"),
            F.max_by(plan, ranking_key).alias("winner"),
            F.max_by(plan, F.when(_is_baseline(), F.col("scenario_id"))).alias(
                "baseline"
            ),
        )
        .filter(F.col("n_candidates") > 0)
        .select(
            *LINE_MONTH_KEY,
            "n_candidates",
            "winner.*",
            F.col("baseline.scenario_id").alias("baseline_id"),
            (F.col("winner")[oee_col] - F.col("baseline")[oee_col]).alias(
                "gain_points"
            ),
        )
    )


def count_logged_failures(tool_changes: DataFrame, jobs: DataFrame) -> DataFrame:
    """Aggregate operator-logged failures by line and month, using only the first failure entry of each unit."""
    entry = F.struct(
        "changed_at", finite_or_null("stoppage_hours").alias("hours"), "scrap_count"
    )
    return (
        tool_changes.filter(is_failure(F.col("reason")))
        .groupBy(S.UNIT)
        .agg(F.min_by(entry, "change_id").alias("entry"))
        .join(jobs, S.UNIT)
        .groupBy(
            "line_id",
            F.trunc(F.col("entry.changed_at").cast("date"), "month").alias(
                "plan_month"
            ),
        )
        .agg(
            F.count("*").alias("failures"),
            F.count_if(F.isnull("entry.hours")).alias("untimed_failures"),
            F.zeroifnull(F.sum("entry.hours")).alias("timed_hours"),
            F.zeroifnull(F.sum("entry.scrap_count")).alias("scrap_count"),
        )
    )


def observed_oee(
    scenarios: DataFrame, tool_changes: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Re-evaluate the current baselines of months with failures using the logged failures, stoppages and scrap.

    Missing stoppage durations are imputed with the baseline's assumed duration.
    """
    failures = F.col("failures").cast("double")
    observed = (
        with_defaults(get_current_baselines(scenarios))
        .join(count_logged_failures(tool_changes, jobs), list(LINE_MONTH_KEY))
        .withColumn(
            "stoppage_hours",
            F.col("timed_hours") + F.col("untimed_failures") * F.col(S.STOPPAGE_TBM),
        )
        .withColumns(
            {
                S.FAILURES: failures,
                S.STOPPAGE_TBM: F.col("stoppage_hours") / failures,
                S.SCRAP: F.col("scrap_count").cast("double"),
                S.RESIDUAL_FAILURES: F.least(S.RESIDUAL_FAILURES, failures),
            }
        )
    )
    return evaluate_scenarios(observed).select(
        *LINE_MONTH_KEY,
        "scenario_id",
        "failures",
        "stoppage_hours",
        "scrap_count",
        (100 * F.col("oee_tbm")).alias("oee_tbm_pct"),
        (100 * F.col("oee_cbm")).alias("oee_cbm_pct"),
        F.col("monthly_savings").alias("monthly_savings_inr"),
    )


def model_driven_savings(
    miss_rates: DataFrame, scenarios: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compare assumed monthly savings with the savings at each model version's ``miss_rate``, per version and plant.

    Savings are linear in the miss rate, so each plant is aggregated at miss rates of 0 and 1, and each
    version's savings are interpolated between the two.
    """
    plans = with_defaults(get_current_baselines(scenarios)).join(
        lines, "line_id", "left"
    )
    residual_failures_by_case = {
        "assumed_savings_inr": F.col(S.RESIDUAL_FAILURES),
        "if_none_missed": F.lit(0.0),
        "if_all_missed": F.col(S.FAILURES),
    }
    for case, residual_failures in residual_failures_by_case.items():
        plans = evaluate_scenarios(
            plans.withColumn(S.RESIDUAL_FAILURES, residual_failures)
        ).withColumn(case, F.col("monthly_savings"))
    plant_totals = plans.groupBy("plant").agg(
        F.count("*").alias("n_plans"),
        *[F.sum(case).alias(case) for case in residual_failures_by_case],
    )

    versions = miss_rates.agg(F.collect_list(F.struct(S.VERSION, "miss_rate")))
    miss_rate = F.col("miss_rate")
    interpolated_savings = (1 - miss_rate) * F.col(
        "if_none_missed"
    ) + miss_rate * F.col("if_all_missed")
    return (
        plant_totals.withColumn("versions", versions.scalar())
        .select("*", F.inline("versions"))
        .select(
            S.VERSION,
            "plant",
            miss_rate,
            "n_plans",
            "assumed_savings_inr",
            interpolated_savings.alias("model_savings_inr"),
        )
    )


def observed_availability(
    machine_days: DataFrame, jobs: DataFrame, scenarios: DataFrame
) -> DataFrame:
    """Compare each machine's daily availability (``cutting_hours`` over planned hours) with its line's baseline.

    Each machine is assigned the lowest line ID among its jobs. Months without a baseline use the default assumptions.
    """
    planned_hours = F.col(S.SHIFT_HOURS) * F.col(S.SHIFTS)
    observed_pct = F.try_divide(100 * F.col("cutting_hours"), planned_hours)
    assumed_pct = 100 * F.col("availability_tbm")
    days_with_baselines = (
        machine_days.join(
            jobs.groupBy("machine_id").agg(F.min("line_id").alias("line_id")),
            "machine_id",
            "left",
        )
        .withColumn("plan_month", F.trunc("work_date", "month"))
        .join(
            materialize(get_current_baselines(scenarios)), list(LINE_MONTH_KEY), "left"
        )
    )
    return availability(downtime(with_defaults(days_with_baselines))).select(
        "machine_id",
        "work_date",
        "line_id",
        "scenario_id",
        "n_sessions",
        "cutting_hours",
        planned_hours.alias("planned_hours"),
        observed_pct.alias("observed_pct"),
        assumed_pct.alias("assumed_pct"),
        (observed_pct - assumed_pct).alias("gap_points"),
    )


def _filter_assigned_scenarios(scenarios: DataFrame) -> DataFrame:
    """Keep scenarios with a non-null line and month."""
    return scenarios.filter(F.isnotnull("line_id") & F.isnotnull("plan_month"))


def _is_baseline() -> Column:
    return F.col("plan_kind") == "baseline"
