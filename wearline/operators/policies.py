"""Tool replacement policies, backtested on the units that ran to failure.

``interval`` stops a tool at a fixed cycle. The other policies stop it at the first reading where wear reaches the
setting (``wear``), the causal health index falls below it (``health``), or the predicted remaining useful life (RUL)
is at or below it (``model``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.functions.grading import CRITICAL_WEAR_MM, DEGRADED_WEAR_MM
from wearline.functions.numeric import finite_or_null, round_for_comparison
from wearline.operators.backtests import (
    CBM_FAILURE_HOURS,
    INTERVALS,
    LIFE_THRESHOLDS,
    SWAP_HOURS,
    TBM_FAILURE_HOURS,
)
from wearline.operators.health import causal_health_scores
from wearline.operators.wear import compute_unit_lifetimes

RULE_KEY = ("policy", "setting")

CANDIDATE_SETTINGS = {
    "interval": INTERVALS,
    "wear": (DEGRADED_WEAR_MM, CRITICAL_WEAR_MM),
    "health": (40, 70),
    "model": LIFE_THRESHOLDS,
}


def replay_policies(
    scored_df: DataFrame, settings: Mapping[str, Sequence[float]] = CANDIDATE_SETTINGS
) -> DataFrame:
    """Return the ``stop_cycle`` (if any), ``outcome``, cycles used and downtime for each failed unit and rule.

    ``scored_df`` is telemetry with ``predicted_rul``. A unit stopped before the end of its life counts as a planned
    swap. Otherwise it fails, which causes less downtime under a condition-based policy than under a fixed interval.
    """

    def build_stop_struct(policy: str, setting: float, stop_cycle: Column) -> Column:
        rule_cols = [
            F.lit(policy).alias("policy"),
            F.lit(float(setting)).alias("setting"),
        ]
        return F.struct(*rule_cols, stop_cycle.cast("long").alias("stop_cycle"))

    def first_cycle_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.col(S.CYCLE)))

    reading_stop_aggs = [
        *[
            build_stop_struct("interval", cycles, F.lit(cycles))
            for cycles in settings["interval"]
        ],
        *[
            build_stop_struct(
                "wear", limit, first_cycle_where(finite_or_null(S.WEAR) >= limit)
            )
            for limit in settings["wear"]
        ],
        *[
            build_stop_struct(
                "model",
                limit,
                first_cycle_where(round_for_comparison("predicted_rul") <= limit),
            )
            for limit in settings["model"]
        ],
    ]
    health_stop_aggs = [
        build_stop_struct(
            "health",
            limit,
            first_cycle_where(round_for_comparison("health_index") < limit),
        )
        for limit in settings["health"]
    ]
    health_stops = (
        causal_health_scores(scored_df)
        .groupBy(S.UNIT)
        .agg(F.array(*health_stop_aggs).alias("health_stops"))
    )
    failed_units = (
        compute_unit_lifetimes(scored_df, stops=F.array(*reading_stop_aggs))
        .filter("failed")
        .join(health_stops, S.UNIT)
    )

    is_planned_swap = F.col("stop_cycle") < F.col("life")
    failure_hours = F.when(F.col("policy") == "interval", TBM_FAILURE_HOURS).otherwise(
        CBM_FAILURE_HOURS
    )
    return failed_units.select(
        S.UNIT, "life", F.inline(F.concat("stops", "health_stops"))
    ).withColumns(
        {
            "outcome": F.when(is_planned_swap, "planned_swap").otherwise("failure"),
            "cycles_used": F.least("stop_cycle", "life"),
            "downtime_hours": F.when(is_planned_swap, SWAP_HOURS).otherwise(
                failure_hours
            ),
        }
    )


def aggregate_policy_outcomes(outcomes: DataFrame) -> DataFrame:
    """Aggregate failures, planned swaps, cycles used, downtime and downtime per 1,000 cycles for each rule."""
    totals = outcomes.groupBy(*RULE_KEY).agg(
        F.count_if(F.col("outcome") == "failure").alias("failures"),
        F.count_if(F.col("outcome") == "planned_swap").alias("planned_swaps"),
        F.sum("cycles_used").alias("cycles_used"),
        F.sum("downtime_hours").alias("downtime_hours"),
    )
    return totals.withColumn(
        "hours_per_1000_cycles",
        F.try_divide(1000 * F.col("downtime_hours"), "cycles_used"),
    )


def select_best_settings(rates: DataFrame) -> DataFrame:
    """Return the row with the lowest ``train_rate`` per policy. Nulls rank last and ties go to the lower setting."""
    rank_window = Window.partitionBy("policy").orderBy(
        round_for_comparison("train_rate").asc_nulls_last(), "setting"
    )
    return (
        rates.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == 1)
        .drop("place")
    )
