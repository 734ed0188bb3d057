"""Backtest the cost of maintenance policies against historical tool runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.functions.numeric import is_finite, round_for_comparison
from wearline.operators.oee import DEFAULT_ASSUMPTIONS
from wearline.operators.wear import compute_unit_lifetimes

# Line downtime in hours per failure under each strategy, and per planned tool change.
TBM_FAILURE_HOURS = DEFAULT_ASSUMPTIONS[S.STOPPAGE_TBM]
CBM_FAILURE_HOURS = DEFAULT_ASSUMPTIONS[S.STOPPAGE_CBM]
SWAP_HOURS = DEFAULT_ASSUMPTIONS[S.SWAP_HOURS]

# Candidate tool-change intervals and alert thresholds, in cycles.
INTERVALS = range(20, 401, 20)
LIFE_THRESHOLDS = (2, 5, 10, 20, 40)


def interval_backtest(
    telemetry: DataFrame, intervals: Sequence[int] = INTERVALS
) -> DataFrame:
    """Compute failures, swaps, wasted life and downtime per 1,000 cycles for each fixed tool-change interval."""
    life = F.col("life")
    interval = F.col("interval_cycles")
    outcomes = (
        compute_unit_lifetimes(telemetry)
        .filter("failed")
        .withColumn("interval_cycles", F.explode(F.lit(list(intervals))))
        .groupBy(interval)
        .agg(
            F.count_if(life <= interval).alias("failures"),
            F.count_if(life > interval).alias("planned_swaps"),
            F.sum(F.least(life, interval)).alias("cycles_used"),
            F.sum(life - F.least(life, interval)).alias("cycles_wasted"),
        )
    )
    downtime_hours = TBM_FAILURE_HOURS * F.col("failures") + SWAP_HOURS * F.col(
        "planned_swaps"
    )
    return (
        outcomes.withColumn("downtime_hours", downtime_hours)
        .withColumn(
            "hours_per_1000_cycles",
            1000 * F.col("downtime_hours") / F.col("cycles_used"),
        )
        .transform(_flag_best_interval)
    )


def censored_interval_backtest(
    telemetry: DataFrame, intervals: Sequence[int] = INTERVALS
) -> DataFrame:
    """Compute Kaplan-Meier estimates of failure probability and downtime per 1,000 cycles for each interval.

    Tools that have not failed are right-censored at their last cycle. Ages beyond the longest interval share one
    bucket, so that interval bounds the size of the life table.
    """
    age = F.col("age")
    interval = F.col("interval_cycles")
    prior_ages_window = Window.orderBy(age).rowsBetween(Window.unboundedPreceding, -1)
    life_table = (
        compute_unit_lifetimes(telemetry)
        .groupBy(F.least("life", F.lit(max(intervals) + 1)).alias("age"))
        .agg(F.count("*").alias("ended"), F.count_if("failed").alias("failed"))
        .withColumn(
            "hazard", F.col("failed") / F.sum("ended").over(Window.orderBy(age.desc()))
        )
        .withColumn(
            "chance",
            F.col("hazard")
            * F.coalesce(
                F.product(1 - F.col("hazard")).over(prior_ages_window), F.lit(1.0)
            ),
        )
    )

    def sum_within_interval(value: Column) -> Column:
        return F.sum(F.when(age <= interval, value).otherwise(0))

    failure_probability = F.col("failure_probability")
    expected_downtime_hours = TBM_FAILURE_HOURS * failure_probability + SWAP_HOURS * (
        1 - failure_probability
    )
    return (
        life_table.withColumn(
            "interval_cycles", F.explode(F.lit(sorted(set(intervals))))
        )
        .groupBy(interval)
        .agg(
            sum_within_interval(F.col("failed")).alias("n_failed"),
            sum_within_interval(F.col("ended") - F.col("failed")).alias("n_censored"),
            (F.sum("ended") - sum_within_interval(F.col("ended"))).alias("n_beyond"),
            F.least(sum_within_interval(F.col("chance")), F.lit(1.0)).alias(
                "failure_probability"
            ),
            (interval - sum_within_interval(F.col("chance") * (interval - age))).alias(
                "expected_cycles"
            ),
        )
        .withColumn(
            "hours_per_1000_cycles",
            1000 * expected_downtime_hours / F.col("expected_cycles"),
        )
        .transform(_flag_best_interval)
    )


def alert_backtest(
    prediction_log: DataFrame, thresholds: Sequence[int] = LIFE_THRESHOLDS
) -> DataFrame:
    """Compute caught and missed failures and the downtime avoided for each model version and alert threshold.

    A tool is changed at the first logged prediction at or below the threshold. The failure counts as caught if
    the actual remaining life was positive at that point.
    """
    # Duplicates cannot change which alert comes first, so the log does not need deduplicating.
    lead_times = [
        F.min_by("actual", F.when(F.col("predicted") <= threshold, F.col(S.CYCLE)))
        for threshold in thresholds
    ]
    lead_if_caught = F.when(F.col("lead") > 0, F.col("lead"))
    outcomes = (
        prediction_log.filter(is_finite("actual") & is_finite("predicted"))
        .groupBy(S.VERSION, S.UNIT)
        .agg(
            F.map_from_arrays(F.lit(list(thresholds)), F.array(*lead_times)).alias(
                "leads"
            )
        )
        .select(S.VERSION, F.explode("leads").alias("threshold_cycles", "lead"))
        .groupBy(S.VERSION, "threshold_cycles")
        .agg(
            F.count("*").alias("n_units"),
            F.count(lead_if_caught).alias("caught"),
            F.count_if(lead_if_caught.isNull()).alias("missed"),
            F.zeroifnull(F.sum(lead_if_caught)).alias("cycles_wasted"),
            F.avg(lead_if_caught).alias("mean_lead_cycles"),
        )
    )
    hours_with_alerts = CBM_FAILURE_HOURS * F.col("missed") + SWAP_HOURS * F.col(
        "caught"
    )
    return outcomes.withColumn(
        "hours_avoided", TBM_FAILURE_HOURS * F.col("n_units") - hours_with_alerts
    )


def miss_rates(prediction_log: DataFrame, threshold: int = 5) -> DataFrame:
    """Compute the fraction of failures that each model version misses at the given alert threshold."""
    return alert_backtest(prediction_log, [threshold]).select(
        S.VERSION, (F.col("missed") / F.col("n_units")).alias("miss_rate")
    )


def _flag_best_interval(outcomes: DataFrame) -> DataFrame:
    rank_window = Window.orderBy(
        round_for_comparison("hours_per_1000_cycles"), "interval_cycles"
    )
    return outcomes.withColumn("is_best", F.row_number().over(rank_window) == 1)
