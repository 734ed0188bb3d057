"""Estimate the value of condition-based maintenance from planning assumptions, logs and backtests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.models.stored import score_rul, stored_rul_model
from wearline.operators import backtests, business_cases, oee, policies, sessions
from wearline.operators.splits import TEST, TRAIN, assign_holdout_split
from wearline.sources.folders import join_path, materialize, resolve_output_folder
from wearline.sources.readers import read_table, read_tables
from wearline.sources.writers import TransactionalWriter, write_report


def business_impact_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare OEE and cost under time-based and condition-based maintenance for every scenario.

    The results depend only on the scenario assumptions; no model is involved. Writes ``impact_report`` as JSON,
    where each record also includes the assumptions used.
    """
    report = oee.impact_report(read_table(spark, data_dir, "scenarios"))
    return write_report(
        report, join_path(resolve_output_folder(spark, output_dir), "impact_report")
    ).drop("assumptions")


def oee_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare availability, performance, quality and overall OEE between the two maintenance strategies."""
    return oee.oee_bridge(oee.oee_impact(read_table(spark, data_dir, "scenarios")))


def oee_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of each scenario's savings and OEE gain by varying each assumption by +/-10%."""
    return oee.oee_sensitivity(read_table(spark, data_dir, "scenarios"))


def savings_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the planned savings and OEE of all lines by plant and month, with subtotals."""
    return business_cases.savings_rollup(
        *read_tables(spark, data_dir, "scenarios", "shop_lines")
    )


def best_scenario_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the scenario with the highest condition-based OEE per line and month, and compare it with the baseline."""
    return business_cases.select_best_scenarios(
        read_table(spark, data_dir, "scenarios")
    )


def observed_oee_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each line's monthly business case using the failures, stoppages and scrap logged by operators."""
    return business_cases.observed_oee(
        *read_tables(spark, data_dir, "scenarios", "tool_changes", "cutting_jobs")
    )


def tbm_interval_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest fixed tool-change intervals on observed lifetimes, and flag the one with the least downtime per cycle."""
    return backtests.interval_backtest(read_table(spark, data_dir, "telemetry"))


def censored_interval_backtest(
    spark: SparkSession, data_dir: str, intervals: Sequence[int] = backtests.INTERVALS
) -> DataFrame:
    """Backtest fixed tool-change intervals, including censored (running or withdrawn) tools.

    Using only failed tools would underestimate tool life.
    """
    return backtests.censored_interval_backtest(
        read_table(spark, data_dir, "telemetry"), intervals
    )


def maintenance_policy_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune four tool-change policies on the training units, and compare them on the same held-out units.

    Writes every setting's training downtime rate to ``policy_candidates``, each held-out unit's stop cycle and
    outcome under the best settings to ``policy_outcomes``, and the comparison to ``policy_report`` as JSON.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    telemetry, model_leaves = read_tables(spark, data_dir, "telemetry", "model_leaves")
    outcomes = policies.replay_policies(
        score_rul(telemetry, stored_rul_model(model_leaves))
    )
    outcomes = materialize(
        outcomes.join(assign_holdout_split(telemetry).select(S.UNIT, "side"), S.UNIT)
    )
    train, test = (
        outcomes.filter(F.col("side") == split).drop("side") for split in (TRAIN, TEST)
    )

    train_rates = policies.aggregate_policy_outcomes(train).select(
        *policies.RULE_KEY, F.col("hours_per_1000_cycles").alias("train_rate")
    )
    train_rates = materialize(train_rates)
    best_settings = F.broadcast(policies.select_best_settings(train_rates))
    test_outcomes = test.join(best_settings, list(policies.RULE_KEY), "left_semi")
    comparison = best_settings.join(
        policies.aggregate_policy_outcomes(test_outcomes), list(policies.RULE_KEY)
    )
    with TransactionalWriter(spark) as writer:
        writer.table(train_rates, join_path(output_folder, "policy_candidates"))
        writer.table(test_outcomes, join_path(output_folder, "policy_outcomes"))
        read_report = writer.report(
            comparison.coalesce(1), join_path(output_folder, "policy_report")
        )
    return read_report()


def machine_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each machine's actual daily cutting hours with the availability assumed in the plan."""
    feed, jobs, scenarios = read_tables(
        spark, data_dir, "sensor_feed", "cutting_jobs", "scenarios"
    )
    machine_days = sessions.aggregate_machine_days(
        sessions.build_cutting_sessions(feed, jobs)
    )
    return business_cases.observed_availability(machine_days, jobs, scenarios)


def cbm_alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest alert thresholds on logged RUL predictions: failures caught and missed, cycles wasted, hours saved."""
    return backtests.alert_backtest(read_table(spark, data_dir, "rul_predictions"))


def model_driven_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate savings per RUL model version and plant, using the measured miss rate instead of the assumed one."""
    predictions, scenarios, lines = read_tables(
        spark, data_dir, "rul_predictions", "scenarios", "shop_lines"
    )
    return business_cases.model_driven_savings(
        backtests.miss_rates(predictions), scenarios, lines
    )
