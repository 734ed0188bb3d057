"""Jobs that compare tool life, wear and sensor readings with physics-based machining models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline import schemas as S
from wearline.operators import sensors, wear
from wearline.operators.assembly import assemble_readings
from wearline.operators.life_forecast import forecast_tool_life
from wearline.plans.ingest import LIVE_TABLES
from wearline.sources.readers import read_table, read_tables


def tool_life_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cutting job's speed, tool life (extended Taylor equation) and planned cycles."""
    plan = wear.compute_tool_life_plan(read_table(spark, data_dir, "cutting_jobs"))
    return plan.select(S.UNIT, S.SPEED, "tool_life_min", "planned_cycles")


def planned_vs_actual_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned cycles with the actual life of failed tools, by plant and product."""
    return wear.compare_planned_and_actual_life(
        *read_tables(spark, data_dir, *LIVE_TABLES, "shop_lines")
    )


def tool_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve per cutting speed band, treating tools that have not failed as right-censored."""
    return wear.compute_survival_curve(read_table(spark, data_dir, "telemetry"))


def wear_curve_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the residual of each wear measurement against the three-stage wear curve at the same life fraction."""
    return wear.compute_wear_curve_residuals(read_table(spark, data_dir, "telemetry"))


def wear_curve_life_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each running tool's remaining life by fitting the wear curve to its wear history.

    Requires neither a trained model nor historical failures, so it works for a new fleet from day one.
    """
    return forecast_tool_life(
        *read_tables(spark, data_dir, "sensor_feed", "tool_changes")
    )


def wear_state_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each tool's consecutive readings into wear-state episodes, to show dwell times and flapping at thresholds."""
    return wear.build_wear_state_episodes(read_table(spark, data_dir, "telemetry"))


def failure_stage_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each tool's transition from steady to accelerating wear, and the cycles remaining at that point."""
    return wear.detect_failure_stage_onset(read_table(spark, data_dir, "telemetry"))


def cutting_efficiency_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the specific cutting energy of worn and healthy tools per cutting speed band."""
    return wear.compute_cutting_efficiency_by_state(
        read_table(spark, data_dir, "telemetry")
    )


def sensor_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each live sensor value with its expected value given wear, life fraction and job setup."""
    return sensors.compute_sensor_residuals(
        assemble_readings(*read_tables(spark, data_dir, *LIVE_TABLES))
    )


def sensor_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag machines with biased or noisy sensors, so they can be repaired before they skew results."""
    return sensors.detect_sensor_faults(
        assemble_readings(*read_tables(spark, data_dir, *LIVE_TABLES))
    )
