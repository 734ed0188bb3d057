"""Health index scoring, warning lead time and degradation analysis for archived telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.operators import health
from wearline.sources.folders import join_path, resolve_output_folder
from wearline.sources.readers import read_table
from wearline.sources.writers import write_table


def health_index_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each reading's health index (100 is best, 0 is worst) and health band. Writes ``health``."""
    scores = health.health_scores(read_table(spark, data_dir, "telemetry"))
    return write_table(
        scores, join_path(resolve_output_folder(spark, output_dir), "health")
    )


def causal_health_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the health index from each unit's running min and max, to backtest alerts without look-ahead bias."""
    return health.causal_health_scores(read_table(spark, data_dir, "telemetry"))


def first_unit_trajectory(
    spark: SparkSession, data_dir: str, unit_id: int | None = None
) -> DataFrame:
    """Return one unit's readings and health index in cycle order. Defaults to the lowest unit ID."""
    return health.unit_trajectory(read_table(spark, data_dir, "telemetry"), unit_id)


def first_critical_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's first cycle in the critical health band and the resulting lead time in cycles."""
    return health.critical_lead_times(read_table(spark, data_dir, "telemetry"))


def health_band_vs_wear_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate health bands and labelled wear states, with the mean remaining useful life of each pair."""
    return health.band_vs_state(read_table(spark, data_dir, "telemetry"))


def fleet_degradation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wear, sensor values and health index across all failed units, binned by fraction of life elapsed."""
    return health.degradation_curve(read_table(spark, data_dir, "telemetry"))
