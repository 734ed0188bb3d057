"""Data profiling and data quality checks to run before model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline import schemas as S
from wearline.operators import profiling
from wearline.operators.assembly import assemble_telemetry
from wearline.operators.cleaning import clean_readings
from wearline.operators.features import engineer_features
from wearline.plans.ingest import LIVE_TABLES
from wearline.sources.readers import read_table, read_tables


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sizes of the raw telemetry and feature tables, and list the engineered feature columns."""
    telemetry = read_table(spark, data_dir, "telemetry")
    # The feature table has one row per distinct reading, so it can be sized without computing any features.
    features_summary = profiling.table_summary(
        clean_readings(telemetry), "features", S.ENGINEERED_FEATURES
    )
    return profiling.table_summary(telemetry, "telemetry").unionByName(features_summary)


def state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the wear states and the label encoding used for training."""
    return profiling.state_counts(read_table(spark, data_dir, "telemetry"))


def signal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact fleet-wide summary statistics for vibration, temperature, wear and remaining useful life (RUL)."""
    return profiling.signal_profile(read_table(spark, data_dir, "telemetry"))


def approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per sensor and wear state, as a cheap way to refresh alarm thresholds."""
    return profiling.approx_signal_quantiles(read_table(spark, data_dir, "telemetry"))


def unit_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived units and flag those with a complete, gap-free run to failure suitable for training."""
    return profiling.unit_inventory(read_table(spark, data_dir, "telemetry"))


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model feature's correlation with RUL and wear. A value near 1 indicates target leakage."""
    return profiling.target_correlations(
        engineer_features(read_table(spark, data_dir, "telemetry"))
    )


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, superseded, late, incomplete and invalid gateway messages per day."""
    return profiling.feed_quality(read_table(spark, data_dir, "sensor_feed"))


def approx_active_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active tools and cutting cycles per plant and week, with totals."""
    return profiling.approx_active_units(
        *read_tables(spark, data_dir, "sensor_feed", "cutting_jobs", "shop_lines")
    )


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units whose stored RUL or wear-state labels are inconsistent with their readings, before training."""
    return profiling.label_audit(read_table(spark, data_dir, "telemetry"))


def live_signal_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in cutting conditions and sensor values between live telemetry and the training archive."""
    telemetry, *live_dfs = read_tables(spark, data_dir, "telemetry", *LIVE_TABLES)
    return profiling.signal_drift(
        clean_readings(telemetry), assemble_telemetry(*live_dfs)
    )
