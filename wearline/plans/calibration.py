"""Calibrate model constants on the fleet's run-to-failure data to replace the nominal values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.operators import calibration
from wearline.sources.readers import read_table


def wear_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the five constants of the three-stage wear curve, and compare the error with the nominal curve's."""
    return calibration.fit_wear_curve(read_table(spark, data_dir, "telemetry"))


def unit_wear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit break-in, steady and runaway wear coefficients for each failed tool, so that tools can be compared."""
    return calibration.fit_unit_wear(read_table(spark, data_dir, "telemetry"))


def sensor_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit vibration, kurtosis, temperature and acoustic emission as power-law functions of wear."""
    return calibration.fit_sensor_responses(read_table(spark, data_dir, "telemetry"))


def taylor_constants_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the four constants of the extended Taylor tool-life equation to observed tool lifetimes."""
    return calibration.fit_taylor_constants(read_table(spark, data_dir, "telemetry"))
