"""Sensor fault detection based on residuals against the physical model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.functions.numeric import finite_or_null, round_for_comparison
from wearline.functions.physics import (
    SENSOR_NOISE,
    expected_sensors,
    labelled_life_fraction,
)
from wearline.operators.quantiles import quantile, rank_values


def compute_sensor_residuals(
    assembled_df: DataFrame, keep: Sequence[str] = S.READING_KEY
) -> DataFrame:
    """Return the observed value, expected value, residual and z-score per assembled reading and indirect sensor.

    ``z`` is the residual in standard deviations of a healthy sensor's noise. ``keep`` lists the passthrough columns.
    """
    sensor_structs = [
        F.struct(
            F.lit(sensor).alias("sensor"),
            F.col(sensor).alias("observed"),
            expected.alias("expected"),
            F.lit(SENSOR_NOISE[sensor]).alias("noise"),
        )
        for sensor, expected in expected_sensors(F.col("life_fraction")).items()
    ]
    return (
        assembled_df.withColumn("life_fraction", labelled_life_fraction())
        .select(*keep, F.inline(F.array(*sensor_structs)))
        .withColumn("expected", finite_or_null("expected"))
        .withColumn("residual", F.col("observed") - F.col("expected"))
        .withColumn("z", F.col("residual") / F.col("noise"))
        .drop("noise")
    )


def detect_sensor_faults(
    assembled_df: DataFrame, z_threshold: float = 3.0, max_outlier_rate: float = 0.1
) -> DataFrame:
    """Compute the exact median z-score and outlier count per machine and sensor, and flag high outlier rates.

    A median far from 0 indicates a sensor offset, while many outliers with a median near 0 indicate an erratic sensor.
    """
    residuals = compute_sensor_residuals(
        assembled_df.filter(F.isnotnull("machine_id")), keep=["machine_id", S.UNIT]
    )
    z_scores = residuals.select("machine_id", "sensor", S.UNIT, "z").filter(
        F.isnotnull("z")
    )
    return (
        rank_values(z_scores, ["machine_id", "sensor"], "z")
        .groupBy("machine_id", "sensor")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(S.UNIT).alias("n_units"),
            quantile("z", 0.5).alias("median_z"),
            F.count_if(round_for_comparison(F.abs("z")) > z_threshold).alias(
                "outliers"
            ),
        )
        .withColumn("suspect", F.col("outliers") / F.col("n_rows") > max_outlier_rate)
    )
