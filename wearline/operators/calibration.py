"""Calibrate the constants of the physical models against fleet telemetry."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.functions import physics
from wearline.functions.numeric import TOLERANCE, finite_or_null, is_finite
from wearline.operators.cleaning import clean_readings, deduplicate
from wearline.operators.least_squares import (
    fit_linear_model,
    summarise_scatter,
    fit_linear_model_per_unit,
)

# Physically plausible search bounds for the shape parameters.
BREAK_IN_RATE_BOUNDS = (1.0, 20.0)
RUNAWAY_POWER_BOUNDS = (2.0, 20.0)
RESPONSE_EXPONENT_BOUNDS = (0.5, 3.0)


def fit_wear_curve(telemetry: DataFrame) -> DataFrame:
    """Fit the five wear-curve constants to all run-to-failure data and return them as a single row.

    ``nominal_rmse`` and ``rmse`` are computed over every reading, using the nominal and fitted constants respectively.
    """
    points = _wear_by_life_fraction(telemetry)
    life_fraction = F.col("life_fraction")
    wear = F.col(S.WEAR)
    scatter_summaries = summarise_scatter(
        points.select(
            F.lit(S.WEAR).alias("curve"), life_fraction.alias("x"), wear.alias("y")
        )
    )
    nominal = fitted = physics.NOMINAL_WEAR
    if scatter_summaries:
        (rate, power), (break_in, steady, runaway) = scatter_summaries[S.WEAR].fit(
            lambda p, rate, power: [-np.expm1(-rate * p), p, p**power],
            [BREAK_IN_RATE_BOUNDS, RUNAWAY_POWER_BOUNDS],
        )
        fitted = physics.WearCurve(break_in, rate, steady, runaway, power)
    error_metrics = points.agg(
        F.count("*").alias("n_rows"),
        _rms(wear - physics.expected_wear(life_fraction, nominal)).alias(
            "nominal_rmse"
        ),
        _rms(wear - physics.expected_wear(life_fraction, fitted)).alias("fitted_rmse"),
    )
    # Fall back to the nominal constants: if the data follows them exactly, the search can only approximate them.
    is_improvement = F.col("fitted_rmse") < F.col("nominal_rmse")
    constants = [
        F.when(is_improvement, value)
        .when(~is_improvement, getattr(nominal, name))
        .alias(name)
        for name, value in dataclasses.asdict(fitted).items()
    ]
    return error_metrics.select(
        "n_rows",
        *constants,
        "nominal_rmse",
        F.least("nominal_rmse", "fitted_rmse").alias("rmse"),
    )


def fit_unit_wear(telemetry: DataFrame, min_rows: int = 20) -> DataFrame:
    """Fit break-in, steady and runaway wear coefficients for each failed unit with at least ``min_rows`` readings."""
    stages = physics.wear_stages(F.col("life_fraction"))
    fits = fit_linear_model_per_unit(
        _wear_by_life_fraction(telemetry), stages, F.col(S.WEAR)
    )
    return fits.filter(F.col("n_rows") >= min_rows)


def fit_sensor_responses(
    telemetry: DataFrame,
    sensors: Sequence[str] = (S.VIBRATION, S.KURTOSIS, S.TEMPERATURE, S.ACOUSTIC),
) -> DataFrame:
    """Fit the power law ``intercept + gain * wear^exponent`` for each sensor and report its exact RMSE."""
    wear = F.col(S.WEAR)
    readings = clean_readings(
        telemetry.select(*S.READING_KEY, S.WEAR, *sensors)
    ).filter(wear >= 0)
    points = readings.unpivot(wear.alias("x"), list(sensors), "curve", "y").filter(
        F.isnotnull("y")
    )
    scatter_summaries = summarise_scatter(points)

    def fit_sensor(sensor: str) -> Column:
        params = dict.fromkeys(
            ["intercept", "gain", "exponent"], F.lit(None).cast("double")
        )
        if sensor in scatter_summaries:
            shape_params, coefficients = scatter_summaries[sensor].fit(
                lambda x, power: [np.ones_like(x), x**power], [RESPONSE_EXPONENT_BOUNDS]
            )
            params = dict(zip(params, map(F.lit, [*coefficients, *shape_params])))
        predicted = params["intercept"] + params["gain"] * F.pow(
            wear, params["exponent"]
        )
        return F.struct(
            F.lit(sensor).alias("sensor"),
            F.count(sensor).alias("n_rows"),
            *[value.alias(name) for name, value in params.items()],
            _rms(F.col(sensor) - predicted).alias("rmse"),
        )

    return readings.agg(F.array(*map(fit_sensor, sensors)).alias("results")).select(
        F.inline("results")
    )


def fit_taylor_constants(telemetry: DataFrame) -> DataFrame:
    """Fit the extended Taylor equation by regressing log life across units and return its constants as a single row."""
    life_minutes = physics.MINUTES_PER_CYCLE * F.max(F.try_add(S.CYCLE, S.RUL))
    condition_cols = (S.SPEED, S.FEED, S.DEPTH)
    # The logarithm of a non-positive value is null, so dropna() excludes that unit.
    log_values = (
        telemetry.groupBy(S.UNIT)
        .agg(
            F.log(life_minutes).alias("life"),
            *[
                F.log(F.max(finite_or_null(name))).alias(name)
                for name in condition_cols
            ],
        )
        .dropna()
    )
    fit = fit_linear_model(
        log_values,
        [],
        {name: -F.col(name) for name in condition_cols},
        F.col("life"),
        intercept=True,
    )
    speed_coefficient = F.when(F.abs(S.SPEED) > TOLERANCE, F.col(S.SPEED))
    return fit.select(
        F.col("n_rows").alias("n_units"),
        F.exp(F.col("intercept") / speed_coefficient).alias("taylor_c"),
        (1 / speed_coefficient).alias("taylor_n"),
        (F.col(S.FEED) / speed_coefficient).alias("feed_exponent"),
        (F.col(S.DEPTH) / speed_coefficient).alias("depth_exponent"),
        F.when(speed_coefficient.isNotNull(), F.col("rmse")).alias("rmse_log"),
    )


def _wear_by_life_fraction(telemetry: DataFrame) -> DataFrame:
    """Return the wear and ``life_fraction`` of each distinct run-to-failure reading."""
    is_valid = is_finite(S.WEAR) & (F.col(S.CYCLE) >= 1) & (F.col(S.RUL) >= 0)
    readings = deduplicate(
        telemetry.select(*S.READING_KEY, S.RUL, S.WEAR).filter(is_valid)
    )
    return readings.withColumn("life_fraction", physics.labelled_life_fraction())


def _rms(residual: Column) -> Column:
    return F.sqrt(F.avg(residual * residual))
