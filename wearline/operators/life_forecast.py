"""Forecast remaining useful life by finding the total life for which the wear curve best fits a tool's readings.

Life is parameterised by the life fraction, the last cycle divided by the total life. A unit's mean squared error is a
very smooth function of that fraction, so interpolating it at a few Chebyshev nodes is accurate to machine precision
(Trefethen, 2013). The node values are plain averages, which Spark computes by partial aggregation for runs of any
length. The minimisation then works on one row per unit, and a second pass computes the error of the fitted life.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from numpy.polynomial import chebyshev
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.functions.numeric import clip
from wearline.functions.physics import NOMINAL_WEAR, WearCurve, expected_wear
from wearline.operators.assembly import MESSAGE_RECENCY_COLS, has_reading_key
from wearline.operators.cleaning import (
    SENSOR_FLOORS,
    clip_to_sensor_floors,
    get_latest_per_key,
)
from wearline.operators.joins import (
    FIRST_CYCLE,
    LAST_CYCLE,
    join_unit_aggregates,
    aggregate_by_unit,
)
from wearline.sources.folders import materialize

# Pickle this module by value, so executors can run the UDF without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Upper bound on the fitted life, as a multiple of the cycles completed so far.
DEFAULT_HORIZON = 1000.0

# Nodes at which the error is evaluated, and the grid on which its derivative is checked, both on [-1, 1].
_CHEBYSHEV_NODES = chebyshev.chebpts2(32)
_SEARCH_GRID = chebyshev.chebpts2(256)


def forecast_tool_life(
    feed: DataFrame,
    tool_changes: DataFrame,
    curve: WearCurve = NOMINAL_WEAR,
    horizon: float = DEFAULT_HORIZON,
) -> DataFrame:
    """Estimate ``life_cycles`` and the remaining life of each unit that has readings and no tool change.

    A reading is valid if it has a wear value and a cycle of at least 1; ``n_rows`` counts those. The life lies between
    ``last_cycle`` and ``horizon * last_cycle``. It, ``predicted_rul`` and ``rmse`` are null without valid readings.
    """
    messages = feed.filter(has_reading_key()).select(
        *S.READING_KEY, *MESSAGE_RECENCY_COLS, S.WEAR
    )
    active_units = materialize(
        aggregate_by_unit(messages).join(
            tool_changes.select(S.UNIT).distinct(), S.UNIT, "left_anti"
        )
    )
    readings = clip_to_sensor_floors(
        get_latest_per_key(messages, S.READING_KEY, MESSAGE_RECENCY_COLS),
        {S.WEAR: SENSOR_FLOORS[S.WEAR]},
    )
    valid_readings = materialize(
        readings.filter((F.col(S.CYCLE) >= 1) & F.isnotnull(S.WEAR)).select(
            *S.READING_KEY, S.WEAR
        )
    )

    def mean_squared_error(life: Column) -> Column:
        return F.avg(
            F.pow(F.col(S.WEAR) - expected_wear(F.col(S.CYCLE) / life, curve), 2)
        )

    def to_life_cycles(x: Column) -> Column:
        life_fraction = ((1 + x) + (1 - x) / horizon) / 2
        return F.col(LAST_CYCLE) * clip(1 / life_fraction, 1.0, horizon)

    @F.arrow_udf("double")
    def argmin_udf(errors: pa.Array) -> pa.Array:
        return pa.array(
            argmin_of_interpolants(
                errors.flatten().to_numpy().reshape(-1, len(_CHEBYSHEV_NODES))
            )
        )

    errors = F.array(
        *[
            mean_squared_error(to_life_cycles(F.lit(node)))
            for node in _CHEBYSHEV_NODES.tolist()
        ]
    )
    unit_errors = (
        join_unit_aggregates(valid_readings, active_units)
        .groupBy(S.UNIT, FIRST_CYCLE, LAST_CYCLE)
        .agg(errors.alias("errors"))
    )
    life_estimates = materialize(
        unit_errors.withColumn(
            "life_cycles", to_life_cycles(argmin_udf("errors"))
        ).drop("errors")
    )
    fits = (
        join_unit_aggregates(valid_readings, life_estimates)
        .groupBy(S.UNIT, "life_cycles")
        .agg(
            F.count("*").alias("n_rows"),
            F.sqrt(mean_squared_error(F.col("life_cycles"))).alias("rmse"),
        )
    )
    return active_units.join(fits, S.UNIT, "left").select(
        S.UNIT,
        LAST_CYCLE,
        F.zeroifnull("n_rows").alias("n_rows"),
        "life_cycles",
        (F.col("life_cycles") - F.col(LAST_CYCLE)).alias("predicted_rul"),
        "rmse",
    )


def argmin_of_interpolants(values: np.ndarray) -> np.ndarray:
    """Return the argmin on [-1, 1] of each polynomial, given a row of its values at the Chebyshev nodes.

    Both endpoints and all interior local minima are compared, so the result is the global minimum.
    """
    # Scaling does not affect the argmin. A row whose squared errors overflowed is treated as constant.
    values = np.where(np.isfinite(values).all(axis=1, keepdims=True), values, 0)
    values = values / np.maximum(
        np.abs(values).max(axis=1, keepdims=True), np.finfo(float).tiny
    )
    coefs = np.linalg.solve(
        chebyshev.chebvander(_CHEBYSHEV_NODES, len(_CHEBYSHEV_NODES) - 1), values.T
    )
    deriv_coefs = chebyshev.chebder(coefs)
    is_decreasing = (
        deriv_coefs.T @ chebyshev.chebvander(_SEARCH_GRID, len(deriv_coefs) - 1).T < 0
    )
    rows, intervals = np.nonzero(is_decreasing[:, :-1] & ~is_decreasing[:, 1:])
    low = _SEARCH_GRID[intervals]
    high = _SEARCH_GRID[intervals + 1]
    deriv_coefs = deriv_coefs[:, rows]
    for _ in range(50):
        mid = (low + high) / 2
        is_decreasing_at_mid = chebyshev.chebval(mid, deriv_coefs, tensor=False) < 0
        low = np.where(is_decreasing_at_mid, mid, low)
        high = np.where(is_decreasing_at_mid, high, mid)

    all_rows = np.arange(len(values))
    rows = np.concatenate([all_rows, all_rows, rows])
    candidates = np.concatenate([np.ones(len(values)), -np.ones(len(values)), low])
    sort_order = np.lexsort(
        (chebyshev.chebval(candidates, coefs[:, rows], tensor=False), rows)
    )
    return candidates[sort_order][np.searchsorted(rows[sort_order], all_rows)]
