"""Least-squares fits computed from aggregations, so that no group has to fit into a single task."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.operators.joins import join_unit_aggregates, aggregate_by_unit
from wearline.sources.folders import materialize

# A term is treated as collinear if the other terms leave less than this fraction of its mean square unexplained.
RANK_TOLERANCE = 1e-13

# Curve fits bin x on a log scale, in steps of 0.4%. Magnitudes beyond e^45 are clipped to the outermost bins,
# which limits a curve to 23,041 bins.
BINS_PER_LOG_UNIT = 256
LOG_RANGE = 45

Basis = Callable[..., Sequence[np.ndarray]]


def fit_linear_model(
    df: DataFrame,
    group_cols: Sequence[str],
    terms: Mapping[str, Column],
    target: Column,
    *,
    intercept: bool = False,
) -> DataFrame:
    """Regress ``target`` on ``terms`` per group, returning ``n_rows``, ``rmse`` and a coefficient named after each term.

    ``intercept=True`` adds an ``intercept`` column. All results except ``n_rows`` are null if the fit is rank
    deficient. The normal equations are solved with column expressions, which suits a small number of terms.
    """
    output_cols = [*group_cols, "n_rows", *terms, "rmse", *["intercept"] * intercept]
    return _solve_normal_equations(df, group_cols, terms, target, intercept).select(
        *output_cols
    )


def fit_linear_model_per_unit(
    readings: DataFrame, terms: Mapping[str, Column], target: Column
) -> DataFrame:
    """Like :func:`fit_linear_model` grouped by unit, but numerically stable for nearly collinear terms.

    The normal equations lose half the significant digits. The first pass therefore only projects each term onto the
    earlier ones, and the second fits on the residual terms, which are nearly orthogonal.
    """
    names = list(terms)
    pairs = list(itertools.combinations(range(len(names)), 2))
    projections = {
        f"share{k}_{j}": F.zeroifnull(F.try_divide(f"m{k}_{j}", f"m{k}_{k}"))
        for k, j in pairs
    }
    mean_squares = {f"size{k}": F.col(f"square{k}") for k in range(len(names))}
    first_pass = _solve_normal_equations(readings, [S.UNIT], terms, target).withColumns(
        projections | mean_squares
    )
    first_pass = materialize(
        first_pass.select(S.UNIT, *projections, *mean_squares).join(
            aggregate_by_unit(readings), S.UNIT
        )
    )

    residual_terms = []
    for j, term in enumerate(terms.values()):
        residual_terms.append(
            term
            - sum(
                F.col(f"share{k}_{j}") * residual
                for k, residual in enumerate(residual_terms)
            )
        )
    fit = _solve_normal_equations(
        join_unit_aggregates(readings, first_pass),
        [S.UNIT],
        dict(zip(names, residual_terms)),
        target,
    )
    fit = fit.join(first_pass, S.UNIT)
    for k, j in sorted(pairs, reverse=True):
        fit = fit.withColumn(
            names[k], F.col(names[k]) - F.col(f"share{k}_{j}") * F.col(names[j])
        )
    is_full_rank = reduce(
        and_,
        [
            F.col(f"m{k}_{k}") > RANK_TOLERANCE**2 * F.col(mean_square)
            for k, mean_square in enumerate(mean_squares)
        ],
    )
    return fit.select(
        S.UNIT,
        "n_rows",
        *[F.when(is_full_rank, F.col(name)).alias(name) for name in (*names, "rmse")],
    )


def _solve_normal_equations(
    df: DataFrame,
    group_cols: Sequence[str],
    terms: Mapping[str, Column],
    target: Column,
    intercept: bool = False,
) -> DataFrame:
    """Return the fit per group, with the moments after elimination (``m<i>_<j>``) and mean squares (``square<i>``)."""
    names, n_terms = list(terms), len(terms)
    inputs = [f"x{i}" for i in range(n_terms + 1)]
    pairs = list(itertools.combinations_with_replacement(range(n_terms + 1), 2))
    moment = F.covar_pop if intercept else lambda a, b: F.avg(F.col(a) * F.col(b))
    system = (
        df.select(
            *group_cols,
            *[
                value.alias(name)
                for name, value in zip(inputs, [*terms.values(), target])
            ],
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_rows"),
            *[F.avg(x).alias(f"mean{i}") for i, x in enumerate(inputs)],
            *[
                F.avg(F.col(x) * F.col(x)).alias(f"square{i}")
                for i, x in enumerate(inputs)
            ],
            *[moment(inputs[i], inputs[j]).alias(f"m{i}_{j}") for i, j in pairs],
        )
    )

    def entry(row: int, column: int) -> Column:
        return F.col(f"m{row}_{column}")

    def is_independent(i: int) -> Column:
        return entry(i, i) > RANK_TOLERANCE * F.col(f"square{i}")

    # Gaussian elimination leaves the mean squared residual in the last diagonal entry.
    for k in range(n_terms):
        reduced = {
            f"m{i}_{j}": entry(i, j)
            - F.try_divide(entry(k, i), entry(k, k)) * entry(k, j)
            for i, j in pairs
            if i > k
        }
        system = system.withColumns(reduced)
    is_full_rank = reduce(and_, map(is_independent, range(n_terms)))
    for k in reversed(range(n_terms)):
        explained = sum(entry(k, j) * F.col(names[j]) for j in range(k + 1, n_terms))
        system = system.withColumn(
            names[k],
            F.when(
                is_full_rank, F.try_divide(entry(k, n_terms) - explained, entry(k, k))
            ),
        )

    offset = F.col(f"mean{n_terms}") - sum(
        F.col(name) * F.col(f"mean{i}") for i, name in enumerate(names)
    )
    rmse = F.when(
        is_full_rank,
        F.when(is_independent(n_terms), F.sqrt(entry(n_terms, n_terms))).otherwise(0.0),
    )
    return system.withColumns({"rmse": rmse, "intercept": offset})


@dataclass(frozen=True)
class WeightedPoints:
    """Weighted points that summarise any number of (x, y) pairs for fitting a smooth curve."""

    x: np.ndarray
    y: np.ndarray
    weight: np.ndarray

    def fit(
        self, basis: Basis, bounds: Sequence[tuple[float, float]]
    ) -> tuple[list[float], list[float]]:
        """Return the ``(shape_params, coefs)`` for which the sum of ``coefs * basis(x, *shape_params)`` best fits y.

        The linear coefficients are solved directly, so only the shape parameters are searched: first a grid search
        over ``bounds``, then a pattern search that halves the step whenever no move reduces the error.
        """
        low, high = np.array(bounds, dtype=float).T
        step = (high - low) / 19
        grid = itertools.product(*np.linspace(low, high, 20).T)
        directions = np.array(list(itertools.product((0, -1, 1), repeat=len(bounds))))

        def error(shape_params: Sequence[float]) -> float:
            return self._solve(basis, shape_params)[1]

        best = np.array(min(grid, key=error))
        while step.max() > 1e-7:
            candidate = min(np.clip(best + directions * step, low, high), key=error)
            if error(candidate) < error(best) * (1 - 1e-12):
                best, step = candidate, step * 1.25
            else:
                step = step / 2
        return best.tolist(), self._solve(basis, best)[0].tolist()

    def _solve(
        self, basis: Basis, shape_params: Sequence[float]
    ) -> tuple[np.ndarray, float]:
        scale = np.sqrt(self.weight)
        design = np.column_stack(basis(self.x, *shape_params)) * scale[:, None]
        target = self.y * scale
        norms = np.maximum(np.linalg.norm(design, axis=0), np.finfo(float).tiny)
        coefs = np.linalg.lstsq(design / norms, target, rcond=None)[0] / norms
        return coefs, float(np.sum((design @ coefs - target) ** 2))


def summarise_scatter(points: DataFrame) -> dict[str, WeightedPoints]:
    """Reduce rows of ``curve``, ``x`` (non-negative) and ``y`` to one bounded-size :class:`WeightedPoints` per curve.

    Each narrow bin of x becomes two points that preserve the bin's count, means, variance of x and slope. Fitting
    these differs from fitting the raw rows only by the curvature within a bin.
    """
    log_x = F.least(F.greatest(F.log("x"), F.lit(-LOG_RANGE)), F.lit(LOG_RANGE))
    bins = (
        points.groupBy("curve", F.floor(log_x * BINS_PER_LOG_UNIT).alias("bin"))
        .agg(
            F.count("*").alias("n"),
            F.avg("x").alias("x"),
            F.avg("y").alias("y"),
            F.when(F.min("x") < F.max("x"), F.stddev_pop("x")).alias("dx"),
            F.covar_pop("x", "y").alias("covariance"),
        )
        .withColumn("dy", F.try_divide("covariance", "dx"))
        .fillna(0.0)
        .toArrow()
        .to_pandas()
    )
    return {
        curve: WeightedPoints(
            x=np.concatenate(
                [curve_bins.x - curve_bins.dx, curve_bins.x + curve_bins.dx]
            ).clip(min=0),
            y=np.concatenate(
                [curve_bins.y - curve_bins.dy, curve_bins.y + curve_bins.dy]
            ),
            weight=np.concatenate([curve_bins.n, curve_bins.n]) / 2,
        )
        for curve, curve_bins in bins.sort_values("bin").groupby("curve")
    }
