"""Numeric column helpers that consistently propagate nulls."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences below this are treated as floating-point error.
TOLERANCE = 1e-9


def as_column(value: Column | str) -> Column:
    """Return a ``Column``, given either a column or a column name."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def clip_lower(value: Column, lower: float) -> Column:
    """Clip a value to a minimum of ``lower``. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < lower, lower).otherwise(value)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip a value to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def round_for_comparison(value: Column | str) -> Column:
    """Round to nine decimal places so that floating-point error does not affect rankings or threshold checks."""
    return F.rint(as_column(value) * 1e9) / 1e9


def bin_start(value: Column | str, width: int) -> Column:
    """Return the inclusive lower bound of the fixed-width bin that contains the value."""
    return F.try_multiply(F.floor(finite_or_null(value) / width), F.lit(width))


def softmax(margins: Column, size: int) -> Column:
    """Convert an array of ``size`` margins to probabilities that sum to 1. Large margins do not overflow."""
    exponentials = [F.exp(margins[i] - F.array_max(margins)) for i in range(size)]
    return F.array(*[exponential / sum(exponentials) for exponential in exponentials])
