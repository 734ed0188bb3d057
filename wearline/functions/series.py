"""Differences and rolling statistics over an ordered window. Window frames are measured in rows, not cycles."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def difference(column: str, history: WindowSpec) -> Column:
    """Compute the change from the previous row; 0 if either value is null."""
    return F.coalesce(F.col(column) - F.lag(column).over(history), F.lit(0.0))


def second_difference(column: str, history: WindowSpec) -> Column:
    """Compute the second-order :func:`difference` in a single pass over the window."""
    previous_diff = F.coalesce(
        F.lag(column).over(history) - F.lag(column, 2).over(history), F.lit(0.0)
    )
    return difference(column, history) - previous_diff


def rolling_mean(column: str, history: WindowSpec, window_size: int) -> Column:
    """Compute the mean over the last ``window_size`` rows; null if all values are null."""
    return F.avg(column).over(history.rowsBetween(1 - window_size, 0))


def rolling_std(column: str, history: WindowSpec, window_size: int) -> Column:
    """Compute the sample standard deviation over the last ``window_size`` rows; 0 if fewer than two are non-null."""
    return F.coalesce(
        F.stddev_samp(column).over(history.rowsBetween(1 - window_size, 0)), F.lit(0.0)
    )


def snr_db(mean: Column, stddev: Column) -> Column:
    """Compute the signal-to-noise ratio in decibels; null if ``mean`` or ``stddev`` is 0 or null."""
    return 20 * F.log10(F.try_divide(F.abs(mean), stddev))
