"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds every distinct value of a group in the memory of one task. This module ranks the values
with a distributed sort instead, so a quantile is an ordinary aggregate that interpolates between two of them::

    rank_values(df, ["sensor"], "z").groupBy("sensor").agg(quantile("z", 0.5), F.count("*"))
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.operators.segments import SegmentPlan
from wearline.sources.folders import materialize

_CUMULATIVE_COUNT_COL = "_values_so_far"
_GROUP_COUNT_COL = "_values_in_group"


def rank_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Add the counts that :func:`quantile` needs. All rows and columns are kept; null values are not ranked.

    For pre-aggregated input, ``weight`` names the column that holds the frequency of each row's value.
    """
    # The row ID breaks ties, so a long run of equal values can also be split. Materializing makes the ID stable.
    materialized_df = materialize(
        df.withColumn("_row", F.monotonically_increasing_id())
    )
    frequency = F.when(
        F.isnotnull(value_col), F.col(weight) if weight else 1
    ).otherwise(0)
    segment_plan = SegmentPlan.plan(materialized_df, group_cols, [value_col, "_row"])
    ranked_df = segment_plan.running_total(
        materialized_df, frequency, _CUMULATIVE_COUNT_COL, _GROUP_COUNT_COL
    )
    return segment_plan.finish(ranked_df).drop("_row")


def quantile(value_col: str, q: float) -> Column:
    """Aggregate :func:`rank_values` output to the value at position ``q * (n - 1)``, using linear interpolation."""

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col(_CUMULATIVE_COUNT_COL) > position, F.col(value_col)))

    position = q * (F.col(_GROUP_COUNT_COL) - 1)
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
