"""Skew-resistant joins between readings and per-unit or per-group aggregates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.operators.cleaning import deduplicate, deduplicate_without_sampling
from wearline.operators.partitions import repartition_by_key
from wearline.operators.segments import plan_unit_segments

FIRST_CYCLE = "first_cycle"
LAST_CYCLE = "last_cycle"

# Readings are salted by cycle bucket. A typical tool life fits in one bucket, so only the aggregates of
# long runs are replicated. The number of salts is prime, so that a regular logging stride uses them all.
CYCLE_BUCKET_BITS = 12
NUM_SALTS = 4093

MAX_BROADCAST_ROWS = 1_000_000

# Enough ranges to separate a few long-running or late-arriving units from the block of newest ids.
MAX_RANGES = 8


def aggregate_by_unit(readings: DataFrame, **aggs: Column) -> DataFrame:
    """Return one row per unit with its first and last cycle and the given aggregates."""
    aggs = {FIRST_CYCLE: F.min(S.CYCLE), LAST_CYCLE: F.max(S.CYCLE), **aggs}
    return readings.groupBy(S.UNIT).agg(
        *[agg.alias(name) for name, agg in aggs.items()]
    )


def join_unit_aggregates(readings: DataFrame, unit_aggregates: DataFrame) -> DataFrame:
    """Inner-join per-unit aggregates onto readings, dropping the readings of unmatched units.

    ``unit_aggregates`` is :func:`aggregate_by_unit` of these readings, optionally filtered or with extra columns.
    It grows with the fleet, so Spark broadcasts it only below the size threshold. Above that, salting spreads long
    runs over many tasks; adaptive query execution alone cannot split a skewed join whose other side is an aggregate.
    """
    return (
        _add_salt(readings)
        .join(_replicate_across_salts(unit_aggregates), [S.UNIT, "_salt"])
        .drop("_salt")
    )


def with_unit_min_max(readings: DataFrame, **min_max_aggs: Column) -> DataFrame:
    """Deduplicate readings and add each unit's first and last cycle and the given min/max aggregates.

    Duplicates do not affect a min or max, so these are computed on the raw input. Deduplication and the join share
    one shuffle, unless a hot reading key requires deduplicating first.
    """
    segments = plan_unit_segments(readings)
    salted = _add_salt(deduplicate(readings) if segments.has_hot_key else readings)
    deduplicated = deduplicate_without_sampling(
        repartition_by_key(salted, segments.n_rows, [S.UNIT, "_salt"]),
        [*S.READING_KEY, "_salt"],
    )
    return deduplicated.join(
        _replicate_across_salts(aggregate_by_unit(readings, **min_max_aggs)),
        [S.UNIT, "_salt"],
    ).drop("_salt")


def filter_units(readings: DataFrame, units: DataFrame, keep: bool = True) -> DataFrame:
    """Keep all rows of the listed units or, with ``keep=False``, all rows of the other units."""
    unit_ids = units.select(S.UNIT).distinct()
    how = "left_semi" if keep else "left_anti"
    if _is_broadcastable(unit_ids):
        return readings.join(F.broadcast(unit_ids), S.UNIT, how).select(
            *readings.columns
        )
    return join_unit_aggregates(
        readings, aggregate_by_unit(readings).join(unit_ids, S.UNIT, how)
    ).select(*readings.columns)


def semi_join_filter(
    filter_keys: DataFrame, columns: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transformation that keeps the rows matching any row of ``filter_keys`` on ``columns``.

    The columns are ids or times, and matching is null-safe. A small key set is collected once and broadcast, and
    is also turned into a range predicate, which lets a scan skip most of a table clustered by those columns.
    Larger key sets fall back to a shuffle join.
    """
    keys = filter_keys.select(*columns).distinct()
    join_key = F.struct(*columns)
    lookup, range_filter = keys.select(join_key.alias("_wanted")), F.lit(True)
    collected_keys = keys.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if collected_keys.num_rows <= MAX_BROADCAST_ROWS:
        lookup = F.broadcast(
            keys.sparkSession.createDataFrame(collected_keys, keys.schema).select(
                join_key.alias("_wanted")
            )
        )
        range_filter = reduce(
            and_, [_range_predicate(name, collected_keys[name]) for name in columns]
        )
    return lambda df: df.filter(range_filter).join(
        lookup, join_key == F.col("_wanted"), "left_semi"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows.

    This triggers a count, so ``df`` should be narrow and cheap to compute. Larger tables fall back to a shuffle join.
    """
    return F.broadcast(df) if _is_broadcastable(df) else df


def _is_broadcastable(df: DataFrame) -> bool:
    return df.count() <= MAX_BROADCAST_ROWS


def _range_predicate(name: str, values: pa.ChunkedArray) -> Column:
    """Build a predicate that covers all ``values`` with at most ``MAX_RANGES`` ranges, split at the widest gaps."""
    distinct_values = np.unique(values.drop_null().to_numpy())
    gap_indices = np.sort(np.argsort(np.diff(distinct_values))[-(MAX_RANGES - 1) :])
    # Spark implicitly casts the quoted bounds to the column's type.
    ranges = [
        f"`{name}` BETWEEN '{chunk[0]}' AND '{chunk[-1]}'"
        for chunk in np.split(distinct_values, gap_indices + 1)
        if chunk.size
    ]
    return F.expr(
        " OR ".join([*ranges, f"`{name}` IS NULL" if values.null_count else "false"])
    )


def _add_salt(readings: DataFrame) -> DataFrame:
    return readings.withColumn("_salt", F.pmod(_cycle_bucket(S.CYCLE), NUM_SALTS))


def _replicate_across_salts(unit_aggregates: DataFrame) -> DataFrame:
    first = _cycle_bucket(FIRST_CYCLE)
    last = _cycle_bucket(LAST_CYCLE)
    buckets = F.sequence(first, F.least(last, first + (NUM_SALTS - 1)))
    return unit_aggregates.withColumn("_salt", F.explode(buckets)).withColumn(
        "_salt", F.pmod("_salt", NUM_SALTS)
    )


def _cycle_bucket(cycle: str) -> Column:
    return F.shiftright(cycle, CYCLE_BUCKET_BITS)
