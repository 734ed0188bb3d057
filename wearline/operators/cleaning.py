"""Clean and deduplicate raw input rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.functions.numeric import clip_lower, finite_or_null
from wearline.operators.partitions import repartition_by_key
from wearline.settings import ROWS_PER_TASK

# The minimum physically valid value for each sensor.
SENSOR_FLOORS = {**dict.fromkeys(S.MEASUREMENTS, 0.0), S.KURTOSIS: 2.5}

# Enough samples to estimate a table's row count and detect any hot key that would fill half a task.
SAMPLES_PER_TASK = 256


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.withColumns(
        {name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def clip_to_sensor_floors(
    df: DataFrame, floors: Mapping[str, float] = SENSOR_FLOORS
) -> DataFrame:
    """Clip measurements to each sensor's lower bound. NaN and infinite values become null."""
    return df.withColumns(
        {
            name: clip_lower(finite_or_null(name), floor)
            for name, floor in floors.items()
        }
    )


def deduplicate(df: DataFrame, key_cols: Sequence[str] = S.READING_KEY) -> DataFrame:
    """Keep one row per key, assuming that rows with the same key are identical.

    Keys are sampled first. Large tables are repartitioned into bounded-size tasks before deduplication, because
    map-side aggregation would hold an entire input split in memory. Only hot keys are deduplicated before the shuffle.
    """
    if df.isStreaming:
        return deduplicate_without_sampling(df, key_cols)
    rows_per_task = ROWS_PER_TASK.of(df.sparkSession)
    key_hash = F.xxhash64(*key_cols)
    sample_fraction = min(1.0, SAMPLES_PER_TASK / rows_per_task)
    sampled = df.select(key_hash.alias("mark")).sample(sample_fraction, seed=0)
    estimated_counts = sampled.groupBy("mark").agg(
        (F.count("*") / sample_fraction).alias("size")
    )
    hash_if_hot = F.when(F.col("size") > rows_per_task / 2, F.col("mark"))
    n_rows, hot_hashes = estimated_counts.agg(
        F.zeroifnull(F.sum("size")), F.collect_list(hash_if_hot)
    ).first()
    if n_rows <= rows_per_task:
        return deduplicate_without_sampling(df, key_cols)
    if not hot_hashes:
        return deduplicate_without_sampling(
            repartition_by_key(df, n_rows, key_cols), key_cols
        )
    non_skewed_df = deduplicate_without_sampling(
        repartition_by_key(df.filter(~key_hash.isin(hot_hashes)), n_rows, key_cols),
        key_cols,
    )
    return non_skewed_df.unionByName(
        deduplicate_without_sampling(df.filter(key_hash.isin(hot_hashes)), key_cols)
    )


def deduplicate_without_sampling(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Like :func:`deduplicate` but without key sampling, for streams, micro-batches and pre-partitioned data."""
    # Also grouping by the string columns gives the same result but leaves only fixed-width values in the aggregation
    # buffer. Spark can then use hash aggregation instead of sorting, and still prunes unused numeric columns.
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in key_cols
    ]
    return df.dropDuplicates([*key_cols, *string_cols])


def clean_readings(telemetry: DataFrame) -> DataFrame:
    """Deduplicate readings and replace NaN and infinite values with null."""
    return nullify_non_finite(deduplicate(telemetry))


def get_latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    recency_cols: Sequence[str],
    **extra_aggs: Column,
) -> DataFrame:
    """Return the latest full row per key, ordered by ``recency_cols``, along with any extra aggregates.

    Implemented as an aggregation, so each input partition is reduced to one row per key before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = F.max_by(F.struct(*value_cols), F.struct(*recency_cols)).alias("latest")
    aliased_aggs = [agg_expr.alias(name) for name, agg_expr in extra_aggs.items()]
    return (
        df.groupBy(*key_cols)
        .agg(latest, *aliased_aggs)
        .select(*key_cols, "latest.*", *extra_aggs)
    )
