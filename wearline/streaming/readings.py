"""Streaming jobs that maintain the live fleet's current readings, trend features and health status."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.operators.assembly import (
    MESSAGE_RECENCY_COLS,
    get_current_readings,
    has_reading_key,
    get_rejected_messages,
)
from wearline.operators.cleaning import (
    clip_to_sensor_floors,
    get_latest_per_key,
    deduplicate_without_sampling,
)
from wearline.operators.features import TREND_LOOKBACK_ROWS, TREND_SIGNALS, add_trends
from wearline.operators.health import (
    HEALTH_WEIGHTS,
    add_health_index_and_band,
    scale_signals,
    signal_min_max_aggs,
)
from wearline.operators.joins import semi_join_filter
from wearline.operators.segments import plan_unit_segments
from wearline.sources.folders import join_path, materialize, resolve_output_folder
from wearline.sources.stored import AppendTable, KeyedTable
from wearline.sources.streams import read_table_stream
from wearline.streaming.runtime import Sink, StreamJob, held

# Health is aggregated per unit in buckets of 2^10 cycles (the "stretch" column), so a correction recomputes only one.
BUCKET_BITS = 10

# Trends look up neighbouring rows in buckets of 2^8 cycles, widening the search by a factor of 2^6 if there are too few.
TREND_BUCKET_BITS = 8
WIDENING_BITS = 6

TRENDS_SCHEMA = S.make_schema(
    unit_id=S.LONG, cycle=S.LONG, **S.make_double_fields(S.TREND_FEATURES)
)

HEALTH_STATUS_SCHEMA = S.make_schema(
    unit_id=S.LONG,
    n_cycles=S.LONG,
    last_cycle=S.LONG,
    status_cycle=S.LONG,
    health_index=S.DOUBLE,
    health_band=S.STRING,
)


def upsert_readings(feed: DataFrame, folder: str) -> StreamJob:
    """Upsert the latest message per reading into ``readings`` and append messages without a key to ``quarantine``."""
    spark = feed.sparkSession
    messages = deduplicate_without_sampling(
        feed.filter(has_reading_key()), ["message_id"]
    )
    latest = clip_to_sensor_floors(
        get_latest_per_key(
            messages, S.READING_KEY, MESSAGE_RECENCY_COLS, n_versions=F.count("*")
        )
    )
    rejected = get_rejected_messages(feed)
    readings_table = KeyedTable(
        spark, join_path(folder, "readings"), latest.schema, S.READING_KEY
    )
    quarantine_table = AppendTable(
        spark, join_path(folder, "quarantine"), rejected.schema
    )
    sinks = [
        Sink("readings", latest, readings_table.upsert, "update"),
        Sink("quarantine", rejected, quarantine_table.append),
    ]
    return StreamJob(folder, readings_table, sinks)


def maintain_trends(feed: DataFrame, folder: str) -> StreamJob:
    """Maintain the differences and rolling statistics of every reading in the ``trends`` table.

    A new or corrected reading updates its own row and the next 14. Nothing else is rewritten, and only the
    cycle buckets around the changes are read, regardless of the length of a unit's history.
    """
    spark = feed.sparkSession
    bucket = F.shiftright(S.CYCLE, TREND_BUCKET_BITS).alias("stretch")
    latest = get_current_readings(feed).select(S.UNIT, bucket, S.CYCLE, *TREND_SIGNALS)
    stored_schema = S.make_schema(**S.get_field_types(latest.schema), changed_in=S.LONG)
    readings_table = KeyedTable(
        spark,
        join_path(folder, "readings"),
        stored_schema,
        [S.UNIT, "stretch", S.CYCLE],
    )
    spans_table = KeyedTable(
        spark,
        join_path(folder, "spans"),
        S.make_schema(unit_id=S.LONG, first=S.LONG, last=S.LONG),
        [S.UNIT],
    )
    trends_table = KeyedTable(
        spark, join_path(folder, "trends"), TRENDS_SCHEMA, S.READING_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upserted = readings_table.upsert(
            batch_df.withColumn("changed_in", F.lit(batch_id).cast("long")), batch_id
        )
        bounds = spans_table.read(semi_join_filter(upserted, spans_table.key)).union(
            upserted.select(S.UNIT, "stretch", "stretch")
        )
        bounds = bounds.groupBy(S.UNIT).agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
        affected_buckets = (
            upserted.select(S.UNIT, "stretch")
            .distinct()
            .join(spans_table.upsert(bounds, batch_id), S.UNIT)
        )
        with _scan_surrounding_readings(
            readings_table, affected_buckets
        ) as surrounding:
            recomputed = plan_unit_segments(surrounding).look_back(
                surrounding, TREND_LOOKBACK_ROWS, _add_trends_and_revision
            )
            trends_table.upsert(
                recomputed.filter(F.col("revised_in") == batch_id), batch_id
            )

    return StreamJob(
        folder, trends_table, [Sink("trends", latest, process_batch, "update")]
    )


def maintain_health(feed: DataFrame, folder: str) -> StreamJob:
    """Maintain each unit's current health in the ``status`` table, scaled by its own min and max values to date.

    A value replaced by a correction must also drop out of the min and max. These are therefore stored per cycle
    bucket, and each micro-batch re-aggregates only the buckets it affects.
    """
    spark = feed.sparkSession
    bucket = F.shiftright(S.CYCLE, BUCKET_BITS).alias("stretch")
    latest = get_current_readings(feed).select(S.UNIT, bucket, S.CYCLE, *HEALTH_WEIGHTS)
    readings_table = KeyedTable(
        spark,
        join_path(folder, "readings"),
        latest.schema,
        [S.UNIT, "stretch", S.CYCLE],
    )
    buckets_table = KeyedTable(
        spark,
        join_path(folder, "stretches"),
        _aggregate_buckets(latest).schema,
        [S.UNIT, "stretch"],
    )
    status_table = KeyedTable(
        spark, join_path(folder, "status"), HEALTH_STATUS_SCHEMA, [S.UNIT]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upserted = readings_table.upsert(batch_df, batch_id)
        affected_buckets = buckets_table.upsert(
            _aggregate_buckets(
                readings_table.read(semi_join_filter(upserted, buckets_table.key))
            ),
            batch_id,
        )
        status_table.upsert(
            _compute_unit_status(
                buckets_table.read(semi_join_filter(affected_buckets, status_table.key))
            ),
            batch_id,
        )

    return StreamJob(
        folder, status_table, [Sink("status", latest, process_batch, "update")]
    )


def stream_reading_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of current readings, handling new messages, redeliveries and corrections."""
    folder = join_path(resolve_output_folder(spark, output_dir), "live_readings")
    return upsert_readings(
        read_table_stream(spark, data_dir, "sensor_feed", folder), folder
    ).catch_up()


def stream_rolling_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each live unit's trend features, recomputing them after late or corrected readings."""
    folder = join_path(resolve_output_folder(spark, output_dir), "live_trends")
    return maintain_trends(
        read_table_stream(spark, data_dir, "sensor_feed", folder), folder
    ).catch_up()


def stream_health_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each live unit's health index at its latest complete reading."""
    folder = join_path(resolve_output_folder(spark, output_dir), "live_health")
    return maintain_health(
        read_table_stream(spark, data_dir, "sensor_feed", folder), folder
    ).catch_up()


@contextmanager
def _scan_surrounding_readings(
    readings: KeyedTable, reopened: DataFrame
) -> Iterator[DataFrame]:
    """Yield the readings in the ``reopened`` buckets plus at least 14 on either side, possibly with duplicates.

    The adjacent buckets usually contain those rows. Where cycles are sparse, the scan repeats with progressively wider
    blocks until it has enough rows on both sides or has passed the unit's ``first`` and ``last`` bucket.
    """
    scans = []
    with ExitStack() as cache_stack:
        for bits in range(0, 64, WIDENING_BITS):
            # The first scan filters directly on the stored column to enable file skipping.
            block_col = "block" if bits else "stretch"
            block, first_block, last_block = (
                F.shiftright(name, bits) for name in ("stretch", "first", "last")
            )
            block_keys = reopened.select(
                S.UNIT, F.explode(F.array(block - 1, block, block + 1)).alias(block_col)
            )
            scans.append(
                cache_stack.enter_context(
                    held(readings.read(_make_block_filter(block_keys, block)))
                )
            )
            block_counts = scans[-1].groupBy(S.UNIT, block.alias("needed")).count()
            adjacent_blocks = reopened.withColumn(
                "needed", F.explode(F.array(block - 1, block + 1))
            )
            adjacent_blocks = adjacent_blocks.filter(
                (F.col("needed") > first_block) & (F.col("needed") < last_block)
            )
            sparse_blocks = adjacent_blocks.join(
                block_counts.filter(F.col("count") >= TREND_LOOKBACK_ROWS),
                [S.UNIT, "needed"],
                "left_anti",
            )
            reopened = materialize(sparse_blocks.drop("needed").distinct())
            if reopened.isEmpty():
                break
        yield reduce(DataFrame.unionByName, scans)


def _make_block_filter(
    block_keys: DataFrame, block: Column
) -> Callable[[DataFrame], DataFrame]:
    key_filter = semi_join_filter(block_keys, block_keys.columns)
    return lambda df: key_filter(df.withColumn("block", block)).drop("block")


def _add_trends_and_revision(readings: DataFrame, history: WindowSpec) -> DataFrame:
    revised_in = F.max("changed_in").over(history.rowsBetween(-TREND_LOOKBACK_ROWS, 0))
    return add_trends(readings.withColumn("revised_in", revised_in), history)


def _aggregate_buckets(readings: DataFrame) -> DataFrame:
    reading = F.struct(S.CYCLE, *HEALTH_WEIGHTS)
    is_complete = F.size(F.array_compact(F.array(*HEALTH_WEIGHTS))) == len(
        HEALTH_WEIGHTS
    )
    return readings.groupBy(S.UNIT, "stretch").agg(
        F.count("*").alias("n_cycles"),
        F.max(S.CYCLE).alias("last_cycle"),
        F.max(F.when(is_complete, reading)).alias("latest_complete"),
        *[agg.alias(name) for name, agg in signal_min_max_aggs().items()],
    )


def _compute_unit_status(bucket_stats: DataFrame) -> DataFrame:
    def min_max_aggs(signal: str) -> list[Column]:
        return [
            F.min(f"min_{signal}").alias(f"min_{signal}"),
            F.max(f"max_{signal}").alias(f"max_{signal}"),
        ]

    unit_stats = bucket_stats.groupBy(S.UNIT).agg(
        F.sum("n_cycles").alias("n_cycles"),
        F.max("last_cycle").alias("last_cycle"),
        F.max("latest_complete").alias("latest_complete"),
        *[agg for signal in HEALTH_WEIGHTS for agg in min_max_aggs(signal)],
    )
    status_readings = unit_stats.select("*", "latest_complete.*").withColumnRenamed(
        S.CYCLE, "status_cycle"
    )
    return add_health_index_and_band(scale_signals(status_readings))
