"""Streaming wear alerts and warning lead times for tool failures."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.functions.clock import minutes_between, time_bucket_start
from wearline.functions.grading import (
    CRITICAL,
    CRITICAL_WEAR_MM,
    DEGRADED,
    DEGRADED_WEAR_MM,
    is_failure,
)
from wearline.functions.numeric import finite_or_null
from wearline.operators.assembly import MESSAGE_RECENCY_COLS, has_reading_key
from wearline.operators.cleaning import deduplicate_without_sampling
from wearline.operators.joins import semi_join_filter
from wearline.sources.folders import join_path, resolve_output_folder
from wearline.sources.stored import KeyedTable
from wearline.sources.streams import read_table_stream
from wearline.streaming.runtime import Sink, StreamJob, held

HOUR = timedelta(hours=1)
UNIT_HOUR_KEY = (S.UNIT, "hour")

# One row per sensor message or logged failure; event_id is the message_id or change_id, respectively.
EVENTS_SCHEMA = S.make_schema(
    unit_id=S.LONG,
    hour=S.TIMESTAMP,
    is_failure=S.BOOLEAN,
    event_id=S.LONG,
    at=S.TIMESTAMP,
    wear=S.DOUBLE,
)

WARNINGS_SCHEMA = S.make_schema(
    change_id=S.LONG,
    unit_id=S.LONG,
    changed_at=S.TIMESTAMP,
    n_messages=S.LONG,
    max_wear=S.DOUBLE,
    first_critical_at=S.TIMESTAMP,
    warning_minutes=S.DOUBLE,
)


def raise_wear_alerts(feed: DataFrame, folder: str) -> StreamJob:
    """Build a job that records each unit's first message to reach each wear threshold in the ``alerts`` table.

    Later ones, by receipt time rather than processing order, count as suppressed. Corrections never retract an alert.
    """
    thresholds = F.create_map(
        *map(F.lit, (DEGRADED, DEGRADED_WEAR_MM, CRITICAL, CRITICAL_WEAR_MM))
    )
    first_message = F.min_by(
        F.struct("message_id", S.CYCLE, "received_at", S.WEAR),
        F.struct(*MESSAGE_RECENCY_COLS),
    )
    alerts = (
        deduplicate_without_sampling(
            feed.filter(
                has_reading_key() & (finite_or_null(S.WEAR) >= DEGRADED_WEAR_MM)
            ),
            ["message_id"],
        )
        .select("*", F.explode(thresholds).alias("severity", "limit"))
        .filter(F.col(S.WEAR) >= F.col("limit"))
        .groupBy(S.UNIT, "severity")
        .agg(first_message.alias("trigger"), (F.count("*") - 1).alias("suppressed"))
        .select(S.UNIT, "severity", "trigger.*", "suppressed")
    )
    alerts_table = KeyedTable(
        feed.sparkSession,
        join_path(folder, "alerts"),
        alerts.schema,
        [S.UNIT, "severity"],
    )
    return StreamJob(
        folder, alerts_table, [Sink("alerts", alerts, alerts_table.upsert, "update")]
    )


def match_failures(feed: DataFrame, tool_changes: DataFrame, folder: str) -> StreamJob:
    """Build a job that aggregates a unit's messages from the hour before each failure into the ``warnings`` table.

    Both streams are stored in ``events`` by unit and clock hour, so either may lag the other. Each micro-batch
    recomputes only the failures that it contains or that its messages could affect.
    """
    events_table = KeyedTable(
        feed.sparkSession,
        join_path(folder, "events"),
        EVENTS_SCHEMA,
        [*UNIT_HOUR_KEY, "is_failure", "event_id"],
    )
    warnings_table = KeyedTable(
        feed.sparkSession, join_path(folder, "warnings"), WARNINGS_SCHEMA, ["change_id"]
    )

    def upsert_warnings(batch_df: DataFrame, batch_id: int) -> None:
        new_events = events_table.upsert(
            deduplicate_without_sampling(batch_df, events_table.key), batch_id
        )
        with held(
            events_table.read(
                semi_join_filter(_replicate_to_next_hour(new_events), UNIT_HOUR_KEY)
            ).filter("is_failure")
        ) as failures:
            previous_hours = failures.withColumn("hour", F.col("hour") - F.lit(HOUR))
            messages = events_table.read(
                semi_join_filter(_replicate_to_next_hour(previous_hours), UNIT_HOUR_KEY)
            ).filter("NOT is_failure")
            warnings_table.upsert(
                _aggregate_preceding_hour(failures, messages), batch_id
            )

    return StreamJob(
        folder,
        warnings_table,
        [Sink("warnings", _union_events(feed, tool_changes), upsert_warnings)],
    )


def stream_wear_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise one alert per unit when its wear reaches the degraded threshold, and one at the critical threshold."""
    folder = join_path(resolve_output_folder(spark, output_dir), "live_alerts")
    return raise_wear_alerts(
        read_table_stream(spark, data_dir, "sensor_feed", folder), folder
    ).catch_up()


def stream_failure_warnings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each logged failure with the messages from the preceding hour to measure the warning lead time."""
    folder = join_path(resolve_output_folder(spark, output_dir), "live_failures")
    feed, tool_changes = (
        read_table_stream(spark, data_dir, name, folder)
        for name in ("sensor_feed", "tool_changes")
    )
    return match_failures(feed, tool_changes, folder).catch_up()


def _union_events(feed: DataFrame, tool_changes: DataFrame) -> DataFrame:
    """Union messages and failures into one event stream, dropping rows with a null unit or timestamp."""
    messages = feed.select(
        S.UNIT,
        F.col("message_id").alias("event_id"),
        F.col("measured_at").alias("at"),
        finite_or_null(S.WEAR).alias("wear"),
    )
    failures = tool_changes.filter(is_failure(F.col("reason"))).select(
        S.UNIT, F.col("change_id").alias("event_id"), F.col("changed_at").alias("at")
    )
    return (
        messages.withColumn("is_failure", F.lit(False))
        .unionByName(
            failures.withColumn("is_failure", F.lit(True)), allowMissingColumns=True
        )
        .filter(F.isnotnull(S.UNIT) & F.isnotnull("at"))
        .withColumn("hour", time_bucket_start(F.col("at")))
    )


def _replicate_to_next_hour(events: DataFrame) -> DataFrame:
    """Emit each event twice: in its own hour bucket, and in the next one with ``carried`` set to true."""
    replicated = events.withColumn("carried", F.explode(F.lit([False, True])))
    return replicated.withColumn("hour", _shift_if_carried("hour"))


def _shift_if_carried(timestamp_col: str) -> Column:
    return F.when(F.col("carried"), F.col(timestamp_col) + F.lit(HOUR)).otherwise(
        F.col(timestamp_col)
    )


def _aggregate_preceding_hour(failures: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one ``warnings`` row per failure, using window functions to avoid a range join with the messages.

    The hour before a failure spans the start of its own hour bucket and the end of the previous one. Shifting the
    previous bucket's messages forward turns this into two running aggregates, ascending and descending, in one bucket.
    """
    event_time = F.col("at")
    wear = F.col("wear")
    is_carried = F.col("carried")
    metrics_by_timestamp = (
        _replicate_to_next_hour(messages)
        .groupBy(*UNIT_HOUR_KEY, is_carried, _shift_if_carried("at").alias("at"))
        .agg(
            F.count("*").alias("n"),
            F.max(wear).alias("wear"),
            F.min(F.when(wear >= CRITICAL_WEAR_MM, event_time)).alias("critical_at"),
        )
    )
    hour_window = Window.partitionBy(*UNIT_HOUR_KEY)

    def build_running_aggs(
        agg_func: Callable[[Column], Column], col_name: str
    ) -> tuple[Column, Column]:
        current_hour_value = F.when(~is_carried, F.col(col_name))
        previous_hour_value = F.when(is_carried, F.col(col_name))
        return agg_func(current_hour_value).over(
            hour_window.orderBy(event_time)
        ), agg_func(previous_hour_value).over(hour_window.orderBy(event_time.desc()))

    return (
        metrics_by_timestamp.unionByName(failures, allowMissingColumns=True)
        .withColumns(
            {
                "n_messages": sum(map(F.zeroifnull, build_running_aggs(F.sum, "n"))),
                "max_wear": F.greatest(*build_running_aggs(F.max, "wear")),
                "first_critical_at": F.least(*build_running_aggs(F.min, "critical_at")),
            }
        )
        .filter("is_failure")
        .withColumn(
            "warning_minutes", minutes_between(F.col("first_critical_at"), event_time)
        )
        .withColumnsRenamed({"event_id": "change_id", "at": "changed_at"})
    )
