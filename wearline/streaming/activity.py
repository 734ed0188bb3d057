"""Streaming shop floor activity: hourly metrics per production line and cutting sessions per machine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.functions.clock import time_bucket_start
from wearline.functions.grading import CRITICAL_WEAR_MM
from wearline.operators.cleaning import clip_to_sensor_floors
from wearline.operators.joins import semi_join_filter
from wearline.operators.sessions import (
    SESSION_GAP,
    SESSIONS_SCHEMA,
    aggregate_time_slots,
    explode_date_range,
    sessionize_intervals,
    get_timestamped_messages,
)
from wearline.sources.folders import join_path, resolve_output_folder
from wearline.sources.readers import read_table
from wearline.sources.stored import KeyedTable
from wearline.sources.streams import read_table_stream
from wearline.streaming.runtime import Sink, StreamJob, held

LINE_HOURS_SCHEMA = S.make_schema(
    line_id=S.LONG,
    hour_start=S.TIMESTAMP,
    n_messages=S.LONG,
    n_units=S.LONG,
    **S.make_double_fields(["mean_vibration", "max_temperature", "max_wear"]),
    n_critical=S.LONG,
)


def summarise_line_hours(feed: DataFrame, jobs: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains metrics per line and event-time hour in the ``hours`` table.

    The streaming state holds hourly aggregates per unit. These are rolled up for the lines and hours affected by
    each micro-batch, which gives an exact distinct unit count without keeping a set of units in state.
    """
    spark = feed.sparkSession
    unit_metrics = (
        clip_to_sensor_floors(get_timestamped_messages(feed))
        .groupBy(S.UNIT, time_bucket_start(F.col("measured_at")).alias("hour_start"))
        .agg(
            F.count("*").alias("n_messages"),
            F.sum(S.VIBRATION).alias("vibration_sum"),
            F.count(S.VIBRATION).alias("vibration_count"),
            F.max(S.TEMPERATURE).alias("max_temperature"),
            F.max(S.WEAR).alias("max_wear"),
            F.count_if(F.col(S.WEAR) >= CRITICAL_WEAR_MM).alias("n_critical"),
        )
    )
    unit_hours_schema = S.make_schema(
        line_id=S.LONG, **S.get_field_types(unit_metrics.schema)
    )
    line_hours_table = KeyedTable(
        spark, join_path(folder, "hours"), LINE_HOURS_SCHEMA, ["line_id", "hour_start"]
    )
    unit_hours_table = KeyedTable(
        spark,
        join_path(folder, "unit_hours"),
        unit_hours_schema,
        [*line_hours_table.key, S.UNIT],
    )

    def upsert_line_hours(batch_df: DataFrame, batch_id: int) -> None:
        updated_unit_hours = unit_hours_table.upsert(
            batch_df.join(jobs.select(S.UNIT, "line_id"), S.UNIT, "left"), batch_id
        )
        line_metrics = (
            unit_hours_table.read(
                semi_join_filter(updated_unit_hours, line_hours_table.key)
            )
            .groupBy(*line_hours_table.key)
            .agg(
                F.sum("n_messages").alias("n_messages"),
                F.count("*").alias("n_units"),
                F.try_divide(F.sum("vibration_sum"), F.sum("vibration_count")).alias(
                    "mean_vibration"
                ),
                F.max("max_temperature").alias("max_temperature"),
                F.max("max_wear").alias("max_wear"),
                F.sum("n_critical").alias("n_critical"),
            )
        )
        line_hours_table.upsert(line_metrics, batch_id)

    return StreamJob(
        folder,
        line_hours_table,
        [Sink("hours", unit_metrics, upsert_line_hours, "update")],
    )


def track_sessions(feed: DataFrame, jobs: DataFrame, folder: str) -> StreamJob:
    """Build a job that sessionizes each machine's messages by inactivity gap into the ``sessions`` table.

    A late message can extend a session at either end or merge two sessions. Spark's session windows need a watermark
    to emit changes, so each micro-batch is instead merged with the stored sessions for the same machines and days.
    """
    sessions_table = KeyedTable(
        feed.sparkSession,
        join_path(folder, "sessions"),
        SESSIONS_SCHEMA,
        ["machine_id", "session_start"],
    )

    def merge_sessions(batch_df: DataFrame, batch_id: int) -> None:
        with held(aggregate_time_slots(batch_df, jobs)) as slots:
            existing_sessions = sessions_table.read(
                _build_adjacent_sessions_filter(slots)
            ).select(*slots.columns)
            intervals = existing_sessions.withColumn(
                "is_new", F.lit(False)
            ).unionByName(slots.withColumn("is_new", F.lit(True)))
            sessionized = sessionize_intervals(intervals).filter("is_touched")
            is_session_start = F.col("own_start") == F.col("session_start")
            superseded_sessions = sessionized.filter(
                ~is_session_start & ~F.col("is_new")
            ).withColumn("session_start", F.col("own_start"))
            sessions_table.upsert(
                sessionized.filter(is_session_start).dropDuplicates(sessions_table.key),
                batch_id,
                deleted=superseded_sessions,
            )

    messages = get_timestamped_messages(
        feed.select("message_id", S.UNIT, "measured_at")
    )
    return StreamJob(
        folder, sessions_table, [Sink("sessions", messages, merge_sessions)]
    )


def stream_line_hourly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly sensor metrics for each production line by event time, including late messages."""
    folder = join_path(resolve_output_folder(spark, output_dir), "live_line_hours")
    feed = read_table_stream(spark, data_dir, "sensor_feed", folder)
    return summarise_line_hours(
        feed, read_table(spark, data_dir, "cutting_jobs"), folder
    ).catch_up()


def stream_cutting_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each machine's messages into sessions of continuous cutting, the basis for measuring availability."""
    folder = join_path(resolve_output_folder(spark, output_dir), "live_sessions")
    feed = read_table_stream(spark, data_dir, "sensor_feed", folder)
    return track_sessions(
        feed, read_table(spark, data_dir, "cutting_jobs"), folder
    ).catch_up()


def _build_adjacent_sessions_filter(
    slots: DataFrame,
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter for stored sessions that overlap a day within ``SESSION_GAP`` of their machine's ``slots``.

    Sessions only grow, so if the filter matches an outdated version of a session, it also matches the current one.
    """
    start = F.col("session_start")
    end = F.col("session_end")
    machine_days = slots.select(
        "machine_id",
        explode_date_range(start - SESSION_GAP, end + SESSION_GAP).alias("day"),
    )
    filter_by_machine_day = semi_join_filter(machine_days, machine_days.columns)
    earliest_day_start = F.lit(machine_days.agg(F.min("day")).first()[0]).cast(
        "timestamp_ntz"
    )

    def filter_sessions(sessions: DataFrame) -> DataFrame:
        session_days = sessions.filter(end >= earliest_day_start).withColumn(
            "day", explode_date_range(start, end)
        )
        return filter_by_machine_day(session_days).drop("day").distinct()

    return filter_sessions
