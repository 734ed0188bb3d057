"""Gap-based sessionization of machine messages into cutting sessions, and the daily cutting hours they add up to."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.functions.clock import minutes_between, time_bucket_start
from wearline.operators.cleaning import deduplicate
from wearline.sources.folders import materialize

# An inactivity gap longer than this ends a session.
SESSION_GAP_MINUTES = 15
SESSION_GAP = timedelta(minutes=SESSION_GAP_MINUTES)

SESSIONS_SCHEMA = S.make_schema(
    machine_id=S.LONG,
    session_start=S.TIMESTAMP,
    session_end=S.TIMESTAMP,
    span_minutes=S.DOUBLE,
    n_messages=S.LONG,
)


def build_cutting_sessions(feed: DataFrame, jobs: DataFrame) -> DataFrame:
    """Build the cutting sessions of all machines from the full feed."""
    slots = aggregate_time_slots(
        get_timestamped_messages(feed.select("message_id", S.UNIT, "measured_at")), jobs
    )
    sessionized_df = sessionize_intervals(slots.withColumn("is_new", F.lit(True)))
    return sessionized_df.filter(F.col("own_start") == F.col("session_start")).select(
        *SESSIONS_SCHEMA.names
    )


def aggregate_machine_days(sessions: DataFrame) -> DataFrame:
    """Return each machine's overlapping session count and cutting hours per day, from its first session to its last."""
    day_start = F.col("work_date").cast("timestamp_ntz")
    overlap_minutes = minutes_between(
        F.greatest("session_start", day_start),
        F.least("session_end", day_start + timedelta(days=1)),
    )
    active_days = materialize(
        sessions.withColumn(
            "work_date",
            explode_date_range(F.col("session_start"), F.col("session_end")),
        )
        .groupBy("machine_id", "work_date")
        .agg(
            F.count("*").alias("n_sessions"),
            (F.sum(overlap_minutes) / 60).alias("cutting_hours"),
        )
    )
    date_ranges = active_days.groupBy("machine_id").agg(
        F.min("work_date").alias("first"), F.max("work_date").alias("last")
    )
    date_spine = date_ranges.select(
        "machine_id",
        explode_date_range(F.col("first"), F.col("last")).alias("work_date"),
    )
    return date_spine.join(active_days, ["machine_id", "work_date"], "left").fillna(
        0, ["n_sessions", "cutting_hours"]
    )


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per calendar date from ``start`` to ``end``, inclusive."""
    return F.explode(F.sequence(start.cast("date"), end.cast("date")))


def get_timestamped_messages(feed: DataFrame) -> DataFrame:
    """Return the messages that have a unit and a measurement time, deduplicated by message ID."""
    return deduplicate(
        feed.filter(F.isnotnull(S.UNIT) & F.isnotnull("measured_at")), ["message_id"]
    )


def aggregate_time_slots(messages: DataFrame, jobs: DataFrame) -> DataFrame:
    """Aggregate messages to one interval per machine and time slot. A slot is too short to contain a session gap.

    This leaves at most 96 rows per machine per day, regardless of message volume. Pre-aggregating by unit keeps
    high-volume units from skewing the join.
    """
    return (
        messages.groupBy(
            S.UNIT,
            time_bucket_start(F.col("measured_at"), SESSION_GAP_MINUTES).alias("slot"),
        )
        .agg(
            F.min("measured_at").alias("first"),
            F.max("measured_at").alias("last"),
            F.count("*").alias("n"),
        )
        .join(
            jobs.select(S.UNIT, "machine_id").filter(F.isnotnull("machine_id")), S.UNIT
        )
        .groupBy("machine_id", "slot")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("n").alias("n_messages"),
        )
        .drop("slot")
    )


def sessionize_intervals(intervals: DataFrame) -> DataFrame:
    """Annotate each interval with the aggregates of its session, keeping its original start as ``own_start``.

    ``is_touched`` is true if any interval in the session has ``is_new`` set.
    """
    machine_window = Window.partitionBy("machine_id").orderBy("session_start", "is_new")
    max_previous_end = F.max("session_end").over(
        machine_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    follows_gap = F.col("session_start") > max_previous_end + F.lit(SESSION_GAP)
    session_window = Window.partitionBy("machine_id", "session_no")
    return (
        intervals.withColumn("follows_silence", follows_gap)
        .withColumn("session_no", F.count_if("follows_silence").over(machine_window))
        .withColumns(
            {
                "own_start": F.col("session_start"),
                "session_start": F.min("session_start").over(session_window),
                "session_end": F.max("session_end").over(session_window),
                "n_messages": F.sum("n_messages").over(session_window),
                "is_touched": F.max("is_new").over(session_window),
            }
        )
        .withColumn(
            "span_minutes",
            minutes_between(F.col("session_start"), F.col("session_end")),
        )
    )
