"""Assemble labelled telemetry from gateway messages, job setups and the operators' tool-change log."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.functions.grading import is_failure, wear_state
from wearline.functions.numeric import finite_or_null
from wearline.functions.physics import cutting_speed
from wearline.operators.cleaning import (
    deduplicate,
    clip_to_sensor_floors,
    get_latest_per_key,
    nullify_non_finite,
)
from wearline.operators.joins import (
    FIRST_CYCLE,
    LAST_CYCLE,
    join_unit_aggregates,
    aggregate_by_unit,
    with_unit_min_max,
)
from wearline.validation import conform_to_schema

# Ordering columns used to select the latest message when a reading has several.
MESSAGE_RECENCY_COLS = ("received_at", "message_id")


def has_reading_key() -> Column:
    """Return a predicate that is true when a message has a non-null unit and cycle."""
    return F.isnotnull(S.UNIT) & F.isnotnull(S.CYCLE)


def get_rejected_messages(feed: DataFrame) -> DataFrame:
    """Return distinct messages that are missing a unit or cycle, with a ``reason`` column. Supports streaming."""
    reason = F.when(F.isnull(S.UNIT), "missing_unit").otherwise("missing_cycle")
    return deduplicate(feed.filter(~has_reading_key()), ["message_id"]).withColumn(
        "reason", reason
    )


def get_current_readings(feed: DataFrame) -> DataFrame:
    """Return the latest message per reading, with measurements clipped to the sensor floors. Supports streaming."""
    return clip_to_sensor_floors(
        get_latest_per_key(
            feed.filter(has_reading_key()), S.READING_KEY, MESSAGE_RECENCY_COLS
        )
    )


def get_latest_readings(feed: DataFrame) -> DataFrame:
    """Return the :func:`get_current_readings` row with the highest cycle for each unit."""
    return clip_to_sensor_floors(
        get_latest_per_key(
            feed.filter(has_reading_key()), [S.UNIT], [S.CYCLE, *MESSAGE_RECENCY_COLS]
        )
    )


def derive_job_conditions(jobs: DataFrame) -> DataFrame:
    """Return the job setups with cutting speed derived from diameter and RPM."""
    return nullify_non_finite(jobs).withColumn(
        S.SPEED, cutting_speed(F.col(S.DIAMETER), F.col(S.RPM))
    )


def join_job_conditions(readings: DataFrame, jobs: DataFrame) -> DataFrame:
    """Left-join the :func:`derive_job_conditions` columns onto the readings; they are null for units without a job."""
    unit_attributes = aggregate_by_unit(readings).join(
        derive_job_conditions(jobs), S.UNIT, "left"
    )
    return join_unit_aggregates(readings, unit_attributes).drop(FIRST_CYCLE, LAST_CYCLE)


def get_failed_units(tool_changes: DataFrame) -> DataFrame:
    """Return the distinct units for which the operators logged a failure."""
    return tool_changes.filter(is_failure(F.col("reason"))).select(S.UNIT).distinct()


def label_completed_runs(readings: DataFrame) -> DataFrame:
    """Deduplicate readings and add ``rul`` and ``tool_state``, assuming each unit failed at its last cycle."""
    return (
        with_unit_min_max(readings)
        .withColumns(_labels(failed=F.lit(True)))
        .drop(FIRST_CYCLE, LAST_CYCLE)
    )


def assemble_readings(
    feed: DataFrame, jobs: DataFrame, tool_changes: DataFrame
) -> DataFrame:
    """Return one row per live reading, with its labels and all job columns.

    Remaining useful life is null unless the unit has failed. Unit-level attributes are combined first, so the
    readings are joined only once.
    """
    unit_attributes = (
        aggregate_by_unit(feed.filter(has_reading_key()))
        .join(derive_job_conditions(jobs), S.UNIT, "left")
        .join(
            get_failed_units(tool_changes).withColumn("failed", F.lit(True)),
            S.UNIT,
            "left",
        )
    )
    labelled = join_unit_aggregates(
        get_current_readings(feed), unit_attributes
    ).withColumns(_labels(F.col("failed")))
    return labelled.drop("failed", FIRST_CYCLE, LAST_CYCLE)


def assemble_telemetry(
    feed: DataFrame, jobs: DataFrame, tool_changes: DataFrame
) -> DataFrame:
    """Return the live readings projected to the 16-column telemetry schema."""
    return assemble_readings(feed, jobs, tool_changes).select(*S.TELEMETRY_SCHEMA.names)


def union_fleet(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union telemetry tables by column name, keeping duplicates and tagging each row with its source table."""
    tagged_dfs = [
        conform_to_schema(table, S.TELEMETRY_SCHEMA, origin).select(
            F.lit(origin).alias("origin"), "*"
        )
        for origin, table in tables.items()
    ]
    return reduce(lambda acc, df: acc.unionByName(df), tagged_dfs)


def upsert_readings(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``readings``, matching on the reading key."""
    return readings.join(updates, list(S.READING_KEY), "left_anti").unionByName(
        updates.select(*readings.columns)
    )


def sort_readings(readings: DataFrame) -> DataFrame:
    """Sort by unit and cycle, keeping duplicates."""
    # Using the source partition ID as the last range key spreads a reading's duplicates across tasks. Duplicates
    # compress extremely well, so set the partition count explicitly to stop AQE from coalescing them again.
    num_partitions = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = readings.withColumn(
        "_source", F.spark_partition_id()
    ).repartitionByRange(num_partitions, *S.READING_KEY, "_source")
    return partitioned.drop("_source").sortWithinPartitions(*S.READING_KEY)


def _labels(failed: Column) -> dict[str, Column]:
    return {
        S.RUL: F.when(failed, F.try_subtract(LAST_CYCLE, S.CYCLE)),
        S.STATE: wear_state(finite_or_null(S.WEAR)),
    }
