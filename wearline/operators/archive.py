"""Incremental upserts of uploaded lines into the stored archive and feature table.

Both tables track the source line of each row, and only a more recent line overwrites it. Merges are therefore
idempotent and order-independent, and previously merged lines trigger no recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.operators.assembly import upsert_readings
from wearline.operators.cleaning import nullify_non_finite
from wearline.operators.features import add_features
from wearline.operators.joins import filter_units
from wearline.operators.segments import plan_unit_segments
from wearline.operators.uploads import LINE_RECENCY_COLUMNS
from wearline.sources.folders import materialize

ARCHIVE_SCHEMA = S.make_schema(
    **S.get_field_types(S.TELEMETRY_SCHEMA),
    outcome=S.STRING,
    file_id=S.LONG,
    received_at=S.TIMESTAMP,
    line_no=S.INT,
)

STORED_FEATURES_SCHEMA = S.make_schema(
    **S.get_field_types(ARCHIVE_SCHEMA),
    **S.make_double_fields(S.ENGINEERED_FEATURES),
    unit_refreshed=S.BOOLEAN,
)


def starting_archive(telemetry: DataFrame) -> DataFrame:
    """Build the initial archive, before any uploads, sorted by unit and cycle."""
    readings = plan_unit_segments(telemetry).distinct(
        nullify_non_finite(telemetry), ordered=True
    )
    return _mark_unchanged(readings).select(*ARCHIVE_SCHEMA.names)


def starting_features(telemetry: DataFrame) -> DataFrame:
    """Build the initial feature table, before any uploads, sorted by unit and cycle."""
    features = _mark_unchanged(add_features(telemetry, ordered=True))
    return features.withColumn("unit_refreshed", F.lit(False)).select(
        *STORED_FEATURES_SCHEMA.names
    )


def compute_archive_upserts(target: DataFrame, latest_lines: DataFrame) -> DataFrame:
    """Return the archive rows to insert or update in ``target``, which is either the archive or the feature table.

    ``outcome`` is relative to the initial table, before any uploads.
    """
    existing = target.select(
        *S.READING_KEY, "outcome", F.struct(*LINE_RECENCY_COLUMNS).alias("held_line")
    )
    is_newer = F.isnull("outcome") | (
        F.struct(*LINE_RECENCY_COLUMNS) > F.col("held_line")
    )
    outcome = F.when(F.col("outcome").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    upserts = latest_lines.join(existing, list(S.READING_KEY), "left").filter(is_newer)
    return upserts.withColumn("outcome", outcome).select(*ARCHIVE_SCHEMA.names)


def recompute_changed_units(
    stored_features: DataFrame, upserts: DataFrame
) -> DataFrame:
    """Return all rows of the units affected by :func:`compute_archive_upserts`, with their features recomputed."""
    affected_readings = filter_units(
        stored_features.select(*ARCHIVE_SCHEMA.names), upserts
    )
    return add_features(
        materialize(upsert_readings(affected_readings, upserts))
    ).withColumn("unit_refreshed", F.lit(True))


def _mark_unchanged(readings: DataFrame) -> DataFrame:
    null_recency_cols = {
        name: F.lit(None).cast(ARCHIVE_SCHEMA[name].dataType)
        for name in LINE_RECENCY_COLUMNS
    }
    return readings.withColumns({"outcome": F.lit("kept"), **null_recency_cols})
