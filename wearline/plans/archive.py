"""Incrementally update the stored archive and feature table from the controllers' CSV exports."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wearline import schemas as S
from wearline.concurrency import run_concurrently
from wearline.operators import archive
from wearline.operators.joins import semi_join_filter, filter_units
from wearline.operators.uploads import get_latest_uploaded_readings
from wearline.sources.folders import join_path, materialize, resolve_output_folder
from wearline.sources.readers import read_table, read_uploads
from wearline.sources.stored import KeyedTable


class _UnitKeyedTable(KeyedTable):
    """A table of readings where each upsert contains all rows of the units it affects.

    There are far fewer changed units than changed readings, so the snapshot can be read without a shuffle.
    """

    def _unchanged(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        return filter_units(snapshot, changes, keep=False)


def telemetry_archive_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and re-measured readings from the CSV exports into the stored archive.

    The first run initializes ``archive`` from the telemetry table; every run writes only the changed rows. An
    interrupted run leaves the archive unchanged, and the merge is idempotent and independent of file order.
    """
    table = KeyedTable(
        spark,
        join_path(resolve_output_folder(spark, output_dir), "archive"),
        archive.ARCHIVE_SCHEMA,
        S.READING_KEY,
    )
    table.upsert(_get_pending_changes(spark, data_dir, table, archive.starting_archive))
    return table.read().select(*S.TELEMETRY_SCHEMA.names, "outcome", "file_id")


def feature_table_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored feature table with late-arriving and corrected readings from the CSV exports.

    The first run initializes ``feature_table`` from the telemetry. A changed reading affects the trend features
    of neighbouring readings, so units with new lines are fully recomputed; other units are left untouched. The
    rows are upserted atomically, so an interrupted refresh is safe to retry.
    """
    path = join_path(resolve_output_folder(spark, output_dir), "feature_table")
    table = _UnitKeyedTable(spark, path, archive.STORED_FEATURES_SCHEMA, S.READING_KEY)
    changes = materialize(
        _get_pending_changes(spark, data_dir, table, archive.starting_features)
    )
    table.upsert(archive.recompute_changed_units(table.read(), changes))
    return table.read().select(*S.FEATURES_SCHEMA.names, "unit_refreshed")


def _get_pending_changes(
    spark: SparkSession,
    data_dir: str,
    table: KeyedTable,
    build_initial_rows: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the uploaded readings not yet in ``table``. A new table is first initialized from the telemetry."""

    def initialize_if_new() -> None:
        if table.is_new():
            table.create(build_initial_rows(read_table(spark, data_dir, "telemetry")))

    _, latest_readings = run_concurrently(
        spark,
        [
            initialize_if_new,
            partial(
                materialize, get_latest_uploaded_readings(read_uploads(spark, data_dir))
            ),
        ],
    )
    return archive.compute_archive_upserts(
        table.read(semi_join_filter(latest_readings, S.READING_KEY)), latest_readings
    )
