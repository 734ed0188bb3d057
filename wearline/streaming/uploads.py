"""Streaming ingestion of the controllers' CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.operators.joins import semi_join_filter, aggregate_by_unit
from wearline.operators.uploads import (
    ACCEPTED_LINES_SCHEMA,
    REJECTIONS_SCHEMA,
    parse_accepted_lines,
    validate_lines,
    get_rejections,
)
from wearline.sources.folders import join_path, resolve_output_folder
from wearline.sources.stored import AppendTable, KeyedTable
from wearline.sources.streams import read_table_stream
from wearline.streaming.runtime import Sink, StreamJob, held

LEDGER_SCHEMA = S.make_schema(
    unit_id=S.LONG,
    n_files=S.LONG,
    n_lines=S.LONG,
    n_cycles=S.LONG,
    first_cycle=S.LONG,
    last_cycle=S.LONG,
    last_received_at=S.TIMESTAMP,
)


def ingest_files(uploads: DataFrame, folder: str) -> StreamJob:
    """Append each new file's valid lines to ``lines`` and rejected lines to ``quarantine``, and update the ``ledger``.

    Each micro-batch merges its totals into the ledger without rereading earlier lines. The distinct cycle count is the
    only non-additive metric, so cycles are deduplicated against a ``cycles`` table of those already seen.
    """
    spark = uploads.sparkSession
    lines_table = AppendTable(spark, join_path(folder, "lines"), ACCEPTED_LINES_SCHEMA)
    quarantine_table = AppendTable(
        spark, join_path(folder, "quarantine"), REJECTIONS_SCHEMA
    )
    cycles_table = KeyedTable(
        spark,
        join_path(folder, "cycles"),
        S.make_schema(unit_id=S.LONG, cycle=S.LONG),
        S.READING_KEY,
    )
    ledger_table = KeyedTable(
        spark, join_path(folder, "ledger"), LEDGER_SCHEMA, [S.UNIT]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held(validate_lines(batch_df)) as validated_lines:
            new_lines = lines_table.append(
                parse_accepted_lines(validated_lines), batch_id
            )
            quarantine_table.append(get_rejections(validated_lines), batch_id)
        new_cycles = cycles_table.upsert(
            new_lines.select(*cycles_table.key).subtract(
                cycles_table.read(semi_join_filter(new_lines, cycles_table.key))
            ),
            batch_id,
        )
        batch_totals = aggregate_by_unit(
            new_lines,
            n_files=F.count_distinct("file_id"),
            n_lines=F.count("*"),
            last_received_at=F.max("received_at"),
        )
        partial_totals = ledger_table.read(
            semi_join_filter(new_lines, ledger_table.key)
        )
        for increment in (
            batch_totals,
            new_cycles.select(S.UNIT, F.lit(1).alias("n_cycles")),
        ):
            partial_totals = partial_totals.unionByName(
                increment, allowMissingColumns=True
            )
        updated_totals = partial_totals.groupBy(S.UNIT).agg(
            *[F.sum(name).alias(name) for name in ("n_files", "n_lines", "n_cycles")],
            F.min("first_cycle").alias("first_cycle"),
            *[F.max(name).alias(name) for name in ("last_cycle", "last_received_at")],
        )
        ledger_table.upsert(updated_totals, batch_id)

    return StreamJob(
        folder,
        ledger_table,
        [Sink("ledger", uploads.dropDuplicates(["file_id"]), process_batch)],
    )


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each CSV export exactly once, ignoring redeliveries, and maintain a ledger of upload totals per unit."""
    folder = join_path(resolve_output_folder(spark, output_dir), "live_uploads")
    return ingest_files(
        read_table_stream(spark, data_dir, "telemetry_files", folder), folder
    ).catch_up()
