"""Readers for input tables stored as Parquet or as CSV with a header row."""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, SubTreeFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from wearline import schemas as S
from wearline.concurrency import run_concurrently
from wearline.functions.clock import to_utc_ntz
from wearline.settings import MAX_WHOLE_FILE_BYTES
from wearline.sources.folders import (
    FileMetadata,
    join_path,
    exists,
    get_content_summary,
    list_files_recursive,
    materialize,
    modified_at,
    qualify_path,
    read_bytes,
    new_scratch_path,
)
from wearline.validation import SchemaMismatchError, conform_to_schema

CSV_DIALECT = {"header": True, "escape": '"'}

CSV_READ_OPTIONS = {
    **CSV_DIALECT,
    "mode": "FAILFAST",
    "nanValue": "nan",
    "positiveInf": "inf",
    "negativeInf": "-inf",
    # Unquoted empty fields are always null. This sentinel keeps quoted empty strings from becoming null too.
    "nullValue": "\0",
}

# Paths that Spark's file sources skip as hidden or still being written.
_SKIPPED_PATH_PATTERN = re.compile(
    r"(^|/)(\.|_(?!metadata|common_metadata)[^=/]*(/|$))|\._COPYING_(/|$)"
)
_FILE_CONTENTS_SCHEMA = S.make_schema(
    path=S.STRING, modified_at=S.LONG, content=BinaryType()
)
_FILE_LISTING_SCHEMA = S.make_schema(
    name=S.STRING, bytes=S.LONG, modified_at=S.LONG, path=S.STRING
)
_FILES_PER_BATCH = 50_000
_BYTES_PER_BATCH = 32 << 20

# File extensions that Spark's text reader treats as compressed.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"


class Uploads(NamedTuple):
    """Controller CSV exports: ``files`` has one row per file, and ``lines`` one row per line of any large files."""

    files: DataFrame
    lines: DataFrame | None = None


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the table path, preferring ``<name>.parquet`` over ``<name>.csv``. Either may be a file or a folder."""
    parquet_path = join_path(data_dir, f"{name}.parquet")
    csv_path = join_path(data_dir, f"{name}.csv")
    return (
        csv_path
        if not exists(spark, parquet_path) and exists(spark, csv_path)
        else parquet_path
    )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return exists(spark, resolve_table_path(spark, data_dir, name))


def get_table_fingerprint(
    spark: SparkSession, data_dir: str, name: str
) -> dict[str, int] | None:
    """Return file statistics that change when a table is replaced or gains files, or None if it does not exist."""
    path = resolve_table_path(spark, data_dir, name)
    return (
        {
            **get_content_summary(spark, path)._asdict(),
            "modified_at": modified_at(spark, path),
        }
        if exists(spark, path)
        else None
    )


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    exact: bool = False,
    keep_extra: bool = False,
) -> DataFrame:
    """Read an input table or the stored ``features`` table and validate it against its declared schema.

    Undeclared Parquet columns are dropped, or rejected if ``exact`` is set. ``keep_extra`` retains them and also
    allows extra CSV columns, whose types are inferred with an additional pass over the data.
    """
    path = resolve_table_path(spark, data_dir, name)
    schema = S.FEATURES_SCHEMA if name == "features" else S.TABLE_SCHEMAS[name]
    if not path.endswith(".csv"):
        return conform_to_schema(
            spark.read.parquet(path), schema, name, exact=exact, keep_extra=keep_extra
        )
    if not keep_extra:
        return read_csv(spark, path, schema)
    column_types = {
        field.name.lower(): field.dataType for field in read_csv(spark, path).schema
    }
    column_types |= {
        field.name: field.dataType for field in schema if field.name in column_types
    }
    return conform_to_schema(
        read_csv(spark, path, S.make_schema(**column_types)),
        schema,
        name,
        keep_extra=True,
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables with :func:`read_table`, listing and validating their files concurrently."""
    return run_concurrently(
        spark, [partial(read_table, spark, data_dir, name) for name in names]
    )


def read_tables_with_models(
    spark: SparkSession, data_dir: str, model_dir: str | None, *names: str
) -> list[DataFrame]:
    """Return the named tables, followed by ``model_leaves`` from ``model_dir`` (default: ``data_dir``)."""
    locations = [
        *((data_dir, name) for name in names),
        (model_dir or data_dir, "model_leaves"),
    ]
    return run_concurrently(
        spark, [partial(read_table, spark, *location) for location in locations]
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV with a header row. Header mismatches and malformed lines raise an error instead of producing nulls.

    Without ``schema``, types are inferred with an additional pass over the data. ``multi_line`` allows line
    breaks in quoted fields, but each file must then be read by a single task.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS, multiLine=multi_line)
    if schema is None:
        return reader.csv(path, inferSchema=True)
    header = [name.lower() for name in reader.csv(path).columns]
    if header != schema.names:
        raise SchemaMismatchError(
            f"The header of {path} is {header}, not {schema.names}"
        )
    return reader.csv(path, schema=schema, enforceSchema=False)


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from records, with missing fields as null. Uses Arrow to avoid Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def read_uploads(spark: SparkSession, data_dir: str) -> Uploads:
    """Read the exports from the ``telemetry_files`` table, falling back to a folder of the same name.

    Files in that folder may be any size. Those larger than ``spark.wearline.maxWholeFileBytes`` are read in parallel
    splits, unless Spark treats them as hidden or compressed. All other files become one row each, as in the table.
    """
    folder = join_path(data_dir, "telemetry_files")
    if has_table(spark, data_dir, "telemetry_files") or not exists(spark, folder):
        return Uploads(read_table(spark, data_dir, "telemetry_files"))
    is_large = F.col("_metadata.file_size") > MAX_WHOLE_FILE_BYTES.of(spark)
    should_split = is_large & ~F.col("_metadata.file_name").rlike(
        _COMPRESSED_FILE_PATTERN
    )
    has_splits = not _read_visible_files(spark, folder).where(should_split).isEmpty()
    lines = _read_split_lines(spark, folder, should_split) if has_splits else None
    return Uploads(read_upload_folder(spark, folder, without=should_split), lines)


def read_upload_folder(
    spark: SparkSession, folder: str, without: Column | None = None
) -> DataFrame:
    """Read the files under ``folder`` recursively as a ``telemetry_files`` table.

    ``received_at`` is the modification time. ``file_id`` hashes the path and that time, so a replaced file
    counts as a new one. Every file produces a row, including empty and hidden files, except for
    visible files whose ``_metadata`` matches the ``without`` predicate.
    """
    visible_files = _read_visible_files(spark, folder)
    files = visible_files if without is None else visible_files.where(~without)
    files = files.select(
        "path", F.unix_millis("modificationTime").alias("modified_at"), "content"
    )
    if visible_files.count() != get_content_summary(spark, folder).files:
        files = files.unionByName(_read_skipped_files(spark, folder))
    metadata_cols = _build_upload_metadata_columns(
        F.col("path"), F.timestamp_millis("modified_at")
    )
    return files.select(
        *metadata_cols, F.col("content").cast("string").alias("csv_text")
    )


def _read_visible_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder)
        .where("length > 0")
    )


def _build_upload_metadata_columns(
    path: Column, modification_time: Column
) -> list[Column]:
    return [
        F.xxhash64(path, modification_time).alias("file_id"),
        F.substring_index(path, "/", -1).alias("file_name"),
        to_utc_ntz(modification_time).alias("received_at"),
    ]


def _read_split_lines(
    spark: SparkSession, folder: str, file_filter: Column
) -> DataFrame:
    """Read the files matching ``file_filter`` as LF-delimited lines, with upload metadata and ``file_bytes``.

    ``split`` is the byte offset of the input split, and ``position`` increases by one per line within it. The
    result is materialized so that positions stay stable across reads.
    """
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).where(
        file_filter
    )
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return materialize(
        lines.select(
            *_build_upload_metadata_columns(
                path, F.col("_metadata.file_modification_time")
            ),
            F.col("_metadata.file_size").alias("file_bytes"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line"),
        )
    )


def _read_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files that Spark skips. The driver lists them and, where possible, executors read their contents."""
    skipped_files = (
        file
        for file in list_files_recursive(spark, folder)
        if not file.bytes or _SKIPPED_PATH_PATTERN.search(file.name)
    )
    filesystem = _get_arrow_filesystem(spark, folder)
    if filesystem is None:
        return _from_record_batches(
            spark,
            _read_file_batches(spark, folder, skipped_files),
            _FILE_CONTENTS_SCHEMA,
        )

    # Nested functions are pickled by value, so executors do not need this library installed.
    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with filesystem.open_input_stream(file["name"], compression=None) as stream:
                content = stream.read()
            yield pa.record_batch(
                {
                    "path": [file["path"]],
                    "modified_at": [file["modified_at"]],
                    "content": [content],
                }
            )

    records = (
        {**file._asdict(), "path": join_path(folder, file.name)}
        for file in skipped_files
    )
    listing = _from_record_batches(
        spark, itertools.batched(records, _FILES_PER_BATCH), _FILE_LISTING_SCHEMA
    )
    n_partitions = math.ceil(
        (listing.agg(F.sum("bytes")).first()[0] or 0) / _BYTES_PER_BATCH
    )
    return listing.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism)
    ).mapInArrow(read_contents, _FILE_CONTENTS_SCHEMA)


def _get_arrow_filesystem(spark: SparkSession, folder: str) -> FileSystem | None:
    """Return an Arrow filesystem rooted at ``folder`` for use on executors, or None if only Hadoop can access it."""
    try:
        filesystem, root = FileSystem.from_uri(
            quote(re.sub(r"^s3[an]:", "s3:", qualify_path(spark, folder)), safe="%/:@")
        )
        return (
            SubTreeFileSystem(root, filesystem)
            if filesystem.get_file_info(root).type == FileType.Directory
            else None
        )
    except (OSError, pa.ArrowException):
        return None


def _read_file_batches(
    spark: SparkSession, folder: str, files: Iterable[FileMetadata]
) -> Iterator[list[dict[str, Any]]]:
    """Yield size-bounded batches of files and their contents, read through the session's Hadoop client."""
    batch, batch_bytes = [], 0
    for file in files:
        if batch and (
            batch_bytes + file.bytes > _BYTES_PER_BATCH
            or len(batch) == _FILES_PER_BATCH
        ):
            yield batch
            batch, batch_bytes = [], 0
        path = join_path(folder, file.name)
        batch.append(
            {
                "path": path,
                "modified_at": file.modified_at,
                "content": read_bytes(spark, path),
            }
        )
        batch_bytes += file.bytes
    yield batch


def _from_record_batches(
    spark: SparkSession,
    batches: Iterable[Sequence[Mapping[str, Any]]],
    schema: StructType,
) -> DataFrame:
    """Create a DataFrame from record batches, writing each to scratch storage to limit driver memory use."""
    scratch_path = new_scratch_path(spark, "skipped-files")
    for records in batches:
        from_records(spark, records, schema).coalesce(1).write.parquet(
            scratch_path, mode="append"
        )
    return (
        spark.read.parquet(scratch_path)
        if exists(spark, scratch_path)
        else from_records(spark, [], schema)
    )
