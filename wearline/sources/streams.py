"""Streaming readers for the input tables."""

from __future__ import annotations

import math
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.sources.folders import (
    join_path,
    list_complete_subfolders,
    is_complete,
    is_folder,
    mark_complete,
    modified_at,
)
from wearline.sources.readers import read_table, resolve_table_path

# On a large backlog, limits the work lost to an interruption and the data a hot key can send to one task.
MAX_FILES_PER_BATCH = 2000


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, folder: str, n_batches: int = 3
) -> DataFrame:
    """Read a table as a stream with its declared schema, in roughly ``n_batches`` micro-batches.

    A folder of Parquet files is streamed in place, and new files are picked up as they arrive. A micro-batch cannot
    read part of a file, so any other table is first split into staged files under ``folder``. The same applies to
    the initial file of a folder that starts with only one. If a staged table has changed since the last call and is
    not a Parquet folder, it is redelivered in full, which the jobs handle like any other redelivery.
    """
    df = read_table(spark, data_dir, name)
    source_path = resolve_table_path(spark, data_dir, name)
    staging_dir = join_path(folder, "inbox", name)
    input_files = df.inputFiles()

    def read_parquet_stream(path: str, n_files: int) -> DataFrame:
        files_per_batch = min(math.ceil(n_files / n_batches) or 1, MAX_FILES_PER_BATCH)
        return (
            spark.readStream.schema(S.TABLE_SCHEMAS[name])
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(path)
        )

    def stage_and_stream(version: str) -> DataFrame:
        if not is_complete(spark, version_dir := join_path(staging_dir, version)):
            rows_per_file = math.ceil(df.count() / n_batches)
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                version_dir, mode="overwrite"
            )
            mark_complete(spark, version_dir)
        return read_parquet_stream(
            join_path(staging_dir, "*"),
            len(spark.read.schema(df.schema).parquet(version_dir).inputFiles()),
        )

    if not (source_path.endswith(".parquet") and is_folder(spark, source_path)):
        return stage_and_stream(str(modified_at(spark, source_path)))
    staged_files = list_complete_subfolders(spark, staging_dir)
    if not staged_files and len(input_files) != 1:
        return read_parquet_stream(source_path, len(input_files))
    (first_file,) = staged_files or [posixpath.basename(input_files[0])]
    later_files_stream = read_parquet_stream(source_path, len(input_files)).filter(
        F.col("_metadata.file_name") != first_file
    )
    return stage_and_stream(first_file).unionByName(later_files_stream)
