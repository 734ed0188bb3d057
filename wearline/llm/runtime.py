"""Shared Spark utilities for the corpus operators: Arrow UDFs, staging tables and salted joins for skewed keys."""

from __future__ import annotations

import io
import math
import re
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from wearline.sources.folders import (
    TempFolder,
    join_path,
    releasing_shuffles,
    new_scratch_path,
    write_bytes,
)

Batches = Iterator[pa.RecordBatch]

CODE_ARCHIVE = "wearline-code.zip"

# Rows in staging tables can be megabytes in size, so the Parquet writer must check its buffer size after every row.
TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

MIN_SHARDS = 16
ROWS_PER_SALT = 200
MAX_SALTED_KEYS = 20_000


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls replaced by empty strings, and any ``extra_cols``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def total_bytes(docs: DataFrame) -> int:
    """Return the corpus size in bytes, including a small per-row overhead so that empty texts also count."""
    return docs.agg(F.sum(F.octet_length("text").cast("long") + 16)).first()[0] or 0


def shard_count(total: int, per_shard: int) -> int:
    """Return the number of hash shards needed to split ``total`` into shards of about ``per_shard`` or less."""
    return max(MIN_SHARDS, math.ceil(total / per_shard))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` after shipping this package to the executors."""
    ship_code(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` after shipping this package to the executors. The caller must bound the group size."""
    ship_code(df.sparkSession)
    return df.groupBy(key).applyInArrow(lambda group: func(group), schema)


def map_cogroups(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two grouped DataFrames by key and run ``applyInArrow`` on each pair of groups."""
    ship_code(left.session)
    return left.cogroup(right).applyInArrow(
        lambda left_group, right_group: func(left_group, right_group), schema
    )


def ship_code(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application."""
    if any(path.endswith(CODE_ARCHIVE) for path in spark.sparkContext.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        folders = [("wearline", resources.files("wearline"))]
        for prefix, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((join_path(prefix, entry.name), entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(join_path(prefix, entry.name), entry.read_bytes())
    path = join_path(new_scratch_path(spark, "code"), CODE_ARCHIVE)
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a shared folder's URI to a PyArrow filesystem and path that tasks can use."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def stage(df: DataFrame, folder: TempFolder | None = None) -> DataFrame:
    """Materialize ``df`` as a staging table in the shared folder and let Spark release its upstream shuffle files.

    This truncates the lineage, and the table survives executor loss. Only one step's shuffle files are on disk at a
    time. Pass ``folder`` to be able to delete the table before the application ends.
    """
    path = (folder or TempFolder(df.sparkSession, "stage")).path
    store(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store(df: DataFrame, empty_folder: str) -> None:
    """Write ``df`` as Parquet tuned for large rows and let Spark release its upstream shuffle files."""
    with releasing_shuffles(df.sparkSession):
        df.write.options(**TABLE_OPTIONS).parquet(empty_folder, mode="append")


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str,
    key_counts: DataFrame | None = None,
):
    """Inner join on ``key``, salting the hot keys of ``skewed_df``.

    Rows with a hot key are salted by a hash of ``salt_by``, and the matching ``lookup_df`` rows are replicated for
    each salt. Only the list of the ``MAX_SALTED_KEYS`` most frequent keys is broadcast; any other key accounts for
    less than ``1 / MAX_SALTED_KEYS`` of the rows. Pass ``key_counts``, with the row count per key in ``size``, to
    reuse existing counts.
    """
    key_counts = (
        skewed_df.groupBy(key).agg(F.count("*").alias("size"))
        if key_counts is None
        else key_counts
    )
    num_partitions = int(
        skewed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = (
        key_counts.filter(F.col("size") > ROWS_PER_SALT)
        .orderBy(F.desc("size"), key)
        .limit(MAX_SALTED_KEYS)
    )
    target_salts = F.least(F.ceil(F.col("size") / ROWS_PER_SALT), F.lit(num_partitions))
    salts_by_key = F.broadcast(hot_keys.select(key, target_salts.alias("salts")))
    num_salts = F.coalesce("salts", F.lit(1))
    salted_df = skewed_df.join(salts_by_key, key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), num_salts)
    )
    replicated_df = lookup_df.join(salts_by_key, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("salts")
        .join(replicated_df.drop("salts"), [key, "salt"])
        .drop("salt")
    )
