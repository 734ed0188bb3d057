"""Output writers. Each overwrites only its own previous output and returns the rows as stored.

A failed write leaves the previous output intact. Returning the stored rows saves the caller from recomputing the plan.
Use a single :class:`TransactionalWriter` for outputs that must be committed together, such as a table and its summary.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wearline.sources.folders import releasing_shuffles, write_json
from wearline.sources.readers import CSV_DIALECT, CSV_READ_OPTIONS
from wearline.sources.release import OutputTransaction

# By default, Spark trims whitespace from strings and truncates timestamps to milliseconds.
_LOSSLESS_CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Numeric data compresses about as well at the fastest level as at any other.
_GZIP_CSV_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


class TransactionalWriter(OutputTransaction):
    """Write tables and JSON documents, replacing existing outputs only if every write succeeds.

    Methods that write a DataFrame return a function that reads it back. Call it after the ``with`` block exits.
    """

    def table(
        self, df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> Callable[[], DataFrame]:
        """Add a Parquet table to the transaction. See :func:`write_table`."""
        with releasing_shuffles(df.sparkSession):
            df.write.partitionBy(*partition_by).parquet(self.place(path), mode="append")
        return partial(self.spark.read.schema(df.schema).parquet, path)

    def csv(
        self, df: DataFrame, path: str, *, gzipped: bool = False
    ) -> Callable[[], DataFrame]:
        """Add CSV output to the transaction. See :func:`write_csv`. ``gzipped`` files are not splittable on read."""
        options = (
            _LOSSLESS_CSV_OPTIONS | CSV_DIALECT | (_GZIP_CSV_OPTIONS if gzipped else {})
        )
        concatenated_strings = F.concat_ws(
            "", *[name for name, dtype in df.dtypes if dtype == "string"]
        )
        observation = Observation()
        observed_df = df.observe(
            observation,
            F.count_if(concatenated_strings.rlike("[\r\n]")).alias("line_breaks"),
        )
        with releasing_shuffles(df.sparkSession):
            observed_df.write.options(**options).csv(self.place(path), mode="append")
        return partial(
            self.spark.read.csv,
            path,
            df.schema,
            multiLine=observation.get["line_breaks"] > 0,
            **CSV_READ_OPTIONS,
        )

    def report(self, df: DataFrame, path: str) -> Callable[[], DataFrame]:
        """Add a JSON Lines report to the transaction. See :func:`write_report`."""
        df.write.json(self.place(path), mode="append", ignoreNullFields=False)
        return partial(self.spark.read.json, path, schema=df.schema, mode="FAILFAST")

    def document(self, content: Any, path: str) -> None:
        """Add a small value, such as run settings or totals, to the transaction as a single JSON file."""
        write_json(self.spark, self.draft(path), content)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, optionally partitioned by the ``partition_by`` columns."""
    with TransactionalWriter(df.sparkSession) as writer:
        read_output = writer.table(df, path, partition_by)
    return read_output()


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a folder of CSV files with headers. If ``df`` is sorted, file name order preserves the row order.

    The files are read back in parallel splits unless a value contains a line break.
    """
    with TransactionalWriter(df.sparkSession) as writer:
        read_output = writer.csv(df, path)
    return read_output()


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Write one JSON record per row, preserving nested columns, numeric types and explicit nulls."""
    with TransactionalWriter(df.sparkSession) as writer:
        read_output = writer.report(df, path)
    return read_output()
