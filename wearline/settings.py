"""Spark configuration options read by the library. Each is an integer with a default."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """A Spark configuration key and its default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# One ensemble is trained per class, so cap label cardinality to guard against free text in a label column.
MAX_CLASSES = Setting("spark.wearline.maxClasses", 32)

# Limits model size, since a model is serialized with every task that uses it. The default allows 600 full trees of depth 8.
MAX_LEAVES = Setting("spark.wearline.maxLeaves", 200_000)

# Minimum rows per segment when splitting a group. Smaller segments are not worth the overhead.
MIN_SEGMENT_ROWS = Setting("spark.wearline.minSegmentRows", 50_000)

# Target rows per shuffle partition for large tables, so that each task can sort or merge within a small heap.
ROWS_PER_TASK = Setting("spark.wearline.taskRows", 250_000)

# Uploaded files up to this size are parsed by a single task. The lines of larger files are distributed across tasks.
MAX_WHOLE_FILE_BYTES = Setting("spark.wearline.maxWholeFileBytes", 16 << 20)

# Feature tables above this row count are written as gzipped CSV. Plain CSV is over 20 times the size of the Parquet input.
MAX_PLAIN_CSV_ROWS = Setting("spark.wearline.maxPlainCsvRows", 1_000_000)
