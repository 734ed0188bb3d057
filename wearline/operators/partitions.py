"""Repartitioning that keeps the number of rows per task constant as a table grows.

Spark caps the number of tasks at ``spark.sql.shuffle.partitions`` and coalesces partitions by compressed size.
Readings take many times that much memory in a sort or a hash table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wearline.settings import ROWS_PER_TASK


def repartition_by_key(
    df: DataFrame, n_rows: float, key_cols: Sequence[str], *, ordered: bool = False
) -> DataFrame:
    """Repartition about ``n_rows`` rows by ``key_cols``, by range if ``ordered``. Small inputs use Spark's sizing."""
    spark = df.sparkSession
    repartition = df.repartitionByRange if ordered else df.repartition
    n_tasks = math.ceil(n_rows / ROWS_PER_TASK.of(spark))
    return (
        repartition(max(n_tasks, spark.sparkContext.defaultParallelism), *key_cols)
        if n_tasks > 1
        else repartition(*key_cols)
    )
