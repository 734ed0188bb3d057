"""Run streaming queries that write to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wearline.sources.folders import join_path, is_local
from wearline.sources.stored import AppendTable, KeyedTable

# State is unbounded without a watermark, so keep it on disk in RocksDB. Explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Sink:
    """A streaming DataFrame and its ``foreachBatch`` writer. ``store`` must be idempotent, as batches can be replayed."""

    name: str
    rows: DataFrame
    store: Callable[[DataFrame, int], object]
    output_mode: str = "append"


@dataclass(frozen=True)
class StreamJob:
    """The streaming queries that maintain one result table. Their checkpoints are stored under ``folder``."""

    folder: str
    result: AppendTable | KeyedTable
    sinks: Sequence[Sink]

    def start(self, **trigger: Any) -> list[StreamingQuery]:
        """Start or resume the queries with the given trigger, for example ``processingTime="1 minute"``."""
        with _apply_state_settings(self.sinks[0].rows.sparkSession):
            return [
                sink.rows.writeStream.outputMode(sink.output_mode)
                .foreachBatch(sink.store)
                .trigger(**trigger)
                .start(
                    checkpointLocation=join_path(self.folder, "checkpoints", sink.name)
                )
                for sink in self.sinks
            ]

    def catch_up(self) -> DataFrame:
        """Process all currently available input, then stop and return the result table."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result.read()


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch DataFrame for reuse within the context and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query retains the settings it was started with."""
    defaults = dict(STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition has its own state store, and Spark's default of 200 overloads a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
