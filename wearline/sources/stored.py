"""Crash-safe Parquet tables that are written incrementally in batches.

Each batch is written to its own numbered folder and is committed by a completion marker. Readers therefore
never see a partial batch, and write cost depends on the size of the batch rather than the size of the
table. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wearline import schemas as S
from wearline.sources.folders import (
    join_path,
    list_complete_subfolders,
    get_content_summary,
    is_complete,
    mark_complete,
)
from wearline.sources.readers import from_records

_BATCH_COLUMN = "batch"
_DELETED_COLUMN = "_deleted"


class AppendTable:
    """An append-only table partitioned by batch ID."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._written: list[int] = []

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order. The writer caches them to avoid listing the folder."""
        if self._written and not is_complete(
            self.spark, self._folder(self._written[-1] + 1)
        ):
            return self._written
        folder_names = list_complete_subfolders(self.spark, self.path)
        return sorted(
            int(name.removeprefix(f"{_BATCH_COLUMN}=")) for name in folder_names
        )

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write ``rows`` as the given batch, unless it is already committed, and return the stored batch."""
        folder = self._folder(batch_id)
        committed_ids = self.batches()
        if is_complete(self.spark, folder):
            # A replayed micro-batch must still be consumed, or the stream will not commit its state.
            rows.write.format("noop").mode("append").save()
        else:
            rows.select(*self.schema.names).write.parquet(folder, mode="overwrite")
            mark_complete(self.spark, folder)
        self._written = sorted({*committed_ids, batch_id})
        return self.read([batch_id])

    def size(self, batch_ids: Sequence[int]) -> int:
        """Return the total size of the given batches in bytes."""
        return sum(
            get_content_summary(self.spark, self._folder(batch_id)).bytes
            for batch_id in batch_ids
        )

    def read(
        self, batch_ids: Sequence[int] | None = None, *, numbered: bool = False
    ) -> DataFrame:
        """Read the given batches, or all committed batches by default. ``numbered`` adds a ``batch`` column."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        schema = S.make_schema(
            **S.get_field_types(self.schema), **{_BATCH_COLUMN: S.LONG}
        )
        if batch_ids:
            rows = self.spark.read.load(
                [self._folder(batch_id) for batch_id in batch_ids],
                "parquet",
                schema,
                basePath=self.path,
            )
        else:
            rows = from_records(self.spark, [], schema)
        return rows if numbered else rows.drop(_BATCH_COLUMN)

    def _folder(self, batch_id: int) -> str:
        return join_path(self.path, f"{_BATCH_COLUMN}={batch_id}")


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus subsequent change batches.

    Every ``compact_every`` batches are compacted into one, rewriting only their own rows. A new snapshot is written
    only once the changes reach ``snapshot_share`` of the snapshot size, which bounds write amplification by a constant
    factor. Files are sorted by key so that lookups can skip most of them. Compacted folders are no longer read, but
    are left in place for in-flight readers; cleanup is up to the storage retention policy.
    """

    compact_every = 50
    snapshot_share = 0.25

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ):
        self.schema = schema
        self.key = list(key)
        change_schema = S.make_schema(
            **S.get_field_types(schema), **{_DELETED_COLUMN: S.BOOLEAN}
        )
        self._snapshots = AppendTable(spark, join_path(path, "snapshots"), schema)
        self._merged = AppendTable(spark, join_path(path, "merged"), change_schema)
        self._changes = AppendTable(spark, join_path(path, "changes"), change_schema)

    def is_new(self) -> bool:
        """Return whether the table has no committed batches."""
        return self._next_batch() == 0

    def create(self, rows: DataFrame) -> None:
        """Write ``rows``, ideally sorted by key, as a full snapshot of the table."""
        self._snapshots.append(rows, self._next_batch())

    def upsert(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        deleted: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``rows``, delete the keys in ``deleted``, and return the upserted rows as stored.

        Streaming callers pass their micro-batch ID to make replays idempotent.
        """
        batch_id = self._next_batch() if batch_id is None else batch_id
        changes = rows.withColumn(_DELETED_COLUMN, F.lit(False))
        if deleted is not None:
            tombstones = deleted.withColumn(_DELETED_COLUMN, F.lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        stored_changes = self._changes.append(
            changes.sortWithinPartitions(*self.key), batch_id
        )
        self._compact()
        return self._live(stored_changes)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Return the current row for each key.

        ``key_filter`` filters rows by their key columns. It is applied before versions are compared, so only
        the matching keys are shuffled.
        """
        snapshot_ids, merged_ids, recent_ids = self._current_batches()
        if not merged_ids and not recent_ids:
            return key_filter(self._snapshots.read(snapshot_ids))
        changes = self._newest_changes(merged_ids, recent_ids, key_filter)
        if not snapshot_ids:
            return self._live(changes)
        return self._live(changes).unionByName(
            self._unchanged(key_filter(self._snapshots.read(snapshot_ids)), changes)
        )

    def _unchanged(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        # Compare keys as structs to make the join null-safe.
        changed_keys = changes.select(F.struct(*self.key).alias("changed"))
        return snapshot.join(
            changed_keys, F.struct(*self.key) == F.col("changed"), "left_anti"
        )

    def _next_batch(self) -> int:
        return max([-1, *self._snapshots.batches(), *self._changes.batches()]) + 1

    def _current_batches(self) -> tuple[list[int], list[int], list[int]]:
        """Return the IDs of the latest snapshot (if any), later compacted batches, and remaining change batches."""
        snapshot_ids = self._snapshots.batches()[-1:]
        merged_ids = [
            batch_id
            for batch_id in self._merged.batches()
            if batch_id > max(snapshot_ids, default=-1)
        ]
        last_compacted_id = max([-1, *snapshot_ids, *merged_ids])
        return (
            snapshot_ids,
            merged_ids,
            [
                batch_id
                for batch_id in self._changes.batches()
                if batch_id > last_compacted_id
            ],
        )

    def _newest_changes(
        self,
        merged_ids: Sequence[int],
        recent_ids: Sequence[int],
        key_filter: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        sources = ((self._merged, merged_ids), (self._changes, recent_ids))
        change_dfs = [
            table.read(batch_ids, numbered=True)
            for table, batch_ids in sources
            if batch_ids
        ]
        changes = key_filter(reduce(DataFrame.unionByName, change_dfs))
        if len(merged_ids) + len(recent_ids) == 1:
            return changes
        value_cols = [
            name for name in self._changes.schema.names if name not in self.key
        ]
        latest_values = F.max_by(F.struct(*value_cols), _BATCH_COLUMN).alias("newest")
        return (
            changes.groupBy(*self.key).agg(latest_values).select(*self.key, "newest.*")
        )

    def _compact(self) -> None:
        snapshot_ids, merged_ids, recent_ids = self._current_batches()
        if len(recent_ids) < self.compact_every:
            return
        change_bytes = self._merged.size(merged_ids) + self._changes.size(recent_ids)
        if change_bytes >= self.snapshot_share * self._snapshots.size(snapshot_ids):
            self._snapshots.append(self.read().orderBy(*self.key), recent_ids[-1])
        else:
            self._merged.append(
                self._newest_changes([], recent_ids, lambda rows: rows).orderBy(
                    *self.key
                ),
                recent_ids[-1],
            )

    def _live(self, changes: DataFrame) -> DataFrame:
        return changes.filter(~F.col(_DELETED_COLUMN)).select(*self.schema.names)
