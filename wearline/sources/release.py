"""Replace published outputs without exposing partial writes.

New output is staged next to the current version and renamed into place once complete. The previous version
is never deleted. It moves to ``.replaced/<name>/`` in the same folder, where :func:`restore` can find it; configure a
retention policy for those folders. Renames are near-instant on HDFS and POSIX filesystems. Object stores without real
directories copy the files instead, so the commit is equally safe but slower.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import SparkSession

from wearline.sources.folders import (
    TempFolder,
    join_path,
    reserve_output_path,
    exists,
    has_data,
    move,
    list_names,
    split_path,
)

BACKUP_DIR_NAME = ".replaced"


class OutputTransaction:
    """Context manager that commits all staged outputs on success and discards them on failure.

    DataFrames that read a staging path are invalid after the block exits; read the published path instead.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._drafts: dict[str, str] = {}
        self._folders: list[TempFolder] = []

    def draft(self, path: str) -> str:
        """Return the staging path for the file or folder to be published at ``path``."""
        if path not in self._drafts:
            parent, name = split_path(self.spark, reserve_output_path(self.spark, path))
            staging_folder = TempFolder(self.spark, ".draft", parent)
            self._folders.append(staging_folder)
            self._drafts[path] = join_path(staging_folder.path, name)
        return self._drafts[path]

    def place(self, path: str) -> str:
        """Return a staging path from :meth:`draft`, or ``path`` itself if there is no existing data to protect.

        Writing directly avoids renaming a large table on its first write.
        """
        return (
            self.draft(path)
            if has_data(self.spark, reserve_output_path(self.spark, path))
            else path
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        try:
            if exc_type is None:
                _commit_staged_outputs(self.spark, self._drafts)
        finally:
            for staging_folder in self._folders:
                staging_folder.remove()


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an empty location for a single output, which is available at ``path`` once the block succeeds."""
    with OutputTransaction(spark) as transaction:
        yield transaction.place(path)


def list_previous_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the backup paths of previous versions of ``path``, oldest first."""
    backup_folder = _get_backup_folder(spark, path)
    return [join_path(backup_folder, name) for name in list_names(spark, backup_folder)]


def restore(spark: SparkSession, path: str) -> None:
    """Restore the most recent backup of ``path``, backing up the current version if there is one.

    Use this to roll back a bad release, or to recover from a process killed between two renames.
    """
    versions = list_previous_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"No earlier result of {path} is kept")
    _commit_staged_outputs(spark, {path: versions[-1]})


def _commit_staged_outputs(spark: SparkSession, successors: Mapping[str, str]) -> None:
    """Back up existing outputs and move the staged ones into place. If a move fails, roll back all earlier moves."""
    timestamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%f")
    planned_moves = []
    completed_moves = []
    for path, staged_path in successors.items():
        if exists(spark, path):
            planned_moves.append(
                (path, join_path(_get_backup_folder(spark, path), timestamp))
            )
        planned_moves.append((staged_path, path))
    try:
        for source, target in planned_moves:
            move(spark, source, target)
            completed_moves.append((source, target))
    except BaseException:
        for source, target in reversed(completed_moves):
            move(spark, target, source)
        raise
    for path in successors:
        spark.catalog.refreshByPath(path)


def _get_backup_folder(spark: SparkSession, path: str) -> str:
    parent, name = split_path(spark, path)
    return join_path(parent, BACKUP_DIR_NAME, name)
