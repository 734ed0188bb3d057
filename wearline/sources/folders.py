"""Shared storage utilities: scratch paths, completion markers and small-file I/O."""

from __future__ import annotations

import contextlib
import functools
import json
import posixpath
import tempfile
import threading
import uuid
from collections.abc import Iterator
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Spark's readers skip names that start with an underscore. Unlike _SUCCESS, this marker does not depend on
# the cluster's output committer.
COMPLETE_MARKER = "_COMPLETE"

# Per-session stack of previous SHUFFLE_CLEANUP_KEY values. The last thread to exit restores the user's original value.
_saved_cleanup_settings: dict[SparkSession, list[str]] = {}
_cleanup_lock = threading.Lock()


class ContentSummary(NamedTuple):
    """File count and total size in bytes."""

    files: int
    bytes: int


class FileMetadata(NamedTuple):
    """A file's relative path, size in bytes and modification time in epoch milliseconds."""

    name: str
    bytes: int
    modified_at: int


class TempFolder:
    """A uniquely named temporary folder. It is private to its creator, which can safely delete it."""

    def __init__(self, spark: SparkSession, prefix: str, parent: str | None = None):
        """Generate a unique path under ``parent``, or under the session's scratch root by default."""
        self._spark = spark
        self._path = (
            join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
            if parent
            else new_scratch_path(spark, prefix)
        )

    @property
    def path(self) -> str:
        """The folder's path. The folder does not exist until something is written to it."""
        return self._path

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


def join_path(folder: str, *parts: str) -> str:
    """Join ``folder`` and ``parts`` with forward slashes."""
    return posixpath.join(str(folder), *parts)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_root(spark: SparkSession) -> str:
    """The folder for scratch data that every executor can reach, named by ``spark.checkpoint.dir``.

    A local session that names none gets a temporary folder, which goes away with the process.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_local_root().name


@functools.cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="wearline-", ignore_cleanup_errors=True)


def enable_checkpoints(spark: SparkSession) -> None:
    """Default the checkpoint directory to the shared root, so iterative algorithms can truncate their lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_root(spark))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root, for temporary data that need not outlive the application."""
    return join_path(
        _create_scratch_root(spark, get_shared_root(spark)),
        f"{prefix}-{uuid.uuid4().hex}",
    )


@functools.cache
def _create_scratch_root(spark: SparkSession, root: str) -> str:
    """Create a per-session scratch folder that Hadoop deletes when the JVM exits."""
    fs, hadoop_path = _get_fs_and_path(
        spark, path := join_path(root, f"scratch-{uuid.uuid4().hex}")
    )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique output path under the shared root."""
    return (
        str(output_dir)
        if output_dir
        else join_path(get_shared_root(spark), f"output-{uuid.uuid4().hex}")
    )


@contextlib.contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query started in this block as soon as the query finishes.

    Otherwise they remain until garbage collection, so a job would accumulate the shuffle files of all its steps.
    """
    with _cleanup_lock:
        _saved_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, _saved_cleanup_settings[spark].pop())
            if not _saved_cleanup_settings[spark]:
                del _saved_cleanup_settings[spark]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch Parquet files and read it back, to avoid recomputation in plans that reuse it.

    Unlike cached blocks, the files survive executor loss and give the optimizer accurate size statistics. They are
    deleted when the application ends.
    """
    path = new_scratch_path(df.sparkSession, "table")
    with releasing_shuffles(df.sparkSession):
        # Dictionary encoding doubles the write time for measurements, which is not worth it for short-lived files.
        df.write.option("parquet.enable.dictionary", False).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file or a non-empty folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext()


def split_path(spark: SparkSession, path: str) -> tuple[str, str]:
    """Split ``path`` into its fully qualified parent and its base name."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    return hadoop_path.getParent().toString(), hadoop_path.getName()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a small folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(status.getPath().getName() for status in statuses)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves independently of the session's default file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def modified_at(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or folder, in epoch milliseconds."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def get_content_summary(spark: SparkSession, path: str) -> ContentSummary:
    """Return the recursive file count and total size of ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return ContentSummary(summary.getFileCount(), summary.getLength())


def list_files_recursive(spark: SparkSession, folder: str) -> Iterator[FileMetadata]:
    """Yield all files under ``folder``, including hidden ones. The listing is paginated, never fully held in memory."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    root = fs.makeQualified(hadoop_path).toString()
    file_iterator = fs.listFiles(hadoop_path, True)
    while file_iterator.hasNext():
        status = file_iterator.next()
        relative_path = status.getPath().toString().removeprefix(root).lstrip("/")
        yield FileMetadata(relative_path, status.getLen(), status.getModificationTime())


def reserve_output_path(spark: SparkSession, path: str) -> str:
    """Reserve ``path`` as an output that later runs may overwrite, and return it.

    A hidden marker file next to the path records ownership. Existing data without a marker, such as an input
    of the same name, was not written by this library and is never overwritten.
    """
    parent, name = split_path(spark, path)
    fs, marker = _get_fs_and_path(spark, join_path(parent, f".{name}.wearline"))
    if not fs.exists(marker):
        if has_data(spark, path):
            raise FileExistsError(f"{path} holds data that this library did not write")
        fs.create(marker).close()
    return path


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the completion marker to indicate that ``folder`` is fully written."""
    fs, marker = _get_fs_and_path(spark, join_path(folder, COMPLETE_MARKER))
    fs.create(marker).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a completion marker."""
    return exists(spark, join_path(folder, COMPLETE_MARKER))


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct subfolders of ``folder`` that have a completion marker."""
    fs, pattern = _get_fs_and_path(spark, join_path(folder, "*", COMPLETE_MARKER))
    return sorted(
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or []
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a single small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with contextlib.closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a single small file as bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with contextlib.closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small value, such as a run's settings or totals, as a single JSON file."""
    write_bytes(spark, path, json.dumps(content, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by :func:`write_json`."""
    return json.loads(read_bytes(spark, path))


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
