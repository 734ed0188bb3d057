"""Persist fitted models as directories of JSON values (``model.json``), NumPy arrays (``arrays.npz``) and Parquet.

Nothing is pickled, so loading a model cannot execute arbitrary code. An existing model is only replaced once the new
one has been fully written.
"""

from __future__ import annotations

import io
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wearline.llm.runtime import store
from wearline.sources.folders import (
    join_path,
    is_complete,
    mark_complete,
    read_bytes,
    read_json,
    write_bytes,
    write_json,
)
from wearline.sources.release import replacing


class ModelArtifact(NamedTuple):
    """The serializable state of a model of a given ``kind``. Data that scales with the corpus belongs in ``table``."""

    kind: str
    values: Mapping[str, Any]
    arrays: Sequence[np.ndarray] = ()
    table: DataFrame | None = None

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the model to the directory ``path``."""
        buffer = io.BytesIO()
        np.savez_compressed(buffer, *self.arrays)
        with replacing(spark, path) as output_dir:
            if self.table is not None:
                store(self.table, join_path(output_dir, "table"))
            write_bytes(spark, join_path(output_dir, "arrays.npz"), buffer.getvalue())
            metadata = {
                "kind": self.kind,
                "has_table": self.table is not None,
                "values": self.values,
            }
            write_json(spark, join_path(output_dir, "model.json"), metadata)
            mark_complete(spark, output_dir)

    @classmethod
    def read(cls, spark: SparkSession, path: str, kind: str) -> ModelArtifact:
        """Load a model saved by :meth:`write`. Raise if the directory is incomplete or ``kind`` does not match."""
        if not is_complete(spark, path):
            raise FileNotFoundError(f"{path} holds no complete model")
        metadata = read_json(spark, join_path(path, "model.json"))
        if metadata["kind"] != kind:
            raise ValueError(
                f"{path} holds a model for {metadata['kind']}, not for {kind}"
            )
        with np.load(
            io.BytesIO(read_bytes(spark, join_path(path, "arrays.npz")))
        ) as arrays:
            table = (
                spark.read.parquet(join_path(path, "table"))
                if metadata["has_table"]
                else None
            )
            return cls(kind, metadata["values"], list(arrays.values()), table)
