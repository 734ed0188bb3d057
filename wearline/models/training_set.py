"""Training data that is counted, fingerprinted and checkpointed once, then reused across fits."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.functions.numeric import finite_or_null
from wearline.models.trees import ZERO_WITH_LAMBDA
from wearline.settings import MAX_CLASSES
from wearline.sources.folders import enable_checkpoints, releasing_shuffles

# MLlib rejects missing values, so they are imputed with a sentinel below all real values, which a split can isolate.
MISSING_SENTINEL = -1e30

# Boosting runs one Spark job per tree level. Smaller tasks are dominated by overhead, and larger ones strain the cache.
MIN_ROWS_PER_TASK = 30_000
MAX_ROWS_PER_TASK = 1_000_000

VECTOR_COL = "_vector"


class Tally(NamedTuple):
    """Row count and checksum per fold and, for classifiers, per class. The checksum covers keys, label and features."""

    fold: int | None
    state: str | None
    n_rows: int
    checksum: int | None


class Layouts:
    """Caches the rows that have any of ``labels`` as checkpoints, which survive executor loss and keep tasks small.

    MLlib samples by row position. Partitioning and sorting based only on the row count and keys makes a fit
    reproducible on any cluster, and independent of columns and rows that are not used for training. Labels that need
    the same number of partitions can therefore share a checkpoint.
    """

    def __init__(self, rows: DataFrame, labels: Sequence[str], features: Sequence[str]):
        self._rows = (
            rows
            if "fold" in rows.columns
            else rows.withColumn("fold", F.lit(None).cast("int"))
        )
        self._labels = list(labels)
        self._features = features
        self._by_tasks: dict[int, DataFrame] = {}
        self._turn = threading.Lock()

    def examples(self, label: str, n_rows: int) -> DataFrame:
        """Return the rows with a non-null ``label``. Their count, ``n_rows``, determines the partitioning."""
        # Above the minimum size, partition count and size grow at the same rate until the size reaches its maximum.
        n_partitions = math.ceil(
            max(1, math.sqrt(n_rows / MIN_ROWS_PER_TASK), n_rows / MAX_ROWS_PER_TASK)
        )
        return (
            self._stored(n_partitions)
            .filter(F.isnotnull(label))
            .select(label, "fold", VECTOR_COL)
        )

    def narrowed(self, features: Sequence[str]) -> Layouts:
        """Return a cache for a subset of the features, projected from this one to avoid another shuffle."""
        return (
            self
            if list(features) == list(self._features)
            else _ProjectedCheckpointCache(self, features)
        )

    def _stored(self, n_partitions: int) -> DataFrame:
        """Return the checkpoint for ``n_partitions``. The first caller creates it while other threads block."""
        with self._turn:
            if n_partitions not in self._by_tasks:
                self._by_tasks[n_partitions] = self._lay_out(n_partitions)
            return self._by_tasks[n_partitions]

    def _lay_out(self, n_partitions: int) -> DataFrame:
        spark = self._rows.sparkSession
        enable_checkpoints(spark)
        labelled = self._rows.filter(reduce(or_, map(F.isnotnull, self._labels)))
        # Assemble the vector first: the shuffle and sort copy it as one block, but separate columns value by value.
        assembled = labelled.select(
            *S.READING_KEY, *self._labels, "fold", feature_vector(self._features)
        )
        ordered = assembled.repartition(
            n_partitions, *S.READING_KEY
        ).sortWithinPartitions(*S.READING_KEY)
        with releasing_shuffles(spark):
            return ordered.drop(*S.READING_KEY).checkpoint()


class _ProjectedCheckpointCache(Layouts):
    def __init__(self, parent: Layouts, features: Sequence[str]):
        super().__init__(parent._rows, parent._labels, features)
        self._wide = parent

    def _lay_out(self, n_partitions: int) -> DataFrame:
        df = self._wide._stored(n_partitions).withColumn(
            VECTOR_COL, vector_to_array(F.col(VECTOR_COL))
        )
        values = F.array(
            *[
                F.col(VECTOR_COL)[self._wide._features.index(name)]
                for name in self._features
            ]
        )
        return df.select(
            *self._labels, "fold", _as_vector(values, len(self._features))
        ).checkpoint()


@dataclass(frozen=True)
class TrainingSet:
    """The labelled rows of a feature table, or of a subset of its folds.

    Row counts, classes and version are derived from ``tallies``, so a fit needs no extra Spark job to compute them.
    """

    spark: SparkSession
    label: str
    features: tuple[str, ...]
    tallies: tuple[Tally, ...]
    _examples: Callable[[], DataFrame]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        label: str,
        features: Sequence[str],
        *,
        folds: int = 0,
        layouts: Layouts | None = None,
        versioned: bool = True,
    ) -> TrainingSet:
        """Build a training set from the rows with a non-null ``label``.

        If ``folds`` is set, the ``fold`` column must assign the rows to that many folds. Training sets with the same
        rows and features can share a checkpoint cache through ``layouts``. If ``versioned`` is false, the set has no
        :attr:`version`, and its rows are counted without reading or computing the features.
        """
        spark = rows.sparkSession
        fold = F.col("fold") if folds else F.lit(None).cast("int")
        labelled = rows.filter(F.isnotnull(label)).withColumn("fold", fold)
        state = F.col(label) if label == S.STATE else F.lit(None).cast("string")
        checksum = F.sum(
            F.xxhash64(*S.READING_KEY, label, _imputed_feature_array(features)).cast(
                "decimal(28)"
            )
        )
        grouped = labelled.groupBy("fold", state.alias("state"))
        stats_df = grouped.agg(F.count("*"), checksum if versioned else F.lit(None))
        stats_rows = stats_df.take(max(folds, 1) * MAX_CLASSES.of(spark) + 1)
        fold_stats = tuple(
            Tally(*fields, int(hash_sum) if versioned else None)
            for *fields, hash_sum in stats_rows
        )
        layouts = layouts or Layouts(labelled, [label], features)
        training = cls(
            spark,
            label,
            tuple(features),
            fold_stats,
            lambda: layouts.examples(label, training.n_rows),
        )
        validate_classes(spark, training.classes)
        return training

    @property
    def examples(self) -> DataFrame:
        """The label, ``fold`` and feature vector of each row, checkpointed on first access."""
        return self._examples()

    @property
    def n_rows(self) -> int:
        """The number of rows."""
        return sum(stats.n_rows for stats in self.tallies)

    @property
    def classes(self) -> list[str]:
        """The distinct wear states in alphabetical order, which determines their class indices."""
        return sorted({stats.state for stats in self.tallies} - {None})

    @property
    def folds(self) -> list[int]:
        """The non-empty folds."""
        return sorted({stats.fold for stats in self.tallies} - {None})

    @property
    def version(self) -> str:
        """A fingerprint of the rows. It changes with any training value, but not with row order or storage format."""
        if any(stats.checksum is None for stats in self.tallies):
            raise ValueError("This training set is not versioned")
        return f"{sum(stats.checksum for stats in self.tallies) % 2**64:016x}"

    def fold(self, fold_no: int) -> TrainingSet:
        """Return the subset containing only the given fold."""
        return self._of_folds([fold_no])

    def without_fold(self, fold_no: int) -> TrainingSet:
        """Return the subset containing every fold except the given one."""
        return self._of_folds([fold for fold in self.folds if fold != fold_no])

    def _of_folds(self, folds: list[int]) -> TrainingSet:
        fold_stats = tuple(stats for stats in self.tallies if stats.fold in folds)
        return replace(
            self,
            tallies=fold_stats,
            _examples=lambda: self.examples.filter(F.col("fold").isin(folds)),
        )


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the given columns into a feature vector for MLlib's tree models."""
    # Without the lambda, codegen fuses reading and scoring a few dozen features into a method too large to JIT-compile.
    return _as_vector(
        _imputed_feature_array(features, MISSING_SENTINEL + F.expr(ZERO_WITH_LAMBDA)),
        len(features),
    )


def validate_classes(spark: SparkSession, classes: Sequence[str]) -> None:
    """Raise ``ValueError`` if the label has too many distinct values, which suggests a free-text column."""
    if len(classes) > (limit := MAX_CLASSES.of(spark)):
        raise ValueError(
            f"{S.STATE} has more than {limit} different values; raise {MAX_CLASSES.key} if they are real"
        )


def _as_vector(values: Column, size: int) -> Column:
    return array_to_vector(values).alias(
        VECTOR_COL, metadata={"ml_attr": {"num_attrs": size}}
    )


def _imputed_feature_array(
    features: Sequence[str], fill_value: Column | float = MISSING_SENTINEL
) -> Column:
    return F.array(
        *[
            F.coalesce(finite_or_null(F.col(name).cast("double")), F.lit(fill_value))
            for name in features
        ]
    )
