"""Gradient-boosted trees on MLlib: a regressor for remaining useful life (RUL) and a classifier for wear state."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from functools import partial
from typing import Any, ClassVar

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.concurrency import (
    MAX_CONCURRENT_JOBS,
    WeightedSemaphore,
    get_cache_capacity_bytes,
    run_concurrently,
)
from wearline.functions.grading import argmax_label
from wearline.models.training_set import (
    MAX_ROWS_PER_TASK,
    MISSING_SENTINEL,
    VECTOR_COL,
    Layouts,
    TrainingSet,
    validate_classes,
    feature_vector,
)
from wearline.models.trees import Ensemble, Leaf, Split, PathStep
from wearline.settings import MAX_CLASSES, MAX_LEAVES
from wearline.sources.folders import join_path, read_json, new_scratch_path, write_json
from wearline.sources.release import replacing

# Candidate thresholds per feature. MLlib's default of 32 is too coarse for a state with 2% of the rows.
MAX_BINS = 128

SEED = 42

# Margin for a state absent from the training data. It is far below any real margin, so the state is never predicted.
UNSEEN_STATE_MARGIN = -1e6

# Small fits are dominated by scheduling latency, so run more of them than there are cores to keep the cores busy.
MAX_CONCURRENT_FITS = 2 * MAX_CONCURRENT_JOBS

# Shared across all searches, folds and classes, because every running fit caches a copy of its training rows.
_FIT_CAPACITY = WeightedSemaphore()

# Size of a cached row: one bin per feature, plus the objects holding its label and its errors after the latest trees.
BYTES_PER_BIN = 4
BYTES_PER_ROW = 230


@dataclass(frozen=True)
class Settings:
    """Boosting hyperparameters. Rows are subsampled per tree and features per node."""

    trees: int
    max_depth: int
    learning_rate: float
    row_fraction: float = 1.0
    feature_fraction: float = 1.0
    min_leaf_rows: int = 1

    def mllib_params(self) -> dict[str, Any]:
        """Return the settings as MLlib estimator parameters."""
        return {
            "featuresCol": VECTOR_COL,
            "maxIter": self.trees,
            "maxDepth": self.max_depth,
            "stepSize": self.learning_rate,
            "subsamplingRate": self.row_fraction,
            # Without the decimal point, "1" would mean one feature.
            "featureSubsetStrategy": str(float(self.feature_fraction)),
            "minInstancesPerNode": self.min_leaf_rows,
            "maxBins": MAX_BINS,
            "seed": SEED,
        }


@dataclass(frozen=True)
class BoostedModel(ABC):
    """A fitted model with its features, its settings and, for a classifier, its classes ordered by class index."""

    features: Sequence[str]
    settings: Settings
    boosters: Sequence[Any]
    classes: Sequence[str] = ()

    name: ClassVar[str]
    label: ClassVar[str]
    booster_type: ClassVar[type]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        settings: Settings,
        features: Sequence[str] = S.MODEL_FEATURES,
        layouts: Layouts | None = None,
    ) -> BoostedModel:
        """Fit on the rows of a feature table where this model's label is not null.

        Models trained on the same rows and features can share the ``layouts`` checkpoint cache.
        """
        return cls.fit_on(
            TrainingSet.of(rows, cls.label, features, layouts=layouts, versioned=False),
            settings,
        )

    @classmethod
    @abstractmethod
    def fit_on(cls, training: TrainingSet, settings: Settings) -> BoostedModel:
        """Fit on a training set, which can be reused across fits."""

    @property
    def description(self) -> dict[str, Any]:
        """JSON-serializable model metadata, excluding the trees."""
        return {
            "features": self.features,
            "classes": self.classes,
            "settings": asdict(self.settings),
        }

    def with_margins(self, rows: DataFrame) -> DataFrame:
        """Add a ``margins`` array column with the raw score of each ensemble. Features may be null."""
        scored_df = (
            rows
            if VECTOR_COL in rows.columns
            else rows.select("*", feature_vector(self.features))
        )
        margin_cols = [f"_margin{i}" for i in range(len(self.boosters))]
        for name, booster in zip(margin_cols, self.boosters):
            scored_df = self._add_margin(scored_df, booster, name)
        return scored_df.select(*rows.columns, F.array(*margin_cols).alias("margins"))

    def predict(self, rows: DataFrame, name: str = "predicted") -> DataFrame:
        """Add the prediction as column ``name``. Features may be null."""
        return (
            self.with_margins(rows)
            .withColumn(name, self._decide(F.col("margins")))
            .drop("margins")
        )

    def compare(
        self, rows: DataFrame, keep: Sequence[str] = S.READING_KEY
    ) -> DataFrame:
        """Return the ``keep`` columns with the label as ``actual`` and the prediction as ``predicted``."""
        predictions_df = self.predict(rows)
        actual = F.col(self.label).cast(predictions_df.schema["predicted"].dataType)
        return predictions_df.select(*keep, actual.alias("actual"), "predicted")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the ensembles, feature order and classes. An existing model is kept until the write completes."""
        with replacing(spark, path) as output_path:
            targets = zip(self.boosters, _booster_paths(output_path, self.description))
            run_concurrently(
                spark, [partial(booster.save, folder) for booster, folder in targets]
            )
            write_json(spark, join_path(output_path, "model.json"), self.description)

    def ensembles(self, spark: SparkSession) -> list[Ensemble]:
        """Return the trees of an unsaved model by writing it to a scratch path; see :func:`load_saved_ensembles`."""
        path = new_scratch_path(spark, "model")
        self.save(spark, path)
        return load_saved_ensembles(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        """Load a model written by :meth:`save`."""
        description = read_json(spark, join_path(path, "model.json"))
        folders = _booster_paths(path, description)
        boosters = run_concurrently(
            spark, [partial(cls.booster_type.load, folder) for folder in folders]
        )
        return cls(
            description["features"],
            Settings(**description["settings"]),
            boosters,
            description["classes"],
        )

    @staticmethod
    @abstractmethod
    def _add_margin(rows: DataFrame, booster: Any, name: str) -> DataFrame:
        """Add one ensemble's raw score as column ``name``."""

    @abstractmethod
    def _decide(self, margins: Column) -> Column:
        """Convert the raw scores to a prediction."""


class RulModel(BoostedModel):
    """Regressor for remaining useful life in cycles, fitted with squared error loss. Predictions are not clipped."""

    name = "rul"
    label = S.RUL
    booster_type = GBTRegressionModel

    @classmethod
    def fit_on(cls, training: TrainingSet, settings: Settings) -> RulModel:
        _require_rows(training)
        learner = GBTRegressor(
            labelCol=cls.label, lossType="squared", **settings.mllib_params()
        )
        return cls(
            training.features, settings, [_boost(learner, training.examples, training)]
        )

    @staticmethod
    def _add_margin(
        rows: DataFrame, booster: GBTRegressionModel, name: str
    ) -> DataFrame:
        return booster.transform(rows, {booster.predictionCol: name})

    def _decide(self, margins: Column) -> Column:
        return margins[0]


class StateModel(BoostedModel):
    """Wear state classifier. Uses one-vs-rest because MLlib's GBT supports only binary classification."""

    name = "state"
    label = S.STATE
    booster_type = GBTClassificationModel

    @classmethod
    def fit_on(
        cls, training: TrainingSet, settings: Settings, classes: Sequence[str] = ()
    ) -> StateModel:
        """Fit one ensemble for each of ``classes``, defaulting to the states in the training set."""

        def fit_one_vs_rest(state: str) -> GBTClassificationModel:
            examples = training.examples.withColumn(
                "is_state", (F.col(cls.label) == state).cast("double")
            )
            return _boost(
                GBTClassifier(labelCol="is_state", **settings.mllib_params()),
                examples,
                training,
            )

        _require_rows(training)
        classes = classes or training.classes
        boosters = run_concurrently(
            training.spark, [partial(fit_one_vs_rest, state) for state in classes]
        )
        return cls(training.features, settings, boosters, classes)

    @staticmethod
    def _add_margin(
        rows: DataFrame, booster: GBTClassificationModel, name: str
    ) -> DataFrame:
        raw_only_params = {
            booster.rawPredictionCol: name,
            booster.probabilityCol: "",
            booster.predictionCol: "",
        }
        return booster.transform(rows, raw_only_params).withColumn(
            name, vector_to_array(F.col(name))[1]
        )

    def _decide(self, margins: Column) -> Column:
        return argmax_label(
            {state: margins[class_id] for class_id, state in enumerate(self.classes)}
        )


def list_states(rows: DataFrame) -> list[str]:
    """Return the distinct wear states in alphabetical order, which determines their class indices."""
    states = (
        rows.select(S.STATE)
        .filter(F.isnotnull(S.STATE))
        .distinct()
        .take(MAX_CLASSES.of(rows.sparkSession) + 1)
    )
    validate_classes(rows.sparkSession, states)
    return sorted(state for (state,) in states)


def load_saved_ensembles(spark: SparkSession, path: str) -> list[Ensemble]:
    """Load a saved model's trees, one ensemble per margin. Per-node row counts are only available from its files."""
    description = read_json(spark, join_path(path, "model.json"))
    folders = _booster_paths(path, description)
    return run_concurrently(
        spark,
        [
            partial(_read_trees, spark, folder, description["features"])
            for folder in folders
        ],
    )


def _require_rows(training: TrainingSet) -> None:
    if not training.n_rows:
        raise ValueError(f"There are no training rows with a {training.label}")


def _boost(
    learner: GBTRegressor | GBTClassifier, examples: DataFrame, training: TrainingSet
) -> Any:
    """Fit once capacity is available. Small fits run concurrently; large ones run two at a time or sequentially."""
    with _FIT_CAPACITY.taking(_required_capacity_share(training)):
        return learner.fit(examples)


def _required_capacity_share(training: TrainingSet) -> Fraction:
    cores = training.spark.sparkContext.defaultParallelism
    half = Fraction(1, 2)
    share = max(
        Fraction(training.n_rows, cores * MAX_ROWS_PER_TASK),
        Fraction(1, MAX_CONCURRENT_FITS),
    )
    cached_bytes = training.n_rows * (
        BYTES_PER_ROW + BYTES_PER_BIN * len(training.features)
    )
    # Each tree level waits for its slowest task. A second fit can use the idle cores if the cache holds both.
    if (
        share > half
        and cores > 1
        and cached_bytes <= half * get_cache_capacity_bytes(training.spark)
    ):
        return half
    return share


def _read_trees(spark: SparkSession, folder: str, features: Sequence[str]) -> Ensemble:
    max_leaves = MAX_LEAVES.of(spark)
    node_rows = spark.read.parquet(join_path(folder, "data")).take(2 * max_leaves)
    if len(node_rows) == 2 * max_leaves:
        raise ValueError(
            f"The model in {folder} has more than {max_leaves} leaves; raise {MAX_LEAVES.key} to load it"
        )
    nodes = {(tree_id, node.id): node for tree_id, node in node_rows}
    weights = {
        tree_id: weight
        for tree_id, _, weight in spark.read.parquet(
            join_path(folder, "treesMetadata")
        ).collect()
    }

    def iter_leaves(
        tree_id: int, node_id: int, path: tuple[PathStep, ...]
    ) -> Iterator[Leaf]:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            yield Leaf(weights[tree_id] * node.prediction, path)
            return
        (threshold,) = node.split.leftCategoriesOrThreshold
        split = Split(
            features[node.split.featureIndex], threshold, MISSING_SENTINEL <= threshold
        )
        for goes_left, child_id in ((True, node.leftChild), (False, node.rightChild)):
            cover_fraction = nodes[tree_id, child_id].rawCount / node.rawCount
            yield from iter_leaves(
                tree_id, child_id, (*path, PathStep(split, goes_left, cover_fraction))
            )

    return Ensemble([list(iter_leaves(tree_id, 0, ())) for tree_id in sorted(weights)])


def _booster_paths(path: str, description: dict[str, Any]) -> list[str]:
    return [
        join_path(path, f"ensemble-{i}")
        for i in range(len(description["classes"]) or 1)
    ]
