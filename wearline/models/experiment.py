"""Model tuning, evaluation and explanation on a shared train/test split of the fleet."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.concurrency import run_concurrently
from wearline.models.boosting import (
    UNSEEN_STATE_MARGIN,
    BoostedModel,
    RulModel,
    Settings,
    list_states,
    load_saved_ensembles,
)
from wearline.models.search import Budget, Search, ResumableSearch
from wearline.models.shapley import shapley_values
from wearline.models.training_set import Layouts, TrainingSet
from wearline.operators import metrics
from wearline.operators.cleaning import nullify_non_finite
from wearline.operators.features import engineer_features
from wearline.operators.joins import filter_units
from wearline.operators.matrix import (
    KEYS_AND_LABELS,
    FeatureSelection,
    select_features,
    drop_leaky_features,
)
from wearline.operators.splits import (
    N_FOLDS,
    TEST,
    TRAIN,
    assign_folds,
    assign_holdout_split,
    sample_readings,
    join_split_assignments,
)
from wearline.sources.folders import materialize

# Used for models fitted without a hyperparameter search.
DEFAULT_SETTINGS = Settings(trees=10, max_depth=5, learning_rate=0.3, min_leaf_rows=5)

ABLATION_SETS = {
    "conditions": S.CONDITIONS,
    "raw": S.SIGNALS,
    "no_wear": S.INDIRECT_FEATURES,
    "all": S.MODEL_FEATURES,
}


@dataclass(frozen=True)
class Design:
    """Training options: the features to exclude and how the test units are sampled."""

    excluded_features: Sequence[str] = ()
    test_share: float = 0.25
    seed: int = 42

    def __post_init__(self) -> None:
        if reserved_cols := sorted(set(self.excluded_features) & set(KEYS_AND_LABELS)):
            raise ValueError(f"There are no such features to exclude: {reserved_cols}")
        if not 0 < self.test_share < 1:
            raise ValueError("Training needs a test share between 0 and 1")


@dataclass(frozen=True)
class Experiment:
    """A feature table with train/test (``side``) and ``fold`` assignments. Test rows are never used for fitting."""

    rows: DataFrame
    design: Design
    choice: FeatureSelection
    _layouts: Layouts | None = field(default=None, repr=False)
    _training_sets: dict[tuple[str, bool], TrainingSet] = field(
        default_factory=dict, repr=False
    )

    @classmethod
    def of(
        cls,
        features_df: DataFrame,
        readings_df: DataFrame | None = None,
        design: Design = Design(),
    ) -> Experiment:
        """Split a feature table by unit and materialize the result for reuse across later passes.

        Features are selected from the table's columns. ``readings_df`` is an optional table with the same keys that is
        cheaper to scan when computing the split.
        """
        selection = select_features(features_df.schema, design.excluded_features)
        splits_df = assign_holdout_split(
            features_df if readings_df is None else readings_df,
            design.test_share,
            design.seed,
        )
        return cls._of_sides(features_df, splits_df, design, selection)

    @classmethod
    def for_tuning(
        cls, telemetry_df: DataFrame, design: Design = Design()
    ) -> Experiment:
        """Build an experiment with only the training split, which is all a hyperparameter search needs.

        The split is sampled from the whole fleet. Features are computed independently per unit, so those of the test
        units are neither computed nor stored.
        """
        splits_df = assign_holdout_split(telemetry_df, design.test_share, design.seed)
        features_df = engineer_features(
            filter_units(
                telemetry_df, splits_df.filter(F.col("side") == TEST), keep=False
            )
        )
        return cls._of_sides(
            features_df,
            splits_df,
            design,
            select_features(features_df.schema, design.excluded_features),
        )

    @classmethod
    def _of_sides(
        cls,
        features_df: DataFrame,
        splits_df: DataFrame,
        design: Design,
        selection: FeatureSelection,
    ) -> Experiment:
        inputs_df = features_df.select(
            *KEYS_AND_LABELS, *[F.col(name).cast("double") for name in selection.used]
        )
        dataset_df = nullify_non_finite(
            materialize(join_split_assignments(inputs_df, assign_folds(splits_df)))
        )
        train_df = dataset_df.filter(F.col("side") == TRAIN)
        selection = drop_leaky_features(selection, train_df)
        return cls(
            dataset_df,
            design,
            selection,
            Layouts(train_df, [S.RUL, S.STATE], selection.used),
        )

    @property
    def features(self) -> Sequence[str]:
        """The feature columns used for training, in schema order."""
        return self.choice.used

    @property
    def train(self) -> DataFrame:
        """The rows of the training units."""
        return self.rows.filter(F.col("side") == TRAIN)

    @property
    def test(self) -> DataFrame:
        """The rows of the held-out units."""
        return self.rows.filter(F.col("side") == TEST)

    def training_set(
        self, model_cls: type[BoostedModel], *, versioned: bool = True
    ) -> TrainingSet:
        """Return the labelled training rows for a model class, cached so its search and final fit share them.

        Only a persisted search needs ``versioned``, which costs a pass over all features.
        """
        if (key := (model_cls.label, versioned)) not in self._training_sets:
            self._training_sets[key] = TrainingSet.of(
                self.train,
                model_cls.label,
                self.features,
                folds=N_FOLDS,
                layouts=self._layouts,
                versioned=versioned,
            )
        return self._training_sets[key]

    def search(self, search: Search, budget: Budget, folder: str) -> ResumableSearch:
        """Create a hyperparameter search on the training units, resuming from any trials saved under ``folder``."""
        return ResumableSearch(
            search, budget, self.training_set(search.model), folder, asdict(self.design)
        )

    def predictions(self, model: BoostedModel) -> DataFrame:
        """Return ``actual`` and ``predicted`` for every labelled test reading."""
        return model.compare(self.test.filter(F.isnotnull(model.label)))

    def explain(self, model: BoostedModel, model_path: str) -> DataFrame:
        """Compute Shapley values for a saved model on a sample of the test readings.

        Returns one row per reading, ``class_id`` and feature; a regressor has class 0 only. For each reading and
        class, ``base_value`` plus the sum of ``phi`` equals ``margin``.
        """
        ensembles = load_saved_ensembles(self.rows.sparkSession, model_path)
        outputs = [
            F.struct(
                shapley_values(ensemble, model.features).alias("phis"),
                F.lit(ensemble.base_value).alias("base_value"),
                F.col("margins")[i].alias("margin"),
            )
            for i, ensemble in enumerate(ensembles)
        ]
        if model.classes:
            unseen_output = F.struct(
                F.array_repeat(F.lit(0.0), len(model.features)).alias("phis"),
                F.lit(UNSEEN_STATE_MARGIN).alias("base_value"),
                F.lit(UNSEEN_STATE_MARGIN).alias("margin"),
            )
            outputs_by_state = dict(zip(model.classes, outputs))
            outputs = [
                outputs_by_state.get(state, unseen_output)
                for state in list_states(self.rows)
            ]
        sample_df = sample_readings(self.test.select(*S.READING_KEY, *model.features))
        return (
            model.with_margins(sample_df)
            .select(
                *S.READING_KEY,
                F.array(*model.features).alias("values"),
                F.array(*outputs).alias("outputs"),
            )
            .select("*", F.posexplode("outputs").alias("class_id", "output"))
            .select("*", F.posexplode("output.phis").alias("feature_pos", "phi"))
            .select(
                *S.READING_KEY,
                "class_id",
                "feature_pos",
                F.get(F.lit(list(model.features)), "feature_pos").alias("feature"),
                F.get("values", "feature_pos").alias("feature_value"),
                "phi",
                "output.base_value",
                "output.margin",
            )
        )

    def ablation(
        self,
        feature_sets: Mapping[str, Sequence[str]] = ABLATION_SETS,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> DataFrame:
        """Return the RUL model's test error per feature set, plus a 'none' baseline that predicts the training mean."""
        spark = self.rows.sparkSession
        train_count, mean_rul = self.train.agg(F.count(S.RUL), F.avg(S.RUL)).first()
        sets_by_size_desc = sorted(feature_sets.values(), key=len, reverse=True)
        checkpoint_cache = Layouts(
            self.train, [S.RUL], list(dict.fromkeys(chain(*sets_by_size_desc)))
        )
        fit_tasks = [
            partial(
                RulModel.fit,
                self.train,
                settings,
                cols,
                checkpoint_cache.narrowed(cols),
            )
            for cols in feature_sets.values()
        ]
        models = dict(zip(feature_sets, run_concurrently(spark, fit_tasks)))
        scored_df = self.test.filter(F.isnotnull(S.RUL)).withColumn(
            "none", F.lit(mean_rul)
        )
        for name, model in models.items():
            scored_df = model.predict(scored_df, name)

        def build_error_metrics(name: str) -> Column:
            error = F.col(name) - F.col(S.RUL)
            return F.struct(
                F.lit(name).alias("feature_set"),
                F.lit(len(feature_sets.get(name, ()))).alias("n_features"),
                F.lit(train_count).cast("long").alias("train_rows"),
                F.count("*").alias("test_rows"),
                F.avg(F.abs(F.col("none") - F.col(S.RUL))).alias("baseline_mae"),
                F.avg(F.abs(error)).alias("mae"),
                F.sqrt(F.avg(error * error)).alias("rmse"),
            )

        return scored_df.agg(
            F.array(*map(build_error_metrics, ["none", *models])).alias("sets")
        ).select(F.inline("sets"))


def compute_evaluation_metrics(predictions_df: DataFrame) -> dict[str, Any]:
    """Compute the published metrics for one model's predictions, as plain Python values for a report."""
    if predictions_df.schema["actual"].dataType == S.DOUBLE:
        return metrics.regression_metrics(predictions_df).first().asDict()
    per_class_df = metrics.class_scores(predictions_df).select(
        "label", *metrics.CLASS_SCORES, "support"
    )
    metric_dfs = [
        metrics.classification_metrics(predictions_df),
        per_class_df,
        metrics.confusion_matrix(predictions_df),
    ]
    (summary,), class_rows, confusion_rows = run_concurrently(
        predictions_df.sparkSession, [df.collect for df in metric_dfs]
    )
    return {
        **summary.asDict(),
        "per_class": [row.asDict() for row in sorted(class_rows)],
        "confusion_matrix": [row.asDict() for row in sorted(confusion_rows)],
    }
