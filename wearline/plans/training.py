"""Jobs that train, tune, explain and apply the library's own models.

Hyperparameter search jobs take a ``budget``. By default they evaluate every candidate with its full number of trees,
which takes hours; :mod:`wearline.plans.quick` runs the same jobs on a small budget. The outputs record the budget used.

Trial scores are persisted under ``searches`` in the output folder. Jobs that share an output folder skip trials already
completed on the same data: an interrupted search resumes, and training after a search fits only the best
candidate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.concurrency import run_concurrently
from wearline.models.all_columns import train_on_all_columns
from wearline.models.boosting import BoostedModel, RulModel, Settings, StateModel
from wearline.models.experiment import DEFAULT_SETTINGS, Design, Experiment
from wearline.models.export import export_models
from wearline.models.probabilities import (
    ProbabilityModel,
    publish_probabilities,
    rank_by_risk,
)
from wearline.models.promotion import promote_models
from wearline.models.replay import replay_retraining
from wearline.models.report import publish_model, publish_report
from wearline.models.search import (
    FULL_BUDGET,
    RUL_SEARCH,
    STATE_SEARCH,
    Budget,
    Search,
    ResumableSearch,
)
from wearline.models.stages import FeatureEngineer, RulRegressor, StateClassifier
from wearline.models.stored import STORED_CLASSES
from wearline.models.training_set import Layouts
from wearline.operators.assembly import assemble_telemetry
from wearline.operators.cleaning import clean_readings
from wearline.operators.features import engineer_features
from wearline.operators.splits import N_FOLDS
from wearline.plans.features import feature_engineering_job
from wearline.plans.ingest import LIVE_TABLES
from wearline.sources.folders import (
    join_path,
    materialize,
    resolve_output_folder,
    new_scratch_path,
)
from wearline.sources.readers import (
    has_table,
    read_table,
    read_tables,
    read_tables_with_models,
)
from wearline.sources.release import OutputTransaction
from wearline.sources.writers import TransactionalWriter, write_table

# For machines without a wear probe: excludes the wear features and holds out 20% of the units.
WITHOUT_WEAR_DESIGN = Design(
    (S.WEAR, S.WEAR_RATE, S.WEAR_ACCELERATION), test_share=0.2, seed=7
)

# The smallest models in the two search spaces, at their highest learning rate.
EXPORTED_RUL_SETTINGS = Settings(
    200,
    max_depth=3,
    learning_rate=0.1,
    row_fraction=0.8,
    feature_fraction=0.8,
    min_leaf_rows=5,
)
EXPORTED_STATE_SETTINGS = Settings(
    200, max_depth=3, learning_rate=0.1, row_fraction=0.8, feature_fraction=1.0
)

# Challengers are retrained on every data delivery, so they use fewer, deeper trees.
CHALLENGER_SETTINGS = Settings(
    30, max_depth=5, learning_rate=0.15, row_fraction=0.8, min_leaf_rows=5
)

HALF_MONTHLY_CUTOFFS = (date(2025, 3, 16), date(2025, 4, 1), date(2025, 4, 16))


def rul_parameter_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
) -> DataFrame:
    """Run a random hyperparameter search for the RUL model, scored by MAE on cross-validation folds grouped by unit.

    Writes the budget usage to ``rul_search_budget.json``.
    """
    return _run_parameter_search(spark, data_dir, output_dir, RUL_SEARCH, budget)


def state_parameter_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
) -> DataFrame:
    """Run a random hyperparameter search for the wear-state model, scored by macro F1 on folds grouped by unit.

    Writes the budget usage to ``state_search_budget.json``.
    """
    return _run_parameter_search(spark, data_dir, output_dir, STATE_SEARCH, budget)


def resumable_tuning_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
) -> DataFrame:
    """Exercise tuning recovery: stop both searches halfway, resume them, and publish the best models.

    The three runs share trial results only through the output folder. The last run fits only the two best
    candidates, and writes the same models and report as ``model_report_job``. Returns every persisted trial, with the
    ``run_no`` that wrote it.
    """
    folder = resolve_output_folder(spark, output_dir)
    experiment = _build_experiment(spark, data_dir)
    searches = run_concurrently(
        spark,
        [
            partial(experiment.search, x, budget, folder)
            for x in (RUL_SEARCH, STATE_SEARCH)
        ],
    )

    def stop_and_resume(resumable: ResumableSearch) -> DataFrame:
        resumable.run(
            max_trials=len(resumable.search.candidates(budget)) * N_FOLDS // 2
        )
        return resumable.finish().trial_table(spark)

    rul_trials, state_trials = run_concurrently(
        spark, [partial(stop_and_resume, resumable) for resumable in searches]
    )
    publish_report(experiment, budget, folder, join_path(folder, "model_report"))
    return rul_trials.unionByName(state_trials)


def rul_training_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
    design: Design = Design(),
) -> DataFrame:
    """Tune and fit the RUL model on the training units (75% by default), and predict on the held-out units.

    Writes ``rul_model``, the predictions as ``rul_test``, and error metrics and hyperparameters as ``rul_metrics.json``.
    """
    folder = resolve_output_folder(spark, output_dir)
    return publish_model(
        _build_experiment(spark, data_dir, design), RUL_SEARCH, budget, folder
    )


def state_training_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
    design: Design = Design(),
) -> DataFrame:
    """Tune and fit the wear-state model on the training units (75% by default), and classify the held-out units.

    Writes ``state_model``, the predictions as ``state_test``, and metrics, confusion matrix and hyperparameters as
    ``state_metrics.json``. The states are defined by thresholds on wear, which is a feature, so expect near-perfect scores.
    """
    folder = resolve_output_folder(spark, output_dir)
    return publish_model(
        _build_experiment(spark, data_dir, design), STATE_SEARCH, budget, folder
    )


def model_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
    design: Design = Design(),
) -> DataFrame:
    """Train, evaluate and explain both models on one split, and report metrics, hyperparameters and top features.

    Writes the ``features`` table, all outputs of the two training jobs, and the JSON ``model_report``. Each
    row's top features come from the corresponding saved model.
    """
    folder = resolve_output_folder(spark, output_dir)
    path = join_path(folder, "features")
    write_table(engineer_features(read_table(spark, data_dir, "telemetry")), path)
    experiment = Experiment.of(
        spark.read.schema(S.FEATURES_SCHEMA).parquet(path), design=design
    )
    return publish_report(
        experiment, budget, folder, join_path(folder, "model_report")
    )[0]


def feature_table_training_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
    design: Design = WITHOUT_WEAR_DESIGN,
) -> DataFrame:
    """Tune and publish both models from a persisted feature table, with configurable features, test fraction and seed.

    Reads the ``features`` table from the input folder; if it is missing, it is first built in the output folder.
    Writes the same outputs as ``model_report_job``, and returns both predictions for every test reading, labelled or not.
    """
    folder = resolve_output_folder(spark, output_dir)
    has_features = has_table(spark, data_dir, "features")
    features = (
        read_table(spark, data_dir, "features")
        if has_features
        else feature_engineering_job(spark, data_dir, folder)
    )
    experiment = Experiment.of(clean_readings(features), features, design)
    _, (rul_model, state_model) = publish_report(
        experiment, budget, folder, join_path(folder, "model_report")
    )
    predictions = state_model.predict(
        rul_model.predict(experiment.test, "predicted_rul"), "predicted_state"
    )
    return predictions.select(
        *S.READING_KEY, S.RUL, S.STATE, "predicted_rul", "predicted_state"
    )


def all_columns_training_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: Design = Design(),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train both models on telemetry with custom columns, and explain the RUL predictions for the held-out units.

    Every numeric column is a feature unless it would leak a label. Writes the feature table, the feature selection,
    both models and the predictions to ``all_columns``.
    """
    telemetry = read_table(spark, data_dir, "telemetry", keep_extra=True)
    return train_on_all_columns(
        telemetry,
        join_path(resolve_output_folder(spark, output_dir), "all_columns"),
        design,
        settings,
    )


def model_export_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rul_settings: Settings = EXPORTED_RUL_SETTINGS,
    state_settings: Settings = EXPORTED_STATE_SETTINGS,
) -> DataFrame:
    """Train both models at full size on the 12 raw signals, and export them as replacements for the vendor models.

    Raw signals need no history, so the models can score each live message as it arrives. Writes and returns
    ``model_leaves.parquet`` after verifying that it reproduces the fitted models' predictions on all test readings,
    and writes the hyperparameters to ``model_leaves.json``. Pass the output folder to a stored-model job as its
    ``model_dir``. Labels other than the three wear states are treated as null, and a model without labelled rows
    has no leaves.
    """
    models, test_df = _fit_on_signals(
        read_table(spark, data_dir, "telemetry"), rul_settings, state_settings
    )
    return export_models(models, test_df, resolve_output_folder(spark, output_dir))


def model_promotion_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: Settings = CHALLENGER_SETTINGS,
) -> DataFrame:
    """Retrain both models on the raw signals, and promote each challenger only if it outperforms the incumbent.

    Incumbents are read from ``model_dir`` and default to the vendor models. Returns, per model, both results on the
    held-out units and whether the gain is statistically significant. Writes this as ``model_promotion``, and the selected
    models as ``model_leaves.parquet``. For periodic retraining, use the same folder for ``model_dir`` and ``output_dir``.
    """
    telemetry, incumbents = read_tables_with_models(
        spark, data_dir, model_dir, "telemetry"
    )
    challengers, test_df = _fit_on_signals(telemetry, settings, settings)
    return promote_models(
        challengers, incumbents, test_df, resolve_output_folder(spark, output_dir)
    )


def state_probability_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: Design = Design(),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict wear-state probabilities for every reading of the held-out units, so tools can be ranked by risk.

    Writes ``state_probability_model``, the result as ``state_probabilities``, and log loss, Brier score, accuracy and
    macro F1 as ``state_probability_metrics.json``.
    """
    return publish_probabilities(
        _build_experiment(spark, data_dir, design),
        settings,
        resolve_output_folder(spark, output_dir),
    )


def tool_risk_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rank each plant's running tools by descending probability of critical wear. Writes ``tool_risks``.

    Loads the model that ``state_probability_job`` wrote to ``model_dir``, or refits it if ``model_dir`` is not given.
    """
    if model_dir is None:
        training_set = _build_experiment(spark, data_dir).training_set(
            StateModel, versioned=False
        )
        model = ProbabilityModel.fit_on(training_set, settings)
    else:
        model = ProbabilityModel.load(
            spark, join_path(model_dir, "state_probability_model")
        )
    risks = rank_by_risk(
        *read_tables(spark, data_dir, *LIVE_TABLES, "shop_lines"), model
    )
    return write_table(
        risks, join_path(resolve_output_folder(spark, output_dir), "tool_risks")
    )


def ml_pipeline_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit one Spark ML pipeline from raw telemetry to both predictions, then reload it and score the live fleet.

    The saved ``fleet_pipeline`` can be read with ``PipelineModel.load`` and includes feature engineering, which
    prevents training-serving skew.
    """
    telemetry, *live_tables = read_tables(spark, data_dir, "telemetry", *LIVE_TABLES)
    stages = [
        FeatureEngineer(),
        RulRegressor(**asdict(settings)),
        StateClassifier(**asdict(settings)),
    ]
    path = join_path(resolve_output_folder(spark, output_dir), "fleet_pipeline")
    with OutputTransaction(spark) as transaction:
        Pipeline(stages=stages).fit(telemetry).save(transaction.draft(path))
    forecast = PipelineModel.load(path).transform(
        materialize(assemble_telemetry(*live_tables))
    )
    return forecast.drop(*S.MODEL_FEATURES)


def forward_validation_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = HALF_MONTHLY_CUTOFFS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run walk-forward validation: fit an RUL model on the data as of each cutoff, and score tools started after it.

    Writes each model to ``forward_models/<cutoff>``, and the errors per cutoff as the JSON ``forward_metrics``.
    """
    tables = read_tables(spark, data_dir, *LIVE_TABLES)
    return replay_retraining(
        *tables, cutoffs, settings, resolve_output_folder(spark, output_dir)
    )


def rul_model_attributions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit an RUL model and return feature attributions, in cycles, for the sampled test readings."""
    attributions = _fit_and_explain(spark, data_dir, RulModel, settings)
    return attributions.drop("class_id").withColumnRenamed("margin", "prediction")


def state_model_attributions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a wear-state model and return per-class feature attributions for the sampled test readings."""
    return _fit_and_explain(spark, data_dir, StateModel, settings)


def state_model_without_wear(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify all test readings using only the indirect features available on machines without a wear probe."""
    experiment = _build_experiment(
        spark, data_dir, Design(WITHOUT_WEAR_DESIGN.excluded_features)
    )
    return StateModel.fit(experiment.train, settings, S.INDIRECT_FEATURES).compare(
        experiment.test
    )


def physics_feature_ablation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how much cutting conditions, raw sensors and engineered features each contribute to RUL model accuracy."""
    return _build_experiment(spark, data_dir).ablation(settings=settings)


def live_fleet_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit both models on all historical telemetry and predict RUL and wear state for every live reading.

    The models are saved to ``fleet_models`` and reloaded before scoring. Predictions are written to ``forecast``.
    """
    folder = resolve_output_folder(spark, output_dir)
    telemetry, *live_tables = read_tables(spark, data_dir, "telemetry", *LIVE_TABLES)
    train_features = materialize(engineer_features(telemetry))
    checkpoint_cache = Layouts(train_features, [S.RUL, S.STATE], S.MODEL_FEATURES)

    def fit_and_reload(model_cls: type[BoostedModel]) -> BoostedModel:
        path = join_path(folder, "fleet_models", model_cls.label)
        model_cls.fit(train_features, settings, layouts=checkpoint_cache).save(
            spark, path
        )
        return model_cls.load(spark, path)

    live_features, rul_model, state_model = run_concurrently(
        spark,
        [
            lambda: engineer_features(materialize(assemble_telemetry(*live_tables))),
            partial(fit_and_reload, RulModel),
            partial(fit_and_reload, StateModel),
        ],
    )
    forecast = state_model.predict(
        rul_model.predict(live_features, "predicted_rul"), "predicted_state"
    )
    return write_table(forecast.drop(*S.MODEL_FEATURES), join_path(folder, "forecast"))


def _build_experiment(
    spark: SparkSession, data_dir: str, design: Design = Design()
) -> Experiment:
    telemetry = read_table(spark, data_dir, "telemetry")
    return Experiment.of(engineer_features(telemetry), telemetry, design)


def _fit_on_signals(
    telemetry: DataFrame, rul_settings: Settings, state_settings: Settings
) -> tuple[list[BoostedModel], DataFrame]:
    """Fit exportable models on the raw signals, skipping any without labelled training rows. Return them and the test set."""
    valid_state = F.when(F.col(S.STATE).isin(*STORED_CLASSES), F.col(S.STATE))
    experiment = Experiment.of(
        clean_readings(telemetry).withColumn(S.STATE, valid_state), telemetry
    )

    def fit(model_cls: type[BoostedModel], settings: Settings) -> BoostedModel | None:
        training_set = experiment.training_set(model_cls, versioned=False)
        return model_cls.fit_on(training_set, settings) if training_set.n_rows else None

    fit_tasks = [
        partial(fit, RulModel, rul_settings),
        partial(fit, StateModel, state_settings),
    ]
    return (
        list(filter(None, run_concurrently(telemetry.sparkSession, fit_tasks))),
        experiment.test,
    )


def _run_parameter_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    search: Search,
    budget: Budget,
) -> DataFrame:
    folder = resolve_output_folder(spark, output_dir)
    result = (
        Experiment.for_tuning(read_table(spark, data_dir, "telemetry"))
        .search(search, budget, folder)
        .finish()
    )
    with TransactionalWriter(spark) as writer:
        writer.document(
            search.spending(budget),
            join_path(folder, f"{search.model.name}_search_budget.json"),
        )
    return result.table(spark)


def _fit_and_explain(
    spark: SparkSession,
    data_dir: str,
    model_cls: type[BoostedModel],
    settings: Settings,
) -> DataFrame:
    experiment = _build_experiment(spark, data_dir)
    model = model_cls.fit(experiment.train, settings)
    path = new_scratch_path(spark, "model")
    model.save(spark, path)
    return experiment.explain(model, path)
