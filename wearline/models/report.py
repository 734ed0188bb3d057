"""Publish tuned models with their test predictions, their metrics and a combined report.

Hyperparameters come from the searches stored in the output folder, so only missing trials are run. All outputs of a
call are committed together: a failure never leaves a new model next to a stale report.
"""

from __future__ import annotations

from dataclasses import asdict
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from wearline import schemas as S
from wearline.concurrency import run_concurrently
from wearline.models.boosting import BoostedModel
from wearline.models.experiment import Experiment, compute_evaluation_metrics
from wearline.models.search import RUL_SEARCH, STATE_SEARCH, Budget, Search
from wearline.operators.attributions import top_drivers
from wearline.operators.metrics import CLASS_SCORES
from wearline.sources.folders import join_path, write_json
from wearline.sources.readers import from_records
from wearline.sources.release import OutputTransaction
from wearline.sources.writers import write_report, write_table

MODEL_REPORT_SCHEMA = S.make_schema(
    model_name=S.STRING,
    train_rows=S.LONG,
    test_rows=S.LONG,
    **S.make_double_fields(["mae", "rmse", "r2", "accuracy", "macro_f1"]),
    per_class=ArrayType(
        S.make_schema(
            label=S.STRING, **S.make_double_fields(CLASS_SCORES), support=S.LONG
        )
    ),
    best_params=MapType(S.STRING, S.DOUBLE),
    top_drivers=ArrayType(S.make_schema(feature=S.STRING, importance=S.DOUBLE)),
)

# The written report also includes the saved model's tree count, the search budget and the user-supplied parameters.
WRITTEN_REPORT_SCHEMA = S.make_schema(
    **S.get_field_types(MODEL_REPORT_SCHEMA),
    trees_used=S.LONG,
    budget=S.make_schema(
        candidates=S.LONG, tree_factor=S.DOUBLE, survivor_share=S.DOUBLE, folds=S.LONG
    ),
    parameters=S.make_schema(
        excluded_features=ArrayType(S.STRING), test_share=S.DOUBLE, seed=S.LONG
    ),
)


class _StagedModel(NamedTuple):
    """A tuned model with its staging path and test metrics."""

    model: BoostedModel
    path: str
    metrics: dict[str, Any]


def publish_model(
    experiment: Experiment, search: Search, budget: Budget, folder: str
) -> DataFrame:
    """Tune and refit a model, and return its test predictions.

    Writes ``<name>_model``, ``<name>_metrics.json`` and ``<name>_test`` to ``folder``.
    """
    spark = experiment.rows.sparkSession
    with OutputTransaction(spark) as transaction:
        _stage_model(experiment, search, budget, folder, transaction)
    return spark.read.parquet(join_path(folder, f"{search.model.name}_test"))


def publish_report(
    experiment: Experiment, budget: Budget, folder: str, report_path: str
) -> tuple[DataFrame, list[BoostedModel]]:
    """Publish the RUL and state models to ``folder``, write a combined report, and return the report and models."""
    spark = experiment.rows.sparkSession
    with OutputTransaction(spark) as transaction:

        def stage_and_describe(search: Search) -> tuple[BoostedModel, dict[str, Any]]:
            staged = _stage_model(experiment, search, budget, folder, transaction)
            return staged.model, _describe(experiment, staged)

        staging_path = transaction.draft(report_path)
        models, rows = zip(
            *run_concurrently(
                spark,
                [
                    partial(stage_and_describe, RUL_SEARCH),
                    partial(stage_and_describe, STATE_SEARCH),
                ],
            )
        )
        write_report(
            from_records(spark, rows, WRITTEN_REPORT_SCHEMA).coalesce(1), staging_path
        )
    return spark.read.json(report_path, MODEL_REPORT_SCHEMA, mode="FAILFAST"), list(
        models
    )


def _stage_model(
    experiment: Experiment,
    search: Search,
    budget: Budget,
    folder: str,
    transaction: OutputTransaction,
) -> _StagedModel:
    spark = experiment.rows.sparkSession
    model_cls = search.model
    # Request the staging paths first, so a destination holding unrelated data fails before a search that takes hours.
    model_path, test_path, metrics_path = (
        transaction.draft(join_path(folder, f"{model_cls.name}_{suffix}"))
        for suffix in ("model", "test", "metrics.json")
    )
    best = experiment.search(search, budget, folder).finish().best
    model = model_cls.fit_on(experiment.training_set(model_cls), best.settings)
    writes = [
        partial(model.save, spark, model_path),
        partial(write_table, experiment.predictions(model), test_path),
    ]
    _, predictions = run_concurrently(spark, writes)
    metrics = {
        **compute_evaluation_metrics(predictions),
        "best_params": best.drawn,
        "trees_used": model.settings.trees,
        "budget": search.spending(budget),
        "parameters": asdict(experiment.design),
    }
    write_json(spark, metrics_path, metrics)
    return _StagedModel(model, model_path, metrics)


def _describe(experiment: Experiment, staged: _StagedModel) -> dict[str, Any]:
    model, path, metrics = staged
    attributions = experiment.explain(model, path).withColumn(
        "model_name", F.lit(model.name)
    )
    drivers = (
        top_drivers(attributions).orderBy("driver_rank").select("feature", "importance")
    )
    return {
        **metrics,
        "model_name": model.name,
        "train_rows": experiment.training_set(type(model)).n_rows,
        "test_rows": metrics["n_rows"],
        "top_drivers": [row.asDict() for row in drivers.collect()],
    }
