"""Walk-forward validation of the RUL model, simulating retraining at fixed cutoff dates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.concurrency import run_concurrently
from wearline.models.boosting import RulModel, Settings
from wearline.operators.assembly import assemble_readings, assemble_telemetry
from wearline.operators.features import add_features
from wearline.operators.metrics import regression_metrics
from wearline.sources.folders import join_path, materialize, write_json
from wearline.sources.writers import TransactionalWriter


def replay_retraining(
    feed: DataFrame,
    jobs: DataFrame,
    tool_changes: DataFrame,
    cutoffs: Sequence[date],
    settings: Settings,
    folder: str,
) -> DataFrame:
    """Predict each labelled reading with the model from the latest cutoff at or before its unit's start.

    Each model's labels and features are built only from the messages, jobs and tool changes before 00:00 on its cutoff
    date. If a cutoff has no training rows, no model is fitted and its predictions are null.
    """
    spark, cutoffs = feed.sparkSession, sorted(set(cutoffs), reverse=True)
    assigned_cutoff = F.coalesce(
        *[
            F.when(F.col("started_at") >= _midnight(cutoff), cutoff)
            for cutoff in cutoffs
        ]
    )
    readings = assemble_readings(feed, jobs, tool_changes).select(
        *S.TELEMETRY_SCHEMA.names, assigned_cutoff.alias("cutoff")
    )
    eval_df = _build_labelled_features(readings.filter(F.isnotnull("cutoff")))

    def backtest_cutoff(cutoff: date, writer: TransactionalWriter) -> DataFrame:
        tables = zip(
            (feed, jobs, tool_changes), ("received_at", "started_at", "changed_at")
        )
        train_df = _build_labelled_features(
            assemble_telemetry(
                *(df.filter(F.col(ts_col) < _midnight(cutoff)) for df, ts_col in tables)
            )
        )
        train_rows, baseline = train_df.agg(F.count("*"), F.avg(S.RUL)).first()
        test_df = eval_df.filter(F.col("cutoff") == cutoff)
        if train_rows:
            path = writer.draft(join_path(folder, "forward_models", cutoff.isoformat()))
            model = RulModel.fit(train_df, settings)
            model.save(spark, path)
            write_json(
                spark,
                join_path(path, "cutoff.json"),
                {"cutoff": cutoff.isoformat(), "train_rows": train_rows},
            )
            test_df = model.predict(test_df)
        return test_df.select(
            *S.READING_KEY,
            "cutoff",
            F.lit(train_rows).cast("long").alias("train_rows"),
            F.lit(baseline).cast("double").alias("baseline_rul"),
            F.col(S.RUL).cast("double").alias("actual"),
            (
                "predicted"
                if train_rows
                else F.lit(None).cast("double").alias("predicted")
            ),
        )

    with TransactionalWriter(spark) as writer:
        backtests = run_concurrently(
            spark, [partial(backtest_cutoff, cutoff, writer) for cutoff in cutoffs]
        )
        predictions = materialize(reduce(DataFrame.unionByName, backtests))
        metrics = regression_metrics(
            predictions.filter(F.isnotnull("predicted")), ["cutoff"]
        )
        writer.report(metrics.coalesce(1), join_path(folder, "forward_metrics"))
    return predictions


def _midnight(day: date) -> Column:
    return F.lit(day).cast("timestamp_ntz")


def _build_labelled_features(readings: DataFrame) -> DataFrame:
    """Build features for labelled readings. Filtering first is safe: a unit has a RUL on all its readings or none."""
    return materialize(add_features(materialize(readings.filter(F.isnotnull(S.RUL)))))
