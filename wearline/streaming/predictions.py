"""Streaming remaining useful life (RUL) scoring and prediction error monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.models.stored import score_rul, stored_rul_model
from wearline.models.trees import Ensemble
from wearline.operators.assembly import join_job_conditions, has_reading_key
from wearline.operators.cleaning import (
    clip_to_sensor_floors,
    deduplicate_without_sampling,
)
from wearline.operators.metrics import error_metric_aggs, clean_predictions
from wearline.sources.folders import join_path, resolve_output_folder
from wearline.sources.readers import read_tables_with_models
from wearline.sources.stored import AppendTable, KeyedTable
from wearline.sources.streams import read_table_stream
from wearline.streaming.runtime import Sink, StreamJob, held

SCORES_SCHEMA = S.make_schema(
    message_id=S.LONG,
    unit_id=S.LONG,
    cycle=S.LONG,
    machine_id=S.LONG,
    predicted_rul=S.DOUBLE,
)


def score_messages(
    feed: DataFrame, jobs: DataFrame, model: Ensemble, folder: str
) -> StreamJob:
    """Build a job that appends a prediction for each new message to ``scores``. Corrections get their own rows."""
    scores_table = AppendTable(
        feed.sparkSession, join_path(folder, "scores"), SCORES_SCHEMA
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held(batch_df):
            scores_table.append(
                score_rul(join_job_conditions(batch_df, jobs), model), batch_id
            )

    new_messages = clip_to_sensor_floors(
        deduplicate_without_sampling(feed.filter(has_reading_key()), ["message_id"])
    )
    return StreamJob(folder, scores_table, [Sink("scores", new_messages, score_batch)])


def monitor_errors(predictions: DataFrame, folder: str, days: int = 7) -> StreamJob:
    """Build a job that maintains error metrics per model version and sliding window in the ``windows`` table.

    A window starts every midnight and spans ``days`` days.
    """
    window = F.window("scored_at", f"{days} days", "1 day")
    error_metrics = (
        clean_predictions(predictions)
        .select("*", window.start.cast("date").alias("window_start"))
        .groupBy(S.VERSION, "window_start")
        .agg(F.count("*").alias("n_rows"), *error_metric_aggs())
    )
    windows_table = KeyedTable(
        predictions.sparkSession,
        join_path(folder, "windows"),
        error_metrics.schema,
        [S.VERSION, "window_start"],
    )
    return StreamJob(
        folder,
        windows_table,
        [Sink("windows", error_metrics, windows_table.upsert, "update")],
    )


def stream_rul_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Join each incoming message with its job conditions and predict its RUL with the stored model."""
    folder = join_path(resolve_output_folder(spark, output_dir), "live_scores")
    jobs, model_leaves = read_tables_with_models(
        spark, data_dir, model_dir, "cutting_jobs"
    )
    feed = read_table_stream(spark, data_dir, "sensor_feed", folder)
    return score_messages(feed, jobs, stored_rul_model(model_leaves), folder).catch_up()


def stream_model_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track bias and error for each RUL model version over a sliding seven-day window to detect drift early."""
    folder = join_path(resolve_output_folder(spark, output_dir), "live_model_errors")
    return monitor_errors(
        read_table_stream(spark, data_dir, "rul_predictions", folder), folder
    ).catch_up()
