"""Batch scoring, error analysis, feature attribution and the tool change worklist, using stored tree models.

Models are loaded from the ``model_leaves`` table in ``model_dir``, such as the output folder of
``model_export_job``. By default, the supplier's models are loaded from the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.functions.numeric import bin_start
from wearline.models import stored
from wearline.models.learning_curve import learning_curve
from wearline.operators.cleaning import deduplicate
from wearline.operators.metrics import error_slices
from wearline.operators.splits import assign_holdout_split, join_split_assignments
from wearline.plans.ingest import LIVE_TABLES
from wearline.sources.folders import join_path, resolve_output_folder
from wearline.sources.readers import read_tables_with_models
from wearline.sources.writers import write_table


def stored_model_rul_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict remaining useful life (RUL) for every archived reading with the stored model. Writes ``rul_scores``."""
    telemetry, leaves = read_tables_with_models(spark, data_dir, model_dir, "telemetry")
    scores = stored.score_rul(
        _get_unlabelled_readings(telemetry), stored.stored_rul_model(leaves)
    ).drop(*S.SIGNALS)
    return write_table(
        scores, join_path(resolve_output_folder(spark, output_dir), "rul_scores")
    )


def stored_model_state_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Classify the wear state of every archived reading with the stored model. Writes ``state_scores``."""
    telemetry, leaves = read_tables_with_models(spark, data_dir, model_dir, "telemetry")
    scores = stored.score_state(
        _get_unlabelled_readings(telemetry), stored.stored_state_model(leaves)
    ).drop(*S.SIGNALS)
    return write_table(
        scores, join_path(resolve_output_folder(spark, output_dir), "state_scores")
    )


def stored_model_error_slices(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the stored RUL model's errors and rate of unsafe overprediction by cutting speed band and wear state."""
    telemetry, leaves = read_tables_with_models(spark, data_dir, model_dir, "telemetry")
    scored = stored.score_rul(
        deduplicate(telemetry.filter(F.isnotnull(S.RUL))),
        stored.stored_rul_model(leaves),
    )
    predictions = scored.withColumnsRenamed(
        {S.RUL: "actual", "predicted_rul": "predicted"}
    )
    return error_slices(
        predictions, [bin_start(S.SPEED, 20).alias("speed_band"), S.STATE]
    )


def stored_model_learning_curve(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the stored RUL model's training and holdout errors by number of trees, to find the best ensemble size.

    For an exported model, a holdout error that rises while the training error falls indicates overfitting.
    """
    telemetry, leaves = read_tables_with_models(spark, data_dir, model_dir, "telemetry")
    labelled = deduplicate(telemetry.filter(F.isnotnull(S.RUL)).drop(S.STATE))
    return learning_curve(
        join_split_assignments(labelled, assign_holdout_split(telemetry)),
        leaves,
        ["side"],
    )


def stored_model_rul_attributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute exact Shapley values for the stored RUL model on every archived reading.

    Writes ``rul_attributions``.
    """
    telemetry, leaves = read_tables_with_models(spark, data_dir, model_dir, "telemetry")
    attributions = stored.attribute(
        _get_unlabelled_readings(telemetry), stored.stored_rul_model(leaves)
    )
    return write_table(
        attributions,
        join_path(resolve_output_folder(spark, output_dir), "rul_attributions"),
    )


def stored_model_state_drivers(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank the stored wear-state model's features by importance over the full archive, per state and overall."""
    telemetry, leaves = read_tables_with_models(spark, data_dir, model_dir, "telemetry")
    return stored.state_drivers(
        _get_unlabelled_readings(telemetry), stored.stored_state_model(leaves)
    )


def approx_rul_drivers(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Estimate the stored RUL model's feature importance per wear state without computing every attribution."""
    telemetry, leaves = read_tables_with_models(spark, data_dir, model_dir, "telemetry")
    return stored.approx_drivers_by_state(telemetry, stored.stored_rul_model(leaves))


def tool_change_worklist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank each plant's running tools by predicted RUL, lowest first.

    Writes ``worklist``, partitioned by plant.
    """
    *fleet_dfs, leaves = read_tables_with_models(
        spark, data_dir, model_dir, *LIVE_TABLES, "shop_lines"
    )
    worklist = stored.change_worklist(*fleet_dfs, stored.stored_rul_model(leaves))
    # Some file systems reject certain characters, so partition by a URL-encoded name and keep the original in the rows.
    output_df = worklist.withColumn(
        "for_plant", F.url_encode("plant")
    ).sortWithinPartitions("for_plant", "urgency_rank")
    path = join_path(resolve_output_folder(spark, output_dir), "worklist")
    return write_table(output_df, path, partition_by=["for_plant"]).drop("for_plant")


def _get_unlabelled_readings(telemetry: DataFrame) -> DataFrame:
    """Return deduplicated readings without the label columns."""
    return deduplicate(telemetry.select(*S.READING_KEY, *S.SIGNALS))
