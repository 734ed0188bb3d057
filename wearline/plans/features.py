"""Feature engineering, sensor backfill and model matrix jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.concurrency import run_concurrently
from wearline.operators import matrix
from wearline.operators.features import backfill, engineer_features
from wearline.settings import MAX_PLAIN_CSV_ROWS
from wearline.sources.folders import join_path, materialize, resolve_output_folder
from wearline.sources.readers import read_table
from wearline.sources.writers import TransactionalWriter

log = logging.getLogger(__name__)


def feature_engineering_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the 15 cutting-mechanics and trend features to every reading.

    Reads telemetry from Parquet or CSV with a header and requires exactly the 16 columns in the schema. Writes
    ``features.csv`` sorted by unit and cycle, and the row count and added columns to ``features_summary.json``.
    The files in ``features.csv`` are gzipped if the input row count exceeds ``spark.wearline.maxPlainCsvRows``.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    telemetry = read_table(spark, data_dir, "telemetry", exact=True)
    observation = Observation()
    features = engineer_features(telemetry, ordered=True).observe(
        observation, F.count("*").alias("rows")
    )
    should_compress = telemetry.count() > MAX_PLAIN_CSV_ROWS.of(spark)
    with TransactionalWriter(spark) as writer:
        read_features = writer.csv(
            features, join_path(output_folder, "features.csv"), gzipped=should_compress
        )
        summary = {
            "rows": observation.get["rows"],
            "added_columns": S.ENGINEERED_FEATURES,
        }
        writer.document(summary, join_path(output_folder, "features_summary.json"))
    log.info("Engineered features: %s", summary)
    return read_features()


def sensor_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing sensor values with the unit's next valid value, and count the filled values per reading."""
    return backfill(
        read_table(spark, data_dir, "telemetry").select(*S.READING_KEY, *S.MEASUREMENTS)
    )


def model_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the model matrix for training: the reading key, both targets and an array of the 27 features.

    Writes ``matrix``, along with ``feature_names.json`` and ``state_codes``, which are needed to interpret it.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    telemetry = read_table(spark, data_dir, "telemetry")
    features, state_codes = run_concurrently(
        spark,
        [
            lambda: engineer_features(telemetry),
            lambda: materialize(matrix.state_codes(telemetry)),
        ],
    )
    with TransactionalWriter(spark) as writer:
        read_matrix = writer.table(
            matrix.build_model_matrix(features, state_codes),
            join_path(output_folder, "matrix"),
        )
        writer.table(state_codes, join_path(output_folder, "state_codes"))
        writer.document(
            S.MODEL_FEATURES, join_path(output_folder, "feature_names.json")
        )
    return read_matrix()
