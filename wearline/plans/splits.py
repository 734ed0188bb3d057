"""Train/test split, cross-validation folds and explanation sampling for archived telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.operators import splits
from wearline.operators.cleaning import clean_readings
from wearline.sources.folders import join_path, resolve_output_folder
from wearline.sources.readers import read_table
from wearline.sources.writers import write_table


def unit_holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deterministically hold out 25% of the units for testing and return each unit's split assignment.

    Writes the readings to the partitions ``split/side=train`` and ``split/side=test``, then validates the written
    rows to check that no unit is in both splits and no reading is missing.
    """
    telemetry = read_table(spark, data_dir, "telemetry")
    assignments = splits.assign_holdout_split(telemetry)
    path = join_path(resolve_output_folder(spark, output_dir), "split")
    written_df = write_table(
        splits.join_split_assignments(clean_readings(telemetry), assignments),
        path,
        partition_by=["side"],
    )
    splits.verify_split(written_df, assignments)
    return assignments.select(S.UNIT, "side", "n_rows")


def unit_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training units to four cross-validation folds with roughly equal numbers of readings."""
    folds = splits.assign_folds(
        splits.assign_holdout_split(read_table(spark, data_dir, "telemetry"))
    )
    return folds.filter(F.col("side") == splits.TRAIN).select(S.UNIT, "n_rows", "fold")


def explanation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 600 test readings, used to explain trained models."""
    keys = read_table(spark, data_dir, "telemetry").select(*S.READING_KEY)
    test_units = splits.assign_holdout_split(keys).filter(F.col("side") == splits.TEST)
    (n_readings,) = test_units.agg(F.sum("n_rows")).first()
    return splits.sample_readings(
        splits.join_split_assignments(keys, test_units).drop("side").distinct(),
        n_readings=n_readings,
    )
