"""Tests for job disk usage: shuffle files, checkpoints and output compression."""

import gzip
import time
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    physical_plan,
    make_run_to_failure_rows,
    write_tables,
)
from wearline import schemas as S
from wearline.models import training_set
from wearline.models.boosting import RulModel, StateModel
from wearline.models.experiment import Experiment
from wearline.plans.archive import feature_table_refresh
from wearline.plans.features import feature_engineering_job
from wearline.settings import MAX_PLAIN_CSV_ROWS
from wearline.sources import folders
from wearline.sources.writers import write_table


def list_shuffle_files(spark):
    """Return the paths of the shuffle data files of a local Spark session."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    }


def wait_for_shuffle_cleanup(spark, existing_files):
    """Return whether all new shuffle files are deleted within 5 seconds. Spark removes them asynchronously."""
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    return not list_shuffle_files(spark) - existing_files


def test_materialize_cleans_up_shuffle_files(spark):
    existing_files = list_shuffle_files(spark)
    original_conf = spark.conf.get(folders.SHUFFLE_CLEANUP_KEY)
    materialized_df = folders.materialize(spark.range(100).repartition(3))
    assert wait_for_shuffle_cleanup(spark, existing_files)
    assert (
        materialized_df.count() == 100
        and spark.conf.get(folders.SHUFFLE_CLEANUP_KEY) == original_conf
    )


def test_models_share_one_checkpoint_and_keep_their_own_partitioning(
    spark, table, monkeypatch
):
    def collect_with_partition_id(dataset):
        return dataset.examples.withColumn("task", F.spark_partition_id()).collect()

    monkeypatch.setattr(training_set, "MIN_ROWS_PER_TASK", 30)
    rows = make_run_to_failure_rows(8)
    for i, row in enumerate(rows[::5]):
        row[S.RUL if i % 2 else S.STATE] = None
    experiment = Experiment.of(table("telemetry", rows))
    folders.enable_checkpoints(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_checkpoints = set(checkpoint_dir.iterdir())
    examples_by_label = {
        model_cls.label: collect_with_partition_id(experiment.training_set(model_cls))
        for model_cls in (RulModel, StateModel)
    }
    assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) == 1
    for label, examples in examples_by_label.items():
        assert examples == collect_with_partition_id(
            training_set.TrainingSet.of(
                experiment.train, label, experiment.features, folds=4
            )
        )


def test_reading_refreshed_table_does_not_shuffle_snapshot(run, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    csv_text = (
        ",".join(S.TELEMETRY_SCHEMA.names)
        + "\n1,32,"
        + "3.0," * len(S.SIGNALS)
        + "0,Critical\n"
    )
    upload = {
        "file_id": 1,
        "file_name": "late.csv",
        "received_at": datetime(2025, 1, 1),
        "csv_text": csv_text,
    }
    refreshed = run(
        feature_table_refresh,
        telemetry=make_run_to_failure_rows(2),
        telemetry_files=[upload],
    )
    assert "SortMergeJoin" not in physical_plan(refreshed)
    assert sorted(refreshed.groupBy(S.UNIT, "unit_refreshed").count().collect()) == [
        (1, True, 32),
        (2, False, 32),
    ]


def test_large_feature_table_is_gzipped_with_identical_content(
    spark, tmp_path, configure
):
    def read_part_files(output_name):
        return [
            path.read_bytes()
            for path in sorted((tmp_path / output_name / "features.csv").glob("part-*"))
        ]

    data_dir = write_tables(tmp_path / "tables", telemetry=make_run_to_failure_rows(2))
    uncompressed_df = feature_engineering_job(spark, data_dir, tmp_path / "plain")
    configure(MAX_PLAIN_CSV_ROWS.key, "10")
    assert_same_rows(
        feature_engineering_job(spark, data_dir, tmp_path / "packed"), uncompressed_df
    )
    assert (
        list(map(gzip.decompress, read_part_files("packed")))
        == read_part_files("plain")
        != []
    )
