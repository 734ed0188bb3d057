"""Tests that outputs are replaced atomically and previous versions can be restored."""

import pytest

from tests.support import read_visible_files
from wearline.cli import main
from wearline.plans.economics import maintenance_policy_job
from wearline.plans.features import feature_engineering_job, model_matrix
from wearline.sources import release as releasing
from wearline.sources.folders import move, write_json
from wearline.sources.release import OutputTransaction, list_previous_versions, restore
from wearline.sources.writers import (
    TransactionalWriter,
    write_csv,
    write_report,
    write_table,
)


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


@pytest.fixture
def publish(spark, tmp_path):
    """Return a helper that writes a number to both a table and a JSON file in one transaction."""

    def publish_outputs(value, before_commit=lambda: None):
        with OutputTransaction(spark) as txn:
            write_table(
                spark.range(value, value + 1), txn.draft(str(tmp_path / "table"))
            )
            write_json(spark, txn.draft(str(tmp_path / "about.json")), value)
            before_commit()

    return publish_outputs


@pytest.mark.parametrize("write", [write_table, write_csv, write_report])
def test_failed_write_keeps_previous_output_and_removes_staging_files(
    spark, tmp_path, write
):
    previous_df = write(spark.range(3), str(tmp_path / "out"))
    files_before = read_visible_files(tmp_path)
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "if(id < 99, id, raise_error('disk full')) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        write(failing_df, str(tmp_path / "out"))
    assert (
        collect_sorted_ids(previous_df) == [0, 1, 2]
        and read_visible_files(tmp_path) == files_before
    )
    assert not list(tmp_path.glob(".draft*"))


def test_write_can_overwrite_its_own_input(spark, tmp_path):
    path = str(tmp_path / "my results" / "out")
    assert collect_sorted_ids(
        write_table(write_table(spark.range(2), path).selectExpr("id + 5 AS id"), path)
    ) == [5, 6]


def test_outputs_become_visible_together_on_commit(spark, tmp_path, publish):
    publish(1)
    snapshots = []
    files_before = read_visible_files(tmp_path)
    with pytest.raises(ZeroDivisionError):
        publish(2, before_commit=lambda: 1 / 0)
    publish(3, before_commit=lambda: snapshots.append(read_visible_files(tmp_path)))
    assert snapshots == [files_before]
    assert (
        collect_sorted_ids(spark.read.parquet(str(tmp_path / "table"))),
        (tmp_path / "about.json").read_text(),
    ) == ([3], "3")


@pytest.mark.parametrize("failing_move", range(4))
def test_partial_commit_is_rolled_back(tmp_path, publish, monkeypatch, failing_move):
    publish(1)
    moves = []
    files_before = read_visible_files(tmp_path)

    def flaky_move(spark, source, target):
        moves.append(target)
        if len(moves) == failing_move + 1:
            raise OSError("no answer")
        move(spark, source, target)

    monkeypatch.setattr(releasing, "move", flaky_move)
    with pytest.raises(OSError, match="no answer"):
        publish(2)
    assert read_visible_files(tmp_path) == files_before


def test_previous_versions_are_retained_and_can_be_restored(spark, tmp_path, publish):
    path = str(tmp_path / "table")
    publish(1)
    with pytest.raises(FileNotFoundError):
        restore(spark, path)
    publish(2)
    publish(3)
    main(["restore", path])
    assert [
        collect_sorted_ids(spark.read.parquet(version_path))
        for version_path in (path, *list_previous_versions(spark, path))
    ] == [[2], [1], [3]]


def test_transaction_does_not_overwrite_unmanaged_files(tmp_path, publish):
    (tmp_path / "about.json").write_text("mine")
    with pytest.raises(FileExistsError):
        publish(1)
    assert read_visible_files(tmp_path) == {"about.json": b"mine"}


@pytest.mark.parametrize(
    "job, writer, result",
    [
        (feature_engineering_job, "document", "features_summary.json"),
        (model_matrix, "document", "feature_names.json"),
        (maintenance_policy_job, "report", "policy_report"),
    ],
)
def test_job_replaces_no_outputs_if_one_write_fails(
    spark, small_dir, tmp_path, monkeypatch, job, writer, result
):
    previous_df = job(spark, small_dir, str(tmp_path))
    files_before = read_visible_files(tmp_path)
    original_write = getattr(TransactionalWriter, writer)

    def failing_write(txn_writer, content, path):
        write_result = original_write(txn_writer, content, path)
        if path.endswith(result):
            raise OSError("disk full")
        return write_result

    monkeypatch.setattr(TransactionalWriter, writer, failing_write)
    with pytest.raises(OSError, match="disk full"):
        job(spark, small_dir, str(tmp_path))
    assert read_visible_files(tmp_path) == files_before and previous_df.count() > 0
    assert not list(tmp_path.rglob(".draft*"))
