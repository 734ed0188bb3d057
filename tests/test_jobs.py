"""Tests for batch job outputs, recovery after interruption, and idempotent reruns."""

import csv
import json
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.awkward import HEADER, BASE_TIME, make_csv_line, make_upload
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_unit_rows,
    write_tables,
)
from wearline import schemas as S
from wearline.operators.assembly import union_fleet
from wearline.plans import archive, archive_sql, features, scoring
from wearline.sources import stored
from wearline.validation import SchemaMismatchError


def read_written_keys(folder):
    """Return the (unit, cycle) key of every row in a directory of CSV files, in file order."""
    keys = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            keys += [
                (int(row[S.UNIT]), int(row[S.CYCLE]))
                for row in csv.DictReader(csv_file)
            ]
    return keys


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Make the next change batch fail after its files are written but before it is committed."""
    mark_complete = stored.mark_complete

    def fail_once(spark, folder):
        if "/changes/" in folder:
            monkeypatch.undo()
            raise InterruptedError
        mark_complete(spark, folder)

    monkeypatch.setattr(stored, "mark_complete", fail_once)


def test_feature_output_is_sorted_when_unit_spans_multiple_files(
    spark, awkward_dir, configure, tiny_segments, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    features.feature_engineering_job(spark, awkward_dir, tmp_path)
    keys = read_written_keys(tmp_path / "features.csv")
    assert len(list((tmp_path / "features.csv").glob("*.csv"))) > 2
    assert keys == sorted(set(keys))


ARCHIVED_ROWS = make_unit_rows(
    1, rpm=[1.0, 1.0, 1.0], vibration_rms_ms2=[1, 2, 4]
) + make_unit_rows(2, rpm=[1.0])
EARLIER_UPLOAD = make_upload(
    2,
    "\n".join(
        [
            HEADER,
            make_csv_line(cycle=2, rpm=2),
            make_csv_line(cycle=4, rpm=2),
            make_csv_line(cycle=5, rpm=2),
        ]
    ),
)
LATER_UPLOAD = make_upload(
    1,
    "\n".join([HEADER, make_csv_line(cycle=2, rpm=3), make_csv_line(cycle=4, rpm=3)]),
    BASE_TIME + timedelta(days=1),
)
EXPECTED_UPSERT_ROWS = [
    (1, 1, 1.0, "kept", None),
    (1, 2, 3.0, "updated", 1),
    (1, 3, 1.0, "kept", None),
    (1, 4, 3.0, "inserted", 1),
    (1, 5, 2.0, "inserted", 2),
    (2, 1, 1.0, "kept", None),
]


def merge(spark, folder, batch_name, files):
    data_dir = write_tables(
        folder / batch_name, telemetry=ARCHIVED_ROWS, telemetry_files=files
    )
    merged_df = archive.telemetry_archive_merge(spark, data_dir, folder)
    return sorted(
        map(
            tuple,
            merged_df.select(*S.READING_KEY, "rpm", "outcome", "file_id").collect(),
        )
    )


@pytest.mark.parametrize(
    ("first", "second"),
    [(EARLIER_UPLOAD, LATER_UPLOAD), (LATER_UPLOAD, EARLIER_UPLOAD)],
)
def test_merge_is_order_independent_and_idempotent(spark, tmp_path, first, second):
    merge(spark, tmp_path, "first", [first])
    assert merge(spark, tmp_path, "second", [second]) == EXPECTED_UPSERT_ROWS
    assert merge(spark, tmp_path, "both", [first, second]) == EXPECTED_UPSERT_ROWS


def test_interrupted_merge_leaves_archive_unchanged(
    spark, tmp_path, stop_before_commit
):
    with pytest.raises(InterruptedError):
        merge(spark, tmp_path, "stopped", [EARLIER_UPLOAD, LATER_UPLOAD])
    assert Counter(row[3] for row in merge(spark, tmp_path, "nothing", [])) == {
        "kept": 4
    }
    assert (
        merge(spark, tmp_path, "again", [EARLIER_UPLOAD, LATER_UPLOAD])
        == EXPECTED_UPSERT_ROWS
    )


def test_refresh_rewrites_changed_units_exactly_once(
    spark, tmp_path, stop_before_commit
):
    data_dir = write_tables(
        tmp_path / "in",
        telemetry=ARCHIVED_ROWS,
        telemetry_files=[EARLIER_UPLOAD, LATER_UPLOAD],
    )
    with pytest.raises(InterruptedError):
        archive.feature_table_refresh(spark, data_dir, tmp_path)
    for _ in range(2):
        refreshed_df = archive.feature_table_refresh(spark, data_dir, tmp_path)
        assert_matches_sql(refreshed_df, archive_sql.REFRESHED_FEATURE_TABLE, data_dir)
    assert (
        pq.read_table(tmp_path / "feature_table" / "changes")[S.UNIT].to_pylist()
        == [1] * 5
    )


def test_union_matches_columns_by_name_and_rejects_missing_columns(table):
    telemetry = table("telemetry", ARCHIVED_ROWS)
    reordered_df = telemetry.select(*reversed(telemetry.columns))
    assert_same_rows(
        union_fleet({"a": telemetry, "b": reordered_df})
        .filter("origin = 'b'")
        .drop("origin"),
        telemetry,
    )
    with pytest.raises(SchemaMismatchError, match="rul is missing"):
        union_fleet({"a": telemetry, "b": telemetry.drop("rul")})


def test_model_matrix_writes_feature_names_and_state_codes(spark, small_dir, tmp_path):
    features.model_matrix(spark, small_dir, tmp_path)
    names = json.loads((tmp_path / "feature_names.json").read_text())
    assert (len(names), names[0], names[-1]) == (27, "rpm", "temp_roll_mean_15")
    codes = pq.read_table(tmp_path / "state_codes").sort_by("state_code")
    assert codes.to_pydict() == {
        "tool_state": ["Critical", "Degraded", "Healthy"],
        "state_code": [0, 1, 2],
    }


def test_worklist_overwrite_removes_stale_partitions(
    spark, awkward_dir, small_dir, tmp_path
):
    for data_dir in (awkward_dir, small_dir):
        plants = {
            row.plant or None
            for row in scoring.tool_change_worklist(spark, data_dir, tmp_path).collect()
        }
        assert len(list((tmp_path / "worklist").glob("for_plant=*"))) == len(plants)
