"""Tests that streaming jobs converge to the batch result despite failures and out-of-order input."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import (
    HEADER,
    BASE_TIME,
    ONE_MICROSECOND,
    make_csv_line,
    make_message,
    minutes,
    make_upload,
)
from tests.support import (
    NAN,
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    write_tables,
)
from wearline import schemas as S
from wearline.sources.stored import AppendTable, KeyedTable
from wearline.streaming import (
    activity,
    alerts,
    predictions,
    readings,
    results_sql,
    runtime,
    uploads,
)

EXPECTED_SQL_BY_JOB = {
    readings.stream_reading_upsert: results_sql.UPSERTED_READINGS,
    readings.stream_rolling_features: results_sql.LIVE_TRENDS,
    readings.stream_health_status: results_sql.HEALTH_STATUS,
    uploads.stream_file_ingest: results_sql.UPLOAD_LEDGER,
    predictions.stream_rul_scoring: results_sql.MESSAGE_SCORES,
    predictions.stream_model_monitor: results_sql.WEEKLY_MODEL_ERRORS,
    alerts.stream_wear_alerts: results_sql.WEAR_ALERTS,
    alerts.stream_failure_warnings: results_sql.FAILURE_WARNINGS,
    activity.stream_line_hourly: results_sql.LINE_HOURS,
    activity.stream_cutting_sessions: results_sql.CUTTING_SESSIONS,
}


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that adds a Parquet file to each given table directory and returns the data directory."""

    def append_files(**tables):
        for name, records in tables.items():
            table_dir = tmp_path / "in" / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(make_arrow_table(name, records), tmp_path / "arriving")
            (tmp_path / "arriving").rename(
                table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
            )
        return str(tmp_path / "in")

    return append_files


@pytest.fixture
def looked_up(monkeypatch):
    """Return a helper that runs a job, checks its result and returns the row count of its largest state lookup."""

    def measure_max_lookup_rows(job, *args):
        original_read, row_counts = KeyedTable.read, [0]

        def counting_read(table, *filters):
            df = original_read(table, *filters)
            row_counts.append(df.count() if filters else 0)
            return df

        with monkeypatch.context() as patch:
            patch.setattr(KeyedTable, "read", counting_read)
            assert_matches_sql(job(*args), EXPECTED_SQL_BY_JOB[job], args[1])
        return max(row_counts)

    return measure_max_lookup_rows


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB)
def test_restart_after_mid_batch_failure_is_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    original_append = AppendTable.append

    def append_then_fail(table, df, batch_id):
        appended = original_append(table, df, batch_id)
        if batch_id == 1:
            raise InterruptedError("power cut")
        return appended

    monkeypatch.setattr(KeyedTable, "compact_every", 2)
    monkeypatch.setattr(AppendTable, "append", append_then_fail)
    with pytest.raises(StreamingQueryException, match="power cut"):
        job(spark, awkward_dir, tmp_path)
    monkeypatch.setattr(AppendTable, "append", original_append)
    assert_matches_sql(
        job(spark, awkward_dir, tmp_path), EXPECTED_SQL_BY_JOB[job], awkward_dir
    )


def test_rejected_messages_are_quarantined_once(spark, deliver, tmp_path):
    deliver(sensor_feed=[make_message(1, None, 1), make_message(2, 1, 1)])
    data_dir = deliver(sensor_feed=[make_message(1, None, 1), make_message(3, 1, None)])
    assert readings.stream_reading_upsert(spark, data_dir, tmp_path).count() == 1
    assert sorted(
        pq.read_table(tmp_path / "live_readings" / "quarantine")[
            "message_id"
        ].to_pylist()
    ) == [1, 3]


def test_late_reading_updates_only_rows_whose_window_frames_contain_it(
    spark, deliver, tmp_path
):
    feed_with_gap = [
        make_message(cycle, 1, cycle) for cycle in range(1, 61) if cycle != 30
    ]
    data_dir = deliver(sensor_feed=[*feed_with_gap, make_message(99, 2, 1)])
    readings.stream_rolling_features(spark, data_dir, tmp_path)
    deliver(sensor_feed=[make_message(30, 1, 30, vibration_rms_ms2=50.0)])
    assert_matches_sql(
        readings.stream_rolling_features(spark, data_dir, tmp_path),
        results_sql.LIVE_TRENDS,
        data_dir,
    )
    updated_rows = pq.read_table(
        tmp_path / "live_trends" / "trends" / "changes" / "batch=3"
    )
    assert sorted(updated_rows[S.CYCLE].to_pylist()) == list(range(30, 45))


@pytest.mark.parametrize("stride", [1, 100])
def test_correction_reads_only_neighboring_rows_of_long_history(
    spark, deliver, looked_up, tmp_path, stride
):
    history = [
        make_message(step, 1, step * stride, vibration_rms_ms2=step % 7)
        for step in range(20_000)
    ]
    deliver(sensor_feed=[])
    readings.stream_rolling_features(spark, deliver(sensor_feed=history), tmp_path)
    data_dir = deliver(
        sensor_feed=[make_message(99_999, 1, 1023 * stride, vibration_rms_ms2=50.0)]
    )
    assert looked_up(readings.stream_rolling_features, spark, data_dir, tmp_path) <= 768


def test_late_message_reads_only_same_day_sessions(spark, deliver, looked_up, tmp_path):
    hourly_feed = [
        make_message(hour, 1, hour, BASE_TIME + minutes(60 * hour))
        for hour in range(2000)
    ]
    data_dir = deliver(
        sensor_feed=hourly_feed, cutting_jobs=[{"unit_id": 1, "machine_id": 5}]
    )
    activity.stream_cutting_sessions(spark, data_dir, tmp_path)
    deliver(sensor_feed=[make_message(9999, 1, 1, BASE_TIME + minutes(6005))])
    assert looked_up(activity.stream_cutting_sessions, spark, data_dir, tmp_path) == 24


def test_upload_ledger_aggregates_incrementally_without_rereading_lines(
    spark, deliver, tmp_path
):
    def make_csv_upload(file_id, cycles, uploaded_at):
        return make_upload(
            file_id,
            "\n".join([HEADER, *(make_csv_line(cycle=cycle) for cycle in cycles)]),
            uploaded_at,
        )

    first_upload = make_csv_upload(1, [5, 6, 6], BASE_TIME + ONE_MICROSECOND)
    uploads.stream_file_ingest(spark, deliver(telemetry_files=[first_upload]), tmp_path)
    for path in tmp_path.glob("live_uploads/lines/*/*.parquet"):
        # Deliberately corrupt the stored lines so that rereading them would fail.
        path.write_text("unreadable")
    data_dir = deliver(
        telemetry_files=[
            first_upload,
            make_csv_upload(2, [2, 6, ""], BASE_TIME),
            make_upload(3, None),
        ]
    )
    assert_rows(
        uploads.stream_file_ingest(spark, data_dir, tmp_path),
        (1, 2, 5, 3, 2, 6, BASE_TIME + ONE_MICROSECOND),
    )


def test_single_file_directory_is_split_into_multiple_micro_batches(
    spark, deliver, tmp_path
):
    data_dir = deliver(
        sensor_feed=[make_message(i, 1, i, flank_wear_vb_mm=0.2) for i in range(9)]
    )
    assert alerts.stream_wear_alerts(spark, data_dir, tmp_path).first().suppressed == 8
    batch_dirs = sorted(tmp_path.glob("live_alerts/alerts/changes/batch=*"))
    assert [
        pq.read_table(batch_dir)["suppressed"].to_pylist() for batch_dir in batch_dirs
    ] == [[2], [5], [8]]


def test_hourly_windows_are_start_inclusive_and_count_corrections(run):
    first_hour = BASE_TIME - minutes(30)
    second_hour = BASE_TIME + minutes(30)
    values = [
        (1, first_hour, -9, 0.3),
        (2, second_hour - ONE_MICROSECOND, 4, 0.1),
        (1, first_hour, NAN, NAN),
        (1, second_hour, 1, 0.1),
        (3, first_hour, 1, 0.1),
    ]
    feed = [
        make_message(
            i,
            unit,
            1,
            event_time,
            vibration_rms_ms2=vibration,
            flank_wear_vb_mm=wear,
            spindle_temp_rise_c=i,
        )
        for i, (unit, event_time, vibration, wear) in enumerate(values)
    ]
    jobs = [{"unit_id": unit, "line_id": 7} for unit in (1, 2)]
    assert_rows(
        run(
            activity.stream_line_hourly,
            sensor_feed=[*feed, *feed, make_message(9, 1, 1, None)],
            cutting_jobs=jobs,
        ),
        (7, first_hour, 3, 2, 2, 2, 0.3, 1),
        (7, second_hour, 1, 1, 1, 3, 0.1, 0),
        (None, first_hour, 1, 1, 1, 4, 0.1, 0),
    )


def test_corrected_spike_is_excluded_from_health_index_range(spark, deliver, tmp_path):
    feed_with_spike = [
        make_message(cycle, 1, cycle, flank_wear_vb_mm=wear)
        for cycle, wear in enumerate([0.1, 9.0, 0.3], start=1)
    ]
    data_dir = deliver(sensor_feed=feed_with_spike)
    assert (
        readings.stream_health_status(spark, data_dir, tmp_path).first().health_index
        > 35
    )
    deliver(sensor_feed=[make_message(4, 1, 2, flank_wear_vb_mm=0.2)])
    assert readings.stream_health_status(
        spark, data_dir, tmp_path
    ).first().health_index == pytest.approx(0)


def test_late_message_merges_two_sessions(spark, deliver, tmp_path):
    feed = [
        make_message(1, 1, 1, BASE_TIME),
        make_message(3, 1, 3, BASE_TIME + minutes(30)),
    ]
    data_dir = deliver(sensor_feed=feed, cutting_jobs=[{"unit_id": 1, "machine_id": 5}])
    assert activity.stream_cutting_sessions(spark, data_dir, tmp_path).count() == 2
    deliver(
        sensor_feed=[
            make_message(2, 1, 2, BASE_TIME + minutes(15)),
            make_message(4, 1, 1, BASE_TIME),
        ]
    )
    (session,) = activity.stream_cutting_sessions(spark, data_dir, tmp_path).collect()
    assert tuple(session) == (5, BASE_TIME, BASE_TIME + minutes(30), 30.0, 4)


def test_failure_joins_messages_regardless_of_arrival_order(spark, deliver, tmp_path):
    def make_critical_message(message_id, event_time):
        return make_message(message_id, 1, 1, event_time, flank_wear_vb_mm=0.3)

    failure = {
        "change_id": 1,
        "unit_id": 1,
        "changed_at": BASE_TIME,
        "reason": "failure",
    }
    input_batches = [
        {
            "sensor_feed": [
                make_critical_message(1, BASE_TIME),
                make_critical_message(2, BASE_TIME + ONE_MICROSECOND),
            ],
            "tool_changes": [],
        },
        {"tool_changes": [failure]},
        {
            "sensor_feed": [
                make_critical_message(3, BASE_TIME - minutes(60)),
                make_critical_message(4, BASE_TIME - minutes(60) - ONE_MICROSECOND),
            ]
        },
    ]
    results = []
    for tables in input_batches:
        warnings_df = alerts.stream_failure_warnings(spark, deliver(**tables), tmp_path)
        results.append(
            [(row.n_messages, row.warning_minutes) for row in warnings_df.collect()]
        )
    assert results == [[], [(1, 0.0)], [(2, 60.0)]]


def test_overwritten_file_is_reprocessed(spark, tmp_path):
    original_message = make_message(2, 1, 2, flank_wear_vb_mm=0.2)
    earlier_message = make_message(
        1, 1, 1, BASE_TIME - minutes(1), flank_wear_vb_mm=0.15
    )
    data_dir = write_tables(tmp_path / "in", sensor_feed=[original_message])
    alerts.stream_wear_alerts(spark, data_dir, tmp_path)
    write_tables(tmp_path / "in", sensor_feed=[original_message, earlier_message])
    os.utime(tmp_path / "in" / "sensor_feed.parquet", (time.time() + 5,) * 2)
    (alert,) = alerts.stream_wear_alerts(spark, data_dir, tmp_path).collect()
    assert (alert.message_id, alert.suppressed) == (1, 1)


def test_running_job_result_is_readable_between_batches(spark, deliver, tmp_path):
    source_dir = (
        deliver(sensor_feed=[make_message(1, 1, 1, flank_wear_vb_mm=0.2)])
        + "/sensor_feed.parquet"
    )
    job = alerts.raise_wear_alerts(
        spark.readStream.schema(S.SENSOR_FEED_SCHEMA).parquet(source_dir),
        str(tmp_path / "out"),
    )
    (query,) = job.start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        assert {alert.severity for alert in job.result.read().collect()} == {"Degraded"}
        deliver(sensor_feed=[make_message(2, 1, 2, flank_wear_vb_mm=0.3)])
        # The first call can return based on a directory listing that started before the new file arrived.
        for _ in range(2):
            query.processAllAvailable()
        assert {alert.severity for alert in job.result.read().collect()} == {
            "Degraded",
            "Critical",
        }
    finally:
        query.stop()


def test_empty_stream_returns_empty_table_and_restores_session_config(spark, empty_dir):
    assert_matches_sql(
        alerts.stream_wear_alerts(spark, empty_dir), results_sql.WEAR_ALERTS, empty_dir
    )
    assert all(spark.conf.get(key, None) is None for key in runtime.STATE_SETTINGS)
