"""Tests that splitting a large upload across tasks preserves its line numbers and validation results."""

from datetime import datetime

import pytest

from tests.awkward import HEADER, make_csv_line
from tests.support import assert_same_rows
from wearline.operators import uploads
from wearline.settings import MAX_WHOLE_FILE_BYTES
from wearline.sources.readers import Uploads

# The malformed lines are synthetic test data.
LINES = [
    *(make_csv_line(cycle=str(cycle)) for cycle in range(1, 9)),
    "",
    " ",
    "1,2",
    make_csv_line(rpm="fast"),
    HEADER,
    "a\rb",
]


@pytest.fixture
def data_dir(tmp_path):
    file_contents = {
        "plain.csv": "\n".join([HEADER, *LINES * 40, ""]),
        "later/späte m+7 100%.csv": "\r\n".join(
            [f"\ufeff{HEADER.upper()}", *LINES * 9, make_csv_line(), ""]
        ),
        "cut.csv": "\r\n".join(
            [HEADER, "x" * 5000, *LINES * 9, make_csv_line() + "\r"]
        ),
        "headless.csv": "\n".join(["", HEADER, *LINES * 9]),
        "not packed.gz": "\n".join([HEADER, *LINES * 9]),
        "small.csv": f"{HEADER}\n{make_csv_line()}",
    }
    for name, text in file_contents.items():
        path = tmp_path / "telemetry_files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(tmp_path)


def test_large_upload_row_is_validated_across_tasks_with_same_results(
    table, configure, monkeypatch
):
    large_csv = "\n".join([HEADER, *LINES * 40, ""])
    csv_texts = [
        large_csv,
        "\r\n".join([HEADER, *LINES * 3][:40]),
        "\n".join(LINES * 9),
        f"{HEADER}\n{make_csv_line()}",
        "",
        None,
    ]
    metadata = {"file_name": "m7.csv", "received_at": datetime(2025, 3, 1)}
    files = [
        {"file_id": file_id, "csv_text": text, **metadata}
        for file_id, text in [*enumerate(csv_texts), (0, large_csv)]
    ]
    raw_uploads = Uploads(table("telemetry_files", files))
    expected = uploads.validate_uploads(raw_uploads).toArrow()

    monkeypatch.setattr(uploads, "LINES_PER_STRETCH", 20)
    configure(MAX_WHOLE_FILE_BYTES.key, "1000")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    validated_df = uploads.validate_uploads(raw_uploads)
    assert_same_rows(validated_df, expected)
    large_file_df = validated_df.filter("file_id = 0").selectExpr(
        "spark_partition_id() AS task", "deliveries", "line_no", "line"
    )
    rows = sorted(large_file_df.collect(), key=lambda row: row.line_no)
    assert [row[1:] for row in rows] == [
        (2, *line) for line in enumerate(large_csv.split("\n"), start=1)
    ]
    assert len({row.task for row in rows}) == 4
