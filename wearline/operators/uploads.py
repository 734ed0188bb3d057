"""Parse and validate the CSV files exported by machine controllers, with a result for every file and line.

Controllers never quote fields, so lines are split on every comma. Spark's CSV reader is not used because it
cannot provide line numbers and accepts values such as ``1d`` that a controller would only produce by accident.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from wearline import schemas as S
from wearline.functions.numeric import finite_or_null
from wearline.operators.cleaning import get_latest_per_key
from wearline.operators.joins import broadcast_if_small
from wearline.settings import MAX_WHOLE_FILE_BYTES
from wearline.sources.folders import materialize
from wearline.sources.readers import Uploads

READ = "read"
ACCEPTED = "accepted"
LINE_VALIDATION_RESULTS = ("bad_field_count", "missing_key", "bad_number", ACCEPTED)

# Deduplication order: when several lines share a reading key, keep the one that sorts highest on these columns.
LINE_RECENCY_COLUMNS = ("received_at", "file_id", "line_no")

ACCEPTED_LINES_SCHEMA = S.make_schema(
    file_id=S.LONG,
    line_no=S.INT,
    **S.get_field_types(S.TELEMETRY_SCHEMA),
    received_at=S.TIMESTAMP,
)
REJECTIONS_SCHEMA = S.make_schema(
    file_id=S.LONG, file_name=S.STRING, line_no=S.INT, reason=S.STRING, text=S.STRING
)

LINES_PER_STRETCH = 4096

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_FIELD_PATTERNS = {
    S.LONG: r" *+(?:[+-]?\d++)? *+",
    S.DOUBLE: r" *+(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:nan|-?inf))? *+",
    S.STRING: r"[^,]*+",
}
_VALID_LINE_PATTERN = (
    r"\A"
    + ",".join(_FIELD_PATTERNS[field.dataType] for field in S.TELEMETRY_SCHEMA)
    + r"\z"
)
_FIELD_COUNT_PATTERN = (
    r"\A" + ",".join(_FIELD_PATTERNS[S.STRING] for _ in S.TELEMETRY_SCHEMA) + r"\z"
)
_BLANK_KEY_PATTERN = r"\A(?:[^,]*+,)? *+,"
_HEADER_PATTERN = (
    rf"(?i)\A{BYTE_ORDER_MARK}?" + ",".join(S.TELEMETRY_SCHEMA.names) + r"(?:\r?\n|\z)"
)


def deduplicate_files(
    uploads: DataFrame, key: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Deduplicate files (or file chunks) by ``key``, recording the number of copies in ``deliveries``."""
    first_values = [
        F.first(name).alias(name) for name in uploads.columns if name not in key
    ]
    return uploads.groupBy(*key).agg(*first_values, F.count("*").alias("deliveries"))


def validate_uploads(uploads: Uploads) -> DataFrame:
    """Deduplicate and validate all uploads, whether read whole or in splits. See :func:`validate_lines` for the output."""
    files = uploads.files
    is_large = F.zeroifnull(F.octet_length("csv_text")) > MAX_WHOLE_FILE_BYTES.of(
        files.sparkSession
    )
    validated_lines = validate_lines(
        deduplicate_files(files.filter(~is_large))
    ).unionByName(validate_large_files(files.filter(is_large)))
    if uploads.lines is None:
        return validated_lines
    return validated_lines.unionByName(
        validate_split_lines(uploads.lines).withColumn(
            "deliveries", F.lit(1).cast("long")
        )
    )


def validate_lines(files: DataFrame) -> DataFrame:
    """Validate deduplicated files, returning one row per line with file ``status``, ``line_no``, ``line`` and ``verdict``.

    Headers and empty lines have a null verdict. A rejected file is not split: it yields one row with its full text.
    """
    return _explode_and_validate_lines(_split_into_lines(files), lines_before=F.lit(0))


def validate_large_files(uploads: DataFrame) -> DataFrame:
    """Deduplicate and validate files that are stored as one row each but are too large for a single task.

    Equivalent to :func:`deduplicate_files` followed by :func:`validate_lines`. The task that reads a file only splits
    it into chunks of lines. The deduplication shuffle also distributes the chunks across all tasks, which then
    validate and parse them.
    """
    chunk_offsets = F.sequence(F.lit(0), F.size("lines") - 1, F.lit(LINES_PER_STRETCH))
    exploded_chunks = F.posexplode(
        F.transform(
            chunk_offsets,
            lambda offset: F.slice("lines", offset + 1, LINES_PER_STRETCH),
        )
    )
    files = _split_into_lines(uploads)
    chunks = files.select(
        *files.drop("lines").columns, exploded_chunks.alias("stretch", "lines")
    )
    distinct_chunks = deduplicate_files(chunks, key=("file_id", "stretch"))
    return _explode_and_validate_lines(
        distinct_chunks, lines_before=F.col("stretch") * LINES_PER_STRETCH
    ).drop("stretch")


def validate_split_lines(lines: DataFrame) -> DataFrame:
    """Validate files read in splits, like :func:`validate_lines`. A rejected file yields one row with its first line.

    A line number is the line's position within its split plus the line count of all earlier splits. The offsets are
    computed from one aggregate row per split, so the lines themselves are never sorted or collected.
    """
    is_header = (F.col("split") == 0) & F.concat("line", F.lit("\n")).rlike(
        _HEADER_PATTERN
    )
    split_stats = lines.groupBy("file_id", "file_bytes", "split").agg(
        F.count("*").alias("n_lines"),
        F.sum(F.octet_length("line") + 1).alias("n_bytes"),
        F.min("position").alias("first"),
        F.min(F.when(is_header, F.col("position"))).alias("head"),
    )
    file_window = Window.partitionBy("file_id")
    # n_bytes includes one line feed per line, and excludes any byte-order mark because the reader strips it.
    ends_in_line_feed = (F.col("file_bytes") - F.sum("n_bytes").over(file_window)).isin(
        0, len(BYTE_ORDER_MARK.encode())
    )
    split_metadata = split_stats.select(
        "file_id",
        "split",
        (
            F.sum("n_lines").over(file_window.orderBy("split"))
            - F.col("n_lines")
            - F.col("first")
            + 1
        ).alias("shift"),
        F.when(F.bool_or(F.col("head") == F.col("first")).over(file_window), READ)
        .otherwise("bad_header")
        .alias("status"),
        F.when(~ends_in_line_feed, F.sum("n_lines").over(file_window)).alias(
            "unended_line"
        ),
    )
    line_no = F.col("position") + F.col("shift")
    line = F.make_valid_utf8("line")
    stripped_line = F.when(line_no == F.col("unended_line"), line).otherwise(
        F.regexp_replace(line, r"\r\z", "")
    )
    numbered_lines = lines.join(
        broadcast_if_small(materialize(split_metadata)), ["file_id", "split"]
    ).select(
        "file_id",
        "file_name",
        "received_at",
        "status",
        line_no.cast("int").alias("line_no"),
        stripped_line.alias("line"),
    )
    return _add_validation_result(
        numbered_lines.filter((F.col("status") == READ) | (F.col("line_no") == 1))
    )


def parse_accepted_lines(validated_lines: DataFrame) -> DataFrame:
    """Parse the accepted rows from :func:`validate_lines` into typed telemetry, with source file and line number."""
    accepted_lines = validated_lines.filter(F.col("verdict") == ACCEPTED).withColumn(
        "fields", F.split("line", ",")
    )
    typed_columns = {
        field.name: _cast_field(F.get("fields", index), field.dataType)
        for index, field in enumerate(S.TELEMETRY_SCHEMA)
    }
    return accepted_lines.withColumns(typed_columns).select(
        *ACCEPTED_LINES_SCHEMA.names
    )


def get_rejections(validated_lines: DataFrame) -> DataFrame:
    """Return the lines and files rejected by :func:`validate_lines`, with the reason. Files have a null line number."""
    is_file_rejected = F.col("status") != READ
    return validated_lines.filter(
        is_file_rejected | (F.col("verdict") != ACCEPTED)
    ).select(
        "file_id",
        "file_name",
        F.when(~is_file_rejected, F.col("line_no")).alias("line_no"),
        F.coalesce("verdict", "status").alias("reason"),
        F.col("line").alias("text"),
    )


def parse_uploaded_readings(uploads: Uploads) -> DataFrame:
    """Parse every accepted line of the uploads, ignoring duplicate file deliveries."""
    return parse_accepted_lines(validate_uploads(uploads))


def audit_files(uploads: Uploads) -> DataFrame:
    """Return each file's delivery count, status and line count per validation result."""
    result_counts = [
        F.count_if(F.col("verdict") == result).alias(result)
        for result in LINE_VALIDATION_RESULTS
    ]
    return (
        validate_uploads(uploads)
        .groupBy("file_id", "file_name", "deliveries", "status")
        .agg(*result_counts)
    )


def get_latest_uploaded_readings(uploads: Uploads) -> DataFrame:
    """Return the latest accepted line for each reading key in the uploads."""
    return get_latest_per_key(
        parse_uploaded_readings(uploads), S.READING_KEY, LINE_RECENCY_COLUMNS
    )


def _split_into_lines(files: DataFrame) -> DataFrame:
    """Replace each file's ``csv_text`` with a ``status`` and an array of ``lines``."""
    text = F.col("csv_text")
    status = (
        F.when(text.isNull() | text.isin("", BYTE_ORDER_MARK), "empty")
        .when(text.rlike(_HEADER_PATTERN), READ)
        .otherwise("bad_header")
    )
    lines = F.when(F.col("status") == READ, F.split(text, r"\r?\n")).otherwise(
        F.array(text)
    )
    return (
        files.withColumn("status", status).withColumn("lines", lines).drop("csv_text")
    )


def _explode_and_validate_lines(files: DataFrame, lines_before: Column) -> DataFrame:
    # The arrays are never empty. posexplode_outer only stops Spark from splitting each text again to check for that.
    lines = files.select(
        "*", F.posexplode_outer("lines").alias("line_no", "line")
    ).drop("lines")
    return _add_validation_result(
        lines.withColumn("line_no", lines_before + F.col("line_no") + 1)
    )


def _add_validation_result(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "verdict",
        F.when(
            (F.col("line_no") > 1) & (F.col("line") != ""),
            _validate_line(F.col("line")),
        ),
    )


def _validate_line(line: Column) -> Column:
    """Return the first validation rule that the line fails, or ``ACCEPTED`` if it passes all of them."""
    is_well_formed = line.rlike(_VALID_LINE_PATTERN)
    for index, field in enumerate(S.TELEMETRY_SCHEMA):
        if field.dataType == S.LONG:
            digits = F.trim(
                F.substring_index(F.substring_index(line, ",", index + 1), ",", -1)
            )
            is_well_formed &= (digits == "") | digits.try_cast(S.LONG).isNotNull()
    return (
        F.when(~line.rlike(_FIELD_COUNT_PATTERN), "bad_field_count")
        .when(line.rlike(_BLANK_KEY_PATTERN), "missing_key")
        .when(is_well_formed, ACCEPTED)
        .otherwise("bad_number")
    )


def _cast_field(field: Column, kind: DataType) -> Column:
    if kind == S.STRING:
        return F.nullif(F.trim(field), F.lit(""))
    number = field.try_cast(kind)
    return finite_or_null(number) if kind == S.DOUBLE else number
