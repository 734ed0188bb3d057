"""DuckDB reference queries for :mod:`wearline.plans.ingest`."""

from wearline import schemas as S
from wearline.plans.common_sql import (
    CLEAN_TELEMETRY,
    CURRENT_READINGS,
    IS_FAILURE,
    JOBS,
    TELEMETRY_COLUMNS,
    WEAR_STATE,
    format_each,
    finite_or_null,
)

ASSEMBLED_TELEMETRY = f"""
SELECT unit_id, cycle, {", ".join(S.SIGNALS)},
    CASE WHEN unit_id IN (SELECT unit_id FROM tool_changes WHERE {IS_FAILURE})
         THEN max(cycle) OVER (PARTITION BY unit_id) - cycle END AS rul,
    {WEAR_STATE} AS tool_state
FROM ({CURRENT_READINGS}) LEFT JOIN ({JOBS}) USING (unit_id)
"""

_FILES = f"""
SELECT *,
    CASE WHEN coalesce(body, '') = '' THEN 'empty'
         WHEN lower(lines[1]) = '{",".join(S.TELEMETRY_SCHEMA.names)}' THEN 'read'
         ELSE 'bad_header' END AS status
FROM (
    SELECT file_id, file_name, received_at, count(*) AS deliveries,
        CASE WHEN starts_with(csv_text, chr(65279)) THEN csv_text[2:] ELSE csv_text END AS body,
        string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM telemetry_files GROUP BY file_id, file_name, received_at, csv_text
)
"""

_IS_INTEGER = "({0} = '' OR regexp_full_match({0}, '[+-]?[0-9]+') AND try_cast({0} AS BIGINT) IS NOT NULL)"
_IS_DOUBLE = (
    "(lower({0}) IN ('', 'nan', 'inf', '-inf')"
    " OR regexp_full_match({0}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))"
)

_LINES = f"""
WITH numbered AS (
    SELECT file_id, received_at, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM ({_FILES}) WHERE status = 'read'
), split AS (
    SELECT file_id, received_at, line_no, string_split(line, ',') AS fields,
        {", ".join(f"trim(fields[{pos}], ' ') AS {name}" for pos, name in enumerate(S.TELEMETRY_SCHEMA.names, start=1))}
    FROM numbered WHERE line_no > 1 AND line <> ''
)
SELECT *,
    CASE WHEN len(fields) <> 16 THEN 'bad_field_count'
         WHEN unit_id = '' OR cycle = '' THEN 'missing_key'
         WHEN {format_each(_IS_INTEGER, [*S.READING_KEY, S.RUL], " AND ")} AND {format_each(_IS_DOUBLE, S.SIGNALS, " AND ")}
         THEN 'accepted' ELSE 'bad_number' END AS verdict
FROM split
"""

TYPED_LINES = f"""
SELECT file_id, line_no, {format_each("try_cast({0} AS BIGINT) AS {0}", S.READING_KEY)},
    {format_each(finite_or_null("try_cast({0} AS DOUBLE)") + " AS {0}", S.SIGNALS)},
    try_cast(rul AS BIGINT) AS rul, nullif(tool_state, '') AS tool_state, received_at
FROM ({_LINES}) WHERE verdict = 'accepted'
"""

ACCEPTED_LINES = f"SELECT * EXCLUDE (received_at) FROM ({TYPED_LINES})"

FILE_AUDIT = f"""
SELECT file_id, file_name, deliveries, status,
    {format_each("count(*) FILTER (verdict = '{0}') AS {0}", ["bad_field_count", "missing_key", "bad_number", "accepted"])}
FROM ({_FILES}) LEFT JOIN ({_LINES}) USING (file_id)
GROUP BY ALL
"""

FLEET_UNION = f"""
SELECT 'archive' AS origin, {TELEMETRY_COLUMNS} FROM ({CLEAN_TELEMETRY})
UNION ALL SELECT 'files', {TELEMETRY_COLUMNS} FROM ({ACCEPTED_LINES})
UNION ALL SELECT 'feed', {TELEMETRY_COLUMNS} FROM ({ASSEMBLED_TELEMETRY})
"""
