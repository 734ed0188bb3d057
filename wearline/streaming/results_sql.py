"""DuckDB queries for the expected contents of each streaming job's table after all input is processed."""

from wearline import schemas as S
from wearline.plans.common_sql import (
    CURRENT_READINGS,
    FLOORED_MEASUREMENTS,
    IS_FAILURE,
    JOBS,
    MESSAGES,
    RUL_PREDICTIONS,
    finite_or_null,
)
from wearline.plans.features_sql import build_trends_sql
from wearline.plans.health_sql import build_health_sql
from wearline.plans.ingest_sql import ACCEPTED_LINES
from wearline.plans.scoring_sql import build_predicted_rul_sql

UPSERTED_READINGS = CURRENT_READINGS

LIVE_TRENDS = f"SELECT unit_id, cycle, {', '.join(S.TREND_FEATURES)} FROM ({build_trends_sql(CURRENT_READINGS)})"

HEALTH_STATUS = f"""
WITH graded AS ({build_health_sql(CURRENT_READINGS)}), units AS (
    SELECT unit_id, count(*) AS n_cycles, max(cycle) AS last_cycle,
        max(cycle) FILTER (flank_wear_vb_mm + vibration_rms_ms2 + spindle_temp_rise_c + acoustic_emission_v IS NOT NULL)
            AS status_cycle
    FROM graded GROUP BY unit_id
)
SELECT units.*, health_index, health_band
FROM units LEFT JOIN graded ON graded.unit_id = units.unit_id AND cycle = status_cycle
"""

UPLOAD_LEDGER = f"""
SELECT unit_id, count(DISTINCT file_id) AS n_files, count(*) AS n_lines, count(DISTINCT cycle) AS n_cycles,
    min(cycle) AS first_cycle, max(cycle) AS last_cycle, max(received_at) AS last_received_at
FROM ({ACCEPTED_LINES}) JOIN (SELECT DISTINCT file_id, received_at FROM telemetry_files) USING (file_id)
GROUP BY unit_id
"""

_FLOORED_MESSAGES = f"SELECT message_id, unit_id, cycle, measured_at, {FLOORED_MEASUREMENTS} FROM ({MESSAGES})"

_MESSAGES_WITH_JOBS = f"""
SELECT * FROM ({_FLOORED_MESSAGES}) LEFT JOIN ({JOBS}) USING (unit_id) WHERE unit_id IS NOT NULL
"""

MESSAGE_SCORES = f"""
SELECT message_id, unit_id, cycle, machine_id, predicted_rul
FROM ({build_predicted_rul_sql(_MESSAGES_WITH_JOBS, key="message_id")}) WHERE cycle IS NOT NULL
"""

WEEKLY_MODEL_ERRORS = f"""
SELECT model_version, window_start, count(*) AS n_rows, avg(predicted - actual) AS bias,
    avg(abs(predicted - actual)) AS mae, sqrt(avg(pow(predicted - actual, 2))) AS rmse
FROM (SELECT *, scored_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM ({RUL_PREDICTIONS}))
WHERE scored_at IS NOT NULL GROUP BY ALL
"""

WEAR_ALERTS = f"""
SELECT unit_id, severity, message_id, cycle, received_at, flank_wear_vb_mm,
    count(*) OVER (PARTITION BY unit_id, severity) - 1 AS suppressed
FROM ({MESSAGES})
JOIN (VALUES ('Degraded', 0.15e0), ('Critical', 0.30e0)) limits(severity, wear) ON {finite_or_null(S.WEAR)} >= wear
WHERE unit_id IS NOT NULL AND cycle IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unit_id, severity ORDER BY received_at, message_id) = 1
"""

FAILURE_WARNINGS = f"""
SELECT change_id, failures.unit_id, changed_at, count(message_id) AS n_messages, max({finite_or_null(S.WEAR)}) AS max_wear,
    min(measured_at) FILTER ({finite_or_null(S.WEAR)} >= 0.30) AS first_critical_at,
    (epoch_us(changed_at) - epoch_us(first_critical_at)) / 60e6 AS warning_minutes
FROM (SELECT DISTINCT change_id, unit_id, changed_at FROM tool_changes WHERE {IS_FAILURE}) failures
LEFT JOIN ({MESSAGES}) messages
    ON messages.unit_id = failures.unit_id AND measured_at BETWEEN changed_at - INTERVAL 60 MINUTE AND changed_at
WHERE failures.unit_id IS NOT NULL AND changed_at IS NOT NULL
GROUP BY change_id, failures.unit_id, changed_at
"""

LINE_HOURS = f"""
SELECT line_id, date_trunc('hour', measured_at) AS hour_start, count(*) AS n_messages,
    count(DISTINCT unit_id) AS n_units, avg(vibration_rms_ms2) AS mean_vibration,
    max(spindle_temp_rise_c) AS max_temperature, max(flank_wear_vb_mm) AS max_wear,
    count(*) FILTER (flank_wear_vb_mm >= 0.30) AS n_critical
FROM ({_MESSAGES_WITH_JOBS}) WHERE measured_at IS NOT NULL GROUP BY ALL
"""

CUTTING_SESSIONS = f"""
WITH marked AS (
    SELECT machine_id, measured_at,
        measured_at > lag(measured_at) OVER (PARTITION BY machine_id ORDER BY measured_at) + INTERVAL 15 MINUTE
            AS follows_silence
    FROM ({_MESSAGES_WITH_JOBS}) WHERE measured_at IS NOT NULL AND machine_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (follows_silence) OVER (PARTITION BY machine_id ORDER BY measured_at) AS session_no
    FROM marked
)
SELECT machine_id, min(measured_at) AS session_start, max(measured_at) AS session_end,
    (epoch_us(session_end) - epoch_us(session_start)) / 60e6 AS span_minutes, count(*) AS n_messages
FROM numbered GROUP BY machine_id, session_no
"""
