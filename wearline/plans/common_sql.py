"""SQL fragments and helpers shared by the DuckDB reference queries."""

from __future__ import annotations

from collections.abc import Iterable

from wearline import schemas as S


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format ``template`` with each name as ``{0}``, and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def finite_or_null(expression: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({expression}) THEN {expression} END)"


def clip_to_sensor_floor(name: str) -> str:
    """Return SQL that clips a measurement to its sensor's lower bound. Non-finite values become null."""
    return f"(CASE WHEN isfinite({name}) THEN greatest({name}, {2.5 if name == S.KURTOSIS else 0}) END)"


TELEMETRY_COLUMNS = ", ".join(S.TELEMETRY_SCHEMA.names)

FLOORED_MEASUREMENTS = ", ".join(
    f"{clip_to_sensor_floor(name)} AS {name}" for name in S.MEASUREMENTS
)

WEAR_STATE = """
CASE WHEN flank_wear_vb_mm >= 0.30 THEN 'Critical'
     WHEN flank_wear_vb_mm >= 0.15 THEN 'Degraded'
     WHEN flank_wear_vb_mm < 0.15 THEN 'Healthy' END
"""

IS_FAILURE = "lower(trim(reason, ' ')) = 'failure'"

CLEAN_TELEMETRY = f"""
SELECT unit_id, cycle, {format_each(finite_or_null("{0}") + " AS {0}", S.SIGNALS)}, rul, tool_state FROM telemetry
"""

READINGS = f"SELECT DISTINCT * FROM ({CLEAN_TELEMETRY})"

JOBS = f"""
SELECT *, pi() * tool_diameter_mm * rpm / 1000 AS cutting_speed_m_min
FROM (
    SELECT unit_id, machine_id, line_id,
        {format_each(finite_or_null("{0}") + " AS {0}", [S.RPM, S.FEED, S.DEPTH, S.DIAMETER, S.NOMINAL_COOLANT])}
    FROM cutting_jobs
)
"""

MESSAGES = "SELECT DISTINCT * FROM sensor_feed"

CURRENT_READINGS = f"""
SELECT unit_id, cycle, message_id, measured_at, received_at, {FLOORED_MEASUREMENTS},
    count(*) OVER (PARTITION BY unit_id, cycle) AS n_versions
FROM ({MESSAGES})
WHERE unit_id IS NOT NULL AND cycle IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unit_id, cycle ORDER BY received_at DESC, message_id DESC) = 1
"""

RUL_PREDICTIONS = "SELECT DISTINCT * FROM rul_predictions WHERE isfinite(actual) AND isfinite(predicted)"

STATE_CODES = """
SELECT tool_state, (row_number() OVER (ORDER BY tool_state) - 1)::INT AS state_code
FROM (SELECT DISTINCT tool_state FROM telemetry WHERE tool_state IS NOT NULL)
"""
