"""DuckDB reference queries for :mod:`wearline.plans.health`."""

from wearline import schemas as S
from wearline.plans.common_sql import READINGS, TELEMETRY_COLUMNS

_MIN_MAX_SCALE_TEMPLATE = (
    "({0} - min({0}) OVER life) / nullif(max({0}) OVER life - min({0}) OVER life, 0)"
)


def build_health_sql(readings_sql: str, window_frame: str = "") -> str:
    """Build a query that adds scaled signals, health index and health band to cleaned, deduplicated readings.

    Signals are min-max scaled per unit over ``window_frame``, which defaults to the whole partition.
    """
    return f"""
    SELECT *,
        100 * (1 - (0.40 * wear_norm + 0.25 * vibration_norm + 0.20 * temperature_norm + 0.15 * acoustic_norm))
            AS health_index,
        CASE WHEN round(health_index, 9) > 70 THEN 'Healthy'
             WHEN round(health_index, 9) >= 40 THEN 'Degraded'
             WHEN health_index IS NOT NULL THEN 'Critical' END AS health_band
    FROM (
        SELECT *, {_MIN_MAX_SCALE_TEMPLATE.format(S.WEAR)} AS wear_norm, {_MIN_MAX_SCALE_TEMPLATE.format(S.VIBRATION)} AS vibration_norm,
            {_MIN_MAX_SCALE_TEMPLATE.format(S.TEMPERATURE)} AS temperature_norm, {_MIN_MAX_SCALE_TEMPLATE.format(S.ACOUSTIC)} AS acoustic_norm
        FROM ({readings_sql}) WINDOW life AS (PARTITION BY unit_id {window_frame})
    )
    """


_READINGS_WITH_HEALTH = build_health_sql(READINGS)

HEALTH_SCORES = f"""
SELECT unit_id, cycle, wear_norm, vibration_norm, temperature_norm, acoustic_norm, health_index, health_band
FROM ({_READINGS_WITH_HEALTH})
"""

CAUSAL_HEALTH_SCORES = f"""
SELECT unit_id, cycle, wear_norm, vibration_norm, temperature_norm, acoustic_norm, health_index, health_band
FROM ({build_health_sql(READINGS, "ORDER BY cycle")})
"""

FIRST_UNIT_TRAJECTORY = f"""
SELECT row_number() OVER (ORDER BY cycle) AS step, {TELEMETRY_COLUMNS}, health_index, health_band
FROM ({_READINGS_WITH_HEALTH}) WHERE unit_id = (SELECT min(unit_id) FROM telemetry)
"""

CRITICAL_LEAD_TIMES = f"""
SELECT unit_id, count(*) AS n_cycles, max(cycle) AS last_cycle,
    min(cycle) FILTER (health_band = 'Degraded') AS first_degraded_cycle,
    min(cycle) FILTER (health_band = 'Critical') AS first_critical_cycle,
    last_cycle - first_critical_cycle AS cycles_left
FROM ({_READINGS_WITH_HEALTH}) GROUP BY unit_id
"""

BAND_VS_STATE = f"""
SELECT health_band, tool_state, count(*) AS n_rows, count(DISTINCT unit_id) AS n_units,
    count(*) / sum(count(*)) OVER (PARTITION BY tool_state) AS share_of_state,
    avg(health_index) AS mean_health_index, avg(rul) AS mean_rul
FROM ({_READINGS_WITH_HEALTH}) GROUP BY health_band, tool_state
"""

DEGRADATION_CURVE = f"""
SELECT ((20 * cycle::HUGEINT - 1) // (cycle::HUGEINT + rul) + 1)::INT AS life_bin, count(*) AS n_rows,
    count(DISTINCT unit_id) AS n_units, avg(flank_wear_vb_mm) AS mean_wear, avg(vibration_rms_ms2) AS mean_vibration,
    avg(spindle_temp_rise_c) AS mean_temperature, avg(acoustic_emission_v) AS mean_acoustic,
    quantile_cont(health_index, 0.1) AS health_p10, quantile_cont(health_index, 0.5) AS health_p50,
    quantile_cont(health_index, 0.9) AS health_p90
FROM ({_READINGS_WITH_HEALTH}) WHERE cycle >= 1 AND rul >= 0 GROUP BY life_bin
"""
