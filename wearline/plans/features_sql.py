"""DuckDB reference queries for :mod:`wearline.plans.features`."""

from wearline import schemas as S
from wearline.plans.common_sql import READINGS, STATE_CODES, format_each

_ROLLING_STATS_TEMPLATE = """
avg(vibration_rms_ms2) OVER last_{0} AS vib_rms_roll_mean_{0},
CASE WHEN min(vibration_rms_ms2) OVER last_{0} < max(vibration_rms_ms2) OVER last_{0}
     THEN stddev_samp(vibration_rms_ms2) OVER last_{0} ELSE 0 END AS vib_rms_roll_std_{0},
avg(spectral_kurtosis) OVER last_{0} AS kurtosis_roll_mean_{0},
avg(spindle_temp_rise_c) OVER last_{0} AS temp_roll_mean_{0}
"""


def build_trends_sql(readings_sql: str) -> str:
    """Build a query that adds lag differences and rolling statistics to cleaned, deduplicated readings."""
    return f"""
    SELECT *,
        coalesce(wear_rate_vb_per_cycle - lag(wear_rate_vb_per_cycle) OVER (PARTITION BY unit_id ORDER BY cycle), 0)
            AS wear_acceleration
    FROM (
        SELECT *,
            coalesce(spindle_temp_rise_c - lag(spindle_temp_rise_c) OVER history, 0) AS thermal_growth_rate,
            coalesce(flank_wear_vb_mm - lag(flank_wear_vb_mm) OVER history, 0) AS wear_rate_vb_per_cycle,
            {format_each(_ROLLING_STATS_TEMPLATE, ["5", "15"])}
        FROM ({readings_sql})
        WINDOW history AS (PARTITION BY unit_id ORDER BY cycle),
            last_5 AS (history ROWS 4 PRECEDING), last_15 AS (history ROWS 14 PRECEDING)
    )
    """


def build_features_sql(readings_sql: str) -> str:
    """Build a query that computes the feature table from cleaned, deduplicated readings."""
    return f"""
    WITH derived AS (
        SELECT *,
            cutting_force_n / nullif(feed_rate_mm_rev * depth_of_cut_mm + 1e-6, 0) AS specific_cutting_energy_jmm3,
            feed_rate_mm_rev * depth_of_cut_mm * rpm AS material_removal_rate_mm3min,
            cutting_force_n * cutting_speed_m_min / 60000 / nullif(motor_power_kw + 1e-6, 0) AS ratio,
            CASE WHEN ratio < 0 THEN 0 WHEN ratio > 1.2 THEN 1.2 ELSE ratio END AS mechanical_efficiency_ratio,
            20 * log10(nullif(abs(vib_rms_roll_mean_5), 0) / nullif(vib_rms_roll_std_5, 0)) AS snr
        FROM ({build_trends_sql(readings_sql)})
    ), filled AS (
        SELECT *,
            coalesce(last_value(snr IGNORE NULLS) OVER (PARTITION BY unit_id ORDER BY cycle DESC), 0)
                AS vibration_snr_db
        FROM derived
    )
    SELECT {", ".join(S.FEATURES_SCHEMA.names)} FROM filled
    """


FEATURE_TABLE = build_features_sql(READINGS)

BACKFILLED_SENSORS = f"""
SELECT unit_id, cycle, {format_each("last_value(r.{0} IGNORE NULLS) OVER backwards AS {0}", S.MEASUREMENTS)},
    {format_each("(r.{0} IS NULL AND count(r.{0}) OVER backwards > 0)::INT", S.MEASUREMENTS, " + ")} AS n_filled
FROM ({READINGS}) r
WINDOW backwards AS (PARTITION BY unit_id ORDER BY cycle DESC)
"""

MODEL_MATRIX = f"""
SELECT unit_id, cycle, rul, state_code, [{", ".join(S.MODEL_FEATURES)}] AS features
FROM ({FEATURE_TABLE}) LEFT JOIN ({STATE_CODES}) USING (tool_state)
"""
