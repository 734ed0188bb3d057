"""DuckDB reference queries for the results of :mod:`wearline.plans.wear`."""

from wearline import schemas as S
from wearline.plans.common_sql import IS_FAILURE, JOBS, READINGS
from wearline.plans.features_sql import FEATURE_TABLE
from wearline.plans.ingest_sql import ASSEMBLED_TELEMETRY

TOOL_LIFE_PLAN = f"""
SELECT unit_id, cutting_speed_m_min,
    CASE WHEN tool_diameter_mm > 0 AND rpm > 0 AND feed_rate_mm_rev > 0 AND depth_of_cut_mm > 0
         THEN pow(380 / (cutting_speed_m_min * pow(feed_rate_mm_rev, 0.15) * pow(depth_of_cut_mm, 0.10)), 1 / 0.28)
    END AS tool_life_min,
    CASE WHEN tool_life_min IS NOT NULL THEN floor(least(greatest(tool_life_min / 3.2, 90), 260))::BIGINT
    END AS planned_cycles
FROM ({JOBS})
"""

PLANNED_VS_ACTUAL_LIFE = f"""
SELECT plant, product, count(*) AS n_units, avg(planned_cycles) AS mean_planned, avg(life) AS mean_actual,
    median(life / planned_cycles) AS median_ratio, count(*) FILTER (life < planned_cycles) AS early_failures
FROM (SELECT unit_id, max(cycle) AS life FROM sensor_feed GROUP BY unit_id)
JOIN ({TOOL_LIFE_PLAN}) USING (unit_id) JOIN cutting_jobs USING (unit_id) LEFT JOIN shop_lines USING (line_id)
WHERE life IS NOT NULL AND planned_cycles IS NOT NULL
    AND unit_id IN (SELECT unit_id FROM tool_changes WHERE {IS_FAILURE})
GROUP BY plant, product
"""

SURVIVAL_CURVE = f"""
WITH units AS (
    SELECT 20 * floor(max(cutting_speed_m_min) / 20)::BIGINT AS speed_band, count(rul) > 0 AS failed,
        coalesce(max(cycle + rul), max(cycle)) AS life, (life + 19) // 20 * 20 AS through_cycle
    FROM ({READINGS}) GROUP BY unit_id HAVING life > 0
), steps AS (
    SELECT speed_band, through_cycle,
        (SELECT count(*) FROM units AS other
         WHERE other.speed_band IS NOT DISTINCT FROM units.speed_band AND other.life > units.through_cycle - 20)
            AS at_risk,
        count(*) FILTER (failed) AS failures, count(*) FILTER (NOT failed) AS withdrawn
    FROM units GROUP BY speed_band, through_cycle
)
SELECT *,
    product(1 - failures / (at_risk - withdrawn / 2)) OVER (PARTITION BY speed_band ORDER BY through_cycle) AS survival
FROM steps
"""

WEAR_CURVE_RESIDUALS = f"""
SELECT unit_id, cycle, p AS life_fraction, 0.05 * (1 - exp(-6 * p)) + 0.10 * p + 0.18 * pow(p, 8) AS expected_wear_mm,
    flank_wear_vb_mm - expected_wear_mm AS residual_mm
FROM (SELECT *, CASE WHEN cycle >= 1 THEN cycle / max(cycle) OVER (PARTITION BY unit_id) END AS p FROM ({READINGS}))
"""

WEAR_STATE_EPISODES = f"""
WITH runs AS (
    SELECT unit_id, cycle, tool_state,
        row_number() OVER (PARTITION BY unit_id ORDER BY cycle)
            - row_number() OVER (PARTITION BY unit_id, tool_state ORDER BY cycle) AS run
    FROM ({READINGS}) WHERE tool_state IS NOT NULL
)
SELECT unit_id, row_number() OVER episodes AS episode_no, tool_state, min(cycle) AS first_cycle,
    max(cycle) AS last_cycle, count(*) AS n_rows, lead(tool_state) OVER episodes AS next_state
FROM runs GROUP BY unit_id, tool_state, run
WINDOW episodes AS (PARTITION BY unit_id ORDER BY min(cycle))
"""

FAILURE_STAGE_ONSET = f"""
WITH slopes AS (
    SELECT unit_id, cycle, flank_wear_vb_mm AS wear,
        (flank_wear_vb_mm - lag(flank_wear_vb_mm, 15) OVER history) / (cycle - lag(cycle, 15) OVER history) AS slope
    FROM ({READINGS}) WHERE flank_wear_vb_mm IS NOT NULL
    WINDOW history AS (PARTITION BY unit_id ORDER BY cycle)
), steady AS (
    SELECT unit_id, median(slope) AS steady_slope FROM slopes GROUP BY unit_id
), onsets AS (
    SELECT unit_id, min(cycle) AS onset_cycle, arg_min(wear, cycle) AS onset_wear_mm
    FROM slopes JOIN steady USING (unit_id) WHERE wear >= 0.15 AND slope > 2 * steady_slope + 1e-9 GROUP BY unit_id
)
SELECT unit_id, steady_slope, onset_cycle, onset_wear_mm, last_cycle - onset_cycle AS cycles_left
FROM (SELECT unit_id, max(cycle) AS last_cycle FROM telemetry GROUP BY unit_id)
LEFT JOIN steady USING (unit_id) LEFT JOIN onsets USING (unit_id)
"""

CUTTING_EFFICIENCY_BY_STATE = f"""
WITH bands AS (
    SELECT 20 * floor(cutting_speed_m_min / 20)::BIGINT AS speed_band, tool_state, count(*) AS n_rows,
        avg(specific_cutting_energy_jmm3) AS mean_energy, avg(material_removal_rate_mm3min) AS mean_removal_rate,
        avg(mechanical_efficiency_ratio) AS mean_efficiency
    FROM ({FEATURE_TABLE}) GROUP BY ALL
)
SELECT bands.*, bands.mean_energy / nullif(healthy.mean_energy, 0) AS energy_vs_healthy
FROM bands LEFT JOIN bands healthy
    ON healthy.speed_band IS NOT DISTINCT FROM bands.speed_band AND healthy.tool_state = 'Healthy'
"""

# Maps each sensor to (SQL for its expected value at wear w and life fraction p, noise standard deviation).
_SENSOR_RESPONSE_MODELS = {
    S.VIBRATION: ("0.8 + 4.2 * w + 0.9 * pow(p, 10)", 0.05),
    S.KURTOSIS: ("3 + 9 * pow(w, 1.6)", 0.2),
    S.TEMPERATURE: ("8 + 55 * w + 6 * pow(p, 6)", 1.2),
    S.ACOUSTIC: ("0.15 + 1.8 * pow(w, 1.3)", 0.03),
    S.COOLANT: ("coolant_nominal_lmin * (1 - 0.05 * p)", 0.3),
    S.FORCE: ("2200 * depth_of_cut_mm * feed_rate_mm_rev * (1 + 1.4 * w)", 8),
    S.POWER: ("cutting_force_n * cutting_speed_m_min / 60000 * (1 + 0.35 * w)", 0.05),
}

SENSOR_RESIDUALS = f"""
WITH live AS (
    SELECT *, flank_wear_vb_mm AS w, CASE WHEN cycle >= 1 THEN cycle / (cycle + rul) END AS p
    FROM ({ASSEMBLED_TELEMETRY}) LEFT JOIN (SELECT unit_id, coolant_nominal_lmin FROM ({JOBS})) USING (unit_id)
)
""" + "UNION ALL".join(
    f"""
    SELECT unit_id, cycle, '{sensor}' AS sensor, {sensor} AS observed, {expected} AS expected,
        observed - expected AS residual, residual / {noise} AS z
    FROM live
    """ for sensor, (expected, noise) in _SENSOR_RESPONSE_MODELS.items()
)

SENSOR_FAULTS = f"""
SELECT machine_id, sensor, count(*) AS n_rows, count(DISTINCT unit_id) AS n_units, median(z) AS median_z,
    count(*) FILTER (round(abs(z), 9) > 3) AS outliers, 10 * outliers > n_rows AS suspect
FROM ({SENSOR_RESIDUALS}) JOIN cutting_jobs USING (unit_id)
WHERE z IS NOT NULL AND machine_id IS NOT NULL
GROUP BY machine_id, sensor
"""

RUNNING_UNIT_HISTORIES = f"""
SELECT unit_id, max(cycle) AS last_cycle, count(*) FILTER (usable) AS n_rows,
    list(cycle ORDER BY cycle) FILTER (usable) AS cycles, list(flank_wear_vb_mm ORDER BY cycle) FILTER (usable) AS wear
FROM (SELECT *, cycle >= 1 AND flank_wear_vb_mm IS NOT NULL AS usable FROM ({ASSEMBLED_TELEMETRY}))
ANTI JOIN tool_changes USING (unit_id)
GROUP BY unit_id
"""
