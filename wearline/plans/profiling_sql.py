"""DuckDB reference queries for :mod:`wearline.plans.profiling`."""

from wearline import schemas as S
from wearline.plans.common_sql import (
    CURRENT_READINGS,
    READINGS,
    STATE_CODES,
    WEAR_STATE,
    format_each,
    finite_or_null,
    clip_to_sensor_floor,
)
from wearline.plans.features_sql import FEATURE_TABLE
from wearline.plans.ingest_sql import ASSEMBLED_TELEMETRY

TABLE_SIZES = f"""
SELECT 'telemetry' AS table_name, count(*) AS n_rows, count(DISTINCT unit_id) AS n_units, 16 AS n_columns,
    '' AS added_columns
FROM telemetry
UNION ALL
SELECT 'features', count(*), count(DISTINCT unit_id), 31, '{",".join(S.ENGINEERED_FEATURES)}' FROM ({READINGS})
"""

STATE_COUNTS = f"""
SELECT tool_state, state_code, count(*) AS n_rows, count(DISTINCT unit_id) AS n_units,
    count(*) / sum(count(*)) OVER () AS row_share
FROM ({READINGS}) LEFT JOIN ({STATE_CODES}) USING (tool_state)
GROUP BY tool_state, state_code
"""

SIGNAL_PROFILE = f"WITH readings AS ({READINGS})" + format_each(
    """
    SELECT '{0}' AS column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value,
        min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
        quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT {0}::DOUBLE AS x FROM readings)
    """,
    [S.VIBRATION, S.TEMPERATURE, S.WEAR, S.RUL],
    "UNION ALL",
)

UNIT_INVENTORY = """
SELECT unit_id, count(*) AS n_rows, count(DISTINCT cycle) AS n_cycles, min(cycle) AS first_cycle,
    max(cycle) AS last_cycle, last_cycle - first_cycle + 1 - n_cycles AS missing_cycles,
    greatest(max(step) - 1, 0) AS longest_gap, coalesce(bool_or(is_last AND rul = 0), false) AS ran_to_failure,
    ran_to_failure AND first_cycle = 1 AND missing_cycles = 0 AS is_whole
FROM (
    SELECT *, cycle - lag(cycle) OVER (PARTITION BY unit_id ORDER BY cycle) AS step,
        cycle = max(cycle) OVER (PARTITION BY unit_id) AS is_last
    FROM telemetry
)
GROUP BY unit_id
"""

_CORRELATION = """
count(x + {0}) AS n_{0},
CASE WHEN count(DISTINCT x) FILTER ({0} IS NOT NULL) > 1 AND count(DISTINCT {0}) FILTER (x IS NOT NULL) > 1
     THEN corr(x, {0}) END AS corr_{0}
"""

TARGET_CORRELATIONS = f"""
SELECT feature_pos, feature, {format_each(_CORRELATION, ["rul", "wear"])}
FROM (
    SELECT rul, flank_wear_vb_mm AS wear, unnest(range(27))::INT AS feature_pos,
        unnest({list(S.MODEL_FEATURES)}) AS feature, unnest([{", ".join(S.MODEL_FEATURES)}]) AS x
    FROM ({FEATURE_TABLE})
)
GROUP BY feature_pos, feature
"""

FEED_QUALITY = f"""
SELECT received_at::DATE AS received_date, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
    count(*) FILTER (unit_id IS NULL OR cycle IS NULL) AS keyless,
    count(*) FILTER (unit_id IS NOT NULL AND cycle IS NOT NULL AND NOT is_current) AS superseded,
    count(*) FILTER (received_at > measured_at + INTERVAL 10 MINUTE) AS late,
    count(*) FILTER (measured_at > received_at) AS clock_ahead,
    count(*) FILTER ({format_each(finite_or_null("{0}") + " IS NULL", S.MEASUREMENTS, " OR ")}) AS incomplete,
    count(*) FILTER ({" OR ".join(f"{clip_to_sensor_floor(name)} > {name}" for name in S.MEASUREMENTS)}) AS below_floor
FROM (
    SELECT *, message_id IN (SELECT message_id FROM ({CURRENT_READINGS})) AS is_current
    FROM (SELECT *, count(*) AS copies FROM sensor_feed GROUP BY ALL)
)
GROUP BY received_date
"""

LABEL_AUDIT = f"""
WITH readings AS (
    SELECT *, cycle::HUGEINT + rul AS life, max(cycle) OVER (PARTITION BY unit_id) AS last, {WEAR_STATE} AS by_wear
    FROM ({READINGS})
), usual AS (
    SELECT unit_id, life AS usual_life FROM readings WHERE life >= last GROUP BY unit_id, life
    QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY count(*) DESC, life) = 1
)
SELECT unit_id, count(*) AS n_rows, count(rul) FILTER (life IS DISTINCT FROM usual_life) AS wrong_rul,
    count(*) FILTER (tool_state <> by_wear) AS wrong_state,
    count(by_wear) FILTER (tool_state IS NULL) AS missing_state,
    count(tool_state) FILTER (by_wear IS NULL) AS unfounded_state, max(usual_life - last)::BIGINT AS lost_tail
FROM readings LEFT JOIN usual USING (unit_id)
GROUP BY unit_id
"""

_SIGNAL_STATS_TEMPLATE = f"""
SELECT signal, avg(x) AS {{side}}_mean, stddev_pop(x) AS {{side}}_std, 1 - count(x) / count(*) AS {{side}}_missing
FROM (SELECT unnest({list(S.SIGNALS)}) AS signal, unnest([{", ".join(S.SIGNALS)}]) AS x FROM {{side}})
GROUP BY signal
"""

SIGNAL_DRIFT = f"""
WITH archive AS ({READINGS}), live AS ({ASSEMBLED_TELEMETRY})
SELECT *, (live_mean - archive_mean) / nullif(archive_std, 0) AS shift
FROM ({_SIGNAL_STATS_TEMPLATE.format(side="archive")}) FULL JOIN ({_SIGNAL_STATS_TEMPLATE.format(side="live")}) USING (signal)
"""
