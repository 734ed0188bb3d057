"""DuckDB reference query for :mod:`wearline.plans.full_run`."""

from wearline.plans.common_sql import READINGS
from wearline.plans.economics_sql import BUSINESS_IMPACT
from wearline.plans.features_sql import build_features_sql
from wearline.plans.health_sql import build_health_sql
from wearline.plans.ingest_sql import ASSEMBLED_TELEMETRY
from wearline.plans.splits_sql import build_unit_splits_sql

STAGE_CHECKS = f"""
WITH live AS ({ASSEMBLED_TELEMETRY}), fleet AS (
    SELECT * FROM ({READINGS}) ANTI JOIN live USING (unit_id, cycle) UNION ALL SELECT * FROM live
)
SELECT 'telemetry' AS stage, 1 AS stage_no, count(*) AS n_rows, count(DISTINCT unit_id) AS n_units,
    avg(flank_wear_vb_mm) AS check_mean, true AS reused
FROM fleet
UNION ALL
SELECT 'features', 2, count(*), count(DISTINCT unit_id), avg(vibration_snr_db), true FROM ({build_features_sql("FROM fleet")})
UNION ALL
SELECT 'models', 3, 2, NULL, (count(rul) + count(tool_state)) / 2, false
FROM fleet JOIN ({build_unit_splits_sql("fleet")}) USING (unit_id) WHERE side = 'test'
UNION ALL
SELECT 'health', 4, count(*), count(DISTINCT unit_id), avg(health_index), false FROM ({build_health_sql("FROM fleet")})
UNION ALL
SELECT 'impact', 5, count(*), NULL, avg(projected_annual_savings_inr), false FROM ({BUSINESS_IMPACT})
"""
