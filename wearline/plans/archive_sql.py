"""DuckDB reference queries for :mod:`wearline.plans.archive`."""

from wearline.plans.common_sql import READINGS, TELEMETRY_COLUMNS
from wearline.plans.features_sql import build_features_sql
from wearline.plans.ingest_sql import TYPED_LINES

MERGED_ARCHIVE = f"""
WITH target AS ({READINGS}), winners AS (
    SELECT * FROM ({TYPED_LINES})
    QUALIFY row_number() OVER (PARTITION BY unit_id, cycle ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT {TELEMETRY_COLUMNS}, 'kept' AS outcome, NULL::BIGINT AS file_id
FROM target ANTI JOIN winners USING (unit_id, cycle)
UNION ALL SELECT {TELEMETRY_COLUMNS}, 'updated', file_id FROM winners SEMI JOIN target USING (unit_id, cycle)
UNION ALL SELECT {TELEMETRY_COLUMNS}, 'inserted', file_id FROM winners ANTI JOIN target USING (unit_id, cycle)
"""

REFRESHED_FEATURE_TABLE = f"""
SELECT *, unit_id IN (SELECT unit_id FROM ({TYPED_LINES})) AS unit_refreshed
FROM ({build_features_sql(f"SELECT {TELEMETRY_COLUMNS} FROM ({MERGED_ARCHIVE})")})
"""
