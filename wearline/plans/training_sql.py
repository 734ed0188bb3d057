"""DuckDB reference queries for the parts of the :mod:`wearline.plans.training` results that SQL can express."""

from wearline.plans.common_sql import READINGS
from wearline.plans.splits_sql import UNIT_FOLDS, UNIT_SPLITS

TRIAL_ROW_COUNTS = f"""
WITH counts AS (
    SELECT fold::INT AS fold, count(rul) AS rul, count(tool_state) AS state
    FROM range(4) AS folds(fold) LEFT JOIN ({UNIT_FOLDS}) USING (fold) LEFT JOIN ({READINGS}) USING (unit_id)
    GROUP BY ALL
)
SELECT model_name, fold, (sum(valid_rows) OVER (PARTITION BY model_name) - valid_rows)::BIGINT AS train_rows, valid_rows
FROM (SELECT 'rul' AS model_name, fold, rul AS valid_rows FROM counts UNION ALL SELECT 'state', fold, state FROM counts)
"""

TEST_READINGS_BY_STATE = f"""
WITH readings AS (SELECT * FROM ({READINGS}) JOIN ({UNIT_SPLITS}) USING (unit_id))
SELECT unit_id, cycle, state, tool_state AS actual
FROM readings, (SELECT DISTINCT tool_state AS state FROM readings WHERE side = 'train' AND tool_state IS NOT NULL)
WHERE side = 'test'
"""
