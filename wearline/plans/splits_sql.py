"""DuckDB reference queries for :mod:`wearline.plans.splits`."""


def build_unit_splits_sql(table_name: str) -> str:
    """Build a query that assigns each unit in a readings table to train or test and counts its distinct readings."""
    return f"""
    SELECT unit_id,
        CASE WHEN row_number() OVER (ORDER BY md5('42:' || unit_id), unit_id) <= ceil(count(*) OVER () / 4)
             THEN 'test' ELSE 'train' END AS side,
        count(DISTINCT cycle) AS n_rows
    FROM {table_name} GROUP BY unit_id
    """


UNIT_SPLITS = build_unit_splits_sql("telemetry")

UNIT_FOLDS = f"""
SELECT unit_id, n_rows,
    [0, 1, 2, 3, 3, 2, 1, 0][(row_number() OVER (ORDER BY n_rows DESC, unit_id) - 1) % 8 + 1] AS fold
FROM ({UNIT_SPLITS}) WHERE side = 'train'
"""

EXPLANATION_SAMPLE = f"""
SELECT unit_id, cycle, row_number() OVER (ORDER BY md5('1:' || unit_id || ':' || cycle), unit_id, cycle)::INT AS draw_no
FROM (SELECT DISTINCT unit_id, cycle FROM telemetry) JOIN ({UNIT_SPLITS}) USING (unit_id)
WHERE side = 'test'
QUALIFY draw_no <= 600
"""
