"""DuckDB reference queries for :mod:`wearline.plans.scoring`."""

from wearline import schemas as S
from wearline.plans.common_sql import READINGS, format_each
from wearline.plans.ingest_sql import ASSEMBLED_TELEMETRY
from wearline.plans.splits_sql import UNIT_SPLITS


def build_reached_leaves_cte(readings_sql: str, key: str, model_name: str) -> str:
    """Build a WITH clause defining ``inputs`` (the cleaned readings) and ``reached`` (the leaves each one reaches)."""
    feature_value_sql = (
        f"CASE split.feature {format_each('WHEN $${0}$$ THEN {0}', S.SIGNALS, ' ')} END"
    )
    return f"""
    WITH inputs AS ({readings_sql}), paths AS (
        SELECT *, unnest(CASE WHEN len(splits) = 0 THEN [NULL] ELSE splits END) AS split
        FROM model_leaves WHERE model_name = '{model_name}'
    ), reached AS (
        SELECT {key}, leaf_id, class_id, tree_no, leaf_value FROM inputs, paths GROUP BY ALL
        HAVING bool_and(coalesce(({feature_value_sql} <= split.threshold) = split.is_left, split.takes_missing, true))
    )"""


def build_leaf_sums_sql(
    readings_sql: str, key: str, model_name: str, leaf_filters: dict[str, str]
) -> str:
    """Build a query that adds sums of the reached leaf values to cleaned readings.

    ``leaf_filters`` maps each output column name to the SQL predicate that selects the leaves to sum.
    """
    return f"""
    {build_reached_leaves_cte(readings_sql, key, model_name)}, totals AS (
        SELECT {key}, {", ".join(f"sum(leaf_value) FILTER ({predicate}) AS {name}" for name, predicate in leaf_filters.items())}
        FROM reached GROUP BY ALL
    )
    SELECT inputs.*, {format_each("coalesce({0}, 0) AS {0}", leaf_filters)} FROM inputs LEFT JOIN totals USING ({key})
    """


def build_predicted_rul_sql(readings_sql: str, key: str = "unit_id, cycle") -> str:
    """Build a query that adds the stored RUL model's prediction to cleaned readings."""
    return build_leaf_sums_sql(readings_sql, key, "rul", {"predicted_rul": "true"})


RUL_SCORES = (
    f"SELECT unit_id, cycle, predicted_rul FROM ({build_predicted_rul_sql(READINGS)})"
)

_MARGIN_FILTERS = {
    "margin_critical": "class_id = 0",
    "margin_degraded": "class_id = 1",
    "margin_healthy": "class_id = 2",
}

STATE_SCORES = f"""
SELECT unit_id, cycle, {", ".join(_MARGIN_FILTERS)},
    CASE greatest({format_each("round({0}, 9)", _MARGIN_FILTERS)})
        WHEN round(margin_critical, 9) THEN 'Critical' WHEN round(margin_degraded, 9) THEN 'Degraded' ELSE 'Healthy'
    END AS predicted_state
FROM ({build_leaf_sums_sql(READINGS, "unit_id, cycle", "state", _MARGIN_FILTERS)})
"""

ERROR_SLICES = f"""
SELECT 20 * floor(cutting_speed_m_min / 20)::BIGINT AS speed_band, tool_state, count(*) AS n_rows,
    count(DISTINCT unit_id) AS n_units, avg(predicted_rul - rul) AS bias, avg(abs(predicted_rul - rul)) AS mae,
    sqrt(avg(pow(predicted_rul - rul, 2))) AS rmse, avg((predicted_rul - rul > 1e-9)::INT) AS optimistic_share
FROM ({build_predicted_rul_sql(READINGS)}) WHERE rul IS NOT NULL GROUP BY ALL
"""

_LABELLED_READINGS = f"SELECT * FROM ({READINGS}) JOIN ({UNIT_SPLITS}) USING (unit_id) WHERE rul IS NOT NULL"

LEARNING_CURVE = f"""
{build_reached_leaves_cte(_LABELLED_READINGS, "unit_id, cycle", "rul")}, sizes AS (
    SELECT max(tree_no) AS trees
    FROM (SELECT tree_no, ceil(20 * tree_no / greatest(1, max(tree_no) OVER ())) AS point FROM paths) GROUP BY point
), errors AS (
    SELECT side, trees, coalesce(sum(leaf_value) FILTER (tree_no <= trees), 0) - rul AS miss
    FROM inputs LEFT JOIN reached USING (unit_id, cycle), sizes GROUP BY unit_id, cycle, side, trees, rul
)
SELECT *, row_number() OVER (PARTITION BY side ORDER BY round(mae, 9), trees) = 1 AS is_best FROM (
    SELECT side, trees, count(*) AS n_rows, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
    FROM errors GROUP BY ALL
)
"""

_LATEST_RUNNING_READINGS = f"""
SELECT * FROM ({ASSEMBLED_TELEMETRY}) ANTI JOIN tool_changes USING (unit_id)
QUALIFY cycle = max(cycle) OVER (PARTITION BY unit_id)
"""

TOOL_CHANGE_WORKLIST = f"""
SELECT unit_id, machine_id, plant, cycle AS last_cycle, flank_wear_vb_mm, tool_state, predicted_rul,
    row_number() OVER (PARTITION BY plant ORDER BY round(predicted_rul, 9), unit_id) AS urgency_rank
FROM ({build_predicted_rul_sql(_LATEST_RUNNING_READINGS)}) LEFT JOIN cutting_jobs USING (unit_id) LEFT JOIN shop_lines USING (line_id)
"""
