"""DuckDB reference queries for :mod:`wearline.plans.evaluation`."""

from wearline.plans.common_sql import RUL_PREDICTIONS, finite_or_null

REGRESSION_METRICS = f"""
SELECT model_version, count(*) AS n_rows, round_even(avg(abs(predicted - actual)), 2) AS mae,
    round_even(sqrt(avg(pow(predicted - actual, 2))), 2) AS rmse,
    CASE WHEN count(DISTINCT actual) > 1
         THEN round_even(1 - sum(pow(predicted - actual, 2)) / sum(pow(actual - mean_actual, 2)), 4) END AS r2
FROM (SELECT *, avg(actual) OVER (PARTITION BY model_version) AS mean_actual FROM ({RUL_PREDICTIONS}))
GROUP BY model_version
"""

PARITY_BINS = f"""
SELECT model_version, 10 * floor(actual / 10)::BIGINT AS bin_start, count(*) AS n_rows, avg(actual) AS mean_actual,
    avg(predicted) AS mean_predicted, min(predicted) AS min_predicted, max(predicted) AS max_predicted,
    avg(abs(predicted - actual)) AS mae
FROM ({RUL_PREDICTIONS}) GROUP BY ALL
"""

VERSION_COMPARISON = f"""
WITH errors AS (
    SELECT unit_id, cycle, model_version, abs(predicted - actual) AS miss FROM ({RUL_PREDICTIONS})
), common AS (
    SELECT a.model_version AS version_a, b.model_version AS version_b, unit_id, a.miss AS miss_a, b.miss AS miss_b,
        avg(b.miss - a.miss) OVER (PARTITION BY a.model_version, b.model_version, unit_id) AS lead_of_a
    FROM errors a JOIN errors b USING (unit_id, cycle) WHERE a.model_version < b.model_version
)
SELECT version_a, version_b, count(*) AS n_rows, count(DISTINCT unit_id) AS n_units, avg(miss_a) AS mae_a,
    avg(miss_b) AS mae_b, count(DISTINCT unit_id) FILTER (lead_of_a > 1e-9) AS units_a_better,
    count(DISTINCT unit_id) FILTER (lead_of_a < -1e-9) AS units_b_better,
    n_units - units_a_better - units_b_better AS units_tied
FROM common GROUP BY version_a, version_b
"""

_VALID_STATE_PREDICTIONS_CTE = """
judged AS (SELECT DISTINCT * FROM state_predictions WHERE actual IS NOT NULL AND predicted IS NOT NULL),
states AS (SELECT model_version, actual AS label FROM judged UNION SELECT model_version, predicted FROM judged)
"""

CONFUSION_MATRIX = f"""
WITH {_VALID_STATE_PREDICTIONS_CTE}, cells AS (
    SELECT model_version, a.label AS actual, p.label AS predicted FROM states a JOIN states p USING (model_version)
)
SELECT model_version, actual, predicted, count(unit_id) AS n_rows
FROM cells LEFT JOIN judged USING (model_version, actual, predicted) GROUP BY ALL
"""

_CLASS_SCORES = f"""
WITH {_VALID_STATE_PREDICTIONS_CTE}
SELECT model_version, label, count(*) FILTER (actual = label) AS support,
    count(*) FILTER (actual = label AND predicted = label) AS hits,
    coalesce(hits / nullif(count(*) FILTER (predicted = label), 0), 0) AS p,
    coalesce(hits / nullif(support, 0), 0) AS r,
    coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
FROM states JOIN judged USING (model_version) GROUP BY model_version, label
"""

CLASS_REPORT = f"""
WITH scores AS ({_CLASS_SCORES})
SELECT model_version, 'class' AS row_kind, label, p AS "precision", r AS recall, f1, support FROM scores
UNION ALL
SELECT model_version, 'macro', NULL, avg(p), avg(r), avg(f1), sum(support)::BIGINT FROM scores GROUP BY model_version
UNION ALL
SELECT model_version, 'weighted', NULL, sum(p * support) / sum(support), sum(r * support) / sum(support),
    sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM scores GROUP BY model_version
"""

CLASSIFICATION_METRICS = f"""
SELECT model_version, sum(support)::BIGINT AS n_rows, round_even(sum(hits) / sum(support), 4) AS accuracy,
    round_even(avg(f1), 4) AS macro_f1
FROM ({_CLASS_SCORES}) GROUP BY model_version
"""

_ATTRIBUTIONS = f"""
SELECT DISTINCT * REPLACE ({finite_or_null("feature_value")} AS feature_value) FROM attributions WHERE isfinite(phi)
"""

_RANKED_FEATURES = f"""
SELECT model_name,
    row_number() OVER (PARTITION BY model_name ORDER BY round(avg(abs(phi)), 9) DESC, feature_pos, feature)::INT
        AS driver_rank,
    feature_pos, feature, avg(abs(phi)) AS importance, count(*) AS n_values
FROM ({_ATTRIBUTIONS}) GROUP BY model_name, feature_pos, feature
"""

TOP_DRIVERS = f"SELECT * FROM ({_RANKED_FEATURES}) WHERE driver_rank <= 10"

ATTRIBUTION_SUMMARY = f"""
SELECT logged.*, driver_rank
FROM ({_ATTRIBUTIONS}) logged JOIN ({_RANKED_FEATURES}) USING (model_name, feature_pos, feature)
WHERE driver_rank <= 12
"""

ROOT_CAUSES = f"""
SELECT unit_id,
    row_number() OVER (PARTITION BY unit_id ORDER BY round(avg(phi), 9), feature_pos, feature)::INT AS cause_rank,
    feature_pos, feature, count(*) AS n_values, avg(phi) AS mean_phi, avg(feature_value) AS mean_feature_value
FROM ({_ATTRIBUTIONS}) WHERE model_name = 'rul'
GROUP BY unit_id, feature_pos, feature HAVING mean_phi < -1e-9
QUALIFY cause_rank <= 3
"""
