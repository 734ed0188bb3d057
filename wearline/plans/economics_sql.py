"""DuckDB reference queries for :mod:`wearline.plans.economics`."""

from wearline import schemas as S
from wearline.plans.common_sql import (
    IS_FAILURE,
    READINGS,
    RUL_PREDICTIONS,
    format_each,
    finite_or_null,
)
from wearline.plans.health_sql import CAUSAL_HEALTH_SCORES
from wearline.plans.scoring_sql import build_predicted_rul_sql
from wearline.plans.splits_sql import UNIT_SPLITS
from wearline.streaming.results_sql import CUTTING_SESSIONS

# SQL alias and default value for each assumption, in the same order as S.ASSUMPTIONS.
_ASSUMPTION_DEFAULTS = {
    "h": 8,
    "s": 3,
    "d": 26,
    "t": 42,
    "hour_cost": 45000,
    "stop_tbm": 4.5,
    "stop_cbm": 0.75,
    "f": 6,
    "r": 1,
    "part_cost": 850,
    "cut": 0.35,
    "scrap": 340,
    "swap": 0.4,
    "pace_tbm": 0.87,
    "pace_cbm": 0.91,
}
_ASSUMPTION_COLUMNS = dict(zip(_ASSUMPTION_DEFAULTS, S.ASSUMPTIONS))

_PLANS = f"""
SELECT scenario_id, line_id, plan_month, plan_kind,
    {", ".join(f"coalesce({finite_or_null(_ASSUMPTION_COLUMNS[name])}, {default}) AS {name}" for name, default in _ASSUMPTION_DEFAULTS.items())}
FROM scenarios
"""

_BASELINES = f"""
SELECT * FROM ({_PLANS}) WHERE plan_kind = 'baseline' AND line_id IS NOT NULL AND plan_month IS NOT NULL
QUALIFY scenario_id = max(scenario_id) OVER (PARTITION BY line_id, plan_month)
"""


def _build_plan_metrics_sql(plans_sql: str) -> str:
    return f"""
    SELECT *, h * s * d AS open_hours, nullif(3600 * open_hours / nullif(t, 0), 0) AS parts,
        f * stop_tbm AS down_tbm, r * stop_cbm + (f - r) * swap AS down_cbm,
        1 - down_tbm / nullif(open_hours, 0) AS up_tbm, 1 - down_cbm / nullif(open_hours, 0) AS up_cbm,
        1 - scrap / parts AS good_tbm, 1 - scrap * (1 - cut) / parts AS good_cbm,
        up_tbm * pace_tbm * good_tbm AS oee_tbm, up_cbm * pace_cbm * good_cbm AS oee_cbm,
        (down_tbm - down_cbm) * hour_cost + scrap * cut * part_cost AS saved
    FROM ({plans_sql})
    """


BUSINESS_IMPACT = f"""
SELECT scenario_id,
    round_even(100 * oee_tbm, 2) AS oee_tbm_baseline_pct, round_even(100 * oee_cbm, 2) AS oee_cbm_predictive_pct,
    round_even(100 * (oee_cbm - oee_tbm), 2) AS oee_improvement_pct_points,
    round_even(100 * up_tbm, 2) AS availability_tbm_pct, round_even(100 * up_cbm, 2) AS availability_cbm_pct,
    round_even(100 * good_tbm, 2) AS quality_tbm_pct, round_even(100 * good_cbm, 2) AS quality_cbm_pct,
    round_even(100 * pace_tbm, 2) AS performance_tbm_pct, round_even(100 * pace_cbm, 2) AS performance_cbm_pct,
    round_even(down_tbm - down_cbm, 2) AS unplanned_downtime_hours_avoided_per_month,
    round_even((down_tbm - down_cbm) * hour_cost, 0) AS monthly_downtime_cost_savings_inr,
    round_even(scrap * cut * part_cost, 0) AS monthly_scrap_cost_savings_inr,
    round_even(saved, 0) AS total_monthly_savings_inr, round_even(12 * saved, 0) AS projected_annual_savings_inr
FROM ({_build_plan_metrics_sql(_PLANS)})
"""

OEE_BRIDGE = f"""
SELECT scenario_id, unnest([1, 2, 3, 4]) AS component_no,
    unnest(['Availability', 'Performance', 'Quality', 'OEE (overall)']) AS component,
    unnest([availability_tbm_pct, performance_tbm_pct, quality_tbm_pct, oee_tbm_baseline_pct]) AS tbm_pct,
    unnest([availability_cbm_pct, performance_cbm_pct, quality_cbm_pct, oee_cbm_predictive_pct]) AS cbm_pct
FROM ({BUSINESS_IMPACT})
"""

_SENSITIVITY_PLANS = f"""
SELECT scenario_id, assumption, base_value, factor,
    {", ".join(f"{name} * if(assumption = '{column}', factor, 1) AS {name}" for name, column in _ASSUMPTION_COLUMNS.items())}
FROM (
    SELECT *, unnest([0.9e0, 1.1e0]) AS factor
    FROM (
        SELECT *, unnest({list(S.ASSUMPTIONS)}) AS assumption, unnest([{format_each("{0}", _ASSUMPTION_DEFAULTS)}]) AS base_value
        FROM ({_PLANS})
    )
)
"""

OEE_SENSITIVITY = f"""
SELECT scenario_id, assumption, base_value,
    max(12 * saved) FILTER (factor < 1) AS annual_savings_low,
    max(12 * saved) FILTER (factor > 1) AS annual_savings_high,
    max(100 * (oee_cbm - oee_tbm)) FILTER (factor < 1) AS oee_gain_low,
    max(100 * (oee_cbm - oee_tbm)) FILTER (factor > 1) AS oee_gain_high
FROM ({_build_plan_metrics_sql(_SENSITIVITY_PLANS)}) GROUP BY ALL
"""

_HOURS_WEIGHTED_MEAN = (
    "sum({0} * h * s * d) / nullif(sum(h * s * d) FILTER ({0} IS NOT NULL), 0)"
)

SAVINGS_ROLLUP = f"""
SELECT ['plant_month', 'plant', 'month', 'all'][grouping(plant, plan_month) + 1] AS grain, plant, plan_month,
    count(*) AS n_plans, count(DISTINCT line_id) AS n_lines,
    sum(unplanned_downtime_hours_avoided_per_month) AS hours_avoided, sum(total_monthly_savings_inr) AS savings_inr,
    {_HOURS_WEIGHTED_MEAN.format("oee_tbm_baseline_pct")} AS oee_tbm_pct,
    {_HOURS_WEIGHTED_MEAN.format("oee_cbm_predictive_pct")} AS oee_cbm_pct
FROM ({_BASELINES}) JOIN ({BUSINESS_IMPACT}) USING (scenario_id) LEFT JOIN shop_lines USING (line_id)
GROUP BY CUBE (plant, plan_month) HAVING n_plans > 0
"""

BEST_SCENARIOS = f"""
WITH impact AS ({BUSINESS_IMPACT}), winners AS (
    SELECT line_id, plan_month, count(*) OVER (PARTITION BY line_id, plan_month) AS n_candidates, scenario_id,
        plan_kind, oee_cbm_predictive_pct, total_monthly_savings_inr
    FROM scenarios JOIN impact USING (scenario_id)
    WHERE line_id IS NOT NULL AND plan_month IS NOT NULL AND oee_cbm_predictive_pct IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY line_id, plan_month
        ORDER BY oee_cbm_predictive_pct DESC, total_monthly_savings_inr DESC, scenario_id
    )
), baselines AS (
    SELECT line_id, plan_month, scenario_id AS baseline_id, oee_cbm_predictive_pct AS baseline_pct
    FROM ({_BASELINES}) JOIN impact USING (scenario_id)
)
SELECT winners.*, baseline_id, oee_cbm_predictive_pct - baseline_pct AS gain_points
FROM winners LEFT JOIN baselines USING (line_id, plan_month)
"""

_OBSERVED_PLANS = f"""
WITH baselines AS ({_BASELINES}), first_failures AS (
    SELECT *, date_trunc('month', changed_at)::DATE AS plan_month FROM tool_changes WHERE {IS_FAILURE}
    QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY change_id) = 1
), logged AS (
    SELECT scenario_id, count(*) AS failures, sum(coalesce({finite_or_null("stoppage_hours")}, stop_tbm)) AS stoppage_hours,
        sum(coalesce(scrap_count, 0))::BIGINT AS scrap_count
    FROM first_failures JOIN cutting_jobs USING (unit_id) JOIN baselines USING (line_id, plan_month)
    GROUP BY scenario_id
)
SELECT * REPLACE (failures AS f, stoppage_hours / failures AS stop_tbm, scrap_count AS scrap, least(r, failures) AS r)
FROM baselines JOIN logged USING (scenario_id)
"""

OBSERVED_OEE = f"""
SELECT line_id, plan_month, scenario_id, failures, stoppage_hours, scrap_count, 100 * oee_tbm AS oee_tbm_pct,
    100 * oee_cbm AS oee_cbm_pct, saved AS monthly_savings_inr
FROM ({_build_plan_metrics_sql(_OBSERVED_PLANS)})
"""

INTERVAL_BACKTEST = """
SELECT *, row_number() OVER (ORDER BY round(hours_per_1000_cycles, 9), interval_cycles) = 1 AS is_best
FROM (
    SELECT interval_cycles, count(*) FILTER (life <= interval_cycles) AS failures,
        count(*) - failures AS planned_swaps, sum(least(life, interval_cycles))::BIGINT AS cycles_used,
        sum(life)::BIGINT - cycles_used AS cycles_wasted, 4.5e0 * failures + 0.4e0 * planned_swaps AS downtime_hours,
        1000 * downtime_hours / cycles_used AS hours_per_1000_cycles
    FROM (
        SELECT max(cycle + rul) AS life, unnest(range(20, 401, 20))::INT AS interval_cycles
        FROM telemetry GROUP BY unit_id HAVING life > 0
    )
    GROUP BY interval_cycles
)
"""

CENSORED_INTERVAL_BACKTEST = """
WITH units AS (
    SELECT count(rul) > 0 AS failed, coalesce(max(cycle + rul), max(cycle)) AS age
    FROM telemetry GROUP BY unit_id HAVING age >= 1
), steps AS (
    SELECT t, 1 - count(*) FILTER (failed AND age = t) / greatest(count(*) FILTER (age >= t), 1) AS factor,
        count(*) FILTER (failed AND age <= t) AS n_failed, count(*) FILTER (NOT failed AND age <= t) AS n_censored,
        count(*) FILTER (age > t) AS n_beyond
    FROM range(401) AS ages(t), units GROUP BY t
), curve AS (
    SELECT *, sum(survival) OVER (ORDER BY t) - survival AS expected_cycles
    FROM (SELECT *, product(factor) OVER (ORDER BY t) AS survival FROM steps)
)
SELECT t::INT AS interval_cycles, n_failed, n_censored, n_beyond, 1 - survival AS failure_probability, expected_cycles,
    1000 * (4.5e0 * failure_probability + 0.4e0 * survival) / expected_cycles AS hours_per_1000_cycles,
    row_number() OVER (ORDER BY round(hours_per_1000_cycles, 9), t) = 1 AS is_best
FROM curve WHERE t > 0 AND t % 20 = 0
"""

POLICY_COMPARISON = f"""
WITH rules AS (
    SELECT 'interval' AS policy, unnest(range(20, 401, 20))::DOUBLE AS setting
    UNION ALL SELECT 'wear', unnest([0.15e0, 0.30e0])
    UNION ALL SELECT 'health', unnest([40, 70])
    UNION ALL SELECT 'model', unnest([2, 5, 10, 20, 40])
), stops AS (
    SELECT policy, setting, side, max(cycle + rul) AS life,
        min(CASE WHEN policy = 'interval' THEN setting::BIGINT
                 WHEN policy = 'wear' AND flank_wear_vb_mm >= setting THEN cycle
                 WHEN policy = 'health' AND round(health_index, 9) < setting THEN cycle
                 WHEN policy = 'model' AND round(predicted_rul, 9) <= setting THEN cycle END) AS stop
    FROM ({build_predicted_rul_sql(READINGS)}) JOIN ({CAUSAL_HEALTH_SCORES}) USING (unit_id, cycle)
    JOIN ({UNIT_SPLITS}) USING (unit_id), rules
    GROUP BY policy, setting, side, unit_id HAVING life > 0
), totals AS (
    SELECT policy, setting, side, count(*) FILTER (stop < life) AS planned_swaps, count(*) - planned_swaps AS failures,
        sum(if(stop < life, stop, life))::BIGINT AS cycles_used,
        0.4e0 * planned_swaps + if(policy = 'interval', 4.5e0, 0.75e0) * failures AS downtime_hours,
        1000 * downtime_hours / nullif(cycles_used, 0) AS rate
    FROM stops GROUP BY policy, setting, side
), chosen AS (
    SELECT policy, setting, rate AS train_rate FROM totals WHERE side = 'train'
    QUALIFY row_number() OVER (PARTITION BY policy ORDER BY round(rate, 9) NULLS LAST, setting) = 1
)
SELECT policy, setting, train_rate, failures, planned_swaps, cycles_used, downtime_hours, rate AS hours_per_1000_cycles
FROM chosen JOIN totals USING (policy, setting) WHERE side = 'test'
"""

MACHINE_AVAILABILITY = f"""
WITH sessions AS ({CUTTING_SESSIONS}), calendar AS (
    SELECT machine_id, unnest(generate_series(min(session_start)::DATE, max(session_end)::DATE, INTERVAL 1 DAY)) AS dawn
    FROM sessions GROUP BY machine_id
), days AS (
    SELECT calendar.machine_id, dawn::DATE AS work_date, date_trunc('month', dawn)::DATE AS plan_month,
        count(session_start) AS n_sessions,
        coalesce(sum(epoch_us(least(session_end, dawn + INTERVAL 1 DAY)) - epoch_us(greatest(session_start, dawn)))
            FILTER (session_start IS NOT NULL), 0) / 3600e6 AS cutting_hours
    FROM calendar LEFT JOIN sessions
        ON sessions.machine_id = calendar.machine_id AND dawn::DATE BETWEEN session_start::DATE AND session_end::DATE
    GROUP BY calendar.machine_id, dawn
)
SELECT machine_id, work_date, line_id, scenario_id, n_sessions, cutting_hours,
    coalesce(h * s, 24) AS planned_hours, 100 * cutting_hours / nullif(planned_hours, 0) AS observed_pct,
    100 * (1 - coalesce(f * stop_tbm, 27) / nullif(coalesce(h * s * d, 624), 0)) AS assumed_pct,
    observed_pct - assumed_pct AS gap_points
FROM days
JOIN (SELECT machine_id, min(line_id) AS line_id FROM cutting_jobs GROUP BY machine_id) USING (machine_id)
LEFT JOIN ({_BASELINES}) USING (line_id, plan_month)
"""

ALERT_BACKTEST = f"""
SELECT model_version, threshold_cycles, count(*) AS n_units, count(*) FILTER (life_left > 0) AS caught,
    n_units - caught AS missed, coalesce(sum(life_left) FILTER (life_left > 0), 0) AS cycles_wasted,
    cycles_wasted / nullif(caught, 0) AS mean_lead_cycles,
    4.5e0 * n_units - (0.75e0 * missed + 0.4e0 * caught) AS hours_avoided
FROM (
    SELECT model_version, threshold_cycles, arg_min(actual, cycle) FILTER (predicted <= threshold_cycles) AS life_left
    FROM (SELECT *, unnest([2, 5, 10, 20, 40]) AS threshold_cycles FROM ({RUL_PREDICTIONS}))
    GROUP BY model_version, threshold_cycles, unit_id
)
GROUP BY model_version, threshold_cycles
"""

_PLANS_BY_VERSION = f"""
SELECT plans.* REPLACE (f * missed / n_units AS r), model_version, missed / n_units AS miss_rate
FROM ({_BASELINES}) plans JOIN ({ALERT_BACKTEST}) ON threshold_cycles = 5
"""

MODEL_DRIVEN_SAVINGS = f"""
SELECT model_version, plant, miss_rate, count(*) AS n_plans, sum(assumed) AS assumed_savings_inr,
    sum(saved) AS model_savings_inr
FROM ({_build_plan_metrics_sql(_PLANS_BY_VERSION)})
JOIN (SELECT scenario_id, saved AS assumed FROM ({_build_plan_metrics_sql(_BASELINES)})) USING (scenario_id)
LEFT JOIN shop_lines USING (line_id)
GROUP BY ALL
"""
