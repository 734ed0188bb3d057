"""Tests for ranking active tools by the probability that their latest reading is critical."""

from tests.awkward import make_message
from tests.support import (
    assert_rows,
    assert_same_rows,
    to_pandas_df,
    make_run_to_failure_rows,
    write_tables,
)
from wearline import schemas as S
from wearline.models.boosting import Settings
from wearline.plans import training

SMALL_SETTINGS = Settings(trees=1, max_depth=2, learning_rate=0.3)


def make_live_tables(last_cycle_by_unit):
    """Build live tables for tools that wear like the historical ones. Tool 4 was replaced, and tool 5 has no job."""
    feed = [
        make_message(100 * unit + cycle, unit, cycle)
        | dict.fromkeys(S.MEASUREMENTS)
        | {S.WEAR: 0.36 * cycle / 35}
        for unit, last_cycle in last_cycle_by_unit.items()
        for cycle in range(1, last_cycle + 1)
    ]
    return {
        "sensor_feed": feed + feed[:7],
        "cutting_jobs": [
            {S.UNIT: unit, "machine_id": 10 + unit, "line_id": 1}
            for unit in range(1, 5)
        ],
        "tool_changes": [{"change_id": 1, S.UNIT: 4}],
        "shop_lines": [{"line_id": 1, "plant": "North"}],
    }


def test_most_worn_tool_ranks_first_with_newly_trained_or_saved_model(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        telemetry=make_run_to_failure_rows(8),
        **make_live_tables({1: 5, 2: 35, 3: 22, 4: 35, 5: 3})
    )
    risks_df = training.tool_risk_ranking(spark, data_dir, settings=SMALL_SETTINGS)
    risks = to_pandas_df(risks_df).set_index(S.UNIT)
    assert risks.last_cycle.to_dict() == {1: 5, 2: 35, 3: 22, 5: 3}
    assert (
        risks.p_critical[2] > 0.8
        and risks.p_degraded[3] > 0.8
        and risks.p_critical[1] + risks.p_degraded[1] < 0.2
    )
    north_risks = risks[risks.plant == "North"].sort_values(
        "p_critical", ascending=False
    )
    assert (
        list(north_risks.risk_rank) == [1, 2, 3]
        and risks.risk_rank[2] == risks.risk_rank[5] == 1
    )

    training.state_probability_job(
        spark, data_dir, tmp_path / "models", settings=SMALL_SETTINGS
    )
    assert_same_rows(
        training.tool_risk_ranking(spark, data_dir, model_dir=str(tmp_path / "models")),
        risks_df,
    )


def test_unseen_states_have_zero_probability_and_ties_break_by_unit_id(spark, tmp_path):
    healthy_rows = [{**row, S.STATE: "Healthy"} for row in make_run_to_failure_rows(4)]
    data_dir = write_tables(
        tmp_path, telemetry=healthy_rows, **make_live_tables({2: 35, 1: 5})
    )
    risks_df = training.tool_risk_ranking(spark, data_dir, settings=SMALL_SETTINGS)
    assert_rows(risks_df, (1, 11, "North", 5, 0, 0, 1), (2, 12, "North", 35, 0, 0, 2))
