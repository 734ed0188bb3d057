"""Tests for model evaluation, feature attribution and scoring, using small inputs with hand-calculated results."""

from datetime import date, datetime, timedelta
from math import sqrt

from tests.awkward import ONE_MICROSECOND, make_message
from tests.support import (
    INF,
    NAN,
    WEAR_STUMP,
    assert_rows,
    make_prediction_rows,
    make_unit_rows,
)
from wearline import schemas as S
from wearline.plans import evaluation, scoring
from wearline.streaming import predictions


def make_attribution_row(position, phi, cycle=1, model="rul", value=None, **overrides):
    key = {
        "unit_id": 1,
        "cycle": cycle,
        "model_name": model,
        "class_id": 0,
        "feature_pos": position,
    }
    return {
        **key,
        "feature": f"f{position}",
        "feature_value": value,
        "phi": phi,
        **overrides,
    }


def test_parity_bins_include_lower_bound(run):
    prediction_rows = (
        make_prediction_rows(
            "a",
            1,
            actual=[10.0, 19.0, 20.0, -0.5, 15.0],
            predicted=[14.0, 11.0, -2.0, 0.0, NAN],
        )
        * 2
    )
    assert_rows(
        run(evaluation.rul_parity_bins, rul_predictions=prediction_rows),
        ("a", -10, 1, -0.5, 0, 0, 0, 0.5),
        ("a", 10, 2, 14.5, 12.5, 11, 14, 6),
        ("a", 20, 1, 20, -2, -2, -2, 22),
    )


def test_versions_are_compared_on_common_readings_only(run):
    errors = {
        ("B", 1): [1.0, 3.0, 99.0],
        ("a", 1): [4.0, 4.0, NAN],
        ("B", 2): [5.0],
        ("a", 2): [-5.0],
    }
    errors |= {("B", 3): [3.0], ("a", 3): [1.0], ("c", 4): [0.0]}
    prediction_rows = [
        row
        for key, values in errors.items()
        for row in make_prediction_rows(
            *key, actual=[0.0] * len(values), predicted=values
        )
    ]
    assert_rows(
        run(evaluation.rul_version_comparison, rul_predictions=prediction_rows * 2),
        ("B", "a", 4, 3, 3, 3.5, 1, 1, 1),
    )


def test_top_drivers_include_zero_attributions_and_break_ties_by_position(run):
    rows = [
        make_attribution_row(11, -6.0),
        make_attribution_row(11, 0.0, cycle=2),
        make_attribution_row(11, INF, cycle=3),
    ]
    rows += [
        make_attribution_row(position, 1 + position * 1e-12) for position in range(11)
    ]
    rows += [
        make_attribution_row(4, 1.0, model="state"),
        make_attribution_row(4, -2.0, model="state", class_id=2),
    ]
    assert_rows(
        run(evaluation.top_drivers, attributions=rows * 2),
        ("rul", 1, 11, "f11", 3, 2),
        *[
            ("rul", position + 2, position, f"f{position}", 1, 1)
            for position in range(9)
        ],
        ("state", 1, 4, "f4", 1.5, 2),
    )


def test_attribution_summary_keeps_all_rows_of_top_twelve_features(run):
    rows = [
        make_attribution_row(position, -float(position), value=7.0)
        for position in range(1, 14)
    ]
    rows += [
        make_attribution_row(13, 0.0, cycle=2, value=NAN),
        make_attribution_row(13, 26.0, cycle=3),
        make_attribution_row(5, None, cycle=2),
    ]
    summary_df = run(evaluation.attribution_summary, attributions=rows * 2)
    assert_rows(
        summary_df.select(
            S.CYCLE, "feature_pos", "feature_value", "phi", "driver_rank"
        ),
        *[(1, position, 7, -position, 14 - position) for position in range(2, 14)],
        (2, 13, None, 0, 1),
        (3, 13, None, 26, 1),
    )


def test_root_causes_are_three_most_negative_mean_attributions(run):
    rows = [
        make_attribution_row(0, -9.0, value=2.0),
        make_attribution_row(0, 5.0, cycle=2, value=INF),
        make_attribution_row(1, 50.0),
    ]
    rows += [
        make_attribution_row(2, -2.0),
        make_attribution_row(3, -2.0),
        make_attribution_row(4, -3.0),
        make_attribution_row(5, -8.0, model="state"),
    ]
    rows += [make_attribution_row(0, -1e-10, unit_id=2)]
    expected = [
        (1, 1, 4, "f4", 1, -3, None),
        (1, 2, 0, "f0", 2, -2, 2),
        (1, 3, 2, "f2", 1, -2, None),
    ]
    assert_rows(run(evaluation.unit_root_causes, attributions=rows), *expected)


def test_errors_are_sliced_by_speed_band_and_state(run):
    series = {
        S.WEAR: [0.2, 0.3, 0.1, NAN, 0.1],
        S.SPEED: [40.0, 59.0, 50.0, NAN, 40.0],
        S.RUL: [97, 14, 100, 90, None],
    }
    slices_df = run(
        scoring.stored_model_error_slices,
        telemetry=make_unit_rows(**series) * 2,
        model_leaves=WEAR_STUMP,
    )
    assert_rows(
        slices_df,
        (40, None, 3, 1, -1 / 3, 7 / 3, sqrt(25 / 3), 1 / 3),
        (None, None, 1, 1, 10, 10, 10, 1),
    )


def test_worklist_ranks_active_tools_by_latest_reading(run):
    wear_by_unit_cycle = {
        (1, 1): 0.3,
        (1, 2): None,
        (2, 1): 0.3,
        (3, 1): 0.1,
        (4, 1): 0.3,
        (5, 1): 0.1,
    }
    worklist_df = run(
        scoring.tool_change_worklist,
        sensor_feed=[
            make_message(i, *key, flank_wear_vb_mm=value)
            for i, (key, value) in enumerate(wear_by_unit_cycle.items())
        ],
        cutting_jobs=[
            {"unit_id": unit, "machine_id": 10 * unit, "line_id": 1}
            for unit in (1, 2, 3, 4)
        ],
        tool_changes=[{"change_id": 1, "unit_id": 4, "reason": "planned"}],
        shop_lines=[{"line_id": 1, "plant": "North"}],
        model_leaves=WEAR_STUMP,
    )
    assert_rows(
        worklist_df,
        (2, 20, "North", 1, 0.3, "Critical", 10, 1),
        (1, 10, "North", 2, None, None, 100, 2),
        (3, 30, "North", 1, 0.1, "Healthy", 100, 3),
        (5, None, None, 1, 0.1, "Healthy", 100, 1),
    )


def test_correction_and_superseded_message_are_both_scored(run):
    feed = [
        make_message(1, 1, 1),
        make_message(2, 1, 1, flank_wear_vb_mm=0.25),
        make_message(3, 2, 1),
        make_message(4, 1, None),
    ] * 2
    jobs = [{"unit_id": 1, "machine_id": 7}]
    scores_df = run(
        predictions.stream_rul_scoring,
        sensor_feed=feed,
        cutting_jobs=jobs,
        model_leaves=WEAR_STUMP,
    )
    assert_rows(scores_df, (1, 1, 1, 7, 100), (2, 1, 1, 7, 10), (3, 2, 1, None, 100))


def test_each_prediction_falls_in_seven_sliding_windows(run):
    midnight = datetime(2025, 3, 10)
    prediction_rows = make_prediction_rows(
        "a",
        1,
        actual=[0.0] * 3,
        predicted=[3.0, -4.0, 9.0],
        scored_at=[midnight - ONE_MICROSECOND, midnight, None],
    )
    assert_rows(
        run(predictions.stream_model_monitor, rul_predictions=prediction_rows * 2),
        ("a", date(2025, 3, 3), 1, 3, 3, 3),
        *[
            ("a", date(2025, 3, 4) + timedelta(days), 2, -0.5, 3.5, sqrt(12.5))
            for days in range(6)
        ],
        ("a", date(2025, 3, 10), 1, -4, 4, 4),
    )
