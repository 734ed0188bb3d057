"""Tests for wear-curve life forecasts, checked against a grid search over each unit's readings."""

from datetime import datetime

import numpy as np
import pytest
from numpy.polynomial import chebyshev

from tests.support import NAN, assert_same_rows, to_pandas_df, run_sql
from wearline import schemas as S
from wearline.operators.life_forecast import argmin_of_interpolants
from wearline.plans import wear, wear_sql


def expected_wear(fraction):
    return 0.05 * (1 - np.exp(-6 * fraction)) + 0.10 * fraction + 0.18 * fraction**8


def errors(unit, candidate_lives):
    return np.sqrt(
        np.mean(
            (
                unit.wear
                - expected_wear(unit.cycles / np.reshape(candidate_lives, (-1, 1)))
            )
            ** 2,
            axis=1,
        )
    )


def grid_search_life(unit):
    """Return the lowest RMSE found by repeatedly refining a grid around the best candidate life."""
    candidate_lives = np.geomspace(1, 1000, 2000) * unit.last_cycle
    for _ in range(4):
        best_idx = errors(unit, candidate_lives).argmin()
        candidate_lives = np.linspace(
            candidate_lives[max(best_idx - 1, 0)],
            candidate_lives[min(best_idx + 1, len(candidate_lives) - 1)],
            200,
        )
    return errors(unit, candidate_lives).min()


def messages(histories):
    """Build sensor feed rows from each unit's (cycle, wear) pairs. Later entries get higher message IDs."""
    readings = [
        (unit, cycle, value)
        for unit, history in histories.items()
        for cycle, value in history
    ]
    return [
        {
            "message_id": i,
            S.UNIT: unit,
            S.CYCLE: cycle,
            S.WEAR: value,
            "received_at": datetime(2025, 3, 1),
        }
        for i, (unit, cycle, value) in enumerate(readings)
    ]


def test_argmin_finds_global_minimum():
    x = chebyshev.chebpts2(32)
    values = [
        (x - 0.3) ** 2,
        (x + 0.5) ** 2 * ((x - 0.6) ** 2 + 1e-6),
        x,
        -x,
        0 * x,
        np.inf + x,
    ]
    np.testing.assert_allclose(
        argmin_of_interpolants(np.array(values)), [0.3, -0.5, -1, 1, 1, 1], atol=1e-12
    )


def test_forecast_matches_known_values(run):
    def sample_wear_curve(life, cycles):
        return [(cycle, float(expected_wear(cycle / life))) for cycle in cycles]

    feed = messages(
        {
            1: [(40, 0.9), *sample_wear_curve(123.4, range(1, 81)), (0, 5.0)],
            2: [*sample_wear_curve(250_000, range(1, 90_000, 7)), (100_000, NAN)],
            3: [(10, 0.9)],
            4: [(10, -999.0)],
            5: [(-3, 0.1), (0, 0.1)],
            6: [(8, None), (None, 0.1)],
            7: sample_wear_curve(50, [1, 2]),
        }
    )
    changes = [{"change_id": 1, S.UNIT: 7, "reason": "planned"}, {"change_id": 2}]
    result = sorted(
        run(
            wear.wear_curve_life_forecast,
            sensor_feed=feed + feed[:9],
            tool_changes=changes,
        ).collect()
    )
    expected = [
        (1, 80, 80, 123.4, 43.4, 0),
        (2, 100_000, 12_857, 250_000, 150_000, 0),
        (3, 10, 1, 10, 0, 0.9 - expected_wear(1)),
        (4, 10, 1, 10_000, 9990, expected_wear(0.001)),
    ]
    np.testing.assert_allclose(result[:4], expected, rtol=1e-9, atol=1e-12)
    assert result[4:] == [(5, 0, 0, None, None, None), (6, 8, 0, None, None, None)]


@pytest.mark.parametrize("tables", ["awkward_dir", "fleet_dir", "empty_dir"])
def test_forecast_rmse_is_no_worse_than_grid_search(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = wear.wear_curve_life_forecast(spark, data_dir)
    histories = run_sql(wear_sql.RUNNING_UNIT_HISTORIES, data_dir)
    assert_same_rows(
        result.select(*result.columns[:3]), histories.select(result.columns[:3])
    )
    for unit in (
        to_pandas_df(result)
        .merge(histories.to_pandas())
        .query("n_rows > 0")
        .itertuples()
    ):
        assert float(unit.last_cycle) <= unit.life_cycles <= 1000.0 * unit.last_cycle
        assert unit.rmse == pytest.approx(
            errors(unit, unit.life_cycles)[0], rel=1e-9, abs=1e-12
        )
        assert unit.rmse <= grid_search_life(unit) * (1 + 1e-9) + 1e-12
