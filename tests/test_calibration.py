"""Tests that calibration recovers known constants and matches the error of a least-squares fit on all rows."""

import itertools
import math
import random

import numpy as np
import pytest

from tests.support import run_sql, make_unit_rows
from wearline import schemas as S
from wearline.operators import calibration as fits
from wearline.plans import calibration
from wearline.plans.common_sql import READINGS

WEAR_PROGRESS_SQL = f"""
SELECT unit_id, cycle / (cycle + rul) AS p, flank_wear_vb_mm AS wear FROM ({READINGS})
WHERE wear IS NOT NULL AND cycle >= 1 AND rul >= 0
"""


def fit_least_squares(terms, target):
    """Return the coefficients and RMSE of a linear least-squares fit on all rows."""
    design_matrix = np.column_stack(terms)
    coefficients = np.linalg.lstsq(design_matrix, target, rcond=None)[0]
    return coefficients, math.sqrt(
        np.mean((design_matrix @ coefficients - target) ** 2)
    )


def wear_stage_terms(p, rate=6, power=8):
    return [1 - np.exp(-rate * p), p, p**power]


def test_recovers_wear_curve_constants(table):
    p = np.arange(1, 301) / 300
    wear = np.dot([0.03, 0.12, 0.25], wear_stage_terms(p, 11.3, 5.7))
    fit = fits.fit_wear_curve(
        table(
            "telemetry", make_unit_rows(flank_wear_vb_mm=wear, rul=range(299, -1, -1))
        )
    ).first()
    assert tuple(fit)[:6] == pytest.approx((300, 0.03, 11.3, 0.12, 0.25, 5.7), rel=1e-4)


@pytest.mark.parametrize("tables", ["awkward_dir", "fleet_dir"])
def test_wear_curve_fit_minimizes_rmse(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    fit = calibration.wear_curve_fit(spark, data_dir).first()
    readings = run_sql(WEAR_PROGRESS_SQL, data_dir).to_pandas()
    p = readings.p.to_numpy()
    wear = readings.wear.to_numpy()
    predicted = np.dot(
        [fit.break_in, fit.steady, fit.runaway],
        wear_stage_terms(p, fit.break_in_rate, fit.runaway_power),
    )
    assert fit.n_rows == len(readings)
    assert fit.rmse == pytest.approx(
        math.sqrt(np.mean((predicted - wear) ** 2)), rel=1e-9
    )
    assert fit.rmse <= fit.nominal_rmse
    perturbations = np.array([-0.1, -0.003, 0, 0.003, 0.1])
    rates = [1, 5, 10, 20, *np.clip(fit.break_in_rate + perturbations, 1, 20)]
    powers = [2, 5, 10, 20, *np.clip(fit.runaway_power + perturbations, 2, 20)]
    min_rmse = min(
        fit_least_squares(wear_stage_terms(p, *params), wear)[1]
        for params in itertools.product(rates, powers)
    )
    assert fit.rmse <= min_rmse * (1 + 1e-8)


@pytest.mark.parametrize("tables", ["awkward_dir", "fleet_dir"])
def test_power_law_fit_minimizes_rmse(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    readings = run_sql(READINGS, data_dir).to_pandas()
    sensor_fits = calibration.sensor_response_fit(spark, data_dir).collect()
    assert len(sensor_fits) == 4
    for fit in sensor_fits:
        wear, measured = readings[[S.WEAR, fit.sensor]].dropna().to_numpy().T
        assert fit.n_rows == len(wear)
        residuals = fit.intercept + fit.gain * wear**fit.exponent - measured
        assert fit.rmse == pytest.approx(math.sqrt(np.mean(residuals**2)), rel=1e-9)
        exponents = [
            *np.linspace(0.5, 3, 26),
            *np.clip(fit.exponent + np.array([-1e-3, 0, 1e-3]), 0.5, 3),
        ]
        min_rmse = min(
            fit_least_squares([np.ones_like(wear), wear**exponent], measured)[1]
            for exponent in exponents
        )
        assert fit.rmse <= min_rmse * (1 + 1e-8)


def test_unit_coefficients_are_null_when_rank_deficient(spark, awkward_dir):
    actual = {
        row.unit_id: tuple(row)[1:]
        for row in calibration.unit_wear_coefficients(spark, awkward_dir).collect()
    }
    expected = {}
    for unit_id, readings in (
        run_sql(WEAR_PROGRESS_SQL, awkward_dir).to_pandas().groupby("unit_id")
    ):
        if len(readings) >= 20:
            coefficients, rmse = fit_least_squares(
                wear_stage_terms(readings.p), readings.wear
            )
            expected[unit_id] = pytest.approx(
                (
                    len(readings),
                    *(
                        [*coefficients, rmse]
                        if readings.p.nunique() > 2
                        else [None] * 4
                    ),
                )
            )
    assert actual == expected
    assert any(None in row for row in actual.values())


def make_taylor_fleet(num_units, feed=None):
    """Yield one row per unit, with a tool life that follows the Taylor equation exactly."""
    rng = random.Random(2)
    for unit_id in range(num_units):
        life = rng.randint(60, 400)
        f = feed or rng.uniform(0.08, 0.22)
        d = rng.uniform(0.5, 1.8)
        speed = 350 / ((3.2 * life) ** 0.25 * f**0.2 * d**0.12)
        yield {
            "unit_id": unit_id,
            "cycle": 1,
            "rul": life - 1,
            S.SPEED: speed,
            S.FEED: f,
            S.DEPTH: d,
        }


def test_recovers_taylor_constants(table):
    zero_speed_row = {
        "unit_id": 98,
        "cycle": 1,
        "rul": 5,
        S.SPEED: 0.0,
        S.FEED: 1.0,
        S.DEPTH: 1.0,
    }
    invalid_rows = [zero_speed_row, {"unit_id": 99, "cycle": 1}]
    fit = fits.fit_taylor_constants(
        table("telemetry", [*make_taylor_fleet(30), *invalid_rows])
    ).first()
    assert tuple(fit) == pytest.approx((30, 350, 0.25, 0.2, 0.12, 0))


@pytest.mark.parametrize(("count", "feed"), [(0, None), (3, None), (30, 0.1)])
def test_taylor_constants_are_null_when_rank_deficient(table, count, feed):
    fit = fits.fit_taylor_constants(
        table("telemetry", list(make_taylor_fleet(count, feed)))
    ).first()
    assert tuple(fit) == (count, *[None] * 5)


def test_fleet_taylor_fit_matches_least_squares_reference(spark, fleet_dir):
    log_terms_sql = f"""
    SELECT ln(3.2 * max(cycle + rul)), -ln(max({S.SPEED})), -ln(max({S.FEED})), -ln(max({S.DEPTH}))
    FROM ({READINGS}) GROUP BY unit_id
    """
    log_life, *predictors = (
        run_sql(log_terms_sql, fleet_dir).to_pandas().dropna().to_numpy().T
    )
    (k0, k1, k2, k3), rmse = fit_least_squares(
        [np.ones_like(log_life), *predictors], log_life
    )
    expected = (len(log_life), math.exp(k0 / k1), 1 / k1, k2 / k1, k3 / k1, rmse)
    assert tuple(
        calibration.taylor_constants_fit(spark, fleet_dir).first()
    ) == pytest.approx(expected, rel=1e-9)


def test_empty_input_returns_null_constants(spark, empty_dir):
    assert tuple(calibration.wear_curve_fit(spark, empty_dir).first()) == (
        0,
        *[None] * 7,
    )
    sensor_fits = calibration.sensor_response_fit(spark, empty_dir).collect()
    assert [tuple(fit)[1:] for fit in sensor_fits] == [(0, *[None] * 4)] * 4


def test_recovers_unit_coefficients_from_narrow_cycle_range(table):
    cycles = np.arange(50_000, 50_020)
    p = cycles / 100_000
    wear = 0.04 * -np.expm1(-6 * p) + 0.12 * p + 0.2 * p**8
    rows = make_unit_rows(
        cycle=cycles.tolist(),
        rul=(100_000 - cycles).tolist(),
        flank_wear_vb_mm=wear.tolist(),
    )
    fit = fits.fit_unit_wear(table("telemetry", rows)).first()
    assert (fit.break_in, fit.steady, fit.runaway) == pytest.approx(
        (0.04, 0.12, 0.2), rel=1e-5
    )
