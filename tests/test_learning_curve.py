"""Tests that the learning curve reports the errors of truncated ensembles without refitting."""

import pytest

from tests.support import NAN, WEAR_STUMP, assert_rows, make_unit_rows
from wearline.models import learning_curve as curves


@pytest.mark.parametrize("expression_leaves", [0, 2000])
def test_learning_curve_matches_hand_computed_values(
    table, monkeypatch, expression_leaves
):
    monkeypatch.setattr(curves, "MAX_EXPRESSION_LEAVES", expression_leaves)
    constant_leaves = [
        {
            "leaf_id": 9 - tree_no,
            "model_name": "rul",
            "class_id": 0,
            "tree_no": tree_no,
            "leaf_value": x,
            "splits": [],
        }
        for tree_no, x in {0: 5.0, 2: -5.0, 3: 0.0, 4: 2.0}.items()
    ]
    leaves = table("model_leaves", WEAR_STUMP + constant_leaves)
    readings = table(
        "telemetry",
        make_unit_rows(flank_wear_vb_mm=[NAN, 0.3, 0.3], rul=[100, 10, None]),
    )
    first_row = (0, 2, 50, 4525**0.5, False)
    best_row = (2, 2, 0, 0, True)
    last_row = (4, 2, 2, 2, False)
    assert_rows(
        curves.learning_curve(readings, leaves),
        first_row,
        (1, 2, 5, 5, False),
        best_row,
        (3, 2, 0, 0, False),
        last_row,
    )
    assert_rows(
        curves.learning_curve(readings, leaves, points=2), first_row, best_row, last_row
    )
    assert_rows(curves.learning_curve(readings, table("model_leaves", [])))
