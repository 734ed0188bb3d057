"""Tests for scores and Shapley values of stored tree models, checked against brute-force computation."""

import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import run_sql, make_unit_rows
from wearline import schemas as S
from wearline.models import trees
from wearline.plans import scoring
from wearline.plans.common_sql import READINGS
from wearline.sources.readers import read_table

PHI_COLUMNS = [f"phi_{name}" for name in S.SIGNALS]


def brute_force_shapley(leaves, readings):
    """Return a (readings, signals) array of Shapley values by enumerating all coalitions of each leaf's features."""
    phi = np.zeros((len(readings), len(S.SIGNALS)))
    for leaf in leaves:
        features = sorted({split["feature"] for split in leaf["splits"]})
        coalition_values = np.full(
            (1 << len(features), len(readings)), leaf["leaf_value"]
        )
        for split in leaf["splits"]:
            values = readings[split["feature"]].to_numpy()
            matches_branch = (values <= split["threshold"]) == split["is_left"]
            follows_path = np.where(
                np.isfinite(values), matches_branch, split["takes_missing"]
            )
            for coalition in range(len(coalition_values)):
                coalition_values[coalition] *= (
                    follows_path
                    if coalition >> features.index(split["feature"]) & 1
                    else split["row_share"]
                )
        for bit, feature in enumerate(features):
            for coalition in range(len(coalition_values)):
                if not coalition >> bit & 1:
                    inverse_weight = len(features) * math.comb(
                        len(features) - 1, coalition.bit_count()
                    )
                    phi[:, S.SIGNALS.index(feature)] += (
                        coalition_values[coalition | 1 << bit]
                        - coalition_values[coalition]
                    ) / inverse_weight
    return phi


def load_stored_leaves(data_dir, model_name):
    leaves = pq.read_table(f"{data_dir}/model_leaves.parquet").to_pylist()
    return [leaf for leaf in leaves if leaf["model_name"] == model_name]


def to_sorted_pandas(arrow_table):
    return arrow_table.sort_by(
        [(key, "ascending") for key in S.READING_KEY]
    ).to_pandas()


def make_random_tree(rng, max_depth, should_stop):
    """Return the shuffled leaves of a random single-tree RUL model. A branch ends early if ``should_stop(path)`` is true."""

    def build_subtree(path):
        if len(path) == max_depth or should_stop(path):
            return [
                {
                    "class_id": 0,
                    "tree_no": 1,
                    "leaf_value": rng.uniform(-9, 9),
                    "splits": path,
                }
            ]
        node = {"feature": rng.choice(S.SIGNALS), "threshold": rng.random()}
        left_fraction = rng.random()
        missing_left = rng.random() < 0.5
        left = {
            **node,
            "is_left": True,
            "takes_missing": missing_left,
            "row_share": left_fraction,
        }
        right = {
            **node,
            "is_left": False,
            "takes_missing": not missing_left,
            "row_share": 1 - left_fraction,
        }
        return build_subtree([*path, left]) + build_subtree([*path, right])

    leaves = build_subtree([])
    return [
        {"leaf_id": i, "model_name": "rul", **leaf}
        for i, leaf in enumerate(rng.sample(leaves, len(leaves)))
    ]


def make_random_readings(rng, table, num_rows):
    values = {
        name: [rng.random() if rng.random() < 0.8 else None for _ in range(num_rows)]
        for name in S.SIGNALS
    }
    return table("telemetry", make_unit_rows(**values))


def test_attributions_match_brute_force_and_sum_to_prediction(spark, awkward_dir):
    attributions = to_sorted_pandas(
        scoring.stored_model_rul_attributions(spark, awkward_dir).toArrow()
    )
    scores = to_sorted_pandas(
        scoring.stored_model_rul_scores(spark, awkward_dir).toArrow()
    )
    expected = brute_force_shapley(
        load_stored_leaves(awkward_dir, "rul"),
        to_sorted_pandas(run_sql(READINGS, awkward_dir)),
    )
    np.testing.assert_allclose(attributions[PHI_COLUMNS], expected, atol=1e-9)
    np.testing.assert_allclose(
        attributions.base_value + attributions[PHI_COLUMNS].sum(axis=1),
        scores.predicted_rul,
        atol=1e-9,
    )


def test_state_drivers_match_mean_absolute_shapley_values(spark, awkward_dir):
    drivers = (
        scoring.stored_model_state_drivers(spark, awkward_dir)
        .toArrow()
        .to_pandas()
        .set_index("feature")
    )
    readings = run_sql(READINGS, awkward_dir).to_pandas()
    leaves = load_stored_leaves(awkward_dir, "state")
    importance_cols = [
        "importance_critical",
        "importance_degraded",
        "importance_healthy",
    ]
    for class_id, name in enumerate(importance_cols):
        phi = brute_force_shapley(
            [leaf for leaf in leaves if leaf["class_id"] == class_id], readings
        )
        np.testing.assert_allclose(
            drivers.loc[list(S.SIGNALS), name], np.abs(phi).mean(axis=0), atol=1e-12
        )
    np.testing.assert_allclose(
        drivers.importance, drivers[importance_cols].mean(axis=1)
    )
    ranking = sorted(S.SIGNALS, key=lambda name: -round(drivers.importance[name], 9))
    assert list(drivers.driver_rank[ranking]) == list(range(1, 13))
