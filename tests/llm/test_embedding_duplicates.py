"""Tests for embedding deduplication against a brute-force all-pairs comparison."""

import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import row_multiset, reference_connected_components
from wearline.llm import projections
from wearline.llm.embedding_duplicates import SHARED_BLOCKS, embedding_duplicate_classes
from wearline.llm.projections import CollisionSettings, Sweeps, window_pairs


def embeddings(spark, rows):
    fields = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
    }
    schema = pa.schema(fields | dict.fromkeys(["size", "node", "n_links"], pa.string()))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(fields, row)) for row in rows], schema)
    ).repartition(3)


def test_min_collisions_is_calibrated():
    settings = CollisionSettings(miss_probability=0.02)
    threshold_distance = math.sqrt(2 - 2 * settings.min_cosine)
    gaps = np.abs(
        np.random.default_rng(0).standard_normal((40_000, settings.projections))
    )

    at_threshold, unrelated = (
        (gaps * distance <= settings.half_width).sum(axis=1)
        for distance in (threshold_distance, math.sqrt(2))
    )
    assert (
        np.mean(at_threshold < settings.min_collisions)
        <= 0.01
        < np.mean(at_threshold <= settings.min_collisions)
    )
    assert np.mean(unrelated >= settings.min_collisions) < 1e-3


def make_correlated_vectors(rng, count, mean_cosine, dim=64):
    """Generate vectors that share a common direction, like embeddings of a single topic."""
    return math.sqrt(mean_cosine) + math.sqrt(1 - mean_cosine) * rng.standard_normal(
        (count, dim)
    )


def make_vectors_at_cosines(rng, vectors, cosines):
    """For each input vector, generate a unit vector with the given cosine similarity to it."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosines * unit_vectors + np.sqrt(
        1 - cosines**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def all_entries(sketches, sweeps):
    rows, sweep_ids = np.indices((len(sketches), len(sweeps))).reshape(2, -1)
    return rows, sweep_ids, np.zeros(len(rows), int)


def reference_duplicate_classes(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    components = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return Counter(
        (node, adjacency[node].sum(), component_id, node == component_id)
        for node, component_id in components.items()
    )


@pytest.mark.parametrize("choices", [[0], [-1, 1], [1]])
def test_window_pairs_yields_each_pair_in_range_once(monkeypatch, choices):
    monkeypatch.setattr(projections, "PAIRS_PER_STEP", 7)
    rng = np.random.default_rng(1)
    positions = rng.integers(0, 90, 120)
    sides = rng.choice(choices, 120)
    actual = [
        sorted(pair)
        for batch in window_pairs(positions, sides, 4)
        for pair in zip(*batch)
    ]
    eligible_pairs = [
        [a, b]
        for a, b in itertools.combinations(range(120), 2)
        if sides[a] == -sides[b]
    ]
    assert sorted(actual) == [
        [a, b] for a, b in eligible_pairs if abs(positions[a] - positions[b]) <= 4
    ]


@pytest.mark.parametrize("depth", [2, 6, 10])
def test_candidates_at_threshold_are_unique_and_meet_target_recall(depth):
    rng = np.random.default_rng(2)
    settings = CollisionSettings(miss_probability=0.04)
    vectors = make_correlated_vectors(rng, 1500, 0.0)
    sketches = settings.sketch(
        np.vstack([vectors, make_vectors_at_cosines(rng, vectors, 0.93)])
    )
    sweeps = Sweeps.of_depth(depth, settings)
    rows, *rest = all_entries(sketches, sweeps)

    candidates = [
        sorted(rows[list(pair)])
        for batch in sweeps.candidates(sketches, rows, *rest)
        for pair in zip(*batch)
    ]
    true_positives = [left for left, right in candidates if right == left + 1500]
    assert (
        len(true_positives) == len(set(true_positives)) >= 0.96 * 1500
        and len(candidates) < 1.05 * 1500
    )


@pytest.mark.parametrize("mean_cosine, greatest_power", [(0.0, 1.4), (0.7, 1.6)])
def test_candidate_generation_cost_scales_subquadratically(mean_cosine, greatest_power):
    rng = np.random.default_rng(3)
    settings = CollisionSettings()
    costs = []
    for size in (1000, 16_000):
        sketches = settings.sketch(make_correlated_vectors(rng, size, mean_cosine))
        sweeps = Sweeps.of_depth(settings.cheapest_depth(size, sketches[:64]), settings)
        rows, sweep_ids, sides = all_entries(sketches, sweeps)
        pairs = window_pairs(
            sweeps.places(sketches, rows, sweep_ids), sides, settings.reach
        )
        costs.append(
            projections.PAIRS_PER_PLACEMENT * len(rows)
            + sum(len(left) for left, _ in pairs)
        )
    assert costs[1] / costs[0] < 16**greatest_power


@pytest.mark.parametrize("block_size", [4096, 100])
def test_correlated_vectors_link_only_above_threshold(spark, block_size):
    rng = np.random.default_rng(4)
    vectors = make_correlated_vectors(rng, 900, 0.7)
    vectors = np.vstack(
        [
            vectors,
            make_vectors_at_cosines(
                rng, vectors[:300], 0.93 + np.tile([[1e-12], [-1e-12]], (150, 1))
            ),
        ]
    )
    expected = reference_duplicate_classes(vectors, np.ones(1200))
    assert sum(n_links for _, n_links, _, _ in expected) == 300

    embeddings_df = embeddings(
        spark, zip(range(1200), vectors.tolist(), itertools.repeat(1))
    )
    assert (
        row_multiset(
            embedding_duplicate_classes(
                embeddings_df, CollisionSettings(block_size=block_size)
            )
        )
        == expected
    )


def test_distinct_vectors_with_same_id_count_each_link_once(spark):
    rows = [
        (1, [1.0, 0.0], 1),
        (1, [0.0, 1.0], 1),
        (2, [1.0, 0.1], 1),
        (3, [0.1, 1.0], 1),
    ]
    expected = Counter([(1, 2, 1, True), (2, 1, 1, False), (3, 1, 1, False)])
    assert (
        row_multiset(embedding_duplicate_classes(embeddings(spark, rows))) == expected
    )


@pytest.mark.parametrize("block_size, is_cut", [(1024, False), (60, False), (8, True)])
def test_duplicate_classes_match_brute_force_reference(spark, block_size, is_cut):
    rng = np.random.default_rng(5)
    centroids = rng.standard_normal((25, 24))
    vectors = centroids[
        np.minimum(rng.integers(0, 40, 330), 24)
    ] + 0.27 * rng.standard_normal((330, 24))
    vectors[300:] = vectors[rng.integers(0, 4, 30)]
    vectors[::7] *= 1e3
    labels = (np.arange(330) % 10 == 0).astype(int)
    settings = CollisionSettings(block_size=block_size)
    assert (270 > SHARED_BLOCKS * block_size) == is_cut

    expected = reference_duplicate_classes(vectors, labels)
    embeddings_df = embeddings(
        spark, zip(range(330), vectors.tolist(), labels.tolist())
    )
    assert (
        row_multiset(embedding_duplicate_classes(embeddings_df, settings)) == expected
    )


def test_handles_edge_case_rows_and_hot_vector(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
        (23, [1.0, 1.0], 2),
    ]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(None, [1.0, 1.0], 1), (30, [1e200, 1e200], 1), (100, [1.0, 1.0], 1)]
    rows += [(vec_id, [1.0, 1.0], 1) for vec_id in range(100, 600)]

    duplicates = [(vec_id, 500, 30, vec_id == 30) for vec_id in (30, *range(100, 600))]
    assert row_multiset(
        embedding_duplicate_classes(embeddings(spark, rows))
    ) == Counter(singletons + duplicates)


def test_handles_empty_table(spark):
    assert embedding_duplicate_classes(embeddings(spark, [])).collect() == []
