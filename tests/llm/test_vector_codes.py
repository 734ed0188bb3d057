"""Tests for product quantization, using Lloyd's k-means without distance-bound pruning as the reference."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import INF, NAN, assert_matches_sql
from wearline.llm import queries_sql, vector_codes
from wearline.llm.queries import embedding_codes
from wearline.llm.vector_codes import (
    BOUNDS_DTYPE,
    QuantizationSettings,
    quantize_vectors,
    update_assignments,
)

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def make_vector_table(rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    for name in ("row", "vector", "code", "error", "size", "salt"):
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return table


def squared_distances(points, codebook):
    return np.square(points[:, None] - codebook).sum(axis=2)


def reference_kmeans(points, num_centroids, num_iterations):
    """Return the initial codebook (the first ``num_centroids`` points) and the codebook after each iteration."""
    history = [points[:num_centroids]]
    for _ in range(num_iterations):
        assignments = squared_distances(points, history[-1]).argmin(axis=1)
        clusters = [
            points[assignments == cluster_id] for cluster_id in range(len(history[-1]))
        ]
        history.append(
            np.array(
                [
                    x.sum(axis=0) // len(x) if len(x) else old
                    for x, old in zip(clusters, history[-1])
                ]
            )
        )
    return np.array(history)


def count_expected_rescans(points, history):
    bounds = np.zeros(len(points), BOUNDS_DTYPE)
    rescans = []
    for iteration, codebook in enumerate(history):
        rescans.append(update_assignments(points, history[: iteration + 1], bounds))
        assert list(bounds["entry"]) == list(
            squared_distances(points, codebook).argmin(axis=1)
        )
    return rescans


@pytest.mark.parametrize(
    "reach, width, entries",
    [(2, 2, 16), (9, 1, 5), (2000, 8, 16), (10**8, 3, 7), (5, 2, 1)],
)
def test_bound_pruning_preserves_assignments_including_ties(reach, width, entries):
    points = np.random.default_rng(reach).integers(-reach, reach + 1, (3000, width))
    count_expected_rescans(points, reference_kmeans(points, entries, 12))


def test_oscillating_centroid_triggers_no_extra_rescans():
    points = np.array([[0], [20]])
    codebook_a = [[1], [19]]
    codebook_b = [[7], [19]]
    assert (
        count_expected_rescans(points, np.array([codebook_a, codebook_b] * 5))
        == [2] + [0] * 9
    )


def test_net_displacement_needs_fewer_rescans_than_cumulative_drift(monkeypatch):
    def cumulative_drifts(history):
        drifts = np.linalg.norm(np.diff(history, axis=0, append=history[-1:]), axis=2)
        return np.cumsum(drifts[::-1], axis=0)[::-1]

    points = np.random.default_rng(5).normal(0, 500, (5000, 8)).astype(np.int64)
    history = reference_kmeans(points, 16, 30)
    net_rescans = count_expected_rescans(points, history)
    monkeypatch.setattr(vector_codes, "net_displacements", cumulative_drifts)
    assert (
        sum(net_rescans) < sum(count_expected_rescans(points, history))
        and net_rescans[-1] < len(points) / 3
    )


def test_edge_case_vector_codes_match_reference_kmeans(spark):
    vectors = (
        np.random.default_rng(6).normal(0, 0.2, (150, 11)).astype(np.float32).tolist()
    )
    valid_rows = [(i - 5, vector, i % 3 or None) for i, vector in enumerate(vectors)]
    valid_rows += [
        *valid_rows[:2],
        (-4, vectors[9], 1),
        (None, vectors[7], 1),
        (200, [], 1),
        (201, [-1e-9, 0.5], 1),
    ]
    valid_rows += [(vec_id, vectors[3], 2) for vec_id in range(300, 400)]
    invalid_rows = [
        (-9, None, 1),
        *(
            (-8, [*vectors[0], bad_value] * 2, 1)
            for bad_value in (None, NAN, INF, -INF)
        ),
    ]
    settings = QuantizationSettings(parts=4, entries=6, rounds=3)
    df = spark.createDataFrame(
        make_vector_table([*invalid_rows, *reversed(valid_rows)])
    ).repartition(3)
    result = quantize_vectors(df, settings, keep=["label"])

    valid_rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    padded = [
        [math.floor(4096 * x) for x in vector] + [0] * (12 - len(vector))
        for _, vector, _ in valid_rows
    ]
    subvectors = np.split(np.array(padded), 4, axis=1)
    codebooks = [reference_kmeans(points, 6, 3)[-1] for points in subvectors]
    distances = np.stack(list(map(squared_distances, subvectors, codebooks)), axis=1)
    expected = [
        (vec_id, label, *x.argmin(axis=1), x.min(axis=1).sum())
        for (vec_id, _, label), x in zip(valid_rows, distances)
    ]
    codes = result.codes.withColumn("decoded", result.decode(F.col("code"))).collect()
    assert np.array_equal(result.codebooks, codebooks)
    assert Counter(
        (row.vec_id, row.label, *row.code, row.error) for row in codes
    ) == Counter(expected)
    assert result.rescans[0] == 4 * len(valid_rows) > result.rescans[-1]
    for row in codes:
        assert row.decoded == [
            x / 4096
            for codebook, cluster_id in zip(codebooks, row.code)
            for x in codebook[cluster_id]
        ]
    assert not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("scratch-*/round-*")
    )


def test_small_input_uses_vectors_as_centroids_and_breaks_ties_by_lowest_index(spark):
    df = spark.createDataFrame(
        make_vector_table([(1, [1, 2]), (2, [1, 3]), (3, [1, 2])])
    )
    result = quantize_vectors(df, QuantizationSettings(parts=2, rounds=1, scale=1))
    assert result.codebooks.tolist() == [[[1], [1], [1]], [[2], [3], [2]]]
    assert sorted(result.codes.collect()) == [
        (1, b"\0\0", 0),
        (2, b"\0\1", 0),
        (3, b"\0\0", 0),
    ]


def test_empty_input_returns_no_codes_or_codebooks(spark):
    result = quantize_vectors(
        spark.createDataFrame(make_vector_table([])), QuantizationSettings(rounds=1)
    )
    assert (result.codes.collect(), result.codebooks.size) == ([], 0)


def test_rejects_out_of_range_values_and_oversized_codebooks(spark):
    with pytest.raises(ValueError, match="too large"):
        quantize_vectors(spark.createDataFrame(make_vector_table([(1, [-1e30] * 8)])))
    with pytest.raises(ValueError, match="256 entries"):
        QuantizationSettings(entries=257)


def test_embedding_codes_match_reference_sql(spark, fleet_dir, tmp_path):
    source_rows = pq.read_table(f"{fleet_dir}/embeddings.parquet").to_pylist()
    rows = [
        (row["vec_id"], row["embedding"], row["label"] if row["vec_id"] % 2 else None)
        for row in source_rows
    ]
    pq.write_table(
        make_vector_table([*rows, (-1, None, 1), (-2, [NAN] * 64, 1)]),
        tmp_path / "embeddings.parquet",
    )
    assert_matches_sql(
        embedding_codes(spark, str(tmp_path)),
        queries_sql.EMBEDDING_CODES,
        str(tmp_path),
    )
