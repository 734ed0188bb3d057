"""Cluster near-duplicate embeddings by counting collisions on one-dimensional projections.

Exact duplicates are collapsed first. The distinct vectors are converted to sketches (:mod:`wearline.llm.projections`),
which are partitioned into tiles by value range. Each tile sorts its sketches, generates pairs from query-centred
windows and counts their collisions. Full vectors are joined in only for pairs that reach the collision threshold, and
those pairs are verified by cosine similarity.

Each tile has a bounded size and emits one row per vector rather than per pair. When too many vectors fall in the same
ranges, they are split into blocks and every pair of blocks is compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.arrays import (
    to_binary_array,
    flat,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    get_bytes_and_offsets,
)
from wearline.llm.components import connected_components, local_connected_components
from wearline.llm.projections import CollisionSettings, IndexPairs, Sweeps
from wearline.llm.runtime import (
    Batches,
    map_batches,
    map_groups,
    salted_join,
    ship_code,
    stage,
)

VECTORS_PER_CHUNK = 1024
VALUES_PER_CHUNK = 1 << 18

# Number of vectors sampled to estimate a label's density. Affects performance only, never the result.
SAMPLE_SIZE = 64

# For labels with at most this many blocks, sharing the same tiles across all sweeps reduces shuffle volume.
SHARED_BLOCKS = 8

_TILE_SCHEMA = (
    "tile binary, side int, digest binary, sketch binary, depth int, sweeps array<int>"
)


def embedding_duplicate_classes(
    vectors: DataFrame, settings: CollisionSettings = CollisionSettings()
) -> DataFrame:
    """Link vectors that share a ``label`` and whose double-precision cosine similarity is at least the threshold.

    Returns one row per ``vec_id`` with its number of direct links (``n_links``), the smallest id in its connected
    component (``component_id``), and whether that id is its own (``kept``).

    A vector has no links if its label is null, or if it is null, empty, all zeros, or contains a null or non-finite
    element. Vectors of different lengths are not compared. Rows with a null id are dropped. Duplicate rows count as
    one vector; distinct rows with the same id produce a single result that sums their links.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding").filter(
        F.col("vec_id").isNotNull()
    )
    is_finite = F.forall(
        "embedding",
        lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False)),
    )
    valid_rows = rows.filter(
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    space = F.struct("label", F.size("embedding").alias("length"))
    keyed = valid_rows.select(
        "vec_id",
        space.alias("space"),
        _hash128("label", "embedding").alias("digest"),
        "embedding",
    )

    members = stage(keyed.select("vec_id", "digest").distinct())
    duplicate_groups = keyed.groupBy("space", "digest", "embedding")
    distinct_vectors = stage(
        duplicate_groups.agg(
            F.min("vec_id").alias("node"), F.count_distinct("vec_id").alias("size")
        )
    )

    tiles = _assign_tiles(distinct_vectors, settings)
    candidates = stage(
        map_groups(tiles, "tile", partial(_prune_tile, settings=settings), _TILE_SCHEMA)
    )
    candidate_vectors = candidates.join(
        distinct_vectors.select(
            "digest", "node", F.col("size").alias("copies"), "embedding"
        ),
        "digest",
    )
    schema = "digest binary, node long, other long, links long"
    edges = stage(
        map_groups(
            candidate_vectors, "tile", partial(_link_tile, settings=settings), schema
        )
    )
    degrees = edges.groupBy("digest").agg(F.sum("links").alias("links"))
    clusters = distinct_vectors.join(degrees, "digest", "left").join(
        connected_components(edges), "node", "left"
    )
    clusters = clusters.select(
        "digest",
        (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    assignments = salted_join(
        members, clusters, "digest", "vec_id", distinct_vectors
    ).drop("digest")
    singleton_defaults = rows.select(
        "vec_id", F.lit(0).alias("n_links"), F.col("vec_id").alias("component_id")
    )
    merged = assignments.unionByName(singleton_defaults).groupBy("vec_id")
    merged = merged.agg(
        F.sum("n_links").alias("n_links"), F.min("component_id").alias("component_id")
    )
    return merged.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _hash128(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns."""
    return F.unhex(
        F.concat(
            *(
                F.lpad(F.hex(F.xxhash64(F.lit(seed), *columns)), 16, "0")
                for seed in range(2)
            )
        )
    )


def _assign_tiles(
    distinct_vectors: DataFrame, settings: CollisionSettings
) -> DataFrame:
    """Return one row per sketch and assigned tile, with the ``sweeps`` that route the sketch to that tile."""
    vectors = distinct_vectors.select("space", "digest", "embedding")
    schema = vectors.select(
        "space", "digest", F.lit(None).cast("binary").alias("sketch")
    ).schema
    sketches = stage(
        map_batches(vectors, partial(_compute_sketches, settings=settings), schema)
    )
    spaces = _plan_search_spaces(sketches, settings)
    sketches_with_depth = salted_join(sketches, spaces, "space", "digest", spaces)
    schema = sketches_with_depth.withColumns(
        {"bucket": F.lit(None).cast("long"), "sweeps": F.lit(None).cast("array<int>")}
    ).schema
    routed = map_batches(
        sketches_with_depth, partial(_route_to_buckets, settings=settings), schema
    )
    routed = stage(
        routed.withColumn("bucket", _hash128("space", "bucket")).drop("space", "size")
    )

    bucket_sizes = stage(
        routed.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    n_blocks = F.ceil(F.col("size") / settings.block_size)
    block_assignments = salted_join(
        routed, bucket_sizes, "bucket", "digest", bucket_sizes
    ).withColumns(
        {
            "block": F.pmod(F.xxhash64("digest", "bucket"), n_blocks),
            "mate": F.explode(F.sequence(F.lit(0), n_blocks - 1)),
        }
    )
    tile_key = _hash128("bucket", F.least("block", "mate"), F.greatest("block", "mate"))
    side = F.signum(F.col("block") - F.col("mate")).cast("int")
    return block_assignments.select(
        tile_key.alias("tile"),
        side.alias("side"),
        "digest",
        "sketch",
        "depth",
        "sweeps",
    )


def _plan_search_spaces(sketches: DataFrame, settings: CollisionSettings) -> DataFrame:
    """Return the ``size`` and sweep ``depth`` of each search space with more than one vector."""
    ship_code(sketches.sparkSession)

    @F.arrow_udf("int")
    def choose_depth(sizes: pa.Array, samples: pa.Array) -> pa.Array:
        matrices = (_to_sketch_matrix(sample.values) for sample in samples)
        return pa.array(
            map(settings.cheapest_depth, sizes.to_pylist(), matrices), pa.int32()
        )

    sample_buckets = sketches.groupBy(
        "space", F.pmod(F.xxhash64("digest"), F.lit(SAMPLE_SIZE))
    )
    sample_buckets = sample_buckets.agg(
        F.count("*").alias("size"), F.min_by("sketch", "digest").alias("sketch")
    )
    spaces = sample_buckets.groupBy("space").agg(
        F.sum("size").alias("size"), F.collect_list("sketch").alias("sample")
    )
    return stage(
        spaces.filter(F.col("size") > 1).select(
            "space", "size", choose_depth("size", "sample").alias("depth")
        )
    )


def _compute_sketches(batches: Batches, settings: CollisionSettings) -> Batches:
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"]).to_numpy()
        for length in np.unique(lengths):
            for chunk in _slice_batch(
                batch.filter(lengths == length), VECTORS_PER_CHUNK
            ):
                sketch_matrix = settings.sketch(_to_scaled_vectors(chunk["embedding"]))
                sketches = to_binary_array(
                    sketch_matrix.ravel(),
                    settings.projections * np.arange(len(chunk) + 1),
                )
                yield chunk.drop_columns("embedding").append_column(
                    "sketch", sketches.cast(pa.binary())
                )


def _route_to_buckets(batches: Batches, settings: CollisionSettings) -> Batches:
    """Emit each sketch once per bucket containing one of its cells. The target bucket size is about half a block."""
    for batch in batches:
        depths = batch["depth"].to_numpy()
        for depth in np.unique(depths).tolist():
            sweeps = Sweeps.of_depth(depth, settings)
            for chunk in _slice_batch(
                batch.filter(depths == depth), max(1, VALUES_PER_CHUNK // len(sweeps))
            ):
                n_blocks = chunk["size"].to_numpy()[:, None] / settings.block_size
                n_buckets = np.where(
                    n_blocks > SHARED_BLOCKS, 2 * n_blocks * len(sweeps), 1
                ).astype(np.int64)
                row_indices, sweep_indices = np.indices(
                    (len(chunk), len(sweeps)), sparse=True
                )
                buckets = (
                    sweeps.cells(
                        _to_sketch_matrix(chunk["sketch"]), row_indices, sweep_indices
                    )
                    % n_buckets
                )
                order = np.argsort(buckets, axis=1, kind="stable")
                buckets = np.take_along_axis(buckets, order, axis=1).ravel()
                row_indices = np.repeat(row_indices, len(sweeps))
                offsets = run_offsets(row_indices, buckets)
                routed = chunk.take(row_indices[offsets[:-1]]).append_column(
                    "bucket", pa.array(buckets[offsets[:-1]])
                )
                yield routed.append_column(
                    "sweeps", to_list_array(order.astype(np.int32).ravel(), offsets)
                )


class _Tile:
    """A tile exploded into (row, sweep) entries, stored in the parallel arrays ``rows`` and ``sweeps``."""

    def __init__(self, table: pa.Table, settings: CollisionSettings):
        self._table = table
        self._plan = Sweeps.of_depth(table["depth"][0].as_py(), settings)
        self.rows = offsets_to_parent_indices(
            lengths_to_offsets(pc.list_value_length(table["sweeps"]).to_numpy())
        )
        self.sweeps = flat(table["sweeps"])

    def candidates(self) -> Iterator[IndexPairs]:
        """Return the candidate pairs of entries to verify in this tile."""
        sides = self._table["side"].to_numpy()[self.rows]
        return self._plan.candidates(
            _to_sketch_matrix(self._table["sketch"]), self.rows, self.sweeps, sides
        )


def _prune_tile(table: pa.Table, settings: CollisionSettings) -> pa.Table:
    """Drop the entries that are not part of any candidate pair. The pruned tile yields the same candidates."""
    tile = _Tile(table, settings)
    is_candidate = np.zeros(len(tile.rows), bool)
    for left, right in tile.candidates():
        is_candidate[left] = is_candidate[right] = True
    rows, counts = np.unique(tile.rows[is_candidate], return_counts=True)
    sweeps = to_list_array(tile.sweeps[is_candidate], lengths_to_offsets(counts))
    return table.drop_columns("sweeps").take(rows).append_column("sweeps", sweeps)


def _link_tile(table: pa.Table, settings: CollisionSettings) -> pa.Table:
    """Return each linked vector's link count and the smallest node in its connected component within the tile."""
    table = table.sort_by("node")
    tile = _Tile(table, settings)
    vectors = _to_scaled_vectors(table["embedding"])
    nodes = table["node"].to_numpy()
    copy_counts = table["copies"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    degrees = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for entry_pairs in tile.candidates():
        left, right = (tile.rows[side] for side in entry_pairs)
        is_similar = (
            _dot_products(vectors, left, right) / (norms[left] * norms[right])
            >= settings.min_cosine
        )
        left, right = left[is_similar], right[is_similar]
        np.add.at(degrees, left, copy_counts[right])
        np.add.at(degrees, right, copy_counts[left])
        roots = local_connected_components(len(nodes), roots[left], roots[right])[roots]
    return pa.table(
        {
            "digest": table["digest"],
            "node": nodes,
            "other": nodes[roots],
            "links": degrees,
        }
    ).filter(degrees > 0)


def _dot_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    n_chunks = 1 + len(left) * vectors.shape[1] // VALUES_PER_CHUNK
    chunks = zip(np.array_split(left, n_chunks), np.array_split(right, n_chunks))
    return np.concatenate(
        [
            np.einsum("ij,ij->i", vectors[left_idx], vectors[right_idx])
            for left_idx, right_idx in chunks
        ]
    )


def _to_scaled_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to float64, scaled losslessly by powers of two so that squaring cannot overflow."""
    vectors = flat(column).astype(np.float64).reshape(len(column), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _to_sketch_matrix(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return get_bytes_and_offsets(sketches)[0].reshape(len(sketches), -1)


def _slice_batch(batch: pa.RecordBatch, size: int) -> Batches:
    return (batch.slice(offset, size) for offset in range(0, len(batch), size))
