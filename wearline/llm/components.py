"""Distributed connected components over an edge list, without collecting a whole component in a single task.

Nodes are hash-partitioned into shards. In each iteration a shard merges all edges incident to its nodes and replaces
them with two-level trees: each node points to the smallest connected node in its own shard, and only that node points
to the component's root. This limits skew, as the root of a large component gets one edge per shard instead of one per
member. Iteration stops when no shard changes. See Kim, Han and Park, "UniCon: a unified star-operation" (2022).
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.arrays import mix64
from wearline.llm.runtime import Batches, map_batches, map_groups, shard_count, stage

LINKS_PER_SHARD = 500_000
_FOREST_SCHEMA = "node long, parent long, root long, node_shard long, parent_shard long"


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of an undirected edge list (``node``, ``other``) with the smallest node id in its component.

    Returns the columns ``node`` and ``component``. ``links`` is read twice, so it should be materialised.
    """
    shards = shard_count(links.count(), LINKS_PER_SHARD)
    forest = map_batches(
        links.select("node", "other"),
        partial(_merge_batches, shards=shards),
        _FOREST_SCHEMA,
    )
    while True:
        endpoint_shard = F.explode(
            F.array_distinct(F.array("node_shard", "parent_shard"))
        )
        edges = forest.filter(F.col("node") != F.col("parent")).select(
            "node", "parent", endpoint_shard.alias("shard")
        )
        merge = partial(_merge_shard, shards=shards)
        forest = stage(
            map_groups(
                edges,
                "shard",
                merge,
                f"{_FOREST_SCHEMA}, at_home boolean, changed boolean",
            )
        )
        if not forest.agg(F.max("changed")).first()[0]:
            return forest.filter("at_home").select(
                "node", F.col("root").alias("component")
            )


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node ``0 .. num_nodes - 1`` of an in-memory graph with the smallest node id in its component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def _merge_batches(batches: Batches, shards: int) -> Batches:
    for batch in batches:
        yield pa.record_batch(
            _build_two_level_trees(
                batch["node"].to_numpy(), batch["other"].to_numpy(), shards
            )
        )


def _merge_shard(links: pa.Table, shards: int) -> pa.Table:
    nodes = links["node"].to_numpy()
    parents = links["parent"].to_numpy()
    forest = _build_two_level_trees(nodes, parents, shards)
    node_indices = np.searchsorted(forest["node"], nodes)
    changed = np.zeros(len(forest["node"]), bool)
    changed[node_indices[forest["parent"][node_indices] != parents]] = True
    return pa.table(
        {
            **forest,
            "at_home": forest["node_shard"] == links["shard"][0].as_py(),
            "changed": changed,
        }
    )


def _build_two_level_trees(
    left: np.ndarray, right: np.ndarray, shards: int
) -> dict[str, np.ndarray]:
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = local_connected_components(
        len(nodes), node_indices[: len(left)], node_indices[len(left) :]
    )
    shard_ids = (mix64(nodes.view(np.uint64)) % np.uint64(shards)).astype(np.int64)
    _, local_roots, group_ids = np.unique(
        roots * shards + shard_ids, return_index=True, return_inverse=True
    )
    parents = local_roots[group_ids]
    parents[local_roots] = roots[local_roots]
    return {
        "node": nodes,
        "parent": nodes[parents],
        "root": nodes[roots],
        "node_shard": shard_ids,
        "parent_shard": shard_ids[parents],
    }
