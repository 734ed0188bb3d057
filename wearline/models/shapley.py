"""Exact Shapley values for tree ensembles, computed on Arrow batches.

Uses the path-dependent TreeSHAP value function (Lundberg, Erion and Lee, 2018): a split on a feature outside the
coalition sends the row down both branches, weighted by their fractions of the training rows. A leaf's contribution is
then a product with one factor per feature. The Shapley value of such a game is the integral of a polynomial
(Owen, 1972), which Gauss-Legendre quadrature evaluates exactly with a few points.

A leaf's contribution depends only on a row's *pattern*: a bitmask of the features whose conditions on the leaf's path
the row fails. Values are therefore computed per pattern and looked up per row (as in Yang, 2021). Small trees use a
single lookup table covering every combination of split outcomes.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from wearline.models.routing import goes_left, with_common_prefix_lengths

if TYPE_CHECKING:
    from wearline.models.trees import Ensemble, Leaf, Split

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_TABULATED_SPLITS = 8

# Per-task cache limit for one ensemble's lookup tables. Tables that do not fit are recomputed for each batch.
TABLE_BYTES = 64 << 20


def shapley_values(ensemble: Ensemble, features: Sequence[str]) -> Column:
    """Return an array column with the Shapley value of each of ``features``. Missing values must be null.

    The Shapley values plus the ensemble's base value sum to its score.
    """
    explainer = ShapleyExplainer(ensemble, features)

    @F.arrow_udf("array<double>")
    def explain(*columns: pa.Array) -> pa.Array:
        phi = explainer.explain(
            [column.to_numpy(zero_copy_only=False) for column in columns]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, phi.size + 1, len(columns), dtype=np.int32), phi.ravel()
        )

    return explain(*[F.col(name).cast("double") for name in features])


class ShapleyExplainer:
    """Computes one ensemble's Shapley values for batches of rows. Lookup tables are built lazily in each task."""

    def __init__(
        self,
        ensemble: Ensemble,
        features: Sequence[str],
        table_bytes: int = TABLE_BYTES,
    ):
        self._trees = [
            _TreeExplainer(tree, list(features))
            for tree in ensemble.trees
            if any(leaf.path for leaf in tree)
        ]
        self._n_features = len(features)
        self._room = table_bytes
        self._tables = {}
        self._quadratures = {}

    @property
    def kept_bytes(self) -> int:
        """The total size in bytes of the lookup tables cached between batches."""
        return sum(table.nbytes for table in self._tables.values())

    def explain(self, values: Sequence[np.ndarray]) -> np.ndarray:
        """Return Shapley values of shape (rows, features), given one array per feature. Missing values are NaN."""
        by_row = np.zeros((len(values[0]), self._n_features))
        by_feature = np.zeros(by_row.shape[::-1])
        for tree in self._trees:
            left_masks = [
                goes_left(values[feature], *condition)
                for feature, *condition in tree.splits
            ]
            if len(left_masks) > MAX_TABULATED_SPLITS:
                self._add_leaves(tree, left_masks, by_feature)
            else:
                codes = sum(
                    mask.view(np.uint8) << bit for bit, mask in enumerate(left_masks)
                )
                by_row += self._tree_table(tree).take(codes, axis=0)
        return by_row + by_feature.T

    def _tree_table(self, tree: _TreeExplainer) -> np.ndarray:
        """Return a small tree's Shapley values for every combination of split outcomes."""
        if tree in self._tables:
            return self._tables[tree]
        codes = np.arange(1 << len(tree.splits))
        table = np.zeros((self._n_features, len(codes)))
        self._add_leaves(
            tree, [codes >> bit & 1 == 1 for bit in range(len(tree.splits))], table
        )
        return self._keep(tree, np.ascontiguousarray(table.T))

    def _add_leaves(
        self, tree: _TreeExplainer, left_masks: Sequence[np.ndarray], phi: np.ndarray
    ) -> None:
        """Add each leaf's contributions to ``phi``. Adjacent leaves reuse the patterns of their common path prefix."""
        patterns_by_depth = [np.zeros(phi.shape[1], tree.pattern_type)]
        for leaf in tree.leaves:
            del patterns_by_depth[leaf.shared + 1 :]
            for split, is_left, bit in leaf.steps:
                patterns_by_depth.append(
                    patterns_by_depth[-1]
                    | (left_masks[split] != is_left) * tree.pattern_type(bit)
                )
            table, column_indices = self._leaf_table(leaf, patterns_by_depth[-1])
            for feature, values in zip(leaf.features, table):
                phi[feature] += values.take(column_indices)

    def _leaf_table(
        self, leaf: _LeafExplainer, patterns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a leaf's (feature, pattern) lookup table and the column index for each input row.

        A newly built table never has more columns than there are input rows.
        """
        if leaf in self._tables:
            return self._tables[leaf], patterns.astype(np.intp)
        if 1 << len(leaf.features) <= len(patterns):
            return self._keep(
                leaf, self._solve(leaf, np.arange(1 << len(leaf.features)))
            ), patterns.astype(np.intp)
        unique_patterns, column_indices = np.unique(patterns, return_inverse=True)
        return self._solve(leaf, unique_patterns.astype(np.int64)), column_indices

    def _solve(self, leaf: _LeafExplainer, patterns: np.ndarray) -> np.ndarray:
        n_features = len(leaf.features)
        if n_features not in self._quadratures:
            nodes, weights = np.polynomial.legendre.leggauss((n_features + 1) // 2)
            self._quadratures[n_features] = (nodes[:, None] + 1) / 2, weights / 2
        nodes, weights = self._quadratures[n_features]
        # Inside the coalition, a feature's factor is 1 if the row satisfies its splits and 0 otherwise.
        # Outside it, the factor is the product of those splits' training row fractions.
        absent_factors = np.array(leaf.shares)[:, None]
        deltas = (patterns >> np.arange(n_features)[:, None] & 1 == 0) - absent_factors
        factors = absent_factors[:, None] + nodes * deltas[:, None]
        prefix_prod = np.ones_like(factors)
        suffix_prod = np.ones_like(factors)
        for i in range(1, n_features):
            np.multiply(prefix_prod[i - 1], factors[i - 1], out=prefix_prod[i])
            np.multiply(suffix_prod[-i], factors[-i], out=suffix_prod[-i - 1])
        return leaf.value * deltas * (weights @ (prefix_prod * suffix_prod))

    def _keep(
        self, cache_key: _TreeExplainer | _LeafExplainer, table: np.ndarray
    ) -> np.ndarray:
        if table.nbytes <= self._room:
            self._tables[cache_key] = table
            self._room -= table.nbytes
        return table


class _TreeExplainer:
    """A single tree, with features and splits encoded as indices."""

    def __init__(self, leaves: Sequence[Leaf], features: list[str]):
        splits = dict.fromkeys(step.split for leaf in leaves for step in leaf.path)
        position = {split: i for i, split in enumerate(splits)}
        self.splits = [
            (features.index(name), threshold, missing_left)
            for name, threshold, missing_left in splits
        ]
        ordered_leaves = with_common_prefix_lengths(
            [leaf for leaf in leaves if leaf.path]
        )
        self.leaves = [
            _LeafExplainer(leaf, prefix_len, features, position)
            for leaf, prefix_len in ordered_leaves
        ]
        self.pattern_type = np.min_scalar_type(
            (1 << max(len(leaf.features) for leaf in self.leaves)) - 1
        ).type


class _LeafExplainer:
    """A single leaf. Pattern bits are assigned to its features in order of first appearance on its path."""

    def __init__(
        self,
        leaf: Leaf,
        prefix_len: int,
        features: list[str],
        position: dict[Split, int],
    ):
        shares: dict[str, float] = {}
        for step in leaf.path:
            shares[step.split.feature] = (
                shares.get(step.split.feature, 1.0) * step.row_share
            )
        bits = {name: 1 << i for i, name in enumerate(shares)}
        self.value, self.shared = leaf.value, prefix_len
        self.features = list(map(features.index, shares))
        self.shares = list(shares.values())
        self.steps = [
            (position[split], is_left, bits[split.feature])
            for split, is_left, _ in leaf.path[prefix_len:]
        ]
