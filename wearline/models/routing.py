"""Arrow UDF scoring for ensembles that are too large for a single JVM expression."""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator, Sequence
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from wearline.models.trees import Ensemble, Leaf, PathStep

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ensemble_score(ensemble: Ensemble) -> Column:
    """Sum the values of the leaves that each row reaches.

    Missing values must be null. Each split is evaluated only on the rows that reach it.
    """
    features = sorted(ensemble.features)

    def encode_step(step: PathStep) -> tuple[int, float, bool, bool]:
        return (
            features.index(step.split.feature),
            step.split.threshold,
            step.split.missing_goes_left,
            step.goes_left,
        )

    leaf_paths = [
        (leaf.value, prefix_len, list(map(encode_step, leaf.path[prefix_len:])))
        for tree in ensemble.trees
        for leaf, prefix_len in with_common_prefix_lengths(tree)
    ]

    @F.arrow_udf("double")
    def score(*columns: pa.Array) -> pa.Array:
        values = [column.to_numpy(zero_copy_only=False) for column in columns]
        scores = np.zeros(len(values[0]))
        rows_by_depth = [np.arange(len(scores))]
        for leaf_value, prefix_len, steps in leaf_paths:
            del rows_by_depth[prefix_len + 1 :]
            for feature, threshold, missing_left, is_left in steps:
                rows = rows_by_depth[-1]
                rows_by_depth.append(
                    rows[
                        goes_left(values[feature][rows], threshold, missing_left)
                        == is_left
                    ]
                )
            scores[rows_by_depth[-1]] += leaf_value
        return pa.array(scores)

    return score(*[F.col(name).cast("double") for name in features])


def goes_left(values: np.ndarray, threshold: float, missing_left: bool) -> np.ndarray:
    """Return a boolean mask of the values that take a split's left branch. Missing values are NaN."""
    return ~(values > threshold) if missing_left else values <= threshold


def with_common_prefix_lengths(leaves: Sequence[Leaf]) -> Iterator[tuple[Leaf, int]]:
    """Yield the leaves in depth-first order, each with the length of the path prefix shared with the previous leaf."""
    previous_path = ()
    for leaf in sorted(leaves, key=lambda leaf: leaf.path):
        yield leaf, len(
            list(
                itertools.takewhile(
                    lambda pair: pair[0] == pair[1], zip(leaf.path, previous_path)
                )
            )
        )
        previous_path = leaf.path
