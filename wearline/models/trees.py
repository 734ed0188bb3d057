"""Tree ensembles represented as lists of leaves (the format suppliers deliver), and column expressions to score them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from math import prod
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.models.routing import ensemble_score
from wearline.settings import MAX_LEAVES

# Above this many leaves, planning and compiling a Spark expression takes longer than scoring the rows with NumPy.
MAX_EXPRESSION_LEAVES = 2_000

# Whole-stage codegen would put the entire ensemble into one method, too large for the JVM to JIT-compile.
# Spark disables it for projections that contain a lambda, and splits the generated code into small methods instead.
ZERO_WITH_LAMBDA = "aggregate(array(0D), 0D, (total, term) -> total)"


class Split(NamedTuple):
    """A split condition: values less than or equal to the threshold go left."""

    feature: str
    threshold: float
    missing_goes_left: bool


class PathStep(NamedTuple):
    """One branch of a split, with the fraction of the node's training rows that took it."""

    split: Split
    goes_left: bool
    row_share: float


class Leaf(NamedTuple):
    """A leaf, whose value is added to the score of each row that satisfies every step of its path."""

    value: float
    path: tuple[PathStep, ...]


@dataclass(frozen=True)
class Ensemble:
    """An additive tree ensemble: a row's score is the sum of the leaf values it reaches."""

    trees: Sequence[Sequence[Leaf]] = ()

    @property
    def features(self) -> set[str]:
        """The feature columns used by at least one split."""
        return {
            step.split.feature
            for tree in self.trees
            for leaf in tree
            for step in leaf.path
        }

    @property
    def base_value(self) -> float:
        """The mean score of the training rows, i.e. the expected score when no features are known."""
        weighted_values = (
            leaf.value * prod(step.row_share for step in leaf.path)
            for tree in self.trees
            for leaf in tree
        )
        return float(sum(weighted_values))

    def reach(self, feature: str) -> float:
        """Return an upper bound on how much ``feature`` can change a score, and thus on its absolute Shapley values."""
        relevant_trees = [
            tree for tree in self.trees if feature in Ensemble([tree]).features
        ]
        return sum(
            max(values) - min(values)
            for values in (
                [0.0, *(leaf.value for leaf in tree)] for tree in relevant_trees
            )
        )

    def score(self) -> Column:
        """Return the score column, as a single JVM expression for small ensembles. Missing values must be null."""
        if self.features and sum(map(len, self.trees)) > MAX_EXPRESSION_LEAVES:
            return ensemble_score(self)
        return F.expr(_sum_sql([ZERO_WITH_LAMBDA, *map(_tree_sql, self.trees)]))


def read_ensembles(leaves: DataFrame, model_name: str) -> dict[int, Ensemble]:
    """Load one model from a ``model_leaves`` table, as an ensemble per class."""
    limit = MAX_LEAVES.of(leaves.sparkSession)
    rows = leaves.filter(F.col("model_name") == model_name).take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"Model {model_name!r} has more than {limit} leaves; raise {MAX_LEAVES.key} to load it"
        )
    trees_by_class: dict[int, dict[int, list[Leaf]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for row in sorted(rows, key=lambda row: row.leaf_id):
        path = tuple(
            PathStep(
                Split(step.feature, step.threshold, step.takes_missing == step.is_left),
                step.is_left,
                step.row_share,
            )
            for step in row.splits
        )
        trees_by_class[row.class_id][row.tree_no].append(Leaf(row.leaf_value, path))
    return {
        class_id: Ensemble(list(trees.values()))
        for class_id, trees in trees_by_class.items()
    }


def _tree_sql(leaves: Sequence[Leaf]) -> str:
    """Build nested SQL conditionals that sum the reached leaves. Leaves with the same first split share a condition."""
    terms = [f"{leaf.value!r}D" for leaf in leaves if not leaf.path]
    branches: dict[Split, dict[bool, list[Leaf]]] = defaultdict(
        lambda: {True: [], False: []}
    )
    for leaf in leaves:
        if leaf.path:
            branches[leaf.path[0].split][leaf.path[0].goes_left].append(
                Leaf(leaf.value, leaf.path[1:])
            )
    for (feature, threshold, missing_goes_left), subtrees in branches.items():
        left = _tree_sql(subtrees[True])
        right = _tree_sql(subtrees[False])
        column = "`" + feature.replace("`", "``") + "`"
        # A comparison with null is never true, so missing values take the else branch.
        if missing_goes_left:
            terms.append(f"if({column} > {threshold!r}D, {right}, {left})")
        else:
            terms.append(f"if({column} <= {threshold!r}D, {left}, {right})")
    return _sum_sql(terms or ["0D"])


def _sum_sql(terms: Sequence[str]) -> str:
    """Build a balanced SQL sum, so the expression tree stays shallow even with hundreds of terms."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({_sum_sql(terms[:middle])} + {_sum_sql(terms[middle:])})"
