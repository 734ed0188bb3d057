"""Learning curve of a boosted model: error as a function of the number of trees.

The first trees of an ensemble are identical to the ensemble that a shorter fit would produce. A single pass over the
readings can therefore score every size up to the full model, without refitting to tune the number of trees.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.functions.numeric import round_for_comparison
from wearline.models.routing import ensemble_score
from wearline.models.trees import MAX_EXPRESSION_LEAVES, Ensemble, read_ensembles
from wearline.operators.cleaning import nullify_non_finite

_CURVE_POINT_SCHEMA = "struct<trees: int, n_rows: long, mae: double, rmse: double>"


def learning_curve(
    readings: DataFrame, leaves: DataFrame, by: Sequence[str] = (), points: int = 20
) -> DataFrame:
    """Compute the errors of the RUL model in ``leaves``, truncated after tree number ``trees``, per ``by`` group.

    The curve covers the initial prediction and up to ``points`` evenly spaced sizes, ending with the full model.
    ``is_best`` flags the smallest size with the lowest ``mae`` in each group. Readings without a RUL label are
    excluded, and a model without leaves yields an empty curve.
    """
    stages = _split_into_stages(leaves, points)
    is_large = (
        sum(len(tree) for stage in stages.values() for tree in stage.trees)
        > MAX_EXPRESSION_LEAVES
    )
    scores = [
        ensemble_score(x) if is_large and x.features else x.score()
        for x in stages.values()
    ]
    stage_cols = [f"_trees{trees}" for trees in stages]
    scored = nullify_non_finite(readings.filter(F.isnotnull(S.RUL))).withColumns(
        dict(zip(stage_cols, scores))
    )
    predictions = itertools.accumulate(map(F.col, stage_cols))
    errors = scored.select(
        *by,
        *[
            (pred - F.col(S.RUL)).alias(name)
            for name, pred in zip(stage_cols, predictions)
        ],
    )

    def aggregate_errors(trees: int, error: Column) -> Column:
        n_rows = F.count("*")
        mae, mse = (
            F.try_divide(F.sum(loss), n_rows) for loss in (F.abs(error), error * error)
        )
        return F.struct(F.lit(trees), n_rows, mae, F.sqrt(mse)).cast(
            _CURVE_POINT_SCHEMA
        )

    # Keep one column per size until after the aggregation, so each reading is grouped once rather than once per size.
    metrics = F.array(*map(aggregate_errors, stages, map(F.col, stage_cols))).cast(
        f"array<{_CURVE_POINT_SCHEMA}>"
    )
    curve = (
        errors.groupBy(*by)
        .agg(metrics.alias("sizes"))
        .select(*by, F.inline("sizes"))
        .filter("n_rows > 0")
    )
    return curve.withColumn(
        "is_best",
        F.rank().over(
            Window.partitionBy(*by).orderBy(round_for_comparison("mae"), "trees")
        )
        == 1,
    )


def _split_into_stages(leaves: DataFrame, points: int) -> dict[int, Ensemble]:
    """Split the RUL model into stages of consecutive trees, keyed by each stage's last tree number."""
    # Load each tree as a separate class to preserve its tree number.
    by_tree_no = read_ensembles(leaves.withColumn("class_id", F.col("tree_no")), "rul")
    max_tree_no = max([1, *by_tree_no])
    stages = [
        list(stage)
        for _, stage in itertools.groupby(
            sorted(by_tree_no), lambda n: math.ceil(points * n / max_tree_no)
        )
    ]
    return {
        stage[-1]: Ensemble(
            [tree for tree_no in stage for tree in by_tree_no[tree_no].trees]
        )
        for stage in stages
    }
