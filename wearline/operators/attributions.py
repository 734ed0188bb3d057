"""Summarise feature attributions, which have one row per reading, class and feature with its contribution ``phi``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.functions.numeric import (
    TOLERANCE,
    finite_or_null,
    is_finite,
    round_for_comparison,
)
from wearline.operators.cleaning import deduplicate
from wearline.operators.joins import broadcast_if_small
from wearline.sources.folders import materialize

FEATURE = ("feature_pos", "feature")


def clean_attributions(attribution_log: DataFrame) -> DataFrame:
    """Deduplicate logged attributions, dropping rows whose contribution is null or non-finite."""
    deduplicated = deduplicate(
        attribution_log.filter(is_finite("phi")), S.ATTRIBUTION_KEY
    )
    return deduplicated.withColumn("feature_value", finite_or_null("feature_value"))


def feature_importance(
    attributions: DataFrame, group_cols: Sequence[str] = ("model_name",)
) -> DataFrame:
    """Compute each feature's mean absolute contribution across readings and classes, including zeros."""
    return attributions.groupBy(*group_cols, *FEATURE).agg(
        F.avg(F.abs("phi")).alias("importance"), F.count("*").alias("n_values")
    )


def driver_rank(partition_cols: Sequence[str] = ()) -> Column:
    """Rank features by descending ``importance`` within each group, breaking ties by feature position."""
    return F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(
            round_for_comparison("importance").desc(), *FEATURE
        )
    )


def top_drivers(attributions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most important features of each model."""
    return (
        feature_importance(attributions)
        .select(
            "model_name",
            driver_rank(["model_name"]).alias("driver_rank"),
            *FEATURE,
            "importance",
            "n_values",
        )
        .filter(F.col("driver_rank") <= top_n)
    )


def attribution_summary(attributions: DataFrame, top_n: int = 12) -> DataFrame:
    """Return all attributions for each model's ``top_n`` features, with the feature rank, for a summary plot."""
    top_features = materialize(
        top_drivers(attributions, top_n).select("model_name", *FEATURE, "driver_rank")
    )
    summary = attributions.join(
        broadcast_if_small(top_features), ["model_name", *FEATURE]
    )
    return summary.select(*attributions.columns, "driver_rank")


def root_causes(attributions: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` features per unit with the most negative mean contribution to predicted remaining life."""
    rank_window = Window.partitionBy(S.UNIT).orderBy(
        round_for_comparison("mean_phi"), *FEATURE
    )
    return (
        attributions.filter(F.col("model_name") == "rul")
        .groupBy(S.UNIT, *FEATURE)
        .agg(
            F.count("*").alias("n_values"),
            F.avg("phi").alias("mean_phi"),
            F.avg("feature_value").alias("mean_feature_value"),
        )
        .filter(F.col("mean_phi") < -TOLERANCE)
        .withColumn("cause_rank", F.row_number().over(rank_window))
        .filter(F.col("cause_rank") <= top_n)
        .select(
            S.UNIT, "cause_rank", *FEATURE, "n_values", "mean_phi", "mean_feature_value"
        )
    )
