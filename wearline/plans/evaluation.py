"""Evaluate the models deployed on the machines using their logged predictions and feature attributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline import schemas as S
from wearline.operators import attributions, metrics
from wearline.sources.readers import read_table

BY_VERSION = (S.VERSION,)


def rul_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and R2 of the remaining useful life (RUL) predictions for each model version."""
    return metrics.regression_metrics(
        _load_predictions(spark, data_dir, "rul_predictions"), BY_VERSION
    )


def rul_parity_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual RUL in ten-cycle bins, for a parity plot."""
    return metrics.parity_bins(
        _load_predictions(spark, data_dir, "rul_predictions"), BY_VERSION
    )


def rul_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model versions pairwise, overall and per unit, using only the readings that both versions scored."""
    return metrics.compare_versions(
        _load_predictions(spark, data_dir, "rul_predictions")
    )


def approx_rul_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 90% interval of actual RUL for each level of predicted RUL."""
    return metrics.approx_error_bands(
        _load_predictions(spark, data_dir, "rul_predictions"), BY_VERSION
    )


def state_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wear state confusion matrix for each model version, including zero-count cells."""
    return metrics.confusion_matrix(
        _load_predictions(spark, data_dir, "state_predictions"), BY_VERSION
    )


def state_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per wear state and model version, with macro and weighted averages."""
    return metrics.class_report(
        _load_predictions(spark, data_dir, "state_predictions"), BY_VERSION
    )


def state_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and macro F1 per wear state model version. Macro F1 gives the rare critical state equal weight."""
    return metrics.classification_metrics(
        _load_predictions(spark, data_dir, "state_predictions"), BY_VERSION
    )


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten features with the largest impact on each model's predictions."""
    return attributions.top_drivers(_load_attributions(spark, data_dir))


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value and contribution of each model's top twelve features per explained reading, for plotting."""
    return attributions.attribution_summary(_load_attributions(spark, data_dir))


def unit_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that reduced each unit's predicted RUL the most."""
    return attributions.root_causes(_load_attributions(spark, data_dir))


def _load_predictions(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return metrics.clean_predictions(read_table(spark, data_dir, table_name))


def _load_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return attributions.clean_attributions(read_table(spark, data_dir, "attributions"))
