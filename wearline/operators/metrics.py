"""Evaluation metrics for regression and classification models.

The functions take one row per scored reading, with ``actual`` and ``predicted``, and group their results by the
``by`` columns. Pass logs that may contain duplicates or missing values through :func:`clean_predictions` first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.functions.numeric import TOLERANCE, bin_start, is_finite
from wearline.operators.cleaning import deduplicate

CLASS_SCORES = ("precision", "recall", "f1")


def clean_predictions(prediction_log: DataFrame) -> DataFrame:
    """Drop rows with a null or non-finite ``actual`` or ``predicted``, then deduplicate. Supports streaming input."""
    is_valid = (
        is_finite
        if prediction_log.schema["actual"].dataType == S.DOUBLE
        else F.isnotnull
    )
    return deduplicate(
        prediction_log.filter(is_valid("actual") & is_valid("predicted")),
        S.PREDICTION_KEY,
    )


def prediction_error() -> Column:
    """Return predicted minus actual life, which is positive when the model overestimates."""
    return F.col("predicted") - F.col("actual")


def error_metric_aggs() -> list[Column]:
    """Return the unrounded ``bias``, ``mae`` and ``rmse`` aggregates."""
    error = prediction_error()
    return [
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    ]


def regression_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute MAE and RMSE to 2 decimal places and R2 to 4. R2 is null if the actual values are all equal."""
    error = prediction_error()
    unexplained_fraction = F.try_divide(F.avg(error * error), F.var_pop("actual"))
    r2 = F.when(F.min("actual") < F.max("actual"), 1 - unexplained_fraction)
    metrics = predictions.groupBy(*by).agg(
        F.count("*").alias("n_rows"), *error_metric_aggs(), r2.alias("r2")
    )
    rounded = [
        F.bround(name, decimals).alias(name)
        for name, decimals in (("mae", 2), ("rmse", 2), ("r2", 4))
    ]
    return metrics.select(*by, "n_rows", *rounded)


def parity_bins(
    predictions: DataFrame, by: Sequence[str] = (), width: int = 10
) -> DataFrame:
    """Summarise predicted against actual life, binned by actual life, for a parity plot."""
    return predictions.groupBy(*by, bin_start("actual", width).alias("bin_start")).agg(
        F.count("*").alias("n_rows"),
        F.avg("actual").alias("mean_actual"),
        F.avg("predicted").alias("mean_predicted"),
        F.min("predicted").alias("min_predicted"),
        F.max("predicted").alias("max_predicted"),
        F.avg(F.abs(prediction_error())).alias("mae"),
    )


def approx_error_bands(
    predictions: DataFrame,
    by: Sequence[str] = (),
    width: int = 10,
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate the p5, p50 and p95 of actual life per bin of predicted life, within 1/accuracy in rank."""
    percents = (5, 50, 95)
    bins = predictions.groupBy(
        *by, bin_start("predicted", width).alias("bin_start")
    ).agg(
        F.count("*").alias("n_rows"),
        F.percentile_approx(
            "actual", [percent / 100 for percent in percents], accuracy
        ).alias("band"),
    )
    percentile_cols = {
        f"actual_p{percent:02}": F.col("band")[i] for i, percent in enumerate(percents)
    }
    return bins.withColumns(percentile_cols).drop("band")


def error_slices(predictions: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Compute unrounded error metrics per slice, with the fraction of readings whose life was overestimated."""
    return predictions.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(S.UNIT).alias("n_units"),
        *error_metric_aggs(),
        F.avg((prediction_error() > TOLERANCE).cast("double")).alias(
            "optimistic_share"
        ),
    )


def compare_versions(predictions: DataFrame) -> DataFrame:
    """Compare each pair of model versions by MAE on the readings both scored, counting the units where each is better.

    A reading has one row per version, so the self-join fan-out is bounded by the number of version pairs.
    """

    def select_abs_errors(suffix: str) -> DataFrame:
        version = F.col(S.VERSION)
        error = F.abs(prediction_error())
        return predictions.select(
            *S.READING_KEY,
            version.alias(f"version_{suffix}"),
            error.alias(f"error_{suffix}"),
        )

    per_unit = (
        select_abs_errors("a")
        .join(select_abs_errors("b"), list(S.READING_KEY))
        .filter(F.col("version_a") < F.col("version_b"))
        .groupBy("version_a", "version_b", S.UNIT)
        .agg(
            F.count("*").alias("n"),
            F.sum("error_a").alias("sum_a"),
            F.sum("error_b").alias("sum_b"),
        )
    )
    mae_diff = (F.col("sum_b") - F.col("sum_a")) / F.col("n")
    return per_unit.groupBy("version_a", "version_b").agg(
        F.sum("n").alias("n_rows"),
        F.count("*").alias("n_units"),
        (F.sum("sum_a") / F.sum("n")).alias("mae_a"),
        (F.sum("sum_b") / F.sum("n")).alias("mae_b"),
        F.count_if(mae_diff > TOLERANCE).alias("units_a_better"),
        F.count_if(mae_diff < -TOLERANCE).alias("units_b_better"),
        F.count_if(F.abs(mae_diff) <= TOLERANCE).alias("units_tied"),
    )


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count readings per actual and predicted label, filling missing combinations with 0."""
    counts = _confusion_counts(predictions, by)
    labels = (
        counts.select(*by, F.explode(F.array("actual", "predicted")).alias("label"))
        .groupBy(*by)
        .agg(F.collect_set("label").alias("labels"))
    )
    grid = labels.withColumn("actual", F.explode("labels")).withColumn(
        "predicted", F.explode("labels")
    )
    return (
        grid.drop("labels")
        .join(counts, [*by, "actual", "predicted"], "left")
        .fillna({"n_rows": 0})
    )


def class_scores(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1, support and true positives (``hits``) per label. Division by zero gives 0."""
    n = F.col("n_rows")
    is_actual = F.col("label") == F.col("actual")
    is_predicted = F.col("label") == F.col("predicted")
    support, predicted_positives, true_positives = (
        F.sum(F.when(condition, n).otherwise(0))
        for condition in (is_actual, is_predicted, is_actual & is_predicted)
    )
    return (
        _confusion_counts(predictions, by)
        .withColumn(
            "label", F.explode(F.array_distinct(F.array("actual", "predicted")))
        )
        .groupBy(*by, "label")
        .agg(
            F.zeroifnull(F.try_divide(true_positives, predicted_positives)).alias(
                "precision"
            ),
            F.zeroifnull(F.try_divide(true_positives, support)).alias("recall"),
            (2 * true_positives / (support + predicted_positives)).alias("f1"),
            support.alias("support"),
            true_positives.alias("hits"),
        )
    )


def class_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return :func:`class_scores` as rows of kind 'class', plus their 'macro' and 'weighted' averages."""
    weights = F.create_map(
        F.lit("class"),
        F.lit(1),
        F.lit("macro"),
        F.lit(1),
        F.lit("weighted"),
        F.col("support"),
    )
    weight = F.col("weight")
    return (
        class_scores(predictions, by)
        .select("*", F.explode(weights).alias("row_kind", "weight"))
        .groupBy(
            *by,
            "row_kind",
            F.when(F.col("row_kind") == "class", F.col("label")).alias("label"),
        )
        .agg(
            *[
                (F.sum(weight * F.col(score)) / F.sum(weight)).alias(score)
                for score in CLASS_SCORES
            ],
            F.sum("support").alias("support"),
        )
    )


def classification_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy and macro F1, both to 4 decimal places."""
    return (
        class_scores(predictions, by)
        .groupBy(*by)
        .agg(
            F.zeroifnull(F.sum("support")).alias("n_rows"),
            F.bround(F.sum("hits") / F.sum("support"), 4).alias("accuracy"),
            F.bround(F.avg("f1"), 4).alias("macro_f1"),
        )
    )


def probability_metrics(state_probs: DataFrame, min_prob: float = 1e-15) -> DataFrame:
    """Compute ``log_loss`` and ``brier_score`` from one ``probability`` per labelled reading and ``state``.

    Each reading has exactly one ``is_predicted`` row, so readings can be counted without a group-by. If the ``actual``
    state has no row or zero probability, ``min_prob`` is used instead so that the log loss stays finite.
    """
    is_actual = F.col("state") == F.col("actual")
    prob = F.col("probability")
    n_readings = F.count_if("is_predicted")
    n_missing_actual = n_readings - F.count_if(is_actual)
    log_loss_sum = F.sum(
        F.when(is_actual, -F.log(F.greatest(prob, F.lit(min_prob)))).otherwise(0.0)
    )
    squared_error_sum = F.sum(F.pow(prob - is_actual.cast("double"), 2))
    return state_probs.agg(
        F.try_divide(
            log_loss_sum - n_missing_actual * F.log(F.lit(min_prob)), n_readings
        ).alias("log_loss"),
        F.try_divide(squared_error_sum + n_missing_actual, n_readings).alias(
            "brier_score"
        ),
    )


def _confusion_counts(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    return predictions.groupBy(*by, "actual", "predicted").agg(
        F.count("*").alias("n_rows")
    )
