"""Data profiling for the archive and the live feed: row counts, distributions, completeness and correlations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.functions.numeric import clip, finite_or_null
from wearline.operators.assembly import has_reading_key, label_completed_runs
from wearline.operators.cleaning import SENSOR_FLOORS, clean_readings, deduplicate
from wearline.operators.joins import FIRST_CYCLE, LAST_CYCLE, aggregate_by_unit
from wearline.operators.matrix import with_state_codes
from wearline.operators.quantiles import quantile, rank_values
from wearline.operators.segments import plan_unit_segments

# Quantile sketches have a relative rank error of at most 1/1000.
QUANTILE_ACCURACY = 1000

# Distinct-count sketches are exact up to 2^14 values, and have a standard error below 0.8% beyond that.
SKETCH_BITS = 14


def table_summary(
    df: DataFrame, table_name: str, added_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row with a table's row, unit and column counts. The column count includes ``added_cols``."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("n_rows"),
        F.count_distinct(S.UNIT).alias("n_units"),
        F.lit(len(df.columns) + len(added_cols)).alias("n_columns"),
        F.lit(",".join(added_cols)).alias("added_columns"),
    )


def state_counts(telemetry: DataFrame) -> DataFrame:
    """Return the training code, reading and unit counts, and share of readings per wear state, including null."""
    counts = (
        deduplicate(telemetry)
        .groupBy(S.STATE)
        .agg(F.count("*").alias("n_rows"), F.count_distinct(S.UNIT).alias("n_units"))
    )
    encoded_df = with_state_codes(counts)
    row_share = F.col("n_rows") / encoded_df.agg(F.sum("n_rows")).scalar()
    return encoded_df.select(
        S.STATE, "state_code", "n_rows", "n_units", row_share.alias("row_share")
    )


def signal_profile(
    telemetry: DataFrame,
    columns: Sequence[str] = (S.VIBRATION, S.TEMPERATURE, S.WEAR, S.RUL),
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each column."""
    numeric_df = clean_readings(
        telemetry.select(
            *S.READING_KEY, *[F.col(name).cast("double") for name in columns]
        )
    )
    stat_aggs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n_values"),
            F.avg(name).alias("mean_value"),
            F.stddev_samp(name).alias("std_value"),
            F.min(name).alias("min_value"),
        )
        for name in columns
    ]
    # Sensors have a finite resolution, so pre-aggregating by value leaves few rows to sort.
    value_counts = (
        numeric_df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    quartiles = (
        rank_values(value_counts, ["column_name"], "value", weight="count")
        .groupBy("column_name")
        .agg(
            *[
                quantile("value", percent / 100).alias(f"p{percent}")
                for percent in (25, 50, 75)
            ],
            F.max("value").alias("max_value"),
        )
    )
    stats_df = numeric_df.agg(F.array(*stat_aggs).alias("columns")).select(
        F.inline("columns")
    )
    return stats_df.join(quartiles, "column_name", "left")


def approx_signal_quantiles(
    telemetry: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles of each measurement per wear state using mergeable sketches."""
    probabilities = [percent / 100 for percent in percentiles]
    sketches = [
        F.struct(
            F.lit(sensor).alias("sensor"),
            F.count(sensor).alias("n_values"),
            F.percentile_approx(sensor, probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for sensor in S.MEASUREMENTS
    ]
    return (
        clean_readings(telemetry.filter(F.isnotnull(S.STATE)))
        .groupBy(S.STATE)
        .agg(F.array(*sketches).alias("sensors"))
        .select(S.STATE, F.inline("sensors"))
        .select("*", F.posexplode("estimates").alias("place", "estimate"))
        .withColumn("percentile", F.get(F.lit(list(percentiles)), "place"))
        .select(S.STATE, "sensor", "percentile", "n_values", "estimate")
    )


def unit_inventory(telemetry: DataFrame) -> DataFrame:
    """Summarize each unit's rows, cycles and gaps, and flag complete runs from cycle 1 to failure."""
    readings = telemetry.select(*S.READING_KEY, S.RUL)
    gaps_df = plan_unit_segments(readings).look_back(
        readings,
        1,
        lambda df, window: df.withColumn(
            "gap", F.col(S.CYCLE) - F.lag(S.CYCLE).over(window) - 1
        ),
    )
    unit_stats = aggregate_by_unit(
        gaps_df,
        n_cycles=F.count("*"),
        longest_gap=F.zeroifnull(F.max("gap")),
        ran_to_failure=F.max_by(S.RUL, S.CYCLE).eqNullSafe(0),
    )
    missing_cycles = F.col(LAST_CYCLE) - F.col(FIRST_CYCLE) - (F.col("n_cycles") - 1)
    return unit_stats.join(
        readings.groupBy(S.UNIT).agg(F.count("*").alias("n_rows")), S.UNIT
    ).select(
        S.UNIT,
        "n_rows",
        "n_cycles",
        FIRST_CYCLE,
        LAST_CYCLE,
        missing_cycles.alias("missing_cycles"),
        "longest_gap",
        "ran_to_failure",
        (
            F.col("ran_to_failure") & (F.col(FIRST_CYCLE) == 1) & (missing_cycles == 0)
        ).alias("is_whole"),
    )


def target_correlations(
    features: DataFrame, columns: Sequence[str] = S.MODEL_FEATURES
) -> DataFrame:
    """Compute the Pearson correlation of each feature column with remaining useful life and with wear."""
    long_df = features.select(
        F.col(S.RUL).cast("double"),
        F.col(S.WEAR).alias("wear"),
        F.posexplode(F.array(*columns)).alias("feature_pos", "value"),
    )
    corr_df = long_df.groupBy("feature_pos").agg(
        *_correlation_aggs("value", S.RUL), *_correlation_aggs("value", "wear")
    )
    feature_name = F.get(F.lit(list(columns)), "feature_pos")
    return corr_df.select(
        "feature_pos",
        feature_name.alias("feature"),
        "n_rul",
        "corr_rul",
        "n_wear",
        "corr_wear",
    )


def feed_quality(
    feed: DataFrame, late_after: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Count redelivered, superseded, late, incomplete and invalid messages per arrival date."""
    received_at = F.col("received_at")
    measured_at = F.col("measured_at")
    quality_flags = {
        "keyless": ~has_reading_key(),
        "late": received_at > measured_at + F.lit(late_after),
        "clock_ahead": measured_at > received_at,
        "incomplete": reduce(
            or_, [finite_or_null(name).isNull() for name in S.MEASUREMENTS]
        ),
        "below_floor": reduce(
            or_, [finite_or_null(name) < floor for name, floor in SENSOR_FLOORS.items()]
        ),
    }
    daily_counts = (
        feed.withColumns({"received_date": received_at.cast("date"), **quality_flags})
        .groupBy("message_id", "received_date", *quality_flags)
        .count()
        .groupBy("received_date")
        .agg(
            F.sum("count").alias("deliveries"),
            F.count("*").alias("messages"),
            *[F.count_if(name).alias(name) for name in quality_flags],
        )
    )
    # Each reading has one valid message, so all other keyed messages are superseded.
    valid_counts = (
        feed.filter(has_reading_key())
        .groupBy(*S.READING_KEY)
        .agg(F.max(received_at).cast("date").alias("received_date"))
        .groupBy("received_date")
        .agg(F.count("*").alias("valid"))
    )
    superseded = F.col("messages") - F.col("keyless") - F.zeroifnull("valid")
    return daily_counts.join(valid_counts, "received_date", "left").select(
        "received_date",
        "deliveries",
        "messages",
        "keyless",
        superseded.alias("superseded"),
        "late",
        "clock_ahead",
        "incomplete",
        "below_floor",
    )


def approx_active_units(
    feed: DataFrame, jobs: DataFrame, lines: DataFrame
) -> DataFrame:
    """Count deliveries and estimate distinct units and readings per plant and week, per plant, and overall.

    Messages are pre-aggregated into sketches per unit and week, so high-volume units do not skew the join, and all
    totals are unions of those sketches. A theta sketch keeps the smallest hashes, so neither message order nor
    redelivery changes an estimate.
    """
    weekly_sketches = (
        feed.filter(has_reading_key())
        .groupBy(
            S.UNIT,
            F.trunc(F.col("received_at").cast("date"), "week").alias("week_start"),
        )
        .agg(
            F.count("*").alias("deliveries"),
            F.theta_sketch_agg(F.xxhash64(*S.READING_KEY), SKETCH_BITS).alias(
                "readings"
            ),
        )
        .join(jobs.join(lines, "line_id").select(S.UNIT, "plant"), S.UNIT, "left")
        .groupBy("plant", "week_start")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.theta_sketch_agg(S.UNIT, SKETCH_BITS).alias("units"),
            F.theta_union_agg("readings", SKETCH_BITS).alias("readings"),
        )
    )
    grain = F.get(
        F.lit(["plant_week", "plant", "all"]),
        F.grouping("plant") + F.grouping("week_start"),
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(
            f"approx_{name}"
        )
        for name in ("units", "readings")
    ]
    return (
        weekly_sketches.rollup("plant", "week_start")
        .agg(grain.alias("grain"), F.sum("deliveries").alias("deliveries"), *estimates)
        .select(
            "grain",
            "plant",
            "week_start",
            "deliveries",
            "approx_units",
            "approx_readings",
        )
    )


def label_audit(telemetry: DataFrame) -> DataFrame:
    """Count, per unit, the stored labels that are inconsistent with its readings or with each other.

    Each ``rul`` label implies a lifetime of ``cycle + rul``. The unit's lifetime is the most frequent one that does
    not end before its last reading, with ties going to the shortest. Labels that imply any other lifetime are wrong.
    ``lost_tail`` counts the cycles of that lifetime after the last reading; these do not make a label wrong.
    """
    relabelled_df = label_completed_runs(
        telemetry.withColumnsRenamed({S.RUL: "stored_rul", S.STATE: "stored_state"})
    )
    state_errors = {
        "wrong_state": F.col("stored_state") != F.col(S.STATE),
        "missing_state": F.isnull("stored_state") & F.isnotnull(S.STATE),
        "unfounded_state": F.isnotnull("stored_state") & F.isnull(S.STATE),
    }
    lifetime_counts = relabelled_df.groupBy(
        S.UNIT, F.try_subtract("stored_rul", S.RUL).alias("tail")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count("stored_rul").alias("n_labels"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in state_errors.items()
        ],
    )
    modal_lifetime = F.max(
        F.when(
            F.col("tail") >= 0,
            F.struct("n_labels", (-F.col("tail")).alias("shortness")),
        )
    )
    return lifetime_counts.groupBy(S.UNIT).agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum("n_labels") - F.zeroifnull(modal_lifetime["n_labels"])).alias(
            "wrong_rul"
        ),
        *[F.sum(name).alias(name) for name in state_errors],
        (-modal_lifetime["shortness"]).alias("lost_tail"),
    )


def signal_drift(
    archive_df: DataFrame, live_df: DataFrame, signals: Sequence[str] = S.SIGNALS
) -> DataFrame:
    """Compare each signal's mean, standard deviation and null rate in two tables of deduplicated, cleaned readings.

    ``shift`` is the difference between the means, measured in standard deviations of the archive.
    """

    def compute_signal_stats(readings: DataFrame, prefix: str) -> DataFrame:
        return (
            readings.unpivot([], list(signals), "signal", "value")
            .groupBy("signal")
            .agg(
                F.avg("value").alias(f"{prefix}_mean"),
                F.when(F.min("value") == F.max("value"), 0.0)
                .otherwise(F.stddev_pop("value"))
                .alias(f"{prefix}_std"),
                F.avg(F.isnull("value").cast("double")).alias(f"{prefix}_missing"),
            )
        )

    shift = F.try_divide(F.col("live_mean") - F.col("archive_mean"), "archive_std")
    return (
        compute_signal_stats(archive_df, "archive")
        .join(compute_signal_stats(live_df, "live"), "signal", "full")
        .withColumn("shift", shift)
    )


def _correlation_aggs(value_col: str, target_col: str) -> list[Column]:
    """Build aggregates for the count of non-null pairs and their correlation (null if either column is constant)."""
    x = F.when(F.isnotnull(target_col), F.col(value_col))
    y = F.when(F.isnotnull(value_col), F.col(target_col))
    # Merging partial aggregates can give a constant column a tiny nonzero variance, so compare min and max instead.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    return [
        F.count(x).alias(f"n_{target_col}"),
        F.when(both_vary, clip(pearson, -1.0, 1.0)).alias(f"corr_{target_col}"),
    ]
