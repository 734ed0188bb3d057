"""Health index (100 for a new tool, 0 for a worn-out one) and the analyses built on it.

The index normalises each reading by the min and max over the unit's whole life. It therefore has look-ahead
bias and is relative to each unit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.functions.grading import CRITICAL, DEGRADED, health_band
from wearline.functions.numeric import clip
from wearline.operators.cleaning import nullify_non_finite
from wearline.operators.joins import FIRST_CYCLE, LAST_CYCLE, with_unit_min_max
from wearline.operators.quantiles import quantile, rank_values
from wearline.operators.segments import add_row_numbers, plan_unit_segments

# Weight of each signal in the health index.
HEALTH_WEIGHTS = {
    S.WEAR: 0.40,
    S.VIBRATION: 0.25,
    S.TEMPERATURE: 0.20,
    S.ACOUSTIC: 0.15,
}

SHORT_NAMES = {
    S.WEAR: "wear",
    S.VIBRATION: "vibration",
    S.TEMPERATURE: "temperature",
    S.ACOUSTIC: "acoustic",
}

HEALTH_SCORES_SCHEMA = S.make_schema(
    unit_id=S.LONG,
    cycle=S.LONG,
    **S.make_double_fields(f"{name}_norm" for name in SHORT_NAMES.values()),
    health_index=S.DOUBLE,
    health_band=S.STRING,
)


def signal_min_max_aggs(
    signals: Sequence[str] = tuple(HEALTH_WEIGHTS),
) -> dict[str, Column]:
    """Return the ``min_<signal>`` and ``max_<signal>`` aggregates required by :func:`scale_signals`."""
    return {
        **{f"min_{signal}": F.min(signal) for signal in signals},
        **{f"max_{signal}": F.max(signal) for signal in signals},
    }


def scale_signals(
    readings: DataFrame, signals: Sequence[str] = tuple(HEALTH_WEIGHTS)
) -> DataFrame:
    """Add each min-max scaled signal as ``<name>_norm``. Requires the :func:`signal_min_max_aggs` columns."""

    def min_max_scale(signal: str) -> Column:
        low = F.col(f"min_{signal}")
        high = F.col(f"max_{signal}")
        return F.try_divide(F.col(signal) - low, high - low)

    return readings.withColumns(
        {_scaled_column_name(signal): min_max_scale(signal) for signal in signals}
    )


def minmax_by_unit(
    readings: DataFrame, signals: Sequence[str] = tuple(HEALTH_WEIGHTS)
) -> DataFrame:
    """Deduplicate readings and scale each signal to [0, 1] per unit. A constant signal scales to null."""
    min_max_aggs = signal_min_max_aggs(signals)
    scaled = scale_signals(
        with_unit_min_max(nullify_non_finite(readings), **min_max_aggs), signals
    )
    return scaled.drop(FIRST_CYCLE, LAST_CYCLE, *min_max_aggs)


def add_health_index_and_band(
    scaled: DataFrame, weights: Mapping[str, float] = HEALTH_WEIGHTS
) -> DataFrame:
    """Add ``health_index`` and ``health_band`` from scaled signals. Both are null if any scaled signal is null."""
    degradation = sum(
        weight * F.col(_scaled_column_name(signal))
        for signal, weight in weights.items()
    )
    scored = scaled.withColumn(
        "health_index", clip(100 * (1 - degradation), 0.0, 100.0)
    )
    return scored.withColumn("health_band", health_band(F.col("health_index")))


def health_index(
    readings: DataFrame, weights: Mapping[str, float] = HEALTH_WEIGHTS
) -> DataFrame:
    """Deduplicate readings and add the scaled signals, ``health_index`` and ``health_band``."""
    return add_health_index_and_band(minmax_by_unit(readings, list(weights)), weights)


def health_scores(readings: DataFrame) -> DataFrame:
    """Return the reading key and the columns added by :func:`health_index`."""
    return health_index(readings.select(*S.READING_KEY, *HEALTH_WEIGHTS)).select(
        *HEALTH_SCORES_SCHEMA.names
    )


def causal_health_scores(readings: DataFrame) -> DataFrame:
    """Like :func:`health_scores`, but scaled by each unit's running min and max to avoid look-ahead bias."""
    signals = nullify_non_finite(readings.select(*S.READING_KEY, *HEALTH_WEIGHTS))
    with_running_min_max = plan_unit_segments(signals).running_extremes(
        signals, list(HEALTH_WEIGHTS)
    )
    return add_health_index_and_band(scale_signals(with_running_min_max)).select(
        *HEALTH_SCORES_SCHEMA.names
    )


def unit_trajectory(telemetry: DataFrame, unit_id: int | None = None) -> DataFrame:
    """Return one unit's readings and health in cycle order, numbered as ``step``. Defaults to the lowest unit id."""
    if unit_id is None:
        unit_id = telemetry.agg(F.min(S.UNIT)).first()[0]
    columns = [*telemetry.columns, "health_index", "health_band"]
    history = health_index(telemetry.filter(F.col(S.UNIT) == unit_id)).select(*columns)
    return (
        add_row_numbers(history, [S.UNIT], [S.CYCLE], "step")
        .select("step", *columns)
        .orderBy("step")
    )


def critical_lead_times(telemetry: DataFrame) -> DataFrame:
    """Return each unit's first degraded and first critical cycle, and the cycles remaining once critical."""

    def first_cycle_in(band: str) -> Column:
        return F.min(F.when(F.col("health_band") == band, F.col(S.CYCLE)))

    return (
        health_scores(telemetry)
        .groupBy(S.UNIT)
        .agg(
            F.count("*").alias("n_cycles"),
            F.max(S.CYCLE).alias(LAST_CYCLE),
            first_cycle_in(DEGRADED).alias("first_degraded_cycle"),
            first_cycle_in(CRITICAL).alias("first_critical_cycle"),
        )
        .withColumn("cycles_left", F.try_subtract(LAST_CYCLE, "first_critical_cycle"))
    )


def band_vs_state(telemetry: DataFrame) -> DataFrame:
    """Return reading and unit counts, mean health and mean remaining life per health band and wear state."""
    n_rows = F.count("*")
    return (
        health_index(telemetry)
        .groupBy("health_band", S.STATE)
        .agg(
            n_rows.alias("n_rows"),
            F.count_distinct(S.UNIT).alias("n_units"),
            (n_rows / F.sum(n_rows).over(Window.partitionBy(S.STATE))).alias(
                "share_of_state"
            ),
            F.avg("health_index").alias("mean_health_index"),
            F.avg(S.RUL).alias("mean_rul"),
        )
    )


def degradation_curve(telemetry: DataFrame, bins: int = 20) -> DataFrame:
    """Compute mean signals and exact health quantiles of failed units, in equal-width bins of life fraction."""
    # Use integer arithmetic so that rounding error cannot push a reading on a bin edge into the next bin.
    cycle = F.col(S.CYCLE).cast("decimal(20)")
    life = cycle + F.col(S.RUL)
    life_bin = F.call_function("div", bins * cycle + life - 1, life).cast("int")
    binned = (
        health_index(telemetry.select(*S.READING_KEY, S.RUL, *HEALTH_WEIGHTS))
        .filter((F.col(S.CYCLE) >= 1) & (F.col(S.RUL) >= 0))
        .select(life_bin.alias("life_bin"), S.UNIT, "health_index", *HEALTH_WEIGHTS)
    )
    return (
        rank_values(binned, ["life_bin"], "health_index")
        .groupBy("life_bin")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(S.UNIT).alias("n_units"),
            *[
                F.avg(signal).alias(f"mean_{name}")
                for signal, name in SHORT_NAMES.items()
            ],
            *[
                quantile("health_index", percent / 100).alias(f"health_p{percent}")
                for percent in (10, 50, 90)
            ],
        )
    )


def _scaled_column_name(signal: str) -> str:
    return f"{SHORT_NAMES.get(signal, signal)}_norm"
