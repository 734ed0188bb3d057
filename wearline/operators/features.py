"""Feature engineering: per-reading cutting mechanics and per-unit time-series trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.functions import physics
from wearline.functions.numeric import finite_or_null
from wearline.functions.series import (
    difference,
    rolling_mean,
    rolling_std,
    second_difference,
    snr_db,
)
from wearline.operators.cleaning import clean_readings, nullify_non_finite
from wearline.operators.segments import plan_unit_segments
from wearline.validation import SchemaMismatchError, conform_to_schema

# Rolling window sizes, in rows.
SHORT_WINDOW_ROWS = 5
LONG_WINDOW_ROWS = 15

# The number of preceding rows and the input columns that the trend features depend on.
TREND_LOOKBACK_ROWS = LONG_WINDOW_ROWS - 1
TREND_SIGNALS = (S.VIBRATION, S.KURTOSIS, S.TEMPERATURE, S.WEAR)


def engineer_features(
    telemetry: DataFrame, *, ordered: bool = False, keep_extra: bool = False
) -> DataFrame:
    """Validate the input against the 16-column telemetry schema and build the feature table with :func:`add_features`.

    Extra columns are rejected unless ``keep_extra`` is set, which places them between the telemetry and feature columns.
    """
    readings = conform_to_schema(
        telemetry,
        S.TELEMETRY_SCHEMA,
        "telemetry",
        exact=not keep_extra,
        keep_extra=keep_extra,
    )
    if conflicting_cols := [
        name for name in readings.columns if name.lower() in S.ENGINEERED_FEATURES
    ]:
        raise SchemaMismatchError(
            f"telemetry already has columns that are named like engineered features: {conflicting_cols}"
        )
    return add_features(readings, ordered=ordered)


def add_features(readings: DataFrame, *, ordered: bool = False) -> DataFrame:
    """Deduplicate readings and append the 15 engineered features after the input columns.

    All readings are shuffled and processed once; segments of an oversized unit exchange a few boundary rows first.
    With ``ordered``, the same shuffle sorts the result by unit and cycle. The signal-to-noise ratio is backfilled
    where it is undefined, such as on a unit's first row; no other feature depends on later rows.
    """

    def add_trends_and_snr(df: DataFrame, history: WindowSpec) -> DataFrame:
        snr = snr_db(
            F.col(f"vib_rms_roll_mean_{SHORT_WINDOW_ROWS}"),
            F.col(f"vib_rms_roll_std_{SHORT_WINDOW_ROWS}"),
        )
        return add_trends(df, history).withColumn(S.SNR, snr)

    finite_readings = nullify_non_finite(readings)
    segments = plan_unit_segments(readings)
    trends = segments.look_around(
        finite_readings, TREND_LOOKBACK_ROWS, add_trends_and_snr, S.SNR, ordered=ordered
    )
    features = trends.withColumns(
        {S.SNR: F.coalesce(S.SNR, F.lit(0.0)), **_mechanics_columns()}
    )
    return features.select(*readings.columns, *S.ENGINEERED_FEATURES)


def cutting_mechanics(telemetry: DataFrame) -> DataFrame:
    """Deduplicate readings and add specific cutting energy, material removal rate and mechanical efficiency."""
    return clean_readings(telemetry).withColumns(_mechanics_columns())


def rolling_trends(readings: DataFrame) -> DataFrame:
    """Deduplicate readings and add differences and rolling statistics, none of which depend on later rows."""
    readings = nullify_non_finite(readings)
    segments = plan_unit_segments(readings)
    return segments.finish(
        segments.look_back(readings, TREND_LOOKBACK_ROWS, add_trends)
    )


def rolling_snr(
    readings: DataFrame,
    input_col: str,
    output_col: str,
    window_rows: int = SHORT_WINDOW_ROWS,
) -> DataFrame:
    """Deduplicate readings and add the rolling signal-to-noise ratio of ``input_col`` as ``output_col``.

    Undefined ratios are backfilled with the unit's next defined value, or set to 0 if there is none.
    """

    def add_snr(df: DataFrame, history: WindowSpec) -> DataFrame:
        snr = snr_db(
            rolling_mean(input_col, history, window_rows),
            rolling_std(input_col, history, window_rows),
        )
        return df.withColumn(output_col, snr)

    segments = plan_unit_segments(readings)
    with_snr = segments.look_around(
        readings.withColumn(input_col, finite_or_null(input_col)),
        window_rows - 1,
        add_snr,
        output_col,
    )
    return segments.finish(
        with_snr.withColumn(output_col, F.coalesce(output_col, F.lit(0.0)))
    )


def backfill(readings: DataFrame, columns: Sequence[str] = S.MEASUREMENTS) -> DataFrame:
    """Deduplicate readings and fill each missing value with the unit's next finite value.

    Trailing gaps in a unit stay null. ``n_filled`` is the number of values filled in each row.
    """
    segments = plan_unit_segments(readings)
    deduplicated = segments.distinct(readings).withColumns(
        {name: finite_or_null(name) for name in columns}
    )
    with_next_values = segments.look_ahead(
        deduplicated, {f"_next_{name}": F.col(name) for name in columns}
    )
    fill_flags = [
        (F.isnull(name) & F.isnotnull(f"_next_{name}")).cast("int") for name in columns
    ]
    filled_cols = {name: F.coalesce(name, f"_next_{name}") for name in columns}
    return with_next_values.withColumns(
        {**filled_cols, "n_filled": sum(fill_flags)}
    ).select(*readings.columns, "n_filled")


def add_trends(readings: DataFrame, history: WindowSpec) -> DataFrame:
    """Add differences and rolling statistics over ``history``, a window of a unit's readings ordered by cycle."""
    trends = {
        S.THERMAL_GROWTH: difference(S.TEMPERATURE, history),
        S.WEAR_RATE: difference(S.WEAR, history),
    }
    for window_rows in (SHORT_WINDOW_ROWS, LONG_WINDOW_ROWS):
        trends |= {
            f"vib_rms_roll_mean_{window_rows}": rolling_mean(
                S.VIBRATION, history, window_rows
            ),
            f"vib_rms_roll_std_{window_rows}": rolling_std(
                S.VIBRATION, history, window_rows
            ),
            f"kurtosis_roll_mean_{window_rows}": rolling_mean(
                S.KURTOSIS, history, window_rows
            ),
            f"temp_roll_mean_{window_rows}": rolling_mean(
                S.TEMPERATURE, history, window_rows
            ),
        }
    return readings.withColumns(
        {**trends, S.WEAR_ACCELERATION: second_difference(S.WEAR, history)}
    )


def _mechanics_columns() -> dict[str, Column]:
    force = F.col(S.FORCE)
    feed = F.col(S.FEED)
    depth = F.col(S.DEPTH)
    return {
        S.ENERGY: physics.specific_cutting_energy(force, feed, depth),
        S.REMOVAL_RATE: physics.material_removal_rate(feed, depth, F.col(S.RPM)),
        S.EFFICIENCY: physics.mechanical_efficiency(
            force, F.col(S.SPEED), F.col(S.POWER)
        ),
    }
