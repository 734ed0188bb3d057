"""Deterministic splits and samples. Splits are grouped by unit, so no model is tested on a tool it was trained on.

Randomness comes from MD5 hashes of the keys, so results do not depend on row order or partitioning.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.operators.joins import join_unit_aggregates, aggregate_by_unit
from wearline.operators.segments import add_row_numbers

TRAIN = "train"
TEST = "test"
N_FOLDS = 4


class SplitError(RuntimeError):
    """Raised when a stored split leaks a unit between train and test or is missing readings."""


def assign_holdout_split(
    readings: DataFrame, test_share: float = 0.25, seed: int = 42
) -> DataFrame:
    """Return per-unit aggregates with ``n_rows`` and a train/test ``side``. The number of test units is rounded up."""
    units = aggregate_by_unit(
        readings.select(*S.READING_KEY).distinct(), n_rows=F.count("*")
    )
    ranked_df = add_row_numbers(
        units.withColumn("lot", _lot(seed, S.UNIT)),
        [],
        ["lot", S.UNIT],
        "place",
        "n_units",
    )
    test_fraction = Fraction(test_share).limit_denominator()
    is_test = (F.col("place") - 1) * test_fraction.denominator < F.col(
        "n_units"
    ) * test_fraction.numerator
    return ranked_df.select(
        *units.columns, F.when(is_test, TEST).otherwise(TRAIN).alias("side")
    )


def assign_folds(assignments: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add a ``fold`` to the training units from :func:`assign_holdout_split`; it is null for test units.

    Units are sorted by descending size and assigned to folds in serpentine order, so the sizes of any two folds
    differ by no more than the largest unit.
    """
    ranked_df = add_row_numbers(
        assignments.withColumn("smallness", -F.col("n_rows")),
        ["side"],
        ["smallness", S.UNIT],
        "place",
    )
    position = (F.col("place") - 1) % (2 * n_folds)
    fold = F.when(F.col("side") == TRAIN, F.least(position, 2 * n_folds - 1 - position))
    return ranked_df.select(*assignments.columns, fold.cast("int").alias("fold"))


def join_split_assignments(readings: DataFrame, assignments: DataFrame) -> DataFrame:
    """Join each unit's ``side``, and its ``fold`` if present, onto its readings."""
    assignment_cols = [name for name in ("side", "fold") if name in assignments.columns]
    return join_unit_aggregates(readings, assignments).select(
        *readings.columns, *assignment_cols
    )


def verify_split(split_df: DataFrame, assignments: DataFrame) -> None:
    """Raise unless ``split_df`` has each unit's expected row count on its assigned side and no rows on the other."""
    count_deltas = split_df.select(
        S.UNIT, "side", F.lit(1).alias("surplus")
    ).unionByName(
        assignments.select(S.UNIT, "side", (-F.col("n_rows")).alias("surplus"))
    )
    mismatch = (
        count_deltas.groupBy(S.UNIT, "side")
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
        .first()
    )
    if mismatch:
        raise SplitError(
            f"Unit {mismatch.unit_id} is off by {mismatch.surplus:+} readings on the {mismatch.side} side"
        )


def sample_readings(
    readings: DataFrame, size: int = 600, seed: int = 1, n_readings: int | None = None
) -> DataFrame:
    """Sample exactly ``size`` of the deduplicated ``readings``, or all if there are fewer, numbered by ``draw_no``.

    The readings with the lowest seeded hashes are selected. Pass ``n_readings``, if known, to avoid a count.
    """
    candidates = readings.withColumn("_lot", _lot(seed, *S.READING_KEY))
    # Without this prefilter, every input partition would send its own lowest hashes to a single task. Hashes are
    # uniformly distributed, so the probability that too few rows pass is below 1e-50.
    prefilter_fraction = Fraction(
        4 * size + 200, max(1, readings.count() if n_readings is None else n_readings)
    )
    if prefilter_fraction < 1:
        candidates = candidates.filter(
            F.col("_lot") <= f"{int(prefilter_fraction * 16**32):032x}"
        )
    sort_cols = ["_lot", *S.READING_KEY]
    sample_df = candidates.orderBy(*sort_cols).limit(size)
    return sample_df.withColumn(
        "draw_no", F.row_number().over(Window.orderBy(*sort_cols))
    ).drop("_lot")


def _lot(seed: int, *key_cols: str) -> Column:
    return F.md5(F.concat_ws(":", F.lit(seed), *key_cols))
