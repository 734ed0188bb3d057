"""What models train on: which columns may be features, and their layout beside the keys and both targets."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from wearline import schemas as S
from wearline.functions.numeric import finite_or_null
from wearline.functions.physics import labelled_life_fraction
from wearline.operators.joins import broadcast_if_small
from wearline.operators.segments import add_row_numbers

KEYS_AND_LABELS = (*S.READING_KEY, S.RUL, S.STATE)

# The names under which this library's operators add columns that no model may learn from, by the reason.
EXCLUDED_NAME_PATTERNS = {
    "key": "unit_id|cycle|message_id|file_id|line_no",
    "label": "rul|tool_state|state_code|actual",
    "hindsight": (
        "life_fraction|life_cycles|first_cycle|last_cycle|n_rows|expected_wear_mm|residual_mm|health_index"
        "|(wear|vibration|temperature|acoustic)_norm"
    ),
    "split": "side|fold|draw_no",
    "model output": "predicted(_.*)?|margins|margin_(critical|degraded|healthy)|base_value|phi_.*",
    "hidden": "_.*",
}

# A column is taken for a label in disguise if it follows one this closely. With few units that can be chance.
LEAKAGE_CORRELATION_THRESHOLD = 0.9999
MIN_UNITS_FOR_LEAKAGE_CHECK = 10


@dataclass(frozen=True)
class FeatureSelection:
    """The columns that are features, in table order, and the reason why each other one is not."""

    used: Sequence[str]
    left_out: Mapping[str, str]

    def __post_init__(self) -> None:
        if not self.used:
            raise ValueError(
                f"Training needs a feature, but all columns are left out: {self.left_out}"
            )


def select_features(
    schema: StructType, excluded: Collection[str] = ()
) -> FeatureSelection:
    """Take every numeric column as a feature, unless its name is barred or ``excluded``. Case is ignored."""
    excluded = {name.lower() for name in excluded}
    if unknown := sorted(excluded - {name.lower() for name in schema.names}):
        raise ValueError(f"There are no such features to exclude: {unknown}")

    def objection(field: StructField) -> str | None:
        for reason, names in EXCLUDED_NAME_PATTERNS.items():
            if re.fullmatch(names, field.name, re.IGNORECASE):
                return reason
        if field.name.lower() in excluded:
            return "excluded"
        return None if isinstance(field.dataType, NumericType) else "not numeric"

    left_out = {field.name: reason for field in schema if (reason := objection(field))}
    return FeatureSelection(
        [name for name in schema.names if name not in left_out], left_out
    )


def drop_leaky_features(choice: FeatureSelection, rows: DataFrame) -> FeatureSelection:
    """Also leave out those of the user's own columns that restate a label under another name.

    On the training ``rows``, such a column is a linear function of the remaining life, the whole life or the share of
    it that is used up, or has just one value for each wear state. Without columns of the user's own no job is run.
    """
    values = {
        name: finite_or_null(F.col(name).cast("double"))
        for name in choice.used
        if name not in S.MODEL_FEATURES
    }
    if not values:
        return choice
    leaks = {}
    if S.RUL in rows.columns:
        leaks |= dict.fromkeys(
            _find_rul_leakage(rows.filter(F.isnotnull(S.RUL)), values),
            "restates the life",
        )
    if S.STATE in rows.columns:
        leaks |= dict.fromkeys(
            _find_state_leakage(rows.filter(F.isnotnull(S.STATE)), values),
            "restates the wear state",
        )
    return FeatureSelection(
        [name for name in choice.used if name not in leaks],
        {**choice.left_out, **leaks},
    )


def with_state_codes(states: DataFrame) -> DataFrame:
    """Number a table of distinct states alphabetically from 0, as ``state_code``. Null gets no code."""
    numbered = add_row_numbers(
        states.withColumn("_known", F.isnotnull(S.STATE)),
        ["_known"],
        [S.STATE],
        "state_code",
    )
    code = F.when(F.col("_known"), F.col("state_code") - 1).cast("int")
    return numbered.withColumn("state_code", code).drop("_known")


def state_codes(readings: DataFrame) -> DataFrame:
    """The wear states that occur in ``readings``, each with its ``state_code``."""
    return with_state_codes(
        readings.select(S.STATE).filter(F.isnotnull(S.STATE)).distinct()
    )


def build_model_matrix(
    features: DataFrame, codes: DataFrame, columns: Sequence[str] = S.MODEL_FEATURES
) -> DataFrame:
    """A feature table as keys, remaining life, state code and one array of the given columns."""
    return features.join(broadcast_if_small(codes), S.STATE, "left").select(
        *S.READING_KEY, S.RUL, "state_code", F.array(*columns).alias("features")
    )


def _find_rul_leakage(rows: DataFrame, values: Mapping[str, Column]) -> list[str]:
    remaining = F.col(S.RUL).cast("double")

    def follows(value: Column, target: Column) -> Column:
        spread = F.sqrt(F.regr_sxx(target, value) * F.regr_syy(target, value))
        return (
            finite_or_null(F.abs(F.try_divide(F.regr_sxy(target, value), spread)))
            >= LEAKAGE_CORRELATION_THRESHOLD
        )

    def leaks(value: Column) -> Column:
        targets = (remaining, remaining + F.col(S.CYCLE), labelled_life_fraction())
        return F.greatest(*[follows(value, target) for target in targets]) & (
            _approx_non_null_unit_count(value) >= MIN_UNITS_FOR_LEAKAGE_CHECK
        )

    return [
        name
        for name, verdict in zip(values, rows.agg(*map(leaks, values.values())).first())
        if verdict
    ]


def _find_state_leakage(rows: DataFrame, values: Mapping[str, Column]) -> list[str]:
    spans = [
        F.struct(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            _approx_non_null_unit_count(value).alias("units"),
        ).alias(name)
        for name, value in values.items()
    ]

    def leaks(span: Column) -> Column:
        is_code = F.bool_and(span["low"] == span["high"]) & (
            F.min(span["low"]) < F.max(span["high"])
        )
        return is_code & (F.max(span["units"]) >= MIN_UNITS_FOR_LEAKAGE_CHECK)

    verdicts = (
        rows.groupBy(S.STATE)
        .agg(*spans)
        .agg(*[leaks(F.col(name)) for name in values])
        .first()
    )
    return [name for name, verdict in zip(values, verdicts) if verdict]


def _approx_non_null_unit_count(value: Column) -> Column:
    return F.approx_count_distinct(F.when(value.isNotNull(), F.col(S.UNIT)))
