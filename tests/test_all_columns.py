"""Tests that user-supplied columns are passed through and used as features unless they cause target leakage."""

import json
import random

import numpy as np
import pyarrow as pa
import pyarrow.csv as csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import make_arrow_table, assert_same_rows, make_run_to_failure_rows
from wearline import schemas as S
from wearline.models.boosting import Settings
from wearline.operators.features import engineer_features
from wearline.operators.matrix import select_features, drop_leaky_features
from wearline.plans import training
from wearline.sources.readers import read_table
from wearline.validation import SchemaMismatchError

SMALL_SETTINGS = Settings(trees=2, max_depth=3, learning_rate=0.5)


def with_columns(rows, **columns):
    table = make_arrow_table("telemetry", rows)
    for name, value_fn in columns.items():
        table = table.append_column(name, pa.array(map(value_fn, rows)))
    return table


def test_default_schema_selects_default_features():
    selection = select_features(S.FEATURES_SCHEMA)
    assert selection.used == list(S.MODEL_FEATURES)
    assert selection.left_out == {
        "unit_id": "key",
        "cycle": "key",
        "rul": "label",
        "tool_state": "label",
    }


def test_selects_features_by_type_and_name():
    names = [
        "Life_Fraction",
        "health_index",
        "fold",
        "predicted_rul",
        "_c0",
        "machine",
        "torque",
    ]
    selection = select_features(
        S.make_schema(
            passes=S.INT, **S.make_double_fields(names), note=S.STRING, is_new=S.BOOLEAN
        ),
        ["MACHINE"],
    )
    reasons = [
        "hindsight",
        "hindsight",
        "split",
        "model output",
        "hidden",
        "excluded",
        "not numeric",
        "not numeric",
    ]
    assert (selection.used, list(selection.left_out.values())) == (
        ["passes", "torque"],
        reasons,
    )
    with pytest.raises(ValueError, match="no such features to exclude: .'rmp'"):
        select_features(S.FEATURES_SCHEMA, ["rmp"])
    with pytest.raises(ValueError, match="needs a feature"):
        select_features(S.FEATURES_SCHEMA, S.MODEL_FEATURES)


def test_drops_label_derived_features_unless_sample_is_too_small(table):
    leaky_exprs = {
        "minutes_left": "3.2 * rul",
        "total": "cycle + rul",
        "percent_left": "100 - 100 * cycle / (cycle + rul)",
        "grade": "ascii(tool_state)",
    }
    valid_exprs = {
        "good_sensor": "rul + hash(unit_id, cycle) % 3",
        "constant": "1",
        "blank": "double(null)",
        "age": "cycle",
    }
    columns = {name: F.expr(expr) for name, expr in (leaky_exprs | valid_exprs).items()}
    df = table("telemetry", make_run_to_failure_rows(12)).withColumns(columns)
    selection = select_features(df.schema)
    assert drop_leaky_features(selection, df).used == [*S.SIGNALS, *valid_exprs]
    assert (
        drop_leaky_features(selection, df.filter("unit_id <= 2"))
        == drop_leaky_features(selection, df.limit(0))
        == selection
    )


def test_extra_columns_do_not_affect_features_of_segmented_unit(table, tiny_segments):
    base_df = table("telemetry", make_run_to_failure_rows(1) * 2)
    extra_cols = {
        "Oil Level": F.col("cycle") / 2,
        "tags": F.array("cycle"),
        "note": F.col("cycle").cast("string"),
    }
    features = engineer_features(
        base_df.withColumns(extra_cols).select(*extra_cols, *base_df.columns),
        keep_extra=True,
    )
    assert features.columns == [
        *S.TELEMETRY_SCHEMA.names,
        *extra_cols,
        *S.ENGINEERED_FEATURES,
    ]
    assert_same_rows(
        features,
        engineer_features(base_df).withColumns(extra_cols).select(*features.columns),
    )
    for name in (S.SNR, "oil.level"):
        with pytest.raises(SchemaMismatchError, match=name):
            engineer_features(base_df.withColumn(name, F.lit(1)), keep_extra=True)


def test_csv_reader_keeps_extra_columns(spark, tmp_path):
    arrow_table = with_columns(
        make_run_to_failure_rows(1), Torque=lambda _: 0.5, shift=lambda _: "late"
    )
    csv.write_csv(arrow_table, tmp_path / "telemetry.csv")
    expected = S.make_schema(
        **S.get_field_types(S.TELEMETRY_SCHEMA), torque=S.DOUBLE, shift=S.STRING
    )
    assert (
        read_table(spark, str(tmp_path), "telemetry", keep_extra=True).schema
        == expected
    )
