"""Tests that a challenger model is promoted only if it outperforms the incumbent on enough units."""

import itertools
import json

import numpy as np
import pytest

from tests.support import (
    WEAR_STUMP,
    assert_rows,
    to_pandas_df,
    read_visible_files,
    make_run_to_failure_rows,
    write_tables,
)
from wearline import schemas as S
from wearline.models.boosting import Settings
from wearline.plans import scoring, training
from wearline.sources.readers import read_table
from wearline.sources.writers import TransactionalWriter

SMALL_SETTINGS = Settings(trees=2, max_depth=3, learning_rate=0.3)
LOSS_SCHEMA = S.make_schema(
    unit_id=S.LONG,
    model_name=S.STRING,
    n_rows=S.LONG,
    incumbent=S.DOUBLE,
    challenger=S.DOUBLE,
)
ALWAYS_HEALTHY_LEAVES = [
    {
        "leaf_id": 2,
        "model_name": "state",
        "class_id": 2,
        "tree_no": 0,
        "leaf_value": 1.0,
        "splits": [],
    }
]


def test_promotes_better_challenger_but_not_tied_challenger(
    spark, tmp_path, monkeypatch
):
    rows = [{**row, S.STATE: None} for row in make_run_to_failure_rows(28)]
    data_dir = write_tables(
        tmp_path / "tables",
        telemetry=rows,
        model_leaves=WEAR_STUMP + ALWAYS_HEALTHY_LEAVES,
    )
    out_dir = tmp_path / "models"
    (first,) = training.model_promotion_job(
        spark, data_dir, out_dir, settings=SMALL_SETTINGS
    ).collect()
    assert (first.model_name, first.n_units, first.units_better, first.is_promoted) == (
        "rul",
        7,
        7,
        True,
    )
    assert list(json.loads((out_dir / "model_leaves.json").read_text())) == ["rul"]
    leaves = sorted(read_table(spark, str(out_dir), "model_leaves").collect())
    assert len({leaf.leaf_id for leaf in leaves}) == len(leaves)
    assert [
        (leaf.class_id, leaf.leaf_value)
        for leaf in leaves
        if leaf.model_name == "state"
    ] == [(2, 1.0)]
    assert (
        to_pandas_df(
            scoring.stored_model_rul_scores(spark, data_dir, model_dir=str(out_dir))
        ).predicted_rul.max()
        < 60
    )

    (second,) = training.model_promotion_job(
        spark, data_dir, out_dir, str(out_dir), SMALL_SETTINGS
    ).collect()
    assert (second.p_value, second.is_promoted) == (1, False)
    assert second.incumbent_loss == pytest.approx(first.challenger_loss)
    assert sorted(read_table(spark, str(out_dir), "model_leaves").collect()) == leaves

    files_before = read_visible_files(out_dir)
    monkeypatch.setattr(TransactionalWriter, "report", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        training.model_promotion_job(spark, data_dir, out_dir, settings=SMALL_SETTINGS)
    assert read_visible_files(out_dir) == files_before


def test_empty_telemetry_keeps_incumbent_models(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables", telemetry=[], model_leaves=WEAR_STUMP)
    assert (
        training.model_promotion_job(spark, data_dir, tmp_path / "models").collect()
        == []
    )
    assert_rows(
        read_table(spark, str(tmp_path / "models"), "model_leaves").select(
            "leaf_value"
        ),
        (100.0,),
        (10.0,),
    )
