"""Training and scoring do no work twice, and none in code that the JVM can only interpret."""

import math
import re
import time
from functools import partial

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from tests.support import make_unit_rows, make_run_to_failure_rows, write_tables
from wearline import schemas as S
from wearline.models import boosting, training_set
from wearline.models.boosting import (
    RulModel,
    Settings,
    StateModel,
    load_saved_ensembles,
)
from wearline.models.experiment import ABLATION_SETS, Experiment
from wearline.models.training_set import (
    MISSING_SENTINEL,
    Layouts,
    Tally,
    TrainingSet,
    feature_vector,
)
from wearline.operators.features import engineer_features
from wearline.plans import training

STUMP_SETTINGS = Settings(trees=1, max_depth=1, learning_rate=0.3)

# HotSpot compiles no method with more bytes of code.
MAX_COMPILED_BYTES = 8000


class StopAtFit(Exception):
    """Ends a job at its first fit."""


def test_held_out_readings_are_scored_in_methods_that_the_jvm_compiles(
    spark, table, tmp_path, configure, capsys
):
    configure("spark.sql.adaptive.enabled", "false")
    experiment = Experiment.of(
        engineer_features(table("telemetry", make_run_to_failure_rows(4)))
    )
    results = [
        experiment.predictions(kind.fit(experiment.train, STUMP_SETTINGS))
        for kind in (RulModel, StateModel)
    ]
    results.append(
        training.physics_feature_ablation(
            spark,
            write_tables(tmp_path, telemetry=make_run_to_failure_rows(4)),
            STUMP_SETTINGS,
        )
    )
    for result in results:
        result.explain("codegen")
        sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        assert max(map(int, sizes)) <= MAX_COMPILED_BYTES


def test_every_kind_of_missing_value_becomes_the_same_number(table):
    rows = table(
        "telemetry", make_unit_rows(rpm=[1.5, None, math.nan, math.inf, -math.inf])
    ).orderBy(S.CYCLE)
    assert [
        vector[0] for (vector,) in rows.select(feature_vector([S.RPM])).collect()
    ] == [1.5, *[MISSING_SENTINEL] * 4]


def test_the_fleet_models_share_one_layout_and_equal_those_fitted_alone(
    spark, run, table, tmp_path, monkeypatch
):
    laid_out, lay_out = [], Layouts._lay_out
    monkeypatch.setattr(
        Layouts,
        "_lay_out",
        lambda self, tasks: laid_out.append(tasks) or lay_out(self, tasks),
    )
    rows = make_run_to_failure_rows(4)
    settings = Settings(trees=2, max_depth=2, learning_rate=0.3, row_fraction=0.8)
    for at, row in enumerate(rows[::5]):
        row[S.RUL if at % 2 else S.STATE] = None
    run(
        partial(
            training.live_fleet_forecast, output_dir=tmp_path / "out", settings=settings
        ),
        telemetry=rows,
    )
    assert len(laid_out) == 1
    for kind in (RulModel, StateModel):
        alone = kind.fit(engineer_features(table("telemetry", rows)), settings)
        assert load_saved_ensembles(
            spark, str(tmp_path / "out" / "fleet_models" / kind.label)
        ) == alone.ensembles(spark)


def test_rows_that_were_only_counted_have_no_version(table):
    counted = TrainingSet.of(
        table("telemetry", make_run_to_failure_rows(1)),
        S.RUL,
        [S.WEAR],
        versioned=False,
    )
    assert counted.n_rows == 31
    with pytest.raises(ValueError, match="not versioned"):
        assert counted.version


def test_an_ablation_shuffles_its_rows_once_and_fits_the_same_models(
    table, monkeypatch
):
    monkeypatch.setattr(training_set, "MIN_ROWS_PER_TASK", 30)
    laid_out, lay_out = [], Layouts._lay_out
    monkeypatch.setattr(
        Layouts,
        "_lay_out",
        lambda self, tasks: laid_out.append(tasks) or lay_out(self, tasks),
    )
    rows = make_run_to_failure_rows(6)
    settings = Settings(trees=2, max_depth=2, learning_rate=0.3, row_fraction=0.8)
    for at, row in enumerate(rows):
        row[S.RPM], row[S.VIBRATION] = at % 7, None if at % 5 else row[S.RUL] / 2
    experiment = Experiment.of(engineer_features(table("telemetry", rows)))
    errors = dict(
        experiment.ablation(settings=settings).select("feature_set", "mae").collect()
    )
    assert len(laid_out) == 1
    for name, features in ABLATION_SETS.items():
        alone = experiment.predictions(
            RulModel.fit(experiment.train, settings, features)
        )
        assert errors[name] == pytest.approx(
            alone.agg(F.avg(F.abs(F.expr("predicted - actual")))).first()[0], 1e-12
        )


@pytest.mark.parametrize(
    "job",
    [
        training.state_probability_job,
        training.tool_risk_ranking,
        training.model_export_job,
        training.model_promotion_job,
        training.all_columns_training_job,
    ],
    ids=lambda job: job.__name__,
)
def test_a_job_without_a_search_counts_its_rows_without_reading_their_features(
    run, monkeypatch, job
):
    def stop(training_rows, settings, *classes):
        raise StopAtFit(training_rows.tallies)

    for kind in (RulModel, StateModel):
        monkeypatch.setattr(kind, "fit_on", stop)
    with pytest.raises(StopAtFit) as stopped:
        run(job, telemetry=make_run_to_failure_rows(3))
    assert {tally.checksum for tally in stopped.value.args[0]} == {None}


@pytest.mark.parametrize(("n_rows", "at_once"), [(3_000_000, 2), (10**12, 1)])
def test_large_fits_run_in_pairs_only_while_the_cache_holds_both(
    spark, table, monkeypatch, n_rows, at_once
):
    running, seen = [], []

    def pretend_to_fit(learner, rows):
        running.append(learner)
        time.sleep(0.5)
        seen.append(len(running))
        running.remove(learner)

    monkeypatch.setattr(GBTClassifier, "fit", pretend_to_fit)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    assert n_rows > 2 * boosting.MAX_ROWS_PER_TASK
    rows = table(
        "telemetry",
        make_unit_rows(rpm=[1, 2, 3], tool_state=["Healthy", "Degraded", "Critical"]),
    )
    tallies = tuple(
        Tally(None, state, n_rows // 3, None)
        for state in ("Healthy", "Degraded", "Critical")
    )
    StateModel.fit_on(
        TrainingSet(spark, S.STATE, (S.RPM,), tallies, lambda: rows), STUMP_SETTINGS
    )
    assert max(seen) == at_once
