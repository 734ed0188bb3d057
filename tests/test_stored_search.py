"""Tests that hyperparameter searches persist trial scores, resume after interruption and reuse matching trials."""

import json
from dataclasses import replace

import pytest

from tests.support import make_run_to_failure_rows
from wearline import schemas as S
from wearline.models import boosting, report
from wearline.models.boosting import Settings
from wearline.models.search import (
    RUL_SEARCH,
    Budget,
    ResumableSearch,
    IncompleteSearchError,
)
from wearline.models.training_set import TrainingSet
from wearline.models.trial_store import Trial, TrialStore
from wearline.plans import training
from wearline.sources.readers import from_records

MIN_BUDGET = Budget(candidates=2, tree_factor=0.001)

# Depth-1 trees keep the tests fast.
STUMP_SEARCH = replace(RUL_SEARCH, space={**RUL_SEARCH.space, "max_depth": [1]})


@pytest.fixture
def fits(monkeypatch):
    """Record the training row count of every fitted ensemble."""
    row_counts, original_boost = [], boosting._boost
    monkeypatch.setattr(
        boosting,
        "_boost",
        lambda *args: row_counts.append(args[-1]) or original_boost(*args),
    )
    return row_counts


@pytest.fixture
def search(spark, tmp_path):
    """Return a factory for resumable searches over rows assigned to folds by unit."""

    def make_search(
        rows=make_run_to_failure_rows(4),
        features=(S.WEAR, S.RPM),
        budget=MIN_BUDGET,
        store_dir=tmp_path,
    ):
        records = [{"fold": row[S.UNIT] % 4, **row} for row in rows]
        df = from_records(
            spark,
            records,
            S.make_schema(**S.get_field_types(S.TELEMETRY_SCHEMA), fold=S.INT),
        )
        return ResumableSearch(
            STUMP_SEARCH,
            budget,
            TrainingSet.of(df, S.RUL, features, folds=4),
            str(store_dir),
        )

    return make_search


def get_trials(result):
    return [trial for candidate in result.candidates for trial in candidate.trials]


def test_interrupted_search_resumes_without_refitting_and_matches_uninterrupted_run(
    search, fits, tmp_path
):
    assert search().run(max_trials=3) == 5
    with pytest.raises(IncompleteSearchError):
        search().result()
    resumed = search().finish()
    assert (
        len(fits) == 8
        and sorted(trial.run_no for trial in get_trials(resumed)) == [1] * 3 + [2] * 5
    )
    assert search().finish() == resumed and len(fits) == 8

    uninterrupted = search(store_dir=tmp_path / "elsewhere").finish()
    assert [trial.score for trial in get_trials(resumed)] == [
        trial.score for trial in get_trials(uninterrupted)
    ]
    assert len({trial.score for trial in get_trials(uninterrupted)}) > 1

    extended = search(budget=replace(MIN_BUDGET, candidates=3)).finish()
    assert len(fits) == 8 + 8 + 4 and extended.candidates[:2] == resumed.candidates
    run_records = [
        json.loads(path.read_text())
        for path in sorted(tmp_path.glob("searches/rul-*/runs/*.json"))
    ]
    assert [run["budget"]["candidates"] for run in run_records] == [2, 2, 3]


def test_failed_trial_does_not_discard_other_trials(search, fits, monkeypatch):
    def add_unless_last_fold(store, trial, original_add=TrialStore.add):
        if trial.fold == 3:
            raise InterruptedError
        original_add(store, trial)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TrialStore, "add", add_unless_last_fold)
        search().run()
    assert search().run(max_trials=0) == 2


def test_trial_store_is_keyed_by_readings_features_and_folds(search):
    first_row, *other_rows = rows = make_run_to_failure_rows(4)
    equivalent_searches = [
        search(rows[::-1]),
        search([{**first_row, S.STATE: "Other", S.POWER: 1.0}, *other_rows]),
    ]
    changes = [
        {S.RUL: 7},
        {S.WEAR: 1e-12},
        {S.WEAR: None, S.RPM: 0.0},
        {S.CYCLE: 0},
        {"fold": 2},
    ]
    distinct_searches = [
        *(search([{**first_row, **change}, *other_rows]) for change in changes),
        search(other_rows),
        search(features=[S.WEAR, S.FEED]),
    ]
    assert {variant.store.path for variant in equivalent_searches} == {
        search().store.path
    }
    assert len(
        {variant.store.path for variant in (search(), *distinct_searches)}
    ) == 1 + len(distinct_searches)


def test_trials_with_different_settings_are_not_reused(search):
    stored_search = search()
    for params in STUMP_SEARCH.candidates(MIN_BUDGET):
        stored_search.store.add(
            Trial(MIN_BUDGET.settings(params), 0, 1, 9, 9, 0.5, 1.0)
        )
    assert (
        stored_search.run(max_trials=0),
        search(budget=Budget(2, 0.01)).run(max_trials=0),
    ) == (6, 8)


def test_successive_halving_resumes_and_shares_trials_with_full_search(search, fits):
    full_budget = Budget(4, 0.001)
    halving_budget = Budget(4, 0.001, survivor_share=0.5)
    assert search(budget=halving_budget).run(max_trials=5) == 1
    with pytest.raises(IncompleteSearchError):
        search(budget=halving_budget).result()
    halving_result = search(budget=halving_budget).finish()
    assert len(fits) == 4 + 2 + 2 + 2 and len(halving_result.best.trials) == 4

    full_result = search(budget=full_budget).finish()
    assert len(fits) == 16 and set(get_trials(halving_result)) < set(
        get_trials(full_result)
    )
    top_candidates = sorted(
        full_result.candidates, key=lambda candidate: candidate.trials[0].score
    )[:2]
    assert halving_result.best == min(
        top_candidates, key=lambda candidate: (candidate.mean_score, candidate.number)
    )
    assert search(budget=halving_budget).finish() == halving_result and len(fits) == 16


@pytest.mark.parametrize(
    "scores, higher_is_better, folds_reached, winner",
    [
        # The first candidate has the lowest mean, but only because it was pruned before the harder folds.
        (
            [[3, 0, 0, 0], [1, 9, 9, 9], [2, 8, 8, 8], [4, 0, 0, 0]],
            False,
            [1, 4, 4, 1],
            3,
        ),
        (
            [[3, 0, 0, 0], [1, 9, 9, 9], [2, 8, 8, 8], [4, 0, 0, 0]],
            True,
            [4, 1, 1, 4],
            4,
        ),
        # A fold without scores prunes no candidates.
        (
            [[None, 4, 1, 1], [None, 3, 1, 1], [None, 2, 1, 1], [None, 1, 1, 1]],
            False,
            [2, 2, 4, 4],
            4,
        ),
        ([[None] * 4] * 3, False, [4, 4, 4], 1),
        ([[1] * 4] * 5, True, [4, 4, 2, 1, 1], 1),
    ],
)
def test_successive_halving_prunes_candidates_by_score(
    spark, search, scores, higher_is_better, folds_reached, winner
):
    halving_search = search(budget=Budget(len(scores), survivor_share=0.5))
    halving_search = replace(
        halving_search, search=replace(STUMP_SEARCH, higher_is_better=higher_is_better)
    )
    for params, fold_scores in zip(
        halving_search.search.candidates(halving_search.budget), scores
    ):
        for fold, score in enumerate(fold_scores):
            halving_search.store.add(
                Trial(halving_search.budget.settings(params), fold, 1, 9, 9, score, 1.0)
            )
    rows = sorted(halving_search.result().table(spark).collect())
    assert [len(row.fold_mae) for row in rows] == folds_reached
    assert [row.candidate_no for row in rows if row.is_best] == [winner]


def test_survivor_count_is_rounded_up_and_share_is_validated():
    assert [
        Budget(survivor_share=1 / 3).survivors(n_candidates)
        for n_candidates in (25, 15, 9, 3)
    ] == [9, 5, 3, 2]
    for share in (0, 1.5):
        with pytest.raises(ValueError, match="survivor_share"):
            Budget(survivor_share=share)


def test_partial_and_corrupt_trial_files_are_ignored(spark, tmp_path):
    store = TrialStore(spark, str(tmp_path), {"model": "rul"})
    scores = [0.1, 0.1 + 0.2, None]
    trials = [
        Trial(Settings(2, 3, 0.1), fold, 1, 9, 9, score, 1.0)
        for fold, score in enumerate(scores)
    ]
    store.add(trials[0])
    # Simulate corruption: a temporary file that was never renamed, a truncated file, and a checksum mismatch.
    (path,) = tmp_path.glob("searches/*/trials/trial-*.json")
    path.with_name("_trial-unnamed.json").write_text(path.read_text())
    path.with_name("trial-cut.json").write_text(path.read_text()[:-1])
    path.write_text(path.read_text().replace("0.1", "0.2"))
    for trial in (*trials[1:], replace(trials[1], run_no=2)):
        store.add(trial)
    assert sorted(store.read().values(), key=lambda trial: trial.fold) == trials[1:]
