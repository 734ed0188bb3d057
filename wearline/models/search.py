"""Random hyperparameter search, scored by cross-validation with folds grouped by unit.

Each trial is persisted as soon as it completes. An interrupted search resumes where it stopped, a search with more
candidates reuses the existing trials, and a completed search is simply read back.

A search can also use *successive halving* (Jamieson and Talwalkar, 2016): after each fold, only the best candidates
advance to the next. Every trial still uses all its trees and rows, so it is identical to the corresponding trial of a
full search, and the two modes reuse each other's stored results.
"""

from __future__ import annotations

import itertools
import logging
import math
import random
import statistics
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from fractions import Fraction
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from wearline import schemas as S
from wearline.concurrency import run_concurrently
from wearline.models.boosting import (
    MAX_CONCURRENT_FITS,
    MAX_BINS,
    SEED,
    BoostedModel,
    RulModel,
    Settings,
    StateModel,
)
from wearline.models.training_set import TrainingSet
from wearline.models.trial_store import Trial, TrialKey, TrialStore
from wearline.operators.metrics import class_scores, error_metric_aggs
from wearline.operators.splits import N_FOLDS
from wearline.sources.readers import from_records

log = logging.getLogger(__name__)

TRIAL_REPORT_SCHEMA = S.make_schema(
    model_name=S.STRING,
    **dict.fromkeys(["candidate_no", "fold", "run_no", "trees", "trees_used"], S.INT),
    train_rows=S.LONG,
    valid_rows=S.LONG,
    score=S.DOUBLE,
    is_best=S.BOOLEAN,
)


class IncompleteSearchError(RuntimeError):
    """Raised when some of a search's trials have not been stored yet."""


@dataclass(frozen=True)
class Budget:
    """Limits a search to its first ``candidates`` (None for all) and scales tree counts by ``tree_factor``.

    A ``survivor_share`` below 1 enables successive halving: that fraction of the candidates advances after each fold.
    """

    candidates: int | None = None
    tree_factor: float = 1.0
    survivor_share: float = 1.0

    def __post_init__(self) -> None:
        if self.candidates is not None and self.candidates < 2:
            raise ValueError("A search needs at least 2 candidates")
        if not 0 < self.tree_factor <= 1:
            raise ValueError("tree_factor must be above 0 and at most 1")
        if not 0 < self.survivor_share <= 1:
            raise ValueError("survivor_share must be above 0 and at most 1")

    @property
    def heats(self) -> list[list[int]]:
        """The folds grouped into rounds. Folds within a round can be evaluated independently of each other."""
        return (
            [list(range(N_FOLDS))]
            if self.survivor_share == 1
            else [[fold] for fold in range(N_FOLDS)]
        )

    def survivors(self, n_candidates: int) -> int:
        """Return how many candidates advance after a round, rounded up and at least two so that a choice remains."""
        return max(
            2,
            math.ceil(n_candidates * Fraction(self.survivor_share).limit_denominator()),
        )

    def trees(self, nominal_trees: int) -> int:
        """Scale a tree count by ``tree_factor``, rounding up."""
        return math.ceil(nominal_trees * Fraction(str(self.tree_factor)))

    def settings(self, params: Mapping[str, float | None]) -> Settings:
        """Convert sampled hyperparameters to the boosting settings used under this budget."""
        supported = {name: value for name, value in params.items() if value is not None}
        return Settings(**{**supported, "trees": self.trees(params["trees"])})


FULL_BUDGET = Budget()


@dataclass(frozen=True)
class Search:
    """A search definition: the model to tune, its hyperparameter space and the scoring metric."""

    model: type[BoostedModel]
    space: Mapping[str, Sequence[float | None]]
    draws: int
    metric: str
    score: Callable[[DataFrame], float | None]
    higher_is_better: bool

    def candidates(
        self, budget: Budget, seed: int = 42
    ) -> list[dict[str, float | None]]:
        """Sample distinct hyperparameter combinations. A smaller budget takes a prefix of the same sample."""
        sampled = random.Random(seed).sample(
            list(itertools.product(*self.space.values())), self.draws
        )
        return [
            dict(zip(self.space, values)) for values in sampled[: budget.candidates]
        ]

    def spending(self, budget: Budget) -> dict[str, float]:
        """Return the effective budget, including the candidate and fold counts, for reporting."""
        return asdict(budget) | {
            "candidates": len(self.candidates(budget)),
            "folds": N_FOLDS,
        }

    def ranked(self, candidates: Iterable[Candidate]) -> list[Candidate]:
        """Sort candidates by most folds completed, then best mean score, then lowest candidate number."""
        sign = -1 if self.higher_is_better else 1
        return sorted(
            candidates,
            key=lambda x: (-len(x.trials), sign * (x.mean_score or 0.0), x.number),
        )


def _mean_absolute_error(predictions: DataFrame) -> float | None:
    return predictions.agg(*error_metric_aggs()).first().mae


def _macro_f1(predictions: DataFrame) -> float | None:
    scores = [row.f1 for row in class_scores(predictions).collect()]
    return statistics.fmean(scores) if scores else None


# Hyperparameter search spaces for each model.
RUL_SEARCH = Search(
    model=RulModel,
    space={
        "trees": [200, 300, 400, 600],
        "max_depth": [3, 4, 5, 6, 8],
        "learning_rate": [0.01, 0.03, 0.05, 0.08, 0.1],
        "row_fraction": [0.7, 0.8, 0.9, 1.0],
        "feature_fraction": [0.6, 0.7, 0.8, 1.0],
        "min_leaf_rows": [1, 3, 5],
        # MLlib does not support regularising leaf values, so this setting is reported as null.
        "l2_penalty": [None],
    },
    draws=25,
    metric="mae",
    score=_mean_absolute_error,
    higher_is_better=False,
)
STATE_SEARCH = Search(
    model=StateModel,
    space={
        "trees": [200, 300, 400],
        "max_depth": [3, 4, 5, 6],
        "learning_rate": [0.03, 0.05, 0.08, 0.1],
        "row_fraction": [0.7, 0.8, 0.9],
        "feature_fraction": [0.6, 0.8, 1.0],
    },
    draws=15,
    metric="macro_f1",
    score=_macro_f1,
    higher_is_better=True,
)


@dataclass(frozen=True)
class Candidate:
    """A sampled hyperparameter combination, its effective settings, and its trial on each fold it reached."""

    number: int
    drawn: Mapping[str, float | None]
    settings: Settings
    trials: Sequence[Trial]

    @property
    def mean_score(self) -> float | None:
        """The unweighted mean score over the folds that could be scored."""
        scores = [trial.score for trial in self.trials if trial.score is not None]
        return statistics.fmean(scores) if scores else None


@dataclass(frozen=True)
class SearchResult:
    """All candidates of a completed search."""

    search: Search
    budget: Budget
    candidates: Sequence[Candidate]

    @property
    def best(self) -> Candidate:
        """The candidate with the best mean score among those that reached the last fold. Ties go to the first."""
        return self.search.ranked(self.candidates)[0]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate, with its hyperparameters, scores and an ``is_best`` flag."""
        param_types = {
            name: S.INT if isinstance(values[0], int) else S.DOUBLE
            for name, values in self.search.space.items()
        }
        folds_col = f"fold_{self.search.metric}"
        mean_col = f"mean_{self.search.metric}"
        fields = {
            "candidate_no": S.INT,
            "trees": S.INT,
            "trees_used": S.INT,
            **param_types,
        }
        schema = S.make_schema(
            **fields,
            **{folds_col: ArrayType(S.DOUBLE), mean_col: S.DOUBLE},
            is_best=S.BOOLEAN,
        )
        rows = [
            {
                **self._describe(candidate),
                folds_col: [x.score for x in candidate.trials],
                mean_col: candidate.mean_score,
            }
            for candidate in self.candidates
        ]
        return from_records(spark, rows, schema)

    def trial_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate and fold, following ``TRIAL_REPORT_SCHEMA``."""
        rows = [
            self._describe(candidate) | asdict(x)
            for candidate in self.candidates
            for x in candidate.trials
        ]
        return from_records(spark, rows, TRIAL_REPORT_SCHEMA)

    def _describe(self, candidate: Candidate) -> dict[str, Any]:
        return {
            **candidate.drawn,
            "model_name": self.search.model.name,
            "candidate_no": candidate.number,
            "trees_used": candidate.settings.trees,
            "is_best": candidate is self.best,
        }


@dataclass(frozen=True)
class ResumableSearch:
    """A search over the folds of a training set that persists its trials under ``folder``.

    Trials are keyed by the rows, features and settings they were fitted with, not by the job that requested them.
    ``choices`` is only recorded in each run's metadata.
    """

    search: Search
    budget: Budget
    training: TrainingSet
    folder: str
    choices: Mapping[str, Any] = field(default_factory=dict)

    @property
    def store(self) -> TrialStore:
        """The trial store, keyed by everything that affects a score except the hyperparameters."""
        folds = map(self.training.fold, range(N_FOLDS))
        store_key = {
            "model": self.search.model.name,
            "metric": self.search.metric,
            "learner": {
                "spark": self.training.spark.version,
                "max_bins": MAX_BINS,
                "seed": SEED,
            },
            "features": self.training.features,
            "folds": [{"rows": fold.n_rows, "version": fold.version} for fold in folds],
        }
        return TrialStore(self.training.spark, self.folder, store_key)

    def run(self, max_trials: int | None = None) -> int:
        """Run the trials that are not stored yet, up to ``max_trials``, and return the number still pending.

        With successive halving, the count covers only the next round, since later trials depend on earlier scores.
        """
        store = self.store
        completed = store.read()
        run_no = 1 + max((trial.run_no for trial in completed.values()), default=0)
        while pending := self._standings(completed)[1][:max_trials]:
            log.info(
                "Search %s has %d trials stored, and does %d",
                store.path,
                len(completed),
                len(pending),
            )
            store.begin_run(
                run_no, {"budget": self.search.spending(self.budget), **self.choices}
            )
            tasks = [partial(self._try, store, *key, run_no) for key in pending]
            completed.update(
                zip(
                    pending,
                    run_concurrently(self.training.spark, tasks, MAX_CONCURRENT_FITS),
                )
            )
            max_trials = None if max_trials is None else max_trials - len(pending)
        return len(self._standings(completed)[1])

    def result(self) -> SearchResult:
        """Load the completed search from the store without fitting any models."""
        candidates, pending = self._standings(self.store.read())
        if pending:
            raise IncompleteSearchError(
                f"At least {len(pending)} trials of {self.store.path} have not been done"
            )
        return SearchResult(self.search, self.budget, candidates)

    def finish(self) -> SearchResult:
        """Run any remaining trials and return the result."""
        self.run()
        return self.result()

    def _standings(
        self, completed: Mapping[TrialKey, Trial]
    ) -> tuple[list[Candidate], list[TrialKey]]:
        """Return all candidates as of the last complete round, and the pending trials of the next round.

        A stored trial counts only if its candidate advanced to that fold, so the outcome of successive halving does
        not depend on other trials in the store.
        """
        sampled = enumerate(self.search.candidates(self.budget), start=1)
        candidates = {
            number: Candidate(number, params, self.budget.settings(params), [])
            for number, params in sampled
        }
        active, pending = list(candidates.values()), []
        for folds in self.budget.heats:
            required = dict.fromkeys(
                (candidate.settings, fold) for candidate in active for fold in folds
            )
            if pending := [key for key in required if key not in completed]:
                break
            active = [
                replace(
                    x,
                    trials=[
                        *x.trials,
                        *(completed[x.settings, fold] for fold in folds),
                    ],
                )
                for x in active
            ]
            candidates.update((candidate.number, candidate) for candidate in active)
            if any(completed[key].score is not None for key in required):
                active = self.search.ranked(active)[
                    : self.budget.survivors(len(active))
                ]
        # Schedule the longest fits first to avoid stragglers.
        return list(candidates.values()), sorted(
            pending, key=lambda key: -key[0].trees * key[0].max_depth
        )

    def _try(
        self, store: TrialStore, settings: Settings, fold: int, run_no: int
    ) -> Trial:
        train = self.training.without_fold(fold)
        valid = self.training.fold(fold)
        start_time, score = time.monotonic(), None
        if train.n_rows and valid.n_rows:
            score = self.search.score(
                self.search.model.fit_on(train, settings).compare(
                    valid.examples, keep=()
                )
            )
        trial = Trial(
            settings,
            fold,
            run_no,
            train.n_rows,
            valid.n_rows,
            score,
            time.monotonic() - start_time,
        )
        store.add(trial)
        log.info(
            "Fold %d has the %s %s with %s", fold, self.search.metric, score, settings
        )
        return trial
