"""Persistent storage for hyperparameter search scores, with one row per evaluated combination of settings and fold.

Each store belongs to one *search spec*: the model type, the metric, the features, and a fingerprint of each fold's rows.
The directory name includes a hash of the spec, so scores for different readings, features or folds are never mixed::

    searches/<model>-<digest>/search.json         the search spec
                              runs/run-<n>.json   the budget and user options of each run that added trials
                              trials/             a JSON table with schema TRIALS_SCHEMA, one file per row

Each trial is written to a hidden file, renamed into place, and immutable from then on. Multiple applications can
therefore append to the same store concurrently.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import SparkSession

from wearline import schemas as S
from wearline.models.boosting import Settings
from wearline.sources.folders import join_path, exists, move, write_bytes, write_json

TRIALS_SCHEMA = S.make_schema(
    settings=S.make_schema(
        trees=S.INT,
        max_depth=S.INT,
        **S.make_double_fields(["learning_rate", "row_fraction", "feature_fraction"]),
        min_leaf_rows=S.INT,
    ),
    fold=S.INT,
    run_no=S.INT,
    train_rows=S.LONG,
    valid_rows=S.LONG,
    score=S.DOUBLE,
    seconds=S.DOUBLE,
)

# Settings and fold uniquely identify a trial within a store.
TrialKey = tuple[Settings, int]


@dataclass(frozen=True)
class Trial:
    """The validation result for one fold. ``score`` is None if the training or validation set is empty."""

    settings: Settings
    fold: int
    run_no: int
    train_rows: int
    valid_rows: int
    score: float | None
    seconds: float


class TrialStore:
    """Stores the trials of one search spec under an output directory."""

    def __init__(
        self, spark: SparkSession, folder: str, search_spec: Mapping[str, Any]
    ):
        digest = hashlib.sha256(
            json.dumps(search_spec, sort_keys=True).encode()
        ).hexdigest()
        self.path = join_path(
            folder, "searches", f"{search_spec['model']}-{digest[:20]}"
        )
        self._spark, self._subject, self._trials = (
            spark,
            search_spec,
            join_path(self.path, "trials"),
        )

    def read(self) -> dict[TrialKey, Trial]:
        """Return completed trials keyed by settings and fold. Corrupt files are skipped, so their trials are rerun."""
        if not exists(self._spark, self._trials):
            return {}
        reader = self._spark.read.schema(TRIALS_SCHEMA).options(
            mode="DROPMALFORMED", ignoreCorruptFiles=True
        )
        rows = (
            reader.json(self._trials)
            .dropna(subset=[name for name in TRIALS_SCHEMA.names if name != "score"])
            .collect()
        )
        trials = [
            Trial(Settings(*settings), *other_fields)
            for settings, *other_fields in rows
        ]
        # If multiple runs completed the same trial, keep the result from the earliest run.
        return {
            (trial.settings, trial.fold): trial
            for trial in sorted(trials, key=lambda trial: -trial.run_no)
        }

    def begin_run(self, run_no: int, run_config: Mapping[str, Any]) -> None:
        """Write the search spec and the run's configuration."""
        write_json(self._spark, join_path(self.path, "search.json"), self._subject)
        write_json(
            self._spark, join_path(self.path, "runs", f"run-{run_no}.json"), run_config
        )

    def add(self, trial: Trial) -> None:
        """Persist a completed trial."""
        file_name = f"trial-{uuid.uuid4().hex}.json"
        write_bytes(
            self._spark,
            join_path(self._trials, f"_{file_name}"),
            json.dumps(asdict(trial)).encode(),
        )
        move(
            self._spark,
            join_path(self._trials, f"_{file_name}"),
            join_path(self._trials, file_name),
        )
