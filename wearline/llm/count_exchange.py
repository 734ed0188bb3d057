"""Request-response exchange that aggregates per-block key counts and returns the corpus-wide totals to each block.

Keys are 64-bit hashes, range-partitioned into shards. A block's sorted keys therefore split into a few slices, each
shuffled as one compressed request row. Responses omit the keys and list the totals in request order.

With many blocks and shards, the slices would shrink to single keys, and a hot key would be sent to its shard once per
block. Requests therefore go through a multi-level aggregation. At each level a task merges the requests of a bounded
number of requesters and forwards them to a bounded number of narrower key ranges. Responses follow the reverse path.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wearline.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack,
    run_offsets,
    unpack,
)
from wearline.llm.runtime import (
    Batches,
    map_batches,
    map_cogroups,
    map_groups,
    shard_count,
    stage,
)

KEYS_PER_SHARD = 1_500_000
MAX_FAN_OUT = 1024

REQUEST_SCHEMA = "shard long, asker long, gaps binary, counts binary"

# Summing ``first_seen`` over all responses gives the number of distinct keys with a positive total.
RESPONSE_SCHEMA = "shard long, asker long, totals binary, first_seen long"

SUMS_SCHEMA = "shard long, n_keys long, gaps binary, counts binary"

# Requester ids for stored sums start here so that they never collide with block ids.
FIRST_STORED_REQUESTER_ID = 1 << 62


@dataclass(frozen=True)
class CountExchange:
    """An exchange with ``shards`` tasks on each of the remaining ``levels``; a requester sends to ``fan_out`` tasks."""

    shards: int
    fan_out: int
    levels: int

    @classmethod
    def for_keys(cls, num_keys: int) -> CountExchange:
        """Size an exchange for ``num_keys`` keys so that each task receives at most about ``KEYS_PER_SHARD``."""
        shards = shard_count(num_keys, KEYS_PER_SHARD)
        levels = math.ceil(math.log(shards, MAX_FAN_OUT))
        fan_out = math.ceil(shards ** (1 / levels))
        return cls(fan_out**levels, fan_out, levels)

    def ask(
        self, requester_id: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build the request rows that submit ``counts``. ``keys`` must be non-empty, distinct and sorted ascending."""
        shards_per_range = self.fan_out ** (self.levels - 1)
        ranges = (
            (keys >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)
        ).view(np.int64) // shards_per_range
        starts = run_offsets(ranges)[:-1]
        return pa.record_batch(
            {
                "shard": ranges[starts] * shards_per_range
                + int(mix64(np.array([requester_id], np.uint64))[0]) % shards_per_range,
                "asker": np.full(len(starts), requester_id),
                "gaps": [
                    pack(np.diff(part, prepend=np.uint64(0)))
                    for part in np.split(keys, starts[1:])
                ],
                "counts": [pack(part) for part in np.split(counts, starts[1:])],
            }
        )

    def answer(self, questions: DataFrame) -> DataFrame:
        """Return a materialised DataFrame with one response per request."""
        if self.levels == 1:
            return stage(
                map_groups(
                    questions, "shard", _respond_from_shard_counts, RESPONSE_SCHEMA
                )
            )
        questions = stage(questions)
        next_level = replace(self, levels=self.levels - 1)
        responses = next_level.answer(
            map_groups(questions, "shard", next_level._pass_on, REQUEST_SCHEMA)
        )
        return stage(
            map_cogroups(
                questions.groupBy("shard"),
                responses.groupBy("asker"),
                _relay_responses,
                RESPONSE_SCHEMA,
            )
        )

    def sums(self, questions: DataFrame) -> DataFrame:
        """Aggregate requests into the total for each distinct key, one row per shard, without building responses."""
        if self.levels == 1:
            return map_groups(questions, "shard", _aggregate_shard_counts, SUMS_SCHEMA)
        next_level = replace(self, levels=self.levels - 1)
        return next_level.sums(
            map_groups(questions, "shard", next_level._pass_on, REQUEST_SCHEMA)
        )

    def hand_in(self, sums: DataFrame) -> DataFrame:
        """Convert the :meth:`sums` of a previous exchange, of any size, into requests that add them to this one."""
        return map_batches(sums, self._ask_stored, REQUEST_SCHEMA)

    def _ask_stored(self, batches: Batches) -> Batches:
        for batch in batches:
            for shard, key_deltas, counts in zip(
                batch["shard"], batch["gaps"], batch["counts"]
            ):
                keys = np.cumsum(unpack(key_deltas.as_py(), np.uint64))
                yield self.ask(
                    FIRST_STORED_REQUESTER_ID + shard.as_py(),
                    keys,
                    unpack(counts.as_py(), np.int64),
                )

    def _pass_on(self, questions: pa.Table) -> pa.Table:
        merged = _MergedRequests(questions)
        return pa.table(
            self.ask(questions["shard"][0].as_py(), merged.keys, merged.sums)
        )


def decode_totals(answers: pa.Table) -> np.ndarray:
    """Decode one requester's responses into an array of totals, in key order."""
    parts = [
        unpack(totals.as_py(), np.int64)
        for totals in answers.sort_by("shard")["totals"]
    ]
    return np.concatenate([np.zeros(0, np.int64), *parts])


class _MergedRequests:
    """One shard's requests, merged into distinct ascending ``keys`` and the ``sums`` of their counts."""

    def __init__(self, questions: pa.Table):
        request_keys = [
            np.cumsum(unpack(key_deltas.as_py(), np.uint64))
            for key_deltas in questions["gaps"]
        ]
        self._questions = questions
        self._cuts = np.cumsum([len(part) for part in request_keys])[:-1]
        request_keys = np.concatenate(request_keys)
        order = np.argsort(request_keys)
        offsets = run_offsets(request_keys[order])
        counts = np.concatenate(
            [unpack(part.as_py(), np.int64) for part in questions["counts"]]
        )
        self.keys = request_keys[order[offsets[:-1]]]
        self.sums = np.diff(lengths_to_offsets(counts[order])[offsets])
        self._numbers = np.empty_like(order)
        self._numbers[order] = offsets_to_parent_indices(offsets)

    def answers(self, totals: np.ndarray, first_seen: int) -> pa.Table:
        """Build one response per request, given the total for each distinct key."""
        packed_totals = [
            pack(part) for part in np.split(totals[self._numbers], self._cuts)
        ]
        responses = self._questions.select(["shard", "asker"]).append_column(
            "totals", pa.array(packed_totals)
        )
        return responses.append_column(
            "first_seen", pa.array([first_seen] + [0] * len(self._cuts))
        )


def _aggregate_shard_counts(questions: pa.Table) -> pa.Table:
    merged = _MergedRequests(questions)
    key_deltas = pack(np.diff(merged.keys, prepend=np.uint64(0)))
    counts = pack(merged.sums)
    return pa.table(
        {
            "shard": questions["shard"][:1],
            "n_keys": [len(merged.keys)],
            "gaps": [key_deltas],
            "counts": [counts],
        }
    )


def _respond_from_shard_counts(questions: pa.Table) -> pa.Table:
    merged = _MergedRequests(questions)
    return merged.answers(merged.sums, int(np.count_nonzero(merged.sums)))


def _relay_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    return _MergedRequests(questions).answers(
        decode_totals(answers), sum(answers["first_seen"].to_pylist())
    )
