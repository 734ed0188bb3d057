"""Hierarchical packing of documents into training sequences of several context sizes.

Documents are hash-partitioned into pools of a few million tokens, which mixes their sources and bounds the task size.
Within a pool, each document goes to the smallest tier that fits it; a longer one is split into full top-tier windows,
and the remainder is routed like a document. Tiers are packed from longest to shortest using best-fit decreasing. Gaps
are filled with whole pieces from shorter tiers, and when no whole piece fits, the shortest one is split.
Finally, each tier's sequences are sorted by attention cost and assigned to step groups with equal token budgets, which
minimizes idle time across the ranks of a data-parallel step. Sequences that do not fill a group within their pool are
grouped with leftovers from other pools.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    split_batches_by_size,
)
from wearline.llm.runtime import select_id_and_text, map_groups, stage, total_bytes
from wearline.llm.tokenizing import (
    TEXT_BYTES_PER_CALL,
    encoder_for,
    broadcast_tokenizer,
)
from wearline.operators.joins import broadcast_if_small

TIERS = (512, 1024, 2048, 4096)

# Duplicate rows whose combined size exceeds this fraction of a pool are spread across pools to avoid skew.
MAX_DUPLICATE_SHARE = 1 / 8

# Each pool's leftovers are less than one step group per tier. One task sorts the leftovers of this many pools.
POOLS_PER_SHELF = 256

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tier long, "
    "step_group long, rank long, cost long, ids binary"
)


class Piece(NamedTuple):
    """A contiguous token span of the document at index ``row`` in a pool. Pieces sort by length."""

    length: int
    row: int
    start: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    tiers: Sequence[int] = TIERS,
    ranks: int = 8,
    text_per_pool: int = 8 << 20,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack the tokens into sequences. Return one row per document piece.

    ``start`` and ``length`` locate a piece within its document's ``doc_tokens`` token ids; ``ids`` stores its tokens as
    little-endian unsigned 32-bit integers. ``sequence_id`` and ``offset`` locate it in a sequence of size ``tier``,
    which is assigned to ``rank`` in ``step_group``. At most one sequence per pool and one step group per tier are
    incomplete.

    A null or empty text produces only ``end_id``, and a long text spans several sequences. Every row is packed,
    including duplicates and rows with a null id. Ties in length are broken by id and text, so the result does not
    depend on input order or partitioning.
    """
    docs = select_id_and_text(docs)
    pools = max(1, math.ceil(total_bytes(docs) / text_per_pool))
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    pack = partial(
        _pack_pool,
        tokenizer=tokenizer,
        end_id=end_id,
        tiers=sorted(tiers),
        ranks=ranks,
        pools=pools,
    )
    pieces = stage(
        map_groups(
            _assign_pools(docs, pools, text_per_pool), "pool", pack, _PIECE_SCHEMA
        )
    )
    regrouped = _group_leftovers(
        pieces.filter(F.isnull("step_group")), sorted(tiers), ranks, pools
    )
    return pieces.filter(F.isnotnull("step_group")).unionByName(regrouped).drop("cost")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``doc_ids`` and the ``offsets`` where attention masks reset."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id", "tier", "step_group", "rank").agg(
        sorted_pieces
    )
    return sequences.withColumns(
        {
            "doc_ids": F.col("pieces.doc_id"),
            "offsets": F.col("pieces.offset"),
            "ids": F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ),
        }
    ).drop("pieces")


def plan_sequences(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Pack documents of the given lengths and return the sequences for each tier. ``tiers`` must be ascending."""
    max_tier = tiers[-1]
    pending = sorted(
        Piece(min(max_tier, length - start), row, start)
        for row, length in enumerate(lengths)
        for start in range(0, length, max_tier)
    )
    sequences_by_tier = {tier: [] for tier in tiers}
    for lower_tier, tier in reversed(list(itertools.pairwise([0, *tiers]))):
        split = bisect.bisect_left(pending, (lower_tier + 1,))
        windows = _best_fit_decreasing(pending[split:], tier)
        pending = pending[:split]
        windows.sort(key=_count_tokens)
        while windows:
            window = windows.pop()
            _fill_window(window, tier, pending)
            # Once the shorter tiers are exhausted, unpack the emptiest windows to fill the fuller ones.
            while windows and _count_tokens(window) < tier:
                pending = sorted(windows.pop(0))
                _fill_window(window, tier, pending)
            sequences_by_tier[
                tiers[bisect.bisect_left(tiers, _count_tokens(window))]
            ].append(window)
            if not windows and pending and pending[-1].length > lower_tier:
                windows.append([pending.pop()])
    return sequences_by_tier


def balance_steps(
    sequences: list[list[Piece]], per_rank: int, ranks: int
) -> Iterator[list[tuple[int, list[Piece]]]]:
    """Yield groups of sequences with similar attention cost, each assigned to ranks in snake (zigzag) order."""
    rank_order = [*range(ranks), *reversed(range(ranks))]
    by_cost = sorted(sequences, key=_attention_cost, reverse=True)
    for group in itertools.batched(by_cost, per_rank * ranks):
        yield list(zip(itertools.cycle(rank_order), group))


def _assign_pools(docs: DataFrame, pools: int, text_per_pool: int) -> DataFrame:
    """Assign each document a ``pool`` and the number of ``copies`` to pack in that pool.

    Rows with the same id and text share a hash key. Skewed keys are counted and distributed round-robin across pools.
    There are only a few such keys per pool, and as long as they can be broadcast, finding them shuffles no text.
    """
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    group_bytes = F.sum(F.octet_length("text").cast("long") + 16)
    is_skewed = (F.count("*") > 1) & (group_bytes > MAX_DUPLICATE_SHARE * text_per_pool)
    skewed_keys = broadcast_if_small(
        stage(
            docs.groupBy("key")
            .agg(is_skewed.alias("large"))
            .filter("large")
            .select("key")
        )
    )

    base_pool = F.pmod("key", F.lit(pools))
    unskewed = docs.join(skewed_keys, "key", "left_anti").select(
        "doc_id", "text", base_pool.alias("pool"), F.lit(1).alias("copies")
    )
    skewed_counts = (
        docs.join(skewed_keys, "key", "left_semi")
        .groupBy("doc_id", "text", "key")
        .count()
    )
    salted = skewed_counts.withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.least("count", F.lit(pools)) - 1))
    )
    pool = (base_pool + F.col("turn")) % pools
    copies = F.ceil((F.col("count") - F.col("turn")) / pools)
    return unskewed.unionByName(
        salted.select("doc_id", "text", pool.alias("pool"), copies.alias("copies"))
    )


def _group_leftovers(
    pieces: DataFrame, tiers: list[int], ranks: int, pools: int
) -> DataFrame:
    """Assign leftover sequences to step groups across pools, as :func:`balance_steps` does within a pool.

    Sequences are ranked within their shard of pools (``shelf``), then offset by the sequence count of earlier shards.
    """
    sharded = pieces.withColumn(
        "shelf", F.floor(F.col("sequence_id") % pools / POOLS_PER_SHELF)
    )
    counts = sharded.filter(F.col("offset") == 0).groupBy("tier", "shelf").count()
    shard_offset = F.sum("count").over(
        Window.partitionBy("tier").orderBy("shelf")
    ) - F.col("count")
    by_cost = Window.partitionBy("tier", "shelf").orderBy(F.desc("cost"), "sequence_id")
    ranked = sharded.join(counts.withColumn("earlier", shard_offset), ["tier", "shelf"])
    ranked = ranked.withColumn(
        "place", F.col("earlier") + F.dense_rank().over(by_cost) - 1
    )

    group_size = F.floor(tiers[-1] / F.col("tier")) * ranks
    group = (
        F.floor(F.col("place") / group_size) * len(tiers)
        + F.array_position(F.lit(tiers), F.col("tier"))
        - 1
    )
    cycle_pos = F.col("place") % group_size % (2 * ranks)
    step_columns = {
        "step_group": group * (pools + 1) + pools,
        "rank": F.least(cycle_pos, 2 * ranks - 1 - cycle_pos),
    }
    return ranked.withColumns(step_columns).select(*pieces.columns)


def _attention_cost(window: list[Piece]) -> int:
    return sum(piece.length**2 for piece in window)


def _count_tokens(window: list[Piece]) -> int:
    return sum(piece.length for piece in window)


def _best_fit_decreasing(pieces: list[Piece], size: int) -> list[list[Piece]]:
    """Place sorted pieces, longest first, each into the window with the least remaining capacity that fits it."""
    windows, capacities = [], []
    for piece in reversed(pieces):
        pos = bisect.bisect_left(capacities, (piece.length,))
        capacity, window_idx = (
            capacities.pop(pos) if pos < len(capacities) else (size, len(windows))
        )
        if window_idx == len(windows):
            windows.append([])
        windows[window_idx].append(piece)
        bisect.insort(capacities, (capacity - piece.length, window_idx))
    return windows


def _fill_window(window: list[Piece], size: int, pending: list[Piece]) -> None:
    """Move pieces from the sorted list ``pending`` into ``window`` until the window is full or the list is empty."""
    gap = size - _count_tokens(window)
    while gap and pending:
        piece = pending.pop(max(0, bisect.bisect_left(pending, (gap + 1,)) - 1))
        if piece.length > gap:
            bisect.insort(
                pending, Piece(piece.length - gap, piece.row, piece.start + gap)
            )
            piece = piece._replace(length=gap)
        window.append(piece)
        gap -= piece.length


def _pack_pool(
    docs: pa.Table,
    tokenizer: Broadcast[str],
    end_id: int,
    tiers: list[int],
    ranks: int,
    pools: int,
) -> pa.Table:
    pool = docs["pool"][0].as_py()
    encoder = encoder_for(tokenizer.value)
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    encoded = (
        encoder.encode(batch["text"], end_id)
        for batch in split_batches_by_size(docs.to_batches(), TEXT_BYTES_PER_CALL)
    )
    ids, doc_tokens = map(np.concatenate, zip(*encoded))
    source_rows = np.repeat(np.arange(len(docs)), docs["copies"].to_numpy())

    # Ids are interleaved across pools, which makes them globally unique without coordination. Step group ids reserve
    # one extra slot in each stride for groups formed across pools.
    records, sequence_ids, step_ids = (
        [],
        itertools.count(pool, pools),
        itertools.count(pool, pools + 1),
    )
    for tier, sequences in plan_sequences(
        doc_tokens[source_rows].tolist(), tiers
    ).items():
        per_rank = tiers[-1] // tier
        for step in balance_steps(sequences, per_rank, ranks):
            step_id = next(step_ids) if len(step) == per_rank * ranks else None
            for (rank, pieces), sequence_id in zip(step, sequence_ids):
                offsets = itertools.accumulate(
                    (piece.length for piece in pieces), initial=0
                )
                step_fields = (tier, step_id, rank, _attention_cost(pieces))
                records += [
                    (*piece, sequence_id, offset, *step_fields)
                    for piece, offset in zip(pieces, offsets)
                ]

    columns = [pa.array(column, pa.int64()) for column in zip(*records)]
    (lengths, rows, starts), placement_columns = (
        column.to_numpy() for column in columns[:3]
    ), columns[3:]
    rows = source_rows[rows]
    token_starts = lengths_to_offsets(doc_tokens)[rows] + starts
    packed_ids = np.concatenate(
        [ids[start : start + length] for start, length in zip(token_starts, lengths)]
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"].take(rows),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[rows],
            **dict(
                zip(
                    ("sequence_id", "offset", "tier", "step_group", "rank", "cost"),
                    placement_columns,
                )
            ),
            "ids": to_binary_array(
                packed_ids.astype("<u4", copy=False), lengths_to_offsets(lengths)
            ).cast(pa.binary()),
        }
    )
