"""Tests for sequence packing: every token is packed exactly once and sequences are filled to capacity."""

import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, row_multiset, documents, prose
from wearline.llm.packing import (
    TIERS,
    Piece,
    assemble_sequences,
    balance_steps,
    pack_documents,
    plan_sequences,
)
from wearline.llm.tokenizing import tokenizer_path


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=40))
def test_plan_covers_every_token_with_at_most_one_partial_sequence(lengths):
    plan = plan_sequences(lengths, (4, 8, 16))
    gaps = [
        tier - sum(piece.length for piece in pieces)
        for tier, sequences in plan.items()
        for pieces in sequences
    ]
    pieces = [
        piece
        for sequences in plan.values()
        for sequence in sequences
        for piece in sequence
    ]

    tokens = sorted(
        (piece.row, piece.start + offset)
        for piece in pieces
        for offset in range(piece.length)
    )
    assert tokens == [
        (row, token) for row, length in enumerate(lengths) for token in range(length)
    ]
    assert min(gaps, default=0) >= 0 and np.count_nonzero(gaps) <= 1


def reference_best_fit(lengths, size):
    """Return the document indices in each bin under best-fit-decreasing bin packing."""
    bins = []
    for row in sorted(
        range(len(lengths)), key=lambda row: (lengths[row], row), reverse=True
    ):
        loads = {
            i: sum(lengths[packed_row] for packed_row in bin_rows)
            for i, bin_rows in enumerate(bins)
        }
        if candidate_bins := [
            i for i, load in loads.items() if load + lengths[row] <= size
        ]:
            bins[max(candidate_bins, key=loads.get)].append(row)
        else:
            bins.append([row])
    return bins


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(2, 16), max_size=25))
def test_tier_packing_matches_best_fit_decreasing_before_gap_filling(lengths):
    plan = plan_sequences([*lengths, *[1] * 400], (1, 16))
    packed = [
        [piece.row for piece in pieces if piece.row < len(lengths)]
        for pieces in plan[16]
    ]
    assert sorted(packed) == sorted(reference_best_fit(lengths, 16))
    assert 16 * len(plan[16]) + len(plan[1]) == sum(lengths) + 400


def test_fills_gaps_in_long_sequences_with_whole_documents_from_shorter_tiers():
    plan = plan_sequences([21, 13, 3, 3, 4], (4, 8, 16))
    assert plan[16] == [[Piece(16, 0, 0)], [Piece(13, 1, 0), Piece(3, 3, 0)]]
    assert plan[8] == [[Piece(5, 0, 16), Piece(3, 2, 0)]]
    assert plan[4] == [[Piece(4, 4, 0)]]


def test_balances_attention_cost_across_ranks_in_each_step():
    sequences = [
        [Piece(length, 0, 0), Piece(1000 - length, 1, 0)]
        for length in range(500, 980, 10)
    ]
    steps = list(
        balance_steps(random.Random(0).sample(sequences, 48), per_rank=2, ranks=4)
    )
    assert len(steps) == 6
    for step in steps:
        costs = Counter()
        for rank, pieces in step:
            costs[rank] += sum(piece.length**2 for piece in pieces)
        assert len(costs) == 4 and max(costs.values()) < 1.01 * min(costs.values())


def test_pieces_reconstruct_documents_and_fill_sequences(spark):
    rng = random.Random(7)
    path = tokenizer_path("word_bpe_49k.json")
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 50_000),
        *(prose(rng, int(rng.expovariate(1 / 300))) for _ in range(300)),
    ]
    rows = [*enumerate(texts), (40, texts[40]), (None, "no id")]
    docs = documents(spark, rows)
    tokenizer = Tokenizer.from_file(path)
    packed = pack_documents(docs, path, end_id=2, text_per_pool=400_000)
    pieces = sorted(packed.collect(), key=lambda piece: piece.offset)

    expected = Counter()
    actual = Counter()
    sequences = defaultdict(bytes)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update(
            (doc_id, len(ids), position, token) for position, token in enumerate(ids)
        )
    for piece in pieces:
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, position, token)
            for position, token in enumerate(ids, piece.start)
        )
        assert (piece.length, 4 * piece.offset) == (
            len(ids),
            len(sequences[piece.sequence_id]),
        )
        sequences[piece.sequence_id] += piece.ids
    assert actual == expected

    assembled = assemble_sequences(packed).collect()
    gaps = [row.tier - len(row.ids) // 4 for row in assembled]
    assert (
        len(assembled) == len(sequences)
        and {row.sequence_id: row.ids for row in assembled} == sequences
    )
    assert {row.tier for row in assembled} == set(TIERS)
    assert min(gaps) == 0 and np.count_nonzero(gaps) <= 3
    assert row_multiset(
        pack_documents(docs.repartition(7), path, end_id=2, text_per_pool=400_000)
    ) == row_multiset(packed)


def test_fills_step_groups_across_pools(spark, monkeypatch):
    monkeypatch.setattr("wearline.llm.packing.POOLS_PER_SHELF", 4)
    rng = random.Random(8)
    path = tokenizer_path("word_bpe_49k.json")
    docs = documents(
        spark, enumerate(prose(rng, int(rng.expovariate(1 / 6))) for _ in range(1500))
    )
    packed = pack_documents(
        docs, path, end_id=2, tiers=(16, 32, 64), ranks=4, text_per_pool=4000
    )

    token_budgets = defaultdict(Counter)
    for row in (sequences := assemble_sequences(packed).collect()):
        token_budgets[row.step_group, row.tier][row.rank] += row.tier
    underfilled_tiers = [
        tier
        for (_, tier), budget in token_budgets.items()
        if budget != dict.fromkeys(range(4), 64)
    ]
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert len({group for group, _ in token_budgets}) == len(
        token_budgets
    ) > 40 and len(underfilled_tiers) == len(set(underfilled_tiers))


def test_distributes_duplicate_rows_evenly_across_pools(spark):
    path = tokenizer_path("word_bpe_49k.json")
    text = "one and the same row " * 4
    num_pools = 10
    docs = documents(spark, [(None, text)] * 603 + [(1, text)] * 396 + [(2, text)])
    pieces = pack_documents(docs, path, end_id=2, text_per_pool=10_000).collect()

    ids = [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 2]
    actual, docs_per_pool = Counter(), Counter()
    for piece in pieces:
        actual.update(
            (piece.doc_id, *x)
            for x in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
        )
        docs_per_pool[piece.sequence_id % num_pools] += piece.start == 0
    assert actual == {
        (doc_id, *x): n
        for doc_id, n in [(None, 603), (1, 396), (2, 1)]
        for x in enumerate(ids)
    }
    assert max(docs_per_pool.values()) <= 102


def test_handles_empty_input(spark):
    assert (
        pack_documents(
            documents(spark, []), tokenizer_path("word_bpe_49k.json"), end_id=2
        ).collect()
        == []
    )
