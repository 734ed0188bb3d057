"""N-gram language model scoring with a weighted backoff automaton.

Every training n-gram is counted, so the model is as large as the corpus and always stays distributed. Texts are
stored in blocks of under a million tokens. For each order, a block sends its distinct n-grams with their local counts
and receives the corpus-wide totals (:mod:`wearline.llm.count_exchange`). It uses these totals to build the part of
the automaton reachable from its own texts, then traverses it to score them.

Smoothing interpolates each context ``h`` with the next shorter one, down to add-one unigrams with one extra slot for
out-of-vocabulary words::

    P(w | h) = (c(hw) + a(h) P(w | shorter h)) / (c(h) + a(h))        a(h) = strength * c(h) ** growth

This is Witten-Bell smoothing with the number of distinct words following ``h`` estimated by Heaps' law, so shards
only need counts. Words and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.arrays import (
    flat,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack,
    concat_ranges,
    run_offsets,
    split_batches_by_size,
    unpack,
    rolling_hashes,
)
from wearline.llm.count_exchange import (
    FIRST_STORED_REQUESTER_ID,
    REQUEST_SCHEMA,
    CountExchange,
    decode_totals,
)
from wearline.llm.model_files import ModelArtifact
from wearline.llm.runtime import (
    Batches,
    select_id_and_text,
    map_batches,
    map_cogroups,
    stage,
)
from wearline.llm.words import split_words

LANE_TOKENS = 128
TEXT_BYTES_PER_BLOCK = 4 << 20

# Word ids are local to a block and start at 2. Ids 0 and 1 are the start and end markers, which use these hashes.
START, END = 0, 1
_BOUNDARY_MARKER_HASHES = np.array([0x5851F42D4C957F2D, 0x14057B7EF767814F], np.uint64)
ROOT = 0

_BLOCK_SCHEMA = (
    "doc_ids array<long>, trains array<boolean>, lengths array<long>, words binary, hashes binary, "
    "tokens long, train_tokens long"
)
_SCORE_SCHEMA = "doc_id long, trained_on boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class Smoothing:
    """The maximum n-gram order and the parameters that set how much probability a context reserves for unseen words."""

    order: int = 3
    strength: float = 8.0
    growth: float = 0.7

    def __post_init__(self):
        if self.order < 1 or self.strength <= 0:
            raise ValueError("The order and the strength must be positive")


def score_documents(
    docs: DataFrame,
    is_train: Column,
    smoothing: Smoothing = Smoothing(),
    *,
    text_per_block: int = TEXT_BYTES_PER_BLOCK,
) -> DataFrame:
    """Train a model on the rows where ``is_train`` is true and use it to score every row.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end marker. Returns ``n_tokens``, the
    number of those seen in training (``n_known``), the total ``train_tokens``, the text's log10 probability under the
    full model (``score``) and under unigrams only (``base_score``), and ``perplexity``.

    A null or empty text consists of the end marker only, and long texts are not truncated. Every row is counted and
    scored, including duplicates and rows with a null id. A null ``is_train`` is treated as false. With no training
    data, all tokens are out of vocabulary and scores are 0.
    """
    return _compute_scores(
        *_materialize_blocks(docs, is_train, text_per_block), smoothing
    )


@dataclass(frozen=True)
class NgramModel:
    """A table of n-gram ``counts`` from one corpus, used to score other corpora."""

    counts: DataFrame
    train_tokens: int
    smoothing: Smoothing

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        smoothing: Smoothing = Smoothing(),
        *,
        text_per_block: int = TEXT_BYTES_PER_BLOCK,
    ) -> NgramModel:
        """Count the n-grams of all rows, tokenized as in :func:`score_documents`."""
        blocks_df, num_tokens, _ = _materialize_blocks(
            docs, F.lit(True), text_per_block
        )
        exchange = CountExchange.for_keys(num_tokens)
        count_dfs = [
            stage(
                exchange.sums(_questions(blocks_df, order, exchange)).withColumn(
                    "order", F.lit(order)
                )
            )
            for order in range(1, smoothing.order + 1)
        ]
        return cls(
            functools.reduce(DataFrame.unionByName, count_dfs), num_tokens, smoothing
        )

    def score(
        self, docs: DataFrame, *, text_per_block: int = TEXT_BYTES_PER_BLOCK
    ) -> DataFrame:
        """Score ``docs`` as :func:`score_documents` scores held-out rows, omitting the ``trained_on`` column."""
        blocks_df, num_tokens, _ = _materialize_blocks(
            docs, F.lit(False), text_per_block
        )
        key_counts_df = self.counts.groupBy("order").agg(F.sum("n_keys").alias("keys"))
        max_keys = num_tokens + (key_counts_df.agg(F.max("keys")).first()[0] or 0)
        return _compute_scores(
            blocks_df, max_keys, self.train_tokens, self.smoothing, self.counts
        ).drop("trained_on")

    def save(self, path: str) -> None:
        """Save the model. The counts table is written by the executors."""
        metadata = {
            "train_tokens": self.train_tokens,
            "smoothing": asdict(self.smoothing),
        }
        ModelArtifact("n-grams", metadata, table=self.counts).write(
            self.counts.sparkSession, path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NgramModel:
        """Load a model written by :meth:`save`."""
        _, metadata, _, counts_df = ModelArtifact.read(spark, path, "n-grams")
        return cls(
            counts_df, metadata["train_tokens"], Smoothing(**metadata["smoothing"])
        )


@dataclass(frozen=True)
class TokenBlock:
    """Texts encoded as word ids, each wrapped in start and end markers. ``hashes`` maps each id to its hash."""

    words: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> TokenBlock:
        """Tokenize texts into a block."""
        words, offsets, hashes = split_words(pc.ascii_lower(texts))
        boundaries = np.column_stack([offsets[:-1], offsets[1:]]).ravel()
        tokens = np.insert(
            words + len(_BOUNDARY_MARKER_HASHES),
            boundaries,
            np.tile([START, END], len(texts)),
        )
        return cls(
            tokens,
            offsets + 2 * np.arange(len(offsets)),
            np.concatenate([_BOUNDARY_MARKER_HASHES, hashes]),
        )

    @classmethod
    def of_row(cls, row: pa.RecordBatch | pa.Table) -> TokenBlock:
        """Deserialize a block from its stored row."""
        hashes = np.frombuffer(row["hashes"][0].as_py(), np.uint64)
        return cls(
            unpack(row["words"][0].as_py(), np.int32),
            lengths_to_offsets(flat(row["lengths"])),
            hashes,
        )

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes, their end positions grouped by hash, and the group offsets."""
        starts = concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - order + 1, 0)
        )
        keys = rolling_hashes(self.hashes[self.words], order)[starts]
        sort_idx = np.argsort(keys)
        keys = keys[sort_idx]
        offsets = run_offsets(keys)
        return keys[offsets[:-1]], starts[sort_idx] + (order - 1), offsets


@dataclass(frozen=True)
class BackoffAutomaton:
    """A weighted automaton whose states are n-gram contexts.

    A regular arc consumes a word; a failure arc consumes nothing and backs off to the next shorter context. Arcs are
    sorted by ``state * alphabet + word``, and all weights are log10 probabilities. The root (the empty context) has an
    arc for every word, so its arcs come first and backoff always terminates.
    """

    alphabet: int
    arc_keys: np.ndarray
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    @classmethod
    def build(
        cls,
        block: TokenBlock,
        counts: Sequence[np.ndarray],
        smoothing: Smoothing,
        unigram_total: int,
    ) -> BackoffAutomaton:
        """Build the states and arcs reachable from a block's texts.

        ``counts`` holds one array per order with the training count of each of the block's distinct n-grams.
        ``unigram_total`` is the denominator of the unigram probabilities.
        """
        alphabet_size = len(block.hashes)
        arcs = []
        failure_arcs = [(np.zeros(1), np.full(1, ROOT, np.int32))]
        # These arrays describe the previous order's n-grams, starting with the empty n-gram.
        ngram_ids = np.zeros(len(block.words), np.int32)
        ngram_states = np.full(1, ROOT, np.int32)
        probability = np.ones(1)
        backoff_mass = np.ones(1)
        total_mass = np.full(1, float(unigram_total))
        for order, count in enumerate(counts, start=1):
            _, ends, offsets = block.ngrams(order)
            sample_ends = ends[offsets[:-1]]
            context = ngram_ids[sample_ends - 1]
            suffix = ngram_ids[sample_ends]
            probability = (
                count + backoff_mass[context] * probability[suffix]
            ) / total_mass[context]
            backoff_mass = smoothing.strength * np.maximum(count, 1) ** smoothing.growth
            total_mass = count + backoff_mass

            sources = ngram_states[context]
            targets = ngram_states[suffix]
            if order < smoothing.order:
                seen = np.flatnonzero(count)
                first_state = sum(len(weights) for weights, _ in failure_arcs)
                failure_arcs.append(
                    (np.log10(backoff_mass[seen] / total_mass[seen]), targets[seen])
                )
                targets[seen] = first_state + np.arange(len(seen))
            arc_ngrams = np.flatnonzero((count > 0) | (order == 1))
            keys = (
                sources[arc_ngrams] * np.int64(alphabet_size)
                + block.words[sample_ends[arc_ngrams]]
            )
            sort_idx = np.argsort(keys)
            arcs.append(
                (
                    keys[sort_idx],
                    np.log10(probability[arc_ngrams[sort_idx]]),
                    targets[arc_ngrams[sort_idx]],
                )
            )
            ngram_ids[ends], ngram_states = offsets_to_parent_indices(offsets), targets
        return cls(
            alphabet_size,
            *map(np.concatenate, zip(*arcs)),
            *map(np.concatenate, zip(*failure_arcs)),
        )

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word. Return the next states and the summed weights of the arcs taken."""
        states = states.copy()
        weights = np.zeros(len(words))
        pending = np.arange(len(words))
        while len(pending):
            keys = states[pending] * np.int64(self.alphabet) + words[pending]
            arcs = self._nearest_arcs(keys)
            found = self.arc_keys[arcs] == keys
            matched = pending[found]
            arcs = arcs[found]
            pending = pending[~found]
            weights[matched] += self.arc_weights[arcs]
            states[matched] = self.arc_targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return states, weights

    def score(self, block: TokenBlock, context_length: int) -> np.ndarray:
        """Return each text's log10 probability by summing its token weights from left to right.

        A state depends only on the last ``context_length`` words, so texts are split into lanes that advance in
        lockstep. Each lane first reads that many preceding words, without scoring them, to initialize its state.
        """
        lane_counts = -(-(np.diff(block.offsets) - 1) // LANE_TOKENS)
        text_idx = offsets_to_parent_indices(lengths_to_offsets(lane_counts))
        text_starts = block.offsets[text_idx]
        text_ends = block.offsets[text_idx + 1]
        lane_starts = (
            text_starts
            + 1
            + LANE_TOKENS * concat_ranges(np.zeros_like(lane_counts), lane_counts)
        )
        states = np.full(len(text_idx), ROOT, np.int32)
        lane_scores = np.zeros(len(text_idx))
        for step in range(-context_length, LANE_TOKENS):
            active = np.flatnonzero(
                (lane_starts + step >= text_starts) & (lane_starts + step < text_ends)
            )
            states[active], weights = self.step(
                states[active], block.words[lane_starts[active] + step]
            )
            if step >= 0:
                lane_scores[active] += weights
        return np.bincount(text_idx, lane_scores)

    def _nearest_arcs(self, keys: np.ndarray) -> np.ndarray:
        """Return the arc index for each key, or a neighboring index if absent. A root arc's key equals its index."""
        arcs = keys.copy()
        non_root = np.flatnonzero(keys >= self.alphabet)
        non_root = non_root[np.argsort(keys[non_root])]
        arcs[non_root] = np.searchsorted(self.arc_keys, keys[non_root]).clip(
            max=len(self.arc_keys) - 1
        )
        return arcs


def _split_into_blocks(batches: Batches, size: int) -> Batches:
    for batch in split_batches_by_size(batches, size):
        block = TokenBlock.of_texts(batch["text"])
        token_counts = np.diff(block.offsets) - 1
        yield pa.record_batch(
            {
                "doc_ids": to_list_array(batch["doc_id"]),
                "trains": to_list_array(batch["trains"]),
                "lengths": to_list_array(token_counts + 1),
                "words": [pack(block.words)],
                "hashes": [block.hashes.tobytes()],
                "tokens": [token_counts.sum()],
                "train_tokens": [
                    token_counts[batch["trains"].to_numpy(zero_copy_only=False)].sum()
                ],
            }
        )


def _materialize_blocks(
    docs: DataFrame, is_train: Column, size: int
) -> tuple[DataFrame, int, int]:
    """Materialize texts as token blocks with unique ids. Return the blocks and the total and training token counts."""
    docs = select_id_and_text(docs, F.coalesce(is_train, F.lit(False)).alias("trains"))
    blocks_df = map_batches(docs, partial(_split_into_blocks, size=size), _BLOCK_SCHEMA)
    blocks_df = stage(blocks_df.withColumn("block", F.monotonically_increasing_id()))
    num_tokens, train_tokens = (
        total or 0
        for total in blocks_df.agg(F.sum("tokens"), F.sum("train_tokens")).first()
    )
    return blocks_df, num_tokens, train_tokens


def _compute_scores(
    blocks_df: DataFrame,
    max_keys: int,
    train_tokens: int,
    smoothing: Smoothing,
    stored_counts: DataFrame | None = None,
) -> DataFrame:
    """Score blocks using their own training counts plus any ``stored_counts``.

    ``max_keys`` is an upper bound on the number of n-grams of any one order.
    """
    exchange = CountExchange.for_keys(max_keys)
    response_dfs = []
    for order in range(1, smoothing.order + 1):
        requests_df = _questions(blocks_df, order, exchange)
        if stored_counts is not None:
            requests_df = requests_df.unionByName(
                exchange.hand_in(stored_counts.filter(F.col("order") == order))
            )
        response_dfs.append(
            exchange.answer(requests_df).withColumn("order", F.lit(order))
        )
    # Exclude the start marker from the vocabulary: it is counted as a context but is not a token.
    vocab_size = max(0, (response_dfs[0].agg(F.sum("first_seen")).first()[0] or 0) - 1)

    totals_df = functools.reduce(DataFrame.unionByName, response_dfs).filter(
        F.col("asker") < FIRST_STORED_REQUESTER_ID
    )
    score_fn = partial(
        _score_block,
        smoothing=smoothing,
        train_tokens=train_tokens,
        vocabulary=vocab_size,
    )
    scores_df = map_cogroups(
        blocks_df.groupBy("block"), totals_df.groupBy("asker"), score_fn, _SCORE_SCHEMA
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _questions(blocks_df: DataFrame, order: int, exchange: CountExchange) -> DataFrame:
    """Build the count exchange requests for each block's n-grams of the given order."""
    return map_batches(
        blocks_df.drop("doc_ids"),
        partial(_count_block_ngrams, order=order, exchange=exchange),
        REQUEST_SCHEMA,
    )


def _count_block_ngrams(
    batches: Batches, order: int, exchange: CountExchange
) -> Batches:
    for batch in batches:
        for row in (batch.slice(i, 1) for i in range(len(batch))):
            block = TokenBlock.of_row(row)
            keys, ends, offsets = block.ngrams(order)
            if len(keys):
                is_train = np.repeat(flat(row["trains"]), np.diff(block.offsets))
                yield exchange.ask(
                    row["block"][0].as_py(),
                    keys,
                    np.diff(lengths_to_offsets(is_train[ends])[offsets]),
                )


def _score_block(
    row: pa.Table,
    answers: pa.Table,
    smoothing: Smoothing,
    train_tokens: int,
    vocabulary: int,
):
    block = TokenBlock.of_row(row)
    unigram_total = train_tokens + vocabulary + 1
    counts = [
        decode_totals(answers.filter(pc.equal(answers["order"], order)))
        for order in range(1, smoothing.order + 1)
    ]
    automaton = BackoffAutomaton.build(block, counts, smoothing, unigram_total)

    word_counts = np.empty_like(counts[0])
    word_counts[np.argsort(rolling_hashes(block.hashes, 1))] = counts[0]
    is_known = word_counts > 0
    unigram_weights = automaton.arc_weights[: automaton.alphabet].copy()
    is_known[START], unigram_weights[START] = False, 0.0
    return pa.table(
        {
            "doc_id": pc.list_flatten(row["doc_ids"]),
            "trained_on": pc.list_flatten(row["trains"]),
            "n_tokens": np.diff(block.offsets) - 1,
            "n_known": np.add.reduceat(
                is_known[block.words], block.offsets[:-1], dtype=np.int64
            ),
            "train_tokens": np.full(len(block.offsets) - 1, train_tokens),
            "base_score": np.add.reduceat(
                unigram_weights[block.words], block.offsets[:-1]
            ),
            "score": automaton.score(block, smoothing.order - 1),
        }
    )
