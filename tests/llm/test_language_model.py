"""Tests comparing the n-gram automaton's scores with a direct evaluation of the smoothing formula."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_matches_sql
from wearline.llm.language_model import Smoothing, score_documents
from wearline.llm.queries import language_model_scores
from wearline.llm.queries_sql import UNIGRAM_SCORES


class ReferenceModel:
    def __init__(self, texts, smoothing):
        self.smoothing, self.counts = smoothing, Counter()
        for tokens in map(self.tokens, texts):
            for order in range(1, smoothing.order + 1):
                self.counts.update(
                    tokens[i : i + order] for i in range(len(tokens) - order + 1)
                )
        self.words = {
            ngram[0]: count
            for ngram, count in self.counts.items()
            if len(ngram) == 1 and ngram != ("start",)
        }
        self.total = sum(self.words.values())

    @staticmethod
    def tokens(text):
        return ("start", *(text or "").encode().lower().split(), "end")

    def probability(self, context, word):
        if not context:
            return (self.counts[word,] + 1) / (self.total + len(self.words) + 1)
        context_count = self.counts[context]
        backoff_prob = self.probability(context[1:], word)
        pseudocount = self.smoothing.strength * context_count**self.smoothing.growth
        return (
            (self.counts[*context, word] + pseudocount * backoff_prob)
            / (context_count + pseudocount)
            if context_count
            else backoff_prob
        )

    def score(self, text, order):
        tokens = self.tokens(text)
        ngrams = (
            (tokens[max(0, i - order + 1) : i], tokens[i])
            for i in range(1, len(tokens))
        )
        return sum(math.log10(self.probability(*ngram)) for ngram in ngrams)


# A fan-out of 3 forces a three-level count exchange, as a very large corpus would.
@pytest.mark.parametrize("order, fan_out", [(1, 1024), (3, 1024), (4, 1024), (2, 3)])
def test_scores_match_reference_model_across_blocks(spark, monkeypatch, order, fan_out):
    monkeypatch.setattr("wearline.llm.count_exchange.MAX_FAN_OUT", fan_out)
    rng = random.Random(4)
    smoothing = Smoothing(order)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(prose(rng, rng.randint(1, 400), "aBé") for _ in range(40)),
        prose(rng, 30_000),
    ]
    rows = [*enumerate(texts), (20, texts[20]), (None, "a b start end")]
    model = ReferenceModel(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 3], smoothing
    )

    scores = score_documents(
        documents(spark, rows), F.col("doc_id") % 3 > 0, smoothing, text_per_block=3000
    ).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scores:
        text = dict(rows)[row.doc_id]
        tokens = model.tokens(text)[1:]
        assert (row.n_tokens, row.train_tokens) == (len(tokens), model.total)
        assert row.n_known == sum(token in model.words for token in tokens)
        assert (row.base_score, row.score) == pytest.approx(
            (model.score(text, 1), model.score(text, order))
        )


@pytest.mark.parametrize("context", [(), (b"a",), ("start", b"a"), (b"b", b"new")])
def test_smoothed_probabilities_sum_to_one(context):
    model = ReferenceModel(["a b a c", "a a", ""], Smoothing())
    assert sum(
        model.probability(context, word) for word in [*model.words, "unknown"]
    ) == pytest.approx(1)


def test_word_order_affects_scores_of_unseen_texts(spark):
    rows = [*((doc_id, f"the cat sat on the mat {doc_id}") for doc_id in range(30))]
    rows += [(-1, "the cat sat on the mat"), (-2, "mat the on the sat cat")]
    scores = {
        row.doc_id: row
        for row in score_documents(
            documents(spark, rows), F.col("doc_id") >= 0
        ).collect()
    }
    assert scores[-1].base_score == pytest.approx(scores[-2].base_score)
    assert scores[-1].score > scores[-1].base_score > scores[-2].score


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = score_documents(documents(spark, [(1, "a b")]), F.lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (
        3,
        0,
        0,
        0.0,
        0.0,
    )
    assert score_documents(documents(spark, []), F.lit(True)).collect() == []


def test_query_matches_sql_and_beats_unigram_baseline_on_held_out_texts(
    spark, fleet_dir
):
    scores = language_model_scores(spark, fleet_dir)
    assert_matches_sql(scores.drop("score", "perplexity"), UNIGRAM_SCORES, fleet_dir)
    assert (
        scores.filter("held_out")
        .agg(F.sum(F.col("score") - F.col("base_score")))
        .first()[0]
        > 0
    )
