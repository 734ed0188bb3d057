"""Tests for language identification: accuracy on unseen texts and handling of empty or degenerate input."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import row_multiset, documents, prose
from wearline.llm.language_id import (
    LanguageModel,
    fit_linear_svm,
    identify_languages,
    filter_by_language_confidence,
    vectorize_texts,
)
from wearline.llm.queries import document_languages, read_corpus_table

# Synthetic languages. Languages in the same family share all but one syllable.
NORTH = "sk tr und ing ok vid".split()
SOUTH = "la mo ri na ce pu".split()
SYLLABLES = {
    "n1": [*NORTH, "ø"],
    "n2": [*NORTH, "ä"],
    "n3": [*NORTH, "ij"],
    "s1": [*SOUTH, "ção"],
    "s2": [*SOUTH, "ñe"],
}


def make_labelled_rows(seed, rows_per_language):
    rng = random.Random(seed)
    languages = list(SYLLABLES) * rows_per_language
    return [
        (doc_id, prose(rng, 40, SYLLABLES[language]), language)
        for doc_id, language in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_rows(0, 60),
        (900, None, "n1"),
        (901, "123", "digits"),
        (902, "no label", None),
    ]
    return LanguageModel.fit(documents(spark, rows, "lang"), texts_per_language=25)


def test_detects_families_and_distinguishes_similar_languages(spark, model):
    rows = make_labelled_rows(1, 40)
    predicted = dict(
        identify_languages(documents(spark, rows, "lang"), model)
        .select("doc_id", "lang_pred")
        .collect()
    )
    assert model.families == [("n1", "n2", "n3"), ("s1", "s2")]
    assert sum(
        predicted[doc_id] == language for doc_id, _, language in rows
    ) >= 0.98 * len(rows)


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(2)
    mixed_text = (
        f"{prose(rng, 5000, SYLLABLES['n1'])} {prose(rng, 100_000, SYLLABLES['s2'])}"
    )
    uppercase_text = prose(rng, 50, SYLLABLES["n2"]).upper()
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 € …"),
            (4, mixed_text),
            (5, uppercase_text),
            (5, uppercase_text),
            (None, uppercase_text),
        ],
    )

    results = sorted(
        identify_languages(docs, model).collect(), key=lambda row: row.doc_id or 9
    )
    assert [row.lang_pred for row in results] == [
        "und",
        "und",
        "und",
        "s2",
        "n2",
        "n2",
        "n2",
    ]
    assert [row.score for row in results[:3]] == [0, 0, 0] and all(
        0.5 < row.score <= 1 for row in results[3:]
    )
    assert row_multiset(filter_by_language_confidence(docs, model)) == row_multiset(
        docs.filter("doc_id > 3 or doc_id is null")
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_filters_out_unknown_script(spark, model):
    assert (
        filter_by_language_confidence(
            documents(spark, [(1, "これは日本語の文章です")]), model
        ).collect()
        == []
    )


def test_fit_uses_explicit_families_and_is_independent_of_partitioning(spark):
    docs = documents(spark, make_labelled_rows(3, 8), "lang")
    model_a, model_b = (
        LanguageModel.fit(
            docs.repartition(num_partitions), families={"n1": "x", "s1": "x"}
        )
        for num_partitions in (1, 5)
    )
    assert model_a.families == [("n1", "s1"), ("n2",), ("n3",), ("s2",)]
    assert (model_a.between_families == model_b.between_families).all()


@pytest.mark.parametrize(
    "label, expected", [(None, ("und", 0.0)), ("only", ("only", 1.0))]
)
def test_fit_with_zero_or_one_language(spark, label, expected):
    docs = documents(spark, [(1, "some words", label)], "lang")
    assert (
        tuple(identify_languages(docs, LanguageModel.fit(docs)).first())[1:] == expected
    )


def test_held_out_accuracy_on_sample_corpus(spark, fleet_dir):
    held_out_df = (
        document_languages(spark, fleet_dir)
        .filter("held_out")
        .join(read_corpus_table(spark, fleet_dir), "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))
        ).first()[0]
        > 0.95
    )


def plain_vector(text):
    """Return the square roots of the relative frequencies of hashed 2-, 3- and 4-grams, skipping those that start with two spaces."""
    data = re.sub(rb"[^a-z\x80-\xff]", b" ", f" {text.lower()}   ".encode())
    ngrams = [
        data[i : i + size]
        for i in range(len(data) - 3)
        if data[i : i + 2] != b"  "
        for size in (2, 3, 4)
    ]
    hashes = [
        (int.from_bytes(ngram, "little") + (len(ngram) << 29)) * 0x9E3779B1 % 2**32
        >> 18
        for ngram in ngrams
    ]
    return np.sqrt(
        np.bincount(np.array(hashes, int), minlength=1 << 14) / max(1, len(ngrams))
    )


def test_vectors_and_svm_weights_match_reference_implementations():
    texts = [*(text for _, text, _ in make_labelled_rows(1, 3)), "", "A", "x, 12 y!"]
    vectors = list(vectorize_texts(pa.array(texts)))
    reference_vectors = np.array(list(map(plain_vector, texts)))
    np.testing.assert_allclose(
        [np.bincount(*vector, 1 << 14) for vector in vectors],
        reference_vectors,
        atol=1e-6,
    )

    signs = np.array([1, 1, 1, -1, -1] * 3)
    weights = np.zeros(1 << 14)
    costs = 4 / (2 * np.where(signs > 0, 0.6, 0.4))
    for _ in range(1500):
        hinge_losses = np.maximum(0, 1 - signs * (reference_vectors[:15] @ weights))
        weights -= (
            weights - (2 * costs * hinge_losses * signs) @ reference_vectors[:15]
        ) / 100
    np.testing.assert_allclose(
        fit_linear_svm(vectors[:15], signs, cost=4, epochs=300), weights, atol=1e-5
    )


def test_predictions_match_one_vs_one_voting_and_ties_go_to_first_class(spark, model):
    def vote_one_vs_one(classes, pairwise_weights, vector):
        pairs = [
            (first, second)
            for i, first in enumerate(classes)
            for second in classes[i + 1 :]
        ]
        votes = Counter(
            first if weights @ vector >= 0 else second
            for (first, second), weights in zip(pairs, pairwise_weights)
        )
        return max(classes, key=votes.__getitem__)

    def reference_predict(vector):
        family = vote_one_vs_one(model.families, model.between_families, vector)
        return vote_one_vs_one(
            family, model.within_families[model.families.index(family)], vector
        )

    rows = [row[:2] for row in make_labelled_rows(9, 10)]
    predictions = sorted(identify_languages(documents(spark, rows), model).collect())
    assert [row.lang_pred for row in predictions] == [
        reference_predict(plain_vector(text)) for _, text in rows
    ]
    zero_weights = np.zeros((1, 1 << 14))
    tied_model = LanguageModel(
        [("aa", "bb")],
        zero_weights[:0],
        [zero_weights],
        dict.fromkeys(["aa", "bb"], zero_weights[0] == 0),
    )
    assert tied_model.classify(next(vectorize_texts(pa.array(["any text"])))) == (
        "aa",
        0.5,
    )


def test_fit_rejects_model_exceeding_max_model_bytes(spark):
    with pytest.raises(ValueError, match="max_model_bytes"):
        LanguageModel.fit(
            documents(spark, make_labelled_rows(1, 2), "lang"),
            families={},
            max_model_bytes=9 << 16,
        )
