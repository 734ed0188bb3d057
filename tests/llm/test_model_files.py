"""Tests for model persistence: loaded models behave like fitted ones on new rows, and overwrites are atomic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, row_multiset, documents, prose
from tests.support import NAN, assert_same_rows
from wearline.llm.language_id import LanguageModel, identify_languages
from wearline.llm.language_model import NgramModel, Smoothing, score_documents
from wearline.llm.model_files import ModelArtifact
from wearline.llm.quality import QualityModel, QualitySettings, score_quality
from wearline.llm.queries import read_corpus_table
from wearline.llm.vector_codes import (
    QuantizationSettings,
    QuantizationResult,
    quantize_vectors,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "model")


def test_artifact_preserves_array_order_and_survives_failed_write(spark, path):
    with pytest.raises(FileNotFoundError):
        ModelArtifact.read(spark, path, "test")
    ModelArtifact(
        "test", {"a": 0.1}, [np.arange(size) for size in range(12)], spark.range(2)
    ).write(spark, path)
    with pytest.raises(TypeError):
        ModelArtifact("test", {"a": object()}).write(spark, path)

    _, values, arrays, table = ModelArtifact.read(spark, path, "test")
    assert (values, list(map(len, arrays)), table.count()) == (
        {"a": 0.1},
        list(range(12)),
        2,
    )
    with pytest.raises(ValueError, match="not for quality"):
        QualityModel.load(spark, path)


def test_loaded_quality_model_produces_same_scores(spark, small_dir, path):
    docs, labels = (
        read_corpus_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    fitted = QualityModel.fit(docs, labels, QualitySettings(piece_bytes=300))
    fitted.save(spark, path)
    loaded = QualityModel.load(spark, path)
    assert loaded == fitted and row_multiset(
        score_quality(docs, loaded)
    ) == row_multiset(score_quality(docs, fitted))


def test_loaded_language_model_classifies_unlabelled_corpus(spark, small_dir, path):
    docs = read_corpus_table(spark, small_dir)
    fitted = LanguageModel.fit(docs)
    fitted.save(spark, path)
    loaded = LanguageModel.load(spark, path)
    assert loaded.families == fitted.families
    assert row_multiset(identify_languages(docs.drop("lang"), loaded)) == row_multiset(
        identify_languages(docs, fitted)
    )


def test_loaded_codebooks_assign_new_vectors_to_nearest_centroids(spark, path):
    vectors = np.random.default_rng(0).standard_normal((260, 6))
    train_df, test_df = (
        spark.createDataFrame(enumerate(split.tolist()), VECTOR_SCHEMA)
        for split in np.split(vectors, [200])
    )
    fitted = quantize_vectors(
        train_df, QuantizationSettings(parts=3, entries=5, rounds=2)
    )
    fitted.save(path)
    loaded = QuantizationResult.load(spark, path)
    assert (
        row_multiset(loaded.encode(train_df))
        == row_multiset(loaded.codes)
        == row_multiset(fitted.codes)
    )

    squared_distances = np.square(
        np.floor(4096 * vectors[200:]).reshape(60, 3, 1, 2) - fitted.codebooks
    ).sum(axis=3)
    invalid_df = spark.createDataFrame(
        [(-1, None), (-2, [NAN] * 6), (-3, [None] * 6)], VECTOR_SCHEMA
    )
    codes = sorted(loaded.encode(test_df.union(invalid_df)).collect())
    assert [list(row.code) for row in codes] == squared_distances.argmin(
        axis=2
    ).tolist()
    assert [row.error for row in codes] == squared_distances.min(axis=2).sum(
        axis=1
    ).tolist()
    assert loaded.encode(invalid_df).collect() == []
    for incompatible_vector in ([1.0] * 7, [1e9] * 6):
        with pytest.raises(ValueError):
            loaded.encode(
                spark.createDataFrame([(1, incompatible_vector)], VECTOR_SCHEMA)
            )


# A fan-out of 4 forces a two-level count exchange.
@pytest.mark.parametrize(
    "texts, order, fan_out", [(30, 3, 1024), (30, 2, 4), (0, 1, 1024)]
)
def test_loaded_ngram_model_scores_new_table_like_held_out_rows(
    spark, path, monkeypatch, texts, order, fan_out
):
    rng = random.Random(1)
    smoothing = Smoothing(order, strength=3.0)
    train_rows = [
        (doc_id, prose(rng, rng.randint(0, 300), "aBé")) for doc_id in range(texts)
    ]
    test_rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *(prose(rng, 200, "aBc") for _ in range(10))], start=100
        )
    )
    expected = score_documents(
        documents(spark, train_rows + test_rows), F.col("doc_id") < 100, smoothing
    )

    monkeypatch.setattr("wearline.llm.count_exchange.MAX_FAN_OUT", fan_out)
    NgramModel.fit(documents(spark, train_rows), smoothing, text_per_block=3000).save(
        path
    )
    scores = NgramModel.load(spark, path).score(
        documents(spark, test_rows), text_per_block=2000
    )
    assert_same_rows(scores, expected.filter(~F.col("trained_on")).drop("trained_on"))
