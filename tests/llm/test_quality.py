"""Tests for quality scoring: agreement with a chunked-compression reference and accuracy on unseen texts."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, row_multiset, documents, prose
from tests.support import assert_rows, physical_plan
from wearline.llm import quality
from wearline.llm.quality import (
    QualityModel,
    QualitySettings,
    fit_platt_scaling,
    filter_by_quality,
    chunk_text,
    score_quality,
)
from wearline.llm.queries import document_quality


def junk(rng, words):
    """Generate synthetic spam text."""
    return " ".join(
        word.upper() + rng.choice(["!!!", " $$$", " |"])
        for word in prose(rng, words).split()
    )


def make_labels_df(spark, rows):
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "quality": pa.int32(),
            "text": pa.string(),
            "label": pa.string(),
        }
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    rows = [
        (doc_id, (prose if doc_id % 4 else junk)(rng, rng.randint(20, 400)))
        for doc_id in range(160)
    ]
    return rows, [(doc_id, int(doc_id % 4 > 0)) for doc_id, _ in rows]


@pytest.fixture(scope="module")
def model(spark, corpus):
    return QualityModel.fit(
        documents(spark, corpus[0]), make_labels_df(spark, corpus[1])
    )


def reference_score(model, text):
    data = (text or "").encode()
    num_chunks = math.ceil(len(data) / 512)
    compressed_sizes = []
    for dictionary_bytes in (model.dictionaries.bad, model.dictionaries.good):
        dictionary = zstandard.ZstdCompressionDict(dictionary_bytes)
        compressor = zstandard.ZstdCompressor(
            3, dictionary, write_dict_id=False, write_content_size=False
        )
        chunks = [
            data[len(data) * i // num_chunks : len(data) * (i + 1) // num_chunks]
            for i in range(num_chunks)
        ]
        compressed_sizes.append(
            sum(len(compressor.compress(chunk)) for chunk in chunks)
        )
    difference = (
        (compressed_sizes[0] - compressed_sizes[1]) / sum(compressed_sizes)
        if data
        else 0
    )
    return 1 / (1 + math.exp(-model.slope * difference - model.intercept))


def test_chunks_cover_full_text_or_are_evenly_sampled():
    for size in (0, 1, 7, 8, 9, 100):
        chunks = list(chunk_text(memoryview(bytes(range(size))), 8))
        assert b"".join(chunks) == bytes(range(size)) and len(chunks) == math.ceil(
            size / 8
        )
    assert [
        chunk[0] for chunk in chunk_text(memoryview(bytes(range(100))), 10, at_most=2)
    ] == [20, 70]


def test_scores_match_reference_on_unseen_and_edge_case_texts(spark, model):
    rng = random.Random(3)
    mostly_spam_text = f"{prose(rng, 2000)} {junk(rng, 150_000)}"
    texts = [
        prose(rng, 50),
        prose(rng, 150_000),
        junk(rng, 50),
        mostly_spam_text,
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[2])]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["difference", "predicted"], F.lit("extra"))
    )

    scored = score_quality(docs, model).collect()
    assert len(scored) == len(rows)
    assert {row.doc_id: row.score for row in scored} == pytest.approx(
        {doc_id: reference_score(model, text) for doc_id, text in rows}
    )
    predicted = {row.doc_id: row.predicted for row in scored}
    assert [predicted[doc_id] for doc_id in range(4)] == [1, 1, 0, 0]
    assert row_multiset(filter_by_quality(docs, model)) == {
        row: count for row, count in row_multiset(docs).items() if predicted[row[0]]
    }


def test_threshold_is_inclusive_and_scoring_does_not_shuffle(spark, model):
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit("ba do").alias("text")
    )
    score = score_quality(docs, model).first().score
    assert [
        score_quality(docs, model, threshold).first().predicted
        for threshold in (score, np.nextafter(score, 2))
    ] == [1, 0]
    assert "Exchange" not in physical_plan(score_quality(docs, model))


def test_fit_ignores_duplicates_invalid_labels_and_row_order(spark, corpus, model):
    rows, labels = corpus
    duplicate_rows = [(doc_id, rows[1][1]) for doc_id in range(200, 500)]
    noisy_rows = [
        *reversed(rows),
        *rows[:9],
        *duplicate_rows,
        (None, "no id"),
        (600, "no label"),
        (601, "other label"),
    ]
    noisy_labels = [
        *labels,
        *labels[:9],
        *[(doc_id, 1) for doc_id, _ in duplicate_rows],
        (None, 0),
        (600, None),
        (601, 7),
        (999, 0),
    ]
    docs = documents(spark, noisy_rows).withColumns(
        dict.fromkeys(["label", "lot", "quality"], F.lit("extra"))
    )
    assert QualityModel.fit(docs, make_labels_df(spark, noisy_labels)) == model


def test_stratified_sample_is_capped_but_totals_count_all_texts(spark, corpus):
    tables = documents(spark, corpus[0]), make_labels_df(spark, corpus[1])
    sample, totals = quality._stratified_sample(
        *tables, QualitySettings(texts_per_label=25)
    )
    assert (totals, dict(sample.groupBy("label").count().collect())) == (
        {0: 40, 1: 120},
        {0: 25, 1: 25},
    )


def test_platt_scaling_recovers_parameters_from_balanced_sample():
    rng = np.random.default_rng(4)
    differences = rng.normal(0.04, 0.05, 200_000)
    labels = (
        rng.random(len(differences)) < 1 / (1 + np.exp(-30 * differences - 1))
    ).astype(int)
    sample_indices = np.concatenate(
        [np.flatnonzero(labels == label)[:8000] for label in (0, 1)]
    )
    coefficients = fit_platt_scaling(
        differences[sample_indices],
        labels[sample_indices],
        dict(enumerate(np.bincount(labels))),
    )
    assert coefficients == pytest.approx((30, 1), rel=0.06)
    assert fit_platt_scaling(
        np.array([-1.0, 1.0]), np.array([0, 1]), {0: 1, 1: 1}
    ) == pytest.approx((math.log(2), 0), abs=1e-6)


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(0, 1), (3, 1), (4, 1)], 0.8), ([(1, 0), (1, 1)], 0.5)],
)
def test_uninformative_labels_produce_constant_score(spark, labels, score):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    scored = score_quality(
        docs, QualityModel.fit(docs, make_labels_df(spark, labels))
    ).collect()
    assert [row.score for row in scored] == pytest.approx(
        [score] * len(EDGE_CASE_TEXTS)
    )


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert (
        score_quality(
            docs, QualityModel.fit(docs, make_labels_df(spark, [(1, 1)]))
        ).collect()
        == []
    )


def test_held_out_auc_accuracy_and_brier_score(spark, fleet_dir):
    scored = document_quality(spark, fleet_dir).toArrow().to_pandas()
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    assert (
        list(scored.predicted) == list(scored.score >= 0.3)
        and scored.score.between(0, 1).all()
    )
    held_out = scored[scored.held_out].merge(
        pq.read_table(f"{fleet_dir}/labels.parquet").to_pandas()
    )
    negative_scores, positive_scores = (
        held_out.score[held_out.quality == label].to_numpy() for label in (0, 1)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.95
    assert (held_out.predicted == held_out.quality).mean() >= 0.93
    assert (
        (held_out.score - held_out.quality) ** 2
    ).mean() <= 0.4 * held_out.quality.var()


def test_score_bins_report_calibration_and_retention_per_threshold(spark):
    rows = [(1, 1.0), (2, 0.75), (2, 0.75), (3, 0.8), (None, 0.6), (4, 0.2), (5, 0.0)]
    scores = spark.createDataFrame(rows, "doc_id long, score double").withColumn(
        "good", F.lit("extra")
    )
    labels = make_labels_df(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, 2), (None, 1), (4, 1), (5, 0), (9, 1)],
    )
    assert_rows(
        quality.score_calibration_bins(scores, labels, bands=4),
        (0.75, 4, 3, 2.5 / 3, 2 / 3, 4 / 7, 2 / 3, 2 / 3),
        (0.5, 1, 0, None, None, 5 / 7, 2 / 3, 2 / 3),
        (0.0, 2, 2, 0.1, 0.5, 1.0, 3 / 5, 1.0),
    )
    assert_rows(
        quality.score_calibration_bins(scores, make_labels_df(spark, []), bands=1),
        (0.0, 7, 0, None, None, 1.0, None, None),
    )
    assert quality.score_calibration_bins(scores.limit(0), labels).collect() == []
