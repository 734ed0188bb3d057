"""Tests that each corpus pipeline stage drops or modifies only the intended rows."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import documents, replace_random_words, prose
from wearline.llm.queries import PACKING_TOKENIZER, read_corpus_table
from wearline.llm.runtime import stage
from wearline.llm.tokenizing import tokenizer_path


def write_corpus(spark, folder, rows, benchmark_rows):
    docs = documents(spark, rows, "lang", "source").withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(str(folder / "documents.parquet"))
    documents(spark, benchmark_rows).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_each_stage_affects_expected_rows(spark, tmp_path):
    rng = random.Random(14)
    rows = [(doc_id, prose(rng, 80), "aa", "web") for doc_id in range(30)]
    rows += [
        (doc_id, prose(rng, 80, "sch ung ei ä".split()), "bb", None)
        for doc_id in range(30, 60)
    ]
    benchmark_text = prose(rng, 25)
    prefix = prose(rng, 50)
    rows += [
        (60, prose(rng, 60_000), None, "web"),
        (61, None, "aa", "web"),
        (62, "", "aa", "web"),
        rows[1],
    ]
    rows += [
        (63, "1234 !!", "aa", "web"),
        (70, rows[0][1], "aa", "x"),
        (71, replace_random_words(rng, rows[0][1], 1), "aa", "x"),
    ]
    rows += [
        (None, prose(rng, 80), "aa", "web"),
        (80, f"{prose(rng, 60)} {benchmark_text}", "aa", "web"),
    ]
    # Dummy password, not a real credential.
    rows += [(90, f"{prefix} password=Vq7Lm2Xs9", "aa", "web")]
    folder = write_corpus(spark, tmp_path, rows, [(1, benchmark_text)])

    docs, dropped_ids = read_corpus_table(spark, folder), {}
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, stage(stage_fn(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes
        dropped_ids[name] = {
            row.doc_id
            for row in input_df.select("doc_id")
            .exceptAll(docs.select("doc_id"))
            .collect()
        }
    assert dropped_ids == {
        "language_id": {61, 62, 63},
        "near_duplicates": {1, 70, 71, None},
        "decontamination": {80},
        "secret_scan": set(),
    }
    masked_text = f"{prefix} password=[REDACTED]"
    assert tuple(docs.filter("doc_id = 90").select("text", "n_chars").first()) == (
        masked_text,
        len(masked_text),
    )

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    completeness_df = pieces.groupBy("doc_id").agg(
        (F.sum("length") == F.max("doc_tokens")).alias("whole")
    )
    assert dict(completeness_df.collect()) == dict.fromkeys([*range(61), 90], True)


@pytest.mark.parametrize(
    "rows, packed", [([], 0), ([(1, "just one text", "aa", None)], 1)]
)
def test_runs_on_empty_or_single_document_corpus(spark, tmp_path, rows, packed):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, [])).count()
        == packed
    )


def test_keeps_valid_texts_without_language_labels_or_length_column(spark, caplog):
    docs = documents(
        spark,
        [(1, "some words", None, None), (2, "12 !", None, None), (3, None)],
        "lang",
        "source",
    )
    result_df = corpus_pipeline.mask_secrets(
        spark, corpus_pipeline.keep_known_languages(spark, docs, ""), ""
    )
    assert (result_df.columns, [row.text for row in result_df.collect()]) == (
        docs.columns,
        ["some words"],
    )
    assert "no language" in caplog.text.lower()


def test_output_sequences_contain_masked_texts(spark, tmp_path):
    # Dummy password, not a real credential.
    rows = [
        (1, "first of all, password=Vq7Lm2Xs9 and so on", "aa", "web"),
        (2, "the second text", "aa", "web"),
    ]
    corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, []), tmp_path / "out"
    )

    texts = {1: "first of all, password=[REDACTED] and so on", 2: "the second text"}
    assert (
        dict(
            spark.read.parquet(str(tmp_path / "out" / "secret_scan"))
            .select("doc_id", "text")
            .collect()
        )
        == texts
    )
    (sequence,) = pq.read_table(tmp_path / "out" / "sequences").to_pylist()
    pieces = np.split(np.frombuffer(sequence["ids"], "<u4"), sequence["offsets"][1:])
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    expected = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }
    assert dict(zip(sequence["doc_ids"], map(list, pieces))) == expected


def test_restart_reruns_only_incomplete_or_stale_stages(spark, tmp_path, monkeypatch):
    folder = write_corpus(spark, tmp_path, [(1, "a text", "aa", None)], [])
    executed_stages = []
    failing_stages = {"decontamination"}
    stage_names = [name for name, _ in corpus_pipeline.STAGES]

    def make_stub_stage(name):
        def stage_fn(spark, docs, sf_dir):
            executed_stages.append(name)
            if name in failing_stages:
                return docs.withColumn("text", F.raise_error("lost").cast("string"))
            return (
                corpus_pipeline.pack_sequences(spark, docs, sf_dir)
                if name == "packing"
                else docs
            )

        return name, stage_fn

    def run_and_get_executed_stages():
        executed_stages.clear()
        assert corpus_pipeline.run(spark, folder, tmp_path / "out").count() == 1
        return executed_stages

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list(map(make_stub_stage, stage_names))
    )
    with pytest.raises(Exception, match="lost"):
        run_and_get_executed_stages()
    failing_stages.clear()
    assert run_and_get_executed_stages() == stage_names[2:]
    assert run_and_get_executed_stages() == []
    benchmark_df = documents(spark, [(1, "a new item")]).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet", mode="append")
    assert run_and_get_executed_stages() == stage_names[2:]
