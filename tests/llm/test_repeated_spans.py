"""Tests comparing the column-wise BWT with naive suffix sorting, and span removal with a sliding-window reference."""

import itertools
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, replace_random_words, prose
from wearline.llm.arrays import get_bytes_and_offsets
from wearline.llm.bwt import END_MARKER, CollectionBwt, RoundSpillStore
from wearline.llm.queries import read_corpus_table
from wearline.llm.repeated_spans import (
    AnchorChunks,
    _find_hot_anchors,
    remove_repeated_spans,
)


def plain_transform(strings):
    longest_first = list(enumerate(sorted(strings, key=len, reverse=True)))
    suffixes = sorted(
        (text[i:], string_id, text[i - 1] if i else END_MARKER)
        for string_id, text in longest_first
        for i in range(len(text) + 1)
    )
    lcp_lengths = [
        len(os.path.commonprefix([left[0], right[0]]))
        for left, right in itertools.pairwise(suffixes)
    ]
    return [preceding_symbol for _, _, preceding_symbol in suffixes], [0, *lcp_lengths]


def test_bwt_matches_naive_suffix_sort_and_spills_one_file_per_round(tmp_path):
    collection_strategy = st.lists(
        st.lists(st.sampled_from([0, 1, 255]), max_size=9).map(bytes),
        min_size=1,
        max_size=7,
    )

    @settings(max_examples=200, deadline=None, database=None)
    @given(st.lists(collection_strategy, min_size=1, max_size=4))
    def assert_matches_reference(collections):
        spill_store = RoundSpillStore(LocalFileSystem(), str(tmp_path))
        bwts = CollectionBwt.build(
            [get_bytes_and_offsets(pa.array(strings)) for strings in collections],
            spill_store,
        )
        assert [(bwt.symbols.tolist(), bwt.prefixes.tolist()) for bwt in bwts] == list(
            map(plain_transform, collections)
        )
        assert spill_store.written == 1 + max(map(len, itertools.chain(*collections)))

    assert_matches_reference()
    assert not list(tmp_path.iterdir())


def test_hot_anchor_detection_limits_skew_from_line_repeated_once_per_batch(
    spark, configure
):
    def get_max_chunks_per_anchor(hot_anchors):
        chunks = AnchorChunks.cut(
            *get_bytes_and_offsets(pa.array(texts)), 100, hot_anchors
        )
        return max(
            Counter(
                anchor for anchor, _ in set(zip(chunks.anchors, chunks.digests(100)))
            ).values()
        )

    rng = random.Random(17)
    repeated_line = prose(rng, 15)
    texts = [f"{prose(rng, 20)} {repeated_line} {prose(rng, 20)}" for _ in range(1500)]
    docs = documents(spark, enumerate(texts))
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    assert (
        get_max_chunks_per_anchor(_find_hot_anchors(docs, 100, crowd=64))
        < 250
        < 1000
        < get_max_chunks_per_anchor(np.zeros(0, np.int64))
    )


def reference_span_removal(texts, width):
    seen, results = set(), Counter()
    for doc_id, text in sorted(texts.items()):
        data, spans = (text or "").encode(), []
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + width,
                    )
                )
            seen.add(window)
        boundaries = [0, *itertools.chain(*spans), len(data)]
        remaining_bytes = b"".join(
            data[start:stop] for start, stop in itertools.batched(boundaries, 2)
        )
        results[doc_id, len(data), tuple(spans), remaining_bytes] += 1
    return results


def run_span_removal(docs, width, **options):
    rows = remove_repeated_spans(docs, width, **options).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in rows
    )


@pytest.mark.parametrize("width, crowd", [(100, 64), (100, 2), (12, 3), (1, 64)])
def test_span_removal_matches_reference(spark, width, crowd):
    rng = random.Random(8)
    base = prose(rng, 200)
    repeated_line = prose(rng, 9)
    long_text = prose(rng, 25_000)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        *(replace_random_words(rng, base, rng.randint(0, 6)) for _ in range(20)),
        "a" * 101,
        "é" * 500,
    ]
    texts += [f"{prose(rng, 20)} {repeated_line} {prose(rng, 20)}" for _ in range(40)]
    texts += [
        long_text[:99],
        long_text[200:300],
        long_text[500:560],
        long_text[560:650],
        long_text + long_text[70_000:70_150],
        "abc" * 90,
    ]
    texts += ["".join(rng.choices("ab", k=300)) for _ in range(5)]
    texts_by_id = dict(
        zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts)
    ) | {5: f"z {base}"}
    rows = [
        *texts_by_id.items(),
        *list(texts_by_id.items())[5:12],
        (5, base),
        (None, long_text),
    ]

    assert run_span_removal(
        documents(spark, rows), width, crowd=crowd, collection_bytes=20_000
    ) == reference_span_removal(texts_by_id, width)


def test_span_removal_matches_reference_on_sample_corpus(spark, small_dir):
    docs = read_corpus_table(spark, small_dir)
    assert run_span_removal(docs, 100) == reference_span_removal(
        dict(docs.select("doc_id", "text").collect()), 100
    )


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "short", 3: "short"}])
def test_handles_empty_input_and_texts_shorter_than_window(spark, texts):
    assert run_span_removal(
        documents(spark, texts.items()), 100
    ) == reference_span_removal(texts, 100)
