"""Tests for per-word tokenization, Huffman coding, and token file round trips."""

import itertools
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from wearline.llm.huffman import CanonicalCode, limited_code_lengths
from wearline.llm.token_files import (
    TokenFile,
    read_huffman_code,
    read_token_files,
    write_token_files,
)
from wearline.llm.tokenizing import TextEncoder, tokenizer_path

FRAGMENTS = [
    *" \n\t\r.,'s1é!Z<ß  　́\x1c\x85İ漢",
    " the",
    "  ",
    "<|endoftext|>",
    "'ll",
    "µ",
    "ª",
]


def reference_token_ids(tokenizer, texts, end_id):
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = TextEncoder(tokenizer.to_str())
    assert encoder.by_word

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
            min_size=1,
        )
    )
    @example(["\n\n", "."])
    @example(["", "a\n\n", "", "b  ", "c"])
    def assert_matches_reference(texts):
        ids, lengths = encoder.encode(pa.array(texts), 7)
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
        ] == reference_token_ids(tokenizer, texts, 7)

    assert_matches_reference()


def test_encoding_is_correct_after_word_cache_reset(monkeypatch):
    monkeypatch.setattr("wearline.llm.words.MEMO_BYTES", 100)
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    rng = random.Random(0)
    encoder = TextEncoder(tokenizer.to_str())
    for text in (prose(rng, 50) for _ in range(3)):
        assert [encoder.encode(pa.array([text]), 0)[0].tolist()] == reference_token_ids(
            tokenizer, [text], 0
        )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = TextEncoder(tokenizer.to_str())
    texts = ["one,\ntwo."]
    assert not encoder.by_word
    assert [encoder.encode(pa.array(texts), 0)[0].tolist()] == reference_token_ids(
        tokenizer, texts, 0
    )


@pytest.mark.parametrize(
    "counts", [(1, 1, 2, 4, 8, 16), (5, 0, 5, 5, 5, 5), (1, 100, 3, 1000, 10, 30, 300)]
)
@pytest.mark.parametrize("max_bits", [3, 4])
def test_length_limited_codes_are_optimal(counts, max_bits):
    nonzero_counts = [count for count in counts if count]
    candidates = itertools.product(range(1, max_bits + 1), repeat=len(nonzero_counts))
    min_cost = min(
        np.dot(nonzero_counts, lengths)
        for lengths in candidates
        if sum(2.0**-length for length in lengths) <= 1
    )

    lengths = limited_code_lengths(np.array(counts), max_bits).astype(int)
    assert (np.dot(counts, lengths), np.sum(2.0 ** -lengths[lengths > 0])) == (
        min_cost,
        1,
    )
    assert lengths.max() <= max_bits


def test_codes_are_canonical():
    words, checkpoints = CanonicalCode(np.array([2, 1, 3, 3], np.uint8)).encode(
        np.array([0, 1, 2, 3]), 2
    )
    assert f"{words[0]:032b}" == "".join(["10", "0", "110", "111"]).ljust(32, "0")
    assert checkpoints.tolist() == [0, 3]


def test_rejects_too_many_symbols_for_max_code_length():
    with pytest.raises(ValueError):
        limited_code_lengths(np.ones(9, int), 3)


def test_round_trip_preserves_token_ids_and_order(spark, tmp_path):
    rng = random.Random(6)
    tokenizer_file = tokenizer_path("byte_bpe_50k.json")
    output_dir = str(tmp_path / "token files")
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 80_000),
        *(prose(rng, rng.randint(1, 300)) for _ in range(150)),
    ]
    rows = [
        (None, "no id"),
        (-9, "tie a"),
        (-9, "tie a"),
        (-9, "tie b"),
        *zip(range(0, 10**12, 10**9), texts),
    ]
    write_token_files(
        documents(spark, rng.sample(rows, len(rows))),
        output_dir,
        tokenizer_file,
        max_code_bits=9,
        text_per_file=4000,
    )

    expected = reference_token_ids(
        Tokenizer.from_file(tokenizer_file), [text for _, text in rows], 0
    )
    offsets = itertools.accumulate(map(len, expected), initial=0)
    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert [tuple(row)[:3] for row in actual] == [
        (row[0], offset, len(ids)) for row, offset, ids in zip(rows, offsets, expected)
    ]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected

    code = read_huffman_code(spark, output_dir)
    token_stream = list(itertools.chain(*expected))
    files = [
        TokenFile.from_bytes(file.read_bytes())
        for file in sorted(Path(output_dir).rglob("*.tok"))
    ]
    assert code.lengths.max() == 9
    assert [doc_id for file in files for doc_id in file.doc_ids.to_pylist()] == [
        doc_id for doc_id, _ in rows
    ]
    largest_file = max(files, key=lambda file: file.lengths.sum())
    assert (
        largest_file.tokens(code, 5000, 7001).tolist()
        == token_stream[largest_file.first_token :][5000:7001]
    )

    with pytest.raises(ValueError):
        # Simulate corruption by inserting a byte.
        TokenFile.from_bytes(
            largest_file.to_bytes()[:100] + b"?" + largest_file.to_bytes()[100:]
        )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), output_dir, tokenizer_file)


def test_incomplete_write_can_be_retried_and_stale_files_are_ignored(
    spark, tmp_path, monkeypatch
):
    tokenizer_file = tokenizer_path("byte_bpe_50k.json")
    output_dir = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("wearline.llm.token_files.mark_complete", lambda *_: 1 / 0)
        write_token_files(
            documents(spark, enumerate(["an", "earlier", "corpus"])),
            output_dir,
            tokenizer_file,
        )
    assert list(tmp_path.rglob("*.tok"))

    write_token_files(
        documents(spark, [(7, "another text")]), output_dir, tokenizer_file
    )
    (row,) = read_token_files(spark, output_dir).collect()
    assert [np.frombuffer(row.ids, "<u4").tolist()] == reference_token_ids(
        Tokenizer.from_file(tokenizer_file), ["another text"], 0
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_round_trip_handles_corpus_without_text(spark, tmp_path, rows):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(
        documents(spark, rows), str(tmp_path), tokenizer_path("byte_bpe_50k.json")
    )
    actual = sorted(map(tuple, read_token_files(spark, str(tmp_path)).collect()))
    assert actual == [(doc_id, doc_id - 1, 1, bytes(4)) for doc_id, _ in rows]
