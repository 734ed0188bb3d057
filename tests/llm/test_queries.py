"""Tests for the counts and checksums that the queries compute from operator output."""

import hashlib
import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import prose
from wearline.llm import queries
from wearline.llm.tokenizing import tokenizer_path

PASSAGE = prose(random.Random(16), 60)
TEXTS = {3: PASSAGE, 5: None, 8: f"é {PASSAGE}!", 9: PASSAGE}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.table({"doc_id": list(TEXTS), "text": list(TEXTS.values())}),
        folder / "documents.parquet",
    )
    # Cosine similarity to the first vector is just above the threshold for the second, and just below it for the third (rotated the other way).
    angles = [0, math.acos(0.93 + 1e-9), -math.acos(0.93 - 1e-9), 0]
    vectors = [[math.cos(angle), math.sin(angle)] for angle in angles]
    embeddings = pa.table(
        {"vec_id": [1, 2, 3, 4], "embedding": vectors, "label": [7, 7, 7, 8]}
    )
    pq.write_table(embeddings, folder / "embeddings.parquet")
    return str(folder)


def token_ids(vocabulary, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path(vocabulary))
    encoded = {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in TEXTS.items()
    }
    return {doc_id: np.array([*ids, end_id], "<u4") for doc_id, ids in encoded.items()}


def test_near_duplicate_documents(spark, data_dir):
    result = sorted(queries.near_duplicate_documents(spark, data_dir).collect())
    assert result == [(3, 3, True), (5, 5, True), (8, 3, False), (9, 3, False)]


def test_near_duplicate_embeddings_at_similarity_threshold(spark, data_dir):
    result = queries.near_duplicate_embeddings(spark, data_dir).select(
        "vec_id", "n_links", "component_id", "kept"
    )
    assert sorted(result.collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
    ]


def test_token_file_contents(spark, data_dir):
    tokens_by_doc = token_ids("byte_bpe_50k.json", 0)
    offsets = np.cumsum([0, *map(len, tokens_by_doc.values())])
    expected = [
        (doc_id, offset, len(tokens), zlib.crc32(tokens))
        for (doc_id, tokens), offset in zip(tokens_by_doc.items(), offsets)
    ]
    assert sorted(queries.token_file_contents(spark, data_dir).collect()) == expected


def test_repeated_span_removal(spark, data_dir):
    size = len(PASSAGE)
    expected = [
        (3, size, 0, 0, PASSAGE),
        (5, 0, 0, 0, ""),
        (8, size + 4, size, 1, "é !"),
        (9, size, size, 1, ""),
    ]
    expected_hashed = [
        (*counts, hashlib.sha256(remaining_text.encode()).hexdigest())
        for *counts, remaining_text in expected
    ]
    assert (
        sorted(queries.repeated_span_removal(spark, data_dir).collect())
        == expected_hashed
    )


def test_packed_documents(spark, data_dir):
    tokens_by_doc = token_ids(queries.PACKING_TOKENIZER, 2)
    result = queries.packed_documents(spark, data_dir).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    )
    assert sorted(result.collect()) == [
        (doc_id, 0, len(tokens), zlib.crc32(tokens), len(tokens))
        for doc_id, tokens in tokens_by_doc.items()
    ]
