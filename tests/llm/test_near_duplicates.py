"""Tests for near-duplicate clustering, checked against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    replace_random_words,
    prose,
    reference_connected_components,
)
from wearline.llm import near_duplicates
from wearline.llm.near_duplicates import (
    NearDuplicateSettings,
    Shingles,
    drop_near_duplicates,
    near_duplicate_classes,
    prob_min_hash,
    probability_jaccard,
)


def shingle_counts(text, width=5):
    words = text.lower().split()
    return Counter(
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    )


def reference_probability_jaccard(x, y):
    return sum(
        1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in x.keys() | y.keys())
        for i in x.keys() & y.keys()
    )


WEIGHTED_PAIRS = [
    ("a a a b c", "a b b d"),
    ("a b c d", "a b c e"),
    ("a a b", "a a a a b b"),
    ("a", "b"),
    ("a", "a b"),
]


@pytest.mark.parametrize("pair", WEIGHTED_PAIRS)
def test_minhash_collision_rate_matches_probability_jaccard(pair):
    shingles = Shingles.of_texts(pa.array(pair), 1)
    expected = reference_probability_jaccard(
        *(shingle_counts(text, 1) for text in pair)
    )
    signature_a, signature_b = prob_min_hash(shingles, 1024)

    assert probability_jaccard(shingles[0], shingles[1]) == pytest.approx(expected)
    assert np.mean(signature_a == signature_b) == pytest.approx(expected, abs=0.05)


def test_signature_is_independent_of_batching():
    rng = random.Random(0)
    texts = [prose(rng, num_words) for num_words in (1, 7, 3000, 60)]
    batch_signatures = prob_min_hash(Shingles.of_texts(pa.array(texts), 5), 160)
    individual_signatures = [
        prob_min_hash(Shingles.of_texts(pa.array([text]), 5), 160)[0] for text in texts
    ]
    np.testing.assert_array_equal(batch_signatures, individual_signatures)


def test_default_lsh_bands_have_low_false_negative_rate():
    assert NearDuplicateSettings().miss_probability(0.8) < 1e-5


# With one row per band, LSH buckets are large and heterogeneous and their pivots match poorly, so most edges are found in tiles.
@pytest.mark.parametrize(
    "settings",
    [NearDuplicateSettings(), NearDuplicateSettings(bands=12, rows=1, tile_texts=4)],
)
def test_clusters_match_all_pairs_comparison(spark, settings):
    rng = random.Random(2)
    base, passage = prose(rng, 100), prose(rng, 60)
    edit_chain = list(
        itertools.accumulate(
            range(8),
            lambda text, _: replace_random_words(rng, text, 1),
            initial=prose(rng, 60),
        )
    )
    shared_prefix_texts = [
        f"{passage} {prose(rng, rng.randint(3, 25))}" for _ in range(15)
    ]
    texts = [
        f"{passage} {prose(rng, 20)}",
        *(replace_random_words(rng, base, rng.randint(0, 3)) for _ in range(25)),
        base.upper(),
    ]
    texts += [
        *edit_chain,
        *shared_prefix_texts,
        *(f"{text} more" for text in shared_prefix_texts),
        *(prose(rng, 40) for _ in range(10)),
    ]
    texts += ["two words", "Two  words", "a b c d e f " * 9, "a b c d e f " * 10]
    rows = list(enumerate(texts, start=-5))

    counts = {doc_id: shingle_counts(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in itertools.combinations(counts, 2)
        if reference_probability_jaccard(counts[a], counts[b]) >= 0.8 - 1e-9
    ]
    expected = reference_connected_components(counts, edges)
    result = near_duplicate_classes(documents(spark, rows), settings)
    assert row_multiset(result) == Counter(
        (doc_id, component_id, doc_id == component_id)
        for doc_id, component_id in expected.items()
    )


@pytest.mark.parametrize("pages", [2000, 8000])
def test_shuffle_volume_scales_linearly_for_templated_pages(spark, monkeypatch, pages):
    rng = random.Random(4)
    original_verified_links = near_duplicates._verified_links
    shuffled_row_counts = []

    def spy_verified_links(tiles, *args):
        shuffled_row_counts.append(tiles.count())
        return original_verified_links(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", spy_verified_links)
    template = prose(rng, 80)
    texts = [f"{template} page{i} {prose(rng, 23)}" for i in range(pages)]
    duplicate_rows = [(pages + i, f"{text} more") for i, text in enumerate(texts[:20])]
    clusters = near_duplicate_classes(
        documents(spark, [*enumerate(texts), *duplicate_rows]),
        NearDuplicateSettings(tile_texts=64),
    )
    assert row_multiset(clusters) == Counter(
        (doc_id, doc_id % pages, doc_id < pages) for doc_id in range(pages + 20)
    )
    pivot_row_count, tile_row_count = shuffled_row_counts
    assert pivot_row_count < 20 * pages and tile_row_count < pages


def test_handles_edge_case_rows_and_skewed_cluster(spark):
    rng = random.Random(3)
    long_text = prose(rng, 150_000)
    repeated_text = prose(rng, 30)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (21, ""),
        (30, long_text),
        (31, replace_random_words(rng, long_text, 100)),
        (None, repeated_text),
    ]
    rows += [
        *((doc_id, repeated_text) for doc_id in range(100, 700)),
        (100, repeated_text),
    ]
    docs = documents(spark, rows)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.select("doc_id").collect()) == [
        *range(len(EDGE_CASE_TEXTS)),
        20,
        21,
        30,
        100,
    ]


def test_handles_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []
