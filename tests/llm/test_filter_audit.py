"""Tests for the filter order audit against a brute-force reference that applies every order to every document."""

import itertools
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, row_multiset, documents, prose
from tests.support import assert_matches_sql
from wearline.llm import queries_sql
from wearline.llm.filter_audit import (
    Filter,
    audit_filter_orders,
    compute_failure_masks,
    compute_order_costs,
    removal_intervals,
)
from wearline.llm.queries import filter_order_effects


def make_labels_df(spark, rows):
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "quality": pa.int32(),
            "toxic": pa.int32(),
            "mask": pa.string(),
        }
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def failed_filters(doc_id, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    earlier_texts = [
        other_text or ""
        for other_id, other_text, _ in rows
        if None not in (other_id, doc_id) and other_id < doc_id
    ]
    filter_results = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": set(text) & set("#$%&*|"),
        "E": text in earlier_texts,
    }
    return {name for name, fails in filter_results.items() if fails}


def brute_force_audit(rows, labels):
    quality_ids, toxic_ids = (
        {label[0] for label in labels if label[i] == 1} - {None} for i in (1, 2)
    )
    doc_failures = [
        (lang or "", doc_id, failed_filters(doc_id, text or "", rows))
        for doc_id, text, lang in rows
    ]
    steps, shapley = [], Counter()
    for part, order in itertools.product(
        {doc[0] for doc in doc_failures}, itertools.permutations("ABCDE")
    ):
        part_docs = remaining = [doc[1:] for doc in doc_failures if doc[0] == part]
        for step, name in enumerate(order, start=1):
            removed = [doc_id for doc_id, failed in remaining if name in failed]
            remaining = [
                (doc_id, failed) for doc_id, failed in remaining if name not in failed
            ]
            n_redundant = sum(
                name in failed and bool(failed & set(order[: step - 1]))
                for _, failed in part_docs
            )
            n_unique = sum(failed == {name} for _, failed in part_docs)
            removed_by_label = [
                sum(doc_id in labeled_ids for doc_id in removed)
                for labeled_ids in (quality_ids, toxic_ids)
            ]
            steps.append(
                (
                    name,
                    part,
                    "".join(order),
                    step,
                    len(remaining),
                    len(removed),
                    n_redundant,
                    n_unique,
                    *removed_by_label,
                )
            )
            shapley[name, part] += len(removed)
    return Counter((*step[1:], shapley[step[:2]]) for step in steps)


@pytest.mark.parametrize("n_filters", [1, 2, 5, 6])
def test_removal_intervals_map_each_order_to_first_failing_step(n_filters):
    orders = list(itertools.permutations(range(n_filters)))
    for mask in range(1 << n_filters):
        covered = sorted(
            (rank, step)
            for step, ranks in removal_intervals(mask, n_filters)
            for rank in ranks
        )
        failures_by_order = [
            [mask >> filter_idx & 1 for filter_idx in order] for order in orders
        ]
        assert covered == [
            (rank, failures.index(1) + 1)
            for rank, failures in enumerate(failures_by_order)
            if mask
        ]


def test_audit_matches_brute_force_reference(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, prose(rng, 150_000) + " |"]
    for is_short, is_repetitive, is_title_case, has_symbol in itertools.product(
        [False, True], repeat=4
    ):
        text = " ".join(
            [prose(rng, 20 if is_short else 250)] * (3 if is_repetitive else 1)
        )
        texts.append((text.title() if is_title_case else text) + " #" * has_symbol)
    duplicated_texts = [*texts, *texts, *[texts[-1]] * 40]
    rows = [
        (doc_id, text, rng.choice(["en", "de", "", None]))
        for doc_id, text in zip(rng.sample(range(-9, 99), 99), duplicated_texts)
    ]
    rows += [
        *rows[:12],
        (None, texts[10], "en"),
        (None, texts[10], "en"),
        (100, prose(rng, 250), "clean"),
    ]
    labels = [
        (doc_id, rng.choice([0, 1, None]), rng.choice([0, 1, 2, None]))
        for doc_id, _, _ in rows[::2]
    ]
    labels += [(None, 1, 1), (999, 1, 1), *labels[:5]]

    docs = documents(spark, rows, "lang").withColumns(
        dict.fromkeys(["part", "mask", "words", "quality"], F.lit("x"))
    )
    assert row_multiset(
        audit_filter_orders(docs, make_labels_df(spark, labels))
    ) == brute_force_audit(rows, labels)


def test_filter_threshold_boundaries(spark):
    def make_text(n_words, n_distinct):
        return "\x0b".join(f"w\xa0{i % n_distinct}" for i in range(n_words))

    expected_masks = {
        make_text(200, 100): 0,
        make_text(199, 100): 0b00001,
        make_text(201, 100): 0b00010,
        "ABC" + "😀" * 97: 0b00001,
        "ABC" + "😀" * 96: 0b00101,
        "ÄÖÜ ä Ä ä Ä ä": 0b00001,
    }
    rows = [(doc_id, text, "en") for doc_id, text in enumerate(expected_masks)]
    assert [
        row.mask
        for row in sorted(
            compute_failure_masks(documents(spark, rows, "lang")).collect()
        )
    ] == list(expected_masks.values())


def test_custom_filters_and_grouping_column(spark):
    filters = [
        Filter("x", lambda text, _: text.contains("x")),
        Filter("2", lambda _, words: F.get(words, 1) == "b"),
    ]
    docs = documents(
        spark,
        [(1, "x", "web"), (2, "x b", "web"), (3, "a b", "web"), (4, "a", "web")],
        "source",
    )
    audit_df = audit_filter_orders(
        docs, make_labels_df(spark, [(2, 1, 0)]), filters, part="source"
    )
    assert sorted(audit_df.collect()) == [
        ("web", "2x", 1, 2, 2, 0, 1, 1, 0, 3),
        ("web", "2x", 2, 1, 1, 1, 1, 0, 0, 3),
        ("web", "x2", 1, 2, 2, 0, 1, 1, 0, 3),
        ("web", "x2", 2, 1, 1, 1, 1, 0, 0, 3),
    ]
    for invalid_filters in (
        [],
        [Filter("A"), Filter("A")],
        [Filter("AB")],
        list(map(Filter, "ABCDEFGH")),
    ):
        with pytest.raises(ValueError, match="1 to 7 filters"):
            compute_failure_masks(docs, invalid_filters, part="source")


def test_order_costs_match_short_circuit_evaluation(spark):
    rng = random.Random(3)
    filter_costs = {"A": 0.25, "B": 8, "E": 20}
    texts = [
        *EDGE_CASE_TEXTS,
        *[prose(rng, 250) + " #"] * 3,
        prose(rng, 250).upper(),
        "ba " * 300,
        prose(rng, 250),
    ]
    rows = [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    order_costs = Counter()
    for order, (doc_id, text, _) in itertools.product(
        map("".join, itertools.permutations("ABCDE")), rows
    ):
        failed = failed_filters(doc_id, text or "", rows)
        order_costs[order] += sum(
            filter_costs.get(name, 1)
            for i, name in enumerate(order)
            if not failed & set(order[:i])
        )
    ranked_orders = enumerate(
        sorted(order_costs, key=lambda order: (order_costs[order], order)), start=1
    )
    audit_df = audit_filter_orders(
        documents(spark, rows, "lang"), make_labels_df(spark, [])
    )
    assert row_multiset(compute_order_costs(audit_df, filter_costs)) == Counter(
        ("en", order, order_costs[order], rank) for rank, order in ranked_orders
    )


def test_handles_empty_table(spark):
    audit_df = audit_filter_orders(
        documents(spark, [], "lang"), make_labels_df(spark, [])
    )
    assert audit_df.collect() == compute_order_costs(audit_df, {}).collect() == []


def test_filter_order_effects_matches_reference_sql(spark, fleet_dir):
    assert_matches_sql(
        filter_order_effects(spark, fleet_dir),
        queries_sql.FILTER_ORDER_EFFECTS,
        fleet_dir,
    )
