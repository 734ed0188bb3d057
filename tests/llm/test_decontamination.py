"""Tests that decontamination detects verbatim and value-substituted benchmark questions without false positives."""

import itertools
import random
import re

from tests.llm.corpus import EDGE_CASE_TEXTS, row_multiset, documents, prose
from tests.support import assert_matches_sql
from wearline.llm.decontamination import (
    find_benchmark_matches,
    contamination_by_document,
    drop_contaminated,
)
from wearline.llm.queries import benchmark_contamination
from wearline.llm.queries_sql import VERBATIM_LEAKS

# These questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{} carries {} of flour to the bakery where {} has already stored {} in the cellar. "
    "What does {} bring back to the old mill?"
)
SAMPLE_QUESTION = QUESTION_TEMPLATE.format("Alice", "12 kg", "Bob", "3.5 kg", "Alice")
BENCHMARK_ITEMS = [
    (1, SAMPLE_QUESTION),
    (7, SAMPLE_QUESTION),
    (2, "Which river flows through Paris?"),
    (3, "Yes"),
    (4, None),
    (5, ""),
]
BENCHMARK_ITEMS += [
    (6, "4 8 15 16 23 42 108 4 8 15 16"),
    (None, "an item that has no number of its own"),
]


def benchmark(spark, rows=BENCHMARK_ITEMS):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def test_matches_verbatim_copies_and_consistent_variants(spark):
    rng = random.Random(12)
    cases = {
        SAMPLE_QUESTION: (1, True),
        SAMPLE_QUESTION.upper().replace(" ", "!!\n"): (1, True),
        " ".join(SAMPLE_QUESTION.split()[8:22]): (1, True),
        QUESTION_TEMPLATE.format(
            "Chen", "seven pounds", "Dara", "1,200 pounds", "Chen"
        ): (1, False),
        QUESTION_TEMPLATE.format("Bob", "5kg", "Alice", "5kg", "Bob"): (1, False),
        QUESTION_TEMPLATE.format("Chen", "7 kg", "Dara", "2 kg", "Dara"): None,
        QUESTION_TEMPLATE.format("Chen", "7 kg", "Chen", "2 kg", "Chen"): None,
        QUESTION_TEMPLATE.format("Chen", "7 grams", "Dara", "2 miles", "Chen"): None,
        " ".join(SAMPLE_QUESTION.split()[16:26]): None,
        "which river flows through paris": (2, True),
        "Which river flows through Cairo?": None,
        "Yes": (3, True),
        "4 8 15 16 23 42 108 4 8 15 16": (6, True),
        "1 2 3 4 5 6 7 1 2 3 4": None,
        "An item that has no number of its own.": (None, True),
    }
    rows = [
        (doc_id, f"{prose(rng, 30)} {text} {prose(rng, 30)}")
        for doc_id, text in enumerate(cases)
    ]

    matches_df = find_benchmark_matches(documents(spark, rows), benchmark(spark))
    expected = {
        (doc_id, *match): 1 for doc_id, match in enumerate(cases.values()) if match
    }
    assert row_multiset(matches_df.select("doc_id", "item_id", "verbatim")) == expected


def test_slot_heavy_windows_reject_match_only_when_slots_are_inconsistent(spark):
    # These questions are synthetic test data.
    wage_template = "{0} earns ${1} per hour and works {2} hours a day, {3} days a week. How much does {0} earn in {4} weeks?"
    series_template = (
        "{} writes a row of numbers on the board and asks {} to find their mean: {}"
    )
    items = [
        (1, wage_template.format("John", 12, 8, 5, 4)),
        (2, series_template.format("John", "Anna", "1 2 3 4 5 6 7 1")),
    ]
    rows = [
        (1, wage_template.format("Mary", 15, 6, 4, 3)),
        (2, series_template.format("Mary", "Omar", "9 8 7 6 5 4 3 9")),
        (3, series_template.format("Mary", "Omar", "9 8 7 6 5 4 3 2")),
        (4, "The shop is open 9 hours a day, 6 days a week."),
    ]

    matches_df = find_benchmark_matches(documents(spark, rows), benchmark(spark, items))
    assert row_multiset(matches_df) == {(1, 1, 1.0, False): 1, (2, 2, 1.0, False): 1}


def test_short_items_match_only_when_rare(spark):
    convert_template = "Convert {} kilometers to meters."
    sqrt_template = "What is the square root of {}?"
    items = [
        (1, convert_template.format(5)),
        (2, sqrt_template.format(16)),
        (3, "Thank you"),
        (4, "Quokka"),
    ]
    rare_texts = [
        *[convert_template.format(9)] * 20,
        *[convert_template.format(5)] * 20,
        sqrt_template.format(16),
        "a quokka",
    ]
    common_texts = [
        *map(sqrt_template.format, range(5)),
        *(f"thank you {i}" for i in range(5)),
    ]

    matches_df = find_benchmark_matches(
        documents(spark, enumerate(rare_texts + common_texts)), benchmark(spark, items)
    )
    assert [row.item_id for row in sorted(matches_df.collect())] == [1] * 40 + [2, 4]


PRONOUNS_BY_NAME = {
    "John": "he his him",
    "Omar": "he his him",
    "Mary": "she her her",
    "Ines": "she her her",
}
UNITS = ["grams", "pounds", "liters", "cups"]
SLOT_TYPES = {
    **dict.fromkeys(PRONOUNS_BY_NAME, "name"),
    **dict.fromkeys(UNITS, "unit"),
    **dict.fromkeys(" ".join(PRONOUNS_BY_NAME.values()).split(), "pronoun"),
    **dict.fromkeys(map(str, range(100)), "number"),
}


def reference_match(item, text):
    """Compare all windows of ``item`` and ``text``; return the best ``(coverage, verbatim)`` match, or None."""
    item_tokens, doc_tokens = (
        re.findall(r"\w+", raw_text) for raw_text in (item, text)
    )
    templates = [
        [SLOT_TYPES.get(token, token) for token in tokens]
        for tokens in (item_tokens, doc_tokens)
    ]

    def distance_to_previous(tokens, pos):
        return next(
            (
                distance
                for distance in range(1, pos + 1)
                if tokens[pos - distance] == tokens[pos]
            ),
            0,
        )

    def is_slot_consistent(item_pos, doc_pos, literal_names):
        item_dist = distance_to_previous(item_tokens, item_pos)
        doc_dist = distance_to_previous(doc_tokens, doc_pos)
        slot_type = SLOT_TYPES.get(item_tokens[item_pos])
        if slot_type == "name" and literal_names:
            return item_tokens[item_pos] == doc_tokens[doc_pos]
        if slot_type == "name":
            return doc_dist == item_dist if item_dist else not 0 < doc_dist <= item_pos
        return (
            slot_type in (None, "pronoun") or not item_dist or 0 < doc_dist <= item_dist
        )

    def is_window_consistent(item_pos, doc_pos):
        return any(
            all(
                is_slot_consistent(item_pos + x, doc_pos + x, literal_names)
                for x in range(8)
            )
            for literal_names in (False, True)
        )

    windows = [
        (
            doc_pos - item_pos,
            item_pos,
            item_tokens[item_pos : item_pos + 8] == doc_tokens[doc_pos : doc_pos + 8],
            is_window_consistent(item_pos, doc_pos),
        )
        for item_pos, doc_pos in itertools.product(
            range(len(item_tokens) - 7), range(len(doc_tokens) - 7)
        )
        if templates[0][item_pos : item_pos + 8] == templates[1][doc_pos : doc_pos + 8]
    ]
    matches = []
    for min_offset in {window[0] for window in windows}:
        aligned = [
            (item_pos, exact, exact or consistent)
            for offset, item_pos, exact, consistent in windows
            if 0 <= offset - min_offset <= 8
        ]
        copied, covered = (
            {window[0] + x for window in aligned if window[flag_idx] for x in range(8)}
            for flag_idx in (1, 2)
        )
        all_consistent = {window[0] for window in aligned} == {
            window[0] for window in aligned if window[2]
        }
        if len(copied) >= min(13, 0.6 * len(item_tokens)) or (
            all_consistent and len(covered) >= 0.6 * len(item_tokens)
        ):
            matches.append((len(covered) / len(item_tokens), copied == covered))
    return max(matches, default=None)


def test_generated_variants_match_brute_force_reference(spark):
    rng = random.Random(15)

    def fill_template(template):
        (name_a, name_b), (unit,) = rng.sample(sorted(PRONOUNS_BY_NAME), 2), rng.sample(
            UNITS, 1
        )
        return template.format(
            name_a,
            name_b,
            *PRONOUNS_BY_NAME[name_a].split(),
            unit,
            *rng.sample(range(100), 3),
        )

    def insert_filler(text, n_words):
        tokens = text.split()
        return " ".join(
            [
                *tokens[: len(tokens) // 2],
                prose(rng, n_words),
                *tokens[len(tokens) // 2 :],
            ]
        )

    slots = [0, 0, 1, 2, 3, 4, 5, 5, 6, 7, 8]
    templates = [
        " ".join(
            f"{prose(rng, rng.randint(1, 3))} {{{x}}}" for x in rng.sample(slots, 11)
        )
        for _ in range(12)
    ]
    items = list(enumerate(map(fill_template, templates)))
    variants = [fill_template(template) for template in templates * 3]
    split_variants = [
        insert_filler(fill_template(template), 300) for template in templates
    ]
    perturbed = [
        insert_filler(text, rng.randint(1, 12))
        for text in (*variants[:12], *dict(items).values())
    ]
    perturbed += [
        fill_template(template.replace("{0}", "{1}", 1)) for template in templates
    ]
    rows = [
        (i, f"{prose(rng, 9)} {text} {prose(rng, 9)}")
        for i, text in enumerate(variants + split_variants + perturbed)
    ]

    matches = find_benchmark_matches(
        documents(spark, rows), benchmark(spark, items)
    ).collect()
    actual = {
        (row.doc_id, row.item_id): (row.coverage, row.verbatim) for row in matches
    }
    reference = {
        (doc[0], item[0]): reference_match(item[1], doc[1])
        for doc, item in itertools.product(rows, items)
    }
    assert actual == {pair: match for pair, match in reference.items() if match}
    assert [pair for pair in sorted(actual) if pair[0] < 36] == [
        (i, i % 12) for i in range(36)
    ]
    # One half of a split question may match verbatim on its own, but coverage is never summed across the halves.
    assert all(
        coverage < 0.55
        for (doc_id, _), (coverage, _) in actual.items()
        if 36 <= doc_id < 48
    )


def test_handles_edge_case_rows_and_hot_item(spark):
    long_text = prose(random.Random(13), 150_000)
    words = SAMPLE_QUESTION.split()
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, " ".join(words[:10])),
        (22, " ".join(words[10:20])),
    ] * 2
    contaminated_rows = [
        (30, f"{long_text} {SAMPLE_QUESTION}"),
        (None, SAMPLE_QUESTION),
        (100, SAMPLE_QUESTION),
        *((doc_id, SAMPLE_QUESTION) for doc_id in range(100, 500)),
    ]
    docs = documents(spark, clean_rows + contaminated_rows)

    assert row_multiset(drop_contaminated(docs, benchmark(spark))) == row_multiset(
        documents(spark, clean_rows)
    )
    report = contamination_by_document(
        docs, find_benchmark_matches(docs, benchmark(spark))
    ).collect()
    expected = {doc_id: (False, 0.0, []) for doc_id, _ in clean_rows} | {
        doc_id: (True, 1.0, [1]) for doc_id, _ in contaminated_rows
    }
    assert {
        row.doc_id: (row.contaminated, row.coverage, row.item_ids) for row in report
    } == expected


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, SAMPLE_QUESTION)]), benchmark(spark, [])
        ).count()
        == 1
    )
    assert (
        find_benchmark_matches(documents(spark, []), benchmark(spark)).collect() == []
    )


def test_benchmark_contamination_matches_reference_sql(spark, fleet_dir):
    report_df = benchmark_contamination(spark, fleet_dir)
    assert_matches_sql(
        report_df.select("doc_id", "contaminated", "n_items"), VERBATIM_LEAKS, fleet_dir
    )
