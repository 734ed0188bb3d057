"""Tests for secret scanning: spans against Python regexes, owner-based classification, and redaction."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, row_multiset, documents
from tests.support import physical_plan
from wearline.llm import secret_scan
from wearline.llm.queries import document_secrets, secrets_by_source
from wearline.llm.secret_scan import redact_secrets, secrets_by_document

# All credentials in this file are fake test values.
ACCESS = "AKIA" + "Q7R2" * 4
HEX = "9f3c1b7e5d20" * 2
COPIED = "ghp_" + "Zx81Qw47Lp03Vn65Rt29"
OWNED = "ghp_" + "Hk52Ty96Bm14Cs78Jd30"
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "secret",
        "=",
        "= ",
        " : ",
        '"',
        "'",
        "abc",
        "x9+/_.-Q",
        "=token=",
    ),
    *(
        "😀",
        "é",
        " ",
        "\n",
        "AKIA",
        "ſecret=abcdefg",
        ACCESS,
        ACCESS[:-1],
        HEX,
        HEX[:-1],
        'token = "',
    ),
]
BASE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def reference_summary(text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(span[2] for span in spans)
    counts = [
        sum(span[1] == rule_index for span in spans)
        for rule_index in range(len(BASE_RULES))
    ]
    return (
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_base_spans_match_python_regex_reference(spark, tmp_path):
    rng = random.Random(9)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=size)) for size in [*[25] * 300, 40_000]),
    ]
    rows = [
        (doc_id, text, rng.choice(["a", "b", None]))
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[20], (21, texts[22], "a"), (None, texts[23], "a")]
    documents(spark, rows, "source").write.parquet(str(tmp_path / "documents.parquet"))

    result = document_secrets(spark, str(tmp_path)).drop("n_live", "n_example")
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(
        ((doc_id, *reference_summary(text)) for doc_id, text, _ in rows), key=repr
    )
    assert not re.search("Python|Pandas|Arrow", physical_plan(result))


def test_assignment_span_includes_key_but_only_value_is_redacted(spark, tmp_path):
    docs = documents(spark, [(1, f'😀 Token = "{HEX}"', "a")], "source")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        document_secrets(spark, str(tmp_path)).first().spans == "assign:2:35,hex:11:35"
    )
    assert (
        redact_secrets(docs, secrets_by_source(docs), "#").first().text
        == '😀 Token = "#"'
    )


def test_owner_count_distinguishes_examples_from_live_secrets(spark):
    rows = [
        (doc_id, f"see {COPIED} {HEX}", f"owner{doc_id % 5}/repo{doc_id % 20}")
        for doc_id in range(400)
    ]
    rows += [
        (doc_id, f"use {OWNED}", f"acme/repo{doc_id}") for doc_id in range(400, 430)
    ]
    rows += [
        (500, "password = changeme", "acme/x"),
        (501, "db://admin:Tq84vnWz71@host:1@", None),
    ]
    docs = documents(spark, rows, "source")
    findings = secrets_by_source(docs)

    assert set(
        row_multiset(
            findings.select("kind", "n_owners", "n_repositories", "verdict", "reported")
        )
    ) == {
        ("vendor", 5, 20, "example", False),
        ("hex", 5, 20, "example", True),
        ("vendor", 1, 30, "live", True),
        ("assign", 1, 1, "weak", True),
        ("url", 0, 0, "live", True),
    }
    assert row_multiset(redact_secrets(docs, findings, "*").select("text")) == {
        (f"see {COPIED} *",): 400,
        ("use *",): 30,
        ("password = *",): 1,
        ("db://admin:*@host:1@",): 1,
    }


def test_scan_uses_no_python_udfs(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "stage", lambda df: df)
    docs = documents(spark, [(1, HEX, "a")], "source")
    plan = physical_plan(secrets_by_document(docs, secrets_by_source(docs)))
    assert "regexp_extract_all" in plan and not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.parametrize(
    "limit, join", [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_redaction_merges_overlapping_spans_and_preserves_other_data(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr(secret_scan, "MAX_BROADCAST_STRETCHES", limit)
    rows = [
        (1, f'😀 token="{HEX}x" é {ACCESS}', "a"),
        (None, HEX, None),
        (3, None, "a"),
        (4, "", "a"),
    ] * 2
    docs = documents(spark, rows, "source")
    masked_text = F.when(F.col("doc_id") == 1, '😀 token="#" é #').when(
        F.col("doc_id").isNull(), "#"
    )
    expected = docs.withColumn("text", masked_text.otherwise(F.col("text")))
    redacted = redact_secrets(docs, secrets_by_source(docs), "#")
    assert join in physical_plan(redacted) and row_multiset(redacted) == row_multiset(
        expected
    )


def test_redacts_long_text_with_many_secrets(spark):
    docs = documents(spark, [(1, f"é {HEX}\n" * 100_000, "a")], "source")
    assert (
        redact_secrets(docs, secrets_by_source(docs), "#").first().text
        == "é #\n" * 100_000
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], "source")
    assert secrets_by_document(docs, secrets_by_source(docs)).collect() == []
