"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Unused input columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "size",
    "salt",
    "key",
    "row",
    "start",
    "spans",
    "score",
    "block",
    "pool",
    "id",
    "class_id",
    "window",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 345 !!",
    "Ünïcödé ſtraße İstanbul 漢字かな 😀 a b   c\u0085d é",
    "line one\r\nline two\x0b\x0c  spaced   out \n\n",
    "nul\x00byte and <|endoftext|> and  <|startoftext|>x",
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, the string columns ``extra_cols`` and ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            **dict.fromkeys(["text", *extra_cols, *CONFLICTING_COLUMNS], pa.string()),
        }
    )
    records = [
        dict.fromkeys(CONFLICTING_COLUMNS, "extra")
        | dict(zip(["doc_id", "text", *extra_cols], row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def prose(
    rng: random.Random,
    words: int,
    syllables: Sequence[str] = "ba do ki lu me no pa re si tu".split(),
) -> str:
    """Generate a text of random words with one to four syllables each."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with new random words."""
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"w{rng.getrandbits(40):x}"
    return " ".join(words)


def row_multiset(df: DataFrame) -> Counter:
    """Collect the rows into a multiset for order-independent comparison."""
    return Counter(map(tuple, df.collect()))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using a naive in-memory algorithm."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
