"""Audit the overlap between document filters by counting what each one removes in every possible filter order.

Each filter is evaluated once per document. The outcome under any order then depends only on the document's *mask*, the
bitmask of filters it fails, so the corpus is aggregated to a count per mask. An order removes a document at the first
filter it fails. All orders that share the prefix up to that filter have consecutive lexicographic ranks, given by the
Lehmer code of the prefix. Each mask's count is therefore added at the start of that interval and subtracted at its end
(a difference array), and a single cumulative sum over the ranks gives the removal counts for all orders.

Only built-in Spark functions are used, and document text is never shuffled.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.llm.runtime import select_id_and_text, stage
from wearline.schemas import INT, STRING, make_schema
from wearline.sources.readers import from_records

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Seven filters have 5,040 permutations, which keeps both broadcast tables under 80,000 rows.
MAX_FILTERS = 7

_LOSS_COLUMNS = ("removed", "good_lost", "toxic_lost")


class Filter(NamedTuple):
    """A filter with a single-character name. ``fails`` takes the text and its word array; a null result passes.

    Omitting ``fails`` makes it the exact-duplicate filter, which fails a document if one with a smaller id has the
    same text.
    """

    name: str
    fails: Callable[[Column, Column], Column] | None = None


# Short texts, repetitive texts, excessive uppercase, markup or spam symbols, and exact duplicates.
STANDARD_FILTERS = (
    Filter("A", lambda _, words: F.size(words) < 200),
    Filter(
        "B",
        lambda _, words: 2 * F.size(F.array_distinct(words)).cast("long")
        < F.size(words),
    ),
    Filter(
        "C",
        lambda text, _: 100 * _count_uppercase(text) > 3 * F.length(text).cast("long"),
    ),
    Filter("D", lambda text, _: text.rlike("[#$%&*|]")),
    Filter("E"),
)


def audit_filter_orders(
    docs: DataFrame,
    labels: DataFrame,
    filters: Sequence[Filter] = STANDARD_FILTERS,
    part: str = "lang",
) -> DataFrame:
    """Return document counts per ``part``, ``filter_order`` and 1-based ``step``.

    ``kept`` counts the documents remaining after the step and ``removed`` those it drops. ``redundant`` counts those
    that fail the step's filter but were dropped earlier, and ``unique_fails`` those that fail only this filter.
    ``good_lost`` and ``toxic_lost`` count removed documents for which any row of ``labels`` has ``quality`` or ``toxic``
    equal to 1, respectively. ``shapley`` sums the filter's removals over all orders; dividing it by the number of
    orders gives the filter's Shapley value, its fair share of all removals.

    Documents are evaluated as in :func:`compute_failure_masks`. Every row is counted, including duplicates, and ties
    between orders are not broken. Each part gets a full set of rows, including zero counts; empty input returns no rows.
    """
    label_flags = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *[F.bool_or(F.col(name) == 1).alias(name) for name in ("quality", "toxic")]
    )
    labeled_masks = compute_failure_masks(docs, filters, part).join(
        label_flags, "doc_id", "left"
    )
    mask_counts = labeled_masks.groupBy("part", "mask").agg(
        F.sum("n_rows").alias("removed"),
        _sum_where(F.col("quality"), "n_rows").alias("good_lost"),
        _sum_where(F.col("toxic"), "n_rows").alias("toxic_lost"),
    )
    return _compute_order_effects(stage(mask_counts), [rule.name for rule in filters])


def compute_order_costs(audit: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Return the execution ``cost`` and 1-based ``cost_rank`` per ``part`` and ``filter_order`` of an audit.

    All orders keep the same documents, but a filter incurs cost only for those that reach it. ``costs`` maps filter
    names to their per-document cost, which defaults to 1. Ties are broken lexicographically by ``filter_order``, and
    an empty audit returns no rows.
    """
    step_filter = F.substring("filter_order", F.col("step"), 1)
    unit_cost = F.lit(1.0)
    for filter_name, cost in costs.items():
        unit_cost = F.when(step_filter == filter_name, float(cost)).otherwise(unit_cost)
    # Use decimals so that sums are independent of summation order and equal costs tie exactly.
    step_cost = unit_cost.cast("decimal(18, 9)") * (
        F.col("kept") + F.col("removed")
    ).cast("decimal(18, 0)")
    order_costs = audit.groupBy("part", "filter_order").agg(
        F.sum(step_cost).alias("cost")
    )
    cost_window = Window.partitionBy("part").orderBy("cost", "filter_order")
    ranked = order_costs.withColumn("cost_rank", F.row_number().over(cost_window))
    return ranked.withColumn("cost", F.col("cost").cast("double"))


def compute_failure_masks(
    docs: DataFrame, filters: Sequence[Filter] = STANDARD_FILTERS, part: str = "lang"
) -> DataFrame:
    """Return each document's ``part`` and a ``mask`` in which bit ``i`` is set if it fails filter ``i``.

    Null texts and null parts are treated as empty strings, and long texts are evaluated in full. Duplicates are
    detected across all parts, independently of the other filters. Rows with the same text and id are not duplicates of
    each other, and rows with a null id are excluded from duplicate detection. Rows with the same id and outcome may be
    collapsed into one, with their count in ``n_rows``.
    """
    if (
        not 0
        < len({rule.name for rule in filters if len(rule.name) == 1})
        == len(filters)
        <= MAX_FILTERS
    ):
        raise ValueError(
            f"An audit takes 1 to {MAX_FILTERS} filters, each named by a character of its own"
        )
    texts = select_id_and_text(
        docs, F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part")
    )
    texts = texts.withColumn(
        "words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    )
    predicate_bits = [
        F.when(rule.fails(F.col("text"), F.col("words")), 1 << i).otherwise(0)
        for i, rule in enumerate(filters)
        if rule.fails
    ]
    has_id = F.col("doc_id").isNotNull()
    digest = F.when(has_id, F.unhex(F.sha2("text", 256))).alias("digest")
    doc_masks = texts.select(
        "doc_id", "part", sum(predicate_bits, F.lit(0)).alias("mask"), digest
    )
    doc_masks = stage(
        doc_masks.groupBy(*doc_masks.columns).agg(F.count("*").alias("n_rows"))
    )

    # Including the id in the join key spreads large duplicate groups across all tasks, avoiding skew.
    canonical_docs = (
        doc_masks.groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("original", F.lit(True))
    )
    duplicate_bits = sum(1 << i for i, rule in enumerate(filters) if not rule.fails)
    mask = F.col("mask") + F.when(
        has_id & F.col("original").isNull(), duplicate_bits
    ).otherwise(0)
    return doc_masks.join(canonical_docs, ["digest", "doc_id"], "left").select(
        "doc_id", "part", mask.alias("mask"), "n_rows"
    )


def removal_intervals(mask: int, n_filters: int) -> Iterator[tuple[int, range]]:
    """Yield (step, lexicographic rank range) pairs for the orders that remove a document with this mask at that step.

    A filter's Lehmer digit is its index among the filters not yet used. The digit's place value is the number of
    permutations of the remaining filters.
    """

    def extend_prefix(
        unused: tuple[int, ...], first_rank: int
    ) -> Iterator[tuple[int, range]]:
        for digit, filter_index in enumerate(unused):
            remaining = unused[:digit] + unused[digit + 1 :]
            start = first_rank + digit * math.factorial(len(remaining))
            if mask >> filter_index & 1:
                yield n_filters - len(remaining), range(
                    start, start + math.factorial(len(remaining))
                )
            else:
                yield from extend_prefix(remaining, start)

    return extend_prefix(tuple(range(n_filters)), 0)


def _compute_order_effects(
    mask_counts: DataFrame, filter_names: Sequence[str]
) -> DataFrame:
    """Build the audit from the counts per part and mask. No window partition has more rows than there are orders."""
    spark = mask_counts.sparkSession
    bits = [1 << i for i in range(len(filter_names))]
    mask = F.col("mask")
    differences = (
        mask_counts.join(
            F.broadcast(_build_difference_arrays(spark, len(filter_names))), "mask"
        )
        .groupBy("part", "step", "rank")
        .agg(
            *[F.sum(F.col("sign") * F.col(loss)).alias(loss) for loss in _LOSS_COLUMNS]
        )
    )
    part_totals = mask_counts.groupBy("part").agg(
        F.sum("removed").alias("total"),
        F.array(
            *[_sum_where(mask.bitwiseAND(bit) > 0, "removed") for bit in bits]
        ).alias("failing"),
        F.array(*[_sum_where(mask == bit, "removed") for bit in bits]).alias(
            "failing_only"
        ),
    )
    ranks = F.explode(
        F.sequence(F.lit(0), F.lit(math.factorial(len(filter_names)) - 1))
    )
    steps = part_totals.withColumn("rank", ranks).join(
        F.broadcast(_enumerate_filter_orders(spark, filter_names)), "rank"
    )

    rank_window = Window.partitionBy("part", "step").orderBy("rank")
    losses = steps.join(differences, ["part", "step", "rank"], "left").withColumns(
        {loss: F.zeroifnull(F.sum(loss).over(rank_window)) for loss in _LOSS_COLUMNS}
    )
    return losses.select(
        "part",
        "filter_order",
        "step",
        (
            F.col("total")
            - F.sum("removed").over(Window.partitionBy("part", "rank").orderBy("step"))
        ).alias("kept"),
        "removed",
        (F.get("failing", "filter") - F.col("removed")).alias("redundant"),
        F.get("failing_only", "filter").alias("unique_fails"),
        "good_lost",
        "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


def _build_difference_arrays(spark: SparkSession, n_filters: int) -> DataFrame:
    """Build the single-document difference array for each mask and step. Boundaries of adjacent intervals cancel out."""
    signs = Counter()
    for mask in range(1, 1 << n_filters):
        for step, ranks in removal_intervals(mask, n_filters):
            signs.update({(mask, step, ranks.start): 1, (mask, step, ranks.stop): -1})
    schema = make_schema(mask=INT, step=INT, rank=INT, sign=INT)
    return from_records(
        spark,
        [dict(zip(schema.names, (*key, sign))) for key, sign in signs.items() if sign],
        schema,
    )


def _enumerate_filter_orders(
    spark: SparkSession, filter_names: Sequence[str]
) -> DataFrame:
    """Return one row per order and step, with the index of the ``filter`` applied at that step."""
    steps = [
        {
            "rank": rank,
            "filter_order": "".join(order),
            "step": step,
            "filter": filter_names.index(name),
        }
        for rank, order in enumerate(itertools.permutations(filter_names))
        for step, name in enumerate(order, start=1)
    ]
    return from_records(
        spark, steps, make_schema(rank=INT, filter_order=STRING, step=INT, filter=INT)
    )


def _sum_where(condition: Column, column_name: str) -> Column:
    return F.sum(F.when(condition, F.col(column_name)).otherwise(0))


def _count_uppercase(text: Column) -> Column:
    return F.regexp_count(text, F.lit("[A-Z]")).cast("long")
