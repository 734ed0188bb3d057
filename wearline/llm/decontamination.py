"""Detect benchmark questions in training documents, including variants with different numbers, names or units.

Texts are tokenized into lowercase words and numbers, ignoring punctuation. The *template* of a text replaces numbers,
names, pronouns and units with typed placeholders, and template windows are joined by hash. Any capitalised word is
treated as a name, so each window also has a second template that leaves names unmasked, which catches copies with
different casing. Matching windows are combined only if their relative positions agree in the document and the question.

A shared template is not sufficient for a match. The slots must also be filled consistently: where the question repeats
a value the document must repeat one too, and distinct names must remain distinct. To check this, each token stores the
distance to the previous occurrence of the same word (Baker's prev-encoding for parameterised matching).

Document text is never shuffled. A size-bounded Bloom filter built from the benchmark windows prefilters the document
windows, so only the few that may match reach the join.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_size,
    rolling_hashes,
)
from wearline.llm.runtime import (
    Batches,
    select_id_and_text,
    map_batches,
    salted_join,
    stage,
)
from wearline.llm.words import WordCache

TEXT_BYTES_PER_BATCH = 4 << 20
WINDOWS_PER_BATCH = 1 << 16
BLOOM_BITS_PER_WINDOW = 1024
MAX_BLOOM_BITS = 1 << 28

# The token type is stored in the low bits of the token hash.
WORD, NAME, NUMBER, UNIT, PRONOUN = range(5)
_TYPE_BITS = 3
_PLACEHOLDERS = mix64(np.arange(1, 6, dtype=np.uint64))

# Template modes (the ``reading`` column), which determine the tokens that are treated as slots.
ALL_SLOTS, NAMES_AS_WORDS, NO_SLOTS = range(3)

_TOKEN_PATTERN = regex.compile(r"\p{N}+(?:[.,]\p{N}+)*|[\p{L}\p{M}]+|[\p{Sc}%°]")

# English number words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""
# Units of length, mass, volume, time, currency, etc. Those in the first list also have a plural in -s.
_UNIT_NOUNS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile acre hectare
    milligram gram kilogram ton tonne ounce pound milliliter liter millilitre litre pint quart gallon cup
    second minute hour day week month year dollar cent euro rupee peso degree watt kilowatt volt joule calorie
"""
_OTHER_UNITS = """
    inch inches foot feet yen percent celsius fahrenheit kelvin
    mm cm m km ft yd mi mg g kg oz lb lbs ml l sec min h hr hrs mph kph kw kwh usd eur gbp inr % ° $ € £ ¥ ₹
"""
# Pronouns that change when the person in a question is substituted.
_PRONOUNS = "he him his himself she her hers herself they them their theirs themselves"
# Common English sentence starters, which are not treated as names even when capitalised.
_SENTENCE_STARTERS = """
    a an the this that these those each every all some there i it we you its my our your
    how what when where which who why if then and but or so after before in on at for from to of by with as
    is are was were do does did can find compute calculate determine suppose let given
"""
_TOKEN_TYPES = {
    **dict.fromkeys(_SENTENCE_STARTERS.split(), WORD),
    **dict.fromkeys(_PRONOUNS.split(), PRONOUN),
    **dict.fromkeys(_NUMBER_WORDS.split(), NUMBER),
    **dict.fromkeys(
        [noun + suffix for noun in _UNIT_NOUNS.split() for suffix in ("", "s")], UNIT
    ),
    **dict.fromkeys(_OTHER_UNITS.split(), UNIT),
}

_WINDOW_SCHEMA = (
    "id long, tokens long, position long, reading long, template long, wording long, types array<byte>, "
    "echoes array<int>"
)


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    An *alignment* is a set of matching windows of ``window`` tokens whose item-to-document offsets differ by at most
    ``drift`` tokens; a shorter item forms a single window. An alignment is a *copy* if verbatim windows cover
    ``verbatim_tokens`` tokens, or ``min_coverage`` of the item. It is a *variant* if consistently filled windows cover
    that fraction and include a non-slot word, and no window in the alignment is inconsistent. Items with fewer than
    ``verbatim_tokens`` tokens and no number have no variants, since changing a name makes them a different question.

    A copy of at most ``idiom_tokens`` tokens, or a variant sharing at most ``formula_words`` words with its item, may
    just be a common phrase. It is reported only if it is rare: fewer than ``commonplace`` documents contain such a
    copy, or the corpus fills the template in fewer than ``commonplace`` distinct ways.
    """

    window: int = 8
    verbatim_tokens: int = 13
    min_coverage: float = 0.6
    drift: int = 8
    idiom_tokens: int = 3
    formula_words: int = 7
    commonplace: int = 5


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it contains.

    ``coverage`` is the fraction of the item covered by the best alignment, and ``verbatim`` is whether all covered
    tokens match exactly. Items with identical text are reported under their smallest id, which is null only if all
    their ids are null. Null and empty texts never match on either side; long texts are searched in full. Documents
    with the same id, including null, are treated as one document.
    """
    items = benchmark.groupBy(
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    items = items.agg(F.min(F.col("item_id").cast("long")).alias("item_id"))
    items = stage(items.withColumn("id", F.monotonically_increasing_id()))
    item_windows = stage(
        map_batches(items, partial(_item_windows, rule=rule), _WINDOW_SCHEMA)
    )
    matches = stage(
        _select_best_alignments(
            salted_join(
                _find_candidate_windows(docs, item_windows),
                item_windows,
                "template",
                "doc_id",
            ),
            rule,
        )
    )

    weak_matches = (
        matches.filter(~F.col("telling")).select("id", "verbatim", "use").distinct()
    )
    common_phrases = (
        weak_matches.groupBy("id", "verbatim")
        .count()
        .filter(F.col("count") >= rule.commonplace)
    )
    common_phrases = common_phrases.groupBy("id").agg(
        F.collect_set("verbatim").alias("common")
    )
    item_metadata = items.select("id", "item_id").join(common_phrases, "id", "left")
    is_common_phrase = ~F.col("telling") & F.array_contains(
        "common", F.col("verbatim")
    ).eqNullSafe(True)
    enriched_matches = salted_join(matches, item_metadata, "id", "doc_id")
    return enriched_matches.filter(~is_common_phrase).select(
        "doc_id", "item_id", "coverage", "verbatim"
    )


def contamination_by_document(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per document id with its ``contaminated`` flag, matched ``item_ids`` and maximum ``coverage``."""
    docs_and_matches = (
        select_id_and_text(docs)
        .select("doc_id")
        .unionByName(matches, allowMissingColumns=True)
    )
    return docs_and_matches.groupBy("doc_id").agg(
        (F.count("coverage") > 0).alias("contaminated"),
        F.count("coverage").alias("n_items"),
        F.count_if(~F.col("verbatim")).alias("n_reworded"),
        F.coalesce(F.max("coverage"), F.lit(0.0)).alias("coverage"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark item, preserving all columns."""
    contaminated_ids = stage(
        find_benchmark_matches(docs, benchmark, rule).select("doc_id").distinct()
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


@dataclass(frozen=True)
class _TokenBatch:
    """Token hashes and types for a batch of texts."""

    ids: pa.Array
    words: np.ndarray
    types: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _TokenBatch:
        tokens, offsets = _create_token_cache()(batch["text"])
        return cls(
            batch["id"],
            tokens >> _TYPE_BITS,
            tokens.astype(np.int8) & (1 << _TYPE_BITS) - 1,
            offsets,
        )

    def count(self, token_type: int) -> np.ndarray:
        """Count the tokens of the given type in each text."""
        return np.diff(lengths_to_offsets(self.types == token_type)[self.offsets])

    def slot_types(self, mode: int) -> np.ndarray:
        """Return each token's type, using ``WORD`` for tokens that are not slots in this template mode."""
        if mode == NAMES_AS_WORDS:
            return self.types * (self.types != NAME)
        return self.types if mode == ALL_SLOTS else np.zeros_like(self.types)

    def template(self, mode: int) -> np.ndarray:
        """Return the token hashes with slots replaced by placeholders."""
        types = self.slot_types(mode)
        template = self.words.copy()
        slots = np.flatnonzero(types != WORD)
        template[slots] = _PLACEHOLDERS[types[slots]]
        return template

    def windows(
        self, mode: int, template_hashes: np.ndarray, starts: np.ndarray, width: int
    ) -> Batches:
        """Yield record batches for the windows at ``starts``, skipping those that run past the end of their text."""
        rows = np.searchsorted(self.offsets, starts, "right") - 1
        in_bounds = starts + width <= self.offsets[rows + 1]
        starts, rows = starts[in_bounds], rows[in_bounds]
        types = self.slot_types(mode)
        prev_distances = self._echoes(np.unique(rows))
        for i in range(0, len(starts), WINDOWS_PER_BATCH):
            batch_starts = starts[i : i + WINDOWS_PER_BATCH]
            batch_rows = rows[i : i + WINDOWS_PER_BATCH]
            token_indices = (batch_starts[:, None] + np.arange(width)).ravel()
            offsets = width * np.arange(len(batch_starts) + 1)
            yield pa.record_batch(
                {
                    "id": self.ids.take(batch_rows),
                    "tokens": self.offsets[batch_rows + 1] - self.offsets[batch_rows],
                    "position": batch_starts - self.offsets[batch_rows],
                    "reading": np.full(len(batch_starts), mode),
                    "template": template_hashes[batch_starts].view(np.int64),
                    "wording": rolling_hashes(self.words[token_indices], width).view(
                        np.int64
                    )[::width],
                    "types": to_list_array(types[token_indices], offsets),
                    "echoes": to_list_array(prev_distances[token_indices], offsets),
                }
            )

    def _echoes(self, rows: np.ndarray) -> np.ndarray:
        """Return each token's distance to its previous occurrence in the same text, or 0. Only ``rows`` are computed."""
        prev_distances = np.zeros(len(self.words), np.int32)
        for row in rows:
            start, stop = self.offsets[row : row + 2]
            order = start + np.argsort(self.words[start:stop], kind="stable")
            prev_distances[order[1:]] = np.diff(order) * (
                self.words[order[1:]] == self.words[order[:-1]]
            )
        return prev_distances


@functools.cache
def _create_token_cache() -> WordCache:
    return WordCache(_tokenize_with_types, np.uint64)


def _tokenize_with_types(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    tokens_per_word = [
        (
            [stripped]
            if (stripped := word.lstrip()).isalpha()
            else _TOKEN_PATTERN.findall(word)
        )
        for word in words
    ]
    tokens = list(itertools.chain.from_iterable(tokens_per_word))
    casefolded = list(map(str.casefold, tokens))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, casefolded)),
        np.uint64,
        len(tokens),
    )
    types = [
        _TOKEN_TYPES.get(
            lower,
            NUMBER if token[0].isdigit() else NAME if token[0].isupper() else WORD,
        )
        for token, lower in zip(tokens, casefolded)
    ]
    return hashes << _TYPE_BITS | np.array(types, np.uint64), np.fromiter(
        map(len, tokens_per_word), np.int64
    )


def _item_windows(batches: Batches, rule: MatchRule) -> Batches:
    for batch in split_batches_by_size(batches, TEXT_BYTES_PER_BATCH):
        tokens = _TokenBatch.of(batch)
        lengths = np.diff(tokens.offsets)
        widths = np.minimum(lengths, rule.window)
        has_variants = (tokens.count(WORD) > 0) & (
            (tokens.count(NUMBER) > 0) | (lengths >= rule.verbatim_tokens)
        )
        for mode in (ALL_SLOTS, NAMES_AS_WORDS, NO_SLOTS):
            template = tokens.template(mode)
            uses_mode = (has_variants != (mode == NO_SLOTS)) & (lengths > 0)
            for width in np.unique(widths[uses_mode]).tolist():
                selected = uses_mode & (widths == width)
                starts = concat_ranges(
                    tokens.offsets[:-1][selected], lengths[selected] - width + 1
                )
                yield from tokens.windows(
                    mode, rolling_hashes(template, width), starts, width
                )


def _find_candidate_windows(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the document windows that may match ``item_windows``, using the same template modes and widths."""
    window_counts = item_windows.groupBy("reading", F.size("types")).count().collect()
    widths = {}
    for mode, width, _ in window_counts:
        widths.setdefault(mode, []).append(width)
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, sum(count for *_, count in window_counts))
    )
    texts = select_id_and_text(docs).withColumnRenamed("doc_id", "id")
    candidates = map_batches(
        texts,
        partial(_document_windows, widths=widths, sieve=bloom_filter),
        _WINDOW_SCHEMA,
    )
    doc_columns = [
        F.col(name).alias(f"doc_{name}")
        for name in ("id", "position", "wording", "echoes")
    ]
    return stage(candidates.select("template", *doc_columns))


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a bitset indexed by the low bits of each window hash. Saturation adds false positives, never false negatives."""
    n_bits = min(
        MAX_BLOOM_BITS, 1 << (BLOOM_BITS_PER_WINDOW * (n_windows + 1) - 1).bit_length()
    )
    bit_index = F.pmod("template", F.lit(n_bits))
    mask = F.expr("shiftleft(1L, int(template & 63))")
    word_masks = (
        windows.groupBy(F.shiftright(bit_index, 6).alias("word"))
        .agg(F.bit_or(mask).alias("mask"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, "<i8")
    bitset[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()
    return bitset.view(np.uint8)


def _document_windows(
    batches: Batches, widths: Mapping[int, Sequence[int]], sieve: Broadcast[np.ndarray]
) -> Batches:
    bitset = sieve.value
    for batch in split_batches_by_size(batches, TEXT_BYTES_PER_BATCH):
        tokens = _TokenBatch.of(batch)
        for mode, mode_widths in widths.items():
            template = tokens.template(mode)
            for width in mode_widths:
                template_hashes = rolling_hashes(template, width)
                bit_indices = template_hashes.view(np.int64) & (8 * len(bitset) - 1)
                is_candidate = (
                    bitset.take(bit_indices >> 3) >> (bit_indices.astype(np.uint8) & 7)
                    & 1
                )
                yield from tokens.windows(
                    mode,
                    template_hashes,
                    np.flatnonzero(is_candidate.view(bool)),
                    width,
                )


def _select_best_alignments(window_pairs: DataFrame, rule: MatchRule) -> DataFrame:
    """Select the best alignment that qualifies as a copy or a variant for each document and item.

    ``telling`` marks matches that are reported regardless of frequency. For the rest, ``use`` is the key for counting
    distinct occurrences of the item.
    """
    is_verbatim = F.col("wording") == F.col("doc_wording")
    shift = F.col("doc_position") - F.col("position")
    window_struct = F.struct(
        "position",
        "types",
        is_verbatim.alias("same"),
        (is_verbatim | _slot_patterns_match()).alias("agrees"),
    )
    windows_by_shift = window_pairs.groupBy(
        "doc_id", "id", "tokens", shift.alias("shift")
    ).agg(
        F.collect_set(window_struct).alias("windows"),
        F.min(F.when(~is_verbatim, F.col("doc_wording"))).alias("filling"),
    )
    drift_spec = (
        Window.partitionBy("doc_id", "id").orderBy("shift").rangeBetween(0, rule.drift)
    )
    alignments = windows_by_shift.withColumns(
        {
            "windows": F.flatten(F.collect_list("windows").over(drift_spec)),
            "filling": F.min("filling").over(drift_spec),
        }
    )
    consistent_windows = F.filter("windows", lambda window: window["agrees"])
    scored_alignments = alignments.withColumns(
        {
            "copied": _count_covered_tokens(
                F.filter("windows", lambda window: window["same"])
            ),
            "covered": _count_covered_tokens(consistent_windows),
            "shared_words": _count_covered_tokens(consistent_windows, only=WORD),
            "consistent": F.size(
                F.array_except("windows.position", consistent_windows["position"])
            )
            == 0,
        }
    )
    copied = F.col("copied")
    covered = F.col("covered")
    shared_words = F.col("shared_words")
    min_covered = rule.min_coverage * F.col("tokens")
    is_copy = copied >= F.least(F.lit(rule.verbatim_tokens), min_covered)
    is_variant = F.col("consistent") & (covered >= min_covered) & (shared_words > 0)
    match = F.struct(
        (
            (is_copy & (copied > rule.idiom_tokens))
            | (shared_words > rule.formula_words)
        ).alias("telling"),
        (covered / F.col("tokens")).alias("coverage"),
        (copied == covered).alias("verbatim"),
        F.when(copied == covered, F.col("doc_id"))
        .otherwise(F.col("filling"))
        .alias("use"),
    )
    best_matches = scored_alignments.groupBy("doc_id", "id").agg(
        F.max(F.when(is_copy | is_variant, match)).alias("best")
    )
    return best_matches.filter(F.isnotnull("best")).select("doc_id", "id", "best.*")


def _slot_patterns_match() -> Column:
    """Check whether the document fills a window's slots with the same repetition pattern as the item."""

    def slot_matches(token_type: Column, index: Column) -> Column:
        item_distance = F.col("echoes")[index]
        doc_distance = F.col("doc_echoes")[index]
        is_first_occurrence = (doc_distance == 0) | (
            doc_distance > F.col("position") + index
        )
        name_matches = F.when(
            item_distance > 0, doc_distance == item_distance
        ).otherwise(is_first_occurrence)
        # Numbers or units that differ in the item may coincide in the document.
        value_matches = (item_distance == 0) | doc_distance.between(1, item_distance)
        # Skip pronouns, which do not map one-to-one: 'her' corresponds to both 'him' and 'his'.
        return token_type.isin(WORD, PRONOUN) | F.when(
            token_type == NAME, name_matches
        ).otherwise(value_matches)

    return ~F.array_contains(F.transform("types", slot_matches), False)


def _count_covered_tokens(windows: Column, only: int | None = None) -> Column:
    """Count the distinct item tokens covered by an array of windows, optionally restricted to the type ``only``."""

    def get_positions(window: Column) -> Column:
        positions = F.sequence(
            window["position"], window["position"] + F.size(window["types"]) - 1
        )
        return (
            positions
            if only is None
            else F.filter(positions, lambda _, i: window["types"][i] == only)
        )

    return F.size(F.array_distinct(F.flatten(F.transform(windows, get_positions))))
