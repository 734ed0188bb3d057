"""Detect licence notices with MinHash LSH and verify them by containment, using only built-in Spark functions.

Texts and templates are converted to sequences of word shingles. Texts are split into windows with 50% overlap and
templates into chunks of half a window, so every chunk of a notice is fully contained in some window. If a notice
preserves a fraction ``c`` of its template's shingles in place, so does at least one of its chunks, which gives a lower
bound on that chunk's Jaccard similarity with its window. Each chunk is indexed with the longest bands that still
collide at that similarity, within the configured miss probability. A collision only makes a template a candidate. It
matches if the passage around the window contains enough of its shingles, and identifies a specific licence only if
its marker phrases appear at the expected positions.

Bands are built from a window's minimum-hash shingles, so a window with no template shingle cannot collide and is
skipped before its signature is computed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wearline.llm.license_templates import OPENING, TEMPLATES, TITLE, Template
from wearline.llm.runtime import select_id_and_text
from wearline.schemas import INT, LONG, STRING, make_schema
from wearline.sources.readers import from_records

# Larger indexes use a shuffle join instead of a broadcast join.
MAX_BROADCAST_BANDS = 2_000_000

_TOLERANCE = 1e-9
_WORD_PATTERN = r"[\p{L}\p{N}]+"
_INLINE_SEPARATOR_PATTERN = r"[^\p{L}\p{N}\v]"

# Each marker phrase is stored as the positions of the shingles that contain it.
_CATALOGUE_SCHEMA = make_schema(
    template=INT,
    **dict.fromkeys(["license", "family", "kind"], STRING),
    shingles=ArrayType(LONG),
    marks=ArrayType(ArrayType(INT)),
)


@dataclass(frozen=True)
class ScanSettings:
    """Match threshold and LSH parameters. ``stride`` is half the window size, in shingles."""

    shingle_words: int = 3
    min_containment: float = 0.8
    stride: int = 8
    hashes: int = 216
    miss_probability: float = 1e-6

    def least_similarity(self, chunk_size: int) -> float:
        """Return the minimum Jaccard similarity between a chunk of ``chunk_size`` shingles and its enclosing window."""
        overlap = math.ceil(self.min_containment * chunk_size - _TOLERANCE)
        return overlap / (2 * self.stride + chunk_size - overlap)

    def band_rows(self, chunk_size: int) -> int:
        """Return the largest number of hashes per band that satisfies ``miss_probability`` for this chunk size."""
        similarity = self.least_similarity(chunk_size)
        for rows in range(self.hashes, 0, -1):
            if (1 - similarity**rows) ** (self.hashes // rows) <= self.miss_probability:
                return rows
        raise ValueError(
            f"{self.hashes} hashes are too few to retrieve {chunk_size} shingles reliably"
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return one row per document with its sorted ``licenses``, each with the containment of its best template.

    Every licence whose marker phrases are found is listed, even if several belong to one family. A notice of unknown
    version is reported as its family, and a match on only the opening of a licence text is reported under a separate
    name; both are omitted if the document also identifies a specific licence of that family. A title shorter than one
    shingle only matches on a line of its own.

    Words are lowercased runs of letters and digits. Null or empty texts have no licences, and long texts are scanned
    in full. Rows with the same id, including null, are treated as one document.
    """
    match = F.struct("license", "family", "containment", "named").alias("match")
    matches = find_license_matches(docs, templates, settings).select("doc_id", match)
    rows = (
        select_id_and_text(docs)
        .select("doc_id")
        .unionByName(matches, allowMissingColumns=True)
    )
    matches_by_doc = rows.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("match")).alias("matches")
    )

    def is_most_specific(entry: Column) -> Column:
        return entry["named"] | ~F.exists(
            "matches",
            lambda other: (other["family"] == entry["family"]) & other["named"],
        )

    licenses = F.transform(
        F.filter("matches", is_most_specific),
        lambda entry: entry.dropFields("family", "named"),
    )
    return matches_by_doc.select("doc_id", licenses.alias("licenses"))


def find_license_matches(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return one row per document and verified ``license``, with its ``family`` and maximum ``containment``.

    ``named`` is false when the match does not identify a specific licence within the family.
    """
    titles = _get_short_titles(templates, settings)
    catalogue = _build_catalogue(docs, templates, settings, titles)
    template_shingles = sorted(
        {shingle for entry in catalogue for shingle in entry["shingles"]}
    )
    spark, stride = docs.sparkSession, settings.stride
    catalogue_df = from_records(spark, catalogue, _CATALOGUE_SCHEMA)
    max_bands = settings.hashes * sum(
        math.ceil(len(entry["shingles"]) / stride) for entry in catalogue
    )
    maybe_broadcast = F.broadcast if max_bands <= MAX_BROADCAST_BANDS else lambda df: df
    rows_by_size = [settings.band_rows(size) for size in range(1, stride + 1)]

    chunks = catalogue_df.select(
        "template", "shingles", F.explode(_window_starts(stride)).alias("first")
    )
    chunks = chunks.withColumn(
        "window", F.array_distinct(F.slice("shingles", F.col("first") + 1, stride))
    )
    rows_per_band = F.element_at(F.lit(rows_by_size), F.size("window"))
    index = chunks.select(
        "template",
        F.size("shingles").alias("span"),
        _explode_lsh_bands(F.array(rows_per_band), settings),
    ).distinct()

    in_catalogue = _make_membership_predicate(template_shingles)
    texts = _with_shingles(
        select_id_and_text(docs),
        settings,
        titles,
        lambda shingles: F.exists(shingles, in_catalogue),
    )
    starts = F.filter(
        _window_starts(stride),
        lambda x: F.exists(F.slice("shingles", x + 1, 2 * stride), in_catalogue),
    )
    max_span = F.lit(max(len(entry["shingles"]) for entry in catalogue))
    windows = texts.select(
        "doc_id",
        F.inline(
            F.transform(
                starts, lambda start: _extract_passage(start, max_span, settings)
            )
        ),
    )
    windows = windows.withColumn(
        "window", F.slice("shingles", F.col("first") + 1, 2 * stride)
    )
    probes = windows.select(
        "doc_id",
        "shingles",
        "first",
        _explode_lsh_bands(F.lit(sorted(set(rows_by_size))), settings),
    )

    passage = _extract_passage(F.col("first"), F.col("span"), settings)["shingles"]
    candidates = (
        probes.join(maybe_broadcast(index), "band")
        .select("doc_id", "template", passage.alias("passage"))
        .distinct()
    )

    containment = F.size(F.array_intersect("shingles", "passage")) / F.size(
        F.array_distinct("shingles")
    )
    scored = candidates.join(maybe_broadcast(catalogue_df), "template").withColumn(
        "containment", containment
    )
    verified = scored.filter(
        F.col("containment") >= settings.min_containment - _TOLERANCE
    )
    license = (
        F.when(F.col("marked"), F.col("license"))
        .otherwise(F.col("family"))
        .alias("license")
    )
    is_named = F.bool_or(F.col("marked") & (F.col("kind") != OPENING)).alias("named")
    matches = verified.withColumn("marked", _has_marker_phrases()).groupBy(
        "doc_id", license, "family"
    )
    return matches.agg(F.max("containment").alias("containment"), is_named)


def _has_marker_phrases() -> Column:
    """Check that ``passage`` has all of a template's marker phrases, spaced consistently with a single notice."""

    def find_offsets(marker: Column) -> Column:
        def shingle_offsets(pos: Column) -> Column:
            return F.transform(
                "passage",
                lambda shingle, i: F.when(shingle == F.col("shingles")[pos], i - pos),
            )

        return F.array_compact(F.flatten(F.transform(marker, shingle_offsets)))

    def all_markers_align(offset: Column) -> Column:
        max_drift = F.size("shingles") / 2
        return F.forall(
            "marks",
            lambda marker: F.exists(
                find_offsets(marker), lambda x: F.abs(x - offset) < max_drift
            ),
        )

    return (F.size("marks") == 0) | F.exists(
        find_offsets(F.get("marks", 0)), all_markers_align
    )


def _words(text: str) -> list[str]:
    return regex.findall(_WORD_PATTERN, text.lower())


def _get_short_titles(
    templates: Sequence[Template], settings: ScanSettings
) -> list[list[str]]:
    titles = [_words(template.text) for template in templates if template.kind == TITLE]
    return [words for words in titles if 0 < len(words) < settings.shingle_words]


def _build_catalogue(
    docs: DataFrame,
    templates: Sequence[Template],
    settings: ScanSettings,
    titles: Sequence[list[str]],
) -> list[dict]:
    """Return the templates with their shingles, hashed with the same Spark expressions as the documents."""
    if not templates:
        raise ValueError("A scan needs at least one template")
    width = settings.shingle_words
    records = [{"doc_id": i, "text": entry.text} for i, entry in enumerate(templates)]
    templates_df = from_records(
        docs.sparkSession, records, make_schema(doc_id=INT, text=STRING)
    )
    shingles = dict(
        _with_shingles(
            templates_df, settings, titles, lambda hashes: F.size(hashes) > 0
        ).collect()
    )
    if len(shingles) < len(templates):
        raise ValueError(f"Every template but a title needs at least {width} words")

    def find_positions(marker: str, words: list[str]) -> list[int]:
        ngrams = [
            " ".join(["", *words[i : i + width], ""])
            for i in range(max(1, len(words) - width + 1))
        ]
        if not (
            positions := [
                i
                for i, ngram in enumerate(ngrams)
                if " ".join(["", *_words(marker), ""]) in ngram
            ]
        ):
            raise ValueError(f"The mark {marker!r} is in no shingle of its template")
        return positions

    markers = [
        [find_positions(marker, _words(entry.text)) for marker in entry.marks]
        for entry in templates
    ]
    return [
        {**vars(x), "template": i, "shingles": shingles[i], "marks": markers[i]}
        for i, x in enumerate(templates)
    ]


def _with_shingles(
    texts: DataFrame,
    settings: ScanSettings,
    titles: Sequence[list[str]],
    predicate: Callable[[Column], Column],
) -> DataFrame:
    """Return ``doc_id`` and the ordered ``shingles`` of ``text`` for rows whose shingles satisfy ``predicate``.

    A line consisting only of one of the short ``titles`` is repeated so that it produces its own shingles.
    Words and shingles are wrapped in single-element arrays to stop the optimizer from evaluating them twice.
    """
    width = settings.shingle_words

    def hash_shingles(words: Column) -> Column:
        first_words = F.slice(
            words, 1, F.greatest(F.size(words) - (width - 1), F.lit(0))
        )
        return F.transform(
            first_words,
            lambda word, i: F.xxhash64(
                word, *(words[i + step] for step in range(1, width))
            ),
        )

    text = F.lower("text")
    if titles:
        title_pattern = "|".join(
            f"{_INLINE_SEPARATOR_PATTERN}++".join(words) for words in titles
        )
        text = F.regexp_replace(
            text,
            f"(?m)^{_INLINE_SEPARATOR_PATTERN}*+({title_pattern}){_INLINE_SEPARATOR_PATTERN}*+$",
            " $1" * width,
        )
    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    return texts.select(
        "doc_id",
        F.explode(
            F.filter(F.transform(F.array(words), hash_shingles), predicate)
        ).alias("shingles"),
    )


def _extract_passage(
    window_start: Column, span: Column, settings: ScanSettings
) -> Column:
    """Return the ``shingles`` around the window at ``window_start``, and the window's offset within them.

    The passage extends far enough on both sides to cover a full notice of ``span`` shingles, allowing for insertions.
    """
    margin = F.ceil(span / settings.min_containment).cast("int")
    passage_start = F.greatest(window_start - margin, F.lit(0))
    shingles = F.slice(
        "shingles",
        passage_start + 1,
        window_start + 2 * settings.stride + margin - passage_start,
    )
    return F.struct(
        shingles.alias("shingles"), (window_start - passage_start).alias("first")
    )


def _make_membership_predicate(shingles: Sequence[int]) -> Callable[[Column], Column]:
    literals = [F.lit(shingle) for shingle in shingles]
    return lambda shingle: shingle.isin(literals)


def _window_starts(stride: int) -> Column:
    return F.sequence(F.lit(0), F.size("shingles") - 1, F.lit(stride))


def _explode_lsh_bands(band_sizes: Column, settings: ScanSettings) -> Column:
    """Explode the MinHash signature of ``window`` into one row per ``band``, for each of the given band sizes."""

    def min_hash(seed: Column) -> Column:
        return F.array_min(
            F.transform("window", lambda shingle: F.xxhash64(seed, shingle))
        )

    def hash_bands(signature: Column, rows: Column) -> Column:
        starts = F.sequence(F.lit(1), settings.hashes - rows + 1, rows)
        return F.transform(
            starts,
            lambda start: F.xxhash64(start, rows, F.slice(signature, start, rows)),
        )

    signature = F.array(
        F.transform(F.sequence(F.lit(1), F.lit(settings.hashes)), min_hash)
    )
    bands = F.transform(
        signature,
        lambda hashes: F.flatten(
            F.transform(band_sizes, lambda rows: hash_bands(hashes, rows))
        ),
    )
    return F.explode(F.flatten(bands)).alias("band")
