"""Detect credentials in text and classify them by how many owners share them, using only built-in Spark functions.

A key from a tutorial appears under many owners, whereas a leaked key belongs to one. Each candidate value is therefore
hashed, and its distinct repositories and owners are counted across the corpus. The verdict is ``example`` for a widely
copied value, ``live`` for a random-looking value that is specific to its owners, and ``weak`` otherwise.

Findings from the three base detectors are always reported. The other detectors favor recall, so only their ``live``
findings are reported. Raw secret values are never stored in staging tables or findings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.llm.runtime import select_id_and_text, salted_join, stage

EXAMPLE, LIVE, WEAK = "example", "live", "weak"

# Broadcast threshold: this many redacted ranges take at most about 20 MB.
MAX_BROADCAST_STRETCHES = 150_000

# Substrings that identify a value as a placeholder.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|xxxx|123456|abcdef"


@dataclass(frozen=True)
class Detector:
    """Finds the leftmost non-overlapping matches of ``pattern``, then drops those whose ``group`` is too short."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    base: bool = False


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

DETECTORS = (
    Detector("assign", _ASSIGNMENT_PATTERN, group=2, min_length=6, base=True),
    Detector("access", r"AKIA[A-Z0-9]{16,}", base=True),
    Detector("hex", r"[0-9a-f]{24,}", base=True),
    # Documented prefixes of common access tokens.
    Detector(
        "vendor",
        r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|npm_|hf_)[A-Za-z0-9_-]{16,}",
    ),
    Detector("bearer", r"Bearer\x20+([A-Za-z0-9+/_.=~-]+)", group=1, min_length=16),
    Detector("url", r"://[^\s:/@]++:([^\s/@]++)@", group=1, min_length=6),
    Detector(
        "key_block",
        r"PRIVATE KEY-----\s*+([A-Za-z0-9+/=\r\n]++)",
        group=1,
        min_length=40,
    ),
)


@dataclass(frozen=True)
class OwnershipThresholds:
    """Minimum counts for an ``example`` verdict: ``owners`` owners, or ``repositories`` repositories and 2+ owners."""

    owners: int = 3
    repositories: int = 10


def find_secrets(
    docs: DataFrame,
    owner: Column,
    repository: Column,
    detectors: Sequence[Detector] = DETECTORS,
    thresholds: OwnershipThresholds = OwnershipThresholds(),
) -> DataFrame:
    """Return one row per candidate secret with its ``kind``, position, and owner and repository counts.

    ``start`` and ``end`` are the value's offsets in code points. ``match_start`` and ``match_end`` cover the full
    match, such as a variable name and its value. ``verdict`` is derived from ``n_owners`` and ``n_repositories``, and
    ``reported`` indicates whether the candidate counts as a secret. Documents are keyed by ``doc_id`` and ``text_hash``.

    Null or empty texts have no candidates, and long texts are scanned in full. Duplicate rows count once. A null id is
    treated like any other id. A null owner or repository is considered unknown and is not counted.
    """
    source_cols = [
        owner.cast("string").alias("owner"),
        repository.cast("string").alias("repository"),
    ]
    candidates = stage(
        _extract_candidates(select_id_and_text(docs, *source_cols), detectors)
    )

    # Pre-aggregate on finer keys at each step so that common values and large owners do not cause skew.
    by_repository = candidates.groupBy("value_hash", "owner", "repository").agg(
        F.count("*").alias("size")
    )
    by_owner = by_repository.groupBy("value_hash", "owner").agg(
        F.count("repository").alias("n_repositories"), F.sum("size").alias("size")
    )
    value_stats = by_owner.groupBy("value_hash").agg(
        F.count("owner").alias("n_owners"),
        F.sum("n_repositories").alias("n_repositories"),
        F.sum("size").alias("size"),
    )
    value_stats = stage(value_stats)

    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    is_example = (n_owners >= thresholds.owners) | (
        (n_owners > 1) & (n_repositories >= thresholds.repositories)
    )
    spans = candidates.drop("owner", "repository").distinct()
    findings = salted_join(
        spans, value_stats.drop("size"), "value_hash", "doc_id", value_stats
    )
    findings = findings.withColumn(
        "verdict",
        F.when(is_example, EXAMPLE).when(F.col("looks_live"), LIVE).otherwise(WEAK),
    )
    return findings.withColumn(
        "reported", F.col("base") | (F.col("verdict") == LIVE)
    ).drop("looks_live")


def secrets_by_document(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the reported ``spans`` for each row of ``docs``, with spans sorted by start and detector."""
    keys = select_id_and_text(docs).select(_document_key())
    span = F.struct(
        "start",
        "detector",
        "end",
        "kind",
        "base",
        "verdict",
        "match_start",
        "match_end",
    )
    spans = (
        _filter_reported(findings)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    return keys.join(spans, "key", "left").select(
        "key.doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, findings: DataFrame, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each reported span in ``docs`` with ``mask``, merging overlapping spans. Null texts stay null.

    The text is not shuffled as long as there are few enough spans to broadcast.
    """
    preceding_rows = (
        Window.partitionBy("key")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = _filter_reported(findings).withColumn(
        "clear_from", F.zeroifnull(F.max("end").over(preceding_rows))
    )
    unmasked_range = F.when(
        F.col("clear_from") <= F.col("start"), F.array("clear_from", "start")
    )
    ranges_by_doc = spans.groupBy("key").agg(
        F.sort_array(F.collect_list(unmasked_range)).alias("clear"),
        F.max("end").alias("last"),
    )
    ranges_by_doc = stage(ranges_by_doc)
    can_broadcast = (
        ranges_by_doc.agg(F.zeroifnull(F.sum(F.size("clear")))).first()[0]
        <= MAX_BROADCAST_STRETCHES
    )
    ranges_by_doc = ranges_by_doc.hint(
        "broadcast" if can_broadcast else "shuffle_merge"
    )
    keyed_docs = select_id_and_text(docs, F.struct("*").alias("row")).select(
        _document_key(), "row"
    )
    docs_with_ranges = keyed_docs.join(ranges_by_doc, "key", "left")
    text = F.col("row.text")

    def apply_mask(characters: Column) -> Column:
        unmasked_ranges = F.array_append("clear", F.array("last", F.size(characters)))
        parts = F.transform(
            unmasked_ranges,
            lambda bounds: F.array_join(
                F.slice(characters, bounds[0] + 1, bounds[1] - bounds[0]), ""
            ),
        )
        return F.array_join(parts, mask)

    # Split the text into characters once, because each substring call would rescan it from the start.
    redacted = F.when(
        F.isnotnull("clear"), F.transform(F.array(F.split(text, "")), apply_mask)[0]
    ).otherwise(text)
    return docs_with_ranges.select(
        F.col("row").withField("text", redacted).alias("row")
    ).select("row.*")


def _extract_candidates(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per candidate. End offsets are the cumulative sum of match lengths and the gaps before them."""
    matches = F.concat(
        *(
            _detector_matches(index, detector)
            for index, detector in enumerate(detectors)
        )
    )
    key_cols = ["doc_id", "text_hash", "owner", "repository"]
    matches_df = (
        docs.withColumn("text_hash", F.xxhash64("text"))
        .select(*key_cols, F.inline(matches))
        .distinct()
    )
    match_window = Window.partitionBy(*key_cols, "detector").orderBy("ordinal")
    match_end = (
        F.sum("advance")
        .over(match_window.rowsBetween(Window.unboundedPreceding, 0))
        .cast("int")
    )
    candidates = matches_df.withColumn("match_end", match_end).filter("long_enough")
    return candidates.withColumn("end", F.col("match_end") - F.col("tail")).select(
        "doc_id",
        "text_hash",
        "detector",
        "kind",
        "base",
        (F.col("end") - F.col("length")).alias("start"),
        "end",
        (F.col("match_end") - F.col("match_length")).alias("match_start"),
        "match_end",
        "value_hash",
        "looks_live",
        "owner",
        "repository",
    )


def _detector_matches(detector_index: int, detector: Detector) -> Column:
    pattern = F.lit(detector.pattern)

    def build_match_struct(pair: Column, ordinal: Column) -> Column:
        match = pair["match"]
        value = F.regexp_extract(match, detector.pattern, detector.group)
        return F.struct(
            F.lit(detector_index).alias("detector"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.base).alias("base"),
            ordinal.alias("ordinal"),
            (pair["gap"] + F.length(match)).alias("advance"),
            (F.position(F.reverse(value), F.reverse(match)) - 1).alias("tail"),
            F.length(value).alias("length"),
            F.length(match).alias("match_length"),
            (F.length(value) >= detector.min_length).alias("long_enough"),
            F.sha2(value, 256).alias("value_hash"),
            _is_likely_secret(value).alias("looks_live"),
        )

    def annotate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split("text", pattern), 1, F.size(matches))
        pairs = F.zip_with(
            matches,
            gaps,
            lambda match, gap: F.struct(
                match.alias("match"), F.length(gap).alias("gap")
            ),
        )
        return F.transform(pairs, build_match_struct)

    # Wrap the matches in a single-element array so they are evaluated once and texts without any are not rescanned.
    non_empty_matches = F.filter(
        F.array(F.regexp_extract_all("text", pattern, 0)),
        lambda matches: F.size(matches) > 0,
    )
    return F.flatten(F.transform(non_empty_matches, annotate_matches))


def _is_likely_secret(value: Column) -> Column:
    """Check that a value looks random: 8+ distinct characters, 2+ character classes and no placeholder substring."""
    num_classes = sum(
        value.rlike(char_class).cast("int")
        for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )
    return (
        (F.size(F.array_distinct(F.split(value, ""))) >= 8)
        & (num_classes >= 2)
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )


def _document_key() -> Column:
    """Build a composite join key that distinguishes documents even when their ids are duplicated or null."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def _filter_reported(findings: DataFrame) -> DataFrame:
    return findings.filter("reported").withColumn(
        "key", F.struct("doc_id", "text_hash")
    )
