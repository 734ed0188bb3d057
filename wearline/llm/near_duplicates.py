"""Near-duplicate detection using ProbMinHash over frequency-weighted word shingles.

Two texts are linked if the probability Jaccard similarity of their shingles meets the threshold; when no shingle
repeats, this equals the ordinary Jaccard similarity. A duplicate class is a connected component of these links. Each
register of a ProbMinHash signature (Ertl, 2020) matches between two texts with exactly that probability, so texts that
share an LSH band are candidates, and every link is then verified against the full texts.

Buckets are never expanded into all pairs. Exact duplicates are collapsed up front. Members are first compared with one
pivot per bucket, which resolves a group of near duplicates in linear time. If a bucket still contains several classes,
members outside its largest class are compared with all others in bounded-size tiles, so no link between candidates is
missed.

Pages generated from the same template can produce large buckets without being near duplicates. Before such a bucket is
tiled, one aggregation over its shingles measures how much of each text also occurs in other classes, and texts with
too little overlap are pruned.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    split_batches_by_size,
    align_batches_by_key,
    rolling_hashes,
)
from wearline.llm.components import connected_components
from wearline.llm.runtime import (
    Batches,
    select_id_and_text,
    map_batches,
    salted_join,
    stage,
)
from wearline.llm.words import split_words

TEXT_BYTES_PER_BATCH = 2 << 20

# With more blocks than this outside its largest class, counting a bucket's shingles shuffles less data than tiling it.
LARGE_BUCKET_BLOCKS = 2

# Keeps floating-point rounding from dropping a pair whose similarity is exactly at the threshold.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity threshold and LSH parameters. The defaults miss 3 in a million links at the threshold.

    A tile holds about ``2 * tile_shingles`` shingles, in at most ``2 * tile_texts`` texts.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 5
    tile_shingles: int = 128_000
    tile_texts: int = 256

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity share no band."""
        return (1 - similarity**self.rows) ** self.bands


def near_duplicate_classes(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return one row per document with ``class_id``, the smallest id in its class, and ``kept``, true for that id.

    Texts are lowercased and split on ASCII whitespace. A text shorter than one shingle becomes a single shingle, and
    long texts are not truncated. A null, empty or blank text has no shingles and forms a singleton class. Rows with a
    null id are dropped. Rows with the same id get the same result and share the links of all their texts.
    """
    texts = (
        select_id_and_text(docs)
        .filter(F.col("doc_id").isNotNull())
        .withColumn("text", F.make_valid_utf8("text"))
    )
    schema = "doc_id long, digest binary, shingles long, buckets array<long>"
    sketches = stage(
        map_batches(texts, partial(_compute_sketches, settings=settings), schema)
    )
    duplicate_groups = sketches.groupBy("digest", "shingles", "buckets")
    unique_sketches = stage(
        duplicate_groups.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("size")
        )
    )

    members = _find_shared_bucket_members(unique_sketches)
    candidates = stage(
        texts.join(
            members.select("doc_id").distinct(), "doc_id", "left_semi"
        ).distinct()
    )
    classes = connected_components(
        _verified_links(_build_pivot_tiles(members), candidates, settings)
    )
    remaining_tiles = _build_remaining_tiles(
        _with_class_id(members, classes), candidates, settings
    )
    extra_links = _verified_links(remaining_tiles, candidates, settings)
    if not extra_links.isEmpty():
        classes = connected_components(extra_links.union(classes))

    class_by_digest = _with_class_id(unique_sketches, classes).select(
        "digest", "class_id"
    )
    labelled = salted_join(
        sketches.select("doc_id", "digest"),
        class_by_digest,
        "digest",
        "doc_id",
        unique_sketches,
    )
    return labelled.select(
        "doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each class and preserving all columns.

    If several rows share that id, an arbitrary one is kept.
    """
    kept_ids = near_duplicate_classes(docs, settings).filter("kept").select("doc_id")
    return (
        docs.join(kept_ids.hint("shuffle_merge"), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .to(docs.schema)
    )


@dataclass(frozen=True)
class Shingles:
    """The distinct shingle hashes of a batch of texts, sorted within each text. Each text's weights sum to 1."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> Shingles:
        """Build frequency-weighted shingles of ``width`` words for each text."""
        words, offsets, hashes = split_words(pc.utf8_lower(texts))
        lengths = np.diff(offsets)
        padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
        padded = np.insert(hashes[words], np.repeat(offsets[1:], padding), 0)
        totals = np.maximum(lengths + padding - width + 1, 0)
        shingles = rolling_hashes(padded, width)[
            concat_ranges(lengths_to_offsets(lengths + padding)[:-1], totals)
        ]
        offsets = lengths_to_offsets(totals)
        for start, stop in itertools.pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        text_idx = offsets_to_parent_indices(offsets)
        runs = run_offsets(shingles, text_idx)
        return cls(
            shingles[runs[:-1]],
            np.diff(runs) / totals[text_idx[runs[:-1]]],
            np.searchsorted(runs, offsets),
        )

    def __getitem__(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.offsets[text], self.offsets[text + 1])
        return self.hashes[span], self.weights[span]

    def part(self, first: int, stop: int) -> Shingles:
        """Return the shingles of the texts in the index range ``[first, stop)``."""
        span = slice(self.offsets[first], self.offsets[stop])
        return Shingles(
            self.hashes[span],
            self.weights[span],
            self.offsets[first : stop + 1] - span.start,
        )


def prob_min_hash(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Compute each text's ProbMinHash signature: for every register, the shingle with the earliest arrival time.

    Each shingle generates arrivals as a Poisson process whose rate is its weight, and each arrival is assigned to a
    random register. The random stream is seeded by the shingle alone. A shingle stops once its arrival time exceeds
    that of every register of its text, so most shingles of a long text need only one draw.
    """
    num_texts = len(shingles.offsets) - 1
    min_times = np.full(num_texts * num_registers, np.inf)
    signatures = np.zeros(num_texts * num_registers, np.uint64)
    stop_times = np.full(num_texts, np.inf)
    hashes, weights, text_idx = (
        shingles.hashes,
        shingles.weights,
        offsets_to_parent_indices(shingles.offsets),
    )
    rng_states, times = hashes.copy(), np.zeros(len(hashes))
    while len(hashes):
        rng_states += GOLDEN_GAMMA
        bits = mix64(rng_states)
        times -= (
            np.log(((bits >> np.uint64(20)).view(np.int64) + 0.5) * 2.0**-44) / weights
        )
        slots = text_idx * num_registers + (
            (bits.view(np.int64) & 0xFFFFF) * num_registers >> 20
        )
        np.minimum.at(min_times, slots, times)
        new_minima = np.flatnonzero(min_times[slots] == times)
        signatures[slots[new_minima]] = hashes[new_minima]
        updated_texts = np.unique(text_idx[new_minima])
        stop_times[updated_texts] = min_times.reshape(num_texts, num_registers)[
            updated_texts
        ].max(axis=1)
        active = np.flatnonzero(times < stop_times[text_idx])
        if len(active) < len(hashes):
            hashes, weights, text_idx, rng_states, times = (
                x[active] for x in (hashes, weights, text_idx, rng_states, times)
            )
    return signatures.reshape(num_texts, num_registers)


def probability_jaccard(
    this: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]
) -> float:
    """Return the sum over shared shingles ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``.

    With shingles sorted by descending ``x / y``, the first term is the larger up to ``i`` and the second after it, so
    two cumulative sums replace the inner sum.
    """
    _, this_idx, other_idx = np.intersect1d(
        this[0], other[0], assume_unique=True, return_indices=True
    )
    x, y = this[1][this_idx], other[1][other_idx]
    order = np.argsort(y / x)
    x, y = x[order], y[order]
    x_prefix_sum = (1 - x.sum()) + np.cumsum(x)
    y_suffix_sum = 1 - np.cumsum(y)
    return float(np.sum(1 / (x_prefix_sum / x + y_suffix_sum / y)))


def _compute_sketches(batches: Batches, settings: NearDuplicateSettings) -> Batches:
    for docs in split_batches_by_size(batches, TEXT_BYTES_PER_BATCH):
        shingles = Shingles.of_texts(docs["text"], settings.shingle_words)
        sizes = np.diff(shingles.offsets)
        signatures = prob_min_hash(shingles, settings.bands * settings.rows)[sizes > 0]
        buckets = np.arange(settings.bands, dtype=np.uint64)
        for row in range(settings.rows):
            buckets = mix64(buckets + signatures[:, row :: settings.rows])
        contents = (
            b"".join(array.tobytes() for array in shingles[i]) for i in range(len(docs))
        )
        digests = [
            xxhash.xxh3_128_digest(content) if content else doc_id.tobytes()
            for content, doc_id in zip(contents, docs["doc_id"].to_numpy())
        ]
        buckets = to_list_array(
            buckets.view(np.int64).ravel(),
            lengths_to_offsets(settings.bands * (sizes > 0)),
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "digest": digests,
                "shingles": sizes,
                "buckets": buckets,
            }
        )


def _find_shared_bucket_members(unique_sketches: DataFrame) -> DataFrame:
    members = unique_sketches.select(
        "doc_id", "shingles", F.explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    shared_buckets = stage(buckets.filter(F.col("size") > 1))
    return stage(
        salted_join(
            members, shared_buckets.drop("size"), "bucket", "doc_id", shared_buckets
        )
    )


def _with_class_id(rows: DataFrame, classes: DataFrame) -> DataFrame:
    labelled = rows.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return labelled.withColumn("class_id", F.coalesce("component", "doc_id")).drop(
        "component"
    )


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per distinct (member, pivot) pair, excluding self-pairs."""
    pairs = (
        members.filter(F.col("doc_id") != F.col("pivot"))
        .select("doc_id", "pivot")
        .distinct()
    )
    pair_member = F.explode(F.array("doc_id", "pivot")).alias("member")
    tiles = pairs.select(
        F.xxhash64("doc_id", "pivot").alias("tile"), "pivot", pair_member
    )
    is_probe = (F.col("member") == F.col("pivot")).alias("probes")
    return tiles.select(
        "tile",
        F.col("member").alias("doc_id"),
        F.col("member").alias("class_id"),
        is_probe,
    )


def _find_multi_class_buckets(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return buckets with multiple classes, each with its largest class and the block counts inside and outside it."""
    load = F.greatest("shingles", F.lit(settings.tile_shingles // settings.tile_texts))
    classes = members.groupBy("bucket", "class_id").agg(
        F.sum(load).alias("load"), F.count("*").alias("size")
    )
    buckets = classes.groupBy("bucket").agg(
        F.max(F.struct("load", "class_id")).alias("main"),
        F.sum("load").alias("load"),
        F.sum("size").alias("size"),
    )
    multi_class_buckets = buckets.filter(F.col("load") > F.col("main.load")).select(
        "bucket",
        "size",
        F.col("main.class_id").alias("main_class"),
        F.ceil((F.col("load") - F.col("main.load")) / settings.tile_shingles).alias(
            "outer_blocks"
        ),
        F.ceil(F.col("main.load") / settings.tile_shingles).alias("inner_blocks"),
    )
    return stage(multi_class_buckets)


def _find_prunable_members(
    members: DataFrame,
    buckets: DataFrame,
    texts: DataFrame,
    settings: NearDuplicateSettings,
) -> DataFrame:
    """Return the members of ``buckets`` that cannot link to a member of another class in the same bucket.

    Applies the upper bound from :func:`_merge_classes`, where ``a`` is the fraction of a text's weight on shingles that
    also occur in another class, and ``b`` is the largest such fraction in its bucket.
    """
    members = stage(
        salted_join(members, buckets.select("bucket"), "bucket", "doc_id", buckets)
    )
    member_texts = texts.join(members.select("doc_id", "class_id").distinct(), "doc_id")
    schema = "doc_id long, class_id long, shingle long, weight double"
    shingles = map_batches(
        member_texts, partial(_explode_shingles, settings=settings), schema
    )
    is_common = (F.min("class_id") < F.max("class_id")).alias("common")
    common_shingles = stage(
        shingles.groupBy("shingle")
        .agg(is_common, F.count("*").alias("size"))
        .filter("common")
    )
    overlaps = salted_join(
        shingles,
        common_shingles.select("shingle"),
        "shingle",
        "doc_id",
        common_shingles,
    )
    scored = stage(
        members.join(
            overlaps.groupBy("doc_id").agg(
                F.least(F.sum("weight"), F.lit(1.0)).alias("a")
            ),
            "doc_id",
        )
    )

    max_overlap = scored.groupBy("bucket").agg(F.max("a").alias("b"))
    upper_bound = 1 / (1 / F.col("a") + 1 / F.col("b") - 1)
    prunable = salted_join(scored, max_overlap, "bucket", "doc_id", buckets).filter(
        upper_bound < settings.threshold - 2 * _TOLERANCE
    )
    return stage(prunable.select("bucket", "doc_id"))


def _explode_shingles(batches: Batches, settings: NearDuplicateSettings) -> Batches:
    for docs in split_batches_by_size(batches, TEXT_BYTES_PER_BATCH):
        shingles = Shingles.of_texts(docs["text"], settings.shingle_words)
        doc_keys = docs.select(["doc_id", "class_id"]).take(
            offsets_to_parent_indices(shingles.offsets)
        )
        exploded = doc_keys.append_column(
            "shingle", pa.array(shingles.hashes.view(np.int64))
        )
        yield exploded.append_column("weight", pa.array(shingles.weights))


def _build_remaining_tiles(
    members: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Build tiles covering every pair of bucket members that are in different classes and could still link.

    Members outside the bucket's largest class are hashed into the leading (outer) blocks, and members inside it into
    the remaining (inner) blocks. A tile pairs one outer block, the probe side, with itself or with one later block.
    """
    multi_class_buckets = _find_multi_class_buckets(members, settings)
    large_buckets = multi_class_buckets.filter(
        F.col("outer_blocks") > LARGE_BUCKET_BLOCKS
    )
    if not large_buckets.isEmpty():
        members = members.join(
            _find_prunable_members(members, large_buckets, texts, settings),
            ["bucket", "doc_id"],
            "left_anti",
        )
        multi_class_buckets = _find_multi_class_buckets(members, settings)

    def hash_to_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("doc_id", "bucket"), F.col(count_col))

    is_inner = F.col("class_id") == F.col("main_class")
    num_outer = F.col("outer_blocks")
    assigned = salted_join(
        members,
        multi_class_buckets.drop("size"),
        "bucket",
        "doc_id",
        multi_class_buckets,
    ).select(
        "bucket",
        "doc_id",
        "class_id",
        F.when(is_inner, num_outer + hash_to_block("inner_blocks"))
        .otherwise(hash_to_block("outer_blocks"))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0),
                num_outer - 1 + F.when(is_inner, 0).otherwise(F.col("inner_blocks")),
            )
        ).alias("mate"),
    )
    tile = F.xxhash64("bucket", F.least("block", "mate"), F.greatest("block", "mate"))
    return assigned.select(
        tile.alias("tile"),
        "doc_id",
        "class_id",
        (F.col("block") <= F.col("mate")).alias("probes"),
    )


def _verified_links(
    tiles: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    tile_texts = (
        salted_join(stage(tiles), texts, "doc_id", "tile")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return stage(
        map_batches(
            tile_texts,
            partial(_verify_candidates, settings=settings),
            "node long, other long",
        )
    )


def _verify_candidates(batches: Batches, settings: NearDuplicateSettings) -> Batches:
    for batch in align_batches_by_key(
        split_batches_by_size(batches, TEXT_BYTES_PER_BATCH), "tile"
    ):
        shingles = Shingles.of_texts(batch["text"], settings.shingle_words)
        classes = batch["class_id"].to_numpy()
        is_probe = batch["probes"].to_numpy(zero_copy_only=False)
        links = []
        for start, stop in itertools.pairwise(run_offsets(batch["tile"].to_numpy())):
            tile = (
                shingles.part(start, stop),
                classes[start:stop].copy(),
                is_probe[start:stop],
            )
            links += _merge_classes(*tile, settings.threshold - _TOLERANCE)
        src, dst = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"node": src, "other": dst})


def _merge_classes(
    shingles: Shingles, classes: np.ndarray, is_probe: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Compare each probe text in a tile with the texts in other classes, and yield the pairs of classes merged.

    If two texts have fractions ``a`` and ``b`` of their weight on shared shingles, their similarity is at most
    ``1 / (1/a + 1/b - 1)``. This bound prunes nearly all pairs without computing the exact similarity.
    """
    _, shingle_ids, doc_freq = np.unique(
        shingles.hashes, return_inverse=True, return_counts=True
    )
    text_idx = offsets_to_parent_indices(shingles.offsets)
    weights = shingles.weights
    is_shared = doc_freq[shingle_ids] > 1
    is_candidate = np.bincount(text_idx, weights * is_shared, len(classes)) >= threshold
    mask = is_shared & is_candidate[text_idx]
    shingle_ids = shingle_ids[mask]
    text_idx = text_idx[mask]
    weights = weights[mask]
    for probe in np.flatnonzero(is_candidate & is_probe):
        is_candidate[probe] = False
        if not np.any(is_target := is_candidate & (classes != classes[probe])):
            break
        probe_weights = np.zeros(len(doc_freq))
        probe_span = slice(*np.searchsorted(text_idx, [probe, probe + 1]))
        probe_weights[shingle_ids[probe_span]] = weights[probe_span]
        common = np.flatnonzero(probe_weights[shingle_ids])
        a = np.bincount(
            text_idx[common], probe_weights[shingle_ids[common]], len(classes)
        )
        b = np.bincount(text_idx[common], weights[common], len(classes))
        for target in np.flatnonzero(
            is_target & (a > 0) & (a * b >= threshold * (a + b - a * b))
        ):
            if (
                classes[target] != classes[probe]
                and probability_jaccard(shingles[probe], shingles[target]) >= threshold
            ):
                yield classes[probe], classes[target]
                classes[classes == classes[target]] = classes[probe]
