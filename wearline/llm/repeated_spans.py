"""Exact substring deduplication across a corpus, using Burrows-Wheeler transforms (BWTs) of its chunks.

A *window* is a substring of ``min_bytes`` bytes at some position in a document. The BWT of a whole corpus does not fit
in one task, so the corpus is partitioned into collections such that identical windows always share a collection:

1. The *anchor* of a window is its minimizer: the n-gram (about a third of the window length) with the smallest hash.
   It depends only on the window's bytes. Consecutive windows with the same anchor form a *chunk*, a short string.
2. A *hot* anchor occurs in many distinct chunks, for example in a boilerplate line, and would skew its collection.
   Each of its windows becomes a separate chunk, anchored on the hash of the whole window.
3. Identical chunks are deduplicated to the earliest one, so any number of copies costs as much as one text. A chunk
   whose anchor is unique, before or after deduplication, cannot share a window with another chunk and skips the BWT.
4. The chunks are partitioned into collections by anchor. Each collection's BWT and longest common prefixes are built
   column by column (:mod:`wearline.llm.bwt`) and identify the first occurrence of each window.

Hashes are only used for partitioning. Duplicates are determined from the bytes, so collisions do not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    flat,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    split_batches_by_size,
    get_bytes_and_offsets,
    find_true_runs,
    align_batches_by_key,
)
from wearline.llm.bwt import CollectionBwt, RoundSpillStore
from wearline.llm.runtime import (
    Batches,
    select_id_and_text,
    map_batches,
    map_groups,
    resolve_filesystem,
    shard_count,
    stage,
    total_bytes,
)
from wearline.sources.folders import qualify_path, new_scratch_path

TEXT_BYTES_PER_BATCH = 4 << 20
TEXT_BYTES_PER_SHARD = 32 << 20
WINDOWS_PER_STEP = 1 << 15
MAX_HOT_ANCHORS = 1_000_000
COLLECTIONS_PER_FILE = 64

# Hot anchors are detected by sampling distinct chunks, at a rate that gives a borderline one about this many samples.
MIN_HOT_ANCHOR_SAMPLES = 4

_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA)
_RUNS_SCHEMA = "doc_id long, start int, stop int"
_OCCURRENCES_SCHEMA = "shard long, anchor array<long>, doc_id array<long>, start array<int>, size array<int>"
_CLEANED_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    crowd: int = 64,
    collection_bytes: int = 256 << 10,
    work_dir: str | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by position. Substrings may overlap but never cross documents, and
    are matched against the original input. Returns one row per document with its UTF-8 size ``n_bytes``, the removed
    ``spans`` as maximal byte ranges, and the remaining bytes as ``kept``. A span may split a multi-byte character.

    An anchor is hot when it occurs in more than about ``crowd`` distinct chunks. Collections of ``collection_bytes``
    share spill files in ``work_dir``, which defaults to the shared folder. Every BWT round rewrites these files, so
    prefer a mounted volume to an object store. None of these three parameters affects the result.

    Null or empty texts have zero bytes, and long texts are not truncated. Rows with a null id cannot be ordered and
    are dropped. Rows with the same id are deduplicated, keeping the lexicographically greatest text.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    spark = docs.sparkSession
    binary_docs = (
        select_id_and_text(docs)
        .filter(F.col("doc_id").isNotNull())
        .withColumn("text", F.col("text").cast("binary"))
    )
    hot_anchors = spark.sparkContext.broadcast(
        _find_hot_anchors(binary_docs, min_bytes, crowd)
    )

    num_shards = shard_count(total_bytes(binary_docs), TEXT_BYTES_PER_SHARD)
    occurrences = map_batches(
        binary_docs,
        partial(
            _emit_anchor_occurrences,
            width=min_bytes,
            crowded=hot_anchors,
            shards=num_shards,
        ),
        _OCCURRENCES_SCHEMA,
    )
    candidate_runs = stage(
        _group_runs_by_document(
            map_groups(
                occurrences, "shard", _find_runs_with_shared_anchors, _RUNS_SCHEMA
            ),
            "suspects",
        )
    )

    unique_docs = (
        binary_docs.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    extract_chunks = partial(
        _extract_candidate_chunks, width=min_bytes, crowded=hot_anchors
    )
    chunks = map_batches(
        unique_docs.join(candidate_runs, "doc_id"),
        extract_chunks,
        "anchor long, text binary, doc_id long, start int",
    )
    # Pack (doc_id, start) into one decimal sort key. Unlike a struct, it can be aggregated without sorting.
    min_position = F.min(
        F.col("doc_id").cast("decimal(20)") * (1 << 32) + F.col("start")
    ).alias("place")
    start = F.pmod("place", F.lit(1 << 32))
    unique_chunks = chunks.groupBy("anchor", "text").agg(min_position)
    unique_chunks = unique_chunks.select(
        "anchor",
        "text",
        ((F.col("place") - start) / (1 << 32)).cast("long").alias("doc_id"),
        start.cast("int").alias("start"),
    )

    spill_dir = qualify_path(spark, work_dir or new_scratch_path(spark, "rounds"))
    find_first = partial(
        _find_first_occurrences,
        width=min_bytes,
        size=collection_bytes,
        folder=spill_dir,
    )
    partitioned_chunks = (
        stage(unique_chunks)
        .repartition(num_shards, "anchor")
        .sortWithinPartitions("anchor")
    )
    first_occurrences = stage(
        _group_runs_by_document(
            map_batches(partitioned_chunks, find_first, _RUNS_SCHEMA), "originals"
        )
    )

    docs_with_runs = unique_docs.join(candidate_runs, "doc_id", "left").join(
        first_occurrences, "doc_id", "left"
    )
    return map_batches(
        docs_with_runs,
        partial(_remove_duplicate_windows, width=min_bytes),
        _CLEANED_SCHEMA,
    )


@dataclass(frozen=True)
class AnchorChunks:
    """Runs of windows that share an anchor, each with its row index, start offset in the buffer and window count."""

    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    gram_hashes: np.ndarray

    @classmethod
    def cut(
        cls, data: np.ndarray, offsets: np.ndarray, width: int, crowded: np.ndarray
    ) -> AnchorChunks:
        """Split texts into chunks. Each window whose anchor is in the sorted ``crowded`` array is its own chunk."""
        ngram_size = _ngram_size(width)
        hashes, anchor_positions = _select_anchors(data, width, ngram_size)
        window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
        range_starts = offsets[:-1][window_counts > 0]
        range_stops = (offsets[:-1] + window_counts)[window_counts > 0]
        is_boundary = np.zeros(len(anchor_positions) + 1, bool)
        np.not_equal(anchor_positions[1:], anchor_positions[:-1], out=is_boundary[1:-1])
        is_boundary[range_starts] = is_boundary[range_stops] = True
        boundaries = np.flatnonzero(is_boundary)
        first_boundaries = np.searchsorted(boundaries, range_starts)
        chunks_per_text = np.searchsorted(boundaries, range_stops) - first_boundaries
        boundary_indices = concat_ranges(first_boundaries, chunks_per_text)
        rows = np.repeat(np.flatnonzero(window_counts), chunks_per_text)
        starts = boundaries[boundary_indices]
        sizes = boundaries[boundary_indices + 1] - boundaries[boundary_indices]
        anchors = mix64(hashes[anchor_positions[starts]]).view(np.int64)

        is_hot = np.searchsorted(crowded, anchors, "right") > np.searchsorted(
            crowded, anchors, "left"
        )
        split_counts = np.where(is_hot, sizes, 1)
        starts = concat_ranges(starts, split_counts)
        is_hot_window = np.repeat(is_hot, split_counts)
        anchors = np.repeat(anchors, split_counts)
        sizes = np.repeat(sizes // split_counts, split_counts)
        anchors[is_hot_window] = _hash_spans(
            hashes, ngram_size, starts[is_hot_window], width, width
        )
        return cls(np.repeat(rows, split_counts), starts, sizes, anchors, hashes)

    def digests(self, width: int) -> np.ndarray:
        """Return a hash of each chunk's full content."""
        return _hash_spans(
            self.gram_hashes,
            _ngram_size(width),
            self.starts,
            self.sizes + (width - 1),
            2 * width,
        )


def _ngram_size(width: int) -> int:
    return 1 << max(0, (width // 3).bit_length() - 1)


def _select_anchors(
    data: np.ndarray, width: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every n-gram and the position of each window's minimizer (the leftmost on ties)."""
    num_windows = max(0, len(data) - width + 1)
    hashes = np.zeros(len(data), np.uint64)
    anchor_positions = np.zeros(num_windows, np.uint32)
    for start in range(0, num_windows, WINDOWS_PER_STEP):
        block_hashes = _BYTE_HASHES.take(
            data[start : start + WINDOWS_PER_STEP + width - 1]
        )
        for level in range(ngram_size.bit_length() - 1):
            block_hashes = (
                block_hashes[: -(1 << level)] * (_BYTE_HASHES[level] | np.uint64(1))
                + block_hashes[1 << level :]
            )
        hashes[start : start + len(block_hashes)] = block_hashes
        # Pack the position into the low 32 bits so that the sliding minimum also gives the argmin.
        minima = block_hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
            start, start + len(block_hashes), dtype=np.uint64
        )
        covered = 1
        while step := min(covered, width - ngram_size + 1 - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        anchor_positions[start : start + len(minima)] = minima
    return hashes, anchor_positions


def _hash_spans(
    hashes: np.ndarray, ngram_size: int, starts: np.ndarray, lengths, max_length: int
) -> np.ndarray:
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(0, max_length, ngram_size):
        combined = (
            combined * GOLDEN_GAMMA
            + hashes[starts + np.minimum(offset, lengths - ngram_size)]
        )
    return mix64(combined).view(np.int64)


def _find_hot_anchors(docs: DataFrame, width: int, crowd: int) -> np.ndarray:
    """Return the anchors that occur in the most distinct chunks, sorted ascending. They only affect performance.

    Chunks are sampled by content hash, so a hot anchor is detected however its chunks are distributed across batches.
    """
    one_in = max(1, crowd // MIN_HOT_ANCHOR_SAMPLES)
    samples = map_batches(
        docs,
        partial(_sample_chunks, width=width, one_in=one_in),
        "anchor long, digest long",
    )
    hot_counts = (
        samples.distinct()
        .groupBy("anchor")
        .count()
        .filter(F.col("count") * one_in > crowd)
    )
    top_anchors = hot_counts.orderBy(F.desc("count"), "anchor").limit(MAX_HOT_ANCHORS)
    return np.sort(top_anchors.toArrow()["anchor"].to_numpy())


def _sample_chunks(batches: Batches, width: int, one_in: int) -> Batches:
    for docs in split_batches_by_size(batches, TEXT_BYTES_PER_BATCH):
        chunks = AnchorChunks.cut(
            *get_bytes_and_offsets(docs["text"]), width, np.zeros(0, np.int64)
        )
        digests = chunks.digests(width)
        is_sampled = digests % one_in == 0
        yield pa.record_batch(
            {"anchor": chunks.anchors[is_sampled], "digest": digests[is_sampled]}
        )


def _emit_anchor_occurrences(
    batches: Batches, width: int, crowded: Broadcast[np.ndarray], shards: int
) -> Batches:
    """Emit anchor occurrences hash-partitioned by anchor, as one row of list columns per shard.

    An anchor that repeats within the batch is emitted once, with size 0. Its chunks are already known to be
    candidates, so they are merged into runs, flagged with a negative size and passed through pseudo-random shards.
    """
    for docs in split_batches_by_size(batches, TEXT_BYTES_PER_BATCH):
        data, offsets = get_bytes_and_offsets(docs["text"])
        chunks = AnchorChunks.cut(data, offsets, width, crowded.value)
        _, first_indices, inverse, counts = np.unique(chunks.anchors, True, True, True)
        singletons = np.flatnonzero(counts[inverse] == 1)
        repeated = np.flatnonzero(counts[inverse] > 1)
        run_bounds = run_offsets(
            chunks.rows[repeated], repeated - np.arange(len(repeated))
        )
        run_sizes = np.diff(lengths_to_offsets(chunks.sizes[repeated])[run_bounds])

        emit_indices = np.concatenate(
            [singletons, first_indices[counts > 1], repeated[run_bounds[:-1]]]
        )
        sizes = np.concatenate(
            [
                chunks.sizes[singletons],
                np.zeros(np.count_nonzero(counts > 1), int),
                -run_sizes,
            ]
        )
        rows = chunks.rows[emit_indices]
        starts = chunks.starts[emit_indices]
        doc_ids = docs["doc_id"].to_numpy()[rows]
        position_hashes = mix64(
            doc_ids.view(np.uint64) * GOLDEN_GAMMA + starts.view(np.uint64)
        ).view(np.int64)
        anchors = np.where(sizes < 0, position_hashes, chunks.anchors[emit_indices])
        shard_ids = anchors % shards
        shard_order = np.argsort(
            shard_ids.astype(np.min_scalar_type(shards)), kind="stable"
        )
        shard_offsets = run_offsets(shard_ids[shard_order])
        starts = (starts - offsets[rows]).astype(np.int32)
        sizes = sizes.astype(np.int32)
        columns = {"anchor": anchors, "doc_id": doc_ids, "start": starts, "size": sizes}
        columns = {
            name: to_list_array(values[shard_order], shard_offsets)
            for name, values in columns.items()
        }
        yield pa.record_batch(
            {"shard": shard_ids[shard_order[shard_offsets[:-1]]], **columns}
        )


def _find_runs_with_shared_anchors(sightings: pa.Table) -> pa.Table:
    _, inverse, counts = np.unique(
        flat(sightings["anchor"]), return_inverse=True, return_counts=True
    )
    sizes = flat(sightings["size"])
    candidates = np.flatnonzero((sizes < 0) | ((sizes > 0) & (counts[inverse] > 1)))
    doc_ids = flat(sightings["doc_id"])[candidates]
    starts = flat(sightings["start"])[candidates]
    return pa.table(
        {"doc_id": doc_ids, "start": starts, "stop": starts + np.abs(sizes[candidates])}
    )


def _group_runs_by_document(runs: DataFrame, output_col: str) -> DataFrame:
    return runs.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias(output_col)
    )


def _runs_to_batch_ranges(
    docs: pa.RecordBatch, runs_col: str, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a column of runs to merged batch-level ranges, with one position of padding after each document."""
    runs = docs[runs_col].flatten()
    rows = np.repeat(
        np.arange(len(docs)), docs[runs_col].value_lengths().fill_null(0).to_numpy()
    )
    window_counts = np.maximum(np.diff(offsets) - width + 1, 0)[rows]
    return _merge_ranges(
        *(
            offsets[rows] + rows + np.minimum(bound.to_numpy(), window_counts)
            for bound in runs.flatten()
        )
    )


def _extract_candidate_chunks(
    batches: Batches, width: int, crowded: Broadcast[np.ndarray]
) -> Batches:
    """Emit candidate chunks. They overlap, so they are copied in bounded slices, each deduplicated to the earliest."""
    for docs in split_batches_by_size(batches, TEXT_BYTES_PER_BATCH):
        doc_data, doc_offsets = get_bytes_and_offsets(docs["text"])
        padded_offsets = doc_offsets + np.arange(len(doc_offsets))
        range_starts, range_stops = _runs_to_batch_ranges(
            docs, "suspects", doc_offsets, width
        )
        rows = np.searchsorted(padded_offsets, range_starts, "right") - 1
        lengths = range_stops - range_starts + (width - 1)
        data = doc_data[concat_ranges(range_starts - rows, lengths)]
        offsets = lengths_to_offsets(lengths)
        chunks = AnchorChunks.cut(data, offsets, width, crowded.value)
        doc_ids = docs["doc_id"].to_numpy()[rows[chunks.rows]]
        starts = (
            chunks.starts
            + (range_starts - padded_offsets[rows] - offsets[:-1])[chunks.rows]
        ).astype(np.int32)
        sort_order, content = (
            np.lexsort((starts, doc_ids, chunks.anchors)),
            data.tobytes(),
        )
        for slice_start in range(
            0, len(sort_order), step := TEXT_BYTES_PER_BATCH // width + 1
        ):
            indices = sort_order[slice_start : slice_start + step]
            spans = zip(
                chunks.starts[indices].tolist(),
                (chunks.sizes[indices] + (width - 1)).tolist(),
            )
            texts = pa.array(
                [content[start : start + size] for start, size in spans], pa.binary()
            ).dictionary_encode()
            first_indices = indices[
                np.unique(texts.indices.to_numpy(), return_index=True)[1]
            ]
            position_columns = {
                "doc_id": doc_ids[first_indices],
                "start": starts[first_indices],
            }
            yield pa.record_batch(
                {
                    "anchor": chunks.anchors[first_indices],
                    "text": texts.dictionary,
                    **position_columns,
                }
            )


def _find_first_occurrences(
    batches: Batches, width: int, size: int, folder: str
) -> Batches:
    """Yield the runs of windows that have no earlier duplicate."""
    fs, path = resolve_filesystem(folder)
    fs.create_dir(path)
    spill_store = RoundSpillStore(fs, path)
    pending = []
    for chunks in align_batches_by_key(
        split_batches_by_size(batches, TEXT_BYTES_PER_BATCH), "anchor"
    ):
        group_sizes = np.diff(run_offsets(chunks["anchor"].to_numpy()))
        is_singleton = np.repeat(group_sizes == 1, group_sizes)
        singletons = chunks.filter(is_singleton)
        stops = (
            singletons["start"].to_numpy()
            + pc.binary_length(singletons["text"]).to_numpy()
            - (width - 1)
        )
        yield pa.record_batch(
            {
                "doc_id": singletons["doc_id"],
                "start": singletons["start"],
                "stop": stops.astype(np.int32),
            }
        )
        for collection in align_batches_by_key(
            split_batches_by_size([chunks.filter(~is_singleton)], size), "anchor"
        ):
            pending.append(
                collection.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            )
            if len(pending) == COLLECTIONS_PER_FILE:
                yield from _find_first_in_collections(pending, width, spill_store)
                pending = []
    if pending:
        yield from _find_first_in_collections(pending, width, spill_store)


def _find_first_in_collections(
    collections: Sequence[pa.RecordBatch], width: int, spill_store: RoundSpillStore
) -> Batches:
    bwts = CollectionBwt.build(
        [get_bytes_and_offsets(collection["text"]) for collection in collections],
        spill_store,
    )
    return (
        _find_first_in_collection(collection, bwt, width)
        for bwt, collection in zip(bwts, collections)
    )


def _find_first_in_collection(
    collection: pa.RecordBatch, bwt: CollectionBwt, width: int
) -> pa.RecordBatch:
    class_ids = bwt.window_classes(width)
    first_by_class = np.full(class_ids.max() + 1, len(class_ids))
    np.minimum.at(first_by_class, class_ids, np.arange(len(class_ids)))
    first_windows = np.flatnonzero(
        first_by_class[class_ids] == np.arange(len(class_ids))
    )

    window_offsets = lengths_to_offsets(bwt.lengths - (width - 1))
    chunk_indices = offsets_to_parent_indices(window_offsets)[first_windows]
    run_bounds = run_offsets(
        chunk_indices, first_windows - np.arange(len(first_windows))
    )
    rows = chunk_indices[run_bounds[:-1]]
    starts = (
        collection["start"].to_numpy()[rows]
        + first_windows[run_bounds[:-1]]
        - window_offsets[rows]
    ).astype(np.int32)
    stops = starts + np.diff(run_bounds).astype(np.int32)
    return pa.record_batch(
        {"doc_id": collection["doc_id"].take(rows), "start": starts, "stop": stops}
    )


def _remove_duplicate_windows(batches: Batches, width: int) -> Batches:
    """Remove the bytes of every candidate window that is not a first occurrence."""
    for docs in split_batches_by_size(batches, TEXT_BYTES_PER_BATCH):
        data, offsets = get_bytes_and_offsets(docs["text"])
        padded_offsets = offsets + np.arange(len(offsets))
        is_candidate = _coverage_mask(
            padded_offsets[-1], *_runs_to_batch_ranges(docs, "suspects", offsets, width)
        )
        starts, stops = find_true_runs(
            is_candidate
            & ~_coverage_mask(
                padded_offsets[-1],
                *_runs_to_batch_ranges(docs, "originals", offsets, width),
            )
        )

        starts, stops = _merge_ranges(starts, stops + (width - 1))
        rows = np.searchsorted(padded_offsets, starts, "right") - 1
        starts, stops = starts - rows, stops - rows
        span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], stops - offsets[rows]], ["start", "stop"]
        )
        cleaned_texts = to_binary_array(
            data[~_coverage_mask(len(data), starts, stops)],
            offsets - lengths_to_offsets(stops - starts)[span_offsets],
        )
        result = {
            "n_bytes": np.diff(offsets),
            "spans": to_list_array(spans, span_offsets),
            "kept": cleaned_texts.cast(pa.binary()),
        }
        yield pa.record_batch({"doc_id": docs["doc_id"], **result})


def _merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > stops[:-1]
    return starts[is_boundary[:-1]], stops[is_boundary[1:]]


def _coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the ranges."""
    boundaries = np.concatenate(
        [[0], np.column_stack(_merge_ranges(starts, stops)).ravel(), [size]]
    )
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))
