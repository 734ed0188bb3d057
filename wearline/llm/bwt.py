"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array for collections of short strings.

Each round inserts one more symbol of every string, from right to left, into the BWT of the suffixes processed so far,
and updates the LCP values of the new suffixes and their neighbours. Between rounds both arrays are spilled to a
file that is written and read sequentially. See Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for
next-generation sequencing datasets" (2012).

Shorter strings start in later rounds so that all strings finish together. No end marker appears in the BWT before the
last round, so all 256 byte values are valid symbols. A round is fastest when the collection fits in the CPU cache, but
shared storage performs best with a few large files. Many small collections are therefore processed in lockstep and
written consecutively to the same spill files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyarrow.fs import FileSystem

from wearline.llm.arrays import lengths_to_offsets

END_MARKER = 256

# The BWT symbols and LCP array of one collection.
ArrayPair = tuple[np.ndarray, np.ndarray]


class RoundSpillStore:
    """Spills arrays between rounds to uniquely named files in an existing directory."""

    def __init__(self, filesystem: FileSystem, folder: str):
        self._system = filesystem
        self._prefix = f"{folder}/{uuid.uuid4().hex}"
        self.written = 0

    def pass_on(self, arrays: Iterable[ArrayPair]) -> Iterator[ArrayPair]:
        """Write a round's arrays to one file. The returned iterator reads them back lazily, then deletes the file."""
        self.written += 1
        path = f"{self._prefix}-{self.written}"
        layouts = []
        with self._system.open_output_stream(path) as stream:
            for symbols, lcp in arrays:
                stream.write(symbols)
                stream.write(lcp)
                layouts.append((len(symbols), lcp.dtype))
        return self._read(path, layouts)

    def _read(
        self, path: str, layouts: Sequence[tuple[int, np.dtype]]
    ) -> Iterator[ArrayPair]:
        with self._system.open_input_stream(path) as stream:
            for size, lcp_dtype in layouts:
                symbols = np.frombuffer(stream.read(size), np.uint8)
                yield symbols, np.frombuffer(
                    stream.read(size * lcp_dtype.itemsize), lcp_dtype
                )
        self._system.delete_file(path)


@dataclass(frozen=True)
class CollectionBwt:
    """The BWT (``symbols``) and LCP array (``prefixes``) of a string collection, in sorted suffix order.

    Empty suffixes come first, ordered by descending string length; ``strings`` holds the string indices in that order.
    """

    symbols: np.ndarray
    prefixes: np.ndarray
    strings: np.ndarray
    lengths: np.ndarray

    @classmethod
    def build(
        cls,
        collections: Sequence[tuple[np.ndarray, np.ndarray]],
        store: RoundSpillStore,
    ) -> Iterator[CollectionBwt]:
        """Build the BWT of each collection, given as a ``(data, offsets)`` pair with at least one string."""
        states = [_CollectionState(data, offsets) for data, offsets in collections]
        max_length = max(state.lengths.max() for state in states)
        arrays = [
            (np.zeros(0, np.uint8), np.zeros(0, np.min_scalar_type(max_length + 1)))
        ] * len(states)
        for column in range(max_length, -1, -1):
            arrays = store.pass_on(
                state.insert(column, *pair) for pair, state in zip(arrays, states)
            )
        for (symbols, lcp), state in zip(arrays, states):
            symbols = symbols.astype(np.uint16)
            symbols[state.places] = END_MARKER
            yield cls(
                symbols, lcp, np.argsort(-state.lengths, kind="stable"), state.lengths
            )

    def window_classes(self, width: int) -> np.ndarray:
        """Return a class id for each substring of ``width`` symbols, string by string. Equal substrings share an id.

        Suffixes with a common prefix are adjacent, so each class is an interval of the suffix array. The positions
        of a string's suffixes are found by traversing the BWT backwards with the last-to-first (LF) mapping.
        """
        interval_ids = np.cumsum(self.prefixes.astype(np.int32) < width)
        lf_mapping = np.empty(len(self.symbols), np.int64)
        lf_mapping[np.argsort(self.symbols, kind="stable")] = len(
            self.strings
        ) + np.arange(len(self.symbols))
        window_offsets = lengths_to_offsets(np.maximum(self.lengths - width + 1, 0))
        class_ids = np.empty(window_offsets[-1], np.int64)
        lengths = self.lengths[self.strings]
        starts = window_offsets[self.strings]
        positions = np.arange(len(self.strings))
        for suffix_length in range(1, lengths[0] + 1):
            num_active = np.count_nonzero(lengths >= suffix_length)
            positions = lf_mapping[positions[:num_active]]
            if suffix_length >= width:
                class_ids[
                    starts[:num_active] + lengths[:num_active] - suffix_length
                ] = interval_ids[positions]
        return class_ids


class _CollectionState:
    """In-memory state of a collection between rounds: its strings and their insertion progress."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self._data = data
        self._offsets = offsets
        self.lengths = np.diff(offsets)
        # For each active string: the BWT position of its longest suffix so far (ascending) and its offset in the data.
        self.places = np.zeros(0, np.int64)
        self._starts = np.zeros(0, np.int64)

    def insert(self, column: int, symbols: np.ndarray, lcp: np.ndarray) -> ArrayPair:
        """Insert the suffixes that start at ``column`` and return the updated BWT and LCP arrays."""
        new_starts = self._offsets[np.flatnonzero(self.lengths == column)]
        order, ranks, lcp_with_prev, lcp_with_next = _extend_left(
            symbols, lcp, self.places
        )

        num_active = len(self.places) + len(new_starts)
        self.places = np.concatenate(
            [np.arange(len(self.places), num_active), num_active + ranks]
        )
        self._starts = np.concatenate([new_starts, self._starts[order]])
        is_existing = np.ones(len(symbols) + num_active, bool)
        is_existing[self.places] = False
        new_symbols = np.zeros(len(is_existing), np.uint8)
        new_lcp = np.zeros(len(is_existing) + 1, lcp.dtype)
        new_symbols[is_existing], new_lcp[:-1][is_existing] = symbols, lcp
        new_lcp[num_active + ranks + 1] = lcp_with_next
        new_lcp[num_active + ranks] = lcp_with_prev
        if column:
            new_symbols[self.places] = self._data[self._starts + (column - 1)]
        return new_symbols, new_lcp[:-1]


def _extend_left(
    symbols: np.ndarray, lcp: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Extend each suffix at ``positions`` with its preceding symbol and sort the resulting suffixes.

    Returns their sort order, their ranks among all non-empty suffixes, and their LCP values with the previous and
    next suffix. Each neighbour comes from the nearest position with the same symbol, and its LCP value is one more
    than the minimum LCP between the two positions.
    """
    symbol_order = np.argsort(symbols, kind="stable")
    is_extended = np.zeros(len(symbols), bool)
    is_extended[positions] = True
    ranks = np.flatnonzero(is_extended.take(symbol_order))
    lower = symbol_order.take(np.concatenate([ranks - 1, ranks]), mode="clip")
    upper = symbol_order.take(np.concatenate([ranks, ranks + 1]), mode="clip")
    matches = np.flatnonzero((symbols[lower] == symbols[upper]) & (lower < upper))
    pair_lcp = np.zeros(len(lower), lcp.dtype)
    pair_lcp[matches] = 1 + _range_minimum_query(
        lcp, lower[matches] + 1, upper[matches]
    )
    return (
        np.argsort(symbols[positions], kind="stable"),
        ranks,
        pair_lcp[: len(ranks)],
        pair_lcp[len(ranks) :],
    )


def _range_minimum_query(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[start : end + 1]`` for each range, using a sparse table built level by level."""
    levels = (np.frexp(ends - starts + 1)[1] - 1).astype(np.uint8)
    level_order = np.argsort(levels, kind="stable")
    level_offsets = lengths_to_offsets(np.bincount(levels))
    minima = np.empty(len(starts), values.dtype)
    for level in range(len(level_offsets) - 1):
        span = 1 << level
        query_indices = level_order[level_offsets[level] : level_offsets[level + 1]]
        minima[query_indices] = np.minimum(
            values[starts[query_indices]], values[ends[query_indices] - (span - 1)]
        )
        values = np.minimum(values[:-span], values[span:])
    return minima
