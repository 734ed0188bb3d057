"""Build length-limited canonical Huffman codes and use them to encode and decode symbol arrays."""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np

from wearline.llm.arrays import lengths_to_offsets, run_offsets

# Bounds the decoding table, which has one entry per bit pattern of the maximum code length.
MAX_SUPPORTED_CODE_BITS = 24
BLOCKS_PER_CHUNK = 128


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` from symbol counts via package-merge. Unused symbols get 0."""
    used_symbols = np.flatnonzero(counts)
    if (
        not 1 <= max_bits <= MAX_SUPPORTED_CODE_BITS
        or len(used_symbols) > 1 << max_bits
    ):
        raise ValueError(
            f"{len(used_symbols)} symbols cannot get table-decoded codes of at most {max_bits} bits"
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_symbols) < 2:
        lengths[used_symbols] = 1
        return lengths
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    leaves = counts[used_symbols].astype(np.int64)
    packages, is_leaf_by_level = leaves[:0], []
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        is_leaf_by_level.append(order < len(leaves))
        packages = items[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    n_selected = 2 * len(leaves) - 2
    for is_leaf in reversed(is_leaf_by_level):
        n_selected_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_symbols[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


@dataclass(frozen=True)
class CanonicalCode:
    """A canonical prefix code, which assigns consecutive codes to symbols in (length, symbol) order."""

    lengths: np.ndarray

    def encode(
        self, symbols: np.ndarray, block_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the codes packed MSB-first into 32-bit words, and the bit offset of every ``block_size``-th symbol."""
        codes = self._left_aligned_codes
        code_lengths = self.lengths[symbols]
        if not code_lengths.all():
            raise ValueError("A symbol has no code")
        words = np.zeros(int(code_lengths.sum(dtype=np.int64)) // 32 + 2, np.uint32)
        checkpoints, position = [np.zeros(0, np.int64)], 0
        for start in range(
            0, len(symbols), chunk_size := block_size * BLOCKS_PER_CHUNK
        ):
            bit_offsets = position + lengths_to_offsets(
                code_lengths[start : start + chunk_size]
            )
            bit_offsets, position = bit_offsets[:-1], bit_offsets[-1]
            checkpoints.append(bit_offsets[::block_size].copy())
            # A code spans at most two words: the one it starts in and the next.
            shifted_codes = codes[symbols[start : start + chunk_size]] >> (
                bit_offsets & 31
            ).view(np.uint64)
            run_starts = run_offsets(bit_offsets >> 5)[:-1]
            word_pairs = np.bitwise_or.reduceat(shifted_codes, run_starts)
            word_indices = bit_offsets[run_starts] >> 5
            words[word_indices] |= (word_pairs >> np.uint64(32)).astype(np.uint32)
            words[word_indices + 1] |= word_pairs.astype(np.uint32)
        return words, np.concatenate(checkpoints)

    def decode(
        self, words: np.ndarray, checkpoints: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode ``block_size`` symbols from each checkpoint, vectorised across blocks.

        Symbols past the end of the data are garbage and must be truncated by the caller.
        """
        symbol_table, length_table = self._table
        word_pairs = (words[:-1].astype(np.uint64) << np.uint64(32)) | words[1:]
        bit_offsets = checkpoints.astype(np.int64)
        unused_bits = np.uint64(64 - int(self.lengths.max()))
        symbols = np.empty((block_size, len(bit_offsets)), np.uint32)
        for step in range(block_size):
            lookahead = word_pairs.take(bit_offsets >> 5, mode="clip") << (
                bit_offsets & 31
            ).view(np.uint64)
            patterns = (lookahead >> unused_bits).view(np.int64)
            symbols[step] = symbol_table[patterns]
            bit_offsets += length_table[patterns]
        return symbols.T.ravel()

    @functools.cached_property
    def _ordered_symbols(self) -> np.ndarray:
        used_symbols = np.flatnonzero(self.lengths)
        return used_symbols[np.argsort(self.lengths[used_symbols], kind="stable")]

    @functools.cached_property
    def _left_aligned_codes(self) -> np.ndarray:
        increments = np.uint64(1) << (64 - self.lengths[self._ordered_symbols]).astype(
            np.uint64
        )
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ordered_symbols[1:]] = np.cumsum(increments[:-1])
        return codes

    @functools.cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables mapping each maximum-length bit pattern to its leading symbol and that symbol's code length."""
        max_length = int(self.lengths.max())
        pattern_counts = 1 << (
            max_length - self.lengths[self._ordered_symbols].astype(np.int64)
        )
        symbols = np.resize(
            np.repeat(self._ordered_symbols, pattern_counts), 1 << max_length
        )
        return symbols.astype(np.uint32), self.lengths[symbols]
