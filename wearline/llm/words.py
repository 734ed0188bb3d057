"""Vectorized word splitting, with a cache so that expensive conversions run once per distinct word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wearline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
)

# UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

MEMO_BYTES = 64 << 20
WORDS_PER_CALL = 4096


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace. Return dictionary-encoded word ids, per-text offsets, and a 64-bit hash per id."""
    data, offsets = get_bytes_and_offsets(texts)
    in_word = ~is_space(data)
    is_start, is_end = in_word.copy(), in_word.copy()
    continues_word = in_word[1:] & in_word[:-1]
    continues_word[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
    is_start[1:] &= ~continues_word
    is_end[:-1] &= ~continues_word
    starts = np.flatnonzero(is_start)
    words = to_binary_array(
        data[in_word], lengths_to_offsets(np.flatnonzero(is_end) + 1 - starts)
    ).dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return words.indices.to_numpy(), np.searchsorted(starts, offsets), hashes


class WordCache:
    """Converts texts to numeric values word by word, caching the result for each distinct word.

    A word starts at the last character of a whitespace run, unless the text ends there or the next byte is in
    ``unsafe``. A period or comma after an ASCII letter also starts a word. ``convert`` takes a list of words and
    returns their flattened values and the value count per word. The cache is cleared when it exceeds ``MEMO_BYTES``.
    """

    def __init__(
        self,
        convert: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        dtype: type,
        unsafe: bytes = b"",
    ):
        self._convert, self._dtype = convert, dtype
        self._may_start = np.arange(256) > 0x20
        self._may_start[list(UNICODE_SPACE_LEAD_BYTES + unsafe)] = False
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened values of all texts and the per-text offsets."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(is_space(data[:-1]))
        is_boundary[spaces] = self._may_start[data[spaces + 1]]
        # Don't split at the last byte of a text, since the lookahead byte belongs to the next text.
        is_boundary[offsets[offsets > 0] - 1] = False
        punctuation = (
            np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
        )
        is_boundary[punctuation] = (data[punctuation - 1] | 0x20) - np.uint8(
            ord("a")
        ) < 26
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        word_ids = words.indices.to_numpy().astype(np.intp)
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts)[word_ids]
        return (
            self._values[concat_ranges(starts[word_ids], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._values, self._offsets = np.zeros(0, self._dtype), np.zeros(1, np.int64)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, inserting any words that are not yet cached."""
        if self._words.nbytes + self._values.nbytes + self._offsets.nbytes > MEMO_BYTES:
            self._forget()
        input_positions = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_positions >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_positions[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._learn(words.take(misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        strings = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        results = [
            self._convert(strings[start : start + WORDS_PER_CALL])
            for start in range(0, len(strings), WORDS_PER_CALL)
        ]
        values, lengths = zip(*results)
        self._words = pa.concat_arrays([self._words, words])
        self._values = np.concatenate([self._values, *values])
        self._offsets = np.concatenate(
            [self._offsets, self._offsets[-1] + np.cumsum(np.concatenate(lengths))]
        )
