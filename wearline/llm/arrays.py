"""NumPy and Arrow helpers for processing record batches within a task.

Variable-length lists are stored as flat ``values`` and ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i+1]]``.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` hashes."""
    num_windows = max(0, len(hashes) - width + 1)
    combined = hashes[:num_windows].copy()
    for step in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[step : step + num_windows]
    return mix64(combined)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def get_bytes_and_offsets(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array. The array must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each element holds the raw bytes of one list."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(values.itemsize)),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values, offsets=None) -> pa.Array:
    """Build an Arrow list array. If ``offsets`` is omitted, all values go into a single list."""
    return pa.ListArray.from_arrays(
        pa.array([0, len(values)] if offsets is None else offsets, pa.int32()), values
    )


def flat(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list column into a NumPy array."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def pack(values: np.ndarray) -> bytes:
    """Downcast non-negative integers to the smallest dtype that fits and compress each byte plane with Zstandard."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=downcast.nbytes)
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([downcast.itemsize]), *blocks, stream.flush()])


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    """Decompress the output of :func:`pack` into an array of ``dtype``."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return (
        np.stack(list(planes), axis=1)
        .view(f"u{packed[0]}")
        .ravel()
        .astype(dtype, copy=False)
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], size: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes of ``column``. Rows are never split, even if oversized."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy() + 1)
        target_offsets = np.linspace(0, offsets[-1], -(-offsets[-1] // size) + 1)
        for start, stop in itertools.pairwise(
            np.unique(np.searchsorted(offsets, target_offsets))
        ):
            yield batch.slice(start, stop - start)


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no key spans two batches. The input must be sorted by ``key``."""
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = run_offsets(keys)[-2]
        if last_group_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)
