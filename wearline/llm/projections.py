"""Query-aware locality-sensitive hashing (LSH) with random projections, for finding similar vectors.

A *sketch* stores each random projection of a unit vector, quantized to one byte. Two vectors collide on a projection if
one lies in the window centred on the other. Similar vectors collide on most projections and dissimilar ones on few, and
the minimum collision count is calibrated to a target miss probability. See Huang et al., "Query-aware
locality-sensitive hashing" (2015).

The window of a single projection contains a fixed fraction of all vectors. A *sweep* therefore first bins ``depth``
projections, which partitions the vectors into cells, then sorts each cell by one more projection and pairs each vector
with those in its window. The miss probability determines the number of sweeps, and a pair is emitted only by the first
sweep in which it matches.
"""

from __future__ import annotations

import bisect
import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wearline.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, concat_ranges

# Projections of a unit vector are standard normal. With this many steps per unit, one byte covers -4 to 4.
QUANTIZATION_STEPS = 32
MAX_POSITION = 255

MAX_DEPTH = 24
PAIRS_PER_STEP = 1 << 14
CALIBRATION_PAIRS = 8192

# Hashing a vector for one more sweep costs about as much as counting collisions for this many pairs.
PAIRS_PER_PLACEMENT = 32

IndexPairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CollisionSettings:
    """Similarity threshold and LSH search parameters.

    A pair at the threshold is missed with a probability of about ``miss_probability``, split evenly between the
    collision count filter and the sweeps. ``window`` is the window half-width and ``range_width`` the bin width, both
    as multiples of the threshold distance. A task holds two blocks of about ``block_size`` vectors at a time.
    """

    min_cosine: float = 0.93
    projections: int = 128
    window: float = 1.5
    range_width: float = 4.0
    miss_probability: float = 1e-6
    block_size: int = 4096
    seed: int = 0

    def __post_init__(self):
        if not -1 < self.min_cosine < 1:
            raise ValueError("min_cosine must lie strictly between -1 and 1")
        if not self.min_collisions:
            raise ValueError("There are too few projections for this miss probability")

    @property
    def distance(self) -> float:
        """Euclidean distance between two unit vectors at the similarity threshold."""
        return math.sqrt(2 - 2 * self.min_cosine)

    @property
    def half_width(self) -> float:
        """Maximum distance from the query's projection that counts as a collision."""
        return self.window * self.distance

    @property
    def reach(self) -> int:
        """Window half-width in quantization steps, rounded up so that quantization loses no collisions."""
        return min(MAX_POSITION, math.ceil(self.half_width * QUANTIZATION_STEPS))

    @property
    def span(self) -> int:
        """Bin width in quantization steps."""
        return math.ceil(self.range_width * self.distance * QUANTIZATION_STEPS)

    @functools.cached_property
    def min_collisions(self) -> int:
        """Highest collision count that a pair at the threshold reaches with the required probability."""
        p = math.erf(self.window / math.sqrt(2))
        n = self.projections
        binomial_pmf = [
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        ]
        return int(
            np.searchsorted(np.cumsum(binomial_pmf), self.miss_probability / 2, "right")
        )

    def sketch(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize, project and quantize the vectors. The result has shape (vectors, projections)."""
        rng = np.random.default_rng([self.seed, 0])
        offsets = MAX_POSITION / 2 + rng.random(self.projections)
        directions = rng.standard_normal((vectors.shape[1], self.projections))
        projected = (
            offsets
            + QUANTIZATION_STEPS
            * (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
            @ directions
        )
        return projected.clip(0, MAX_POSITION).astype(np.uint8)

    def meeting_chances(self, gaps: np.ndarray) -> np.ndarray:
        """Return the probability of matching in one sweep, by depth and pair, given the gap on each projection."""
        p_same_bin = (1 - gaps / self.span).clip(0).mean(axis=1)
        p_in_window = (gaps <= self.reach).mean(axis=1)
        return p_in_window * p_same_bin ** np.arange(MAX_DEPTH + 1)[:, None]

    def cheapest_depth(self, num_vectors: int, sample: np.ndarray) -> int:
        """Return the lowest-cost depth for ``num_vectors`` vectors, estimating density from a ``sample`` of sketches.

        Recall is the same at every depth.
        """
        left, right = np.triu_indices(len(sample), 1)
        match_rates = self.meeting_chances(_abs_diff(sample[left], sample[right])).sum(
            axis=1
        ) / max(1, len(left))
        return int(
            np.argmin(
                sweeps_needed(self)
                * (PAIRS_PER_PLACEMENT + match_rates * num_vectors / 2)
            )
        )


@functools.cache
def sweeps_needed(settings: CollisionSettings) -> np.ndarray:
    """Return, for each depth, the number of sweeps needed to match a pair at the threshold with the target probability.

    All sweeps sample from the same projections, so they are only conditionally independent given the gaps. The miss
    probability is therefore averaged over the gaps of many simulated pairs.
    """
    rng = np.random.default_rng(0)
    shape = (CALIBRATION_PAIRS, settings.projections)
    gaps = np.floor(
        np.abs(rng.standard_normal(shape)) * settings.distance * QUANTIZATION_STEPS
        + rng.random(shape)
    )
    gaps = gaps[(gaps <= settings.reach).sum(axis=1) >= settings.min_collisions]

    def find_min_sweeps(match_probs: np.ndarray) -> int:
        max_miss_prob = settings.miss_probability / 2
        return bisect.bisect_left(
            range(1 << 24),
            True,
            key=lambda sweeps: np.mean((1 - match_probs) ** sweeps) <= max_miss_prob,
        )

    return np.array(
        [find_min_sweeps(match_probs) for match_probs in settings.meeting_chances(gaps)]
    )


@dataclass(frozen=True)
class Sweeps:
    """Hash parameters for a set of LSH sweeps.

    ``sorted_lines`` holds the projection that each sweep sorts by. ``cut_lines`` and ``shifts`` hold the binned
    projections and their bin offsets, by level and sweep.

    Methods take a sketch matrix, plus arrays of row indices and sweep indices that broadcast against each other.
    """

    settings: CollisionSettings
    sorted_lines: np.ndarray
    cut_lines: np.ndarray
    shifts: np.ndarray

    @classmethod
    @functools.cache
    def of_depth(cls, depth: int, settings: CollisionSettings) -> Sweeps:
        """Generate random sweeps of the given depth. The result is deterministic for the same arguments."""
        rng = np.random.default_rng([settings.seed, 1])
        num_sweeps = sweeps_needed(settings)[depth]
        projection_ids = rng.integers(
            settings.projections, size=(depth + 1, num_sweeps)
        )
        return cls(
            settings,
            projection_ids[0],
            projection_ids[1:],
            rng.integers(settings.span, size=(depth, num_sweeps), dtype=np.uint32),
        )

    def __len__(self) -> int:
        return len(self.sorted_lines)

    def cells(
        self, sketches: np.ndarray, rows: np.ndarray, sweeps: np.ndarray
    ) -> np.ndarray:
        """Return cell ids: a 53-bit hash of the sweep index and the row's bins in that sweep."""
        hashes = np.broadcast_to(
            mix64(sweeps.astype(np.uint64) + GOLDEN_GAMMA),
            np.broadcast_shapes(rows.shape, sweeps.shape),
        )
        for projection_ids, shifts in zip(self.cut_lines, self.shifts):
            hashes = mix64(
                hashes
                + (sketches[rows, projection_ids[sweeps]] + shifts[sweeps])
                // self.settings.span
            )
        return (hashes >> np.uint64(11)).view(np.int64)

    def places(
        self, sketches: np.ndarray, rows: np.ndarray, sweeps: np.ndarray
    ) -> np.ndarray:
        """Return sort keys combining the cell id and the sort projection, spaced so that no window spans two cells."""
        return (
            2 * (MAX_POSITION + 1) * self.cells(sketches, rows, sweeps)
            + sketches[rows, self.sorted_lines[sweeps]]
        )

    def candidates(
        self,
        sketches: np.ndarray,
        rows: np.ndarray,
        sweeps: np.ndarray,
        sides: np.ndarray,
    ) -> Iterator[IndexPairs]:
        """Yield index pairs of (row, sweep) entries whose rows first match in that sweep and reach ``min_collisions``.

        See :func:`window_pairs` for ``sides``.
        """
        radius = self.settings.reach
        first_sweep_keys = self.places(
            sketches, np.arange(len(sketches)), np.zeros(1, int)
        )[rows]
        for left, right in window_pairs(
            self.places(sketches, rows, sweeps), sides, radius
        ):
            # Most pairs in a dense cluster already match in the first sweep, which is cheaper to check than collisions.
            needs_check = (sweeps[left] == 0) | (
                np.abs(first_sweep_keys[left] - first_sweep_keys[right]) > radius
            )
            left = left[needs_check]
            right = right[needs_check]
            collisions = (
                _abs_diff(
                    sketches.take(rows[left], axis=0),
                    sketches.take(rows[right], axis=0),
                )
                <= radius
            )
            is_candidate = (
                collisions.sum(axis=1, dtype=np.uint16) >= self.settings.min_collisions
            )
            left = left[is_candidate]
            right = right[is_candidate]
            is_new = ~self._met_before(sketches, rows[left], rows[right], sweeps[left])
            yield left[is_new], right[is_new]

    def _met_before(
        self,
        sketches: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        sweeps: np.ndarray,
    ) -> np.ndarray:
        """Check whether each pair matched in an earlier sweep, using larger batches of sweeps as fewer pairs remain."""
        matched, start = np.zeros(len(left), bool), 0
        while len(pending := np.flatnonzero(~matched & (sweeps > start))):
            sweep_batch = np.arange(start, min(2 * start + 1, len(self)))
            left_keys, right_keys = (
                self.places(sketches, side[pending, None], sweep_batch)
                for side in (left, right)
            )
            matched[pending] = np.any(
                (np.abs(left_keys - right_keys) <= self.settings.reach)
                & (sweep_batch < sweeps[pending, None]),
                axis=1,
            )
            start = sweep_batch[-1] + 1
        return matched


def window_pairs(
    sort_keys: np.ndarray, sides: np.ndarray, radius: int
) -> Iterator[IndexPairs]:
    """Yield each pair of entries whose sort keys differ by at most ``radius`` once, in batches of bounded size.

    ``sides`` is either all 0 (a self-join), or -1 and 1, in which case only entries from opposite sides are paired.
    """
    order = np.argsort(sort_keys)
    queries = order[sides[order] <= 0]
    targets = order[sides[order] >= 0]
    starts = (
        np.searchsorted(sort_keys[targets], sort_keys[queries] - radius)
        if sides.any()
        else np.arange(len(sort_keys)) + 1
    )
    sizes = (
        np.searchsorted(sort_keys[targets], sort_keys[queries] + radius, "right")
        - starts
    )
    offsets = lengths_to_offsets(sizes)
    batch_starts = np.searchsorted(offsets, np.arange(0, offsets[-1], PAIRS_PER_STEP))
    for start, stop in itertools.pairwise(np.unique([*batch_starts, len(queries)])):
        yield np.repeat(queries[start:stop], sizes[start:stop]), targets[
            concat_ranges(starts[start:stop], sizes[start:stop])
        ]


def _abs_diff(values: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.maximum(values, other) - np.minimum(values, other)
