"""Product quantization: encode a vector as one byte per subvector, the index of its nearest codebook centroid.

Codebooks are trained on all vectors with k-means (Lloyd's algorithm) in integer arithmetic, so results do not depend
on partitioning. Each subvector stores an upper bound on the distance to its assigned centroid and a lower bound on the
distance to any other. While the upper bound is below the lower bound, the codebook does not need to be rescanned.

Centroids move between iterations, which loosens the bounds. Summing the drift of every iteration would also count
moves that cancel out. Instead, all previous codebooks are retained and each bound records the iteration in which it
was computed. It is then loosened only by the net displacement since that iteration: the norm of a sum rather than a
sum of norms (Newling and Fleuret, 2016).

Each iteration is one pass over blocks of vectors, which are stored together with their bounds. Only per-centroid sums
are shuffled and collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from wearline.llm.arrays import to_binary_array, flat, to_list_array, pack, unpack
from wearline.llm.model_files import ModelArtifact
from wearline.llm.runtime import Batches, map_batches, stage
from wearline.schemas import LONG, get_field_types, make_schema
from wearline.sources.folders import TempFolder

COMPONENTS_PER_BLOCK = 1 << 18

# Assignment and distance bounds of one subvector. All zeros is a valid initial state, as such bounds prune nothing.
BOUNDS_DTYPE = np.dtype(
    [
        ("entry", "u1"),
        ("upper", "<f4"),
        ("upper_round", "u1"),
        ("lower", "<f4"),
        ("lower_round", "u1"),
    ]
)

# Bounds are widened by more than the floating-point rounding error, so they never break a tie.
_BOUND_TOLERANCE = 1e-6


@dataclass(frozen=True)
class QuantizationSettings:
    """Product quantization parameters.

    Each component ``x`` is converted to ``floor(scale * x)``. Vectors are split into ``parts`` subvectors, each with
    a codebook of ``entries`` centroids.
    """

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096

    def __post_init__(self) -> None:
        if (
            self.parts < 1
            or not 1 <= self.entries <= 256
            or not 0 <= self.rounds <= 255
        ):
            raise ValueError(
                "Codes need at least one part, 1 to 256 entries and at most 255 rounds"
            )


@dataclass(frozen=True)
class QuantizationResult:
    """Trained ``codebooks``, indexed by (subvector, centroid, component), and the ``codes`` DataFrame.

    ``rescans`` holds the number of subvectors that had to be compared with all centroids in each iteration.
    """

    settings: QuantizationSettings
    codebooks: np.ndarray
    codes: DataFrame
    rescans: Sequence[int]

    def save(self, path: str) -> None:
        """Save the codes together with the codebooks needed to decode them."""
        metadata = {"settings": asdict(self.settings), "rescans": self.rescans}
        ModelArtifact("vector codes", metadata, [self.codebooks], self.codes).write(
            self.codes.sparkSession, path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QuantizationResult:
        """Load a result written by :meth:`save`."""
        _, metadata, (codebooks,), codes_df = ModelArtifact.read(
            spark, path, "vector codes"
        )
        return cls(
            QuantizationSettings(**metadata["settings"]),
            codebooks,
            codes_df,
            metadata["rescans"],
        )

    def encode(self, vectors_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Encode new vectors with the trained codebooks, without a shuffle.

        Rows are handled as in :func:`quantize_vectors`. Raises ``ValueError`` if a vector is longer than the codebooks
        cover, or if the codebooks were trained on an empty table.
        """
        valid_df, (parts, entries, width) = (
            _select_valid_vectors(vectors_df, keep),
            self.codebooks.shape,
        )
        max_length, max_magnitude = _max_length_and_magnitude(valid_df)
        if max_length is not None and (max_length > parts * width or not entries):
            raise ValueError(
                f"The codebooks do not cover a vector of {max_length} components"
            )
        _check_magnitude(max_magnitude, width, self.settings)
        blocks_df = map_batches(
            valid_df,
            partial(_build_blocks, width=width, settings=self.settings),
            _block_schema(valid_df),
        )
        return _encode_blocks(blocks_df, self.codebooks[None])

    def decode(self, code: Column) -> Column:
        """Reconstruct the approximate vector from a code, in the original input scale."""
        parts, entries, width = self.codebooks.shape
        values = F.from_json(
            F.lit(str((self.codebooks / self.settings.scale).ravel().tolist())),
            "array<double>",
        )

        def lookup_centroid(part: Column) -> Column:
            centroid_index = F.conv(F.hex(F.substring(code, part + 1, 1)), 16, 10).cast(
                "int"
            )
            return F.slice(values, (part * entries + centroid_index) * width + 1, width)

        return F.flatten(
            F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lookup_centroid)
        )


def quantize_vectors(
    vectors_df: DataFrame,
    settings: QuantizationSettings = QuantizationSettings(),
    keep: Sequence[str] = (),
) -> QuantizationResult:
    """Train codebooks and encode the ``embedding`` column.

    The codes DataFrame contains ``vec_id``, the ``keep`` columns, ``code`` and the squared ``error``.

    Codebooks are initialized from the vectors with the smallest ids; null ids sort last, and duplicate ids are ordered
    by vector. With fewer vectors than ``entries``, the codebooks have one centroid per vector, and an empty table
    yields no codes. Distance ties resolve to the lowest centroid index. Means are rounded down, and a centroid with no
    assigned subvectors is left unchanged.

    Null vectors and vectors with a null or non-finite component are dropped. All other rows, including duplicates, are
    encoded and contribute to the means. Vectors are zero-padded to the maximum length, rounded up to a multiple of
    ``parts``. Raises ``ValueError`` if components are large enough for the squared error to overflow 64 bits.
    """
    valid_df = _select_valid_vectors(vectors_df, keep)
    block_schema = _block_schema(valid_df)
    history = _init_codebooks(valid_df, settings)[None]
    blocks_df = map_batches(
        valid_df,
        partial(_build_blocks, width=history.shape[-1], settings=settings),
        block_schema,
    )

    temp_folders, rescans = [], []
    for _ in range(settings.rounds):
        temp_folders.append(TempFolder(vectors_df.sparkSession, "round"))
        iteration_schema = make_schema(
            **get_field_types(block_schema), tally=ArrayType(LONG)
        )
        blocks_df = stage(
            map_batches(
                blocks_df,
                partial(_run_kmeans_iteration, history=history),
                iteration_schema,
            ),
            temp_folders[-1],
        )
        if len(temp_folders) > 1:
            temp_folders.pop(0).remove()
        codebooks, rescan_count = _update_codebooks(blocks_df, history[-1])
        history = np.concatenate([history, codebooks[None]])
        rescans.append(rescan_count)
    codes_df = stage(_encode_blocks(blocks_df, history))
    for folder in temp_folders:
        folder.remove()
    return QuantizationResult(settings, history[-1], codes_df, rescans)


def update_assignments(
    points: np.ndarray, history: np.ndarray, bounds: np.ndarray
) -> int:
    """Assign each point to its nearest centroid in the latest codebook, updating ``bounds`` in place.

    ``history`` is indexed by (iteration, centroid, component). Returns the number of points that had to be compared
    with all centroids.
    """
    iteration = len(history) - 1
    codebook = history[-1]
    assigned = bounds["entry"]
    drift = net_displacements(history) * (1 + _BOUND_TOLERANCE)
    max_other_drift = np.where(
        np.eye(len(codebook), dtype=bool), 0, drift[:, None]
    ).max(axis=2)
    lower = bounds["lower"] - max_other_drift[bounds["lower_round"], assigned]
    candidates = np.flatnonzero(
        bounds["upper"] + drift[bounds["upper_round"], assigned] >= lower
    )

    # Tighten the upper bound first: the distance to the assigned centroid is often enough to avoid a rescan.
    bounds["upper"][candidates] = np.linalg.norm(
        points[candidates] - codebook[assigned[candidates]], axis=1
    ) * (1 + _BOUND_TOLERANCE)
    bounds["upper_round"][candidates] = iteration
    candidates = candidates[bounds["upper"][candidates] >= lower[candidates]]

    rescan_points = points[candidates]
    sq_distances = (
        np.square(rescan_points).sum(axis=1)[:, None]
        - 2 * rescan_points @ codebook.T
        + np.square(codebook).sum(axis=1)
    )
    nearest = (np.arange(len(rescan_points)), sq_distances.argmin(axis=1))
    distances = np.sqrt(sq_distances)
    bounds["entry"][candidates] = nearest[1]
    bounds["upper"][candidates] = distances[nearest] * (1 + _BOUND_TOLERANCE)
    distances[nearest] = np.inf
    bounds["lower"][candidates] = distances.min(axis=1) * (1 - _BOUND_TOLERANCE)
    bounds["lower_round"][candidates] = iteration
    return len(candidates)


def net_displacements(history: np.ndarray) -> np.ndarray:
    """Return each centroid's distance from its latest position, indexed by (iteration, centroid)."""
    return np.linalg.norm(history - history[-1], axis=2)


def _select_valid_vectors(vectors_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    return vectors_df.select(
        F.struct(F.col("vec_id").cast("long").alias("vec_id"), *keep).alias("row"),
        F.col("embedding").cast("array<double>").alias("vector"),
    ).filter(F.forall("vector", lambda x: F.abs(x) < math.inf))


def _block_schema(valid_df: DataFrame) -> StructType:
    binary = BinaryType()
    return make_schema(
        rows=ArrayType(valid_df.schema["row"].dataType),
        least=LONG,
        points=binary,
        bounds=binary,
    )


def _encode_blocks(blocks_df: DataFrame, history: np.ndarray) -> DataFrame:
    schema = make_schema(
        **get_field_types(blocks_df.schema["rows"].dataType.elementType),
        code=BinaryType(),
        error=LONG,
    )
    return map_batches(blocks_df, partial(_encode, history=history), schema)


def _max_length_and_magnitude(valid_df: DataFrame) -> tuple[int | None, float | None]:
    """Return the maximum vector length and the maximum absolute component value."""
    magnitude = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    return valid_df.agg(F.max(F.size("vector")), F.max(magnitude)).first()


def _check_magnitude(
    max_magnitude: float | None, width: int, settings: QuantizationSettings
) -> None:
    if 2 * (settings.scale * (max_magnitude or 0) + 1) >= math.sqrt(
        2**63 / (settings.parts * width)
    ):
        raise ValueError(
            f"A component of {max_magnitude:g} is too large for errors in 64 bits; lower the scale"
        )


def _init_codebooks(valid_df: DataFrame, settings: QuantizationSettings) -> np.ndarray:
    max_length, max_magnitude = _max_length_and_magnitude(valid_df)
    width = math.ceil((max_length or 1) / settings.parts)
    _check_magnitude(max_magnitude, width, settings)
    seeds = (
        valid_df.orderBy(F.asc_nulls_last("row.vec_id"), "vector")
        .limit(settings.entries)
        .toArrow()
    )
    return _to_integer_subvectors(seeds["vector"], width, settings).transpose(1, 0, 2)


def _to_integer_subvectors(
    vectors: pa.Array | pa.ChunkedArray, width: int, settings: QuantizationSettings
) -> np.ndarray:
    """Scale vectors to zero-padded integers, indexed by (row, subvector, component)."""
    points = np.zeros((len(vectors), settings.parts * width), np.int64)
    has_value = (
        np.arange(points.shape[1]) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    points[has_value] = np.floor(settings.scale * flat(vectors))
    return points.reshape(len(vectors), settings.parts, width)


def _build_blocks(
    batches: Batches, width: int, settings: QuantizationSettings
) -> Batches:
    rows_per_block = max(1, COMPONENTS_PER_BLOCK // (settings.parts * width))
    for batch in batches:
        for start in range(0, len(batch), rows_per_block):
            rows = batch.slice(start, rows_per_block)
            points = _to_integer_subvectors(rows["vector"], width, settings).ravel()
            bounds = np.zeros((len(rows), settings.parts), BOUNDS_DTYPE)
            block = {
                "least": [points.min()],
                "points": [pack(points - points.min())],
                "bounds": [bounds.tobytes()],
            }
            yield pa.record_batch({"rows": to_list_array(rows["row"]), **block})


def _assign_block(
    block: pa.RecordBatch, history: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return a block's points, their bounds updated for the latest codebooks, and the rescan count."""
    _, parts, _, width = history.shape
    points = (
        unpack(block["points"][0].as_py(), np.int64).reshape(-1, parts, width)
        + block["least"][0].as_py()
    )
    bounds = (
        np.frombuffer(block["bounds"][0].as_py(), BOUNDS_DTYPE)
        .reshape(-1, parts)
        .copy()
    )
    return (
        points,
        bounds,
        sum(
            update_assignments(points[:, part], history[:, part], bounds[:, part])
            for part in range(parts)
        ),
    )


def _run_kmeans_iteration(batches: Batches, history: np.ndarray) -> Batches:
    """Yield blocks with updated bounds and a ``tally`` array: per-centroid sums, then counts, then the rescan count."""
    _, parts, entries, width = history.shape
    for block in _iter_single_rows(batches):
        points, bounds, rescan_count = _assign_block(block, history)
        centroid_ids = np.arange(parts) * entries + bounds["entry"]
        sums = np.zeros(parts * entries * width, np.int64)
        np.add.at(
            sums,
            (centroid_ids[..., None] * width + np.arange(width)).ravel(),
            points.ravel(),
        )
        block_totals = np.concatenate(
            [
                sums,
                np.bincount(centroid_ids.ravel(), minlength=parts * entries),
                [rescan_count],
            ]
        )
        passthrough_cols = {name: block[name] for name in ("rows", "least", "points")}
        yield pa.record_batch(
            {
                **passthrough_cols,
                "bounds": [bounds.tobytes()],
                "tally": to_list_array(block_totals),
            }
        )


def _update_codebooks(
    blocks_df: DataFrame, codebooks: np.ndarray
) -> tuple[np.ndarray, int]:
    """Recompute each centroid as the mean of its assigned subvectors. Return the codebooks and the rescan count."""
    totals_df = (
        blocks_df.select(F.posexplode("tally"))
        .groupBy("pos")
        .agg(F.sum(F.col("col").cast("decimal(28)")))
    )
    # Use Python integers so the sums stay exact for any number of vectors.
    totals = np.zeros(codebooks.size + codebooks[..., 0].size + 1, object)
    for position, total in totals_df.collect():
        totals[position] = int(total)
    sums = totals[: codebooks.size].reshape(codebooks.shape)
    counts = totals[codebooks.size : -1].reshape(*codebooks.shape[:2], 1)
    return (
        np.where(counts > 0, sums // np.maximum(counts, 1), codebooks).astype(np.int64),
        totals[-1],
    )


def _encode(batches: Batches, history: np.ndarray) -> Batches:
    parts = history.shape[1]
    for block in _iter_single_rows(batches):
        points, bounds, _ = _assign_block(block, history)
        errors = np.square(points - history[-1][np.arange(parts), bounds["entry"]]).sum(
            axis=(1, 2)
        )
        codes = to_binary_array(
            bounds["entry"].ravel(), parts * np.arange(len(points) + 1)
        )
        rows = pa.RecordBatch.from_struct_array(block["rows"].flatten())
        yield rows.append_column("code", codes).append_column("error", pa.array(errors))


def _iter_single_rows(batches: Batches) -> Batches:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
