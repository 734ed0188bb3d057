"""Compression-based quality scoring: good text compresses better with a dictionary trained on good text than on bad.

Two Zstandard dictionaries are trained on labelled texts. The *difference* of a text is ``(bad - good) / (bad + good)``,
where ``bad`` and ``good`` are its compressed sizes with each dictionary. Texts are compressed in short, independent
chunks; otherwise a long text would soon act as its own dictionary, and its difference would shrink with its length.

Platt scaling (Platt, 1999) maps the difference to the probability of label 1. A dictionary overfits its training texts,
so the logistic curve is fitted on out-of-fold differences.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.llm.arrays import split_batches_by_size, get_bytes_and_offsets
from wearline.llm.model_files import ModelArtifact
from wearline.llm.runtime import (
    Batches,
    select_id_and_text,
    map_batches,
    map_groups,
    ship_code,
    stage,
)

BAD, GOOD = 0, 1
MIN_SCORE = 0.3
TEXT_BYTES_PER_BATCH = 4 << 20

# Select 200-byte segments by the frequency of their 6-byte substrings across the whole sample.
_DICTIONARY_TRAINING_PARAMS = {"k": 200, "d": 6, "steps": 1, "split_point": 1.0}


@dataclass(frozen=True)
class QualitySettings:
    """Compression parameters and size limits for the labelled training sample.

    The sample has at most ``texts_per_label`` distinct texts per label. Calibration uses each text in full, while
    dictionary training uses at most ``pieces_per_text`` evenly spaced chunks of it, so that long texts do not dominate.
    With the defaults, a training task receives at most 16 MB regardless of corpus size.
    """

    dictionary_bytes: int = 32 << 10
    piece_bytes: int = 512
    level: int = 3
    texts_per_label: int = 4000
    pieces_per_text: int = 8
    folds: int = 4


@dataclass(frozen=True)
class CompressionDictionaries:
    """Zstandard dictionaries for bad and good text. An empty value means compressing without a dictionary."""

    bad: bytes
    good: bytes
    settings: QualitySettings

    def differences(self, texts: pa.Array) -> np.ndarray:
        """Return how much better the good dictionary compresses each text, from -1 to 1; 0 for an empty text."""
        options = {
            "level": self.settings.level,
            "write_dict_id": False,
            "write_content_size": False,
        }
        compress_bad, compress_good = (
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(content), **options
            ).compress
            for content in (self.bad, self.good)
        )

        def compute_difference(text: memoryview) -> float:
            bad_size = good_size = 0
            for chunk in chunk_text(text, self.settings.piece_bytes):
                bad_size += len(compress_bad(chunk))
                good_size += len(compress_good(chunk))
            return (bad_size - good_size) / max(1, bad_size + good_size)

        return np.fromiter(
            map(compute_difference, _iter_text_buffers(texts)), float, len(texts)
        )


@dataclass(frozen=True)
class QualityModel:
    """Two compression dictionaries and the calibration curve ``1 / (1 + exp(-slope * difference - intercept))``."""

    dictionaries: CompressionDictionaries
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: QualitySettings = QualitySettings(),
    ) -> QualityModel:
        """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

        Other labels and null ids are ignored, and texts are deduplicated within each label. Sampling is based on a
        hash of the text, so it does not depend on row order or partitioning, and the sample is reweighted to the class
        distribution of all labelled texts. If either label is missing, all texts get the same score, which is 0.5
        when there are no labels at all.
        """
        sample_df, label_counts = _stratified_sample(docs, labels, settings)
        *by_fold, final_dictionaries = _train_dictionaries(sample_df, settings)
        compute_differences = partial(_out_of_fold_differences, by_fold=by_fold)
        out_of_fold = map_batches(
            sample_df, compute_differences, "label int, lot long, difference double"
        ).toArrow()
        out_of_fold = out_of_fold.sort_by(
            [("label", "ascending"), ("lot", "ascending")]
        )
        return cls(
            final_dictionaries,
            *fit_platt_scaling(
                out_of_fold["difference"].to_numpy(),
                out_of_fold["label"].to_numpy(),
                label_counts,
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model so that later batches can be scored consistently and without labels."""
        params = {
            "slope": self.slope,
            "intercept": self.intercept,
            "settings": asdict(self.dictionaries.settings),
        }
        arrays = [
            np.frombuffer(content, np.uint8)
            for content in (self.dictionaries.bad, self.dictionaries.good)
        ]
        ModelArtifact("quality", params, arrays).write(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by :meth:`save`."""
        _, params, (bad, good), _ = ModelArtifact.read(spark, path, "quality")
        dictionaries = CompressionDictionaries(
            bad.tobytes(), good.tobytes(), QualitySettings(**params["settings"])
        )
        return cls(dictionaries, params["slope"], params["intercept"])

    def score(self, difference: Column) -> Column:
        """Return the probability that a text with this difference has label 1."""
        return 1 / (1 + F.exp(-self.slope * difference - self.intercept))


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return each row's ``difference``, ``score`` (0 to 1) and ``predicted`` label (1 if ``score >= min_score``).

    The score depends only on the text, which is never truncated. The difference is 0 for null or empty text, and for
    text that both dictionaries compress equally well. Duplicate rows and rows with a null id are all scored. No
    shuffle is required.
    """
    differences_df = select_id_and_text(docs).select(
        "doc_id", _compression_difference(docs, model).alias("difference")
    )
    scored_df = differences_df.withColumn("score", model.score(F.col("difference")))
    return scored_df.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`score_quality` predicts to be good, keeping all columns."""
    return docs.filter(model.score(_compression_difference(docs, model)) >= min_score)


def score_calibration_bins(
    scores: DataFrame, labels: DataFrame, bands: int = 20
) -> DataFrame:
    """Aggregate :func:`score_quality` output into equal-width score bins to check calibration and choose a threshold.

    Each bin starts at ``min_score`` and has ``n_docs`` rows, of which ``n_labelled`` are labelled. For a calibrated
    model, the ``mean_score`` of the labelled rows is close to their ``good_share``. Using ``min_score`` as the
    threshold retains ``kept_share`` of all rows, with the reported ``precision`` and ``recall`` for good rows. Pass
    held-out ``labels``.

    Duplicate rows are all counted, and an id with both labels counts as half good. Other labels and null ids in
    ``labels`` are ignored. Ratios with a zero denominator are null. Empty bins are omitted, so empty input returns no
    rows.
    """
    valid_labels = labels.filter(F.col("quality").isin(BAD, GOOD)).groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    valid_labels = valid_labels.agg(
        ((F.min("quality") + F.max("quality")) / 2).alias("good")
    )
    score_bin = F.least(F.floor(F.col("score") * bands), F.lit(bands - 1)).alias("band")
    doc_totals_df = scores.groupBy("doc_id", score_bin).agg(
        F.count("*").alias("n"), F.sum("score").alias("score")
    )
    by_bin = doc_totals_df.join(valid_labels, "doc_id", "left").groupBy("band")
    bin_totals_df = by_bin.agg(
        F.sum("n").alias("n_docs"),
        F.sum(F.when(F.isnotnull("good"), F.col("n")).otherwise(0)).alias("n_labelled"),
        F.sum(F.when(F.isnotnull("good"), F.col("score"))).alias("score"),
        F.sum(F.zeroifnull("good") * F.col("n")).alias("good"),
    )
    # Unpartitioned windows are safe here because there is only one row per bin.
    cumulative_window = Window.orderBy(F.desc("band"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bin_totals_df.select(
        (F.col("band") / bands).alias("min_score"),
        "n_docs",
        "n_labelled",
        F.try_divide("score", "n_labelled").alias("mean_score"),
        F.try_divide("good", "n_labelled").alias("good_share"),
        (
            F.sum("n_docs").over(cumulative_window) / F.sum("n_docs").over(total_window)
        ).alias("kept_share"),
        F.try_divide(
            F.sum("good").over(cumulative_window),
            F.sum("n_labelled").over(cumulative_window),
        ).alias("precision"),
        F.try_divide(
            F.sum("good").over(cumulative_window), F.sum("good").over(total_window)
        ).alias("recall"),
    )


def chunk_text(
    text: memoryview, size: int, at_most: int | None = None
) -> Iterator[memoryview]:
    """Split a text into the fewest equal chunks of up to ``size`` bytes. Yield all, or ``at_most`` evenly spaced."""
    num_chunks = -(-len(text) // size)
    num_sampled = min(num_chunks, at_most or num_chunks)
    for i in range(num_sampled):
        chunk_index = (2 * i + 1) * num_chunks // (2 * num_sampled)
        yield text[
            len(text)
            * chunk_index
            // num_chunks : len(text)
            * (chunk_index + 1)
            // num_chunks
        ]


def fit_platt_scaling(
    differences: np.ndarray, labels: np.ndarray, label_counts: Mapping[int, int]
) -> tuple[float, float]:
    """Return the maximum-likelihood slope and intercept, reweighting the sample to the population's ``label_counts``.

    Laplace smoothing keeps the targets strictly between 0 and 1, so the slope is finite even for separable classes.
    """
    sample_counts = np.bincount(labels, minlength=2)
    if not sample_counts.all():
        return 0.0, float(np.log((sample_counts[GOOD] + 1) / (sample_counts[BAD] + 1)))
    weights = (
        np.array([label_counts[BAD], label_counts[GOOD]])
        / sample_counts
        / sum(label_counts.values())
    )[labels]
    targets = np.array(
        [1 / (sample_counts[BAD] + 2), 1 - 1 / (sample_counts[GOOD] + 2)]
    )[labels]
    features, coefs = np.column_stack([differences, np.ones(len(labels))]), np.zeros(2)

    def log_loss(candidate: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ candidate) - targets * (features @ candidate)
        )

    # Newton's method with backtracking line search: halve the step until the loss decreases.
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        hessian = (features.T * (weights * probs * (1 - probs))) @ features
        step = np.linalg.lstsq(
            hessian, features.T @ (weights * (targets - probs)), rcond=None
        )[0]
        candidates = (coefs + step / 2**halvings for halvings in range(30))
        next_coefs = next(
            (
                candidate
                for candidate in candidates
                if log_loss(candidate) < log_loss(coefs)
            ),
            None,
        )
        if next_coefs is None:
            break
        coefs = next_coefs
    return float(coefs[0]), float(coefs[1])


def _compression_difference(docs: DataFrame, model: QualityModel) -> Column:
    ship_code(docs.sparkSession)

    @F.arrow_udf("double")
    def difference(texts: pa.Array) -> pa.Array:
        return pa.array(model.dictionaries.differences(texts))

    return difference(F.coalesce(F.col("text").cast("string"), F.lit("")))


def _stratified_sample(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings
) -> tuple[DataFrame, dict[int, int]]:
    """Return the texts with the smallest hashes (``lot``) per label, and the total number of distinct texts per label.

    Only ids and hashes are shuffled. The sampled ids, at most twice ``texts_per_label``, are broadcast to fetch texts.
    """
    texts_df = select_id_and_text(docs).withColumn(
        "lot", F.shiftrightunsigned(F.xxhash64("text"), 1)
    )
    valid_labels = labels.filter(F.col("quality").isin(BAD, GOOD))
    valid_labels = valid_labels.select(
        F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("label")
    ).distinct()
    labelled_df = (
        texts_df.select("doc_id", "lot").distinct().join(valid_labels, "doc_id")
    )
    labelled_df = stage(
        labelled_df.groupBy("label", "lot").agg(F.min("doc_id").alias("doc_id"))
    )
    label_counts = dict(labelled_df.groupBy("label").count().collect())

    def sample_label(label: int) -> DataFrame:
        # Hashes are uniform, so this prefilter keeps far more rows than needed, yet each task sends few to the merge.
        fraction = (2 * settings.texts_per_label + 200) / label_counts.get(label, 1)
        candidates_df = labelled_df.filter(
            (F.col("label") == label) & (F.col("lot") <= fraction * 2.0**63)
        )
        return candidates_df.orderBy("lot").limit(settings.texts_per_label)

    sampled_ids_df = F.broadcast(
        functools.reduce(DataFrame.union, map(sample_label, (BAD, GOOD)))
    )
    sample_df = texts_df.join(sampled_ids_df, ["doc_id", "lot"]).dropDuplicates(
        ["label", "lot"]
    )
    fold = (F.col("lot") % settings.folds).cast("int").alias("fold")
    return stage(sample_df.select("label", "lot", fold, "text")), label_counts


def _train_dictionaries(
    sample_df: DataFrame, settings: QualitySettings
) -> list[CompressionDictionaries]:
    """Train a dictionary pair per held-out fold, then one on the full sample. Each dictionary is a single task."""
    chunks_df = map_batches(
        sample_df,
        partial(_extract_training_chunks, settings=settings),
        "label int, fold int, piece binary",
    )
    training_df = chunks_df.withColumn(
        "without", F.explode(F.sequence(F.lit(0), F.lit(settings.folds)))
    )
    training_df = training_df.filter(F.col("without") != F.col("fold"))
    training_df = training_df.select(
        (2 * F.col("without") + F.col("label")).alias("use"),
        F.xxhash64("piece").alias("lot"),
        "piece",
    )
    content_by_id = dict(
        map_groups(
            training_df,
            "use",
            partial(_train_dictionary, settings=settings),
            "use int, content binary",
        ).collect()
    )
    contents = [
        bytes(content_by_id.get(dictionary_id, b""))
        for dictionary_id in range(2 * (settings.folds + 1))
    ]
    return [
        CompressionDictionaries(bad, good, settings)
        for bad, good in itertools.batched(contents, 2)
    ]


def _extract_training_chunks(batches: Batches, settings: QualitySettings) -> Batches:
    for batch in split_batches_by_size(batches, TEXT_BYTES_PER_BATCH):
        chunks_by_text = [
            list(chunk_text(text, settings.piece_bytes, settings.pieces_per_text))
            for text in _iter_text_buffers(batch["text"])
        ]
        chunk_metadata = batch.select(["label", "fold"]).take(
            np.repeat(np.arange(len(chunks_by_text)), list(map(len, chunks_by_text)))
        )
        yield chunk_metadata.append_column(
            "piece", pa.array(map(bytes, itertools.chain(*chunks_by_text)), pa.binary())
        )


def _train_dictionary(group: pa.Table, settings: QualitySettings) -> pa.Table:
    chunks = group.sort_by("lot")["piece"].to_pylist()
    try:
        dictionary = zstandard.train_dictionary(
            settings.dictionary_bytes,
            chunks,
            level=settings.level,
            **_DICTIONARY_TRAINING_PARAMS,
        )
        content = dictionary.as_bytes()
    except zstandard.ZstdError:
        # Too little data to train on, so fall back to using the raw text as the dictionary.
        content = b" ".join([b"", *chunks])[: settings.dictionary_bytes]
    return pa.table({"use": group["use"][:1], "content": [content]})


def _out_of_fold_differences(
    batches: Batches, by_fold: Sequence[CompressionDictionaries]
) -> Batches:
    for batch in batches:
        for fold, dictionaries in enumerate(by_fold):
            fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
            differences = pa.array(dictionaries.differences(fold_batch["text"]))
            yield fold_batch.select(["label", "lot"]).append_column(
                "difference", differences
            )


def _iter_text_buffers(texts: pa.Array) -> Iterator[memoryview]:
    data, offsets = get_bytes_and_offsets(texts)
    return (
        data.data[start:stop] for start, stop in itertools.pairwise(offsets.tolist())
    )
