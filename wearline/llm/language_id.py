"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-vs-one linear SVMs. Each pair of languages in a family has its own classifier, so all of its
weights can go to the few features that separate them. A text is represented by the square roots of the relative
frequencies of its hashed byte n-grams, which gives a unit vector regardless of text length.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.llm.arrays import (
    flat,
    to_list_array,
    split_batches_by_size,
    get_bytes_and_offsets,
)
from wearline.llm.model_files import ModelArtifact
from wearline.llm.runtime import select_id_and_text, map_groups, ship_code, stage

UNDETERMINED = "und"
FEATURE_BITS = 14
MAX_NGRAM_LENGTH = 4
MIN_COMMON_FEATURE_SHARE = 0.5
TEXT_BYTES_PER_BATCH = 1 << 18

# Augment each training text with excerpts of these word counts so that short texts are also classified well.
EXCERPT_WORDS = (2, 5, 15)

# Digits and punctuation carry little language signal, so map them to spaces.
_LETTER_BYTES = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)],
    np.uint8,
)

LanguageFamily = tuple[str, ...]
SparseFeatures = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Language families and their pairwise classifier weights, one row per pair in ``combinations`` order."""

    families: Sequence[LanguageFamily]
    between_families: np.ndarray
    within_families: Sequence[np.ndarray]
    usual_features: Mapping[str, np.ndarray]

    @classmethod
    def fit(
        cls,
        labeled_df: DataFrame,
        *,
        families: Mapping[str, str] | None = None,
        texts_per_language: int = 1000,
        max_languages: int = 500,
        max_model_bytes: int = 128 << 20,
        cost: float = 4.0,
        epochs: int = 6,
    ) -> LanguageModel:
        """Train on the ``text`` and ``lang`` columns, skipping rows where either is null or the text has no letters.

        Up to ``texts_per_language`` distinct texts are sampled per language by hash. Each class of a pairwise
        classifier gets about that many, so the size of a training task is independent of the corpus size.

        ``families`` maps each language to its family; an unmapped language forms its own family. If omitted, families
        are inferred by clustering the languages' n-gram profiles.

        The model is broadcast to every task, so ``ValueError`` is raised if there are more than ``max_languages``
        labels or the classifier weights would exceed ``max_model_bytes``.
        """
        sample_df = _sample_per_language(labeled_df, texts_per_language, max_languages)
        profiles = (
            map_groups(
                sample_df,
                "lang",
                _build_language_profile,
                "lang string, profile array<double>",
            )
            .toArrow()
            .sort_by("lang")
        )
        languages = profiles["lang"].to_pylist()
        profiles = flat(profiles["profile"]).reshape(len(languages), 1 << FEATURE_BITS)
        if families is None:
            groups = _cluster_languages(languages, profiles)
        else:
            family_keys = {
                lang: (lang in families, families.get(lang, lang)) for lang in languages
            }
            groups = sorted(
                {
                    tuple(x for x in languages if family_keys[x] == family_keys[lang])
                    for lang in languages
                }
            )

        class_sets = [groups, *([(lang,) for lang in family] for family in groups)]
        pair_sets = [list(itertools.combinations(classes, 2)) for classes in class_sets]
        if (size := sum(map(len, pair_sets)) * 4 << FEATURE_BITS) > max_model_bytes:
            raise ValueError(
                f"The duels would take {size} bytes; name families of even size, or raise max_model_bytes"
            )
        weights = _fit_pairwise_classifiers(
            sample_df,
            list(itertools.chain(*pair_sets)),
            texts_per_language,
            cost,
            epochs,
        )
        between, *within = np.split(
            weights, np.cumsum([len(pairs) for pairs in pair_sets])[:-1]
        )
        return cls(
            groups,
            between,
            within,
            dict(zip(languages, map(_common_feature_mask, profiles))),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model so that it can be applied to unlabeled corpora."""
        metadata = {"families": self.families, "languages": list(self.usual_features)}
        arrays = [
            np.array(list(self.usual_features.values())),
            self.between_families,
            *self.within_families,
        ]
        ModelArtifact("languages", metadata, arrays).write(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by :meth:`save`."""
        _, metadata, (masks, between, *within), _ = ModelArtifact.read(
            spark, path, "languages"
        )
        return cls(
            list(map(tuple, metadata["families"])),
            between,
            within,
            dict(zip(metadata["languages"], masks)),
        )

    def classify(self, vector: SparseFeatures) -> tuple[str, float]:
        """Return the predicted language of one text and the product of both stages' confidences.

        Voting always selects a language, so confidence is reduced if too few of the text's features are common in it.
        """
        if not len(vector[0]) or not self.families:
            return UNDETERMINED, 0.0
        family_idx, family_confidence = _vote_one_vs_one(
            self.between_families, len(self.families), vector
        )
        lang_idx, confidence = _vote_one_vs_one(
            self.within_families[family_idx], len(self.families[family_idx]), vector
        )
        lang = self.families[family_idx][lang_idx]
        common = vector[1] * self.usual_features[lang].take(vector[0])
        return lang, family_confidence * confidence * min(
            1.0, float(common @ common) / MIN_COMMON_FEATURE_SHARE
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``lang_pred`` and a confidence ``score`` from 0 to 1 for each row, based only on its full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty. Ties go to
    the language that sorts first. Duplicate rows and rows with a null id each get a result.
    """
    docs = select_id_and_text(docs)
    return docs.select(
        "doc_id", _predict_language(docs, model).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_language_confidence(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep rows whose language is identified with a score of at least ``min_score``, preserving all columns."""
    score = _predict_language(docs, model)["score"]
    return docs.filter(score >= min_score if min_score > 0 else score > 0)


def vectorize_texts(texts: pa.Array) -> Iterator[SparseFeatures]:
    """Yield each text's sparse feature vector as ``(indices, values)``."""
    for batch in split_batches_by_size(
        pa.table({"text": texts}).to_batches(), TEXT_BYTES_PER_BATCH
    ):
        data, offsets = get_bytes_and_offsets(pc.utf8_lower(batch["text"]))
        # Pad each text with spaces so that no n-gram spans two texts.
        padding = MAX_NGRAM_LENGTH - 1
        data = np.insert(_LETTER_BYTES.take(data), np.repeat(offsets, padding), 0x20)
        offsets = offsets + padding * np.arange(len(offsets))
        ngrams = np.ndarray(len(data) - padding, "<u4", data, strides=1).copy()
        informative = np.flatnonzero(ngrams & 0xFFFF != 0x2020)
        ngrams = ngrams[informative]
        offsets = np.searchsorted(informative, offsets)
        features = np.empty((len(ngrams), padding), np.uint16)
        for column, size in enumerate(range(2, MAX_NGRAM_LENGTH + 1)):
            hashed = (
                (ngrams & np.uint32(256**size - 1)) + np.uint32(size << 29)
            ) * np.uint32(0x9E3779B1)
            features[:, column] = hashed >> np.uint32(32 - FEATURE_BITS)
        for start, stop in itertools.pairwise(offsets.tolist()):
            counts = np.bincount(features[start:stop].ravel())
            indices = np.flatnonzero(counts > 0)
            yield indices, np.sqrt(
                counts[indices].astype(np.float32) / max(1, padding * (stop - start))
            )


def fit_linear_svm(
    vectors: Sequence[SparseFeatures], labels: np.ndarray, cost: float, epochs: int
) -> np.ndarray:
    """Minimize the squared hinge loss by dual coordinate descent (Hsieh et al., 2008), with balanced class weights."""
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = [0.0] * len(labels)
    class_fractions = np.where(labels > 0, np.mean(labels > 0), np.mean(labels < 0))
    ridge_terms = (class_fractions / cost).tolist()
    labels = labels.tolist()
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for row in rng.permutation(len(labels)).tolist():
            indices, values = vectors[row]
            active_weights = weights.take(indices)
            gradient = (
                labels[row] * float(active_weights @ values)
                - 1
                + ridge_terms[row] * duals[row]
            )
            if step := max(-gradient / (1 + ridge_terms[row]), -duals[row]):
                duals[row] += step
                weights.put(indices, active_weights + step * labels[row] * values)
    return weights


def has_letter(text: Column) -> Column:
    """Return whether the text contains a Unicode letter, which is required to identify its language."""
    return text.rlike(r"\p{L}")


def _sample_per_language(
    labeled_df: DataFrame, size: int, max_languages: int
) -> DataFrame:
    """Sample and rank up to ``size`` texts per language, pre-filtering by hash threshold to reduce the shuffle."""
    text = F.make_valid_utf8(F.col("text").cast("string"))
    df = labeled_df.select(F.col("lang").cast("string"), text.alias("text"))
    df = df.filter(F.col("lang").isNotNull() & has_letter(F.col("text")))
    df = df.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    rates_df = stage(
        df.groupBy("lang").agg(
            (1.5 * (size + 20) / F.approx_count_distinct("draw")).alias("quota")
        )
    )
    if rates_df.count() > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} different values; raise max_languages if they are real"
        )
    sample_df = (
        df.join(F.broadcast(rates_df), "lang")
        .filter(F.col("draw") <= F.col("quota"))
        .drop("quota")
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    return stage(
        sample_df.select("lang", rank.alias("rank"), "text").filter(
            F.col("rank") <= size
        )
    )


def _build_language_profile(texts: pa.Table) -> pa.Table:
    total = np.zeros(1 << FEATURE_BITS)
    for indices, values in vectorize_texts(texts.sort_by("rank")["text"]):
        total[indices] += values**2
    return pa.table(
        {
            "lang": texts["lang"][:1],
            "profile": to_list_array(np.sqrt(total / total.sum())),
        }
    )


def _cluster_languages(
    languages: Sequence[str], profiles: np.ndarray
) -> list[LanguageFamily]:
    """Group languages by average-linkage agglomerative clustering, cutting at the largest drop in similarity."""
    similarity = profiles @ profiles.T
    clusterings = [[(i,) for i in range(len(languages))]]
    merge_scores = []
    while len(clusters := clusterings[-1]) > 1:
        score, left, right = max(
            (similarity[np.ix_(*pair)].mean(), *pair)
            for pair in itertools.combinations(clusters, 2)
        )
        clusterings.append(
            sorted({*clusters, tuple(sorted(left + right))} - {left, right})
        )
        merge_scores.append(score)
    num_merges = 1 + np.argmin(np.diff(merge_scores)) if len(merge_scores) > 1 else 0
    return [tuple(languages[i] for i in cluster) for cluster in clusterings[num_merges]]


def _common_feature_mask(profile: np.ndarray) -> np.ndarray:
    """Return a mask of the most frequent features, which together cover 90% of a language's n-gram occurrences."""
    descending = np.sort(profile)[::-1]
    return profile >= descending[np.searchsorted(np.cumsum(descending**2), 0.9)]


def _fit_pairwise_classifiers(
    sample_df: DataFrame,
    pairs: Sequence[tuple[LanguageFamily, LanguageFamily]],
    texts_per_class: int,
    cost: float,
    epochs: int,
) -> np.ndarray:
    """Train each pairwise classifier in its own task. A positive margin predicts the first class of the pair."""
    if not pairs:
        return np.zeros((0, 1 << FEATURE_BITS), np.float32)
    assignments = [
        {
            "duel": pair_id,
            "lang": lang,
            "sign": label,
            "last_rank": math.ceil(texts_per_class / len(class_langs)),
        }
        for pair_id, pair in enumerate(pairs)
        for class_langs, label in zip(pair, (1, -1))
        for lang in class_langs
    ]
    assignments = sample_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(assignments)
    )
    train_df = sample_df.join(assignments, "lang").filter(
        F.col("rank") <= F.col("last_rank")
    )
    fit_fn = partial(_fit_pairwise_classifier, cost=cost, epochs=epochs)
    weights_df = map_groups(
        train_df.repartition(4 * len(pairs), "duel"),
        "duel",
        fit_fn,
        "duel long, weights array<float>",
    )
    return flat(weights_df.toArrow().sort_by("duel")["weights"]).reshape(len(pairs), -1)


def _fit_pairwise_classifier(examples: pa.Table, cost: float, epochs: int) -> pa.Table:
    examples = examples.sort_by([("lang", "ascending"), ("rank", "ascending")])
    rng, excerpts = np.random.default_rng(0), []
    for text in examples["text"]:
        words = text.as_py().split()
        for size in EXCERPT_WORDS:
            start = rng.integers(max(1, len(words) - size + 1))
            excerpts.append(" ".join(words[start : start + size]))
    vectors = itertools.chain(
        vectorize_texts(examples["text"]), vectorize_texts(pa.array(excerpts))
    )
    vectors = [(indices.astype(np.uint16), values) for indices, values in vectors]
    labels = examples["sign"].to_numpy()
    weights = fit_linear_svm(
        vectors,
        np.concatenate([labels, np.repeat(labels, len(EXCERPT_WORDS))]),
        cost,
        epochs,
    )
    return pa.table({"duel": examples["duel"][:1], "weights": to_list_array(weights)})


def _vote_one_vs_one(
    weights: np.ndarray, num_classes: int, vector: SparseFeatures
) -> tuple[int, float]:
    """Return the class with the most votes and its confidence.

    Ties go to the class with the highest minimum pairwise margin. Confidence is a sigmoid of that margin.
    """
    votes = [0] * num_classes
    min_margins = [math.inf] * num_classes
    margins = weights.take(vector[0], axis=1) @ vector[1]
    for (i, j), margin in zip(
        itertools.combinations(range(num_classes), 2), margins.tolist()
    ):
        votes[i if margin >= 0 else j] += 1
        min_margins[i], min_margins[j] = min(min_margins[i], margin), min(
            min_margins[j], -margin
        )
    best_class = max(
        range(num_classes),
        key=lambda class_idx: (votes[class_idx], min_margins[class_idx]),
    )
    return best_class, (1 + math.tanh(2 * min_margins[best_class])) / 2


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    ship_code(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        predictions = list(map(broadcast_model.value.classify, vectorize_texts(texts)))
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    text = F.make_valid_utf8(F.col("text").cast("string"))
    return classify(F.when(has_letter(text), text).otherwise(""))
