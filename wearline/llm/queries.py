"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``embeddings`` (``vec_id``, ``embedding``,
``label``), ``benchmark`` (``item_id``, ``text``) and ``labels`` (``doc_id``, ``quality``, ``toxic``). When an operator
outputs texts, ids or spans, its query reports their counts and checksums.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.decontamination import (
    find_benchmark_matches,
    contamination_by_document,
)
from wearline.llm.embedding_duplicates import embedding_duplicate_classes
from wearline.llm.filter_audit import audit_filter_orders
from wearline.llm.language_id import LanguageModel, identify_languages
from wearline.llm.language_model import score_documents
from wearline.llm.licenses import scan_licenses
from wearline.llm.near_duplicates import near_duplicate_classes
from wearline.llm.packing import pack_documents
from wearline.llm.quality import QualityModel, score_quality
from wearline.llm.repeated_spans import remove_repeated_spans
from wearline.llm.runtime import salted_join
from wearline.llm.secret_scan import EXAMPLE, LIVE, find_secrets, secrets_by_document
from wearline.llm.token_files import read_token_files, write_token_files
from wearline.llm.tokenizing import tokenizer_path
from wearline.llm.vector_codes import quantize_vectors
from wearline.sources.folders import join_path, resolve_output_folder

PACKING_TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, comma-separated, and their highest containment score."""
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_licenses"),
        F.array_join("licenses.license", ",").alias("licenses"),
        F.coalesce(F.array_max("licenses.containment"), F.lit(0.0)).alias(
            "containment"
        ),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps the document."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on six sevenths of the corpus."""
    scores_df = score_documents(read_corpus_table(spark, data_dir), ~_in_fold(2, of=7))
    metric_cols = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    ]
    return scores_df.select(
        "doc_id", (~F.col("trained_on")).alias("held_out"), *metric_cols
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate edges within its label, its connected component, and whether it is kept."""
    return embedding_duplicate_classes(read_corpus_table(spark, data_dir, "embeddings"))


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the tokenized corpus to ``token_files`` in the output directory and summarize the files' contents."""
    token_files_dir = join_path(resolve_output_folder(spark, output_dir), "token_files")
    tokenizer_file = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, data_dir), token_files_dir, tokenizer_file, end_id=0
    )
    return read_token_files(spark, token_files_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of at least 100 bytes; return each document's removal counts and a checksum of the rest."""
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the corpus from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(1, of=3)
    predictions_df = identify_languages(docs, LanguageModel.fit(docs.filter(~held_out)))
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secrets in each document as ``kind:start:end``, with counts by base kind and by verdict.

    For base kinds the span covers the full match, so an assignment's span starts at the variable name.
    """

    def expand_base_span(span: Column) -> Column:
        full_match = span.withField("start", span["match_start"]).withField(
            "end", span["match_end"]
        )
        return F.when(span["base"], full_match).otherwise(span)

    def count_spans(field: str, value: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    docs = read_corpus_table(spark, data_dir)
    secrets_df = secrets_by_document(docs, secrets_by_source(docs))
    return secrets_df.withColumn(
        "spans", F.sort_array(F.transform("spans", expand_base_span))
    ).select(
        "doc_id",
        *(count_spans("kind", kind) for kind in ("assign", "access", "hex")),
        F.sha2(format_spans(F.filter("spans", lambda span: span["base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        *(count_spans("verdict", verdict) for verdict in (LIVE, EXAMPLE)),
    )


def secrets_by_source(docs: DataFrame) -> DataFrame:
    """Scan for secrets, using ``source`` as the repository and its prefix before the first slash as the owner."""
    return find_secrets(
        docs, owner=F.substring_index("source", "/", 1), repository=F.col("source")
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in packed training sequences of up to 4,096 tokens."""
    return packed_pieces(read_corpus_table(spark, data_dir), tokenizer_dir).drop("ids")


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into sequences and return each chunk's position, token ``ids`` and their checksum."""
    chunks_df = pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), end_id=2
    )
    packing_cols = ["doc_tokens", "sequence_id", "offset", "tier", "step_group", "rank"]
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        *packing_cols,
        "ids",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, verbatim or with different numbers, names and units."""
    docs = read_corpus_table(spark, data_dir)
    report_df = contamination_by_document(
        docs,
        find_benchmark_matches(docs, read_corpus_table(spark, data_dir, "benchmark")),
    )
    return report_df.withColumn(
        "item_ids", F.array_join(F.col("item_ids").cast("array<string>"), ",")
    )


def filter_order_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, what each step removes for every permutation of the five filters."""
    return audit_filter_orders(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good text, holding out one fifth of the corpus from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(0, of=5)
    scores_df = score_quality(
        docs,
        QualityModel.fit(
            docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
        ),
    )
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "difference"
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's 8-byte code and quantization error, its label's total error, and a codebook digest."""
    result = quantize_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), keep=["label"]
    )
    digest = hashlib.sha256(
        ",".join(map(str, result.codebooks.ravel().tolist())).encode()
    ).hexdigest()
    # Wrap the join key in a struct to make the join null-safe.
    codes_df = result.codes.withColumn("label", F.struct("label"))
    label_totals_df = codes_df.groupBy("label").agg(
        F.sum("error").alias("label_error"), F.count("*").alias("size")
    )
    return salted_join(
        codes_df, label_totals_df.drop("size"), "label", "vec_id", label_totals_df
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def _in_fold(fold: int, *, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
