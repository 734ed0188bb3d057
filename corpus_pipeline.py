"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the documents kept by the previous stage, and the input table directory. All stages except
the last return documents with their original columns, regardless of column names. Every stage processes full texts of
any length and returns empty output for empty input. Each result is persisted as Parquet before the next stage reads
it, so a completed stage is not recomputed after an executor or application failure.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.decontamination import drop_contaminated
from wearline.llm.language_id import (
    LanguageModel,
    has_letter,
    filter_by_language_confidence,
)
from wearline.llm.near_duplicates import drop_near_duplicates
from wearline.llm.packing import assemble_sequences
from wearline.llm.queries import (
    PACKING_TOKENIZER,
    packed_pieces,
    read_corpus_table,
    secrets_by_source,
)
from wearline.llm.runtime import store
from wearline.llm.secret_scan import redact_secrets
from wearline.llm.tokenizing import tokenizer_path
from wearline.sources.folders import (
    join_path,
    is_complete,
    mark_complete,
    resolve_output_folder,
    read_json,
    write_json,
)
from wearline.sources.readers import get_table_fingerprint
from wearline.sources.release import replacing

log = logging.getLogger(__name__)

# Stored in each stage's output directory; records the inputs that the output was built from.
STAGE_MANIFEST_FILE = "_stage.json"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the corpus labels and drop texts that are null, have no letters or have low confidence.

    Unlabeled documents can still be kept, and duplicate rows get the same result. A tie between two languages counts as
    low confidence. If no document is labeled, all texts that contain a letter are kept and a warning is logged.
    """
    model = LanguageModel.fit(docs)
    if not model.families:
        log.warning(
            "No language can be learnt from the documents of %s, so none is dropped for its language",
            sf_dir,
        )
        return docs.filter(has_letter(F.col("text")))
    return filter_by_language_confidence(docs, model)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each cluster of exact and near duplicates.

    Rows with a null id are dropped, and one arbitrary row is kept when several share an id. Null and empty texts are
    never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, either verbatim or with substituted values.

    Null and empty texts never match. Rows that share an id are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each text, merging overlapping matches. All rows are kept, including duplicates.

    Null and empty texts are unchanged. The ``n_chars`` column is recomputed if present.
    """
    redacted_df = redact_secrets(docs, secrets_by_source(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into training sequences. Return one row per piece, with its token ``ids``.

    A null or empty text yields only the end-of-text token, and a long text spans multiple sequences.
    """
    return packed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the output of the final stage.

    Writes one table per stage to the output directory (``secret_scan`` is the cleaned corpus), plus a ``sequences``
    table with the token ids of one training sequence per row. Rerunning with the same directory skips completed stages
    unless their inputs have changed.
    """
    output_root = resolve_output_folder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir)
    version = None
    stage_inputs = {
        "language_id": get_table_fingerprint(spark, sf_dir, "documents"),
        "decontamination": get_table_fingerprint(spark, sf_dir, "benchmark"),
        "packing": tokenizer_path(PACKING_TOKENIZER),
    }
    for name, stage_fn in STAGES:
        sources = {"predecessor": version, "input": stage_inputs.get(name)}
        docs, version = _load_or_build_table(
            spark,
            join_path(output_root, name),
            sources,
            partial(stage_fn, spark, docs, sf_dir),
        )
    _load_or_build_table(
        spark,
        join_path(output_root, "sequences"),
        {"predecessor": version},
        partial(assemble_sequences, docs),
    )
    return docs


def _load_or_build_table(
    spark: SparkSession,
    path: str,
    sources: dict[str, Any],
    build: Callable[[], DataFrame],
) -> tuple[DataFrame, str]:
    """Return the table at ``path`` and its version, building it first if it is missing, incomplete or stale."""
    if (
        not is_complete(spark, path)
        or read_json(spark, join_path(path, STAGE_MANIFEST_FILE))["built_on"] != sources
    ):
        with replacing(spark, path) as write_path:
            store(build(), write_path)
            write_json(
                spark,
                join_path(write_path, STAGE_MANIFEST_FILE),
                {"version": uuid.uuid4().hex, "built_on": sources},
            )
            mark_complete(spark, write_path)
    return (
        spark.read.parquet(path),
        read_json(spark, join_path(path, STAGE_MANIFEST_FILE))["version"],
    )
