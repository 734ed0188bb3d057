"""Store a corpus as Huffman-coded token ids, in files that support random access by block.

The folder contains ``code.json`` with the code length of every token id, which fully defines a canonical code, and
``tokens/<attempt>/<part>/<first token>.tok``. Only the attempt recorded in ``code.json`` is valid. Sorted by name, its
files contain the documents in ascending id order. The file format is little-endian::

    header       "WLHUFF01", then as int64: corpus offset of the first token, document count, tokens per block
    documents    int64 ids, int64 token counts, one-byte null flags (1 if the id is null)
    checkpoints  int64 bit offset of each block
    codes        uint32 words, packed most significant bit first
    trailer      uint32 CRC-32 of all preceding bytes
"""

from __future__ import annotations

import posixpath
import struct
import uuid
import zlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.arrays import (
    to_binary_array,
    flat,
    to_list_array,
    lengths_to_offsets,
    pack,
    split_batches_by_size,
    unpack,
)
from wearline.llm.huffman import CanonicalCode, limited_code_lengths
from wearline.llm.runtime import (
    Batches,
    select_id_and_text,
    map_batches,
    resolve_filesystem,
    shard_count,
    stage,
    total_bytes,
)
from wearline.llm.tokenizing import (
    TEXT_BYTES_PER_CALL,
    encoder_for,
    broadcast_tokenizer,
)
from wearline.sources.folders import (
    TempFolder,
    join_path,
    is_complete,
    mark_complete,
    qualify_path,
    read_json,
    write_json,
)

TEXT_BYTES_PER_PARTITION = 32 << 20
TOKENS_PER_BATCH = 1 << 20

_MAGIC = b"WLHUFF01"
_HEADER = struct.Struct("<8s3q")
_SEGMENTS_SCHEMA = (
    "part int, offset long, size long, doc_ids array<long>, lengths array<long>, ids binary, "
    "symbols array<long>, counts array<long>"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int = 0,
    max_code_bits: int = 18,
    block_tokens: int = 1024,
    text_per_file: int = 12 << 20,
) -> None:
    """Tokenize all documents and write their token ids to a new ``folder``, terminating each document with ``end_id``.

    The Huffman code is built from corpus-wide token counts; the driver collects one count per token id and per
    partition. A null or empty text produces only ``end_id``. A document is never split across files. Every row is
    written: null ids sort first, and rows with the same id are ordered by text. Each file is written to a temporary
    path and renamed when complete, so a retried task only adds the missing files. A failed or killed write can be
    retried on the same folder, but completed output is never overwritten.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    if is_complete(spark, folder):
        raise FileExistsError(f"{folder} already holds token files")
    num_partitions = shard_count(total_bytes(docs), TEXT_BYTES_PER_PARTITION)
    sort_cols = [F.col("doc_id"), F.col("text")]
    sorted_docs = docs.repartitionByRange(
        num_partitions, F.col("doc_id"), F.left("text", F.lit(32))
    ).sortWithinPartitions(*sort_cols)
    tokenize = partial(
        _tokenize,
        tokenizer=broadcast_tokenizer(spark, tokenizer_file),
        end_id=end_id,
        size=text_per_file,
    )
    segments = stage(map_batches(sorted_docs, tokenize, _SEGMENTS_SCHEMA))

    token_counts = _sum_by_index(
        segments.select(F.inline(F.arrays_zip("symbols", "counts"))),
        "symbols",
        "counts",
    )
    code = CanonicalCode(limited_code_lengths(token_counts, max_code_bits))
    part_starts = spark.sparkContext.broadcast(
        lengths_to_offsets(_sum_by_index(segments, "part", "size"))
    )
    attempt_dir = TempFolder(spark, "attempt", join_path(folder, "tokens"))
    attempt_uri = qualify_path(spark, attempt_dir.path)
    attempt_name = posixpath.basename(attempt_dir.path)
    write_segments = partial(
        _write_files,
        folder=attempt_uri,
        code=code,
        block_tokens=block_tokens,
        part_starts=part_starts,
    )
    try:
        bytes_written = (
            map_batches(segments.drop("counts"), write_segments, "bytes long")
            .agg(F.sum("bytes"))
            .first()[0]
        )
    except BaseException:
        attempt_dir.remove()
        raise
    metadata = {
        "attempt": attempt_name,
        "end_id": end_id,
        "tokens": int(token_counts.sum()),
        "bytes": bytes_written or 0,
    }
    write_json(
        spark,
        join_path(folder, "code.json"),
        {**metadata, "code_lengths": code.lengths.tobytes().hex()},
    )
    mark_complete(spark, folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a folder of token files into one row per document.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds its ``n_tokens`` token ids as
    little-endian unsigned 32-bit integers. An incomplete folder or a corrupt file raises an error.
    """
    schema = "doc_id long, start long, n_tokens long, ids binary"
    code = read_huffman_code(spark, folder)
    if not code.lengths.any():
        return spark.createDataFrame([], schema)
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.tok"
    )
    attempt_path = join_path(
        folder,
        "tokens",
        read_json(spark, join_path(folder, "code.json")).get("attempt", ""),
    )
    return map_batches(
        reader.load(attempt_path).select("content"), partial(_decode, code=code), schema
    )


def read_huffman_code(spark: SparkSession, folder: str) -> CanonicalCode:
    """Load the Huffman code shared by all token files in ``folder``."""
    if not is_complete(spark, folder):
        raise FileNotFoundError(f"{folder} holds no complete set of token files")
    lengths = bytes.fromhex(
        read_json(spark, join_path(folder, "code.json"))["code_lengths"]
    )
    return CanonicalCode(np.frombuffer(lengths, np.uint8))


@dataclass(frozen=True)
class TokenFile:
    """In-memory representation of one token file."""

    first_token: int
    block_tokens: int
    doc_ids: pa.Array
    lengths: np.ndarray
    checkpoints: np.ndarray
    words: np.ndarray

    @classmethod
    def from_bytes(cls, content: bytes) -> TokenFile:
        """Validate the magic number and checksum, then deserialize the file."""
        body = memoryview(content)[:-4]
        if body[: len(_MAGIC)] != _MAGIC or zlib.crc32(body) != int.from_bytes(
            content[-4:], "little"
        ):
            raise ValueError("Not a token file, or a damaged one")
        _, first_token, num_docs, block_tokens = _HEADER.unpack_from(body)
        doc_ids, lengths = np.frombuffer(
            body, "<i8", 2 * num_docs, _HEADER.size
        ).reshape(2, -1)
        is_null = np.frombuffer(body, bool, num_docs, _HEADER.size + 16 * num_docs)
        payload = body[_HEADER.size + 17 * num_docs :]
        checkpoints = np.frombuffer(payload, "<i8", -(-lengths.sum() // block_tokens))
        words = np.frombuffer(payload, "<u4", offset=checkpoints.nbytes)
        return cls(
            first_token,
            block_tokens,
            pa.array(doc_ids, mask=is_null),
            lengths,
            checkpoints,
            words,
        )

    def to_bytes(self) -> bytes:
        """Serialize to the file format described in the module docstring."""
        sections = [
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.lengths.astype("<i8"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            self.checkpoints.astype("<i8"),
            self.words.astype("<u4"),
        ]
        header = _HEADER.pack(
            _MAGIC, self.first_token, len(self.lengths), self.block_tokens
        )
        body = b"".join([header, *(section.tobytes() for section in sections)])
        return body + zlib.crc32(body).to_bytes(4, "little")

    def tokens(self, code: CanonicalCode, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)`` of this file, decoding only the blocks that contain them."""
        first_block, block_offset = divmod(start, self.block_tokens)
        checkpoints = self.checkpoints[first_block : -(-stop // self.block_tokens)]
        return code.decode(self.words, checkpoints, self.block_tokens)[
            block_offset : block_offset + stop - start
        ]


def _sum_by_index(df: DataFrame, index_col: str, value_col: str) -> np.ndarray:
    """Sum ``value_col`` into a dense array indexed by ``index_col``, which must hold small non-negative integers."""
    sums = df.groupBy(index_col).agg(F.sum(value_col).alias("total")).toArrow()
    indices = sums[index_col].to_numpy()
    totals = np.zeros(indices.max(initial=-1) + 1, np.int64)
    totals[indices] = sums["total"].to_numpy()
    return totals


def _tokenize(
    batches: Batches, tokenizer: Broadcast[str], end_id: int, size: int
) -> Batches:
    """Tokenize documents into one row per output file, with its offset in the partition and its token counts."""
    encoder, offset = encoder_for(tokenizer.value), 0
    for segment in split_batches_by_size(batches, size):
        encoded = (
            encoder.encode(batch["text"], end_id)
            for batch in split_batches_by_size([segment], TEXT_BYTES_PER_CALL)
        )
        ids, lengths = map(np.concatenate, zip(*encoded))
        counts = np.bincount(ids)
        symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        # Stage frequency ranks instead of token ids to save space until the Huffman code is built.
        ranks = np.zeros(len(counts), np.min_scalar_type(len(symbols)))
        ranks[symbols] = np.arange(len(symbols))
        yield pa.record_batch(
            {
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "offset": [offset],
                "size": [len(ids)],
                "doc_ids": to_list_array(segment["doc_id"]),
                "lengths": to_list_array(lengths),
                "ids": [pack(ranks[ids])],
                "symbols": to_list_array(symbols),
                "counts": to_list_array(counts[symbols]),
            }
        )
        offset += len(ids)


def _write_files(
    batches: Batches,
    folder: str,
    code: CanonicalCode,
    block_tokens: int,
    part_starts: Broadcast[np.ndarray],
) -> Batches:
    fs, root = resolve_filesystem(folder)
    for batch in batches:
        for segment in (batch.slice(row, 1) for row in range(len(batch))):
            partition_id = segment["part"][0].as_py()
            symbols = flat(segment["symbols"]).astype(np.uint32)
            ids = symbols[
                unpack(segment["ids"][0].as_py(), np.min_scalar_type(len(symbols)))
            ]
            first_token = (
                int(part_starts.value[partition_id]) + segment["offset"][0].as_py()
            )
            words, checkpoints = code.encode(ids, block_tokens)
            doc_ids = segment["doc_ids"].flatten()
            lengths = flat(segment["lengths"])
            content = TokenFile(
                first_token, block_tokens, doc_ids, lengths, checkpoints, words
            ).to_bytes()
            path = join_path(root, f"{partition_id:08d}", f"{first_token:020d}.tok")
            if not fs.get_file_info(path).is_file:
                fs.create_dir(posixpath.dirname(path))
                with fs.open_output_stream(
                    temp_path := f"{path}.{uuid.uuid4().hex}"
                ) as stream:
                    stream.write(content)
                fs.move(temp_path, path)
            yield pa.record_batch({"bytes": [len(content)]})


def _decode(batches: Batches, code: CanonicalCode) -> Batches:
    for batch in batches:
        for content in batch["content"]:
            token_file = TokenFile.from_bytes(content.as_py())
            offsets = lengths_to_offsets(token_file.lengths)
            ids = to_binary_array(
                token_file.tokens(code, 0, offsets[-1]).astype("<u4", copy=False),
                offsets,
            ).cast(pa.binary())
            starts = token_file.first_token + offsets[:-1]
            decoded_batch = pa.record_batch(
                {
                    "doc_id": token_file.doc_ids,
                    "start": starts,
                    "n_tokens": token_file.lengths,
                    "ids": ids,
                }
            )
            yield from split_batches_by_size(
                [decoded_batch], 4 * TOKENS_PER_BATCH, "ids"
            )
