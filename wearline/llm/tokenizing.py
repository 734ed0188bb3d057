"""Text tokenization with the ``tokenizers`` library.

Byte-level BPE never merges across word boundaries, and most words in a corpus are repeats. Each worker therefore
encodes a distinct word once and builds token sequences from its cache, which is several times faster than encoding
full texts. If the two methods give different ids on a set of probe texts, the encoder falls back to full texts.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wearline.llm.arrays import lengths_to_offsets
from wearline.llm.words import WordCache
from wearline.sources.folders import read_bytes

# Bytes of text encoded per call; this limits the size of a worker's temporary arrays.
TEXT_BYTES_PER_CALL = 4 << 20

_LETTERS = "".join(letter for letter in map(chr, range(0x100)) if letter.isalpha())
_PLAIN_WORD_PATTERN = re.compile(f" ?[{_LETTERS}]+")
_PROBE_TEXT = f"It's 12 o'clock,  isn't it?\n\n  Straße été. \t x   y é 漢字 a.b,c... {_LETTERS} end. \n"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer's JSON so executors need no access to the file. A path without a scheme is local."""
    uri = path if "://" in path else f"file://{os.path.abspath(path)}"
    return spark.sparkContext.broadcast(read_bytes(spark, uri).decode())


@functools.lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return this worker's encoder for a tokenizer's JSON. Its word cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)


class TextEncoder:
    """Batch encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._alphabet = {ord(letter): self._spelling(letter) for letter in _LETTERS}
        self._alphabet[ord(" ")] = self._spelling(" a").removesuffix(
            self._spelling("a")
        )
        self._memo = WordCache(
            self._encode_words,
            np.uint32,
            unsafe=b"".join(text.encode()[:1] for text in added_tokens),
        )
        probe_texts = pa.array(
            [_PROBE_TEXT, "", *(f"a  {text}b {text} c" for text in added_tokens)]
        )
        self.by_word = all(
            map(
                np.array_equal, self._memo(probe_texts), self._encode_texts(probe_texts)
            )
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` appended to each text, and the token count per text."""
        ids, offsets = self._memo(texts) if self.by_word else self._encode_texts(texts)
        return np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1

    def _spelling(self, text: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to ``text``."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = (
            text.decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        ids, lengths = _flatten([self._encode_one(text) for text in strings])
        return ids, lengths_to_offsets(lengths)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word. Words of only Latin letters need no pre-tokenization and go directly to the model."""
        tokenize = self._tokenizer.model.tokenize
        is_plain = _PLAIN_WORD_PATTERN.fullmatch
        alphabet = self._alphabet
        return _flatten(
            [
                (
                    [token.id for token in tokenize(word.translate(alphabet))]
                    if is_plain(word)
                    else self._encode_one(word)
                )
                for word in words
            ]
        )

    def _encode_one(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _flatten(encoded: Sequence[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(itertools.chain.from_iterable(encoded), np.uint32), np.fromiter(
        map(len, encoded), np.int64
    )
