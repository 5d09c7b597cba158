"""Training sequences without padding and without foreign context.

A document of n tokens is cut into pieces whose lengths are the powers of two
in the binary form of n, with as many full-length pieces as fit. Each piece is
a sequence of its own, so no sequence crosses documents and none is padded;
sequences of one length are batched together by their ``bucket``.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerlake.llm.texts import Memo, map_rows, text_bytes

# Signs that the tokenizer always parts from a letter or digit before them.
TAIL = b".,;:!?*#$%&|"

PIECE_SCHEMA = (
    "doc_id long, start long, length long, bucket int, doc_tokens long, checksum long, ids array<int>"
)


class WordTokens:
    """Token ids of a text, put together from those of its words.

    The tokenizer drops white space and never looks across it, so each word is
    encoded once and its ids are kept, packed as 32-bit integers.
    """

    def __init__(self, definition: str):
        self.words = Memo(self._word, 600_000)
        self.stems = Memo(self._encode, 600_000)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True

    def _encode(self, word: bytes) -> bytes:
        ids = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        return np.array(ids, "<i4").tobytes()

    def _word(self, word: bytes) -> bytes:
        if word.isascii():
            word = word.lower()
        stem = word.rstrip(TAIL)
        if stem and len(stem) < len(word) and stem[-1:].isalnum():
            return self.stems[stem] + self.stems[word[len(stem) :]]
        return self._encode(word)

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.words.__getitem__, text.split()))


@lru_cache(maxsize=2)
def tokens_of(definition: str) -> WordTokens:
    """One tokenizer for all tasks of a worker, so that what it keeps serves the next."""
    return WordTokens(definition)


def binary_lengths(n: int, longest: int) -> list[int]:
    """Full-length pieces, then the powers of two of the rest, falling."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 4096) -> DataFrame:
    """Pieces of each document, one row each, with their token ids.

    ``tokenizer`` is a tokenizer's definition as JSON text and ``end_id`` closes
    each document. ``start`` counts the document's tokens before the piece,
    ``bucket`` is the binary logarithm of ``length`` and ``checksum`` the CRC-32 of
    the ids as little-endian 32-bit integers. Null and empty texts give
    one piece of just the end token; repeated rows are packed one by one; other
    columns are not read.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    end = np.array([end_id], "<i4").tobytes()

    def work(columns: list) -> pa.RecordBatch:
        tokens = tokens_of(tokenizer)
        rows, parts = [], []
        for doc_id, text in zip(columns[0].to_pylist(), columns[1].to_pylist()):
            packed = tokens.encode(text) + end
            start = 0
            for length in binary_lengths(len(packed) // 4, longest):
                checksum = zlib.crc32(packed[4 * start : 4 * (start + length)])
                rows.append((doc_id, start, length, length.bit_length() - 1, len(packed) // 4, checksum))
                start += length
            parts.append(packed)
        ends = np.cumsum([0] + [r[2] for r in rows], dtype=np.int64).astype(np.int32)
        ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(parts))])
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [*[pa.array(c, k) for c, k in zip(zip(*rows), kinds)], pa.ListArray.from_arrays(pa.array(ends), ids)],
            names=["doc_id", "start", "length", "bucket", "doc_tokens", "checksum", "ids"],
        )

    pieces = map_rows(text_bytes(docs), work, PIECE_SCHEMA, at_once=500)
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())
