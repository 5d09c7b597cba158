"""Byte-level BPE encoding and decoding of whole texts.

Encodings form a monoid: two neighbouring encodings can be joined into that of
the joined bytes. A piece of text is halved until the parts are short, the
parts are merged by rank, and the halves are joined up the tree. A join
re-encodes a window around the boundary and widens it until the tokens at both
rims stand: a token sequence is the encoding of its bytes exactly if each pair
of neighbours, joined and encoded alone, gives the same pair again.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.texts import Memo, map_rows, text_bytes

# White space as Unicode defines it, and the usual pieces of a text that are
# encoded separately.
SPACE = r"\p{White_Space}"
PIECES = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
# Before a space that other characters follow, a piece always ends.
INNER_SPACE = regex.compile(rf" (?=[^{SPACE}])")
LOOSE_SPACE = regex.compile(rf" (?:[{SPACE}]|\Z)")


def read_ranks(lines: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines.splitlines())}


class BytePairs:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int], pieces: str = PIECES, leaf: int = 64):
        self.ranks, self.leaf = ranks, leaf
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.no_rank = max(self.tokens, default=0) + 1
        self.pieces = regex.compile(pieces)
        self.stands = Memo(self._stands)
        self.ids = Memo(self._ids)
        self.packed = Memo(self._packed)
        self.spaced = Memo(lambda part: self._packed(" " + part))

    def merge(self, piece: bytes) -> list[int]:
        """Merge neighbours, the lowest rank first, the leftmost among equals."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        parts = [piece[i : i + 1] for i in range(len(piece))]
        last = self.no_rank
        pairs = [ranks.get(a + b, last) for a, b in zip(parts, parts[1:])]
        while pairs and (low := min(pairs)) < last:
            at = pairs.index(low)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], last)
            if at < len(pairs):
                pairs[at] = ranks.get(parts[at] + parts[at + 1], last)
        return [ranks[part] for part in parts]

    def _stands(self, pair: tuple[int, int]) -> bool:
        return self.merge(self.tokens[pair[0]] + self.tokens[pair[1]]) == list(pair)

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two encoded neighbours' bytes."""
        if not left or not right or self.stands[left[-1], right[0]]:
            return left + right
        wide = 2
        while True:
            a, b = max(0, len(left) - wide), min(len(right), wide)
            middle = self.merge(b"".join(map(self.tokens.__getitem__, left[a:] + right[:b])))
            if (not a or self.stands[left[a - 1], middle[0]]) and (
                b == len(right) or self.stands[middle[-1], right[b]]
            ):
                return left[:a] + middle + right[b:]
            wide *= 2

    def encode_piece(self, piece: bytes) -> list[int]:
        """Encode by halves; the levels are joined pairwise, so depth is no limit."""
        level = [self.merge(piece[i : i + self.leaf]) for i in range(0, len(piece), self.leaf)]
        while len(level) > 1:
            joined = [self.join(a, b) for a, b in zip(level[::2], level[1::2])]
            level = joined + level[2 * len(joined) :]
        return level[0] if level else []

    def _ids(self, piece: str) -> bytes:
        return np.array(self.encode_piece(piece.encode()), "<i4").tobytes()

    def _packed(self, text: str) -> bytes:
        return b"".join(map(self.ids.__getitem__, self.pieces.findall(text)))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers.

        Stretches between inner spaces repeat much, so their ids are kept.
        """
        if LOOSE_SPACE.search(text):
            cuts = [m.start() for m in INNER_SPACE.finditer(text)]
            parts = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
            return b"".join(map(self.packed.__getitem__, parts))
        first, *rest = text.split(" ")
        return self.packed[first] + b"".join(map(self.spaced.__getitem__, rest))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def coder_of(ranks: str, pieces: str) -> BytePairs:
    """One coder for all tasks of a worker, so that what it keeps serves the next."""
    return BytePairs(read_ranks(ranks), pieces)


def encode(docs: DataFrame, ranks: str, pieces: str = PIECES, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each whole text.

    ``ranks`` are lines of a token in base64 and its rank. With ``decoded``, the
    column ``bytes`` has what the ids decode to, which saves handing them to
    workers once more.
    Special tokens are ordinary text. Null and empty texts give an empty list;
    repeated rows are encoded one by one; other columns are not read.
    """

    def work(columns: list) -> pa.RecordBatch:
        coder = coder_of(ranks, pieces)
        packed = [coder.encode(text.decode("utf-8", "replace")) for text in columns[1].to_pylist()]
        ends = np.cumsum([0] + [len(p) // 4 for p in packed], dtype=np.int64).astype(np.int32)
        ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(packed))])
        found = {"doc_id": columns[0], "ids": pa.ListArray.from_arrays(pa.array(ends), ids)}
        if decoded:
            back = [coder.decode(np.frombuffer(p, "<i4").tolist()) for p in packed]
            found["bytes"] = pa.array(back, pa.binary())
        return pa.RecordBatch.from_arrays(list(found.values()), names=list(found))

    schema = "doc_id long, ids array<int>" + ", bytes binary" * decoded
    return map_rows(text_bytes(docs), work, schema, at_once=500)


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` with the column ``bytes``, what its ``ids`` stand for.

    A null list gives null, an empty one no bytes.
    """
    tokens = {rank: token for token, rank in read_ranks(ranks).items()}

    def work(columns: list) -> pa.RecordBatch:
        found = [
            None if ids is None else b"".join(map(tokens.__getitem__, ids)) for ids in columns[1].to_pylist()
        ]
        return pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.binary())], names=["doc_id", "ids", "bytes"])

    return map_rows(
        encoded.select("doc_id", F.col("ids")), work, "doc_id long, ids array<int>, bytes binary", at_once=500
    )
