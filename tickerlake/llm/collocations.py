"""Phrases whose words stand together more often than chance, mined from all texts.

Texts are parsed into chunks that start wherever a word's hash says so and
reach two words into the next one. As the cuts follow the content, repeated
passages give equal chunks, and the corpus shrinks to a dictionary of distinct
chunks with their frequencies. Phrases are then counted once per distinct
chunk, weighted by its frequency; those that start in the overlap belong to the
chunk after it. Counts meet in shards by the hash of the phrase.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.stored import stored
from tickerlake.llm.texts import Memo, map_rows, text_bytes

LONGEST = 3
# Marks the end of a piece; it can't be part of a word.
STOP = b"."
ENDS = b".,;:!?\n\x0b\x0c\r"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
PLAIN = bytes.maketrans(ENDS + CAPITALS + b"\t", STOP * len(ENDS) + CAPITALS.lower() + b" ")
# One word in so many starts a chunk.
SPACING = 32
ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
WORDS_AT_ONCE = 1_000_000


def tokens_of(text: bytes) -> list[bytes]:
    """Lower-case words, and a stop wherever a piece ends."""
    return text.translate(PLAIN).replace(STOP, b" . ").split()


def starts_chunk(word: bytes) -> bool:
    return word != STOP and zlib.crc32(word) % SPACING == 0


def chunks_of(tokens: list[bytes], trigger: Memo) -> Iterator[tuple[bytes, int, int]]:
    """Each chunk's tokens, how many of them are its own and how many of those are words.

    The rest belong to the next chunk as well.
    """
    flags = np.fromiter(map(trigger.__getitem__, tokens), bool, len(tokens))
    cuts = np.flatnonzero(flags)
    edges = [0, *cuts[cuts > 0].tolist(), len(tokens)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield b" ".join(tokens[a : b + LONGEST - 1]), b - a, b - a - tokens[a:b].count(STOP)


def parse(docs: DataFrame) -> DataFrame:
    """The dictionary of distinct chunks: ``lang``, ``chunk``, ``own``, ``words`` and its frequency ``n``."""

    def work(columns: list) -> pa.RecordBatch:
        trigger: Memo = Memo(starts_chunk)
        found: Counter = Counter()
        for text, lang in zip(columns[1].to_pylist(), columns[2].to_pylist()):
            found.update((lang, *chunk) for chunk in chunks_of(tokens_of(text), trigger))
        lang, chunk, own, words = zip(*found) if found else ((), (), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(chunk, pa.binary()),
             *[pa.array(c, pa.int64()) for c in (own, words, found.values())]],
            names=["lang", "chunk", "own", "words", "n"],
        )

    named = docs.select(F.lit(0).alias("doc_id"), "text", F.coalesce("lang", F.lit("und")).alias("lang"))
    texts = text_bytes(named, keep=(F.col("lang"),))
    chunks = map_rows(texts, work, "lang string, chunk binary, own long, words long, n long", at_once=2000)
    return chunks.groupBy("lang", "chunk", "own", "words").agg(F.sum("n").alias("n"))


def weighted_phrases(chunks: list[bytes], own: np.ndarray, times: np.ndarray) -> pa.Table:
    """``phrase``, ``size``, ``n`` and ``hash`` of all phrases that start in the chunks' own words."""
    apart = b" " + b" ".join([STOP] * LONGEST) + b" "
    tokens = (apart.join(chunks) + apart).split()
    lengths = np.array([c.count(b" ") for c in chunks]) + 1 + LONGEST
    begins = np.cumsum(lengths) - lengths
    before = np.cumsum(own) - own
    start = np.repeat(begins - before, own) + np.arange(int(own.sum()))
    weight = np.repeat(times, own)
    encoded = pa.array(tokens, pa.binary()).dictionary_encode()
    codes, words = encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
    hashes = np.array([zlib.crc32(w) for w in words.to_pylist()], np.uint64) + np.uint64(1)
    stop, n_words = words.index(pa.scalar(STOP, pa.binary())).as_py(), len(words)
    parts = []
    for size in range(1, LONGEST + 1):
        inside = codes[start + size - 1] != stop
        start, weight = start[inside], weight[inside]
        key = codes[start]
        for step in range(1, size):
            key = key * n_words + codes[start + step]
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        total = np.add.reduceat(weight[order], first) if len(first) else weight[:0]
        at = start[order[first]]
        members = [codes[at + step] for step in range(size)]
        mixed = np.full(len(at), size, np.uint64)
        for odd, member in zip(ODD, members):
            mixed = (mixed ^ hashes[member]) * np.uint64(odd)
            mixed ^= mixed >> np.uint64(29)
        phrase = [words.take(pa.array(member)) for member in members]
        parts.append(pa.table({
            "phrase": pc.binary_join_element_wise(*phrase, pa.scalar(b" ", pa.binary())) if size > 1 else phrase[0],
            "size": np.full(len(at), size, np.int8), "n": total, "hash": mixed,
        }))
    return pa.concat_tables(parts)


def packed_shards(table: pa.Table, n_shards: int) -> Iterator[tuple[int, bytes]]:
    """The rows of each shard as one compressed table."""
    shard = (table["hash"].to_numpy() % np.uint64(n_shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    table, shard = table.drop_columns("hash").take(pa.array(order)).combine_chunks(), shard[order]
    edges = np.append(np.flatnonzero(np.diff(shard, prepend=-1)), len(shard))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(table.slice(a, b - a).combine_chunks())
        yield int(shard[a]), sink.getvalue().to_pybytes()


def frequent_phrases(chunks: DataFrame, least: int, shard_rows: int = 4_000_000) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and frequency ``n`` of the phrases found ``least`` times or more."""
    words = chunks.agg(F.sum("own")).first()[0] or 0
    n_shards = max(1, math.ceil(words * LONGEST / shard_rows))
    schema = pa.schema([("shard", pa.int64()), ("phrases", pa.binary())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        waiting = 0

        def flush() -> Iterator[pa.RecordBatch]:
            tables = []
            for lang, parts in held.items():
                texts, own, times = (pa.concat_arrays(p) for p in zip(*parts))
                found = weighted_phrases(texts.to_pylist(), own.to_numpy(), times.to_numpy())
                tables.append(found.append_column("lang", pa.repeat(pa.scalar(lang), len(found))))
            held.clear()
            for shard, packed in packed_shards(pa.concat_tables(tables), n_shards):
                yield pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([packed], pa.binary())], schema=schema)

        for batch in batches:
            for at in range(0, batch.num_rows, 5000):
                part = batch.slice(at, 5000)
                for lang in part["lang"].unique().to_pylist():
                    same = part.filter(pc.equal(part["lang"], lang))
                    held.setdefault(lang, []).append((same["chunk"], same["own"], same["n"]))
                waiting += pc.sum(part["own"]).as_py()
                if waiting >= WORDS_AT_ONCE:
                    yield from flush()
                    waiting = 0
        if waiting:
            yield from flush()

    def merge(table: pa.Table) -> pa.Table:
        parts = pa.concat_tables([pa.ipc.open_stream(p).read_all() for p in table["phrases"].to_pylist()])
        total = parts.group_by(["lang", "phrase", "size"]).aggregate([("n", "sum")])
        total = total.filter(pc.greater_equal(total["n_sum"], least))
        return pa.table({
            "lang": total["lang"], "phrase": total["phrase"].cast(pa.binary()),
            "size": total["size"].cast(pa.int32()), "n": total["n_sum"],
        })

    shards = chunks.select("lang", "chunk", "own", "n").mapInArrow(count, "shard long, phrases binary")
    found = shards.groupBy("shard").applyInArrow(merge, "lang string, phrase binary, size int, n long")
    return found.withColumn("phrase", F.col("phrase").cast("string"))


def scored(phrases: DataFrame) -> DataFrame:
    """``a``, ``l``, ``r`` and ``score`` of each phrase of two or more words, by its lowest-scoring cut."""
    words = F.split("phrase", " ")
    cuts = phrases.where("size > 1").select(
        "lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    ).select(
        "*", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("cut") + 1, F.col("size") - F.col("cut")), " ").alias("right"),
    )
    for side, name in (("left", "l"), ("right", "r")):
        parts = phrases.where(F.col("size") < LONGEST).select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
        cuts = cuts.join(parts, ["lang", side])

    def whole(name: str) -> Column:
        return F.col(name).cast("decimal(19,0)")

    # a is at most l and r, so the quotient fits where the products need 128 bits.
    score = F.expr("CAST(1000000 AS DECIMAL(7,0)) * wide_a * wide_a div (wide_l * wide_r)")
    rated = cuts.select("*", *[whole(c).alias(f"wide_{c}") for c in "alr"]).withColumn("score", score)
    lowest = F.min(F.struct("score", "cut", "l", "r")).alias("lowest")
    return rated.groupBy("lang", "phrase", "size", "a").agg(lowest).select(
        "lang", "phrase", "size", "a", "lowest.l", "lowest.r", "lowest.score"
    )


def within_longer(phrases: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``longer``, the frequency of the commonest longer phrase that holds it."""
    words = F.split("phrase", " ")
    inner = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1),
        lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda at: F.array_join(F.slice(words, at, n), " ")),
    )))
    held = phrases.where("size > 2").select("lang", F.col("n").alias("longer"), inner.alias("phrase"))
    return held.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))


def collocations(docs: DataFrame, least: int = 10, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two or three words of each language, ranked from 1.

    A phrase found ``a`` times is cut in two; a cut whose parts are found ``l``
    and ``r`` times scores 1,000,000 a² / (l r), rounded down, and the lowest
    cut counts. Phrases that lie in a longer one half of the time or more are
    left out. ``n`` is the number of the language's words.

    ``docs`` has ``text`` and ``lang``; other columns are not read. Null texts
    have no words, a null language is ``und``, repeated rows count each time,
    and ties go by frequency, then by the bytes of the phrase. Phrases don't
    cross punctuation or lines.
    """
    chunks = stored(parse(docs), "chunks")
    phrases = stored(frequent_phrases(chunks, least), "phrases")
    totals = chunks.groupBy("lang").agg(F.sum(F.col("words") * F.col("n")).alias("n"))
    kept = scored(phrases).join(within_longer(phrases), ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 2 < F.col("a"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
