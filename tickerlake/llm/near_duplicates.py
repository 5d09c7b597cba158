"""Documents whose sets of word n-grams overlap, found by MinHash banding.

Documents with the same n-gram set are one class from the start. MinHash
signatures are cut into bands, enough of them that pairs at the threshold are
found with the wanted recall, and documents that share a band become
candidates. Candidates that hang together are verified on their full n-gram
sets, all pairs of them, in blocks of bounded size: a block returns the number
of links of each document and which documents hang together, never the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.stored import components, stored
from tickerlake.llm.texts import map_rows, text_bytes

MIX, ODD = np.uint64(0x9E3779B97F4A7C15), 0xD6E8FEB86659FD93
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; unsigned arithmetic wraps as intended."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    values = (values ^ (values >> np.uint64(29))) * MIX
    return values ^ (values >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, base, np.uint64))])


class Shingles:
    """Hashed word n-grams of many texts at once."""

    def __init__(self, n: int):
        self.n = n
        self.up = self.down = powers(1, 0)

    def word_hashes(self, text: bytes) -> np.ndarray:
        """One hash per word, from differences of a running polynomial."""
        codes = np.frombuffer(text, np.uint8)
        if len(codes) >= len(self.up):
            size = 1 << max(20, len(codes).bit_length())
            self.up, self.down = powers(ODD, size), powers(pow(ODD, -1, 1 << 64), size)
        edges = np.diff(np.concatenate([[True], IS_SPACE[codes], [True]]).astype(np.int8))
        starts, stops = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
        total = np.concatenate([[np.uint64(0)], np.cumsum((codes + np.uint64(1)) * self.up[: len(codes)])])
        return mixed((total[stops] - total[starts]) * self.down[starts])

    def of(self, text: bytes) -> np.ndarray:
        """The sorted set of a text's n-grams; a shorter text is one n-gram."""
        words = self.word_hashes(text.lower())
        size = min(self.n, len(words))
        if not size:
            return words
        grams = np.zeros(len(words) - size + 1, np.uint64)
        for k in range(size):
            grams = grams * np.uint64(ODD) + words[k : k + len(grams)]
        return np.unique(mixed(grams))


def bands_for(threshold: float, recall: float, rows: int = 5) -> int:
    """Bands of ``rows`` MinHashes that find pairs at the threshold with ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


def signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """Per document the size, fingerprint and band hashes of its n-gram set."""
    factors = np.random.default_rng(11).integers(0, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)

    def work(columns: list) -> pa.RecordBatch:
        shingles = Shingles(n)
        sets = [shingles.of(text) for text in columns[1].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        lists: list = [None] * len(sets)
        sames: list = [None] * len(sets)
        if len(full):
            grams = np.concatenate([sets[k] for k in full])
            starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
            least = np.stack([np.minimum.reduceat(grams * f, starts) for f in factors], 1)
            band = np.zeros((len(full), bands), np.uint64)
            for k in range(rows):
                band = mixed(band + least[:, k::rows] + np.uint64(k))
            band = mixed(band + np.arange(bands, dtype=np.uint64)).view(np.int64)
            sums = np.stack([np.add.reduceat(grams, starts), np.bitwise_xor.reduceat(mixed(grams), starts)], 1)
            for at, row in enumerate(full):
                lists[row], sames[row] = band[at], sums[at].tobytes()
        return pa.RecordBatch.from_arrays(
            [columns[0], pa.array(sizes, pa.int64()), pa.array(sames, pa.binary()), pa.array(lists, pa.list_(pa.int64()))],
            names=["doc_id", "n_grams", "same", "bands"],
        )

    return map_rows(text_bytes(docs), work, "doc_id long, n_grams long, same binary, bands array<long>", at_once=200)


def linked(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which sets of ``left`` are similar to which of ``right``, by exact overlap."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, gram, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # An n-gram of a single set adds to no overlap; the rest are bits.
    column = np.cumsum(counts > 1) - 1
    shared = counts[gram] > 1
    bits = np.zeros((len(sets), (int(column[-1]) + 64) // 64 * 64 // 8 + 8), np.uint8)
    at = column[gram[shared]]
    np.bitwise_or.at(bits, (owner[shared], at >> 3), (1 << (at & 7)).astype(np.uint8))
    wide = bits.view(np.uint64)
    found = np.zeros((len(left), len(right)), bool)
    others, other_sizes = wide[right], sizes[right]
    for row, one in enumerate(left):
        near = np.flatnonzero(
            (other_sizes >= threshold * sizes[one]) & (sizes[one] >= threshold * other_sizes)
        )
        both = np.bitwise_count(others[near] & wide[one]).sum(1, dtype=np.int64)
        found[row, near[both >= threshold * (sizes[one] + other_sizes[near] - both) - 1e-9]] = True
    return found


def hanging_together(links: np.ndarray, left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` sets the first one that it hangs together with."""
    label = np.full(n, -1)
    row_of, column_of = np.full(n, -1), np.full(n, -1)
    row_of[left], column_of[right] = np.arange(len(left)), np.arange(len(right))
    for start in range(n):
        if label[start] >= 0:
            continue
        label[start], front = start, np.array([start])
        while len(front):
            rows, columns = row_of[front], column_of[front]
            reached = np.concatenate([
                right[links[rows[rows >= 0]].any(0)], left[links[:, columns[columns >= 0]].any(1)]
            ])
            front = np.unique(reached[label[reached] < 0])
            label[front] = start
    return label


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    n: int = 5,
    recall: float = 0.9995,
    in_block: int = 4_000_000,
) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` of every document.

    ``n_links`` counts the other documents whose sets of ``n``-word shingles
    have a Jaccard similarity of at least ``threshold``, copies included;
    ``class_id`` is the smallest ``doc_id`` that a chain of links leads to.
    Words are runs without white space, ASCII letters in either case; a text of
    fewer than ``n`` words is one n-gram. Null and empty texts have no links.
    Repeated rows count as copies. Blocks hold about ``in_block`` n-grams. Of
    ``docs``, only ``doc_id`` and ``text`` are read; rows without an id are left out.
    """
    rows = 5
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    signed = stored(signatures(docs, n, bands_for(threshold, recall, rows), rows), "signatures")
    classes = stored(
        signed.where("same IS NOT NULL")
        .groupBy("same")
        .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.min("n_grams").alias("n_grams")),
        "copies",
    )
    banded = (
        signed.join(classes.select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", F.explode("bands").alias("band"))
        .distinct()
    )
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = banded.join(shared, "band").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    groups = components(candidates).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    members = stored(groups.join(classes, "doc_id"), "members")
    sizes = members.groupBy("group").agg(F.ceil(F.sum("n_grams") / in_block).cast("int").alias("blocks"))
    shards = max(1, math.ceil((members.agg(F.sum("n_grams")).first()[0] or 0) / in_block)) * 4
    # Small groups share a shard; a large one is dealt over blocks that meet in pairs.
    placed = (
        members.join(sizes, "group")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("shard", F.when(F.col("blocks") > 1, F.col("group")).otherwise(-1 - F.pmod(F.xxhash64("group"), F.lit(shards))))
        .select("doc_id", "group", "copies", "block", "blocks", "shard")
    )

    names = [*placed.columns, "grams"]

    def with_sets(columns: list) -> pa.RecordBatch:
        shingles = Shingles(n)
        *rest, texts = columns
        sets = [shingles.of(text).view(np.int64) for text in texts.to_pylist()]
        return pa.RecordBatch.from_arrays([*rest, pa.array(sets, pa.list_(pa.int64()))], names=names)

    described = map_rows(
        placed.hint("merge").join(text_bytes(docs), "doc_id"),
        with_sets,
        "doc_id long, group long, copies long, block int, blocks int, shard long, grams array<long>",
        at_once=200,
    )
    met = described.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "doc_id", "group", "copies", "block", "shard", "grams",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )

    def verify(table: pa.Table) -> pa.Table:
        ids, group = table["doc_id"].to_numpy(), table["group"].to_numpy()
        copies, block = table["copies"].to_numpy(), table["block"].to_numpy()
        grams = table["grams"].combine_chunks()
        values, ends = grams.flatten().to_numpy(), np.asarray(grams.offsets) - grams.offsets[0].as_py()
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        order = np.lexsort((ids, group))
        found = []
        for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            left, right = np.flatnonzero(block[part] == low), np.flatnonzero(block[part] == high)
            links = linked([values[ends[k] : ends[k + 1]] for k in part], left, right, threshold)
            if low == high:
                np.fill_diagonal(links, True)
            n_links = np.zeros(len(part), np.int64)
            n_links[left] = links @ copies[part[right]]
            if low == high:
                n_links -= copies[part]
            else:
                n_links[right] += copies[part[left]] @ links
            found.append((ids[part], n_links, ids[part][hanging_together(links, left, right, len(part))]))
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["doc_id", "n_links", "first"])

    verified = stored(
        met.groupBy("shard", "low", "high").applyInArrow(verify, "doc_id long, n_links long, first long"), "verified"
    )
    chains = components(verified.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    links = verified.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    by_class = (
        classes.join(links, "doc_id", "left")
        .join(chains.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "same",
            F.coalesce("component", "doc_id").alias("class_id"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return signed.join(by_class, "same", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
