"""Removal of passages that a document with a smaller id also holds, to the byte.

A string of the given length counts as repeated if it also starts in a document
with a smaller id. To bring equal strings together without comparing all, each
window of that length is filed under the smallest hash of the short strings in
it, and neighbouring windows filed alike form one run of text. Runs whose hash
occurs in a single document need no look; a bitmap sized by the input, within
bounds, tells them, and errs only towards looking. The rest meet in shards by
their hash. A shard sorts the suffixes of its different runs by induced sorting;
common prefixes of neighbouring suffixes, kept in text order, then show every
repeated window.

Of runs under a frequent hash, a shard gets each different one once from a batch
of texts, with the smallest id that holds it. What it finds is joined to the
batches that hold the run, one row for each, and put together there by text. So
no task holds all copies of a passage that many documents share, and there are
no rows for each of its places.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tickerlake.llm.near_duplicates import ODD, mixed
from tickerlake.llm.suffixes import suffix_array
from tickerlake.llm.texts import map_rows

GRAM = 16
RANGES = 64
# Least and most bits of a slot's number: bitmaps of 8 KB and 64 MB.
SLOT_BITS = (16, 29)
# A hash is frequent from so many documents on; more, if over a million hashes would be.
FREQUENT, MOST_FREQUENT = 1000, 1 << 20
SPAN = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
PLACE = pa.schema([("doc_id", pa.int64()), ("text_id", pa.int32()), ("begin", pa.int64())])


def runs_of(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first and last window of each run of windows filed alike."""
    none = np.zeros(0, np.int64)
    if len(text) < length:
        return none.view(np.uint64), none, none
    hashes = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    factor, size = ODD, 1
    while size < GRAM:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        factor, size = factor * factor % (1 << 64), 2 * size
    least, size, width = mixed(hashes), 1, length - GRAM + 1
    while size < width:
        step = min(size, width - size)
        least, size = np.minimum(least[:-step], least[step:]), size + step
    starts = np.concatenate([[0], np.flatnonzero(np.diff(least)) + 1])
    # Smallest hashes crowd at the low end, so they are spread once more.
    return mixed(least[starts]), starts, np.append(starts[1:], len(least)) - 1


def packed(rows: pa.Table) -> bytes:
    """A table in few bytes."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows.combine_chunks())
    return sink.getvalue().to_pybytes()


def unpacked(tables: pa.ChunkedArray | pa.Array) -> pa.Table:
    return pa.concat_tables([pa.ipc.open_stream(table).read_all() for table in tables.to_pylist()]).combine_chunks()


def shared_slots(texts: DataFrame, length: int, slot_bits: int) -> tuple[bytes, np.ndarray, int]:
    """A bitmap of the hash slots that two or more documents use, the frequent slots, and the number of runs.

    A fuller one lets more runs pass that need no look.
    """
    per_range = (1 << slot_bits) // RANGES

    def count(columns: list) -> pa.RecordBatch:
        slots = [
            np.unique(runs_of(text, length)[0] >> np.uint64(64 - slot_bits)) for text in columns[0].to_pylist()
        ]
        found, times = np.unique(np.concatenate(slots), return_counts=True)
        times = np.minimum(times, np.iinfo(np.uint16).max).astype(np.uint16)
        cuts = np.searchsorted(found, np.arange(1, RANGES, dtype=np.uint64) * np.uint64(per_range))
        # Steps between neighbouring slots are small numbers.
        parts = [
            packed(pa.table({"step": np.diff(part, prepend=np.uint64(k * per_range)).astype(np.uint32), "times": n}))
            for k, (part, n) in enumerate(zip(np.split(found, cuts), np.split(times, cuts)))
        ]
        return pa.RecordBatch.from_arrays(
            [pa.array(range(RANGES), pa.int64()), pa.array(parts, pa.binary())], names=["part", "slots"]
        )

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(per_range, np.int64)
        for batch in batches:
            for part in batch["slots"].to_pylist():
                rows = pa.ipc.open_stream(part).read_all()
                total[np.cumsum(rows["step"].to_numpy(), dtype=np.int64)] += rows["times"].to_numpy()
        n = int(total.sum())
        frequent = np.flatnonzero(total >= max(FREQUENT, n * RANGES // MOST_FREQUENT)) + key[0].as_py() * per_range
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([key[0].as_py()], pa.int64()), pa.array([n], pa.int64()),
                pa.array([np.packbits(total > 1).tobytes()], pa.binary()), pa.array([frequent.tolist()], pa.list_(pa.int64())),
            ],
            names=["part", "n", "bits", "frequent"],
        )

    rows = (
        map_rows(texts.select("text"), count, "part long, slots binary", at_once=5000)
        .groupBy("part")
        .applyInArrow(merge, "part long, n long, bits binary, frequent array<long>")
        .collect()
    )
    parts = {row["part"]: row["bits"] for row in rows}
    frequent = np.array(sorted(slot for row in rows for slot in row["frequent"]), np.uint64)
    return b"".join(parts.get(r, bytes(per_range // 8)) for r in range(RANGES)), frequent, sum(row["n"] for row in rows)


def repeated_windows(runs: list[bytes], least_doc: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of each run, held first by ``least_doc``, that an earlier document holds too.

    Returns the runs' numbers and the windows' places in them.
    """
    sizes = np.array([len(r) for r in runs])
    stops = np.cumsum(sizes + 1)
    # Symbol 0 parts the runs, so no common prefix crosses their ends.
    text = np.zeros(int(stops[-1]) + length, np.uint16)
    body = np.frombuffer(b"\0".join(runs) + b"\0", np.uint8)
    text[: len(body)] = body + np.uint16(1)
    text[stops - 1] = 0
    order = suffix_array(text[: len(body)])
    run = np.repeat(np.arange(len(runs)), sizes + 1)
    whole = stops[run] - 1 - np.arange(len(body)) >= length
    before = np.full(len(body), -1)
    before[order[1:]] = order[:-1]
    # Per suffix, in text order, whether its predecessor in sorted order agrees
    # with it for the whole length.
    agrees = whole & (before >= 0)
    at = np.flatnonzero(agrees)
    for k in range(length):
        at = at[text[at + k] == text[before[at] + k]]
    agrees[:] = False
    agrees[at] = True
    starts = np.flatnonzero(~agrees[order])
    earliest = np.minimum.reduceat(least_doc[run[order]], starts)
    earliest = np.repeat(earliest, np.diff(np.append(starts, len(order))))
    found = np.sort(order[(earliest < least_doc[run[order]]) & whole[order]])
    return run[found], found - (stops[run[found]] - 1 - sizes[run[found]])


def merged_runs(run: pa.Array, hashes: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, pa.Table]:
    """Each different run once, with the least and greatest id of its documents; first, the number of each given run."""
    encoded = run.dictionary_encode()
    at, n = encoded.indices.to_numpy(), len(encoded.dictionary)
    hash_of = np.zeros(n, np.uint64)
    hash_of[at] = hashes
    least_doc, most_doc = np.full(n, np.iinfo(np.int64).max), np.full(n, np.iinfo(np.int64).min)
    np.minimum.at(least_doc, at, least)
    np.maximum.at(most_doc, at, most)
    return at, pa.table({"run": encoded.dictionary, "hash": hash_of, "least_doc": least_doc, "most_doc": most_doc})


def spans_in_first(runs: pa.Table, length: int) -> dict[int, list[tuple[int, int]]]:
    """By number of a run, what its first document loses of it as an earlier one has it in another run."""
    # Only different runs under one hash may share windows.
    _, same, times = np.unique(runs["hash"].to_numpy(), return_inverse=True, return_counts=True)
    alike = np.flatnonzero(times[same] > 1)
    found: dict[int, list[tuple[int, int]]] = {}
    if len(alike):
        which, place = repeated_windows(runs["run"].take(pa.array(alike)).to_pylist(), runs["least_doc"].to_numpy()[alike], length)
        new = np.flatnonzero((np.diff(which, prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1))
        ends = np.append(new, len(which))[1:] - 1
        for run, a, b in zip(alike[which[new]].tolist(), place[new].tolist(), place[ends].tolist()):
            found.setdefault(run, []).append((a, b + length))
    return found


def spans_of_batch(table: pa.Table) -> pa.Table:
    """What the texts of a batch lose of the given runs, spans that overlap or touch made one."""
    lists = table["places"].combine_chunks()
    run, place = pc.list_parent_indices(lists).to_numpy(), lists.flatten()
    doc, text_id, begin = [place.field(c.name).to_numpy() for c in PLACE]
    later = doc > table["least_doc"].to_numpy()[run]
    whole = np.flatnonzero(later)
    parts = [(whole, begin[whole], begin[whole] + table["size"].to_numpy()[run[whole]])]
    spans = table["spans"].combine_chunks()
    partly = np.flatnonzero(~later & (spans.value_lengths().to_numpy() > 0)[run])
    lost = [(at, begin[at] + s["start"], begin[at] + s["stop"]) for at in partly.tolist() for s in spans[int(run[at])].as_py()]
    if lost:
        parts.append(tuple(np.array(lost, np.int64).T))
    at, start, stop = [np.concatenate(values) for values in zip(*parts)]
    order = np.lexsort((start, text_id[at], doc[at]))
    at, start, stop = at[order], start[order], stop[order]
    other = (np.diff(doc[at], prepend=-1) != 0) | (np.diff(text_id[at].astype(np.int64), prepend=0) != 0)
    other[:1] = True
    # Texts are laid end to end, with room between, so one running maximum serves all.
    shift = np.cumsum(other) * (stop.max(initial=0) + 1)
    reach = np.maximum.accumulate(stop + shift)
    first = np.flatnonzero(other | (start + shift > np.append(0, reach[:-1])[: len(start)]))
    last = np.append(first[1:], len(at))[: len(first)] - 1
    return pa.table({
        "doc_id": doc[at[first]], "text_id": text_id[at[first]], "start": start[first], "stop": reach[last] - shift[last]
    })


def digests(runs: list[bytes]) -> np.ndarray:
    """A digest of 128 bits for each run, as two numbers."""
    joined = b"".join([blake2b(run, digest_size=16).digest() for run in runs])
    return np.frombuffer(joined, np.int64).reshape(-1, 2)


def slot_bits_for(texts: DataFrame, length: int) -> int:
    """Enough bits for eight slots to each run of the texts, within ``SLOT_BITS``."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least, most = SLOT_BITS
    return min(max(math.ceil(math.log2(16 * n_bytes / length + 1)), least), most)


def repeated_spans(docs: DataFrame, length: int = 50, shard_bytes: int = 4_000_000) -> DataFrame:
    """``doc_id``, ``text_id`` and ``spans``, the byte ranges to remove, of documents that have any.

    ``text_id`` tells apart rows that share an id. Spans are sorted, may overlap
    and leave out their ``stop``.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash("text").alias("text_id"),
        F.col("text").cast("binary").alias("text"),
    )
    slot_bits = slot_bits_for(texts, length)
    bitmap, frequent, n_runs = shared_slots(texts, length, slot_bits)
    shared = docs.sparkSession.sparkContext.broadcast((bitmap, np.append(frequent, np.uint64((1 << 64) - 1))))
    # Runs average under twice the length, and few of them are shared.
    shards = max(1, math.ceil(n_runs * 2 * length / 4 / shard_bytes))

    def places(columns: list, often: bool) -> pa.Table:
        """Where runs of many texts lie that other documents may hold: those of frequent slots, or all others."""
        bits, frequent = np.frombuffer(shared.value[0], np.uint8), shared.value[1]
        parts: list = []
        for doc_id, text_id, text in zip(*[c.to_pylist() for c in columns]):
            least, first, last = runs_of(text, length)
            slot = least >> np.uint64(64 - slot_bits)
            held = bits[slot >> np.uint64(3)] >> (np.uint64(7) - (slot & np.uint64(7))).astype(np.uint8) & 1
            kept = np.flatnonzero((held == 1) & ((frequent[np.searchsorted(frequent, slot)] == slot) == often))
            strings = [text[a : b + length] for a, b in zip(first[kept].tolist(), last[kept].tolist())]
            parts.append((np.full(len(kept), doc_id), np.full(len(kept), text_id), least[kept], first[kept], strings))
        doc, text_id, least, start, strings = zip(*parts)
        return pa.table({
            "doc_id": np.concatenate(doc).astype(np.int64), "text_id": np.concatenate(text_id).astype(np.int32),
            "hash": np.concatenate(least), "start": np.concatenate(start).astype(np.int32),
            "run": pa.array([s for part in strings for s in part], pa.binary()),
        })

    def by_shard(rows: pa.Table) -> pa.RecordBatch:
        """One compressed table for each shard."""
        hashes = rows["hash"].to_numpy()
        shard = (hashes % np.uint64(shards)).astype(np.int64)
        # Copies side by side take little room.
        order = np.lexsort((hashes, shard))
        # Within a shard, few bits tell runs apart; equal ones only sort more.
        rows = rows.set_column(rows.schema.get_field_index("hash"), "hash", pa.array((hashes >> np.uint64(40)).astype(np.uint32)))
        rows, shard = rows.take(order), shard[order]
        firsts = np.flatnonzero(np.diff(shard, prepend=-1))
        parts = [packed(rows.slice(a, b - a)) for a, b in zip(firsts, np.append(firsts[1:], len(shard)))]
        return pa.RecordBatch.from_arrays(
            [pa.array(shard[firsts], pa.int64()), pa.array(parts, pa.binary())], names=["shard", "runs"]
        )

    def in_shards(work: Callable[[list], pa.Table], compare: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        sent = map_rows(texts, lambda columns: by_shard(work(columns)), "shard long, runs binary", at_once=5000)
        return sent.groupBy("shard").applyInArrow(compare, schema)

    def spans_of_places(table: pa.Table) -> pa.Table:
        rows = unpacked(table["runs"])
        doc, start = rows["doc_id"].to_numpy(), rows["start"].to_numpy().astype(np.int64)
        run, runs = merged_runs(rows["run"].combine_chunks(), rows["hash"].to_numpy(), doc, doc)
        sizes, least_doc = pc.binary_length(runs["run"]).to_numpy(), runs["least_doc"].to_numpy()
        # A later document loses all of a run that an earlier one has as well.
        again = np.flatnonzero(doc > least_doc[run])
        parts = [(again, start[again], start[again] + sizes[run[again]])]
        partly = spans_in_first(runs, length)
        rest = np.flatnonzero((doc == least_doc[run]) & np.isin(run, list(partly)))
        spans = [(row, a, b) for row in rest.tolist() for a, b in partly[int(run[row])]]
        if spans:
            row, a, b = np.array(spans).T
            parts.append((row, start[row] + a, start[row] + b))
        row, begins, stops = [np.concatenate(values) for values in zip(*parts)]
        return pa.table({"doc_id": doc[row], "text_id": rows["text_id"].to_numpy()[row], "start": begins, "stop": stops})

    found = in_shards(lambda columns: places(columns, False), spans_of_places, "doc_id long, text_id int, start long, stop long")
    if len(frequent):

        def different(columns: list) -> pa.Table:
            rows = places(columns, True)
            doc = rows["doc_id"].to_numpy()
            return merged_runs(rows["run"].combine_chunks(), rows["hash"].to_numpy(), doc, doc)[1]

        def verdicts(table: pa.Table) -> pa.Table:
            """Per run, its first document and the spans which that one loses; others lose all of it."""
            rows = unpacked(table["runs"])
            _, runs = merged_runs(rows["run"].combine_chunks(), *[rows[c].to_numpy() for c in ("hash", "least_doc", "most_doc")])
            partly, least_doc = spans_in_first(runs, length), runs["least_doc"].to_numpy()
            repeated = runs["most_doc"].to_numpy() > least_doc
            told = np.array([r for r in range(len(runs)) if repeated[r] or r in partly], np.int64)
            keys = digests(runs["run"].take(pa.array(told)).to_pylist())
            spans = [[{"start": a, "stop": b} for a, b in partly.get(r, [])] for r in told.tolist()]
            return pa.table({
                "key": keys[:, 0], "key2": keys[:, 1], "least_doc": least_doc[told], "spans": pa.array(spans, pa.list_(SPAN))
            })

        def keyed(columns: list) -> pa.RecordBatch:
            """Each different run of a batch of texts once, with all its places in them."""
            rows = places(columns, True)
            run = rows["run"].combine_chunks().dictionary_encode()
            at, different_runs = run.indices.to_numpy(), run.dictionary
            order = np.argsort(at, kind="stable")
            ends = np.cumsum(np.bincount(at, minlength=len(different_runs)))
            held = pa.StructArray.from_arrays(
                [rows[c].combine_chunks().cast(t.type).take(pa.array(order)) for c, t in zip(("doc_id", "text_id", "start"), PLACE)],
                fields=list(PLACE),
            )
            keys = digests(different_runs.to_pylist())
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(keys[:, 0]), pa.array(keys[:, 1]), pc.binary_length(different_runs).cast(pa.int64()),
                    pa.array(np.full(len(keys), rows["doc_id"][0].as_py() if len(at) else 0)),
                    pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), held),
                ],
                names=["key", "key2", "size", "batch", "places"],
            )

        told = in_shards(different, verdicts, "key long, key2 long, least_doc long, spans array<struct<start:long,stop:long>>")
        held = map_rows(
            texts, keyed,
            "key long, key2 long, size long, batch long, places array<struct<doc_id:long,text_id:int,begin:long>>", at_once=5000,
        )
        # A run has one verdict for all its places, which then go back to their batch of texts.
        often = held.join(told, ["key", "key2"]).select("batch", "size", "least_doc", "spans", "places")
        found = found.unionByName(
            often.groupBy("batch").applyInArrow(spans_of_batch, "doc_id long, text_id int, start long, stop long")
        )
    return found.groupBy("doc_id", "text_id").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))


CUT = StructType([
    StructField("kept", BinaryType()), StructField("n_removed", LongType()), StructField("n_spans", LongType())
])


@F.pandas_udf(CUT)
def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """A text without the bytes of its spans, which may overlap or touch."""
    rows = []
    for body, ranges in zip(text, spans):
        kept, reach, n_spans = [], -1, 0
        for span in ranges if ranges is not None else []:
            if span["start"] > reach:
                kept.append(body[max(reach, 0) : span["start"]])
                n_spans += 1
            reach = max(reach, span["stop"])
        left = b"".join([*kept, body[max(reach, 0) :]])
        rows.append((left, len(body) - len(left), n_spans))
    return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with ``kept`` (bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Removes each byte of the UTF-8 text that is covered by a string of
    ``length`` bytes which also starts in a document with a smaller ``doc_id``,
    judged on the texts as given. Null texts count as empty; shorter texts and
    rows without an id stay whole; rows with equal ids do not remove from each
    other. Other columns are kept, but for those named like a result.
    """
    spans = repeated_spans(docs, length)
    # The document as one value keeps its columns apart from those of the join.
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.hash("text").alias("hash"))
    joined = rows.join(spans, (F.col("id") == F.col("doc_id")) & (F.col("hash") == F.col("text_id")), "left")
    body = F.coalesce(F.col("doc.text").cast("binary"), F.lit(b""))
    done = joined.select("doc", F.octet_length(body).cast("long").alias("n_bytes"), cut(body, F.col("spans")).alias("cut"))
    found = {"n_bytes": F.col("n_bytes"), **{c: F.col(f"cut.{c}") for c in CUT.fieldNames()}}
    return done.select(
        *[F.col(f"doc.`{c}`").alias(c) for c in docs.columns if c not in found], *[c.alias(n) for n, c in found.items()]
    )
