"""What each of several document filters removes, in every order they can run in.

Only how often each combination of failures occurs matters, so documents are
reduced to one cell per combination and part of the corpus. Which documents
survive a set of filters then follows for all sets from one walk over them, in
which each step switches a single filter on or off.
"""

from __future__ import annotations

import hashlib
import re
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.stored import stored
from tickerlake.llm.texts import map_rows, text_bytes

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MARKUP = re.compile(rb"[#$%&*|]")
# The filters by letter: too few words, too few different words, too many
# capitals, signs of markup or tables, and a text that an earlier document has.
TEXT_FILTERS, COPY_FILTER = "ABCD", "E"
NO_ID = (1 << 63) - 1

COUNTS = ("n", "good", "toxic")
AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long,"
    " good_lost long, toxic_lost long, shapley long"
)


def failures_of(text: bytes) -> int:
    """Bits of the text filters that a text fails, the first filter lowest."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    length = len(text.decode("utf-8", "replace"))
    fails = (
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * capitals > 5 * length,
        MARKUP.search(text) is not None,
    )
    return sum(failed << bit for bit, failed in enumerate(fails))


def document_failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``failed`` (bits of the text filters) and ``digest`` of each whole text."""
    schema = pa.schema([("doc_id", pa.int64()), ("failed", pa.int32()), ("digest", pa.binary())])

    def work(columns: list) -> pa.RecordBatch:
        texts = columns[1].to_pylist()
        failed = pa.array([failures_of(t) for t in texts], pa.int32())
        digests = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
        return pa.RecordBatch.from_arrays([columns[0], failed, digests, columns[2]], names=[*schema.names, "part"])

    rows = text_bytes(docs.select("doc_id", "text", "source"), keep=(F.coalesce("source", F.lit("")).alias("part"),))
    return map_rows(rows, work, "doc_id long, failed int, digest binary, part string")


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``failed`` (bits of all filters) and how many documents, good ones and toxic ones are alike in both.

    Of equal texts, all but those with the smallest id fail the last filter.
    """
    rows = stored(document_failures(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID))), "filter-failures")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    flags = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("quality").eqNullSafe(1).cast("long")).alias("good"),
        F.max(F.col("toxic").eqNullSafe(1).cast("long")).alias("toxic"),
    )
    copy = 1 << len(TEXT_FILTERS)
    # Every row counts as a copy at first; the first of each text then changes cells.
    every = rows.select("doc_id", "part", (F.col("failed") + copy).alias("failed"), F.lit(1).alias("n"))
    leading = rows.join(first, ["doc_id", "digest"], "left_semi")
    moved = leading.select("doc_id", "part", F.explode(F.array(
        F.struct((F.col("failed") + copy).alias("failed"), F.lit(-1).alias("n")),
        F.struct("failed", F.lit(1).alias("n")),
    )).alias("cell")).select("doc_id", "part", "cell.*")
    return (
        every.union(moved).join(flags, "doc_id", "left").groupBy("part", "failed")
        .agg(F.sum("n").alias("n"), *[F.sum(F.col("n") * F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")])
    )


def survivors(cells: np.ndarray) -> np.ndarray:
    """What survives each set of filters, from what each combination of failures holds.

    ``cells`` and the result have one row per set, as bits. The walk runs
    through the sets in Gray-code order. Each cell counts those of its failures
    whose filters are on, and leaves or joins the survivors as that number
    rises from zero or falls to it.
    """
    sets = np.arange(len(cells))
    active = np.zeros(len(cells), np.int64)
    states = np.empty_like(cells)
    running, on = cells.sum(axis=0), 0
    states[0] = running
    for step in range(1, len(cells)):
        bit = step & -step
        fails = (sets & bit) > 0
        on ^= bit
        if on & bit:
            running = running - cells[fails & (active == 0)].sum(axis=0)
            active[fails] += 1
        else:
            active[fails] -= 1
            running = running + cells[fails & (active == 0)].sum(axis=0)
        states[on] = running
    return states


def audit_part(cells: np.ndarray, letters: str) -> list[tuple]:
    """One row per order of the filters and step in it, for one part of the corpus."""
    states, sets = survivors(cells), np.arange(len(cells))
    size = len(letters)
    shapley = {}
    for bit, letter in enumerate(letters):
        without = sets[(sets >> bit & 1) == 0]
        removed = states[without, 0] - states[without | 1 << bit, 0]
        orders = [factorial(int(s).bit_count()) * factorial(size - 1 - int(s).bit_count()) for s in without]
        shapley[letter] = sum(n * int(r) for n, r in zip(orders, removed))
    failing = {letter: int(cells[sets >> bit & 1 == 1, 0].sum()) for bit, letter in enumerate(letters)}
    rows = []
    for order in permutations(letters):
        on = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << letters.index(letter)
            removed, good, toxic = (int(x) for x in states[on] - states[on | bit])
            on |= bit
            rows.append((
                "".join(order), step, int(states[on, 0]), removed, failing[letter] - removed, int(cells[bit, 0]),
                good, toxic, shapley[letter],
            ))
    return rows


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of each order, for every source.

    ``docs`` has ``doc_id``, ``text`` and ``source``, ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``; other columns are not read. Per ``part`` (a
    source; null counts as empty), ``filter_order`` and ``step``: documents
    ``kept`` after the step and ``removed`` by it, those that fail its filter
    but were removed before (``redundant``), those that fail it alone
    (``unique_fails``), good and toxic ones removed, and the filter's removals
    summed over all orders (``shapley``).

    Null texts count as empty. Rows that share id and text are one document
    listed twice: neither is a copy of the other. Rows without an id come after
    all others. No documents give no rows.
    """
    letters = TEXT_FILTERS + COPY_FILTER
    cell = F.struct("failed", *COUNTS)
    parts = failure_cells(docs, labels).groupBy("part").agg(F.collect_list(cell).alias("cells"))
    names = [field.split()[0] for field in AUDIT.split(",")][1:]

    def work(columns: list) -> pa.RecordBatch:
        part, rows = [], []
        for name, found in zip(columns[0].to_pylist(), columns[1].to_pylist()):
            cells = np.zeros((1 << len(letters), len(COUNTS)), np.int64)
            for c in found:
                cells[c["failed"]] = [c[k] for k in COUNTS]
            audited = audit_part(cells, letters)
            part += [name] * len(audited)
            rows += audited
        kinds = [pa.string(), pa.int32(), *[pa.int64()] * 7]
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.RecordBatch.from_arrays(
            [pa.array(part, pa.string()), *[pa.array(c, k) for c, k in zip(columns, kinds)]], names=["part", *names]
        )

    return map_rows(parts, work, AUDIT, at_once=100)
