"""Intermediate tables in the shared folder, and components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.session import fresh_folder


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once to the shared folder and read back.

    Later steps read the files, so a lost executor costs no earlier step, and
    a step that runs twice sees the same rows.
    """
    path = fresh_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to.

    ``edges`` has ``a`` and ``b``. Each round hangs all neighbours of a node
    under the smallest of them, first the larger ones and then the smaller,
    until only stars are left; their number of rounds grows with the logarithm
    of the graph. Minima are combined before the shuffle, so a node with many
    neighbours needs no task that holds them all.
    """

    def hang(links: DataFrame, larger: bool) -> DataFrame:
        ways = links if not larger else links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        joined = ways.join(least, "a")
        moved = joined.where("b > a") if larger else joined
        hung = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger:
            hung = hung.union(least.select("a", F.col("least").alias("b")))
        return hung.where("a <> b").distinct()

    # From the larger node to the smaller one.
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = stored(hang(hang(links, True), False), "components")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    centres = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
