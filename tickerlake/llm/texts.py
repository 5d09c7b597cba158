"""Text columns handed to Python workers as bytes, a batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: tuple[Column, ...] = ()) -> DataFrame:
    """The key, the UTF-8 bytes of the text, a null text as empty bytes, and further columns."""
    return docs.select(
        F.col(key).cast("long").alias("doc_id"),
        F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"),
        *keep,
    )


def map_rows(
    rows: DataFrame, work: Callable[[list], list], schema: str, at_once: int = 1000
) -> DataFrame:
    """``work`` turns up to ``at_once`` column tuples into output columns.

    Large batches are cut so that a worker holds the results of few texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                part = batch.slice(start, at_once)
                yield work(part.columns)

    return rows.mapInArrow(run, schema)


class Memo(dict):
    """Results of a function of one argument, kept for the last keys seen.

    When ``limit`` results are held, they become the older generation, from
    which those still in use return; the rest are forgotten. Results for long
    keys, which seldom return, aren't kept.
    """

    def __init__(self, function: Callable, limit: int = 250_000):
        super().__init__()
        self.function, self.limit, self.older = function, limit, {}

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
            if len(key) > 64:
                return value
        self[key] = value
        return value
