"""Large tables kept by calendar month, of which a write replaces whole months at once.

Each write adds its own folder to the months it touches. A small table of parts
names the folder that counts for each month and is replaced last, so readers
see all of a write or none of it, and a stop midway loses nothing.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tickerlake.functions.clock import month_key
from tickerlake.sources.versions import VersionedTable, file_system

MONTH, WRITE = "month", "write"
_PARTS = StructType([
    StructField(MONTH, IntegerType()),
    StructField(WRITE, StringType()),
    # The write of another table that this month was derived from.
    StructField("source", StringType()),
])


@dataclass(frozen=True)
class Part:
    write: str
    source: str | None = None


class MonthlyTable:
    """One table under ``path`` with the columns of ``schema``; one writer at a time is assumed."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str], time: str):
        self.spark, self.path, self.schema, self.key, self.time = spark, path, schema, list(key), time
        self._parts = VersionedTable(spark, posixpath.join(path, "_parts"), _PARTS)
        self._replaced: list[list[str]] = []
        self._written: set[str] = set()

    def parts(self) -> dict[int, Part]:
        """The part that counts for each stored month; their number is bounded by the calendar."""
        return {row[MONTH]: Part(row[WRITE], row["source"]) for row in self._parts.read().collect()}

    def _folder(self, month: int, part: Part) -> str:
        return posixpath.join(self.path, f"{MONTH}={month}", f"{WRITE}={part.write}")

    def read(self, months: Iterable[int] | None = None) -> DataFrame:
        """All rows, or those of some months; other months' files aren't opened."""
        parts = self.parts()
        chosen = parts if months is None else parts.keys() & set(months)
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        placed = StructType([*self.schema.fields, *_PARTS.fields[:2]])
        rows = self.spark.read.schema(placed).option("basePath", self.path)
        return rows.parquet(*[self._folder(m, parts[m]) for m in sorted(chosen)]).select(*self.schema.fieldNames())

    def replace(self, rows: DataFrame, sources: dict[int, str] | None = None, gather: bool = True) -> None:
        """Let ``rows`` be all there is of the months they lie in; other months stay.

        ``rows`` may derive from this table. ``sources`` is noted for its months,
        whether they are replaced or not. Files that this object wrote and then
        replaced twice over are deleted. ``gather`` brings the rows of a month
        together in few files; without it, each task writes a file a month.
        """
        write = uuid.uuid4().hex[:12]
        placed = rows.select(*self.schema.fieldNames(), month_key(self.time).alias(MONTH), F.lit(write).alias(WRITE))
        if gather:
            placed = placed.hint("rebalance", MONTH)
        ordered = placed.sortWithinPartitions(MONTH, WRITE, *self.key)
        ordered.write.mode("append").partitionBy(MONTH, WRITE).option("compression", "zstd").parquet(self.path)
        files, at = file_system(self.spark, posixpath.join(self.path, f"{MONTH}=*", f"{WRITE}={write}"))
        found = [status.getPath().getParent().getName() for status in files.globStatus(at) or []]
        before = self.parts()
        after = before | {int(name.split("=")[1]): Part(write) for name in found}
        noted = {m: Part(part.write, (sources or {}).get(m, part.source)) for m, part in after.items()}
        rows = [(m, part.write, part.source) for m, part in noted.items()]
        self._parts.replace(self.spark.createDataFrame(rows, _PARTS).coalesce(1))
        self._written.add(write)
        self._replaced.append([
            self._folder(m, p) for m, p in before.items() if after[m].write != p.write and p.write in self._written
        ])
        if len(self._replaced) > 2:
            for folder in self._replaced.pop(0):
                files, at = file_system(self.spark, folder)
                files.delete(at, True)
