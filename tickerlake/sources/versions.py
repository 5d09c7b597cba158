"""Small tables that are replaced as a whole.

Each replacement writes a new numbered folder, and readers take the newest one
that was written to its end.  A stop midway leaves an unfinished folder that
nobody reads, so the table stays as it was.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and ``path`` as it names it."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def path_exists(spark: SparkSession, path: str) -> bool:
    files, at = file_system(spark, path)
    return bool(files.exists(at))


class VersionedTable:
    """One table under ``path``; one writer at a time is assumed."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._written: list[str] = []

    def _versions(self) -> list[int]:
        files, at = file_system(self.spark, self.path)
        if not files.exists(at):
            return []
        names = [status.getPath().getName() for status in files.listStatus(at)]
        return sorted(int(name[1:]) for name in names if name[:1] == "v" and name[1:].isdigit())

    def _folder(self, version: int) -> str:
        return posixpath.join(self.path, f"v{version:08d}")

    def read(self) -> DataFrame:
        """The newest complete version; no rows before the first."""
        for version in reversed(self._versions()):
            if path_exists(self.spark, posixpath.join(self._folder(version), "_SUCCESS")):
                return self.spark.read.schema(self.schema).parquet(self._folder(version))
        return self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows``, which may derive from the current version, as the next one.

        The version before stays for readers that still hold it; older ones are
        deleted if this object wrote them.
        """
        folder = self._folder(max(self._versions(), default=0) + 1)
        rows.select(*self.schema.fieldNames()).write.parquet(folder)
        self._written.append(folder)
        while len(self._written) > 2:
            files, at = file_system(self.spark, self._written.pop(0))
            files.delete(at, True)
