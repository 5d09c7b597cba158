"""The typed store: stored bars, their indicators, load log and security catalog on Parquet.

Layout under one root folder::

    ohlcv_daily/month=yyyymm/write=.../...    bars + delivery provenance, by month
    ohlcv_hourly/month=yyyymm/write=.../...
    indicators_daily/month=yyyymm/write=.../...
    load_log/v00000001/...                    one row per (symbol, interval)
    securities/v00000001/...                  one row per symbol

Only the months an incoming batch touches are read, merged and replaced, all at
once. The two small tables are replaced as a whole, by complete versions. One
writer at a time is assumed.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake import schemas
from tickerlake.functions.clock import month_key
from tickerlake.operators.bars import latest_per_key
from tickerlake.sources.months import MonthlyTable
from tickerlake.sources.versions import VersionedTable


def _physical(target: StructType) -> StructType:
    prov = [f for f in schemas.DAILY_DELIVERIES.fields if f.name in schemas.PROVENANCE]
    return StructType(list(target.fields) + prov)


class MarketStore:
    """Read and write the stored tables under ``root``."""

    TABLES = {
        "daily": ("ohlcv_daily", schemas.OHLCV_DAILY, schemas.DAILY_KEY, "date"),
        "hourly": ("ohlcv_hourly", schemas.OHLCV_HOURLY, schemas.HOURLY_KEY, "ts"),
    }

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._load_log = VersionedTable(spark, self.path("load_log"), schemas.LOAD_LOG)
        self._securities = VersionedTable(spark, self.path("securities"), schemas.SECURITIES)
        self.bar_tables = {
            interval: MonthlyTable(spark, self.path(name), _physical(target), key, time)
            for interval, (name, target, key, time) in self.TABLES.items()
        }
        self.indicator_table = MonthlyTable(
            spark, self.path("indicators_daily"), schemas.STORED_INDICATORS, schemas.DAILY_KEY, "date"
        )

    def path(self, name: str) -> str:
        return posixpath.join(self.root, name)

    # --- bars --------------------------------------------------------------

    def bars(self, interval: str, with_provenance: bool = False, months: Iterable[int] | None = None) -> DataFrame:
        """Stored bars with the declared schema; empty when nothing is stored yet."""
        target = self.TABLES[interval][1]
        cols = schemas.columns(target) + (list(schemas.PROVENANCE) if with_provenance else [])
        return self.bar_tables[interval].read(months).select(*cols)

    def merge_bars(self, interval: str, incoming: DataFrame) -> None:
        """Merge cleaned deliveries (with provenance) into the stored bars.

        Per key the greatest (fetched_at, batch_id, seq) wins, so a replay or an
        out-of-order batch changes nothing. Only touched months are read and
        replaced.
        """
        _, target, key, time = self.TABLES[interval]
        table = self.bar_tables[interval]
        new = incoming.select(*schemas.columns(target), *schemas.PROVENANCE)
        first_load = not table.parts()
        if not first_load:
            touched = [row[0] for row in new.select(month_key(time)).distinct().collect()]
            new = table.read(touched).unionByName(new)
        # A first load holds years of bars, which need not move once more to be written by month.
        table.replace(latest_per_key(new, key), gather=not first_load)

    def indicators(self, months: Iterable[int] | None = None) -> DataFrame:
        """Stored daily indicators, as of their last update."""
        return self.indicator_table.read(months).select(*schemas.columns(schemas.DAILY_INDICATORS))

    # --- small tables -----------------------------------------------------------

    def load_log(self) -> DataFrame:
        return self._load_log.read()

    def replace_load_log(self, df: DataFrame) -> None:
        self._load_log.replace(df)

    def securities(self) -> DataFrame:
        return self._securities.read()

    def replace_securities(self, df: DataFrame) -> None:
        self._securities.replace(df)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """A stored catalog read with the current twelve-column schema.

    An older catalog without ``security_type`` reads it as null; columns
    outside the schema are dropped.
    """
    return spark.read.schema(schemas.SECURITIES).parquet(path).select(*schemas.columns(schemas.SECURITIES))


def widen_catalog(df: DataFrame) -> DataFrame:
    """The same for a catalog already loaded as a DataFrame."""
    cols = []
    for f in schemas.SECURITIES.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
