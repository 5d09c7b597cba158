"""Readers for the landing zone: vendor deliveries, request log, directories.

A landing folder holds one Parquet dataset per table (``daily_bars.parquet``,
``fetch_batches.parquet`` ...).  Every read passes the declared schema, so a
missing column reads as null and nothing is inferred.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerlake import schemas

LANDED_SCHEMAS: dict[str, StructType] = {
    "daily_bars": schemas.DAILY_DELIVERIES,
    "hourly_bars": schemas.HOURLY_DELIVERIES,
    "fetch_batches": schemas.FETCH_BATCHES,
    "corporate_actions": schemas.CORPORATE_ACTIONS,
    "load_journal": schemas.LOAD_LOG,
    "security_catalog": schemas.SECURITIES,
    "nasdaq_listed": schemas.NASDAQ_DIRECTORY,
    "other_listed": schemas.OTHER_DIRECTORY,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table with its declared schema."""
    return spark.read.schema(LANDED_SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Landing:
    """Lazy handles on every table of one landing folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.root, name)

    def table_path(self, name: str) -> str:
        return table_path(self.root, name)

    @property
    def daily_bars(self) -> DataFrame:
        return self.table("daily_bars")

    @property
    def hourly_bars(self) -> DataFrame:
        return self.table("hourly_bars")

    @property
    def fetch_batches(self) -> DataFrame:
        return self.table("fetch_batches")

    @property
    def corporate_actions(self) -> DataFrame:
        return self.table("corporate_actions")

    @property
    def load_journal(self) -> DataFrame:
        return self.table("load_journal")

    @property
    def security_catalog(self) -> DataFrame:
        return self.table("security_catalog")

    @property
    def nasdaq_listed(self) -> DataFrame:
        return self.table("nasdaq_listed")

    @property
    def other_listed(self) -> DataFrame:
        return self.table("other_listed")

    def deliveries(self, interval: str) -> DataFrame:
        return self.daily_bars if interval == "daily" else self.hourly_bars
