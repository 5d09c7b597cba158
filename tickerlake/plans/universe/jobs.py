"""Security-master jobs over a landing folder's directory feeds and catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import universe as ops
from tickerlake.plans.universe.replay import replay_catalog, update_stored_catalog
from tickerlake.session import fresh_folder
from tickerlake.sources import directory
from tickerlake.sources.landing import Landing
from tickerlake.sources.store import MarketStore, read_catalog


def _feeds(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, Landing]:
    landing = Landing(spark, root)
    return landing.nasdaq_listed, landing.other_listed, landing


def directory_scan(spark: SparkSession, root: str) -> DataFrame:
    n, o, _ = _feeds(spark, root)
    return directory.directory_scan(n, o)


def drop_test_issues(spark: SparkSession, root: str) -> DataFrame:
    n, o, _ = _feeds(spark, root)
    return directory.drop_test_issues(directory.directory_scan(n, o)).select("feed", "file_date", "line_no", "first_field")


def normalize_symbols(spark: SparkSession, root: str) -> DataFrame:
    n, o, _ = _feeds(spark, root)
    return ops.normalize_symbols(n, o)


def valid_symbols(spark: SparkSession, root: str) -> DataFrame:
    n, o, _ = _feeds(spark, root)
    return ops.valid_symbols(n, o)


def classify_securities(spark: SparkSession, root: str) -> DataFrame:
    n, o, _ = _feeds(spark, root)
    return ops.classify_securities(n, o)


def decode_exchange(spark: SparkSession, root: str) -> DataFrame:
    _, o, _ = _feeds(spark, root)
    return ops.decode_exchanges(o)


def nasdaq_listings(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    n, _, _ = _feeds(spark, root)
    return ops.nasdaq_listings(n, day)


def other_listings(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    _, o, _ = _feeds(spark, root)
    return ops.other_listings(o, day)


def union_listings(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    n, o, _ = _feeds(spark, root)
    return ops.union_listings(n, o, day)


def dedupe_listings(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    n, o, _ = _feeds(spark, root)
    return ops.dedupe_listings(n, o, day)


def build_universe(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    n, o, _ = _feeds(spark, root)
    return ops.build_universe(n, o, day)


def _day_or_first(n: DataFrame, o: DataFrame, day: str | None):
    return ops.as_date(day, ops.earliest_file_date(n, o))


def upsert_securities(spark: SparkSession, root: str, day: str | None = None, now: str | None = None) -> DataFrame:
    n, o, landing = _feeds(spark, root)
    d = _day_or_first(n, o, day)
    return ops.upsert_securities(landing.security_catalog, ops.build_universe(n, o, d), d, now)


def deactivate_delisted(spark: SparkSession, root: str, day: str | None = None, now: str | None = None) -> DataFrame:
    n, o, landing = _feeds(spark, root)
    d = _day_or_first(n, o, day)
    return ops.deactivate_delisted(landing.security_catalog, ops.build_universe(n, o, d), ops.as_timestamp(now, d))


def update_universe(spark: SparkSession, root: str, day: str | None = None, now: str | None = None) -> DataFrame:
    """Apply one day's listings (default: the earliest day) to a stored copy of the catalog.

    The update replaces the stored catalog, reports the active count and is
    refused, leaving the catalog unchanged, on a day without listings.
    """
    n, o, landing = _feeds(spark, root)
    days = n.select("file_date").unionByName(o.select("file_date"))
    d = dt.date.fromisoformat(day) if day else days.agg(F.min("file_date")).first()[0]
    stamp = dt.datetime.fromisoformat(now) if now else None
    store = MarketStore(spark, fresh_folder(spark, "store"))
    store.replace_securities(landing.security_catalog)
    update_stored_catalog(store, n, o, d, stamp)
    return store.securities()


def catalog_replay(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Replay every directory day in order onto the landed catalog (resumable)."""
    n, o, landing = _feeds(spark, root)
    return replay_catalog(spark, landing.security_catalog, n, o, folder or fresh_folder(spark, "catalog-replay"))


def universe_history(spark: SparkSession, root: str) -> DataFrame:
    """When each symbol was listed, for screens as of a past day."""
    n, o, _ = _feeds(spark, root)
    return ops.listing_intervals(ops.daily_universes(n, o))


def schema_add_column(spark: SparkSession, root: str) -> DataFrame:
    """The landed catalog read with the current declared schema."""
    return read_catalog(spark, Landing(spark, root).table_path("security_catalog"))


def active_count(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.count_if(F.col("is_active").eqNullSafe(True)).alias("active"))
