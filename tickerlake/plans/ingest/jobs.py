"""Ingestion jobs over a landing folder: stores, loads, merges, bookkeeping.

Each job takes the session and the landing folder and returns a DataFrame.
Jobs that load write into a fresh store under the session's work folder
(``spark.checkpoint.dir``) and return the stored table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.functions.clock import month_key
from tickerlake.operators import bars as bar_ops
from tickerlake.operators import loads
from tickerlake.operators.adjustments import restate
from tickerlake.operators.reports import table_counts as count_tables
from tickerlake.plans.ingest import pipeline
from tickerlake.session import fresh_folder
from tickerlake.sources.landing import Landing
from tickerlake.sources.store import MarketStore

DEFAULT_CUTOFF = "2026-03-14 00:00:00"


def new_store(spark: SparkSession, landing: Landing) -> MarketStore:
    """A fresh store whose load log starts as the landed journal."""
    store = MarketStore(spark, fresh_folder(spark, "store"))
    store.replace_load_log(landing.load_journal.dropDuplicates())
    return store


# --- Stored tables ---------------------------------------------------------------


def daily_bar_store(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed daily delivery into a fresh store, log every request, read back."""
    landing = Landing(spark, root)
    store = new_store(spark, landing)
    pipeline.load_all(landing, store, "daily")
    return store.bars("daily")


def hourly_bar_store(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed hourly delivery (market time) into a fresh store, read back."""
    landing = Landing(spark, root)
    store = new_store(spark, landing)
    pipeline.load_all(landing, store, "hourly")
    return store.bars("hourly")


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing(spark, root)
    return count_tables(
        spark, landing.security_catalog, bar_ops.daily_store(landing.daily_bars), bar_ops.hourly_store(landing.hourly_bars)
    )


# --- Feed scans and cleaning -------------------------------------------------------


def price_feed_scan(spark: SparkSession, root: str, as_of: str | None = None, period: str | int = "5d") -> DataFrame:
    landing = Landing(spark, root)
    active = landing.security_catalog.where(F.col("is_active").eqNullSafe(True))
    return loads.price_feed_scan(landing.daily_bars, active, as_of, period)


def drop_missing_close(spark: SparkSession, root: str) -> DataFrame:
    return bar_ops.drop_missing_close(Landing(spark, root).daily_bars)


def conform_bars(spark: SparkSession, root: str) -> DataFrame:
    return bar_ops.conform_daily(Landing(spark, root).daily_bars)


def market_time(spark: SparkSession, root: str) -> DataFrame:
    h = Landing(spark, root).hourly_bars
    converted = bar_ops.to_market_time(h.select("batch_id", "seq", F.col("ts").alias("ts_utc"), "ts"))
    return converted.select("batch_id", "seq", "ts_utc", "ts")


# --- Work lists -------------------------------------------------------------------------


def completed_symbols(spark: SparkSession, root: str, interval: str = "daily") -> DataFrame:
    return loads.completed_symbols(Landing(spark, root).load_journal.dropDuplicates(), interval)


def pending_symbols(spark: SparkSession, root: str, interval: str = "daily", resume: bool = True) -> DataFrame:
    landing = Landing(spark, root)
    return loads.pending_symbols(landing.security_catalog, landing.load_journal.dropDuplicates(), interval, resume)


def first_n_symbols(spark: SparkSession, root: str, mode: str = "backfill", interval: str = "daily", n: int = 50) -> DataFrame:
    landing = Landing(spark, root)
    return loads.work_list(landing.security_catalog, landing.load_journal.dropDuplicates(), mode, interval, n)


def active_symbols(spark: SparkSession, root: str) -> DataFrame:
    return loads.active_symbols(Landing(spark, root).security_catalog)


# --- Outcomes and the load log ---------------------------------------------------------


def load_outcomes(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing(spark, root)
    return loads.load_outcomes(landing.fetch_batches, landing.daily_bars, landing.hourly_bars)


def upsert_load_log(spark: SparkSession, root: str) -> DataFrame:
    """Load every delivery of both intervals, bars first, and return the log as it then stands."""
    landing = Landing(spark, root)
    store = new_store(spark, landing)
    for interval in MarketStore.TABLES:
        pipeline.load_all(landing, store, interval)
    return store.load_log()


def last_bar_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing(spark, root)
    return loads.last_bar_per_symbol(landing.daily_bars, landing.hourly_bars)


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing(spark, root)
    outcomes = loads.load_outcomes(landing.fetch_batches, landing.daily_bars, landing.hourly_bars)
    return loads.load_summary(landing.fetch_batches, outcomes)


def load_log_summary(spark: SparkSession, root: str) -> DataFrame:
    return loads.log_summary(Landing(spark, root).load_journal)


# --- Backfill and refresh ----------------------------------------------------------------


def _backfill(spark: SparkSession, root: str, interval: str, resume: bool, limit: int | None) -> DataFrame:
    landing = Landing(spark, root)
    store = new_store(spark, landing)
    pipeline.backfill(landing, store, interval, limit, resume)
    return store.bars(interval)


def _refresh(spark: SparkSession, root: str, interval: str, limit: int | None) -> DataFrame:
    """Build the base from every backfill delivery, then run the refresh on top."""
    landing = Landing(spark, root)
    store = new_store(spark, landing)
    base = pipeline.batches_of(landing, interval, "backfill")
    store.merge_bars(interval, bar_ops.clean_deliveries(pipeline.deliveries_for(landing, base, interval, None), interval))
    pipeline.refresh(landing, store, interval, limit)
    return store.bars(interval)


def backfill_daily(spark: SparkSession, root: str, resume: bool = True, limit: int | None = None) -> DataFrame:
    return _backfill(spark, root, "daily", resume, limit)


def backfill_hourly(spark: SparkSession, root: str, resume: bool = True, limit: int | None = None) -> DataFrame:
    return _backfill(spark, root, "hourly", resume, limit)


def refresh_daily(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    return _refresh(spark, root, "daily", limit)


def refresh_hourly(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    return _refresh(spark, root, "hourly", limit)


def restate_store(store: MarketStore, actions: DataFrame) -> None:
    """Restate the stored adjusted closes from reported splits and dividends.

    Only months in which one changes are written.
    """
    stored = store.bars("daily", with_provenance=True)
    restated = restate(stored, actions)
    changed = ~F.col("adj_close").eqNullSafe(F.col("restated"))
    months = [row[0] for row in restated.where(changed).select(month_key("date")).distinct().collect()]
    if months:
        rows = restated.where(month_key("date").isin(months)).withColumn("adj_close", F.col("restated"))
        store.bar_tables["daily"].replace(rows)


def restate_adjusted_closes(spark: SparkSession, root: str) -> DataFrame:
    """Store every daily delivery, restate the adjusted closes from the reported events, read the bars back."""
    landing = Landing(spark, root)
    store = MarketStore(spark, fresh_folder(spark, "store"))
    store.merge_bars("daily", bar_ops.clean_deliveries(landing.daily_bars, "daily"))
    restate_store(store, landing.corporate_actions)
    return store.bars("daily")


# --- Pure merges ----------------------------------------------------------------------------


def _split_merge(spark: SparkSession, root: str, interval: str, cutoff: str) -> DataFrame:
    landing = Landing(spark, root)
    rows = landing.deliveries(interval)
    at = F.lit(cutoff).cast("timestamp_ntz")
    stored = bar_ops.build_store(rows.where(F.col("fetched_at") < at), interval, with_provenance=True)
    incoming = bar_ops.clean_deliveries(rows.where(F.col("fetched_at") >= at), interval)
    key = schemas.DAILY_KEY if interval == "daily" else schemas.HOURLY_KEY
    target = schemas.OHLCV_DAILY if interval == "daily" else schemas.OHLCV_HOURLY
    return bar_ops.merge_bars(stored, incoming, key).select(*schemas.columns(target))


def upsert_daily_bars(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return _split_merge(spark, root, "daily", cutoff)


def upsert_hourly_bars(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return _split_merge(spark, root, "hourly", cutoff)
