"""Report jobs over a landing folder: chart data, slices, events, zones, status."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import reports as ops
from tickerlake.operators.bars import dated_rows, daily_store, hourly_store
from tickerlake.operators.ema import ema_indicators
from tickerlake.operators.indicators import daily_indicators
from tickerlake.operators.windows import symbol_tasks
from tickerlake.plans.indicators.jobs import publish_views, stored_daily
from tickerlake.sources.landing import Landing


def chart_dataset(
    spark: SparkSession, root: str, symbols: Iterable[str] | None = None, start: str | None = None, end: str | None = None
) -> DataFrame:
    deliveries = Landing(spark, root).daily_bars
    tasks = symbol_tasks(deliveries)
    return ops.chart_dataset(daily_store(deliveries), symbols, start, end, dates=dated_rows(deliveries), tasks=tasks)


def symbol_range_slice(
    spark: SparkSession, root: str, symbol: str = "qmx", start: str | None = None, end: str | None = None
) -> DataFrame:
    deliveries = Landing(spark, root).daily_bars
    return ops.symbol_range_slice(daily_store(deliveries), symbol, start, end, dates=dated_rows(deliveries))


def cross_events(spark: SparkSession, root: str) -> DataFrame:
    return ops.cross_events(daily_indicators(stored_daily(spark, root)))


def oscillator_zones(spark: SparkSession, root: str) -> DataFrame:
    return ops.oscillator_zones(ops.indicators_with_macd(stored_daily(spark, root)))


def recent_macd(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return ops.recent_rows(ema_indicators(stored_daily(spark, root)), n)


def status_report(spark: SparkSession, root: str) -> DataFrame:
    """Active securities, stored bar counts, indicator views and load-log counts by interval and status.

    Both indicator views are created first. Whether they exist is asked of the
    session's catalog; no row of theirs is read.
    """
    landing = Landing(spark, root)
    daily = daily_store(landing.daily_bars)
    views = publish_views(spark, daily)
    return ops.status_rows(
        spark,
        landing.security_catalog,
        daily,
        hourly_store(landing.hourly_bars),
        landing.load_journal,
        {view: spark.catalog.tableExists(view) for view in views},
    )


def history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Holes in stored daily histories, which only a backfill repairs."""
    return ops.history_gaps(daily_store(Landing(spark, root).daily_bars))


def stale_symbols(spark: SparkSession, root: str, max_behind: int = 5) -> DataFrame:
    """Active catalog symbols lagging the latest stored trading day by more than max_behind sessions."""
    landing = Landing(spark, root)
    return ops.stale_symbols(landing.security_catalog, daily_store(landing.daily_bars), max_behind)
