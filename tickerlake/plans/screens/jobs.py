"""Screen jobs over a landing folder: trend statistics, the strong-trend screen, oversold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake import schemas
from tickerlake.operators import screens as ops
from tickerlake.operators.bars import daily_store, dated_rows
from tickerlake.operators.backtest import backtest_trend
from tickerlake.operators.indicators import daily_indicators
from tickerlake.params import ScreenParams
from tickerlake.plans.indicators.snapshot import recent_indicators
from tickerlake.session import fresh_folder
from tickerlake.sources.export import read_csv, write_ranked_csv
from tickerlake.sources.landing import Landing
from tickerlake.sources.store import MarketStore


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, Landing]:
    """(dates, indicators, landing): dates are the delivered rows that reach the store."""
    landing = Landing(spark, root)
    bars = daily_store(landing.daily_bars)
    return dated_rows(landing.daily_bars), daily_indicators(bars), landing


def trailing_months(spark: SparkSession, root: str, months: int = 6) -> DataFrame:
    dates, ind, _ = _inputs(spark, root)
    return ops.trailing_months(ind, dates, months)


def trend_stats(spark: SparkSession, root: str, months: int = 6) -> DataFrame:
    dates, ind, _ = _inputs(spark, root)
    return ops.trend_stats(ops.trailing_months(ind, dates, months))


def trend_metrics(spark: SparkSession, root: str, months: int = 6) -> DataFrame:
    return ops.trend_metrics(trend_stats(spark, root, months))


def trend_thresholds(spark: SparkSession, root: str, **params) -> DataFrame:
    s = ScreenParams(**params)
    return ops.trend_thresholds(trend_stats(spark, root, s.months), s)


def screen_eligibility(spark: SparkSession, root: str, months: int = 6, stocks_only: bool = True) -> DataFrame:
    dates, ind, landing = _inputs(spark, root)
    stats = ops.trend_stats(ops.trailing_months(ind, dates, months))
    return ops.screen_eligibility(stats, landing.security_catalog, stocks_only)


def strong_trend_screen(spark: SparkSession, root: str, store: MarketStore | None = None, **params) -> DataFrame:
    """Liquid common stocks in a persistent, rising trend, in rank order.

    With a ``store``, its indicators of the last months are read instead of
    computing all of them from the deliveries.
    """
    s = ScreenParams(**params)
    dates, ind, landing = _inputs(spark, root)
    if store is not None:
        dates, ind = recent_indicators(store, s.months)
    return ops.strong_trend(ind, dates, landing.security_catalog, s)


def strong_trend_backtest(spark: SparkSession, root: str, **params) -> DataFrame:
    """The screen as of every month's end, and what its picks and all liquid stocks earned in the next month."""
    landing = Landing(spark, root)
    bars = daily_store(landing.daily_bars)
    return backtest_trend(daily_indicators(bars), dated_rows(landing.daily_bars), landing.security_catalog, ScreenParams(**params))


def screen_top_k(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return ops.top_k(strong_trend_screen(spark, root), k)


def screen_csv_export(spark: SparkSession, root: str, path: str | None = None, **params) -> DataFrame:
    """Write the screen as one CSV file with a header and read it back."""
    out = path or fresh_folder(spark, "screen-csv")
    write_ranked_csv(strong_trend_screen(spark, root, **params), out, ops.rank_order())
    return read_csv(spark, out, schemas.SCREEN_RESULT)


def oversold_screen(spark: SparkSession, root: str, store: MarketStore | None = None) -> DataFrame:
    """Oversold symbols above their long average on the latest date, from stored indicators if a ``store`` is given."""
    dates, ind, _ = _inputs(spark, root)
    if store is not None:
        dates, ind = recent_indicators(store, 0)
    return ops.oversold(ind, dates)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    dates, ind, _ = _inputs(spark, root)
    return ops.latest_snapshot(ind, dates)
