"""Indicator jobs: the stored daily bars of a landing folder -> indicator columns.

Every job computes over each symbol's whole stored history.  Single-indicator
jobs select from the full set; Catalyst prunes the window expressions they do
not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators.bars import clean_deliveries, daily_store, hourly_store
from tickerlake.operators.ema import ema_indicators as ema_set
from tickerlake.operators.indicators import by_symbol, adjusted_high_low as scale_high_low, daily_indicators as daily_set
from tickerlake.operators.indicators import hourly_indicators as hourly_set
from tickerlake.operators.reports import indicators_with_macd
from tickerlake.operators.windows import symbol_tasks
from tickerlake.params import IndicatorParams
from tickerlake.plans.indicators.snapshot import update_indicators
from tickerlake.session import fresh_folder
from tickerlake.sources.landing import Landing
from tickerlake.sources.store import MarketStore

DAILY_VIEW = "v_indicators_daily"
EMA_VIEW = "v_ema_daily"


def stored_daily(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily table derived from the landed deliveries, each symbol's bars in one task of bounded size."""
    deliveries = Landing(spark, root).daily_bars
    return daily_store(deliveries).repartition(symbol_tasks(deliveries), "symbol")


def daily_indicators(spark: SparkSession, root: str, p: IndicatorParams = IndicatorParams()) -> DataFrame:
    return daily_set(stored_daily(spark, root), p)


def ema_indicators(spark: SparkSession, root: str, p: IndicatorParams = IndicatorParams()) -> DataFrame:
    return ema_set(stored_daily(spark, root), p)


def _pick(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return daily_indicators(spark, root).select("symbol", "date", *cols)


def bar_index(spark: SparkSession, root: str) -> DataFrame:
    bars = stored_daily(spark, root)
    return bars.select(
        "symbol", "date",
        F.row_number().over(by_symbol()).cast("bigint").alias("rn"),
        F.lag("adj_close").over(by_symbol()).alias("prev_p"),
    )


def adjusted_high_low(spark: SparkSession, root: str) -> DataFrame:
    return scale_high_low(stored_daily(spark, root)).select("symbol", "date", "adj_high", "adj_low")


def sma(spark: SparkSession, root: str) -> DataFrame:
    return _pick(spark, root, "sma_20", "sma_50", "sma_200")


def daily_return(spark: SparkSession, root: str) -> DataFrame:
    return _pick(spark, root, "ret_1d")


def roc(spark: SparkSession, root: str) -> DataFrame:
    return _pick(spark, root, "roc_20", "roc_60", "roc_120")


def rsi(spark: SparkSession, root: str) -> DataFrame:
    return _pick(spark, root, "rsi_14")


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    return _pick(spark, root, "bb_mid", "bb_upper", "bb_lower", "bb_pctb", "bb_bandwidth")


def atr(spark: SparkSession, root: str) -> DataFrame:
    return _pick(spark, root, "atr_14")


def stochastic(spark: SparkSession, root: str) -> DataFrame:
    return _pick(spark, root, "stoch_k", "stoch_d")


def volume_sma(spark: SparkSession, root: str) -> DataFrame:
    return _pick(spark, root, "vol_sma_20")


def obv(spark: SparkSession, root: str) -> DataFrame:
    return _pick(spark, root, "obv")


def rolling_high_low(spark: SparkSession, root: str) -> DataFrame:
    return _pick(spark, root, "hi_252", "lo_252")


def sma_crosses(spark: SparkSession, root: str) -> DataFrame:
    return _pick(spark, root, "golden_cross", "death_cross")


def above_sma_200(spark: SparkSession, root: str) -> DataFrame:
    return _pick(spark, root, "above_sma_200")


def hourly_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The indicator set over hourly bars, free of false signals from splits and dividends."""
    landing = Landing(spark, root)
    return hourly_set(hourly_store(landing.hourly_bars), daily_store(landing.daily_bars))


def ema(spark: SparkSession, root: str) -> DataFrame:
    return ema_indicators(spark, root).select("symbol", "date", "ema_12", "ema_26", "ema_50", "ema_200")


def macd(spark: SparkSession, root: str) -> DataFrame:
    return ema_indicators(spark, root).select("symbol", "date", "macd", "macd_signal", "macd_hist")


def indicator_ema_join(spark: SparkSession, root: str) -> DataFrame:
    return indicators_with_macd(stored_daily(spark, root))


def indicator_snapshot_store(spark: SparkSession, root: str) -> DataFrame:
    """Store the indicators of all deliveries but the last day's, bring them up to date with those, read them back."""
    rows = Landing(spark, root).daily_bars
    store = MarketStore(spark, fresh_folder(spark, "store"))
    last_day = rows.select(F.max(F.to_date("fetched_at"))).scalar()
    for load in (F.to_date("fetched_at") < last_day, F.to_date("fetched_at") == last_day):
        store.merge_bars("daily", clean_deliveries(rows.where(load), "daily"))
        update_indicators(store)
    return store.indicators()


def publish_views(spark: SparkSession, bars: DataFrame, p: IndicatorParams = IndicatorParams()) -> list[str]:
    """Register both indicator sets as temp views for ad hoc SQL; nothing is stored.

    A query on a view recomputes from ``bars``; a symbol filter is pushed
    through the windows to the scan, so one-symbol queries stay cheap.
    """
    daily_set(bars, p).createOrReplaceTempView(DAILY_VIEW)
    ema_set(bars, p).createOrReplaceTempView(EMA_VIEW)
    return [DAILY_VIEW, EMA_VIEW]


def indicator_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish both views, then report each view's full row count."""
    publish_views(spark, stored_daily(spark, root))
    return spark.sql(
        f"SELECT '{DAILY_VIEW}' AS view_name, (SELECT count(*) FROM {DAILY_VIEW}) AS n_rows "
        f"UNION ALL SELECT '{EMA_VIEW}', (SELECT count(*) FROM {EMA_VIEW})"
    )
