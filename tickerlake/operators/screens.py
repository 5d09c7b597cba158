"""Market screens over the daily indicator set.

The strong-trend screen keeps liquid common stocks whose price sat above
SMA-50 above SMA-200 on most bars of the trailing months, with a rising
SMA-200.  Its plan is: indicators (one shuffle by symbol) -> date filter
above the windows -> per-symbol aggregate on the same partitioning -> join to
the catalog -> ordered top-k.  Thresholds compare unrounded values; the
reported percentages are rounded half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.numeric import round_half_away, safe_div
from tickerlake.params import IndicatorParams, ScreenParams


def latest_date(bars: DataFrame) -> Column:
    """Scalar subquery: the table-wide latest bar date.

    Pass the stored bars, or the delivered rows with a close (``dated_rows``):
    both hold the same dates, and the deliveries need no deduplication
    shuffle to find the greatest one.
    """
    return bars.select(F.max("date")).scalar()


def trailing_months(
    indicators: DataFrame, bars: DataFrame, months: int = 6, p: IndicatorParams = IndicatorParams()
) -> DataFrame:
    """Indicator rows of the last ``months`` calendar months that have both long SMAs.

    The start is the table-wide latest date minus ``months`` months (day clamped
    to the month's end), applied above the windows so warm-up is untouched.
    """
    start = F.add_months(latest_date(bars), -months)
    fast, slow = f"sma_{p.cross_fast}", f"sma_{p.cross_slow}"
    return indicators.where(
        (F.col("date") >= start) & F.col(fast).isNotNull() & F.col(slow).isNotNull()
    ).select("symbol", "date", "adj_close", fast, slow, f"vol_sma_{p.bollinger_window}")


def trend_stats(window_rows: DataFrame, p: IndicatorParams = IndicatorParams()) -> DataFrame:
    """Per symbol: bar count, stacked-uptrend bars, last price and volume, first/last SMA-200.

    ``max_by`` / ``min_by`` keyed on a date that is null where the value is
    null, so "last" skips missing values.
    """
    px, fast, slow = F.col("adj_close"), F.col(f"sma_{p.cross_fast}"), F.col(f"sma_{p.cross_slow}")
    vol = F.col(f"vol_sma_{p.bollinger_window}")
    return window_rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((px > fast) & (fast > slow)).alias("n_strong"),
        F.max_by(px, F.when(px.isNotNull(), F.col("date"))).alias("last_px"),
        F.max_by(vol, F.when(vol.isNotNull(), F.col("date"))).alias("last_vol"),
        F.max_by(slow, F.col("date")).alias("last_200"),
        F.min_by(slow, F.col("date")).alias("first_200"),
    )


def trend_metrics(stats: DataFrame) -> DataFrame:
    """Rounded percentage strong, SMA-200 slope and price."""
    return stats.select(
        "symbol",
        round_half_away(F.lit(100.0) * F.col("n_strong") / F.col("n"), 1).alias("pct_strong"),
        round_half_away(F.lit(100.0) * (safe_div("last_200", "first_200") - F.lit(1.0)), 1).alias("slope_pct"),
        round_half_away("last_px", 2).alias("price"),
    )


def passes_thresholds(s: ScreenParams) -> Column:
    """The screen's floors on unrounded statistics; a null fails.

    The persistence test compares decimals, so 55 strong bars of 100 pass 55%.
    """
    pct = F.lit(Decimal(str(s.pct)))
    persistent = F.col("n_strong").cast("decimal(20,0)") * F.lit(Decimal(100)) >= pct * F.col("n").cast("decimal(20,0)")
    slope = safe_div("last_200", "first_200") - F.lit(1.0)
    cond = (
        (F.col("n") >= F.lit(s.min_bars))
        & persistent
        & (F.col("last_200") > F.col("first_200"))
        & (slope >= F.lit(s.min_slope / 100.0))
        & (F.col("last_px") > F.lit(float(s.min_price)))
        & (F.col("last_vol") > F.lit(float(s.min_vol)))
    )
    return F.coalesce(cond, F.lit(False))


def trend_thresholds(stats: DataFrame, s: ScreenParams = ScreenParams()) -> DataFrame:
    return stats.where(passes_thresholds(s)).select("symbol", "n", "n_strong")


def eligible_securities(catalog: DataFrame, stocks_only: bool = True) -> DataFrame:
    """Active, non-ETF catalog entries (common stocks only by default); nulls fail."""
    cond = F.col("is_active").eqNullSafe(True) & F.col("is_etf").eqNullSafe(False)
    if stocks_only:
        cond = cond & F.col("security_type").eqNullSafe("stock")
    return catalog.where(cond).select("symbol", "name", "security_type")


def screen_eligibility(stats: DataFrame, catalog: DataFrame, stocks_only: bool = True) -> DataFrame:
    """Screened symbols that are eligible catalog entries, with name and type."""
    return stats.select("symbol").join(eligible_securities(catalog, stocks_only), "symbol")


def rank_order() -> list[Column]:
    return [F.col("slope_pct").desc(), F.col("pct_strong").desc(), F.col("symbol").asc()]


def strong_trend(
    indicators: DataFrame,
    bars: DataFrame,
    catalog: DataFrame,
    s: ScreenParams = ScreenParams(),
    p: IndicatorParams = IndicatorParams(),
) -> DataFrame:
    """Liquid stocks in a persistent, rising trend, in rank order."""
    stats = trend_stats(trailing_months(indicators, bars, s.months, p), p)
    passing = stats.where(passes_thresholds(s))
    rows = passing.join(eligible_securities(catalog, s.stocks_only).select("symbol", "name"), "symbol")
    out = rows.select(
        "symbol", "name",
        round_half_away(F.lit(100.0) * F.col("n_strong") / F.col("n"), 1).alias("pct_strong"),
        round_half_away(F.lit(100.0) * (safe_div("last_200", "first_200") - F.lit(1.0)), 1).alias("slope_pct"),
        round_half_away("last_px", 2).alias("price"),
        "n",
    ).orderBy(*rank_order())
    if s.limit:
        out = out.limit(s.limit)
    return out


def top_k(matches: DataFrame, k: int = 20) -> DataFrame:
    """The first k matches in rank order, numbered from 1.

    The limit comes first, so the numbering window sees at most k rows.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    best = matches.orderBy(*rank_order()).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*rank_order())).cast("int").alias("rank"), "symbol", "slope_pct", "pct_strong"
    )


def latest_snapshot(indicators: DataFrame, bars: DataFrame) -> DataFrame:
    """Every symbol's row on the table-wide latest date; stale symbols drop out."""
    return indicators.where(F.col("date") == latest_date(bars))


def oversold(indicators: DataFrame, bars: DataFrame, p: IndicatorParams = IndicatorParams()) -> DataFrame:
    """On the latest date: RSI below 30 while above the long SMA, most oversold first."""
    rsi, trend = f"rsi_{p.rsi_period}", f"sma_{p.trend_sma}"
    rows = latest_snapshot(indicators, bars).where((F.col(rsi) < 30) & (F.col("adj_close") > F.col(trend)))
    return rows.select("symbol", "adj_close", rsi, trend).orderBy(rsi, "symbol")
