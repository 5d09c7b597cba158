"""Reports over indicators and tables: chart data, events, zones, counts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.ema import add_emas, ema_columns
from tickerlake.operators.indicators import by_symbol, daily_columns, daily_indicators
from tickerlake.operators.screens import latest_date
from tickerlake.params import CHART_DAYS, IndicatorParams

JOINED_EMA = ("ema_12", "ema_26", "macd", "macd_signal", "macd_hist")


def indicators_with_macd(bars: DataFrame, p: IndicatorParams = IndicatorParams()) -> DataFrame:
    """Daily indicators plus EMA-fast, EMA-slow and the MACD columns per row.

    Both column sets come from the same bars and keys, so instead of joining
    two window plans on (symbol, date) both are computed on one symbol
    partitioning: the EMA and MACD columns first, on the narrow bar rows, then
    the daily indicators carrying them along.  One shuffle, no join.
    """
    fast, slow = f"ema_{p.macd_fast}", f"ema_{p.macd_slow}"
    spans = sorted({p.macd_fast, p.macd_slow})
    with_rn = bars.withColumn("_rn", F.row_number().over(by_symbol()))
    with_ema = add_emas(with_rn, "adj_close", {s: f"ema_{s}" for s in spans}, p.ema_lookback_mult, rn="_rn")
    with_macd = with_ema.withColumn("macd", F.col(fast) - F.col(slow))
    with_signal = add_emas(with_macd, "macd", {p.macd_signal: "macd_signal"}, p.ema_lookback_mult, rn="_rn")
    with_hist = with_signal.withColumn("macd_hist", F.col("macd") - F.col("macd_signal"))
    carried = (fast, slow, "macd", "macd_signal", "macd_hist")
    return daily_indicators(with_hist, p, carry=carried).select(*daily_columns(p), *carried)


def _date(d: Column | dt.date | str | None, default: Column) -> Column:
    if d is None:
        return default
    if isinstance(d, Column):
        return d
    return F.lit(str(d)).cast("date")


def date_range(
    rows: DataFrame,
    bars: DataFrame,
    symbols: Iterable[str] | None = None,
    start: Column | dt.date | str | None = None,
    end: Column | dt.date | str | None = None,
) -> DataFrame:
    """Rows of the given symbols (upper-cased) between two dates, inclusive.

    ``bars`` supplies the default end date, its greatest ``date``: the stored
    bars or any frame with the same dates, such as the valid deliveries.

    Applied to indicator rows after they are computed on full history; the
    symbol predicate is on the window partition key, so Catalyst pushes it
    through the windows down to the Parquet scan.  Defaults: all symbols, the
    latest stored date, and three years before it.
    """
    end_c = _date(end, latest_date(bars))
    start_c = _date(start, F.date_sub(end_c, CHART_DAYS))
    out = rows
    if symbols is not None:
        wanted = sorted({s.upper() for s in symbols})
        out = out.where(F.col("symbol").isin(wanted))
    return out.where((F.col("date") >= start_c) & (F.col("date") <= end_c))


def chart_dataset(
    bars: DataFrame,
    symbols: Iterable[str] | None = None,
    start: Column | dt.date | str | None = None,
    end: Column | dt.date | str | None = None,
    p: IndicatorParams = IndicatorParams(),
    dates: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Indicator and MACD columns for a date range, ordered by symbol and date.

    The bars are range-partitioned by symbol before the windows: that one
    exchange clusters each symbol for the windows and already orders the
    partitions for the final sort, so the ordered result needs no second
    shuffle and no sampling pass over the windowed rows. ``tasks`` is the number
    of ranges, by default the session's number of shuffle partitions.
    """
    ranged = bars.repartitionByRange(*([tasks] if tasks else []), "symbol")
    rows = date_range(indicators_with_macd(ranged, p), bars if dates is None else dates, symbols, start, end)
    return rows.orderBy("symbol", "date")


def symbol_range_slice(
    bars: DataFrame,
    symbol: str = "qmx",
    start: Column | dt.date | str | None = None,
    end: Column | dt.date | str | None = None,
    p: IndicatorParams = IndicatorParams(),
    dates: DataFrame | None = None,
) -> DataFrame:
    """One symbol's daily indicator rows between two dates, after full-history computation."""
    return date_range(daily_indicators(bars, p), bars if dates is None else dates, [symbol], start, end)


def cross_events(indicators: DataFrame) -> DataFrame:
    """Golden and death crosses as events with date and price."""
    return indicators.where(F.col("golden_cross").eqNullSafe(True) | F.col("death_cross").eqNullSafe(True)).select(
        "symbol", "date", "adj_close",
        F.when(F.col("golden_cross").eqNullSafe(True), F.lit("golden")).otherwise(F.lit("death")).alias("kind"),
    )


def _zone(c: Column, high: float, low: float) -> Column:
    return F.when(c > high, F.lit("overbought")).when(c < low, F.lit("oversold")).when(c.isNotNull(), F.lit("neutral"))


def oscillator_zones(rows: DataFrame, p: IndicatorParams = IndicatorParams()) -> DataFrame:
    """RSI zone (70/30), stochastic zone (80/20) and MACD histogram side per bar."""
    return rows.select(
        "symbol", "date",
        _zone(F.col(f"rsi_{p.rsi_period}"), 70, 30).alias("rsi_zone"),
        _zone(F.col("stoch_k"), 80, 20).alias("stoch_zone"),
        F.when(F.coalesce(F.col("macd_hist"), F.lit(0.0)) < 0, F.lit("negative")).otherwise(F.lit("positive")).alias("macd_side"),
    )


def recent_rows(ema_rows: DataFrame, n: int = 20) -> DataFrame:
    """Each symbol's latest n MACD rows, newest first (rank 1)."""
    if n < 0:
        raise ValueError("n must not be negative")
    newest = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    ranked = ema_rows.select("symbol", "date", "macd", "macd_signal", "macd_hist", F.row_number().over(newest).alias("rank"))
    return ranked.where(F.col("rank") <= n).select(
        "symbol", F.col("rank").cast("int").alias("rank"), "date", "macd", "macd_signal", "macd_hist"
    )


def count_row(df: DataFrame) -> Column:
    """Scalar subquery: the row count of a frame (columns pruned away)."""
    return df.select(F.count(F.lit(1))).scalar()


def table_counts(spark, catalog: DataFrame, daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """One row: active securities, stored daily bars, stored hourly bars."""
    active = catalog.where(F.col("is_active").eqNullSafe(True))
    return spark.range(1).select(
        count_row(active).alias("active_securities"),
        count_row(daily).alias("daily_rows"),
        count_row(hourly).alias("hourly_rows"),
    )


def status_rows(
    spark, catalog: DataFrame, daily: DataFrame, hourly: DataFrame, journal: DataFrame, views: dict[str, bool]
) -> DataFrame:
    """(metric, interval, status, n): table counts, whether ``views`` exist, load-log counts by interval and status."""
    counts = table_counts(spark, catalog, daily, hourly).select(
        "*", *[F.lit(int(present)).alias(view) for view, present in views.items()]
    )
    head = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.lit(None).cast("string").alias("interval"),
                             F.lit(None).cast("string").alias("status"), F.col(m).cast("bigint").alias("n"))
                    for m in counts.columns
                ]
            )
        )
    )
    log = journal.groupBy("interval", "status").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("load_log").alias("metric"), "interval", "status", "n"
    )
    return head.unionByName(log)


def ema_only(rows: DataFrame, p: IndicatorParams = IndicatorParams()) -> DataFrame:
    return rows.select(*ema_columns(p))


def history_gaps(bars: DataFrame) -> DataFrame:
    """Runs of trading days inside a symbol's stored history on which it has no bar.

    Trading days are the dates on which any symbol has a bar; their table has
    one row per day and is broadcast.  Days before a symbol's first bar and
    after its last are no gap.
    """
    order = Window.orderBy("date")
    days = bars.select("date").distinct().select(
        "date",
        F.row_number().over(order).alias("_day"),
        F.lag("date").over(order).alias("gap_end"),
        F.lead("date").over(order).alias("_next"),
    )
    by_symbol = Window.partitionBy("symbol").orderBy("date")
    return (
        bars.select("symbol", "date")
        .join(F.broadcast(days), "date")
        .select(
            "symbol",
            F.lag("_next").over(by_symbol).alias("gap_start"),
            "gap_end",
            (F.col("_day") - F.lag("_day").over(by_symbol) - 1).cast("bigint").alias("n_missing"),
        )
        .where("n_missing > 0")
    )


def stale_symbols(catalog: DataFrame, bars: DataFrame, max_behind: int = 5) -> DataFrame:
    """Active symbols whose newest stored bar is more than ``max_behind`` trading days old.

    Trading days are the distinct stored dates (a calendar-bounded table, one
    row per day), so ``bars_behind`` counts sessions, not calendar days.
    Active symbols without any stored bar are listed with nulls.
    """
    if max_behind < 0:
        raise ValueError("max_behind must not be negative")
    calendar = bars.select("date").distinct()
    ranked = calendar.select("date", F.row_number().over(Window.orderBy("date")).alias("_day"))
    last = bars.groupBy("symbol").agg(F.max("date").alias("last_date"))
    last = last.join(F.broadcast(ranked.withColumnRenamed("date", "last_date")), "last_date", "left")
    latest = ranked.select(F.max("_day")).scalar()
    active = catalog.where(F.col("is_active").eqNullSafe(True)).select("symbol").distinct()
    rows = active.join(last, "symbol", "left").select(
        "symbol", "last_date", (latest - F.col("_day")).cast("int").alias("bars_behind")
    )
    return rows.where(F.col("last_date").isNull() | (F.col("bars_behind") > max_behind))
