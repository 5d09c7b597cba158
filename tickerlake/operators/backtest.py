"""The strong-trend screen as of every month's end, against what happened next.

The six months before one month's end overlap with those before the next. All
days between two neighbouring starts or ends form one segment, so each symbol's
indicators are summed up once per segment, and a month's end puts together the
segments it looks back on.
"""

from __future__ import annotations

import calendar
import datetime as dt
from bisect import bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.screens import passes_thresholds
from tickerlake.params import IndicatorParams, ScreenParams


def months_before(day: dt.date, months: int) -> dt.date:
    """The same day of an earlier month, or that month's last."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def segments(days: list[dt.date], months: int) -> tuple[list[tuple], list[tuple]]:
    """The segment of every trading day, and the segments that each month's end needs.

    The second list has a month's end, the next one, a segment and whether it
    lies before the first, where the screen looks; the rest only tell the price
    at the exit.
    """
    ends = sorted({(d.year, d.month): d for d in sorted(days)}.values())
    starts = [months_before(end, months) for end in ends]
    cuts = sorted({*starts, *(end + dt.timedelta(days=1) for end in ends)})
    segment_of = [(d, bisect_right(cuts, d)) for d in sorted(days)]
    needed = set()
    for start, end, leave in zip(starts, ends, ends[1:]):
        for day, segment in segment_of[bisect_right(segment_of, (start,)) :]:
            if day > leave:
                break
            needed.add((end, leave, segment, day <= end))
    return segment_of, sorted(needed)


def trend_parts(indicators: DataFrame, p: IndicatorParams) -> DataFrame:
    """Per symbol and segment, what trend statistics of any stretch of segments follow from."""
    px, fast, slow = F.col("adj_close"), F.col(f"sma_{p.cross_fast}"), F.col(f"sma_{p.cross_slow}")
    vol = F.col(f"vol_sma_{p.bollinger_window}")
    counted = fast.isNotNull() & slow.isNotNull()

    def dated(value: Column, condition: Column) -> Column:
        return F.when(condition & value.isNotNull(), F.struct("date", value.alias("value")))

    return indicators.groupBy("symbol", "segment").agg(
        F.count_if(counted).alias("n"),
        F.count_if(counted & (px > fast) & (fast > slow)).alias("n_strong"),
        F.max(dated(px, counted)).alias("last_px"),
        F.max(dated(vol, counted)).alias("last_vol"),
        F.max(dated(slow, counted)).alias("last_200"),
        F.min(dated(slow, counted)).alias("first_200"),
        F.max(dated(px, F.lit(True))).alias("exit_px"),
    )


def backtest_trend(
    indicators: DataFrame, bars: DataFrame, catalog: DataFrame,
    s: ScreenParams = ScreenParams(), p: IndicatorParams = IndicatorParams(),
) -> DataFrame:
    """One row per month's end but the last: number and mean return of the picks and of all liquid stocks.

    Returns run from a symbol's last price before the month's end to that before
    the next one, so a halted stock leaves at its last price. Later delistings
    were unknown, so inactive stocks count. The trading days, bounded by the
    calendar, are the only rows that the plan is built from.
    """
    spark = indicators.sparkSession
    days, needed = segments([row[0] for row in bars.select("date").distinct().collect()], s.months)
    segment_of = spark.createDataFrame(days, "date date, segment int")
    looks = spark.createDataFrame(needed, "formation_date date, exit_date date, segment int, before boolean")
    stocks = catalog.where(F.col("is_etf").eqNullSafe(False) & F.col("security_type").eqNullSafe("stock")).select("symbol")
    parts = trend_parts(indicators.join(F.broadcast(segment_of), "date"), p).join(stocks, "symbol", "left_semi")
    before = F.col("before")

    def seen(name: str) -> Column:
        return F.when(before, F.col(name))

    stats = parts.join(F.broadcast(looks), "segment").groupBy("formation_date", "exit_date", "symbol").agg(
        F.sum(F.when(before, F.col("n")).otherwise(0)).alias("n"),
        F.sum(F.when(before, F.col("n_strong")).otherwise(0)).alias("n_strong"),
        *[F.max(seen(c))["value"].alias(c) for c in ("last_px", "last_vol", "last_200")],
        F.min(seen("first_200"))["value"].alias("first_200"),
        F.max("exit_px")["value"].alias("exit_px"),
    )
    liquid = stats.where((F.col("last_px") > s.min_price) & (F.col("last_vol") > s.min_vol))
    picked, gain = passes_thresholds(s), F.col("exit_px") / F.col("last_px") - 1
    results = liquid.groupBy("formation_date").agg(
        F.count_if(picked).alias("n_picks"), F.avg(F.when(picked, gain)).alias("pick_return"),
        F.count(F.lit(1)).alias("n_market"), F.avg(gain).alias("market_return"),
    )
    return looks.select("formation_date", "exit_date").distinct().join(results, "formation_date", "left").select(
        "formation_date", "exit_date", F.coalesce("n_picks", F.lit(0)).alias("n_picks"), "pick_return",
        F.coalesce("n_market", F.lit(0)).alias("n_market"), "market_return",
    )
