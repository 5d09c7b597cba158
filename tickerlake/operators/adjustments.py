"""Adjusted closes restated from reported splits and dividends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.numeric import is_present

INFINITE = float("inf")


def latest_reports(actions: DataFrame) -> DataFrame:
    """One row per event: its last report, as corrections replace what came before."""
    report = F.max(F.struct("reported_at", "action_id", "amount")).alias("report")
    return actions.groupBy("symbol", "ex_date", "action").agg(report).select("symbol", "ex_date", "action", "report.amount")


def event_factor(amount: Column, action: Column, close_before: Column) -> Column:
    """What an event does to all earlier prices; 1 where it has no effect."""
    usable = is_present(amount) & (amount > 0) & (amount < INFINITE)
    return (
        F.when(usable & (action == "split"), 1.0 / amount)
        .when(usable & (action == "dividend") & (amount < close_before), 1.0 - amount / close_before)
        .otherwise(1.0)
    )


def restate(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """``bars`` with ``restated``, the close times the factors of all later events.

    Events count from their ex date on, up to the symbol's last bar. A dividend
    is taken in proportion to the last close above 0 before it. Bars and events
    stand in one sequence per symbol, so the closes before events and the
    products after bars take one exchange and two sorts. A symbol's bars and
    events are bounded by the calendar.
    """
    bar = F.struct(*bars.columns)
    # An event lies between the day before it and the bar of its own day.
    sequence = bars.select("symbol", "date", F.lit(1).alias("is_bar"), bar.alias("bar")).unionByName(
        latest_reports(actions).select("symbol", F.col("ex_date").alias("date"), F.lit(0).alias("is_bar"), "action", "amount"),
        allowMissingColumns=True,
    )
    forward = Window.partitionBy("symbol").orderBy("date", "is_bar")
    backward = Window.partitionBy("symbol").orderBy(F.desc("date"), F.desc("is_bar"))
    close = F.col("bar.close")
    close_before = F.last(F.when(close > 0, close), ignorenulls=True).over(forward)
    last_bar = F.max(F.when(F.col("is_bar") == 1, F.col("date"))).over(Window.partitionBy("symbol"))
    factor = F.when(F.col("date") <= F.col("last_bar"), event_factor(F.col("amount"), F.col("action"), F.col("close_before")))
    product = F.product(F.coalesce("factor", F.lit(1.0))).over(backward.rowsBetween(Window.unboundedPreceding, 0))
    return (
        sequence.withColumns({"close_before": close_before, "last_bar": last_bar})
        .withColumn("factor", F.when(F.col("is_bar") == 0, factor))
        .withColumn("later", product)
        .where("is_bar = 1")
        .select("bar.*", (close * F.col("later")).alias("restated"))
    )
