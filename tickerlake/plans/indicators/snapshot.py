"""The stored daily indicators, brought up to date after each load.

A load changes few bars, but a changed bar changes its own indicators and may
change all later ones of its symbol. Each stored month notes the write of the
bars it was computed from, so an update looks for changed bars only in months
written since, then recomputes each symbol from its earliest changed bar on. The
longest window tells how many bars before that one are needed; running totals
carry on from the last row before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.clock import month_key
from tickerlake.operators.indicators import by_symbol, daily_indicators
from tickerlake.operators.windows import symbol_tasks
from tickerlake.params import IndicatorParams
from tickerlake.sources.store import MarketStore

# Months that usually hold the bars of the longest window; symbols with gaps get all of their history.
WARM_UP_MONTHS = 14
# Rows of so few months are brought together by month before they are written. Those of long histories, several times
# as wide as bars, are written by the tasks that computed them; larger tasks keep the files of a month few.
GATHERED_MONTHS, WRITTEN_A_TASK = 12, 1_000_000


def bar_hash() -> Column:
    """A hash of the values that indicators depend on, with nulls told apart."""
    values = [F.col(c) for c in ("high", "low", "close", "adj_close", "volume")]
    return F.xxhash64(*values, *[v.isNull() for v in values])


def longest_window(p: IndicatorParams) -> int:
    """Bars before a row that its indicators may depend on."""
    return max(p.hilo_window, p.cross_slow, *p.sma_windows, *p.roc_windows, p.rsi_period, p.atr_period) + p.stoch_k + p.stoch_d


def changed_bars(store: MarketStore, months: list[int]) -> DataFrame:
    """``symbol`` and ``since``, its earliest bar in ``months`` that differs from what the indicators saw."""
    known = store.indicator_table.parts().keys() & set(months)
    # Every bar of a month without indicators is new.
    changed = store.bars("daily", months=set(months) - known).select("symbol", "date")
    if known:
        now = store.bars("daily", months=known).select("symbol", "date", bar_hash().alias("now"))
        seen = store.indicator_table.read(known).select("symbol", "date", "bar_hash")
        both = now.join(seen, ["symbol", "date"], "full").where(~F.col("now").eqNullSafe(F.col("bar_hash")))
        changed = changed.unionByName(both.select("symbol", "date"))
    return changed.groupBy("symbol").agg(F.min("date").alias("since"))


def update_indicators(store: MarketStore) -> None:
    """Make the stored indicators equal those of the bars stored now.

    Repeating it changes nothing, and after a stop the next update does the work
    of both.
    """
    p = IndicatorParams()
    table, written = store.indicator_table, store.bar_tables["daily"].parts()
    seen = table.parts()
    stale = [m for m, part in written.items() if m not in seen or seen[m].source != part.write]
    if not stale:
        return
    changed = changed_bars(store, stale).checkpoint(eager=True)
    warm_up = F.add_months(F.min("since"), -WARM_UP_MONTHS)
    first, enough = changed.agg(month_key(F.min("since")), month_key(warm_up)).first()
    sources = {m: part.write for m, part in written.items() if m in stale or (first is not None and m >= first)}
    if first is None:
        table.replace(table.read([]), sources)
        return
    near, far = [m for m in written if m >= enough], [m for m in written if m < enough]
    # Tables of one row a symbol are small enough for every task, so no bar is moved to meet them.
    changed = F.broadcast(changed)
    history = store.bars("daily", months=near).join(changed, "symbol")
    # The last row that stays, from which running totals carry on.
    last = (
        table.read(near).join(changed, "symbol").where("date < since")
        .groupBy("symbol").agg(F.max(F.struct("date", "obv", "nth")).alias("last"))
    )
    if far:
        held = history.groupBy("symbol").agg(F.count_if(F.col("date") < F.col("since")).alias("held"))
        known = changed.join(held, "symbol", "left").join(last, "symbol", "left")
        n_held = F.coalesce("held", F.lit(0))
        short = known.where((n_held < longest_window(p)) & ~n_held.eqNullSafe(F.col("last.nth")))
        short = short.select("symbol", "since").checkpoint(eager=True)
        if not short.isEmpty():
            history = history.unionByName(store.bars("daily", months=far).join(F.broadcast(short), "symbol"))
    history = history.repartition(symbol_tasks(store.bars("daily", months=near), WRITTEN_A_TASK), "symbol")
    numbered = history.withColumn("nth", F.row_number().over(by_symbol()).cast("long")).withColumn("bar_hash", bar_hash())
    computed = daily_indicators(numbered, p, carry=("nth", "bar_hash", "since")).join(F.broadcast(last), "symbol", "left")
    whole = Window.partitionBy("symbol")

    def carried(name: str) -> Column:
        at_last = F.max(F.when(F.col("date") == F.col("last.date"), F.col(name))).over(whole)
        return F.col(name) + F.coalesce(F.col(f"last.{name}") - at_last, F.lit(0))

    new = computed.select(*[carried(c).alias(c) if c in ("obv", "nth") else F.col(c) for c in table.schema.fieldNames()], "since")
    kept = table.read([m for m in seen if m >= first]).join(changed, "symbol", "left").where("since IS NULL OR date < since")
    rows = kept.drop("since").unionByName(new.where("date >= since").drop("since"))
    table.replace(rows, sources, gather=sum(m >= first for m in written) <= GATHERED_MONTHS)


def recent_indicators(store: MarketStore, months: int) -> tuple[DataFrame, DataFrame]:
    """Stored dates with the latest one, and the indicators of the ``months`` before it.

    Only files of those months are opened.
    """
    stored = sorted(store.bar_tables["daily"].parts())
    dates = store.bars("daily", months=stored[-1:]).select("date")
    start = dates.agg(month_key(F.add_months(F.max("date"), -months))).first()[0]
    return dates, store.indicators([m for m in stored if start is not None and m >= start])


