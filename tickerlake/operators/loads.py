"""Load bookkeeping: work lists, per-request outcomes and the load log.

A load asks the vendor for batches of symbols and logs one outcome per
requested symbol.  The request log (``fetch_batches``) and the landed bars are
tables, so every outcome of every request is one join:
requests exploded to (batch, symbol), left-joined to per-(batch, symbol)
delivery aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.functions.clock import date_as_timestamp, market_time
from tickerlake.functions.numeric import is_present
from tickerlake.operators.ranking import ascending_rank

FAILED_MESSAGE = "batch download failed"
OUTCOME_COLUMNS = ("batch_id", "symbol", "interval", "status", "last_loaded", "error", "updated_at", "n_rows")


def active_symbols(catalog: DataFrame) -> DataFrame:
    """Active catalog symbols with their rank in ascending binary order."""
    active = catalog.where(F.col("is_active").eqNullSafe(True)).select("symbol").distinct()
    return ascending_rank(active, "symbol").select("symbol", "rank")


def completed_symbols(journal: DataFrame, interval: str = "daily") -> DataFrame:
    """Symbols whose logged load for ``interval`` is exactly ``ok``."""
    return journal.where((F.col("interval") == interval) & (F.col("status") == "ok")).select("symbol", "last_loaded")


def pending_symbols(catalog: DataFrame, journal: DataFrame, interval: str = "daily", resume: bool = True) -> DataFrame:
    """Active symbols still to load: all of them, or without those logged ok when resuming."""
    active = catalog.where(F.col("is_active").eqNullSafe(True)).select("symbol").distinct()
    if resume:
        active = active.join(completed_symbols(journal, interval).select("symbol"), "symbol", "left_anti")
    return ascending_rank(active, "symbol").select("symbol", "rank")


def first_n(ranked: DataFrame, n: int | None) -> DataFrame:
    """The first n symbols of a ranked work list; None keeps all, 0 keeps none."""
    if n is None:
        return ranked
    if n < 0:
        raise ValueError("n must not be negative")
    return ranked.where(F.col("rank") <= n)


def work_list(
    catalog: DataFrame, journal: DataFrame, mode: str = "backfill", interval: str = "daily",
    n: int | None = None, resume: bool = True,
) -> DataFrame:
    """Backfill: pending symbols; refresh: every active symbol; first n in order."""
    if mode == "backfill":
        ranked = pending_symbols(catalog, journal, interval, resume)
    elif mode == "refresh":
        ranked = active_symbols(catalog)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return first_n(ranked, n)


def requests(batches: DataFrame) -> DataFrame:
    """One row per request and distinct requested symbol."""
    return batches.select(
        "batch_id", "interval", "mode", "failed", "fetched_at",
        F.explode(F.array_distinct("requested")).alias("symbol"),
    ).where(F.col("symbol").isNotNull())


def delivered(daily_bars: DataFrame | None, hourly_bars: DataFrame | None) -> DataFrame:
    """Per (batch, symbol): valid rows delivered and the newest bar time.

    Daily bar times are the date at midnight, hourly ones New York market time.
    Aggregated with map-side combine, so a symbol present in every batch
    costs one partial row per task.
    """
    parts = []
    if daily_bars is not None:
        parts.append(
            daily_bars.where(is_present("close")).select(
                "batch_id", "symbol", F.lit("daily").alias("interval"), date_as_timestamp("date").alias("bar_time")
            )
        )
    if hourly_bars is not None:
        dtype = hourly_bars.schema["ts"].dataType
        parts.append(
            hourly_bars.where(is_present("close")).select(
                "batch_id", "symbol", F.lit("hourly").alias("interval"),
                market_time("ts", dtype).cast("timestamp_ntz").alias("bar_time"),
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("batch_id", "symbol", "interval").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("bar_time").alias("last_loaded")
    )


def last_bar_per_symbol(daily_bars: DataFrame | None, hourly_bars: DataFrame | None) -> DataFrame:
    """Each batch's delivered symbols with their newest bar time."""
    return delivered(daily_bars, hourly_bars).select("batch_id", "symbol", "interval", "last_loaded")


def load_outcomes(batches: DataFrame, daily_bars: DataFrame | None, hourly_bars: DataFrame | None) -> DataFrame:
    """Status of every requested symbol of every request.

    ``error`` when the request failed, ``ok`` with the newest bar time when it
    delivered valid bars for the symbol, ``empty`` otherwise.
    """
    return outcomes_from(batches, delivered(daily_bars, hourly_bars))


def outcomes_from(batches: DataFrame, got: DataFrame) -> DataFrame:
    """Outcomes of every request given per-(batch, symbol, interval) delivery aggregates."""
    req = requests(batches)
    j = req.join(got, ["batch_id", "symbol", "interval"], "left")
    failed = F.coalesce(F.col("failed"), F.lit(False))
    n = F.coalesce(F.col("n_rows"), F.lit(0))
    status = F.when(failed, F.lit("error")).when(n > 0, F.lit("ok")).otherwise(F.lit("empty"))
    return j.select(
        "batch_id", "symbol", "interval",
        status.alias("status"),
        F.when(~failed & (n > 0), F.col("last_loaded")).alias("last_loaded"),
        F.when(failed, F.lit(FAILED_MESSAGE)).alias("error"),
        F.col("fetched_at").alias("updated_at"),
        F.when(failed, F.lit(0)).otherwise(n).cast("bigint").alias("n_rows"),
    )


def apply_outcomes(journal: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Upsert outcomes into the load log; per (symbol, interval) the latest request wins.

    Latest means greatest (updated_at, batch_id).  Untouched log rows stay.
    """
    ranked = outcomes.select(
        "symbol", "interval",
        F.struct("updated_at", "batch_id", "last_loaded", "status", "error").alias("o"),
    )
    latest = ranked.groupBy("symbol", "interval").agg(F.max("o").alias("o")).select(
        "symbol", "interval", "o.last_loaded", "o.status", "o.error", "o.updated_at"
    )
    kept = journal.select(*schemas.columns(schemas.LOAD_LOG)).join(latest.select(*schemas.LOG_KEY), list(schemas.LOG_KEY), "left_anti")
    return kept.unionByName(latest)


def load_summary(batches: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Rows staged and outcomes per status, by (interval, mode) of the request log."""
    modes = batches.select("interval", "mode").distinct()
    o = outcomes.join(batches.select("batch_id", "mode"), "batch_id")
    agg = o.groupBy("interval", "mode").agg(
        F.sum("n_rows").cast("bigint").alias("rows"),
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "empty").alias("empty"),
        F.count_if(F.col("status") == "error").alias("error"),
    )
    j = modes.join(agg, ["interval", "mode"], "left")
    return j.select(
        "interval", "mode", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "ok", "empty", "error")]
    )


def load_counts(outcomes: DataFrame) -> DataFrame:
    """One-row summary of a load: rows staged and symbols per status."""
    return outcomes.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "empty").alias("empty"),
        F.count_if(F.col("status") == "error").alias("error"),
    )


def log_summary(journal: DataFrame) -> DataFrame:
    """Load-log rows per (interval, status), nulls grouped, in that order."""
    return journal.groupBy("interval", "status").agg(F.count(F.lit(1)).alias("n")).orderBy("interval", "status")


def recent_dates(deliveries: DataFrame, as_of: Column | dt.date | str | None, period: str | int) -> DataFrame:
    """The trading days of a trailing period ending at ``as_of``.

    ``period`` is a number of trading days (``5`` or ``"5d"``) or calendar
    years (``"10y"``).  At most ``period`` rows for a day count, so the
    broadcast of this table is bounded by the parameter, not by the data.
    """
    dates = deliveries.select("date").distinct()
    if as_of is None:
        end = deliveries.select(F.max("date")).scalar()
    elif isinstance(as_of, Column):
        end = as_of
    else:
        end = F.lit(str(as_of)).cast("date")
    dates = dates.where(F.col("date") <= end)
    text = str(period)
    if text.endswith("y"):
        start = F.add_months(end, -12 * int(text[:-1]))
        return dates.where(F.col("date") > start)
    days = int(text[:-1]) if text.endswith("d") else int(text)
    return dates.orderBy(F.col("date").desc()).limit(days)


def price_feed_scan(
    deliveries: DataFrame, symbols: DataFrame, as_of: Column | dt.date | str | None = None, period: str | int = "5d"
) -> DataFrame:
    """Raw landed bars of ``symbols`` within the trailing period, copies and NaN kept."""
    days = recent_dates(deliveries, as_of, period)
    text = str(period)
    if not text.endswith("y"):
        days = F.broadcast(days)
    rows = deliveries.join(days, "date", "left_semi").join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    return rows.select(*deliveries.columns)
