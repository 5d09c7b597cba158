"""Backfill and refresh of daily and hourly bars into the typed store.

Write order per load: bars first, then the load log, so a crash between the
two only causes a harmless replay (merges are idempotent).  The work list
stays a DataFrame and semi-joins the landed deliveries; one merge covers all
symbols of the load.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.bars import clean_deliveries
from tickerlake.operators.loads import apply_outcomes, load_counts, load_outcomes, work_list
from tickerlake.sources.landing import Landing
from tickerlake.sources.store import MarketStore

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    rows: int
    ok: int
    empty: int
    error: int


def batches_of(landing: Landing, interval: str, mode: str | None = None) -> DataFrame:
    b = landing.fetch_batches.where(F.col("interval") == interval)
    return b.where(F.col("mode") == mode) if mode else b


def deliveries_for(landing: Landing, batches: DataFrame, interval: str, symbols: DataFrame | None) -> DataFrame:
    """Delivered rows of the given requests, restricted to the work list."""
    rows = landing.deliveries(interval).join(batches.select("batch_id"), "batch_id", "left_semi")
    if symbols is not None:
        rows = rows.join(symbols.select("symbol"), "symbol", "left_semi")
    return rows


def outcomes_for(landing: Landing, batches: DataFrame, interval: str, symbols: DataFrame | None) -> DataFrame:
    daily = landing.daily_bars if interval == "daily" else None
    hourly = landing.hourly_bars if interval == "hourly" else None
    out = load_outcomes(batches, daily, hourly)
    if symbols is not None:
        out = out.join(symbols.select("symbol"), "symbol", "left_semi")
    return out


def run_load(store: MarketStore, interval: str, deliveries: DataFrame, outcomes: DataFrame, log: bool = True) -> LoadReport:
    """Merge bars, then upsert the outcomes into the log, then report counts."""
    store.merge_bars(interval, clean_deliveries(deliveries, interval))
    # One row per request and symbol: small next to the bars, and used twice below.
    outcomes = outcomes.checkpoint(eager=True)
    if log:
        store.replace_load_log(apply_outcomes(store.load_log(), outcomes))
    row = load_counts(outcomes).first()
    report = LoadReport(int(row["rows"]), int(row["ok"]), int(row["empty"]), int(row["error"]))
    _log.info(
        "%s load: %d rows; symbols ok %d, empty %d, error %d",
        interval, report.rows, report.ok, report.empty, report.error,
    )
    return report


def backfill(
    landing: Landing, store: MarketStore, interval: str = "daily", limit: int | None = None, resume: bool = True,
    catalog: DataFrame | None = None,
) -> LoadReport:
    """Load the full history of pending active symbols; a rerun skips those logged ok."""
    catalog = landing.security_catalog if catalog is None else catalog
    # The work list comes from the log this load rewrites: snapshot it first.
    pending = work_list(catalog, store.load_log(), "backfill", interval, limit, resume).checkpoint(eager=True)
    batches = batches_of(landing, interval, "backfill")
    return run_load(
        store, interval,
        deliveries_for(landing, batches, interval, pending),
        outcomes_for(landing, batches, interval, pending),
    )


def refresh(
    landing: Landing, store: MarketStore, interval: str = "daily", limit: int | None = None,
    catalog: DataFrame | None = None,
) -> LoadReport:
    """Top up every active symbol with the short recent deliveries, overwriting revisions."""
    catalog = landing.security_catalog if catalog is None else catalog
    chosen = work_list(catalog, store.load_log(), "refresh", interval, limit).checkpoint(eager=True)
    batches = batches_of(landing, interval, "refresh")
    return run_load(
        store, interval,
        deliveries_for(landing, batches, interval, chosen),
        outcomes_for(landing, batches, interval, chosen),
    )


def load_all(landing: Landing, store: MarketStore, interval: str) -> LoadReport:
    """Apply every landed delivery of an interval and log every request's outcome."""
    batches = batches_of(landing, interval)
    return run_load(store, interval, landing.deliveries(interval), outcomes_for(landing, batches, interval, None))
