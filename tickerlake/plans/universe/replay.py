"""Daily catalog updates and their replay over every landed directory day.

Each day's update reads the previous day's catalog, so days are applied
strictly in order.  After each day the catalog is written as a snapshot
folder ``day=YYYY-MM-DD`` (which also cuts the plan's lineage); a restart
resumes after the newest complete snapshot.  The per-day work is one
distributed job; the loop runs once per directory day, a count bounded by the
calendar, not by the data.
"""

from __future__ import annotations

import datetime as dt
import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.operators.universe import build_universe, daily_universes, update_universe
from tickerlake.session import fresh_folder
from tickerlake.sources.versions import path_exists

_log = logging.getLogger(__name__)


def _snapshot(folder: str, day: dt.date) -> str:
    return posixpath.join(folder, f"day={day.isoformat()}")


def replay_catalog(
    spark: SparkSession, catalog: DataFrame, nasdaq: DataFrame, other: DataFrame, folder: str
) -> DataFrame:
    """Apply every directory day in order onto ``catalog``; resumable from ``folder``.

    The feeds are read once: all days' listings are written by day, and each
    step reads its own.  Days without listings change nothing.
    """
    path = fresh_folder(spark, "daily-universes")
    universes = daily_universes(nasdaq, other)
    universes.write.partitionBy("file_date").parquet(path)
    listed = spark.read.schema(universes.schema).parquet(path)
    days = [row["file_date"] for row in listed.select("file_date").distinct().orderBy("file_date").collect()]
    current = catalog.select(*schemas.columns(schemas.SECURITIES))
    for day in days:
        snap = _snapshot(folder, day)
        if not path_exists(spark, posixpath.join(snap, "_SUCCESS")):
            listings = listed.where(F.col("file_date") == F.lit(day)).drop("file_date")
            stamp = dt.datetime.combine(day, dt.time(6, 0))
            update_universe(current, listings, day, stamp, refuse_empty=False).write.mode("overwrite").parquet(snap)
        current = spark.read.schema(schemas.SECURITIES).parquet(snap)
    return current.select(*schemas.columns(schemas.SECURITIES))


def active_count(catalog: DataFrame) -> int:
    return catalog.where(F.col("is_active").eqNullSafe(True)).count()


def update_stored_catalog(
    store, nasdaq: DataFrame, other: DataFrame, day: dt.date, now: dt.datetime | None = None,
    catalog: DataFrame | None = None,
) -> int | None:
    """Apply one day's listings to the stored catalog, replace it and return the active count.

    A day without listings is refused: the stored catalog stays as it was and
    None is returned.
    """
    listings = build_universe(nasdaq, other, day)
    if listings.isEmpty():
        _log.warning("no listings on %s: catalog update refused", day)
        return None
    current = store.securities() if catalog is None else catalog
    stamp = now or dt.datetime.combine(day, dt.time(6, 0))
    store.replace_securities(update_universe(current, listings, day, stamp, refuse_empty=False))
    active = active_count(store.securities())
    _log.info("catalog updated for %s: %d active securities", day, active)
    return active
