"""Security master: daily listings from two directories, merged into a catalog.

One day's directories become one row per canonical symbol (NASDAQ first, then
file order), classified into nine security types.  The catalog is a dimension
overwritten in place with soft deletes: listed symbols are inserted or
refreshed (keeping ``first_seen``), unlisted ones are switched inactive.
Every step is a join, a union or an aggregate over the whole feed; the
per-symbol rules are native column expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.functions.text import canonical_symbol, decode_exchange, is_flag, is_footer, security_type, strip
from tickerlake.sources.directory import directory_scan, drop_test_issues

LISTING_ROW = ("line_no", "source_symbol", "name", "exchange", "is_etf", "market_category", "financial_status")


def as_date(d: Column | dt.date | str | None, default: Column) -> Column:
    if d is None:
        return default
    if isinstance(d, Column):
        return d
    return F.lit(str(d)).cast("date")


def as_timestamp(ts: Column | dt.datetime | str | None, day: Column) -> Column:
    """``now`` of a catalog update: given, else 06:00 of the listing day."""
    if ts is None:
        return F.timestamp_add("HOUR", F.lit(6), day.cast("timestamp_ntz"))
    if isinstance(ts, Column):
        return ts
    return F.lit(str(ts)).cast("timestamp_ntz")


def latest_file_date(*feeds: DataFrame) -> Column:
    """Scalar subquery: the latest file day among the feeds."""
    days = feeds[0].select("file_date")
    for f in feeds[1:]:
        days = days.unionByName(f.select("file_date"))
    return days.select(F.max("file_date")).scalar()


def earliest_file_date(*feeds: DataFrame) -> Column:
    days = feeds[0].select("file_date")
    for f in feeds[1:]:
        days = days.unionByName(f.select("file_date"))
    return days.select(F.min("file_date")).scalar()


# --- Per-row projections over the whole feed --------------------------------


def normalize_symbols(nasdaq: DataFrame, other: DataFrame) -> DataFrame:
    """Raw first fields of both feeds -> stripped source symbol and canonical symbol."""
    rows = drop_test_issues(directory_scan(nasdaq, other)).where(F.col("first_field").isNotNull())
    return rows.select(
        "feed", "file_date", "line_no",
        strip("first_field").alias("source_symbol"),
        canonical_symbol("first_field").alias("symbol"),
    )


def valid_symbols(nasdaq: DataFrame, other: DataFrame) -> DataFrame:
    """Rows that yield a usable canonical symbol (non-null source, non-empty symbol)."""
    return normalize_symbols(nasdaq, other).where(F.col("source_symbol").isNotNull() & (F.col("symbol") != ""))


def classify_securities(nasdaq: DataFrame, other: DataFrame) -> DataFrame:
    """Every valid directory row with its security type."""
    rows = drop_test_issues(directory_scan(nasdaq, other)).where(F.col("first_field").isNotNull())
    rows = rows.select(
        "feed", "file_date", "line_no",
        strip("first_field").alias("source_symbol"),
        canonical_symbol("first_field").alias("symbol"),
        strip("security_name").alias("name"),
        is_flag("etf").alias("is_etf"),
    ).where(F.col("source_symbol").isNotNull() & (F.col("symbol") != ""))
    return rows.select("feed", "file_date", "line_no", "symbol", security_type("symbol", "name", "is_etf").alias("security_type"))


def decode_exchanges(other: DataFrame) -> DataFrame:
    """Venue codes of the other-exchange feed, decoded; footers removed."""
    return other.where(~is_footer("act_symbol")).select(
        "file_date", "line_no", strip("exchange").alias("exchange_code"), decode_exchange("exchange").alias("exchange")
    )


# --- One day's listings -------------------------------------------------------


LISTING_TRAITS = ("source_symbol", "name", "exchange", "is_etf", "market_category", "financial_status")


def _nasdaq_rows(nasdaq: DataFrame) -> DataFrame:
    """Every day's NASDAQ lines as listing rows."""
    return drop_test_issues(nasdaq.where(~is_footer("symbol"))).select(
        "file_date",
        "line_no",
        strip("symbol").alias("source_symbol"),
        strip("security_name").alias("name"),
        F.lit("NASDAQ").alias("exchange"),
        is_flag("etf").alias("is_etf"),
        strip("market_category").alias("market_category"),
        strip("financial_status").alias("financial_status"),
    )


def _other_rows(other: DataFrame) -> DataFrame:
    """Every day's other-exchange lines as listing rows, venues decoded."""
    return drop_test_issues(other.where(~is_footer("act_symbol"))).select(
        "file_date",
        "line_no",
        strip("act_symbol").alias("source_symbol"),
        strip("security_name").alias("name"),
        decode_exchange("exchange").alias("exchange"),
        is_flag("etf").alias("is_etf"),
        F.lit(None).cast("string").alias("market_category"),
        F.lit(None).cast("string").alias("financial_status"),
    )


def _on(rows: DataFrame, day: Column) -> DataFrame:
    return rows.where(F.col("file_date") == day).drop("file_date")


def nasdaq_listings(nasdaq: DataFrame, day: Column | dt.date | str | None = None) -> DataFrame:
    """Day ``day`` of the NASDAQ feed as listing rows (default: the latest day)."""
    return _on(_nasdaq_rows(nasdaq), as_date(day, latest_file_date(nasdaq)))


def other_listings(other: DataFrame, day: Column | dt.date | str | None = None) -> DataFrame:
    """Day ``day`` of the other-exchange feed as listing rows, venues decoded."""
    return _on(_other_rows(other), as_date(day, latest_file_date(other)))


def union_listings(nasdaq: DataFrame, other: DataFrame, day: Column | dt.date | str | None = None) -> DataFrame:
    """Both feeds' listings for one day, NASDAQ (feed_rank 0) first, duplicates kept."""
    d = as_date(day, latest_file_date(nasdaq, other))
    n = nasdaq_listings(nasdaq, d).select(F.lit(0).alias("feed_rank"), *LISTING_ROW)
    o = other_listings(other, d).select(F.lit(1).alias("feed_rank"), *LISTING_ROW)
    return n.unionByName(o)


def _first_per_symbol(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per canonical symbol (and ``keys``): lowest feed_rank, then lowest line_no.

    A ``min(struct(feed_rank, line_no, ...))`` aggregate, combined map-side, so a
    symbol repeated many times never gathers its copies in one task.
    """
    named = rows.where(F.col("source_symbol").isNotNull()).withColumn("symbol", canonical_symbol("source_symbol"))
    first = F.min(F.struct("feed_rank", "line_no", *LISTING_TRAITS)).alias("_first")
    return named.where(F.col("symbol") != "").groupBy(*keys, "symbol").agg(first).select(*keys, "symbol", "_first.*")


def _classified(winners: DataFrame, *keys: str) -> DataFrame:
    return winners.select(
        *keys, "symbol", "source_symbol", "name", "exchange", "is_etf",
        security_type("symbol", "name", "is_etf").alias("security_type"),
        "market_category", "financial_status",
    )


def dedupe_listings(nasdaq: DataFrame, other: DataFrame, day: Column | dt.date | str | None = None) -> DataFrame:
    """One day's listings, one row per canonical symbol, the NASDAQ feed first."""
    return _first_per_symbol(union_listings(nasdaq, other, day))


def build_universe(nasdaq: DataFrame, other: DataFrame, day: Column | dt.date | str | None = None) -> DataFrame:
    """One day's classified listings, one row per canonical symbol."""
    return _classified(dedupe_listings(nasdaq, other, day))


def daily_universes(nasdaq: DataFrame, other: DataFrame) -> DataFrame:
    """The classified listings of every directory day in one pass, by ``file_date`` and ``symbol``."""
    feeds = _nasdaq_rows(nasdaq).withColumn("feed_rank", F.lit(0)).unionByName(
        _other_rows(other).withColumn("feed_rank", F.lit(1))
    )
    dated = feeds.where(F.col("file_date").isNotNull())
    return _classified(_first_per_symbol(dated, "file_date"), "file_date")


def listing_intervals(universes: DataFrame) -> DataFrame:
    """When each symbol was listed: one row per unbroken run of directory days.

    Only days on which anything is listed count, so weekends, holidays and
    empty files end no run.  Name, venue and type are those of the run's last day.
    The table of days is broadcast: one row per day, however many symbols.
    """
    days = universes.select("file_date").distinct()
    numbered = days.withColumn("_day", F.row_number().over(Window.orderBy("file_date")))
    latest = days.select(F.max("file_date")).scalar()
    nth = F.row_number().over(Window.partitionBy("symbol").orderBy("file_date"))
    runs = universes.join(F.broadcast(numbered), "file_date").withColumn("_run", F.col("_day") - nth)
    last = F.max(F.struct("file_date", "name", "exchange", "is_etf", "security_type")).alias("_last")
    return (
        runs.groupBy("symbol", "_run")
        .agg(F.min("file_date").alias("listed_from"), F.count(F.lit(1)).alias("n_days"), last)
        .select(
            "symbol", "listed_from", F.col("_last.file_date").alias("listed_to"), "n_days",
            (F.col("_last.file_date") == latest).alias("is_current"),
            "_last.name", "_last.exchange", "_last.is_etf", "_last.security_type",
        )
    )


# --- Catalog merges -------------------------------------------------------------

_ATTRS = ("source_symbol", "name", "exchange", "is_etf", "security_type", "market_category", "financial_status")


def _merged(catalog: DataFrame, listings: DataFrame, day: Column, now: Column, deactivate: bool) -> DataFrame:
    c = catalog.select(*[F.col(x).alias(f"c_{x}") for x in schemas.columns(schemas.SECURITIES)], F.lit(True).alias("_in_c"))
    n = listings.select(*[F.col(x).alias(f"n_{x}") for x in schemas.LISTING_COLUMNS], F.lit(True).alias("_in_n"))
    j = c.join(n, F.col("c_symbol") == F.col("n_symbol"), "full_outer")
    listed = F.col("_in_n").isNotNull()
    stored = F.col("_in_c").isNotNull()
    to_drop = stored & ~listed & F.coalesce(F.col("c_is_active"), F.lit(True)) if deactivate else F.lit(False)

    def pick(attr: str) -> Column:
        return F.when(listed, F.col(f"n_{attr}")).otherwise(F.col(f"c_{attr}")).alias(attr)

    out = j.select(
        F.coalesce(F.col("c_symbol"), F.col("n_symbol")).alias("symbol"),
        *[pick(a) for a in _ATTRS],
        F.when(listed, F.lit(True)).when(to_drop, F.lit(False)).otherwise(F.col("c_is_active")).alias("is_active"),
        F.when(stored, F.col("c_first_seen")).otherwise(day).alias("first_seen"),
        F.when(listed, day).otherwise(F.col("c_last_seen")).alias("last_seen"),
        F.when(listed | to_drop, now).otherwise(F.col("c_updated_at")).alias("updated_at"),
    )
    return out.select(*schemas.columns(schemas.SECURITIES))


def upsert_securities(
    catalog: DataFrame, listings: DataFrame, day: Column | dt.date | str, now: Column | dt.datetime | str | None = None
) -> DataFrame:
    """Insert new listings, refresh known ones (first_seen kept); unlisted rows untouched."""
    d = as_date(day, F.lit(None).cast("date"))
    return _merged(catalog, listings, d, as_timestamp(now, d), deactivate=False)


def deactivate_delisted(
    catalog: DataFrame, listings: DataFrame, now: Column | dt.datetime | str
) -> DataFrame:
    """Switch catalog rows missing from the listings (and active or null) to inactive.

    No guard: empty listings deactivate every active row.
    """
    now_c = as_timestamp(now, F.lit(None).cast("date"))
    listed = listings.select(F.col("symbol").alias("_sym")).distinct().withColumn("_listed", F.lit(True))
    j = catalog.join(listed, catalog["symbol"] == listed["_sym"], "left")
    drop = F.col("_listed").isNull() & F.coalesce(F.col("is_active"), F.lit(True))
    return j.select(
        *[
            F.when(drop, F.lit(False)).otherwise(F.col("is_active")).alias("is_active")
            if c == "is_active"
            else F.when(drop, now_c).otherwise(F.col("updated_at")).alias("updated_at")
            if c == "updated_at"
            else F.col(c)
            for c in schemas.columns(schemas.SECURITIES)
        ]
    )


def update_universe(
    catalog: DataFrame,
    listings: DataFrame,
    day: Column | dt.date | str,
    now: Column | dt.datetime | str | None = None,
    refuse_empty: bool = True,
) -> DataFrame:
    """Insert, refresh and deactivate in one full outer join.

    With ``refuse_empty`` a day without listings leaves the catalog unchanged;
    the guard is a scalar subquery, so the plan stays lazy.
    """
    d = as_date(day, F.lit(None).cast("date"))
    merged = _merged(catalog, listings, d, as_timestamp(now, d), deactivate=True)
    if not refuse_empty:
        return merged
    has_listings = listings.select((F.count(F.lit(1)) > 0).alias("has")).scalar()
    return merged.where(has_listings).unionByName(catalog.where(~has_listings))
