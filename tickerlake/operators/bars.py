"""Bar cleaning, latest-delivery-wins deduplication and merges.

A vendor delivers the same (symbol, date) many times: ten-year backfills, a
resumed backfill, overlapping five-day refreshes, files landed twice.  The
stored table keeps one row per key, taken from the delivery with the greatest
``(fetched_at, batch_id, seq)``.

Deduplication is a ``max(struct(...))`` aggregate rather than a
``row_number`` window: the aggregate combines copies map-side before the
shuffle, so a symbol that rides along in every request (the benchmark) sends
at most one row per key and map task across the network instead of every copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType, TimestampNTZType

from tickerlake import schemas
from tickerlake.functions.clock import market_time
from tickerlake.functions.numeric import is_present, nan_to_null


def _typed(df: DataFrame, name: str, dtype) -> Column:
    if name in df.columns:
        c = F.col(name)
        if isinstance(dtype, DoubleType):
            c = nan_to_null(c.cast("double"))
        return c.cast(dtype).alias(name)
    return F.lit(None).cast(dtype).alias(name)


def conform(df: DataFrame, target: StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep`` then the target's columns in order, typed.

    NaN in a double column becomes null, absent columns become typed nulls and
    extra columns are dropped.
    """
    cols = [F.col(k) for k in keep]
    cols += [_typed(df, f.name, f.dataType) for f in target.fields]
    return df.select(*cols)


def conform_daily(df: DataFrame, keep: Sequence[str] = ("batch_id", "seq")) -> DataFrame:
    return conform(df, schemas.OHLCV_DAILY, keep)


def drop_missing_close(df: DataFrame) -> DataFrame:
    """Drop bars whose close is null or NaN (alignment padding, dead tickers)."""
    return df.where(is_present("close"))


def dated_rows(deliveries: DataFrame) -> DataFrame:
    """Delivered rows that reach the stored table: the same set of dates, no shuffle needed."""
    return drop_missing_close(deliveries).select("date")


def to_market_time(df: DataFrame, column: str = "ts") -> DataFrame:
    """Replace a zoned bar time by New York wall-clock time without zone."""
    dtype = df.schema[column].dataType
    return df.withColumn(column, market_time(column, dtype).cast(TimestampNTZType()))


def clean_deliveries(df: DataFrame, interval: str) -> DataFrame:
    """Delivered rows -> typed rows with provenance, valid closes only.

    Hourly times become market time, so deliveries in zoned and zoneless form
    land on the same key.
    """
    target = schemas.OHLCV_DAILY if interval == "daily" else schemas.OHLCV_HOURLY
    df = drop_missing_close(df)
    if interval == "hourly":
        df = to_market_time(df)
    return conform(df, target, keep=schemas.PROVENANCE)


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = schemas.PROVENANCE,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple wins, nulls included.

    Exact copies tie on the order tuple and carry identical values, so they
    count once.
    """
    payload = [c for c in df.columns if c not in key and c not in order]
    winner = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_w")
    return df.groupBy(*key).agg(winner).select(*key, *[F.col(f"_w.{c}").alias(c) for c in order], *[F.col(f"_w.{c}").alias(c) for c in payload])


def build_store(deliveries: DataFrame, interval: str, with_provenance: bool = False) -> DataFrame:
    """The stored bar table from any set of deliveries, in any order."""
    key = schemas.DAILY_KEY if interval == "daily" else schemas.HOURLY_KEY
    target = schemas.OHLCV_DAILY if interval == "daily" else schemas.OHLCV_HOURLY
    stored = latest_per_key(clean_deliveries(deliveries, interval), key)
    cols = schemas.columns(target) + (list(schemas.PROVENANCE) if with_provenance else [])
    return stored.select(*cols)


def daily_store(deliveries: DataFrame) -> DataFrame:
    return build_store(deliveries, "daily")


def hourly_store(deliveries: DataFrame) -> DataFrame:
    return build_store(deliveries, "hourly")


def merge_bars(stored: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` on ``key``.

    When both sides carry provenance the later delivery wins, so merging the
    same batch twice, or batches out of order, changes nothing.  Without
    provenance on the stored side, incoming rows replace stored ones, nulls
    included.  Duplicate keys inside ``incoming`` resolve to the latest arrival.
    """
    prov = list(schemas.PROVENANCE)
    value_cols = [c for c in stored.columns if c not in key and c not in prov]
    if all(c in stored.columns for c in prov) and all(c in incoming.columns for c in prov):
        both = stored.select(*key, *prov, *value_cols).unionByName(incoming.select(*key, *prov, *value_cols))
        return latest_per_key(both, key).select(*stored.columns)
    if all(c in incoming.columns for c in prov):
        incoming = latest_per_key(incoming, key)
    incoming = incoming.select(*stored.columns)
    untouched = stored.join(incoming.select(*key), list(key), "left_anti")
    return untouched.unionByName(incoming)
