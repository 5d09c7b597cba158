"""Vendor frames with one column per (ticker, field) -> one row per time and ticker.

A vendor answers a request for several tickers with a wide frame: a time
index and, per ticker, the columns ``<ticker>|Open``, ``|High``, ``|Low``,
``|Close``, ``|Adj Close`` and ``|Volume``.  A request for one ticker may come
back with bare field names.  Tickers without a bar at some time carry nulls
(alignment padding), which must never turn into zero prices.

Two shapes are accepted:

* ``wide_frame_to_long``: one frame with real columns (one request);
* ``headed_frames_to_long``: many requests at once. Each frame's column names are
  kept once, and its rows hold plain arrays of values in that order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.numeric import nan_to_null

# Vendor field names of a daily frame and the stored column each becomes.
VENDOR_FIELDS = ("Open", "High", "Low", "Close", "Adj Close", "Volume")


def field_column(field: str) -> str:
    """Vendor field name -> stored column name: lower case, spaces as underscores."""
    return field.strip().lower().replace(" ", "_")


def _value(c: Column, field: str) -> Column:
    v = nan_to_null(c.cast("double"))
    return v.cast("bigint") if field_column(field) == "volume" else v


def wide_frame_to_long(
    frame: DataFrame,
    symbols: Sequence[str],
    time_col: str,
    interval: str = "daily",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Reshape one wide frame; bare field columns belong to the first symbol.

    Uses ``inline(array(struct(...)))`` so nulls stay nulls, then drops rows
    without a close.  The time column becomes ``ts`` for hourly frames, else
    ``date``.
    """
    out_time = "ts" if interval == "hourly" else "date"
    present = set(frame.columns)
    structs = []
    for i, sym in enumerate(symbols):
        fields = []
        for f in VENDOR_FIELDS:
            name = f"{sym}|{f}"
            if name in present:
                src = F.col(f"`{name}`")
            elif i == 0 and f in present:
                src = F.col(f"`{f}`")
            else:
                src = F.lit(None)
            fields.append(_value(src, f).alias(field_column(f)))
        if any(f"{sym}|{f}" in present for f in VENDOR_FIELDS) or (i == 0 and any(f in present for f in VENDOR_FIELDS)):
            structs.append(F.struct(F.lit(sym).alias("symbol"), *fields))
    if not structs:
        raise ValueError("no ticker columns found in the frame")
    rows = frame.select(*keep, F.col(time_col).alias(out_time), F.inline(F.array(*structs)))
    return rows.where(F.col("close").isNotNull()).select(*keep, "symbol", out_time, *[field_column(f) for f in VENDOR_FIELDS])


def column_places(headers: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Per frame, ``tickers``: each ticker with the positions of its fields among the frame's columns."""
    bare = ~F.contains("name", F.lit("|"))
    named = headers.select(*keep, F.get("symbols", F.lit(0)).alias("first"), F.posexplode("columns").alias("at", "name"))
    parsed = named.withColumn("field", F.substring_index("name", "|", -1)).select(
        *keep, "at", "field", bare.alias("bare"),
        F.when(bare, F.col("first")).otherwise(F.expr("left(name, length(name) - length(field) - 1)")).alias("symbol"),
    )

    def place(field: str) -> Column:
        of_field = F.col("field") == field
        prefixed, plain = F.min(F.when(of_field & ~F.col("bare"), F.col("at"))), F.min(F.when(of_field & F.col("bare"), F.col("at")))
        return F.coalesce(prefixed, plain).alias(field_column(field))

    places = parsed.groupBy(*keep, "symbol").agg(*[place(f) for f in VENDOR_FIELDS])
    fields = [field_column(f) for f in VENDOR_FIELDS]
    return places.groupBy(*keep).agg(F.collect_list(F.struct("symbol", *fields)).alias("tickers"))


def headed_frames_to_long(
    headers: DataFrame, rows: DataFrame, time_col: str = "date", keep: Sequence[str] = ("batch_id",)
) -> DataFrame:
    """Reshape many wide frames, told apart by the columns of ``keep``.

    ``headers`` has one row per frame: its ``columns`` and its ``symbols`` in
    request order, of which the first owns bare field names. ``rows`` has the
    time and the ``values`` in the order of the columns. Names are parsed once per
    frame, so the work on a row grows in line with its columns. Rows without a
    close are dropped.
    """
    long = F.transform("tickers", lambda t: F.struct(
        t["symbol"].alias("symbol"),
        *[_value(F.get("values", t[field_column(f)]), f).alias(field_column(f)) for f in VENDOR_FIELDS],
    ))
    found = rows.join(column_places(headers, keep), list(keep)).select(*keep, time_col, F.inline(long))
    return found.where(F.col("close").isNotNull()).select(*keep, "symbol", time_col, *[field_column(f) for f in VENDOR_FIELDS])
