"""Market-time conversion and bar-time helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

MARKET_ZONE = "America/New_York"

def utc_wall_clock(instant: Column) -> Column:
    """A zoned instant as its UTC wall clock without zone, whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def market_time(ts: Column | str, dtype: DataType | None = None, zone: str = MARKET_ZONE) -> Column:
    """Instant -> New York wall-clock time without zone.

    The conversion goes through epoch microseconds, so the result does not
    depend on ``spark.sql.session.timeZone``; daylight saving follows the zone
    database (09:30 New York is 14:30 UTC in January and 13:30 UTC in July).
    Values that already carry no zone (``dtype`` TIMESTAMP_NTZ) pass through.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    if isinstance(dtype, TimestampNTZType):
        return c
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(c))


def date_as_timestamp(d: Column | str) -> Column:
    """A trading day as a timestamp at midnight (how daily loads are logged)."""
    c = F.col(d) if isinstance(d, str) else d
    return c.cast("timestamp_ntz")


def month_key(c: Column | str) -> Column:
    """yyyymm as an integer: the partition column of the stored bar tables."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.year(c) * 100 + F.month(c)).cast("int")
