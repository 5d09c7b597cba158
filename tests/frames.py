"""Small hand-built inputs for tests."""

from __future__ import annotations

import datetime as dt

from tickerlake import schemas

START = dt.date(2024, 1, 1)


def trading_days(n: int, start: dt.date = START) -> list[dt.date]:
    days, d = [], start
    while len(days) < n:
        if d.weekday() < 5:
            days.append(d)
        d += dt.timedelta(days=1)
    return days


def bars(spark, symbol: str, closes, highs=None, lows=None, adj=None, volumes=None, start: dt.date = START):
    """Stored daily bars of one symbol on consecutive weekdays."""
    n = len(closes)
    highs = highs or closes
    lows = lows or closes
    adj = adj or closes
    volumes = volumes or [1000] * n
    rows = [
        (symbol, d, c, h, lo, c, a, v)
        for d, c, h, lo, a, v in zip(trading_days(n, start), closes, highs, lows, adj, volumes)
    ]
    return spark.createDataFrame(rows, schemas.OHLCV_DAILY)


def rows_by_date(df):
    return {r["date"]: r for r in df.collect()}
