"""The trend screen's steps on rows whose results are worked out by hand."""

import datetime as dt
import os

import pytest

from compare import data_dir
from tickerlake import schemas
from tickerlake.operators import screens as ops
from tickerlake.params import ScreenParams
from tickerlake.plans.screens import jobs

INDICATORS = "symbol string, date date, adj_close double, sma_50 double, sma_200 double, vol_sma_20 double"
LAST = dt.date(2024, 8, 31)


def indicator_rows(symbol, n, strong, first=100.0, last=130.0, price=200.0, volume=2e5):
    """``n`` days up to the last one, the earliest ``strong`` in a stacked uptrend, the long average rising evenly."""
    rows = []
    for k in range(n):
        slow = first + (last - first) * k / (n - 1)
        rows.append((symbol, LAST - dt.timedelta(days=n - 1 - k), price, slow + 1 if k < strong else slow - 1, slow, volume))
    return rows


@pytest.fixture(scope="module")
def frames(spark):
    rows = [
        *indicator_rows("GOOD", 150, 120), *indicator_rows("EDGE", 125, 100, last=116.0),  # exactly 80 %
        *indicator_rows("WEAK", 125, 99), *indicator_rows("FLAT", 150, 150, last=114.9), *indicator_rows("THIN", 150, 150, volume=1e5),
        *indicator_rows("NEW", 112, 112), *indicator_rows("CENT", 150, 150, first=1.0, last=4.0, price=5.0),
        *indicator_rows("FUND", 150, 150), *indicator_rows("GONE", 150, 150), *indicator_rows("FALL", 150, 150, first=130.0, last=100.0),
        # Outside the six months, without an average, and without a price or volume on the last day.
        ("GOOD", dt.date(2024, 2, 28), 1.0, 2.0, 3.0, 1.0), ("GOOD", dt.date(2024, 3, 2), 1.0, None, 3.0, 1.0),
        ("GAPS", dt.date(2024, 2, 29), 7.0, 6.0, 5.0, 9.0), ("GAPS", LAST, None, 6.0, 5.5, None),
    ]
    kinds = {"FUND": (True, "etf", True), "GONE": (False, "stock", False)}
    catalog = []
    for symbol in sorted({r[0] for r in rows}):
        is_etf, kind, active = kinds.get(symbol, (False, "stock", True))
        catalog.append((symbol, symbol, f"{symbol} Inc", "NYSE", is_etf, kind, None, None, active, None, None, None))
    return spark.createDataFrame(rows, INDICATORS), spark.createDataFrame(catalog, schemas.SECURITIES)


def test_six_months_back_from_the_end_of_august_start_on_leap_day(frames):
    rows = ops.trailing_months(frames[0], frames[0])
    counts = {r["symbol"]: r["count"] for r in rows.groupBy("symbol").count().collect()}
    assert counts["GOOD"] == 150 and counts["GAPS"] == 2


def test_last_values_skip_missing_ones(frames):
    stats = {r["symbol"]: r for r in ops.trend_stats(ops.trailing_months(frames[0], frames[0])).collect()}
    assert tuple(stats["GAPS"]) == ("GAPS", 2, 1, 7.0, 9.0, 5.5, 5.0)
    assert tuple(stats["GOOD"])[:3] == ("GOOD", 150, 120)


def test_screen_keeps_rising_liquid_stocks_in_rank_order(frames):
    indicators, catalog = frames
    got = [tuple(r) for r in ops.strong_trend(indicators, indicators, catalog).collect()]
    assert got == [("GOOD", "GOOD Inc", 80.0, 30.0, 200.0, 150), ("EDGE", "EDGE Inc", 80.0, 16.0, 200.0, 125)]
    milder = ops.strong_trend(indicators, indicators, catalog, ScreenParams(pct=79)).collect()
    assert [r["symbol"] for r in milder] == ["GOOD", "WEAK", "EDGE"]
    assert [tuple(r) for r in ops.top_k(ops.strong_trend(indicators, indicators, catalog), 1).collect()] == [(1, "GOOD", 30.0, 80.0)]


def test_steps_of_the_job_agree(spark, tmp_dir):
    folder = data_dir("sf0.01")
    screen = jobs.strong_trend_screen(spark, folder).collect()
    assert [tuple(r) for r in jobs.screen_csv_export(spark, folder, os.path.join(tmp_dir, "csv")).collect()] == [tuple(r) for r in screen]
    passing = {r["symbol"] for r in jobs.trend_thresholds(spark, folder).collect()}
    eligible = {r["symbol"] for r in jobs.screen_eligibility(spark, folder).collect()}
    assert {r["symbol"] for r in screen} == passing & eligible and screen
