"""Plan shapes, screen thresholds and the wide-to-long reshape."""

import datetime as dt

from pyspark.sql import functions as F

from compare import data_dir
from frames import bars
from tickerlake import schemas
from tickerlake.operators.ema import ema_indicators
from tickerlake.operators.reports import symbol_range_slice
from tickerlake.operators.reshape import headed_frames_to_long, wide_frame_to_long
from tickerlake.operators.screens import passes_thresholds
from tickerlake.params import ScreenParams


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_symbol_filter_reaches_the_scan(spark):
    from tickerlake.operators.bars import daily_store
    from tickerlake.sources.landing import Landing

    df = symbol_range_slice(daily_store(Landing(spark, data_dir("sf0.001")).daily_bars), "qmx")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(close), IsNotNull(symbol), EqualTo(symbol,QMX)]" in plan or "EqualTo(symbol,QMX)" in plan


def test_percentage_threshold_is_exact(spark):
    stats = spark.createDataFrame(
        [("X", 100, 55, 105.0, 1e6, 120.0, 100.0)],
        "symbol STRING, n BIGINT, n_strong BIGINT, last_px DOUBLE, last_vol DOUBLE, last_200 DOUBLE, first_200 DOUBLE",
    )
    assert stats.where(passes_thresholds(ScreenParams(months=5, pct=55))).count() == 1
    assert stats.where(passes_thresholds(ScreenParams(months=5, pct=56))).count() == 0


def test_wide_frame_padding_never_becomes_zero(spark):
    frame = spark.createDataFrame(
        [
            (dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1.0, 100.0, None, None, None, None, None, None),
            (dt.date(2024, 1, 3), 1.1, 1.1, 1.1, 1.1, 1.1, 110.0, 5.0, 5.0, 5.0, 5.0, 5.0, float("nan")),
        ],
        "Date DATE, `AAA|Open` DOUBLE, `AAA|High` DOUBLE, `AAA|Low` DOUBLE, `AAA|Close` DOUBLE, `AAA|Adj Close` DOUBLE, "
        "`AAA|Volume` DOUBLE, `BBB|Open` DOUBLE, `BBB|High` DOUBLE, `BBB|Low` DOUBLE, `BBB|Close` DOUBLE, "
        "`BBB|Adj Close` DOUBLE, `BBB|Volume` DOUBLE",
    )
    long = wide_frame_to_long(frame, ["AAA", "BBB"], "Date").collect()
    assert sorted((r["symbol"], r["date"]) for r in long) == [
        ("AAA", dt.date(2024, 1, 2)), ("AAA", dt.date(2024, 1, 3)), ("BBB", dt.date(2024, 1, 3))
    ]
    bbb = [r for r in long if r["symbol"] == "BBB"][0]
    assert bbb["volume"] is None and bbb["adj_close"] == 5.0

    bare = spark.createDataFrame([(dt.date(2024, 1, 2), 2.0, 2.0, 2.0, 2.0, 2.0, 7.0)],
                                 "Date DATE, Open DOUBLE, High DOUBLE, Low DOUBLE, Close DOUBLE, `Adj Close` DOUBLE, Volume DOUBLE")
    one = wide_frame_to_long(bare, ["ONE"], "Date").collect()
    assert [(r["symbol"], r["close"], r["volume"]) for r in one] == [("ONE", 2.0, 7)]


def test_headed_frames_match_column_frames(spark):
    fields = ["Open", "High", "Low", "Close", "Adj Close", "Volume"]
    headers = spark.createDataFrame(
        [
            # A ticker may hold the mark that parts it from the field, and columns come in any order.
            (1, ["AAA", "BBB", "C|D"], [*[f"AAA|{f}" for f in fields], "BBB|Close", "C|D|Volume", "C|D|Close"]),
            (2, ["ONE"], fields),
        ],
        "batch_id BIGINT, symbols ARRAY<STRING>, columns ARRAY<STRING>",
    )
    day, later = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    rows = spark.createDataFrame(
        [
            (1, day, [1.0, 1.0, 1.0, 1.0, 1.0, 100.0, None, 30.0, 3.0]),
            (1, later, [1.0, 1.0, 1.0, float("nan"), 1.0, 100.0, 4.0, 30.0, None]),
            (2, day, [2.0, 2.0, 2.0, 2.0, 2.0, 7.0]),
        ],
        "batch_id BIGINT, date DATE, values ARRAY<DOUBLE>",
    )
    got = headed_frames_to_long(headers, rows).collect()
    assert sorted((r["batch_id"], r["symbol"], r["date"], r["close"]) for r in got) == [
        (1, "AAA", day, 1.0), (1, "BBB", later, 4.0), (1, "C|D", day, 3.0), (2, "ONE", day, 2.0)
    ]
    assert {r["symbol"]: (r["open"], r["volume"]) for r in got} == {
        "AAA": (1.0, 100), "BBB": (None, None), "C|D": (None, 30), "ONE": (2.0, 7)
    }


def test_dedupe_combines_copies_before_the_shuffle(spark):
    from tickerlake.operators.bars import daily_store
    from tickerlake.sources.landing import Landing

    plan = _plan(daily_store(Landing(spark, data_dir("sf0.001")).daily_bars))
    partial = plan.find("partial_max")
    exchange = plan.find("Exchange hashpartitioning")
    assert partial != -1 and exchange != -1 and partial > exchange, plan


def test_hot_symbol_dedupes_to_one_row_per_date(spark):
    from tickerlake.operators.bars import build_store

    # One symbol rides along in every delivery: a third of all rows or more.
    t0 = dt.datetime(2024, 3, 1, 18, 0)
    rows = []
    for batch in range(40):
        for day in range(30):
            d = dt.date(2024, 1, 1) + dt.timedelta(days=day)
            rows.append((batch, day, t0 + dt.timedelta(hours=batch), "HOT", d, 1.0, 1.0, 1.0, float(batch), 1.0, 10))
            if day < 5:
                rows.append((batch, 100 + day, t0 + dt.timedelta(hours=batch), f"S{batch}", d, 1.0, 1.0, 1.0, 1.0, 1.0, 1))
    stored = build_store(spark.createDataFrame(rows, schemas.DAILY_DELIVERIES).repartition(6), "daily")
    hot = stored.where("symbol = 'HOT'").collect()
    assert len(hot) == 30 and all(r["close"] == 39.0 for r in hot)
    assert stored.count() == 30 + 40 * 5
