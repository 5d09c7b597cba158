"""Load outcomes, work lists, merges and market time on hand-built requests."""

import datetime as dt

from tickerlake import schemas
from tickerlake.operators.bars import build_store, clean_deliveries, merge_bars
from tickerlake.operators.loads import apply_outcomes, load_counts, load_outcomes, work_list
from tickerlake.operators.ranking import ascending_rank

T0 = dt.datetime(2024, 3, 1, 18, 0)
NAN = float("nan")


def _batches(spark, rows):
    return spark.createDataFrame(rows, schemas.FETCH_BATCHES)


def _daily(spark, rows):
    return spark.createDataFrame(rows, schemas.DAILY_DELIVERIES)


def _catalog(spark, symbols):
    rows = [(s, s, s, "NASDAQ", False, "stock", None, None, True, None, None, None) for s in symbols]
    return spark.createDataFrame(rows, schemas.SECURITIES)


def test_ok_empty_error_and_summary(spark):
    batches = _batches(spark, [
        (1, "daily", "backfill", "10y", ["A", "B"], False, None, T0, T0),
        (2, "daily", "backfill", "10y", ["C"], True, "timeout", T0, T0 + dt.timedelta(minutes=1)),
    ])
    bars = _daily(spark, [
        (1, 0, T0, "A", dt.date(2024, 2, 28), 1.0, 1.0, 1.0, 1.0, 1.0, 10),
        (1, 1, T0, "A", dt.date(2024, 2, 29), 1.0, 1.0, 1.0, 1.1, 1.1, 10),
        (1, 2, T0, "B", dt.date(2024, 2, 29), NAN, None, None, NAN, None, None),
        (1, 3, T0, "B", dt.date(2024, 2, 28), None, None, None, None, None, None),
    ])
    out = {r["symbol"]: r for r in load_outcomes(batches, bars, None).collect()}
    assert out["A"]["status"] == "ok" and out["A"]["last_loaded"] == dt.datetime(2024, 2, 29)
    assert out["B"]["status"] == "empty" and out["B"]["last_loaded"] is None
    assert out["C"]["status"] == "error" and out["C"]["error"] == "batch download failed"
    counts = load_counts(load_outcomes(batches, bars, None)).first()
    assert (counts["rows"], counts["ok"], counts["empty"], counts["error"]) == (2, 1, 1, 1)

    log = apply_outcomes(spark.createDataFrame([], schemas.LOAD_LOG), load_outcomes(batches, bars, None))
    pending = work_list(_catalog(spark, ["A", "B", "C"]), log, "backfill", "daily").collect()
    assert [r["symbol"] for r in pending] == ["B", "C"]
    assert [r["symbol"] for r in work_list(_catalog(spark, ["A", "B", "C"]), log, "backfill", "daily", 1).collect()] == ["B"]
    assert work_list(_catalog(spark, ["A"]), log, "backfill", "daily", 0).count() == 0


def test_ok_symbol_refreshing_to_nothing_becomes_empty(spark):
    first = _batches(spark, [(1, "daily", "backfill", "10y", ["A"], False, None, T0, T0)])
    later = _batches(spark, [(2, "daily", "refresh", "5d", ["A"], False, None, T0, T0 + dt.timedelta(days=1))])
    bars = _daily(spark, [(1, 0, T0, "A", dt.date(2024, 2, 29), 1.0, 1.0, 1.0, 1.0, 1.0, 10)])
    log = apply_outcomes(spark.createDataFrame([], schemas.LOAD_LOG), load_outcomes(first, bars, None))
    log = apply_outcomes(log, load_outcomes(later, bars, None)).collect()
    assert len(log) == 1 and log[0]["status"] == "empty" and log[0]["last_loaded"] is None
    stored = build_store(bars, "daily")
    assert stored.count() == 1


def test_redelivered_key_with_null_volume_replaces_row(spark):
    old = _daily(spark, [(1, 0, T0, "A", dt.date(2024, 2, 29), 1.0, 1.0, 1.0, 1.0, 1.0, 10)])
    new = _daily(spark, [(2, 0, T0 + dt.timedelta(days=1), "A", dt.date(2024, 2, 29), 1.0, 1.2, 0.9, 1.1, 1.1, None)])
    stored = build_store(old, "daily", with_provenance=True)
    merged = merge_bars(stored, clean_deliveries(new, "daily"), schemas.DAILY_KEY).collect()
    assert len(merged) == 1 and merged[0]["volume"] is None and merged[0]["close"] == 1.1
    merged_df = spark.createDataFrame(merged, build_store(old, "daily", with_provenance=True).schema)
    again = merge_bars(merged_df, clean_deliveries(new, "daily"), schemas.DAILY_KEY).collect()
    assert again == merged
    older_replay = merge_bars(merged_df, clean_deliveries(old, "daily"), schemas.DAILY_KEY).collect()
    assert older_replay == merged


def test_repeated_key_inside_one_delivery_takes_higher_seq(spark):
    rows = _daily(spark, [
        (5, 0, T0, "A", dt.date(2024, 2, 29), 1.0, 1.0, 1.0, 1.0, 1.0, 10),
        (5, 7, T0, "A", dt.date(2024, 2, 29), 2.0, 2.0, 2.0, 2.0, 2.0, 20),
        (5, 7, T0, "A", dt.date(2024, 2, 29), 2.0, 2.0, 2.0, 2.0, 2.0, 20),
    ])
    stored = build_store(rows, "daily").collect()
    assert len(stored) == 1 and stored[0]["close"] == 2.0


def test_hourly_instants_become_market_time(spark):
    rows = spark.createDataFrame(
        [
            (1, 0, T0, "A", dt.datetime(2024, 1, 2, 14, 30, tzinfo=dt.timezone.utc), 1.0, 1.0, 1.0, 1.0, 5),
            (1, 1, T0, "A", dt.datetime(2024, 7, 1, 13, 30, tzinfo=dt.timezone.utc), 1.0, 1.0, 1.0, 1.0, 5),
        ],
        schemas.HOURLY_DELIVERIES,
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            stored = build_store(rows, "hourly")
            assert "adj_close" not in stored.columns
            got = sorted(r["ts"] for r in stored.collect())
            assert got == [dt.datetime(2024, 1, 2, 9, 30), dt.datetime(2024, 7, 1, 9, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_global_rank_matches_sorted_order(spark):
    symbols = [f"S{i:05d}" for i in range(0, 3000, 3)] + ["ABC-A", "ABCD", "A"]
    df = spark.createDataFrame([(s,) for s in symbols], "symbol STRING").repartition(7)
    ranked = ascending_rank(df, "symbol").collect()
    assert sorted((r["rank"], r["symbol"]) for r in ranked) == list(enumerate(sorted(symbols), start=1))


def test_stale_symbols_counts_sessions_not_days(spark):
    from frames import bars, trading_days
    from tickerlake.operators.reports import stale_symbols

    fresh = bars(spark, "A", [1.0] * 20)
    lagging = bars(spark, "B", [1.0] * 13)
    stored = fresh.unionByName(lagging)
    catalog = spark.createDataFrame(
        [(s, s, s, "NASDAQ", False, "stock", None, None, active, None, None, None)
         for s, active in (("A", True), ("B", True), ("C", True), ("D", False))],
        schemas.SECURITIES,
    )
    got = {r["symbol"]: (r["last_date"], r["bars_behind"]) for r in stale_symbols(catalog, stored, 5).collect()}
    assert got == {"B": (trading_days(13)[-1], 7), "C": (None, None)}
    assert {r["symbol"] for r in stale_symbols(catalog, stored, 7).collect()} == {"C"}


def test_negative_limits_are_refused(spark):
    import pytest

    from tickerlake.operators.loads import first_n
    from tickerlake.params import ScreenParams

    with pytest.raises(ValueError):
        ScreenParams(limit=-1)
    with pytest.raises(ValueError):
        first_n(_catalog(spark, ["A"]).select("symbol"), -1)
    assert ScreenParams(limit=0).limit == 0


def test_price_feed_period_and_as_of(spark):
    from tickerlake.operators.loads import price_feed_scan

    rows = [
        (1, i, T0, sym, dt.date(2024, 1, 1) + dt.timedelta(days=i), 1.0, 1.0, 1.0, 1.0, 1.0, 1)
        for i in range(10) for sym in ("A", "B")
    ] + [(2, 99, T0, "A", dt.date(2024, 1, 3), 1.0, 1.0, 1.0, float("nan"), 1.0, 1)]
    bars = _daily(spark, rows)
    active = _catalog(spark, ["A"])
    got = price_feed_scan(bars, active, "2024-01-05", 3).collect()
    assert sorted({r["date"] for r in got}) == [dt.date(2024, 1, 3), dt.date(2024, 1, 4), dt.date(2024, 1, 5)]
    assert {r["symbol"] for r in got} == {"A"} and len(got) == 4
    assert price_feed_scan(bars, active, None, "5d").count() == 5
    assert price_feed_scan(bars, active, "2024-01-10", "1y").count() == 11
