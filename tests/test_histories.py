"""Listing intervals, gaps, hourly indicators, ranks and tables that survive a stop."""

import datetime as dt
import logging
import os

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from tickerlake import schemas
from tickerlake.operators.loads import apply_outcomes, load_outcomes
from tickerlake.operators.ranking import ascending_rank
from tickerlake.operators.reports import history_gaps
from tickerlake.operators.universe import daily_universes, listing_intervals
from tickerlake.plans.ingest import pipeline
from tickerlake.sources.landing import Landing
from tickerlake.sources.store import MarketStore
from tickerlake.streaming.bar_stream import BarStreamLoader, stream_load

DAY = dt.date(2024, 3, 1)


def days(*numbers):
    return [DAY + dt.timedelta(days=n) for n in numbers]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_intervals_give_back_each_days_listings(spark, scale):
    landing = Landing(spark, data_dir(scale))
    universes = daily_universes(landing.nasdaq_listed, landing.other_listed)
    listed = {(r["symbol"], r["file_date"]) for r in universes.collect()}
    dates = sorted({d for _, d in listed})
    runs = listing_intervals(universes).collect()
    back = [(r["symbol"], d) for r in runs for d in dates if r["listed_from"] <= d <= r["listed_to"]]
    assert len(back) == len(set(back)) and set(back) == listed
    assert sum(r["n_days"] for r in runs) == len(listed)
    for r in runs:
        after = [d for d in dates if d > r["listed_to"]]
        assert r["is_current"] == (not after)
        assert not after or (r["symbol"], after[0]) not in listed


def test_gaps_lie_between_a_symbols_own_bars(spark):
    rows = [("A", d) for d in days(0, 3, 4, 5, 7)] + [("B", d) for d in days(3, 7)] + [("C", d) for d in days(4)]
    found = history_gaps(spark.createDataFrame(rows, "symbol string, date date")).collect()
    assert [tuple(r) for r in found] == [("B", *days(4, 5), 2)]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_do_not_depend_on_the_plan(spark, reuse):
    settings = {"spark.sql.exchange.reuse": reuse, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        names = spark.range(0, 5000, numPartitions=20).select(F.conv(F.col("id") * 7919 + 36, 10, 36).alias("symbol"))
        ranked = {r["symbol"]: r["rank"] for r in ascending_rank(names, "symbol").collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert ranked == {s: n for n, s in enumerate(sorted(ranked), 1)} and len(ranked) == 5000


def test_a_stop_while_a_table_is_replaced_keeps_the_old_one(spark, tmp_dir):
    store = MarketStore(spark, os.path.join(tmp_dir, "store"))
    log = spark.createDataFrame([("A", "daily", None, "empty", None, dt.datetime(2024, 3, 1))], schemas.LOAD_LOG)
    store.replace_load_log(log)
    # What a stopped write leaves: a folder without the mark of completion.
    os.makedirs(os.path.join(store.root, "load_log", "v00000002", "_temporary"))
    assert store.load_log().count() == 1
    for _ in range(3):
        store.replace_load_log(store.load_log().union(log))
    assert MarketStore(spark, store.root).load_log().count() == 4


def test_streams_of_both_intervals_share_one_log(spark, tmp_dir, monkeypatch):
    folder = data_dir("sf0.001")
    landing = Landing(spark, folder)
    store = MarketStore(spark, os.path.join(tmp_dir, "store"))
    store.replace_load_log(landing.load_journal)
    written = BarStreamLoader.log

    def stop(self, requests, days=None):
        raise RuntimeError("stopped before the log")

    monkeypatch.setattr(BarStreamLoader, "log", stop)
    with pytest.raises(Exception, match="stopped before the log"):
        stream_load(spark, folder, store, "daily", os.path.join(tmp_dir, "daily"))
    monkeypatch.setattr(BarStreamLoader, "log", written)
    for interval in ("daily", "hourly", "daily"):
        stream_load(spark, folder, store, interval, os.path.join(tmp_dir, interval))
    outcomes = load_outcomes(landing.fetch_batches, landing.daily_bars, landing.hourly_bars)
    expected = apply_outcomes(landing.load_journal, outcomes)
    assert sorted(map(str, store.load_log().collect())) == sorted(map(str, expected.collect()))


def test_loads_report_counts_and_log_after_the_bars(spark, tmp_dir, caplog, monkeypatch):
    landing = Landing(spark, data_dir("sf0.001"))
    store = MarketStore(spark, os.path.join(tmp_dir, "store"))
    rows_when_logged = []
    replace = store.replace_load_log
    monkeypatch.setattr(store, "replace_load_log", lambda df: (rows_when_logged.append(store.bars("daily").count()), replace(df)))
    with caplog.at_level(logging.INFO, logger="tickerlake"):
        report = pipeline.load_all(landing, store, "daily")
    assert rows_when_logged == [store.bars("daily").count()] and rows_when_logged[0] > 0
    assert f"daily load: {report.rows} rows; symbols ok {report.ok}" in caplog.text
