"""Stored indicators, restated closes and the backtest, against plain versions."""

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir
from tickerlake import schemas
from tickerlake.operators.adjustments import restate
from tickerlake.operators.bars import clean_deliveries, daily_store
from tickerlake.plans.indicators.snapshot import update_indicators
from tickerlake.plans.ingest.jobs import restate_store
from tickerlake.sources.landing import Landing
from tickerlake.sources.store import MarketStore

DAY = dt.date(2020, 1, 1)


def stored_from(spark, folder, rows, cuts) -> MarketStore:
    """A store after one load of ``rows`` for each stretch between ``cuts``, indicators updated each time."""
    store = MarketStore(spark, folder)
    for low, high in zip([None, *cuts], [*cuts, None]):
        load = rows.where((F.lit(low).isNull() | (F.col("fetched_at") >= F.lit(low))) & (F.lit(high).isNull() | (F.col("fetched_at") < F.lit(high))))
        store.merge_bars("daily", clean_deliveries(load, "daily"))
        update_indicators(store)
    return store


def test_events_restate_earlier_closes(spark, tmp_dir):
    def day(n):
        return DAY + dt.timedelta(days=n)

    bars = [("A", day(n), 1.0, 1.0, 1.0, close, None, 1) for n, close in enumerate([40.0, 0.0, 42.0, 20.0, 10.0, 11.0])]
    bars += [("B", day(0), 1.0, 1.0, 1.0, 0.0, 5.0, 1), ("B", day(2), 1.0, 1.0, 1.0, 8.0, 5.0, 1)]
    at = dt.datetime(2024, 1, 1)
    actions = [
        (1, "A", day(3), "split", 3.0, at), (2, "A", day(3), "split", 2.0, at),  # corrected
        (3, "A", day(2), "dividend", 4.0, at),  # 10 % of the last close above 0
        (4, "A", day(4), "split", None, at), (5, "A", day(4), "dividend", math.nan, at), (6, "A", day(5), "dividend", 10.0, at),
        (7, "A", day(5), "merger", 2.0, at), (8, "A", day(6), "split", 2.0, at), (9, "a", day(3), "split", 7.0, at),
        (10, "B", day(1), "dividend", 1.0, at), (11, "B", day(2), "split", 0.5, at), (12, "B", day(2), "split", math.inf, at - dt.timedelta(1)),
    ]
    frame, events = spark.createDataFrame(bars, schemas.OHLCV_DAILY), spark.createDataFrame(actions, schemas.CORPORATE_ACTIONS)
    got = {(r["symbol"], r["date"]): r["restated"] for r in restate(frame, events).collect()}
    expected = [40 * 0.9 / 2, 0.0, 42 / 2, 20.0, 10.0, 11.0]
    assert got == {**{("A", day(n)): pytest.approx(c) for n, c in enumerate(expected)}, ("B", day(0)): 0.0, ("B", day(2)): 8.0}


def test_restating_twice_changes_nothing(spark, tmp_dir):
    landing = Landing(spark, data_dir("sf0.001"))
    store = MarketStore(spark, os.path.join(tmp_dir, "store"))
    store.merge_bars("daily", clean_deliveries(landing.daily_bars, "daily"))
    stored = store.bars("daily").toPandas()
    restate_store(store, landing.corporate_actions)
    once, parts = store.bars("daily").toPandas(), store.bar_tables["daily"].parts()
    assert_same_rows(store.bars("daily").drop("adj_close"), stored.drop(columns="adj_close"))
    restate_store(store, landing.corporate_actions)
    assert store.bar_tables["daily"].parts() == parts
    last = once.sort_values("date").groupby("symbol").tail(1)
    assert (last["close"] == last["adj_close"]).all() and (once["close"] != once["adj_close"]).any()
