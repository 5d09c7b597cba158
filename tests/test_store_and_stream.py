"""The typed store, CSV export, catalog schema and the streaming loader."""

import datetime as dt
import glob
import os
import shutil

from pyspark.sql import functions as F

from compare import data_dir
from tickerlake import schemas
from tickerlake.operators.bars import build_store, clean_deliveries
from tickerlake.operators.loads import apply_outcomes, load_outcomes
from tickerlake.plans.ingest import pipeline
from tickerlake.sources.export import read_csv, write_ranked_csv
from tickerlake.sources.landing import Landing
from tickerlake.sources.store import MarketStore, read_catalog
from tickerlake.streaming.bar_stream import stream_load

T0 = dt.datetime(2024, 3, 1, 18, 0)


def _sorted(rows, key):
    return sorted((tuple(r[c] for c in key), r.asDict()) for r in rows)


def test_merge_rewrites_only_touched_months(spark, tmp_dir):
    store = MarketStore(spark, os.path.join(tmp_dir, "store"))
    rows = [
        (1, i, T0, "A", dt.date(2024, 1, 2) + dt.timedelta(days=i), 1.0, 1.0, 1.0, 1.0 + i, 1.0 + i, 10)
        for i in range(60)
    ]
    store.merge_bars("daily", clean_deliveries(spark.createDataFrame(rows, schemas.DAILY_DELIVERIES), "daily"))
    january = sorted(glob.glob(os.path.join(store.root, "ohlcv_daily", "month=202401", "*", "*.parquet")))
    assert january
    before = {p: os.path.getmtime(p) for p in january}
    late = [(2, 0, T0 + dt.timedelta(days=1), "A", dt.date(2024, 2, 20), 9.0, 9.0, 9.0, 9.0, 9.0, 99)]
    store.merge_bars("daily", clean_deliveries(spark.createDataFrame(late, schemas.DAILY_DELIVERIES), "daily"))
    assert {p: os.path.getmtime(p) for p in january} == before
    got = {r["date"]: r for r in store.bars("daily").collect()}
    assert len(got) == 60 and got[dt.date(2024, 2, 20)]["close"] == 9.0


def test_backfill_then_rerun_changes_nothing(spark, tmp_dir):
    landing = Landing(spark, data_dir("sf0.001"))
    store = MarketStore(spark, os.path.join(tmp_dir, "store"))
    store.replace_load_log(landing.load_journal)
    first = pipeline.backfill(landing, store, "daily")
    bars_once = _sorted(store.bars("daily").collect(), schemas.DAILY_KEY)
    log_once = _sorted(store.load_log().collect(), schemas.LOG_KEY)
    pipeline.backfill(landing, store, "daily")
    assert _sorted(store.bars("daily").collect(), schemas.DAILY_KEY) == bars_once
    assert first.ok > 0
    assert {k for k, _ in _sorted(store.load_log().collect(), schemas.LOG_KEY)} == {k for k, _ in log_once}


def _land(df, staging, target):
    """Write ``df`` as one Parquet file named ``target`` (a delivery landing in the folder)."""
    df.coalesce(1).write.mode("overwrite").parquet(staging)
    shutil.copy(glob.glob(os.path.join(staging, "part-*.parquet"))[0], target)


def test_stream_restart_and_replay_equal_batch(spark, tmp_dir):
    source_dir = data_dir("sf0.001")
    source = Landing(spark, source_dir)
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    for name in ("fetch_batches", "load_journal"):
        shutil.copy(os.path.join(source_dir, f"{name}.parquet"), os.path.join(landing, f"{name}.parquet"))
    fetches = sorted(r[0] for r in source.daily_bars.select("fetched_at").distinct().collect())
    cut = fetches[len(fetches) // 2]
    early = source.daily_bars.where(F.col("fetched_at") <= F.lit(cut))
    late = source.daily_bars.where(F.col("fetched_at") > F.lit(cut))
    _land(early, os.path.join(tmp_dir, "stage1"), os.path.join(landing, "daily_bars-0001.parquet"))

    store = MarketStore(spark, os.path.join(tmp_dir, "store"))
    store.replace_load_log(source.load_journal)
    checkpoint = os.path.join(tmp_dir, "checkpoint")
    stream_load(spark, landing, store, "daily", checkpoint, max_files_per_trigger=1)
    # A second delivery lands, plus a replay of the first under a new name; the restart resumes.
    _land(late, os.path.join(tmp_dir, "stage2"), os.path.join(landing, "daily_bars-0002.parquet"))
    _land(early, os.path.join(tmp_dir, "stage3"), os.path.join(landing, "daily_bars-0003.parquet"))
    stream_load(spark, landing, store, "daily", checkpoint, max_files_per_trigger=1)

    expected = build_store(source.daily_bars, "daily").collect()
    assert _sorted(store.bars("daily").collect(), schemas.DAILY_KEY) == _sorted(expected, schemas.DAILY_KEY)
    daily_requests = source.fetch_batches.where(F.col("interval") == "daily")
    batch_log = apply_outcomes(source.load_journal, load_outcomes(daily_requests, source.daily_bars, None)).collect()
    assert _sorted(store.load_log().collect(), schemas.LOG_KEY) == _sorted(batch_log, schemas.LOG_KEY)


def test_csv_export_round_trip_with_quotes(spark, tmp_dir):
    rows = [("B", 'Bee "Best", Inc', 90.0, 20.5, 12.25, 120), ("A", "Plain", 95.0, 20.5, 7.0, 130)]
    df = spark.createDataFrame(rows, schemas.SCREEN_RESULT)
    path = os.path.join(tmp_dir, "screen")
    order = [F.col("slope_pct").desc(), F.col("pct_strong").desc(), F.col("symbol")]
    write_ranked_csv(df, path, order)
    files = glob.glob(os.path.join(path, "*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "symbol,name,pct_strong,slope_pct,price,n"
    back = read_csv(spark, path, schemas.SCREEN_RESULT).collect()
    assert [r["symbol"] for r in back] == ["A", "B"] and back[1]["name"] == 'Bee "Best", Inc'
    empty = os.path.join(tmp_dir, "empty")
    write_ranked_csv(df.where(F.lit(False)), empty, order)
    with open(glob.glob(os.path.join(empty, "*.csv"))[0], encoding="utf-8") as fh:
        assert fh.read().splitlines() == ["symbol,name,pct_strong,slope_pct,price,n"]


def test_old_catalog_reads_security_type_as_null(spark, tmp_dir):
    path = os.path.join(tmp_dir, "old_catalog")
    old = spark.createDataFrame([("A", "A", "Acme", "NYSE", False, True, "extra")],
                                "symbol STRING, source_symbol STRING, name STRING, exchange STRING, is_etf BOOLEAN, "
                                "is_active BOOLEAN, legacy STRING")
    old.write.parquet(path)
    got = read_catalog(spark, path)
    assert got.columns == schemas.columns(schemas.SECURITIES)
    assert got.first()["security_type"] is None and got.first()["is_active"] is True
