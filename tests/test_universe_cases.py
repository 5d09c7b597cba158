"""Symbol rules, directory files and the catalog lifecycle."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.functions.text import canonical_symbol, decode_exchange, security_type, strip
from tickerlake.operators.universe import build_universe, deactivate_delisted, update_universe
from tickerlake.sources.directory import read_directory_files

SYMBOL_CASES = [
    ("abc.a", "Abc Class A", False, "ABC-A", "stock"),
    ("ABC$D", "Abc Series D", False, "ABC-PD", "preferred"),
    ("ABC$", "Abc", False, "ABC-P", "preferred"),
    ("A$B$C", "Abc", False, "A-PB$C", "stock"),
    ("PFX", "Preferred Income Fund", True, "PFX", "etf"),
    ("ADRX", "Xyz American Depositary Shares", False, "ADRX", "preferred"),
    ("SPC.U", "Spc Acquisition Corp", False, "SPC-U", "unit"),
    ("SPC.WS", "Spc Acquisition Corp", False, "SPC-WS", "warrant"),
    ("SPC.RT", "Spc Acquisition Corp", False, "SPC-RT", "right"),
    ("SPC", "Spc Acquisition Corp", False, "SPC", "spac"),
    ("NTE", "Nte 6.5% due 2040", False, "NTE", "note"),
    ("FGX", "Fundamental Widgets", False, "FGX", "fund"),
    (" \tpad ", None, None, "PAD", "stock"),
]


def test_symbols_and_types(spark):
    df = spark.createDataFrame(
        [(s, n, e) for s, n, e, _, _ in SYMBOL_CASES], "source STRING, name STRING, etf BOOLEAN"
    )
    got = df.select(canonical_symbol("source").alias("symbol"), "name", "etf")
    got = got.select("symbol", security_type("symbol", "name", "etf").alias("t")).collect()
    assert [(r["symbol"], r["t"]) for r in got] == [(sym, t) for _, _, _, sym, t in SYMBOL_CASES]


def test_canonical_symbol_is_idempotent_without_dollar(spark):
    df = spark.createDataFrame([("abc.a",), ("brk.b",), ("x.ws",)], "s STRING")
    once = df.select(canonical_symbol("s").alias("s"))
    twice = once.select(canonical_symbol("s").alias("s"))
    assert once.collect() == twice.collect()


def test_strip_keeps_inner_space_and_decode(spark):
    df = spark.createDataFrame([("  Acme Corp \t",), (" N ",), ("q",), (None,)], "s STRING")
    rows = df.select(strip("s").alias("s"), decode_exchange("s").alias("e")).collect()
    assert rows[0]["s"] == "Acme Corp"
    assert rows[1]["e"] == "NYSE" and rows[2]["e"] == "q" and rows[3]["e"] is None


NASDAQ_FILE = """Symbol|Security Name|Market Category|Test Issue|Financial Status|ETF
AAA| Aaa Common Stock |Q|N|N|N
DUP|Dup from NASDAQ|G||N|
TST|Test Listing|G|Y|N|N
NA|Na Labs|S|N|N|N
File Creation Time: 0628202418:00|||||
"""

OTHER_FILE = """ACT Symbol|Security Name|Exchange|ETF|Test Issue
BBB.A|Bbb Class A|N|N|N
DUP|Dup from other|A|N|N
EEE|Eee Index|M|Y|N
|No Symbol|N|N|N
File Creation Time: 0628202418:00||||
"""


def test_directory_files_to_listings(spark, tmp_dir):
    day = "2024-06-28"
    paths = {}
    for feed, text in (("nasdaq", NASDAQ_FILE), ("other", OTHER_FILE)):
        paths[feed] = os.path.join(tmp_dir, f"{feed}.txt")
        with open(paths[feed], "w", encoding="utf-8") as fh:
            fh.write(text)
    nasdaq = read_directory_files(spark, paths["nasdaq"], "nasdaq", day)
    other = read_directory_files(spark, paths["other"], "other", day)
    assert nasdaq.count() == 5 and other.count() == 5
    rows = {r["symbol"]: r for r in build_universe(nasdaq, other, day).collect()}
    assert set(rows) == {"AAA", "DUP", "NA", "BBB-A", "EEE"}
    assert rows["AAA"]["name"] == "Aaa Common Stock"
    assert rows["DUP"]["exchange"] == "NASDAQ" and rows["DUP"]["is_etf"] is False
    assert rows["BBB-A"]["exchange"] == "NYSE"
    assert rows["EEE"]["is_etf"] is True and rows["EEE"]["exchange"] == "M" and rows["EEE"]["security_type"] == "etf"


def _listing(spark, symbols):
    rows = [(s, s, f"{s} Common Stock", "NASDAQ", False, "stock", "Q", "N") for s in symbols]
    return spark.createDataFrame(rows, "symbol STRING, source_symbol STRING, name STRING, exchange STRING, "
                                       "is_etf BOOLEAN, security_type STRING, market_category STRING, financial_status STRING")


def _six(d):
    return dt.datetime.combine(d, dt.time(6))


def test_list_delist_relist(spark):
    catalog = spark.createDataFrame([], schemas.SECURITIES)
    days = [dt.date(2024, 1, d) for d in (1, 2, 3, 4)]
    feeds = [["A", "B"], ["A"], ["A"], ["A", "B"]]
    history = []
    for day, symbols in zip(days, feeds):
        updated = update_universe(catalog, _listing(spark, symbols), day).collect()
        catalog = spark.createDataFrame(updated, schemas.SECURITIES)
        history.append({r["symbol"]: r for r in updated}["B"])
    expect = [
        (True, days[0], days[0], _six(days[0])),
        (False, days[0], days[0], _six(days[1])),
        (False, days[0], days[0], _six(days[1])),
        (True, days[0], days[3], _six(days[3])),
    ]
    assert [(r["is_active"], r["first_seen"], r["last_seen"], r["updated_at"]) for r in history] == expect


def test_empty_day_is_refused_but_deactivate_has_no_guard(spark):
    catalog = spark.createDataFrame(update_universe(
        spark.createDataFrame([], schemas.SECURITIES), _listing(spark, ["A"]), dt.date(2024, 1, 1)).collect(),
        schemas.SECURITIES)
    empty = _listing(spark, []).where(F.lit(False))
    unchanged = update_universe(catalog, empty, dt.date(2024, 1, 2)).collect()
    assert unchanged == catalog.collect()
    dropped = deactivate_delisted(catalog, empty, "2024-01-02 06:00:00").collect()
    assert all(r["is_active"] is False for r in dropped)


@pytest.mark.parametrize("name", [None, "  "])
def test_missing_name_classifies_as_stock(spark, name):
    df = spark.createDataFrame([("ABC", name, False)], "s STRING, n STRING, e BOOLEAN")
    assert df.select(security_type("s", "n", "e")).first()[0] == "stock"
