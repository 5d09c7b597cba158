"""Declared schemas for every table the library reads or writes.

Reads always pass one of these schemas, so no type is ever inferred and a
stored table that lacks a newer column reads it as null.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# --- Stored tables ---------------------------------------------------------

SECURITIES = _schema(
    ("symbol", StringType()),
    ("source_symbol", StringType()),
    ("name", StringType()),
    ("exchange", StringType()),
    ("is_etf", BooleanType()),
    ("security_type", StringType()),
    ("market_category", StringType()),
    ("financial_status", StringType()),
    ("is_active", BooleanType()),
    ("first_seen", DateType()),
    ("last_seen", DateType()),
    ("updated_at", TimestampNTZType()),
)

OHLCV_DAILY = _schema(
    ("symbol", StringType()),
    ("date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", LongType()),
)

OHLCV_HOURLY = _schema(
    ("symbol", StringType()),
    ("ts", TimestampNTZType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
)

LOAD_LOG = _schema(
    ("symbol", StringType()),
    ("interval", StringType()),
    ("last_loaded", TimestampNTZType()),
    ("status", StringType()),
    ("error", StringType()),
    ("updated_at", TimestampNTZType()),
)

DAILY_INDICATORS = _schema(
    ("symbol", StringType()),
    ("date", DateType()),
    ("adj_close", DoubleType()),
    ("volume", LongType()),
    *[(f"sma_{n}", DoubleType()) for n in (20, 50, 200)],
    ("rsi_14", DoubleType()),
    *[(f"roc_{n}", DoubleType()) for n in (20, 60, 120)],
    *[(c, DoubleType()) for c in ("ret_1d", "bb_mid", "bb_upper", "bb_lower", "bb_pctb", "bb_bandwidth")],
    *[(c, DoubleType()) for c in ("atr_14", "stoch_k", "stoch_d", "vol_sma_20")],
    ("obv", LongType()),
    *[(c, DoubleType()) for c in ("hi_252", "lo_252")],
    *[(c, BooleanType()) for c in ("golden_cross", "death_cross", "above_sma_200")],
)

# The bar's number in its symbol's history, and a hash of its values by which changed bars are found.
STORED_INDICATORS = StructType(
    [*DAILY_INDICATORS.fields, StructField("nth", LongType(), True), StructField("bar_hash", LongType(), True)]
)

# Delivery provenance kept beside stored bars so merges are order-aware:
# the greatest (fetched_at, batch_id, seq) always wins, whatever order the
# deliveries are applied in.
PROVENANCE = ("fetched_at", "batch_id", "seq")

DAILY_KEY = ("symbol", "date")
HOURLY_KEY = ("symbol", "ts")
LOG_KEY = ("symbol", "interval")

# --- Landed inputs ----------------------------------------------------------

DAILY_DELIVERIES = _schema(
    ("batch_id", LongType()),
    ("seq", LongType()),
    ("fetched_at", TimestampNTZType()),
    ("symbol", StringType()),
    ("date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", LongType()),
)

HOURLY_DELIVERIES = _schema(
    ("batch_id", LongType()),
    ("seq", LongType()),
    ("fetched_at", TimestampNTZType()),
    ("symbol", StringType()),
    ("ts", TimestampType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
)

FETCH_BATCHES = _schema(
    ("batch_id", LongType()),
    ("interval", StringType()),
    ("mode", StringType()),
    ("period", StringType()),
    ("requested", ArrayType(StringType())),
    ("failed", BooleanType()),
    ("error", StringType()),
    ("started_at", TimestampNTZType()),
    ("fetched_at", TimestampNTZType()),
)

CORPORATE_ACTIONS = _schema(
    ("action_id", LongType()),
    ("symbol", StringType()),
    ("ex_date", DateType()),
    ("action", StringType()),
    ("amount", DoubleType()),
    ("reported_at", TimestampNTZType()),
)

NASDAQ_DIRECTORY = _schema(
    ("file_date", DateType()),
    ("line_no", LongType()),
    ("symbol", StringType()),
    ("security_name", StringType()),
    ("market_category", StringType()),
    ("test_issue", StringType()),
    ("financial_status", StringType()),
    ("round_lot_size", StringType()),
    ("etf", StringType()),
    ("next_shares", StringType()),
)

OTHER_DIRECTORY = _schema(
    ("file_date", DateType()),
    ("line_no", LongType()),
    ("act_symbol", StringType()),
    ("security_name", StringType()),
    ("exchange", StringType()),
    ("cqs_symbol", StringType()),
    ("etf", StringType()),
    ("round_lot_size", StringType()),
    ("test_issue", StringType()),
    ("nasdaq_symbol", StringType()),
)

# Header names of the pipe-delimited directory files, mapped to column names.
NASDAQ_FILE_COLUMNS = {
    "Symbol": "symbol",
    "Security Name": "security_name",
    "Market Category": "market_category",
    "Test Issue": "test_issue",
    "Financial Status": "financial_status",
    "Round Lot Size": "round_lot_size",
    "ETF": "etf",
    "NextShares": "next_shares",
}
OTHER_FILE_COLUMNS = {
    "ACT Symbol": "act_symbol",
    "Security Name": "security_name",
    "Exchange": "exchange",
    "CQS Symbol": "cqs_symbol",
    "ETF": "etf",
    "Round Lot Size": "round_lot_size",
    "Test Issue": "test_issue",
    "NASDAQ Symbol": "nasdaq_symbol",
}

LISTING_COLUMNS = (
    "symbol",
    "source_symbol",
    "name",
    "exchange",
    "is_etf",
    "security_type",
    "market_category",
    "financial_status",
)

SCREEN_RESULT = _schema(
    ("symbol", StringType()),
    ("name", StringType()),
    ("pct_strong", DoubleType()),
    ("slope_pct", DoubleType()),
    ("price", DoubleType()),
    ("n", LongType()),
)


def columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
