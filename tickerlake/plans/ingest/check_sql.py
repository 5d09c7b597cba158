"""DuckDB SQL stating the ingestion jobs' results over the landed tables."""

from tickerlake.plans.indicators.check_sql import VALID_CLOSE, stored_daily, stored_hourly

CUTOFF = "TIMESTAMP '2026-03-14 00:00:00'"

# Active catalog symbols; symbols logged ok per interval.
ACTIVE = "active AS (SELECT DISTINCT symbol FROM security_catalog WHERE is_active)"


def pending(interval: str) -> str:
    return (
        f"pending AS (SELECT symbol FROM active WHERE symbol NOT IN "
        f"(SELECT symbol FROM load_journal WHERE interval = '{interval}' AND status = 'ok'))"
    )


# Per (batch, symbol, interval): valid rows and newest bar time (market time for hourly).
DELIVERED = f"""
delivered AS (
  SELECT batch_id, symbol, 'daily' AS interval, count(*) AS n_rows, max(CAST(date AS TIMESTAMP)) AS last_loaded
  FROM daily_bars WHERE {VALID_CLOSE} GROUP BY batch_id, symbol
  UNION ALL
  SELECT batch_id, symbol, 'hourly', count(*), max(timezone('America/New_York', ts))
  FROM hourly_bars WHERE {VALID_CLOSE} GROUP BY batch_id, symbol
)"""

# Outcome of every requested symbol of every request.
OUTCOMES = DELIVERED + """,
requested AS (
  SELECT DISTINCT batch_id, interval, failed, fetched_at, symbol FROM (
    SELECT batch_id, interval, failed, fetched_at, unnest(requested) AS symbol FROM fetch_batches
  ) WHERE symbol IS NOT NULL
),
outcomes AS (
  SELECT r.batch_id, r.symbol, r.interval,
    CASE WHEN r.failed THEN 'error' WHEN coalesce(d.n_rows, 0) > 0 THEN 'ok' ELSE 'empty' END AS status,
    CASE WHEN NOT r.failed AND coalesce(d.n_rows, 0) > 0 THEN d.last_loaded END AS last_loaded,
    CASE WHEN r.failed THEN 'batch download failed' END AS error,
    r.fetched_at AS updated_at,
    CAST(CASE WHEN r.failed THEN 0 ELSE coalesce(d.n_rows, 0) END AS BIGINT) AS n_rows
  FROM requested r
  LEFT JOIN delivered d ON d.batch_id = r.batch_id AND d.symbol = r.symbol AND d.interval = r.interval
)"""

DAILY_BAR_STORE = f"WITH {stored_daily()} SELECT * FROM stored"
HOURLY_BAR_STORE = f"WITH {stored_hourly()} SELECT * FROM stored_hourly"

TABLE_COUNTS = f"""
WITH {stored_daily()}, {stored_hourly()}
SELECT (SELECT count(*) FROM security_catalog WHERE is_active) AS active_securities,
       (SELECT count(*) FROM stored) AS daily_rows,
       (SELECT count(*) FROM stored_hourly) AS hourly_rows"""

PRICE_FEED_SCAN = f"""
WITH {ACTIVE},
days AS (
  SELECT DISTINCT date FROM daily_bars WHERE date <= (SELECT max(date) FROM daily_bars) ORDER BY date DESC LIMIT 5
)
SELECT * FROM daily_bars WHERE date IN (SELECT date FROM days) AND symbol IN (SELECT symbol FROM active)"""

DROP_MISSING_CLOSE = f"SELECT * FROM daily_bars WHERE {VALID_CLOSE}"

CONFORM_BARS = """
SELECT batch_id, seq, symbol, date,
  CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
  CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
  CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
  CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
  CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
  volume
FROM daily_bars"""

MARKET_TIME = "SELECT batch_id, seq, ts AS ts_utc, timezone('America/New_York', ts) AS ts FROM hourly_bars"

COMPLETED_SYMBOLS = "SELECT DISTINCT symbol, last_loaded FROM load_journal WHERE interval = 'daily' AND status = 'ok'"

PENDING_SYMBOLS = f"""
WITH {ACTIVE}, {pending('daily')}
SELECT symbol, row_number() OVER (ORDER BY symbol) AS rank FROM pending"""

FIRST_N_SYMBOLS = f"""
WITH {ACTIVE}, {pending('daily')}
SELECT * FROM (SELECT symbol, row_number() OVER (ORDER BY symbol) AS rank FROM pending) WHERE rank <= 50"""

ACTIVE_SYMBOLS = f"WITH {ACTIVE} SELECT symbol, row_number() OVER (ORDER BY symbol) AS rank FROM active"

LOAD_OUTCOMES = f"WITH {OUTCOMES} SELECT * FROM outcomes"

UPSERT_LOAD_LOG = f"""
WITH {OUTCOMES},
journal AS (SELECT DISTINCT * FROM load_journal),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, interval ORDER BY updated_at DESC, batch_id DESC) AS k
    FROM outcomes
  ) WHERE k = 1
)
SELECT symbol, interval, last_loaded, status, error, updated_at FROM journal j
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.symbol = j.symbol AND l.interval = j.interval)
UNION ALL
SELECT symbol, interval, last_loaded, status, error, updated_at FROM latest"""

LAST_BAR_PER_SYMBOL = f"WITH {DELIVERED} SELECT batch_id, symbol, interval, last_loaded FROM delivered"

LOAD_SUMMARY = f"""
WITH {OUTCOMES},
modes AS (SELECT DISTINCT interval, mode FROM fetch_batches),
per_mode AS (
  SELECT o.interval, b.mode, sum(o.n_rows) AS rows,
    count(*) FILTER (WHERE o.status = 'ok') AS ok,
    count(*) FILTER (WHERE o.status = 'empty') AS empty,
    count(*) FILTER (WHERE o.status = 'error') AS error
  FROM outcomes o JOIN fetch_batches b USING (batch_id)
  GROUP BY o.interval, b.mode
)
SELECT m.interval, m.mode,
  CAST(coalesce(p.rows, 0) AS BIGINT) AS rows, CAST(coalesce(p.ok, 0) AS BIGINT) AS ok,
  CAST(coalesce(p.empty, 0) AS BIGINT) AS empty, CAST(coalesce(p.error, 0) AS BIGINT) AS error
FROM modes m LEFT JOIN per_mode p ON p.interval = m.interval AND p.mode = m.mode"""

LOAD_LOG_SUMMARY = """
SELECT interval, status, count(*) AS n FROM load_journal GROUP BY interval, status
ORDER BY interval NULLS FIRST, status NULLS FIRST"""


def _backfill(interval: str) -> str:
    table = "daily_bars" if interval == "daily" else "hourly_bars"
    cte = stored_daily("src", "result") if interval == "daily" else stored_hourly("src", "result")
    return f"""
WITH {ACTIVE}, {pending(interval)},
src AS (
  SELECT * FROM {table}
  WHERE batch_id IN (SELECT batch_id FROM fetch_batches WHERE interval = '{interval}' AND mode = 'backfill')
    AND symbol IN (SELECT symbol FROM pending)
),
{cte}
SELECT * FROM result"""


def _refresh(interval: str) -> str:
    table = "daily_bars" if interval == "daily" else "hourly_bars"
    cte = stored_daily("src", "result") if interval == "daily" else stored_hourly("src", "result")
    return f"""
WITH {ACTIVE},
src AS (
  SELECT * FROM {table}
  WHERE batch_id IN (SELECT batch_id FROM fetch_batches WHERE interval = '{interval}' AND mode = 'backfill')
  UNION ALL
  SELECT * FROM {table}
  WHERE batch_id IN (SELECT batch_id FROM fetch_batches WHERE interval = '{interval}' AND mode = 'refresh')
    AND symbol IN (SELECT symbol FROM active)
),
{cte}
SELECT * FROM result"""


def _split_merge(interval: str) -> str:
    table = "daily_bars" if interval == "daily" else "hourly_bars"
    key = "date" if interval == "daily" else "ts"
    make = stored_daily if interval == "daily" else stored_hourly
    return f"""
WITH before AS (SELECT * FROM {table} WHERE fetched_at < {CUTOFF}),
after AS (SELECT * FROM {table} WHERE fetched_at >= {CUTOFF}),
{make("before", "stored_part")},
{make("after", "incoming")}
SELECT * FROM stored_part s WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.symbol = s.symbol AND i.{key} = s.{key})
UNION ALL SELECT * FROM incoming"""


CHECKS = {
    "daily_bar_store": DAILY_BAR_STORE,
    "hourly_bar_store": HOURLY_BAR_STORE,
    "incremental_bar_stream": DAILY_BAR_STORE,
    "incremental_hourly_stream": HOURLY_BAR_STORE,
    "table_counts": TABLE_COUNTS,
    "price_feed_scan": PRICE_FEED_SCAN,
    "drop_missing_close": DROP_MISSING_CLOSE,
    "conform_bars": CONFORM_BARS,
    "market_time": MARKET_TIME,
    "completed_symbols": COMPLETED_SYMBOLS,
    "pending_symbols": PENDING_SYMBOLS,
    "first_n_symbols": FIRST_N_SYMBOLS,
    "active_symbols": ACTIVE_SYMBOLS,
    "load_outcomes": LOAD_OUTCOMES,
    "upsert_load_log": UPSERT_LOAD_LOG,
    "last_bar_per_symbol": LAST_BAR_PER_SYMBOL,
    "load_summary": LOAD_SUMMARY,
    "load_log_summary": LOAD_LOG_SUMMARY,
    "backfill_daily": _backfill("daily"),
    "backfill_hourly": _backfill("hourly"),
    "refresh_daily": _refresh("daily"),
    "refresh_hourly": _refresh("hourly"),
    "upsert_daily_bars": _split_merge("daily"),
    "upsert_hourly_bars": _split_merge("hourly"),
}
