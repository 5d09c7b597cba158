"""DuckDB SQL stating the report jobs' results over the landed tables."""

from tickerlake.plans.indicators.check_sql import DAILY_COLUMNS, DAILY_SET, EMA_SET, STORED_DAILY, stored_hourly

LATEST = "(SELECT max(date) FROM stored)"
JOINED = (
    f"{DAILY_SET}, {EMA_SET.replace(STORED_DAILY + ',', '', 1)},\n"
    "joined AS (SELECT d.*, e.ema_12, e.ema_26, e.macd, e.macd_signal, e.macd_hist "
    "FROM daily d LEFT JOIN ema_out e USING (symbol, date))"
)


def _zone(c: str, high: int, low: int) -> str:
    return (
        f"CASE WHEN {c} > {high} THEN 'overbought' WHEN {c} < {low} THEN 'oversold' "
        f"WHEN {c} IS NOT NULL THEN 'neutral' END"
    )


STALE_SYMBOLS = f"""
WITH {STORED_DAILY},
calendar AS (SELECT date, row_number() OVER (ORDER BY date) AS day FROM (SELECT DISTINCT date FROM stored)),
last AS (SELECT symbol, max(date) AS last_date FROM stored GROUP BY symbol),
active AS (SELECT DISTINCT symbol FROM security_catalog WHERE is_active)
SELECT a.symbol, l.last_date,
  CAST((SELECT max(day) FROM calendar) - c.day AS INTEGER) AS bars_behind
FROM active a LEFT JOIN last l USING (symbol) LEFT JOIN calendar c ON c.date = l.last_date
WHERE l.last_date IS NULL OR (SELECT max(day) FROM calendar) - c.day > 5"""

CHECKS = {
    "stale_symbols": STALE_SYMBOLS,
    "chart_dataset": (
        f"WITH {JOINED} SELECT {DAILY_COLUMNS}, ema_12, ema_26, macd, macd_signal, macd_hist FROM joined "
        f"WHERE date BETWEEN CAST({LATEST} - INTERVAL 1095 DAY AS DATE) AND {LATEST} ORDER BY symbol, date"
    ),
    "symbol_range_slice": (
        f"WITH {DAILY_SET} SELECT {DAILY_COLUMNS} FROM daily WHERE symbol = 'QMX' "
        f"AND date BETWEEN CAST({LATEST} - INTERVAL 1095 DAY AS DATE) AND {LATEST}"
    ),
    "cross_events": (
        f"WITH {DAILY_SET} SELECT symbol, date, adj_close, CASE WHEN golden_cross THEN 'golden' ELSE 'death' END AS kind "
        "FROM daily WHERE golden_cross OR death_cross"
    ),
    "oscillator_zones": (
        f"WITH {JOINED} SELECT symbol, date, {_zone('rsi_14', 70, 30)} AS rsi_zone, "
        f"{_zone('stoch_k', 80, 20)} AS stoch_zone, "
        "CASE WHEN coalesce(macd_hist, 0) < 0 THEN 'negative' ELSE 'positive' END AS macd_side FROM joined"
    ),
    "recent_macd": (
        f"WITH {EMA_SET} SELECT symbol, rank, date, macd, macd_signal, macd_hist FROM ("
        "SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS INTEGER) AS rank FROM ema_out"
        ") WHERE rank <= 20"
    ),
    "status_report": (
        f"WITH {STORED_DAILY}, {stored_hourly()} "
        "SELECT 'active_securities' AS metric, CAST(NULL AS VARCHAR) AS interval, CAST(NULL AS VARCHAR) AS status, "
        "count(*) AS n FROM security_catalog WHERE is_active "
        "UNION ALL SELECT 'daily_rows', NULL, NULL, count(*) FROM stored "
        "UNION ALL SELECT 'hourly_rows', NULL, NULL, count(*) FROM stored_hourly "
        "UNION ALL SELECT 'v_indicators_daily', NULL, NULL, 1 UNION ALL SELECT 'v_ema_daily', NULL, NULL, 1 "
        "UNION ALL SELECT 'load_log', interval, status, count(*) FROM load_journal GROUP BY interval, status"
    ),
    "history_gaps": (
        f"WITH {STORED_DAILY}, days AS (SELECT DISTINCT date FROM stored), "
        "spans AS (SELECT symbol, min(date) AS a, max(date) AS b FROM stored GROUP BY symbol), "
        "missing AS (SELECT s.symbol, d.date, (SELECT count(*) FROM days e WHERE e.date <= d.date) "
        "- row_number() OVER (PARTITION BY s.symbol ORDER BY d.date) AS run "
        "FROM spans s JOIN days d ON d.date BETWEEN s.a AND s.b "
        "WHERE NOT EXISTS (SELECT 1 FROM stored t WHERE t.symbol = s.symbol AND t.date = d.date)) "
        "SELECT symbol, min(date) AS gap_start, max(date) AS gap_end, count(*) AS n_missing "
        "FROM missing GROUP BY symbol, run"
    ),
}
