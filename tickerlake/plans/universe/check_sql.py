"""DuckDB SQL stating the security-master jobs' results over the landed directory feeds."""


def strip(x: str) -> str:
    """Leading and trailing Unicode white space removed (White_Space = \\s, \\p{Z}, U+0085, U+000B)."""
    ws = r"[\s\p{Z}\x{85}\x{0B}]"
    return f"regexp_replace({x}, '^{ws}+|{ws}+$', '', 'g')"


def canon(x: str) -> str:
    """Vendor symbol: stripped, upper-cased, first '$' -> '-P', every '.' -> '-'."""
    return f"replace(regexp_replace(upper({strip(x)}), '^([^$]*)\\$', '\\1-P'), '.', '-')"


def sectype(symbol: str, name: str, is_etf: str) -> str:
    s = f"upper(coalesce({symbol}, ''))"
    n = f"lower(coalesce({name}, ''))"

    def has(*words: str) -> str:
        return " OR ".join(f"contains({n}, '{w}')" for w in words)

    return f"""CASE
  WHEN coalesce({is_etf}, false) THEN 'etf'
  WHEN regexp_matches({s}, '-P.?$') OR {has('preferred', 'pfd', 'depositary')} THEN 'preferred'
  WHEN ends_with({s}, '-U') OR {has('units')} OR ends_with({n}, ' unit') THEN 'unit'
  WHEN regexp_matches({s}, '-WS?$') OR {has('warrant')} THEN 'warrant'
  WHEN regexp_matches({s}, '-RT?$') OR {has('rights')} THEN 'right'
  WHEN {has('notes', 'debenture', 'subordinated', '% ')} THEN 'note'
  WHEN {has('acquisition corp', 'acquisition company')} THEN 'spac'
  WHEN {has('fund')} THEN 'fund'
  ELSE 'stock' END"""


def decode(code: str) -> str:
    c = strip(code)
    return (
        f"CASE {c} WHEN 'A' THEN 'NYSE American' WHEN 'N' THEN 'NYSE' WHEN 'P' THEN 'NYSE Arca' "
        f"WHEN 'Z' THEN 'Cboe BZX' WHEN 'V' THEN 'IEX' ELSE {c} END"
    )


def not_footer(c: str) -> str:
    return f"NOT coalesce(starts_with({c}, 'File Creation Time'), false)"


SCAN = f"""
scan AS (
  SELECT 'nasdaq' AS feed, file_date, line_no, symbol AS first_field, security_name, etf, test_issue
  FROM nasdaq_listed WHERE {not_footer('symbol')}
  UNION ALL
  SELECT 'other', file_date, line_no, act_symbol, security_name, etf, test_issue
  FROM other_listed WHERE {not_footer('act_symbol')}
)"""

LATEST_DAY = "(SELECT max(file_date) FROM (SELECT file_date FROM nasdaq_listed UNION ALL SELECT file_date FROM other_listed))"
EARLIEST_DAY = "(SELECT min(file_date) FROM (SELECT file_date FROM nasdaq_listed UNION ALL SELECT file_date FROM other_listed))"


def nasdaq_rows(day: str) -> str:
    return f"""
  SELECT line_no, {strip('symbol')} AS source_symbol, {strip('security_name')} AS name, 'NASDAQ' AS exchange,
    coalesce(etf = 'Y', false) AS is_etf, {strip('market_category')} AS market_category,
    {strip('financial_status')} AS financial_status
  FROM nasdaq_listed WHERE file_date = {day} AND {not_footer('symbol')} AND test_issue IS DISTINCT FROM 'Y'"""


def other_rows(day: str) -> str:
    return f"""
  SELECT line_no, {strip('act_symbol')} AS source_symbol, {strip('security_name')} AS name, {decode('exchange')} AS exchange,
    coalesce(etf = 'Y', false) AS is_etf, CAST(NULL AS VARCHAR) AS market_category, CAST(NULL AS VARCHAR) AS financial_status
  FROM other_listed WHERE file_date = {day} AND {not_footer('act_symbol')} AND test_issue IS DISTINCT FROM 'Y'"""


def union_rows(day: str) -> str:
    return f"""
  SELECT 0 AS feed_rank, * FROM ({nasdaq_rows(day)})
  UNION ALL
  SELECT 1 AS feed_rank, * FROM ({other_rows(day)})"""


def deduped(day: str) -> str:
    return f"""
  SELECT symbol, feed_rank, line_no, source_symbol, name, exchange, is_etf, market_category, financial_status FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY feed_rank, line_no) AS k FROM (
      SELECT *, {canon('source_symbol')} AS symbol FROM ({union_rows(day)}) WHERE source_symbol IS NOT NULL
    ) WHERE symbol <> ''
  ) WHERE k = 1"""


def universe(day: str) -> str:
    return f"""
  SELECT symbol, source_symbol, name, exchange, is_etf, {sectype('symbol', 'name', 'is_etf')} AS security_type,
    market_category, financial_status
  FROM ({deduped(day)})"""


CATALOG_COLUMNS = (
    "symbol, source_symbol, name, exchange, is_etf, security_type, market_category, financial_status, "
    "is_active, first_seen, last_seen, updated_at"
)
ATTRS = ("source_symbol", "name", "exchange", "is_etf", "security_type", "market_category", "financial_status")
NOW = f"(CAST({EARLIEST_DAY} AS TIMESTAMP) + INTERVAL 6 HOUR)"


def _merge(deactivate: bool) -> str:
    pick = ",\n  ".join(f"CASE WHEN l.symbol IS NOT NULL THEN l.{a} ELSE c.{a} END AS {a}" for a in ATTRS)
    drop = "(l.symbol IS NULL AND coalesce(c.is_active, true))" if deactivate else "false"
    return f"""
WITH listings AS ({universe(EARLIEST_DAY)})
SELECT coalesce(c.symbol, l.symbol) AS symbol,
  {pick},
  CASE WHEN l.symbol IS NOT NULL THEN true WHEN c.symbol IS NOT NULL AND {drop} THEN false ELSE c.is_active END AS is_active,
  CASE WHEN c.symbol IS NOT NULL THEN c.first_seen ELSE {EARLIEST_DAY} END AS first_seen,
  CASE WHEN l.symbol IS NOT NULL THEN {EARLIEST_DAY} ELSE c.last_seen END AS last_seen,
  CASE WHEN l.symbol IS NOT NULL OR (c.symbol IS NOT NULL AND {drop}) THEN {NOW} ELSE c.updated_at END AS updated_at
FROM security_catalog c FULL OUTER JOIN listings l ON c.symbol = l.symbol"""


DEACTIVATE_DELISTED = f"""
WITH listings AS ({universe(EARLIEST_DAY)})
SELECT c.symbol, c.source_symbol, c.name, c.exchange, c.is_etf, c.security_type, c.market_category, c.financial_status,
  CASE WHEN l.symbol IS NULL AND coalesce(c.is_active, true) THEN false ELSE c.is_active END AS is_active,
  c.first_seen, c.last_seen,
  CASE WHEN l.symbol IS NULL AND coalesce(c.is_active, true) THEN {NOW} ELSE c.updated_at END AS updated_at
FROM security_catalog c LEFT JOIN listings l ON c.symbol = l.symbol"""

# The replay in closed form: per symbol, its listed days, the days it dropped out
# (the next processed day after a listed day on which it is not listed) and the
# attributes of its last listed day.
CATALOG_REPLAY = f"""
WITH rows_all AS (
  SELECT file_date AS d, 0 AS feed_rank, line_no, {strip('symbol')} AS source_symbol, {strip('security_name')} AS name,
    'NASDAQ' AS exchange, coalesce(etf = 'Y', false) AS is_etf, {strip('market_category')} AS market_category,
    {strip('financial_status')} AS financial_status
  FROM nasdaq_listed WHERE {not_footer('symbol')} AND test_issue IS DISTINCT FROM 'Y'
  UNION ALL
  SELECT file_date, 1, line_no, {strip('act_symbol')}, {strip('security_name')}, {decode('exchange')},
    coalesce(etf = 'Y', false), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
  FROM other_listed WHERE {not_footer('act_symbol')} AND test_issue IS DISTINCT FROM 'Y'
),
canon_rows AS (SELECT *, {canon('source_symbol')} AS symbol FROM rows_all WHERE source_symbol IS NOT NULL),
listed AS (
  SELECT d, symbol, source_symbol, name, exchange, is_etf, {sectype('symbol', 'name', 'is_etf')} AS security_type,
    market_category, financial_status
  FROM (SELECT *, row_number() OVER (PARTITION BY d, symbol ORDER BY feed_rank, line_no) AS k
        FROM canon_rows WHERE symbol <> '') WHERE k = 1
),
pdays AS (SELECT d, lead(d) OVER (ORDER BY d) AS next_d FROM (SELECT DISTINCT d FROM listed)),
bounds AS (SELECT min(d) AS first_day, max(d) AS last_day FROM pdays),
ev AS (
  SELECT l.symbol, l.d, p.next_d,
    p.next_d IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listed x WHERE x.symbol = l.symbol AND x.d = p.next_d) AS drops
  FROM listed l JOIN pdays p ON p.d = l.d
),
per_symbol AS (
  SELECT symbol, min(d) AS first_d, max(d) AS last_d, max(CASE WHEN drops THEN next_d END) AS last_drop
  FROM ev GROUP BY symbol
),
last_attrs AS (SELECT l.* FROM listed l JOIN per_symbol p ON p.symbol = l.symbol AND p.last_d = l.d),
merged AS (
  SELECT coalesce(c.symbol, a.symbol) AS symbol,
    {", ".join(f"CASE WHEN a.symbol IS NOT NULL THEN a.{x} ELSE c.{x} END AS {x}" for x in ATTRS)},
    CASE WHEN a.symbol IS NOT NULL THEN p.last_d = b.last_day
         WHEN coalesce(c.is_active, true) AND b.first_day IS NOT NULL THEN false
         ELSE c.is_active END AS is_active,
    CASE WHEN c.symbol IS NOT NULL THEN c.first_seen ELSE p.first_d END AS first_seen,
    CASE WHEN a.symbol IS NOT NULL THEN p.last_d ELSE c.last_seen END AS last_seen,
    greatest(p.last_d, p.last_drop,
      CASE WHEN c.symbol IS NOT NULL AND coalesce(c.is_active, true)
            AND NOT EXISTS (SELECT 1 FROM listed x WHERE x.symbol = c.symbol AND x.d = b.first_day)
           THEN b.first_day END) AS event_day,
    c.updated_at AS stored_updated_at
  FROM security_catalog c
  FULL OUTER JOIN last_attrs a ON a.symbol = c.symbol
  LEFT JOIN per_symbol p ON p.symbol = coalesce(c.symbol, a.symbol)
  CROSS JOIN bounds b
)
SELECT symbol, {", ".join(ATTRS)}, is_active, first_seen, last_seen,
  coalesce(CAST(event_day AS TIMESTAMP) + INTERVAL 6 HOUR, stored_updated_at) AS updated_at
FROM merged"""

CHECKS = {
    "directory_scan": f"WITH {SCAN} SELECT * FROM scan",
    "drop_test_issues": f"WITH {SCAN} SELECT feed, file_date, line_no, first_field FROM scan WHERE test_issue IS DISTINCT FROM 'Y'",
    "normalize_symbols": (
        f"WITH {SCAN} SELECT feed, file_date, line_no, {strip('first_field')} AS source_symbol, "
        f"{canon('first_field')} AS symbol FROM scan WHERE test_issue IS DISTINCT FROM 'Y' AND first_field IS NOT NULL"
    ),
    "valid_symbols": (
        f"WITH {SCAN} SELECT * FROM (SELECT feed, file_date, line_no, {strip('first_field')} AS source_symbol, "
        f"{canon('first_field')} AS symbol FROM scan WHERE test_issue IS DISTINCT FROM 'Y' AND first_field IS NOT NULL) "
        "WHERE symbol <> ''"
    ),
    "classify_securities": (
        f"WITH {SCAN} SELECT feed, file_date, line_no, symbol, "
        f"{sectype('symbol', strip('security_name'), 'etf = ' + chr(39) + 'Y' + chr(39))} AS security_type "
        f"FROM (SELECT *, {canon('first_field')} AS symbol FROM scan "
        "WHERE test_issue IS DISTINCT FROM 'Y' AND first_field IS NOT NULL) WHERE symbol <> ''"
    ),
    "decode_exchange": (
        f"SELECT file_date, line_no, {strip('exchange')} AS exchange_code, {decode('exchange')} AS exchange "
        f"FROM other_listed WHERE {not_footer('act_symbol')}"
    ),
    "nasdaq_listings": nasdaq_rows("(SELECT max(file_date) FROM nasdaq_listed)"),
    "other_listings": other_rows("(SELECT max(file_date) FROM other_listed)"),
    "union_listings": union_rows(LATEST_DAY),
    "dedupe_listings": deduped(LATEST_DAY),
    "build_universe": universe(LATEST_DAY),
    "upsert_securities": _merge(deactivate=False),
    "deactivate_delisted": DEACTIVATE_DELISTED,
    "update_universe": _merge(deactivate=True),
    "catalog_replay": CATALOG_REPLAY,
    "schema_add_column": f"SELECT {CATALOG_COLUMNS} FROM security_catalog",
}
