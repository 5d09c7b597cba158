"""DuckDB SQL stating what the jobs on the latest trading day return over the landed tables.

The trend screen is tested on rows whose results are worked out by hand.
"""

from tickerlake.plans.indicators.check_sql import DAILY_COLUMNS, DAILY_SET

LATEST = "(SELECT max(date) FROM stored)"

CHECKS = {
    "oversold_screen": (
        f"WITH {DAILY_SET} SELECT symbol, adj_close, rsi_14, sma_200 FROM daily "
        f"WHERE date = {LATEST} AND rsi_14 < 30 AND adj_close > sma_200 ORDER BY rsi_14, symbol"
    ),
    "latest_snapshot": f"WITH {DAILY_SET} SELECT {DAILY_COLUMNS} FROM daily WHERE date = {LATEST}",
}
