"""DuckDB SQL that states what some jobs return, gathered from the ``check_sql`` modules.

Each ``check_sql`` module sits beside the jobs it checks and maps job names to
SQL over the landed tables registered as views under their own names
(``daily_bars``, ``fetch_batches`` ...).  The test suite compares every such
job with its SQL.
"""

from __future__ import annotations

import importlib

_FOLDERS = ("indicators", "ingest", "universe", "screens", "reports")


def all_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        try:
            module = importlib.import_module(f"tickerlake.plans.{folder}.check_sql")
        except ModuleNotFoundError:
            continue
        out.update(module.CHECKS)
    return out
