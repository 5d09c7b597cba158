"""The window specifications shared by every per-symbol indicator."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window

# A task sorts its bars several times, with up to 60 columns: about 1 KB a bar. Tables too small for such tasks go to all cores.
BARS_A_TASK, LEAST_A_TASK = 250_000, 20_000


def by_symbol() -> Window:
    """Each symbol's bars in date order: the one window specification of the indicators."""
    return Window.partitionBy("symbol").orderBy("date")


def symbol_tasks(bars: DataFrame, at_most: int | None = None) -> int:
    """Tasks that windows over the symbols of ``bars`` need, so that a larger table has more of them, not larger ones.

    ``bars`` may be the deliveries behind the bars; of Parquet files only the
    footers are read. ``at_most`` is how many bars a task gets.
    """
    n, cores = bars.count(), bars.sparkSession.sparkContext.defaultParallelism
    return max(1, math.ceil(n / (at_most or BARS_A_TASK)), min(cores, math.ceil(n / LEAST_A_TASK)))


def running() -> Window:
    """From the symbol's first bar to the current one."""
    return by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def last_bars(n: int) -> Window:
    """The current bar and up to n - 1 bars before it."""
    return by_symbol().rowsBetween(1 - n, Window.currentRow)
