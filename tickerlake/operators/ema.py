"""Normalized, truncated exponential moving averages and MACD in linear time.

For span s, r = 1 - 2 / (s + 1), L = lookback_mult * s and W = min(rn, L)::

    ema_t = sum_{k < W} r^k q[t - k] / sum_{k < W} r^k        (q = price, null read as 0)

Evaluating that sum over an L-row frame costs O(L) per row (L is 2,000 for
span 200).  Instead each symbol's bars are cut into blocks of B rows
(B >= L) and, inside a block, C is the running sum of q[m] * r^-(m - base).
With j the position inside the block, the window sum is

    r^j * (C_t - C_{t-L})                               when j >= L
    r^j * C_t + r^(j+B) * (T - C_{t-L})                 when j <  L

where T is the previous block's last C (zero in block 0).  Every term is a
running sum, a fixed lag or a running "last value", which Spark evaluates
incrementally, so the cost per row is constant whatever the span.  B is chosen
so that r^-B stays below e^600: no overflow, and the subtraction
``C_t - C_{t-L}`` loses only about r^L of relative precision. Block numbers rise
with the date, so all windows order by block and date, and share one sort.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.indicators import by_symbol
from tickerlake.params import IndicatorParams

_MAX_EXPONENT = 600.0
_USUAL_BLOCK = 2500


def _decay(span: int) -> float:
    return 1.0 - 2.0 / (span + 1.0)


def block_size(spans: list[int], lookback_mult: int) -> dict[int, int]:
    """Block length per span: one shared length when it fits every span.

    Short enough blocks have the usual length, so that averages added to a frame
    one after the other cut it alike.
    """
    sizes = {}
    for s in spans:
        r = _decay(s)
        lookback = lookback_mult * s
        sizes[s] = lookback if r <= 0 else max(lookback, int(_MAX_EXPONENT / -math.log(r)))
    shared = min([*sizes.values(), _USUAL_BLOCK])
    if all(shared >= lookback_mult * s for s in spans):
        return {s: shared for s in spans}
    return sizes


def _pow(base: float, exponent: Column) -> Column:
    return F.pow(F.lit(base), exponent.cast("double"))


def add_emas(
    df: DataFrame,
    source: str,
    spans: dict[int, str],
    lookback_mult: int,
    rn: str = "rn",
) -> DataFrame:
    """Add one truncated EMA column per span (``spans`` maps span -> output name).

    ``df`` needs ``symbol``, ``date``, the source column and the 1-based bar
    number ``rn``.  Spans sharing a block length share one window partitioning.
    """
    blocks = block_size(list(spans), lookback_mult)
    q = F.coalesce(F.col(source), F.lit(0.0))
    out = df
    special = {s: name for s, name in spans.items() if _decay(s) <= 0}
    regular = {s: name for s, name in spans.items() if _decay(s) > 0}

    # Running block sums, one window per distinct block length.
    by_block: dict[int, list[int]] = {}
    for s in regular:
        by_block.setdefault(blocks[s], []).append(s)
    idx = F.col(rn) - F.lit(1)
    in_order = by_symbol()
    for b, group in by_block.items():
        blk, pos = f"_blk{b}", f"_pos{b}"
        if blk not in out.columns:
            out = out.withColumn(blk, F.floor(idx / F.lit(b))).withColumn(pos, idx % F.lit(b))
        w = Window.partitionBy("symbol", blk).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
        for s in group:
            r = _decay(s)
            out = out.withColumn(f"_c{s}", F.sum(q * _pow(1.0 / r, F.col(pos))).over(w))

    if by_block:
        in_order = Window.partitionBy("symbol").orderBy(f"_blk{next(iter(by_block))}", "date")
    out = out.withColumn("_cnt", F.count(source).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))

    # Previous block's last C, C lagged by L and the non-null count per window.
    prior = in_order.rowsBetween(Window.unboundedPreceding, -1)
    cols = []
    for s, name in regular.items():
        b, L, r = blocks[s], lookback_mult * s, _decay(s)
        pos = F.col(f"_pos{b}")
        c = F.col(f"_c{s}")
        tail = F.last(F.when(pos == F.lit(b - 1), c), ignorenulls=True).over(prior)
        lag_c = F.lag(c, L).over(in_order)
        nonnull = F.col("_cnt") - F.coalesce(F.lag("_cnt", L).over(in_order), F.lit(0))
        r_j = _pow(r, pos)
        within = r_j * (c - F.coalesce(lag_c, F.lit(0.0)))
        across = r_j * c + r_j * (F.lit(r**b) * (F.coalesce(tail, F.lit(0.0)) - F.coalesce(lag_c, F.lit(0.0))))
        numerator = F.when(pos >= F.lit(L), within).otherwise(across)
        width = F.least(F.col(rn), F.lit(L))
        denominator = (F.lit(1.0) - _pow(r, width)) / F.lit(1.0 - r)
        cols.append(F.when(nonnull > 0, numerator / denominator).alias(name))
    for s, name in special.items():
        L = lookback_mult * s
        nonnull = F.col("_cnt") - F.coalesce(F.lag("_cnt", L).over(in_order), F.lit(0))
        cols.append(F.when(nonnull > 0, q).alias(name))

    # Block numbers stay, so that the next averages find the rows in order.
    kept = [c for c in out.columns if c.startswith(("_blk", "_pos")) and c not in df.columns]
    return out.select(*df.columns, *kept, *cols)


def ema_columns(p: IndicatorParams = IndicatorParams()) -> list[str]:
    return ["symbol", "date", "adj_close"] + [f"ema_{s}" for s in p.ema_spans] + ["macd", "macd_signal", "macd_hist"]


def ema_indicators(bars: DataFrame, p: IndicatorParams = IndicatorParams()) -> DataFrame:
    """EMAs of adjusted close, the MACD line, its signal and histogram."""
    spans = sorted(set(p.ema_spans) | {p.macd_fast, p.macd_slow})
    base = bars.select("symbol", "date", "adj_close", F.row_number().over(by_symbol()).alias("rn"))
    with_ema = add_emas(base, "adj_close", {s: f"ema_{s}" for s in spans}, p.ema_lookback_mult)
    with_macd = with_ema.withColumn("macd", F.col(f"ema_{p.macd_fast}") - F.col(f"ema_{p.macd_slow}"))
    with_signal = add_emas(with_macd, "macd", {p.macd_signal: "macd_signal"}, p.ema_lookback_mult)
    out = with_signal.withColumn("macd_hist", F.col("macd") - F.col("macd_signal"))
    return out.select(*ema_columns(p))
