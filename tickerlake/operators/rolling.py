"""Trailing-window sums, counts, maxima and minima in O(log n) lags per row.

Spark evaluates a sliding ``ROWS BETWEEN n-1 PRECEDING AND CURRENT ROW``
aggregate by re-aggregating the whole frame for every row, so a 200-bar SMA
costs 200 updates per bar.  Here each series gets levels of 4^j bars,
``L_4k[t] = L_k[t] (+) L_k[t-k] (+) L_k[t-2k] (+) L_k[t-3k]`` (four ``lag``
values per level, one window operator per level), and a window of n bars
combines the levels of n's base-4 digits (sums, counts) or covering,
possibly overlapping blocks of the largest level (max, min).  Max and min
stay exact; sums are tree sums with a handful of roundings.  Bars before a
symbol's first one read as empty, so windows at the start are partial.
"""

from __future__ import annotations

from dataclasses import dataclass, field

BASE = 4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.windows import by_symbol



def _level_name(series: str, kind: str, k: int) -> str:
    return f"_{series}_{kind}{k}"


@dataclass
class Rolling:
    """Declares the trailing windows wanted per series, then builds the level columns."""

    wants: dict[tuple[str, str], int] = field(default_factory=dict)
    sources: dict[str, Column] = field(default_factory=dict)

    def source(self, series: str, value: Column) -> None:
        self.sources[series] = value

    def need(self, series: str, kind: str, n: int) -> None:
        key = (series, kind)
        self.wants[key] = max(self.wants.get(key, 0), n)

    def build(self, df: DataFrame) -> DataFrame:
        """Add level-1 columns and every power-of-two level the declared windows use."""
        base = []
        for (series, kind), _ in sorted(self.wants.items()):
            v = self.sources[series]
            if kind == "sum":
                base.append(F.coalesce(v, F.lit(0)).alias(_level_name(series, kind, 1)))
            elif kind == "cnt":
                base.append(F.when(v.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("int").alias(_level_name(series, kind, 1)))
            else:
                base.append(v.alias(_level_name(series, kind, 1)))
        out = df.select("*", *base)
        k = 1
        top = max([_top_level(n) for n in self.wants.values()] + [1])
        while k < top:
            cols = []
            for (series, kind), n in sorted(self.wants.items()):
                if BASE * k > _top_level(n):
                    continue
                name = _level_name(series, kind, k)
                parts = [F.col(name)] + [F.lag(name, j * k).over(by_symbol()) for j in range(1, BASE)]
                cols.append(_combine(kind, parts).alias(_level_name(series, kind, BASE * k)))
            if cols:
                out = out.select("*", *cols)
            k *= BASE
        return out

    def window(self, series: str, kind: str, n: int) -> Column:
        """The trailing n-bar sum, count, max or min of a series (a window expression)."""
        offsets: list[tuple[int, int]] = []
        if kind in ("sum", "cnt"):
            offset, size = 0, _top_level(n)
            while size >= 1:
                while n - offset >= size:
                    offsets.append((size, offset))
                    offset += size
                size //= BASE
        else:
            size = _top_level(n)
            starts = list(range(0, n - size + 1, size))
            if starts[-1] != n - size:
                starts.append(n - size)
            offsets = [(size, o) for o in starts]
        parts = []
        for size, offset in offsets:
            col = _level_name(series, kind, size)
            parts.append(F.col(col) if offset == 0 else F.lag(col, offset).over(by_symbol()))
        return _combine(kind, parts)

    def mean(self, series: str, n: int) -> Column:
        """Mean of the non-null values of the last n bars; null when there are none."""
        total, count = self.window(series, "sum", n), self.window(series, "cnt", n)
        return F.when(count > 0, total.cast("double") / count)


def _top_level(n: int) -> int:
    """The largest power of the base not above n."""
    size = 1
    while size * BASE <= n:
        size *= BASE
    return size


def _combine(kind: str, parts: list[Column]) -> Column:
    if kind in ("sum", "cnt"):
        total = parts[0]
        for p in parts[1:]:
            total = total + F.coalesce(p, F.lit(0))
        return total
    if len(parts) == 1:
        return parts[0]
    return F.greatest(*parts) if kind == "max" else F.least(*parts)
