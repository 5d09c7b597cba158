"""Numeric column helpers: NaN as null, guarded division, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN (how vendor frames mark a missing price) becomes a SQL null."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def is_present(c: Column | str) -> Column:
    """Neither null nor NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def safe_div(a: Column | str, b: Column | str) -> Column:
    """a / b, null when b is 0 or either side is null; never infinite or NaN."""
    return F.try_divide(col(a), col(b))


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round half away from zero on the scaled double (0.25 -> 0.3, -0.25 -> -0.3)."""
    c = col(c)
    scale = float(10**digits)
    return F.signum(c) * F.floor(F.abs(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
