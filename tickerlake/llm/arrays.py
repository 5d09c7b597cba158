"""Array expressions that stay in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), lambda v: use(v))[0]


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array under an associative ``merge``.

    Each step doubles the stretch that an element stands for, so n elements
    take log2(n) steps over the array.
    """
    steps = F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")

    def double(held: Column, step: Column) -> Column:
        back = F.pow(F.lit(2), step).cast("int")
        return F.transform(held, lambda v, at: F.when(at < back, v).otherwise(merge(F.get(held, at - back), v)))

    return F.when(F.size(values) < 2, values).otherwise(
        F.aggregate(F.sequence(F.lit(0), F.greatest(steps - 1, F.lit(0))), values, double)
    )
