"""Global ascending rank without funnelling the data through one task.

A ``row_number()`` over an unpartitioned window moves every row into a single
partition.  Here rows are numbered among those with the same leading
characters, and counts per leading part, few rows whatever the data's size,
say how many rows come before each part.  Ranks depend on the values alone, not
on how Spark lays the rows out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ascending_rank(df: DataFrame, order_col: str, rank_col: str = "rank", lead: int = 2) -> DataFrame:
    """Add a 1-based rank in ascending binary order of a unique text column, null first."""
    parts = df.withColumn("_lead", F.coalesce(F.substring(order_col, 1, lead), F.lit("")))
    earlier = Window.orderBy("_lead").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        parts.groupBy("_lead")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_lead", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    )
    within = F.row_number().over(Window.partitionBy("_lead").orderBy(order_col))
    numbered = parts.withColumn("_within", within).join(before, "_lead")
    return numbered.withColumn(rank_col, (F.col("_before") + F.col("_within")).cast("bigint")).drop(
        "_lead", "_within", "_before"
    )
