"""CSV export of a ranked result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

# Blanks at the edges and line breaks belong to a value; null and empty text differ.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "nullValue": "\\N",
}


def write_ranked_csv(df: DataFrame, path: str, order: list[Column]) -> None:
    """Write one CSV file with a header, rows in the given order.

    The result of a screen is small (one row per matching symbol), so one
    writer task is the point: a single file in rank order.  Quotes are doubled
    (RFC 4180) and values with commas or quotes are quoted.  An empty result
    writes the header only.
    """
    df.repartition(1).sortWithinPartitions(*order).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
