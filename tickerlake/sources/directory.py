"""Exchange symbol directories: landed tables and pipe-delimited files.

Both directories arrive once per trading day.  The NASDAQ file lists NASDAQ
issues, the other file every other venue's.  Each ends with a
``File Creation Time: ...`` footer line.  Fields are read as strings, exactly
as landed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickerlake import schemas
from tickerlake.functions.text import is_footer

SCAN_COLUMNS = ("feed", "file_date", "line_no", "first_field", "security_name", "etf", "test_issue")


def directory_scan(nasdaq: DataFrame, other: DataFrame) -> DataFrame:
    """Both feeds as one frame of raw strings, footer lines removed.

    ``first_field`` is the raw symbol column (``symbol`` resp. ``act_symbol``);
    rows whose first field is null are kept, repeated lines stay separate.
    """
    n = nasdaq.select(
        F.lit("nasdaq").alias("feed"), "file_date", "line_no", F.col("symbol").alias("first_field"),
        "security_name", "etf", "test_issue",
    )
    o = other.select(
        F.lit("other").alias("feed"), "file_date", "line_no", F.col("act_symbol").alias("first_field"),
        "security_name", "etf", "test_issue",
    )
    return n.unionByName(o).where(~is_footer("first_field"))


def drop_test_issues(df: DataFrame) -> DataFrame:
    """Drop rows whose test flag is exactly ``Y``; missing or other flags stay."""
    return df.where(~F.col("test_issue").eqNullSafe(F.lit("Y")))


def read_directory_files(spark: SparkSession, path: str, feed: str, file_date: str) -> DataFrame:
    """Read one landed pipe-delimited directory file into the landed-table shape.

    Columns come from the header line and every field stays a string (no
    type inference); columns the file lacks read as null.  ``line_no`` is the
    1-based line number after the header, taken from the file order of a
    single split: a directory file is a few megabytes, far below one split.
    """
    mapping = schemas.NASDAQ_FILE_COLUMNS if feed == "nasdaq" else schemas.OTHER_FILE_COLUMNS
    target = schemas.NASDAQ_DIRECTORY if feed == "nasdaq" else schemas.OTHER_DIRECTORY
    raw = (
        spark.read.option("sep", "|")
        .option("header", True)
        .option("inferSchema", False)
        .csv(path)
        .coalesce(1)
    )
    numbered = raw.withColumn("_line", F.monotonically_increasing_id() + F.lit(1))
    present = set(raw.columns)
    cols = []
    for f in target.fields:
        header = next((h for h, c in mapping.items() if c == f.name), None)
        if f.name == "file_date":
            cols.append(F.lit(file_date).cast("date").alias("file_date"))
        elif f.name == "line_no":
            cols.append(F.col("_line").cast("bigint").alias("line_no"))
        elif header is not None and header in present:
            cols.append(F.col(f"`{header}`").cast(StringType()).alias(f.name))
        else:
            cols.append(F.lit(None).cast("string").alias(f.name))
    return numbered.select(*cols)


def directory_file_name(feed: str) -> str:
    return "nasdaqlisted.txt" if feed == "nasdaq" else "otherlisted.txt"


def read_directory_day(spark: SparkSession, folder: str, file_date: str) -> tuple[DataFrame, DataFrame]:
    """Both directory files of one day's folder."""
    return (
        read_directory_files(spark, os.path.join(folder, directory_file_name("nasdaq")), "nasdaq", file_date),
        read_directory_files(spark, os.path.join(folder, directory_file_name("other")), "other", file_date),
    )
