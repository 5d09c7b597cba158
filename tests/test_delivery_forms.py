"""Deliveries landed as folders of part files, and values that CSV readers like to change."""

import os

from pyspark.sql import functions as F

from compare import data_dir
from tickerlake.sources.export import read_csv, write_ranked_csv
from tickerlake.streaming.bar_stream import delivery_stream


def test_stream_reads_datasets_that_are_folders(spark, tmp_dir):
    bars = spark.read.parquet(os.path.join(data_dir("sf0.001"), "daily_bars.parquet"))
    bars.repartition(3).write.parquet(os.path.join(tmp_dir, "landing", "daily_bars.parquet"))
    stream = delivery_stream(spark, os.path.join(tmp_dir, "landing"), "daily_bars")
    query = (
        stream.writeStream.format("parquet").trigger(availableNow=True)
        .option("checkpointLocation", os.path.join(tmp_dir, "progress")).start(os.path.join(tmp_dir, "out"))
    )
    query.awaitTermination()
    assert spark.read.parquet(os.path.join(tmp_dir, "out")).count() == bars.count()


def test_csv_gives_names_back_unchanged_and_in_order(spark, tmp_dir):
    names = [" edge ", 'a "quoted", name', "two\nlines", "", None, "plain"]
    rows = spark.createDataFrame([(k, name) for k, name in enumerate(names)], "rank int, name string")
    path = os.path.join(tmp_dir, "screen")
    write_ranked_csv(rows.repartition(4), path, [F.col("rank")])
    assert [tuple(r) for r in read_csv(spark, path, rows.schema).collect()] == list(enumerate(names))
