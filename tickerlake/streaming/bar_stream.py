"""Incremental bar loading as a Structured Streaming job.

Landed delivery files are read as a file stream.  Each micro-batch, inside
``foreachBatch``:

1. merges its valid bars into the stored table (latest delivery wins, so a
   replayed file or a late revision lands exactly as in a batch load);
2. appends its newest bar times per request and symbol to a small table, kept by
   the day of the request, where repeats from a replay change no maximum;
3. upserts the outcomes of the requests it brought rows of into the load log, for
   which it reads the days of those requests only.

Requests that delivered nothing are logged once everything landed is consumed.
Bars are written before the log, progress is checkpointed, and
``trigger(availableNow=True)`` processes everything landed and stops.  There
is no watermark: a revision of an old date must never be dropped as late.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.operators.bars import clean_deliveries
from tickerlake.operators.loads import apply_outcomes, delivered, outcomes_from
from tickerlake.session import fresh_folder
from tickerlake.sources.landing import LANDED_SCHEMAS, Landing
from tickerlake.sources.store import MarketStore
from tickerlake.sources.versions import path_exists

_STATE = schemas._schema(
    ("batch_id", schemas.LongType()),
    ("symbol", schemas.StringType()),
    ("interval", schemas.StringType()),
    ("n_rows", schemas.LongType()),
    ("last_loaded", schemas.TimestampNTZType()),
    ("requested_on", schemas.DateType()),
)


class BarStreamLoader:
    """Stream landed deliveries of one interval into a store and its load log."""

    def __init__(self, spark: SparkSession, store: MarketStore, requests: DataFrame, interval: str):
        self.spark = spark
        self.store = store
        self.requests = requests.where(F.col("interval") == interval)
        self.interval = interval
        self.delivered_path = posixpath.join(store.root, f"_stream_{interval}_delivered")

    def delivered(self, days: list[dt.date] | None = None) -> DataFrame:
        """What each request of some days, else of all, delivered for each symbol so far."""
        if not path_exists(self.spark, self.delivered_path):
            return self.spark.createDataFrame([], _STATE)
        rows = self.spark.read.schema(_STATE).parquet(self.delivered_path)
        return (
            (rows if days is None else rows.where(F.col("requested_on").isin(days)))
            .groupBy("batch_id", "symbol", "interval")
            .agg(F.max("n_rows").alias("n_rows"), F.max("last_loaded").alias("last_loaded"))
        )

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        self.store.merge_bars(self.interval, clean_deliveries(batch, self.interval))
        got = delivered(batch, None) if self.interval == "daily" else delivered(None, batch)
        days_of = batch.select("batch_id", F.to_date("fetched_at").alias("requested_on")).distinct()
        rows = got.join(days_of, "batch_id").select(*schemas.columns(_STATE))
        rows.write.mode("append").partitionBy("requested_on").parquet(self.delivered_path)
        # As many as there are days with deliveries in this micro-batch.
        days = [row[0] for row in days_of.select("requested_on").distinct().collect()]
        self.log(self.requests.join(days_of, "batch_id", "left_semi"), days)

    def log(self, requests: DataFrame, days: list[dt.date] | None = None) -> None:
        """Upsert the outcomes of ``requests`` into the load log, but for symbols with a later entry.

        ``days`` are those of the requests; without them all are looked up.
        """
        log = self.store.load_log()
        outcomes = outcomes_from(requests, self.delivered(days))
        logged = log.select("symbol", "interval", F.col("updated_at").alias("logged_at"))
        current = outcomes.join(logged, ["symbol", "interval"], "left").where(
            F.col("logged_at").isNull() | (F.col("updated_at") >= F.col("logged_at"))
        )
        self.store.replace_load_log(apply_outcomes(log, current))

    def run(self, source: DataFrame, checkpoint: str) -> None:
        """Consume everything landed, then stop; restarts resume from ``checkpoint``."""
        query = (
            source.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        self.log(self.requests)


def delivery_stream(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed deliveries named ``<table>*.parquet`` in ``folder``, files or folders of part files, as a stream."""
    reader = spark.readStream.schema(LANDED_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(posixpath.join(folder, f"{table}*.parquet"))


def stream_load(
    spark: SparkSession,
    landing_folder: str,
    store: MarketStore,
    interval: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> MarketStore:
    landing = Landing(spark, landing_folder)
    table = "daily_bars" if interval == "daily" else "hourly_bars"
    loader = BarStreamLoader(spark, store, landing.fetch_batches, interval)
    loader.run(delivery_stream(spark, landing_folder, table, max_files_per_trigger), checkpoint)
    return store


def _stream_job(spark: SparkSession, root: str, interval: str) -> DataFrame:
    landing = Landing(spark, root)
    store = MarketStore(spark, fresh_folder(spark, f"stream-{interval}"))
    store.replace_load_log(landing.load_journal.dropDuplicates())
    stream_load(spark, root, store, interval, posixpath.join(store.root, "_checkpoint"))
    return store.bars(interval)


def incremental_bar_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream every landed daily delivery into a fresh store; return the stored bars."""
    return _stream_job(spark, root, "daily")


def incremental_hourly_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream every landed hourly delivery into a fresh store; return the stored bars."""
    return _stream_job(spark, root, "hourly")
