"""tickerlake: stock-market data engineering on Apache Spark.

The library builds a classified security catalog from exchange symbol
directories, loads daily and hourly OHLCV bars idempotently (batch or
Structured Streaming), computes technical indicators for every symbol at once,
and runs market screens and reports.  Every operator is a plain
``DataFrame -> DataFrame`` function, so plans stay lazy and Catalyst can prune
columns, push filters to the Parquet scan and share one window partitioning.

Sub-packages:

* ``functions``  column expressions (symbol rules, NaN handling, market time)
* ``sources``    landed-table readers, directory feeds, the typed store, CSV export
* ``operators``  bars, indicators, EMA, universe, loads, screens, reports
* ``plans``      end-to-end jobs that read a landing folder and return results
* ``streaming``  the incremental bar loader as a Structured Streaming job
"""

from tickerlake.params import IndicatorParams, ScreenParams

__all__ = ["IndicatorParams", "ScreenParams"]
