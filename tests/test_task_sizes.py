"""Work over long tables is cut into more tasks, not larger ones."""

import datetime as dt
import os

from compare import assert_same_rows
from tickerlake import schemas
from tickerlake.operators import windows
from tickerlake.operators.bars import daily_store
from tickerlake.operators.reports import indicators_with_macd
from tickerlake.plans.indicators.jobs import indicator_ema_join
from tickerlake.plans.reports.jobs import chart_dataset
from tickerlake.sources.landing import Landing


def test_more_bars_make_more_tasks(spark, tmp_dir, monkeypatch):
    # Made-up deliveries of 60 symbols.
    at, day = dt.datetime(2024, 6, 1), dt.date(2024, 1, 1)
    rows = [
        (s, d, at, f"S{s:02}", day + dt.timedelta(days=d), *[10.0 + (s * d) % 7] * 5, 100 + d) for s in range(60) for d in range(40)
    ]
    spark.createDataFrame(rows, schemas.DAILY_DELIVERIES).write.parquet(os.path.join(tmp_dir, "daily_bars.parquet"))
    monkeypatch.setattr(windows, "BARS_A_TASK", 80)
    expected = indicators_with_macd(daily_store(Landing(spark, tmp_dir).daily_bars)).toPandas()
    for job in (indicator_ema_join, chart_dataset):
        result = job(spark, tmp_dir)
        sizes = result.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
        assert len(sizes) >= 25 and sum(sizes) == len(rows) and max(sizes) <= 8 * 40
        assert_same_rows(result, expected)
