"""Every job that has check SQL returns the same rows as DuckDB over the same tables."""

import pytest

from compare import assert_same_rows, data_dir, run_sql
from tickerlake.plans import sql_index
from tickerlake.plans.indicators import jobs as indicator_jobs
from tickerlake.plans.ingest import jobs as ingest_jobs
from tickerlake.plans.reports import jobs as report_jobs
from tickerlake.plans.screens import jobs as screen_jobs
from tickerlake.plans.universe import jobs as universe_jobs
from tickerlake.streaming import bar_stream

MODULES = (indicator_jobs, ingest_jobs, universe_jobs, screen_jobs, report_jobs, bar_stream)
ORDERED = {"oversold_screen", "load_log_summary", "chart_dataset"}
CHECKS = sql_index.all_sql()


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def test_every_check_has_a_job():
    for name in CHECKS:
        assert callable(job(name))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    expected = run_sql(folder, CHECKS[name])
    assert_same_rows(job(name)(spark, folder), expected, ordered=name in ORDERED)


@pytest.mark.parametrize(
    "name", ["daily_indicators", "ema_indicators", "oversold_screen", "catalog_replay", "load_outcomes", "refresh_daily"]
)
def test_headline_jobs_match_sql_at_larger_scale(spark, name):
    folder = data_dir("sf0.01")
    expected = run_sql(folder, CHECKS[name])
    assert len(expected) > 0 or name == "oversold_screen"
    assert_same_rows(job(name)(spark, folder), expected, ordered=name in ORDERED)
