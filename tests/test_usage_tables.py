"""The usage table stored by day: refreshes read and rewrite only the days of their window."""

import datetime as dt
import re

from semcat.operators import usage
from semcat.plans import usage_jobs


def files_by_day(path):
    days = {}
    for f in path.glob("query_date=*/*.parquet"):
        days.setdefault(f.parent.name.removeprefix("query_date="), set()).add(f.name)
    return days


def rows(df):
    return sorted(map(repr, df.collect()))


def test_windows_prune_the_days_of_a_stored_log(spark, sf0001, tmp_path):
    log = usage_jobs.ingest_query_log(spark, sf0001, str(tmp_path / "log"))
    registry = spark.read.parquet(f"{sf0001}/view_registry.parquet")
    week = usage.daily_usage(log, registry, dt.datetime(2026, 10, 20, 12))
    plan = week._jdf.queryExecution().executedPlan().toString()
    filters = re.search(r"PartitionFilters: \[(.*?)\]", plan)[1]
    assert "query_date" in filters and "2026-10-13" in filters and "2026-10-20" in filters
    raw = spark.read.parquet(f"{sf0001}/query_log.parquet")
    assert rows(week) == rows(usage.daily_usage(raw, registry, dt.datetime(2026, 10, 20, 12)))


def test_refresh_rewrites_only_its_window(spark, sf0001, tmp_path):
    path, log = tmp_path / "usage", spark.read.parquet(f"{sf0001}/query_log.parquet")
    registry = spark.read.parquet(f"{sf0001}/view_registry.parquet")
    expected = usage.empty_usage(spark)
    for run_at in (usage_jobs.FIRST_REFRESH, usage_jobs.END_OF_LOG):
        before = files_by_day(path)
        usage.refresh_usage_table(spark, str(path), registry, log, run_at)
        expected = usage.refresh_usage(expected, registry, log, run_at)
    table = usage.read_usage_table(spark, str(path))
    assert rows(table) == rows(expected)
    after = files_by_day(path)
    assert {d for d in before if before[d] == after[d]} == {f"2026-10-{d}" for d in range(17, 24)}
    once = rows(table)
    usage.refresh_usage_table(spark, str(path), registry, log, usage_jobs.END_OF_LOG)
    assert rows(usage.read_usage_table(spark, str(path))) == once
    assert usage_jobs.usage_trend(spark, "/no/such/folder", str(path)).count() == 15


def test_days_that_lose_their_usage_become_empty(spark, sf0001, tmp_path):
    path, log = str(tmp_path / "usage"), spark.read.parquet(f"{sf0001}/query_log.parquet")
    registry = spark.read.parquet(f"{sf0001}/view_registry.parquet")
    usage.refresh_usage_table(spark, path, registry, log, usage_jobs.END_OF_LOG)
    assert usage.read_usage_table(spark, path).count() > 0
    usage.refresh_usage_table(spark, path, registry, log.limit(0), usage_jobs.END_OF_LOG)
    assert usage.read_usage_table(spark, path).count() == 0
    # views that are no longer deployed keep their rows
    usage.refresh_usage_table(spark, path, registry, log, usage_jobs.END_OF_LOG)
    kept = rows(usage.read_usage_table(spark, path))
    usage.refresh_usage_table(spark, path, registry.limit(0), log, usage_jobs.END_OF_LOG)
    assert rows(usage.read_usage_table(spark, path)) == kept
