"""Usage jobs over the warehouse query log and the view registry.

The clock is an argument (``as_of``), so reruns give the same answer. The
defaults are the end of the sample log's span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from semcat.functions.names import VIEW_PARTS
from semcat.operators import active_users, catalog, scorecard, usage
from semcat.session import new_work_dir
from semcat.sources.sinks import write_table
from semcat.sources.tables import Tables, table_path

END_OF_LOG = dt.datetime(2026, 10, 31, 23, 59, 59, 999999)
FIRST_REFRESH = dt.datetime(2026, 10, 24, 23, 59, 59, 999999)
NEXT_DAY = dt.datetime(2026, 11, 1)
MERGE_EXISTING_AT = dt.datetime(2026, 10, 28)

QUERY_LOG_SCHEMA = T.StructType([
    T.StructField("query_id", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("role_name", T.StringType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("execution_status", T.StringType()),
    T.StructField("rows_produced", T.LongType()),
])


def _log_and_registry(spark, folder):
    t = Tables(spark, folder)
    return t.query_log, t.view_registry


def daily_usage(spark: SparkSession, folder: str, as_of: dt.datetime = END_OF_LOG) -> DataFrame:
    """Per deployed view and day over the eight dates ending at ``as_of``."""
    log, reg = _log_and_registry(spark, folder)
    return usage.daily_usage(log, reg, as_of)


_VIEWS_CTE = """
v AS (SELECT DISTINCT upper(view_catalog) AS c, upper(view_schema) AS s, upper(view_name) AS n,
             upper(view_catalog || '.' || view_schema || '.' || view_name) AS fqn
      FROM view_registry WHERE status = 'DEPLOYED')"""

DAILY_USAGE_SQL = f"""
WITH {_VIEWS_CTE},
l AS (SELECT DISTINCT query_id, start_time, user_name, execution_status, query_text FROM query_log
      WHERE start_time >= TIMESTAMP '2026-10-24 00:00:00' AND start_time <= TIMESTAMP '2026-10-31 23:59:59.999999'),
m AS (SELECT DISTINCT l.query_id, v.c, v.s, v.n, l.start_time, l.user_name, l.execution_status
      FROM l JOIN v ON contains(upper(l.query_text), v.fqn))
SELECT c AS view_catalog, s AS view_schema, n AS view_name, CAST(NULL AS BIGINT) AS version_id,
       CAST(start_time AS DATE) AS query_date, count(*) AS query_count, count(DISTINCT user_name) AS unique_users,
       CAST(sum(CASE WHEN execution_status = 'SUCCESS' THEN 1 ELSE 0 END) AS BIGINT) AS answered_count,
       CAST(sum(CASE WHEN execution_status <> 'SUCCESS' THEN 1 ELSE 0 END) AS BIGINT) AS unanswered_count,
       CAST(NULL AS DOUBLE) AS avg_human_score
FROM m GROUP BY c, s, n, CAST(start_time AS DATE)
"""


def attribute_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Every (query, deployed view) link over the whole log, flagging whole-name matches."""
    log, reg = _log_and_registry(spark, folder)
    return usage.attribute_queries(log, reg).select("query_id", "view_fqn", "start_time", "user_name",
                                                   "whole_name")


ATTRIBUTE_QUERIES_SQL = f"""
WITH {_VIEWS_CTE},
l AS (SELECT DISTINCT query_id, start_time, user_name, query_text FROM query_log)
SELECT l.query_id, v.fqn AS view_fqn, l.start_time, l.user_name,
       regexp_matches(upper(l.query_text),
                      '(^|[^A-Za-z0-9_.])' || regexp_escape(v.fqn) || '([^A-Za-z0-9_]|$)') AS whole_name
FROM l JOIN v ON contains(upper(l.query_text), v.fqn)
"""


def refresh_usage_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run the usage refresh twice on the table stored by day under ``target``, a new one by default, and return the table."""
    log, reg = _log_and_registry(spark, folder)
    target = target or new_work_dir(spark, "usage")
    for run_at in (FIRST_REFRESH, END_OF_LOG):
        usage.refresh_usage_table(spark, target, reg, log, run_at)
    return usage.read_usage_table(spark, target)


def stored_usage(spark: SparkSession, folder: str, stored: str | None) -> DataFrame:
    """The usage table under ``stored``; without one, that of a first refresh."""
    return usage.read_usage_table(spark, stored) if stored else refresh_usage_job(spark, folder)


REFRESH_USAGE_JOB_SQL = DAILY_USAGE_SQL.replace(
    "start_time >= TIMESTAMP '2026-10-24 00:00:00'", "start_time >= TIMESTAMP '2026-10-17 00:00:00'")


def merge_usage_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Bare-name usage over 168 hours upserted into the usage table from an earlier run, written as the new table."""
    log, reg = _log_and_registry(spark, folder)
    week = dt.timedelta(hours=168)
    existing = usage.usage_by_name(log, reg, MERGE_EXISTING_AT - week, MERGE_EXISTING_AT, full_counts=True)
    existing = existing.select(*VIEW_PARTS, F.lit(None).cast("bigint").alias("version_id"), "query_date",
                               "query_count", "unique_users", "answered_count", "unanswered_count",
                               F.lit(None).cast("double").alias("avg_human_score"))
    fresh = usage.usage_by_name(log, reg, NEXT_DAY - week, NEXT_DAY)
    target = target or new_work_dir(spark, "usage")
    write_table(usage.merge_usage(existing, fresh), target)
    return spark.read.parquet(target)


def daily_usage_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Queries and users per deployed view and day by bare-name match over the last 168 hours."""
    log, reg = _log_and_registry(spark, folder)
    return usage.usage_by_name(log, reg, NEXT_DAY - dt.timedelta(hours=168), NEXT_DAY)


DAILY_USAGE_BY_NAME_SQL = f"""
WITH {_VIEWS_CTE},
l AS (SELECT DISTINCT query_id, start_time, user_name, query_text FROM query_log
      WHERE start_time >= TIMESTAMP '2026-10-25 00:00:00' AND start_time < TIMESTAMP '2026-11-01 00:00:00'),
m AS (SELECT DISTINCT l.query_id, v.c, v.s, v.n, l.start_time, l.user_name
      FROM l JOIN v ON lower(l.query_text) LIKE '%' || replace(replace(lower(v.n), '%', '\\%'), '\\', '\\\\') || '%'
                       ESCAPE '\\')
SELECT c AS view_catalog, s AS view_schema, n AS view_name, CAST(start_time AS DATE) AS query_date,
       count(*) AS query_count, count(DISTINCT user_name) AS unique_users
FROM m GROUP BY c, s, n, CAST(start_time AS DATE)
"""


def usage_history(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Usage rows with the full view name, newest day first."""
    return usage.usage_history(stored_usage(spark, folder, stored))


def usage_trend(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Daily totals across views, summing per-view user counts."""
    return usage.usage_trend(stored_usage(spark, folder, stored))


def usage_with_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The refresh's rows at the end of the log, with the day's mean human rating."""
    log, reg = _log_and_registry(spark, folder)
    rows = usage.daily_usage(log, reg, END_OF_LOG)
    return usage.usage_with_ratings(rows, Tables(spark, folder).feedback)


def approx_daily_unique_users(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct users per view and day over the whole log."""
    log, reg = _log_and_registry(spark, folder)
    return usage.approx_daily_unique_users(log, reg)


def approx_top_queried_views(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most queried deployed views over the whole log."""
    log, reg = _log_and_registry(spark, folder)
    return usage.top_queried_views(log, reg, 20)


def stale_views(spark: SparkSession, folder: str) -> DataFrame:
    """Deployed views with no query in the thirty days before the end of the log."""
    log, reg = _log_and_registry(spark, folder)
    return usage.stale_views(log, reg, END_OF_LOG, 30)


STALE_VIEWS_SQL = f"""
WITH {_VIEWS_CTE},
l AS (SELECT DISTINCT query_id, start_time, query_text FROM query_log
      WHERE start_time <= TIMESTAMP '2026-10-31 23:59:59.999999'),
last AS (SELECT v.fqn, max(l.start_time) AS last_query_at FROM l JOIN v ON contains(upper(l.query_text), v.fqn)
         GROUP BY v.fqn)
SELECT DISTINCT v.fqn AS view_fqn, last.last_query_at FROM v LEFT JOIN last ON v.fqn = last.fqn
WHERE last.last_query_at IS NULL OR last.last_query_at < TIMESTAMP '2026-10-01 23:59:59.999999'
"""


def catalog_health(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Row counts of the catalog tables and of the usage table."""
    t = Tables(spark, folder)
    names = ["view_registry", "view_columns", "view_relationships", "test_results", "feedback", "view_domains",
             "access_requests"]
    tables = {n: t.get(n) for n in names}
    tables["usage"] = stored_usage(spark, folder, stored)
    return catalog.catalog_health(tables)


def ingest_query_log(spark: SparkSession, folder: str, target: str | None = None,
                     as_of: dt.datetime = END_OF_LOG) -> DataFrame:
    """Clean log partitioned by day: one row per query_id; rows after ``as_of`` or without a start are quarantined.

    Re-delivered copies carry the same query_id and identical values, so one
    is kept. The clean table is written partitioned by ``query_date``, so
    later time-window jobs prune whole days at planning time.
    """
    raw = spark.read.schema(QUERY_LOG_SCHEMA).parquet(table_path(folder, "query_log"))
    start = F.col("start_time")
    reason = F.when(start.isNull(), "NO_START").when(start > usage.ts(as_of), "FUTURE_START")
    target = target or new_work_dir(spark, "query_log")
    # copies are identical, so the few quarantined rows are set apart before copies are removed
    clean = raw.filter(reason.isNull()).dropDuplicates(["query_id"]).withColumn("query_date", F.to_date(start))
    quarantine = raw.withColumn("reason", reason).filter("reason IS NOT NULL").dropDuplicates(["query_id"])
    # gathers each day for few files; adaptive execution splits large days over several writers
    write_table(clean.hint("rebalance", F.col("query_date")), f"{target}/clean", partition_by=["query_date"])
    write_table(quarantine, f"{target}/quarantine")
    return spark.read.parquet(f"{target}/clean").select(*QUERY_LOG_SCHEMA.fieldNames(), "query_date")


def usage_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Queries and distinct users per deployed view, day and role over the whole log."""
    log, reg = _log_and_registry(spark, folder)
    return usage.usage_by_role(log, reg)


USAGE_BY_ROLE_SQL = f"""
WITH {_VIEWS_CTE},
l AS (SELECT DISTINCT query_id, start_time, user_name, role_name, query_text FROM query_log),
m AS (SELECT DISTINCT l.query_id, v.c, v.s, v.n, l.start_time, l.user_name, l.role_name
      FROM l JOIN v ON contains(upper(l.query_text), v.fqn))
SELECT c AS view_catalog, s AS view_schema, n AS view_name, CAST(start_time AS DATE) AS query_date, role_name,
       count(*) AS query_count, count(DISTINCT user_name) AS unique_users
FROM m GROUP BY c, s, n, CAST(start_time AS DATE), role_name
"""


def view_health_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One health row per deployed view over the thirty days before the end of the log."""
    t = Tables(spark, folder)
    return scorecard.view_health_scorecard(t.query_log, t.view_registry, t.feedback, t.test_results,
                                           t.access_requests, t.view_domains, END_OF_LOG, 30)


USAGE_TREND_SQL = f"""
SELECT query_date, CAST(sum(query_count) AS BIGINT) AS total_queries, CAST(sum(unique_users) AS BIGINT) AS total_users,
       CAST(sum(answered_count) AS BIGINT) AS total_answered
FROM ({REFRESH_USAGE_JOB_SQL}) u GROUP BY query_date
"""

USAGE_HISTORY_SQL = f"""
SELECT view_catalog || '.' || view_schema || '.' || view_name AS view_fqn, query_date, query_count, unique_users,
       answered_count, unanswered_count, avg_human_score
FROM ({REFRESH_USAGE_JOB_SQL}) u ORDER BY query_date DESC, view_fqn ASC
"""

CATALOG_HEALTH_SQL = f"""
SELECT 'view_registry' AS table_name, count(*) AS row_count FROM view_registry
UNION ALL SELECT 'view_columns', count(*) FROM view_columns
UNION ALL SELECT 'view_relationships', count(*) FROM view_relationships
UNION ALL SELECT 'test_results', count(*) FROM test_results
UNION ALL SELECT 'feedback', count(*) FROM feedback
UNION ALL SELECT 'view_domains', count(*) FROM view_domains
UNION ALL SELECT 'access_requests', count(*) FROM access_requests
UNION ALL SELECT 'usage', count(*) FROM ({REFRESH_USAGE_JOB_SQL}) u
"""

USAGE_WITH_RATINGS_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM feedback),
r AS (SELECT upper(view_catalog) AS c, upper(view_schema) AS s, upper(view_name) AS n,
             CAST(recorded_at AS DATE) AS d,
             avg(CAST(human_score AS DOUBLE)) FILTER (WHERE human_score BETWEEN 1.0 AND 5.0) AS avg_human_score,
             count(human_score) FILTER (WHERE human_score BETWEEN 1.0 AND 5.0) AS rated_count
      FROM f GROUP BY 1, 2, 3, 4)
SELECT u.view_catalog, u.view_schema, u.view_name, u.query_date, u.query_count, u.unique_users, u.answered_count,
       u.unanswered_count, r.avg_human_score, coalesce(r.rated_count, 0) AS rated_count
FROM ({DAILY_USAGE_SQL}) u LEFT JOIN r ON r.c = u.view_catalog AND r.s = u.view_schema AND r.n = u.view_name
                                      AND r.d = u.query_date
"""


def active_users_by_domain(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Daily, weekly and monthly active users per business domain, counted from user summaries stored by day under ``target``."""
    log, reg = _log_and_registry(spark, folder)
    target = target or new_work_dir(spark, "user-summaries")
    write_table(active_users.user_summaries(log, reg), target, partition_by=["query_date"])
    return active_users.active_users_by_domain(spark.read.parquet(target), reg, Tables(spark, folder).view_domains)
