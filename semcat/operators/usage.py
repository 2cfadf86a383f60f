"""Usage analytics: roll the warehouse query log up per view and day.

Shape of every usage job:

1. cut the log by time first (a filter Catalyst pushes into the Parquet scan,
   and a partition filter when the log is stored by ``query_date``);
2. attribute texts to views in one pass over the log (``attribution``);
3. collapse re-delivered copies on (query_id, view) - a shuffle of small rows
   keyed by query id, so a view named by a third of the log is still spread
   over all tasks;
4. aggregate per (view, day) with map-side partial aggregation; the distinct
   user count is planned by Spark as a (view, day, user) pre-aggregation, so a
   hot view is spread by user too.

The usage table has one row per (view, day): four counts, and version and
rating columns that the refresh leaves NULL.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from semcat.functions.clock import day, ntz
from semcat.functions.names import VIEW_PARTS, view_fqn
from semcat.operators.attribution import match_bare_names, match_full_names, spread_window
from semcat.operators.catalog import deployed_view_names
from semcat.session import cut_lineage

USAGE_COLUMNS = (*VIEW_PARTS, "version_id", "query_date", "query_count", "unique_users",
                 "answered_count", "unanswered_count", "avg_human_score")

LOG_KEEP = ("query_id", "start_time", "user_name", "execution_status")


def ts(value: dt.datetime) -> Column:
    """A zone-less timestamp literal."""
    return ntz(value)


def lookback_start(as_of: dt.datetime, days: int = 7) -> dt.datetime:
    """Midnight of ``as_of``'s date minus ``days`` days (``days + 1`` calendar dates)."""
    return dt.datetime.combine(as_of.date() - dt.timedelta(days=days), dt.time())


def scan_query_log(log: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None,
                   end_inclusive: bool = True) -> DataFrame:
    """Log rows with ``start <= start_time`` and ``start_time <= end`` (or ``<`` when exclusive).

    A log stored by ``query_date`` is also cut by that column, so that only the days of the window are opened.
    """
    out = log
    if "query_date" in log.columns:
        out = out if start is None else out.filter(F.col("query_date") >= day(start.date()))
        out = out if end is None else out.filter(F.col("query_date") <= day(end.date()))
    if start is not None:
        out = out.filter(F.col("start_time") >= ts(start))
    if end is not None:
        out = out.filter(F.col("start_time") <= ts(end) if end_inclusive else F.col("start_time") < ts(end))
    return out


DOTTED_NAME = r"(?<![A-Z0-9_$.])[A-Z0-9_$]+\.[A-Z0-9_$]+\.[A-Z0-9_$]+(?![A-Z0-9_$])"


def attribute_queries(log: DataFrame, registry: DataFrame, match: str = "substring",
                      keep: tuple[str, ...] = LOG_KEEP) -> DataFrame:
    """One row per (query_id, deployed view) named in the upper-cased text.

    ``substring`` links every view whose full name occurs anywhere (so V_1
    also matches inside V_10). ``token`` extracts whole dotted three-part
    names from the text and equi-joins them with the views, which drops
    prefix matches and needs no name list on the tasks.
    """
    views = deployed_view_names(registry)
    if match == "token":
        names = F.array_distinct(F.regexp_extract_all(F.upper("query_text"), F.lit(DOTTED_NAME), 0))
        found = log.select(*keep, F.explode(names).alias("view_fqn"))
        linked = found.join(views.select("view_fqn"), "view_fqn").withColumn("whole_name", F.lit(True))
        return linked.select(*keep, "view_fqn", "whole_name").dropDuplicates(["query_id", "view_fqn"])
    if match != "substring":
        raise ValueError(f"unknown match {match!r}; use 'substring' or 'token'")
    src = log.select(*keep, F.upper("query_text").alias("_text"))
    linked = match_full_names(src, views, "_text", keep)
    return linked.dropDuplicates(["query_id", "view_fqn"])


def usage_counts(linked: DataFrame) -> DataFrame:
    """Per (view, day): linked rows, distinct users, SUCCESS rows and other non-NULL statuses."""
    status = F.col("execution_status")
    return linked.groupBy("view_fqn", F.to_date("start_time").alias("query_date")).agg(
        F.count(F.lit(1)).alias("query_count"),
        F.count_distinct("user_name").alias("unique_users"),
        F.count_if(status == "SUCCESS").alias("answered_count"),
        F.count_if(status.isNotNull() & (status != "SUCCESS")).alias("unanswered_count"),
    )


def as_usage_rows(counts: DataFrame, registry: DataFrame) -> DataFrame:
    views = deployed_view_names(registry)
    out = counts.join(views, "view_fqn")
    return out.select(*VIEW_PARTS, F.lit(None).cast("bigint").alias("version_id"), "query_date",
                      F.col("query_count").cast("long"), F.col("unique_users").cast("long"),
                      F.col("answered_count").cast("long"), F.col("unanswered_count").cast("long"),
                      F.lit(None).cast("double").alias("avg_human_score"))


def daily_usage(log: DataFrame, registry: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Usage rows for the trailing ``days + 1`` dates ending at ``as_of``."""
    window = scan_query_log(log, lookback_start(as_of, days), as_of)
    return as_usage_rows(usage_counts(attribute_queries(window, registry)), registry)


def refresh_usage(usage: DataFrame, registry: DataFrame, log: DataFrame, run_at: dt.datetime,
                  days: int = 7) -> DataFrame:
    """Replace the trailing window of the usage table for deployed views; idempotent.

    Rows of deployed views dated on or after the window start are dropped and
    the fresh counts for the window are added; older rows and other views stay.
    """
    start = lookback_start(run_at, days)
    fresh = daily_usage(log, registry, run_at, days)
    views = deployed_view_names(registry).select(*VIEW_PARTS).withColumn("_deployed", F.lit(True))
    flagged = usage.join(views, list(VIEW_PARTS), "left")
    replaced = F.coalesce(F.col("_deployed"), F.lit(False)) & (F.col("query_date") >= day(start.date()))
    kept = flagged.filter(~replaced).drop("_deployed")
    return kept.select(*USAGE_COLUMNS).unionByName(fresh.select(*USAGE_COLUMNS))


USAGE_SCHEMA = ("view_catalog string, view_schema string, view_name string, version_id bigint, query_date date, query_count bigint, "
                "unique_users bigint, answered_count bigint, unanswered_count bigint, avg_human_score double")


def empty_usage(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], USAGE_SCHEMA)


def read_usage_table(spark: SparkSession, path: str) -> DataFrame:
    """The usage table stored by day under ``path``."""
    return spark.read.schema(USAGE_SCHEMA).parquet(path).where("view_name IS NOT NULL").select(*USAGE_COLUMNS)


def refresh_usage_table(spark: SparkSession, path: str, registry: DataFrame, log: DataFrame, run_at: dt.datetime, days: int = 7) -> None:
    """``refresh_usage`` on the table stored by day under ``path``, rewriting only the days of the window.

    The first refresh creates the table. A day of the window that is left
    without usage gets one row without a name, which readers skip, since only
    days with rows are replaced.
    """
    empty_usage(spark).write.mode("append").partitionBy("query_date").parquet(path)
    start = lookback_start(run_at, days)
    held = read_usage_table(spark, path).where(F.col("query_date") >= day(start.date()))
    # written before the days are replaced, since they are read for it
    fresh = cut_lineage(refresh_usage(held, registry, log, run_at, days), "usage-window")
    window = spark.createDataFrame([(start.date() + dt.timedelta(i),) for i in range(days + 1)], "query_date date")
    idle = window.unionByName(held.select("query_date")).distinct().join(fresh, "query_date", "left_anti")
    unnamed = idle.select(*("query_date" if f.name == "query_date" else F.lit(None).cast(f.dataType).alias(f.name) for f in fresh.schema))
    rows = fresh.unionByName(unnamed)
    rows.repartition("query_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("query_date").parquet(path)


def usage_by_name(log: DataFrame, registry: DataFrame, start: dt.datetime, end: dt.datetime,
                  full_counts: bool = False) -> DataFrame:
    """Counts per deployed view and day by bare-name ILIKE match over ``start <= start_time < end``.

    A row may match many views, including same-named views of other schemas.
    """
    window = scan_query_log(log, start, end, end_inclusive=False)
    views = deployed_view_names(registry)
    names = views.select(F.col("view_name").alias("view_key")).distinct()
    matched = match_bare_names(spread_window(window.select(*LOG_KEEP, "query_text")), names, "query_text", LOG_KEEP)
    matched = matched.dropDuplicates(["query_id", "view_key"])
    per_view = matched.join(views.withColumnRenamed("view_name", "view_key"), "view_key") \
        .withColumnRenamed("view_key", "view_name")
    status = F.col("execution_status")
    aggs = [F.count(F.lit(1)).cast("long").alias("query_count"),
            F.count_distinct("user_name").cast("long").alias("unique_users")]
    if full_counts:
        aggs += [F.count_if(status == "SUCCESS").cast("long").alias("answered_count"),
                 F.count_if(status.isNotNull() & (status != "SUCCESS")).cast("long").alias("unanswered_count")]
    return per_view.groupBy(*VIEW_PARTS, F.to_date("start_time").alias("query_date")).agg(*aggs)


def merge_usage(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert on (view, day): a match takes the fresh query and user counts and keeps the rest.

    A fresh row without a match is inserted with zero answered and unanswered
    counts; existing rows without a match stay. Re-running gives the same table.
    """
    key = [*VIEW_PARTS, "query_date"]
    e = existing.select(*key, *(F.col(c).alias(f"e_{c}") for c in USAGE_COLUMNS if c not in key),
                        F.lit(True).alias("_in_e"))
    f = fresh.select(*key, F.col("query_count").alias("f_q"), F.col("unique_users").alias("f_u"),
                     F.lit(True).alias("_in_f"))
    j = e.join(f, key, "full")
    matched_f = F.col("_in_f").isNotNull()
    has_e = F.col("_in_e").isNotNull()
    return j.select(
        *key,
        F.col("e_version_id").alias("version_id"),
        F.when(matched_f, F.col("f_q")).otherwise(F.col("e_query_count")).alias("query_count"),
        F.when(matched_f, F.col("f_u")).otherwise(F.col("e_unique_users")).alias("unique_users"),
        F.when(has_e, F.col("e_answered_count")).otherwise(F.lit(0)).cast("long").alias("answered_count"),
        F.when(has_e, F.col("e_unanswered_count")).otherwise(F.lit(0)).cast("long").alias("unanswered_count"),
        F.col("e_avg_human_score").alias("avg_human_score"),
    ).select(*USAGE_COLUMNS)


def usage_history(usage: DataFrame) -> DataFrame:
    """Usage rows with the full view name, newest day first."""
    fqn = F.concat(F.col("view_catalog"), F.lit("."), F.col("view_schema"), F.lit("."), F.col("view_name"))
    return usage.select(fqn.alias("view_fqn"), "query_date", "query_count", "unique_users", "answered_count",
                        "unanswered_count", "avg_human_score") \
        .orderBy(F.col("query_date").desc(), F.col("view_fqn").asc())


def usage_trend(usage: DataFrame) -> DataFrame:
    """Daily totals across views; per-view user counts are summed, not de-duplicated."""
    return usage.groupBy("query_date").agg(
        F.sum("query_count").cast("long").alias("total_queries"),
        F.sum("unique_users").cast("long").alias("total_users"),
        F.sum("answered_count").cast("long").alias("total_answered"))


def feedback_ratings(feedback: DataFrame) -> DataFrame:
    """Mean 1-to-5 human score and its count per upper-cased view and day (each feedback_id once)."""
    fb = feedback.dropDuplicates(["feedback_id"])
    score = F.col("human_score").cast("double")
    valid = F.when((score >= 1.0) & (score <= 5.0), score)
    return fb.groupBy(*(F.upper(c).alias(c) for c in VIEW_PARTS),
                      F.to_date("recorded_at").alias("query_date")).agg(
        F.avg(valid).alias("avg_human_score"), F.count(valid).alias("rated_count"))


def usage_with_ratings(usage: DataFrame, feedback: DataFrame) -> DataFrame:
    """Usage rows with the mean human rating recorded on the same view and day."""
    ratings = feedback_ratings(feedback)
    key = [*VIEW_PARTS, "query_date"]
    out = usage.drop("avg_human_score").join(ratings, key, "left")
    return out.select(*VIEW_PARTS, "query_date", "query_count", "unique_users", "answered_count",
                      "unanswered_count", "avg_human_score",
                      F.coalesce(F.col("rated_count"), F.lit(0)).cast("long").alias("rated_count"))


def approx_daily_unique_users(log: DataFrame, registry: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact query counts and HyperLogLog distinct users per view and day over the whole log.

    Most views have few users a day. Their sketches hold just these users; only
    those of busy views grow to the full size that ``rsd``, the relative standard error, needs.
    """
    linked = attribute_queries(log, registry)
    # the error of merged sketches is 1.04 by the root of their size, a power of two
    precision = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    counts = linked.groupBy("view_fqn", F.to_date("start_time").alias("query_date")).agg(
        F.count(F.lit(1)).alias("query_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_name", precision)).alias("approx_users"))
    views = deployed_view_names(registry)
    return counts.join(views, "view_fqn").select(*VIEW_PARTS, "query_date", "query_count", "approx_users")


def top_queried_views(log: DataFrame, registry: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` views with most linked queries (each query once per view), ranked."""
    from pyspark.sql import Window

    counts = attribute_queries(log, registry).groupBy("view_fqn").agg(
        F.count(F.lit(1)).cast("long").alias("est_queries"))
    order = [F.col("est_queries").desc(), F.col("view_fqn").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))) \
        .select("rank", "view_fqn", "est_queries")


def stale_views(log: DataFrame, registry: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Deployed views with no linked query in the ``days`` before ``as_of``, with their last query time.

    The recent days are searched for all views, older ones only for the views not found there.
    """
    cutoff = as_of - dt.timedelta(days=days)
    recent = attribute_queries(scan_query_log(log, cutoff, as_of), registry).select("view_fqn").distinct()
    stale = cut_lineage(deployed_view_names(registry).select("view_fqn").join(recent, "view_fqn", "left_anti"), "stale-views")
    unused = registry.join(stale, view_fqn() == F.col("view_fqn"), "left_semi")
    older = attribute_queries(scan_query_log(log, None, cutoff, end_inclusive=False), unused)
    last = older.groupBy("view_fqn").agg(F.max("start_time").alias("last_query_at"))
    return stale.join(last, "view_fqn", "left").select("view_fqn", "last_query_at")


def usage_by_role(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Queries and distinct users per deployed view, day and role over the whole log."""
    linked = attribute_queries(log, registry, keep=(*LOG_KEEP, "role_name"))
    counts = linked.groupBy("view_fqn", F.to_date("start_time").alias("query_date"), "role_name").agg(
        F.count(F.lit(1)).alias("query_count"), F.count_distinct("user_name").alias("unique_users"))
    views = deployed_view_names(registry)
    return counts.join(views, "view_fqn").select(*VIEW_PARTS, "query_date", "role_name", "query_count",
                                                 "unique_users")
