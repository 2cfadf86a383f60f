"""Distinct users of any set of views over any period, from stored summaries instead of the log.

A user summary is a mergeable sketch of the users of one view on one day. Once
stored, summaries answer every later question about active users: merging
them counts a user of several views or days once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semcat.operators.domains import effective_domains
from semcat.operators.usage import attribute_queries, scan_query_log

#: Sketches of 2**16 registers have a standard error of 0.4 %.
PRECISION = 16
WINDOWS = (1, 7, 30)


def user_summaries(log: DataFrame, registry: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """(view_fqn, query_date, users): the users of every deployed view and day in the log's period."""
    linked = attribute_queries(scan_query_log(log, start, end), registry)
    return linked.groupBy("view_fqn", F.to_date("start_time").alias("query_date")).agg(F.hll_sketch_agg("user_name", PRECISION).alias("users"))


def count_users(summaries: DataFrame, *by: str) -> DataFrame:
    """Distinct users per ``by`` over all summaries that fall together, whatever their views and days."""
    return summaries.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"))


def active_users_by_domain(summaries: DataFrame, registry: DataFrame, domains: DataFrame, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """(domain, end_date, window_days, active_users) for every date between the first and last summary.

    A window holds the ``window_days`` dates that end on ``end_date``. Rows
    without a domain count the users of all views.
    """
    views = effective_domains(registry, domains).select("view_fqn", "domain")
    daily = summaries.join(views, "view_fqn").select(F.explode(F.array("domain", F.lit(None).cast("string"))).alias("domain"), "query_date", "users")
    daily = daily.groupBy("domain", "query_date").agg(F.hll_union_agg("users").alias("users"))
    last = summaries.agg(F.max("query_date")).first()[0]

    def ends(n: int):
        days = F.sequence("query_date", F.least(F.date_add("query_date", n - 1), F.lit(last)))
        return F.transform(days, lambda d: F.struct(d.alias("end_date"), F.lit(n).alias("window_days")))

    counted = daily.select("domain", "users", F.explode(F.concat(*map(ends, windows))).alias("w"))
    return count_users(counted.select("domain", "users", "w.*"), "domain", "end_date", "window_days")
