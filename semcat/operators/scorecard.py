"""One health row per deployed view: use, answer quality, tests, open access requests and ownership.

Each input is reduced to one row per view on its own (grouped aggregates with
map-side partial aggregation) before the per-view rows are joined, so no
join multiplies rows of two large inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semcat.functions.names import view_fqn
from semcat.operators.catalog import deployed_view_names
from semcat.operators.domains import effective_domains
from semcat.operators.usage import attribute_queries, scan_query_log


def view_health_scorecard(log: DataFrame, registry: DataFrame, feedback: DataFrame, test_results: DataFrame,
                          requests: DataFrame, domains: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Per deployed view: recent queries and users, answer rate, mean rating, test pass rate, open requests."""
    views = deployed_view_names(registry).select("view_fqn")
    recent = scan_query_log(log, as_of - dt.timedelta(days=days), as_of)
    use = attribute_queries(recent, registry).groupBy("view_fqn").agg(
        F.count(F.lit(1)).alias("recent_queries"), F.count_distinct("user_name").alias("recent_users"))
    fb = feedback.dropDuplicates(["feedback_id"])
    score = F.col("human_score").cast("double")
    quality = fb.groupBy(view_fqn().alias("view_fqn")).agg(
        F.try_divide(F.count_if(F.col("answered")), F.count("answered")).cast("double").alias("answer_rate"),
        F.avg(F.when((score >= 1.0) & (score <= 5.0), score)).alias("mean_rating"))
    s = F.col("status")
    tests = test_results.groupBy(view_fqn().alias("view_fqn")).agg(
        F.try_divide(F.count_if(s == "PASS"), F.count(s)).cast("double").alias("test_pass_rate"))
    open_requests = requests.filter(F.col("status") == "PENDING").groupBy(view_fqn().alias("view_fqn")).agg(
        F.count(F.lit(1)).alias("open_requests"))
    owners = effective_domains(registry, domains).select("view_fqn", "domain", "steward_user")
    out = (views.join(use, "view_fqn", "left").join(quality, "view_fqn", "left").join(tests, "view_fqn", "left")
           .join(open_requests, "view_fqn", "left").join(owners, "view_fqn", "left"))
    return out.select(
        "view_fqn", "domain", "steward_user",
        F.coalesce("recent_queries", F.lit(0)).cast("long").alias("recent_queries"),
        F.coalesce("recent_users", F.lit(0)).cast("long").alias("recent_users"),
        "answer_rate", "mean_rating", "test_pass_rate",
        F.coalesce("open_requests", F.lit(0)).cast("long").alias("open_requests"))
