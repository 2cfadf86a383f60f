"""Who could read which view when, and which queries ran without that right.

Every grant holds for a period. A chain of grants gives access while all of its
grants hold, so chains are followed with the intersection of their periods.
Periods include their start and exclude their end.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from semcat.functions import rules
from semcat.functions.clock import ntz
from semcat.operators.access import PUBLIC
from semcat.operators.usage import LOG_KEEP, attribute_queries
from semcat.session import broadcast_if_small, cut_lineage, expand_to_fixpoint

ALWAYS = dt.datetime(1, 1, 1)
FOREVER = dt.datetime(9999, 12, 31)
PERIOD = ("valid_from", "valid_to")


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The unbroken periods of each key: those that overlap or touch become one."""
    earlier = Window.partitionBy(*keys).orderBy("valid_from", "valid_to")
    reached = F.max("valid_to").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("valid_from") > reached, F.lit(True)).cast("int")
    numbered = periods.select(*keys, *PERIOD).distinct().withColumn("_starts", starts) \
        .withColumn("_run", F.sum("_starts").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_run").agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")).drop("_run")


def _while_both_hold(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """``left`` joined with ``right`` for the periods that they share."""
    right = right.withColumnsRenamed({c: f"_{c}" for c in PERIOD})
    both = left.join(right, on).withColumns({"valid_from": F.greatest("valid_from", "_valid_from"),
                                             "valid_to": F.least("valid_to", "_valid_to")})
    return both.filter("valid_from < valid_to").drop("_valid_from", "_valid_to")


def inherited_roles(links: DataFrame) -> DataFrame:
    """(role, inherited, valid_from, valid_to) over chains of any length, from single links of the same form."""
    links = cut_lineage(merge_periods(links.filter("role != inherited"), ["role", "inherited"]), "role-periods")
    onward = broadcast_if_small(links.withColumnsRenamed({"role": "_via", "inherited": "_next"}))

    def extend(frontier: DataFrame, known: DataFrame, level: int) -> DataFrame:
        longer = _while_both_hold(frontier.select("role", F.col("inherited").alias("_via"), *PERIOD), onward, "_via")
        longer = longer.select("role", F.col("_next").alias("inherited"), *PERIOD).filter("role != inherited").distinct()
        # a period inside a known one adds nothing, which also ends cycles
        covered = ((F.col("n.role") == F.col("k.role")) & (F.col("n.inherited") == F.col("k.inherited"))
                   & (F.col("k.valid_from") <= F.col("n.valid_from")) & (F.col("k.valid_to") >= F.col("n.valid_to")))
        return longer.alias("n").join(known.alias("k"), covered, "left_anti")

    return expand_to_fixpoint(links, extend, "inherited-roles").select("role", "inherited", *PERIOD)


def entitlement_history(grants: DataFrame) -> DataFrame:
    """(user_name, view_fqn, valid_from, valid_to): every unbroken period in which a user could read a view.

    ``valid_to`` is NULL while access lasts. Everyone who was ever granted a
    role holds PUBLIC at all times.
    """
    held = grants.withColumns({"valid_from": F.col("created_on"),
                               "valid_to": F.coalesce("deleted_on", ntz(FOREVER))}).filter("valid_from < valid_to")
    links = held.filter("granted_on = 'ROLE' AND grantee_type = 'ROLE'").select(
        F.col("grantee_name").alias("role"), F.col("name").alias("inherited"), *PERIOD)
    on_views = held.filter((F.col("granted_on") == "VIEW") & F.col("privilege").isin(*rules.ENTITLING_PRIVILEGES)).select(
        F.col("grantee_name").alias("inherited"), F.upper("name").alias("view_fqn"), *PERIOD)
    through_others = _while_both_hold(inherited_roles(links), on_views, "inherited")
    readable = through_others.select("role", "view_fqn", *PERIOD).unionByName(
        on_views.withColumnRenamed("inherited", "role"))
    readable = cut_lineage(merge_periods(readable, ["role", "view_fqn"]), "readable-views")

    to_users = "granted_on = 'ROLE' AND grantee_type = 'USER'"
    user = F.col("grantee_name").alias("user_name")
    public = grants.filter(to_users).select(user).distinct().select(
        "user_name", F.lit(PUBLIC).alias("role"), ntz(ALWAYS).alias("valid_from"), ntz(FOREVER).alias("valid_to"))
    roles = held.filter(to_users).select(user, F.col("name").alias("role"), *PERIOD).unionByName(public)
    # every user has PUBLIC, so the role is a hot key: its views are broadcast when their number allows
    periods = merge_periods(_while_both_hold(roles, broadcast_if_small(readable), "role"), ["user_name", "view_fqn"])
    return periods.withColumn("valid_to", F.nullif("valid_to", ntz(FOREVER)))


def queries_without_access(log: DataFrame, registry: DataFrame, grants: DataFrame) -> DataFrame:
    """Per user and view, the successful reads that ran while the user could not read the view.

    A read names the view as a whole. ``reads`` counts all of the user's reads
    of the view; the other columns describe the unentitled ones.
    """
    reads = attribute_queries(log.filter("execution_status = 'SUCCESS'"), registry, keep=LOG_KEEP).filter("whole_name")
    periods = entitlement_history(grants).groupBy("user_name", "view_fqn").agg(
        F.collect_list(F.struct(*PERIOD)).alias("_periods"))
    at = F.col("start_time")
    allowed = F.exists("_periods", lambda p: (p["valid_from"] <= at) & (p["valid_to"].isNull() | (at < p["valid_to"])))
    judged = reads.join(periods, ["user_name", "view_fqn"], "left").select(
        "user_name", "view_fqn", "start_time", (~F.coalesce(allowed, F.lit(False))).alias("_denied"))
    denied_at = F.when(F.col("_denied"), at)
    return judged.groupBy("user_name", "view_fqn").agg(
        F.count(F.lit(1)).alias("reads"), F.count_if("_denied").alias("unentitled_reads"),
        F.min(denied_at).alias("first_at"), F.max(denied_at).alias("last_at")).filter("unentitled_reads > 0")
