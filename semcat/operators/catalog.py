"""Catalog reads: registry listings, version history and table health.

The registry holds one row per view version. Exact repeated rows are
collapsed, view names are upper-cased, and every listing is a lazy
DataFrame over the registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from semcat.functions.names import VIEW_PARTS, upper_parts, view_fqn


def latest_version_per_view(df: DataFrame) -> DataFrame:
    """Rows of ``df`` at each upper-cased view's highest version_id (distinct rows).

    The highest version is found with a grouped max and joined back, which
    keeps a large view's rows spread over many tasks instead of one window.
    """
    up = upper_parts(df)
    latest = up.groupBy(*VIEW_PARTS).agg(F.max("version_id").alias("_latest"))
    return (up.join(latest, list(VIEW_PARTS))
            .filter(F.col("version_id") == F.col("_latest"))
            .drop("_latest").distinct())


def deployed_view_names(registry: DataFrame) -> DataFrame:
    """Distinct upper-cased views with at least one DEPLOYED version, with their parts."""
    return (registry.filter(F.col("status") == "DEPLOYED")
            .select(*(F.upper(F.col(p)).alias(p) for p in VIEW_PARTS)).distinct()
            .withColumn("view_fqn", F.concat_ws(".", *VIEW_PARTS)))


def deployed_views(registry: DataFrame) -> DataFrame:
    """DEPLOYED versions, newest deployment first, as listed for choosing a view."""
    rows = (registry.filter(F.col("status") == "DEPLOYED")
            .select(view_fqn().alias("view_fqn"), "version_id", "version_tag", "deployed_at", "notes")
            .distinct())
    return rows.orderBy(F.col("deployed_at").desc_nulls_last(), "view_fqn", "version_id")


def latest_versions(registry: DataFrame) -> DataFrame:
    """Highest version of every registered view with its status and version count."""
    rows = registry.select(view_fqn().alias("view_fqn"), "version_id", "status").distinct()
    return rows.groupBy("view_fqn").agg(
        F.max("version_id").alias("latest_version"),
        F.max_by("status", F.struct("version_id", "status")).alias("status"),
        F.count_distinct("version_id").alias("version_count"),
        F.bool_or(F.col("status") == "DEPLOYED").alias("has_deployed"),
    )


def version_history(registry: DataFrame, limit: int = 100) -> DataFrame:
    """The newest ``limit`` versions with their stored definition, ranked from 1."""
    rows = registry.distinct().select(
        view_fqn().alias("view_fqn"), "version_id", "status", "created_by", "created_at", "view_ddl")
    order = [F.col("created_at").desc_nulls_last(), F.col("view_fqn").asc(), F.col("version_id").desc()]
    top = rows.orderBy(*order).limit(limit)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("rank", "view_fqn", "version_id", "status", "created_by", "created_at", "view_ddl")
            .orderBy("rank"))


def domain_history(domains: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest domain suggestions of each view."""
    w = Window.partitionBy("view_fqn").orderBy(F.col("created_at").desc_nulls_last(), F.col("domain_id").desc())
    return (domains.withColumn("view_fqn", view_fqn())
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("view_fqn", "rank", "domain_id", "ai_suggested_domain", "ai_confidence_score",
                    "human_confirmed_domain", "created_at"))


def catalog_health(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the given catalog tables, exact repeats included."""
    counts = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def orphan_columns(source_columns: DataFrame, view_columns: DataFrame, registry: DataFrame) -> DataFrame:
    """Catalogued columns of tables that no view's current version uses.

    A view's current version is its highest DEPLOYED one. ``in_source`` and
    ``in_views`` tell which of the two column lists name the column.
    """
    def listed(columns: DataFrame, in_source: bool) -> DataFrame:
        return columns.select(F.upper("source_table").alias("source_table"), F.upper("column_name").alias("column_name"),
                              F.lit(in_source).alias("in_source"), F.lit(not in_source).alias("in_views"))

    current = registry.filter("status = 'DEPLOYED'").groupBy(view_fqn().alias("view_fqn")).agg(
        F.max("version_id").alias("version_id"))
    used = view_columns.select(view_fqn().alias("view_fqn"), "version_id", F.upper("source_table").alias("source_table")) \
        .join(current, ["view_fqn", "version_id"], "left_semi").select("source_table").distinct()
    columns = listed(source_columns, True).unionByName(listed(view_columns, False))
    return (columns.groupBy("source_table", "column_name")
            .agg(F.bool_or("in_source").alias("in_source"), F.bool_or("in_views").alias("in_views"))
            .join(used, "source_table", "left_anti"))
