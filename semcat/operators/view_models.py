"""The full definition of every deployed view: tables, keys, joins and members under the standalone rules.

The standalone rules are the builder rules with three differences: a column
named ``id`` is a dimension, a fact with ``num`` in its name is a metric, and
a metric is summed only if its name says that it adds up, else averaged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from semcat.functions import rules
from semcat.functions.names import VIEW_PARTS, upper_parts, view_fqn
from semcat.functions.text import contains_any
from semcat.operators.drafts import deployed_versions
from semcat.operators.inference import INVENTORY_COLUMNS, classify_columns, expand_members, infer_primary_keys


def standalone_roles(classified: DataFrame) -> DataFrame:
    """``classify_columns`` output with the roles of the standalone rules."""
    name, role = F.lower("column_name"), F.col("semantic_role")
    return (classified.withColumn("is_time_dimension", F.col("is_time_dimension") & (name != "id"))
            .withColumn("semantic_role", F.when(name == "id", "DIMENSION").when((role == "FACT") & name.contains("num"), "METRIC").otherwise(role)))


def standalone_members(classified: DataFrame) -> DataFrame:
    """Members of ``standalone_roles`` output; metrics without an additive keyword are averaged."""
    members = expand_members(classified)
    base = F.regexp_replace("name", "_sum$", "")
    averaged = (F.col("kind") == "METRIC") & ~contains_any(base, rules.ADDITIVE_KEYWORDS)
    return (members.withColumn("expression", F.when(averaged, F.regexp_replace("expression", "^SUM", "AVG")).otherwise(F.col("expression")))
            .withColumn("aggregate", F.when(averaged, "AVG").otherwise(F.col("aggregate")))
            .withColumn("name", F.when(averaged, F.concat(base, F.lit("_avg"))).otherwise(F.col("name"))))


def _member(table: str, name: str) -> Column:
    """``table.name`` in lower case, with the last part of the table's name."""
    return F.lower(F.concat(F.substring_index(table, ".", -1), F.lit("."), name))


def publish_view_models(registry: DataFrame, view_columns: DataFrame, relationships: DataFrame) -> DataFrame:
    """(view_fqn, version_id, tables, keys, joins, dimensions, facts, metrics) of every view with a deployed version.

    The highest deployed version counts, whatever came later. Lists are sorted, without repeats and in lower case;
    names of one table that differ in case only are one table.
    """
    deployed = deployed_versions(registry)
    of_version = lambda df: upper_parts(df.withColumn("view_fqn", view_fqn()).join(deployed, ["view_fqn", "version_id"]))
    inventory = of_version(view_columns.select(*VIEW_PARTS, "version_id", *INVENTORY_COLUMNS)).withColumn("source_table", F.upper("source_table")).distinct()
    members = standalone_members(standalone_roles(classify_columns(inventory)))
    kind = F.when(F.col("kind") == "METRIC", "metrics").when(F.col("kind") == "FACT", "facts").otherwise("dimensions")
    keys = infer_primary_keys(inventory).select(*VIEW_PARTS, "source_table", F.explode("key_columns").alias("key"))
    joins = F.concat(_member("from_table", "from_column"), F.lit(" = "), _member("to_table", "to_column"))
    entries = [(inventory, F.lit("tables"), F.lower("source_table")), (keys, F.lit("keys"), _member("source_table", "key")),
               (of_version(relationships), F.lit("joins"), joins), (members, kind, _member("source_table", "name"))]
    rows = None
    for df, part, entry in entries:
        one = df.select(view_fqn().alias("view_fqn"), part.alias("part"), entry.alias("entry"))
        rows = one if rows is None else rows.unionByName(one)
    parts = ("tables", "keys", "joins", "dimensions", "facts", "metrics")
    lists = rows.groupBy("view_fqn").agg(*(F.sort_array(F.collect_set(F.when(F.col("part") == p, F.col("entry")))).alias(p) for p in parts))
    return deployed.join(lists, "view_fqn", "left").select(
        "view_fqn", "version_id", *(F.coalesce(p, F.array().cast("array<string>")).alias(p) for p in parts))
