"""What drafts of view versions change: columns and joins added, removed, renamed or retyped.

Only names and types are compared. A removed and an added column of one type
and similar name are taken for a rename; each column takes part in one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semcat.functions.names import view_fqn
from semcat.session import cut_lineage

COLUMN = ("action_id", "source_table", "name")


def deployed_versions(registry: DataFrame) -> DataFrame:
    """(view_fqn, version_id): the highest DEPLOYED version of every upper-cased view that has one."""
    return registry.where("status = 'DEPLOYED'").groupBy(view_fqn().alias("view_fqn")).agg(F.max("version_id").alias("version_id"))


def _typed(columns: DataFrame) -> DataFrame:
    """(action_id, source_table, name, type) with each column once and its types, usually one, as text."""
    rows = columns.select("action_id", F.upper("source_table").alias("source_table"), F.lower("column_name").alias("name"),
                          F.upper("data_type").alias("type")).dropna()
    return rows.groupBy(*COLUMN).agg(F.array_join(F.sort_array(F.collect_set("type")), " or ").alias("type"))


def match_renames(removed: DataFrame, added: DataFrame) -> DataFrame:
    """(action_id, source_table, old_name, new_name) of columns that were renamed.

    Both tables hold (action_id, source_table, name, type). Names pair within
    half the longer one's length, nearest first, then by old and new name.
    """
    old, new = (df.select("action_id", "source_table", "type", F.col("name").alias(f"{p}_name")) for p, df in (("old", removed), ("new", added)))
    distance = F.levenshtein("old_name", "new_name")
    near = (old.join(new, ["action_id", "source_table", "type"]).withColumn("distance", distance)
            .where(F.col("distance") * 2 <= F.greatest(F.length("old_name"), F.length("new_name"))))
    pairs = near.groupBy("action_id", "source_table").agg(F.sort_array(F.collect_list(F.struct("distance", "old_name", "new_name"))).alias("pairs"))
    none = F.array().cast("array<struct<distance:int,old_name:string,new_name:string>>")
    free = lambda taken, pair: ~F.exists(taken, lambda t: (t["old_name"] == pair["old_name"]) | (t["new_name"] == pair["new_name"]))
    chosen = F.aggregate("pairs", none, lambda taken, pair: F.when(free(taken, pair), F.concat(taken, F.array(pair))).otherwise(taken))
    return pairs.select("action_id", "source_table", F.inline(chosen)).select("action_id", "source_table", "old_name", "new_name")


def _joins(rows: DataFrame) -> DataFrame:
    return rows.select("action_id", F.upper("from_table").alias("source_table"), F.lower("from_column").alias("column"),
                       F.upper("to_table").alias("parent"), F.lower("to_column").alias("parent_column")).dropna().distinct()


def draft_changes(drafts: DataFrame, registry: DataFrame, view_columns: DataFrame, relationships: DataFrame) -> DataFrame:
    """(action_id, source_table, change, old_name, new_name) of every difference between a draft and its view's deployed version.

    ``drafts`` has action_id, view_fqn, columns and joins. Drafts of views without a deployed version have no
    rows. Names and types compare ignoring case. A join whose columns were only renamed is unchanged.
    """
    drafts = drafts.dropDuplicates(["action_id"]).withColumn("view_fqn", F.upper("view_fqn")).join(deployed_versions(registry), "view_fqn")
    drafts = cut_lineage(drafts.select("action_id", "view_fqn", "version_id", "columns", "joins"), "drafts")
    base = drafts.select("action_id", "view_fqn", "version_id")
    of_version = lambda df: df.withColumn("view_fqn", view_fqn()).join(base, ["view_fqn", "version_id"])

    old = _typed(of_version(view_columns)).withColumnRenamed("type", "old_type")
    new = _typed(drafts.select("action_id", F.inline("columns"))).withColumnRenamed("type", "new_type")
    both = cut_lineage(old.join(new, list(COLUMN), "full"), "draft-columns")
    removed = both.where("new_type IS NULL").select(*COLUMN, F.col("old_type").alias("type"))
    added = both.where("old_type IS NULL").select(*COLUMN, F.col("new_type").alias("type"))
    renamed = cut_lineage(match_renames(removed, added), "draft-renames")
    none = F.lit(None).cast("string")
    unpaired = lambda rows, side: rows.join(renamed.select("action_id", "source_table", F.col(side).alias("name")), list(COLUMN), "left_anti")
    changes = [
        both.where("old_type != new_type").select("action_id", "source_table", F.lit("RETYPED").alias("change"),
                                                  F.col("name").alias("old_name"), F.col("name").alias("new_name")),
        renamed.select("action_id", "source_table", F.lit("RENAMED").alias("change"), "old_name", "new_name"),
        unpaired(removed, "old_name").select("action_id", "source_table", F.lit("REMOVED").alias("change"), F.col("name").alias("old_name"), none.alias("new_name")),
        unpaired(added, "new_name").select("action_id", "source_table", F.lit("ADDED").alias("change"), none.alias("old_name"), F.col("name").alias("new_name")),
    ]

    now = _joins(of_version(relationships))
    for table, column in (("source_table", "column"), ("parent", "parent_column")):
        names = renamed.select("action_id", F.col("source_table").alias(table), F.col("old_name").alias(column), F.col("new_name").alias(f"new_{column}"))
        now = now.join(names, ["action_id", table, column], "left").withColumn(f"new_{column}", F.coalesce(f"new_{column}", column))
    now = cut_lineage(now, "draft-joins")
    wanted = _joins(drafts.select("action_id", F.inline("joins")))
    text = F.concat("column", F.lit(" = "), F.lower("parent"), F.lit("."), "parent_column")
    gone = now.alias("a").join(wanted.alias("b"), _on("a", "b"), "left_anti")
    fresh = wanted.alias("b").join(now.alias("a"), _on("a", "b"), "left_anti")
    changes += [
        gone.select("action_id", "source_table", F.lit("JOIN_REMOVED").alias("change"), text.alias("old_name"), none.alias("new_name")),
        fresh.select("action_id", "source_table", F.lit("JOIN_ADDED").alias("change"), none.alias("old_name"), text.alias("new_name")),
    ]
    out = changes[0]
    for c in changes[1:]:
        out = out.unionByName(c)
    return out


def _on(now: str, wanted: str) -> list:
    """Where a present join, with its columns as renamed, is one of the draft's."""
    pairs = [(c, c) for c in ("action_id", "source_table", "parent")] + [("new_column", "column"), ("new_parent_column", "parent_column")]
    return [F.col(f"{now}.{a}") == F.col(f"{wanted}.{b}") for a, b in pairs]
