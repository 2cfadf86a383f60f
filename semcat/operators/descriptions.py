"""Column descriptions: generated fallbacks, model replies, human edits and synonyms.

A column carries a generated description and a human one; the human text
wins, even when empty. Replies from a description service arrive as JSON in
several shapes and are read with ``from_json`` into maps, never with per-row
Python.
"""

from __future__ import annotations

import logging
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semcat.functions import rules
from semcat.functions.names import VIEW_PARTS, upper_parts
from semcat.operators.catalog import latest_version_per_view
from semcat.session import broadcast_if_small
from semcat.sources.actions import STRICT_JSON

log = logging.getLogger(__name__)

COLUMN_KEY = (*VIEW_PARTS, "version_id", "source_table", "column_name")


def generate_descriptions(view_columns: DataFrame, complete: Callable | None = None) -> DataFrame:
    """Fill missing generated descriptions with ``<name> column of type <type>``.

    ``complete`` optionally names a pandas function (Series of prompts to
    Series of replies) that asks a language model; it runs batch-wise with
    ``mapInPandas`` and its stripped reply replaces the fallback when non-empty.
    A call that fails leaves its batch with the fallback.
    """
    missing = (upper_parts(view_columns)
               .filter(F.col("ai_description").isNull() | (F.trim(F.col("ai_description")) == ""))
               .select(*COLUMN_KEY, "data_type").distinct())
    fallback = F.concat(F.col("column_name"), F.lit(" column of type "), F.col("data_type"))
    out = missing.withColumn("ai_description", fallback)
    if complete is not None:
        prompt = F.format_string("Describe column %s of type %s in table %s in one sentence.",
                                 F.col("column_name"), F.col("data_type"), F.col("source_table"))
        out = out.withColumn("_prompt", prompt)
        schema = out.schema

        def ask(batches):
            for pdf in batches:
                try:
                    reply = complete(pdf["_prompt"]).astype("string").str.strip().str.strip('"')
                except Exception as error:  # whatever the caller's function raises, the job goes on
                    log.warning("no descriptions for %d columns: %s", len(pdf), error)
                else:
                    usable = reply.notna() & (reply.str.len() > 0)
                    pdf["ai_description"] = reply.where(usable, pdf["ai_description"])
                yield pdf

        out = out.mapInPandas(ask, schema).drop("_prompt")
    return out.select(*COLUMN_KEY, "ai_description")


def description_replies(model_replies: DataFrame) -> DataFrame:
    """Entries (view, table, lower name, description) of the latest readable reply per table.

    A reply is readable when its status is 200 and its body is a JSON object.
    Entries come from ``columns``, else ``column_descriptions``: a map from
    name to text or to ``{description}``, or a list of objects with
    ``name``/``column_name`` and ``description``/``comment``.
    """
    top = F.from_json(F.col("body"), "map<string,string>", STRICT_JSON)
    replies = (model_replies.filter((F.col("kind") == "DESCRIBE") & (F.col("http_status") == 200))
               .withColumn("_top", top).filter(F.col("_top").isNotNull())
               .select(F.upper("view_fqn").alias("view_fqn"), F.upper("source_table").alias("source_table_u"),
                       "received_at", "reply_id", "_top"))
    latest = replies.groupBy("view_fqn", "source_table_u").agg(
        F.max_by("_top", F.struct("received_at", "reply_id")).alias("_top"))
    payload = F.coalesce(F.col("_top")["columns"], F.col("_top")["column_descriptions"])
    as_map = F.from_json(payload, "map<string,string>")
    as_list = F.from_json(payload, "array<map<string,string>>")
    from_map = latest.select("view_fqn", "source_table_u", F.posexplode(F.map_entries(as_map)).alias("pos", "e")) \
        .select("view_fqn", "source_table_u", "pos", F.col("e.key").alias("name"),
                F.coalesce(F.get_json_object(F.col("e.value"), "$.description"),
                           F.when(~F.ltrim(F.col("e.value")).startswith("{"), F.col("e.value"))).alias("description"))
    from_list = latest.select("view_fqn", "source_table_u", F.posexplode(as_list).alias("pos", "m")) \
        .select("view_fqn", "source_table_u", "pos",
                F.coalesce(F.col("m")["name"], F.col("m")["column_name"]).alias("name"),
                F.coalesce(F.col("m")["description"], F.col("m")["comment"]).alias("description"))
    entries = from_map.unionByName(from_list).filter(F.col("name").isNotNull())
    return entries.groupBy("view_fqn", "source_table_u", F.lower("name").alias("name_l")).agg(
        F.min_by("description", "pos").alias("description"))


def attach_descriptions(model_replies: DataFrame, view_columns: DataFrame) -> DataFrame:
    """Attach each reply description to its catalogued column at the view's highest version."""
    targets = latest_version_per_view(view_columns.select(*VIEW_PARTS, "version_id", "source_table", "column_name"))
    targets = targets.select(*VIEW_PARTS, "source_table", "column_name").distinct() \
        .withColumn("view_fqn", F.concat_ws(".", *VIEW_PARTS)) \
        .withColumn("source_table_u", F.upper("source_table")).withColumn("name_l", F.lower("column_name"))
    entries = description_replies(model_replies)
    return (targets.join(entries, ["view_fqn", "source_table_u", "name_l"], "left")
            .select(*VIEW_PARTS, F.col("source_table_u").alias("source_table"), "column_name", "description")
            .distinct())


def effective_descriptions(view_columns: DataFrame) -> DataFrame:
    """Data dictionary: the human description when not NULL (even empty), else the generated one."""
    rows = upper_parts(view_columns).select(*COLUMN_KEY, "ordinal_position", "ai_description",
                                            "human_description").distinct()
    human = F.col("human_description").isNotNull()
    return rows.select(
        *COLUMN_KEY, "ordinal_position",
        F.when(human, F.col("human_description")).otherwise(F.col("ai_description")).alias("effective_description"),
        F.when(human, "HUMAN").when(F.col("ai_description").isNotNull(), "AI").alias("description_source"))


def apply_column_edits(view_columns: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply human edits in time order to every matching column row (all versions).

    ``edits`` holds parsed EDIT_COLUMN actions: action_id, acted_at, actor,
    view_fqn, source_table, column_name, human_description, semantic_role.
    A NULL payload value leaves its field. An edit changes a row when its
    description differs (NULL equals empty) or its role differs; changed rows
    get HUMAN_EDITED, the editor and the time. Later edits win. All columns of
    the catalog stay, in their order, with ``changed`` at the end.
    """
    cols = upper_parts(view_columns)
    target = cols.withColumn("_fqn", F.concat_ws(".", *VIEW_PARTS)) \
        .withColumn("_table_u", F.upper("source_table")).withColumn("_col_l", F.lower("column_name"))
    e = edits.select(F.upper("view_fqn").alias("_fqn"), F.upper("source_table").alias("_table_u"),
                     F.lower("column_name").alias("_col_l"), "action_id", "acted_at", "actor",
                     F.col("human_description").alias("_e_hd"), F.col("semantic_role").alias("_e_role"))
    keys = ["_fqn", "_table_u", "_col_l"]
    row_key = [*COLUMN_KEY]
    hit = target.select(*row_key, *keys, "human_description", "semantic_role").distinct().join(e, keys)
    # an edit that changes nothing leaves no trace, so the edits of a column are applied one after the other
    steps = hit.groupBy(*row_key, "human_description", "semantic_role").agg(F.sort_array(F.collect_list(
        F.struct("acted_at", "action_id", "actor", "_e_hd", "_e_role"))).alias("_steps"))
    none = lambda c: F.lit(None).cast(hit.schema[c].dataType)
    start = F.struct(F.col("human_description").alias("_new_hd"), F.col("semantic_role").alias("_new_role"),
                     none("actor").alias("actor"), none("acted_at").alias("acted_at"))

    def edit(now, step):
        text, role = F.coalesce(step["_e_hd"], now["_new_hd"]), F.coalesce(step["_e_role"], now["_new_role"])
        changes = (F.coalesce(text, F.lit("")) != F.coalesce(now["_new_hd"], F.lit(""))) | ~role.eqNullSafe(now["_new_role"])
        return F.when(changes, F.struct(text.alias("_new_hd"), role.alias("_new_role"), step["actor"].alias("actor"),
                                        step["acted_at"].alias("acted_at"))).otherwise(now)

    last_change = (steps.select(*row_key, F.aggregate("_steps", start, edit).alias("_c"))
                   .where(F.col("_c.acted_at").isNotNull()))
    out = cols.join(last_change, row_key, "left")
    changed = F.col("_c").isNotNull()
    edited = {"semantic_role": F.col("_c._new_role"), "human_description": F.col("_c._new_hd"), "description_source": F.lit("HUMAN_EDITED"),
              "last_edited_by": F.col("_c.actor"), "last_edited_at": F.col("_c.acted_at")}
    return out.select(*(F.when(changed, edited[c]).otherwise(F.col(c)).alias(c) if c in edited else c for c in cols.columns),
                      changed.alias("changed"))


def synonym_table(spark: SparkSession) -> DataFrame:
    rows = [(member, phrase) for member, phrases in rules.SYNONYMS for phrase in phrases]
    return spark.createDataFrame(rows, "member string, phrase string")


def resolve_synonyms(questions: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Map comma-separated business phrases to members by whole-phrase match.

    Each piece is trimmed, lower-cased and has inner white space collapsed.
    Status is MATCHED (one member), AMBIGUOUS (several) or UNKNOWN (none).
    The synonym table is broadcast if it is small.
    """
    pieces = (questions.filter(F.col("intent_text").isNotNull())
              .select(F.explode(F.split("intent_text", ",", -1)).alias("p"))
              .select(F.lower(F.regexp_replace(F.col("p"), r"(?U)\s+", " ")).alias("phrase"))
              .select(F.trim("phrase").alias("phrase"))
              .filter(F.col("phrase") != ""))
    counted = pieces.groupBy("phrase").agg(F.count(F.lit(1)).alias("occurrences"))
    syn = synonyms.select(F.lower("phrase").alias("phrase"), "member").distinct()
    joined = counted.join(broadcast_if_small(syn), "phrase", "left")
    out = joined.groupBy("phrase", "occurrences").agg(
        F.array_sort(F.collect_set("member")).alias("members"))
    n = F.size("members")
    return out.select("phrase", "members",
                      F.when(n == 1, "MATCHED").when(n > 1, "AMBIGUOUS").otherwise("UNKNOWN").alias("status"),
                      "occurrences")
