"""Catalog and model-inference jobs over a folder of catalog tables.

Each function takes the Spark session and the folder holding the tables and
returns a DataFrame; jobs that change a catalog table write the new table to a
fresh folder under the session's shared folder and return it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from semcat.functions.names import VIEW_PARTS
from semcat.operators import catalog, descriptions, inference, table_profile, view_models
from semcat.session import new_work_dir
from semcat.sources import actions as act
from semcat.sources.describe import describe_tables
from semcat.sources.sinks import write_table
from semcat.sources.tables import Tables, read_table


# ------------------------------------------------------------ registry

def deployed_views(spark: SparkSession, folder: str) -> DataFrame:
    """DEPLOYED versions, newest deployment first."""
    return catalog.deployed_views(Tables(spark, folder).view_registry)


DEPLOYED_VIEWS_SQL = """
SELECT DISTINCT upper(view_catalog || '.' || view_schema || '.' || view_name) AS view_fqn, version_id,
       version_tag, deployed_at, notes
FROM view_registry WHERE status = 'DEPLOYED'
ORDER BY deployed_at DESC NULLS LAST, view_fqn, version_id
"""


def latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Highest version of every registered view, its status and version count."""
    return catalog.latest_versions(Tables(spark, folder).view_registry)


LATEST_VERSIONS_SQL = """
WITH r AS (SELECT DISTINCT upper(view_catalog || '.' || view_schema || '.' || view_name) AS view_fqn,
                  version_id, status FROM view_registry)
SELECT view_fqn, max(version_id) AS latest_version, arg_max(status, version_id) AS status,
       count(DISTINCT version_id) AS version_count, bool_or(status = 'DEPLOYED') AS has_deployed
FROM r GROUP BY view_fqn
"""


def version_history(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred newest view versions with their stored definition."""
    return catalog.version_history(Tables(spark, folder).view_registry, 100)


VERSION_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM view_registry),
s AS (SELECT upper(view_catalog || '.' || view_schema || '.' || view_name) AS view_fqn, version_id, status,
             created_by, created_at, view_ddl FROM r)
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, view_fqn ASC, version_id DESC) AS INTEGER)
       AS rank, * FROM s ORDER BY rank LIMIT 100
"""


def domain_history(spark: SparkSession, folder: str) -> DataFrame:
    """The ten newest domain suggestions of each view."""
    return catalog.domain_history(Tables(spark, folder).view_domains, 10)


DOMAIN_HISTORY_SQL = """
SELECT * FROM (
  SELECT upper(view_catalog || '.' || view_schema || '.' || view_name) AS view_fqn,
         CAST(row_number() OVER (PARTITION BY upper(view_catalog || '.' || view_schema || '.' || view_name)
                                 ORDER BY created_at DESC NULLS LAST, domain_id DESC) AS INTEGER) AS rank,
         domain_id, ai_suggested_domain, ai_confidence_score, human_confirmed_domain, created_at
  FROM view_domains) WHERE rank <= 10
"""


# ------------------------------------------------------------ inference

def _inventory(spark, folder):
    return inference.latest_inventory(Tables(spark, folder).view_columns)


def classify_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Builder-rule roles of every column at each view's latest version."""
    return inference.classify_columns(_inventory(spark, folder)).drop("data_type").distinct()


def classify_columns_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Name-rule roles of every column at each view's latest version."""
    return inference.classify_columns_by_type(_inventory(spark, folder)).distinct()


def infer_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Declared or name-inferred key of each catalogued table."""
    return inference.infer_primary_keys(_inventory(spark, folder))


def infer_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Child-to-parent edges between neighbouring tables of each view's hierarchy."""
    t = Tables(spark, folder)
    return inference.infer_relationships(_inventory(spark, folder), inference.view_hierarchies(t.view_registry))


def infer_relationships_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Name-pattern (possibly composite) edges between neighbouring tables."""
    t = Tables(spark, folder)
    return inference.infer_relationships_by_name(_inventory(spark, folder),
                                                 inference.view_hierarchies(t.view_registry))


def resolve_join_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Every ancestor table of every table of each view, with hops and shortest-path count."""
    rel = Tables(spark, folder).view_relationships
    latest = catalog.latest_version_per_view(
        rel.select(*VIEW_PARTS, "version_id", "from_table", "from_column", "to_table", "to_column"))
    return inference.resolve_join_paths(latest)


def expand_members(spark: SparkSession, folder: str) -> DataFrame:
    """Semantic members (dimensions, time grains, facts, summed metrics) of every classified column."""
    return inference.expand_members(inference.classify_columns(_inventory(spark, folder)))


def summarize_members(spark: SparkSession, folder: str) -> DataFrame:
    """Per view, the recorded dimension, metric and fact names and counts."""
    return inference.summarize_members(Tables(spark, folder).view_columns)


def verify_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct keys, NULL keys and uniqueness of the sample model's candidate keys."""
    t = Tables(spark, folder)
    tables = {"customer": t.customer, "orders": t.orders, "lineitem": t.lineitem}
    return inference.verify_primary_keys(tables, [
        ("customer", ["c_custkey"]), ("orders", ["o_orderkey"]), ("lineitem", ["l_orderkey"]),
        ("lineitem", ["l_orderkey", "l_linenumber"])])


VERIFY_PRIMARY_KEYS_SQL = """
WITH k AS (
SELECT 'customer' AS table_name, ['c_custkey'] AS key_columns, count(*) AS row_count,
       count(DISTINCT c_custkey) AS distinct_keys, count(*) FILTER (WHERE c_custkey IS NULL) AS null_keys
FROM customer
UNION ALL SELECT 'orders', ['o_orderkey'], count(*), count(DISTINCT o_orderkey),
       count(*) FILTER (WHERE o_orderkey IS NULL) FROM orders
UNION ALL SELECT 'lineitem', ['l_orderkey'], count(*), count(DISTINCT l_orderkey),
       count(*) FILTER (WHERE l_orderkey IS NULL) FROM lineitem
UNION ALL SELECT 'lineitem', ['l_orderkey', 'l_linenumber'], count(*),
       count(DISTINCT (l_orderkey, l_linenumber)) FILTER (WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL),
       count(*) FILTER (WHERE l_orderkey IS NULL OR l_linenumber IS NULL) FROM lineitem
)
SELECT *, null_keys = 0 AND distinct_keys = row_count AS is_unique FROM k
"""


def score_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Match share, orphans and childless parents of the sample model's joins."""
    t = Tables(spark, folder)
    tables = {"customer": t.customer, "orders": t.orders, "lineitem": t.lineitem}
    return inference.score_relationships(tables, [("orders", "o_custkey", "customer", "c_custkey"),
                                                  ("lineitem", "l_orderkey", "orders", "o_orderkey")])


SCORE_RELATIONSHIPS_SQL = """
WITH e AS (
  SELECT 'orders' AS from_table, 'o_custkey' AS from_column, 'customer' AS to_table, 'c_custkey' AS to_column,
         count(*) AS child_rows, count(o_custkey) AS non_null_keys,
         count(*) FILTER (WHERE o_custkey IN (SELECT c_custkey FROM customer)) AS matched,
         (SELECT count(*) FROM customer WHERE c_custkey NOT IN (SELECT o_custkey FROM orders
                                                               WHERE o_custkey IS NOT NULL)) AS childless_parents
  FROM orders
  UNION ALL
  SELECT 'lineitem', 'l_orderkey', 'orders', 'o_orderkey', count(*), count(l_orderkey),
         count(*) FILTER (WHERE l_orderkey IN (SELECT o_orderkey FROM orders)),
         (SELECT count(*) FROM orders WHERE o_orderkey NOT IN (SELECT l_orderkey FROM lineitem
                                                              WHERE l_orderkey IS NOT NULL))
  FROM lineitem
)
SELECT from_table, from_column, to_table, to_column, child_rows, non_null_keys, matched,
       non_null_keys - matched AS orphans,
       CASE WHEN non_null_keys = 0 THEN NULL ELSE matched / non_null_keys END AS match_share,
       childless_parents
FROM e
"""


def describe_sample_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Column inventory of the sample model's source tables."""
    return describe_tables(spark, {
        "CUSTOMER": lambda: read_table(spark, folder, "customer"),
        "ORDERS": lambda: read_table(spark, folder, "orders"),
        "LINEITEM": lambda: read_table(spark, folder, "lineitem"),
    })


# ------------------------------------------------------------ descriptions

def generate_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Fallback generated descriptions for columns that have none."""
    return descriptions.generate_descriptions(Tables(spark, folder).view_columns)


GENERATE_DESCRIPTIONS_SQL = """
SELECT DISTINCT upper(view_catalog) AS view_catalog, upper(view_schema) AS view_schema,
       upper(view_name) AS view_name, version_id, source_table, column_name,
       column_name || ' column of type ' || data_type AS ai_description
FROM view_columns WHERE ai_description IS NULL OR trim(ai_description) = ''
"""


def attach_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptions from the latest readable description reply of each table."""
    t = Tables(spark, folder)
    return descriptions.attach_descriptions(t.model_replies, t.view_columns)


def effective_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Data dictionary in which the human description wins."""
    return descriptions.effective_descriptions(Tables(spark, folder).view_columns)


EFFECTIVE_DESCRIPTIONS_SQL = """
SELECT DISTINCT upper(view_catalog) AS view_catalog, upper(view_schema) AS view_schema,
       upper(view_name) AS view_name, version_id, source_table, column_name, ordinal_position,
       CASE WHEN human_description IS NOT NULL THEN human_description ELSE ai_description END
         AS effective_description,
       CASE WHEN human_description IS NOT NULL THEN 'HUMAN' WHEN ai_description IS NOT NULL THEN 'AI' END
         AS description_source
FROM view_columns
"""


def apply_column_edits(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Apply the app's column edits to the column catalog, write the updated catalog with all its columns, and return what edits may touch."""
    t = Tables(spark, folder)
    edits = act.actions_of(act.parse_actions(t.catalog_actions)[0], "EDIT_COLUMN")
    updated = descriptions.apply_column_edits(t.view_columns, edits)
    target = target or new_work_dir(spark, "view_columns")
    write_table(updated, target)
    return spark.read.parquet(target).select(
        *descriptions.COLUMN_KEY, "semantic_role", "ai_description", "human_description", "description_source", "last_edited_by",
        "last_edited_at", "changed")


def resolve_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Business phrases of the question log mapped to model members."""
    return descriptions.resolve_synonyms(Tables(spark, folder).questions, descriptions.synonym_table(spark))


# ------------------------------------------------------------ action log

def ingest_catalog_actions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Parse the action log into typed columns; quarantine unreadable payloads beside it."""
    parsed, bad = act.parse_actions(Tables(spark, folder).catalog_actions)
    target = target or new_work_dir(spark, "catalog_actions")
    write_table(parsed, f"{target}/parsed")
    write_table(bad, f"{target}/quarantine")
    return spark.read.parquet(f"{target}/parsed")



# ------------------------------------------------------------ the same results in plain SQL

def _any_sql(expr: str, words) -> str:
    return "(" + " OR ".join(f"contains({expr}, '{w}')" for w in words) + ")"


def _latest_inventory_sql() -> str:
    return """
mx AS (SELECT upper(view_catalog) AS c, upper(view_schema) AS s, upper(view_name) AS n, max(version_id) AS v
       FROM view_columns GROUP BY 1, 2, 3),
inv AS (SELECT DISTINCT upper(vc.view_catalog) AS view_catalog, upper(vc.view_schema) AS view_schema,
               upper(vc.view_name) AS view_name, vc.version_id, vc.source_table, vc.column_name, vc.data_type,
               vc.ordinal_position, vc.is_primary_key
        FROM view_columns vc JOIN mx ON upper(vc.view_catalog) = mx.c AND upper(vc.view_schema) = mx.s
                                     AND upper(vc.view_name) = mx.n AND vc.version_id = mx.v)"""


def _classify_sql() -> str:
    from semcat.functions import rules

    n, t = "lower(column_name)", "upper(data_type)"
    key = (f"(coalesce(is_primary_key, false) OR ends_with({n}, '_id') OR ends_with({n}, '_key') "
           f"OR ends_with({n}, 'key'))")
    time = _any_sql(t, rules.TIME_TYPE_WORDS)
    return f"""
WITH {_latest_inventory_sql()}
SELECT DISTINCT view_catalog, view_schema, view_name, source_table, column_name,
       CASE WHEN {key} THEN 'DIMENSION' WHEN {time} THEN 'DIMENSION'
            WHEN {_any_sql(t, rules.STRING_TYPE_WORDS)} THEN 'DIMENSION'
            WHEN {_any_sql(t, rules.NUMBER_TYPE_WORDS)} THEN
                 CASE WHEN {_any_sql(n, rules.METRIC_KEYWORDS)} THEN 'METRIC' ELSE 'FACT' END
            ELSE 'DIMENSION' END AS semantic_role,
       (NOT {key}) AND {time} AS is_time_dimension
FROM inv
"""


def _classify_by_type_sql() -> str:
    from semcat.functions import rules

    n, t = "upper(column_name)", "upper(data_type)"
    time = f"({_any_sql(n, rules.NAME_TIME_WORDS)} OR {_any_sql(t, rules.NAME_TIME_TYPE_WORDS)})"
    return f"""
WITH {_latest_inventory_sql()}
SELECT DISTINCT view_catalog, view_schema, view_name, source_table, upper(column_name) AS column_name,
       CASE WHEN {time} THEN 'DIMENSION' WHEN {_any_sql(n, rules.NAME_KEY_WORDS)} THEN 'DIMENSION'
            WHEN {_any_sql(t, rules.NAME_NUMBER_TYPE_WORDS)} THEN 'METRIC' ELSE 'DIMENSION' END AS semantic_role,
       {time} AS is_time_dimension
FROM inv
"""


CLASSIFY_COLUMNS_SQL = _classify_sql()
CLASSIFY_COLUMNS_BY_TYPE_SQL = _classify_by_type_sql()

INFER_PRIMARY_KEYS_SQL = f"""
WITH {_latest_inventory_sql()},
named AS (SELECT view_catalog, view_schema, view_name, source_table, column_name,
                 row_number() OVER (PARTITION BY view_catalog, view_schema, view_name, source_table
                                    ORDER BY ordinal_position, column_name) AS rn
          FROM inv WHERE ends_with(upper(column_name), 'KEY') AND contains(upper(data_type), 'NUMBER')),
tables AS (SELECT view_catalog, view_schema, view_name, source_table,
                  list(column_name ORDER BY ordinal_position, column_name) FILTER (WHERE is_primary_key) AS declared
           FROM inv GROUP BY 1, 2, 3, 4)
SELECT t.view_catalog, t.view_schema, t.view_name, t.source_table,
       CASE WHEN len(coalesce(t.declared, [])) > 0 THEN t.declared WHEN nm.column_name IS NOT NULL
            THEN [nm.column_name] ELSE CAST([] AS VARCHAR[]) END AS key_columns,
       CASE WHEN len(coalesce(t.declared, [])) > 0 THEN 'DECLARED' WHEN nm.column_name IS NOT NULL THEN 'NAME'
            ELSE 'NONE' END AS method
FROM tables t LEFT JOIN named nm ON nm.rn = 1 AND t.view_catalog = nm.view_catalog AND t.view_schema = nm.view_schema
     AND t.view_name = nm.view_name AND t.source_table = nm.source_table
"""

SUMMARIZE_MEMBERS_SQL = """
WITH mx AS (SELECT upper(view_catalog) AS c, upper(view_schema) AS s, upper(view_name) AS n, max(version_id) AS v
            FROM view_columns GROUP BY 1, 2, 3),
r AS (SELECT mx.c, mx.s, mx.n, vc.source_table, lower(vc.column_name) AS name, vc.semantic_role
      FROM view_columns vc JOIN mx ON upper(vc.view_catalog) = mx.c AND upper(vc.view_schema) = mx.s
                                   AND upper(vc.view_name) = mx.n AND vc.version_id = mx.v),
g AS (SELECT c, s, n,
             coalesce(list_sort(list(DISTINCT name) FILTER (WHERE semantic_role = 'DIMENSION')), []) AS dimensions,
             coalesce(list_sort(list(DISTINCT name) FILTER (WHERE semantic_role = 'METRIC')), []) AS metrics,
             coalesce(list_sort(list(DISTINCT name) FILTER (WHERE semantic_role = 'FACT')), []) AS facts,
             CAST(count(DISTINCT upper(source_table)) AS INTEGER) AS table_count
      FROM r GROUP BY 1, 2, 3)
SELECT c AS view_catalog, s AS view_schema, n AS view_name, dimensions, metrics, facts,
       CAST(len(dimensions) AS INTEGER) AS dimension_count, CAST(len(metrics) AS INTEGER) AS metric_count,
       CAST(len(facts) AS INTEGER) AS fact_count, table_count
FROM g
"""


def orphan_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of source tables that no current view uses."""
    t = Tables(spark, folder)
    return catalog.orphan_columns(t.source_columns, t.view_columns, t.view_registry)


ORPHAN_COLUMNS_SQL = """
WITH heads AS (SELECT upper(view_catalog || '.' || view_schema || '.' || view_name) AS fqn, max(version_id) AS version_id
               FROM view_registry WHERE status = 'DEPLOYED' GROUP BY 1),
used AS (SELECT DISTINCT upper(c.source_table) AS t FROM view_columns c JOIN heads h
         ON upper(c.view_catalog || '.' || c.view_schema || '.' || c.view_name) = h.fqn AND c.version_id = h.version_id),
listed AS (SELECT upper(source_table) AS source_table, upper(column_name) AS column_name, true AS s, false AS v FROM source_columns
           UNION ALL SELECT upper(source_table), upper(column_name), false, true FROM view_columns)
SELECT source_table, column_name, bool_or(s) AS in_source, bool_or(v) AS in_views FROM listed
WHERE source_table NOT IN (SELECT t FROM used WHERE t IS NOT NULL) GROUP BY 1, 2
"""


SOURCE_TABLES = ("customer", "supplier", "part", "orders", "lineitem", "shipments", "nation", "region")


def discover_joins(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of the source tables share values with which others."""
    return table_profile.discover_joins({n: Tables(spark, folder).get(n) for n in SOURCE_TABLES})


def discover_table_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every minimal key of up to three columns of the source tables."""
    return table_profile.discover_table_keys({n: Tables(spark, folder).get(n) for n in SOURCE_TABLES})


def publish_view_models(spark: SparkSession, folder: str) -> DataFrame:
    """The definition of every view's deployed version under the standalone rules."""
    t = Tables(spark, folder)
    return view_models.publish_view_models(t.view_registry, t.view_columns, t.view_relationships)
