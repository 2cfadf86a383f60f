"""Model inference, keyword domains, classifier replies and the learned classifier."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from semcat.operators import domains
from semcat.plans import model_jobs as mj
from tests import brute

INV_SCHEMA = ("view_catalog string, view_schema string, view_name string, version_id bigint, source_table string, "
              "column_name string, data_type string, ordinal_position int, is_primary_key boolean")


def _inventory(spark, rows):
    return spark.createDataFrame([("C", "S", "V", 1, *r) for r in rows], INV_SCHEMA)


def test_data_checks_on_the_sample_model(spark, sf001):
    keys = {(r.table_name, tuple(r.key_columns)): r for r in mj.verify_primary_keys(spark, sf001).collect()}
    line = keys[("lineitem", ("l_orderkey",))]
    assert (line.row_count, line.distinct_keys, line.is_unique) == (60000, 14743, False)
    assert keys[("lineitem", ("l_orderkey", "l_linenumber"))].distinct_keys == 45832
    scores = {r.from_table: r for r in mj.score_relationships(spark, sf001).collect()}
    assert scores["orders"].orphans == 0 and scores["lineitem"].orphans == 0
    assert scores["lineitem"].childless_parents == 257


def test_describe_tables_inventory(spark, sf001):
    rows = mj.describe_sample_tables(spark, sf001).collect()
    assert len(rows) == 22
    fam = {(r.source_table, r.column_name): (r.data_type, r.type_family) for r in rows}
    assert fam[("ORDERS", "o_orderdate")] == ("timestamp_ntz", "TIMESTAMP")
    assert fam[("LINEITEM", "l_linenumber")] == ("int", "INTEGRAL")


def test_resolve_domain_replies_edge_cases(spark):
    # made-up classifier replies: prose around JSON, broken JSON, an empty object, an error status
    schema = ("reply_id long, kind string, view_fqn string, attempt int, http_status int, body string, "
              "received_at timestamp_ntz")
    t = dt.datetime(2026, 10, 1)
    replies = spark.createDataFrame([
        (1, "DOMAIN", "a.b.ok", 1, 200, 'Sure! {"domain": "HR", "confidence": 0.9} thanks', t),
        (2, "DOMAIN", "a.b.ok", 2, 200, '{"domain": "Sales"}', t),
        (3, "DOMAIN", "a.b.broken", 1, 200, '{"domain": "HR"', t),
        (4, "DOMAIN", "a.b.broken", 2, 500, '{"domain": "HR"}', t),
        (5, "DOMAIN", "a.b.empty", 1, 200, "{}", t),
        (6, "DOMAIN", "a.b.partial", 1, 200, '{"sub_domain": "Pay"}', t),
    ], schema)
    heuristic = spark.createDataFrame([("A.B.BROKEN", "Finance", 0.5), ("A.B.EMPTY", "Sales", 0.4)],
                                      "view_fqn string, domain string, confidence double")
    got = {r.view_fqn: (r.domain, r.sub_domain, r.confidence, r.method)
           for r in domains.resolve_domain_responses(replies, heuristic).collect()}
    assert got == {"A.B.OK": ("HR", "", 0.9, "ai"), "A.B.BROKEN": ("Finance", "", 0.5, "heuristic"),
                   "A.B.EMPTY": ("Sales", "", 0.4, "ai"), "A.B.PARTIAL": ("Other", "Pay", 0.5, "ai")}


def test_store_domain_suggestions_keeps_confirmed_rows(spark, sf001):
    t = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("view_domains", "model_replies", "view_columns")}
    sugg = domains.resolve_domain_responses(t["model_replies"], domains.suggest_domains(t["view_columns"]))
    table = domains.store_domain_suggestions(t["view_domains"], sugg, dt.datetime(2026, 11, 1))
    before = t["view_domains"].filter(F.col("human_confirmed_domain").isNotNull()).count()
    assert table.filter(F.col("human_confirmed_domain").isNotNull()).count() == before
    new = table.filter(F.col("created_at") == F.lit(dt.datetime(2026, 11, 1)))
    assert new.count() == sugg.count()
    top = t["view_domains"].agg(F.max("domain_id")).first()[0]
    ids = sorted(r.domain_id for r in new.collect())
    assert ids == list(range(top + 1, top + 1 + len(ids)))


def test_store_domain_suggestions_upsert_keeps_ids(spark, sf001):
    t = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("view_domains", "model_replies", "view_columns")}
    sugg = domains.resolve_domain_responses(t["model_replies"], domains.suggest_domains(t["view_columns"]))
    table = domains.store_domain_suggestions(t["view_domains"], sugg, dt.datetime(2026, 11, 1), mode="upsert")
    old_ids = {r.domain_id for r in t["view_domains"].select("domain_id").collect()}
    new_ids = {r.domain_id for r in table.select("domain_id").collect()}
    assert old_ids <= new_ids
    assert table.count() == t["view_domains"].count() + (len(new_ids) - len(old_ids))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_attach_descriptions_matches_rules(spark, data_root, scale):
    import json

    folder = f"{data_root}/{scale}"
    rep = brute.read(folder, "model_replies")
    best = {}
    for _, r in rep.iterrows():
        if r["kind"] != "DESCRIBE" or r["http_status"] != 200:
            continue
        try:
            body = json.loads(r["body"])
        except (TypeError, ValueError):
            continue
        if not isinstance(body, dict):
            continue
        k = (r["view_fqn"].upper(), (brute.val(r["source_table"]) or "").upper())
        rank = (r["received_at"], r["reply_id"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, body)
    entries = {}
    for k, (_, body) in best.items():
        payload = body.get("columns")
        if payload is None:
            payload = body.get("column_descriptions")
        found = {}
        if isinstance(payload, dict):
            for name, v in payload.items():
                d = v.get("description") if isinstance(v, dict) else v
                found.setdefault(name.lower(), d if d is None or isinstance(d, str) else json.dumps(d))
        elif isinstance(payload, list):
            for item in payload:
                if isinstance(item, dict):
                    name = item.get("name") if item.get("name") is not None else item.get("column_name")
                    d = item.get("description") if item.get("description") is not None else item.get("comment")
                    if name is not None:
                        found.setdefault(str(name).lower(), d)
        entries[k] = found
    cols = brute.read(folder, "view_columns")
    cols["fqn"] = cols.apply(brute.fqn, axis=1)
    top = cols.groupby("fqn")["version_id"].transform("max")
    latest = cols[cols["version_id"] == top]
    expected = {}
    for _, r in latest.iterrows():
        k = (r["fqn"], r["source_table"].upper())
        expected[(r["fqn"], r["source_table"].upper(), r["column_name"])] = \
            entries.get(k, {}).get(r["column_name"].lower())
    got = {(f"{r.view_catalog}.{r.view_schema}.{r.view_name}", r.source_table, r.column_name): r.description
           for r in mj.attach_descriptions(spark, folder).collect()}
    assert got == expected
