"""Draft changes, deployed view models and active users against plain restatements."""

from collections import defaultdict

import pandas as pd
import pytest

from semcat.operators import drafts, semantic
from semcat.plans import model_jobs


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def fqn(r):
    return f"{r.view_catalog}.{r.view_schema}.{r.view_name}".upper()


def deployed(folder):
    out = {}
    for r in pd.read_parquet(f"{folder}/view_registry.parquet").itertuples():
        if r.status == "DEPLOYED":
            out[fqn(r)] = max(out.get(fqn(r), 0), r.version_id)
    return out


def plain_changes(folder):
    versions, columns, joins = deployed(folder), defaultdict(dict), defaultdict(set)
    for r in pd.read_parquet(f"{folder}/view_columns.parquet").itertuples():
        columns[fqn(r), r.version_id][r.source_table.upper(), r.column_name.lower()] = r.data_type.upper()
    for r in pd.read_parquet(f"{folder}/view_relationships.parquet").itertuples():
        joins[fqn(r), r.version_id].add((r.from_table.upper(), r.from_column.lower(), r.to_table.upper(), r.to_column.lower()))
    out = set()
    for d in pd.read_parquet(f"{folder}/agent_actions.parquet").drop_duplicates("action_id").itertuples():
        view = (d.view_fqn or "").upper()
        if d.action_type != "DRAFT_VIEW" or view not in versions:
            continue
        listed = lambda x: [] if x is None else [e for e in x if None not in e.values()]
        old = columns[view, versions[view]]
        new = {(c["source_table"].upper(), c["column_name"].lower()): c["data_type"].upper() for c in listed(d.columns)}
        out |= {(d.action_id, t, "RETYPED", c, c) for t, c in old.keys() & new.keys() if old[t, c] != new[t, c]}
        gone, fresh = old.keys() - new.keys(), new.keys() - old.keys()
        pairs = sorted((distance(a, b), a, b, t) for t, a in gone for u, b in fresh if t == u and old[t, a] == new[t, b])
        renamed = {}
        for n, a, b, t in pairs:
            if 2 * n <= max(len(a), len(b)) and (t, a) not in renamed and (t, b) not in {(x[0], y) for x, y in renamed.items()}:
                renamed[t, a] = b
        out |= {(d.action_id, t, "RENAMED", a, b) for (t, a), b in renamed.items()}
        out |= {(d.action_id, t, "REMOVED", c, None) for t, c in gone if (t, c) not in renamed}
        out |= {(d.action_id, t, "ADDED", None, c) for t, c in fresh if c not in {b for (u, _), b in renamed.items() if u == t}}
        before = {j: (j[0], renamed.get(j[:2], j[1]), j[2], renamed.get(j[2:], j[3])) for j in joins[view, versions[view]]}
        after = {(j["from_table"].upper(), j["from_column"].lower(), j["to_table"].upper(), j["to_column"].lower()) for j in listed(d.joins)}
        text = lambda j: f"{j[1]} = {j[2].lower()}.{j[3]}"
        out |= {(d.action_id, j[0], "JOIN_REMOVED", text(j), None) for j, now in before.items() if now not in after}
        out |= {(d.action_id, j[0], "JOIN_ADDED", None, text(j)) for j in after - set(before.values())}
    return out


def test_renames_with_ties_pair_each_column_once(spark):
    make = lambda names: spark.createDataFrame([(1, "T", n, "INT") for n in names], "action_id long, source_table string, name string, type string")
    pairs = drafts.match_renames(make(["amount_a", "amount_b", "zip"]), make(["amount_c", "amount_d", "city"])).collect()
    assert {(r.old_name, r.new_name) for r in pairs} == {("amount_a", "amount_c"), ("amount_b", "amount_d")}


def test_published_models(spark, sf001):
    rows = {r.view_fqn: r for r in model_jobs.publish_view_models(spark, sf001).collect()}
    versions = deployed(sf001)
    assert {v: r.version_id for v, r in rows.items()} == versions
    tables, names = defaultdict(set), defaultdict(set)
    for r in pd.read_parquet(f"{sf001}/view_columns.parquet").itertuples():
        if versions.get(fqn(r)) == r.version_id:
            tables[fqn(r)].add(r.source_table.lower())
            names[fqn(r)].add(f"{r.source_table.rsplit('.', 1)[-1]}.{r.column_name}".lower())
    for v, r in rows.items():
        assert r.tables == sorted(tables[v]) and all(list(x) == sorted(set(x)) for x in r[2:])
        base = {m.rsplit("_", 1)[0] for m in r.metrics}
        assert names[v] == base | set(r.facts) | {d for d in r.dimensions if d in names[v]} and set(r["keys"]) <= names[v]
        adds = ("price", "amt", "amount", "cost", "revenue", "sales", "quantity", "qty", "cnt", "count", "volume", "total", "balance")
        assert all(m.endswith("_sum") == any(w in m.split(".")[1].rsplit("_", 1)[0] for w in adds) for m in r.metrics)
    assert any(m.endswith("_avg") for r in rows.values() for m in r.metrics)


def test_a_catalogued_view_is_bound_at_its_deployed_version(spark):
    parts = "view_catalog string, view_schema string, view_name string, version_id long"
    registry = spark.createDataFrame([("A", "B", v, i, s) for v in ("V", "ONE") for i, s in ((1, "DEPLOYED"), (2, "REJECTED"))], f"{parts}, status string")
    edges = spark.createDataFrame([("a", "b", "v", i, "X.Y.ORDERS", f"k{i}", "X.Y.CUSTOMER", "k", None) for i in (1, 2)],
                                  f"{parts}, from_table string, from_column string, to_table string, to_column string, join_type string")
    tables = {"orders": spark.createDataFrame([(1, 2.0)], "k1 int, price double")}
    view = semantic.view_from_catalog(tables, edges, "A.B.V", registry=registry)
    assert [r.pairs for r in view.relationships] == [(("k1", "k"),)]
    one = semantic.view_from_catalog(tables, edges, "a.b.one", registry=registry)
    assert one.relationships == () and semantic.query(one, [], ["price_sum"]).first()[0] == 2.0
    with pytest.raises(semantic.SemanticError):
        semantic.view_from_catalog(tables, edges, "A.B.NONE", registry=registry)
