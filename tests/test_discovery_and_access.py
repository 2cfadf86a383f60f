"""Discovery, roles and entitlements compared with plain-Python restatements of their rules."""

import pytest
from pyspark.sql import functions as F

from semcat.operators import access, discovery
from semcat.plans import access_jobs as aj
from tests import brute


def test_contained_tokens_is_exact(spark):
    # made-up documents and tokens, including tokens shorter than the gram size
    docs = spark.createDataFrame([("a", "abcdef revenue"), ("b", "xyz rev"), ("c", None)], "doc_id string, text string")
    toks = spark.createDataFrame([("rev",), ("revenue",), ("ab",), ("zz",), ("f r",), ("x",)], "token string")
    want = {("rev", "a"), ("rev", "b"), ("revenue", "a"), ("ab", "a"), ("f r", "a"), ("x", "b")}
    assert {(r.token, r.doc_id) for r in discovery.contained_tokens(toks, docs).collect()} == want
    assert {(r.token, r.doc_id) for r in discovery.contained_tokens_by_grams(toks, docs).collect()} == want
    assert {(r.token, r.doc_id) for r in discovery.contained_tokens(toks, docs, max_broadcast_tokens=2).collect()} \
        == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_effective_roles_match_breadth_first_search(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    expected = brute.user_roles(brute.read(folder, "privilege_grants"))
    got = {}
    for r in aj.effective_roles(spark, folder).collect():
        got.setdefault(r.user_name, {})[r.role_name] = r.depth
    assert got == expected


def test_role_closure_on_made_up_chain(spark):
    # made-up grants: U1 -> R1 -> R2 -> R3, a revoked link R3 -> R4, and PUBLIC inheriting P1
    rows = [
        ("USAGE", "ROLE", "R1", "USER", "U1", "admin", None),
        ("USAGE", "ROLE", "R2", "ROLE", "R1", "admin", None),
        ("USAGE", "ROLE", "R3", "ROLE", "R2", "admin", None),
        ("USAGE", "ROLE", "R4", "ROLE", "R3", "admin", "2026-01-01 00:00:00"),
        ("USAGE", "ROLE", "P1", "ROLE", "PUBLIC", "admin", None),
        ("USAGE", "ROLE", "R1", "USER", "U1", "admin", None),
    ]
    grants = spark.createDataFrame(rows, "privilege string, granted_on string, name string, grantee_type string, "
                                         "grantee_name string, granted_by string, deleted_on string") \
        .withColumn("deleted_on", F.col("deleted_on").cast("timestamp_ntz"))
    got = {(r.role_name, r.depth) for r in access.user_roles(grants).collect()}
    assert got == {("PUBLIC", 0), ("P1", 1), ("R1", 1), ("R2", 2), ("R3", 3)}


def test_long_role_chains_take_few_steps(spark, monkeypatch):
    # made-up chain of 300 roles with a short cut from R0 to R200 and a loop back to R0
    links = [(f"R{i}", f"R{i + 1}") for i in range(299)] + [("R0", "R200"), ("R299", "R0")]
    grants = spark.createDataFrame([("USAGE", "ROLE", b, "ROLE", a, "admin", None) for a, b in links],
                                   "privilege string, granted_on string, name string, grantee_type string, "
                                   "grantee_name string, granted_by string, deleted_on timestamp_ntz")
    levels = []
    expand = access.expand_to_fixpoint

    def counted(seed, step, purpose):
        return expand(seed, lambda frontier, known, level: levels.append(level) or step(frontier, known, level), purpose)

    monkeypatch.setattr(access, "expand_to_fixpoint", counted)
    got = {(r.role, r.ancestor): r.distance for r in access.role_closure(grants).collect()}
    onward = {}
    for a, b in links:
        onward.setdefault(a, []).append(b)
    for start in ("R0", "R1", "R150", "R299"):
        want, queue = {start: 0}, [start]
        for role in queue:
            for b in onward.get(role, []):
                if b not in want:
                    want[b] = want[role] + 1
                    queue.append(b)
        assert {b: d for (a, b), d in got.items() if a == start} == want
    assert len(levels) <= 10


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_check_entitlements_matches_rules(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    grants = brute.read(folder, "privilege_grants")
    q = brute.read(folder, "questions")
    reg = brute.read(folder, "view_registry")
    req = brute.read(folder, "access_requests")
    pairs = {(u.upper(), v.upper()) for u, v in zip(q["user_name"], q["view_fqn"]) if brute.val(v) is not None}
    roles = brute.user_roles(grants, {u for u, _ in pairs}, upper=True)
    live = grants[grants["deleted_on"].isna() & (grants["granted_on"] == "VIEW")
                  & grants["privilege"].isin(["SELECT", "OWNERSHIP", "REFERENCES", "USAGE"])]
    on_view = {}
    for _, g in live.iterrows():
        on_view.setdefault(g["name"].upper(), set()).add(g["grantee_name"])
    registered = {brute.fqn(r) for _, r in reg.iterrows()}
    pending = {(r["requestor_user"].upper(), brute.fqn(r)) for _, r in req.iterrows() if r["status"] == "PENDING"}
    got = {(r.user_name, r.view_fqn): (r.status, list(r.granted_roles), r.role_count)
           for r in aj.check_entitlements(spark, folder).collect()}
    assert set(got) == pairs
    for (u, v), (status, granted, count) in got.items():
        parts = v.split(".")
        ok = len(parts) == 3 and all(parts) and v in registered
        held = sorted(set(roles[u]) & on_view.get(v, set()))
        want = ("ERROR" if not ok else "ENTITLED" if held else
                "REQUEST_PENDING" if (u, v) in pending else "NOT_ENTITLED")
        assert status == want, (u, v)
        assert granted == (held if ok else [])
        assert count == len(roles[u])
