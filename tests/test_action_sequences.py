"""Time-ordered action jobs compared with a sequential, one-action-at-a-time simulation."""

import json

import pytest
from pyspark.sql import functions as F

from semcat.plans import access_jobs as aj
from semcat.plans import model_jobs as mj
from tests import brute


def _actions(folder, kind):
    a = brute.read(folder, "catalog_actions")
    a = a[a["action_type"] == kind].drop_duplicates("action_id").sort_values(["acted_at", "action_id"])
    out = []
    for _, r in a.iterrows():
        try:
            p = json.loads(r["payload"])
            p = p if isinstance(p, dict) else None
        except (TypeError, ValueError):
            p = None
        out.append((r, p))
    return out


def _three_parts(v):
    parts = (v or "").split(".")
    return v is not None and len(parts) == 3 and all(parts)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_request_access_sequence(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    req = brute.read(folder, "access_requests")
    dom = brute.read(folder, "view_domains")
    stewards = {}
    for _, d in dom.iterrows():
        s = brute.val(d["steward_user"])
        if s is not None:
            f = brute.fqn(d)
            stewards[f] = max(stewards.get(f, s), s)
    pending = {}
    for _, r in req.iterrows():
        if r["status"] == "PENDING":
            k = (r["requestor_user"].upper(), brute.fqn(r))
            pending[k] = min(pending.get(k, r["request_id"]), r["request_id"])
    next_id = int(req["request_id"].max())
    expected = {}
    for r, p in _actions(folder, "REQUEST_ACCESS"):
        v = brute.val(r["view_fqn"])
        if not _three_parts(v):
            expected[r["action_id"]] = ("ERROR", None, None)
            continue
        k = (r["actor"].upper(), v.upper())
        if k in pending:
            expected[r["action_id"]] = ("ALREADY_PENDING", pending[k], stewards.get(v.upper()))
        else:
            next_id += 1
            pending[k] = next_id
            expected[r["action_id"]] = ("CREATED", next_id, stewards.get(v.upper()))
    got = {r.action_id: (r.outcome, r.request_id, r.steward_user) for r in aj.request_access(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approve_and_deny_sequences(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    req = brute.read(folder, "access_requests")
    grants = brute.read(folder, "privilege_grants")
    known = set(grants.loc[grants["granted_on"] == "ROLE", "name"]) | \
        set(grants.loc[grants["grantee_type"] == "ROLE", "grantee_name"])
    for kind, job in (("APPROVE", aj.approve_access), ("DENY", aj.deny_access)):
        status = dict(zip(req["request_id"], req["status"]))
        expected = {}
        for r, p in _actions(folder, kind):
            rid = brute.val(r["request_id"])
            if rid is None or status.get(rid) != "PENDING":
                expected[r["action_id"]] = "ERROR"
            elif kind == "DENY":
                status[rid] = "DENIED"
                expected[r["action_id"]] = "DENIED"
            else:
                role = (p or {}).get("grant_to_role")
                if role and role in known:
                    status[rid] = "APPROVED"
                    expected[r["action_id"]] = "APPROVED"
                else:
                    expected[r["action_id"]] = "GRANT_FAILED"
        got = {r.action_id: r.outcome for r in job(spark, folder).collect()}
        assert got == expected, kind


def _process_one_by_one(requests, roles, actions):
    """Outcomes of (action_id, kind, user, view, request_id, role) in time order; ids follow the place in the log."""
    state = {i: (user, view, status) for i, user, view, status in requests}
    top = max(state, default=0)
    out = {}
    for place, (action, kind, user, view, request, role) in enumerate(actions, 1):
        if kind == "REQUEST_ACCESS":
            if not _three_parts(view):
                out[action] = ("ERROR", None)
                continue
            pair = (user.upper(), view.upper(), "PENDING")
            held = [i for i, s in state.items() if s == pair]
            if not held:
                state[top + place] = pair
            out[action] = ("ALREADY_PENDING", min(held)) if held else ("CREATED", top + place)
        elif state.get(request, "---")[2] != "PENDING":
            out[action] = ("ERROR", request)
        elif kind == "APPROVE" and role not in roles:
            out[action] = ("GRANT_FAILED", request)
        else:
            out[action] = ("APPROVED" if kind == "APPROVE" else "DENIED", request)
            state[request] = (*state[request][:2], out[action][0])
    return out, {i: s[2] for i, s in state.items()}


def _check_all_access_actions(spark, folder, target):
    requests = brute.read(folder, "access_requests")
    grants = brute.read(folder, "privilege_grants")
    roles = set(grants.loc[grants["granted_on"] == "ROLE", "name"]) | \
        set(grants.loc[grants["grantee_type"] == "ROLE", "grantee_name"])
    log = [(r, p) for kind in ("REQUEST_ACCESS", "APPROVE", "DENY") for r, p in _actions(folder, kind)]
    log.sort(key=lambda x: (x[0]["acted_at"], x[0]["action_id"]))
    expected, states = _process_one_by_one(
        [(r["request_id"], r["requestor_user"].upper(), brute.fqn(r), r["status"]) for _, r in requests.iterrows()],
        roles - {""},
        [(r["action_id"], r["action_type"], r["actor"], brute.val(r["view_fqn"]), brute.val(r["request_id"]),
          (p or {}).get("grant_to_role")) for r, p in log])
    got = {r.action_id: (r.outcome, r.request_id) for r in aj.process_access_actions(spark, folder, target).collect()}
    assert got == expected
    written = spark.read.parquet(f"{target}/access_requests").select("request_id", "status").collect()
    assert {r.request_id: r.status for r in written} == states
    return got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_access_actions_in_time_order(spark, data_root, scale, tmp_path):
    _check_all_access_actions(spark, f"{data_root}/{scale}", str(tmp_path / "access"))


def test_asking_again_after_a_denial_and_reviewing_too_early(spark, data_root, tmp_path):
    """Made-up actions of one user on one view."""
    source, folder = f"{data_root}/sf0.001", str(tmp_path)
    for name in ("privilege_grants", "access_requests", "catalog_actions"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "access_requests":
            table = table.limit(1).withColumns({
                "request_id": F.lit(10).cast("long"), "requestor_user": F.lit("ANN"), "view_catalog": F.lit("A"),
                "view_schema": F.lit("B"), "view_name": F.lit("C"), "status": F.lit("PENDING")})
        if name == "catalog_actions":
            rows = [(1, "DENY", 12), (2, "REQUEST_ACCESS", None), (3, "DENY", 10), (4, "REQUEST_ACCESS", None),
                    (5, "DENY", 14), (6, "REQUEST_ACCESS", None), (7, "REQUEST_ACCESS", None), (8, "DENY", 18)]
            rows = spark.createDataFrame(rows, "n long, kind string, request long")
            table = table.limit(1).crossJoin(rows).withColumns({
                "action_id": F.col("n"), "acted_at": F.expr("timestamp_ntz'2026-01-01' + make_dt_interval(int(n))"),
                "actor": F.lit("ann"), "action_type": F.col("kind"), "view_fqn": F.lit("a.b.c"),
                "request_id": F.col("request"), "payload": F.lit("{}")}).select(*table.columns)
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    got = _check_all_access_actions(spark, folder, str(tmp_path / "access"))
    assert [got[i][0] for i in range(1, 9)] == [
        "ERROR", "ALREADY_PENDING", "DENIED", "CREATED", "DENIED", "CREATED", "ALREADY_PENDING", "ERROR"]


def _versions(folder):
    reg = brute.read(folder, "view_registry")
    state = {}
    for _, r in reg.iterrows():
        state.setdefault(brute.fqn(r), {})[int(r["version_id"])] = r["status"]
    return state


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_column_edits_sequence(spark, data_root, scale, tmp_path):
    folder = f"{data_root}/{scale}"
    cols = brute.read(folder, "view_columns")
    rows = []
    for _, r in cols.iterrows():
        rows.append({"key": (brute.fqn(r), int(r["version_id"]), r["source_table"], r["column_name"]),
                     "match": (brute.fqn(r), r["source_table"].upper(), r["column_name"].lower()),
                     "hd": brute.val(r["human_description"]), "role": r["semantic_role"], "changed": False,
                     "by": brute.val(r["last_edited_by"])})
    for r, p in _actions(folder, "EDIT_COLUMN"):
        if p is None:
            continue
        m = ((brute.val(r["view_fqn"]) or "").upper(), (p.get("source_table") or "").upper(),
             (p.get("column_name") or "").lower())
        for row in rows:
            if row["match"] != m:
                continue
            hd = p.get("human_description") if p.get("human_description") is not None else row["hd"]
            role = p.get("semantic_role") if p.get("semantic_role") is not None else row["role"]
            if (hd or "") != (row["hd"] or "") or role != row["role"]:
                row.update(hd=hd, role=role, changed=True, by=r["actor"])
    expected = {row["key"]: (row["hd"], row["role"], row["changed"], row["by"]) for row in rows}
    got = {}
    for r in mj.apply_column_edits(spark, folder, str(tmp_path / "cols")).collect():
        got[(f"{r.view_catalog}.{r.view_schema}.{r.view_name}", r.version_id, r.source_table, r.column_name)] = \
            (r.human_description, r.semantic_role, r.changed, r.last_edited_by)
    assert got == expected
