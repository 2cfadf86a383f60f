"""Plain-Python restatements of job rules, for comparing on small tables."""

from __future__ import annotations

import math
import re

import pandas as pd


def read(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def val(x):
    if x is None:
        return None
    if isinstance(x, float) and math.isnan(x):
        return None
    if x is pd.NaT:
        return None
    return x


def fqn(row) -> str:
    return f"{row['view_catalog']}.{row['view_schema']}.{row['view_name']}".upper()


def question_tokens(text):
    if val(text) is None:
        return []
    t = text.lower().replace(",", " ").replace("?", " ")
    return [w for w in t.split() if len(w) > 2]


def discover(questions: pd.DataFrame, docs: dict[str, str], k: int = 5):
    """{question_id: [(view, score, matched_tokens)]} by the token-count rule."""
    out = {}
    for _, q in questions.iterrows():
        toks = question_tokens(q["intent_text"])
        scored = []
        for view, doc in docs.items():
            hits = [t for t in toks if t in doc]
            if hits:
                scored.append((view, len(hits), hits[:6]))
        scored.sort(key=lambda x: (-x[1], x[0]))
        if scored:
            out[int(q["question_id"])] = scored[:k]
    return out


def user_roles(grants: pd.DataFrame, users=None, upper=False):
    """{user: {role: depth}} by breadth-first search over live role grants."""
    g = grants[grants["deleted_on"].isna()]
    roles = g[g["granted_on"] == "ROLE"]
    to_user = roles[roles["grantee_type"] == "USER"]
    to_role = roles[roles["grantee_type"] == "ROLE"]
    parents = {}
    for _, r in to_role.iterrows():
        if r["grantee_name"] != r["name"]:
            parents.setdefault(r["grantee_name"], set()).add(r["name"])
    direct = {}
    for _, r in to_user.iterrows():
        u = r["grantee_name"].upper() if upper else r["grantee_name"]
        direct.setdefault(u, set()).add(r["name"])
    if users is None:
        users = set(direct)
    out = {}
    for u in users:
        depth = {"PUBLIC": 0}
        frontier = [("PUBLIC", 0)] + [(r, 1) for r in sorted(direct.get(u, ()))]
        queue = sorted(frontier, key=lambda x: x[1])
        best = {}
        for r, d in queue:
            best[r] = min(best.get(r, d), d)
        changed = True
        while changed:
            changed = False
            for r, d in list(best.items()):
                for p in parents.get(r, ()):
                    if p not in best or best[p] > d + 1:
                        best[p] = d + 1
                        changed = True
        out[u] = best
        del depth
    return out


WORD = re.compile(r"\w+")
