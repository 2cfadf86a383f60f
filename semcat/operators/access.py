"""Entitlements and access requests.

Roles: a user holds PUBLIC, every role granted to them, and every role those
roles inherit (a ROLE granted to a ROLE). The inheritance closure is computed
on the role graph alone - which is small next to the user population - and
then joined to users once, so the iterative part never touches user rows.

Access requests change state through actions processed in time order
(acted_at, then action_id). Each kind of action is a small state machine per
request, expressed with ordered windows over that request's actions instead of
a driver loop. These jobs compute decisions and audit tables; enforcement
belongs to the storage layer.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from semcat.functions import rules
from semcat.functions.clock import ntz
from semcat.functions.names import VIEW_PARTS, is_three_part, view_fqn
from semcat.functions.text import blank_to_null, mask_text
from semcat.operators.sequence import dense_sequence
from semcat.session import broadcast_if_small, cut_lineage, expand_to_fixpoint

PUBLIC = "PUBLIC"


# ------------------------------------------------------------------ roles

def live_grants(grants: DataFrame) -> DataFrame:
    """Grants not revoked, exact repeats once."""
    return grants.filter(F.col("deleted_on").isNull()).distinct()


def role_closure(grants: DataFrame) -> DataFrame:
    """(role, ancestor, distance): every role a role inherits, itself at distance 0.

    Each step doubles the distance covered: the shortest way to a role more than
    h links away passes a role exactly h links away, from where the rest is
    known already. A chain of 1,000 roles takes ten steps.
    """
    edges = (live_grants(grants)
             .filter((F.col("granted_on") == "ROLE") & (F.col("grantee_type") == "ROLE"))
             .select(F.col("grantee_name").alias("role"), F.col("name").alias("ancestor")).distinct()
             .filter(F.col("role") != F.col("ancestor")))
    edges = cut_lineage(edges, "role-edges")

    def double(frontier, known, level):
        half = 2 ** (level - 2)
        far = frontier.filter(F.col("distance") == half).select("role", F.col("ancestor").alias("via"))
        onward = known.select(F.col("role").alias("via"), "ancestor", (F.col("distance") + half).alias("distance"))
        return (far.join(onward, "via").filter(F.col("role") != F.col("ancestor"))
                .groupBy("role", "ancestor").agg(F.min("distance").alias("distance"))
                .join(known.select("role", "ancestor"), ["role", "ancestor"], "left_anti"))

    reached = expand_to_fixpoint(edges.withColumn("distance", F.lit(1)), double, "role-closure")
    public = grants.sparkSession.createDataFrame([(PUBLIC,)], "role string")
    roles = (live_grants(grants).filter(F.col("granted_on") == "ROLE").select(F.col("name").alias("role"))
             .unionByName(edges.select("role")).unionByName(public).distinct())
    selves = roles.select("role", F.col("role").alias("ancestor"), F.lit(0).alias("distance"))
    return selves.unionByName(reached.select("role", "ancestor", "distance"))


def direct_user_roles(grants: DataFrame, upper_users: bool = False) -> DataFrame:
    """(user_name, role) for live ROLE grants to USERs."""
    user = F.upper("grantee_name") if upper_users else F.col("grantee_name")
    return (live_grants(grants).filter((F.col("granted_on") == "ROLE") & (F.col("grantee_type") == "USER"))
            .select(user.alias("user_name"), F.col("name").alias("role")).distinct())


def user_roles(grants: DataFrame, users: DataFrame | None = None, upper_users: bool = False) -> DataFrame:
    """(user_name, role_name, depth): least inheritance depth of every role a user can use.

    ``users`` optionally restricts (and extends) the user set: listed users
    without any grant still hold PUBLIC and what PUBLIC inherits.
    """
    direct = direct_user_roles(grants, upper_users)
    if users is None:
        users = direct.select("user_name").distinct()
    else:
        direct = direct.join(users, "user_name", "left_semi")
    seeds = (direct.withColumn("depth", F.lit(1))
             .unionByName(users.select("user_name", F.lit(PUBLIC).alias("role"), F.lit(0).alias("depth"))))
    # every user seeds PUBLIC, so the role key is hot: the small closure is broadcast when its size allows
    closure = broadcast_if_small(role_closure(grants))
    reached = seeds.join(closure, "role").select(
        "user_name", F.col("ancestor").alias("role_name"), (F.col("depth") + F.col("distance")).alias("depth"))
    return reached.groupBy("user_name", "role_name").agg(F.min("depth").cast("int").alias("depth"))


def view_grants(grants: DataFrame, privileges: Sequence[str] = rules.ENTITLING_PRIVILEGES) -> DataFrame:
    """(role, view_fqn) for live entitling privileges on views."""
    return (live_grants(grants)
            .filter((F.col("granted_on") == "VIEW") & F.col("privilege").isin(*privileges))
            .select(F.col("grantee_name").alias("role"), F.upper("name").alias("view_fqn")).distinct())


def current_entitlements(grants: DataFrame) -> DataFrame:
    """Who can read each view and through which roles."""
    roles = user_roles(grants)
    vg = view_grants(grants)
    joined = roles.join(vg.withColumnRenamed("role", "role_name"), "role_name")
    return joined.groupBy("view_fqn", "user_name").agg(F.array_sort(F.collect_set("role_name")).alias("via_roles"))


# ------------------------------------------------------------ entitlement

def check_entitlements(pairs: DataFrame, registry: DataFrame, grants: DataFrame,
                       requests: DataFrame) -> DataFrame:
    """Status per (user_name, view_fqn) pair, both upper-cased by the caller.

    ERROR for a malformed or unregistered view; else ENTITLED when one of the
    user's roles holds an entitling privilege on it; else REQUEST_PENDING when
    a PENDING request exists; else NOT_ENTITLED.
    """
    users = pairs.select("user_name").distinct()
    roles = user_roles(grants, users, upper_users=True)
    role_count = roles.groupBy("user_name").agg(F.count(F.lit(1)).cast("int").alias("role_count"))
    registered = registry.select(view_fqn().alias("view_fqn")).distinct().withColumn("_registered", F.lit(True))
    vg = view_grants(grants)
    entitled = (pairs.join(roles, "user_name")
                .join(vg.withColumnRenamed("role", "role_name"), ["role_name", "view_fqn"])
                .groupBy("user_name", "view_fqn")
                .agg(F.array_sort(F.collect_set("role_name")).alias("_granted")))
    pending = (requests.filter(F.col("status") == "PENDING")
               .select(F.upper("requestor_user").alias("user_name"), view_fqn().alias("view_fqn"))
               .distinct().withColumn("_pending", F.lit(True)))
    out = (pairs.join(registered, "view_fqn", "left").join(entitled, ["user_name", "view_fqn"], "left")
           .join(pending, ["user_name", "view_fqn"], "left").join(role_count, "user_name", "left"))
    valid = is_three_part(F.col("view_fqn")) & F.col("_registered").isNotNull()
    status = (F.when(~valid, "ERROR").when(F.col("_granted").isNotNull(), "ENTITLED")
              .when(F.col("_pending").isNotNull(), "REQUEST_PENDING").otherwise("NOT_ENTITLED"))
    return out.select(
        "user_name", "view_fqn", status.alias("status"),
        F.when(valid, F.coalesce(F.col("_granted"), F.array().cast("array<string>")))
        .otherwise(F.array().cast("array<string>")).alias("granted_roles"),
        F.coalesce(F.col("role_count"), F.lit(1)).alias("role_count"))


def explorer_pairs(questions: DataFrame) -> DataFrame:
    """Distinct (upper user, upper view) pairs the explorer was asked about."""
    return (questions.filter(F.col("view_fqn").isNotNull())
            .select(F.upper("user_name").alias("user_name"), F.upper("view_fqn").alias("view_fqn")).distinct())


def view_access_summary(entitlements: DataFrame) -> DataFrame:
    """Per view: users entitled, waiting, not entitled and in error."""
    s = F.col("status")
    return entitlements.groupBy("view_fqn").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(s == "ENTITLED").alias("entitled"), F.count_if(s == "REQUEST_PENDING").alias("pending"),
        F.count_if(s == "NOT_ENTITLED").alias("not_entitled"), F.count_if(s == "ERROR").alias("error"))


# -------------------------------------------------------- request actions

def _max_id(df: DataFrame, col: str) -> int:
    """Greatest id in a table (one scalar), 0 when empty."""
    return df.agg(F.max(col)).first()[0] or 0


def request_access(requests: DataFrame, actions: DataFrame, domains: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Process REQUEST_ACCESS actions; returns (outcomes, new PENDING request rows).

    ``actions``: action_id, acted_at, actor, view_fqn, justification,
    sensitivity_level (one row per action). Per (user, view) in time order: an
    existing or earlier-created PENDING request gives ALREADY_PENDING with the
    smallest such id; otherwise the first action creates a request.
    """
    a = actions.select("action_id", "acted_at", F.upper("actor").alias("user_name"),
                       F.upper("view_fqn").alias("view_fqn"), "justification", "sensitivity_level",
                       is_three_part(F.col("view_fqn")).alias("_valid"))
    open_ = (requests.filter(F.col("status") == "PENDING")
             .groupBy(F.upper("requestor_user").alias("user_name"), view_fqn().alias("view_fqn"))
             .agg(F.min("request_id").alias("_open_id")))
    valid = a.filter("_valid").join(open_, ["user_name", "view_fqn"], "left")
    # the first action per (user, view) by a min aggregate, which pre-aggregates a hot pair map-side
    firsts = valid.groupBy("user_name", "view_fqn").agg(F.min(F.struct("acted_at", "action_id")).alias("_first"))
    valid = valid.join(firsts, ["user_name", "view_fqn"]).withColumn(
        "_rank", F.when(F.col("action_id") == F.col("_first.action_id"), 1).otherwise(2)).drop("_first")
    creates = valid.filter(F.col("_open_id").isNull() & (F.col("_rank") == 1))
    numbered = dense_sequence(creates.select("action_id", "acted_at", "user_name", "view_fqn"),
                              ["acted_at", "action_id"], "_new_id", _max_id(requests, "request_id"))
    new_ids = numbered.select("user_name", "view_fqn", "_new_id")
    stewards = domains.groupBy(view_fqn().alias("view_fqn")).agg(F.max("steward_user").alias("steward_user"))
    resolved = valid.join(new_ids, ["user_name", "view_fqn"], "left").join(stewards, "view_fqn", "left")
    created = F.col("_open_id").isNull() & (F.col("_rank") == 1)
    ok = resolved.select(
        "action_id",
        F.when(created, "CREATED").otherwise("ALREADY_PENDING").alias("outcome"),
        F.coalesce(F.col("_open_id"), F.col("_new_id")).alias("request_id"),
        "steward_user")
    errors = a.filter(~F.col("_valid")).select(
        "action_id", F.lit("ERROR").alias("outcome"), F.lit(None).cast("bigint").alias("request_id"),
        F.lit(None).cast("string").alias("steward_user"))
    outcomes = ok.unionByName(errors)
    return outcomes, _pending_rows(resolved.filter(created).withColumnRenamed("_new_id", "request_id"))


def _pending_rows(created: DataFrame) -> DataFrame:
    """Request-table rows of newly created requests."""
    parts = F.split(F.col("view_fqn"), r"\.", -1)
    return created.select(
        "request_id", F.col("user_name").alias("requestor_user"),
        F.element_at(parts, 1).alias("view_catalog"), F.element_at(parts, 2).alias("view_schema"),
        F.element_at(parts, 3).alias("view_name"), "justification",
        F.coalesce(blank_to_null(F.col("sensitivity_level")), F.lit("MEDIUM")).alias("sensitivity_level"),
        F.lit("PENDING").alias("status"), F.col("acted_at").alias("requested_at"),
        F.lit(None).cast("string").alias("reviewed_by"), F.lit(None).cast("timestamp_ntz").alias("reviewed_at"),
        F.lit(None).cast("string").alias("reviewer_notes"), F.lit(False).alias("grant_executed"),
        F.lit(None).cast("string").alias("granted_role"))


def known_roles(grants: DataFrame) -> DataFrame:
    """Role names that exist: named by a ROLE grant or holding a grant as a ROLE."""
    named = grants.filter(F.col("granted_on") == "ROLE").select(F.col("name").alias("role"))
    holders = grants.filter(F.col("grantee_type") == "ROLE").select(F.col("grantee_name").alias("role"))
    return named.unionByName(holders).distinct()


def _reviews(approvals: DataFrame | None, denials: DataFrame | None, grants: DataFrame) -> DataFrame:
    """All review actions, and whether each could decide a request (an approval needs a known role)."""
    frames = []
    roles = known_roles(grants).withColumn("_role_ok", F.lit(True))
    if approvals is not None:
        ap = approvals.select("action_id", "acted_at", "actor", "request_id", "reviewer_notes",
                              F.col("grant_to_role").alias("role"), F.lit("APPROVE").alias("kind"))
        ap = ap.join(roles, "role", "left").withColumn(
            "_effective", F.coalesce(F.col("_role_ok"), F.lit(False)) & (F.length("role") > 0)).drop("_role_ok")
        frames.append(ap)
    if denials is not None:
        frames.append(denials.select("action_id", "acted_at", "actor", "request_id", "reviewer_notes",
                                     F.lit(None).cast("string").alias("role"), F.lit("DENY").alias("kind"),
                                     F.lit(True).alias("_effective")))
    events = frames[0]
    for f in frames[1:]:
        events = events.unionByName(f)
    return events


def _review_events(requests: DataFrame, events: DataFrame, opened: DataFrame | None = None) -> DataFrame:
    """Reviews with their request's state and their outcome.

    ``opened`` (request_id, opened) tells when requests of the same batch came
    to be, as (acted_at, action_id); earlier reviews of them are errors.
    """
    state = requests.select("request_id", F.col("status").alias("_status"), view_fqn().alias("view_fqn"))
    events = events.join(state, "request_id", "left")
    # the first effective review of each request decides it; a min aggregate finds it without a per-request sort
    order = F.struct("acted_at", "action_id")
    exists = F.lit(True)
    if opened is not None:
        events = events.join(opened, "request_id", "left")
        exists = F.col("opened").isNull() | (order > F.col("opened"))
    events = events.withColumn("_exists", exists).withColumn("_effective", F.col("_effective") & F.col("_exists"))
    decisive = events.groupBy("request_id").agg(F.min(F.when(F.col("_effective"), order)).alias("_decisive"))
    events = events.join(decisive, "request_id", "left")
    not_after = F.col("_decisive").isNull() | (order <= F.col("_decisive"))
    usable = (F.col("_status") == "PENDING") & F.col("_exists") & not_after
    outcome = (F.when(~F.coalesce(usable, F.lit(False)), "ERROR")
               .when(F.col("kind") == "DENY", "DENIED")
               .when(F.col("_effective"), "APPROVED")
               .otherwise("GRANT_FAILED"))
    return events.withColumn("outcome", outcome)


def apply_reviews(requests: DataFrame, grants: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New access_requests and privilege_grants tables after review events."""
    decided = events.filter(F.col("outcome").isin("APPROVED", "DENIED")).select(
        "request_id", F.col("outcome").alias("_new_status"), F.col("actor").alias("_by"),
        F.col("acted_at").alias("_at"), F.col("reviewer_notes").alias("_notes"), F.col("role").alias("_role"))
    failed = events.filter(F.col("outcome") == "GRANT_FAILED").groupBy("request_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("acted_at", "action_id", "role"))),
                                 lambda s: F.concat(F.lit("GRANT_FAILED: unknown role "),
                                                    F.coalesce(s["role"], F.lit("<none>")))),
                     "; ").alias("_fail_notes"))
    r = requests.join(decided, "request_id", "left").join(failed, "request_id", "left")
    approved = F.col("_new_status") == "APPROVED"
    has_decision = F.col("_new_status").isNotNull()
    notes = F.when(has_decision, F.col("_notes")).otherwise(F.col("reviewer_notes"))
    # a decision replaces the notes; reasons of failed grants are kept only while the request waits
    notes = F.when(F.col("_fail_notes").isNotNull() & ~has_decision,
                   F.concat_ws("; ", notes, F.col("_fail_notes"))).otherwise(notes)
    new_requests = r.select(
        "request_id", "requestor_user", *VIEW_PARTS, "justification", "sensitivity_level",
        F.coalesce(F.col("_new_status"), F.col("status")).alias("status"), "requested_at",
        F.when(has_decision, F.col("_by")).otherwise(F.col("reviewed_by")).alias("reviewed_by"),
        F.when(has_decision, F.col("_at")).otherwise(F.col("reviewed_at")).alias("reviewed_at"),
        notes.alias("reviewer_notes"),
        F.when(approved, F.lit(True)).otherwise(F.col("grant_executed")).alias("grant_executed"),
        F.when(approved, F.col("_role")).otherwise(F.col("granted_role")).alias("granted_role"))
    new_grants = events.filter(F.col("outcome") == "APPROVED").select(
        F.lit("SELECT").alias("privilege"), F.lit("VIEW").alias("granted_on"), F.col("view_fqn").alias("name"),
        F.lit("ROLE").alias("grantee_type"), F.col("role").alias("grantee_name"), F.col("actor").alias("granted_by"),
        F.col("acted_at").alias("created_on"), F.lit(None).cast("timestamp_ntz").alias("deleted_on"))
    return new_requests, grants.unionByName(new_grants)


def approve_access(requests: DataFrame, grants: DataFrame, approvals: DataFrame):
    """(outcomes, new requests, new grants) for APPROVE actions."""
    events = _review_events(requests, _reviews(approvals, None, grants))
    outcomes = events.select("action_id", "request_id", "outcome",
                             F.when(F.col("outcome") == "APPROVED", F.col("role")).alias("granted_role"))
    new_requests, new_grants = apply_reviews(requests, grants, events)
    return outcomes, new_requests, new_grants


def deny_access(requests: DataFrame, grants: DataFrame, denials: DataFrame):
    """(outcomes, new requests) for DENY actions."""
    events = _review_events(requests, _reviews(None, denials, grants))
    new_requests, _ = apply_reviews(requests, grants, events)
    return events.select("action_id", "request_id", "outcome"), new_requests


def _answer_asks(pair: pd.DataFrame) -> pd.DataFrame:
    """Outcomes of one user's asks for one view, in time order.

    Rows at place 0 are requests that were open before; ``closed`` is
    the place in the log where a review closes the row's request, if any does.
    """
    pair = pair.assign(closed=pair["closed"].astype("float64").fillna(np.inf))
    old = pair["place"] == 0
    held = sorted(zip(pair.loc[old, "request_id"], pair.loc[old, "closed"]), reverse=True)
    out = []
    asks = pair[~old].sort_values("place")
    for action, request, place, closes in asks[["action_id", "request_id", "place", "closed"]].itertuples(index=False):
        while held and held[-1][1] < place:
            held.pop()
        if held:
            out.append((action, "ALREADY_PENDING", held[-1][0]))
        else:
            held.append((request, closes))
            out.append((action, "CREATED", request))
    return pd.DataFrame(out, columns=["action_id", "outcome", "request_id"])


def process_actions(requests: DataFrame, grants: DataFrame, asks: DataFrame, approvals: DataFrame,
                    denials: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(outcomes, new requests, new grants) after all access actions, each seeing the effect of earlier ones.

    A user whose request was decided can ask again, and a review fails when
    its request does not exist yet. A new request's id is the greatest old id
    plus its action's place in the log, so no id depends on another's outcome
    and each user and view can be worked through on its own.
    """
    reviews = _reviews(approvals, denials, grants)
    log = asks.select("action_id", "acted_at").unionByName(reviews.select("action_id", "acted_at"))
    places = dense_sequence(log, ["acted_at", "action_id"], "place").select("action_id", "place")
    a = asks.join(places, "action_id").select(
        "action_id", "acted_at", "place", F.upper("actor").alias("user_name"), F.upper("view_fqn").alias("view_fqn"),
        "justification", "sensitivity_level", F.coalesce(is_three_part(F.col("view_fqn")), F.lit(False)).alias("_valid"),
        (F.col("place") + _max_id(requests, "request_id")).alias("request_id"))
    columns = ["user_name", "view_fqn", "request_id", "action_id", "place"]
    open_before = requests.filter(F.col("status") == "PENDING").select(
        F.upper("requestor_user").alias("user_name"), view_fqn().alias("view_fqn"), "request_id",
        F.lit(None).cast("bigint").alias("action_id"), F.lit(0).cast("bigint").alias("place"))
    closing = reviews.filter("_effective").join(places, "action_id").select(
        F.col("request_id").alias("_reviewed"), F.col("place").alias("_at"))
    candidates = open_before.unionByName(a.filter("_valid").select(*columns))
    candidates = (candidates.join(closing, (F.col("request_id") == F.col("_reviewed")) & (F.col("_at") > F.col("place")), "left")
                  .groupBy(*columns).agg(F.min("_at").alias("closed")))
    answered = cut_lineage(candidates.groupBy("user_name", "view_fqn").applyInPandas(
        _answer_asks, "action_id bigint, outcome string, request_id bigint"), "access-asks")
    created = a.join(answered.filter(F.col("outcome") == "CREATED").select("action_id"), "action_id")
    opened = created.select("request_id", F.struct("acted_at", "action_id").alias("opened"))
    all_requests = requests.unionByName(_pending_rows(created))
    events = _review_events(all_requests, reviews, opened)
    new_requests, new_grants = apply_reviews(all_requests, grants, events)
    no_role = F.lit(None).cast("string").alias("granted_role")
    kind = F.lit("REQUEST_ACCESS").alias("action_type")
    outcomes = answered.select("action_id", kind, "request_id", "outcome", no_role).unionByName(
        a.filter(~F.col("_valid")).select("action_id", kind, F.lit(None).cast("bigint").alias("request_id"),
                                          F.lit("ERROR").alias("outcome"), no_role)).unionByName(
        events.select("action_id", F.col("kind").alias("action_type"), "request_id", "outcome",
                      F.when(F.col("outcome") == "APPROVED", F.col("role")).alias("granted_role")))
    return outcomes, new_requests, new_grants


# ------------------------------------------------------------ reporting

def review_queue(requests: DataFrame, limit: int = 50) -> DataFrame:
    """The newest ``limit`` PENDING requests, filtered before the limit."""
    order = [F.col("requested_at").desc(), F.col("request_id").desc()]
    top = requests.filter(F.col("status") == "PENDING").orderBy(*order).limit(limit)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("rank", "request_id", "requestor_user", view_fqn().alias("view_fqn"), "sensitivity_level",
                    "justification", "requested_at").orderBy("rank"))


def expire_requests(requests: DataFrame, as_of: dt.datetime, hours: int = 48) -> tuple[DataFrame, DataFrame]:
    """(expired rows, new table): PENDING requests older than ``hours`` become EXPIRED."""
    cutoff = ntz(as_of - dt.timedelta(hours=hours))
    stale = (F.col("status") == "PENDING") & (F.col("requested_at") < cutoff)
    expired = requests.filter(stale).select(
        "request_id", "requested_at", F.lit("EXPIRED").alias("status"),
        ntz(as_of).alias("expired_at"))
    table = requests.withColumn("status", F.when(stale, F.lit("EXPIRED")).otherwise(F.col("status")))
    return expired, table


def request_review_times(requests: DataFrame) -> DataFrame:
    """Review speed per sensitivity level against the 48-hour review time."""
    reviewed = requests.filter(F.col("status").isin("APPROVED", "DENIED") & F.col("reviewed_at").isNotNull())
    level = F.coalesce(blank_to_null(F.upper(F.trim("sensitivity_level"))), F.lit("MEDIUM"))
    hours = F.timestamp_diff("MICROSECOND", F.col("requested_at"), F.col("reviewed_at")) / F.lit(3_600_000_000.0)
    return reviewed.withColumn("_h", hours).groupBy(level.alias("level")).agg(
        F.count(F.lit(1)).alias("reviewed"), F.count_if(F.col("status") == "APPROVED").alias("approved"),
        F.count_if(F.col("_h") <= 48).alias("within_48h"),
        F.avg("_h").alias("mean_hours"), F.max("_h").alias("max_hours"))


def steward_review_backlog(requests: DataFrame, effective: DataFrame) -> DataFrame:
    """Per steward: open requests on their views, views, requestors and the oldest wait."""
    open_ = requests.filter(F.col("status") == "PENDING").withColumn("view_fqn", view_fqn())
    stewards = effective.select("view_fqn", "steward_user")
    j = open_.join(stewards, "view_fqn", "left").withColumn(
        "steward_user", F.coalesce(F.col("steward_user"), F.lit("UNASSIGNED")))
    return j.groupBy("steward_user").agg(
        F.count(F.lit(1)).alias("pending_requests"), F.count_distinct("view_fqn").alias("views"),
        F.count_distinct("requestor_user").alias("requestors"),
        F.min("requested_at").alias("oldest_requested_at"))


def mask_for_caller(df: DataFrame, caller: str, caller_roles: Sequence[str], sensitive: Sequence[str],
                    exempt_roles: Sequence[str]) -> DataFrame:
    """Rows of ``df`` as ``caller`` sees them: sensitive columns masked unless an exempt role is held.

    Text is masked character-wise (letters to X/x, digits to n); other types
    become NULL. Column names match in any letter case; an unknown one is an
    error, so that a misspelt policy never leaves a column readable.
    """
    hidden = {name.lower() for name in sensitive}
    if unknown := hidden - {name.lower() for name in df.columns}:
        raise ValueError(f"no such columns to mask: {sorted(unknown)}")
    exempt = bool(set(caller_roles) & set(exempt_roles))
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name.lower() in hidden and not exempt:
            c = mask_text(c) if f.dataType.simpleString() == "string" else F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(F.lit(caller).alias("caller"), *cols)


def mask_columns(df: DataFrame, callers: dict[str, Sequence[str]], sensitive: Sequence[str],
                 exempt_roles: Sequence[str]) -> DataFrame:
    """``df`` as each caller sees it, one copy per caller (callers are a short, fixed list)."""
    out = None
    for caller, roles in callers.items():
        one = mask_for_caller(df, caller, roles, sensitive, exempt_roles)
        out = one if out is None else out.unionByName(one)
    return out


def gated_result(result: DataFrame, entitlements: DataFrame, view: str) -> DataFrame:
    """The result's rows for each user ENTITLED to ``view``; others get none.

    An equi-join of the result, keyed by its view, to the entitled users of
    that view.
    """
    entitled = (entitlements.filter((F.col("status") == "ENTITLED") & (F.col("view_fqn") == view.upper()))
                .select(F.upper("user_name").alias("user_name"), "view_fqn").distinct())
    # one join key for all rows: broadcast the result when it is small, else every user lands in one task
    keyed = broadcast_if_small(result.withColumn("view_fqn", F.lit(view.upper())), 100_000)
    return entitled.join(keyed, "view_fqn").select("user_name", *result.columns)
