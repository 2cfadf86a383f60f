"""Entitlement and access-request jobs over the grants, requests and action log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semcat.operators import access, access_history
from semcat.operators.domains import effective_domains
from semcat.plans.orders_model import revenue_by_segment
from semcat.session import new_work_dir
from semcat.sources import actions as act
from semcat.sources.sinks import write_table
from semcat.sources.tables import Tables

END_OF_LOG = dt.datetime(2026, 10, 31, 23, 59, 59, 999999)
GATED_VIEW = "ANALYTICS.CORE.REVENUE_SV"


def effective_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Every role each user can use, with the shortest inheritance chain."""
    return access.user_roles(Tables(spark, folder).privilege_grants)


def current_entitlements(spark: SparkSession, folder: str) -> DataFrame:
    """Who can read each view and through which roles."""
    return access.current_entitlements(Tables(spark, folder).privilege_grants)


def entitlement_history(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which each user could read each view."""
    return access_history.entitlement_history(Tables(spark, folder).privilege_grants)


def queries_without_access(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and view, the queries that ran while the user had no right to read the view."""
    t = Tables(spark, folder)
    return access_history.queries_without_access(t.query_log, t.view_registry, t.privilege_grants)


def check_entitlements(spark: SparkSession, folder: str) -> DataFrame:
    """Entitlement status of every (user, view) pair tried in the explorer."""
    t = Tables(spark, folder)
    return access.check_entitlements(access.explorer_pairs(t.questions), t.view_registry, t.privilege_grants,
                                     t.access_requests)


def view_access_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per view, explorer users by entitlement status."""
    return access.view_access_summary(check_entitlements(spark, folder))


def gated_query(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by segment for each explorer user entitled to the revenue view."""
    return access.gated_result(revenue_by_segment(spark, folder), check_entitlements(spark, folder), GATED_VIEW)


def review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty newest pending access requests."""
    return access.review_queue(Tables(spark, folder).access_requests, 50)


REVIEW_QUEUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY requested_at DESC, request_id DESC) AS INTEGER) AS rank, request_id,
       requestor_user, upper(view_catalog || '.' || view_schema || '.' || view_name) AS view_fqn,
       sensitivity_level, justification, requested_at
FROM access_requests WHERE status = 'PENDING' ORDER BY rank LIMIT 50
"""


def expire_requests(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Pending requests older than 48 hours at the end of the log become EXPIRED; writes the table."""
    expired, table = access.expire_requests(Tables(spark, folder).access_requests, END_OF_LOG, 48)
    write_table(table, target or new_work_dir(spark, "access_requests"))
    return expired


EXPIRE_REQUESTS_SQL = """
SELECT request_id, requested_at, 'EXPIRED' AS status, TIMESTAMP '2026-10-31 23:59:59.999999' AS expired_at
FROM access_requests
WHERE status = 'PENDING' AND requested_at < TIMESTAMP '2026-10-29 23:59:59.999999'
"""


def request_review_times(spark: SparkSession, folder: str) -> DataFrame:
    """Review speed per sensitivity level."""
    return access.request_review_times(Tables(spark, folder).access_requests)


REQUEST_REVIEW_TIMES_SQL = """
WITH r AS (
  SELECT CASE WHEN sensitivity_level IS NULL OR trim(sensitivity_level) = '' THEN 'MEDIUM'
              ELSE upper(trim(sensitivity_level)) END AS level, status,
         epoch_us(reviewed_at) - epoch_us(requested_at) AS us
  FROM access_requests WHERE status IN ('APPROVED', 'DENIED') AND reviewed_at IS NOT NULL)
SELECT level, count(*) AS reviewed, count(*) FILTER (WHERE status = 'APPROVED') AS approved,
       count(*) FILTER (WHERE us <= 48 * 3600e6) AS within_48h, avg(us / 3600e6) AS mean_hours,
       max(us / 3600e6) AS max_hours
FROM r GROUP BY level
"""


def steward_review_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per steward, open requests on their views and the oldest wait."""
    t = Tables(spark, folder)
    return access.steward_review_backlog(t.access_requests, effective_domains(t.view_registry, t.view_domains))


def mask_customer_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows as an auditor (exempt) and an analyst (masked) see them."""
    customer = Tables(spark, folder).customer.select("c_custkey", "c_name", "c_acctbal", "c_mktsegment")
    return access.mask_columns(customer, {"AUDITOR": ["PII_READER"], "ANALYST": []},
                               ["c_name", "c_acctbal"], ["PII_READER"])


MASK_CUSTOMER_COLUMNS_SQL = """
SELECT 'AUDITOR' AS caller, c_custkey, c_name, c_acctbal, c_mktsegment FROM customer
UNION ALL
SELECT 'ANALYST', c_custkey,
       regexp_replace(regexp_replace(regexp_replace(c_name, '[A-Z]', 'X', 'g'), '[a-z]', 'x', 'g'), '[0-9]', 'n', 'g'),
       CAST(NULL AS DOUBLE), c_mktsegment FROM customer
"""


# ------------------------------------------------------------ actions

def _requests_and_actions(spark, folder):
    t = Tables(spark, folder)
    return t, t.access_requests, t.catalog_actions


def request_access(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Process access-request actions and append the new PENDING requests."""
    t, requests, actions = _requests_and_actions(spark, folder)
    outcomes, new_rows = access.request_access(requests, act.raw_actions_of(actions, "REQUEST_ACCESS"),
                                               t.view_domains)
    write_table(requests.unionByName(new_rows), target or new_work_dir(spark, "access_requests"))
    return outcomes


def approve_access(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Process approval actions, updating requests and appending SELECT grants."""
    t, requests, actions = _requests_and_actions(spark, folder)
    outcomes, new_requests, new_grants = access.approve_access(
        requests, t.privilege_grants, act.raw_actions_of(actions, "APPROVE"))
    target = target or new_work_dir(spark, "access")
    write_table(new_requests, f"{target}/access_requests")
    write_table(new_grants, f"{target}/privilege_grants")
    return outcomes


def deny_access(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Process denial actions, updating requests."""
    t, requests, actions = _requests_and_actions(spark, folder)
    outcomes, new_requests = access.deny_access(requests, t.privilege_grants, act.raw_actions_of(actions, "DENY"))
    write_table(new_requests, target or new_work_dir(spark, "access_requests"))
    return outcomes


def process_access_actions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Apply request, approve and deny actions in time order; write new requests and grants.

    Returns one outcome row per action.
    """
    t, requests, actions = _requests_and_actions(spark, folder)
    outcomes, new_requests, new_grants = access.process_actions(
        requests, t.privilege_grants, *(act.raw_actions_of(actions, kind) for kind in ("REQUEST_ACCESS", "APPROVE", "DENY")))
    target = target or new_work_dir(spark, "access")
    write_table(new_requests, f"{target}/access_requests")
    write_table(new_grants, f"{target}/privilege_grants")
    return outcomes


# ------------------------------------------------------------ the same results in plain SQL

_FQN = "upper(view_catalog || '.' || view_schema || '.' || view_name)"

EFFECTIVE_ROLES_SQL = """
WITH RECURSIVE g AS (SELECT DISTINCT * FROM privilege_grants WHERE deleted_on IS NULL AND granted_on = 'ROLE'),
users AS (SELECT DISTINCT grantee_name AS u FROM g WHERE grantee_type = 'USER'),
edges AS (SELECT DISTINCT grantee_name AS child, name AS parent FROM g
          WHERE grantee_type = 'ROLE' AND grantee_name <> name),
r(u, role, depth) AS (
  SELECT u, 'PUBLIC', 0 FROM users
  UNION ALL SELECT grantee_name, name, 1 FROM g WHERE grantee_type = 'USER'
  UNION ALL SELECT r.u, e.parent, r.depth + 1 FROM r JOIN edges e ON r.role = e.child WHERE r.depth < 16)
SELECT u AS user_name, role AS role_name, CAST(min(depth) AS INTEGER) AS depth FROM r GROUP BY 1, 2
"""

CURRENT_ENTITLEMENTS_SQL = f"""
WITH RECURSIVE g AS (SELECT DISTINCT * FROM privilege_grants WHERE deleted_on IS NULL),
users AS (SELECT DISTINCT grantee_name AS u FROM g WHERE granted_on = 'ROLE' AND grantee_type = 'USER'),
edges AS (SELECT DISTINCT grantee_name AS child, name AS parent FROM g
          WHERE granted_on = 'ROLE' AND grantee_type = 'ROLE' AND grantee_name <> name),
r(u, role) AS (
  SELECT u, 'PUBLIC' FROM users
  UNION SELECT grantee_name, name FROM g WHERE granted_on = 'ROLE' AND grantee_type = 'USER'
  UNION SELECT r.u, e.parent FROM r JOIN edges e ON r.role = e.child),
vg AS (SELECT DISTINCT grantee_name AS role, upper(name) AS view_fqn FROM g
       WHERE granted_on = 'VIEW' AND privilege IN ('SELECT', 'OWNERSHIP', 'REFERENCES', 'USAGE'))
SELECT vg.view_fqn, r.u AS user_name, list_sort(list(DISTINCT r.role)) AS via_roles
FROM r JOIN vg ON vg.role = r.role GROUP BY 1, 2
"""

CHECK_ENTITLEMENTS_SQL = f"""
WITH RECURSIVE pairs AS (SELECT DISTINCT upper(user_name) AS user_name, upper(view_fqn) AS view_fqn
                         FROM questions WHERE view_fqn IS NOT NULL),
pu AS (SELECT DISTINCT user_name FROM pairs),
g AS (SELECT DISTINCT * FROM privilege_grants WHERE deleted_on IS NULL),
edges AS (SELECT DISTINCT grantee_name AS child, name AS parent FROM g
          WHERE granted_on = 'ROLE' AND grantee_type = 'ROLE' AND grantee_name <> name),
r(u, role) AS (
  SELECT user_name, 'PUBLIC' FROM pu
  UNION SELECT pu.user_name, g.name FROM g JOIN pu ON upper(g.grantee_name) = pu.user_name
        WHERE g.granted_on = 'ROLE' AND g.grantee_type = 'USER'
  UNION SELECT r.u, e.parent FROM r JOIN edges e ON r.role = e.child),
rc AS (SELECT u, CAST(count(*) AS INTEGER) AS role_count FROM r GROUP BY 1),
vg AS (SELECT DISTINCT grantee_name AS role, upper(name) AS view_fqn FROM g
       WHERE granted_on = 'VIEW' AND privilege IN ('SELECT', 'OWNERSHIP', 'REFERENCES', 'USAGE')),
ent AS (SELECT p.user_name, p.view_fqn, list_sort(list(DISTINCT r.role)) AS granted
        FROM pairs p JOIN r ON r.u = p.user_name JOIN vg ON vg.role = r.role AND vg.view_fqn = p.view_fqn
        GROUP BY 1, 2),
reg AS (SELECT DISTINCT {_FQN} AS view_fqn FROM view_registry),
pend AS (SELECT DISTINCT upper(requestor_user) AS user_name, {_FQN} AS view_fqn FROM access_requests
         WHERE status = 'PENDING'),
j AS (SELECT p.user_name, p.view_fqn, string_split(p.view_fqn, '.') AS parts, reg.view_fqn IS NOT NULL AS registered,
             ent.granted, pend.user_name IS NOT NULL AS pending, rc.role_count
      FROM pairs p LEFT JOIN reg ON reg.view_fqn = p.view_fqn
      LEFT JOIN ent ON ent.user_name = p.user_name AND ent.view_fqn = p.view_fqn
      LEFT JOIN pend ON pend.user_name = p.user_name AND pend.view_fqn = p.view_fqn
      LEFT JOIN rc ON rc.u = p.user_name),
k AS (SELECT *, len(parts) = 3 AND parts[1] <> '' AND parts[2] <> '' AND parts[3] <> '' AND registered AS valid FROM j)
SELECT user_name, view_fqn,
       CASE WHEN NOT valid THEN 'ERROR' WHEN granted IS NOT NULL THEN 'ENTITLED'
            WHEN pending THEN 'REQUEST_PENDING' ELSE 'NOT_ENTITLED' END AS status,
       CASE WHEN valid THEN coalesce(granted, CAST([] AS VARCHAR[])) ELSE CAST([] AS VARCHAR[]) END AS granted_roles,
       coalesce(role_count, 1) AS role_count
FROM k
"""

VIEW_ACCESS_SUMMARY_SQL = f"""
SELECT view_fqn, count(*) AS users, count(*) FILTER (WHERE status = 'ENTITLED') AS entitled,
       count(*) FILTER (WHERE status = 'REQUEST_PENDING') AS pending,
       count(*) FILTER (WHERE status = 'NOT_ENTITLED') AS not_entitled,
       count(*) FILTER (WHERE status = 'ERROR') AS error
FROM ({CHECK_ENTITLEMENTS_SQL}) e GROUP BY view_fqn
"""

STEWARD_REVIEW_BACKLOG_SQL = f"""
WITH reg AS (SELECT DISTINCT {_FQN} AS view_fqn FROM view_registry),
s AS (SELECT {_FQN} AS view_fqn, max(steward_user) AS steward_user FROM view_domains GROUP BY 1),
o AS (SELECT a.*, {_FQN.replace('view_', 'a.view_')} AS fqn FROM access_requests a WHERE a.status = 'PENDING')
SELECT coalesce(CASE WHEN reg.view_fqn IS NOT NULL THEN s.steward_user END, 'UNASSIGNED') AS steward_user,
       count(*) AS pending_requests, count(DISTINCT o.fqn) AS views, count(DISTINCT o.requestor_user) AS requestors,
       min(o.requested_at) AS oldest_requested_at
FROM o LEFT JOIN reg ON reg.view_fqn = o.fqn LEFT JOIN s ON s.view_fqn = o.fqn
GROUP BY 1
"""
