"""Access periods and the reads outside them, against a check of single moments."""

import datetime as dt
import random

from semcat.operators.access import current_entitlements
from semcat.operators.access_history import entitlement_history, queries_without_access

GRANTS = ("privilege string, granted_on string, name string, grantee_type string, grantee_name string, "
          "created_on timestamp_ntz, deleted_on timestamp_ntz")
DAY = dt.datetime(2026, 1, 1)


def _day(n):
    return None if n is None else DAY + dt.timedelta(days=n)


def _made_up_grants(seed):
    """Random grants with cycles, repeats, and periods that are empty, open or touching."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(60):
        kind, name, to, who = rnd.choice([("ROLE", f"R{rnd.randrange(5)}", "ROLE", f"R{rnd.randrange(5)}"),
                                          ("ROLE", f"R{rnd.randrange(5)}", "USER", f"u{rnd.randrange(3)}"),
                                          ("VIEW", f"a.b.v{rnd.randrange(3)}", "ROLE", f"R{rnd.randrange(5)}"),
                                          ("VIEW", "A.B.OPEN", "ROLE", "PUBLIC")])
        start = rnd.randrange(20)
        privilege = rnd.choice(["SELECT", "MONITOR"]) if kind == "VIEW" else "USAGE"
        rows.append((privilege, kind, name, to, who, start, rnd.choice([None, start + rnd.randrange(6), start + 3])))
    return rows + rows[:5]


def _readable_on(rows, day):
    """(user, view) pairs that hold on one day, by following the grants of that day."""
    live = [r for r in rows if r[5] <= day and (r[6] is None or day < r[6])]
    pairs = set()
    for user in {r[4] for r in rows if r[3] == "USER"}:
        roles = {"PUBLIC"} | {r[2] for r in live if r[3] == "USER" and r[4] == user}
        while more := {r[2] for r in live if r[1] == "ROLE" and r[3] == "ROLE" and r[4] in roles} - roles:
            roles |= more
        pairs |= {(user, r[2].upper()) for r in live if r[1] == "VIEW" and r[0] == "SELECT" and r[4] in roles}
    return pairs


def test_periods_match_every_single_day(spark):
    rows = _made_up_grants(1)
    grants = spark.createDataFrame([(*r[:5], _day(r[5]), _day(r[6])) for r in rows], GRANTS)
    periods = entitlement_history(grants).collect()
    for day in range(30):
        at = _day(day)
        held = [(p.user_name, p.view_fqn) for p in periods if p.valid_from <= at and (p.valid_to is None or at < p.valid_to)]
        assert len(held) == len(set(held)) and set(held) == _readable_on(rows, day)
    ends = {(p.user_name, p.view_fqn, p.valid_to) for p in periods}
    assert not any((p.user_name, p.view_fqn, p.valid_from) in ends for p in periods)


def test_open_periods_are_the_current_entitlements(spark, sf0001):
    grants = spark.read.parquet(f"{sf0001}/privilege_grants.parquet")
    held = [(r.user_name, r.view_fqn) for r in entitlement_history(grants).filter("valid_to IS NULL").collect()]
    now = {(r.user_name, r.view_fqn) for r in current_entitlements(grants).collect()}
    assert len(held) == len(set(held)) and now <= set(held)


def test_reads_outside_the_periods_are_reported(spark):
    grants = spark.createDataFrame([("USAGE", "ROLE", "R", "USER", "ann", _day(0), None),
                                    ("SELECT", "VIEW", "a.b.v", "ROLE", "R", _day(2), _day(4))], GRANTS)
    registry = spark.createDataFrame([("A", "B", "V", 1, "DEPLOYED")],
                                     "view_catalog string, view_schema string, view_name string, version_id long, status string")
    reads = [("1", 1, "ann", "SUCCESS"), ("2", 2, "ann", "SUCCESS"), ("3", 4, "ann", "SUCCESS"), ("3", 4, "ann", "SUCCESS"),
             ("4", 5, "ann", "FAIL"), ("5", 3, "bob", "SUCCESS"), ("6", 3, None, "SUCCESS")]
    log = spark.createDataFrame([(q, _day(d), u, s, "select * from a.b.v, a.b.v") for q, d, u, s in reads],
                                "query_id string, start_time timestamp_ntz, user_name string, execution_status string, query_text string")
    assert {tuple(r) for r in queries_without_access(log, registry, grants).collect()} == {
        ("ann", "A.B.V", 3, 2, _day(1), _day(4)), ("bob", "A.B.V", 1, 1, _day(3), _day(3)),
        (None, "A.B.V", 1, 1, _day(3), _day(3))}
