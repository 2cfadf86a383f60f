"""Catalog, routing and access jobs on small made-up tables, and whole jobs against plain recounts."""

import datetime as dt

from semcat.operators import access, descriptions
from semcat.plans import  usage_jobs
from tests import brute

VIEW = ("C", "S", "V")
PARTS = "view_catalog string, view_schema string, view_name string"


def test_business_phrases(spark):
    questions = spark.createDataFrame([(" Total   Sales, region",), ("REGION,,sales",), ("total sales in region",), (None,)],
                                      "intent_text string")
    synonyms = spark.createDataFrame([("total sales", "revenue"), ("Region", "r_name"), ("region", "area"),
                                      ("region", "area")], "phrase string, member string")
    got = {r.phrase: (r.members, r.status, r.occurrences) for r in descriptions.resolve_synonyms(questions, synonyms).collect()}
    assert got == {"total sales": (["revenue"], "MATCHED", 1), "region": (["area", "r_name"], "AMBIGUOUS", 2),
                   "sales": ([], "UNKNOWN", 1), "total sales in region": ([], "UNKNOWN", 1)}


def test_results_reach_entitled_users_only(spark):
    result = spark.createDataFrame([("EAST", 5), ("WEST", 7)], "segment string, revenue int")
    statuses = spark.createDataFrame(
        [("ann", "C.S.V", "ENTITLED"), ("ANN", "C.S.V", "ENTITLED"), ("BOB", "C.S.V", "NOT_ENTITLED"),
         ("EVE", "C.S.OTHER", "ENTITLED"), ("DAN", "C.S.V", "REQUEST_PENDING")], "user_name string, view_fqn string, status string")
    got = sorted(tuple(r) for r in access.gated_result(result, statuses, "c.s.v").collect())
    assert got == [("ANN", "EAST", 5), ("ANN", "WEST", 7)]


def test_most_queried_views_equal_a_recount(spark, sf001):
    links = usage_jobs.attribute_queries(spark, sf001).toPandas()
    counts = sorted(links.groupby("view_fqn").size().items(), key=lambda x: (-x[1], x[0]))[:20]
    got = sorted(tuple(r) for r in usage_jobs.approx_top_queried_views(spark, sf001).collect())
    assert got == [(i, v, n) for i, (v, n) in enumerate(counts, 1)]


def test_scorecard_equals_plain_recounts(spark, sf001):
    tests, requests, feedback = (brute.read(sf001, n) for n in ("test_results", "access_requests", "feedback"))
    for table in (tests, requests, feedback):
        table["fqn"] = table.apply(brute.fqn, axis=1)
    feedback = feedback.drop_duplicates("feedback_id")
    rows = usage_jobs.view_health_scorecard(spark, sf001).collect()
    registry = brute.read(sf001, "view_registry")
    deployed = {brute.fqn(r) for _, r in registry.iterrows() if r["status"] == "DEPLOYED"}
    assert sorted(r.view_fqn for r in rows) == sorted(deployed)
    for r in rows:
        status = tests[tests["fqn"] == r.view_fqn]["status"].dropna()
        answered = feedback[feedback["fqn"] == r.view_fqn]["answered"].dropna()
        assert r.open_requests == ((requests["fqn"] == r.view_fqn) & (requests["status"] == "PENDING")).sum()
        assert r.test_pass_rate == ((status == "PASS").sum() / len(status) if len(status) else None)
        assert r.answer_rate == (answered.astype(bool).sum() / len(answered) if len(answered) else None)
