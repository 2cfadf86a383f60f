"""Stored questions answered together equal the same questions asked one at a time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from semcat.functions.clock import day
from semcat.operators import semantic as sq
from semcat.operators.stored_questions import run_stored_questions, shared_sets
from semcat.plans.orders_model import trade_view

QUESTIONS = ("stored_question_id long, dimensions array<string>, metrics array<string>, period_column string, period_from date, period_to date")


def asked_alone(view, q):
    """(metric, group values) -> value by one semantic query per metric, or the status."""
    dims, out = [d.lower() for d in q.dimensions or []], {}
    try:
        if not q.metrics:
            return "ERROR"
        for metric in {m.lower() for m in q.metrics}:
            filters = {}
            if q.period_column:
                table = view.dimension(q.period_column).table
                view.join_tree(view.metric(metric).table, [table])
                at = F.col(q.period_column)
                bounds = [compare(day(bound)) for compare, bound in ((at.__ge__, q.period_from), (at.__lt__, q.period_to)) if bound]
                filters = {table: bounds} if bounds else {}
            counted = sq.SemanticView({t: df.withColumn(f"{t}_one", F.lit(1)) for t, df in view.tables.items()}, view.relationships)
            names = list(dict.fromkeys(dims))
            for r in sq.query(counted, names, [metric, f"{view.metric(metric).table}_one_sum"], filters=filters).collect():
                if r[-1]:
                    out[metric, tuple(None if r[d] is None else str(r[d]) for d in dims)] = r[-2]
    except sq.SemanticError:
        return "ERROR"
    return out or "FAIL"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_answers_equal_single_queries(spark, data_root, folder):
    view = trade_view(spark, f"{data_root}/{folder}")
    stored = spark.read.parquet(f"{data_root}/{folder}/stored_questions.parquet").select(*(c.split()[0] for c in QUESTIONS.split(", ")))
    since = dt.date(1996, 2, 29)
    extra = spark.createDataFrame([
        (-1, ["c_custkey"], ["o_totalprice_sum"], None, None, None), (-2, [], ["o_totalprice_sum"], "o_orderpriority", None, None),
        (-3, ["n_name"], [], None, None, None), (-4, None, ["l_tax_sum", "L_TAX_SUM"], "l_shipdate", dt.date(2050, 1, 1), None),
        (-5, ["n_name", "N_NAME"], ["sh_freight_avg", "c_acctbal_sum"], None, None, None), (-6, ["n_name"], ["o_totalprice"], None, None, None),
        (-7, [], ["l_quantity_sum"], "o_orderdate", since, since), (-8, [], [None], None, None, None),
        (-9, ["o_orderdate_month"], ["l_quantity_avg"], "o_orderdate", None, since)], QUESTIONS)
    questions = stored.unionByName(extra)
    found = {}
    for r in run_stored_questions(view, questions).collect():
        if r.status == "PASS":
            key = r.metric, tuple(r.group_values)
            assert key not in found.setdefault(r.stored_question_id, {})
            found[r.stored_question_id][key] = r.value
        else:
            assert r.stored_question_id not in found and r.metric is r.group_values is r.value is None
            found[r.stored_question_id] = r.status
    errors = {-1: "ERROR", -2: "ERROR", -3: "ERROR", -4: "FAIL", -6: "ERROR", -7: "FAIL", -8: "ERROR"}
    for q in questions.orderBy("stored_question_id").limit(24).collect():
        expected = errors.get(q.stored_question_id) or asked_alone(view, q)
        assert found[q.stored_question_id] == (expected if isinstance(expected, str) else pytest.approx(expected)), q


def test_scans_do_not_grow_with_the_questions(spark, sf0001):
    view = trade_view(spark, sf0001)
    rows = [(i, [d], ["l_tax_sum", "o_totalprice_avg"], "o_orderdate", dt.date(1992 + i % 7, 1, 1), None)
            for i, d in enumerate(["n_name", "r_name", "c_mktsegment", "o_orderstatus"] * 10)]
    plans = [run_stored_questions(view, spark.createDataFrame(rows[:n], QUESTIONS))._jdf.queryExecution().optimizedPlan().toString() for n in (1, 40)]
    scans = [plan.count("l_tax#") and sum("Relation" in line and "l_orderkey" in line for line in plan.splitlines()) for plan in plans]
    assert scans == [1, 1]


def test_questions_share_sums_of_few_groups():
    few = {"segment": 5, "status": 3, "priority": 5, "nation": 25, "month": 80, "ordered": 30}
    pairs = {frozenset(p) for p in (*((a, b) for a in few for b in few), ("customer",), ("customer", "nation"))}
    sets = shared_sets(pairs, few | {"customer": 1_000_000}, 100_000)
    assert all(any(p <= s for s in sets) for p in pairs)
    # a dimension of many values is summed alone, so that the others are not repeated for each of its values
    assert [s for s in sets if "customer" in s] == [{"customer", "nation"}, {"customer"}]
    assert len(sets) <= 6 < len(pairs)
