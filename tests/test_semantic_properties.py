"""Properties of the semantic query over generated tables (made-up rows, NULL keys and orphans included)."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from semcat.operators import semantic as sq

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=6))
money = st.one_of(st.none(), st.integers(min_value=-1000, max_value=1000).map(float))
customers = st.lists(st.tuples(st.integers(min_value=0, max_value=5), st.one_of(st.none(), st.sampled_from("AB"))),
                     max_size=6, unique_by=lambda t: t[0])
orders = st.lists(st.tuples(st.integers(min_value=0, max_value=30), keys, money), max_size=25,
                  unique_by=lambda t: t[0])
lines = st.lists(st.tuples(st.one_of(st.none(), st.integers(min_value=0, max_value=32)), money), max_size=40)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(customers, orders, lines)
def test_group_sums_add_up_and_metrics_do_not_interfere(spark, cust, ords, lns):
    c = spark.createDataFrame(cust, "c_custkey long, c_mktsegment string")
    o = spark.createDataFrame(ords, "o_orderkey long, o_custkey long, o_totalprice double")
    line = spark.createDataFrame(lns, "l_orderkey long, l_quantity double")
    view = sq.SemanticView({"customer": c, "orders": o, "lineitem": line}, (
        sq.Relationship.of("orders", "o_custkey", "customer", "c_custkey"),
        sq.Relationship.of("lineitem", "l_orderkey", "orders", "o_orderkey")))
    grouped = sq.query(view, ["c_mktsegment"], ["o_totalprice_sum", "l_quantity_sum"]).collect()
    total = sq.query(view, [], ["o_totalprice_sum", "l_quantity_sum"]).collect()[0]
    for metric in ("o_totalprice_sum", "l_quantity_sum"):
        parts = [r[metric] for r in grouped if r[metric] is not None]
        assert _close(sum(parts) if parts else None, total[metric])
    alone = {r.c_mktsegment: r.o_totalprice_sum for r in sq.query(view, ["c_mktsegment"], ["o_totalprice_sum"]).collect()}
    both = {r.c_mktsegment: r.o_totalprice_sum for r in grouped if r.c_mktsegment in alone}
    assert set(alone) <= {r.c_mktsegment for r in grouped}
    assert all(_close(alone[k], both[k]) for k in alone)
    expected_total = sum(p for _, _, p in ords if p is not None) if any(p is not None for _, _, p in ords) else None
    assert _close(total["o_totalprice_sum"], expected_total)
