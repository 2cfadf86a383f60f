import pytest
from pyspark.sql import functions as F

from semcat.operators import semantic as sq
from semcat.plans import orders_model as om
from tests.oracle import assert_matches

CASES = [
    (om.revenue_by_segment, om.REVENUE_BY_SEGMENT_SQL, False),
    (om.price_quantity_by_segment_year, om.PRICE_QUANTITY_BY_SEGMENT_YEAR_SQL, False),
    (om.select_line_facts, om.SELECT_LINE_FACTS_SQL, False),
    (om.segment_priority_pairs, om.SEGMENT_PRIORITY_PAIRS_SQL, False),
    (om.grand_totals, om.GRAND_TOTALS_SQL, False),
    (om.order_value_by_priority, om.ORDER_VALUE_BY_PRIORITY_SQL, False),
    (om.balance_by_segment, om.BALANCE_BY_SEGMENT_SQL, False),
    (om.ship_month_grains, om.SHIP_MONTH_GRAINS_SQL, False),
    (om.monthly_line_revenue, om.MONTHLY_LINE_REVENUE_SQL, True),
    (om.quantity_by_returnflag_and_year, om.QUANTITY_BY_RETURNFLAG_AND_YEAR_SQL, True),
    (om.revenue_by_brand, om.REVENUE_BY_BRAND_SQL, False),
    (om.order_and_line_value_by_segment, om.ORDER_AND_LINE_VALUE_BY_SEGMENT_SQL, False),
    (om.large_segments, om.LARGE_SEGMENTS_SQL, False),
    (om.top_segment_years, om.TOP_SEGMENT_YEARS_SQL, True),
    (om.top_customers_by_order_value, om.TOP_CUSTOMERS_BY_ORDER_VALUE_SQL, True),
    (om.revenue_by_segment_in_quarter, om.REVENUE_BY_SEGMENT_IN_QUARTER_SQL, False),
    (om.metric_totals_check, om.METRIC_TOTALS_CHECK_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_plain_sql(spark, sf001, job, sql, ordered):
    assert_matches(job(spark, sf001), sf001, sql, ordered=ordered)


def test_flagship_values(spark, sf001):
    got = {r.c_mktsegment: r.o_totalprice_sum for r in om.revenue_by_segment(spark, sf001).collect()}
    assert got["AUTOMOBILE"] == pytest.approx(724777294.48)
    assert got["MACHINERY"] == pytest.approx(782857314.97)
    assert sum(got.values()) == pytest.approx(3758439620.06)


def test_adding_a_line_metric_keeps_order_totals(spark, sf001):
    view = om.sales_view(spark, sf001)
    alone = {r[0]: r[1] for r in sq.query(view, ["c_mktsegment"], ["o_totalprice_sum"]).collect()}
    both = {r[0]: r[1] for r in sq.query(view, ["c_mktsegment"], ["o_totalprice_sum", "l_quantity_sum"]).collect()}
    assert alone == pytest.approx({k: v for k, v in both.items()})


def test_flagship_plan_skips_lineitem_and_prunes_columns(spark, sf001):
    df = om.revenue_by_segment(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "lineitem" not in plan
    assert "o_orderpriority" not in plan


def test_orphans_and_null_dimensions(spark):
    # made-up rows: one order has no customer, one customer has a NULL segment
    cust = spark.createDataFrame([(1, "A"), (2, None), (3, "A")], "c_custkey long, c_mktsegment string")
    orders = spark.createDataFrame(
        [(10, 1, 5.0), (11, 2, 7.0), (12, 99, 11.0), (13, None, 13.0), (14, 3, None)],
        "o_orderkey long, o_custkey long, o_totalprice double")
    lines = spark.createDataFrame([(10, 1.0), (10, 2.0), (12, 4.0), (77, 8.0)], "l_orderkey long, l_quantity double")
    view = sq.SemanticView({"customer": cust, "orders": orders, "lineitem": lines}, (
        sq.Relationship.of("orders", "o_custkey", "customer", "c_custkey"),
        sq.Relationship.of("lineitem", "l_orderkey", "orders", "o_orderkey")))
    got = {r[0]: (r[1], r[2]) for r in
           sq.query(view, ["c_mktsegment"], ["o_totalprice_sum", "l_quantity_sum"]).collect()}
    assert got == {"A": (5.0, 3.0), None: (31.0, 12.0)}
    total = sq.query(view, [], ["o_totalprice_sum", "l_quantity_sum"]).collect()
    assert [tuple(r) for r in total] == [(36.0, 15.0)]


def test_unreachable_dimension_is_an_error(spark, sf001):
    view = om.sales_view(spark, sf001)
    with pytest.raises(sq.SemanticError):
        sq.query(view, ["l_returnflag"], ["o_totalprice_sum"])
    with pytest.raises(sq.SemanticError):
        sq.query(view, [], [])


def test_two_paths_to_one_table_is_an_error(spark):
    # made-up diamond: a reaches x through p and through q, both two hops
    a = spark.createDataFrame([(1, 1, 2.0)], "p1 long, q1 long, v double")
    p = spark.createDataFrame([(1, 7)], "pk long, px long")
    q = spark.createDataFrame([(1, 7)], "qk long, qx long")
    x = spark.createDataFrame([(7, "seven")], "xk long, label string")
    view = sq.SemanticView({"a": a, "p": p, "q": q, "x": x}, (
        sq.Relationship.of("a", "p1", "p", "pk"), sq.Relationship.of("a", "q1", "q", "qk"),
        sq.Relationship.of("p", "px", "x", "xk"), sq.Relationship.of("q", "qx", "x", "xk")))
    with pytest.raises(sq.SemanticError):
        sq.query(view, ["label"], ["v_sum"])
    # a shorter direct edge makes the path unique again
    direct = sq.SemanticView(view.tables, view.relationships + (sq.Relationship.of("a", "p1", "x", "xk"),))
    assert direct.join_tree("a", ["x"])[0].child == "a"


def test_csv_round_trip(spark, sf001, tmp_path):
    target = str(tmp_path / "out")
    back = om.export_revenue_csv(spark, sf001, target)
    assert back.count() == 5
    header = open(next(p for p in (tmp_path / "out").iterdir() if p.name.endswith(".csv"))).readline()
    assert header.strip() == "c_mktsegment,o_totalprice_sum"
    assert back.agg(F.sum("o_totalprice_sum")).first()[0] == pytest.approx(3758439620.06)


def test_view_from_catalog_answers_like_the_declared_view(spark, sf001):
    # made-up catalog rows describing the sample model's two joins
    rels = spark.createDataFrame([
        ("DEMO", "SALES", "ORDERS_SV", 1, "DB.RAW.ORDERS", "o_custkey", "DB.RAW.CUSTOMER", "c_custkey", None),
        ("DEMO", "SALES", "ORDERS_SV", 1, "DB.RAW.LINEITEM", "l_orderkey", "DB.RAW.ORDERS", "o_orderkey", "LEFT"),
    ], "view_catalog string, view_schema string, view_name string, version_id long, from_table string, "
       "from_column string, to_table string, to_column string, join_type string")
    declared = om.sales_view(spark, sf001)
    view = sq.view_from_catalog(declared.tables, rels, "demo.sales.orders_sv")
    a = {r[0]: r[1] for r in sq.query(view, ["c_mktsegment"], ["l_quantity_sum"]).collect()}
    b = {r[0]: r[1] for r in sq.query(declared, ["c_mktsegment"], ["l_quantity_sum"]).collect()}
    assert a == pytest.approx(b)


def test_inner_relationship_drops_unmatched_rows_and_avg_ignores_nulls(spark):
    # made-up rows: line 3 has no matching part, one price is NULL
    lines = spark.createDataFrame([(1, 10.0), (2, None), (3, 7.0), (1, 4.0)], "pk long, price double")
    parts = spark.createDataFrame([(1, "B1"), (2, "B2")], "p_partkey long, brand string")
    view = sq.SemanticView({"lines": lines, "parts": parts},
                           (sq.Relationship.of("lines", "pk", "parts", "p_partkey", "inner"),))
    got = {r.brand: (r.price_sum, r.price_avg) for r in sq.query(view, ["brand"], ["price_sum", "price_avg"]).collect()}
    assert got == {"B1": (14.0, 7.0), "B2": (None, None)}


def test_quarter_bounds_cross_the_year():
    import datetime as dt

    assert om.quarter_bounds(dt.datetime(1996, 12, 31, 23, 59, 59)) == (dt.datetime(1996, 10, 1),
                                                                         dt.datetime(1997, 1, 1))
    assert om.quarter_bounds(dt.datetime(2000, 2, 29)) == (dt.datetime(2000, 1, 1), dt.datetime(2000, 4, 1))
    assert om.quarter_bounds(dt.datetime(2000, 7, 1)) == (dt.datetime(2000, 7, 1), dt.datetime(2000, 10, 1))


def test_result_filter_and_ranked_limit(spark, sf001):
    view = om.sales_view(spark, sf001)
    top = sq.query(view, ["c_mktsegment"], ["o_totalprice_sum"], where="o_totalprice_sum > 0",
                   order_by=["o_totalprice_sum"], limit=2).collect()
    assert [r["rank"] for r in top] == [1, 2]
    assert top[0].o_totalprice_sum >= top[1].o_totalprice_sum


def test_bucketed_tables_join_without_shuffle(spark, sf001, tmp_path):
    from semcat.sources.sinks import write_bucketed
    from semcat.sources.tables import scan_source

    line_table = f"lines_{tmp_path.name}".replace("-", "_")
    order_table = f"orders_{tmp_path.name}".replace("-", "_")
    write_bucketed(spark.read.parquet(f"{sf001}/lineitem.parquet"), line_table, ["l_orderkey"], 8,
                   str(tmp_path / "lines"))
    write_bucketed(spark.read.parquet(f"{sf001}/orders.parquet"), order_table, ["o_orderkey"], 8,
                   str(tmp_path / "orders"))
    view = sq.SemanticView({"lineitem": scan_source(spark, line_table), "orders": scan_source(spark, order_table)},
                           (sq.Relationship.of("lineitem", "l_orderkey", "orders", "o_orderkey"),))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = sq.query(view, ["o_orderpriority"], ["l_quantity_sum"])
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1  # only the final, already-reduced aggregation by priority
        flat = sq.query(om.sales_view(spark, sf001), ["o_orderpriority"], ["l_quantity_sum"])
        assert {r[0]: r[1] for r in df.collect()} == pytest.approx({r[0]: r[1] for r in flat.collect()})
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_period_on_a_parent_table_limits_every_metric(spark):
    """Lines of orders outside the period do not count, with or without a parent dimension or metric."""
    from pyspark.sql import functions as F

    from semcat.operators import semantic as sq

    orders = spark.createDataFrame([(1, "A", 10, 1), (2, "B", 20, 5), (3, "A", 40, 5)], "ok long, seg string, price int, month int")
    lines = spark.createDataFrame([(1, 1), (1, 2), (2, 4), (3, 8), (None, 16)], "lk long, qty int")
    view = sq.SemanticView({"orders": orders, "lines": lines}, (sq.Relationship.of("lines", "lk", "orders", "ok"),))
    period = {"orders": [F.col("month") == 5]}
    assert sq.query(view, [], ["qty_sum"], filters=period).first()[0] == 12
    rows = {tuple(r) for r in sq.query(view, ["seg"], ["qty_sum", "price_sum"], filters=period).collect()}
    assert rows == {("A", 8, 40), ("B", 4, 20)}


def test_two_joins_can_share_a_key_column(spark):
    from semcat.operators import semantic as sq

    facts = spark.createDataFrame([(1, 5), (2, 7)], "k long, v int")
    one = spark.createDataFrame([(1, "x"), (2, "y")], "ak long, a string")
    two = spark.createDataFrame([(1, "p"), (2, "p")], "bk long, b string")
    view = sq.SemanticView({"f": facts, "one": one, "two": two}, (
        sq.Relationship.of("f", "k", "one", "ak"), sq.Relationship.of("f", "k", "two", "bk")))
    assert {tuple(r) for r in sq.query(view, ["a", "b"], ["v_sum"]).collect()} == {("x", "p", 5), ("y", "p", 7)}


def test_equal_member_names_of_two_tables_stay_apart(spark):
    child = spark.createDataFrame([(1, "x", 2.0), (1, "y", 3.0), (None, "z", 5.0)], "k int, name string, v double")
    parent = spark.createDataFrame([(1, "p")], "id int, name string")
    view = sq.SemanticView({"c": child, "p": parent}, (sq.Relationship.of("c", "k", "p", "id"),))
    got = sq.query(view, ["c.name", "p.name"], ["v_sum"])
    assert got.columns == ["c_name", "p_name", "v_sum"]
    assert {tuple(r) for r in got.collect()} == {("x", "p", 2.0), ("y", "p", 3.0), ("z", None, 5.0)}
    facts = sq.select_facts(view, ["v"], filters={"p": [F.col("name") == "p"]})
    assert sorted(r.v for r in facts.collect()) == [2.0, 3.0]
