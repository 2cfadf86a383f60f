"""The sample sales model: customers, orders and order lines as one semantic view.

``lineitem`` is a child of ``orders`` (l_orderkey = o_orderkey) and ``orders``
a child of ``customer`` (o_custkey = c_custkey). Every job here takes the
Spark session and the folder that holds the tables, and returns a DataFrame.
The SQL constants state the same results in plain SQL over the same tables;
the tests run them on DuckDB and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semcat.functions.clock import ntz
from semcat.operators import semantic as sq
from semcat.operators import stored_questions
from semcat.sources.tables import Tables
from semcat.sources.sinks import export_csv


def sales_view(spark: SparkSession, folder: str) -> sq.SemanticView:
    """customer <- orders <- lineitem, both links many-to-one and left outer."""
    t = Tables(spark, folder)
    return sq.SemanticView(
        tables={"customer": t.customer, "orders": t.orders, "lineitem": t.lineitem},
        relationships=(
            sq.Relationship.of("orders", "o_custkey", "customer", "c_custkey"),
            sq.Relationship.of("lineitem", "l_orderkey", "orders", "o_orderkey"),
        ),
        name="SALES",
    )


def parts_view(spark: SparkSession, folder: str) -> sq.SemanticView:
    """Lines joined by (part, supplier) to a parent keyed by both columns.

    The parent holds each distinct (l_partkey, l_suppkey) pair of the line
    table with the brand of its part; lines join it with an inner join on both
    columns, so a pair with a NULL member never matches.
    """
    t = Tables(spark, folder)
    pairs = (
        t.lineitem.select("l_partkey", "l_suppkey").distinct()
        .join(t.part.select("p_partkey", "p_brand"), F.col("l_partkey") == F.col("p_partkey"), "left")
        .select(F.col("l_partkey").alias("ps_partkey"), F.col("l_suppkey").alias("ps_suppkey"), "p_brand")
    )
    return sq.SemanticView(
        tables={"lineitem": t.lineitem, "partsupp": pairs},
        relationships=(
            sq.Relationship.of("lineitem", ("l_partkey", "l_suppkey"), "partsupp",
                               ("ps_partkey", "ps_suppkey"), "inner"),
        ),
        name="PARTS",
    )


# ---------------------------------------------------------------- queries

def revenue_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Total order value by customer market segment (child metric by parent dimension)."""
    return sq.query(sales_view(spark, folder), ["c_mktsegment"], ["o_totalprice_sum"])


REVENUE_BY_SEGMENT_SQL = """
SELECT c.c_mktsegment, SUM(o.o_totalprice) AS o_totalprice_sum
FROM orders o LEFT JOIN customer c ON o.o_custkey = c.c_custkey
GROUP BY c.c_mktsegment
"""


def price_quantity_by_segment_year(spark: SparkSession, folder: str) -> DataFrame:
    """Line price and quantity by customer segment and order year (two hops)."""
    return sq.query(sales_view(spark, folder), ["c_mktsegment", "o_orderdate_year"],
                    ["l_extendedprice_sum", "l_quantity_sum"])


PRICE_QUANTITY_BY_SEGMENT_YEAR_SQL = """
SELECT c.c_mktsegment, CAST(year(o.o_orderdate) AS INTEGER) AS o_orderdate_year,
       SUM(l.l_extendedprice) AS l_extendedprice_sum, SUM(l.l_quantity) AS l_quantity_sum
FROM lineitem l LEFT JOIN orders o ON l.l_orderkey = o.o_orderkey
LEFT JOIN customer c ON o.o_custkey = c.c_custkey
GROUP BY 1, 2
"""


def select_line_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Row-level line facts beside the market segment of the line's customer."""
    return sq.select_facts(sales_view(spark, folder), ["l_orderkey", "l_linenumber", "l_tax"], ["c_mktsegment"])


SELECT_LINE_FACTS_SQL = """
SELECT l.l_orderkey, l.l_linenumber, l.l_tax, c.c_mktsegment
FROM lineitem l LEFT JOIN orders o ON l.l_orderkey = o.o_orderkey
LEFT JOIN customer c ON o.o_custkey = c.c_custkey
"""


def segment_priority_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Dimensions only: the distinct (segment, priority) pairs occurring among orders."""
    return sq.query(sales_view(spark, folder), ["c_mktsegment", "o_orderpriority"])


SEGMENT_PRIORITY_PAIRS_SQL = """
SELECT DISTINCT c.c_mktsegment, o.o_orderpriority
FROM orders o LEFT JOIN customer c ON o.o_custkey = c.c_custkey
"""


def grand_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One grand-total row; each metric summed once over its own table."""
    return sq.query(sales_view(spark, folder), [], ["o_totalprice_sum", "l_extendedprice_sum", "l_quantity_sum"])


GRAND_TOTALS_SQL = """
SELECT (SELECT SUM(o_totalprice) FROM orders) AS o_totalprice_sum,
       (SELECT SUM(l_extendedprice) FROM lineitem) AS l_extendedprice_sum,
       (SELECT SUM(l_quantity) FROM lineitem) AS l_quantity_sum
"""


def order_value_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Total order value per order priority, within one table."""
    return sq.query(sales_view(spark, folder), ["o_orderpriority"], ["o_totalprice_sum"])


ORDER_VALUE_BY_PRIORITY_SQL = """
SELECT o_orderpriority, SUM(o_totalprice) AS o_totalprice_sum FROM orders GROUP BY 1
"""


def balance_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean customer account balance per segment (an averaged metric)."""
    return sq.query(sales_view(spark, folder), ["c_mktsegment"], ["c_acctbal_avg"])


BALANCE_BY_SEGMENT_SQL = """
SELECT c_mktsegment, AVG(c_acctbal) AS c_acctbal_avg FROM customer GROUP BY 1
"""


def ship_month_grains(spark: SparkSession, folder: str) -> DataFrame:
    """Line revenue per ship month with the month's quarter start and year."""
    return sq.query(sales_view(spark, folder),
                    ["l_shipdate_year", "l_shipdate_quarter", "l_shipdate_month"], ["l_extendedprice_sum"])


SHIP_MONTH_GRAINS_SQL = """
SELECT CAST(year(l_shipdate) AS INTEGER) AS l_shipdate_year,
       CAST(date_trunc('quarter', l_shipdate) AS DATE) AS l_shipdate_quarter,
       CAST(date_trunc('month', l_shipdate) AS DATE) AS l_shipdate_month,
       SUM(l_extendedprice) AS l_extendedprice_sum
FROM lineitem GROUP BY 1, 2, 3
"""


def monthly_line_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Line revenue per ship month in month order (NULL month last)."""
    return sq.query(sales_view(spark, folder), ["l_shipdate_month"], ["l_extendedprice_sum"],
                    order_by=["l_shipdate_month"], descending=False)


MONTHLY_LINE_REVENUE_SQL = """
SELECT CAST(date_trunc('month', l_shipdate) AS DATE) AS l_shipdate_month,
       SUM(l_extendedprice) AS l_extendedprice_sum
FROM lineitem GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def quantity_by_returnflag_and_year(spark: SparkSession, folder: str) -> DataFrame:
    """Line quantity by return flag and ship year, ordered by year then flag."""
    result = sq.query(sales_view(spark, folder), ["l_returnflag", "l_shipdate_year"], ["l_quantity_sum"])
    return result.orderBy(F.col("l_shipdate_year").asc_nulls_last(), F.col("l_returnflag").asc_nulls_last())


QUANTITY_BY_RETURNFLAG_AND_YEAR_SQL = """
SELECT l_returnflag, CAST(year(l_shipdate) AS INTEGER) AS l_shipdate_year, SUM(l_quantity) AS l_quantity_sum
FROM lineitem GROUP BY 1, 2 ORDER BY 2 NULLS LAST, 1 NULLS LAST
"""


def revenue_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Line revenue by part brand through a parent keyed by (part, supplier)."""
    return sq.query(parts_view(spark, folder), ["p_brand"], ["l_extendedprice_sum"])


REVENUE_BY_BRAND_SQL = """
WITH ps AS (
  SELECT p.l_partkey, p.l_suppkey, pt.p_brand
  FROM (SELECT DISTINCT l_partkey, l_suppkey FROM lineitem) p
  LEFT JOIN part pt ON p.l_partkey = pt.p_partkey
)
SELECT ps.p_brand, SUM(l.l_extendedprice) AS l_extendedprice_sum
FROM lineitem l JOIN ps ON l.l_partkey = ps.l_partkey AND l.l_suppkey = ps.l_suppkey
GROUP BY 1
"""


def order_and_line_value_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Order value and line revenue per segment, each row counted at its own grain."""
    return sq.query(sales_view(spark, folder), ["c_mktsegment"], ["o_totalprice_sum", "l_extendedprice_sum"])


ORDER_AND_LINE_VALUE_BY_SEGMENT_SQL = """
WITH o AS (
  SELECT c.c_mktsegment AS seg, SUM(o.o_totalprice) AS o_totalprice_sum
  FROM orders o LEFT JOIN customer c ON o.o_custkey = c.c_custkey GROUP BY 1
), l AS (
  SELECT c.c_mktsegment AS seg, SUM(l.l_extendedprice) AS l_extendedprice_sum
  FROM lineitem l LEFT JOIN orders o ON l.l_orderkey = o.o_orderkey
  LEFT JOIN customer c ON o.o_custkey = c.c_custkey GROUP BY 1
)
SELECT COALESCE(o.seg, l.seg) AS c_mktsegment, o.o_totalprice_sum, l.l_extendedprice_sum
FROM o FULL OUTER JOIN l ON o.seg IS NOT DISTINCT FROM l.seg
"""


def large_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segments whose order value exceeds 60 million: a filter after aggregation."""
    return sq.query(sales_view(spark, folder), ["c_mktsegment"], ["o_totalprice_sum"],
                    where="o_totalprice_sum > 60000000")


LARGE_SEGMENTS_SQL = """
SELECT * FROM (
  SELECT c.c_mktsegment, SUM(o.o_totalprice) AS o_totalprice_sum
  FROM orders o LEFT JOIN customer c ON o.o_custkey = c.c_custkey GROUP BY 1
) WHERE o_totalprice_sum > 60000000
"""


def top_segment_years(spark: SparkSession, folder: str) -> DataFrame:
    """The ten (segment, order year) groups with the largest order value, ranked."""
    return sq.query(sales_view(spark, folder), ["c_mktsegment", "o_orderdate_year"], ["o_totalprice_sum"],
                    order_by=["o_totalprice_sum"], descending=True, limit=10)


TOP_SEGMENT_YEARS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY o_totalprice_sum DESC NULLS LAST, c_mktsegment NULLS LAST,
                               o_orderdate_year NULLS LAST) AS INTEGER) AS rank, *
FROM (
  SELECT c.c_mktsegment, CAST(year(o.o_orderdate) AS INTEGER) AS o_orderdate_year,
         SUM(o.o_totalprice) AS o_totalprice_sum
  FROM orders o LEFT JOIN customer c ON o.o_custkey = c.c_custkey GROUP BY 1, 2
)
ORDER BY rank LIMIT 10
"""


def top_customers_by_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 customer names by total order value."""
    return sq.query(sales_view(spark, folder), ["c_name"], ["o_totalprice_sum"],
                    order_by=["o_totalprice_sum"], descending=True, limit=10)


TOP_CUSTOMERS_BY_ORDER_VALUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY o_totalprice_sum DESC NULLS LAST, c_name NULLS LAST) AS INTEGER) AS rank, *
FROM (
  SELECT c.c_name, SUM(o.o_totalprice) AS o_totalprice_sum
  FROM orders o LEFT JOIN customer c ON o.o_custkey = c.c_custkey GROUP BY 1
)
ORDER BY rank LIMIT 10
"""


def quarter_bounds(as_of: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """Half-open [start, end) of the calendar quarter holding ``as_of``."""
    first_month = 3 * ((as_of.month - 1) // 3) + 1
    start = dt.datetime(as_of.year, first_month, 1)
    end = dt.datetime(as_of.year + (first_month + 3 > 12), (first_month + 2) % 12 + 1, 1)
    return start, end


def revenue_by_segment_in_quarter(spark: SparkSession, folder: str,
                                  as_of: dt.datetime = dt.datetime(1996, 12, 31, 23, 59, 59)) -> DataFrame:
    """Revenue by segment for the quarter holding ``as_of``; the period filters orders first."""
    start, end = quarter_bounds(as_of)
    od = F.col("o_orderdate")
    period = [(od >= ntz(start)) & (od < ntz(end))]
    return sq.query(sales_view(spark, folder), ["c_mktsegment"], ["o_totalprice_sum"],
                    filters={"orders": period})


REVENUE_BY_SEGMENT_IN_QUARTER_SQL = """
SELECT c.c_mktsegment, SUM(o.o_totalprice) AS o_totalprice_sum
FROM orders o LEFT JOIN customer c ON o.o_custkey = c.c_custkey
WHERE o.o_orderdate >= TIMESTAMP '1996-10-01' AND o.o_orderdate < TIMESTAMP '1997-01-01'
GROUP BY 1
"""


def stored_question_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the model's stored example questions; each passes when it returns rows."""
    questions = {
        "revenue_by_segment": revenue_by_segment,
        "top_customers_by_order_value": top_customers_by_order_value,
        "monthly_line_revenue": monthly_line_revenue,
        "order_value_by_priority": order_value_by_priority,
        "quantity_by_returnflag_and_year": quantity_by_returnflag_and_year,
        "price_quantity_by_segment_year": price_quantity_by_segment_year,
    }
    counts = None
    for name, job in questions.items():
        one = job(spark, folder).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("question_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts.withColumn("status", F.when(F.col("row_count") > 0, "PASS").otherwise("FAIL"))


def trade_view(spark: SparkSession, folder: str) -> sq.SemanticView:
    """The sales tables up to nation and region, and shipments by destination nation."""
    t = Tables(spark, folder)
    return sq.SemanticView(
        tables={n: t.get(n) for n in ("lineitem", "orders", "customer", "shipments", "nation", "region")},
        relationships=(
            sq.Relationship.of("lineitem", "l_orderkey", "orders", "o_orderkey"),
            sq.Relationship.of("orders", "o_custkey", "customer", "c_custkey"),
            sq.Relationship.of("customer", "c_nationkey", "nation", "n_nationkey"),
            sq.Relationship.of("shipments", "sh_nationkey", "nation", "n_nationkey"),
            sq.Relationship.of("nation", "n_regionkey", "region", "r_regionkey"),
        ),
        name="TRADE",
    )


def run_stored_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every stored question of the trade model, with one scan per metric table."""
    return stored_questions.run_stored_questions(trade_view(spark, folder), Tables(spark, folder).stored_questions)


def metric_totals_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each model metric passes when its grand total is neither NULL nor zero."""
    t = Tables(spark, folder)
    orders = t.orders.agg(F.sum("o_totalprice").alias("o_totalprice_sum"))
    lines = t.lineitem.agg(
        F.sum("l_quantity").alias("l_quantity_sum"),
        F.sum("l_extendedprice").alias("l_extendedprice_sum"),
        F.sum("l_discount").alias("l_discount_sum"),
    )
    long_form = (
        orders.unpivot([], ["o_totalprice_sum"], "metric", "total")
        .unionByName(lines.unpivot([], ["l_quantity_sum", "l_extendedprice_sum", "l_discount_sum"],
                                   "metric", "total"))
    )
    return long_form.withColumn(
        "status", F.when(F.col("total").isNotNull() & (F.col("total") != 0), "PASS").otherwise("FAIL"))


METRIC_TOTALS_CHECK_SQL = """
WITH t AS (
  SELECT 'o_totalprice_sum' AS metric, SUM(o_totalprice) AS total FROM orders
  UNION ALL SELECT 'l_quantity_sum', SUM(l_quantity) FROM lineitem
  UNION ALL SELECT 'l_extendedprice_sum', SUM(l_extendedprice) FROM lineitem
  UNION ALL SELECT 'l_discount_sum', SUM(l_discount) FROM lineitem
)
SELECT metric, total, CASE WHEN total IS NOT NULL AND total <> 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM t
"""


def export_revenue_csv(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write revenue by segment as CSV with a header and read the folder back."""
    from semcat.session import new_work_dir

    target = target or new_work_dir(spark, "revenue-csv")
    export_csv(revenue_by_segment(spark, folder), target)
    return spark.read.option("header", True).schema("c_mktsegment string, o_totalprice_sum double").csv(target)
