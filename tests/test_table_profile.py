"""Keys and joins found in the data equal comparing all column sets and pairs directly."""

from itertools import combinations

import pandas as pd
import pytest

from semcat.operators.table_profile import _repeated_sets, discover_joins, discover_table_keys
from semcat.plans import model_jobs


def plain_keys(df, most=3):
    keys = []
    for n in range(1, most + 1):
        for s in combinations(range(df.shape[1]), n):
            part = df.iloc[:, list(s)]
            if not any(set(k) <= set(s) for k in keys) and not part.isna().any().any() and not part.duplicated().any():
                keys.append(s)
    return {tuple(df.columns[i] for i in k) for k in keys}


def frames(folder):
    return {n: pd.read_parquet(f"{folder}/{n}.parquet") for n in model_jobs.SOURCE_TABLES}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_joins_equal_comparing_pairs(spark, data_root, folder):
    values, rows = {}, {}
    for t, df in frames(f"{data_root}/{folder}").items():
        for c in df.columns:
            cells = df[c].dropna()
            kind = "t" if cells.map(lambda v: isinstance(v, str)).all() else "i"
            if kind == "t" or c.endswith(("key", "linenumber", "size")):
                values[t, c], rows[t, c] = {(kind, v if kind == "t" else int(v)) for v in cells}, len(df)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in model_jobs.discover_joins(spark, f"{data_root}/{folder}").collect()}
    expected = {(*a, *b): (len(x), len(x & y), len(x & y) / len(x), len(y) == rows[b])
                for a, x in values.items() for b, y in values.items() if a != b and x & y}
    numeric = {k for k in found if (k[0], k[1]) not in values or (k[2], k[3]) not in values}
    assert {k: v for k, v in found.items() if k not in numeric} == expected


def test_keys_equal_trying_all_sets(spark, sf0001):
    found = {}
    for r in model_jobs.discover_table_keys(spark, sf0001).collect():
        found.setdefault(r.table_name, set()).add(tuple(r.key_columns))
    assert found == {t: k for t, df in frames(sf0001).items() if (k := plain_keys(df))}


def test_keys_of_odd_tables(spark):
    table = spark.createDataFrame([(1, 0.0, "a", None), (2, -0.0, "A", 1), (3, float("nan"), "a ", 2), (4, float("nan"), "b", 3)],
                                  "i int, f double, t string, n int")
    twice = spark.createDataFrame([(1, "x"), (1, "x")], "i int, t string")
    found = {(r.table_name, tuple(r.key_columns)) for r in discover_table_keys({"One": table, "twice": twice}).collect()}
    assert found == {("one", ("i",)), ("one", ("t",))}
    wide = spark.range(30_000).selectExpr("cast(id % 200 as int) a", "cast(id div 200 as int) b", "cast(id as string) c", "id % 7 d", "id div 29999 e")
    assert {tuple(r.key_columns) for r in discover_table_keys({"w": wide}).collect()} == {("c",), ("a", "b")}
    joins = {(r.from_column, r.to_column): (r.shared_values, r.to_unique) for r in discover_joins({"One": table}).collect()}
    assert joins == {("i", "n"): (3, False), ("n", "i"): (3, True)}


def test_sets_with_the_same_first_column_share_one_exchange(spark):
    rows = spark.range(1_000).selectExpr("id div 2 a", "id % 2 b", "cast(id % 4 as string) c", "1 d")
    repeated = _repeated_sets(rows, [("a", "b"), ("a", "c"), ("a", "d")], 2_000_000)
    assert {r.set for r in repeated.collect()} == {2}
    assert repeated._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1
