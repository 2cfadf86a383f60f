"""Find keys and joins of source tables from their data instead of their column names.

Both searches turn rows into (column, value) pairs once and then work on
counts, so the number of passes does not grow with the number of column pairs.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from semcat.session import cut_lineage


SOME_ROWS = 5_000
CELLS_PER_TASK = 2_000_000


def _joinable(df: DataFrame) -> list[tuple[str, str]]:
    """(column, i or t) of the integer and text columns."""
    kinds = {f.name: "i" if isinstance(f.dataType, T.IntegralType) else "t" if isinstance(f.dataType, T.StringType) else "" for f in df.schema}
    return [(c, k) for c, k in kinds.items() if k]


def column_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(column number, kind, value, n) of every distinct non-null value of the integer and text columns, from one pass per table."""
    parts, number = [], 0
    for df in tables.values():
        cells = []
        for c, kind in _joinable(df):
            cells.append(F.struct(F.lit(number).alias("column"), F.lit(kind).alias("kind"), F.col(f"`{c}`").cast("string").alias("value")))
            number += 1
        if cells:
            parts.append(df.select(F.explode(F.array(*cells)).alias("c")).select("c.*").where("value IS NOT NULL")
                         .groupBy("column", "kind", "value").agg(F.count(F.lit(1)).alias("n")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def discover_joins(tables: Mapping[str, DataFrame]) -> DataFrame:
    """How many values every column shares with every other, over all integer and text columns of the tables.

    One row per ordered pair of columns that share a value: (from_table,
    from_column, to_table, to_column, from_values, shared_values, match_share, to_unique).
    ``match_share`` is the share of the from column's distinct values that the to column
    holds too; ``to_unique`` says that the to column has neither nulls nor
    repeated values. Integers of any width compare by value, texts exactly.

    Each value is mapped once to the set of columns that hold it. There are few
    different sets, so the pairs are formed from their counts, not per value.
    """
    names = [(t.lower(), c.lower()) for t, df in tables.items() for c, _ in _joinable(df)]
    spark = next(iter(tables.values())).sparkSession
    values = cut_lineage(column_values(tables), "values")
    holders = (values.groupBy("kind", "value").agg(F.sort_array(F.collect_set("column")).alias("columns"))
               .groupBy("columns").agg(F.count(F.lit(1)).alias("n")))
    held = holders.select("columns", "n", F.explode("columns").alias("a")).select("n", "a", F.explode("columns").alias("b"))
    shared = held.groupBy("a", "b").agg(F.sum("n").alias("shared_values"))
    rows = None
    for t, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t.lower()).alias("table"), "rows")
        rows = one if rows is None else rows.unionByName(one)
    columns = spark.createDataFrame([(i, *n) for i, n in enumerate(names)], "column int, table string, name string")
    facts = (values.groupBy("column").agg(F.count(F.lit(1)).alias("values"), F.sum("n").alias("filled"))
             .join(F.broadcast(columns), "column").join(F.broadcast(rows), "table"))
    side = lambda p: facts.select(F.col("column").alias(p), F.col("table").alias(f"{p}_table"), F.col("name").alias(f"{p}_column"),
                                  F.col("values").alias(f"{p}_values"), (F.col("values") == F.col("rows")).alias(f"{p}_unique"))
    return (shared.where("a != b").join(F.broadcast(side("a")), "a").join(F.broadcast(side("b")), "b")
            .select(F.col("a_table").alias("from_table"), F.col("a_column").alias("from_column"), F.col("b_table").alias("to_table"),
                    F.col("b_column").alias("to_column"), F.col("a_values").alias("from_values"), "shared_values",
                    (F.col("shared_values") / F.col("a_values")).alias("match_share"), F.col("b_unique").alias("to_unique")))


def _comparable(field: T.StructField) -> Column:
    """The column with 0.0 and -0.0 alike; NaN equals NaN already."""
    c = F.col(f"`{field.name}`")
    return c + F.lit(0.0).cast(field.dataType) if isinstance(field.dataType, T.FractionalType) else c


def _unique_sets(df: DataFrame, sets: list[tuple[str, ...]], one_in: int = 1) -> list[tuple[str, ...]]:
    """Those column sets on which no two rows agree, from one pass over ``df``.

    Rows are compared by 128-bit hashes. With ``one_in``, only one in so many
    values of a set's first column is looked at: all rows that share such a value
    are there, so repeated rows show as soon as there are more than a few, at a fraction of the work.
    """
    size, names = len(sets[0]), sorted({c for s in sets for c in s})
    hashed = df.select(*(F.array(*(F.xxhash64(F.lit(seed), F.col(f"`{c}`")) for c in names)).alias(f"h{seed}") for seed in (0, 1)))
    # the sets as places in the lists of hashes, each with its number at the end: data, so that the plan stays small
    listed = F.expr(f"array({', '.join(f'array({', '.join(map(str, [*map(names.index, s), i]))})' for i, s in enumerate(sets))})")
    if one_in > 1:
        listed = F.filter(listed, lambda s: F.pmod(F.get("h0", s[0]), F.lit(one_in)) == 0)
    both = lambda s: [F.xxhash64(*(F.get(h, s[k]) for k in range(size))).alias(h) for h in ("h0", "h1")]
    cells = F.transform(listed, lambda s: F.struct(s[size].alias("set"), *both(s)))
    again = (hashed.select(F.explode(cells).alias("c")).groupBy("c.set", "c.h0", "c.h1").agg(F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("set").distinct().collect())
    return [s for i, s in enumerate(sets) if i not in {r.set for r in again}]


def _bits(field: T.StructField) -> Column:
    """64 bits that tell values apart: whole numbers as they are, others by a hash, which is one to one up to eight bytes."""
    c = F.col(f"`{field.name}`")
    return c.cast("long") if isinstance(field.dataType, T.IntegralType) else F.xxhash64(F.lit(1), c)


def _repeated_sets(df: DataFrame, sets: list[tuple[str, ...]], n_rows: int) -> DataFrame:
    """(set): the numbers of those ``sets`` on which some rows agree; all sets begin with the same column.

    Rows that agree on a set agree on its first column. So the rows are dealt out
    once by that column and compared where they lie, instead of sending every row
    once for every set. A task compares about ``CELLS_PER_TASK`` rows and sets.
    """
    lead, names = sets[0][0], sorted({c for s in sets for c in s})
    fields = {f.name: f for f in df.schema.fields}
    rows = df.select(F.xxhash64(F.col(f"`{lead}`")).alias("lead"), F.array(*(_bits(fields[c]) for c in names)).alias("bits"))
    rows = rows.repartition(n_rows * len(sets) // CELLS_PER_TASK + 1, "lead")
    listed = F.array(*(F.struct(F.lit(i).alias("set"), *(F.get("bits", F.lit(names.index(c))).alias(f"b{k}") for k, c in enumerate(s)))
                       for i, s in enumerate(sets)))
    return (rows.select("lead", F.explode(listed).alias("c")).groupBy("lead", "c.set", *(f"c.b{k}" for k in range(len(sets[0]))))
            .agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("set"))


def _keys_among(df: DataFrame, sets: list[tuple[str, ...]], n_rows: int) -> list[tuple[str, ...]]:
    """Those column sets of one size on which no two of all rows agree."""
    left = []
    for lead in dict.fromkeys(s[0] for s in sets):
        led = [s for s in sets if s[0] == lead]
        again = {r.set for r in _repeated_sets(df, led, n_rows).distinct().collect()}
        left += [s for i, s in enumerate(led) if i not in again]
    return left


def minimal_keys(df: DataFrame, max_columns: int = 3) -> list[tuple[str, ...]]:
    """Every minimal set of at most ``max_columns`` columns without nulls that tells all rows apart.

    The search goes level by level and leaves out supersets of the keys found.
    Two bounds prune the rest without a pass: a set cannot be a key if the numbers of
    distinct values of its columns multiply to less than the number of rows.
    """
    fields = df.schema.fields
    df = df.select(*(_comparable(f).alias(f.name) for f in fields))
    # two equal rows among some already refute a set; only the rest needs all rows
    some = cut_lineage(df.limit(SOME_ROWS), "some-rows")
    aggregates = [x for i, f in enumerate(fields) for x in (F.count(F.col(f"`{f.name}`")).alias(f"f{i}"),
                                                              F.approx_count_distinct(F.col(f"`{f.name}`"), 0.02).alias(f"d{i}"))]
    seen = df.agg(F.count(F.lit(1)).alias("rows"), *aggregates).first()
    full = [i for i in range(len(fields)) if seen[f"f{i}"] == seen["rows"]]
    keys: list[tuple[int, ...]] = []
    for size in range(1, max_columns + 1):
        sets = []
        for s in combinations(full, size):
            room = 1.0
            for i in s:
                room *= 1.2 * seen[f"d{i}"] + 1
            if room >= seen["rows"] and not any(set(k) <= set(s) for k in keys):
                sets.append(s)
        # the column with most values leads, so that looking at some of its values tells most
        lead = lambda s: tuple(fields[i].name for i in sorted(s, key=lambda i: -seen[f"d{i}"]))
        by_name = {lead(s): s for s in sets}
        left = list(by_name)
        for rows, one_in in ((some, 1), (df, 64)) if seen["rows"] > 8 * SOME_ROWS else ():
            left = _unique_sets(rows, left, one_in) if left else []
        left = _keys_among(df, left, seen["rows"])
        keys += [by_name[s] for s in left]
    return [tuple(fields[i].name for i in k) for k in keys]


def discover_table_keys(tables: Mapping[str, DataFrame], max_columns: int = 3) -> DataFrame:
    """(table_name, key_columns) of every minimal key of the tables, columns in table order. An empty table has each single column as a key."""
    spark = next(iter(tables.values())).sparkSession
    rows = [(t.lower(), list(k)) for t, df in tables.items() for k in minimal_keys(df, max_columns)]
    return spark.createDataFrame(rows, "table_name string, key_columns array<string>")
