"""Answer many stored questions over one semantic view together.

A stored question is a row: metrics, dimensions and a period. Questions are
checked against the view first; that needs names and types only. The metrics of
all sound questions are then grouped by their table. Each such table is read and
joined to its parents once, however many questions use it.

Its rows are first summed by a few sets of columns, as in GROUPING SETS. One set
serves many questions: it holds the dimensions of all of them, and for a period
column the span between two neighbouring bounds of their periods. The questions
are then answered from these sums, which are few where the dimensions have few
values. So a row is handled once per set, not once per question.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import reduce
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from semcat.functions.clock import day
from semcat.operators.semantic import Member, SemanticError, SemanticView

RESULT = "stored_question_id long, status string, metric string, group_values array<string>, value double"
SHARED_GROUPS = 100_000
DATES = (T.DateType, T.TimestampType, T.TimestampNTZType)


@dataclass(frozen=True)
class Grouping:
    """What questions on one table can share: the dimensions, as members, and the period."""

    dimensions: tuple[Member, ...]
    period: Member | None
    start: object
    end: object

    @property
    def bounded(self) -> bool:
        return self.period is not None and not (self.start is None and self.end is None)


@dataclass
class TablePlan:
    """All that is asked of one metric table: groupings by number, and (question, metric, grouping) requests."""

    groupings: dict[Grouping, int] = field(default_factory=dict)
    requests: list[tuple[int, Member, int]] = field(default_factory=list)


def _dimension(view: SemanticView, name: str | None) -> Member:
    """A text column or a grain of a date column."""
    member = view.dimension(name or "")
    if member.kind == "DIMENSION" and not isinstance(view.tables[member.table].schema[member.column].dataType, T.StringType):
        raise SemanticError(f"{name!r} is not a text column")
    return member


def _date_column(view: SemanticView, name: str) -> Member:
    member = view.dimension(name)
    if member.kind != "DIMENSION" or not isinstance(view.tables[member.table].schema[member.column].dataType, DATES):
        raise SemanticError(f"{name!r} is not a date column")
    return member


def plan_questions(view: SemanticView, questions) -> tuple[dict[str, TablePlan], list[int]]:
    """What to compute per metric table for the question rows, and the ids of the questions that the view cannot answer."""
    plans: dict[str, TablePlan] = {}
    errors = []
    for q in questions:
        try:
            metrics = {m.name: m for m in (view.metric(name or "") for name in q.metrics or ())}
            if not metrics:
                raise SemanticError("no metric")
            dimensions = tuple(_dimension(view, name) for name in q.dimensions or ())
            period = None if q.period_column is None else _date_column(view, q.period_column)
            used = {m.table for m in (*dimensions, *([period] if period else ()))}
            for table in {m.table for m in metrics.values()}:
                view.join_tree(table, used)
        except SemanticError:
            errors.append(q.stored_question_id)
            continue
        grouping = Grouping(dimensions, period, q.period_from if period else None, q.period_to if period else None)
        for metric in metrics.values():
            plan = plans.setdefault(metric.table, TablePlan())
            plan.requests.append((q.stored_question_id, metric, plan.groupings.setdefault(grouping, len(plan.groupings))))
    return plans, errors


def _wide_rows(view: SemanticView, table: str, members: set[Member]) -> DataFrame:
    """The rows of ``table``, each once, with the columns of all members named ``table.column``."""
    tree = view.join_tree(table, {m.table for m in members})
    needed: dict[str, set[str]] = {table: set()}
    for m in members:
        needed.setdefault(m.table, set()).add(m.column)
    for rel in tree:
        needed.setdefault(rel.child, set()).update(c for c, _ in rel.pairs)
        needed.setdefault(rel.parent, set()).update(p for _, p in rel.pairs)

    def joined(t: str) -> tuple[DataFrame, bool]:
        """The rows of ``t`` with all their parents, and whether some join among them is inner."""
        rows, strict = view.tables[t].select(*(F.col(c).alias(f"{t}.{c}") for c in sorted(needed[t]))), False
        for rel in (r for r in tree if r.child == t):
            # parents are joined to theirs first, so that the largest table is shuffled once
            parents, inner = joined(rel.parent)
            inner = inner or rel.join_type == "inner"
            on = [F.col(f"`{rel.child}.{c}`") == F.col(f"`{rel.parent}.{p}`") for c, p in rel.pairs]
            rows, strict = rows.join(parents, on, "inner" if inner else "left"), strict or inner
        return rows, strict

    return joined(table)[0]


def _value(member: Member) -> Column:
    """The member's value in a wide row."""
    return replace(member, column=f"`{member.table}.{member.column}`").expression()


def _span(view: SemanticView, period: Member, bounds: list) -> Column:
    """How many of the sorted ``bounds`` are at or before the period column; NULL for NULL."""
    at = F.col(f"`{period.table}.{period.column}`")
    days = F.array(*map(day, bounds)).cast(T.ArrayType(view.tables[period.table].schema[period.column].dataType))
    return F.when(at.isNotNull(), F.size(F.filter(days, lambda b: b <= at)))


def count_values(view: SemanticView, members: set[Member]) -> dict[Member, int]:
    """About how many values each dimension has, from one pass over each table."""
    counts = {}
    for table in sorted({m.table for m in members}):
        own = sorted((m for m in members if m.table == table), key=repr)
        counts |= zip(own, view.tables[table].agg(*(F.approx_count_distinct(m.expression()) for m in own)).first())
    return counts


def shared_sets(asked: set[frozenset], counts: dict, limit: int = SHARED_GROUPS) -> list[frozenset]:
    """Few column sets that hold all ``asked`` ones. Sets are merged while they have at most ``limit`` groups."""
    groups = lambda columns: prod(counts[c] + 1 for c in columns)
    sets: list[frozenset] = []
    for columns in sorted(asked, key=lambda c: (-groups(c), sorted(map(repr, c)))):
        i = next((i for i, s in enumerate(sets) if groups(s | columns) <= limit), None)
        if i is None:
            sets.append(columns)
        else:
            sets[i] |= columns
    return sets


def answer_table(view: SemanticView, table: str, plan: TablePlan) -> DataFrame:
    """(stored_question_id, metric, group_values, value) of all requests on one metric table, from one scan of it."""
    spark = view.tables[table].sparkSession
    dimensions = sorted({d for g in plan.groupings for d in g.dimensions}, key=repr)
    periods = {g.period for g in plan.groupings if g.period}
    bounds = {p: sorted({b for g in plan.groupings if g.period == p for b in (g.start, g.end) if b is not None}) for p in sorted(periods, key=repr)}
    bounds = {p: b for p, b in bounds.items() if b}
    numbers = sorted({m.column for _, m, _ in plan.requests})
    rows = _wide_rows(view, table, {*dimensions, *periods} | {Member(c, table, c, "FACT") for c in numbers})

    # a date column is a dimension by its days and a period column by its spans
    spans = {p: replace(p, kind="PERIOD") for p in bounds}
    columns = {g: frozenset(g.dimensions) | ({spans[g.period]} if g.bounded else set()) for g in plan.groupings}
    sets = shared_sets(set(columns.values()), count_values(view, set(dimensions)) | {spans[p]: len(b) + 1 for p, b in bounds.items()})
    set_of = {g: next(i for i, s in enumerate(sets) if c <= s) for g, c in columns.items()}

    keys = {d: f"d{i}" for i, d in enumerate(dimensions)} | {s: f"p{i}" for i, s in enumerate(spans.values())}
    values = [f"v{i}" for i in range(len(numbers))]
    prepared = rows.select(*(_value(d).alias(keys[d]) for d in dimensions), *(_span(view, p, b).alias(keys[spans[p]]) for p, b in bounds.items()),
                           *(F.col(f"`{table}.{c}`").alias(v) for c, v in zip(numbers, values)))
    # a step of its own: beside the explode, the values above would be computed again for every set
    dealt = prepared.select("*", F.explode(F.array(*map(F.lit, range(len(sets))))).alias("set"))
    held = [F.when(F.col("set").isin([i for i, s in enumerate(sets) if m in s]), F.col(k)).alias(k) for m, k in keys.items()]
    sums = dealt.groupBy("set", *held).agg(*(x for i, v in enumerate(values) for x in (F.sum(v).alias(f"s{i}"), F.count(v).alias(f"n{i}"))))

    # each grouping takes the sums of its set within its period
    place = {s: i for i, s in enumerate(spans.values())}
    since = lambda g: 0 if g.start is None else bounds[g.period].index(g.start) + 1
    until = lambda g: len(bounds[g.period]) if g.end is None else bounds[g.period].index(g.end)
    wanted = spark.createDataFrame(
        [(i, set_of[g], [dimensions.index(d) for d in g.dimensions], *((place[spans[g.period]], since(g), until(g)) if g.bounded else (None, None, None)))
         for g, i in plan.groupings.items()], "grouping int, of_set int, places array<int>, period int, since int, until int")
    texts = F.array(*(F.col(keys[d]).cast("string") for d in dimensions)).cast("array<string>").alias("texts")
    at = F.array(*(F.col(keys[s]) for s in spans.values())).cast("array<int>").alias("spans")
    within = F.col("period").isNull() | F.get("spans", F.col("period")).between(F.col("since"), F.col("until"))
    totals = [x for i in range(len(numbers)) for x in (F.sum(f"s{i}").cast("double").alias(f"s{i}"), F.sum(f"n{i}").alias(f"n{i}"))]
    groups = (sums.select("set", texts, at, *(f"{x}{i}" for i in range(len(numbers)) for x in "sn"))
              .join(F.broadcast(wanted), (F.col("set") == F.col("of_set")) & within)
              .groupBy("grouping", F.transform("places", lambda i: F.get("texts", i)).alias("group_values")).agg(*totals))
    totals = groups.select("grouping", "group_values", F.explode(F.array(*(F.struct(
        F.lit(c).alias("column"), F.col(f"s{i}").alias("total"), F.col(f"n{i}").alias("n")) for i, c in enumerate(numbers)))).alias("t"))
    requests = spark.createDataFrame(
        [(q, m.name, m.column, m.aggregate, g) for q, m, g in plan.requests],
        "stored_question_id long, metric string, wanted string, aggregate string, g int")
    return (totals.join(F.broadcast(requests), (F.col("grouping") == F.col("g")) & (F.col("t.column") == F.col("wanted")))
            .select("stored_question_id", "metric", "group_values",
                    F.when(F.col("aggregate") == "sum", F.col("t.total")).otherwise(F.try_divide("t.total", "t.n")).alias("value")))


def run_stored_questions(view: SemanticView, questions: DataFrame) -> DataFrame:
    """(stored_question_id, status, metric, group_values, value) of every question.

    A question that the view cannot answer has one row with status ERROR, one
    that finds no rows has one with FAIL. The others PASS, with one row per
    metric and group. Member names ignore case; a metric named twice counts
    once. Only the questions, which are definitions, are read to the driver.
    """
    spark = questions.sparkSession
    definitions = questions.select("stored_question_id", "dimensions", "metrics", "period_column", "period_from", "period_to")
    plans, errors = plan_questions(view, definitions.toLocalIterator())
    answers = [answer_table(view, table, plan) for table, plan in sorted(plans.items())]
    nothing = spark.createDataFrame([], "stored_question_id long, metric string, group_values array<string>, value double")
    found = reduce(DataFrame.unionByName, answers, nothing)
    failed = spark.createDataFrame([(e,) for e in errors], "failed long")
    status = F.when(F.col("metric").isNotNull(), "PASS").when(F.col("failed").isNotNull(), "ERROR").otherwise("FAIL")
    return (questions.select("stored_question_id").join(found, "stored_question_id", "left")
            .join(F.broadcast(failed), F.col("stored_question_id") == F.col("failed"), "left")
            .select("stored_question_id", status.alias("status"), "metric", "group_values", "value"))
