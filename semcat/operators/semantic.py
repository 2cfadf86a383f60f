"""Semantic views and the semantic query: metrics by dimensions across joins.

A semantic view binds source tables under aliases and declares child-to-parent
relationships between them. Members are named after columns:

* a dimension is a column name (``c_mktsegment``); a date or timestamp column
  also has the calendar grains ``<col>_year`` (integer), ``<col>_quarter`` and
  ``<col>_month`` (first day of the period, a date);
* a metric is ``<col>_sum`` or ``<col>_avg`` of one numeric column of one table;
* a fact is a row-level numeric column, selected without aggregation.

A member found in two tables must be written ``alias.name``.

Query rules:

1. A metric is aggregated over the rows of its own table. Joining every table
   first would repeat an order once per line and inflate its sums, so each
   metric table is planned separately.
2. Dimensions are reached only by child-to-parent joins. Joins are left outer
   (orphans fall into a NULL group) unless the relationship says inner.
3. A dimension that is not reachable from a metric's table (it is finer, or
   unconnected) is an error, as is a table reached by two shortest paths.
4. Metrics of several tables are combined per dimension tuple; a tuple missing
   on one side gets NULL there, not zero.
5. A request with only dimensions starts from the finest table it names and
   returns the distinct combinations.
6. Order of work: period filters on source tables, aggregation, result filter,
   sort, limit.

Plan shape: sums and averages are decomposable, so every metric table is
aggregated down to the grain of its foreign keys *before* each join (eager
aggregation). The join to a parent then sees one row per key instead of one
per child row, which keeps the shuffles small when the child is a fact table
many times the size of the dimension it joins.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass, field, replace
from typing import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRAINS = ("year", "quarter", "month")
AGGREGATES = ("sum", "avg")


class SemanticError(ValueError):
    """A request the semantic view cannot answer without changing its meaning."""


@dataclass(frozen=True)
class Relationship:
    """Child-to-parent join: child columns equal parent columns, pairwise, ANDed."""

    child: str
    parent: str
    pairs: tuple[tuple[str, str], ...]
    join_type: str = "left"

    @staticmethod
    def of(child: str, child_cols, parent: str, parent_cols, join_type: str = "left") -> "Relationship":
        if isinstance(child_cols, str):
            child_cols = (child_cols,)
        if isinstance(parent_cols, str):
            parent_cols = (parent_cols,)
        if len(child_cols) != len(parent_cols):
            raise SemanticError("relationship needs as many child as parent columns")
        return Relationship(child, parent, tuple(zip(child_cols, parent_cols)), (join_type or "left").lower())


@dataclass(frozen=True)
class Member:
    """A resolved member: the table it lives on and how it is computed."""

    name: str
    table: str
    column: str
    kind: str  # DIMENSION, TIME_GRAIN, FACT or METRIC
    grain: str | None = None
    aggregate: str | None = None

    def expression(self) -> Column:
        """Row-level expression over the member's table (before aggregation)."""
        c = F.col(self.column)
        if self.grain == "year":
            return F.year(c)
        if self.grain in ("quarter", "month"):
            return F.trunc(F.to_date(c), self.grain)
        return c


@dataclass
class SemanticView:
    """Tables under aliases plus the child-to-parent relationships between them."""

    tables: Mapping[str, DataFrame]
    relationships: Sequence[Relationship] = field(default_factory=tuple)
    name: str = "view"

    # ----------------------------------------------------------- resolution
    def _columns(self, table: str) -> dict[str, T.DataType]:
        return {f.name.lower(): (f.name, f.dataType) for f in self.tables[table].schema.fields}

    def _owners(self, column: str, table: str | None) -> list[tuple[str, str, T.DataType]]:
        tables = [table] if table else list(self.tables)
        out = []
        for t in tables:
            if t not in self.tables:
                raise SemanticError(f"unknown table {t!r} in view {self.name}")
            cols = self._columns(t)
            if column.lower() in cols:
                real, dtype = cols[column.lower()]
                out.append((t, real, dtype))
        return out

    def _one_owner(self, member: str, column: str, table: str | None):
        owners = self._owners(column, table)
        if len(owners) > 1:
            raise SemanticError(
                f"member {member!r} exists in tables {sorted(o[0] for o in owners)}; write it as alias.name"
            )
        return owners[0] if owners else None

    def dimension(self, name: str) -> Member:
        table, _, bare = name.rpartition(".")
        table = table or None
        owner = self._one_owner(name, bare, table)
        if owner is not None:
            return Member(bare.lower(), owner[0], owner[1], "DIMENSION")
        base, _, grain = bare.rpartition("_")
        if grain.lower() in GRAINS and base:
            owner = self._one_owner(name, base, table)
            if owner is not None and isinstance(owner[2], (T.DateType, T.TimestampType, T.TimestampNTZType)):
                return Member(bare.lower(), owner[0], owner[1], "TIME_GRAIN", grain=grain.lower())
        raise SemanticError(f"unknown dimension {name!r} in view {self.name}")

    def metric(self, name: str) -> Member:
        table, _, bare = name.rpartition(".")
        base, _, agg = bare.rpartition("_")
        if agg.lower() not in AGGREGATES or not base:
            raise SemanticError(f"metric {name!r} must end in _sum or _avg")
        owner = self._one_owner(name, base, table or None)
        if owner is None:
            raise SemanticError(f"unknown metric {name!r} in view {self.name}")
        if not isinstance(owner[2], T.NumericType):
            raise SemanticError(f"metric {name!r} is over a non-numeric column")
        return Member(bare.lower(), owner[0], owner[1], "METRIC", aggregate=agg.lower())

    def fact(self, name: str) -> Member:
        table, _, bare = name.rpartition(".")
        owner = self._one_owner(name, bare, table or None)
        if owner is None:
            raise SemanticError(f"unknown fact {name!r} in view {self.name}")
        return Member(bare.lower(), owner[0], owner[1], "FACT")

    # ----------------------------------------------------------- join paths
    def _parents(self, table: str) -> list[Relationship]:
        return [r for r in self.relationships if r.child == table]

    def join_tree(self, root: str, targets: Iterable[str]) -> list[Relationship]:
        """Edges from ``root`` up to every target, in breadth-first order.

        Raises when a target is unreachable or reachable by two shortest paths.
        """
        dist = {root: 0}
        paths = {root: 1}
        via: dict[str, Relationship] = {}
        queue = deque([root])
        while queue:
            t = queue.popleft()
            for rel in self._parents(t):
                p = rel.parent
                if p not in dist:
                    dist[p] = dist[t] + 1
                    paths[p] = paths[t]
                    via[p] = rel
                    queue.append(p)
                elif dist[p] == dist[t] + 1:
                    paths[p] += paths[t]
        needed: set[str] = set()
        for target in targets:
            if target == root:
                continue
            if target not in dist:
                raise SemanticError(
                    f"table {target!r} is not reachable from {root!r} by child-to-parent joins"
                )
            node = target
            while node != root:
                if paths[node] > 1:
                    raise SemanticError(
                        f"table {node!r} is reachable from {root!r} by {paths[node]} paths; alias it per path"
                    )
                needed.add(node)
                node = via[node].child
        return sorted((via[t] for t in needed), key=lambda r: (dist[r.parent], r.parent))

    def finest_table(self, tables: Iterable[str]) -> str:
        """The named table from which every other named table is reachable."""
        tables = list(dict.fromkeys(tables))
        for candidate in tables:
            try:
                self.join_tree(candidate, tables)
                return candidate
            except SemanticError:
                continue
        raise SemanticError(f"no table among {tables} reaches all the others")


# --------------------------------------------------------------------------
# Planning helpers
# --------------------------------------------------------------------------


def _with_distinct_names(members: list[Member]) -> list[Member]:
    """The members, each named ``table_member`` where two tables have a member of the same name."""
    tables: dict[str, set[str]] = {}
    for m in members:
        tables.setdefault(m.name, set()).add(m.table)
    return [replace(m, name=f"{m.table}_{m.name}") if len(tables[m.name]) > 1 else m for m in members]


def _col_name(table: str, column: str) -> str:
    return f"{table}__{column}"


def _table_frame(view: SemanticView, table: str, members: list[Member], keys: set[str],
                 filters: Mapping[str, Sequence[Column]]) -> DataFrame:
    """Project one table to the member expressions and key columns it contributes."""
    df = view.tables[table]
    for cond in filters.get(table, ()):
        df = df.filter(cond)
    cols = [m.expression().alias(f"m::{m.name}") for m in members if m.table == table]
    cols += [F.col(k).alias(_col_name(table, k)) for k in sorted(keys)]
    return df.select(*cols)


def _plan_table_group(view: SemanticView, root: str, dims: list[Member], metrics: list[Member],
                      filters: Mapping[str, Sequence[Column]]) -> DataFrame:
    """Aggregate the metrics of one table by the dimensions, joining parents eagerly pre-aggregated."""
    tree = view.join_tree(root, [*(d.table for d in dims), *filters])
    keys_of: dict[str, set[str]] = {root: set()}
    for rel in tree:
        keys_of.setdefault(rel.child, set()).update(c for c, _ in rel.pairs)
        keys_of.setdefault(rel.parent, set()).update(p for _, p in rel.pairs)

    root_members = [d for d in dims if d.table == root]
    metric_cols = [F.col(m.column).alias(f"v{i}") for i, m in enumerate(metrics)]
    base = view.tables[root]
    for cond in filters.get(root, ()):
        base = base.filter(cond)
    root_df = base.select(
        *[d.expression().alias(f"m::{d.name}") for d in root_members],
        *[F.col(k).alias(_col_name(root, k)) for k in sorted(keys_of[root])],
        *metric_cols,
    )

    def partials(first: bool) -> list[Column]:
        out = []
        for i, m in enumerate(metrics):
            if first:
                out.append(F.sum(f"v{i}").alias(f"s{i}"))
                if m.aggregate == "avg":
                    out.append(F.count(f"v{i}").alias(f"c{i}"))
            else:
                out.append(F.sum(f"s{i}").alias(f"s{i}"))
                if m.aggregate == "avg":
                    out.append(F.sum(f"c{i}").alias(f"c{i}"))
        return out

    cur = root_df
    resolved = [f"m::{d.name}" for d in root_members]
    first = True
    for i, rel in enumerate(tree):
        pending = [c for c in cur.columns if "__" in c and not c.startswith("m::")]
        group_cols = list(dict.fromkeys(resolved + pending))
        if metrics:
            cur = cur.groupBy(*group_cols).agg(*partials(first))
            first = False
        else:
            cur = cur.select(*group_cols).distinct()
        parent_members = [d for d in dims if d.table == rel.parent]
        parent_df = _table_frame(view, rel.parent, parent_members, keys_of[rel.parent], filters)
        cond = [cur[_col_name(rel.child, c)] == parent_df[_col_name(rel.parent, p)] for c, p in rel.pairs]
        how = "inner" if rel.join_type == "inner" or filters.get(rel.parent) else "left"
        cur = cur.join(parent_df, on=cond, how=how)
        later = {_col_name(r.child, c) for r in tree[i + 1:] for c, _ in r.pairs}
        used = [_col_name(t, c) for pair in rel.pairs for t, c in zip((rel.child, rel.parent), pair)]
        drop = [c for c in used if c not in later]
        cur = cur.drop(*drop)
        resolved += [f"m::{d.name}" for d in parent_members]

    dim_cols = [F.col(f"`m::{d.name}`").alias(d.name) for d in dims]
    if not metrics:
        return cur.select(*dim_cols).distinct()
    group = [F.col(f"`m::{d.name}`").alias(d.name) for d in dims]
    finals = []
    for i, m in enumerate(metrics):
        s = F.sum(f"v{i}" if first else f"s{i}")
        if m.aggregate == "sum":
            finals.append(s.alias(m.name))
        else:
            c = F.count(f"v{i}") if first else F.sum(f"c{i}")
            finals.append(F.try_divide(s, c).cast("double").alias(m.name))
    if group:
        return cur.groupBy(*group).agg(*finals)
    return cur.agg(*finals)


# --------------------------------------------------------------------------
# Public query forms
# --------------------------------------------------------------------------


def query(view: SemanticView, dimensions: Sequence[str] = (), metrics: Sequence[str] = (),
          where: str | Column | None = None, order_by: Sequence[str] | None = None,
          descending: bool = True, limit: int | None = None,
          filters: Mapping[str, Sequence[Column]] | None = None) -> DataFrame:
    """Metrics by dimensions over a semantic view.

    ``filters`` maps a table alias to row predicates applied to that table
    before any join or aggregation (a period filter on an unselected
    dimension). Rows of child tables whose parent fails the predicate are left
    out, so every metric's table must be the filtered one or below it. ``where`` is applied to the aggregated result and sees only
    selected members, so on a metric it acts as HAVING. Members of two tables
    that share a name come out as ``table_member``.
    """
    if not dimensions and not metrics:
        raise SemanticError("choose at least one dimension or metric")
    members = _with_distinct_names([*map(view.dimension, dimensions), *map(view.metric, metrics)])
    dims, mets = members[:len(dimensions)], members[len(dimensions):]
    filters = dict(filters or {})
    if not mets:
        root = view.finest_table([d.table for d in dims])
        result = _plan_table_group(view, root, dims, [], filters)
    else:
        by_table: dict[str, list[Member]] = {}
        for m in mets:
            by_table.setdefault(m.table, []).append(m)
        parts = [_plan_table_group(view, t, dims, ms, filters) for t, ms in by_table.items()]
        result = parts[0] if len(parts) == 1 else _combine(parts, [d.name for d in dims], [m.name for m in mets])
        result = result.select(*[d.name for d in dims], *[m.name for m in mets])
    if where is not None:
        result = filter_result(result, where)
    if order_by is not None or limit is not None:
        keys = list(order_by) if order_by else [m.name for m in mets] or [d.name for d in dims]
        result = order_and_limit(result, keys, descending=descending, limit=limit,
                                 tie_breakers=[d.name for d in dims])
    return result


def _combine(parts: list[DataFrame], dims: list[str], metrics: list[str]) -> DataFrame:
    """Combine per-table aggregates on their dimension tuple (NULL matches NULL).

    Each part has one row per tuple, so a union followed by one grouping
    (which treats NULL keys as equal) is a null-safe full outer join done
    with a single shuffle of already-aggregated rows.
    """
    types = {f.name: f.dataType for p in parts for f in p.schema}
    aligned = []
    for p in parts:
        cols = [F.col(d) for d in dims]
        for m in metrics:
            cols.append(F.col(m) if m in p.columns else F.lit(None).cast(types[m]).alias(m))
        aligned.append(p.select(*cols))
    union = aligned[0]
    for p in aligned[1:]:
        union = union.unionByName(p)
    aggs = [F.max(m).alias(m) for m in metrics]
    return union.groupBy(*dims).agg(*aggs) if dims else union.agg(*aggs)


def select_facts(view: SemanticView, facts: Sequence[str], dimensions: Sequence[str] = (),
                 filters: Mapping[str, Sequence[Column]] | None = None) -> DataFrame:
    """Row-level facts beside their dimensions: one row per row of the facts' table."""
    members = _with_distinct_names([*map(view.fact, facts), *map(view.dimension, dimensions)])
    fs, dims = members[:len(facts)], members[len(facts):]
    tables = {f.table for f in fs}
    if len(tables) != 1:
        raise SemanticError("facts must come from one table")
    root = tables.pop()
    filters = dict(filters or {})
    tree = view.join_tree(root, [*(d.table for d in dims), *filters])
    keys_of: dict[str, set[str]] = {root: set()}
    for rel in tree:
        keys_of.setdefault(rel.child, set()).update(c for c, _ in rel.pairs)
        keys_of.setdefault(rel.parent, set()).update(p for _, p in rel.pairs)
    cur = _table_frame(view, root, fs + [d for d in dims if d.table == root], keys_of[root], filters)
    for rel in tree:
        parent_df = _table_frame(view, rel.parent, [d for d in dims if d.table == rel.parent],
                                 keys_of[rel.parent], filters)
        cond = [cur[_col_name(rel.child, c)] == parent_df[_col_name(rel.parent, p)] for c, p in rel.pairs]
        how = "inner" if rel.join_type == "inner" or filters.get(rel.parent) else "left"
        cur = cur.join(parent_df, on=cond, how=how)
    out = [F.col(f"`m::{f.name}`").alias(f.name) for f in fs]
    out += [F.col(f"`m::{d.name}`").alias(d.name) for d in dims]
    return cur.select(*out)


def filter_result(result: DataFrame, predicate: str | Column) -> DataFrame:
    """A filter written outside the semantic call: it runs on the aggregated rows."""
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return result.filter(cond)


def order_and_limit(result: DataFrame, keys: Sequence[str], descending: bool = True,
                    limit: int | None = None, tie_breakers: Sequence[str] = (),
                    rank_column: str | None = "rank") -> DataFrame:
    """Sort by ``keys`` (NULLs last), break ties by the other columns ascending, keep ``limit``.

    With a limit the sort is a distributed top-k (each partition keeps its best
    ``limit`` rows); the position column is then numbered over at most
    ``limit`` rows.
    """
    order = [(F.col(k).desc_nulls_last() if descending else F.col(k).asc_nulls_last()) for k in keys]
    order += [F.col(t).asc_nulls_last() for t in tie_breakers if t not in keys]
    ordered = result.orderBy(*order)
    if limit is None:
        return ordered
    top = ordered.limit(limit)
    if rank_column is None:
        return top
    ranked = top.withColumn(rank_column, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_column, *result.columns).orderBy(rank_column)


def view_from_catalog(tables: Mapping[str, DataFrame], relationships: DataFrame, view_fqn: str,
                      version_id: int | None = None, registry: DataFrame | None = None) -> SemanticView:
    """The semantic view of one catalogued version, bound to ``tables`` by alias.

    Without a ``version_id``, it is the highest deployed version in ``registry``, or
    without a registry the highest version that has relationships. A
    registered view may have a single table and no relationships.

    A table's alias is the last part of its three-part name, lower-cased.
    Only the edges of this one view version are read to the driver (a
    definition, not data); edges between the same two tables form one
    composite key, in column order.
    """
    fqn = F.upper(F.concat_ws(".", "view_catalog", "view_schema", "view_name"))
    rel = relationships.filter(fqn == view_fqn.upper())
    if version_id is None:
        versions = rel if registry is None else registry.filter((fqn == view_fqn.upper()) & (F.col("status") == "DEPLOYED"))
        version_id = versions.agg(F.max("version_id")).first()[0]
        if version_id is None:
            raise SemanticError(f"no {'relationships recorded' if registry is None else 'deployed version'} for {view_fqn}")
    rows = (rel.filter(F.col("version_id") == version_id)
            .select("from_table", "from_column", "to_table", "to_column", "join_type").distinct()
            .orderBy("from_table", "to_table", "from_column").collect())

    def alias(name: str) -> str:
        return name.rsplit(".", 1)[-1].lower()

    grouped: dict[tuple[str, str], list] = {}
    for r in rows:
        grouped.setdefault((alias(r.from_table), alias(r.to_table)), []).append(r)
    edges = []
    for (child, parent), rs in grouped.items():
        join = "inner" if any((r.join_type or "").upper() == "INNER" for r in rs) else "left"
        edges.append(Relationship.of(child, tuple(r.from_column for r in rs), parent,
                                     tuple(r.to_column for r in rs), join))
    return SemanticView(tables=dict(tables), relationships=tuple(edges), name=view_fqn.upper())
