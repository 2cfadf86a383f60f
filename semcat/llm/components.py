"""Connected components of a graph given as an edge table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semcat.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a`` and ``b``); a component is named after one of its nodes.

    In every round each node joins the neighbour that comes first in a random
    order, new each round, and the edges are contracted. A constant share of the
    nodes disappears per round, also on long chains, so the number of rounds
    grows with the logarithm of the graph. Each round is written to the shared
    folder, so a lost executor costs no more than the current round.
    """
    labels, turn = None, 0
    while True:
        turn += 1
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = lambda node: F.struct(F.xxhash64(F.lit(turn), node), F.col(node).alias("id"))
        joined = cut_lineage(both.groupBy("a").agg(F.least(F.min(first("b")), F.min(first("a")))["id"].alias("to")), "components")
        labels = cut_lineage(
            joined.select(F.col("a").alias("node"), F.col("to").alias("component")) if labels is None else
            labels.join(joined, labels["component"] == joined["a"], "left")
            .select("node", F.coalesce("to", "component").alias("component")), "components")
        edges = cut_lineage(
            edges.join(joined, "a").select(F.col("to").alias("x"), F.col("b").alias("a")).join(joined, "a")
            .select(F.col("x").alias("a"), F.col("to").alias("b")).where("a != b").distinct(), "components")
        if edges.isEmpty():
            return labels
