"""Stable shards for training data by jump consistent hashing.

A key visits shards 0, j1, j2, ... in growing order; each jump is drawn from a
hash of the key and the shard it leaves. The last visited shard below the shard
count holds the key. Adding a shard can only add one more jump, so keys move
into the new shard and nowhere else, and no ring table is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from semcat.llm.native import text_or_empty
from semcat.session import cut_lineage

LAW = "key"
SHARDS = 16
RUNS_PER_SHARD = 256


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of a key. All null keys share one shard."""
    def jump(state: Column, _: Column) -> Column:
        share = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11) + 1) / F.lit(float(1 << 53))
        following = F.floor(F.least((state["next"] + 1) / share, F.lit(float(shards)))).cast("int")
        return F.when(state["next"] < shards, F.struct(state["next"].alias("shard"), following.alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).alias("shard"), F.lit(0).alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda state: state["shard"])


def assign_shards(documents: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, law, shard, slot, grown_shard) of every document.

    ``size`` is the text's UTF-8 bytes plus one, ``slot`` numbers a shard's
    documents from 0 without gaps, and ``grown_shard`` is the shard with one
    more shard. Only the id decides the shard, so rows that repeat an id stay
    together, each with its own slot. A null text counts as empty. Other columns
    are ignored. Each shard is numbered in ``RUNS_PER_SHARD`` independent runs.
    """
    key = F.col(id_col)
    text = text_or_empty(F.col(text_col)).cast("binary")
    placed = cut_lineage(documents.select(
        key, (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit(LAW).alias("law"),
        jump_shard(key, shards).alias("shard"), jump_shard(key, shards + 1).alias("grown_shard"))
        .withColumn("run", F.pmod(F.xxhash64(F.lit("run"), key, "text_crc32"), F.lit(RUNS_PER_SHARD))), "shards")
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("n"))
    runs = runs.select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "run").orderBy(id_col, "text_crc32", "size")
    return (placed.withColumn("place", F.row_number().over(within)).join(F.broadcast(runs), ["shard", "run"])
            .select(id_col, "size", "text_crc32", "law", "shard", (F.col("first") + F.col("place") - 1).alias("slot"), "grown_shard"))


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS, id_col: str = "doc_id",
                 shard_col: str = "shard") -> None:
    """Write the documents to ``path`` as Parquet, one folder ``shard_col=k`` per shard. No column may have that name already."""
    if shard_col.lower() in map(str.lower, documents.columns):
        raise ValueError(f"the documents have a column {shard_col!r}; choose another shard_col")
    documents.withColumn(shard_col, jump_shard(F.col(id_col), shards)).write.partitionBy(shard_col).parquet(path)
