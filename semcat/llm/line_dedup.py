"""Remove lines that many documents share (menus, notices, licence texts).

Every distinct line is known by a 64-bit hash. The hashes are split into shards
of bounded size; each shard's minimal perfect hash leads to two compact arrays,
a fingerprint and the number of documents with the line. Documents look their
lines up in these arrays. A line common enough to crowd its shard is no problem:
crowded shards are copied, and the look-ups are dealt over the copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from semcat.llm import perfect_hash
from semcat.session import cut_lineage

MIN_DOCUMENTS = 10
MIN_LENGTH = 1
LINES_PER_SHARD = 1 << 18
LOOKUPS_PER_TASK = 1 << 19
BLANK = " \t\n\x0b\x0c\r"
INDEX = "shard long, levels array<binary>, marks binary, counts binary"


def line_hashes(text: str | None, min_length: int = MIN_LENGTH) -> list[int | None]:
    """A signed hash per line of the stripped, A-Z lower-cased line; None for lines under ``min_length`` characters."""
    stripped = [line.strip(BLANK) for line in (text or "").split("\n")]
    return [xxhash.xxh64_intdigest(s.encode().lower()) - (1 << 63) if len(s) >= min_length else None for s in stripped]


def _distinct_hashes(min_length: int):
    @F.arrow_udf("array<long>")
    def distinct(text: pa.Array) -> pa.Array:
        return pa.array([sorted({h for h in line_hashes(t.as_py(), min_length) if h is not None}) for t in text], pa.list_(pa.int64()))

    return distinct


def _without(min_length: int):
    @F.arrow_udf("struct<text:string,n_lines:long,n_dropped:long>")
    def without(text: pa.Array, common: pa.Array) -> pa.Array:
        kept, n_lines, n_dropped = [], [], []
        for t, c in zip(text, common):
            t, c = t.as_py() or "", set(c.as_py() or ())
            lines = t.split("\n")
            stay = [line for line, h in zip(lines, line_hashes(t, min_length)) if h not in c] if c else lines
            kept.append("\n".join(stay))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(stay))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                                          names=["text", "n_lines", "n_dropped"])

    return without


def _build_shard(rows: pa.Table) -> pa.Table:
    keys = rows["hash"].to_numpy().view(np.uint64)
    levels = perfect_hash.build(keys)
    at = perfect_hash.places(levels, keys)
    marks, counts = np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.uint32)
    marks[at] = perfect_hash.mix(keys, -2) >> np.uint64(32)
    counts[at] = np.minimum(rows["count"].to_numpy(), 2**32 - 1)
    return pa.table({"shard": pa.array([rows["shard"][0].as_py()], pa.int64()), "levels": pa.array([levels], pa.list_(pa.binary())),
                     "marks": pa.array([marks.tobytes()]), "counts": pa.array([counts.tobytes()])})


def line_counts(index: dict, keys: np.ndarray) -> np.ndarray:
    """Documents per line according to one shard's arrays; 0 for a line that the shard does not know."""
    marks, counts = np.frombuffer(index["marks"], np.uint32), np.frombuffer(index["counts"], np.uint32)
    at = perfect_hash.places(index["levels"], keys)
    known = (at >= 0) & (marks[at] == (perfect_hash.mix(keys, -2) >> np.uint64(32)))
    return np.where(known, counts[at], 0)


def build_line_index(lines: DataFrame) -> DataFrame:
    """(shard, levels, marks, counts) from one (id, hash) row per document and distinct line."""
    counts = cut_lineage(lines.groupBy("hash").count(), "line-counts")
    shards = max(1, -(-counts.count() // LINES_PER_SHARD))
    return cut_lineage(counts.withColumn("shard", _shard(shards)).groupBy("shard").applyInArrow(_build_shard, INDEX), "line-index")


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("hash"), F.lit(shards)).cast("long")


def common_lines(lines: DataFrame, index: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The (id, hash) rows of ``lines`` whose line occurs in at least ``min_documents`` documents of the index."""
    shards = max(1, index.count())
    sharded = lines.withColumn("shard", _shard(shards))
    pieces = sharded.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / LOOKUPS_PER_TASK).alias("pieces"))
    asked = sharded.join(F.broadcast(pieces), "shard").withColumn("piece", F.pmod(F.xxhash64("id", "hash"), F.col("pieces"))).drop("pieces")
    arrays = index.join(pieces, "shard").withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1))).drop("pieces")

    def look_up(asked: pa.Table, arrays: pa.Table) -> pa.Table:
        asked = asked.select(["id", "hash"])
        if not (asked.num_rows and arrays.num_rows):
            return asked.slice(0, 0)
        counts = line_counts(arrays.to_pylist()[0], asked["hash"].to_numpy().view(np.uint64))
        return asked.filter(pa.array(counts >= min_documents))

    return (asked.groupBy("shard", "piece").cogroup(arrays.groupBy("shard", "piece"))
            .applyInArrow(look_up, lines.select("id", "hash").schema))


def mark_common_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH) -> tuple[DataFrame, Column]:
    """The documents joined with their common lines, and an expression for (text, n_lines, n_dropped) without these."""
    lines = cut_lineage(documents.select(F.col(id_col).alias("id"), F.explode(_distinct_hashes(min_length)(F.col(text_col))).alias("hash")),
                        "lines")
    found = (common_lines(lines, build_line_index(lines), min_documents).groupBy("id").agg(F.collect_set("hash").alias("common")))
    joined = documents.join(found, documents[id_col].eqNullSafe(found["id"]), "left")
    return joined, _without(min_length)(documents[text_col], found["common"])


def drop_common_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH) -> DataFrame:
    """(id, text, n_lines, n_dropped): every document's text without the lines that ``min_documents`` documents share.

    Lines are compared without surrounding blanks and without regard to the case
    of A-Z. Each input row counts as a document and gives one row, also where
    ids repeat; a null text is one empty line; empty lines always stay. Other
    columns are ignored.
    """
    joined, result = mark_common_lines(documents, id_col, text_col, min_documents, min_length)
    return joined.select(documents[id_col], result.alias("_result")).select(id_col, "_result.*")


def replace_texts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all other columns unchanged, with the common lines gone from their texts."""
    joined, result = mark_common_lines(documents, id_col, text_col)
    return joined.select([result["text"].alias(c) if c == text_col else documents[c] for c in documents.columns])
