"""Text preparation jobs over a folder of tables, one function of (spark, folder) each.

Each job runs an operator over a whole table and reports one row per document or
page. Long values (texts, spans, token ids) are reported as SHA-256 digests, so
that two runs can be compared cheaply.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from semcat.llm.archives import read_archives, write_archives
from semcat.llm.byte_pairs import byte_pair_columns
from semcat.llm.conversations import repair_conversations
from semcat.llm.decontamination import find_contamination
from semcat.llm.line_dedup import drop_common_lines
from semcat.llm.near_duplicates import group_near_duplicates
from semcat.llm.personal_data import KINDS, find_personal_data
from semcat.llm.quality_rules import judge_quality
from semcat.llm.quality_vote import score_quality
from semcat.llm.sharding import assign_shards
from semcat.llm.token_counts import count_tokens
from semcat.llm.toxicity import score_toxicity
from semcat.session import new_work_dir
from semcat.sources.tables import read_table


MAX_TOKENS = 4096


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file, the byte-level one by default, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, with a fifth of the labels held out to measure the scores."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, named after its smallest id."""
    found = group_near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, with a third of the labels held out to measure the scores."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among sixteen, and where it would be with one more."""
    return assign_shards(read_table(spark, folder, "documents"))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents share."""
    kept = drop_common_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The e-mail and IP addresses, payment cards and phone numbers in every document."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    counts = [F.size(F.array_remove(F.col("base.kind"), F.lit(k))).cast("long") for k in KINDS]
    counts = [(F.size("base") - n).alias(f"n_{k}") for n, k in zip(counts, KINDS)]
    return found.select("doc_id", *counts, F.sha2(_joined("base"), 256).alias("base_sha256"), _joined("spans").alias("spans"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back, with repeated payloads stored once."""
    path = new_work_dir(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, path).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                             F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))


def byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as tokens of the byte-level vocabulary, and decoded again."""
    return tokens_with_digests(read_table(spark, folder, "documents")).drop("ids")


def tokens_with_digests(documents: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256, ids) of every document: its token ids, ready for training, and what identifies them."""
    encode, decode = byte_pair_columns(documents.sparkSession, tokenizer_path())
    ids = documents.select("doc_id", encode(F.col("text")).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2(decode(F.col("ids")), 256).alias("decoded_sha256"), "ids")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Plain counts of every document and whether the quality rules keep it."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The length of every document in bytes and in pieces of the 32,000-piece vocabulary, and whether it exceeds a context of 4,096."""
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def _turn_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per conversation from its turns in order; a conversation may span batches."""
    current, digest = None, None
    for batch in batches:
        done = []
        for conv, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if digest is None or conv != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield _digest_rows(done)
    yield _digest_rows([] if digest is None else [(current, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
                                      names=["conv_id", "repaired_sha256"])


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """The faults of every conversation, its lightest repair and a digest of the repaired ``role:text`` lines.

    A task reads the turns of a conversation one after the other, so its memory does not grow with their number.
    """
    report, repaired = repair_conversations(conversations)
    lines = repaired.select(F.col("conv_id").cast("long"), "place", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line")
               .mapInArrow(_turn_digests, "conv_id long, repaired_sha256 string").withColumnRenamed("conv_id", "c"))
    return (report.join(digests, F.col("conv_id").eqNullSafe(F.col("c")), "left").drop("c")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256))))
