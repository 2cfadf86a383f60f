"""A training corpus from raw documents, in stages.

Low-quality documents go first, then lines that many documents share, then all
but one document of each near-duplicate group, then documents with benchmark
passages. The last stage turns what remains into tokens. Each stage reads what
its predecessor wrote as Parquet in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from semcat.llm.decontamination import drop_contaminated
from semcat.llm.jobs import tokens_with_digests
from semcat.llm.line_dedup import replace_texts
from semcat.llm.near_duplicates import keep_one_per_group
from semcat.llm.quality_vote import keep_good
from semcat.session import cut_lineage
from semcat.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that most of their labelled neighbours call good."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    return replace_texts(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not contain the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of the remaining documents, with their counts and digests."""
    return tokens_with_digests(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("common lines", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
