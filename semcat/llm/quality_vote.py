"""Document quality by a similarity-weighted vote of the nearest labelled documents.

Texts become vectors of byte-pair frequencies, weighted by how rare a pair is in
the whole corpus. A latent-semantic projection, fitted on a bounded labelled
sample, shortens them. The sample's latent vectors are broadcast; every document
is compared with all of them by exact cosine products in blocks, and its nearest
neighbours vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semcat.llm.texts import id_remainder, labelled_sample, text_blocks

FEATURES = 2048
LATENT = 48
NEIGHBOURS = 15
SAMPLE_PER_CLASS = 2_000
BLOCK_ROWS = 1024
PAIR_FEATURE = ((np.arange(1 << 16, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(53)).astype(np.int32)


def pair_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed byte pairs, one row per text, in blocks of at most ``BLOCK_ROWS`` rows."""
    for first in range(0, len(texts), BLOCK_ROWS):
        for flat, starts in text_blocks(texts.slice(first, BLOCK_ROWS)):
            n = len(starts) - 1
            of = np.repeat(np.arange(n, dtype=np.int32) * np.int32(FEATURES), np.diff(starts))
            pairs = PAIR_FEATURE[(flat[:-1].astype(np.uint16) << 8) | flat[1:]]
            inside = of[:-1] == of[1:]
            yield np.bincount((of[:-1] + pairs)[inside], minlength=n * FEATURES).reshape(n, FEATURES)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, documents = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for counts in pair_counts(batch.column(0)):
            total += (counts > 0).sum(0)
            documents += len(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(np.append(total, documents))],
                                     names=["feature", "documents"])


def unit_rows(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; zero rows stay zero."""
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def weigh(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return unit_rows(np.log1p(counts).astype(np.float32) * rarity)


def vote(latent: np.ndarray, known: np.ndarray, labels: np.ndarray, stands_for: np.ndarray, prior: float) -> np.ndarray:
    """Share of similarity that the nearest known vectors give to label 1; ``prior`` where nothing is similar.

    A vector of a label that was sampled thinly ``stands_for`` more documents and weighs more.
    """
    near = np.maximum(latent @ known.T, 0)
    if near.shape[1] > NEIGHBOURS:
        at = np.argpartition(near, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS:]
    else:
        at = np.broadcast_to(np.arange(near.shape[1]), near.shape)
    weight = np.take_along_axis(near, at, 1).astype(np.float64)
    weight *= stands_for[at]
    total = weight.sum(1)
    return np.where(total > 1e-9, (weight * labels[at]).sum(1) / np.maximum(total, 1e-9), prior)


def quality_scorer(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", per_class: int = SAMPLE_PER_CLASS):
    """Fit the latent space and return a column function from a text to its quality between 0 and 1.

    ``labels`` holds the rows to learn from; at most ``per_class`` documents of
    each label are used. Pair frequencies cover every document. Empty texts, and
    all texts when there are no labels, get the share of label 1 in the sample,
    or 0.5 without a sample.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = (texts.select("text").mapInArrow(_document_frequencies, "feature long, documents long")
             .groupBy("feature").agg(F.sum("documents").alias("documents")).orderBy("feature").toArrow())
    frequency = found["documents"].to_numpy() if found.num_rows else np.zeros(FEATURES + 1)
    rarity = (np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 0.1).astype(np.float32)

    @F.arrow_udf("binary")
    def vector(text: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for counts in pair_counts(text) for row in weigh(counts, rarity)], pa.binary())

    sample = F.broadcast(labelled_sample(labels, id_col, label_col, per_class))
    known = texts.join(sample, "id").select("id", "label", vector("text").alias("vector")).toArrow()
    if not known.num_rows:
        return lambda text: F.lit(0.5)
    order = np.argsort(known["id"].to_numpy(), kind="stable")
    raw = np.frombuffer(b"".join(known["vector"].to_pylist()), np.float32).reshape(-1, FEATURES)[order]
    label = known["label"].to_numpy()[order].astype(np.float64)
    totals = {r["label"]: r["n"] for r in labels.where(F.col(label_col).isin(0, 1)).groupBy(
        F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n")).toLocalIterator()}
    stands_for = np.array([totals[int(x)] / (label == x).sum() for x in label])
    prior = float((label * stands_for).sum() / stands_for.sum())
    _, axes = np.linalg.eigh(raw.T @ raw)
    axes = np.ascontiguousarray(axes[:, ::-1][:, :LATENT])
    shared = spark.sparkContext.broadcast((rarity, axes, unit_rows(raw @ axes), label, stands_for))

    @F.arrow_udf("double")
    def quality(text: pa.Array) -> pa.Array:
        rarity, axes, known, label, stands_for = shared.value
        blocks = [vote(unit_rows(weigh(counts, rarity) @ axes), known, label, stands_for, prior)
                  for counts in pair_counts(text)]
        return pa.array(np.concatenate(blocks) if blocks else np.zeros(0))

    return quality


def score_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  modulus: int = 3, held_remainder: int = 1) -> DataFrame:
    """(id, held_out, score, predicted) of every document.

    Labels of ids whose crc32 leaves ``held_remainder`` are kept out of
    training, so that they can measure the scores. One row per input row, also
    for repeated ids; null texts count as empty. Other columns are ignored.
    """
    held_out = id_remainder(F.col(id_col), modulus) == held_remainder
    scorer = quality_scorer(documents, labels.where(~held_out), id_col, text_col)
    scored = documents.select(F.col(id_col), held_out.alias("held_out"), scorer(F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              cutoff: float = 0.5) -> DataFrame:
    """The documents, all columns unchanged, whose quality is at least ``cutoff``."""
    return documents.where(quality_scorer(documents, labels, id_col, text_col)(F.col(text_col)) >= cutoff)
