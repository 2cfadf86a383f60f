"""Toxicity scores from two class-conditional Kneser-Ney language models.

The models predict each byte of the lower-cased text from the bytes before it,
so they also recognise inflected and rare expressions. The toxic and the
ordinary model have their own counts of the longest patterns, from labelled
documents. Both back off to one shared distribution: Kneser-Ney continuation
counts (in how many different left contexts a pattern occurs) over the whole
corpus, labelled or not. The two log-likelihoods are compared per byte over
passages of ``PASSAGE`` bytes, so a short insult in a long text counts as much
as in a short one. A document's score is that of its most toxic passage, turned
into a probability on labelled documents that the counts have not seen.

All counting is a Spark aggregation over pattern counts. Documents are scored
with exact weights. A pattern that no labelled document has gets the same share
of the common distribution from both models, so its weight depends on its
context alone, and is 0 if no labelled document has that either. What is
broadcast are therefore the patterns of the labelled sample only, whatever the
size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from semcat.llm.fitting import fit_logistic
from semcat.llm.texts import id_remainder, labelled_sample, text_blocks
from semcat.session import cut_lineage

ORDER = 5
PASSAGE = 12
DISCOUNT = 0.75
SAMPLE_PER_CLASS = 20_000
CALIBRATION_SHARE = 4
MERGE_AT = 2_000_000
SPACE = 32
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LOWER[:33] = SPACE

TOXIC, ORDINARY, CALIBRATION, UNLABELLED = 1, 0, 2, 3


def pattern_keys(flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For every byte, the ``ORDER`` bytes that end with it, packed into one integer.

    Texts are preceded by blanks, so no pattern spans two texts.
    """
    lead = ORDER - 1
    padded = np.insert(LOWER[flat], np.repeat(starts[:-1], lead), SPACE).astype(np.int64)
    keys = np.zeros(len(padded) - lead if len(padded) else 0, np.int64)
    for i in range(ORDER):
        keys = (keys << 8) | padded[i:i + len(keys)]
    lengths = np.diff(starts)
    first = starts[:-1] + np.arange(len(lengths)) * lead
    own = np.zeros(len(keys) + 1, np.int8)
    np.add.at(own, first[lengths > 0], 1)
    np.add.at(own, (first + lengths)[lengths > 0], -1)
    return keys[np.cumsum(own[:-1], dtype=np.int8) > 0]


def _merge(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    keys, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return (keys, *(np.bincount(at, np.concatenate([p[k] for p in parts]), len(keys)).astype(np.int64) for k in (1, 2)))


def _count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pattern, toxic documents, ordinary documents) of a task; every pattern appears, labelled or not.

    A text that repeats itself counts once per pattern.
    """
    def out(part):
        return pa.RecordBatch.from_arrays([pa.array(x) for x in part], names=["pattern", "toxic", "ordinary"])

    parts: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        use = batch.column(1).to_numpy(zero_copy_only=False)
        done = 0
        for flat, starts in text_blocks(batch.column(0)):
            keys = pattern_keys(flat, starts)
            n = len(starts) - 1
            of = np.repeat(np.arange(n), np.diff(starts))
            label = use[done:done + n][of]
            done += n
            seen = np.unique(keys)
            parts.append((seen, np.zeros(len(seen)), np.zeros(len(seen))))
            for k, value in ((1, TOXIC), (2, ORDINARY)):
                once = np.unique((of[label == value] << 8 * ORDER) | keys[label == value]) & ((1 << 8 * ORDER) - 1)
                own, counts = np.unique(once, return_counts=True)
                parts.append((own, counts * (k == 1), counts * (k == 2)))
            parts = [_merge(parts)]
            if len(parts[0][0]) > MERGE_AT:
                yield out(parts.pop())
    if parts:
        yield out(parts[0])


def pattern_weights(counts: DataFrame) -> DataFrame:
    """(pattern, weight, other) of every pattern in labelled documents.

    ``weight`` is the log of the toxic over the ordinary Kneser-Ney probability
    of the pattern's last byte, ``other`` that of any byte which no labelled
    document has in the same context.
    """
    context = Window.partitionBy("context")
    lower = (counts.groupBy(F.col("pattern").bitwiseAND((1 << 8 * (ORDER - 1)) - 1).alias("suffix"))
             .agg(F.count(F.lit(1)).alias("continuations")))
    lower = lower.withColumn("shared", F.col("continuations") / F.sum("continuations").over(
        Window.partitionBy(F.shiftright("suffix", 8))))
    out = (counts.where("toxic + ordinary > 0").withColumn("context", F.shiftright("pattern", 8))
           .withColumn("suffix", F.col("pattern").bitwiseAND((1 << 8 * (ORDER - 1)) - 1))
           .join(lower.select("suffix", "shared"), "suffix"))

    def backoff(n: str) -> Column:
        kinds = F.sum((F.col(n) > 0).cast("long")).over(context)
        total = F.sum(n).over(context)
        return F.when(total > 0, DISCOUNT * kinds / total).otherwise(1.0)

    def probability(n: str) -> Column:
        total = F.sum(n).over(context)
        kept = F.when(total > 0, F.greatest(F.col(n) - DISCOUNT, F.lit(0.0)) / total).otherwise(0.0)
        return kept + backoff(n) * F.col("shared")

    return out.select("pattern", (F.log(probability("toxic")) - F.log(probability("ordinary"))).alias("weight"),
                      (F.log(backoff("toxic")) - F.log(backoff("ordinary"))).alias("other"))


def weight_steps(patterns: np.ndarray, weights: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weight of every possible pattern as a step function: where each step starts, in order, and its weight."""
    contexts, first = np.unique(patterns >> 8, return_index=True)
    # where steps start at the same pattern, the last one listed counts
    starts = np.concatenate([[0], (contexts + 1) << 8, contexts << 8, patterns + 1, patterns])
    values = np.concatenate([np.zeros(len(contexts) + 1), others[first], others, weights]).astype(np.float32)
    inside = np.concatenate([np.ones(2 * len(contexts) + 1, bool), (patterns + 1) >> 8 == patterns >> 8, np.ones(len(patterns), bool)])
    starts, last = np.unique(starts[inside][::-1], return_index=True)
    return starts, values[inside][::-1][last]


def passage_differences(texts: pa.Array, steps: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Per text, the largest difference of the two log-likelihoods per byte in any passage; 0 at least."""
    out, (begins, weights) = [], steps
    for flat, starts in text_blocks(texts):
        best = np.zeros(len(starts) - 1)
        if len(flat):
            at = np.searchsorted(begins, pattern_keys(flat, starts), "right") - 1
            sums = np.concatenate([[0.0], np.cumsum(weights[at], dtype=np.float64)])
            lengths = np.diff(starts)
            begin = np.maximum(np.arange(1, len(sums)) - PASSAGE, np.repeat(starts[:-1], lengths))
            full = lengths > 0
            best[full] = np.maximum(np.maximum.reduceat(sums[1:] - sums[begin], starts[:-1][full]), 0)
        out.append(best / PASSAGE)
    return np.concatenate(out) if out else np.zeros(0)


def toxicity_scorer(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", per_class: int = SAMPLE_PER_CLASS):
    """Train both models and return a column function from a text to its probability of being toxic.

    ``labels`` holds the rows to learn from; at most ``per_class`` documents of
    each label are used for the class counts, one in ``CALIBRATION_SHARE`` of
    them only to turn scores into probabilities. The shared counts cover every
    document. Without labels of both kinds all scores are 0.5.
    """
    spark = documents.sparkSession
    sample = labelled_sample(labels, id_col, label_col, per_class)
    sample = cut_lineage(sample.withColumn("use", F.when(
        F.pmod(F.xxhash64(F.lit("calibration"), "id"), CALIBRATION_SHARE) == 0, CALIBRATION).otherwise(F.col("label"))),
        "toxicity-sample")
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    marked = texts.join(F.broadcast(sample), "id", "left").select(
        "text", F.coalesce("use", F.lit(UNLABELLED)).alias("use"))
    counts = (marked.mapInArrow(_count_patterns, "pattern long, toxic long, ordinary long")
              .groupBy("pattern").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))
    table = pattern_weights(cut_lineage(counts, "toxicity-counts")).toArrow()
    steps = weight_steps(*(table[name].to_numpy() for name in ("pattern", "weight", "other")))
    shared = spark.sparkContext.broadcast(steps)

    @F.arrow_udf("double")
    def compare(text: pa.Array) -> pa.Array:
        return pa.array(passage_differences(text, shared.value))

    held = (texts.join(F.broadcast(sample.where(F.col("use") == CALIBRATION)), "id")
            .select(compare("text").alias("difference"), "label").toArrow())
    x, y = held["difference"].to_numpy(), held["label"].to_numpy()
    slope, intercept = fit_logistic(x, y) if len(set(y)) == 2 else (0.0, 0.0)
    return lambda text: 1 / (1 + F.exp(-(F.lit(float(slope)) * compare(text) + F.lit(float(intercept)))))


def score_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   modulus: int = 5, held_remainder: int = 0) -> DataFrame:
    """(id, held_out, score, predicted) of every document.

    Labels of ids whose crc32 leaves ``held_remainder`` are kept out of
    training, so that they can measure the scores. One row per input row, also
    for repeated ids; null and empty texts get the score of a text without
    evidence. Other columns are ignored.
    """
    held_out = id_remainder(F.col(id_col), modulus) == held_remainder
    scorer = toxicity_scorer(documents, labels.where(~held_out), id_col, text_col)
    scored = documents.select(F.col(id_col), held_out.alias("held_out"), scorer(F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
