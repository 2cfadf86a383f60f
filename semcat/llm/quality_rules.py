"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Plain counts of each text give a few measures of which more is worse. On
labelled documents, a cutoff is safe for a measure in a stratum if an exact
binomial test shows that it rejects less than ``MAX_REJECTED`` of the good ones.
The strictest safe cutoff is used. The error level is divided by the number of
measures and strata; within one of them, cutoffs are tested from the loosest to
the strictest, which needs no further correction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from semcat.llm.native import BLANK, covered, let, text_or_empty
from semcat.session import cut_lineage

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MAX_REJECTED = 0.005
ERROR_LEVEL = 0.05
STEPS = 100
MEASURES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice."""
    def repeats(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), (i + 1).cast("long").alias("start"))))
        twice = let(placed, lambda s: F.filter(s, lambda x, i: F.coalesce(
            (F.get(s, i - 1)["hash"] == x["hash"]), F.lit(False)) | F.coalesce(F.get(s, i + 1)["hash"] == x["hash"], F.lit(False))))
        return covered(F.transform(twice, lambda x: F.struct(x["start"].alias("start"), F.lit(3).cast("long").alias("length"))))

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                         lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    none = F.lit(0).cast("long")
    return F.when(F.size(words) < 4, none).otherwise(
        let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), none).otherwise(repeats(h))))


def text_counts(text: Column) -> Column:
    """The counts that the rules use, as one struct. A null text has no words."""
    text = text_or_empty(text)
    words = F.filter(F.split(text, BLANK + "+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(
        let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words"))).alias("w"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                      (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l"),
        F.char_length(F.regexp_replace(text, BLANK + "+", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))


def binomial_tail(successes: Column, trials: Column, share: float) -> Column:
    """P(X <= successes) for X binomial with ``trials`` and ``share``, summed term by term."""
    import math

    odds = math.log(share / (1 - share))

    def add(state: Column, i: Column) -> Column:
        following = state["term"] + F.log((trials - i) / (i + 1)) + odds
        return F.struct(F.coalesce(following, F.lit(float("-inf"))).alias("term"), (state["sum"] + F.exp(state["term"])).alias("sum"))

    first = F.struct((trials * math.log(1 - share)).cast("double").alias("term"), F.lit(0.0).alias("sum"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), successes), first, add, lambda state: state["sum"])


def safe_cutoffs(good: DataFrame, max_rejected: float = MAX_REJECTED, error_level: float = ERROR_LEVEL) -> DataFrame:
    """(stratum, cutoffs): per stratum the strictest safe cutoff of each measure, in hundredths.

    ``good`` holds the counts of labelled good documents and their ``stratum``.
    A measure without a safe cutoff is left out, and then rejects nothing.
    """
    steps = [F.struct(F.lit(name).alias("measure"), _steps(name).alias("step")) for name in MEASURES]
    seen = good.select("stratum", F.explode(F.array(*steps)).alias("m")).groupBy("stratum", "m.measure", "m.step").count()
    every = seen.select("stratum", "measure").distinct()
    grid = every.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(STEPS))))
    cell = Window.partitionBy("stratum", "measure")
    tested = (grid.join(seen, ["stratum", "measure", "step"], "left").fillna(0, "count")
              .withColumn("trials", F.sum("count").over(cell))
              .withColumn("rejected", F.coalesce(F.sum("count").over(cell.orderBy("step").rowsBetween(1, Window.unboundedFollowing)), F.lit(0)))
              .where((F.col("rejected") <= F.col("trials") * max_rejected) & (F.col("step") < STEPS)))
    tests = every.agg(F.count(F.lit(1)).alias("tests"))
    safe = tested.join(F.broadcast(tests)).where(
        binomial_tail(F.col("rejected"), F.col("trials"), max_rejected) <= error_level / F.col("tests"))
    return (safe.groupBy("stratum", "measure").agg(F.min("step").alias("cutoff"))
            .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("measure", "cutoff"))).alias("cutoffs")))


def _steps(measure: str) -> Column:
    count, of = MEASURES[measure]
    share = F.col(count) * STEPS / F.greatest(F.col(of), F.lit(1))
    return F.least(F.ceil(share), F.lit(STEPS)).cast("int")


def judge_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  stratum_col: str = "lang", label_col: str = "quality") -> DataFrame:
    """(id, counts, base_failed, kept) of every document.

    ``base_failed`` marks texts of under ``MIN_WORDS`` words or with more than
    half of their words in repeated windows. Others are kept unless a measure
    exceeds its stratum's safe cutoff. One row per input row; a null text has no
    words; rows without a stratum form one of their own; an id labelled twice
    counts as good only if all its labels say so. Without labels only the base
    rules apply.
    """
    counts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"),
                              text_counts(F.col(text_col)).alias("c"))
    counts = cut_lineage(counts.select("id", "stratum", "c.w.*", "c.l.*", "c.word_chars", "c.n_symbols", "c.n_capitals"), "text-counts")
    good = (labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).alias("label"))
            .where("label = 1").select("id"))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    cutoffs = safe_cutoffs(counts.where(~failed).join(good, "id", "left_semi"))
    passed = F.lit(True)
    for name in MEASURES:
        passed = passed & F.coalesce(_steps(name) <= F.col("cutoffs")[name], F.lit(True))
    return (counts.join(cutoffs, "stratum", "left")
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & passed).alias("kept"), "n_capitals", "n_lines"))
