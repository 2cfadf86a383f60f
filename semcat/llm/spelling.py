"""Group the spelling variants of words: each word with its more frequent near words.

Two words are near if one inserted, deleted or replaced character turns one
into the other. They are found through an index of variable-length grams taken
from the starts and ends of words. The gram dictionary holds a gram only where
the next shorter one is frequent, so that common starts are told apart by
longer grams and rare ones end early. Each word is cut into a start and an end
gram that do not overlap: one edit can affect only one of them, so every near word stands
in the list of the other. Of all such cuts, the word takes the one with the
shortest lists to merge. The words found there are compared in full.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from semcat.llm.native import text_or_empty
from semcat.session import cut_lineage

RUN = re.compile("[A-Za-zÀ-ÿ]+")
SHORTEST, LONGEST = 2, 16
FREQUENT = 30
MOST_GRAMS = 500_000
HELD = 1_000_000


def _count_words(min_length: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def rows() -> pa.RecordBatch:
            kept = {w: n for w, n in seen.items() if len(w) >= min_length}
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                seen.update(RUN.findall(text.as_py().encode().lower().decode()))  # of bytes, lower() changes A-Z only
                if len(seen) > HELD:
                    yield rows()
                    seen.clear()
        yield rows()
    return count


def word_counts(documents: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n) of all words of at least ``min_length`` characters that occur ``min_count`` times or more.

    Words are runs of letters from A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case.
    """
    texts = documents.select(text_or_empty(F.col(text_col).cast("string")).alias("text"))
    return (texts.mapInArrow(_count_words(min_length), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _anchored(word: Column) -> Column:
    """The start grams ``<abc`` and end grams ``>xyz`` of a word, one shorter than the word at most."""
    lengths = F.sequence(F.lit(SHORTEST), F.least(F.length(word) - 1, F.lit(LONGEST)))
    return F.concat(F.transform(lengths, lambda n: F.concat(F.lit("<"), F.left(word, n))),
                    F.transform(lengths, lambda n: F.concat(F.lit(">"), F.right(word, n))))


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """The start and end grams of over ``FREQUENT`` words with their counts; at most ``MOST_GRAMS``, the most frequent ones."""
    counts = words.select(F.explode(_anchored(F.col("word"))).alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    top = counts.where(F.col("n") > FREQUENT).orderBy(F.col("n").desc(), F.length("gram"), "gram").limit(MOST_GRAMS).toArrow()
    return dict(zip(top["gram"].to_pylist(), top["n"].to_pylist()))


def cut_word(word: str, frequent: dict[str, int]) -> tuple[list[str], str, str]:
    """(grams of the word in the dictionary, its start gram, its end gram), the last two with the shortest lists together."""
    starts, ends = {}, {}
    for n in range(SHORTEST, min(len(word) - 1, LONGEST) + 1):
        starts[n] = "<" + word[:n]
        if starts[n] not in frequent:
            break
    for n in range(SHORTEST, min(len(word) - 1, LONGEST) + 1):
        ends[n] = ">" + word[-n:]
        if ends[n] not in frequent:
            break
    size = lambda gram: frequent.get(gram, FREQUENT)
    # the longer a gram, the shorter its list: each start goes with the longest end beside it
    pairs = [(start, ends[min(max(ends), len(word) - n)]) for n, start in starts.items() if n <= len(word) - SHORTEST]
    return [*starts.values(), *ends.values()], *min(pairs, key=lambda p: size(p[0]) + size(p[1]))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) of all ordered pairs of near words, each once; words need four characters or more."""
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    @F.arrow_udf("struct<grams:array<string>,first:string,last:string>")
    def cut(word: pa.Array) -> pa.Array:
        cuts = [cut_word(w, frequent.value) for w in word.to_pylist()]
        columns = list(zip(*cuts)) or [(), (), ()]
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.list_(pa.string())), pa.array(columns[1], pa.string()),
                                           pa.array(columns[2], pa.string())], names=["grams", "first", "last"])

    parts = cut_lineage(words.select("word", "n", cut("word").alias("c")).select("word", "n", "c.*"), "grams")
    lists = parts.select(F.explode("grams").alias("gram"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    sought = parts.select("word", "n", "first", F.explode(F.array("first", "last")).alias("gram"))
    start = F.expr("substring(first, 2)")
    # a word with the same start was found by it already
    once = (F.col("gram") == F.col("first")) | ~F.startswith("other", start)
    near = (F.abs(F.length("word") - F.length("other")) <= 1) & (F.levenshtein("word", "other", 1) == 1)
    return sought.join(lists, "gram").where(once & near).select("word", "n", "other", "other_n")


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for a table (word, form): where the forms lead in the end. The distance covered doubles each round."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = cut_lineage(reached.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                       F.col("next").isNotNull().alias("moved")), "roots")
        reached = jumped.select("word", "root")
        if jumped.where("moved").isEmpty():
            return reached


def group_spellings(documents: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3,
                    min_ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of the documents (see ``word_counts``).

    ``form`` is the most frequent near word, the first in code-point order among
    equals, if it occurs at least ``min_ratio`` times as often as the word, else
    null. ``root`` is where the forms lead, the word itself without a form.
    Null texts have no words; repeated rows count each; other columns are
    ignored. ``min_length`` must be 4 or more, so that a word has two grams, and ``min_ratio`` 2 or more.
    """
    if min_length < 2 * SHORTEST or min_ratio < 2:
        raise ValueError(f"min_length must be {2 * SHORTEST} or more, min_ratio 2 or more")
    words = cut_lineage(word_counts(documents, text_col, min_length, min_count), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    chosen = -F.col("best.less") >= min_ratio * F.col("n")
    forms = cut_lineage(near.select("word", "n_near", F.when(chosen, F.col("best.form")).alias("form"),
                                    F.when(chosen, -F.col("best.less")).alias("form_n")), "forms")
    roots = follow_forms(forms.where("form IS NOT NULL"))
    return (words.join(forms, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("form_n").cast("long")))
