"""Find and remove benchmark passages in training documents.

The benchmark's word windows form a hash set that is broadcast (after a check of
its size). Every window of every document is looked up there by its hash, and a
hit counts only if the words are equal, too. For a larger benchmark the hashes
are joined by shuffle, and words are compared only in documents with a hit. The
work grows in proportion to the length of a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from semcat.llm.native import ascii_lower, covered, text_or_empty

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 13
MIN_PART = 20
MAX_BROADCAST_WINDOWS = 200_000


def normal_words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, with A-Z in lower case. Null has none."""
    return F.regexp_extract_all(ascii_lower(text_or_empty(text)), F.lit(WORD), F.lit(0))


def windows(words: Column, length: int) -> Column:
    """(start, length, passage) of every run of ``length`` words; starts count from 1, and a passage has one blank between words.

    Each run takes its words one by one, since cutting a list copies all of it.
    """
    return F.when(F.size(words) >= length, F.transform(F.sequence(F.lit(1), F.size(words) - (length - 1)), lambda i: F.struct(
        i.cast("long").alias("start"), F.lit(length).cast("long").alias("length"),
        F.concat_ws(" ", *(F.get(words, i + (k - 1)) for k in range(length))).alias("passage")))).otherwise(F.array())


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """(n, sought, items): each distinct window, its length and the ids of the items it occurs in; a shorter item is one window."""
    worded = (benchmark.select(F.col(id_col).cast("string").alias("item"), normal_words(F.col(text_col)).alias("words"))
              .where(F.size("words") > 0))
    whole = F.array(F.struct(F.lit(1).cast("long").alias("start"), F.size("words").cast("long").alias("length"),
                             F.array_join("words", " ").alias("passage")))
    runs = F.when(F.size("words") < window, whole).otherwise(windows(F.col("words"), window))
    return (worded.select("item", F.explode(runs).alias("run"))
            .groupBy(F.col("run.length").alias("n"), F.col("run.passage").alias("sought")).agg(F.collect_set("item").alias("items")))


def _hits_by_shuffle(texts: DataFrame, at: DataFrame, sought: DataFrame) -> DataFrame:
    """(id, text_key, n_words, start, length, items) of each occurrence of a window; a window is shuffled as its hash, without words."""
    hashes = sought.select(F.xxhash64("sought").alias("h")).distinct()
    hits = (at.where("start > 0").select("id", "text_key", "start", "length", F.xxhash64("passage").alias("hash"))
            .join(hashes, F.col("hash") == F.col("h"), "left_semi")
            .groupBy(F.col("id").alias("hit_id"), F.col("text_key").alias("hit_key"))
            .agg(F.collect_set(F.struct("start", "length")).alias("hits")))
    worded = (texts.join(hits, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")))
              .select("id", "text_key", normal_words(F.col("text")).alias("words"), "hits"))
    run = lambda h: F.transform(F.sequence(h["start"], h["start"] + h["length"] - 1), lambda i: F.get("words", i.cast("int") - 1))
    passages = worded.select("id", "text_key", F.size("words").cast("long").alias("n_words"), F.explode(F.transform(
        "hits", lambda h: F.struct(h["start"].alias("start"), h["length"].alias("length"), F.array_join(run(h), " ").alias("passage")))).alias("hit"))
    return (passages.select("id", "text_key", "n_words", "hit.*").join(sought, F.col("passage") == F.col("sought"))
            .select("id", "text_key", "n_words", "start", "length", "items"))


def find_contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", window: int = WINDOW, min_part: int = MIN_PART) -> DataFrame:
    """(id, text_key, n_words, n_hit, items, contaminated, spans) of every document.

    ``n_hit`` counts the words inside any occurrence of a benchmark window,
    ``items`` lists the items found (as text, sorted) and ``spans`` the (start,
    length) of each occurrence in words. A document is contaminated if hits make
    up at least one in ``min_part`` of its words. There is one row per input row: repeated rows
    get equal results, and rows that share an id but not the text are told
    apart by ``text_key``, a hash of the text. A null id is a value like any other. Items without an id are
    searched like the others but not listed; items without words match nothing.
    """
    sought = benchmark_windows(benchmark, item_col, "text", window).persist()
    lengths = sorted(r[0] for r in sought.select("n").distinct().toLocalIterator())
    texts = documents.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text"))
    worded = texts.select("id", "text_key", normal_words(F.col("text")).alias("words"))
    worded = worded.withColumn("n_words", F.size("words").cast("long"))
    row = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("length"), F.lit(None).cast("string").alias("passage")))
    at = worded.select("id", "text_key", "n_words", F.explode(F.concat(row, *(windows(F.col("words"), n) for n in lengths))).alias("at"))
    at = at.select("id", "text_key", "n_words", "at.*")
    if sought.limit(MAX_BROADCAST_WINDOWS + 1).count() <= MAX_BROADCAST_WINDOWS:
        found = at.join(F.broadcast(sought), F.col("passage") == F.col("sought"), "left").where("start = 0 OR sought IS NOT NULL")
    else:
        nothing = [F.lit(0).cast("long").alias(c) for c in ("start", "length")]
        rows = worded.select("id", "text_key", "n_words", *nothing, F.lit(None).cast("array<string>").alias("items"))
        found = rows.unionByName(_hits_by_shuffle(texts, at, sought))
    found = (found.groupBy("id", "text_key", "n_words")
             .agg(F.count(F.when(F.col("start") == 0, 1)).alias("copies"),
                  F.collect_set(F.when(F.col("start") > 0, F.struct("start", "length"))).alias("spans"),
                  F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
             .withColumn("n_hit", covered(F.col("spans"))))
    return found.select(
        F.col("id").alias(id_col), "text_key", "n_words", "n_hit", "items",
        ((F.col("n_hit") > 0) & (F.col("n_hit") * min_part >= F.col("n_words"))).alias("contaminated"), "spans",
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy")).drop("copy")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns unchanged, that are not contaminated. Rows that share an id are judged each by its own text."""
    bad = (find_contamination(documents, benchmark, id_col, text_col).where("contaminated")
           .select(F.col(id_col).alias("_bad_id"), F.col("text_key").alias("_bad_text")).distinct())
    return documents.join(bad, documents[id_col].eqNullSafe(bad["_bad_id"]) & (F.xxhash64(documents[text_col]) == bad["_bad_text"]),
                          "left_anti")
