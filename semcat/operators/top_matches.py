"""The best few documents for each of many texts, without scoring every pair.

Documents are found through posting lists: one (token, document, points) row per
token and document that holds it. A text's score for a document is the sum of
its tokens' points there, each times the token's weight in the text. A word that
nearly every document holds would pair every text with every document, so each
list is kept in levels, one per number of points, and levels are read only as far
as they can still change a text's result:

1. The first few documents, by name, of every level of a text's lists are scored.
   The last of the best ``k`` among them sets the score that others have to beat.
2. A text's tokens are ordered from the shortest list to the longest. A document
   whose first list in this order is the i-th can reach at most its points there
   and what tokens i+1, i+2, ... give at most. Levels that cannot reach the score
   to beat stay unread; where they can only equal it, the name decides, so
   documents with later names stay unread. So does a level that step 1 has read
   to its end, or up to the name to beat.

Both steps are joins on the token, so the result is exact whatever the first
step happens to find.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from semcat.session import cut_lineage

FIRST_LOOK = 20
SCORE_ALL_BELOW = 1_000_000


def rank_matches(scored: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of each text with their ``rank``: highest score first, then by name."""
    best_first = Window.partitionBy("text_id").orderBy(F.col("match_score").desc(), F.col("doc_id").asc())
    return scored.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)


def score_pairs(pairs: DataFrame, terms: DataFrame, postings: DataFrame) -> DataFrame:
    """(text_id, doc_id, match_score) of the given pairs."""
    return (pairs.join(terms, "text_id").join(postings, ["token", "doc_id"])
            .groupBy("text_id", "doc_id").agg(F.sum(F.col("weight") * F.col("points")).alias("match_score")))


def pairs_to_score(terms: DataFrame, postings: DataFrame, k: int, first_look: int = FIRST_LOOK) -> DataFrame:
    """(text_id, doc_id) pairs that include the ``k`` best documents of every text."""
    by_name = Window.partitionBy("token", "points").orderBy("doc_id")
    starts = cut_lineage(postings.withColumn("_n", F.row_number().over(by_name)).filter(F.col("_n") <= first_look), "list-starts")
    seen = terms.join(starts, "token").select("text_id", "doc_id").distinct()
    best = cut_lineage(rank_matches(score_pairs(seen, terms, postings), k), "first-matches")
    to_beat = best.filter(F.col("rank") == k).select(
        "text_id", F.col("match_score").alias("_beat"), F.col("doc_id").alias("_name"))

    lists = postings.groupBy("token").agg(F.count(F.lit(1)).alias("_length"), F.max("points").alias("_most"))
    # only levels longer than the first look have documents left to read
    levels = starts.filter(F.col("_n") == first_look).select("token", "points", F.col("doc_id").alias("_read_to"))
    later = Window.partitionBy("text_id").orderBy("_length", "token").rowsBetween(1, Window.unboundedFollowing)
    reach = (terms.join(lists, "token")
             .withColumn("_later", F.coalesce(F.sum(F.col("weight") * F.col("_most")).over(later), F.lit(0)))
             .join(levels, "token").withColumn("_reach", F.col("weight") * F.col("points") + F.col("_later")))
    # a text with fewer than k documents so far has nothing to beat yet
    tie = F.col("_reach") == F.col("_beat")
    open_levels = (reach.join(to_beat, "text_id", "left")
                   .filter(F.col("_beat").isNull() | (F.col("_reach") > F.col("_beat")) | (tie & (F.col("_name") > F.col("_read_to"))))
                   .select("text_id", "token", "points", "_name", tie.alias("_tie")))
    more = (open_levels.join(postings, ["token", "points"])
            .filter(F.col("_tie").isNull() | ~F.col("_tie") | (F.col("doc_id") < F.col("_name"))))
    return more.select("text_id", "doc_id").unionByName(best.select("text_id", "doc_id")).distinct()


def top_matches(terms: DataFrame, postings: DataFrame, k: int, first_look: int = FIRST_LOOK,
                score_all_below: int = SCORE_ALL_BELOW) -> DataFrame:
    """(text_id, doc_id, match_score, rank): the ``k`` documents with the highest scores above 0 for each text.

    ``terms`` has one row per text and distinct token: (text_id, token, weight).
    ``postings`` has (token, doc_id, points) with points above 0, each pair once.
    Both are read several times, so pass written tables. ``first_look``, at least
    ``k``, is how much of each level of a list is scored at first. Where all lists of all
    texts together have fewer than ``score_all_below`` entries, every pair is
    scored at once, which takes fewer steps. Both change the work, not the
    result. Equal scores rank by doc_id.
    """
    uses, lengths = (t.groupBy("token").agg(F.count(F.lit(1)).alias(n)) for t, n in ((terms, "_uses"), (postings, "_length")))
    entries = uses.join(lengths, "token").agg(F.sum(F.col("_uses") * F.col("_length"))).first()[0] or 0
    if entries < score_all_below:
        scored = terms.join(postings, "token").groupBy("text_id", "doc_id").agg(
            F.sum(F.col("weight") * F.col("points")).alias("match_score"))
        return rank_matches(scored, k)
    pairs = pairs_to_score(terms, postings, k, max(k, first_look))
    return rank_matches(score_pairs(pairs, terms, postings), k)
