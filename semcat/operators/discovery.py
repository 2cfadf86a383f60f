"""Discovery: rank deployed views against free-text questions.

A view's search document is built from its name, comment, domains and column
texts. Scores count question tokens that occur in a document as substrings.

Testing every token against every document would be a cross product of the
question log with the catalog. Instead, which tokens occur in which documents
is decided once per *distinct* token: each task scans its documents with an
Aho-Corasick automaton over the distinct tokens (shipped to tasks only below a
size bound). Beyond the bound, a q-gram index does the same as joins:

* every document is cut into its distinct 1- to q-grams, and each gram's
  document frequency is counted;
* each token is keyed by its rarest gram (a token with a gram found in no
  document cannot occur anywhere and is dropped at once);
* the equi-join of token keys with document grams yields few candidates,
  which are verified with ``instr``.

The matches then serve as posting lists, from which ``top_matches`` finds the best
views of each distinct question text without scoring every pair. Every question
takes the ranks of its text, so a question asked a thousand times is scored once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from semcat.functions.names import VIEW_PARTS, view_fqn
from semcat.operators.attribution import name_automaton, spread_for_python
from semcat.operators.domains import chosen_domain_rows
from semcat.operators.top_matches import top_matches
from semcat.session import broadcast_if_small, cut_lineage

GRAM = 3
MAX_BROADCAST_TOKENS = 200_000


def token_grams(df: DataFrame, text_col: str, q: int = GRAM) -> DataFrame:
    """``df`` with ``_gram`` exploded: every distinct 1..q-gram of ``text_col`` (grams of length q for long text)."""
    exprs = ", ".join(
        f"transform(sequence(1, greatest(length({text_col}) - {n} + 1, 1)), i -> substr({text_col}, i, {n}))"
        for n in range(1, q + 1))
    return df.withColumn("_gram", F.explode(F.array_distinct(F.flatten(F.expr(f"array({exprs})")))))


def contained_tokens(tokens: DataFrame, docs: DataFrame, q: int = GRAM,
                     max_broadcast_tokens: int = MAX_BROADCAST_TOKENS) -> DataFrame:
    """(token, doc_id) for every distinct token that occurs as a substring of the document text.

    ``tokens`` has a ``token`` column; ``docs`` has ``doc_id`` and ``text``.
    While the distinct tokens number at most ``max_broadcast_tokens``, every
    task scans its documents once with an automaton over all tokens; beyond
    that bound the q-gram index join is used.
    """
    listed = _bounded_tokens(tokens, max_broadcast_tokens)
    if listed is None:
        return contained_tokens_by_grams(tokens, docs, q)
    schema = T.StructType([T.StructField("token", T.StringType()), docs.schema["doc_id"]])
    if not listed:
        return docs.sparkSession.createDataFrame([], schema)
    src = spread_for_python(docs.select("doc_id", "text").filter(F.col("text").isNotNull()))
    return src.mapInPandas(_token_matcher(listed), schema)


def _bounded_tokens(tokens: DataFrame, limit: int):
    distinct = tokens.select("token").filter(F.length("token") > 0).distinct()
    head = distinct.limit(limit + 1).collect()
    return None if len(head) > limit else sorted(r[0] for r in head)


def _token_matcher(tokens: list[str]):
    key = "tokens:" + hashlib.sha1("\x00".join(tokens).encode("utf-8")).hexdigest()

    def run(batches):
        automaton = name_automaton(tokens, key)
        for pdf in batches:
            out_tok, out_doc = [], []
            for doc_id, text in zip(pdf["doc_id"].tolist(), pdf["text"].tolist()):
                for i in sorted({i for _, i in automaton.iter(text)}):
                    out_tok.append(tokens[i])
                    out_doc.append(doc_id)
            yield pd.DataFrame({"token": pd.Series(out_tok, dtype="object"),
                                "doc_id": pd.Series(out_doc, dtype=pdf["doc_id"].dtype)})

    return run


def contained_tokens_by_grams(tokens: DataFrame, docs: DataFrame, q: int = GRAM) -> DataFrame:
    """The q-gram index form of ``contained_tokens``, for vocabularies too large to ship to tasks."""
    doc_grams = token_grams(docs.select("doc_id", "text").filter(F.col("text").isNotNull()), "text", q) \
        .select("doc_id", "_gram").filter(F.length("_gram") > 0)
    df = doc_grams.groupBy("_gram").agg(F.count(F.lit(1)).alias("_df"))
    # the token's own grams: its q-grams, or the whole token when it is shorter than q
    t = tokens.select("token").distinct().filter(F.length("token") > 0)
    n = F.least(F.length("token"), F.lit(q))
    own = t.withColumn("_n", n).select(
        "token", F.explode(F.expr("transform(sequence(1, length(token) - _n + 1), i -> substr(token, i, _n))"))
        .alias("_gram"))
    rated = own.join(df, "_gram", "left")
    key = rated.groupBy("token").agg(
        F.bool_and(F.col("_df").isNotNull()).alias("_all_seen"),
        F.min_by("_gram", F.struct(F.col("_df"), F.col("_gram"))).alias("_gram"))
    key = key.filter("_all_seen").select("token", "_gram")
    cand = key.join(doc_grams, "_gram").select("token", "doc_id").distinct()
    return (cand.join(docs.select("doc_id", "text"), "doc_id")
            .filter(F.instr(F.col("text"), F.col("token")) > 0)
            .select("token", "doc_id"))


# ------------------------------------------------------------ documents

def deployed_heads(registry: DataFrame) -> DataFrame:
    """Per view with a DEPLOYED version: its highest DEPLOYED version and that row's notes."""
    dep = registry.filter(F.col("status") == "DEPLOYED").select(
        view_fqn().alias("view_fqn"), *(F.upper(c).alias(c) for c in VIEW_PARTS), "version_id", "notes").distinct()
    return dep.groupBy("view_fqn", *VIEW_PARTS).agg(
        F.max_by(F.struct("version_id", "notes"), F.struct("version_id", "notes")).alias("_h")) \
        .select("view_fqn", *VIEW_PARTS, F.col("_h.version_id").alias("version_id"), F.col("_h.notes").alias("notes"))


def build_search_documents(registry: DataFrame, domains: DataFrame, columns: DataFrame,
                           use_human_descriptions: bool = False) -> DataFrame:
    """One lower-cased document per deployed view (its highest deployed version)."""
    heads = deployed_heads(registry)
    cols = columns.select(view_fqn().alias("view_fqn"), "version_id", "source_table", "column_name",
                          "ordinal_position", "ai_description", "human_description")
    desc = F.coalesce(F.col("human_description"), F.col("ai_description")) if use_human_descriptions \
        else F.col("ai_description")
    texts = cols.join(heads.select("view_fqn", "version_id"), ["view_fqn", "version_id"]).select(
        "view_fqn", F.struct(F.col("ordinal_position"), F.upper("source_table"), F.col("column_name"),
                             F.concat(F.col("column_name"), F.lit(" "), F.coalesce(desc, F.lit(""))).alias("t"))
        .alias("_c"))
    column_text = texts.groupBy("view_fqn").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("_c")), lambda s: s["t"]), " ").alias("column_text"))
    dom = chosen_domain_rows(domains)
    j = heads.join(dom, "view_fqn", "left").join(column_text, "view_fqn", "left")
    document = F.lower(F.concat_ws(" ", F.col("view_fqn"), F.coalesce("notes", F.lit("")),
                                   F.coalesce("human_confirmed_domain", F.lit("")),
                                   F.coalesce("ai_suggested_domain", F.lit("")),
                                   F.coalesce("column_text", F.lit(""))))
    return j.select("view_fqn", "version_id",
                    F.coalesce("human_confirmed_domain", "ai_suggested_domain").alias("domain"),
                    document.alias("document"))


# ------------------------------------------------------------ ranking

def question_tokens(questions: DataFrame) -> DataFrame:
    """(question_id, pos, token): lower-cased, ',' and '?' as spaces, split on white space, longer than 2."""
    text = F.translate(F.lower("intent_text"), ",?", "  ")
    return (questions.filter(F.col("intent_text").isNotNull())
            .select("question_id", F.posexplode(F.split(text, r"(?U)\s+")).alias("pos", "token"))
            .filter(F.length("token") > 2))


def rank_texts_once(questions: DataFrame, rank: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``rank`` applied to the distinct question texts, with its rows given to every question that asks them."""
    asked = questions.filter(F.col("intent_text").isNotNull()).select(
        "question_id", "intent_text", F.sha2("intent_text", 256).alias("_text"))
    texts = asked.groupBy(F.col("_text").alias("question_id")).agg(F.first("intent_text").alias("intent_text"))
    # the ranks of the texts are the small side, however small the stored questions look
    ranked = broadcast_if_small(cut_lineage(rank(texts).withColumnRenamed("question_id", "_text"), "ranked-texts"))
    found = asked.select("question_id", "_text").distinct().join(ranked, "_text")
    return found.select("question_id", *(c for c in ranked.columns if c != "_text"))


def discover_views(questions: DataFrame, documents: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` views per question by the number of its tokens (repeats count) found in the document."""
    return rank_texts_once(questions, lambda texts: _rank_documents(texts, documents, k))


def _rank_documents(questions: DataFrame, documents: DataFrame, k: int) -> DataFrame:
    asked = cut_lineage(question_tokens(questions), "question-tokens")
    # the documents feed the search for tokens and the output; build them once
    documents = cut_lineage(documents.select("view_fqn", "domain", "document"))
    docs = documents.select(F.col("view_fqn").alias("doc_id"), F.col("document").alias("text"))
    postings = cut_lineage(contained_tokens(asked.select("token"), docs).withColumn("points", F.lit(1)), "postings")
    terms = asked.groupBy(F.col("question_id").alias("text_id"), "token").agg(F.count(F.lit(1)).alias("weight"))
    top = top_matches(terms, postings, k).withColumnsRenamed({"text_id": "question_id", "doc_id": "view_fqn"})
    found = top.join(asked, "question_id").join(
        postings.select("token", F.col("doc_id").alias("view_fqn")), ["token", "view_fqn"])
    named = found.groupBy("question_id", "rank", "view_fqn", "match_score").agg(
        F.transform(F.slice(F.array_sort(F.collect_list(F.struct("pos", "token"))), 1, 6),
                    lambda s: s["token"]).alias("matched_tokens"))
    return named.join(documents.select("view_fqn", "domain"), "view_fqn").select(
        "question_id", F.col("rank").cast("int"), "view_fqn", "domain", F.col("match_score").cast("int"),
        "matched_tokens")


def discover_views_by_field(questions: DataFrame, registry: DataFrame, columns: DataFrame,
                            domains: DataFrame, k: int = 5) -> DataFrame:
    """Distinct word tokens scored against the view comment and any column text (all versions).

    A token earns a column point when it occurs in some column text and is
    either in the comment or longer than 3 characters; it earns a comment
    point when it occurs in the comment.
    """
    return rank_texts_once(questions, lambda texts: _rank_fields(texts, registry, columns, domains, k))


def _rank_fields(questions: DataFrame, registry: DataFrame, columns: DataFrame, domains: DataFrame, k: int) -> DataFrame:
    heads = deployed_heads(registry)
    comment = heads.select(F.concat(F.col("view_fqn"), F.lit("|c")).alias("doc_id"),
                           F.lower(F.coalesce("notes", F.lit(""))).alias("text"))
    col_rows = columns.select(view_fqn().alias("view_fqn"),
                              F.lower(F.concat(F.coalesce("column_name", F.lit("")), F.lit(" "),
                                               F.coalesce("ai_description", F.lit("")))).alias("t"))
    # the texts compress well: judged by their stored size, all would be broadcast or gathered in one task
    tasks = int(columns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    col_docs = (col_rows.repartition(tasks, "view_fqn").join(heads.select("view_fqn").hint("merge"), "view_fqn")
                .groupBy("view_fqn").agg(F.array_join(F.collect_set("t"), "\n").alias("text"))
                .select(F.concat(F.col("view_fqn"), F.lit("|k")).alias("doc_id"), "text"))
    docs = cut_lineage(comment.unionByName(col_docs))
    asked = cut_lineage(
        questions.filter(F.col("intent_text").isNotNull())
        .select(F.col("question_id").alias("text_id"), F.explode(F.array_distinct(
            F.regexp_extract_all(F.lower("intent_text"), F.lit(r"(?U)\w+"), 0))).alias("token"))
        .withColumn("weight", F.lit(1)), "question-words")
    hits = contained_tokens(asked.select("token"), docs)
    hits = hits.select("token", F.substring_index("doc_id", "|", 1).alias("doc_id"),
                       F.substring_index("doc_id", "|", -1).alias("_kind"))
    per = hits.groupBy("token", "doc_id").agg(
        F.bool_or(F.col("_kind") == "c").alias("_in_comment"), F.bool_or(F.col("_kind") == "k").alias("_in_cols"))
    points = ((F.col("_in_cols") & (F.col("_in_comment") | (F.length("token") > 3))).cast("int")
              + F.col("_in_comment").cast("int"))
    postings = cut_lineage(per.select("token", "doc_id", points.alias("points")).filter(F.col("points") > 0),
                           "postings")
    top = top_matches(asked, postings, k)
    named = (top.join(asked.select("text_id", "token"), "text_id").join(postings.drop("points"), ["token", "doc_id"])
             .groupBy("text_id", "rank", "doc_id", "match_score")
             .agg(F.array_sort(F.collect_set("token")).alias("matched_tokens")))
    dom = chosen_domain_rows(domains).select(
        F.col("view_fqn").alias("doc_id"),
        F.coalesce("human_confirmed_domain", "ai_suggested_domain", F.lit("Unknown")).alias("domain"))
    return named.join(dom, "doc_id", "left").select(
        F.col("text_id").alias("question_id"), F.col("rank").cast("int"), F.col("doc_id").alias("view_fqn"),
        F.coalesce("domain", F.lit("Unknown")).alias("domain"), F.col("match_score").cast("int"), "matched_tokens")
