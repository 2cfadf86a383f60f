"""The best documents per text, compared with scoring every pair."""

import random

import pytest

from semcat.operators.top_matches import pairs_to_score, top_matches
from semcat.session import cut_lineage


def brute_force(terms, postings, k):
    points = {}
    for token, doc, p in postings:
        points.setdefault(token, []).append((doc, p))
    scores = {}
    for text, token, weight in terms:
        for doc, p in points.get(token, ()):
            of = scores.setdefault(text, {})
            of[doc] = of.get(doc, 0) + weight * p
    return {(text, doc, score, rank) for text, of in scores.items()
            for rank, (doc, score) in enumerate(sorted(of.items(), key=lambda x: (-x[1], x[0]))[:k], 1)}


def tables(spark, terms, postings):
    return (cut_lineage(spark.createDataFrame(terms, "text_id long, token string, weight long")),
            cut_lineage(spark.createDataFrame(postings, "token string, doc_id string, points int")))


@pytest.mark.parametrize("first_look, score_all_below", [(1, 0), (20, 0), (20, 10**9)])
def test_equals_scoring_every_pair(spark, first_look, score_all_below):
    # made-up tokens from rare to very frequent, with repeated words, two-point matches and unknown tokens
    rnd = random.Random(5)
    docs = [f"D{i:03}" for i in range(150)]
    postings = [(f"t{t}", d, rnd.choice((1, 1, 2))) for t in range(40) for d in docs if rnd.random() < (t / 40) ** 3]
    terms = [(q, f"t{t}", rnd.choice((1, 1, 1, 3))) for q in range(300) for t in rnd.sample(range(42), rnd.randint(1, 8))]
    got = {tuple(r) for r in top_matches(*tables(spark, terms, postings), 5, first_look, score_all_below)
           .select("text_id", "doc_id", "match_score", "rank").collect()}
    assert got == brute_force(terms, postings, 5)


def test_common_words_do_not_pair_every_text_with_every_document(spark):
    # made-up: every document holds the three common words, and every text has them besides two topics of its own
    common, docs, texts = ("the", "show", "for"), range(1_000), range(3_000)
    postings = [(w, f"D{d:04}", 1) for w in common for d in docs]
    postings += [(f"topic{d * step % 200}", f"D{d:04}", 1) for d in docs for step in (1, 7) if step == 1 or d * 6 % 200]
    terms = [(q, w, 1) for q in texts for w in common]
    terms += [(q, f"topic{t}", 1) for q in texts for t in {q % 200, q * 3 % 200}]
    t, p = tables(spark, terms, postings)
    assert pairs_to_score(t, p, 5).count() < 30 * len(texts)
    got = {tuple(r) for r in top_matches(t, p, 5, score_all_below=0).select("text_id", "doc_id", "match_score", "rank").collect()}
    assert got == brute_force(terms, postings, 5)


def test_texts_of_one_common_word_read_only_the_start_of_its_list(spark):
    # made-up: the few documents worth two points come late by name
    postings = [("revenue", f"D{d:04}", 2 if d > 900 else 1) for d in range(1_000)]
    terms = [(q, "revenue", 1 + q % 3) for q in range(500)]
    t, p = tables(spark, terms, postings)
    assert pairs_to_score(t, p, 5).count() <= 5 * len(terms)
    got = {tuple(r) for r in top_matches(t, p, 5, score_all_below=0).select("text_id", "doc_id", "match_score", "rank").collect()}
    assert got == brute_force(terms, postings, 5)


def test_no_matches_give_no_rows(spark):
    t, p = tables(spark, [(1, "a", 1)], [])
    assert top_matches(t, p, 5).count() == 0
