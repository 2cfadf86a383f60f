"""Toxicity, quality vote and quality rules: held-out accuracy, guarantees and odd input."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from semcat.llm import quality_vote
from semcat.llm.quality_rules import binomial_tail, judge_quality, text_counts
from semcat.llm.quality_vote import score_quality
from semcat.llm.toxicity import score_toxicity

WORDS = "the river runs past old mills and quiet fields where people walk on warm evenings".split()


def sentence(rng, extra=()):
    words = [rng.choice(WORDS) for _ in range(60)]
    for w in extra:
        words.insert(rng.randrange(60), w)
    return " ".join(words)


@pytest.mark.parametrize("score, column", [(score_toxicity, "toxic"), (score_quality, "quality")])
def test_learns_from_labels_and_handles_odd_rows(spark, documents, odd_texts, score, column):
    rng = random.Random(1)
    # invented texts: "zugblat" stands for an insult, symbols for junk
    marked = ["zugblat", "zugblats"] if column == "toxic" else ["###", "$$$", "|||", "%%%"] * 10
    texts = [sentence(rng, marked if i % 2 else ()) for i in range(300)]
    docs = documents(texts + odd_texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], f"doc_id long, {column} int")
    rows = score(docs, labels).collect()
    assert len(rows) == len(texts) + len(odd_texts)
    held = [r for r in rows if r.held_out and r.doc_id < 300]
    assert np.mean([r.predicted == r.doc_id % 2 for r in held]) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


@pytest.mark.parametrize("score, column", [(score_toxicity, "toxic"), (score_quality, "quality")])
def test_scores_without_labels_or_documents(spark, documents, score, column):
    labels = spark.createDataFrame([], f"doc_id long, {column} int")
    assert {r.score for r in score(documents(["a b", None]), labels).collect()} == {0.5}
    assert score(documents([]), labels).count() == 0


def test_unlabelled_texts_do_not_fade_the_evidence_of_labelled_ones(spark, documents):
    rng = random.Random(4)
    # invented texts: "zugblat" stands for an insult; the long one shares no pattern with the others
    texts = [sentence(rng, ["zugblat"] * (i % 2)) for i in range(200)]
    other = "".join(chr(rng.randrange(0x80, 0x800)) for _ in range(600_000))
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    few, many = ({r.doc_id: r.score for r in score_toxicity(documents([*texts, t]), labels).collect()} for t in (other[:4], other))
    assert all(many[i] == pytest.approx(few[i], abs=1e-6) for i in range(200))


def plain_counts(text):
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_text_counts_equal_a_plain_count(documents, odd_texts):
    rng = random.Random(2)
    texts = odd_texts + [" ".join(rng.choices("abc", k=rng.randrange(40))) + rng.choice(["", "\n#*|\n#*|"]) for _ in range(80)]
    rows = documents(texts).select("doc_id", text_counts(F.col("text")).alias("c")).select("doc_id", "c.*", "c.w.*", "c.l.*").collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(texts[r.doc_id])


def test_binomial_tail_is_exact(spark):
    rows = spark.createDataFrame([(k, n) for n in (1, 10, 400) for k in (0, 1, n // 3, n)], "k long, n long")
    for r in rows.select("k", "n", binomial_tail(F.col("k"), F.col("n"), 0.02).alias("p")).collect():
        assert r.p == pytest.approx(sum(math.comb(r.n, i) * 0.02**i * 0.98**(r.n - i) for i in range(r.k + 1)))


def test_rules_reject_junk_and_few_good_documents(spark, documents, odd_texts):
    rng = random.Random(3)
    pool = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(900)]
    texts = [" ".join(rng.sample(pool, 80)) + (" #" * 60 if i % 40 == 0 else "") for i in range(8000)]
    labels = spark.createDataFrame([(i, int(i % 40 > 0)) for i in range(8000)], "doc_id long, quality int")
    rows = judge_quality(documents(texts + odd_texts), labels).collect()
    assert len(rows) == len(texts) + len(odd_texts)
    assert not any(r.kept for r in rows if r.doc_id % 40 == 0 and r.doc_id < 8000)
    assert sum(not r.kept for r in rows if r.doc_id % 40 and r.doc_id < 8000) <= 0.02 * 7800
    assert judge_quality(documents([]), labels).count() == 0


def test_pair_counts_take_little_memory():
    """Temporary arrays are a small multiple of a block, however long the texts are together."""
    import tracemalloc

    texts = pa.array([f"{i} some words of a text " * 400 for i in range(1024)])
    tracemalloc.start()
    try:
        pairs = sum(int(counts.sum()) for counts in quality_vote.pair_counts(texts))
        assert tracemalloc.get_traced_memory()[1] < 50 << 20
    finally:
        tracemalloc.stop()
    assert pairs == sum(len(t) - 1 for t in texts.to_pylist())
