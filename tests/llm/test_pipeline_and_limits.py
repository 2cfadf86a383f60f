"""The corpus pipeline from documents to token ids, very long texts, and input made elsewhere."""

import gzip
import os
import time

import pytest

import corpus_pipeline
from semcat.llm.archives import read_archives
from semcat.llm.byte_pairs import BytePairs
from semcat.llm.decontamination import find_contamination
from semcat.llm.jobs import tokenizer_path
from semcat.llm.personal_data import clear_of, failed_candidates, likeliest, loose_matches, strict_matches
from semcat.llm.sharding import write_shards
from semcat.sources.tables import read_table


def test_pipeline_ends_with_token_ids(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001).collect()
    texts = {r.doc_id: r.text for r in read_table(spark, sf0001, "documents").collect()}
    assert 0 < len(rows) < len(texts) and len({r.doc_id for r in rows}) == len(rows)
    with open(tokenizer_path(), encoding="utf-8") as file:
        pairs = BytePairs(file.read())
    for r in rows:
        text = b"".join(pairs.pieces[i] for i in r.ids).decode()
        lines = iter((texts[r.doc_id] or "").split("\n"))
        assert len(r.ids) == r.n_tokens and all(line in lines for line in text.split("\n") if text)


def test_long_texts_full_of_passages(spark, documents):
    benchmark = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(40)))], "item_id long, text string")
    seconds = []
    for n in (10_000, 40_000, 320_000):
        docs = documents([" ".join(f"w{i % 60}" for i in range(n))])
        began = time.monotonic()
        row = find_contamination(docs, benchmark).first()
        seconds.append(time.monotonic() - began)
        assert (row.n_words, row.n_hit) == (n, n // 60 * 40 + min(n % 60, 40)) and row.contaminated
    assert seconds[2] < 8 * max(seconds[1], 3)


def log_lines(n):
    # invented addresses and numbers
    return "".join(f"2024-05-01 10.0.{i % 255}.{i % 300} GET 555-010-{i % 10000:04d} +49 30 12345{i % 100} 2024 4111 1111 1111 1111\n" for i in range(n))


def test_time_for_personal_data_follows_the_length():
    seconds = []
    for n in (2_000, 16_000):
        text = log_lines(n)
        began = time.monotonic()
        good, bad = strict_matches(text)
        found = [*failed_candidates(text, bad, good), *loose_matches(text, good)]
        likeliest([(len(found) - i, s) for i, s in enumerate(found)])
        seconds.append(time.monotonic() - began)
    assert seconds[1] < 24 * seconds[0]


def test_overlaps_equal_comparing_all_spans():
    text = log_lines(40)
    good, bad = strict_matches(text)
    found = [*bad, *good, ("phone", 3, 9), ("ip", 0, 4000)]
    apart = lambda s, others: all(s[2] <= a or b <= s[1] for _, a, b in others)
    assert clear_of(found, good[::3]) == [s for s in found if apart(s, good[::3])]
    chosen = []
    for s in found:
        if apart(s, chosen):
            chosen.append(s)
    assert sorted(likeliest([(len(found) - i, s) for i, s in enumerate(found)])) == sorted(chosen)


def test_archives_of_the_older_version_are_read(spark, tmp_path):
    # invented records; the second payload mentions a record mark
    payloads = [b"abc", b"WARC/1.0\r\nWARC/1.2\r\n"]
    records = [b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length:%d\r\n\r\n%s\r\n\r\n" % (i, len(p), p)
               for i, p in enumerate(payloads)]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    found = read_archives(spark, str(tmp_path)).orderBy("start").collect()
    assert [(r.record_id, r.type, r.payload_bytes) for r in found] == [("<urn:x:0>", "response", 3), ("<urn:x:1>", "response", 20)]


def test_shards_are_not_written_over_a_column(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a", "mine")], "doc_id long, text string, Shard string")
    with pytest.raises(ValueError):
        write_shards(docs, str(tmp_path / "out"))
    write_shards(docs, str(tmp_path / "out"), shard_col="part")
    assert spark.read.parquet(str(tmp_path / "out")).first().Shard == "mine" and os.listdir(tmp_path / "out")
