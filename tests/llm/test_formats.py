"""Tokens, web archives and personal data: round trips and plain restatements."""

import base64
import gzip
import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from semcat.llm.archives import read_archives, write_archives
from semcat.llm.byte_pairs import BytePairs, byte_pair_columns
from semcat.llm.personal_data import find_personal_data, luhn, mask_personal_data, strict_matches


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_the_tokenizers_library(tokenizer_file, odd_texts):
    from tokenizers import Tokenizer

    rng = random.Random(8)
    texts = [t or "" for t in odd_texts] + ["it's I'LL  we'd\r\n\n x", "hi!!<|endoftext|>  <|endoftext|>", "\x1c\x85　 y", "12 ½²Ⅷ"]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(0xD800), rng.randrange(0x1F300, 0x1FA00)]))
                      for _ in range(50)) for _ in range(500)]
    with open(tokenizer_file, encoding="utf-8") as file:
        pairs = BytePairs(file.read())
    ids, counts = pairs.encode(texts)
    expected = [e.ids for e in Tokenizer.from_file(tokenizer_file).encode_batch(texts, add_special_tokens=False)]
    assert ids.tolist() == [i for e in expected for i in e] and counts.tolist() == [len(e) for e in expected]
    assert pairs.decode(ids, counts) == texts


def test_token_columns_round_trip(spark, documents, odd_texts, tokenizer_file):
    encode, decode = byte_pair_columns(spark, tokenizer_file)
    rows = documents(odd_texts).select("text", decode(encode(F.col("text"))).alias("back")).collect()
    assert [r.back for r in rows] == [r.text or "" for r in rows]


def test_archives_round_trip(spark, odd_texts, tmp_path):
    # invented payloads that look like records themselves
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    payloads = odd_texts + [fake, "x" + fake + fake + "tail", "WARC/1.1\r\n", "WARC/1.1\r\nContent-Length: 99999999\r\n\r\n", fake]
    pages = spark.createDataFrame([(i, "http://a/\r\nb" if i % 2 else None, p, "t") for i, p in enumerate(payloads)],
                                  "page_id long, url string, html string, type string")
    write_archives(pages, str(tmp_path / "w"))
    found = {int(r.record_id[10:-1]): r for r in read_archives(spark, str(tmp_path / "w")).collect()}
    assert sorted(found) == list(range(len(payloads)))
    first = {}
    for i, p in enumerate(payloads):
        data = (p or "").encode()
        first.setdefault(data, i)
        r = found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.type, r.refers_to) == (("response", None) if first[data] == i else ("revisit", f"<urn:page:{first[data]}>"))


def test_archive_files_are_plain_warc(spark, tmp_path):
    write_archives(spark.createDataFrame([(7, "http://a", "é")], "page_id long, url string, html string"), str(tmp_path / "w"))
    data = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "w").glob("*.gz"))
    head, _, rest = data.partition(b"\r\n\r\n")
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response") and b"Content-Length: 2" in head and rest == "é\r\n\r\n".encode()
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


STRICT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_matches(text):
    out = []
    for kind, pattern in STRICT.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "email" or kind == "ip" and all(int(x) < 256 for x in m[0].split(".")) or kind == "phone" and 9 <= len(digits) <= 15 \
                    or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits):
                out.append((kind, *m.span()))
    return out


def test_strict_matches_equal_the_patterns():
    rng = random.Random(9)
    parts = ["a@b.c", "@", ".", "+", "1", "4111 1111 1111 1111", "-", " ", "(", ")", "x%y", "10.0.0.1", "256", "+1 (555) 010-9999", "\n", "é"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        assert strict_matches(text)[0] == plain_matches(text), text


def test_personal_data_in_odd_and_invented_texts(documents, odd_texts):
    # invented contact data
    texts = odd_texts + ["Call 555-010-9999 or mail ann (at) example (dot) org", "mail ann@example.org, phone +49 30 1234567", "é 10.0.0.1"] * 20
    rows = {r.doc_id: r for r in find_personal_data(documents(texts)).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        base = [tuple(s) for s in rows[i].base]
        assert base == plain_matches(t or "") and set(base) <= {tuple(s) for s in rows[i].spans}
    n = len(odd_texts)
    assert mask_personal_data(texts[n + 1], [tuple(s) for s in rows[n + 1].spans]) == "mail [email], phone [phone]"
    assert find_personal_data(documents([])).count() == 0


def test_numbers_beside_other_numbers_are_masked(documents):
    # invented numbers: a phone number before a date, a card number before another number
    usual = ["phone +49 30 1234567", "call +1 212 555 0100 now", "card 4111 1111 1111 1111", "mail a@b.com", "ip 10.1.2.3", "ip 999.1.2.3"] * 20
    texts = [*usual, "phone +49 30 1234567 2024-05-01", "card 4111 1111 1111 1111 123"]
    rows = {r.doc_id: r for r in find_personal_data(documents(texts)).collect()}
    phone, card = (mask_personal_data(texts[i], [tuple(s) for s in rows[i].spans]) for i in (len(usual), len(usual) + 1))
    assert (phone, card) == ("phone [phone] 2024-05-01", "card [card] 123")
    assert not rows[len(usual)].base and not rows[len(usual) + 1].base
