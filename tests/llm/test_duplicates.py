"""Near duplicates, shared lines, benchmark passages and shards against plain restatements."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from semcat.llm import decontamination, perfect_hash
from semcat.llm.components import connected_components
from semcat.llm.decontamination import drop_contaminated, find_contamination
from semcat.llm.line_dedup import drop_common_lines, replace_texts
from semcat.llm.near_duplicates import fingerprint, group_near_duplicates, keep_one_per_group, near_links
from semcat.llm.sharding import assign_shards, write_shards


def groups(nodes, links):
    to = {n: n for n in nodes}

    def find(n):
        while to[n] != n:
            n = to[n]
        return n

    for a, b in links:
        to[find(a)] = find(b)
    out = defaultdict(set)
    for n in nodes:
        out[find(n)].add(n)
    return {frozenset(g) for g in out.values()}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 50)] + [(5000, 5001), (5001, 5000)]
    found = defaultdict(set)
    for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect():
        found[r.component].add(r.node)
    assert {frozenset(g) for g in found.values()} == groups({n for e in edges for n in e}, edges)
    assert all(name in g for name, g in found.items())


def test_links_connect_all_prints_within_four_bits(spark):
    rng = random.Random(4)
    prints = {0}
    for _ in range(150):
        x = rng.getrandbits(64)
        for _ in range(6):
            prints.add(x)
            for bit in rng.sample(range(64), rng.randrange(1, 6)):
                x ^= 1 << bit
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    links = [tuple(r) for r in near_links(spark.createDataFrame([(x,) for x in signed], "print long")).collect()]
    distance = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    assert all(distance(a, b) <= 4 for a, b in links)
    near = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if distance(a, b) <= 4]
    assert groups(signed, links) == groups(signed, near)


def test_near_duplicate_groups(documents, odd_texts):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(400)]
    copied = odd_texts + [" ".join(words), " ".join(words).upper(), " ".join(words[:200] + ["new"] + words[200:])]
    docs = documents(copied, [*range(10, 10 + len(copied))])
    rows = {r.doc_id: r for r in group_near_duplicates(docs).collect()}
    assert len(rows) == len(copied)
    assert rows[10].print == rows[11].print == rows[12].print == 0 and rows[12].component_id == 10
    first = 10 + len(odd_texts)
    assert rows[first + 1].component_id == rows[first + 2].component_id == first
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in rows.values()}
    assert group_near_duplicates(documents([])).count() == 0
    assert fingerprint("A b") == fingerprint("a  B")


def test_one_row_per_group_stays_whatever_the_ids(documents):
    rng = random.Random(8)
    a, b, c, d, e, f = (" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(50)) for _ in range(6))
    rows = [(None, a), (1, a), (None, b), (7, c), (7, d), (3, d), (4, e), (4, e), (5, e), (None, f), (None, f)]
    kept = keep_one_per_group(documents([t for _, t in rows], [i for i, _ in rows]))
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, a), (None, b), (7, c), (3, d), (4, e), (None, f)])


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64))
    levels = perfect_hash.build(keys)
    assert sorted(perfect_hash.places(levels, keys)) == list(range(len(keys)))
    assert perfect_hash.build(keys[:0]) == []


def test_common_lines_go_everywhere(documents, odd_texts):
    rng = random.Random(6)
    texts = odd_texts + ["\n".join(rng.choice(["Menu", " menu\t", "Home", f"own {i}", "", "ÉTÉ"]) for _ in range(5)) for i in range(60)]
    docs = documents(texts, [*range(len(texts) - 1), 0])
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    seen = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    expected = []
    for t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if not key(x) or seen[key(x)] < 10]
        expected.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    assert sorted((r.text, r.n_lines, r.n_dropped) for r in drop_common_lines(docs).collect()) == sorted(expected)
    assert replace_texts(docs).columns == docs.columns
    assert sorted(r.text for r in replace_texts(docs).collect()) == sorted(e[0] for e in expected)
    assert drop_common_lines(documents([])).count() == 0


def plain_contamination(text, items, window=13):
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        sought = words_of(passage)
        n = min(window, len(sought))
        for run in {tuple(sought[i:i + n]) for i in range(len(sought) - n + 1)} if n else ():
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) == run:
                    hit |= set(range(i, i + n))
                    found.add(str(item))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def test_contamination_equals_a_plain_search(spark, documents, odd_texts):
    rng = random.Random(7)
    passage = [rng.choice("abcdefgh") + str(i) for i in range(20)]
    items = [(2, " ".join(passage)), (10, " ".join(passage[3:]).upper() + "!"), (3, "Short item"), (4, None), (5, "..."), (6, "one"), (7, "aa aa")]
    texts = odd_texts[:6] + ["aa AA aa, aa", " ".join(passage[:12]), " ".join(passage[2:16]), "x y short-item z",
                             " ".join([*passage, *(["filler"] * 380)]), " ".join([*passage, *(["filler"] * 381)])]
    docs, benchmark = documents(texts), spark.createDataFrame(items, "item_id long, text string")
    rows = {r.doc_id: r for r in find_contamination(docs, benchmark).collect()}
    for i, t in enumerate(texts):
        assert (rows[i].n_words, rows[i].n_hit, rows[i].items, rows[i].contaminated) == plain_contamination(t, items), t
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in rows if not rows[i].contaminated}
    assert find_contamination(documents(["a", "a", "b"], [1, 1, None]), benchmark.limit(0)).count() == 3


def test_clean_documents_stay_beside_contaminated_ones_with_the_same_id(spark, documents):
    benchmark = spark.createDataFrame([(1, "secret passage")], "item_id long, text string")
    rows = [(None, "a secret passage"), (None, "clean"), (None, None), (1, "Secret passage"), (1, "clean"), (1, "clean"), (2, "a secret passage")]
    kept = drop_contaminated(documents([t for _, t in rows], [i for i, _ in rows]), benchmark)
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(None, "clean"), (None, None), (1, "clean"), (1, "clean")])


def test_benchmark_items_without_an_id_are_found(spark, documents):
    benchmark = spark.createDataFrame([(None, "secret passage"), (None, "other words"), (3, "other words")], "item_id long, text string")
    rows = {r.doc_id: r for r in find_contamination(documents(["a secret passage", "other words", "clean"]), benchmark).collect()}
    assert [(rows[i].n_hit, rows[i].items, rows[i].contaminated) for i in range(3)] == [(2, [], True), (2, ["3"], True), (0, [], False)]


def test_a_large_benchmark_is_searched_without_shuffling_all_words(spark, documents, odd_texts, monkeypatch):
    items = [(1, "one"), (2, "word " * 13), (3, "ß ñ"), (None, "x y z"), (4, "y z")]
    texts = [*odd_texts, "a x Y z", "a x Y z", "x y"]
    docs = documents(texts, [None, None, *range(len(texts) - 5), 1, 1, None])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    plain = lambda found: sorted((repr((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated, sorted(r.spans))) for r in found.collect()))
    expected = plain(find_contamination(docs, benchmark))
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", 1)
    found = find_contamination(docs, benchmark)
    assert plain(found) == expected and len(expected) == len(texts)

    def joins(node):
        inputs = [node.children().apply(i) for i in range(node.children().size())]
        return ([inputs] if node.nodeName() == "Join" else []) + [j for i in inputs for j in joins(i)]

    sides = [side for join in joins(found._jdf.queryExecution().optimizedPlan()) for side in join]
    assert sides and not any(re.search(r"\bwords#", side.output().toString()) for side in sides)


def test_shards_keep_their_documents_when_one_is_added(spark, documents, odd_texts, tmp_path):
    texts = odd_texts + [f"text {i}" for i in range(2000)]
    docs = documents(texts, [None, None, *range(len(texts) - 2)])
    rows = assign_shards(docs, 16).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 16 and max(map(len, slots.values())) < 2 * min(map(len, slots.values()))
    assert {(r.doc_id, r.grown_shard) for r in rows} == {(r.doc_id, r.shard) for r in assign_shards(docs, 17).collect()}
    write_shards(docs, str(tmp_path / "out"), 4)
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(texts)
    assert assign_shards(documents([])).count() == 0
