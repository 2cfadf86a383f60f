"""The lightest repair of a conversation against trying all repairs, and odd conversations."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest

from semcat.llm import conversations
from semcat.llm.conversations import piece_table, repair, repair_conversations, repaired_turns
from semcat.llm.jobs import repaired_conversations

SOUND = re.compile("(s?(ua)+)?")


def all_repairs(codes, inserts=2):
    """(cost, audit, roles) of every way to edit the turns with at most ``inserts`` new turns."""
    choices = []
    for role, fault in zip(codes[::2], codes[1::2]):
        extra = 5 if fault == "t" else 0
        ways = [(2, "D", "")]
        if fault not in "bd":
            ways += [(extra, "K", role), (1 + extra, "R", "u"), (1 + extra, "R", "a")]
        choices.append(ways)
    for ways in itertools.product(*choices):
        for k in range(inserts + 1):
            for places in itertools.combinations_with_replacement(range(len(ways) + 1), k):
                for roles in itertools.product("ua", repeat=k):
                    steps = [[] for _ in range(len(ways) + 1)]
                    for place, role in zip(places, roles):
                        steps[place].append((5, "I", role))
                    line = [s for i, before in enumerate(steps) for s in (*before, *ways[i:i + 1])]
                    yield sum(s[0] for s in line), "".join(s[1] for s in line), "".join(s[2] for s in line)


def test_repairs_are_the_lightest():
    rng = random.Random(1)
    for _ in range(150):
        codes = "".join(rng.choice("suaaux") + rng.choice("---ttbd") for _ in range(rng.randrange(5)))
        cost, audit, roles = min(r for r in all_repairs(codes) if SOUND.fullmatch(r[2]))
        for cut in range(0, len(codes) + 1, 2):
            assert repair([codes[:cut], codes[cut:]] if cut else [codes]) == (cost, audit), codes
        turns = repaired_turns(audit, codes)
        assert "".join(new[0] if new else codes[2 * at] for at, new in turns) == roles


def test_inserted_turns_are_found_where_nothing_else_is_allowed(monkeypatch):
    monkeypatch.setattr(conversations, "DELETE", 50)
    piece_table.cache_clear()
    try:
        assert repair(["u-u-", "a-a-"]) == (2, "KRRK")
        assert repair(["u-u-u-"]) == (6, "KIKR")
    finally:
        piece_table.cache_clear()


# conversations made up for the test
TURNS = "conv_id long, turn long, role string, text string, at string, code string"


@pytest.fixture(scope="module")
def turns(spark):
    return lambda rows: spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS)


def plain_report(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    codes, seen = "", set()
    for _, role, text in rows:
        role, text = role or "", text or ""
        body = text.strip(" \t\n\x0b\x0c\r")
        fault = "b" if not body else "d" if (role, text) in seen else "-" if body[-1] in ".!?" else "t"
        codes += (role[:1] if role[:1] in tuple("sua") else "x") + fault
        seen.add((role, text))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(codes[::2], codes[2::2]))
    cost, audit, _ = min(r for r in all_repairs(codes, 1) if SOUND.fullmatch(r[2]))
    lines = []
    for at, new in repaired_turns(audit, codes):
        lines.append(f"{new or rows[at][1]}:{'' if at is None else rows[at][2] or ''}")
    return (gaps, *(codes[1::2].count(f) for f in "bdt"), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_reports_of_odd_conversations(turns, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE_BITS", 1)
    rng = random.Random(2)
    texts = [None, "", " \n", "Hello.", "Hello.", "Was?", "and then", "é!\n ", "x" * 50_000 + "."]
    rows = [(c if c else None, rng.choice([None, 0, 1, 2, 3, 7]), rng.choice(["user", "assistant", "system", "tool", "", None]), rng.choice(texts))
            for c in range(40) for _ in range(rng.randrange(1, 6))]
    by_id = defaultdict(list)
    for conv, *turn in rows:
        by_id[conv].append(turn)
    found = {r.conv_id: tuple(r)[1:] for r in repaired_conversations(turns(rows)).collect()}
    assert found == {conv: plain_report(t) for conv, t in by_id.items()}
    assert repaired_conversations(turns([])).count() == 0


def test_a_long_conversation_is_repaired_in_pieces(turns):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3000) if i != 1501]
    report, repaired = repair_conversations(turns(rows))
    r = report.first()
    assert (r.gaps, r.illegal, r.cost) == (1, 1, 2) and r.audit == "K" * 1500 + "DK" + "K" * 1497
    out = repaired.orderBy("place").collect()
    assert [x.role for x in out] == ["user", "assistant"] * 1499 and [x.place for x in out] == list(range(2998))
