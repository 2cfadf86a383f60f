"""Repair the order of turns in conversations with the lightest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Turns may be kept, given another role, deleted or
inserted, each at a cost. The lightest repair is found as a lightest derivation:
an item states the cheapest way to repair all turns from some place on, given
the role before it. Items wait in an agenda ordered by (cost, turns covered, audit), and each
deduction only makes this weight larger, so an item popped for the first time is
final. ``audit`` spells the edits, one initial each, and decides between repairs of equal cost.

Long conversations are solved in pieces of a bounded number of turns: a piece's
table holds its lightest edits between any two roles, and the same agenda then
chains the tables of a conversation. Texts are never gathered.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from semcat.llm.native import text_or_empty
from semcat.session import cut_lineage

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
PIECE_BITS = 8
BLANKS = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
#: What may follow: from nothing (""), a system, a user or an assistant turn.
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
STATES = ("", "s", "u", "a")
SOUND_ENDS = ("", "a")

Table = dict[tuple[str, str], tuple[int, str]]


def turn_table(role: str, fault: str) -> Table:
    """(cost, edit) by the role before a turn and the role after it. ``fault`` is b(lank), d(uplicate), t(runcated) or -."""
    table = {(p, p): (DELETE, "D") for p in STATES}
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        table |= {(p, q): (REROLE + extra, "R") for p, q in FOLLOWS if q in ROLES}
        table |= {(p, q): (extra, "K") for p, q in FOLLOWS if q == role}
    return table


def lightest(tables: list[Table], ends: tuple[str, ...], insert: bool) -> dict[str, tuple[int, str]]:
    """(cost, audit) of the lightest way from each role before the first table to one of ``ends`` after the last.

    With ``insert``, turns may be inserted before each table. Edits are added in
    front, so of two ways from one item the better stays the better.
    """
    agenda = [(0, 0, "", len(tables), q) for q in ends]
    final: dict[tuple[int, str], tuple[int, str]] = {}
    while agenda:
        cost, covered, audit, place, state = heappop(agenda)
        if (place, state) in final:
            continue
        final[place, state] = cost, audit
        if place:
            for (p, q), (more, edits) in tables[place - 1].items():
                if q == state and (place - 1, p) not in final:
                    heappush(agenda, (cost + more, covered + 1, edits + audit, place - 1, p))
        if insert and place < len(tables) and state in ROLES:
            for p in STATES:
                if (p, state) in FOLLOWS and (place, p) not in final:
                    heappush(agenda, (cost + INSERT, covered, "I" + audit, place, p))
    return {p: final[0, p] for p in STATES if (0, p) in final}


@lru_cache(20_000)
def piece_table(codes: str) -> Table:
    """The lightest edits of a piece between any two roles; ``codes`` holds the role and fault of each turn. No codes: inserts only."""
    turns = [turn_table(*codes[i:i + 2]) for i in range(0, len(codes), 2)] or [{(p, p): (0, "") for p in STATES}]
    return {(p, q): way for q in STATES for p, way in lightest(turns, (q,), True).items()}


def repair(pieces: list[str]) -> tuple[int, str]:
    """(cost, audit) of the lightest repair of a conversation."""
    return lightest([*map(piece_table, pieces), piece_table("")], SOUND_ENDS, False)[""]


def repaired_turns(audit: str, codes: str) -> list[tuple[int | None, str | None]]:
    """(place of the turn kept, its new role) in order; no place for an inserted turn, no role where it stays."""
    out, at, before = [], 0, ""
    for edit in audit:
        role = "a" if before == "u" else "u"
        if edit == "K":
            out.append((at, None))
            role = codes[2 * at]
        elif edit != "D":
            out.append((at if edit == "R" else None, ROLES[role]))
        before = before if edit == "D" else role
        at += edit != "I"
    return out


def ordered_turns(conversations: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """(conv, turn, role, text, at), written in order: ``at`` grows with conversation, turn (nulls first), role and text."""
    rows = conversations.select(F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"),
                                text_or_empty(F.col(role_col)).alias("role"), text_or_empty(F.col(text_col)).alias("text"))
    order = ["conv", "turn", "role", "text"]
    # equal rows are interchangeable, so their first place decides which task sorts them
    spread = rows.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order, "row")
    return cut_lineage(spread.sortWithinPartitions(*order).drop("row").withColumn("at", F.monotonically_increasing_id()), "turns")


def turn_codes(turns: DataFrame) -> DataFrame:
    """(conv, at, code): the initial of each turn's role (x for others than s, u and a) and its first fault."""
    body = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(body == "", "b").when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-")
    initial = F.left("role", F.lit(1))
    said = turns.select("conv", "at", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"), fault.alias("fault"),
                        F.md5(F.concat("role", F.lit("\0"), "text").cast("binary")).alias("said"))
    again = (said.groupBy(F.col("conv").alias("c"), F.col("said").alias("s")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("c", "s", "first"))
    later = F.coalesce(F.col("at") > F.col("first"), F.lit(False)) & (F.col("fault") != "b")
    return (said.join(again, F.col("conv").eqNullSafe(F.col("c")) & (F.col("said") == F.col("s")), "left")
            .select("conv", "at", F.concat("initial", F.when(later, "d").otherwise(F.col("fault"))).alias("code")))


REPAIR = "struct<blank:long,duplicate:long,truncated:long,illegal:long,cost:long,audit:string,kept:array<struct<at:long,role:string>>>"


def _repair(firsts: pa.Array, codes: pa.Array) -> pa.Array:
    out = []
    for first, pieces in zip(firsts.to_pylist(), codes.to_pylist()):
        cost, audit = repair(pieces)
        whole = "".join(pieces)
        roles, faults = whole[::2], whole[1::2]
        places = [a + i for a, piece in zip(first, pieces) for i in range(len(piece) // 2)]
        illegal = sum((p, q) not in FOLLOWS for p, q in zip(roles, roles[1:]))
        kept = [{"at": None if at is None else places[at], "role": role} for at, role in repaired_turns(audit, whole)]
        out.append(dict(zip(("blank", "duplicate", "truncated"), map(faults.count, "bdt")), illegal=illegal, cost=cost, audit=audit, kept=kept))
    return pa.array(out, pa.struct([*((n, pa.int64()) for n in ("blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
                                    ("kept", pa.list_(pa.struct([("at", pa.int64()), ("role", pa.string())])))]))


def repair_conversations(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """A report of every conversation, and the repaired turns.

    The report has (id, gaps, blank, duplicate, truncated, illegal, cost, audit): turn numbers missing,
    turns by their first fault, neighbouring roles that may not follow each other, and the lightest repair. A
    turn is blank without visible characters, a duplicate if role and text were seen earlier in the
    conversation, and truncated if its last visible character is none of ``.!?``.

    The repaired turns are (id, place, role, text), with places counted from 0 and an
    empty text in inserted turns. A null role or text counts as empty, a null id is
    an id like any other; turns without a number come first, and turns that share
    a number are ordered by role and text. Other columns are ignored.

    The report holds one character per turn of a conversation in one row, which is
    all that is ever gathered of a conversation.
    """
    turns = ordered_turns(conversations, id_col, turn_col, role_col, text_col)
    pieces = (turn_codes(turns).groupBy("conv", F.shiftright("at", PIECE_BITS).alias("piece"))
              .agg(F.min("at").alias("first"), F.array_join(F.sort_array(F.collect_list(F.struct("at", "code")))["code"], "").alias("codes")))
    listed = pieces.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("first", "codes"))).alias("p"))
    solved = cut_lineage(listed.select("conv", F.arrow_udf(_repair, REPAIR)("p.first", "p.codes").alias("r")), "repairs")
    numbers = turns.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = (solved.join(numbers.withColumnRenamed("conv", "c"), F.col("conv").eqNullSafe(F.col("c")))
              .select(F.col("conv").alias(id_col), "gaps", *(f"r.{n}" for n in ("blank", "duplicate", "truncated", "illegal", "cost", "audit"))))
    kept = solved.select("conv", F.posexplode("r.kept").alias("place", "k")).select("conv", "place", "k.at", F.col("k.role").alias("new_role"))
    texts = turns.select(F.col("at").alias("source"), "role", "text")
    repaired = kept.join(texts, F.col("at") == F.col("source"), "left").select(
        F.col("conv").alias(id_col), "place", F.coalesce("new_role", "role").alias("role"), text_or_empty(F.col("text")).alias("text"))
    return report, repaired
