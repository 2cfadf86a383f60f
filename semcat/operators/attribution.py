"""Link log texts to the view names they mention.

A query is attributed to every view whose full name occurs in its upper-cased
text, as a plain substring: ``V_1`` also matches inside ``V_10``. The bare-name
form matches case-insensitively with ``_`` as a one-character wildcard, as SQL
``ILIKE '%name%'`` would.

Spark has no multi-pattern substring join; as a theta join it would compare
every log row with every view. For full names, Spark first cuts each text down
to the unbroken runs of name characters that are long enough to hold a name.
Only these reach Python, where an Aho-Corasick automaton over all view names
(pyahocorasick, in C) searches each distinct value of an Arrow batch once. This
is one pass without a shuffle, so it also serves streams. The name list is the
catalog's view list; a very long one is split into lists of ``NAMES_PER_PASS``
names, and the texts are scanned once per list.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NAMES_PER_PASS = 200_000
WORD_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_")


_AUTOMATA: dict[str, object] = {}


def kept_index(key: str, build: Callable[[], object]):
    """What ``build`` returns, built once per Python worker and key."""
    index = _AUTOMATA.get(key)
    if index is None:
        index = build()
        if len(_AUTOMATA) > 8:
            _AUTOMATA.clear()
        _AUTOMATA[key] = index
    return index


def name_automaton(names: Sequence[str], key: str):
    """Aho-Corasick automaton over ``names`` (value = index), built once per Python worker and key."""
    def build():
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for i, name in enumerate(names):
            automaton.add_word(name, i)
        automaton.make_automaton()
        return automaton

    return kept_index(key, build)


def _digest(names: Sequence[str]) -> str:
    return hashlib.sha1("\x00".join(names).encode("utf-8")).hexdigest()


def _whole(text: str, start: int, end: int) -> bool:
    """Occurrence [start, end) is not glued to a name character (or a dot before it)."""
    before_ok = start == 0 or (text[start - 1] not in WORD_CHARS and text[start - 1] != ".")
    after_ok = end >= len(text) or text[end] not in WORD_CHARS
    return before_ok and after_ok


def name_runs(text: Column, names: Sequence[str]) -> Column:
    """The distinct runs of name characters in a text that could hold one of ``names``, with NUL between them.

    Letters, digits, ``_`` and ``.`` always count as name characters, so the
    characters around an occurrence that decide whether it is whole stay visible.
    """
    alphabet = WORD_CHARS.union(".", *names)
    chars = "".join(f"\\x{{{ord(c):x}}}" for c in sorted(alphabet))
    runs = F.regexp_extract_all(text, F.lit(f"[{chars}]{{{min(map(len, names))},}}"), F.lit(0))
    return F.array_join(F.array_distinct(runs), "\0")


def _search_batch(pdf: pd.DataFrame, text_col: str, find: Callable[[str], list]) -> tuple[list[int], list]:
    """Row numbers and hits of a batch, one pair per hit; equal texts are searched once, null texts have no hit."""
    texts = pdf[text_col].tolist()
    found = {text: find(text) for text in set(texts) if isinstance(text, str)}
    hits = [(row, hit) for row, text in enumerate(texts) for hit in found.get(text, ())]
    return [row for row, _ in hits], [hit for _, hit in hits]


def _substring_matcher(names: list[str], text_col: str, keep: Sequence[str], out_schema: T.StructType):
    key = _digest(names)

    def run(batches):
        automaton = name_automaton(names, key)

        def find(text: str) -> list[tuple[int, bool]]:
            found: dict[int, bool] = {}
            for end, i in automaton.iter(text):
                found[i] = found.get(i, False) or _whole(text, end - len(names[i]) + 1, end + 1)
            return list(found.items())

        for pdf in batches:
            rows, hits = _search_batch(pdf, text_col, find)
            out = pdf.iloc[rows][list(keep)].reset_index(drop=True)
            out["view_fqn"] = pd.Series([names[i] for i, _ in hits], dtype="object")
            out["whole_name"] = pd.Series([whole for _, whole in hits], dtype="bool")
            yield out[[f.name for f in out_schema.fields]]

    return run


def wildcard_index(names: Sequence[str], wildcard: str) -> tuple[object | None, list[int]]:
    """An automaton that leads from a part of a text to the names that fit there, and the names without any fixed character.

    Each name is anchored on the wildcard-free segment that it shares with the
    fewest other names (the longest of these). The names of an anchor are kept
    by shape: where they begin, how long they are and where their wildcards
    stand. One lookup per shape finds the names that fit, however many share the anchor.
    """
    import ahocorasick

    lowered = [n.lower() for n in names]
    segments = [list(_segments(n, wildcard)) for n in lowered]
    shared = Counter(part for segs in segments for part in {s for _, s in segs})
    anchors: dict[str, dict[tuple, dict[str, list[int]]]] = {}
    free = []
    for i, (name, segs) in enumerate(zip(lowered, segments)):
        if not segs:
            free.append(i)
            continue
        at, part = min(segs, key=lambda x: (shared[x[1]], -len(x[1])))
        shape = (at + len(part), len(name), tuple(k for k, c in enumerate(name) if c == wildcard))
        anchors.setdefault(part, {}).setdefault(shape, {}).setdefault(name, []).append(i)
    if not anchors:
        return None, free
    automaton = ahocorasick.Automaton()
    for part, shapes in anchors.items():
        automaton.add_word(part, list(shapes.items()))
    automaton.make_automaton()
    return automaton, free


def _wildcard_matcher(names: list[str], text_col: str, keep: Sequence[str], out_schema: T.StructType,
                      wildcard: str = "_"):
    """Case-insensitive match where ``wildcard`` in a name matches any one character."""
    key = f"wildcard {wildcard} {_digest(names)}"

    def run(batches):
        automaton, free = kept_index(key, lambda: wildcard_index(names, wildcard))

        def find(text: str) -> list[int]:
            text = text.lower()
            hit = {i for i in free if len(text) >= len(names[i])}
            for end, shapes in automaton.iter(text) if automaton else ():
                for (before, length, wild), fitting in shapes:
                    start = end + 1 - before
                    if start < 0 or start + length > len(text):
                        continue
                    part = text[start:start + length]
                    for k in wild:
                        part = f"{part[:k]}{wildcard}{part[k + 1:]}"
                    hit.update(fitting.get(part, ()))
            return sorted(hit)

        for pdf in batches:
            rows, hits = _search_batch(pdf, text_col, find)
            out = pdf.iloc[rows][list(keep)].reset_index(drop=True)
            out["view_key"] = pd.Series([names[i] for i in hits], dtype="object")
            yield out[[f.name for f in out_schema.fields]]

    return run


def _segments(pattern: str, wildcard: str):
    start = None
    for i, ch in enumerate(pattern + wildcard):
        if ch != wildcard and start is None:
            start = i
        elif ch == wildcard and start is not None:
            yield start, pattern[start:i]
            start = None


def spread_for_python(df: DataFrame) -> DataFrame:
    """Spread an under-partitioned batch input over all cores before a Python stage.

    Large inputs arrive in many file splits and are left alone; a small input
    stored as one file would otherwise run the whole Python stage in one task.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def spread_window(df: DataFrame) -> DataFrame:
    """Spread the rows of a time window over all cores before a Python stage.

    A log is stored in order of arrival, so a window often lies in one or two of
    its files, whose tasks would search all of its texts.
    """
    return df if df.isStreaming else df.repartition(3 * df.sparkSession.sparkContext.defaultParallelism)


def _name_lists(names: DataFrame, column: str, per_list: int) -> Iterator[list[str]]:
    """The distinct names in sorted lists of about ``per_list``, so that a task never holds a larger automaton."""
    distinct = names.select(column).filter(F.col(column).isNotNull() & (F.length(column) > 0)).distinct()
    lists = -(-distinct.count() // per_list)
    for k in range(lists):
        yield sorted(r[0] for r in distinct.filter(F.pmod(F.xxhash64(column), F.lit(lists)) == k).toLocalIterator())


def _match_lists(log: DataFrame, names: DataFrame, column: str, text_col: str, keep: Sequence[str],
                 schema: T.StructType, matcher, per_list: int,
                 searched: Callable[[Column, Sequence[str]], Column] = lambda text, names: text) -> DataFrame:
    """Matches of every list of names together; names match independently of each other.

    ``searched`` gives the part of a text that Python has to see for a list of names.
    """
    src = spread_for_python(log.select(*keep, F.col(text_col).alias("_searched")))
    found = [src.select(*keep, searched(F.col("_searched"), listed).alias("_searched"))
             .mapInPandas(matcher(listed, "_searched", keep, schema), schema)
             for listed in _name_lists(names, column, per_list) if listed]
    return reduce(DataFrame.unionByName, found) if found else log.sparkSession.createDataFrame([], schema)


def match_full_names(log: DataFrame, names: DataFrame, text_col: str, keep: Sequence[str],
                     names_per_pass: int = NAMES_PER_PASS) -> DataFrame:
    """(keep..., view_fqn, whole_name) for every name occurring in ``text_col``.

    ``names`` has a ``view_fqn`` column; ``text_col`` should already be
    upper-cased if the match is meant to ignore case. Texts are scanned once per
    ``names_per_pass`` names.
    """
    schema = T.StructType([log.schema[c] for c in keep]
                          + [T.StructField("view_fqn", T.StringType()), T.StructField("whole_name", T.BooleanType())])
    return _match_lists(log, names, "view_fqn", text_col, keep, schema, _substring_matcher, names_per_pass, name_runs)


def match_bare_names(log: DataFrame, names: DataFrame, text_col: str, keep: Sequence[str],
                     names_per_pass: int = NAMES_PER_PASS) -> DataFrame:
    """(keep..., view_key) for every name matching ``text_col`` like ILIKE '%name%'."""
    schema = T.StructType([log.schema[c] for c in keep] + [T.StructField("view_key", T.StringType())])
    return _match_lists(log, names, "view_key", text_col, keep, schema, _wildcard_matcher, names_per_pass)
