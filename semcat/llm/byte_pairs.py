"""Encode and decode texts with a byte-level BPE vocabulary, many words at a time.

The symbols of all new words of a block lie in one flat array. In each round,
binary search over the sorted pair keys finds the rank of every adjacent pair,
and each word merges its lowest-ranked pair; words without a known pair are done.
Words that come again are remembered.
"""

from __future__ import annotations

import json
import re
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
SPLIT_LATIN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LATIN}]+| ?[0-9]+| ?[^ \t-\r{LATIN}0-9]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+"
REMEMBERED = 500_000
BLOCK_CHARS = 2_000_000
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary file: printable ones for themselves, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions starts[0], starts[0] + 1, ... for every range, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class Numbered(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class BytePairs:
    """The vocabulary, merge rules and special tokens of a tokenizer file's text (JSON)."""

    def __init__(self, definition: str):
        file = json.loads(definition)
        vocabulary, letters = file["model"]["vocab"], byte_letters()
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        content = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        content |= {i: token.encode() for token, i in special.items()}
        pieces = [content.get(i, b"") for i in range(max(content) + 1)]
        self.size = len(pieces)
        self.of_byte = np.array([vocabulary[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs])
        order = np.argsort(keys)
        self.pair_keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs])
        self.special = special
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.pattern = regex.compile(SPLIT)
        self.only_latin, self.latin_pattern = re.compile(rf"[\x00-\x1b -~{LATIN}]*"), re.compile(SPLIT_LATIN)
        self.pieces = pieces
        self.forget()

    def forget(self) -> None:
        self.known = Numbered({token: k for k, token in enumerate(self.special)})
        self.tokens = np.array(list(self.special.values()), np.int64)
        self.starts, self.lengths = np.arange(len(self.special)), np.ones(len(self.special), np.int64)

    def words(self, text: str) -> list[str]:
        """The text cut into the pieces that are merged separately; Latin texts take a faster, equal pattern."""
        pattern = self.latin_pattern if self.only_latin.fullmatch(text) else self.pattern
        if self.special_pattern and self.special_pattern.search(text):
            parts = self.special_pattern.split(text)
            return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else pattern.findall(part))]
        return pattern.findall(text)

    def pair_ranks(self, symbols: np.ndarray, of: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The ranks of the pairs that begin at positions ``at``; ``NO_RANK`` at word ends and for unknown pairs."""
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at] * self.size + symbols[after]
        place = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        known = (self.pair_keys[place] == keys) & (of[at] == of[after]) & (after > at)
        return np.where(known, self.ranks[place], NO_RANK)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All words' tokens in one array, and how many each word has."""
        lengths = np.array([len(w) for w in words])
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        of = np.repeat(np.arange(len(words)), lengths)
        done, ranks = [], self.pair_ranks(symbols, of, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
            sizes = np.diff(np.append(starts, len(of)))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            finished = lowest == NO_RANK
            done.append((of[finished], symbols[finished]))
            chosen = np.flatnonzero((ranks == lowest) & ~finished)
            new_run = np.append(True, np.diff(chosen) > 1)[:len(chosen)]
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(chosen)), 0))
            chosen = chosen[(np.arange(len(chosen)) - run_start) % 2 == 0]
            symbols[chosen] = self.merged[ranks[chosen]]
            stay = ~finished
            stay[chosen + 1] = False
            place = np.cumsum(stay) - 1
            symbols, of, ranks = symbols[stay], of[stay], ranks[stay]
            touched = np.zeros(len(symbols), bool)
            touched[place[chosen]] = touched[np.maximum(place[chosen] - 1, 0)] = True
            changed = np.flatnonzero(touched)
            ranks[changed] = self.pair_ranks(symbols, of, changed)
        of, symbols = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        return symbols[np.argsort(of, kind="stable")], np.bincount(of, minlength=len(words))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' tokens in one array, and how many each text has."""
        if len(self.known) > REMEMBERED:
            self.forget()
        split = [self.words(t) for t in texts]
        words = [w for ws in split for w in ws]
        before = len(self.known)
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        if len(self.known) > before:
            tokens, lengths = self.merge([w.encode() for w in islice(self.known, before, None)])
            self.starts = np.concatenate([self.starts, len(self.tokens) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.tokens = np.concatenate([self.tokens, tokens])
        sizes = np.concatenate([[0], np.cumsum(self.lengths[at])])
        ends = sizes[np.cumsum([len(ws) for ws in split])] if split else sizes[:0]
        return self.tokens[ragged(self.starts[at], self.lengths[at])], np.diff(ends, prepend=0)

    def decode(self, tokens: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of ``counts`` tokens; bytes that are not UTF-8 become U+FFFD."""
        ends = np.cumsum(counts).tolist()
        pieces = [self.pieces[i] for i in tokens.tolist()]
        return [b"".join(pieces[a:b]).decode("utf-8", "replace") for a, b in zip([0, *ends[:-1]], ends)]


def byte_pair_columns(spark: SparkSession, tokenizer_file: str):
    """Two column functions for a tokenizer file: text to token ids, and token ids to text.

    Special tokens in a text are recognised. A null text encodes as an empty
    one; null ids decode to an empty text. The file is read where the job
    starts and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<int>")
    def encode(text: pa.Array) -> pa.Array:
        pairs, texts, parts = _pairs(definition), [t or "" for t in text.to_pylist()], []
        first = 0
        while first < len(texts):
            last, size = first, 0
            while last < len(texts) and size < BLOCK_CHARS:
                size += len(texts[last])
                last += 1
            parts.append(pairs.encode(texts[first:last]))
            first = last
        counts = np.concatenate([np.zeros(1, np.int64), *(c for _, c in parts)])
        tokens = np.concatenate([np.zeros(0, np.int32), *(t.astype(np.int32) for t, _ in parts)])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(counts).astype(np.int32)), pa.array(tokens))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        pairs, out = _pairs(definition), []
        for first in range(0, len(ids), 256):
            part = ids.slice(first, 256)
            out += pairs.decode(part.flatten().to_numpy(), part.value_lengths().fill_null(0).to_numpy())
        return pa.array(out, pa.string())

    return encode, decode


_LOADED: dict[str, BytePairs] = {}


def _pairs(definition) -> BytePairs:
    """One vocabulary per Python worker and tokenizer file."""
    if definition.value not in _LOADED:
        _LOADED[definition.value] = BytePairs(definition.value)
    return _LOADED[definition.value]
