"""A minimal perfect hash: distinct 64-bit keys to the places 0 to n - 1 of an array, without storing the keys.

Keys that are alone in their slot of a bit array are placed there; the others
try the next, smaller array. A key's place is the number of set bits before it.
"""

from __future__ import annotations

import numpy as np


def mix(keys: np.ndarray, salt: int) -> np.ndarray:
    """Well-spread 64-bit hashes of the keys, different for each salt."""
    x = keys.astype(np.uint64) + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def build(keys: np.ndarray) -> list[bytes]:
    """The packed bit arrays of a perfect hash of distinct ``keys``."""
    levels, rest = [], keys
    while len(rest):
        size = -(-max(64, 2 * len(rest)) // 8) * 8
        at = (mix(rest, len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(np.packbits(alone).tobytes())
        rest = rest[~alone[at]]
    return levels


def places(levels: list[bytes], keys: np.ndarray) -> np.ndarray:
    """Each key's place; a foreign key gets some key's place or -1."""
    out, open_, before = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for salt, packed in enumerate(levels):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        rank = np.cumsum(bits, dtype=np.int64)
        at = (mix(keys[open_], salt) % np.uint64(len(bits))).astype(np.int64)
        here = bits[at] == 1
        out[open_[here]] = before + rank[at[here]] - 1
        open_, before = open_[~here], before + int(rank[-1])
    return out
