"""Near-duplicate documents by SimHash fingerprints and a covering code of anchors.

Two fingerprints within ``THRESHOLD`` = 4 bits differ in at most one bit of the
first 31 bits or in at most two bits of the next 31. Each half has its anchors:
the code words of the perfect Hamming code of length 31, which lie within one
bit (the covering radius) of every value. A fingerprint is at home at its nearest
anchor and visits every anchor within the radius plus the half's threshold, so
two close fingerprints always meet at the home of either. Fingerprints are
compared per anchor, over all 64 bits, and each anchor reports a spanning tree of
its links rather than all pairs. Copies share a fingerprint and count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semcat.llm.components import connected_components
from semcat.session import cut_lineage

SHINGLE = 4
THRESHOLD = 4
SEED = 42
BLOCK = 1 << 16
CODE_LENGTH = 31
HALVES = ((0, 1), (31, 2))
COLUMNS = np.arange(CODE_LENGTH + 1)[1:]


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of the lower-cased word shingles of a text; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    flat, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = ends - [len(w) + 1 for w in words]
    n = max(1, len(words) - shingle + 1)
    hashes = np.array([xxhash.xxh64_intdigest(flat[a:b], SEED) for a, b in zip(
        starts[:n].tolist(), (ends[min(shingle, len(words)) - 1:] - 1).tolist())], np.uint64)
    ones = sum(np.unpackbits(hashes[i:i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
               for i in range(0, n, BLOCK))
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprint_column(shingle: int = SHINGLE):
    """A column function from a text to its fingerprint as a signed 64-bit integer."""
    @F.arrow_udf("long")
    def prints(text: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in text], np.uint64).view(np.int64))

    return prints


def syndrome(values: np.ndarray) -> np.ndarray:
    """Which single bit (1 to 31, 0 for none) separates each 31-bit value from its nearest code word."""
    out = np.zeros(len(values), np.int64)
    for i, column in enumerate(COLUMNS):
        out ^= ((values >> i) & 1) * column
    return out


def flips_by_syndrome(most: int) -> list[np.ndarray]:
    """For each syndrome, the changes of at most ``most`` bits that lead from such a value to a code word."""
    found: list[list[int]] = [[] for _ in range(CODE_LENGTH + 1)]
    for size in range(most + 1):
        for bits in combinations(range(CODE_LENGTH), size):
            found[np.bitwise_xor.reduce(COLUMNS[list(bits)]) if bits else 0].append(sum(1 << b for b in bits))
    return [np.array(x, np.int64) for x in found]


def _halves(prints: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
    for k, (shift, threshold) in enumerate(HALVES):
        yield k, (prints.view(np.uint64) >> np.uint64(shift)).astype(np.int64) & ((1 << CODE_LENGTH) - 1), threshold


def _anchors(visits: bool):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flips = {t: flips_by_syndrome(1 + t if visits else 1) for _, t in HALVES}
        for batch in batches:
            for first in range(0, batch.num_rows, 4096):
                prints = batch.column(0).slice(first, 4096).to_numpy()
                for k, half, threshold in _halves(prints):
                    which = syndrome(half)
                    for s in np.unique(which):
                        own = which == s
                        at = (half[own][:, None] ^ flips[threshold][s]) | (k << CODE_LENGTH)
                        yield pa.RecordBatch.from_arrays([pa.array(at.ravel()), pa.array(np.repeat(prints[own], at.shape[1]))],
                                                         names=["anchor", "print"])
    return place


def spanning_links(prints: np.ndarray, threshold: int) -> list[tuple[int, int]]:
    """Links between prints that differ in at most ``threshold`` bits, just enough to connect what they connect."""
    links, rest = [], prints
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= threshold
            links += [(int(at), int(x)) for x in rest[near]]
            reached += list(rest[near])
            rest = rest[~near]
    return links


def _compare(threshold: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches are sorted by anchor; the last anchor of a batch waits for the next one."""
        def link(anchors: np.ndarray, prints: np.ndarray):
            cuts = np.flatnonzero(np.diff(anchors)) + 1
            starts, ends = np.append(0, cuts), np.append(cuts, len(anchors))
            several = ends - starts > 1
            found = [x for a, b in zip(starts[several], ends[several]) for x in spanning_links(np.unique(prints[a:b]), threshold)]
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

        open_anchors, open_prints = [], []
        for batch in batches:
            anchors, prints = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if not len(anchors):
                continue
            last = int(np.searchsorted(anchors, anchors[-1]))
            if last or (open_anchors and open_anchors[-1][-1] != anchors[0]):
                yield link(np.concatenate([*open_anchors, anchors[:last]]), np.concatenate([*open_prints, prints[:last]]))
                open_anchors, open_prints = [], []
            open_anchors.append(anchors[last:])
            open_prints.append(prints[last:])
        if open_anchors:
            yield link(np.concatenate(open_anchors), np.concatenate(open_prints))
    return compare


def near_links(prints: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """(a, b) links that connect all distinct fingerprints (column ``print``) within ``threshold`` bits of each other."""
    if threshold > THRESHOLD:
        raise ValueError(f"the anchors find differences of at most {THRESHOLD} bits")
    schema = "anchor long, print long"
    # each print becomes well over a hundred rows, so even a small table is dealt to many tasks first
    prints = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "print")
    homes = prints.mapInArrow(_anchors(False), schema).select("anchor").distinct()
    met = prints.mapInArrow(_anchors(True), schema).join(homes, "anchor", "left_semi")
    return met.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare(threshold), "a long, b long").distinct()


def group_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                          threshold: int = THRESHOLD) -> DataFrame:
    """(id, print, component_id) of every document; ``component_id`` is the smallest id of its near-duplicate group.

    One row per input row. Null and empty texts have fingerprint 0 and are
    linked like any other. Null ids never name a group unless it has no other.
    Other columns are ignored.
    """
    marked = cut_lineage(documents.select(F.col(id_col).alias("id"), fingerprint_column(shingle)(F.col(text_col)).alias("print")),
                         "fingerprints")
    distinct = cut_lineage(marked.groupBy("print").agg(F.min("id").alias("first")), "fingerprints")
    groups = connected_components(cut_lineage(near_links(distinct.select("print"), threshold), "links"))
    named = distinct.join(groups, distinct["print"] == groups["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return (marked.join(named.join(smallest, "component").select("print", "component_id"), "print")
            .select(F.col("id").alias(id_col), "print", "component_id"))


def keep_one_per_group(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                       threshold: int = THRESHOLD) -> DataFrame:
    """One document, all columns unchanged, of every near-duplicate group: the one with the smallest id.

    Exactly one row per group stays, also where ids are null or repeated. A null
    id counts as the largest, and among equal ids any one row is taken.
    """
    keyed = cut_lineage(documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "documents")
    doc_id = F.col("document")[id_col]
    place = F.struct(doc_id.isNull().alias("missing"), doc_id.alias("id"), "row").alias("place")
    kept = (group_near_duplicates(keyed.select(place, F.col("document")[text_col].alias("text")), "place", "text", shingle, threshold)
            .where(F.col("place.row") == F.col("component_id.row")).select("place.row"))
    return keyed.join(kept, "row", "left_semi").select("document.*")
