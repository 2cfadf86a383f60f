"""Count the tokens of every document under a sentencepiece vocabulary, without encoding whole documents.

Texts are cut into pre-tokens at places that no piece of the vocabulary spans, so
a text has as many tokens as its pre-tokens together. Every distinct pre-token
of the corpus is encoded once. Its count is then joined to the frequencies of
the pre-tokens in each document. The most frequent ones, a bounded number, are
joined inside the tasks that read the texts; only the rare ones are shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semcat.llm.native import text_or_empty
from semcat.session import cut_lineage

BLANK = "▁"
#: Words, runs of signs and runs of blanks, the first two with the blanks before them.
PARTS = re.compile(f"[ {BLANK}]*[^\\W_]+|[ {BLANK}]*(?:[^\\w {BLANK}]|_)+|[ {BLANK}]+")
BLOCKS = re.compile(f"[ {BLANK}]*[^ {BLANK}]+|[ {BLANK}]+")
COMMON = 300_000
MOST_JOINED = 16
LONG = 64
HELD = 1_000_000


class PreTokens:
    """Cuts texts into pre-tokens and counts the pieces of a pre-token.

    Some vocabularies have pieces that span two parts, such as ``'s``. A text
    that holds one of them is cut at blanks only.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        if self.model.normalize("Ａ  b ") != f"{BLANK}Ａ{BLANK}{BLANK}b{BLANK}":
            raise ValueError("the vocabulary changes texts before it cuts them; only those that leave texts alone can be counted by parts")
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())
                  if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))]
        if any(BLANK in p.lstrip(BLANK) for p in pieces):
            raise ValueError("the vocabulary has pieces of several words")
        self.joined = [p.lstrip(BLANK) for p in pieces if len(PARTS.findall(p)) > 1]
        known = set("".join(pieces))
        #: A character that no piece holds, so nothing merges with it.
        self.wall = next(c for c in map(chr, range(10, 32)) if c not in known)
        self.wall_pieces = len(self.model.encode(self.wall))

    def cut(self, text: str) -> list[str]:
        """The pre-tokens of a text; the library puts a blank before every text."""
        parts = len(self.joined) <= MOST_JOINED and not any(p in text for p in self.joined)
        return (PARTS if parts else BLOCKS).findall(" " + text) if text else []

    def pieces(self, words: list[str]) -> list[int]:
        """How many pieces each pre-token has."""
        return [len(ids) - self.wall_pieces for ids in self.model.encode([self.wall + w for w in words], num_threads=1)]


_LOADED: dict[bytes, PreTokens] = {}


def _pre_tokens(model) -> PreTokens:
    """One vocabulary per Python worker."""
    if model.value not in _LOADED:
        _LOADED[model.value] = PreTokens(model.value)
    return _LOADED[model.value]


def _totals(model):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, seen = _pre_tokens(model).cut, Counter()

        def rows() -> pa.RecordBatch:
            short = {w: n for w, n in seen.items() if len(w) <= LONG}
            return pa.RecordBatch.from_arrays([pa.array(short.keys(), pa.string()), pa.array(short.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                seen.update(cut(text.as_py()))
                if len(seen) > HELD:
                    yield rows()
                    seen.clear()
        yield rows()
    return count


def count_tokens(documents: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                 common: int = COMMON) -> DataFrame:
    """(id, n_bytes, n_tokens) of every document, one row per input row.

    ``n_tokens`` equals the length of the library's own encoding of the whole
    text, without begin and end tokens. A null text counts as empty and has
    none. Other columns are ignored. The counts of the ``common`` most frequent
    pre-tokens are sent to every task; this changes the work, not the result.
    Pre-tokens of over ``LONG`` characters hardly repeat and are encoded where
    they stand. The file is read where the job starts and sent to the tasks.
    """
    spark = documents.sparkSession
    with open(model_file, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("int")
    def pieces(word: pa.Array) -> pa.Array:
        return pa.array(_pre_tokens(model).pieces(word.to_pylist()), pa.int32())

    texts = documents.select(text_or_empty(F.col(text_col).cast("string")).alias("text"))
    words = texts.mapInArrow(_totals(model), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = cut_lineage(words.select("word", "n", pieces("word").alias("pieces")), "pre-tokens")
    top = counted.orderBy(F.col("n").desc(), "word").limit(common).select("word", "pieces").toArrow()
    known = spark.sparkContext.broadcast(dict(zip(top["word"].to_pylist(), top["pieces"].to_pylist())))

    @F.arrow_udf("struct<tokens:long,words:array<string>,times:array<int>>")
    def frequencies(text: pa.Array) -> pa.Array:
        vocabulary, of, out = _pre_tokens(model), known.value, []
        for t in text:
            tokens, words, times = 0, [], []
            for word, n in Counter(vocabulary.cut(t.as_py())).items():
                count = of.get(word)
                if count is None and len(word) > LONG:
                    count = vocabulary.pieces([word])[0]
                if count is None:
                    words.append(word)
                    times.append(n)
                else:
                    tokens += n * count
            out.append((tokens, words, times))
        tokens, words, times = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(tokens, pa.int64()), pa.array(words, pa.list_(pa.string())),
                                           pa.array(times, pa.list_(pa.int32()))], names=["tokens", "words", "times"])

    text = text_or_empty(F.col(text_col).cast("string"))
    summed = cut_lineage(documents.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
                                          frequencies(text).alias("f"), F.monotonically_increasing_id().alias("row")), "frequencies")
    rare = (summed.where(F.size("f.words") > 0).select("row", F.explode(F.arrays_zip("f.words", "f.times")).alias("w"))
            .select("row", F.col("w.words").alias("word"), F.col("w.times").alias("times"))
            .join(counted.select("word", "pieces"), "word")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("rest")))
    return summed.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_bytes", (F.col("f.tokens") + F.coalesce("rest", F.lit(0))).cast("long").alias("n_tokens"))
