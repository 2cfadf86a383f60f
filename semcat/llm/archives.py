"""Write web pages to WARC archives and read archives back, safely against record marks inside payloads.

Pages with equal payloads are stored once: the page with the smallest id is a
response record, the others are revisit records that name it. Archives are
gzip-compressed text files written by Spark, so they work in every store Spark
reaches. When reading, each file is cut at every mark that could begin a record.
Each candidate record states where its successor begins. Pointer jumping from
the start of a file along these statements finds the true records; a mark inside
a payload is never reached.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from semcat.llm.native import text_or_empty
from semcat.session import cut_lineage

MARK = "WARC/1.1\r\n"
#: What records of versions 1.0 and 1.1 begin with, and how the line goes on.
ANY_MARK, VERSIONS = "WARC/1.", ("0\r\n", "1\r\n")
END = "\r\n\r\n"
RECORDS_PER_FILE = 4096
FIELDS = ("WARC-Type", "WARC-Record-ID", "WARC-Target-URI", "WARC-Payload-Digest", "WARC-Refers-To")
SCHEMA = ("file string, start long, next long, type string, record_id string, uri string, stated_digest string, "
          "refers_to string, payload_bytes long, payload_digest string")


@F.arrow_udf(StringType())
def base32_sha1(payload: pa.Array) -> pa.Array:
    return pa.array([base64.b32encode(hashlib.sha1(p.as_py() or b"").digest()).decode() for p in payload], pa.string())


def _line(name: str, value: Column) -> Column:
    """A header line; line breaks in the value become blanks; no line for null."""
    return F.coalesce(F.concat(F.lit(name + ": "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one record per page to gzip-compressed archives under the new folder ``path``.

    A null payload is empty, a null address is left out. Pages without an id
    are never named by a revisit unless no page with the payload has one.
    """
    payload = text_or_empty(F.col(html_col))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        base32_sha1(payload.cast("binary")).alias("digest"))
    first = rows.groupBy("digest").agg(F.min("id").alias("first"))
    rows = rows.join(first, "digest")
    again = F.coalesce(F.col("id") > F.col("first"), F.lit(False))
    body = F.when(again, F.lit("")).otherwise(F.col("payload"))
    record = F.concat(
        F.lit(MARK), _line("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        _line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("id").cast("string"), F.lit(">"))),
        _line("WARC-Target-URI", F.col("url")), _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _line("WARC-Refers-To", F.when(again, F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")))),
        _line("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"), body)
    (rows.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


class _Candidate:
    """A possible record; takes in the bytes after its mark until its stated length is reached."""

    def __init__(self, start: int, head: bytes):
        lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
        fields = {name.lower(): value.strip() for name, colon, value in lines if colon}
        length = fields.get("content-length", "")
        self.valid = length.isascii() and length.isdigit() and len(length) < 19
        self.length = self.missing = int(length) if self.valid else 0
        self.row = [start, start + len(ANY_MARK) + len(head) + len(END) + self.length + len(END), *(fields.get(f.lower()) for f in FIELDS)]
        self.digest = hashlib.sha1()

    def take(self, data: bytes) -> None:
        self.digest.update(data[:self.missing])
        self.missing -= min(self.missing, len(data))


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each file from mark to mark; a record is complete once its payload has passed by."""
    file, at, open_ = None, 0, []
    for batch in batches:
        done = []
        for name, value in zip(batch.column(0), batch.column(1)):
            name, value = name.as_py(), value.as_py()
            if name != file:
                file, at, open_ = name, 0, []
            else:
                for candidate in open_:
                    candidate.take(ANY_MARK.encode())
                head, end, rest = value.partition(END.encode())
                new = [_Candidate(at, head)] if end and head.startswith(tuple(v.encode() for v in VERSIONS)) else []
                for candidate in open_:
                    candidate.take(value)
                for candidate in new:
                    candidate.take(rest)
                open_ += [c for c in new if c.valid]
                at += len(ANY_MARK)
            at += len(value)
            done += [[file, *c.row, c.length, base64.b32encode(c.digest.digest()).decode()] for c in open_ if not c.missing]
            open_ = [c for c in open_ if c.missing]
        columns = list(zip(*done)) or [()] * 10
        types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         names=[f.split()[0] for f in SCHEMA.split(", ")])


def reachable(candidates: DataFrame) -> DataFrame:
    """The candidates that the chain of records from the start of their file reaches.

    The distance covered by the jumps doubles each round, so a file of n records
    takes log2(n) rounds.
    """
    jumps = candidates.select("file", "start", "next")
    reached = jumps.where("start = 0").select("file", "start")
    while True:
        ahead = jumps.join(reached, ["file", "start"]).select("file", F.col("next").alias("start"))
        reached = cut_lineage(reached.union(ahead).distinct(), "reached")
        far = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("far"))
        jumps = cut_lineage(jumps.join(far, ["file", "next"]).select("file", "start", F.col("far").alias("next")), "jumps")
        if jumps.isEmpty():
            return candidates.join(reached, ["file", "start"], "left_semi")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(file, start, type, record_id, uri, refers_to, payload_bytes, payload_digest) of every record under ``path``.

    Archives of versions 1.0 and 1.1 are read. The digest is computed from the payload as read. A revisit has the length
    and digest of the payload it refers to. Files must be gzip-compressed, so
    that one task streams each from its start; a cut-off last record is left
    out.
    """
    cut = spark.read.option("lineSep", ANY_MARK).text(path).select("_metadata.file_path", F.col("value").cast("binary"))
    records = reachable(cut_lineage(cut.mapInArrow(_candidates, SCHEMA), "records"))
    records = records.withColumn("stated_digest", F.regexp_replace("stated_digest", "^sha1:", ""))
    known = records.where("type = 'response'").groupBy(F.col("payload_digest").alias("stated_digest")).agg(
        F.max("payload_bytes").alias("full_bytes"))
    revisit = F.col("type") == "revisit"
    return records.join(known, "stated_digest", "left").select(
        "file", "start", "type", "record_id", "uri", "refers_to",
        F.when(revisit, F.col("full_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"))
