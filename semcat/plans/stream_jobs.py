"""Streaming jobs over the stored query log and question log.

The stored tables are read as file streams (a real deployment points the same
jobs at its landing folder or message bus). Each run keeps its checkpoint and
sink in a fresh folder under the session's shared folder and drains what is
available before returning the sink's current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from semcat.operators import discovery
from semcat.session import new_work_dir
from semcat.sources.tables import Tables, table_path
from semcat.streaming.routing_stream import read_routes, start_routing_stream
from semcat.streaming.usage_stream import read_usage_sink, start_usage_stream


#: Every micro-batch has fixed costs, so a stored table is read in large ones, however many files it has.
BATCH_BYTES = 2 << 30


def table_stream(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """A file stream over the stored table ``name`` of ``folder``, about ``BATCH_BYTES`` per micro-batch.

    The table may be one file or a folder of them; only a pattern path accepts both.
    """
    pattern = table_path(folder, f"[{name[0]}]{name[1:]}")
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(pattern)


def stream_daily_usage(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Daily usage per deployed view from the query log read as a stream."""
    t = Tables(spark, folder)
    work = work or new_work_dir(spark, "usage-stream")
    stream = table_stream(spark, folder, "query_log", t.query_log.schema)
    start_usage_stream(stream, t.view_registry, f"{work}/sink", f"{work}/checkpoint").awaitTermination()
    return read_usage_sink(spark, f"{work}/sink")


def stream_route_questions(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Routes of the question log read as a stream."""
    t = Tables(spark, folder)
    work = work or new_work_dir(spark, "route-stream")
    stream = table_stream(spark, folder, "questions", t.questions.schema)
    docs = discovery.build_search_documents(t.view_registry, t.view_domains, t.view_columns)
    start_routing_stream(stream, docs, t.view_registry, t.privilege_grants, t.access_requests,
                         f"{work}/sink", f"{work}/checkpoint").awaitTermination()
    return read_routes(spark, f"{work}/sink")
