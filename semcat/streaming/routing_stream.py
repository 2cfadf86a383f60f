"""Question routing as a restartable streaming job.

Each micro-batch of new questions is routed with exactly the batch policy
(discovery against the static search documents, then entitlement against the
static grants and requests) inside ``foreachBatch``. Routes are appended to the
sink partition ``batch_id=<id>``, replaced if a failed batch is replayed, so a
stop and restart from the checkpoint neither drops nor repeats a question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from semcat.operators import discovery, routing
from semcat.session import cut_lineage


def start_routing_stream(question_stream: DataFrame, documents: DataFrame, registry: DataFrame,
                         grants: DataFrame, requests: DataFrame, sink: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Route streamed questions into ``sink`` with progress in ``checkpoint``."""
    # built once, not by every batch
    docs = cut_lineage(documents, "search-documents")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ranked = discovery.discover_views(batch, docs, 1)
        routes = routing.route_questions(batch, ranked, registry, grants, requests)
        routes.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = question_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_routes(spark: SparkSession, sink: str) -> DataFrame:
    """One route per question: the one written by the latest batch that saw it."""
    rows = spark.read.parquet(sink)
    latest = rows.groupBy("question_id").agg(
        F.max_by(F.struct("view_fqn", "entitlement", "action"), F.col("batch_id")).alias("_r"))
    return latest.select("question_id", "_r.view_fqn", "_r.entitlement", "_r.action")
