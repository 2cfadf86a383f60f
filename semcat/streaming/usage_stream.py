"""Daily usage as an incremental Structured Streaming job over the query log.

The hourly re-poll of a trailing window becomes a stream whose lateness bound
is the look-back: rows up to ``lateness`` behind the latest event time seen are
still counted; older ones are dropped once their day's state is evicted.

Plan: event-time watermark on ``start_time`` -> re-deliveries dropped with
``dropDuplicatesWithinWatermark(query_id)`` (state bounded by the watermark)
-> attribution to views (the batch job's Aho-Corasick matcher, a stateless map)
-> per (view, day, user) aggregate in update mode. Users are counted exactly, and
each state row holds the counts of one user, so no row grows with their number.

Sink: each micro-batch writes its updated (view, day, user) rows - absolute values,
not deltas - to the partition ``batch_id=<id>`` of the sink folder, replacing
that partition if a failed batch is replayed. The current table sums, per
(view, day), the latest row of every user, so a replay or a restart from the
checkpoint never counts a row twice. Batches are stored by day, so readers of
recent days open only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from semcat.functions.names import VIEW_PARTS
from semcat.operators.attribution import match_full_names
from semcat.operators.catalog import deployed_view_names
from semcat.operators.usage import LOG_KEEP, USAGE_COLUMNS

KEY = (*VIEW_PARTS, "query_date")
COUNTS = ("query_count", "answered_count", "unanswered_count")
USER_SLICES = 8
SINK_SCHEMA = ("view_catalog string, view_schema string, view_name string, user_name string, query_count long, answered_count long, "
               "unanswered_count long, batch_id long, query_date date")


def usage_updates(log_stream: DataFrame, registry: DataFrame, lateness: str = "8 days") -> DataFrame:
    """Streaming (view, day, user) usage counts in update mode; ``log_stream`` is a streaming query log."""
    views = deployed_view_names(registry)
    # the zone-less start time is read as UTC, so days never shift with the session zone
    start, day = F.col("start_time"), F.lit(86400)
    seconds = F.unix_date(F.to_date(start)) * day.cast("long") + F.hour(start) * 3600 + F.minute(start) * 60 + F.second(start)
    events = (log_stream.withColumn("_at", F.timestamp_seconds(seconds))
              .withWatermark("_at", lateness)
              .dropDuplicatesWithinWatermark(["query_id"]))
    src = events.select(*LOG_KEEP, "_at", F.upper("query_text").alias("_text"))
    linked = match_full_names(src, views, "_text", (*LOG_KEEP, "_at"))
    status = F.col("execution_status")
    counts = linked.groupBy(F.window("_at", "1 day").alias("_day"), "view_fqn", "user_name").agg(
        F.count(F.lit(1)).alias("query_count"),
        F.count_if(status == "SUCCESS").alias("answered_count"),
        F.count_if(status.isNotNull() & (status != "SUCCESS")).alias("unanswered_count"),
    )
    return counts.select("view_fqn", F.date_from_unix_date((F.unix_seconds("_day.start") / day).cast("int")).alias("query_date"),
                         "user_name", *COUNTS)


def start_usage_stream(log_stream: DataFrame, registry: DataFrame, sink: str, checkpoint: str,
                       lateness: str = "8 days", trigger: dict | None = None) -> StreamingQuery:
    """Run the usage stream into ``sink`` with its progress in ``checkpoint``."""
    views = deployed_view_names(registry).select("view_fqn", *VIEW_PARTS)
    # a first, empty batch, so that the table can be read before any row arrives
    spark = log_stream.sparkSession
    spark.createDataFrame([], SINK_SCHEMA).drop("batch_id").write.mode("overwrite").partitionBy("query_date").parquet(f"{sink}/batch_id=-1")
    updates = usage_updates(log_stream, registry, lateness)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(views, "view_fqn").select(*KEY, "user_name", *(F.col(c).cast("long") for c in COUNTS))
        # gathered by day, since otherwise every task writes a file for every day; slices of users spread a busy day
        rows = rows.repartition("query_date", F.pmod(F.xxhash64("user_name"), F.lit(USER_SLICES)))
        rows.write.mode("overwrite").partitionBy("query_date").parquet(f"{sink}/batch_id={batch_id}")

    writer = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_usage_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The current usage table: per (view, day), the sum over its users of the rows written last."""
    rows = spark.read.schema(SINK_SCHEMA).parquet(sink)
    latest = rows.groupBy(*KEY, "user_name").agg(F.max_by(F.struct(*COUNTS), F.col("batch_id")).alias("_r"))
    usage = latest.groupBy(*KEY).agg(F.count(F.lit(1)).alias("unique_users"), *(F.sum(f"_r.{c}").alias(c) for c in COUNTS))
    return (usage.withColumn("version_id", F.lit(None).cast("long")).withColumn("avg_human_score", F.lit(None).cast("double"))
            .select(*USAGE_COLUMNS))


def compact_usage_sink(spark: SparkSession, sink: str, target: str) -> str:
    """Write the current usage table as one plain table (for readers that do not resolve batches)."""
    read_usage_sink(spark, sink).write.mode("errorifexists").partitionBy("query_date").parquet(target)
    return target
