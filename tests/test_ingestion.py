"""Ingestion laws: the clean query log and the parsed action log."""

import os

from pyspark.sql import functions as F

from semcat.plans import model_jobs as mj
from semcat.plans import usage_jobs as uj
from semcat.sources.describe import describe_tables


def test_query_log_ingest_keeps_each_query_once(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    target = str(tmp_path / "log")
    clean = uj.ingest_query_log(spark, folder, target)
    quarantine = spark.read.parquet(f"{target}/quarantine")
    raw = spark.read.parquet(f"{folder}/query_log.parquet")
    assert clean.groupBy("query_id").count().filter("count > 1").count() == 0
    ids = clean.select("query_id").unionByName(quarantine.select("query_id"))
    assert ids.count() == raw.select("query_id").distinct().count()
    assert ids.distinct().count() == ids.count()
    assert quarantine.filter(F.col("start_time") <= F.lit("2026-10-31 23:59:59.999999").cast("timestamp_ntz")) \
        .count() == 0
    assert any(d.startswith("query_date=") for d in os.listdir(f"{target}/clean"))
    assert clean.filter(F.col("query_date") != F.to_date("start_time")).count() == 0


def test_action_log_ingest_quarantines_unreadable_payloads(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    target = str(tmp_path / "actions")
    parsed = mj.ingest_catalog_actions(spark, folder, target)
    quarantine = spark.read.parquet(f"{target}/quarantine")
    raw = spark.read.parquet(f"{folder}/catalog_actions.parquet")
    assert parsed.groupBy("action_id").count().filter("count > 1").count() == 0
    assert parsed.count() + quarantine.count() == raw.select("action_id").distinct().count()
    assert dict(parsed.dtypes)["views"] == "array<string>"
    assert dict(parsed.dtypes)["version_id"] == "bigint"


def test_unreadable_table_gives_an_error_row(spark, sf001):
    def missing():
        return spark.read.parquet(f"{sf001}/no_such_table.parquet")

    rows = describe_tables(spark, {"ORDERS": lambda: spark.read.parquet(f"{sf001}/orders.parquet"),
                                   "GHOST": missing}).collect()
    ghost = [r for r in rows if r.source_table == "GHOST"]
    assert len(ghost) == 1 and ghost[0].status == "ERROR" and ghost[0].column_name is None
    assert all(r.status == "OK" for r in rows if r.source_table == "ORDERS")
