"""Writing results: CSV exports and catalog tables.

Parquet tables support no row-level UPDATE, DELETE or MERGE, so a job that
changes a catalog table computes the whole next table with joins and writes
it to a new location; readers switch to it afterwards. One write per table,
never one statement per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_csv(result: DataFrame, path: str) -> str:
    """Write a result as UTF-8 CSV files with a header line and no index column."""
    (result.write.mode("errorifexists")
     .option("header", True).option("encoding", "UTF-8")
     .csv(path))
    return path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a table as Parquet at a new path, optionally partitioned by columns."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_bucketed(df: DataFrame, table: str, keys: list[str], buckets: int, path: str) -> str:
    """Store ``df`` as an external catalog table bucketed and sorted by its join keys.

    Tables bucketed by the same keys into the same number of buckets join
    without a shuffle, and an aggregation by those keys (the semantic query's
    pre-aggregation of a fact table by its foreign key) needs none either.
    Bind it afterwards with ``spark.table(table)`` or ``scan_source(table)``.
    """
    (df.write.mode("errorifexists").bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", path).saveAsTable(table))
    return table
