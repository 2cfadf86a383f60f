"""Reading source and catalog tables.

Tables live as one Parquet dataset per name under a folder given by the
caller. Reads are lazy, so Catalyst pushes filters and column pruning into
the Parquet scan of whatever the job finally selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Location of the Parquet dataset ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Bind a stored table by name (the alias is the table name)."""
    return spark.read.parquet(table_path(folder, name)).alias(name)


def scan_source(spark: SparkSession, name_or_path: str) -> DataFrame:
    """Bind a source table given as a catalog name or a Parquet path.

    A three-part or bare name is resolved through the session catalog; anything
    that looks like a path is read as Parquet. The alias is the last name part.
    """
    if "/" in name_or_path or name_or_path.endswith(".parquet"):
        alias = name_or_path.rstrip("/").rsplit("/", 1)[-1].removesuffix(".parquet")
        return spark.read.parquet(name_or_path).alias(alias)
    return spark.table(name_or_path).alias(name_or_path.rsplit(".", 1)[-1])


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, folder).orders``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
