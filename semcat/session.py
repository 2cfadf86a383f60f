"""Session-level helpers: shared work folders and lineage cuts.

Jobs that iterate (role closure, join-path search) or that write intermediate
tables need a folder every executor can reach. That folder is the one the
cluster names in ``spark.checkpoint.dir``; it is read from the session and
never invented on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid
from itertools import count

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Falls back to a fresh local temporary folder only when Spark runs in local
    mode (tests, notebooks); on a cluster an unset setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        return tempfile.mkdtemp(prefix="semcat-")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique sub-folder of the shared folder for one job run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows (counted), else unchanged.

    Beyond the bound the join stays a shuffle join, where adaptive execution
    splits skewed partitions.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def cut_lineage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Materialize ``df`` once as a table in the shared folder and continue from it.

    Later stages and retried tasks read the written files instead of replaying
    the lineage; unlike an RDD checkpoint, the input is computed only once.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def expand_to_fixpoint(seed: DataFrame, step, purpose: str) -> DataFrame:
    """Grow a relation level by level until a level adds nothing.

    ``seed`` is level 1; ``step(frontier, known, level)`` returns the rows of
    level ``level`` given the previous level and everything found so far. Each level is
    written as a partition ``level=k`` of a table in the shared folder, which
    cuts lineage and lets a retried task re-read finished levels instead of
    recomputing them. The result carries an integer ``level`` column.
    """
    spark = seed.sparkSession
    work = new_work_dir(spark, purpose)
    seed.write.parquet(f"{work}/level=1")
    for level in count(2):
        frontier = spark.read.parquet(f"{work}/level={level - 1}")
        known = spark.read.parquet(work)
        nxt = step(frontier, known.drop("level"), level)
        path = f"{work}/level={level}"
        nxt.write.parquet(path)
        if spark.read.parquet(path).isEmpty():
            return spark.read.parquet(work)
