"""Keeping intermediate tables for reuse, and writing tables by folder."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F


#: Bytes up to which Spark joins the steps of a pass into one method, and its default.
METHOD_LIMIT, SPARKS_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit", 65535


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it for reuse.

    With a checkpoint folder configured the table is written there and its
    lineage is cut, so a lost executor costs a re-read, not a recomputation.
    Without one it is persisted (memory, then disk) and recomputed from its
    lineage if a block is lost.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if checkpoint_dir(df.sparkSession):
        # Persisting first lets the checkpoint write read the cached blocks
        # instead of running the plan a second time.
        saved = kept.checkpoint(eager=True)
        kept.unpersist()
        return saved
    kept.count()
    return kept


def compile_in_pieces(spark: SparkSession) -> None:
    """Have long arithmetic on points compiled as many short methods, unless the session says otherwise.

    Spark joins the steps of a pass into one method. Java interprets a method
    of more than 8,000 bytes instead of compiling it, which is many times slower.
    """
    if int(spark.conf.get(METHOD_LIMIT)) == SPARKS_METHOD_LIMIT:
        spark.conf.set(METHOD_LIMIT, "8000")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's files, under the shared checkpoint folder.

    Where no such folder is named, the session's warehouse folder is used,
    which all executors share as well.
    """
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    base = base or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/shapescope-{name}-{uuid.uuid4().hex[:12]}"


def by_folder(df: DataFrame, *keys: str) -> DataFrameWriter:
    """A writer of one folder per key, with rows of a key brought together first.

    Adaptive execution splits a large key over several tasks and joins small
    ones, so folders hold few files and no task a whole hot key.
    """
    return df.hint("rebalance", *map(F.col, keys)).write.partitionBy(*keys)
