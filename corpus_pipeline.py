"""From raw documents to a training mix, stage by stage.

Every stage reads what the stage before it kept, as a Parquet table, and
returns the documents that it keeps. ``run`` chains them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shapescope.llm import boilerplate, decontaminate, mixing, near_duplicates, quality
from shapescope.llm.joins import measured

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_poor_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return quality.keep_good(docs, labels).select(COLUMNS)


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the lines that a source repeats on many pages; ``n_chars`` follows the text."""
    cleaned = boilerplate.drop_boilerplate(docs)
    size = F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", size).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return near_duplicates.one_of_each(docs).select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that contain an item of the benchmark."""
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    return decontaminate.drop_contaminated(docs, items).select(COLUMNS)


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that the mix takes, with the number of ``copies`` it takes of each.

    Ids may be null or repeated, so a row is known by its place in the Parquet files.
    """
    place = ["_file", "_row"]
    docs = docs.select(*COLUMNS, F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    taken = mixing.mix_sources(docs, keep=tuple(place)).where("copies > 0").select(*place, "copies")
    return docs.join(measured(taken), place).select(*COLUMNS, "copies")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", drop_poor_documents),
    ("site boilerplate", drop_site_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of the folder ``root``.

    Each stage's result is written under the session's ``spark.checkpoint.dir``
    (or, where none is set, its warehouse), which all executors share, and read
    again by the next.
    """
    shared = (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
              or spark.conf.get("spark.sql.warehouse.dir"))
    folder = f"{shared.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
