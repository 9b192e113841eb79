"""Readers for the point tables and the shared definition of a valid point.

The tables are Parquet, one file or folder per table under a root folder.
Column selection and filters are written before any shuffle so that they
reach the scan (``ReadSchema`` and ``PushedFilters`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shapescope.functions.columns import AXES, all_finite
from shapescope.operators.attach import attach

# Declared schema of the six-axis point table, used for streams and files.
SPACE_POINTS_SCHEMA = (
    "point_id bigint, dataset_id bigint, captured_at timestamp, ingested_at timestamp, "
    "x double, y double, z double, u double, v double, w double, "
    "source_file string, capture_note string"
)

# Default number of clusters when a dataset declares none.
DEFAULT_K = 6


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shape_datasets")


def six_axis_groups(cat: DataFrame, default_k: int = DEFAULT_K) -> DataFrame:
    """dataset_id and the k to fit, for every catalogue entry.

    The catalogue is small (one row per dataset), so it is the broadcast side
    wherever it meets point rows.
    """
    return cat.select(
        "dataset_id", F.coalesce(F.col("declared_k"), F.lit(default_k)).cast("int").alias("k")
    ).where(F.col("dataset_id").isNotNull())


def valid_points(
    points: DataFrame, cat: DataFrame, extra: tuple[str, ...] = (), dedupe: bool = True
) -> DataFrame:
    """Points of catalogued datasets whose six coordinates are finite.

    Repeated deliveries of a point carry the same ``point_id`` and identical
    values, so one copy per ``point_id`` is kept. The result is hash
    partitioned by ``point_id``, which spreads a hot dataset evenly.
    """
    known = cat.select("dataset_id").where(F.col("dataset_id").isNotNull()).distinct()
    cols = ["point_id", "dataset_id", *AXES, *extra]
    df = points.select(*cols).where(F.col("dataset_id").isNotNull() & all_finite(AXES))
    df = attach(df, known, ["dataset_id"], how="left_semi")
    if dedupe:
        df = df.dropDuplicates(["point_id"])
    return df


def load_valid_points(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return valid_points(read_table(spark, root, "space_points"), catalog(spark, root), extra)
