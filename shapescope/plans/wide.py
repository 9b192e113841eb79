"""Variance profiles and shape reports for wide vectors (16 to 64 axes).

Wide bases take the scatter-matrix path of :func:`shapescope.operators.pca.pca_fit`:
per-task NumPy partial sums merged with a map-side-combining aggregate,
instead of thousands of pairwise covariance aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shapescope.functions.columns import array_all_finite
from shapescope.operators.measure import extents_expr
from shapescope.operators.pca import dimension_expr, pca_fit, ratios_expr
from shapescope.plans.context import ClusterContext, cluster_points, remembered
from shapescope.plans.quality import assemble_wide_features
from shapescope.plans.strays import FENCE, trimmed_diagnosis
from shapescope.sources.tables import DEFAULT_K, catalog, read_table, table_path


def valid_wide(spark: SparkSession, root: str, table: str = "wide_points") -> DataFrame:
    """Valid wide vectors, one per vec_id."""
    return assemble_wide_features(spark, root, table).dropDuplicates(["vec_id"])


def wide_pca_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per wide dataset: n, mean, eigenvalues and rank over all its axes."""
    basis = pca_fit(valid_wide(spark, root), ["dataset_id"], "features", None)
    return basis.select("dataset_id", "n", "mean", "eigenvalues", "eigen_rank")


def _top_ratio(ev: str) -> F.Column:
    ratios = ratios_expr(ev)
    return F.when(ratios.isNotNull(), ratios[0])


def wide_intrinsic_dimension(spark: SparkSession, root: str, coverage: float = 0.99) -> DataFrame:
    """Width, top variance share and dimension of each wide dataset."""
    basis = wide_pca_fit(spark, root)
    return basis.select(
        "dataset_id", F.size("eigenvalues").cast("int").alias("n_axes"),
        _top_ratio("eigenvalues").alias("top_ratio"),
        dimension_expr("eigenvalues", coverage).alias("dimension"),
    )


def embedding_dimension_by_label(spark: SparkSession, root: str) -> DataFrame:
    """How many directions of the 64-value embeddings each label group uses."""
    emb = read_table(spark, root, "embeddings")
    feats = F.transform("embedding", lambda e: e.cast("double"))
    pts = emb.select("vec_id", "label", feats.alias("features")).where(
        (F.size("features") == 64) & array_all_finite("features")
    )
    basis = pca_fit(pts, ["label"], "features", None)
    return basis.select(
        "label", "n", _top_ratio("eigenvalues").alias("top_ratio"),
        dimension_expr("eigenvalues", 0.90).alias("dimension90"),
        dimension_expr("eigenvalues", 0.99).alias("dimension99"),
    )


def wide_context(spark: SparkSession, root: str, seed: int = 101,
                 tables: tuple[str, ...] = ("wide_points",)) -> ClusterContext:
    """k-means per wide dataset (k = declared_k or 6) over all its axes.

    An id found in two of the ``tables`` stands for two vectors.
    """

    def build():
        cat = catalog(spark, root)
        pts = reduce(DataFrame.unionByName, (
            valid_wide(spark, root, t).withColumn("point_id", F.xxhash64("vec_id", F.lit(t))) for t in tables))
        groups = cat.where(F.col("n_axes") != 6).select(
            "dataset_id", F.coalesce("declared_k", F.lit(DEFAULT_K)).cast("int").alias("k")
        )
        return cluster_points(spark, pts, ["dataset_id"], groups, None, seed)

    paths = [table_path(root, t) for t in (*tables, "shape_datasets")]
    return remembered(spark, "wide_points", paths, seed, build)


def find_shapes_wide(spark: SparkSession, root: str) -> DataFrame:
    """Per wide cluster: n, variance shares, dimension and extents."""
    summ = wide_context(spark, root).summary()
    return summ.select(
        "dataset_id", "cluster_id", "n", ratios_expr("eigenvalues").alias("ratios"),
        "dimension", extents_expr("lo", "hi").alias("extents"),
    )


def write_wide_report(spark: SparkSession, root: str, out: str, quarantine_out: str) -> None:
    """Write the per-cluster report and the invalid wide rows."""
    from shapescope.plans.quality import wide_rows

    find_shapes_wide(spark, root).write.mode("errorifexists").parquet(out)
    wide_rows(spark, root).where(F.col("reason") != "valid").select(
        "vec_id", "dataset_id", "reason"
    ).write.mode("errorifexists").parquet(quarantine_out)


def shape_report_wide(spark: SparkSession, root: str, fence: float = FENCE) -> DataFrame:
    """Dimension, shape name and size of every wide cluster, live and bulk vectors together.

    Stray vectors are removed first. Extents cover the cluster's own dimensions only.
    """
    ctx = wide_context(spark, root, tables=("wide_points", "wide_backfill"))
    return trimmed_diagnosis(ctx, fence).select(
        "dataset_id", "cluster_id", "n", "strays", "dimension",
        F.when(F.col("shape") != "unknown", F.col("family")).alias("family"), "shape",
        F.slice("extents", F.lit(1), F.col("dimension")).alias("extents"),
    )
