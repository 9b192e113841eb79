"""Shape reports for a single unlabelled point set.

:func:`point_set_report` is the whole shape analysis in one call: cluster the
points into ``k`` groups, remove stray points if asked to, fit each group's
principal components, and report each cluster's shape, size, variance shares,
dimension and extents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shapescope.functions.columns import AXES, all_finite, features_array
from shapescope.operators.pca import ratios_expr
from shapescope.plans.context import ClusterContext, cluster_points
from shapescope.plans.shapes import diagnose_summary
from shapescope.plans.strays import trimmed_diagnosis

SET_KEY = "point_set"


def point_set_context(
    spark: SparkSession, points: DataFrame, k: int = 6, seed: int = 101,
    axes: Sequence[str] = AXES, id_col: str = "point_id",
) -> ClusterContext:
    """Cluster one point set; ``points`` needs ``id_col`` and the axis columns.

    Rows with a missing or non-finite coordinate are left out.
    """
    pts = (
        points.where(all_finite(list(axes)))
        .select(F.col(id_col).alias("point_id"), *axes)
        .withColumn(SET_KEY, F.lit(0))
        .withColumn("features", features_array(list(axes)))
    )
    groups = spark.range(1).select(F.lit(0).alias(SET_KEY), F.lit(int(k)).alias("k"))
    return cluster_points(spark, pts, [SET_KEY], groups, len(axes), seed)


def point_set_report(
    spark: SparkSession, points: DataFrame, k: int = 6, seed: int = 101,
    axes: Sequence[str] = AXES, id_col: str = "point_id", fence: float | None = None,
) -> DataFrame:
    """One row per cluster: cluster_id, n, strays, shape, dimension, extents and more.

    With a ``fence`` (3 is usual) stray points beyond it are removed before a
    cluster is measured; ``n`` counts the points kept, ``strays`` those removed.
    """
    ctx = point_set_context(spark, points, k, seed, axes, id_col)
    if fence is None:
        found = diagnose_summary(ctx.summary()).withColumn("strays", F.lit(0).cast("long"))
    else:
        found = trimmed_diagnosis(ctx, fence)
    return found.select(
        "cluster_id", "n", "strays", "shape", "dimension", "extents", "mean_extent",
        ratios_expr("eigenvalues").alias("ratios"), F.col("mean").alias("center"), "axis_stddev",
    )
