"""Stray points, axis alignment and the per-cluster stray model.

A stray is a point far from its cluster's body: its Euclidean distance from
the cluster's coordinate-wise median point exceeds
``Q3 + fence * (Q3 - Q1) + 1e-9 * Q3``, with Q1 and Q3 the quartiles of the
cluster's distances. A single whole-point distance (rather than a fence per
axis) keeps clusters made of coordinate axes intact, whose per-axis
quartiles coincide.

Medians and quartiles come from bracket refinement
(:mod:`shapescope.operators.quantiles`), so no group is gathered whole. The
approximate variant stops refining earlier.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shapescope.functions.columns import AXES, array_sq_dist, sq_dist_sql
from shapescope.operators.attach import attach
from shapescope.operators.blocks import matrix, record
from shapescope.operators.kmeans import refine
from shapescope.operators.materialize import materialize
from shapescope.operators.parts import parts_basis, parts_summary
from shapescope.operators.pca import pca_fit, pca_project
from shapescope.operators.quantiles import RANK_SLACK, exact_long, exact_parts
from shapescope.plans.context import KEYS, ClusterContext, cluster_summary, context
from shapescope.plans.shapes import diagnose_summary

FENCE = 3.0
SLACK = 1e-9


def median_points(points: DataFrame, keys, exact: bool = True) -> DataFrame:
    """keys and ``median``: the coordinate-wise median of every group's ``features``."""
    values = points.select(*keys, F.posexplode("features").alias("col", "v"))
    return _as_points(exact_long(values, keys, [0.5], slack=0.0 if exact else RANK_SLACK), keys)


def _as_points(found: DataFrame, keys) -> DataFrame:
    return found.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("col", "value"))).alias("_s")
    ).select(*keys, F.transform("_s", lambda s: s["value"]).alias("median"))


def _distance_to(col: str, d: int | None) -> F.Column:
    """Distance of ``features`` to the array ``col``; compiled arithmetic if the width ``d`` is known."""
    if d is None:
        return F.sqrt(array_sq_dist("features", col))
    return F.sqrt(F.expr(sq_dist_sql([f"`features`[{i}]" for i in range(d)], f"`{col}`", d)))


def stray_model(points: DataFrame, keys, fence: float = FENCE, exact: bool = True,
                d: int | None = None) -> DataFrame:
    """Per group: ``median`` point, ``q1``, ``q3`` and ``fence_value``.

    ``points`` holds the keys and ``features``. The table is small (one row
    per group) and materialised, since every point is checked against it.
    """
    med = materialize(median_points(points, keys, exact))
    dist = attach(points.select(*keys, "features"), med, keys).select(
        *keys, F.lit(0).alias("col"), _distance_to("median", d).alias("v")
    )
    return _fences(med, exact_long(dist, keys, [0.25, 0.75], slack=0.0 if exact else RANK_SLACK), keys, fence)


def parts_stray_model(parts: DataFrame, keys, d: int, fence: float = FENCE, exact: bool = True) -> DataFrame:
    """:func:`stray_model` for points packed by group."""
    slack = 0.0 if exact else RANK_SLACK
    med = materialize(_as_points(exact_parts(parts, keys, d, [0.5], slack=slack), keys))
    far = attach(parts, med, keys).select(*keys, "size", _distances("block", "size", "median").alias("block"))
    return _fences(med, exact_parts(far, keys, 1, [0.25, 0.75], slack=slack), keys, fence)


def _from(x: np.ndarray, median: np.ndarray) -> np.ndarray:
    return np.sqrt(((x - median[:, None]) ** 2).sum(axis=0))


@F.pandas_udf(T.BinaryType())
def _distances(block: pd.Series, size: pd.Series, median: pd.Series) -> pd.Series:
    return pd.Series([_from(matrix(packed, n), m).tobytes() for packed, n, m in zip(block, size, median)])


@F.pandas_udf(record(size=T.IntegerType(), block=T.BinaryType()))
def _without_strays(block: pd.Series, size: pd.Series, median: pd.Series, fence: pd.Series) -> pd.DataFrame:
    found = []
    for packed, n, m, most in zip(block, size, median, fence):
        x = matrix(packed, n)
        near = _from(x, m) <= most
        found.append((int(near.sum()), x[:, near].tobytes()))
    return pd.DataFrame(found, columns=["size", "block"])


def _fences(med: DataFrame, q: DataFrame, keys, fence: float) -> DataFrame:
    quart = q.groupBy(*keys).agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    )
    fv = F.col("q3") + F.lit(fence) * (F.col("q3") - F.col("q1")) + F.lit(SLACK) * F.col("q3")
    return materialize(med.join(quart, list(keys)).withColumn("fence_value", fv))


def flag_points(points: DataFrame, model: DataFrame, keys, d: int | None = None) -> DataFrame:
    """The points with ``distance`` from their group's median and ``is_stray``."""
    joined = attach(points, model.select(*keys, "median", "fence_value"), keys)
    return joined.withColumn("distance", _distance_to("median", d)).withColumn(
        "is_stray", F.col("distance") > F.col("fence_value")
    ).drop("median", "fence_value")


def _assigned(ctx: ClusterContext) -> DataFrame:
    return ctx.labelled().select("point_id", *ctx.keys, "features")


def cluster_stray_model(ctx: ClusterContext, fence: float = FENCE, exact: bool = True):
    """The per-cluster stray model of a context, computed once per setting."""
    key = ("stray_model", fence, exact)
    if key not in ctx.tables:
        if ctx.fit.packed:
            ctx.tables[key] = parts_stray_model(ctx.parts(), ctx.keys, ctx.d, fence, exact)
        else:
            ctx.tables[key] = stray_model(_assigned(ctx), ctx.keys, fence, exact, ctx.d)
    return ctx.tables[key]


def stray_flags(ctx: ClusterContext, fence: float = FENCE, exact: bool = True) -> DataFrame:
    return flag_points(_assigned(ctx), cluster_stray_model(ctx, fence, exact), ctx.keys, ctx.d)


def trimmed_points(ctx: ClusterContext, fence: float = FENCE) -> tuple[DataFrame, DataFrame]:
    """Every cluster's points without its strays, and how many strays each had; computed once per setting."""
    key = ("trimmed_points", fence)
    if key not in ctx.tables:
        flags = stray_flags(ctx, fence)
        if not ctx.fit.packed:
            flags = materialize(flags)
        removed = flags.groupBy(*ctx.keys).agg(F.sum(F.col("is_stray").cast("long")).alias("strays"))
        ctx.tables[key] = flags.where(~F.col("is_stray")).select("point_id", *ctx.keys, "features"), removed
    return ctx.tables[key]


def _trimmed_summary(ctx: ClusterContext, fence: float) -> tuple[DataFrame, DataFrame]:
    """The summary of every cluster's packed points without its strays, and how many strays each had."""
    model = cluster_stray_model(ctx, fence)
    kept = attach(ctx.parts(), model, ctx.keys).select(
        *ctx.keys, _without_strays("block", "size", "median", "fence_value").alias("of")).select(
        *ctx.keys, "of.*").where("size > 0")
    basis = materialize(parts_basis(kept, model.select(*ctx.keys, F.col("median").alias("shift")), ctx.keys, ctx.d))
    removed = ctx.centers().select(*ctx.keys, F.col("n").alias("all")).join(basis.select(*ctx.keys, "n"), ctx.keys)
    return materialize(parts_summary(kept, basis, ctx.keys, ctx.d)), removed.select(*ctx.keys, (F.col("all") - F.col("n")).alias("strays"))


def trimmed_diagnosis(ctx: ClusterContext, fence: float = FENCE) -> DataFrame:
    """Every cluster measured and named after its stray points are removed; computed once per setting.

    The columns of :func:`diagnose_summary` for the points kept (``mean`` is
    their centre), and ``strays``, the number of points removed.
    """
    key = ("trimmed_diagnosis", fence)
    if key not in ctx.tables:
        if ctx.fit.packed:
            summary, removed = _trimmed_summary(ctx, fence)
        else:
            kept, removed = trimmed_points(ctx, fence)
            near = ctx.centers().select(*ctx.keys, F.col("center").alias("shift"))
            basis = materialize(pca_fit(kept, ctx.keys, "features", ctx.d, shifts=near))
            scored = pca_project(kept, basis, ctx.keys, "features", ctx.d)
            summary = materialize(cluster_summary(scored, basis, None, ctx.keys, ctx.d))
        ctx.tables[key] = materialize(diagnose_summary(summary).join(removed, ctx.keys))
    return ctx.tables[key]


def flag_strays(spark: SparkSession, root: str, fence: float = FENCE) -> DataFrame:
    """Every valid point's distance from its cluster's median and stray flag (exact)."""
    flags = stray_flags(context(spark, root), fence, exact=True)
    return flags.select("point_id", *KEYS, "distance", "is_stray")


def flag_strays_approx(spark: SparkSession, root: str, fence: float = FENCE) -> DataFrame:
    """The stray flag from approximate medians and quartiles."""
    flags = stray_flags(context(spark, root), fence, exact=False)
    return flags.select("point_id", *KEYS, "is_stray")


def write_stray_model(spark: SparkSession, root: str, out: str, fence: float = FENCE) -> None:
    """Write centre, median point and fence per cluster for the stream job."""
    ctx = context(spark, root)
    model = cluster_stray_model(ctx, fence, exact=True)
    model.join(ctx.centers().select(*KEYS, "center"), KEYS).write.mode("errorifexists").parquet(out)


def axis_alignment(
    spark: SparkSession, root: str, tol: float = 1e-6, origin: list[float] | None = None
) -> DataFrame:
    """Points per cluster by how many raw axes they extend along."""
    ctx = context(spark, root)
    pts = _assigned(ctx)
    if origin is None:
        ref = cluster_stray_model(ctx, FENCE, exact=True).select(*KEYS, "median")
        pts = attach(pts, ref, KEYS)
    else:
        pts = pts.withColumn("median", F.array(*[F.lit(float(v)) for v in origin]))
    active = sum(
        (F.when(F.abs(F.col("features")[i] - F.col("median")[i]) > F.lit(tol), 1).otherwise(0)
         for i in range(len(AXES))),
        F.lit(0),
    )
    counts = pts.withColumn("active_axes", active.cast("int")).groupBy(*KEYS, "active_axes").agg(
        F.count(F.lit(1)).alias("n")
    )
    sizes = counts.groupBy(*KEYS).agg(F.sum("n").alias("_size"))
    return counts.join(sizes, KEYS).select(
        *KEYS, "active_axes", "n", (F.col("n") / F.col("_size")).alias("share")
    )


def kmeans_fit_trimmed(spark: SparkSession, root: str, fence: float = FENCE) -> DataFrame:
    """Centres refitted without stray points, so that one far point cannot pull a centre.

    The fit starts from the centres over all points. One row per cluster:
    centre, ``n`` kept points, their ``cost``, and the ``strays`` nearest to it.
    """
    ctx = context(spark, root)
    rows = materialize(stray_flags(ctx, fence).select(
        "dataset_id", "point_id", "features", "is_stray"))
    start = {key: found[0] for key, found in ctx.fit.clusters.items()}
    fit = refine(rows.where("not is_stray"), ["dataset_id"], ctx.fit.key_fields, len(AXES), start)
    removed = fit.assign(spark, rows.where("is_stray")).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("strays"))
    return fit.centers_table(spark).join(removed, KEYS, "left").select(
        *KEYS, "center", "n", F.coalesce("strays", F.lit(0)).alias("strays"), "cost")
