"""Whole-analysis reports, roll-ups, override checks and the k sweep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shapescope.functions.columns import AXES, features_array
from shapescope.operators.attach import attach
from shapescope.operators.kmeans import KMeansFit, fit_grouped_kmeans, silhouette
from shapescope.operators.materialize import by_folder, materialize
from shapescope.operators.measure import bin_index, effective_overrides
from shapescope.operators.pca import pca_fit, pca_project, ratios_expr
from shapescope.plans.context import D, KEYS, ClusterContext, context, remembered, spread
from shapescope.plans.shapes import _diagnosis, cluster_sizes, component_bounds, diagnose_summary
from shapescope.plans.strays import FENCE, stray_flags, trimmed_diagnosis
from shapescope.sources.tables import (
    catalog,
    read_table,
    six_axis_groups,
    table_path,
    valid_points,
)


def _report_columns(diag: DataFrame) -> DataFrame:
    return diag.select(
        *KEYS, "n", "dimension", "shape", "center",
        ratios_expr("eigenvalues").alias("ratios"), "extents", "mean_extent",
    )


def shape_report(spark: SparkSession, root: str, fence: float = FENCE) -> DataFrame:
    """One row per cluster: size, strays, dimension, shape, centre, shares, extents."""
    ctx = context(spark, root)
    strays = stray_flags(ctx, fence).groupBy(*KEYS).agg(
        F.sum(F.col("is_stray").cast("long")).alias("strays")
    )
    rep = _report_columns(_diagnosis(spark, root)).join(strays, KEYS, "left")
    return rep.select(
        *KEYS, "n", F.coalesce("strays", F.lit(0)).cast("long").alias("strays"), "dimension",
        "shape", "center", "ratios", "extents", "mean_extent",
    )


def find_shapes_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Per cluster of every dataset: n, centre, shares, dimension, extents, shape."""
    rep = _report_columns(_diagnosis(spark, root))
    return rep.select(*KEYS, "n", "center", "ratios", "dimension", "extents", "mean_extent",
                      "shape")


def write_shape_analysis(spark: SparkSession, root: str, out: str) -> list[int]:
    """Write assignments, bases and reports, partitioned by dataset_id, to ``out``.

    ``out`` is a versioned table (:mod:`shapescope.sources.versioned`): each
    run writes a fresh part and then switches the manifest entry of every
    dataset it covers, so a rerun replaces exactly those datasets' results,
    the others stay as they were, and nothing is deleted. Returns the
    dataset ids written.
    """
    from shapescope.plans.shapes import kmeans_assign, pca_fit as basis_rows
    from shapescope.sources import versioned

    part = versioned.new_part()
    report = find_shapes_by_dataset(spark, root)
    for name, df in (
        ("assignments", kmeans_assign(spark, root)),
        ("basis", basis_rows(spark, root)),
        ("report", report),
    ):
        by_folder(df, "dataset_id").mode("errorifexists").parquet(f"{out}/{part}/{name}")
    done = [int(r[0]) for r in spark.read.parquet(f"{out}/{part}/report")
            .select("dataset_id").distinct().collect()]
    versioned.commit(spark, out, {str(d): part for d in done})
    return done


def read_shape_analysis(spark: SparkSession, out: str, name: str = "report") -> DataFrame:
    """The current rows of one table written by :func:`write_shape_analysis`."""
    from shapescope.sources import versioned

    manifest = versioned.current(spark, out)
    parts = []
    for folder in sorted(set(manifest.values())):
        ids = [int(k) for k, v in manifest.items() if v == folder]
        df = spark.read.parquet(f"{out}/{folder}/{name}")
        parts.append(df.where(F.col("dataset_id").isin(ids)))
    result = parts[0]
    for df in parts[1:]:
        result = result.unionByName(df)
    return result


def shape_report_trimmed(spark: SparkSession, root: str, fence: float = FENCE) -> DataFrame:
    """The report refitted per cluster after its stray points are removed."""
    return trimmed_diagnosis(context(spark, root), fence).select(
        *KEYS, "n", "strays", "dimension", "shape", ratios_expr("eigenvalues").alias("ratios"),
        "extents", "mean_extent",
    )


def shape_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Clusters, points and datasets per shape name over all datasets."""
    rep = _report_columns(_diagnosis(spark, root))
    return rep.groupBy("shape").agg(
        F.count(F.lit(1)).alias("clusters"), F.sum("n").alias("points"),
        F.countDistinct("dataset_id").alias("datasets"),
    )


def dimension_census(spark: SparkSession, root: str) -> DataFrame:
    """Clusters and points at each intrinsic dimension, per dataset."""
    rep = _report_columns(_diagnosis(spark, root))
    return rep.groupBy("dataset_id", "dimension").agg(
        F.count(F.lit(1)).alias("clusters"), F.sum("n").alias("points")
    )


def stray_rate_by_dataset(spark: SparkSession, root: str, fence: float = FENCE) -> DataFrame:
    """Stray points per dataset and their share of its valid points."""
    ctx = context(spark, root)
    per = stray_flags(ctx, fence).groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("is_stray").cast("long")).alias("strays")
    )
    codes = catalog(spark, root).select("dataset_id", "dataset_code")
    return attach(per, codes, ["dataset_id"], how="left").select(
        "dataset_id", "dataset_code", "n", "strays", (F.col("strays") / F.col("n")).alias("share")
    )


def override_audit(spark: SparkSession, root: str) -> DataFrame:
    """Effective hand-set bounds against the clusters and bounds actually observed."""
    eff = effective_overrides(read_table(spark, root, "bound_overrides")).select(
        "dataset_id", "cluster_id", "component", "override_id", "lo", "hi"
    )
    exists = cluster_sizes(spark, root).select(*KEYS).withColumn("cluster_exists", F.lit(True))
    obs = component_bounds(spark, root).select(
        *KEYS, "component", F.col("lo").alias("observed_lo"), F.col("hi").alias("observed_hi")
    )
    out = eff.join(exists, KEYS, "left").join(obs, [*KEYS, "component"], "left")
    wid = (
        (F.col("lo").isNotNull() & (F.col("lo") < F.col("observed_lo")))
        | (F.col("hi").isNotNull() & (F.col("hi") > F.col("observed_hi")))
    )
    return out.select(
        *KEYS, "component", "override_id", "lo", "hi",
        F.coalesce("cluster_exists", F.lit(False)).alias("cluster_exists"),
        "observed_lo", "observed_hi", F.coalesce(wid, F.lit(False)).alias("widens"),
    )


# --- whole-dataset components -------------------------------------------------


def _global_scored(spark: SparkSession, root: str) -> DataFrame:
    cat = catalog(spark, root)
    pts = valid_points(read_table(spark, root, "space_points"), cat)
    pts = materialize(pts.withColumn("features", features_array(AXES)))
    basis = materialize(pca_fit(pts, ["dataset_id"], "features", D))
    scored = pca_project(pts, basis, ["dataset_id"], "features", D)
    ratio3 = basis.select(
        "dataset_id",
        F.when(F.aggregate("eigenvalues", F.lit(0.0), lambda a, t: a + t) > 0,
               F.aggregate(F.slice("eigenvalues", 1, 3), F.lit(0.0), lambda a, t: a + t)
               / F.aggregate("eigenvalues", F.lit(0.0), lambda a, t: a + t)).alias("ratio3"),
    )
    return attach(scored, ratio3, ["dataset_id"])


def global_pca(spark: SparkSession, root: str) -> DataFrame:
    """Every valid point on its whole dataset's first three components."""
    s = F.col("scores")
    return _global_scored(spark, root).select(
        "point_id", "dataset_id", s[0].alias("pc1"), s[1].alias("pc2"), s[2].alias("pc3"),
        "ratio3",
    )


def global_pca_views(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Cell counts on a grid of each dataset's first two whole-dataset components."""
    pts = materialize(global_pca(spark, root).select("dataset_id", "pc1", "pc2"))
    span = pts.groupBy("dataset_id").agg(
        F.min("pc1").alias("lo1"), F.max("pc1").alias("hi1"),
        F.min("pc2").alias("lo2"), F.max("pc2").alias("hi2"),
    )
    joined = attach(pts, span, ["dataset_id"])
    cells = joined.select(
        "dataset_id",
        bin_index(F.col("pc1"), F.col("lo1"), F.col("hi1"), bins).alias("bin1"),
        bin_index(F.col("pc2"), F.col("lo2"), F.col("hi2"), bins).alias("bin2"),
    )
    return cells.groupBy("dataset_id", "bin1", "bin2").agg(F.count(F.lit(1)).alias("n"))


# --- choosing k ---------------------------------------------------------------------


#: The cluster counts that are tried.
COUNTS = tuple(range(2, 10))


def sweep_k(spark: SparkSession, points: DataFrame, keys: list[str], groups: DataFrame,
            ks: tuple[int, ...] = COUNTS, seed: int = 101,
            d: int = D) -> DataFrame:
    """Cost and silhouette of k-means for each k in every group; the best k flagged.

    ``points`` holds the group keys, ``point_id`` and ``features``; ``groups``
    the group keys. All k are fitted together as variants of every group in
    one grouped fit, so the sweep takes the passes of a single fit, not one
    fit per k. The best k has the highest silhouette, ties to the smaller k.
    """
    fit, found = _swept(spark, points, keys, groups, ks, seed, d)
    fit.packed.blocks.unpersist()
    return found


def _swept(spark: SparkSession, points: DataFrame, keys: list[str], groups: DataFrame, ks: tuple[int, ...],
           seed: int, d: int) -> tuple[KMeansFit, DataFrame]:
    """The fit of :func:`sweep_k`, which keeps its packed points, and its result."""
    kcol = F.explode(F.array(*[F.lit(int(k)) for k in ks])).alias("sweep_k")
    grid = groups.select(*keys, kcol).withColumn("k", F.col("sweep_k"))
    fkeys = [*keys, "sweep_k"]
    fit = fit_grouped_kmeans(spark, points, grid, fkeys, d, seed=seed, keep=True)
    costs = spark.createDataFrame(
        [(*key, float(v[2].sum())) for key, v in fit.clusters.items()],
        T.StructType([*fit.key_fields, T.StructField("cost", T.DoubleType())]),
    )
    out = costs.join(silhouette(spark, points, fit), fkeys, "left")
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(F.col("silhouette").desc_nulls_last(), F.col("sweep_k"))
    ranked = out.withColumn("_rk", F.row_number().over(w))
    return fit, ranked.select(
        *keys, F.col("sweep_k").cast("int").alias("k"), "cost", "silhouette",
        ((F.col("_rk") == 1) & F.col("silhouette").isNotNull()).alias("is_best"),
    )


def _spread_points(spark: SparkSession, root: str) -> DataFrame:
    """The valid points as ids, datasets and features, materialised for many passes."""
    pts = valid_points(read_table(spark, root, "space_points"), catalog(spark, root))
    return materialize(spread(pts.select("point_id", "dataset_id", features_array(AXES).alias("features"))))


def k_sweep(spark: SparkSession, root: str, ks: tuple[int, ...] = COUNTS,
            seed: int = 101) -> DataFrame:
    """Cost and silhouette per dataset for k = 2..9, with the best k flagged."""
    groups = six_axis_groups(catalog(spark, root)).select("dataset_id")
    return sweep_k(spark, _spread_points(spark, root), ["dataset_id"], groups, ks, seed)


def discovered_context(spark: SparkSession, root: str, seed: int = 101) -> ClusterContext:
    """k-means per dataset with the k that separates it best, whatever its uploader declared."""

    def build():
        pts = _spread_points(spark, root)
        ids = six_axis_groups(catalog(spark, root)).select("dataset_id").distinct()
        swept, found = _swept(spark, pts, ["dataset_id"], ids, COUNTS, seed, D)
        best = found.where("is_best")
        # No k is best where all points are the same: they are one cluster.
        groups = materialize(ids.join(best, "dataset_id", "left").select(
            "dataset_id", F.coalesce("k", F.lit(1)).alias("k")))
        fit = fit_grouped_kmeans(spark, pts, groups, ["dataset_id"], D, seed=seed, keep=True, like=swept)
        return ClusterContext(spark, pts, ["dataset_id"], D, fit, tables={"k": groups})

    paths = [table_path(root, "space_points"), table_path(root, "shape_datasets")]
    return remembered(spark, "discovered", paths, seed, build)


def discover_shapes(spark: SparkSession, root: str, fence: float = FENCE) -> DataFrame:
    """Find, size and name every dataset's shapes without being told how many there are."""
    ctx = discovered_context(spark, root)
    return attach(trimmed_diagnosis(ctx, fence), ctx.tables["k"], ["dataset_id"]).select(
        *KEYS, "k", "n", "strays", F.col("mean").alias("center"), "dimension", "shape", "extents", "mean_extent",
    )
