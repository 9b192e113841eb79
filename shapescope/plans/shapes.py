"""Cluster jobs on the six-axis point table.

Each function takes a session and the folder holding the tables and returns
a DataFrame keyed as documented. All share :mod:`shapescope.plans.context`:
valid points, the per-dataset k-means fit, the per-cluster basis and the
per-cluster summary (bounds and radial moments). Per-point outputs are
lazy projections over the points; per-cluster outputs are projections over
the small summary table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shapescope.functions.columns import AXES
from shapescope.operators.diagnose import (
    axis_ratio_expr,
    component_ratio_expr,
    family_expr,
    kurtosis_b,
    shape_expr,
)
from shapescope.operators.materialize import by_folder
from shapescope.operators.measure import (
    bin_index,
    extents_expr,
    long_form,
    mean_expr,
    mean_first,
    override_bounds,
)
from shapescope.operators.pca import explained_variance as ev_rows, ratios_expr
from shapescope.plans.context import KEYS, context, with_label
from shapescope.sources.tables import read_table

POINT_KEYS = ["point_id", "dataset_id", "cluster_id"]
ISOTROPY_THRESHOLD = 0.7


# --- clustering ------------------------------------------------------------


def kmeans_fit(spark: SparkSession, root: str, seed: int = 101) -> DataFrame:
    """Centres per dataset cluster with their point counts and costs."""
    return context(spark, root, seed).centers().select(*KEYS, "center", "n", "cost")


def write_centers(spark: SparkSession, root: str, out: str, seed: int = 101) -> DataFrame:
    """Write the centres table that the assignment and stream jobs read."""
    df = kmeans_fit(spark, root, seed)
    df.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def kmeans_assign(spark: SparkSession, root: str) -> DataFrame:
    """Every valid point with its nearest centre's id and 1-based label."""
    return with_label(context(spark, root).assigned().select(*POINT_KEYS))


def write_assignments(spark: SparkSession, root: str, out: str) -> None:
    """Write the assignments partitioned by dataset_id."""
    by_folder(kmeans_assign(spark, root), "dataset_id").mode("errorifexists").parquet(out)


def cluster_centers(spark: SparkSession, root: str) -> DataFrame:
    """One row per centre coordinate, axis 1 to 6."""
    centers = context(spark, root).centers()
    return long_form(centers, KEYS, {"center": "center"}, "axis")


def cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Points per non-empty cluster, counted from the assignment."""
    return context(spark, root).assigned().groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"))


def list_clusters(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    """The first ``limit`` cluster size rows in ascending (dataset, cluster) order."""
    return cluster_sizes(spark, root).orderBy(*KEYS).limit(limit)


def select_cluster(spark: SparkSession, root: str, c: int = 0) -> DataFrame:
    """The points of cluster ``c`` in every dataset."""
    pts = context(spark, root).assigned()
    return pts.where(F.col("cluster_id") == F.lit(c)).select(*POINT_KEYS, *AXES)


def label_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Assigned points with the 1-based cluster number."""
    return kmeans_assign(spark, root)


def cluster_size_summary(spark: SparkSession, root: str) -> DataFrame:
    """Centres (the mean of each cluster's points) and counts, ordered by cluster."""
    basis = context(spark, root).basis()
    return basis.select(*KEYS, F.col("mean").alias("center"), "n").orderBy(*KEYS)


def write_size_summary(spark: SparkSession, root: str, centers_out: str, sizes_out: str) -> None:
    """Write the centres table and the sizes table of the per-dataset fit."""
    kmeans_fit(spark, root).write.mode("errorifexists").parquet(centers_out)
    cluster_sizes(spark, root).write.mode("errorifexists").parquet(sizes_out)


# --- spread and principal components ---------------------------------------


def axis_stddev(spark: SparkSession, root: str) -> DataFrame:
    """Sample standard deviation of each raw axis per cluster."""
    basis = context(spark, root).basis()
    return long_form(basis, KEYS, {"stddev": "axis_stddev"}, "axis")


def pca_fit(spark: SparkSession, root: str) -> DataFrame:
    """The basis table, one row per cluster."""
    return context(spark, root).basis().select(
        *KEYS, "n", "mean", "eigenvalues", "components", "eigen_rank"
    )


def write_basis(spark: SparkSession, root: str, out: str) -> None:
    pca_fit(spark, root).write.mode("errorifexists").parquet(out)


def pca_project(spark: SparkSession, root: str) -> DataFrame:
    """Every point's scores on its cluster's components, not centred."""
    return context(spark, root).scored().select(*POINT_KEYS, "scores")


def explained_variance(spark: SparkSession, root: str) -> DataFrame:
    """Each component's share of its cluster's variance, with running totals."""
    return ev_rows(context(spark, root).basis(), KEYS)


def unpack_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores as plain columns pc1 to pc6."""
    s = F.col("scores")
    return context(spark, root).scored().select(
        *POINT_KEYS, *[s[j].alias(f"pc{j + 1}") for j in range(len(AXES))]
    )


def intrinsic_dimension(spark: SparkSession, root: str, coverage: float = 0.99) -> DataFrame:
    """Smallest r whose cumulative explained variance reaches ``coverage``."""
    from shapescope.operators.pca import dimension_expr

    basis = context(spark, root).basis()
    return basis.select(*KEYS, dimension_expr("eigenvalues", coverage).alias("dimension"))


def variance_profile(spark: SparkSession, root: str) -> DataFrame:
    """Variance shares, raw-axis spread and dimension per cluster."""
    summ = context(spark, root).summary()
    return summ.select(
        *KEYS, "n", ratios_expr("eigenvalues").alias("ratios"), "axis_stddev", "dimension"
    )


# --- measurements ------------------------------------------------------------


def measures_of(summ: DataFrame) -> DataFrame:
    """The summary with ``extents`` (hi - lo) and their mean."""
    return summ.withColumn("extents", extents_expr("lo", "hi")).withColumn(
        "mean_extent", mean_expr("extents")
    )


def _measures(spark: SparkSession, root: str) -> DataFrame:
    return measures_of(context(spark, root).summary())


def component_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Lowest and highest score on every component: an oriented bounding box."""
    return long_form(context(spark, root).summary(), KEYS, {"lo": "lo", "hi": "hi"}, "component")


def component_extents(spark: SparkSession, root: str) -> DataFrame:
    """hi - lo on every component."""
    return long_form(_measures(spark, root), KEYS, {"extent": "extents"}, "component")


def sphere_diameter(spark: SparkSession, root: str) -> DataFrame:
    """Mean extent, and the diameter a uniform solid ball of that variance has."""
    m = _measures(spark, root)
    lam = mean_first("eigenvalues", "dimension")
    r = F.col("dimension").cast("double")
    return m.select(
        *KEYS, F.col("mean_extent").alias("diameter"),
        (F.lit(2.0) * F.sqrt((r + F.lit(2.0)) * lam)).alias("diameter_moment"),
    )


def mean_side_length(spark: SparkSession, root: str) -> DataFrame:
    """Mean extent as a side, and the side a uniform cube of that variance has."""
    m = _measures(spark, root)
    lam = mean_first("eigenvalues", "dimension")
    return m.select(
        *KEYS, F.col("mean_extent").alias("side"), F.sqrt(F.lit(12.0) * lam).alias("side_moment")
    )


def line_length(spark: SparkSession, root: str) -> DataFrame:
    return _measures(spark, root).select(*KEYS, F.col("extents")[0].alias("length"))


def cuboid_size(spark: SparkSession, root: str) -> DataFrame:
    e = F.col("extents")
    return _measures(spark, root).select(
        *KEYS, e[0].alias("length"), e[1].alias("breadth"), e[2].alias("height")
    )


def ellipse_size(spark: SparkSession, root: str) -> DataFrame:
    e = F.col("extents")
    return _measures(spark, root).select(*KEYS, e[0].alias("major"), e[1].alias("minor"))


def rectangle_size(spark: SparkSession, root: str) -> DataFrame:
    """Length and breadth on components 1 and 2 after hand-set bounds replace observed ones."""
    bounds = long_form(context(spark, root).summary(), KEYS, {"lo": "lo", "hi": "hi"},
                       "component").where(F.col("component") <= 2)
    overrides = read_table(spark, root, "bound_overrides")
    eff = override_bounds(bounds, overrides, KEYS)
    size = F.abs(F.col("hi") - F.col("lo"))
    return eff.groupBy(*KEYS).agg(
        F.max(F.when(F.col("component") == 1, size)).alias("length"),
        F.max(F.when(F.col("component") == 2, size)).alias("breadth"),
    )


def shape_measure(spark: SparkSession, root: str) -> DataFrame:
    """Bounds, extents, their mean and the first three extents per cluster."""
    e = F.col("extents")
    return _measures(spark, root).select(
        *KEYS, "lo", "hi", "extents", "mean_extent",
        e[0].alias("length"), e[1].alias("breadth"), e[2].alias("height"),
    )


def write_score_views(spark: SparkSession, root: str, out: str) -> None:
    """Write the 1-D, 2-D and 3-D score view tables, partitioned by dataset."""
    for name, fn in (("view_1d", view_1d), ("view_2d", view_2d), ("view_3d", view_3d)):
        by_folder(fn(spark, root), "dataset_id").mode("errorifexists").parquet(f"{out}/{name}")


# --- diagnosis ---------------------------------------------------------------


def _diagnosis(spark: SparkSession, root: str, threshold: float = ISOTROPY_THRESHOLD):
    return diagnose_summary(context(spark, root).summary(), threshold)


def diagnose_summary(summ: DataFrame, threshold: float = ISOTROPY_THRESHOLD) -> DataFrame:
    """Measures plus b, isotropy ratios, family and shape name per cluster."""
    m = measures_of(summ)
    r = F.col("dimension")
    b = kurtosis_b(r, F.col("m1"), F.col("m2"))
    cr = component_ratio_expr("eigenvalues", "dimension")
    iso = F.coalesce(cr >= F.lit(threshold), F.lit(False))
    fam = F.when((r >= 2) & (F.col("n") >= 200), family_expr(r, b, F.col("mmax")))
    return (
        m.withColumn("b", b)
        .withColumn("axis_ratio", axis_ratio_expr("axis_stddev"))
        .withColumn("component_ratio", cr)
        .withColumn("is_isotropic", iso)
        .withColumn("family", fam)
        .withColumn("shape", shape_expr(r, F.col("n"), F.col("family"), F.col("is_isotropic")))
    )


def isotropy(spark: SparkSession, root: str, threshold: float = ISOTROPY_THRESHOLD) -> DataFrame:
    """Spread ratios across raw axes and across components, and the isotropy verdict."""
    return _diagnosis(spark, root, threshold).select(
        *KEYS, "axis_ratio", "component_ratio", "is_isotropic"
    )


def classify_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Dimension, kurtosis b, family and shape name per cluster."""
    return _diagnosis(spark, root).select(*KEYS, "dimension", "b", "family", "shape")


def shape_size_summary(spark: SparkSession, root: str) -> DataFrame:
    """Shape name with the sizes that suit its dimension."""
    d = _diagnosis(spark, root)
    r, e = F.col("dimension"), F.col("extents")
    return d.select(
        *KEYS, "shape", "dimension",
        F.when(r == 0, F.lit(0.0)).when(r <= 3, e[0]).otherwise(F.col("mean_extent"))
        .alias("size1"),
        F.when((r >= 2) & (r <= 3), e[1]).alias("size2"),
        F.when(r == 3, e[2]).alias("size3"),
    )


# --- histograms and views ----------------------------------------------------


def _scored_with_bounds(spark: SparkSession, root: str) -> DataFrame:
    ctx = context(spark, root)
    from shapescope.operators.attach import attach

    return attach(ctx.scored(), ctx.summary().select(*KEYS, "lo", "hi"), KEYS)


def component_histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of every cluster's scores on each component."""
    pts = _scored_with_bounds(spark, root)
    rows = pts.select(
        *KEYS, F.posexplode(F.arrays_zip("scores", "lo", "hi")).alias("pos", "t")
    )
    lo, hi = F.col("t.lo"), F.col("t.hi")
    binned = rows.select(
        *KEYS, (F.col("pos") + 1).cast("int").alias("component"),
        bin_index(F.col("t.scores"), lo, hi, bins).alias("bin"), lo.alias("lo0"),
        hi.alias("hi0"),
    )
    counts = binned.groupBy(*KEYS, "component", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.first("lo0").alias("lo0"), F.first("hi0").alias("hi0")
    )
    width = (F.col("hi0") - F.col("lo0")) / F.lit(float(bins))
    return counts.select(
        *KEYS, "component", "bin",
        (F.col("lo0") + F.col("bin") * width).alias("lo"),
        (F.col("lo0") + (F.col("bin") + 1) * width).alias("hi"),
        "n",
    )


def view_1d(spark: SparkSession, root: str) -> DataFrame:
    s = F.col("scores")
    return context(spark, root).scored().select(*POINT_KEYS, s[0].alias("px"),
                                               F.lit(0.0).alias("py"))


def view_2d(spark: SparkSession, root: str) -> DataFrame:
    s = F.col("scores")
    return context(spark, root).scored().select(*POINT_KEYS, s[0].alias("px"), s[1].alias("py"))


def view_3d(spark: SparkSession, root: str) -> DataFrame:
    s = F.col("scores")
    return context(spark, root).scored().select(
        *POINT_KEYS, s[0].alias("px"), s[1].alias("py"), s[2].alias("pz")
    )


def raw_view_3d(spark: SparkSession, root: str) -> DataFrame:
    """First three raw coordinates, unchanged."""
    return context(spark, root).assigned().select(
        *POINT_KEYS, F.col("x").alias("px"), F.col("y").alias("py"), F.col("z").alias("pz")
    )


def _binned_view(spark: SparkSession, root: str, dims: int, bins: int) -> DataFrame:
    pts = _scored_with_bounds(spark, root)
    s, lo, hi = F.col("scores"), F.col("lo"), F.col("hi")
    cells = [bin_index(s[j], lo[j], hi[j], bins).alias(f"bin{j + 1}") for j in range(dims)]
    return pts.select(*KEYS, *cells).groupBy(*KEYS, *[f"bin{j + 1}" for j in range(dims)]).agg(
        F.count(F.lit(1)).alias("n")
    )


def view_2d_binned(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Cell counts on a bins x bins grid of the first two scores per cluster."""
    return _binned_view(spark, root, 2, bins)


def view_3d_binned(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Voxel counts of the first three scores per cluster."""
    return _binned_view(spark, root, 3, bins)

