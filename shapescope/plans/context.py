"""The shared first steps of every cluster job.

points -> grouped k-means per dataset -> assignments -> basis per cluster
       -> per-cluster summary (score bounds and radial moments)

A :class:`ClusterContext` holds one fitted model over one point table. The
fitted centres are model parameters (at most ``k`` per dataset), so the
context for a table folder is kept and reused by later jobs in the same
session while the files are unchanged, the way a pipeline writes the
centres table once and reads it afterwards. The basis and summary tables
(one row per cluster) are materialised once per context.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shapescope.functions.columns import AXES, features_array
from shapescope.operators.attach import attach
from shapescope.operators.diagnose import radius2_expr
from shapescope.operators.kmeans import KMeansFit, fit_grouped_kmeans
from shapescope.operators.materialize import materialize
from shapescope.operators.parts import parts_basis, parts_summary
from shapescope.operators.pca import dimension_expr, pca_fit, pca_project, scores_expr
from shapescope.sources.tables import (
    catalog,
    read_table,
    six_axis_groups,
    table_path,
    valid_points,
)
from shapescope.sources.versioned import _fs

KEYS = ["dataset_id", "cluster_id"]
D = len(AXES)


@dataclass
class ClusterContext:
    """A fitted clustering of one point table, with lazily built per-cluster tables.

    ``points`` holds ``point_id``, the dataset keys and ``features``.
    ``d`` is the common feature width, or ``None`` when it varies by dataset.
    """

    spark: SparkSession
    points: DataFrame
    dataset_keys: list[str]
    d: int | None
    fit: KMeansFit
    _assigned: DataFrame | None = field(default=None, repr=False)
    _parts: DataFrame | None = field(default=None, repr=False)
    _basis: DataFrame | None = field(default=None, repr=False)
    _summary: DataFrame | None = field(default=None, repr=False)
    # Further small per-cluster tables derived from this fit, by name and setting.
    tables: dict = field(default_factory=dict, repr=False)

    @property
    def keys(self) -> list[str]:
        return [*self.dataset_keys, "cluster_id"]

    def valid(self) -> DataFrame:
        return self.points

    def assigned(self) -> DataFrame:
        """Points with ``cluster_id`` (nearest centre) and ``distance`` to it.

        Computed once and materialised, for jobs that pass over it many times.
        """
        if self._assigned is None:
            self._assigned = materialize(self.fit.assign(self.spark, self.points))
        return self._assigned

    def labelled(self) -> DataFrame:
        """The rows of :meth:`assigned`, for a single pass.

        Finding the nearest centres again costs less than writing all points once more.
        """
        if self._assigned is None and self.fit.packed:
            return self.fit.assign(self.spark, self.points)
        return self.assigned()

    def parts(self) -> DataFrame:
        """The points packed by cluster, for jobs that need no ids."""
        if self._parts is None:
            self._parts = self.fit.parts(self.spark).persist(StorageLevel.MEMORY_AND_DISK)
            self._parts.count()
            self.fit.packed.blocks.unpersist()
        return self._parts

    def centers(self) -> DataFrame:
        return self.fit.centers_table(self.spark)

    def basis(self) -> DataFrame:
        """Basis table per cluster, computed once."""
        if self._basis is None:
            shifts = self.centers().select(*self.keys, F.col("center").alias("shift"))
            if self.fit.packed:
                found = parts_basis(self.parts(), shifts, self.keys, self.d)
            else:
                found = pca_fit(self.assigned(), self.keys, "features", self.d, shifts=shifts)
            self._basis = materialize(found)
        return self._basis

    def scored(self) -> DataFrame:
        """Assigned points with ``scores`` on their cluster's components."""
        return pca_project(self.labelled(), self.basis(), self.keys, "features", self.d,
                           known_numbers=sum(len(c[0]) * (c[0].shape[1] ** 2 + 2)
                                             for c in self.fit.clusters.values()))

    def summary(self) -> DataFrame:
        """One row per cluster with everything the reports need, computed once.

        Basis columns, the k-means ``center``, ``dimension``, score bounds
        ``lo``/``hi`` and the radial moments ``m1``, ``m2``, ``mmax`` behind
        the shape name. Two passes over the points: the basis, then scores.
        """
        if self._summary is None:
            if self.fit.packed:
                found = parts_summary(self.parts(), self.basis(), self.keys, self.d).join(
                    self.centers().select(*self.keys, "center"), self.keys)
            else:
                found = cluster_summary(self.scored(), self.basis(), self.centers(), self.keys, self.d)
            self._summary = materialize(found)
        return self._summary


def cluster_points(
    spark: SparkSession,
    points: DataFrame,
    dataset_keys: Sequence[str],
    groups: DataFrame,
    d: int | None = D,
    seed: int = 101,
    max_iter: int = 20,
    tol: float = 1e-4,
) -> ClusterContext:
    """Fit k-means per dataset on ``features`` and return the context.

    ``groups`` gives ``k`` per dataset key. ``points`` must already be valid
    and de-duplicated. It is materialised once (checkpointed when the
    session names a checkpoint folder), so the fit's passes and every later
    pass read the cleaned points instead of repeating the scan, the
    de-duplication shuffle or any parsing that produced them.
    """
    points = materialize(spread(points))
    fit = fit_grouped_kmeans(
        spark, points, groups, list(dataset_keys), d if d is not None else 0, "features",
        "point_id", seed=seed, max_iter=max_iter, tol=tol, keep=d is not None,
    )
    if d is None:
        fit.d = None
    return ClusterContext(spark, points, list(dataset_keys), d, fit)


def spread(points: DataFrame, key: str = "point_id") -> DataFrame:
    """Hash-partition by ``key`` over at least the cluster's default parallelism.

    The iterative passes that follow are map-side work on every point; a
    small or single-file input (or adaptive coalescing of a small shuffle)
    would otherwise leave them on one core.
    """
    want = points.sparkSession.sparkContext.defaultParallelism
    have = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return points.repartition(max(want, have), key)


_CONTEXTS: dict[tuple, ClusterContext] = {}


def _fingerprint(spark: SparkSession, paths: Sequence[str]) -> tuple:
    """Name, size and time of every file under the paths, in any store that Spark reads."""
    out = []
    for path in paths:
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            return ()
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            out.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(out))


def remembered(spark: SparkSession, name: str, paths: Sequence[str], seed: int, build):
    """Reuse a context built from unchanged input files in this session."""
    fp = _fingerprint(spark, paths)
    key = (spark.sparkContext.applicationId, name, tuple(paths), seed, fp)
    if fp and key in _CONTEXTS:
        return _CONTEXTS[key]
    ctx = build()
    if fp:
        _CONTEXTS[key] = ctx
    return ctx


def space_points_context(spark: SparkSession, root: str, seed: int = 101) -> ClusterContext:
    """k-means per catalogued six-axis dataset, k = declared_k or 6, on valid points."""

    def build():
        cat = catalog(spark, root)
        pts = valid_points(read_table(spark, root, "space_points"), cat)
        pts = pts.select("point_id", "dataset_id", features_array(AXES).alias("features"))
        ctx = cluster_points(spark, pts, ["dataset_id"], six_axis_groups(cat), D, seed)
        # The coordinates are kept once, and named again where a job asks for them.
        ctx.points = ctx.points.select("*", *(F.col("features")[i].alias(axis) for i, axis in enumerate(AXES)))
        return ctx

    paths = [table_path(root, "space_points"), table_path(root, "shape_datasets")]
    return remembered(spark, "space_points", paths, seed, build)


context = space_points_context


def cluster_summary(
    scored: DataFrame, basis: DataFrame, centers: DataFrame | None, keys, d: int | None,
    coverage: float = 0.99,
) -> DataFrame:
    """Per-group score bounds and radial moments joined to the basis table."""
    info = basis.select(
        *keys, "mean", "eigenvalues", "components",
        dimension_expr("eigenvalues", coverage).alias("dimension"),
    ).withColumn(
        "mean_scores", scores_expr("mean", "components", d)
    ).select(*keys, "eigenvalues", "mean_scores", "dimension")
    pts = attach(scored, info, keys)
    m = radius2_expr("scores", "mean_scores", "eigenvalues", "dimension")
    s = F.col("scores")
    if d is not None:
        lo = F.array(*[F.min(s[j]) for j in range(d)])
        hi = F.array(*[F.max(s[j]) for j in range(d)])
    else:
        from pyspark.ml.functions import array_to_vector, vector_to_array
        from pyspark.ml.stat import Summarizer

        lo = vector_to_array(Summarizer.min(array_to_vector(s)))
        hi = vector_to_array(Summarizer.max(array_to_vector(s)))
    agg = pts.withColumn("_m", m).groupBy(*keys).agg(
        lo.alias("lo"),
        hi.alias("hi"),
        F.avg("_m").alias("m1"),
        F.avg(F.col("_m") * F.col("_m")).alias("m2"),
        F.max("_m").alias("mmax"),
    )
    out = basis.join(agg, list(keys)).withColumn(
        "dimension", dimension_expr("eigenvalues", coverage)
    )
    if centers is not None:
        out = out.join(centers.select(*keys, "center"), list(keys))
    return out


def with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("cluster_label", F.col("cluster_id") + F.lit(1))
