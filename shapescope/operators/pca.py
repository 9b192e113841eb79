"""Principal components for every group in one pass over the points.

MLlib fits one PCA per call. Here the sufficient statistics of every group
(count, mean and sample covariance) come from a single grouped aggregation,
and the eigen-decomposition runs in a vectorised pandas UDF over the
aggregate rows -- one row per group, never over points.

- Narrow data (up to ``NARROW_MAX`` axes) uses Spark's ``covar_samp``, a
  numerically stable co-moment aggregate that whole-stage codegen compiles.
- Wide data would need d(d+1)/2 aggregates, too many to generate. There each
  task sums the centred scatter matrix of its rows with NumPy
  (``mapInPandas``), relative to the group mean from a first pass, and the
  partial matrices are added up with MLlib's ``Summarizer`` aggregate, which
  combines map-side, so no task ever holds a whole group.

The basis follows fixed rules so results are reproducible: eigenvalues
descend; those at most ``1e-12`` times the largest become 0 and their
components are zero vectors; each other component is a unit vector whose
largest-magnitude loading (lowest axis on ties) is positive.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shapescope.functions.columns import UNROLL_LIMIT, col_of, dot_unrolled
from shapescope.operators.attach import attach
from shapescope.operators.materialize import compile_in_pieces, materialize

NARROW_MAX = 12
RANK_TOL = 1e-12

BASIS_TYPE = T.StructType(
    [
        T.StructField("eigenvalues", T.ArrayType(T.DoubleType())),
        T.StructField("components", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("eigen_rank", T.IntegerType()),
    ]
)


def basis_from_covariance(cov: np.ndarray | None, d: int) -> tuple[list, list, int]:
    """Eigenvalues (descending), sign-fixed unit components and rank."""
    if cov is None or not np.all(np.isfinite(cov)):
        return [0.0] * d, [[0.0] * d for _ in range(d)], 0
    cov = (cov + cov.T) / 2.0
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")
    vals, vecs = vals[order], vecs[:, order]
    top = vals[0] if d else 0.0
    evals, comps, rank = [], [], 0
    for j in range(d):
        lam = float(vals[j])
        if top <= 0 or lam <= RANK_TOL * top:
            evals.append(0.0)
            comps.append([0.0] * d)
            continue
        v = vecs[:, j].copy()
        lead = int(np.argmax(np.abs(v)))
        if v[lead] < 0:
            v = -v
        evals.append(lam)
        comps.append([float(t) for t in v])
        rank += 1
    return evals, comps, rank


def _basis_frame(covs, dims) -> pd.DataFrame:
    out = {"eigenvalues": [], "components": [], "eigen_rank": []}
    for cov, d in zip(covs, dims):
        e, c, r = basis_from_covariance(cov, d)
        out["eigenvalues"].append(e)
        out["components"].append(c)
        out["eigen_rank"].append(r)
    return pd.DataFrame(out)


@F.pandas_udf(BASIS_TYPE)
def _eigen_from_cov(cov: pd.Series, d: pd.Series) -> pd.DataFrame:
    covs = []
    for c, dim in zip(cov, d):
        dim = int(dim)
        if c is None or any(v is None for v in c):
            covs.append(None)
        else:
            covs.append(np.asarray(c, dtype=float).reshape(dim, dim))
    return _basis_frame(covs, [int(v) for v in d])


@F.pandas_udf(BASIS_TYPE)
def _eigen_from_scatter(n: pd.Series, s1: pd.Series, s2: pd.Series) -> pd.DataFrame:
    covs, dims = [], []
    for cnt, a, b in zip(n, s1, s2):
        dim = len(a)
        dims.append(dim)
        if cnt is None or cnt < 2:
            covs.append(None)
            continue
        a = np.asarray(a, dtype=float)
        b = np.asarray(b, dtype=float).reshape(dim, dim)
        covs.append((b - np.outer(a, a) / cnt) / (cnt - 1))
    return _basis_frame(covs, dims)


def _narrow_stats(points: DataFrame, keys: Sequence[str], features: str, d: int) -> DataFrame:
    x = F.col(features)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(x[i]).alias(f"m{i}") for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    aggs += [F.covar_samp(x[i], x[j]).alias(f"c{i}_{j}") for i, j in pairs]
    agg = points.groupBy(*keys).agg(*aggs)
    cov = F.array(*[F.col(f"c{min(i, j)}_{max(i, j)}") for i in range(d) for j in range(d)])
    return agg.select(
        *keys,
        "n",
        F.array(*[F.col(f"m{i}") for i in range(d)]).alias("mean"),
        _eigen_from_cov(cov, F.lit(d)).alias("basis"),
        F.array(*[F.sqrt(F.col(f"c{i}_{i}")) for i in range(d)]).alias("axis_stddev"),
    )


def _scatter_partials(batches):
    """Count, summed offsets and scatter matrix of every group, once per task."""
    held: dict[str, list] = {}
    for pdf in batches:
        for key, part in pdf.groupby("group", sort=False):
            off = np.vstack(part["features"].to_numpy()) - np.vstack(part["shift"].to_numpy())
            new = [len(off), off.sum(axis=0), off.T @ off]
            held[key] = [a + b for a, b in zip(held[key], new)] if key in held else new
    if held:
        yield pd.DataFrame({
            "group": list(held), "n": [v[0] for v in held.values()],
            "s1": [v[1] for v in held.values()], "s2": [v[2].ravel() for v in held.values()],
        })


def _wide_stats(
    points: DataFrame, keys: Sequence[str], features: str, shifts: DataFrame | None
) -> DataFrame:
    # One text per group stands for the keys: unlike them it is never null and
    # pandas cannot change its type.
    group = F.to_json(F.struct(*keys)).alias("group")
    rows = points.select(group, *keys, F.col(features).alias("features"))
    if shifts is None:
        shifts = rows.groupBy("group", *keys).agg(
            vector_to_array(Summarizer.mean(array_to_vector("features"))).alias("shift")
        )
    else:
        shifts = shifts.select(group, *keys, "shift")
    shifts = materialize(shifts)
    joined = attach(rows.select("group", "features"), shifts.select("group", "shift"), ["group"])
    partials = joined.mapInPandas(
        _scatter_partials, "group string, n long, s1 array<double>, s2 array<double>")
    merged = partials.groupBy("group").agg(
        F.sum("n").alias("n"),
        vector_to_array(Summarizer.sum(array_to_vector("s1"))).alias("s1"),
        vector_to_array(Summarizer.sum(array_to_vector("s2"))).alias("s2"),
    ).join(shifts, "group")
    return basis_of_sums(merged, keys)


def basis_of_sums(merged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each group's basis from ``n``, the sums ``s1`` and products ``s2`` of its points' offsets from ``shift``."""
    mean = F.zip_with("shift", "s1", lambda s, t: s + t / F.col("n"))
    width = F.size("s1")
    spread = F.transform("s1", lambda s, i: F.when(F.col("n") > 1, F.sqrt(F.greatest(
        F.lit(0.0), (F.get("s2", i * width + i) - s * s / F.col("n")) / (F.col("n") - 1)))))
    return merged.select(
        *keys, "n", mean.alias("mean"), _eigen_from_scatter("n", "s1", "s2").alias("basis"),
        spread.alias("axis_stddev"),
    )


def pca_fit(
    points: DataFrame,
    keys: Sequence[str],
    features: str = "features",
    d: int | None = None,
    shifts: DataFrame | None = None,
) -> DataFrame:
    """Basis table: keys, n, mean, eigenvalues, components, eigen_rank, axis_stddev.

    ``axis_stddev`` is the sample standard deviation of each axis, the square
    root of the covariance's diagonal. A NULL key is a group like any other.

    ``d`` is the common vector width; leave it ``None`` when widths differ
    between groups (wide datasets). ``shifts`` optionally gives a reference
    point per group (such as the k-means centre) for the wide path, which
    saves its first pass.
    """
    if d is not None and d <= NARROW_MAX:
        stats = _narrow_stats(points, keys, features, d)
    else:
        stats = _wide_stats(points, keys, features, shifts)
    return stats.select(
        *keys,
        "n",
        "mean",
        F.col("basis.eigenvalues").alias("eigenvalues"),
        F.col("basis.components").alias("components"),
        F.col("basis.eigen_rank").alias("eigen_rank"),
        "axis_stddev",
    )


def scores_expr(features: str | Column, components: str | Column, d: int | None) -> Column:
    """The point's raw coordinates dotted with each component (not centred)."""
    if d is not None and d * d <= UNROLL_LIMIT and isinstance(features, str) \
            and isinstance(components, str):
        comps = "`" + components + "`"
        return F.expr(
            "array(" + ", ".join(dot_unrolled(features, f"{comps}[{j}]", d) for j in range(d)) + ")"
        )
    features, components = col_of(features), col_of(components)
    return F.transform(
        components,
        lambda c: F.aggregate(
            F.zip_with(features, c, lambda p, q: p * q), F.lit(0.0), lambda acc, t: acc + t
        ),
    )


def pca_project(
    points: DataFrame,
    basis: DataFrame,
    keys: Sequence[str],
    features: str = "features",
    d: int | None = None,
    known_numbers: int | None = None,
) -> DataFrame:
    """The points with ``scores``: coordinates rotated onto their group's axes."""
    compile_in_pieces(points.sparkSession)
    joined = attach(points, basis.select(*keys, "components"), keys, known_numbers=known_numbers)
    return joined.withColumn("scores", scores_expr(features, "components", d)).drop("components")


def ratios_expr(eigenvalues: str | Column) -> Column:
    """Each eigenvalue over their sum; NULLs when the sum is not positive."""
    ev = col_of(eigenvalues)
    total = F.aggregate(ev, F.lit(0.0), lambda acc, t: acc + t)
    return F.when(total > 0, F.transform(ev, lambda e: e / total))


def cumulative_expr(eigenvalues: str | Column) -> Column:
    """Running share of the eigenvalue sum; the last element is exactly 1."""
    ev = col_of(eigenvalues)
    total = F.aggregate(ev, F.lit(0.0), lambda acc, t: acc + t)
    running = F.transform(
        ev,
        lambda e, i: F.aggregate(F.slice(ev, 1, i + 1), F.lit(0.0), lambda acc, t: acc + t),
    )
    return F.when(total > 0, F.transform(running, lambda r: r / total))


def dimension_expr(eigenvalues: str | Column, coverage: float = 0.99) -> Column:
    """Smallest r whose first r eigenvalues reach ``coverage`` of the sum; 0 if none."""
    cum = cumulative_expr(eigenvalues)
    pos = F.array_position(F.transform(cum, lambda c: c >= F.lit(coverage)), True)
    return F.coalesce(pos.cast("int"), F.lit(0))


def explained_variance(basis: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per group and component: ratio and cumulative share."""
    z = F.arrays_zip(
        ratios_expr("eigenvalues").alias("ratio"), cumulative_expr("eigenvalues").alias("cum")
    )
    exploded = basis.select(*keys, F.size("eigenvalues").alias("d"), z.alias("z"),
                            "eigenvalues")
    rows = exploded.select(
        *keys, F.posexplode(F.sequence(F.lit(1), F.col("d"))).alias("pos", "component"),
        F.col("z"),
    )
    return rows.select(
        *keys,
        F.col("component").cast("int").alias("component"),
        F.col("z")[F.col("pos")]["ratio"].alias("ratio"),
        F.col("z")[F.col("pos")]["cum"].alias("cumulative"),
    )
