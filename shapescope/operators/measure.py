"""Shape measurements along principal axes, per group.

All take scored points (``scores`` from :func:`pca_project`) or the basis
table and reduce with one grouped aggregation; no group is gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapescope.operators.attach import attach


def score_bounds(scored: DataFrame, keys: Sequence[str], d: int) -> DataFrame:
    """keys, lo and hi arrays: the minimum and maximum score per component."""
    s = F.col("scores")
    aggs = [F.array(*[F.min(s[j]) for j in range(d)]).alias("lo"),
            F.array(*[F.max(s[j]) for j in range(d)]).alias("hi")]
    return scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *aggs)


def extents_expr(lo: str | Column = "lo", hi: str | Column = "hi") -> Column:
    return F.zip_with(F.col(lo) if isinstance(lo, str) else lo,
                      F.col(hi) if isinstance(hi, str) else hi, lambda a, b: F.abs(b - a))


def mean_expr(arr: str | Column) -> Column:
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.aggregate(a, F.lit(0.0), lambda acc, t: acc + t) / F.size(a)


def mean_first(arr: str | Column, r: str | Column) -> Column:
    """Mean of the first ``r`` elements; NULL when r = 0."""
    a = F.col(arr) if isinstance(arr, str) else arr
    r = F.col(r) if isinstance(r, str) else r
    head = F.slice(a, 1, F.greatest(r, F.lit(1)))
    return F.when(r > 0, F.aggregate(head, F.lit(0.0), lambda acc, t: acc + t) / r)


def long_form(df: DataFrame, keys: Sequence[str], arrays: dict[str, str], index: str) -> DataFrame:
    """One row per array position (1-based ``index``) with the named elements."""
    first = next(iter(arrays.values()))
    rows = df.select(
        *keys, *arrays.values(),
        F.posexplode(F.sequence(F.lit(1), F.size(first))).alias("_pos", index),
    )
    return rows.select(
        *keys, F.col(index).cast("int").alias(index),
        *[F.col(src)[F.col("_pos")].alias(name) for name, src in arrays.items()],
    )


def effective_overrides(overrides: DataFrame) -> DataFrame:
    """The latest override per (dataset, cluster, component); ties to the larger id."""
    from pyspark.sql import Window

    w = Window.partitionBy("dataset_id", "cluster_id", "component").orderBy(
        F.col("set_at").desc(), F.col("override_id").desc()
    )
    return (
        overrides.withColumn("_rk", F.row_number().over(w))
        .where(F.col("_rk") == 1)
        .drop("_rk")
    )


def override_bounds(
    bounds_long: DataFrame, overrides: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace observed lo and hi with non-NULL hand-set ones; no clamping."""
    eff = effective_overrides(overrides).select(
        *keys, "component", F.col("lo").alias("o_lo"), F.col("hi").alias("o_hi")
    )
    joined = attach(bounds_long, eff, [*keys, "component"], how="left")
    return joined.select(
        *keys, "component",
        F.coalesce("o_lo", "lo").alias("lo"), F.coalesce("o_hi", "hi").alias("hi"),
    )


def bin_index(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Equal-width bin from 0; the maximum goes to the last bin, a zero range to 0."""
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((value - lo) / width).cast("int")
    return F.when(hi > lo, F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))).otherwise(
        F.lit(0)
    )
