"""Clusters measured on packed points: their components, score bounds and radii.

A part holds points of one cluster as a matrix of doubles, with one column per
point (see :mod:`shapescope.operators.blocks`). Every task measures its parts
with NumPy and returns one row of sums for each, so a pass neither unpacks the
points into rows nor brings a cluster together.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shapescope.operators.attach import attach
from shapescope.operators.blocks import NUMBERS, matrix, record
from shapescope.operators.pca import basis_of_sums, dimension_expr


def _each(merge, column: str, count: int) -> Column:
    """An aggregate of every place of an array column."""
    return F.array(*[merge(F.col(column)[i]) for i in range(count)])


@F.pandas_udf(record(s1=NUMBERS, s2=NUMBERS, low=NUMBERS, high=NUMBERS))
def _offsets(block: pd.Series, size: pd.Series, shift: pd.Series) -> pd.DataFrame:
    found = []
    for packed, n, origin in zip(block, size, shift):
        x = matrix(packed, n)
        off = x - origin[:, None]
        found.append((off.sum(axis=1), (off @ off.T).ravel(), x.min(axis=1), x.max(axis=1)))
    return pd.DataFrame(found, columns=["s1", "s2", "low", "high"])


def parts_basis(parts: DataFrame, shifts: DataFrame, keys: Sequence[str], d: int) -> DataFrame:
    """The basis table of :func:`shapescope.operators.pca.pca_fit` for points in parts.

    ``shifts`` gives a point ``shift`` near the middle of every cluster, from which offsets are taken.
    """
    sums = attach(parts, shifts, keys).select(*keys, "size", "shift", _offsets("block", "size", "shift").alias("of"))
    merged = sums.select(*keys, "size", "shift", "of.*").groupBy(*keys).agg(
        F.sum("size").alias("n"), F.first("shift").alias("shift"), _each(F.sum, "s1", d).alias("s1"),
        _each(F.sum, "s2", d * d).alias("s2"), _each(F.min, "low", d).alias("low"), _each(F.max, "high", d).alias("high"))

    def flat(i: Column) -> Column:
        return F.get("low", i) == F.get("high", i)

    # An axis on which all points agree has no spread at all, not one of rounding errors.
    exact = merged.select(
        *keys, "n", F.transform("shift", lambda v, i: F.when(flat(i), F.get("low", i)).otherwise(v)).alias("shift"),
        F.transform("s1", lambda v, i: F.when(flat(i), 0.0).otherwise(v)).alias("s1"),
        F.transform("s2", lambda v, i: F.when(flat((i / d).cast("int")) | flat(i % d), 0.0).otherwise(v)).alias("s2"))
    return basis_of_sums(exact, keys).select(
        *keys, "n", "mean", "basis.eigenvalues", "basis.components", "basis.eigen_rank", "axis_stddev")


@F.pandas_udf(record(lo=NUMBERS, hi=NUMBERS, m=T.DoubleType(), square=T.DoubleType(), most=T.DoubleType()))
def _scores(block: pd.Series, size: pd.Series, mean: pd.Series, eigenvalues: pd.Series, components: pd.Series,
            dimension: pd.Series) -> pd.DataFrame:
    """Lowest and highest scores, and the squared radii's sum, sum of squares and maximum."""
    found = []
    for packed, n, middle, values, axes, r in zip(block, size, mean, eigenvalues, components, dimension):
        axes = np.vstack(axes)
        scores = axes @ matrix(packed, n)
        off = scores[:r] - (axes[:r] @ middle)[:, None]
        radii = (off * off / values[:r, None]).sum(axis=0)
        found.append((scores.min(axis=1), scores.max(axis=1), radii.sum(), (radii * radii).sum(), radii.max()))
    return pd.DataFrame(found, columns=["lo", "hi", "m", "square", "most"])


def parts_summary(parts: DataFrame, basis: DataFrame, keys: Sequence[str], d: int, coverage: float = 0.99) -> DataFrame:
    """The basis table with ``dimension``, score bounds ``lo`` and ``hi``, and the radial moments ``m1``, ``m2`` and ``mmax``."""
    basis = basis.withColumn("dimension", dimension_expr("eigenvalues", coverage))
    known = basis.select(*keys, "mean", "eigenvalues", "components", "dimension")
    measured = attach(parts, known, keys).select(*keys, "size", "dimension", _scores(
        "block", "size", "mean", "eigenvalues", "components", "dimension").alias("of")).select(*keys, "size", "dimension", "of.*")
    solid = F.max("dimension") > 0
    return basis.join(measured.groupBy(*keys).agg(
        _each(F.min, "lo", d).alias("lo"), _each(F.max, "hi", d).alias("hi"),
        F.when(solid, F.sum("m") / F.sum("size")).alias("m1"), F.when(solid, F.sum("square") / F.sum("size")).alias("m2"),
        F.when(solid, F.max("most")).alias("mmax")), list(keys))
