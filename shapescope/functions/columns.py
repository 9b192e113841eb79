"""Column expressions shared by the operators.

Everything here builds JVM-side Spark expressions: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six coordinate names of a point, in axis order.
AXES: tuple[str, ...] = ("x", "y", "z", "u", "v", "w")

INF = float("inf")

# Above this many terms, distance and dot products use higher-order array
# functions instead of unrolled arithmetic, to keep generated code small.
UNROLL_LIMIT = 120


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True when the value is non-null, not NaN and not infinite."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(INF)) & (c != F.lit(-INF))


def all_finite(cols: Sequence[str | Column]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(c)
    return cond


def array_all_finite(arr: str | Column) -> Column:
    """True when every element of a non-null array is non-null and finite."""
    arr = col_of(arr)
    return arr.isNotNull() & F.forall(
        arr, lambda e: e.isNotNull() & ~F.isnan(e) & (e != F.lit(INF)) & (e != F.lit(-INF))
    )


def features_array(cols: Sequence[str]) -> Column:
    """The coordinates, cast to double, packed in order into one array."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def uniform(seed: int, salt: int, *cols: str | Column) -> Column:
    """A reproducible uniform number in [0, 1) keyed on the given columns.

    Drawn from a 64-bit hash rather than a random generator, so a point
    gets the same number however the data is partitioned or re-read.
    """
    h = F.xxhash64(*[col_of(c) for c in cols], F.lit(seed), F.lit(salt))
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(float(2**53))



def array_sq_dist(a: str | Column, b: str | Column) -> Column:
    """Squared Euclidean distance of two equal-length arrays (higher-order form)."""
    return F.aggregate(
        F.zip_with(col_of(a), col_of(b), lambda p, q: (p - q) * (p - q)),
        F.lit(0.0),
        lambda acc, t: acc + t,
    )



def _sql_name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def dot_sql(values: Sequence[str], vec: str, d: int) -> str:
    """SQL text for the dot product of d value expressions with an array."""
    return " + ".join(f"({values[i]}) * {vec}[{i}]" for i in range(d))


def sq_dist_sql(values: Sequence[str], vec: str, d: int) -> str:
    """SQL text for the squared distance of d value expressions to an array."""
    return " + ".join(
        f"(({values[i]}) - {vec}[{i}]) * (({values[i]}) - {vec}[{i}])" for i in range(d)
    )


def dot_unrolled(features: str, vec: str, d: int) -> str:
    f = _sql_name(features)
    return dot_sql([f"{f}[{i}]" for i in range(d)], vec, d)


def nearest_center(
    features: str, centers: str, d: int | None = None, k_max: int | None = None
) -> Column:
    """The centre nearest to a point: its squared distance ``square`` and its 0-based ``place``.

    ``centers`` names an array column of centre arrays; ties go to the lower
    place. Both values come from one expression that is never null, so later
    joins and filters on them do not repeat the distances. With ``d`` and
    ``k_max`` known and small these are unrolled into plain arithmetic that
    whole-stage codegen compiles; otherwise they come from higher-order array
    functions.
    """
    if d is not None and k_max is not None and d * k_max <= UNROLL_LIMIT:
        f, c = _sql_name(features), _sql_name(centers)

        def near(j: int) -> str:
            offs = [f"(get({f}, {i}) - get(get({c}, {j}), {i}))" for i in range(d)]
            square = " + ".join(f"{off} * {off}" for off in offs)
            return f"named_struct('square', coalesce({square}, double('inf')), 'place', {j})"

        found = [near(j) for j in range(k_max)]
        return F.expr(f"least({', '.join(found)})" if k_max > 1 else found[0])
    feats = F.col(features)
    return F.array_min(F.transform(F.col(centers), lambda cc, j: F.struct(
        array_sq_dist(feats, cc).alias("square"), j.cast("int").alias("place"))))
