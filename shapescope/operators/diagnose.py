"""Shape diagnosis: isotropy, radial fourth moments and shape names.

The shape name rests on multivariate kurtosis (Mardia, Biometrika 1970).
With r the intrinsic dimension, s_j a point's centred score on component j
and lambda_j its eigenvalue, m = sum_{j<=r} s_j^2 / lambda_j is the squared
Mahalanobis radius, and b = r^2 * avg(m^2) / avg(m)^2. Rotation and
stretching leave b unchanged, and each family of shapes has its own value:

    box       r (r + 0.8)         uniform in a box
    ball      r (r + 2)^2/(r + 4) uniform in a solid ellipsoid
    shell     r^2                 on an ellipsoid's surface
    cross     1.8 r^2             on r axis-aligned segments
    gaussian  r (r + 2)           normal cloud

The nearest value names the family (ties to the earlier). In two
dimensions box and ball are too close to tell apart by b alone, so the
largest radius decides: a box reaches beyond sqrt(24), a disc does not.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Expected b per family, in tie-break order.
FAMILIES = ("box", "ball", "shell", "cross", "gaussian")

# Smallest group size for which a shape family is named.
MIN_POINTS_FOR_FAMILY = 200

# Largest squared radius a two-dimensional disc reaches, in units of its
# per-axis variance; a rectangle's corners lie beyond it.
DISC_MAX_RADIUS2 = math.sqrt(24.0)


def expected_b(family: str, r: Column) -> Column:
    r = r.cast("double")
    return {
        "box": r * (r + F.lit(0.8)),
        "ball": r * (r + F.lit(2.0)) * (r + F.lit(2.0)) / (r + F.lit(4.0)),
        "shell": r * r,
        "cross": F.lit(1.8) * r * r,
        "gaussian": r * (r + F.lit(2.0)),
    }[family]


def radius2_expr(scores: str, mean_scores: str, eigenvalues: str, r: str) -> Column:
    """m: squared Mahalanobis radius over the first r components."""
    terms = F.zip_with(
        F.zip_with(F.col(scores), F.col(mean_scores), lambda s, m: s - m),
        F.col(eigenvalues),
        lambda s, lam: F.when(lam > 0, s * s / lam).otherwise(F.lit(0.0)),
    )
    head = F.slice(terms, 1, F.greatest(F.col(r), F.lit(1)))
    return F.when(F.col(r) > 0, F.aggregate(head, F.lit(0.0), lambda acc, t: acc + t))


def kurtosis_b(r: Column, m1: Column, m2: Column) -> Column:
    rr = r.cast("double")
    return F.when((r > 0) & (m1 > 0), rr * rr * m2 / (m1 * m1))


def family_expr(r: Column, b: Column, mmax: Column) -> Column:
    """Nearest family by b (ties to the earlier), with the disc test at r = 2."""
    dists = [F.abs(b - expected_b(f, r)) for f in FAMILIES]
    best = F.least(*dists)
    nearest = F.coalesce(*[F.when(dists[i] == best, F.lit(f)) for i, f in enumerate(FAMILIES)])
    flat_round = (r == 2) & nearest.isin("box", "ball")
    return F.when(b.isNull(), F.lit(None).cast("string")).when(
        flat_round, F.when(mmax > F.lit(DISC_MAX_RADIUS2), F.lit("box")).otherwise(F.lit("ball"))
    ).otherwise(nearest)


def shape_expr(r: Column, n: Column, family: Column, isotropic: Column) -> Column:
    two = r == 2
    iso = F.coalesce(isotropic, F.lit(False))
    box = F.when(iso, F.when(two, "square").otherwise("cube")).otherwise(
        F.when(two, "rectangle").otherwise("cuboid")
    )
    round_ = F.when(iso, F.when(two, "circle").otherwise("sphere")).otherwise(
        F.when(two, "ellipse").otherwise("ellipsoid")
    )
    return (
        F.when(r == 0, F.lit("point"))
        .when(r == 1, F.lit("line"))
        .when(n < MIN_POINTS_FOR_FAMILY, F.lit("unknown"))
        .when(family == "box", box)
        .when(family.isin("ball", "shell"), round_)
        .when(family == "cross", F.lit("axis_cross"))
        .when(family == "gaussian", F.lit("blob"))
        .otherwise(F.lit("unknown"))
    )


def component_ratio_expr(eigenvalues: str, r: str) -> Column:
    """sqrt(lambda_r / lambda_1); NULL when r = 0."""
    ev = F.col(eigenvalues)
    lam_r = F.get(ev, F.greatest(F.col(r), F.lit(1)) - F.lit(1))
    return F.when((F.col(r) > 0) & (ev[0] > 0), F.sqrt(lam_r / ev[0]))


def axis_ratio_expr(axis_stddev: str) -> Column:
    """Smallest over largest axis standard deviation; NULL if the largest is 0 or NULL."""
    sd = F.col(axis_stddev)
    hi = F.array_max(sd)
    return F.when(
        F.exists(sd, lambda e: e.isNull()), F.lit(None).cast("double")
    ).when(hi > 0, F.array_min(sd) / hi)
