"""Column-level helpers: validity tests, array arithmetic and hashing."""

from shapescope.functions.columns import (
    AXES,
    all_finite,
    array_all_finite,
    array_sq_dist,
    features_array,
    is_finite,
    uniform,
)

__all__ = [
    "AXES",
    "all_finite",
    "array_all_finite",
    "array_sq_dist",
    "features_array",
    "is_finite",
    "uniform",
]
