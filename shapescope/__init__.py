"""shapescope: find and measure geometric shapes in large point tables on Spark.

Points are clustered per dataset with a grouped k-means, every cluster gets
its own principal-component basis from one grouped aggregation, and each
cluster is measured, diagnosed and named -- line, rectangle, cuboid, circle,
ellipse, sphere, cube, axis cross -- without gathering any cluster on one
machine.

The few functions that run in Python workers (the eigen-decomposition over
one row per group, and per-task scatter sums for wide vectors) are shipped
by value, so executors need only NumPy and pandas, not this package.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__version__ = "0.1.0"
