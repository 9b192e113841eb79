"""Small driver-side tables (model parameters) as local relations.

Centres and other per-group parameters travel from the driver into plans on
every pass of a fit. Built through Arrow from a pandas frame they become a
local relation, which is broadcast without a job of its own; a table built
from a list of rows is scanned as an RDD instead.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARROW = "spark.sql.execution.arrow.pyspark.enabled"


def small_frame(spark: SparkSession, schema: T.StructType, rows: list[tuple]) -> DataFrame:
    """A DataFrame of ``rows`` (a few thousand at most) with exactly ``schema``."""
    if not rows:
        return spark.createDataFrame([], schema)
    pdf = pd.DataFrame.from_records(rows, columns=[f.name for f in schema.fields])
    for f in schema.fields:
        if isinstance(f.dataType, (T.LongType, T.IntegerType)) and pdf[f.name].isna().any():
            pdf[f.name] = pdf[f.name].astype("Int64")
    before = spark.conf.get(ARROW, "false")
    spark.conf.set(ARROW, "true")
    try:
        return spark.createDataFrame(pdf, schema)
    finally:
        spark.conf.set(ARROW, before)
