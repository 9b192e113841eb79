"""Connected components of a link table, for tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapescope.operators.materialize import materialize


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _hang(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Hang neighbours on the smallest one: the larger neighbours of every node, or the smaller."""
    if smaller_only:
        near = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        near = edges.select(F.explode(F.array(
            F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
            F.struct(F.col("b").alias("u"), F.col("a").alias("v")),
        )).alias("e")).select("e.*")
    least = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = near.join(least, "u")
    if smaller_only:
        out = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionAll(
            least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    else:
        out = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return out.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``) with the smallest node it is linked to.

    Alternating large-star and small-star steps; the number of rounds grows
    with the logarithm of the longest chain. Each round is materialised, so a
    lost executor costs one round at most. Edges with a null end and loops are
    ignored. Returns (``node``, ``component``), one row per linked node.
    """
    edges = materialize(edges.select("a", "b").where("a <> b").distinct())
    before = _signature(edges)
    while before[0]:
        edges = materialize(_hang(_hang(edges, False), True))
        now = _signature(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select("b", "b").distinct())
