"""Joining small tables to large ones without moving the large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 << 20


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def measured(small: DataFrame) -> DataFrame:
    """Compute ``small`` once and mark it for broadcast if it holds up to BROADCAST_BYTES.

    A larger table is left to an ordinary shuffled join, in which Spark splits
    skewed partitions.
    """
    small = small.checkpoint()
    size = small.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(small) if size <= BROADCAST_BYTES else small


def attach(big: DataFrame, small: DataFrame, keys: list[str]) -> DataFrame:
    """Left join ``small`` (one row per key; null is a key like any other) to ``big``."""
    names = {k: f"_{k}_of_group" for k in keys}
    small = measured(small.withColumnsRenamed(names))
    same = [big[k].eqNullSafe(small[names[k]]) for k in keys]
    return big.join(small, same, "left").drop(*names.values())


def without(big: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of ``big`` whose ``key`` is not in ``ids``; rows with a null key stay."""
    return big.join(measured(ids.select(key).distinct()), key, "left_anti")
