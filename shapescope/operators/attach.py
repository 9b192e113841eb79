"""Attaching small per-group tables (centres, bases, medians) to points.

Per-group tables hold a few values per cluster or dataset, so they are
normally broadcast. Broadcasting is only done behind a check of their size;
above the bound the join falls back to a shuffle join, where adaptive
query execution splits a hot key's partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default bound on the size of a table that is broadcast to every task, as JSON text.
BROADCAST_MAX_BYTES = 256 << 20
# A number of full precision as JSON text, with its separator.
NUMBER_BYTES = 20


def attach(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_bytes: int = BROADCAST_MAX_BYTES,
    known_numbers: int | None = None,
) -> DataFrame:
    """Join a per-group table to a large table on the group keys.

    ``small`` is measured first, which computes it: pass a materialised table
    if it is costly. ``known_numbers``, how many numbers the table holds, skips
    that for tables of model parameters.
    """
    if known_numbers is not None:
        size = known_numbers * NUMBER_BYTES
    else:
        size = small.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    if size <= max_bytes:
        small = F.broadcast(small)
    return big.join(small, list(on), how)
