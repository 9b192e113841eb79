"""Points packed into blocks, for jobs that pass over them many times.

A block holds up to some thousand points of one group as a matrix of doubles.
A pass then hands a group's model to each block instead of each point, NumPy
measures the block in one go, and one row of sums per block is left to add up.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMBERS = T.ArrayType(T.DoubleType())

#: Points per block, and numbers that a task holds back at most to fill its blocks.
BLOCK, HELD_NUMBERS = 4096, 8_000_000


def record(**fields: T.DataType) -> T.StructType:
    """The type of a row with these fields."""
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


def _pieces(rows: pa.RecordBatch) -> Iterator[tuple[object, np.ndarray]]:
    """Every group's rows of a batch as a matrix with one column per point: draws first, then coordinates."""
    group, features = rows.column(0).dictionary_encode(), rows.column(1)
    codes, values = group.indices.to_numpy(), features.values.to_numpy(zero_copy_only=False)
    starts = features.offsets.to_numpy()
    draws = [rows.column(k).to_numpy(zero_copy_only=False) for k in range(2, rows.num_columns)]
    order = np.argsort(codes, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(codes[order])) + 1):
        width = starts[own[0] + 1] - starts[own[0]]
        coordinates = values[starts[own] + np.arange(width)[:, None]]
        yield group.dictionary[int(codes[own[0]])].as_py(), np.vstack([*(u[own] for u in draws), coordinates])


def pack(points: DataFrame, group: str, features: str = "features", draws: Sequence[Column] = ()) -> DataFrame:
    """Blocks of points: the group, ``draws`` and ``block``, both as bytes of doubles.

    ``group`` (not null) names one column; ``features`` are finite numbers, as many for all
    points of a group. ``draws`` are further numbers per point, kept apart so
    that passes which do not need them do not read them. Points keep their
    order within a group and partition. See :func:`matrix`.
    """
    n_draws, kind = len(draws), points.schema[group].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[object, list[np.ndarray]] = {}
        sizes: dict[object, int] = {}
        numbers, key_type = 0, None

        def blocks(keys: list) -> pa.RecordBatch:
            found = []
            for key in keys:
                whole = np.hstack(held.pop(key))
                del sizes[key]
                for start in range(0, whole.shape[1], BLOCK):
                    part = whole[:, start:start + BLOCK]
                    found.append((key, part.shape[1], part[:n_draws].tobytes(), part[n_draws:].tobytes()))
            columns = list(zip(*found))
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (key_type, pa.int32(), pa.binary(), pa.binary()))],
                names=["group", "size", "draws", "block"])

        for rows in batches:
            if not rows.num_rows:
                continue
            key_type = rows.column(0).type
            for key, piece in _pieces(rows):
                held.setdefault(key, []).append(piece)
                sizes[key] = sizes.get(key, 0) + piece.shape[1]
                numbers += piece.size
                if sizes[key] >= BLOCK:
                    numbers -= sum(p.size for p in held[key])
                    yield blocks([key])
            if numbers > HELD_NUMBERS:
                yield blocks(list(held))
                numbers = 0
        if held:
            yield blocks(list(held))

    return points.select(F.col(group).alias("group"), features, *(u.alias(f"draw{i}") for i, u in enumerate(draws))).mapInArrow(
        run, f"group {kind}, size int, draws binary, block binary")


def matrix(block: bytes, size: int) -> np.ndarray:
    """A block's numbers with one column per point."""
    return np.frombuffer(block).reshape(-1, size)
