"""Taking crossing lines apart: k straight lines through every group of points.

Points are assigned to their nearest line and every line is refitted to its
points, in turn, until nothing moves. Points are packed into blocks once. Each
turn adds up counts, offsets and their products over the blocks, for all
groups and lines; a line is the first principal component of its points. Only
the lines travel through the driver between turns. The start is found on a
bounded sample of every group, drawn by a hash of the point id.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shapescope.functions.columns import uniform
from shapescope.operators.attach import attach
from shapescope.operators.blocks import matrix, pack
from shapescope.operators.local import small_frame
from shapescope.operators.materialize import materialize
from shapescope.operators.pca import basis_from_covariance

#: Points per group, about, on which the first lines are found.
SAMPLE = 1000
STARTS, TRIES = 12, 60
MAX_ROUNDS = 50
NUMBERS = T.ArrayType(T.DoubleType())
#: A group's lines as one array: each line's origin and direction in turn.
LINES_TYPE = T.StructType([T.StructField("group", T.StringType()), T.StructField("lines", NUMBERS)])


def _squares(x: np.ndarray, origin: np.ndarray, way: np.ndarray) -> np.ndarray:
    """Squared distances of every point to every line, given as a point and a unit vector."""
    off = x[:, None] - origin[None]
    along = (off * way[None]).sum(axis=2)
    return ((off - along[:, :, None] * way[None]) ** 2).sum(axis=2)


def first_lines(x: np.ndarray, k: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """``k`` lines with a small sum of squared distances to their nearest points.

    Lines are picked one by one: through pairs of points, the one that lies
    closest to its fair share of the points left. Alternating refits then
    settle them. The best of several such starts is returned.
    """
    rng = np.random.default_rng(seed)
    best, found = np.inf, None
    for _ in range(STARTS):
        left, origins, ways = x, [], []
        for more in range(k, 0, -1):
            if len(left) < 2:
                left = x
            a, b = left[rng.integers(len(left), size=TRIES)], left[rng.integers(len(left), size=TRIES)]
            size = np.linalg.norm(b - a, axis=1)
            way = (b - a) / np.where(size > 0, size, 1)[:, None]
            far = _squares(left, a, way)
            share = max(1, len(left) * 6 // (10 * more))
            close = np.partition(far, share - 1, axis=0)[:share].sum(axis=0)
            close[size == 0] = np.inf
            pick = close.argmin()
            origins.append(a[pick])
            ways.append(way[pick])
            left = left[far[:, pick].argsort()[len(left) // more:]]
        origin, way, last = np.array(origins), np.array(ways), np.inf
        for _ in range(100):
            far = _squares(x, origin, way)
            of, cost = far.argmin(axis=1), far.min(axis=1).sum()
            if cost >= last * (1 - 1e-9):
                break
            last = cost
            for line in range(k):
                own = x[of == line]
                if len(own) > 1:
                    origin[line] = own.mean(axis=0)
                    way[line] = np.linalg.svd(own - origin[line], full_matrices=False)[2][0]
        if last < best:
            best, found = last, (origin.copy(), way.copy())
    return found


def _start(rows: pd.DataFrame) -> pd.DataFrame:
    x = np.vstack(rows["features"].to_numpy())
    origin, way = first_lines(x, int(rows["k"].iloc[0]))
    return pd.DataFrame({"group": rows["group"].iloc[0], "line": np.arange(len(way)), "origin": list(origin), "way": list(way)})


def _started(sample: DataFrame) -> DataFrame:
    """The first lines of every group, searched side by side however small the samples are."""
    tasks = 4 * sample.sparkSession.sparkContext.defaultParallelism
    return sample.select("group", "features", "k").repartition(tasks, "group").groupBy("group").applyInPandas(
        _start, "group string, line int, origin array<double>, way array<double>")


def _nearest(x: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every point's nearest line, the squared distance from it and the place along it; ``x`` has one column per point."""
    d, n = x.shape
    of, best, place = np.zeros(n, np.int64), np.full(n, np.inf), np.zeros(n)
    for j, (origin, way) in enumerate(lines.reshape(-1, 2, d)):
        # The foot on the line is subtracted first: a difference of squares would lose all digits of small distances.
        off = x - origin[:, None]
        along = way @ off
        square = ((off - along * way[:, None]) ** 2).sum(axis=0)
        closer = square < best
        of[closer], best[closer], place[closer] = j, square[closer], along[closer]
    return of, best, place


@F.pandas_udf(T.StructType([T.StructField("sums", NUMBERS), T.StructField("mark", T.LongType())]))
def _gather(block: pd.Series, size: pd.Series, lines: pd.Series) -> pd.DataFrame:
    """Per line the count, summed offsets and summed products of its points, and a mark of who belongs where."""
    found = []
    for packed, n, model in zip(block, size, lines):
        x, sums = matrix(packed, n), []
        of, _, _ = _nearest(x, model)
        for j, (origin, _) in enumerate(model.reshape(-1, 2, len(x))):
            off = x[:, of == j] - origin[:, None]
            sums += [[off.shape[1]], off.sum(axis=1), (off @ off.T).ravel()]
        found.append((np.concatenate(sums), crc32(of.tobytes())))
    return pd.DataFrame(found, columns=["sums", "mark"])


@F.pandas_udf(T.ArrayType(T.StructType([
    T.StructField("line", T.IntegerType()), T.StructField("n", T.LongType()), T.StructField("low", T.DoubleType()),
    T.StructField("high", T.DoubleType()), T.StructField("square", T.DoubleType())])))
def _extents(block: pd.Series, size: pd.Series, lines: pd.Series) -> pd.Series:
    found = []
    for packed, n, model in zip(block, size, lines):
        of, square, along = _nearest(matrix(packed, n), model)
        found.append([{"line": int(j), "n": int((of == j).sum()), "low": along[of == j].min(), "high": along[of == j].max(),
                       "square": square[of == j].sum()} for j in np.unique(of)])
    return pd.Series(found)


def _refit(lines: np.ndarray, sums: np.ndarray, d: int) -> np.ndarray:
    """Every line as the first principal component of its points; without any extent it stays where it was."""
    lines = lines.reshape(-1, 2, d).copy()
    for line, own in zip(lines, sums.reshape(-1, 1 + d + d * d)):
        n, shift = round(own[0]), own[1:d + 1] / max(own[0], 1)
        if n > 1:
            covariance = (own[d + 1:].reshape(d, d) - n * np.outer(shift, shift)) / (n - 1)
            _, ways, rank = basis_from_covariance(covariance, d)
            if rank:
                line[:] = line[0] + shift, ways[0]
    return lines.ravel()


def split_lines(points: DataFrame, keys: Sequence[str], k: str = "k", d: int = 6) -> DataFrame:
    """Fit ``k`` straight lines to every group, so that points lie close to their nearest line.

    ``points`` holds the keys, a unique ``point_id``, ``features`` (``d``
    numbers) and the number of lines in the column ``k`` (the same for all rows of a group).
    Lines need neither cross in one point nor be perpendicular. Returns the
    keys, ``n`` (points nearest to the line), ``direction`` (a unit vector
    whose largest entry is positive), ``length`` (the extent of these points
    along it) and ``rms_distance``. A line without points has no row.
    """
    spark, group = points.sparkSession, F.to_json(F.struct(*keys), {"ignoreNullFields": "false"})
    points = materialize(points.select(*keys, group.alias("group"), "point_id", "features", F.col(k).alias("k")))
    named = points.select("group", *keys).distinct()
    sizes = points.groupBy("group").agg(F.count("*").alias("size"))
    sample = attach(points, sizes, ["group"]).where(uniform(0, 0, "point_id") * F.col("size") < SAMPLE)
    lines: dict[str, np.ndarray] = {}
    for r in sorted(_started(sample).collect(), key=lambda r: (r["group"], r["line"])):
        lines[r["group"]] = np.concatenate([lines.get(r["group"], []), r["origin"], r["way"]])

    def attached(blocks: DataFrame, names: Iterable[str]) -> DataFrame:
        table = small_frame(spark, LINES_TYPE, [(name, lines[name]) for name in names])
        return attach(blocks, table, ["group"], known_numbers=sum(v.size + 9 for v in lines.values()))

    blocks = pack(points, "group").select("group", "size", "block").persist(StorageLevel.MEMORY_AND_DISK)
    moving, marks = set(lines), {}
    for _ in range(MAX_ROUNDS):
        if not moving:
            break
        gathered = attached(blocks, moving).select("group", _gather("block", "size", "lines").alias("of")).groupBy("group").agg(
            vector_to_array(Summarizer.sum(array_to_vector("of.sums"))).alias("sums"), F.sum("of.mark").alias("mark"))
        for r in gathered.collect():
            if marks.get(r["group"]) == r["mark"]:
                moving.discard(r["group"])
            else:
                marks[r["group"]] = r["mark"]
                lines[r["group"]] = _refit(lines[r["group"]], np.array(r["sums"]), d)
    found = materialize(attached(blocks, lines).select("group", F.inline(_extents("block", "size", "lines"))).groupBy("group", "line").agg(
        F.sum("n").alias("n"), (F.max("high") - F.min("low")).alias("length"),
        F.sqrt(F.sum("square") / F.sum("n")).alias("rms_distance")))
    blocks.unpersist()
    way = F.slice("lines", F.col("line") * (2 * d) + d + 1, F.lit(d))
    return named.join(attached(found, lines), "group").select(*keys, "n", way.alias("direction"), "length", "rms_distance")
