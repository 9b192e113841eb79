"""The smallest box around every group of points, turned freely.

Extents depend only on the outermost points. So each task picks, for every
group, the farthest point in some hundred directions, and Spark merges these
picks by direction; however many points a group has, a few hundred are left.
The box is searched on those. Its extents are then measured on all points,
the points that stick out are added, and the search is repeated for the
groups where that changed the volume.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shapescope.operators.attach import attach
from shapescope.operators.materialize import materialize

#: Directions tried per dimension, and frames from which each search starts.
DIRECTIONS, STARTS = 64, 32
#: A box is final once all points need at most this much more volume than the outermost ones.
SLACK = 1.005
MAX_ROUNDS = 12


def directions(d: int) -> np.ndarray:
    """Unit vectors spread over all directions, each with its opposite; the same in every task."""
    if d == 1:
        return np.array([[1.0], [-1.0]])
    drawn = np.vstack([np.eye(d), np.random.default_rng(d).standard_normal((DIRECTIONS * d, d))])
    drawn /= np.linalg.norm(drawn, axis=1, keepdims=True)
    return np.vstack([drawn, -drawn])


def turn_to_least(points: np.ndarray, frames: np.ndarray) -> np.ndarray:
    """Turn frames until no turn within a pair of axes makes a box smaller; return the best one.

    ``frames`` holds orthonormal rows; the worse ones are given up on the way. A turn within one plane leaves the
    other extents as they are, so the best one is found on a line of angles:
    every two degrees first, then ever closer around the best.
    """
    d = points.shape[1]
    frames, last = frames.copy(), np.inf
    for sweep in range(1, 61):
        at = np.arange(len(frames))
        for i in range(d):
            for j in range(i + 1, d):
                a, b = (points @ frames[:, k].T for k in (i, j))
                best, step = np.zeros(len(frames)), np.pi / 90
                for offsets in (np.arange(45), *[np.arange(-4, 5)] * 4):
                    angle = best + offsets[:, None] * step
                    cos, sin = np.cos(angle)[:, None], np.sin(angle)[:, None]
                    area = np.ptp(a * cos + b * sin, axis=1) * np.ptp(b * cos - a * sin, axis=1)
                    best = angle[area.argmin(axis=0), at]
                    step /= 4
                cos, sin = np.cos(best)[:, None], np.sin(best)[:, None]
                frames[:, i], frames[:, j] = (cos * frames[:, i] + sin * frames[:, j],
                                              cos * frames[:, j] - sin * frames[:, i])
        volume = np.prod(np.ptp(points @ frames.transpose(0, 2, 1), axis=1), axis=1)
        frames = frames[volume.argsort()[:max(3, STARTS >> sweep // 2)]]
        if volume.min() > last * (1 - 1e-4) and len(frames) == 3:
            break
        last = volume.min()
    return frames[0]


def least_frame(points: np.ndarray) -> np.ndarray:
    """The axes of a smallest box around a few hundred points: the best of many searches."""
    d = points.shape[1]
    if d == 1:
        return np.eye(1)
    drawn = np.random.default_rng(0).standard_normal((STARTS - 1, d, d))
    return turn_to_least(points, np.concatenate([np.eye(d)[None], np.linalg.qr(drawn)[0]]))


def _outermost(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every group's farthest point in each direction, of one task's rows."""
    held: dict[str, tuple] = {}
    for rows in batches:
        for group, part in rows.groupby("group", sort=False):
            x = np.vstack(part["point"].to_numpy())
            frame = part["frame"].iloc[0]
            if frame is None:
                ways = directions(x.shape[1])
            else:
                axes = np.asarray(frame, float).reshape(x.shape[1], -1)
                ways = np.vstack([axes, -axes])
            if group in held:
                x = np.vstack([held[group][0], x])
            reach = x @ ways.T
            far = reach.argmax(axis=0)
            held[group] = x[far], reach[far, np.arange(len(ways))]
    for group, (x, reach) in held.items():
        yield pd.DataFrame({"group": group, "way": np.arange(len(x)), "reach": reach, "point": list(x)})


def _farthest(points: DataFrame) -> DataFrame:
    """The farthest points over all tasks: one row per group and direction."""
    return points.select("group", "point", "frame").mapInPandas(
        _outermost, "group string, way int, reach double, point array<double>",
    ).groupBy("group", "way").agg(F.max("reach").alias("reach"), F.max_by("point", "reach").alias("point"))


@F.pandas_udf(T.StructType([T.StructField("frame", T.ArrayType(T.DoubleType())),
                            T.StructField("volume", T.DoubleType()),
                            T.StructField("plain", T.ArrayType(T.DoubleType()))]))
def _search(outer: pd.Series) -> pd.DataFrame:
    """The axes of a smallest box around each row's points, its volume, and the unturned sides."""
    found = []
    for points in map(np.vstack, outer):
        axes = least_frame(points)
        found.append((axes.ravel(), float(np.prod(np.ptp(points @ axes.T, axis=0))), np.ptp(points, axis=0)))
    return pd.DataFrame(found, columns=["frame", "volume", "plain"])


def _product(values: Column) -> Column:
    return F.aggregate(values, F.lit(1.0), lambda a, b: a * b)


def smallest_boxes(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The sides of a smallest box around every group, and its ``volume``.

    ``points`` holds the keys and ``point``, an array of at least one number, as
    long for all rows of a group. Returns the keys, ``sides`` (descending) and
    ``volume``, measured on all points. The volume is never above that of the
    box along the given axes.
    """
    spark = points.sparkSession
    group = F.to_json(F.struct(*keys), {"ignoreNullFields": "false"})
    points = materialize(points.select(*keys, group.alias("group"), "point"))
    named = points.select("group", *keys).distinct()
    none = F.lit(None).cast("array<double>")
    outer = materialize(_farthest(points.withColumn("frame", none)).groupBy("group").agg(
        F.collect_set("point").alias("outer")))
    done, n_tasks = None, spark.sparkContext.defaultParallelism
    for number in range(MAX_ROUNDS):
        frames = materialize(outer.repartition(n_tasks, "group").withColumn("box", _search("outer")).select(
            "group", "outer", "box.frame", "box.plain", F.col("box.volume").alias("inner")))
        reached = materialize(_farthest(attach(points, frames.select("group", "frame"), ["group"])).groupBy("group").agg(
            F.array_sort(F.collect_list(F.struct("way", "reach"))).alias("ends"), F.collect_set("point").alias("new")))
        half = (F.size("ends") / 2).cast("int")
        turned = F.zip_with(F.slice("ends.reach", F.lit(1), half), F.slice("ends.reach", half + 1, half),
                            lambda high, low: high + low)
        # The first directions include the given axes, so the unturned sides are exact from the start.
        sides = F.when(_product(turned) < _product(F.col("plain")), turned).otherwise(F.col("plain"))
        measured = materialize(frames.join(reached, "group").withColumn("sides", F.sort_array(sides, asc=False)).withColumn(
            "volume", _product(F.col("sides"))))
        final = F.lit(number == MAX_ROUNDS - 1) | (F.col("volume") <= F.col("inner") * SLACK)
        ready = measured.where(final).select("group", "sides", "volume")
        done = ready if done is None else done.unionByName(ready)
        outer = materialize(measured.where(~final).select("group", F.array_union("outer", "new").alias("outer")))
        if outer.isEmpty():
            break
        points = points.join(F.broadcast(outer.select("group")), "group", "left_semi")
    return named.join(done, "group").drop("group")
