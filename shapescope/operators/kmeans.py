"""Grouped k-means: one Euclidean k-means model per group, fitted together.

Every dataset (or any other group key) gets its own model, but all groups
share each pass over the points. Points are packed into blocks once; a pass
attaches its own group's centres to every block, finds the nearest centres
there and returns sums per cluster. Only model parameters -- at most ``k``
centres per group -- travel to the driver between passes, the same way
MLlib's k-means moves its centres; points never do. The number of passes
does not grow with the number of groups.

A group can be fitted in several variants, such as one per cluster count to
try. They share the blocks, so the points are not repeated for them.

Initialisation is k-means|| (parallel k-means++, Bahmani et al., 2012)
with ``init_steps`` rounds of oversampling at ``8k`` per round, then a
weighted k-means++ over the few candidates of each group, on the executors. Random draws are
hashes of ``(point id, seed, round)``, so a fit does not depend on how the
data is partitioned.

Cluster ids are canonical: after the fit, each group's non-empty clusters
are numbered from 0 in ascending lexicographic order of their centres, and
a point equally near two centres goes to the lower id.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shapescope.functions.columns import nearest_center, uniform
from shapescope.operators.attach import attach
from shapescope.operators.blocks import matrix, pack, record
from shapescope.operators.local import small_frame
from shapescope.operators.materialize import compile_in_pieces

#: Candidates per cluster and round: enough to find a small cluster beside a far larger spread.
OVERSAMPLING = 8.0
LOCAL_STARTS = 40
LOCAL_PLUS_PLUS_ITERATIONS = 30
#: Points per task, about, where there are enough for all cores: a pass over fewer mostly starts tasks.
TASK_POINTS = 250_000


@dataclass
class KMeansFit:
    """A fitted grouped model: centres per group, in canonical order."""

    keys: list[str]
    d: int
    key_fields: list[T.StructField]
    # key tuple -> (centres array [m, d], counts [m], costs [m])
    clusters: dict[tuple, tuple[np.ndarray, np.ndarray, np.ndarray]]
    converged: dict[tuple, bool] = field(default_factory=dict)
    iterations: dict[tuple, int] = field(default_factory=dict)
    # The packed points of the fit, where they were kept for further passes.
    packed: _Packed | None = field(default=None, repr=False)

    @property
    def k_max(self) -> int:
        return max((len(c[0]) for c in self.clusters.values()), default=1)

    @property
    def n_numbers(self) -> int:
        """How many numbers the centres of all groups hold, keys included."""
        return _numbers({key: found[0] for key, found in self.clusters.items()})

    def centers_table(self, spark: SparkSession) -> DataFrame:
        """One row per non-empty cluster: keys, cluster_id, center, n, cost."""
        rows = []
        for key, (cents, counts, costs) in sorted(self.clusters.items(), key=_key_order):
            for j in range(len(cents)):
                rows.append((*key, j, [float(v) for v in cents[j]], int(counts[j]), float(costs[j])))
        schema = T.StructType(
            [
                *self.key_fields,
                T.StructField("cluster_id", T.IntegerType()),
                T.StructField("center", T.ArrayType(T.DoubleType())),
                T.StructField("n", T.LongType()),
                T.StructField("cost", T.DoubleType()),
            ]
        )
        return small_frame(spark, schema, rows)

    def group_centers(self, spark: SparkSession) -> DataFrame:
        """One row per group: keys and the array of its centres."""
        return _centers_frame(
            spark, self.key_fields, {k: v[0] for k, v in self.clusters.items()}
        )

    def assign(
        self, spark: SparkSession, points: DataFrame, features: str = "features"
    ) -> DataFrame:
        """The points with ``cluster_id`` and ``distance`` to that centre."""
        return assign_nearest(
            points, self.group_centers(spark), self.keys, features, self.d, self.k_max,
            known_numbers=self.n_numbers,
        )

    def parts(self, spark: SparkSession) -> DataFrame:
        """The packed points split by cluster: keys, ``cluster_id``, ``size`` and ``block``."""
        _, table = self.packed.tabled({key: found[0] for key, found in self.clusters.items()})
        names = small_frame(spark, T.StructType([*self.key_fields, T.StructField("group", T.IntegerType())]),
                            [(*key, self.packed.number[key]) for key in self.clusters])
        split = attach(self.packed.blocks.select("group", "size", "block"), table, ["group"], known_numbers=self.n_numbers)
        split = split.select("group", F.inline(_by_cluster("block", "size", "centers")))
        return attach(split, names, ["group"], known_numbers=self.n_numbers).drop("group")


def _numbers(cents: dict[tuple, np.ndarray]) -> int:
    return sum(len(key) + c.size for key, c in cents.items())


def _key_order(item):
    return tuple((v is None, v) for v in item[0])


def _centers_frame(
    spark: SparkSession, key_fields: list[T.StructField], cents: dict[tuple, np.ndarray]
) -> DataFrame:
    schema = T.StructType(
        [*key_fields, T.StructField("centers", T.ArrayType(T.ArrayType(T.DoubleType())))]
    )
    rows = [(*key, [[float(v) for v in c] for c in arr]) for key, arr in cents.items()]
    return small_frame(spark, schema, rows)


def assign_nearest(
    points: DataFrame,
    group_centers: DataFrame,
    keys: Sequence[str],
    features: str,
    d: int | None,
    k_max: int | None,
    known_numbers: int | None = None,
) -> DataFrame:
    """Attach each point's nearest centre of its group (ties to the lower index)."""
    compile_in_pieces(points.sparkSession)
    joined = attach(points, group_centers, keys, known_numbers=known_numbers)
    near = joined.withColumn("_near", nearest_center(features, "centers", d, k_max))
    out = near.withColumn("cluster_id", F.col("_near.place")).withColumn("distance", F.sqrt("_near.square"))
    return out.drop("_near", "centers")


def _key_of(row, keys: Sequence[str]) -> tuple:
    return tuple(row[k] for k in keys)


def _seed_for(seed: int, key: tuple) -> int:
    return (seed * 1_000_003 + zlib.crc32(repr(key).encode())) % (2**32)


def _plus_plus(
    cands: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Weighted k-means++ seeding and Lloyd refinement over a few candidates."""
    m = len(cands)
    w = np.maximum(weights.astype(float), 0.0)
    if w.sum() <= 0:
        w = np.ones(m)
    centers = np.empty((k, cands.shape[1]))
    first = rng.choice(m, p=w / w.sum())
    centers[0] = cands[first]
    cost = ((cands - centers[0]) ** 2).sum(axis=1)
    for i in range(1, k):
        tot = float((cost * w).sum())
        if tot <= 0:
            pick = rng.integers(m)
        else:
            r = rng.random() * tot
            pick = int(np.searchsorted(np.cumsum(cost * w), r, side="left"))
            pick = min(pick, m - 1)
        centers[i] = cands[pick]
        cost = np.minimum(cost, ((cands - centers[i]) ** 2).sum(axis=1))
    assign = None
    for _ in range(LOCAL_PLUS_PLUS_ITERATIONS):
        dist = ((cands[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        new_assign = dist.argmin(axis=1)
        if assign is not None and np.array_equal(new_assign, assign):
            break
        assign = new_assign
        for j in range(k):
            mask = assign == j
            if w[mask].sum() > 0:
                centers[j] = (cands[mask] * w[mask, None]).sum(axis=0) / w[mask].sum()
            else:
                centers[j] = cands[rng.integers(m)]
    return centers


def _best_start(
    cands: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """The cheapest of several k-means++ runs over the candidates.

    One run often leaves two well-separated clusters under one centre. The
    candidates are few, so further runs cost no pass over the points.
    """
    best, least = None, np.inf
    for _ in range(LOCAL_STARTS):
        found = _plus_plus(cands, weights, k, rng)
        near = ((cands[:, None, :] - found[None, :, :]) ** 2).sum(axis=2).min(axis=1)
        cost = float((near * np.maximum(weights, 0)).sum())
        if best is None or cost < least:
            best, least = found, cost
    return best


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _search_start(cands: pd.Series, weights: pd.Series, k: pd.Series, seed: pd.Series) -> pd.Series:
    """The best start of each row's group, its centres one after another."""
    found = []
    for values, weight, number, drawn in zip(cands, weights, k, seed):
        start = _best_start(values.reshape(len(weight), -1), weight, number, np.random.default_rng(drawn))
        found.append(start.ravel())
    return pd.Series(found)


def _starts(spark: SparkSession, cands: dict, weights: dict, k_of: dict, seed: int) -> dict[tuple, np.ndarray]:
    """The first centres of every group, searched on the executors, one row per group."""
    centers = {key: cand.copy() for key, cand in cands.items() if len(cand) <= k_of[key]}
    keys = [key for key in cands if key not in centers]
    if keys:
        schema = T.StructType([
            T.StructField("place", T.IntegerType()), T.StructField("cands", T.ArrayType(T.DoubleType())),
            T.StructField("weights", T.ArrayType(T.DoubleType())), T.StructField("k", T.IntegerType()),
            T.StructField("seed", T.LongType())])
        table = small_frame(spark, schema, [
            (i, cands[key].ravel(), weights[key], k_of[key], _seed_for(seed, key)) for i, key in enumerate(keys)])
        spread = table.repartition(min(len(keys), spark.sparkContext.defaultParallelism))
        for r in spread.select("place", _search_start("cands", "weights", "k", "seed").alias("found")).collect():
            centers[keys[r["place"]]] = np.array(r["found"]).reshape(k_of[keys[r["place"]]], -1)
    return centers


def _distinct_rows(arr: np.ndarray) -> np.ndarray:
    if len(arr) == 0:
        return arr
    _, idx = np.unique(arr, axis=0, return_index=True)
    return arr[np.sort(idx)]


@dataclass
class _Packed:
    """Points in blocks, numbered by group; a group's variants share its blocks.

    ``keys`` names the keys of a variant, ``own`` the places among them of those that the points have.
    """

    blocks: DataFrame
    number: dict[tuple, int]
    own: list[int]

    def tabled(self, cents: dict[tuple, np.ndarray], scale: dict[tuple, float] | None = None):
        """The variants of every numbered group, and a table with their centres, one row per group."""
        of: dict[int, list[tuple]] = {}
        for key in cents:
            of.setdefault(self.number[tuple(key[i] for i in self.own)], []).append(key)
        rows = [(group, np.concatenate([cents[key].ravel() for key in keys]), [len(cents[key]) for key in keys],
                 [scale[key] if scale else 0.0 for key in keys]) for group, keys in of.items()]
        return of, small_frame(self.blocks.sparkSession, MODEL_TYPE, rows)


NUMBERS = T.ArrayType(T.DoubleType())
MODEL_TYPE = T.StructType([
    T.StructField("group", T.IntegerType()), T.StructField("centers", NUMBERS),
    T.StructField("sizes", T.ArrayType(T.IntegerType())), T.StructField("scale", NUMBERS)])


def _packed(points: DataFrame, names: Sequence[tuple], keys: Sequence[str], features: str, draws=()) -> _Packed:
    """The points of the groups named, packed and kept until ``blocks`` is unpersisted."""
    own = [i for i, key in enumerate(keys) if key in points.columns]
    number: dict[tuple, int] = {}
    for name in names:
        number.setdefault(tuple(name[i] for i in own), len(number))
    schema = T.StructType([*(points.schema[keys[i]] for i in own), T.StructField("_group", T.IntegerType())])
    table = small_frame(points.sparkSession, schema, [(*name, i) for name, i in number.items()])
    tasks = max(points.sparkSession.sparkContext.defaultParallelism, -(-points.count() // TASK_POINTS))
    numbered = attach(points.coalesce(tasks), table, [keys[i] for i in own], known_numbers=len(number) * (len(own) + 1))
    return _Packed(pack(numbered, "_group", features, draws).persist(StorageLevel.MEMORY_AND_DISK), number, own)


def _nearest(x: np.ndarray, centers: np.ndarray, known: dict[bytes, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre, ties to the lower one, and its squared distance; ``x`` has one column per point.

    ``known`` keeps the squared distances to every centre for other variants that have it too.
    """
    of, best = np.zeros(x.shape[1], np.int64), np.full(x.shape[1], np.inf)
    for j, center in enumerate(centers):
        square = known.get(center.tobytes()) if known is not None else None
        if square is None:
            off = x - center[:, None]
            off *= off
            square = off.sum(axis=0)
            if known is not None:
                known[center.tobytes()] = square
        closer = square < best
        of[closer] = j
        np.minimum(best, square, out=best)
    return of, best


def _variants(centers: np.ndarray, sizes: np.ndarray, d: int) -> list[np.ndarray]:
    return np.split(np.asarray(centers).reshape(-1, d), np.cumsum(sizes)[:-1])


def _shared(variants: list) -> dict | None:
    """Where variants keep the distances that they have in common, if there are several."""
    return {} if len(variants) > 1 else None


def _measure(x: np.ndarray, centers: np.ndarray, known: dict | None) -> np.ndarray:
    """Per centre: its number of points, their squared distances and their summed offsets."""
    of, square = _nearest(x, centers, known)
    off = x - centers.T[:, of]
    return np.stack([np.bincount(of, minlength=len(centers)),
                     *(np.bincount(of, w, len(centers)) for w in (square, *off))], axis=1)


@F.pandas_udf(NUMBERS)
def _measure_blocks(block: pd.Series, size: pd.Series, centers: pd.Series, sizes: pd.Series) -> pd.Series:
    found = []
    for packed, n, cents, counts in zip(block, size, centers, sizes):
        x = matrix(packed, n)
        variants = _variants(cents, counts, len(x))
        known = _shared(variants)
        found.append(np.concatenate([_measure(x, c, known).ravel() for c in variants]))
    return pd.Series(found)


@F.pandas_udf(T.ArrayType(record(cluster_id=T.IntegerType(), size=T.IntegerType(), block=T.BinaryType())))
def _by_cluster(block: pd.Series, size: pd.Series, centers: pd.Series) -> pd.Series:
    """Every block's points as one matrix for each cluster they belong to."""
    found = []
    for packed, n, cents in zip(block, size, centers):
        x = matrix(packed, n)
        of, _ = _nearest(x, np.asarray(cents).reshape(-1, len(x)))
        found.append([{"cluster_id": int(j), "size": int((of == j).sum()), "block": x[:, of == j].tobytes()} for j in np.unique(of)])
    return pd.Series(found)


@F.pandas_udf(T.StructType([T.StructField("draw", T.DoubleType()), T.StructField("point", NUMBERS)]))
def _least_drawn(block: pd.Series, size: pd.Series, draws: pd.Series) -> pd.DataFrame:
    """The point with the smallest first draw of every block."""
    found = []
    for packed, n, drawn in zip(block, size, draws):
        u = matrix(drawn, n)[0]
        found.append((u.min(), matrix(packed, n)[:, u.argmin()]))
    return pd.DataFrame(found, columns=["draw", "point"])


def _sample_blocks(step: int):
    """Points drawn with a probability of ``scale`` times their squared distance: the variant's place, then the coordinates."""

    @F.pandas_udf(NUMBERS)
    def sample(block: pd.Series, size: pd.Series, draws: pd.Series, centers: pd.Series, sizes: pd.Series,
               scale: pd.Series) -> pd.Series:
        found = []
        for packed, n, drawn, cents, counts, factors in zip(block, size, draws, centers, sizes, scale):
            x, u, taken = matrix(packed, n), matrix(drawn, n)[step], []
            variants = _variants(cents, counts, len(x))
            known = _shared(variants)
            for i, (own, factor) in enumerate(zip(variants, factors)):
                if factor > 0:
                    rows = x[:, u < factor * _nearest(x, own, known)[1]].T
                    taken.append(np.hstack([np.full((len(rows), 1), float(i)), rows]).ravel())
            found.append(np.concatenate(taken) if taken else np.empty(0))
        return pd.Series(found)

    return sample


def _sums(packed: _Packed, cents: dict[tuple, np.ndarray]) -> dict[tuple, np.ndarray]:
    """Per variant one row for each centre: count, summed squared distance and summed offset of its nearest points."""
    of, table = packed.tabled(cents)
    done = attach(packed.blocks.select("group", "size", "block"), table, ["group"], known_numbers=_numbers(cents)).select(
        "group", _measure_blocks("block", "size", "centers", "sizes").alias("sums"))
    found = {key: np.zeros((len(c), 2 + c.shape[1])) for key, c in cents.items()}
    for r in done.groupBy("group").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).collect():
        sums, start = np.array(r["sums"]), 0
        for key in of[r["group"]]:
            found[key] = sums[start:start + found[key].size].reshape(found[key].shape)
            found[key][:, 0] = np.rint(found[key][:, 0])
            start += found[key].size
    return found


def fit_grouped_kmeans(
    spark: SparkSession,
    points: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    d: int,
    features: str = "features",
    pid: str = "point_id",
    seed: int = 101,
    max_iter: int = 20,
    tol: float = 1e-4,
    init_steps: int = 2,
    keep: bool = False,
    like: KMeansFit | None = None,
) -> KMeansFit:
    """Fit one k-means model per group.

    ``points`` holds the group keys, a 64-bit id ``pid`` and ``features``, an
    array of ``d`` doubles (``d`` 0 or ``None`` when widths differ by group).
    ``groups`` holds the keys and ``k`` for each group; points of groups
    absent from it are ignored. Keys that only ``groups`` has tell variants
    apart, each fitted on all points of its group. Groups with fewer distinct
    points than ``k`` get fewer centres. With ``keep`` the packed points stay
    cached for :meth:`KMeansFit.parts`. ``like`` is a fit of the same points,
    groups and seed that kept them; they are then not packed again.
    """
    keys = list(keys)
    key_fields = [(points if k in points.columns else groups).schema[k] for k in keys]
    k_of = {_key_of(r, keys): int(r["k"]) for r in groups.select(*keys, "k").collect()}
    if like:
        packed = _Packed(like.packed.blocks, like.packed.number, [i for i, key in enumerate(keys) if key in points.columns])
    else:
        packed = _packed(points, list(k_of), keys, features, [uniform(seed, step, pid) for step in range(init_steps + 1)])
    fit = None
    try:
        centers = _first_centers(spark, packed, k_of, seed, init_steps)
        fit = _settle(packed, keys, key_fields, d or None, centers, max_iter, tol)
        if keep:
            fit.packed = packed
        return fit
    finally:
        if fit is None or not keep:
            packed.blocks.unpersist()


def _first_centers(spark: SparkSession, packed: _Packed, k_of: dict[tuple, int], seed: int, init_steps: int):
    # First candidate: the point with the smallest hash draw in each group.
    drawn = packed.blocks.select("group", _least_drawn("block", "size", "draws").alias("least")).groupBy("group").agg(
        F.min_by("least.point", "least.draw").alias("point"))
    first = {r["group"]: np.array([r["point"]]) for r in drawn.collect()}
    numbers = {key: packed.number[tuple(key[i] for i in packed.own)] for key in k_of}
    cands = {key: first[number] for key, number in numbers.items() if number in first}
    if not cands:
        raise ValueError("k-means needs at least one valid point in the groups to fit")

    # Oversampling rounds: keep a point with probability 8k * cost / total cost.
    for step in range(1, init_steps + 1):
        total = {key: sums[:, 1].sum() for key, sums in _sums(packed, cands).items()}
        of, table = packed.tabled(
            cands, {key: OVERSAMPLING * k_of[key] / phi if phi > 0 else 0.0 for key, phi in total.items()})
        sampled = attach(packed.blocks, table, ["group"], known_numbers=_numbers(cands)).select(
            "group", _sample_blocks(step)("block", "size", "draws", "centers", "sizes", "scale").alias("found"))
        more: dict[tuple, list] = {}
        for r in sampled.where(F.size("found") > 0).collect():
            variants = of[r["group"]]
            for row in np.array(r["found"]).reshape(-1, 1 + cands[variants[0]].shape[1]):
                more.setdefault(variants[int(row[0])], []).append(row[1:])
        cands = {key: _distinct_rows(np.vstack([c, *more.get(key, [])])) for key, c in cands.items()}

    # Weight candidates by the points nearest to them, then k-means++ locally.
    weights = {key: sums[:, 0] for key, sums in _sums(packed, cands).items()}
    return _starts(spark, cands, weights, k_of, seed)


def refine(points: DataFrame, keys: Sequence[str], key_fields: list[T.StructField], d: int | None,
           centers: dict[tuple, np.ndarray], features: str = "features", max_iter: int = 20, tol: float = 1e-4) -> KMeansFit:
    """Lloyd iterations from given centres per group, and the finished fit."""
    packed = _packed(points, list(centers), keys, features)
    try:
        return _settle(packed, list(keys), key_fields, d, centers, max_iter, tol)
    finally:
        packed.blocks.unpersist()


def _settle(packed: _Packed, keys, key_fields, d, centers, max_iter, tol) -> KMeansFit:
    centers = dict(centers)
    # A group stops moving once all its centres move <= tol.
    converged = {key: False for key in centers}
    iterations = {key: 0 for key in centers}
    for _ in range(max_iter):
        active = {key: c for key, c in centers.items() if not converged[key]}
        if not active:
            break
        for key, sums in _sums(packed, active).items():
            shift = sums[:, 2:] / np.maximum(sums[:, :1], 1)
            converged[key] = bool(np.all((shift**2).sum(axis=1) <= tol * tol))
            iterations[key] += 1
            centers[key] = active[key] + shift

    # Canonical order, final assignment, counts and costs; drop empty clusters.
    ordered = {key: c[np.lexsort(c.T[::-1])] for key, c in centers.items()}
    clusters = {}
    for key, sums in _sums(packed, ordered).items():
        keep = sums[:, 0] > 0
        if keep.any():
            clusters[key] = (ordered[key][keep], sums[keep, 0].astype(np.int64), sums[keep, 1])
    return KMeansFit(keys, d, key_fields, clusters, converged, iterations)


def _silhouettes(x: np.ndarray, centers: np.ndarray, sums: np.ndarray) -> float:
    """The summed silhouette of a block's points, given every cluster's sums about its centre."""
    of, _ = _nearest(x, centers)
    own, others = np.zeros(x.shape[1]), np.full(x.shape[1], np.inf)
    for j, (center, (n, square, *shift)) in enumerate(zip(centers, sums)):
        off, mine = x - center[:, None], of == j
        total = n * (off * off).sum(axis=0) - 2 * (np.array(shift) @ off) + square
        own[mine] = total[mine] / max(n - 1, 1)
        others[~mine] = np.minimum(others[~mine], total[~mine] / n)
    own, others = np.maximum(own, 0), np.maximum(others, 0)
    larger = np.maximum(own, others)
    scores = np.divide(others - own, larger, out=np.zeros_like(own), where=larger > 0)
    return float(scores[sums[of, 0] > 1].sum())


def silhouette(
    spark: SparkSession, points: DataFrame, fit: KMeansFit, features: str = "features"
) -> DataFrame:
    """Mean squared-Euclidean silhouette per group.

    a is a point's mean squared distance to the other points of its cluster
    and b the smallest mean squared distance to another cluster's points;
    a point alone in its cluster scores 0. Means come from per-cluster
    statistics taken relative to each centre (count, summed offset and
    summed squared offset), so the work is linear in points times clusters
    and stays accurate far from the origin. Groups with fewer than two
    clusters get NULL. The packed points are used where the fit kept them.
    """
    schema = T.StructType([*fit.key_fields, T.StructField("silhouette", T.DoubleType())])
    cents = {key: found[0] for key, found in fit.clusters.items()}
    packed = fit.packed or _packed(points, list(cents), fit.keys, features)

    @F.pandas_udf(NUMBERS)
    def score(block: pd.Series, size: pd.Series, centers: pd.Series, sizes: pd.Series, sums: pd.Series) -> pd.Series:
        found = []
        for held, n, own, counts, stats in zip(block, size, centers, sizes, sums):
            x = matrix(held, n)
            found.append([_silhouettes(x, c, s) for c, s in zip(
                _variants(own, counts, len(x)), _variants(stats, counts, 2 + len(x)))])
        return pd.Series(found)

    try:
        sums = _sums(packed, cents)
        of, table = packed.tabled(cents)
        stats = small_frame(spark, T.StructType([T.StructField("group", T.IntegerType()), T.StructField("sums", NUMBERS)]), [
            (group, np.concatenate([sums[key].ravel() for key in keys])) for group, keys in of.items()])
        done = attach(packed.blocks.select("group", "size", "block"), table.join(stats, "group"), ["group"],
                      known_numbers=3 * fit.n_numbers).select(
            "group", score("block", "size", "centers", "sizes", "sums").alias("scores"))
        rows = [
            (*key, float(total / sums[key][:, 0].sum()) if len(cents[key]) > 1 else None)
            for r in done.groupBy("group").agg(vector_to_array(Summarizer.sum(array_to_vector("scores"))).alias("scores")).collect()
            for key, total in zip(of[r["group"]], r["scores"])]
    finally:
        if not fit.packed:
            packed.blocks.unpersist()
    return small_frame(spark, schema, rows)
