"""Gaussian mixtures with full covariances, one per group, fitted together.

Expectation-maximisation: every pass shares each point out to the components
by likelihood and measures the components anew. Points are packed into blocks
once, so a pass hands the model to each block, not to each point, and returns
one row of sums per block. As in k-means, only model parameters travel through
the driver between passes.

The fit climbs to the nearest summit of the likelihood, so every group is
fitted from several starts in the same passes and keeps the likeliest result.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shapescope.operators.attach import attach
from shapescope.operators.local import small_frame
from shapescope.operators.materialize import materialize

#: Points per block, and starts per group beside the clusters themselves.
BLOCK, FURTHER_STARTS = 4096, 5
#: Added to every variance, so that flat shapes have a density.
SOFTENING = 0.01
MAX_PASSES, TOLERANCE = 200, 1e-4
#: A point is unsure of its component below this membership.
SURE = 0.9

NUMBERS = T.ArrayType(T.DoubleType())


def pack(weights: np.ndarray, means: np.ndarray, covariances: np.ndarray) -> np.ndarray:
    """A model as one array: each component's weight, mean and covariance in turn."""
    k = len(weights)
    return np.hstack([weights.reshape(k, 1), means, covariances.reshape(k, -1)]).ravel()


def unpack(model: np.ndarray, d: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = np.asarray(model).reshape(-1, 1 + d + d * d)
    return parts[:, 0], parts[:, 1:d + 1], parts[:, d + 1:].reshape(-1, d, d)


def memberships(x: np.ndarray, model: np.ndarray, d: int) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each component for every point, and every point's log-likelihood."""
    weights, means, covariances = unpack(model, d)
    spread, axes = np.linalg.eigh(covariances)
    spread = np.maximum(spread, SOFTENING)
    logs = np.empty((len(x), len(weights)))
    for j, weight in enumerate(weights):
        along = (x - means[j]) @ axes[j]
        logs[:, j] = -0.5 * ((along**2 / spread[j]).sum(axis=1) + np.log(2 * np.pi * spread[j]).sum())
        logs[:, j] += np.log(weight) if weight > 0 else -np.inf
    top = logs.max(axis=1, keepdims=True)
    shares = np.exp(logs - top)
    total = shares.sum(axis=1, keepdims=True)
    return shares / total, (top + np.log(total)).ravel()


def _measure(x: np.ndarray, model: np.ndarray, d: int) -> np.ndarray:
    """Each component's share of the points with first and second moments about its mean; the log-likelihood last."""
    shares, likelihood = memberships(x, model, d)
    first, second = [], []
    for mean, share in zip(unpack(model, d)[1], shares.T):
        off = x - mean
        first.append(share @ off)
        second.append((off * share[:, None]).T @ off)
    return np.append(pack(shares.sum(axis=0), np.array(first), np.array(second)), likelihood.sum())


def _improve(sums: np.ndarray, model: np.ndarray, d: int) -> np.ndarray:
    """The model that suits the measured shares best; a component without points stays where it was."""
    _, means, covariances = unpack(model, d)
    total, first, second = unpack(sums[:-1], d)
    held = np.maximum(total, 1e-12)[:, None]
    shift = first / held
    around = second / held[:, :, None] - shift[:, :, None] * shift[:, None, :] + SOFTENING * np.eye(d)
    kept = total > 1e-9
    return pack(total / total.sum(), np.where(kept[:, None], means + shift, means),
                np.where(kept[:, None, None], around, covariances))


def _tally(x: np.ndarray, model: np.ndarray, d: int) -> np.ndarray:
    """How many points are each component's own, and how many of these are unsure."""
    shares, _ = memberships(x, model, d)
    own, k = shares.argmax(axis=1), shares.shape[1]
    return np.concatenate([np.bincount(own, minlength=k), np.bincount(own[shares.max(axis=1) < SURE], minlength=k)])


def _over_blocks(blocks: DataFrame, models: DataFrame, numbers: int, work, d: int) -> DataFrame:
    """``work`` on every block with each model of its group, added up per model."""

    @F.pandas_udf(NUMBERS)
    def run(block: pd.Series, model: pd.Series) -> pd.Series:
        return pd.Series([work(x.reshape(-1, d), m, d).astype(float) for x, m in zip(block, model)])

    done = attach(blocks, models, ["group"], known_numbers=numbers).select("group", "start", run("block", "model").alias("sums"))
    return done.groupBy("group", "start").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))


def _blocks(points: DataFrame) -> DataFrame:
    """Points packed into arrays of about ``BLOCK`` points of one group."""
    sizes = materialize(points.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")))
    numbered = attach(points, sizes, ["group"]).withColumn("number", F.pmod(F.xxhash64("point_id"), "blocks"))
    packed = F.array_sort(F.collect_list(F.struct("point_id", "features")))
    return numbered.groupBy("group", "number").agg(F.flatten(packed["features"]).alias("block")).select("group", "block")


def _starts(group: str, clusters: np.ndarray, d: int) -> list[np.ndarray]:
    """The clusters as components, and round components at places drawn from the clusters."""
    weights, means, covariances = unpack(clusters, d)
    rng, k = np.random.default_rng(crc32(group.encode())), len(weights)
    starts = [clusters]
    for _ in range(FURTHER_STARTS if k > 1 else 0):
        of = rng.choice(k, k, p=weights) if rng.random() < 0.5 else np.arange(k)
        drawn = np.array([rng.multivariate_normal(means[j], covariances[j], method="eigh") for j in of])
        size = np.trace(covariances[of], axis1=1, axis2=2) / d
        starts.append(pack(np.full(k, 1 / k), drawn, size[:, None, None] * np.eye(d)))
    return starts


def fit_mixtures(points: DataFrame, clusters: DataFrame, keys: Sequence[str], d: int) -> DataFrame:
    """Fit one mixture per group, with as many components as the group has clusters.

    ``points`` holds the keys, a unique ``point_id`` and ``features``, an array
    of ``d`` finite numbers. ``clusters`` holds the keys and each cluster's
    ``n``, ``mean``, ``eigenvalues`` and ``components``, as a basis table does.
    Returns one row per component: the keys, ``component_id`` (from 0 by
    ascending mean), ``weight``, ``mean``, ``covariance``, ``n`` (points whose
    likeliest component it is) and ``unsure`` (those of them below ``SURE``).
    The likelihood is never below that of the clusters taken as components.
    """
    spark, group = points.sparkSession, F.to_json(F.struct(*keys), {"ignoreNullFields": "false"})
    blocks = materialize(_blocks(points.select(group.alias("group"), "point_id", "features")))
    begun: dict[str, list] = {}
    for r in clusters.select(group.alias("group"), "n", "mean", "eigenvalues", "components").sort("group", "mean").collect():
        axes = np.array(r["components"], float)
        covariance = (axes.T * np.maximum(r["eigenvalues"], 0)) @ axes * ((r["n"] - 1) / r["n"]) + SOFTENING * np.eye(d)
        begun.setdefault(r["group"], []).append((r["n"], r["mean"], covariance))
    models, sizes = {}, {}
    for name, found in begun.items():
        n, means, covariances = map(np.array, zip(*found))
        sizes[name] = n.sum()
        models |= {(name, i): m for i, m in enumerate(_starts(name, pack(n / n.sum(), means, covariances), d))}

    schema = T.StructType([T.StructField("group", T.StringType()), T.StructField("start", T.IntegerType()),
                           T.StructField("model", NUMBERS)])

    def table(of: dict) -> tuple[DataFrame, int]:
        return small_frame(spark, schema, [(*key, model) for key, model in of.items()]), sum(m.size + 9 for m in of.values())

    @F.pandas_udf(NUMBERS)
    def improve(sums: pd.Series, model: pd.Series) -> pd.Series:
        return pd.Series([_improve(s, m, d) for s, m in zip(sums, model)])

    best: dict[tuple, tuple[float, np.ndarray]] = {}
    for _ in range(MAX_PASSES):
        if not models:
            break
        current, numbers = table(models)
        sums = _over_blocks(blocks, current, numbers, _measure, d).join(F.broadcast(current), ["group", "start"])
        going = {}
        for r in sums.select("group", "start", F.element_at("sums", -1).alias("likelihood"),
                             improve("sums", "model").alias("next")).collect():
            key = r["group"], r["start"]
            likelihood, before = r["likelihood"] / sizes[r["group"]], best.get(key, (-np.inf,))[0]
            if likelihood > before:
                best[key] = likelihood, models[key]
            if likelihood > before + TOLERANCE:
                going[key] = np.array(r["next"])
        models = going

    chosen: dict[tuple, np.ndarray] = {}
    for name in begun:
        _, model = max((best[key] for key in best if key[0] == name), key=lambda found: found[0])
        parts = model.reshape(-1, 1 + d + d * d)
        chosen[name, 0] = parts[np.lexsort(parts[:, d:0:-1].T)].ravel()
    final, numbers = table(chosen)
    tallied = _over_blocks(blocks, final, numbers, _tally, d).join(F.broadcast(final), ["group", "start"])
    width, k = 1 + d + d * d, (F.size("sums") / 2).cast("int")
    rows = tallied.select("group", "model", "sums", k.alias("k"), F.explode(F.sequence(F.lit(0), k - 1)).alias("component_id"))
    part = F.slice("model", F.col("component_id") * width + 1, F.lit(width))
    named = clusters.select(*keys, group.alias("group")).distinct()
    return attach(rows.withColumn("part", part), named, ["group"]).select(
        *keys, "component_id", F.col("part")[0].alias("weight"), F.slice("part", 2, d).alias("mean"),
        F.array(*(F.slice("part", 2 + d + i * d, d) for i in range(d))).alias("covariance"),
        F.col("sums")[F.col("component_id")].cast("long").alias("n"),
        F.col("sums")[F.col("k") + F.col("component_id")].cast("long").alias("unsure"))
