"""Fits over the point tables: good starts, trimmed centres, wide groups with null keys."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shapescope.operators.kmeans import fit_grouped_kmeans
from shapescope.operators.pca import pca_fit
from shapescope.operators.quantiles import approx_percentiles
from shapescope.plans.context import context, remembered
from shapescope.plans.shapes import kmeans_fit
from shapescope.plans.strays import kmeans_fit_trimmed
from shapescope.plans.wide import embedding_dimension_by_label


def _blobs(spark, n_groups: int = 12, k: int = 6):
    """Well-separated tight groups of points; two of them are close to each other."""
    rng = np.random.default_rng(7)
    rows = []
    for g in range(n_groups):
        centers = rng.uniform(-100, 100, (k, 2))
        centers[1] = centers[0] + 8
        for i in range(k * 40):
            x = centers[i % k] + rng.normal(size=2) * 0.1
            rows.append((g, len(rows), [float(v) for v in x]))
    return spark.createDataFrame(rows, "g int, point_id long, features array<double>")


def test_fits_reach_the_best_cost_on_separated_points(spark):
    pts = _blobs(spark)
    groups = spark.range(12).select(F.col("id").cast("int").alias("g"), F.lit(6).alias("k"))
    fit = fit_grouped_kmeans(spark, pts, groups, ["g"], 2)
    # 240 points with variance 0.01 on both axes around six means.
    assert all(v[2].sum() < 240 * 0.02 * 1.4 for v in fit.clusters.values())


def test_empty_input_is_named(spark):
    pts = _blobs(spark, 1).limit(0)
    groups = spark.range(1).select(F.col("id").cast("int").alias("g"), F.lit(6).alias("k"))
    with pytest.raises(ValueError, match="at least one valid point"):
        fit_grouped_kmeans(spark, pts, groups, ["g"], 2)


def test_trimmed_centres(spark, sf0001):
    before = kmeans_fit(spark, sf0001).groupBy("dataset_id").agg(F.sum("cost").alias("c"), F.sum("n").alias("n"))
    after = kmeans_fit_trimmed(spark, sf0001)
    total = after.groupBy("dataset_id").agg(
        F.sum("cost").alias("cost"), F.sum(F.col("n") + F.col("strays")).alias("all"))
    for r in before.join(total, "dataset_id", "full").collect():
        assert r["all"] == r["n"] and r["cost"] <= r["c"] * (1 + 1e-9) + 1e-9


def test_labels_of_embeddings_keep_the_null_group(spark, odd):
    got = {r["label"]: r for r in embedding_dimension_by_label(spark, odd).collect()}
    emb = spark.read.parquet(f"{odd}/embeddings.parquet").toPandas()
    emb = emb[[v is not None and len(v) == 64 and np.isfinite(np.array(v, float)).all() for v in emb["embedding"]]]
    assert emb["label"].isna().any() and None in got
    for label, part in emb.groupby("label", dropna=False):
        r = got[None if label != label else label]
        x = np.array(part["embedding"].tolist(), float)
        assert r["n"] == len(x)
        if len(x) > 1:
            vals = np.linalg.eigvalsh(np.cov(x.T))
            assert r["top_ratio"] == pytest.approx(vals[-1] / vals.sum(), rel=1e-6)


def test_wide_axis_spread(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(50, 14))
    pts = spark.createDataFrame([(None, r.tolist()) for r in x] + [(2**60 + 1, x[0].tolist())],
                                "g long, features array<double>")
    got = {r["g"]: r for r in pca_fit(pts, ["g"], "features", 14).collect()}
    assert got[None]["axis_stddev"] == pytest.approx(x.std(axis=0, ddof=1))
    assert got[2**60 + 1]["axis_stddev"] == [None] * 14


@pytest.mark.parametrize("n", [3, 900, 5000])
def test_approximate_percentiles_by_one_method_at_every_size(spark, n):
    values = np.random.default_rng(n).lognormal(sigma=4, size=n)
    df = spark.createDataFrame([(1, float(v)) for v in values], "g int, v double")
    got = approx_percentiles(df, ["g"], ["v"], [0.5]).first()["value"]
    low, high = (np.searchsorted(np.sort(values), got, side) for side in ("left", "right"))
    assert low <= 0.5 * (n - 1) + max(1, 0.001 * n) and high >= 0.5 * (n - 1) - max(1, 0.001 * n)


def test_a_new_file_in_a_subfolder_is_seen(spark, scratch):
    built = []

    def ask():
        return remembered(spark, "t", [scratch], 1, lambda: built.append(1) or len(built))

    spark.range(3).write.parquet(f"{scratch}/part=1")
    assert ask() == ask() == 1
    spark.range(4).write.mode("append").parquet(f"{scratch}/part=1")
    assert ask() == 2


def test_one_fit_serves_a_session(spark, sf0001):
    assert context(spark, sf0001) is context(spark, sf0001)
