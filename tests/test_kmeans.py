"""Grouped k-means: the fit's laws on the point table, and small known cases."""

from __future__ import annotations

import numpy as np
import pytest

from shapescope.functions.columns import AXES
from shapescope.operators import kmeans
from shapescope.operators.kmeans import fit_grouped_kmeans, silhouette
from shapescope.plans import shapes
from shapescope.plans.context import space_points_context


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    ctx = space_points_context(spark, sf001)
    pts = ctx.assigned().select("point_id", "dataset_id", "cluster_id", *AXES).toPandas()
    cen = ctx.centers().toPandas()
    return ctx, pts, cen


def test_counts_sum_to_valid_points(fitted, spark, sf001):
    ctx, pts, cen = fitted
    valid = ctx.valid().groupBy("dataset_id").count().toPandas().set_index("dataset_id")["count"]
    per = cen.groupby("dataset_id")["n"].sum()
    assert (per.sort_index() == valid.sort_index()).all()
    sizes = shapes.cluster_sizes(spark, sf001).toPandas()
    assert sizes["n"].sum() == len(pts) and (sizes["n"] >= 1).all()


def test_every_point_is_nearest_its_own_centre(fitted):
    ctx, pts, cen = fitted
    for ds, grp in pts.groupby("dataset_id"):
        c = cen[cen.dataset_id == ds].sort_values("cluster_id")
        centres = np.vstack(c["center"].to_numpy())
        x = grp[list(AXES)].to_numpy()
        d2 = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        assert (d2.argmin(axis=1) == grp["cluster_id"].to_numpy()).all()


def test_converged_centres_are_means_and_ids_are_canonical(fitted):
    ctx, pts, cen = fitted
    for ds, c in cen.groupby("dataset_id"):
        c = c.sort_values("cluster_id")
        rows = [tuple(v) for v in c["center"]]
        assert rows == sorted(rows)
        if not ctx.fit.converged[(ds,)]:
            continue
        for _, row in c.iterrows():
            mine = pts[(pts.dataset_id == ds) & (pts.cluster_id == row.cluster_id)]
            assert np.allclose(mine[list(AXES)].mean().to_numpy(), row.center, atol=1e-4)
            cost = ((mine[list(AXES)].to_numpy() - np.array(row.center)) ** 2).sum()
            assert cost == pytest.approx(row.cost, rel=1e-9, abs=1e-9)


def _points(spark, rows):
    data = [(g, i, [float(v) for v in p]) for i, (g, p) in enumerate(rows)]
    return spark.createDataFrame(data, "g int, point_id long, features array<double>")


def test_fewer_distinct_points_than_k(spark):
    pts = _points(spark, [(0, [0, 0])] * 5 + [(0, [3, 4])] * 5)
    groups = spark.createDataFrame([(0, 4)], "g int, k int")
    fit = fit_grouped_kmeans(spark, pts, groups, ["g"], 2)
    cents, counts, _ = fit.clusters[(0,)]
    assert len(cents) == 2 and sorted(counts.tolist()) == [5, 5]


def test_separated_blobs_recovered_whatever_the_partitioning(spark):
    rng = np.random.default_rng(1)
    rows = [(g, list(rng.normal(size=2) + [10 * c, -7 * c])) for g in (0, 1) for c in range(3)
            for _ in range(60)]
    groups = spark.createDataFrame([(0, 3), (1, 3)], "g int, k int")
    fits = [fit_grouped_kmeans(spark, _points(spark, rows).repartition(n), groups, ["g"], 2)
            for n in (1, 5)]
    for key in ((0,), (1,)):
        a, b = fits[0].clusters[key][0], fits[1].clusters[key][0]
        assert np.allclose(a, b, atol=1e-9)
        assert sorted(fits[0].clusters[key][1].tolist()) == [60, 60, 60]
    sil = silhouette(spark, _points(spark, rows), fits[0]).collect()
    assert all(0.8 < r["silhouette"] <= 1.0 for r in sil)


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(9)
    pts = np.vstack([rng.normal(size=(40, 3)) + off for off in ([0, 0, 0], [4, 0, 0], [0, 5, 1])])
    pts = pts + 1e5
    rows = [(0, list(p)) for p in pts]
    groups = spark.createDataFrame([(0, 3)], "g int, k int")
    df = _points(spark, rows)
    fit = fit_grouped_kmeans(spark, df, groups, ["g"], 3)
    got = silhouette(spark, df, fit).collect()[0]["silhouette"]
    assigned = fit.assign(spark, df).orderBy("point_id").toPandas()["cluster_id"].to_numpy()
    d2 = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(axis=2)
    scores = []
    for i in range(len(pts)):
        own = assigned == assigned[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d2[i, own].sum() / (own.sum() - 1)
        b = min(d2[i, assigned == c].mean() for c in set(assigned) if c != assigned[i])
        scores.append((b - a) / max(a, b))
    assert got == pytest.approx(float(np.mean(scores)), rel=1e-6)


def test_starts_searched_on_executors_equal_a_local_search(spark):
    rng = np.random.default_rng(9)
    cands = {(g,): rng.normal(size=(m, 2)) for g, m in ((1, 30), (None, 12), (3, 2))}
    weights = {key: rng.integers(1, 9, len(c)).astype(float) for key, c in cands.items()}
    found = kmeans._starts(spark, cands, weights, dict.fromkeys(cands, 3), 101)
    assert set(found) == set(cands) and (found[(3,)] == cands[(3,)]).all()
    for key in ((1,), (None,)):
        drawn = np.random.default_rng(kmeans._seed_for(101, key))
        assert (found[key] == kmeans._best_start(cands[key], weights[key], 3, drawn)).all()


def test_variants_of_a_group_share_its_points_and_equal_fits_of_their_own(spark):
    rng = np.random.default_rng(4)
    points = _points(spark, [(g, list(rng.normal(size=2) + [9 * c, g])) for g in (0, 1) for c in range(4) for _ in range(50)])
    both = fit_grouped_kmeans(spark, points, spark.createDataFrame(
        [(g, k, k) for g in (0, 1) for k in (2, 4)], "g int, tried int, k int"), ["g", "tried"], 2)
    assert set(both.clusters) == {(g, k) for g in (0, 1) for k in (2, 4)}
    scores = {(r["g"], r["tried"]): r["silhouette"] for r in silhouette(spark, points, both).collect()}
    for g in (0, 1):
        alone = fit_grouped_kmeans(spark, points, spark.createDataFrame([(g, 4)], "g int, k int"), ["g"], 2)
        assert both.clusters[g, 4][1].tolist() == alone.clusters[(g,)][1].tolist() == [50] * 4
        assert np.allclose(both.clusters[g, 4][0], alone.clusters[(g,)][0])
        assert scores[g, 4] > scores[g, 2]


def test_small_inputs_are_not_spread_over_many_tasks(spark):
    """A pass over few points has no more tasks than there are cores, whatever the partitions of the points."""
    points = _points(spark, [(1, (i % 7, i % 5)) for i in range(300)]).repartition(60)
    fit = fit_grouped_kmeans(spark, points, spark.createDataFrame([(1, 3)], "g int, k int"), ["g"], 2, keep=True)
    assert fit.packed.blocks.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    fit.packed.blocks.unpersist()
