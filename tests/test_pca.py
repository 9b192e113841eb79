"""Grouped principal components: small known cases, NumPy and MLlib agreement."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shapescope.operators.measure import extents_expr, score_bounds
from shapescope.operators.pca import (
    cumulative_expr,
    dimension_expr,
    explained_variance,
    pca_fit,
    pca_project,
    ratios_expr,
)


def _frame(spark, groups: dict[int, list[list[float]]]):
    rows = [(g, i, [float(v) for v in p]) for g, pts in groups.items() for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "g int, point_id long, features array<double>")


def _measure(spark, groups, d):
    df = _frame(spark, groups)
    basis = pca_fit(df, ["g"], "features", d)
    scored = pca_project(df, basis, ["g"], "features", d)
    bounds = score_bounds(scored, ["g"], d).withColumn("extents", extents_expr())
    out = basis.join(bounds.select("g", "lo", "hi", "extents"), "g").select(
        "g", "n", "eigenvalues", "components", "eigen_rank", "extents", "lo", "hi",
        ratios_expr("eigenvalues").alias("ratios"),
        cumulative_expr("eigenvalues").alias("cum"),
        dimension_expr("eigenvalues").alias("dimension"),
    )
    return {r["g"]: r for r in out.collect()}


def test_two_points_give_a_line(spark):
    r = _measure(spark, {0: [[0, 0], [3, 4]]}, 2)[0]
    assert r["dimension"] == 1
    assert r["eigen_rank"] == 1
    assert np.allclose(r["components"][0], [0.6, 0.8])
    assert r["extents"][0] == pytest.approx(5.0)
    assert r["extents"][1] == 0.0


def test_rectangle_corners_and_shift(spark):
    corners = [[2, 1], [2, -1], [-2, 1], [-2, -1]]
    shifted = [[x + 1e9, y + 1e9] for x, y in corners]
    out = _measure(spark, {0: corners, 1: shifted}, 2)
    for g in (0, 1):
        assert np.allclose(out[g]["ratios"], [0.8, 0.2])
        assert np.allclose(out[g]["extents"], [4.0, 2.0], atol=1e-6)
        assert out[g]["cum"][-1] == 1.0


def test_degenerate_groups_do_not_fail(spark):
    out = _measure(spark, {0: [[1, 2, 3]], 1: [[5, 5, 5]] * 4}, 3)
    for g in (0, 1):
        assert out[g]["eigen_rank"] == 0
        assert out[g]["dimension"] == 0
        assert out[g]["ratios"] is None
        assert out[g]["extents"] == [0.0, 0.0, 0.0]


def test_square_has_equal_ratios(spark):
    r = _measure(spark, {0: [[1, 1], [1, -1], [-1, 1], [-1, -1]]}, 2)[0]
    assert np.allclose(r["ratios"], [0.5, 0.5])


def test_sign_rule_and_unit_length(spark):
    rng = np.random.default_rng(7)
    pts = (rng.normal(size=(300, 4)) * [5, 3, 2, 1]) @ np.linalg.qr(rng.normal(size=(4, 4)))[0]
    r = _measure(spark, {0: pts.tolist()}, 4)[0]
    for comp in r["components"]:
        comp = np.array(comp)
        assert np.isclose(np.linalg.norm(comp), 1.0)
        assert comp[np.argmax(np.abs(comp))] > 0
    expect = np.sort(np.linalg.eigvalsh(np.cov(pts.T)))[::-1]
    assert np.allclose(r["eigenvalues"], expect, rtol=1e-9)


def test_wide_path_matches_narrow_and_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {g: (rng.normal(size=(80, 6)) * (g + 1) + 1e6).tolist() for g in range(3)}
    df = _frame(spark, groups)
    narrow = {r["g"]: r for r in pca_fit(df, ["g"], "features", 6).collect()}
    wide = {r["g"]: r for r in pca_fit(df.repartition(4), ["g"], "features", None).collect()}
    for g, pts in groups.items():
        expect = np.sort(np.linalg.eigvalsh(np.cov(np.array(pts).T)))[::-1]
        assert np.allclose(narrow[g]["eigenvalues"], expect, rtol=1e-7)
        assert np.allclose(wide[g]["eigenvalues"], expect, rtol=1e-7)
        assert np.allclose(wide[g]["mean"], np.mean(pts, axis=0), rtol=1e-12)


def test_ratios_match_mllib(spark):
    from pyspark.ml.feature import PCA
    from pyspark.ml.functions import array_to_vector

    rng = np.random.default_rng(11)
    pts = rng.normal(size=(200, 6)) * [9, 5, 3, 2, 1, 0.5]
    df = _frame(spark, {0: pts.tolist()})
    model = PCA(k=6, inputCol="v", outputCol="o").fit(df.withColumn("v", array_to_vector("features")))
    ours = _measure(spark, {0: pts.tolist()}, 6)[0]["ratios"]
    assert np.allclose(ours, model.explainedVariance.toArray(), atol=1e-12)


def test_explained_variance_rows(spark):
    df = _frame(spark, {0: [[2, 1], [2, -1], [-2, 1], [-2, -1]]})
    rows = explained_variance(pca_fit(df, ["g"], "features", 2), ["g"]).orderBy("component").collect()
    assert [r["component"] for r in rows] == [1, 2]
    assert rows[0]["ratio"] == pytest.approx(0.8)
    assert rows[1]["cumulative"] == pytest.approx(1.0)


def test_projection_is_not_centred(spark):
    df = _frame(spark, {0: [[10, 0], [12, 0]]})
    basis = pca_fit(df, ["g"], "features", 2)
    scores = sorted(r["scores"][0] for r in pca_project(df, basis, ["g"], "features", 2).collect())
    assert scores == pytest.approx([10.0, 12.0])
    assert F is not None
