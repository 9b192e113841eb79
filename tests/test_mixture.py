"""Gaussian mixtures: planted overlapping shapes, and the laws of a finished fit, against plain densities."""

from __future__ import annotations

import numpy as np
import pytest
from shapescope.operators.mixture import fit_mixtures
from shapescope.operators.pca import pca_fit
from shapescope.plans.context import context


def densities(x: np.ndarray, rows: list) -> np.ndarray:
    """weight times density of every component for every point, by the textbook formula."""
    found = []
    for r in rows:
        covariance, off = np.array(r["covariance"]), x - np.array(r["mean"])
        power = -0.5 * np.einsum("ni,ij,nj->n", off, np.linalg.inv(covariance), off)
        found.append(r["weight"] * np.exp(power) / np.sqrt(np.linalg.det(2 * np.pi * covariance)))
    return np.array(found).T


def refitted(x: np.ndarray, rows: list) -> list[dict]:
    share = densities(x, rows)
    share /= share.sum(axis=1, keepdims=True)
    found = []
    for s in share.T:
        mean = s @ x / s.sum()
        covariance = (x - mean).T @ ((x - mean) * s[:, None]) / s.sum() + 0.01 * np.eye(x.shape[1])
        found.append({"weight": s.mean(), "mean": mean, "covariance": covariance})
    return found


def likelihood(x: np.ndarray, rows: list) -> float:
    return float(np.log(densities(x, rows).sum(axis=1)).mean())


def test_crossing_shapes_are_told_apart(spark):
    rng = np.random.default_rng(7)
    flat = lambda n, a, b: np.c_[rng.normal(0, a, n), rng.normal(0, b, n)]
    shapes = {
        "cross": [flat(600, 20, 0.3), flat(300, 0.3, 20)],
        "inside": [flat(700, 1, 1), flat(700, 12, 12)],
        "apart": [flat(200, 1, 2) + 50, flat(500, 2, 1) - 50],
    }
    rows = []
    for key, parts in shapes.items():
        x = np.vstack(parts)
        side = (x[:, 0] + x[:, 1] > 0).astype(int)  # clusters that cut the crossing shapes wrongly
        rows += [(key, int(c), p.tolist()) for c, p in zip(side, x)]
    rows += [(None, 0, [1.0, 1.0])] * 3
    points = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                   "point_id long, g string, cluster_id int, features array<double>")
    basis = pca_fit(points, ["g", "cluster_id"], "features", 2)
    found = fit_mixtures(points, basis, ["g"], 2).collect()
    for key, parts in shapes.items():
        mine = [r for r in found if r["g"] == key]
        assert [r["component_id"] for r in sorted(mine, key=lambda r: r["mean"])] == [0, 1]
        assert sum(r["n"] for r in mine) == sum(map(len, parts))
        for part in parts:
            wanted = np.cov(part.T)
            near = min(mine, key=lambda r: np.abs(np.array(r["covariance"]) - wanted).sum() + np.abs(r["mean"] - part.mean(axis=0)).sum())
            assert near["weight"] == pytest.approx(len(part) / sum(map(len, parts)), abs=0.05), key
            assert np.sqrt(np.diag(near["covariance"])) == pytest.approx(np.sqrt(np.diag(wanted)), rel=0.15, abs=0.1), key
    alone, = [r for r in found if r["g"] is None]
    assert (alone["n"], alone["unsure"], alone["weight"], alone["mean"]) == (3, 0, 1.0, [1.0, 1.0])
    assert fit_mixtures(points.where("false"), basis.where("false"), ["g"], 2).count() == 0
