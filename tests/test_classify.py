"""Shape families and names on shapes built here with known geometry."""

from __future__ import annotations

import numpy as np
import pytest

from shapescope.operators.pca import pca_fit, pca_project
from shapescope.plans.context import cluster_summary
from shapescope.plans.shapes import diagnose_summary

N = 2500


def _uniform_ball(rng, n, d):
    z = rng.normal(size=(n, d))
    return z / np.linalg.norm(z, axis=1, keepdims=True) * rng.random((n, 1)) ** (1 / d)


def _shapes(rng):
    idx = np.arange(N)
    cross = np.zeros((N, 6))
    cross[idx, idx % 6] = 40 * (rng.random(N) - 0.5)
    shell = rng.normal(size=(N, 6))
    shell = 10 * shell / np.linalg.norm(shell, axis=1, keepdims=True)
    disc = _uniform_ball(rng, N, 2)
    ellipse = np.zeros((N, 6))
    ellipse[:, :2] = disc * [12, 5]
    ring = np.zeros((N, 6))
    t = 2 * np.pi * rng.random(N)
    ring[:, 0], ring[:, 1] = 9 * np.cos(t), 9 * np.sin(t)
    blob = 3 * rng.normal(size=(N, 6))
    square = np.zeros((N, 6))
    square[:, :2] = 10 * (rng.random((N, 2)) - 0.5)
    return {
        1: (cross, "cross", "axis_cross"),
        2: (shell, "shell", "sphere"),
        3: (ellipse, "ball", "ellipse"),
        4: (ring, "shell", "circle"),
        5: (blob, "gaussian", "blob"),
        6: (square, "box", "square"),
        7: (np.tile([1.0, 2, 3, 4, 5, 6], (10, 1)), None, "point"),
        8: (_uniform_ball(rng, 50, 6) * 10, None, "unknown"),
    }


def test_families_and_names(spark):
    rng = np.random.default_rng(2024)
    shapes = _shapes(rng)
    rows = [(g, i, [float(v) for v in p]) for g, (pts, _, _) in shapes.items()
            for i, p in enumerate(pts + 50.0)]
    df = spark.createDataFrame(rows, "cluster_id int, point_id long, features array<double>")
    keys = ["cluster_id"]
    basis = pca_fit(df, keys, "features", 6)
    centers = basis.select(*keys, basis["mean"].alias("center"))
    summ = cluster_summary(pca_project(df, basis, keys, "features", 6), basis, centers, keys, 6)
    got = {r["cluster_id"]: r for r in diagnose_summary(summ).collect()}
    for g, (_, family, name) in shapes.items():
        assert got[g]["shape"] == name, (g, got[g]["b"], got[g]["family"])
        if family is not None:
            assert got[g]["family"] == family
    assert got[1]["b"] == pytest.approx(64.9, rel=0.05)
