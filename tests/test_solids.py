"""Density clusters, smallest boxes and split crosses on planted shapes, against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from shapescope.operators import box, lines
from shapescope.operators.box import smallest_boxes
from shapescope.operators.lines import split_lines
from shapescope.plans.context import context


def turned(rng: np.random.Generator, d: int) -> np.ndarray:
    """A random orthonormal frame, one axis per row."""
    return np.linalg.qr(rng.standard_normal((d, d)))[0]


def by_definition(x: np.ndarray, ids: np.ndarray, radius: float, share: float, least: int):
    """Clusters (-1 for noise) and dense marks, from all distances."""
    square = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    near = square <= radius**2
    count = near.sum(axis=1)
    dense = (count >= least) & (count / len(x) >= share)
    found, number = np.full(len(x), -1), 0
    for start in np.argsort(ids):
        if dense[start] and found[start] < 0:
            reached, found[start] = [start], number
            while reached:
                new = np.flatnonzero(near[reached.pop()] & dense & (found < 0))
                found[new] = number
                reached += new.tolist()
            number += 1
    members = np.flatnonzero(dense)
    for k in np.flatnonzero(~dense):
        close = members[near[k, members]]
        if len(close):
            found[k] = found[close[square[k, close] == square[k, close].min()]].min()
    return found, dense


def test_smallest_boxes_find_turned_cubes_and_bricks(spark):
    rng = np.random.default_rng(2)
    wanted = {(d, None): np.full(d, 16.0) for d in range(2, 7)} | {(7, "flat"): np.array([40.0, 9.0, 2.0])}
    rows = []
    for key, sides in wanted.items():
        x = rng.uniform(-0.5, 0.5, (1500, len(sides))) * sides @ turned(rng, len(sides)) + 1000
        rows += [(*key, p.tolist()) for p in x]
    rows += [(1, "line", [float(v)]) for v in (3, 5, 11)]
    points = spark.createDataFrame(rows, "a int, b string, point array<double>").repartition(7)
    found = {(r["a"], r["b"]): r for r in smallest_boxes(points, ["a", "b"]).collect()}
    assert found.pop((1, "line"))["sides"] == [8.0]
    assert set(found) == set(wanted)
    for key, row in found.items():
        assert row["sides"] == pytest.approx(wanted[key], rel=0.05), key
        assert row["volume"] == pytest.approx(np.prod(row["sides"]))


def test_flat_search_is_as_good_as_trying_every_angle():
    rng = np.random.default_rng(8)
    for x in (rng.normal(size=(60, 2)) * [5, 1], rng.uniform(size=(9, 2)), np.array([[0, 0], [4, 0], [0, 3.0]])):
        axes = box.least_frame(x)
        angles = np.linspace(0, np.pi / 2, 100_001)
        cos, sin = np.cos(angles), np.sin(angles)
        area = np.ptp(x @ np.array([cos, sin]), axis=0) * np.ptp(x @ np.array([-sin, cos]), axis=0)
        assert np.prod(np.ptp(x @ axes.T, axis=0)) <= area.min() * 1.001


@pytest.mark.parametrize("noise", [0.0, 0.05])
def test_crosses_are_split_whichever_way_they_are_turned(spark, noise):
    rng = np.random.default_rng(3)
    rows, wanted = [], {}
    for k in range(2, 7):
        ways = turned(rng, 6)[:k]
        if k == 3:  # lines need not be perpendicular
            ways[1] = (ways[0] + ways[1]) / np.sqrt(2)
        ways *= np.sign(ways[np.arange(k), np.abs(ways).argmax(axis=1)])[:, None]
        wanted[k] = ways
        of = np.repeat(np.arange(k), 300)
        x = rng.uniform(-20, 20, len(of))[:, None] * ways[of] + 1e5 + rng.normal(0, noise, (len(of), 6))
        rows += [(k, len(rows) + i, p.tolist()) for i, p in enumerate(x)]
    points = spark.createDataFrame(rows, "k int, point_id long, features array<double>")
    found = split_lines(points.withColumn("g", points.k), ["g"]).toPandas()
    for k, ways in wanted.items():
        mine = found[found["g"] == k]
        assert len(mine) == k and mine["n"].sum() == 300 * k
        match = np.abs(np.vstack(mine["direction"]) @ ways.T)
        assert (match.max(axis=0) > 1 - 1e-4).all() and (match.max(axis=1) > 1 - 1e-4).all()
        assert mine["length"].between(38, 41).all()
        assert (mine["rms_distance"] < (1e-6 * mine["length"] if noise == 0 else 0.15)).all()


def test_lines_settle_without_keeping_the_points_anew_in_every_turn(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(lines, "materialize", lambda df: kept.append(df) or df.cache())
    rng = np.random.default_rng(8)
    x = np.eye(6)[np.arange(900) % 3] * rng.uniform(-9, 9, (900, 1)) + rng.normal(0, 0.5, (900, 6))
    points = spark.createDataFrame([(1, i, p.tolist(), 3) for i, p in enumerate(x)], "g int, point_id long, features array<double>, k int")
    found = split_lines(points, ["g"]).toPandas()
    assert len(found) == 3 and found["n"].sum() == 900 and len(kept) == 2


def test_lines_of_many_groups_are_started_in_many_tasks(spark):
    rows = [(str(g), [float(i), float(g * i)], 1) for g in range(20) for i in range(10)]
    started = lines._started(spark.createDataFrame(rows, "group string, features array<double>, k int"))
    assert started.rdd.getNumPartitions() > 1
    assert started.count() == 20
