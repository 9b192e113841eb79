"""Stray flags and axis alignment against NumPy on the same assignment."""

from __future__ import annotations

import numpy as np
import pytest

from shapescope.functions.columns import AXES
from shapescope.plans import strays
from shapescope.plans.context import space_points_context


@pytest.fixture(scope="module")
def assigned(spark, sf0001):
    ctx = space_points_context(spark, sf0001)
    return ctx.assigned().select("point_id", "dataset_id", "cluster_id", *AXES).toPandas()


def test_exact_flags_match_numpy(spark, sf0001, assigned):
    got = strays.flag_strays(spark, sf0001).toPandas().set_index("point_id")
    for _, grp in assigned.groupby(["dataset_id", "cluster_id"]):
        x = grp[list(AXES)].to_numpy()
        med = np.median(x, axis=0)
        dist = np.sqrt(((x - med) ** 2).sum(axis=1))
        q1, q3 = np.percentile(dist, [25, 75])
        fence = q3 + 3.0 * (q3 - q1) + 1e-9 * q3
        mine = got.loc[grp["point_id"].to_numpy()]
        assert np.allclose(mine["distance"].to_numpy(), dist, rtol=1e-9, atol=1e-9)
        assert (mine["is_stray"].to_numpy() == (dist > fence)).all()


def test_approximate_flags_within_allowed_error(spark, sf0001, assigned):
    exact = strays.flag_strays(spark, sf0001).toPandas().set_index("point_id")
    approx = strays.flag_strays_approx(spark, sf0001).toPandas().set_index("point_id")
    for _, grp in assigned.groupby(["dataset_id", "cluster_id"]):
        e = exact.loc[grp["point_id"].to_numpy()]
        q1, q3 = np.percentile(e["distance"], [25, 75])
        fence = q3 + 3.0 * (q3 - q1) + 1e-9 * q3
        a = approx.loc[grp["point_id"].to_numpy()]["is_stray"]
        assert a[e["distance"] > 1.1 * fence].all()
        assert not a[e["distance"] < 0.9 * fence].any()


def test_axis_alignment_matches_numpy(spark, sf0001, assigned):
    got = strays.axis_alignment(spark, sf0001).toPandas()
    for (ds, cl), grp in assigned.groupby(["dataset_id", "cluster_id"]):
        x = grp[list(AXES)].to_numpy()
        active = (np.abs(x - np.median(x, axis=0)) > 1e-6).sum(axis=1)
        want = dict(zip(*np.unique(active, return_counts=True)))
        mine = got[(got.dataset_id == ds) & (got.cluster_id == cl)]
        assert dict(zip(mine.active_axes, mine.n)) == {int(k): int(v) for k, v in want.items()}
        assert mine["share"].sum() == pytest.approx(1.0)
