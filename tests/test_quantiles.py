"""Exact per-group percentiles by bracket refinement against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from shapescope.operators.quantiles import approx_percentiles, exact_percentiles


def _data(spark):
    rng = np.random.default_rng(5)
    rows = []
    for g, n in ((0, 1), (1, 2), (2, 37), (3, 500), (4, 1200)):
        vals = np.round(rng.normal(size=n) * 10 ** rng.integers(0, 4), 1)
        if g == 4:
            vals[:400] = 3.5  # a heavy tie
        rows += [(g, float(v), float(-v)) for v in vals]
    return rows, spark.createDataFrame(rows, "g int, a double, b double")


@pytest.mark.parametrize("gather_max", [5, 50_000])
def test_exact_matches_numpy(spark, gather_max):
    rows, df = _data(spark)
    probs = [0.25, 0.5, 0.75]
    got = exact_percentiles(df, ["g"], ["a", "b"], probs, gather_max=gather_max, buckets=8)
    found = {(r["g"], r["col"], r["p"]): r["value"] for r in got.collect()}
    for g in {r[0] for r in rows}:
        for c in (0, 1):
            vals = np.array([r[1 + c] for r in rows if r[0] == g])
            for p in probs:
                assert found[(g, c, p)] == pytest.approx(np.percentile(vals, p * 100), rel=1e-12)


def test_approx_rank_error_is_small(spark):
    rows, df = _data(spark)
    got = approx_percentiles(df, ["g"], ["a"], [0.5])
    for r in got.collect():
        vals = np.sort([x[1] for x in rows if x[0] == r["g"]])
        rank = np.searchsorted(vals, r["value"], side="left")
        hi = np.searchsorted(vals, r["value"], side="right")
        target = 0.5 * (len(vals) - 1)
        assert rank - 1 <= target + 0.001 * len(vals) + 1
        assert hi + 1 >= target - 0.001 * len(vals) - 1
