"""Measures of packed points against the same measures taken row by row; all points are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shapescope.operators import quantiles
from shapescope.operators.blocks import pack
from shapescope.operators.parts import parts_basis
from shapescope.operators.pca import pca_fit
from shapescope.operators.quantiles import exact_long, exact_parts


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(3)
    cloud = rng.normal(size=(900, 3)) * [5, 2, 1] + [1000, -3, 0.1]
    cloud[:, 2] = 0.1
    rows = [("cloud", x.tolist()) for x in cloud] + [("same", [0.1, 0.7, 1e6])] * 300 + [("one", [1.0, 2.0, 3.0])]
    return spark.createDataFrame(rows, "kind string, features array<double>").repartition(5).persist()


def parts_of(points):
    return pack(points, "kind").withColumnRenamed("group", "kind")


def test_basis_equals_that_of_rows(spark, points):
    shifts = points.groupBy("kind").agg(F.first("features").alias("shift"))
    shifts = shifts.withColumn("shift", F.transform("shift", lambda v: v + 0.3))
    found = {r["kind"]: r for r in parts_basis(parts_of(points), shifts, ["kind"], 3).collect()}
    for r in pca_fit(points.where("kind != 'same'"), ["kind"], "features", 3).collect():
        own = found[r["kind"]]
        assert (own["n"], own["eigen_rank"]) == (r["n"], r["eigen_rank"])
        for name in ("mean", "eigenvalues", "components", "axis_stddev"):
            assert np.allclose(np.array(own[name], float), np.array(r[name], float), rtol=1e-9, atol=1e-9, equal_nan=True)
    assert found["same"]["eigenvalues"] == [0.0] * 3
    assert found["cloud"]["axis_stddev"][2] == 0.0


@pytest.mark.parametrize("gather_max", [50_000, 7])
def test_percentiles_equal_those_of_rows(points, gather_max):
    values = points.select("kind", F.posexplode("features").alias("col", "v"))
    expected = exact_long(values, ["kind"], [0.25, 0.5])
    found = exact_parts(parts_of(points), ["kind"], 3, [0.25, 0.5], gather_max=gather_max)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))


def test_far_points_do_not_add_passes(spark, monkeypatch):
    """Few passes narrow the brackets down, though one point lies very far from all others."""
    values = np.append(np.random.default_rng(4).normal(size=20_000), 1e15)
    parts = parts_of(spark.createDataFrame([("far", [float(v)]) for v in values], "kind string, features array<double>")).persist()
    kept, materialize = [], quantiles.materialize
    monkeypatch.setattr(quantiles, "materialize", lambda table: kept.append(table) or materialize(table))
    found = exact_parts(parts, ["kind"], 1, [0.25, 0.5], gather_max=1000)
    assert {r["p"]: r["value"] for r in found.collect()} == {p: np.quantile(values, p) for p in (0.25, 0.5)}
    assert len(kept) <= 5
