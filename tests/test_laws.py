"""Laws that the per-cluster jobs promise, checked on the real tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shapescope.plans import reports, shapes

KEYS = ["dataset_id", "cluster_id"]


@pytest.fixture(scope="module")
def sizes(spark, sf0001):
    return {(r["dataset_id"], r["cluster_id"]): r["n"]
            for r in shapes.cluster_sizes(spark, sf0001).collect()}


def test_histogram_counts_sum_to_cluster_sizes(spark, sf0001, sizes):
    hist = shapes.component_histogram(spark, sf0001)
    per = hist.groupBy(*KEYS, "component").agg(F.sum("n").alias("t"), F.count("*").alias("bins"))
    for r in per.collect():
        assert r["t"] == sizes[(r["dataset_id"], r["cluster_id"])]
        assert r["bins"] <= 10
    assert hist.where(F.col("lo") > F.col("hi")).count() == 0


def test_binned_views_sum_to_cluster_sizes(spark, sf0001, sizes):
    for df, cap in ((shapes.view_2d_binned(spark, sf0001), 50 ** 2),
                    (shapes.view_3d_binned(spark, sf0001), 20 ** 3)):
        per = df.groupBy(*KEYS).agg(F.sum("n").alias("t"), F.count("*").alias("cells"))
        for r in per.collect():
            assert r["t"] == sizes[(r["dataset_id"], r["cluster_id"])]
            assert r["cells"] <= cap


def test_ratios_descend_and_end_at_one(spark, sf0001):
    ev = shapes.explained_variance(spark, sf0001).orderBy(*KEYS, "component").collect()
    last = {}
    for r in ev:
        key = (r["dataset_id"], r["cluster_id"])
        if r["ratio"] is None:
            continue
        if key in last:
            assert r["ratio"] <= last[key] + 1e-12
        last[key] = r["ratio"]
        if r["component"] == 6:
            assert r["cumulative"] == pytest.approx(1.0, abs=1e-12)


def test_isotropy_ratios_in_unit_interval(spark, sf0001):
    for r in shapes.isotropy(spark, sf0001).collect():
        for v in (r["axis_ratio"], r["component_ratio"]):
            assert v is None or -1e-12 <= v <= 1 + 1e-12
        if r["component_ratio"] is None:
            assert r["is_isotropic"] is False


def test_reports_account_for_every_point(spark, sf0001, sizes):
    rep = {(r["dataset_id"], r["cluster_id"]): r for r in reports.shape_report(spark, sf0001).collect()}
    trim = {(r["dataset_id"], r["cluster_id"]): r
            for r in reports.shape_report_trimmed(spark, sf0001).collect()}
    assert set(rep) == set(sizes) == set(trim)
    for key, n in sizes.items():
        assert rep[key]["n"] == n and 0 <= rep[key]["strays"] <= n
        assert trim[key]["n"] + trim[key]["strays"] == n
        if trim[key]["strays"] == 0:
            assert trim[key]["dimension"] == rep[key]["dimension"]


def test_override_audit_keys_and_rectangle_sizes(spark, sf0001):
    audit = reports.override_audit(spark, sf0001).collect()
    keys = [(r["dataset_id"], r["cluster_id"], r["component"]) for r in audit]
    assert len(keys) == len(set(keys))
    for r in audit:
        if not r["cluster_exists"]:
            assert r["observed_lo"] is None and r["observed_hi"] is None
    touched = {(r["dataset_id"], r["cluster_id"]) for r in audit if r["component"] in (1, 2)}
    ext = {(r["dataset_id"], r["cluster_id"]): r
           for r in shapes.cuboid_size(spark, sf0001).collect()}
    for r in shapes.rectangle_size(spark, sf0001).collect():
        key = (r["dataset_id"], r["cluster_id"])
        if key not in touched:
            assert r["length"] == pytest.approx(ext[key]["length"])
            assert r["breadth"] == pytest.approx(ext[key]["breadth"])
