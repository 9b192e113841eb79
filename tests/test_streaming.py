"""Streams stopped and restarted from their checkpoints equal the batch result."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from shapescope.functions.columns import AXES, all_finite
from shapescope.plans.quality import dedupe_points
from shapescope.plans.shapes import kmeans_fit
from shapescope.sources.tables import catalog, read_table
from shapescope.streaming import jobs


def _arrivals(spark, root, out, parts=4):
    """Split the point table by arrival time into ``parts`` files, oldest first."""
    pts = read_table(spark, root, "space_points")
    ranked = pts.withColumn("_b", F.ntile(parts).over(Window.orderBy("ingested_at", "point_id")))
    paths = []
    for b in range(1, parts + 1):
        path = os.path.join(out, f"part-{b}")
        ranked.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(paths, src, upto):
    os.makedirs(src, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for name in os.listdir(path):
            if name.endswith(".parquet") and not os.path.exists(os.path.join(src, f"{i}-{name}")):
                os.link(os.path.join(path, name), os.path.join(src, f"{i}-{name}"))


def test_ingest_restart_no_loss_no_duplicates(spark, odd, scratch):
    paths = _arrivals(spark, odd, os.path.join(scratch, "arrivals"))
    src, out, ck = (os.path.join(scratch, n) for n in ("src", "out", "ck"))
    cat = catalog(spark, odd)
    _feed(paths, src, 2)
    jobs._run(jobs.start_ingest(spark, src, cat, out, ck, max_files_per_trigger=1))
    _feed(paths, src, 4)
    jobs._run(jobs.start_ingest(spark, src, cat, out, ck, max_files_per_trigger=1))
    got = spark.read.parquet(out)
    assert got.count() == got.select("point_id").distinct().count()
    want = dedupe_points(spark, odd)
    assert got.count() == want.count()
    assert got.select("point_id").exceptAll(want.select("point_id")).count() == 0
    valid = got.where("is_valid").count()
    expect = want.join(cat.select("dataset_id"), "dataset_id", "left_semi").where(
        all_finite(AXES)).count()
    assert valid == expect


def test_assign_stream_equals_batch(spark, sf0001, scratch):
    paths = _arrivals(spark, sf0001, os.path.join(scratch, "arrivals"), parts=3)
    src, out, ck = (os.path.join(scratch, n) for n in ("src", "out", "ck"))
    centers = kmeans_fit(spark, sf0001)
    cat = catalog(spark, sf0001)
    _feed(paths, src, 1)
    jobs._run(jobs.start_assign(spark, src, cat, centers, out, ck, max_files_per_trigger=1))
    _feed(paths, src, 3)
    jobs._run(jobs.start_assign(spark, src, cat, centers, out, ck, max_files_per_trigger=1))
    got = spark.read.parquet(out).select("point_id", "dataset_id", "cluster_id")
    from shapescope.plans.shapes import kmeans_assign

    want = kmeans_assign(spark, sf0001).select("point_id", "dataset_id", "cluster_id")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_refresh_replaces_only_changed_datasets(spark, sf0001, scratch):
    table = os.path.join(scratch, "reports")
    pts = read_table(spark, sf0001, "space_points")
    cat = catalog(spark, sf0001)
    first_ids = [r[0] for r in pts.select("dataset_id").where("dataset_id IS NOT NULL")
                 .distinct().orderBy("dataset_id").limit(5).collect()]
    early = pts.where(~F.col("dataset_id").isin(first_ids) | F.col("dataset_id").isNull())
    jobs.refresh_reports(spark, early, cat, table)
    from shapescope.sources import versioned

    before = versioned.current(spark, table)
    changed = jobs.refresh_reports(spark, pts, cat, table)
    after = versioned.current(spark, table)
    assert sorted(changed) == sorted(first_ids)
    for k, v in before.items():
        if int(k) not in first_ids:
            assert after[k] == v
    assert jobs.refresh_reports(spark, pts, cat, table) == []
    from shapescope.plans.reports import find_shapes_by_dataset

    want = find_shapes_by_dataset(spark, sf0001).select("dataset_id", "cluster_id", "n", "dimension")
    got = jobs.read_report(spark, table).select("dataset_id", "cluster_id", "n", "dimension")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_counts_stream_equals_batch_sizes(spark, sf0001, scratch):
    paths = _arrivals(spark, sf0001, os.path.join(scratch, "arrivals"), parts=3)
    src, out, ck = (os.path.join(scratch, n) for n in ("src", "out", "ck"))
    centers = kmeans_fit(spark, sf0001)
    cat = catalog(spark, sf0001)
    _feed(paths, src, 2)
    jobs._run(jobs.start_counts(spark, src, cat, centers, out, ck, max_files_per_trigger=1))
    _feed(paths, src, 3)
    jobs._run(jobs.start_counts(spark, src, cat, centers, out, ck, max_files_per_trigger=1))
    from shapescope.plans.shapes import cluster_sizes
    from shapescope.sources import versioned

    got = versioned.read(spark, out, jobs.COUNT_SCHEMA)
    want = cluster_sizes(spark, sf0001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_shape_analysis_rerun_replaces_its_datasets(spark, sf0001, scratch):
    from shapescope.plans.reports import find_shapes_by_dataset, read_shape_analysis
    from shapescope.plans.reports import write_shape_analysis
    from shapescope.sources import versioned

    out = os.path.join(scratch, "analysis")
    first = write_shape_analysis(spark, sf0001, out)
    v1 = versioned.current(spark, out)
    second = write_shape_analysis(spark, sf0001, out)
    v2 = versioned.current(spark, out)
    assert sorted(first) == sorted(second) and set(v1) == set(v2)
    assert all(v1[k] != v2[k] for k in v1)
    got = read_shape_analysis(spark, out, "report").select("dataset_id", "cluster_id", "n")
    want = find_shapes_by_dataset(spark, sf0001).select("dataset_id", "cluster_id", "n")
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
