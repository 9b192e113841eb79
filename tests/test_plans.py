"""Physical plans: pushdown at the scan, no Python per point, broadcast joins."""

from __future__ import annotations

from shapescope.operators.pca import pca_project
from shapescope.plans.context import KEYS, space_points_context
from shapescope.sources.tables import load_valid_points


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    plan = _plan(load_valid_points(spark, sf0001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line
                and "space_points" in line)
    assert "capture_note" not in scan and "source_file" not in scan
    assert "isnotnull(dataset_id" in scan
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_per_point_passes_run_no_python(spark, sf0001):
    ctx = space_points_context(spark, sf0001)
    for df in (ctx.fit.assign(spark, ctx.points), ctx.scored()):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        assert "BroadcastHashJoin" in plan
        assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan


def test_python_only_above_the_per_cluster_aggregate(spark, sf0001):
    from shapescope.operators.pca import pca_fit

    ctx = space_points_context(spark, sf0001)
    plan = _plan(pca_fit(ctx.assigned(), ["dataset_id", "cluster_id"], "features", 6))
    lines = plan.splitlines()
    py = min(i for i, line in enumerate(lines) if "ArrowEvalPython" in line)
    agg = min(i for i, line in enumerate(lines) if "HashAggregate" in line)
    assert py < agg


def test_nearest_centres_are_found_once_in_compiled_code(spark, sf0001):
    ctx = space_points_context(spark, sf0001)
    scored = pca_project(ctx.fit.assign(spark, ctx.points), ctx.basis(), KEYS, "features", 6)
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("least(") == 1
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
