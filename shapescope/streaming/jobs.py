"""Structured Streaming jobs over arriving points, and incremental report refresh.

All streams read the point table with its declared schema, de-duplicate on
``point_id`` in the state store (no watermark: a copy may arrive at any
delay, so every id seen is remembered) and write through a checkpointed
sink, so a stopped query restarts where it left off with no loss and no
duplicates. The ids are kept by RocksDB on the executors' disks, not in their
heaps. Stored per-dataset and per-cluster tables (centres, median points,
fences) are small static tables, broadcast behind a check of their size.

Each ``*_stream`` function of (spark, root) runs its stream to completion
over the table (``availableNow``) in a work folder under the session's
checkpoint folder and returns the sink's contents, which equal the batch
result over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shapescope.functions.columns import (
    AXES,
    all_finite,
    features_array,
    nearest_center,
)
from shapescope.operators.attach import attach
from shapescope.operators.materialize import compile_in_pieces, work_dir
from shapescope.sources import versioned
from shapescope.sources.tables import SPACE_POINTS_SCHEMA, catalog, table_path

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Columns of the ingested points table, in order.
POINT_COLUMNS = [
    "point_id", "dataset_id", "captured_at", "ingested_at", *AXES, "source_file", "capture_note",
]


def point_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None):
    """The point table at ``source`` (a folder of files, or one file) as a stream."""
    reader = spark.readStream.schema(SPACE_POINTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    fs, p = versioned._fs(spark, source)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        reader = reader.option("pathGlobFilter", p.getName())
        source = p.getParent().toString()
    return reader.parquet(source)


def _known(cat: DataFrame) -> DataFrame:
    return cat.select("dataset_id").where(F.col("dataset_id").isNotNull()).distinct()


def _valid_unique(stream: DataFrame, cat: DataFrame) -> DataFrame:
    """Valid points of catalogued datasets, each point_id once."""
    ok = stream.where(F.col("dataset_id").isNotNull() & all_finite(AXES))
    ok = attach(ok, _known(cat), ["dataset_id"], "left_semi")
    return ok.dropDuplicates(["point_id"])


def _start(writer: DataStreamWriter, spark: SparkSession, out: str | None = None) -> StreamingQuery:
    """Start a stream whose state lives in RocksDB; the session's own setting stays as it was."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start(out)
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_ingest(spark, source, cat, out, checkpoint, max_files_per_trigger=None,
                 available_now=True) -> StreamingQuery:
    """Append one row per distinct point_id, all columns kept, with ``is_valid``."""
    stream = point_stream(spark, source, max_files_per_trigger).dropDuplicates(["point_id"])
    known = _known(cat).withColumn("_known", F.lit(True))
    marked = attach(stream, known, ["dataset_id"], "left").withColumn(
        "is_valid", F.coalesce(F.col("_known"), F.lit(False)) & all_finite(AXES)
    ).select(*POINT_COLUMNS, "is_valid")
    writer = marked.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _start(writer, spark, out)


def ingest_points_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the point table into an append-only table of distinct points."""
    base = work_dir(spark, "ingest")
    _run(start_ingest(spark, table_path(root, "space_points"), catalog(spark, root),
                      f"{base}/points", f"{base}/checkpoint"))
    return spark.read.schema(SPACE_POINTS_SCHEMA + ", is_valid boolean").parquet(f"{base}/points")


def group_centers(centers: DataFrame) -> DataFrame:
    """dataset_id and the array of its centres in cluster order."""
    return centers.groupBy("dataset_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("cluster_id", "center"))),
                    lambda s: s["center"]).alias("centers")
    )


def _assign(stream: DataFrame, centers: DataFrame, k_max: int) -> DataFrame:
    compile_in_pieces(stream.sparkSession)
    feats = stream.withColumn("features", features_array(AXES))
    joined = attach(feats, group_centers(centers), ["dataset_id"])
    near = joined.withColumn("_near", nearest_center("features", "centers", len(AXES), k_max))
    return near.withColumn("cluster_id", F.col("_near.place")).withColumn("distance", F.sqrt("_near.square")).drop("_near")


def _k_max(centers: DataFrame) -> int:
    row = centers.groupBy("dataset_id").count().agg(F.max("count")).first()
    return int(row[0] or 1)


def start_assign(spark, source, cat, centers, out, checkpoint, max_files_per_trigger=None,
                 available_now=True) -> StreamingQuery:
    """Append each arriving valid point's nearest stored centre and the distance to it."""
    pts = _valid_unique(point_stream(spark, source, max_files_per_trigger), cat)
    assigned = _assign(pts, centers, _k_max(centers)).select(
        "point_id", "dataset_id", "cluster_id", "distance"
    )
    writer = assigned.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _start(writer, spark, out)


def _stored_centers(spark: SparkSession, root: str, base: str) -> DataFrame:
    from shapescope.plans.shapes import write_centers

    return write_centers(spark, root, f"{base}/centers")


def assign_points_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the point table through the stored centres of each dataset."""
    base = work_dir(spark, "assign")
    centers = _stored_centers(spark, root, base)
    _run(start_assign(spark, table_path(root, "space_points"), catalog(spark, root), centers,
                      f"{base}/assignments", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/assignments")


def start_counts(spark, source, cat, centers, out, checkpoint, max_files_per_trigger=None,
                 available_now=True) -> StreamingQuery:
    """Keep per-cluster counts of distinct valid points in a table, rewritten per batch."""
    pts = _valid_unique(point_stream(spark, source, max_files_per_trigger), cat)
    counts = _assign(pts, centers, _k_max(centers)).groupBy("dataset_id", "cluster_id").agg(
        F.count(F.lit(1)).alias("n")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        part = versioned.new_part()
        batch.write.mode("errorifexists").parquet(f"{out}/{part}")
        versioned.commit(spark, out, {"counts": part})

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _start(writer, spark)


def cluster_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "counts")
    centers = _stored_centers(spark, root, base)
    _run(start_counts(spark, table_path(root, "space_points"), catalog(spark, root), centers,
                      f"{base}/counts", f"{base}/checkpoint"))
    return versioned.read(spark, f"{base}/counts", COUNT_SCHEMA)


def start_stray_flags(spark, source, cat, model, out, checkpoint, max_files_per_trigger=None,
                      available_now=True) -> StreamingQuery:
    """Append each arriving point's stray flag against the stored medians and fences."""
    pts = _valid_unique(point_stream(spark, source, max_files_per_trigger), cat)
    centers = model.select("dataset_id", "cluster_id", "center")
    assigned = _assign(pts, centers, _k_max(centers)).drop("distance")
    stored = model.select("dataset_id", "cluster_id", "median", "fence_value")
    # A left join asks for no test of cluster_id, which would repeat its distances in a filter.
    joined = attach(assigned, stored, ["dataset_id", "cluster_id"], "left")
    dist = F.sqrt(F.aggregate(
        F.zip_with("features", "median", lambda p, q: (p - q) * (p - q)), F.lit(0.0),
        lambda acc, t: acc + t,
    ))
    flags = joined.withColumn("distance", dist).select(
        "point_id", "dataset_id", "cluster_id", "distance",
        (F.col("distance") > F.col("fence_value")).alias("is_stray"),
    )
    writer = flags.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _start(writer, spark, out)


def stray_flags_stream(spark: SparkSession, root: str) -> DataFrame:
    from shapescope.plans.strays import write_stray_model

    base = work_dir(spark, "strays")
    write_stray_model(spark, root, f"{base}/model")
    model = spark.read.parquet(f"{base}/model")
    _run(start_stray_flags(spark, table_path(root, "space_points"), catalog(spark, root), model,
                           f"{base}/flags", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/flags")


# --- incremental refresh of the shape report -------------------------------------

REPORT_COLUMNS = ["dataset_id", "cluster_id", "n", "dimension", "shape", "extents"]
REPORT_SCHEMA = ("dataset_id bigint, cluster_id int, n bigint, dimension int, shape string, "
                 "extents array<double>")
COUNT_SCHEMA = "dataset_id bigint, cluster_id int, n bigint"


def read_report(spark: SparkSession, table: str) -> DataFrame:
    """The current report table: each dataset's rows from the part the manifest names."""
    return versioned.read(spark, table, REPORT_SCHEMA, key="dataset_id")


def refresh_reports(spark: SparkSession, points: DataFrame, cat: DataFrame, table: str,
                    seed: int = 101) -> list[int]:
    """Recompute the report rows of datasets that gained new distinct valid points.

    ``points`` is the point table so far. Points only ever arrive, so a dataset
    changed if it has more valid points than at its last report; these numbers
    are kept in ``<table>/_seen``. It is refitted over all its valid points and
    its rows are written to a new batch folder. The manifest, which names the part folder of every dataset, is
    then replaced in one rename, so a refresh that stops midway leaves the
    table as it was, and other datasets' files are never rewritten.
    Returns the refreshed dataset ids.
    """
    from shapescope.plans.context import cluster_points
    from shapescope.plans.reports import _report_columns
    from shapescope.plans.shapes import diagnose_summary
    from shapescope.sources.tables import six_axis_groups, valid_points

    valid = valid_points(points, cat)
    seen_path = f"{table}/_seen"
    seen = {}
    if versioned.exists(spark, seen_path):
        seen = {r[0]: r[1] for r in spark.read.parquet(seen_path).groupBy("dataset_id").agg(F.max("n")).collect()}
    now = {r[0]: r[1] for r in valid.groupBy("dataset_id").count().collect()}
    changed = [d for d, n in now.items() if n > seen.get(d, 0)]
    if not changed:
        return []
    ids = F.col("dataset_id").isin(changed)
    pts = valid.where(ids).select("point_id", "dataset_id", features_array(AXES).alias("features"))
    groups = six_axis_groups(cat).where(ids)
    ctx = cluster_points(spark, pts, ["dataset_id"], groups, len(AXES), seed)
    rows = _report_columns(diagnose_summary(ctx.summary())).select(*REPORT_COLUMNS)
    part = versioned.new_part()
    rows.write.mode("errorifexists").parquet(f"{table}/{part}")
    versioned.commit(spark, table, {str(int(d)): part for d in changed})
    spark.createDataFrame([(d, now[d]) for d in changed], "dataset_id bigint, n bigint").write.mode(
        "append").parquet(seen_path)
    return [int(d) for d in changed]


def refresh_shape_reports(spark: SparkSession, root: str) -> DataFrame:
    """Two refreshes as points land: those ingested up to the median time, then all."""
    from shapescope.sources.tables import read_table

    base = work_dir(spark, "refresh")
    pts = read_table(spark, root, "space_points")
    cat = catalog(spark, root)
    cut = pts.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
    if cut is not None:
        early = pts.where(F.unix_micros("ingested_at") <= F.lit(int(cut)))
        refresh_reports(spark, early, cat, base)
    refresh_reports(spark, pts, cat, base)
    return read_report(spark, base)

