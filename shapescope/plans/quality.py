"""Point-table hygiene: de-duplication, validity counts, profiles and centring.

Repeated deliveries of a point carry the same ``point_id`` and identical
values, so counts per distinct point come from a first aggregation by
(dataset_id, point_id) -- hash-partitioned by point id, which spreads a
hot dataset over all tasks -- followed by a small aggregation per dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shapescope.functions.columns import AXES, INF, all_finite, array_all_finite, features_array
from shapescope.operators.attach import attach
from shapescope.sources.tables import catalog, read_table, valid_points

DAY_MICROS = 24 * 3600 * 1_000_000

# DuckDB statement for the valid, de-duplicated points, shared by the oracles below.
VALID_POINTS_SQL = """
WITH valid AS (
  SELECT DISTINCT ON (point_id) * FROM space_points
  WHERE dataset_id IN (SELECT dataset_id FROM shape_datasets WHERE dataset_id IS NOT NULL)
    AND isfinite(x) AND isfinite(y) AND isfinite(z)
    AND isfinite(u) AND isfinite(v) AND isfinite(w)
)
"""

DEDUPE_POINTS_SQL = """
SELECT DISTINCT ON (point_id) point_id, dataset_id, captured_at, ingested_at,
       x, y, z, u, v, w, source_file, capture_note
FROM space_points
"""

POINT_QUALITY_SQL = """
WITH known AS (
  SELECT DISTINCT dataset_id FROM shape_datasets WHERE dataset_id IS NOT NULL
), f AS (
  SELECT p.dataset_id, p.point_id,
    (x IS NULL OR y IS NULL OR z IS NULL OR u IS NULL OR v IS NULL OR w IS NULL) AS null_c,
    (coalesce(isnan(x), false) OR coalesce(isnan(y), false) OR coalesce(isnan(z), false)
     OR coalesce(isnan(u), false) OR coalesce(isnan(v), false) OR coalesce(isnan(w), false))
      AS nan_c,
    (coalesce(isinf(x), false) OR coalesce(isinf(y), false) OR coalesce(isinf(z), false)
     OR coalesce(isinf(u), false) OR coalesce(isinf(v), false) OR coalesce(isinf(w), false))
      AS inf_c,
    captured_at IS NULL AS null_t,
    coalesce(epoch_us(ingested_at) - epoch_us(captured_at) > 86400000000, false) AS late_t,
    k.dataset_id IS NOT NULL AS known,
    coalesce(isfinite(x) AND isfinite(y) AND isfinite(z) AND isfinite(u) AND isfinite(v)
             AND isfinite(w), false) AS finite
  FROM space_points p LEFT JOIN known k ON p.dataset_id = k.dataset_id
), pp AS (
  SELECT dataset_id, point_id, count(*) AS copies,
    sum(null_c::INT) AS null_c, sum(nan_c::INT) AS nan_c, sum(inf_c::INT) AS inf_c,
    sum(null_t::INT) AS null_t, sum(late_t::INT) AS late_t,
    bool_or(known) AS known, bool_or(finite) AS finite
  FROM f GROUP BY dataset_id, point_id
)
SELECT dataset_id, sum(copies)::BIGINT AS row_count, count(*)::BIGINT AS distinct_points,
  (sum(copies) - count(*))::BIGINT AS repeated_rows, sum(null_c)::BIGINT AS null_coordinate,
  sum(nan_c)::BIGINT AS nan_coordinate, sum(inf_c)::BIGINT AS infinite_coordinate,
  NOT bool_or(known) AS unknown_dataset, sum(null_t)::BIGINT AS null_captured,
  sum(late_t)::BIGINT AS late, sum((known AND finite)::INT)::BIGINT AS valid_points
FROM pp GROUP BY dataset_id
"""

DATASET_PROFILE_SQL = VALID_POINTS_SQL + """
, a AS (
  SELECT dataset_id, count(*) AS n, [min(x), min(y), min(z), min(u), min(v), min(w)] AS lo,
    [max(x), max(y), max(z), max(u), max(v), max(w)] AS hi,
    [avg(x), avg(y), avg(z), avg(u), avg(v), avg(w)] AS mean,
    min(captured_at) AS first_captured, max(captured_at) AS last_captured
  FROM valid GROUP BY dataset_id
)
SELECT d.dataset_id, d.dataset_code, coalesce(a.n, 0)::BIGINT AS n, a.lo, a.hi, a.mean,
       a.first_captured, a.last_captured
FROM shape_datasets d LEFT JOIN a ON d.dataset_id = a.dataset_id
WHERE d.n_axes = 6
"""

ASSEMBLE_FEATURES_SQL = """
SELECT point_id, dataset_id, [x, y, z, u, v, w]::DOUBLE[] AS features FROM space_points
WHERE isfinite(x) AND isfinite(y) AND isfinite(z) AND isfinite(u) AND isfinite(v) AND isfinite(w)
"""

ASSEMBLE_WIDE_FEATURES_SQL = """
SELECT wp.vec_id, wp.dataset_id, wp.features
FROM wide_points wp JOIN shape_datasets d ON wp.dataset_id = d.dataset_id
WHERE wp.features IS NOT NULL AND len(wp.features) = d.n_axes
  AND len(list_filter(wp.features, lambda e: e IS NULL OR NOT isfinite(e))) = 0
"""

CENTER_FEATURES_SQL = VALID_POINTS_SQL + """
, m AS (SELECT avg(x) AS mx, avg(y) AS my, avg(z) AS mz, avg(u) AS mu, avg(v) AS mv,
               avg(w) AS mw FROM valid)
SELECT point_id, dataset_id, [x, y, z, u, v, w] AS features,
       [x - mx, y - my, z - mz, u - mu, v - mv, w - mw] AS centered
FROM valid CROSS JOIN m
"""

CENTER_FEATURES_BY_DATASET_SQL = VALID_POINTS_SQL + """
, m AS (SELECT dataset_id, avg(x) AS mx, avg(y) AS my, avg(z) AS mz, avg(u) AS mu,
               avg(v) AS mv, avg(w) AS mw FROM valid GROUP BY dataset_id)
SELECT point_id, dataset_id, [x - mx, y - my, z - mz, u - mu, v - mv, w - mw] AS centered
FROM valid JOIN m USING (dataset_id)
"""


def dedupe_points(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct point_id with every column as stored."""
    return read_table(spark, root, "space_points").dropDuplicates(["point_id"])


def write_deduped(spark: SparkSession, root: str, out: str) -> None:
    dedupe_points(spark, root).write.mode("errorifexists").parquet(out)


def _any(cols, pred) -> F.Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(pred(F.col(c)), F.lit(False))
    return cond


def point_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset_id (NULL included): rows dropped before analysis, by reason."""
    pts = read_table(spark, root, "space_points")
    known = catalog(spark, root).select("dataset_id").where(F.col("dataset_id").isNotNull())
    known = known.distinct().withColumn("_known", F.lit(True))
    flagged = attach(pts, known, ["dataset_id"], how="left").select(
        "dataset_id", "point_id",
        _any(AXES, lambda c: c.isNull()).alias("null_c"),
        _any(AXES, lambda c: F.isnan(c)).alias("nan_c"),
        _any(AXES, lambda c: (c == F.lit(INF)) | (c == F.lit(-INF))).alias("inf_c"),
        F.col("captured_at").isNull().alias("null_t"),
        F.coalesce(
            (F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("captured_at")))
            > F.lit(DAY_MICROS),
            F.lit(False),
        ).alias("late_t"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
        all_finite(AXES).alias("finite"),
    )
    per_point = flagged.groupBy("dataset_id", "point_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.sum(F.col("null_c").cast("long")).alias("null_c"),
        F.sum(F.col("nan_c").cast("long")).alias("nan_c"),
        F.sum(F.col("inf_c").cast("long")).alias("inf_c"),
        F.sum(F.col("null_t").cast("long")).alias("null_t"),
        F.sum(F.col("late_t").cast("long")).alias("late_t"),
        F.max("known").alias("known"),
        F.max("finite").alias("finite"),
    )
    return per_point.groupBy("dataset_id").agg(
        F.sum("copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_points"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum("null_c").alias("null_coordinate"),
        F.sum("nan_c").alias("nan_coordinate"),
        F.sum("inf_c").alias("infinite_coordinate"),
        (~F.max("known")).alias("unknown_dataset"),
        F.sum("null_t").alias("null_captured"),
        F.sum("late_t").alias("late"),
        F.sum((F.col("known") & F.col("finite")).cast("long")).alias("valid_points"),
    )


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, bounding box, mean and capture period of each six-axis dataset."""
    cat = catalog(spark, root)
    pts = valid_points(read_table(spark, root, "space_points"), cat, extra=("captured_at",))
    agg = pts.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.min(a) for a in AXES]).alias("lo"),
        F.array(*[F.max(a) for a in AXES]).alias("hi"),
        F.array(*[F.avg(a) for a in AXES]).alias("mean"),
        F.min("captured_at").alias("first_captured"),
        F.max("captured_at").alias("last_captured"),
    )
    six = cat.where(F.col("n_axes") == len(AXES)).select("dataset_id", "dataset_code")
    out = six.join(agg, ["dataset_id"], "left")
    return out.select(
        "dataset_id", "dataset_code", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        "lo", "hi", "mean", "first_captured", "last_captured",
    )


def assemble_features(spark: SparkSession, root: str, on_invalid: str = "skip") -> DataFrame:
    """Every row with six finite coordinates as a dense ``features`` array.

    ``on_invalid="error"`` fails the job on the first invalid row instead.
    """
    pts = read_table(spark, root, "space_points")
    ok = all_finite(AXES)
    if on_invalid == "error":
        ok = F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid coordinates in point "),
                                   F.col("point_id").cast("string")))
        )
    elif on_invalid != "skip":
        raise ValueError("on_invalid must be 'skip' or 'error'")
    return pts.where(ok).select("point_id", "dataset_id", features_array(AXES).alias("features"))


def center_features(spark: SparkSession, root: str) -> DataFrame:
    """Valid points minus the mean of all valid points, without scaling."""
    pts = valid_points(read_table(spark, root, "space_points"), catalog(spark, root))
    mean = pts.agg(F.array(*[F.avg(a) for a in AXES]).alias("mu")).withColumn("_one", F.lit(1))
    feats = pts.select("point_id", "dataset_id", features_array(AXES).alias("features"))
    joined = attach(feats.withColumn("_one", F.lit(1)), mean, ["_one"], known_numbers=len(AXES) + 1)
    return joined.select(
        "point_id", "dataset_id", "features",
        F.zip_with("features", "mu", lambda x, m: x - m).alias("centered"),
    )


def center_features_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Valid points minus their own dataset's mean point."""
    pts = valid_points(read_table(spark, root, "space_points"), catalog(spark, root))
    means = pts.groupBy("dataset_id").agg(F.array(*[F.avg(a) for a in AXES]).alias("mu"))
    feats = pts.select("point_id", "dataset_id", features_array(AXES).alias("features"))
    return attach(feats, means, ["dataset_id"]).select(
        "point_id", "dataset_id", F.zip_with("features", "mu", lambda x, m: x - m).alias("centered")
    )


# --- wide vectors ------------------------------------------------------------


def wide_rows(spark: SparkSession, root: str, table: str = "wide_points") -> DataFrame:
    """The rows of a table of wide vectors with the reason each is valid or not."""
    wide = read_table(spark, root, table)
    cat = catalog(spark, root).select("dataset_id", "n_axes").where(F.col("dataset_id").isNotNull())
    joined = attach(wide, cat, ["dataset_id"], how="left")
    f = F.col("features")
    reason = (
        F.when(f.isNull(), F.lit("null_array"))
        .when(F.col("n_axes").isNull() | (F.size(f) != F.col("n_axes")), F.lit("wrong_length"))
        .when(F.exists(f, lambda e: e.isNull()), F.lit("null_element"))
        .when(~array_all_finite(f), F.lit("non_finite_element"))
        .otherwise(F.lit("valid"))
    )
    return joined.withColumn("reason", reason)


def assemble_wide_features(spark: SparkSession, root: str, table: str = "wide_points") -> DataFrame:
    """Wide vectors that are complete, finite and of their dataset's width."""
    return wide_rows(spark, root, table).where(F.col("reason") == "valid").select(
        "vec_id", "dataset_id", "features"
    )


def wide_invalid_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per dataset and reason, valid rows included."""
    return wide_rows(spark, root).groupBy("dataset_id", "reason").agg(
        F.count(F.lit(1)).alias("rows")
    )
