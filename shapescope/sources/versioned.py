"""Tables whose parts are replaced by switching a manifest, never by deleting.

A versioned table is a folder of immutable part folders plus numbered
manifest files ``_manifest.<n>.json``. The manifest with the highest number
maps each key (a dataset id, or a single name) to the part folder that holds
its current rows. A write puts new rows in a fresh part folder, then commits
a manifest with the next number by renaming a finished file into place, so
readers see either the old or the new version and an interrupted write
changes nothing. Older parts and manifests stay where they are.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX = "_manifest."


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _latest(spark: SparkSession, table: str) -> tuple[int, str | None]:
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return 0, None
    best, name = 0, None
    for st in fs.listStatus(p):
        n = st.getPath().getName()
        if n.startswith(PREFIX) and n.endswith(".json"):
            seq = int(n[len(PREFIX):-len(".json")])
            if seq > best:
                best, name = seq, st.getPath().toString()
    return best, name


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jio = spark.sparkContext._jvm.java.io
        reader = jio.BufferedReader(jio.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def current(spark: SparkSession, table: str) -> dict[str, str]:
    """The latest manifest: key -> part folder name."""
    _, name = _latest(spark, table)
    return json.loads(_read_text(spark, name)) if name else {}


def new_part() -> str:
    """A fresh part folder name."""
    return f"part-{uuid.uuid4().hex[:16]}"


def commit(spark: SparkSession, table: str, updates: dict[str, str]) -> dict[str, str]:
    """Publish a manifest with ``updates`` applied to the latest one."""
    seq, _ = _latest(spark, table)
    manifest = current(spark, table)
    manifest.update(updates)
    text = json.dumps(manifest, sort_keys=True)
    tmp = f"{table}/.{PREFIX}{uuid.uuid4().hex}.tmp"
    fs, tp = _fs(spark, tmp)
    out = fs.create(tp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    _, target = _fs(spark, f"{table}/{PREFIX}{seq + 1:010d}.json")
    if not fs.rename(tp, target):
        raise OSError(f"could not commit version {seq + 1} of {table}")
    return manifest


def read(spark: SparkSession, table: str, schema: str, key: str | None = None,
         sub: str = "", file_format: str = "parquet") -> DataFrame:
    """The current rows: each part folder filtered to the keys it owns.

    With ``key`` None the manifest holds one entry and its folder is read whole.
    """
    manifest = current(spark, table)
    suffix = f"/{sub}" if sub else ""
    if key is None:
        if not manifest:
            return spark.createDataFrame([], schema)
        folder = next(iter(manifest.values()))
        return spark.read.schema(schema).format(file_format).load(f"{table}/{folder}{suffix}")
    parts = []
    for folder in sorted(set(manifest.values())):
        ids = [int(k) for k, v in manifest.items() if v == folder]
        df = spark.read.schema(schema).format(file_format).load(f"{table}/{folder}{suffix}")
        parts.append(df.where(F.col(key).isin(ids)))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df)
    return out
