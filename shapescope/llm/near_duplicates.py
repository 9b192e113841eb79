"""Near-duplicate join on word shingles, with Bayesian pruning of candidates.

Two texts are linked when the Jaccard similarity of their sets of five-word
shingles reaches a threshold. Texts with equal sets are collapsed first, so
copies cost nothing further. Each distinct set gets 100 MinHash values; sets
that agree on a band of four become candidates. Candidates are compared a few
values at a time. After n values of which m agree, the similarity has (from a
flat prior) a Beta(m + 1, n - m + 1) distribution; the pair is dropped once
the chance that it reaches the threshold falls below ``tolerance``. The pairs
that are left are verified on their full shingle sets.

Large groups of near copies are cut into blocks, and each pair of blocks is
one small task that returns counts and a few links per text, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shapescope.llm.joins import without
from shapescope.llm.text import chunks, mix, shingles, utf8, word_hashes
from shapescope.operators.graph import components

WIDTH = 5
THRESHOLD = 0.8
BANDS, ROWS = 25, 4
STEP = 20
BLOCK_TEXTS, BLOCK_BYTES = 1024, 8 << 20

_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def minhash(grams: np.ndarray) -> np.ndarray:
    """The MinHash values of one non-empty set of hashed shingles."""
    least = np.full(len(_SEEDS), 0xFFFFFFFF, np.uint64)
    for k in range(0, len(grams), 2048):
        np.minimum(least, ((grams[k:k + 2048, None] * _SEEDS) >> np.uint64(32)).min(axis=0), out=least)
    return least.astype(np.uint32)


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key per band of a row (or rows) of MinHash values; it differs between bands."""
    parts = values.reshape(*values.shape[:-1], BANDS, ROWS).astype(np.uint64)
    total = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:-1])
    for k in range(ROWS):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + parts[..., k])
    return total.view(np.int64)


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """For every STEP more values: the fewest agreements with which a pair stays.

    P(similarity >= t | m of n agree) is the chance that a binomial of n + 1
    draws with probability t gives at most m.
    """
    out = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def _sign(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            sets, keys = [], []
            for first, last in chunks(offsets):
                at = offsets[first:last + 1]
                words, starts = word_hashes(data[at[0]:at[-1]], at - at[0])
                for i in range(last - first):
                    grams = shingles(words[starts[i]:starts[i + 1]], width)
                    if len(grams) == 0:
                        sets.append(None)
                        keys.append(None)
                        continue
                    sets.append(np.array([grams.sum(), mix(grams).sum()], np.uint64).tobytes())
                    keys.append(band_keys(minhash(grams)))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sets, pa.binary()), pa.array(np.diff(offsets)),
                pa.array(keys, pa.list_(pa.int64())),
            ], ["id", "grams", "size", "bands"])

    return run


def _pairs(group: np.ndarray, left: int, right: int) -> tuple[np.ndarray, np.ndarray]:
    if left == right:
        return np.triu_indices(len(group), 1)
    a, b = np.flatnonzero(group == left), np.flatnonzero(group == right)
    return np.repeat(a, len(b)), np.tile(b, len(a))


def linked_pairs(texts: pa.Array, group: np.ndarray, left: int, right: int, band: int,
                 width: int, threshold: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of one block pair that reach the threshold and meet first in ``band``."""
    data, offsets = utf8(texts)
    words, starts = word_hashes(data, offsets)
    sets = [shingles(words[starts[k]:starts[k + 1]], width) for k in range(len(texts))]
    values = np.stack([minhash(s) for s in sets])
    keys = band_keys(values)
    i, j = _pairs(group, left, right)
    keep = keys[i, band] == keys[j, band]
    i, j = i[keep], j[keep]
    for earlier in range(band):
        keep = keys[i, earlier] != keys[j, earlier]
        i, j = i[keep], j[keep]
    agree = np.zeros(len(i), np.int64)
    for k, least in enumerate(least_matches(threshold, tolerance)):
        part = values[:, k * STEP:(k + 1) * STEP]
        for c in range(STEP):
            agree += part[i, c] == part[j, c]
        keep = agree >= least
        i, j, agree = i[keep], j[keep], agree[keep]
    if len(i) == 0:
        return i, j
    # Exact check: mark the shingles of one text, count them in all its partners.
    sizes = np.array([len(s) for s in sets])
    _, names = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    marked = np.zeros(names.max() + 1, np.int64)
    order = np.argsort(i, kind="stable")
    i, j = i[order], j[order]
    shared = np.empty(len(i), np.int64)
    cuts = np.flatnonzero(np.r_[True, i[1:] != i[:-1], True])
    for a, b in zip(cuts[:-1], cuts[1:]):
        own = names[ends[i[a]] - sizes[i[a]]:ends[i[a]]]
        marked[own] = 1
        for k in range(a, b):
            shared[k] = marked[names[ends[j[k]] - sizes[j[k]]:ends[j[k]]]].sum()
        marked[own] = 0
    keep = shared >= threshold * (sizes[i] + sizes[j] - shared) - 1e-9
    return i[keep], j[keep]


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest row that each row is linked to, within one block pair."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, i, root[j])
        np.minimum.at(root, j, root[i])
        root = root[root]
        if (root == before).all():
            return root


def _verify(width: int, threshold: float, tolerance: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        column = {name: table.column(name).combine_chunks() for name in table.column_names}
        group = column["part"].to_numpy(zero_copy_only=False)
        one = lambda name: column[name][0].as_py()
        i, j = linked_pairs(column["text"], group, one("lo"), one("hi"), one("band"),
                            width, threshold, tolerance)
        copies = column["copies"].to_numpy(zero_copy_only=False)
        links = np.zeros(len(group), np.int64)
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        rows = np.flatnonzero(links)
        root = _roots(len(group), i, j)[rows]
        return pa.table([column["first_id"].take(pa.array(rows)), pa.array(links[rows]),
                         column["first_id"].take(pa.array(root))], ["first_id", "links", "root"])

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = THRESHOLD, width: int = WIDTH,
                    tolerance: float = 1e-6) -> DataFrame:
    """Link near-duplicate texts; one row per row of ``docs``.

    Returns the id and

    * ``class_id``: the smallest id of the group that links connect it to (its
      own id if it has no link),
    * ``copy_id``: the smallest id with the same set of shingles,
    * ``n_links``: the number of other rows whose text reaches ``threshold``,
      copies included.

    A pair at the threshold is missed with a chance of about 2 in a million
    (no common band) plus ``tolerance`` per comparison step; more similar
    pairs are missed more rarely still.

    A text of fewer than ``width`` words is linked only to texts of the same
    words. A text that is null or has no word is linked to nothing. Rows that
    repeat an id count as copies; an id with several different texts is
    compared by one of them. A row without an id is counted as a copy of equal texts, and
    its class is theirs, or null if there is none. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType
    signed = rows.mapInArrow(_sign(width), T.StructType([
        T.StructField("id", id_type), T.StructField("grams", T.BinaryType()),
        T.StructField("size", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType())),
    ])).checkpoint()
    sets = signed.where("grams is not null").groupBy("grams").agg(
        F.count("*").alias("copies"), F.min("id").alias("first_id"),
        F.max("size").alias("size"), F.first("bands").alias("bands")).checkpoint()

    banded = sets.where("first_id is not null").select(
        "first_id", "copies", "size", F.posexplode("bands").alias("band", "key"))
    # Of buckets with the same members only the first band's is kept: a pair is
    # counted in the first band that it shares, which is never dropped.
    buckets = (
        banded.groupBy("key").agg(
            F.count("*").alias("n"), F.sum("size").alias("bytes"), F.min("band").alias("band"),
            F.bit_xor(F.xxhash64("first_id")).alias("members"), F.min("first_id").alias("least"))
        .where("n > 1")
        .groupBy("members", "n", "least")
        .agg(F.min(F.struct("band", "key", "bytes")).alias("b"))
        .select("b.key", F.greatest(F.ceil(F.col("n") / BLOCK_TEXTS), F.ceil(F.col("b.bytes") / BLOCK_BYTES))
                .cast("int").alias("parts"))
    )
    placed = banded.join(buckets, "key").withColumn(
        "part", F.pmod(F.xxhash64("first_id"), F.col("parts")).cast("int"))
    placed = placed.select(
        "key", "band", "first_id", "copies", "part",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"),
    ).select("*", F.least("part", "other").alias("lo"), F.greatest("part", "other").alias("hi")).checkpoint()

    wanted = placed.select("first_id").distinct()
    texts = rows.where("text is not null").join(wanted, rows["id"] == wanted["first_id"]).groupBy(
        "first_id").agg(F.min("text").alias("text"))
    found = placed.join(texts, "first_id").groupBy("key", "lo", "hi").applyInArrow(
        _verify(width, threshold, tolerance), T.StructType([
            T.StructField("first_id", id_type), T.StructField("links", T.LongType()),
            T.StructField("root", id_type)])).checkpoint()

    classes = components(found.select(F.col("first_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    described = (
        sets.select("grams", "copies", "first_id")
        .join(links, "first_id", "left")
        .join(classes.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("grams", "copies", F.col("first_id").alias("copy_id"), "links", "component")
    )
    return signed.select("id", "grams").join(described, "grams", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("component", "copy_id", "id").alias("class_id"),
        F.coalesce("copy_id", "id").alias("copy_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows without an id stay. Rows that repeat an id stay or go together.
    """
    found = near_duplicates(docs, id_col, text_col, **options)
    return without(docs, found.where(F.col("class_id") != F.col(id_col)), id_col)
