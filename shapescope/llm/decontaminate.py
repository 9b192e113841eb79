"""Finding benchmark items inside documents (q-gram lemma with banded alignment).

Texts are reduced to their lower-case letters and digits. An item of m
characters that occurs with at most e edits shares at least
m - q + 1 - q * e of its q-grams with the place, all on neighbouring diagonals
(position in the document minus position in the item). Shared q-grams are
counted in overlapping diagonal bands; only regions that meet the bound are
aligned, within the band, and kept if the edits fit the budget.

Items too short for this bound are searched as whole word sequences, without edits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shapescope.llm.joins import without
from shapescope.llm.text import chunks, utf8

Q = 8
EDIT_RATE = 0.1
MIN_CHARS = 40
SHARD_CHARS = 4 << 20

_SPREAD, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(42)


def fold_table() -> np.ndarray:
    """What each code point counts as: a letter in lower case or a digit as itself, all else as 0 (nothing)."""
    table = np.zeros(0x110000, np.uint32)
    for c in map(chr, range(0x110000)):
        if c.isalnum():
            table[ord(c)] = ord(c.lower()[0])
    return table


def letters(data: np.ndarray, offsets: np.ndarray, fold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The folded letters and digits of UTF-8 texts, one number each, and the texts' new offsets."""
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[begins].astype(np.uint32)
    points = lead.copy()
    tail = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32) & 0x3F
    for low, high, size in ((0xC0, 0xE0, 1), (0xE0, 0xF0, 2), (0xF0, 0xF8, 3)):
        here = np.flatnonzero((lead >= low) & (lead < high))
        point = lead[here] & (0x3F >> size)
        for k in range(1, size + 1):
            point = (point << 6) | tail[begins[here] + k]
        points[here] = point
    folded = fold[np.minimum(points, 0x10FFFF)]
    kept = folded > 0
    before = np.concatenate([[0], np.cumsum(kept)])
    return folded[kept], before[np.searchsorted(begins, offsets)]


def grams(text: np.ndarray) -> np.ndarray:
    """The q-gram at every position, as one number each; letters beyond ASCII count by their last seven bits."""
    if len(text) < Q:
        return np.zeros(0, np.uint64)
    short = np.where(text < 128, text, 128 + text % 128).astype(np.uint8)
    return np.ndarray((len(short) - Q + 1,), "<u8", short.tobytes(), strides=(1,)).astype(np.uint64)


@dataclass
class Index:
    """The q-grams of some items: where each is found, and what each item allows."""

    ids: list
    texts: list[np.ndarray]
    edits: np.ndarray
    least: np.ndarray
    keys: np.ndarray
    item: np.ndarray
    position: np.ndarray
    present: np.ndarray
    fold: np.ndarray


def build_index(ids: list, texts: list[str], edit_rate: float) -> Index:
    reduced, fold = [], fold_table()
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        reduced.append(letters(data, np.array([0, len(data)]), fold)[0])
    lengths = np.array([len(t) for t in reduced], np.int64)
    edits = np.floor(edit_rate * lengths).astype(np.int64)
    keys = np.concatenate([grams(t) for t in reduced]) if reduced else np.zeros(0, np.uint64)
    each = np.maximum(lengths - Q + 1, 0)
    item = np.repeat(np.arange(len(reduced)), each)
    position = np.concatenate([np.arange(n) for n in each]) if reduced else np.zeros(0, np.int64)
    order = np.argsort(keys, kind="stable")
    present = np.zeros(1 << 22, bool)
    present[(keys * _SPREAD) >> _SHIFT] = True
    return Index(ids, reduced, edits, each - Q * edits, keys[order], item[order], position[order], present, fold)


def aligned_edits(item: np.ndarray, text: np.ndarray, first: int, width: int) -> int:
    """The fewest edits between ``item`` and any part of ``text`` within a band of diagonals.

    The band holds the diagonals first .. first + width - 1. Outside ``text`` nothing matches.
    """
    ramp = np.arange(width)
    padded = np.zeros(len(item) + width, item.dtype)
    lo, hi = max(0, first), min(len(text), first + len(padded))
    if lo < hi:
        padded[lo - first:hi - first] = text[lo:hi]
    cost = np.zeros(width, np.int64)
    for i, c in enumerate(item):
        step = cost + (padded[i:i + width] != c)
        step[:-1] = np.minimum(step[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(step - ramp) + ramp
    return int(cost.min())


def search(index: Index, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
    """(text, item, edits) for every item found in the texts of one chunk."""
    text, starts = letters(data, offsets, index.fold)
    here = grams(text)
    at = np.flatnonzero(index.present[(here * _SPREAD) >> _SHIFT])
    lo = np.searchsorted(index.keys, here[at], "left")
    n = np.searchsorted(index.keys, here[at], "right") - lo
    total = int(n.sum())
    if total == 0:
        return []
    posting = np.repeat(lo - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(total)
    item = index.item[posting]
    diagonal = np.repeat(at, n) - index.position[posting] + (1 << 20)
    cell = diagonal // (index.edits[item] + 1)
    names, counts = np.unique((item << 36) + cell, return_counts=True)
    # A band is two neighbouring cells, so any run of e + 1 diagonals lies in one band.
    after = np.zeros(len(names), np.int64)
    after[:-1] = np.where(names[1:] == names[:-1] + 1, counts[1:], 0)
    before = np.zeros(len(names), np.int64)
    before[1:] = np.where(names[:-1] == names[1:] - 1, counts[:-1], 0)
    item = names >> 36
    hot = counts + np.maximum(after, before) >= np.maximum(index.least[item], 1)
    best: dict[tuple[int, int], int] = {}
    for k, cell in zip(item[hot].tolist(), (names[hot] & ((1 << 36) - 1)).tolist()):
        e = int(index.edits[k])
        # Hits of this cell and both neighbours, e more diagonals on either side.
        first, width = (cell - 1) * (e + 1) - e - (1 << 20), 3 * (e + 1) + 2 * e
        # The band is about half as wide as the item is long, so this lies inside the match.
        middle = first + width // 2 + len(index.texts[k]) // 2
        doc = min(max(int(np.searchsorted(starts, middle, "right")) - 1, 0), len(starts) - 2)
        if best.get((doc, k)) == 0:
            continue
        edits = aligned_edits(index.texts[k], text[starts[doc]:starts[doc + 1]],
                              first - int(starts[doc]), width)
        if edits <= e and edits < best.get((doc, k), e + 1):
            best[doc, k] = edits
    return [(doc, k, edits) for (doc, k), edits in sorted(best.items())]


def _scan(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(**shared.value)
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            rows, items, edits = [], [], []
            for first, last in chunks(offsets):
                at = offsets[first:last + 1]
                for doc, item, n in search(index, data[at[0]:at[-1]], at - at[0]):
                    rows.append(first + doc)
                    items.append(index.ids[item])
                    edits.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()),
                 pa.array(edits, pa.int32())], ["id", "item", "edits"])

    return run


def word_line(text: str | None) -> str:
    """The words of a text in lower case, each between single spaces."""
    return f" {' '.join(re.findall(r'[^\W_]+', (text or '').lower()))} "


def _scan_words(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        ids: dict[str, list[int]] = {}
        for item, text in shared.value:
            ids.setdefault(word_line(text), []).append(item)
        known = ahocorasick.Automaton()
        for line in ids:
            known.add_word(line, line)
        known.make_automaton()
        for batch in batches:
            rows, items = [], []
            for row, text in enumerate(batch.column(1)):
                for line in sorted({line for _, line in known.iter(word_line(text.as_py()))}):
                    rows += [row] * len(ids[line])
                    items += ids[line]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()),
                 pa.array([0] * len(rows), pa.int32())], ["id", "item", "edits"])

    return run


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id: str = "item_id", item_text: str = "text", edit_rate: float = EDIT_RATE) -> DataFrame:
    """Every document and item such that the document contains the item, nearly or exactly.

    Returns the document's id, the item's id and ``edits``, the fewest inserted, deleted or
    replaced letters; at most ``edit_rate`` of the item's letters (below 1/8,
    else the lemma bounds nothing). Case, blanks and punctuation do not count.
    Items with fewer than MIN_CHARS letters are found only as the same whole words
    in a row, so an item of one word is found wherever that word stands. Items
    without a letter or digit are not searched; null and empty documents contain nothing. Rows that repeat
    an id are searched one by one. Item ids are whole numbers.

    Items are searched in shards of SHARD_CHARS letters, each of which is
    broadcast, so a large benchmark means more scans and not more memory.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType),
                           T.StructField("item", T.LongType()), T.StructField("edits", T.IntegerType())])
    usable = items.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("text")).withColumn(
        "size", F.length(F.regexp_replace("text", r"[^\p{L}\p{N}]", ""))).where("item is not null and size > 0").distinct()
    is_long = F.col("size") >= MIN_CHARS
    totals = usable.agg(*(F.sum(F.when(kind, F.length("text"))) for kind in (is_long, ~is_long))).first()
    out = spark.createDataFrame([], schema)
    for kind, total in ((is_long, totals[0]), (~is_long, totals[1])):
        shards = -(-(total or 0) // SHARD_CHARS)
        for shard in range(shards):
            mine = F.pmod(F.xxhash64("item", "text"), F.lit(shards)) == shard
            part = [tuple(r) for r in sorted(usable.where(kind & mine).select("item", "text").collect())]
            if not part:
                continue
            if kind is is_long:
                index = build_index(*map(list, zip(*part)), edit_rate)
                scan = _scan(spark.sparkContext.broadcast(vars(index)))
            else:
                scan = _scan_words(spark.sparkContext.broadcast(part))
            out = out.unionAll(rows.mapInArrow(scan, schema))
    return out.select(F.col("id").alias(id_col), F.col("item").alias("item_id"), "edits")


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **options) -> DataFrame:
    """``docs`` without the documents that contain an item of a benchmark."""
    return without(docs, find_items(docs, items, id_col, text_col, **options), id_col)
