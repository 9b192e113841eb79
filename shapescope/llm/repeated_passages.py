"""Removing passages that an earlier document holds already.

A window is a run of consecutive words of one document. Words covered by a
window that also starts in a document with a smaller id are removed.

Windows are looked for level by level, from short to long, each level about
twice as long as the one before. A short stretch that occurs only once rules
out every window around it, so only windows repeated at one length are
extended to the next, until the full length is reached or none is left.
Below the full length a window is represented by the one of its short
stretches whose hash is smallest. Neighbouring windows mostly share that
stretch, which leaves a fraction of all places to compare, and equal windows
always choose equal stretches.

Documents are packed into batches of a few megabytes. At each level a batch
sends its distinct hashes, sorted and cut into ranges, and gets back one bit
for each: whether another batch has it as well. A passage with a million
copies therefore costs at most one hash per batch, and no task sees all copies.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapescope.llm.joins import measured
from shapescope.llm.text import WORD, mix, utf8, word_hashes
from shapescope.operators.materialize import work_dir

WINDOW = 13
#: Shorter stretches than this are too common to rule anything out.
LEAST = 5
BATCH_BYTES = 8 << 20
RANGE_HASHES = 1 << 21

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.iinfo(np.int64).max
_WORDS = re.compile(WORD)


def levels(window: int, least: int = LEAST) -> list[int]:
    """The lengths to compare, ascending to ``window``, each at most twice the one before."""
    found = [window]
    while (found[0] + 1) // 2 >= least:
        found.insert(0, (found[0] + 1) // 2)
    return found


def stretches(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each place on, made by doubling.

    The last ``length`` - 1 places have none, so the result is that much shorter.
    """
    found, have = words, 1
    while have < length:
        step = min(have, length - have)
        found = mix(found[:-step] * _ODD + found[step:] + np.uint64(have + step))
        have += step
    return found


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each place on."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


class _Batch:
    """The windows of one batch of documents, which lie in ascending order of id."""

    def __init__(self, ids: list[int | None], texts: list[str | None], window: int):
        self.window = window
        self.words, self.starts = word_hashes(*utf8(pa.array(texts, pa.string())))
        n_words = np.diff(self.starts)
        self.ids = np.array([_LAST if k is None else k for k in ids], np.int64)
        # Windows start anywhere but in the last words of a document.
        doc = np.repeat(np.arange(len(ids)), n_words)
        place = np.arange(len(self.words))
        self.alive = place[place + window <= self.starts[1:][doc]]
        self.doc = doc

    def distinct(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What stands for the living windows at one level.

        Returns the distinct hashes, ascending; for each the smallest and the
        largest id that has it; and which hash each living window has.
        """
        if len(self.alive) == 0:
            return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
        hashes = least_of(stretches(self.words, length), self.window - length + 1)[self.alive]
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        opens = np.ones(len(order), bool)
        opens[1:] = hashes[1:] != hashes[:-1]
        first = np.flatnonzero(opens)
        last = np.append(first[1:], len(order)) - 1
        which = np.empty(len(order), np.int64)
        which[order] = np.cumsum(opens) - 1
        ids = self.ids[self.doc[self.alive[order]]]
        return hashes[first], ids[first], ids[last], which

    def settle(self, length: int, elsewhere: np.ndarray) -> None:
        """Keep the windows that are repeated at this length.

        ``elsewhere`` tells for every distinct hash whether another batch has
        it: at the full length, whether one has it under a smaller id.
        """
        _, least, most, which = self.distinct(length)
        if length < self.window:
            self.alive = self.alive[(elsewhere | (least < most))[which]]
        else:
            self.alive = self.alive[elsewhere[which] | (least[which] < self.ids[self.doc[self.alive]])]

    def covered(self) -> np.ndarray:
        """Which words lie in a living window."""
        change = np.zeros(len(self.words) + 1, np.int64)
        change[self.alive] += 1
        change[self.alive + self.window] -= 1
        return np.cumsum(change[:-1]) > 0


def _ranges(hashes: np.ndarray, n: int) -> np.ndarray:
    """The range, 0 to ``n`` - 1, in which each hash lies; it ascends with the hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def _pack(id_column: str, text: str):
    """Pack rows into batches: lists of ids and texts, in ascending order of id, null last."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, words = [], 0, 0

        def packed() -> pa.RecordBatch:
            rows.sort(key=lambda r: (r[0] is None, r[0]))
            ids, texts = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array([ids], pa.list_(pa.int64())), pa.array([texts], pa.list_(pa.string())), pa.array([words])],
                ["ids", "texts", "size"])

        for batch in batches:
            for key, value in zip(batch.column(id_column), batch.column(text)):
                rows.append((key.as_py(), value.as_py()))
                size += len(rows[-1][1] or "")
                words += len(_WORDS.findall(rows[-1][1] or ""))
                if size >= BATCH_BYTES:
                    yield packed()
                    rows, size, words = [], 0, 0
        if rows:
            yield packed()

    return run


def _resumed(row: dict, window: int, n_ranges: int) -> _Batch:
    """A batch with all answers so far applied."""
    batch = _Batch(row["ids"], row["texts"], window)
    answers = sorted(row["answers"] or [], key=lambda a: (a["length"], a["range"]))
    for length, parts in itertools.groupby(answers, key=lambda a: a["length"]):
        hashes = batch.distinct(length)[0]
        elsewhere = np.zeros(len(hashes), bool)
        where = _ranges(hashes, n_ranges)
        for part in parts:
            lo, hi = np.searchsorted(where, [part["range"], part["range"] + 1])
            elsewhere[lo:hi] = np.unpackbits(np.frombuffer(part["bits"], np.uint8), count=hi - lo)
        batch.settle(length, elsewhere)
    return batch


def _ask(window: int, length: int, n_ranges: int):
    """Every batch's distinct hashes at one level, a row for each range that has any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for k in range(rows.num_rows):
                row = rows.slice(k, 1).to_pylist()[0]
                hashes, least, _, _ = _resumed(row, window, n_ranges).distinct(length)
                where = _ranges(hashes, n_ranges)
                used = np.unique(where)
                cuts = [slice(*np.searchsorted(where, [r, r + 1])) for r in used]
                # Ids only matter at the full length.
                ids = [least[c].tobytes() if length == window else None for c in cuts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used, pa.int64()), pa.array([row["batch"]] * len(used), pa.int64()),
                     pa.array([hashes[c].tobytes() for c in cuts], pa.binary()), pa.array(ids, pa.binary())],
                    ["range", "batch", "hashes", "ids"])

    return run


def _answer(length: int) -> Callable[[pa.Table], pa.Table]:
    """For every hash that the batches sent for one range: does another batch have it (under a smaller id)?"""

    def run(sent: pa.Table) -> pa.Table:
        parts = [np.frombuffer(h.as_py(), np.uint64) for h in sent["hashes"]]
        hashes, size = np.concatenate(parts), [len(p) for p in parts]
        _, which, count = np.unique(hashes, return_inverse=True, return_counts=True)
        found = count[which] > 1
        if sent["ids"].null_count == 0:
            ids = np.concatenate([np.frombuffer(i.as_py(), np.int64) for i in sent["ids"]])
            least = np.full(len(count), _LAST)
            np.minimum.at(least, which, ids)
            found = least[which] < ids
        bits = [np.packbits(p).tobytes() for p in np.split(found, np.cumsum(size)[:-1])]
        return pa.table({"batch": sent["batch"], "length": pa.array([length] * len(bits), pa.int32()),
                         "range": sent["range"], "bits": pa.array(bits, pa.binary())})

    return run


def _cut(window: int, n_ranges: int):
    """Every document of a batch without the words that its living windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for k in range(rows.num_rows):
                row = rows.slice(k, 1).to_pylist()[0]
                batch = _resumed(row, window, n_ranges)
                keep = ~batch.covered()
                texts, n_words = [], np.diff(batch.starts)
                for text, start, end in zip(row["texts"], batch.starts[:-1], batch.starts[1:]):
                    texts.append(" ".join(itertools.compress(_WORDS.findall(text or ""), keep[start:end].tolist())))
                kept = np.diff(np.concatenate([[0], np.cumsum(keep)])[batch.starts])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(texts, pa.string()), pa.array(n_words),
                     pa.array(n_words - kept)], ["id", "text", "n_words", "n_removed"])

    return run


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller id.

    Words are separated by ASCII white space and compared as they are. All
    windows are judged on the texts given, not on what is left of them.
    Returns one row per row of ``docs``: the id, ``text`` (the words kept,
    joined by single spaces; empty for a null text), ``n_words`` and
    ``n_removed``. Ids must be integers. Rows that share an id do not remove
    from each other. A row without an id comes after all others: it loses what
    any of them has, and removes nothing. Other columns are not read.

    Windows are compared by 64-bit hashes at each level, so a wrong match
    needs a chance collision at the full length and at every shorter one.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "passages")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    rows.mapInArrow(_pack("id", "text"), "ids array<long>, texts array<string>, size long").withColumn(
        "batch", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    packed = spark.read.parquet(path)
    n_ranges = 1 + (packed.agg(F.sum("size")).first()[0] or 0) // RANGE_HASHES
    answers = None
    told = packed.withColumn("answers", F.lit(None).cast("array<struct<length int, range long, bits binary>>"))
    for length in levels(window):
        asked = told.mapInArrow(_ask(window, length, n_ranges), "range long, batch long, hashes binary, ids binary")
        new = asked.groupBy("range").applyInArrow(
            _answer(length), "batch long, length int, range long, bits binary").checkpoint()
        if new.isEmpty():
            break
        answers = new if answers is None else answers.unionByName(new)
        by_batch = answers.groupBy("batch").agg(F.collect_list(F.struct("length", "range", "bits")).alias("answers"))
        told = packed.join(measured(by_batch), "batch", "left")
    return told.mapInArrow(_cut(window, n_ranges), "id long, text string, n_words long, n_removed long").select(
        F.col("id").alias(id_column), F.col("text").alias(text), "n_words", "n_removed")
