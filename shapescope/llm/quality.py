"""Quality classifier trained by co-training on two views of a document.

One view reads the text (shares of kinds of characters, repetition, word
lengths), the other only the page's metadata (source, language, stated
length). Each view has a logistic regression. Both start from the labelled
documents; in every round each labels the unlabelled documents it is most
confident about, and these labels train the other view. In the end, both views are
calibrated and weighed against each other on the labelled documents, and every
document is scored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shapescope.llm.joins import without
from shapescope.llm.logistic import Logistic, fit_logistic
from shapescope.llm.text import chunks, utf8, word_hashes

FIT_ROWS = 20_000
ROUNDS = 4
CONFIDENT = 0.95
SLOTS = 32

_KINDS = ["upper", "lower", "digit", "symbol", "shout", "stop", "space", "line", "other"]
_KIND = np.full(256, _KINDS.index("other"), np.int64)
for _c in range(128):
    _s = chr(_c)
    _KIND[_c] = _KINDS.index(
        "upper" if _s.isupper() else "lower" if _s.islower() else "digit" if _s.isdigit()
        else "symbol" if _s in "#*$%&|<>{}[]\\^~=_@" else "shout" if _s in "!?" else "stop" if _s in ".,;:"
        else "line" if _s == "\n" else "space" if _s.isspace() else "other")
_KIND[128:] = _KINDS.index("lower")

TEXT_FEATURES = len(_KINDS) + 6
META_FEATURES = 2 * SLOTS + 3


def text_view(texts: pa.Array) -> np.ndarray:
    """One row of features per text; a null or empty text has zeros."""
    data, offsets = utf8(texts)
    out = np.zeros((len(texts), TEXT_FEATURES))
    for first, last in chunks(offsets):
        at = offsets[first:last + 1] - offsets[first]
        part = data[offsets[first]:offsets[last]]
        if len(part) == 0:
            continue
        kinds = _KIND[part]
        size = np.diff(at)
        doc = np.repeat(np.arange(last - first), size)
        counts = np.bincount(doc * len(_KINDS) + kinds, minlength=(last - first) * len(_KINDS))
        shares = counts.reshape(-1, len(_KINDS)) / np.maximum(size, 1)[:, None]
        words, starts = word_hashes(part, at)
        n = np.diff(starts)
        of = np.repeat(np.arange(last - first), n)
        again = np.zeros(len(words))
        again[1:] = (words[1:] == words[:-1]) & (of[1:] == of[:-1])
        twice = np.bincount(of, again, last - first)
        distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(starts[:-1], starts[1:])])
        many = np.maximum(n, 1)
        # A long text repeats common words; its expected number of different words grows more slowly.
        out[first:last] = np.column_stack([
            np.sqrt(shares), twice / many, distinct / many, np.log1p(distinct) / np.log1p(many),
            np.log1p(n), size / many / 10, n > 0])
    return out


def _slot(value: str | None, base: int) -> int:
    return base + (SLOTS - 1 if value is None else zlib.crc32(value.encode()) % (SLOTS - 1))


def meta_view(source: pa.Array, lang: pa.Array, n_chars: pa.Array) -> np.ndarray:
    """One row of features per page, from its metadata alone; nulls are values of their own."""
    out = np.zeros((len(source), META_FEATURES))
    rows = np.arange(len(source))
    out[rows, [_slot(v, 0) for v in source.to_pylist()]] = 1
    out[rows, [_slot(v, SLOTS) for v in lang.to_pylist()]] = 1
    size = n_chars.cast(pa.float64()).to_numpy(zero_copy_only=False)
    known = ~np.isnan(size)
    length = np.log1p(np.where(known, np.maximum(size, 0), 0))
    out[:, -3:] = np.column_stack([length / 5, (length / 5) ** 2, known])
    return out


def _confident(model: Logistic, x: np.ndarray, free: np.ndarray, share: float, n: int) -> dict[int, float]:
    """The free rows that ``model`` is surest of, in the classes' known proportion."""
    p = model.chance(x)
    picked = {}
    for label, sure, many in ((1.0, p, round(n * share)), (0.0, 1 - p, round(n * (1 - share)))):
        rows = np.flatnonzero(free & (sure >= CONFIDENT))
        for k in rows[np.argsort(-sure[rows], kind="stable")][:max(many, 1)]:
            picked[int(k)] = label
    return picked


@dataclass
class CoTrained:
    """Both views' classifiers and the calibrated way to combine them."""

    text: Logistic
    meta: Logistic
    joint: Logistic

    def chance(self, text: np.ndarray, meta: np.ndarray) -> np.ndarray:
        both = np.column_stack([self.text.margin(text), self.meta.margin(meta)])
        return self.joint.chance(np.clip(both, -10, 10))


def co_train(text: np.ndarray, meta: np.ndarray, label: np.ndarray, rounds: int = ROUNDS) -> CoTrained:
    """Fit both views; ``label`` is 0, 1 or NaN for documents without a label."""
    known = ~np.isnan(label)
    views = (text, meta)
    labels = [label.copy(), label.copy()]
    share = (label[known].sum() + 1) / (known.sum() + 2)
    batch = max(10, int((~known).sum() / (2 * rounds)))
    models = [fit_logistic(v[known], label[known]) for v in views]
    for _ in range(rounds):
        given = [_confident(models[k], views[k], np.isnan(labels[1 - k]), share, batch) for k in (0, 1)]
        for k in (0, 1):
            for row, value in given[k].items():
                labels[1 - k][row] = value
        if not any(given):
            break
        for k in (0, 1):
            use = ~np.isnan(labels[k])
            models[k] = fit_logistic(views[k][use], labels[k][use])
    both = np.column_stack([m.margin(v[known]) for m, v in zip(models, views)])
    return CoTrained(*models, fit_logistic(np.clip(both, -10, 10), label[known]))


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return text_view(batch.column(1)), meta_view(*(batch.column(k) for k in (2, 3, 4)))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, meta = _views(batch)
        yield pa.RecordBatch.from_arrays(
            [batch.column(5), pa.array(list(text)), pa.array(list(meta))], ["label", "text", "meta"])


def _score(model: CoTrained):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.chance(*_views(batch)))], ["id", "score"])

    return run


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
                fit_rows: int = FIT_ROWS) -> CoTrained | None:
    """Co-train on at most ``fit_rows`` labelled and ``fit_rows`` other documents.

    Both samples are those whose hashed ids are lowest. None if no document has a label.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).where(
        "id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    marked = labels.orderBy(F.xxhash64("id"), "id").limit(fit_rows)
    others = docs.select(F.col(id_col).alias("id")).where("id is not null").orderBy(
        F.xxhash64("id"), "id").limit(fit_rows)
    others = others.join(marked, "id", "left_anti").select("id", F.lit(None).cast("double").alias("label"))
    wanted = F.broadcast(marked.unionByName(others).distinct().checkpoint())
    rows = _inputs(docs, id_col).join(wanted, "id").select("id", "text", "source", "lang", "n_chars", "label")
    seen = rows.mapInArrow(_describe, "label double, text array<double>, meta array<double>").toArrow()
    label = seen["label"].to_numpy().astype(float)
    if np.isnan(label).all():
        return None
    text, meta = (seen[c].combine_chunks().flatten().to_numpy().reshape(len(label), -1) for c in ("text", "meta"))
    order = np.lexsort([label, *text.T])
    return co_train(text[order], meta[order], label[order])


def _inputs(docs: DataFrame, id_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), "text", "source", "lang", F.col("n_chars").cast("long"))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
                  fit_rows: int = FIT_ROWS) -> DataFrame:
    """The chance that each document is of good quality; one row per row of ``docs``.

    ``docs`` has ``text``, ``source``, ``lang`` and ``n_chars``, ``labels`` the
    id and a 0/1 label; null and other labels are ignored. Returns the id,
    ``score`` (0 to 1) and ``good`` (score of 0.5 or more). Null and empty texts are scored as
    texts without characters. Without any labels every score is 0.5.
    """
    model = fit_quality(docs, labels, id_col, label_col, fit_rows)
    rows = _inputs(docs, id_col)
    if model is None:
        scored = rows.select("id", F.lit(0.5).alias("score"))
    else:
        scored = rows.mapInArrow(_score(model), T.StructType([
            T.StructField("id", rows.schema["id"].dataType), T.StructField("score", T.DoubleType())]))
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).alias("good"))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that the classifier rejects."""
    return without(docs, score_quality(docs, labels, id_col, **options).where("not good"), id_col)
