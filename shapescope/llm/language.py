"""Language identification with interpolated Kneser-Ney character models.

One model of four-character sequences per language, counted over all its
training documents. A model is a set of sorted arrays of character sequences and their
counts, made by Spark and mapped from files that every executor gets, so it may
be larger than memory. A text gets the
language whose model needs the fewest nats per character. Held-out training
documents set how surely that is said, and from where on a text fits none of
the languages.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER = 4
CALIBRATION_ROWS = 4_000
HELD_OUT = 20
CHUNK_CHARS = 1 << 20
_SPACE = 32
#: Folders of fitted models; they go when Python ends, as data frames may read them until then.
_FOLDERS: list[tempfile.TemporaryDirectory] = []


def _fold_table() -> np.ndarray:
    """Lower-case letters of the basic plane; a space for anything else."""
    out = np.full(1 << 16, _SPACE, np.uint16)
    for c in range(1 << 16):
        if chr(c).isalpha():
            low = chr(c).lower()
            out[c] = ord(low) if len(low) == 1 and ord(low) < 1 << 16 else c
    return out


_FOLD = _fold_table()


def _codes(texts: list[str]) -> np.ndarray:
    """A 16-bit code per character; letters beyond the basic plane share one code."""
    full = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    out = _FOLD[np.minimum(full, 0xFFFF)]
    high = full > 0xFFFF
    if high.any():
        found = np.unique(full[high])
        alpha = np.array([c for c in found.tolist() if chr(c).isalpha()], np.uint32)
        out[high] = np.where(np.isin(full[high], alpha), 0xFFFF, _SPACE)
    return out


def sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The four-character sequence that ends at every character, and the text that it is from.

    Case is folded and everything but letters counts as one space; each text starts after spaces.
    """
    code = _codes(texts)
    doc = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    keep = code != _SPACE
    keep[1:] |= (code[:-1] != _SPACE) & (doc[1:] == doc[:-1])
    code, doc = code[keep], doc[keep]
    at = np.arange(len(code)) + (ORDER - 1) * (doc + 1)
    padded = np.full(len(code) + (ORDER - 1) * (len(texts) + 1), _SPACE, np.uint64)
    padded[at] = code
    grams = padded[at]
    for back in range(1, ORDER):
        grams |= padded[at - back] << np.uint64(16 * back)
    return grams, doc


def _batches(texts: list[str]) -> Iterator[tuple[int, int]]:
    first, size = 0, 0
    for k, text in enumerate(texts):
        if size and size + len(text) > CHUNK_CHARS:
            yield first, k
            first, size = k, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by language and sequence, summed within the task as far as memory allows."""
    held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def out(lang: str) -> pa.RecordBatch:
        keys, counts = held.pop(lang)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(keys)), pa.array(keys.view(np.int64)), pa.array(counts)],
            ["lang", "gram", "n"])

    for batch in batches:
        texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for lang in sorted(set(langs)):
            own = [t for t, of in zip(texts, langs) if of == lang]
            for first, last in _batches(own):
                keys, counts = np.unique(sequences(own[first:last])[0], return_counts=True)
                old = held.get(lang, (keys[:0], counts[:0]))
                held[lang] = _summed(np.concatenate([old[0], keys]), np.concatenate([old[1], counts]))
                if len(held[lang][0]) > 1_000_000:
                    yield out(lang)
    for lang in sorted(held):
        yield out(lang)


def _find(keys: np.ndarray, wanted: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The ``values`` of the ``wanted`` keys; 0 for those that are missing."""
    if len(keys) == 0:
        return [np.zeros(len(wanted)) for _ in values]
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[at] == wanted
    return [np.where(found, v[at], 0.0) for v in values]


def _discount(once: float, twice: float) -> float:
    return min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)


@dataclass
class CharacterModel:
    """An interpolated Kneser-Ney model; arrays per order, sorted by key as signed numbers.

    The longest order has the counts of its sequences; every shorter one the
    number of different characters that precede a sequence. A context has the
    sum of its sequences' counts and their number.
    """

    seen: list = field(default_factory=list)
    count: list = field(default_factory=list)
    context: list = field(default_factory=list)
    total: list = field(default_factory=list)
    kinds: list = field(default_factory=list)
    discount: list = field(default_factory=list)

    def log_chance(self, grams: np.ndarray) -> np.ndarray:
        """The log probability of each sequence's last character after the others."""
        chance = np.full(len(grams), 1.0 / (1 << 16))
        for k in range(ORDER):
            part = grams & np.uint64((1 << 16 * (k + 1)) - 1)
            n, = _find(self.seen[k], part.view(np.int64), self.count[k])
            total, kinds = _find(self.context[k], (part >> np.uint64(16)).view(np.int64), self.total[k], self.kinds[k])
            known = np.maximum(total, 1)
            rest = np.where(total > 0, self.discount[k] * kinds / known, 1.0)
            chance = np.maximum(n - self.discount[k], 0) / known + rest * chance
        return np.log(chance)


def kneser_ney(grams: np.ndarray, counts: np.ndarray) -> CharacterModel:
    """Fit a model in memory to the counts of distinct sequences."""
    levels = []
    keys, n = grams, counts
    for k in range(ORDER - 1, -1, -1):
        order = np.argsort(keys.view(np.int64))
        context, of = np.unique(keys >> np.uint64(16), return_inverse=True)
        levels.append((keys.view(np.int64)[order], n[order], context.view(np.int64), np.bincount(of, n),
                       np.bincount(of), _discount((n == 1).sum(), (n == 2).sum())))
        keys, n = np.unique(keys & np.uint64((1 << 16 * k) - 1), return_counts=True)
    return CharacterModel(*(list(x) for x in zip(*reversed(levels))))


def _tables(counts: DataFrame) -> DataFrame:
    """The arrays of all models as rows (lang, part, key, a, b).

    For order k from 0, part 3k has the sequences, part 3k + 1 the contexts,
    and part 3k + 2 how many sequences were counted once and twice.
    """
    out = []
    for k in range(ORDER - 1, -1, -1):
        context, n = F.shiftrightunsigned("gram", 16), F.col("n")
        out += [
            counts.select("lang", F.lit(3 * k).alias("part"), F.col("gram").alias("key"), n.alias("a"),
                          F.lit(0).cast("long").alias("b")),
            counts.groupBy("lang", context.alias("key")).agg(F.sum("n").alias("a"), F.count("*").alias("b")).select(
                "lang", F.lit(3 * k + 1).alias("part"), "key", "a", "b"),
            counts.groupBy("lang").agg(F.count_if(n == 1).alias("a"), F.count_if(n == 2).alias("b")).select(
                "lang", F.lit(3 * k + 2).alias("part"), F.lit(0).cast("long").alias("key"), "a", "b"),
        ]
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 16 * k) - 1).cast("long"))
        counts = counts.groupBy("lang", shorter.alias("gram")).agg(F.count("*").alias("n"))
    return reduce(DataFrame.unionAll, out)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows of _tables as stretches of one language and part, each column as bytes."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lang = batch.column(0).dictionary_encode()
        part, *columns = (c.to_numpy() for c in batch.columns[1:])
        group = lang.indices.to_numpy().astype(np.int64) * 3 * ORDER + part
        first = np.r_[0, np.flatnonzero(np.diff(group)) + 1]
        last = np.r_[first[1:], len(group)]
        yield pa.RecordBatch.from_arrays(
            [lang.take(pa.array(first)).cast(pa.string()), pa.array(part[first], pa.int32()),
             *(pa.array([c[i:j].tobytes() for i, j in zip(first, last)], pa.binary()) for c in columns)],
            ["lang", "part", "key", "a", "b"])


def _store(counts: DataFrame) -> tuple[list[str], dict[str, dict[int, tuple[int, int]]]]:
    """Fit all models in Spark and write them to files for all executors, a partition at a time.

    Returns the files of the columns key, a and b, and where in them each part of each language lies.
    """
    _FOLDERS.append(tempfile.TemporaryDirectory(prefix="languages-"))
    folder, mark = os.path.realpath(_FOLDERS[-1].name), uuid.uuid4().hex
    paths = [f"{folder}/{mark}-{column}" for column in ("key", "a", "b")]
    spans: dict[str, dict[int, tuple[int, int]]] = {}
    packed = _tables(counts).orderBy("lang", "part", "key").mapInArrow(
        _pack, "lang string, part int, key binary, a binary, b binary")
    at = 0
    with open(paths[0], "wb") as keys, open(paths[1], "wb") as a, open(paths[2], "wb") as b:
        for row in packed.toLocalIterator():
            for file, column in ((keys, row["key"]), (a, row["a"]), (b, row["b"])):
                file.write(column)
            own, size = spans.setdefault(row["lang"], {}), len(row["key"]) // 8
            own[row["part"]] = own.get(row["part"], (at,))[0], at + size
            at += size
    if spans:
        for path in paths:
            counts.sparkSession.sparkContext.addFile(path)
    return paths, spans


def _models(paths: list[str], spans: dict[str, dict[int, tuple[int, int]]]) -> list[CharacterModel]:
    """The stored models, mapped from their files."""
    key, a, b = (np.asarray(np.memmap(path, np.int64, "r")) for path in paths)
    out = []
    for own in spans.values():
        seen, context, often = ([slice(*own[3 * k + kind]) for k in range(ORDER)] for kind in range(3))
        out.append(CharacterModel([key[x] for x in seen], [a[x] for x in seen], [key[x] for x in context],
                                  [a[x] for x in context], [b[x] for x in context],
                                  [_discount(int(a[x][0]), int(b[x][0])) for x in often]))
    return out


@dataclass
class Identifier:
    """Models by language, and what the held-out documents taught about their certainty."""

    langs: list[str]
    models: list[CharacterModel]
    sharpness: float = 0.1
    usual: np.ndarray | None = None
    spread: np.ndarray | None = None
    limit: float = np.inf
    #: Where the models are stored, as _store returns it.
    stored: tuple = ()

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of every text under every model, and the texts' lengths in characters."""
        total, size = np.zeros((len(texts), len(self.langs))), np.zeros(len(texts), np.int64)
        for first, last in _batches(texts):
            grams, doc = sequences(texts[first:last])
            different, of = np.unique(grams, return_inverse=True)
            size[first:last] = np.bincount(doc, grams & np.uint64(0xFFFF) != _SPACE, last - first)
            n = np.maximum(np.bincount(doc, minlength=last - first), 1)
            for k, model in enumerate(self.models):
                total[first:last, k] = -np.bincount(doc, model.log_chance(different)[of], last - first) / n
        return total, size

    def excess(self, entropy: np.ndarray, size: np.ndarray, best: np.ndarray) -> np.ndarray:
        """How unusually badly the best model fits, in standard deviations for a text of that length."""
        spread = self.spread[best] * np.sqrt(1 + 200 / np.maximum(size, 1))
        return (entropy[np.arange(len(best)), best] - self.usual[best]) / spread

    def identify(self, texts: list[str]) -> tuple[list, np.ndarray, np.ndarray]:
        """The language, its certainty (0 to 1) and whether the text is rejected as none of them."""
        entropy, size = self.entropies(texts)
        best = entropy.argmin(axis=1)
        lead = (entropy - entropy.min(axis=1)[:, None]) * np.maximum(size, 1)[:, None]
        sure = 1 / np.exp(-np.minimum(lead * self.sharpness, 700)).sum(axis=1)
        refused = np.zeros(len(texts), bool) if self.usual is None else self.excess(entropy, size, best) > self.limit
        empty = size == 0
        return ([None if e else self.langs[k] for k, e in zip(best, empty)],
                np.where(empty, 0.0, sure), refused | empty)


def calibrate(model: Identifier, texts: list[str], langs: list[str]) -> None:
    """Choose the certainty's sharpness and the limit for rejection on held-out texts."""
    known = {lang: k for k, lang in enumerate(model.langs)}
    rows = [(t, known[lang]) for t, lang in zip(texts, langs) if lang in known]
    if not rows:
        return
    entropy, size = model.entropies([t for t, _ in rows])
    right = np.array([k for _, k in rows])
    use = size > 0
    entropy, size, right = entropy[use], size[use], right[use]
    if len(right) == 0:
        return
    lead = (entropy - entropy.min(axis=1)[:, None]) * size[:, None]
    options = [0.01, 0.02, 0.05, 0.1, 0.2, 0.5, 1.0]
    loss = [np.mean(lead[np.arange(len(right)), right] * s + np.log(np.exp(-lead * s).sum(axis=1))) for s in options]
    model.sharpness = options[int(np.argmin(loss))]
    own = entropy[np.arange(len(right)), right]
    middle = [np.median(own[right == k]) if (right == k).any() else np.median(own) for k in range(len(known))]
    model.usual = np.array(middle)
    off = np.abs(own - model.usual[right]) / np.sqrt(1 + 200 / size)
    width = [np.median(off[right == k]) if (right == k).any() else np.median(off) for k in range(len(known))]
    model.spread = np.maximum(1.4826 * np.array(width), 0.01)
    model.limit = max(6.0, 1.5 * float(np.quantile(model.excess(entropy, size, right), 0.999)))


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
          calibration_rows: int = CALIBRATION_ROWS) -> Identifier | None:
    """Learn the languages of ``docs``; rows with a null text or language teach nothing.

    Up to ``calibration_rows`` texts, one in HELD_OUT while they last (chosen by
    the text's hash), set the certainty. Sequences are counted over all others,
    and every language keeps at least one text to count. A model keeps every
    counted sequence. None if nothing can be learned.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null").withColumn("part", F.xxhash64("text"))
    held = F.pmod("part", F.lit(HELD_OUT)) == 0
    sample = rows.where(held).orderBy("part", "lang").limit(calibration_rows).collect()
    if sample:
        last = {r["last"] for r in rows.groupBy("lang").agg(F.max("part").alias("last")).collect()}
        held &= (F.col("part") <= sample[-1]["part"]) & ~F.col("part").isin(*last)
        sample = [r for r in sample if r["part"] not in last]
        rows = rows.where(~held)
    counts = rows.select("text", "lang").mapInArrow(_count, "lang string, gram long, n long").groupBy(
        "lang", "gram").agg(F.sum("n").alias("n")).checkpoint()
    paths, spans = _store(counts)
    if not spans:
        return None
    out = Identifier(list(spans), _models(paths, spans), stored=(paths, spans))
    calibrate(out, [r["text"] for r in sample], [r["lang"] for r in sample])
    return out


def _predict(state: dict):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, spans = state["stored"]
        model = Identifier(models=_models([SparkFiles.get(os.path.basename(p)) for p in paths], spans), **state)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            langs, sure, refused = model.identify(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(sure), pa.array(refused)],
                ["id", "lang", "certainty", "rejected"])

    return run


def identify_languages(docs: DataFrame, model: Identifier | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The language of every whole text; one row per row of ``docs``.

    Returns the id, ``language`` (null if the text is null or has no letter),
    ``certainty`` (0 to 1) and ``rejected``: true if the text fits its best
    language far worse than that language's own texts do, or has no letter.
    Without a model no language is named.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if model is None:
        return rows.select(F.col("id").alias(id_col), F.lit(None).cast("string").alias("language"),
                           F.lit(0.0).alias("certainty"), F.lit(True).alias("rejected"))
    state = {name: value for name, value in vars(model).items() if name != "models"}
    found = rows.mapInArrow(_predict(state), T.StructType([
        T.StructField("id", rows.schema["id"].dataType), T.StructField("lang", T.StringType()),
        T.StructField("certainty", T.DoubleType()), T.StructField("rejected", T.BooleanType())]))
    return found.select(F.col("id").alias(id_col), F.col("lang").alias("language"), "certainty", "rejected")
