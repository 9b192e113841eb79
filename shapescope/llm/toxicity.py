"""Toxicity from a weighted lexicon, matched by an Aho-Corasick automaton.

Letters that look alike, accents and digits used as letters are folded first,
in texts and lexicon alike. Labelled documents teach further words and all
weights. A text's matched weight is set against its length and turned into a
probability. Words inside an exception phrase do not count.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shapescope.llm.logistic import Logistic, fit_logistic

#: Insults to start from, before labels teach more.
LEXICON = ("idiot", "moron", "imbecile", "loser", "scum", "trash", "stupid", "worthless", "pathetic",
           "dumbass", "bastard", "scumbag", "degenerate", "subhuman", "vermin", "retard")
#: Harmless phrases that contain a word of the lexicon.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "take out the trash", "idiot proof", "stupid mistake")

#: Characters that pass for Latin letters: Cyrillic, Greek, digits and signs.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o",
    "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "ԁ": "d", "ԛ": "q", "ԝ": "w",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
    "l": "i", "|": "i",
}

FIT_ROWS = 20_000
DEFAULT_WEIGHT = 3.0
LEAST_TEXTS = 5
#: A learned word is at least e^5, about 150, times as common in toxic texts.
LEAST_ODDS = 5.0


def _fold_table() -> np.ndarray:
    """One character for each of the basic plane; blanks and signs become a space."""
    out = np.full(1 << 16, 32, np.uint32)
    for c in range(1 << 16):
        if 0xD800 <= c < 0xE000:
            continue
        s = chr(c)
        if not (s.isalnum() or s in LOOKALIKES):
            continue
        s = unicodedata.normalize("NFKD", s)[0].lower()[0]
        out[c] = ord(LOOKALIKES.get(s, s))
    return out


_FOLD = _fold_table()


def fold(text: str) -> str:
    """Fold look-alike characters; the result has as many characters as ``text``."""
    full = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _FOLD[np.minimum(full, 0xFFFF)].tobytes().decode("utf-32-le", "surrogatepass")


def _automaton(weights: dict[str, float], exceptions: tuple[str, ...]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for word, weight in weights.items():
        found.add_word(f" {word} ", (len(word), weight))
    for phrase in exceptions:
        found.add_word(f" {phrase} ", (len(phrase), 0.0))
    found.make_automaton()
    return found


def matched(texts: list[str], weights: dict[str, float], exceptions: tuple[str, ...]) -> np.ndarray:
    """Per text: the summed weight of its lexicon words, their number, and the number of all words."""
    out = np.zeros((len(texts), 3))
    if not weights:
        return out
    automaton = _automaton(weights, exceptions)
    for k, text in enumerate(texts):
        words = fold(text).split()
        out[k, 2] = len(words)
        hits, spared = [], []
        for end, (size, weight) in automaton.iter(f" {' '.join(words)} "):
            (hits if weight else spared).append((end - size, end, weight))
        for first, last, weight in hits:
            if not any(a <= first and last <= b for a, b, _ in spared):
                out[k, 0] += weight
                out[k, 1] += 1
    return out


def features(found: np.ndarray) -> np.ndarray:
    """Whether anything matched, and the matched weight per length (log scale)."""
    return np.column_stack([found[:, 0] > 0, np.log1p(found[:, 0] / np.sqrt(found[:, 2] + 100))])


@dataclass
class ToxicityModel:
    """A folded lexicon with weights, exception phrases, and the probability they lead to."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    curve: Logistic

    def score(self, texts: list[str]) -> np.ndarray:
        return self.curve.chance(features(matched(texts, self.weights, self.exceptions)))


def weigh(counts: dict[str, tuple[int, int]], n_toxic: int, n_clean: int,
          lexicon: tuple[str, ...] = LEXICON) -> dict[str, float]:
    """Weights of folded words, from the numbers of toxic and of clean texts that have each.

    A word joins the lexicon if at least LEAST_TEXTS toxic texts have it, more
    than clean ones do, and its log odds exceed five standard errors and LEAST_ODDS. A
    word of ``lexicon`` in fewer texts keeps DEFAULT_WEIGHT.
    """
    weights = {fold(w): DEFAULT_WEIGHT for w in lexicon}
    for word, (a, b) in counts.items():
        odds = np.log((a + 0.5) / (n_toxic - a + 0.5)) - np.log((b + 0.5) / (n_clean - b + 0.5))
        error = np.sqrt(1 / (a + 0.5) + 1 / (b + 0.5))
        if word in weights and a + b >= 3:
            weights[word] = max(float(odds), 0.0)
        elif a >= LEAST_TEXTS and a > b and odds > max(5 * error, LEAST_ODDS) and len(word) > 2:
            weights[word] = float(odds)
    return {w: x for w, x in weights.items() if x > 0}


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every text's words; of toxic texts with the words around them and the text's id."""
    for batch in batches:
        found, clean = set(), Counter()
        for text, label, of in zip(*(c.to_pylist() for c in batch.columns)):
            words = fold(text).split()
            if label:
                found.update((w, f"{a} {b}", of) for w, a, b in zip(words, ["", *words[:-1]], [*words[1:], ""]))
            else:
                clean.update(set(words))
        rows = [(*x, 0) for x in found] + [(w, None, None, n) for w, n in clean.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                (pa.string(), pa.string(), pa.int64(), pa.int64()))],
            ["word", "around", "text", "clean"])


def _match(weights: dict[str, float], exceptions: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = matched(batch.column(0).to_pylist(), weights, exceptions)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), *(pa.array(c) for c in found.T)], ["label", "weight", "hits", "words"])

    return run


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", fit_rows: int = FIT_ROWS, lexicon: tuple[str, ...] = LEXICON,
          exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Learn words, weights and the probability curve from labelled documents.

    At most ``fit_rows`` of them are used, those with the lowest hashed ids.
    Null texts and labels other than 0 and 1 teach nothing. Without labels of
    both kinds a text without a match gets 5% and one with a match 95%.
    """
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(
        "id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label")).orderBy(
        F.xxhash64("id"), "id").limit(fit_rows)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), "id").where("text is not null").select("text", "label", F.xxhash64("id").alias("of")).checkpoint()
    n = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    n_toxic, n_clean = n.get(1, 0), n.get(0, 0)
    # Near copies of a toxic text have the same words in the same places: they are one witness.
    counts = rows.mapInArrow(_count_words, "word string, around string, text long, clean long").groupBy(
        "word", "around").agg(F.min("text").alias("text"), F.sum("clean").alias("clean")).groupBy("word").agg(
        F.count_distinct("text").alias("toxic"), F.sum("clean").alias("clean"))
    # Rarer words cannot reach the evidence that `weigh` asks for.
    known = [fold(w) for w in lexicon]
    counts = counts.where((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") > F.col("clean")) | F.col("word").isin(known))
    weights = weigh({r["word"]: (r["toxic"], r["clean"]) for r in counts.collect()}, n_toxic, n_clean, lexicon)
    folded = tuple(" ".join(fold(e).split()) for e in exceptions)
    if n_toxic and n_clean:
        seen = rows.mapInArrow(_match(weights, folded), "label int, weight double, hits double, words double").toArrow()
        found = np.column_stack([seen[c].to_numpy() for c in ("weight", "hits", "words")])
        label = seen["label"].to_numpy().astype(float)
        order = np.lexsort([label, *found.T])
        curve = fit_logistic(features(found[order]), label[order])
    else:
        curve = Logistic(np.zeros(2), np.ones(2), np.array([-3.0, 6.0, 0.0]))
    return ToxicityModel(weights, folded, curve)


def _score(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(texts))], ["id", "score"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The chance that each whole text is toxic: the id and ``score``, one row per row of ``docs``.

    Null and empty texts are scored as texts without a match.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = rows.mapInArrow(_score(model), T.StructType([
        T.StructField("id", rows.schema["id"].dataType), T.StructField("score", T.DoubleType())]))
    return scored.select(F.col("id").alias(id_col), "score")
