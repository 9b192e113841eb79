"""Mixing sources to target weights by balanced sampling (the cube method).

Every document of a source has the same rate, target / source size. Its whole
part gives copies that are taken for certain; its fraction is an inclusion
probability. The flight phase moves probabilities, three documents at a time,
along the direction that changes neither the expected number of documents nor
the expected number of words, until one of the three is decided. It runs in
blocks of a source, which leave two open documents at most; those meet again in
larger blocks, until a source has one block. There a dozen documents of all sizes
are landed together: all choices are tried, and the one whose words come nearest
to what is expected is taken.
"""

from __future__ import annotations

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shapescope.llm.joins import attach
from shapescope.llm.text import WORD

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL = 1.5
MOST = 2.0
BLOCK = 2000
LANDING = 12
_OPEN = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL,
                   most: float = MOST) -> DataFrame:
    """Give every source its target in words.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources take
    the weights in turn, by code point, null last, and share ``total`` times all
    words. A target stops at ``most`` times its source; what is over is shared
    again by weight among the others until none is above.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    listed = sizes.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    ).withColumn("most", F.col("source_size") * most).checkpoint()
    wanted = total * (listed.agg(F.sum("source_size")).first()[0] or 0)
    rate = 0.0
    while True:
        full = F.col("most") <= rate * F.col("weight")
        fixed, open_weight = listed.agg(
            F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            break
        after = (wanted - (fixed or 0.0)) / open_weight
        if after <= rate * (1 + 1e-12):
            break
        rate = after
    return listed.select("source", "source_size",
                         F.least("most", F.lit(rate) * F.col("weight")).alias("target"))


def flight(chance: list[float], size: list[float], rng: np.random.Generator) -> list[int]:
    """Decide all but two of the documents at most; ``chance`` is changed in place.

    Returns the places that are still open. The sums of ``chance`` and of
    ``chance`` x ``size`` stay as they were.
    """
    held: list[int] = []
    draws = iter(rng.random(2 * len(chance) + 1).tolist())
    for k in range(len(chance)):
        if not _OPEN < chance[k] < 1 - _OPEN:
            chance[k] = round(chance[k])
            continue
        held.append(k)
        if len(held) < 3:
            continue
        a, b, c = held
        move = (size[c] - size[b], size[a] - size[c], size[b] - size[a])
        if not any(move):
            move = (1.0, -1.0, 0.0)
        ahead = min(((1 - chance[i]) / m if m > 0 else chance[i] / -m) for i, m in zip(held, move) if m)
        back = min((chance[i] / m if m > 0 else (1 - chance[i]) / -m) for i, m in zip(held, move) if m)
        step = ahead if next(draws) * (ahead + back) < back else -back
        for i, m in zip(held, move):
            chance[i] = min(1.0, max(0.0, chance[i] + step * m))
        for i in held:
            if not _OPEN < chance[i] < 1 - _OPEN:
                chance[i] = round(chance[i])
        held = [i for i in held if 0 < chance[i] < 1]
    return held


def land(chance: list[float], size: list[float], left: list[int]) -> None:
    """Decide the last open documents: the choice whose words come nearest to what is expected."""
    choices = np.array(list(product((0.0, 1.0), repeat=len(left))))
    sizes, expected = np.array([size[k] for k in left]), np.array([chance[k] for k in left])
    words = np.abs((choices - expected) @ sizes) / max(sizes.mean(), 1.0) if left else np.zeros(1)
    documents = np.abs((choices - expected).sum(axis=1))
    for k, taken in zip(left, choices[np.argmin(words + 0.001 * documents)].tolist()):
        chance[k] = taken


def _fly(seed: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        # Only the numbers that decide become pandas columns: a null beside it would round a long id.
        rows = table.select(["size", "draw", "chance", "blocks"]).to_pandas().sort_values(
            ["size", "draw"], ascending=[False, True], kind="stable")
        table, rows = table.take(pa.array(rows.index)), rows.reset_index(drop=True)
        chance, size = rows["chance"].tolist(), rows["size"].astype(float).tolist()
        rng = np.random.default_rng([seed, zlib.crc32(repr([k.as_py() for k in key]).encode())])
        # The last block keeps a few documents of all sizes to land together with the open ones.
        last = rows["blocks"].iloc[0] == 1
        kept = set(np.linspace(0, len(rows) - 1, min(LANDING, len(rows))).astype(int).tolist()) if last else set()
        flying = [k for k in range(len(rows)) if k not in kept]
        moved = [chance[k] for k in flying]
        left = flight(moved, [size[k] for k in flying], rng)
        for k, p in zip(flying, moved):
            chance[k] = p
        if last:
            land(chance, size, sorted(kept | {flying[k] for k in left}))
        return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(chance, pa.float64())).drop_columns(
            ["block", "blocks"])

    return run


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: tuple[float, ...] = WEIGHTS,
                total: float = TOTAL, most: float = MOST, seed: int = 17,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """How often each document enters the mix; one row per row of ``docs``.

    Returns the id, ``source``, ``size`` (words; 0 for a null text),
    ``source_size``, ``target`` (see :func:`source_targets`), ``copies`` and
    ``taken`` = ``copies`` x ``size``. A source's taken words come near its
    target (within half a document, as a rule far nearer), up to ``most`` copies of a document are
    taken, and reruns agree. Documents without words have no copies. Rows that
    repeat an id are documents of their own. ``most`` is a whole number. The
    columns ``keep`` of ``docs`` come last.
    """
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"), *keep).checkpoint()
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, total, most)
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = attach(sized, targets, ["source"]).withColumn("rate", rate).select(
        "id", "source", "size", "source_size", "target",
        F.floor(F.col("rate") + _OPEN).alias("certain"),
        F.greatest(F.lit(0.0), F.col("rate") - F.floor(F.col("rate") + _OPEN)).alias("chance"),
        F.xxhash64("id", "size", F.lit(seed)).alias("draw"), *keep)
    is_open = (F.col("chance") > _OPEN) & (F.col("chance") < 1 - _OPEN)
    done, rows, level = [rows.where(~is_open)], rows.where(is_open), 0
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema.fields])
    while True:
        counts = rows.groupBy("source").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).checkpoint()
        blocks = counts.agg(F.max("blocks")).first()[0]
        if blocks is None:
            break
        placed = attach(rows, counts, ["source"]).withColumn(
            "block", F.pmod(F.xxhash64("draw", F.lit(level)), F.col("blocks")))
        flown = placed.groupBy("source", "block").applyInArrow(_fly(seed + level), T.StructType(
            schema.fields)).checkpoint()
        done.append(flown.where(~is_open))
        if blocks == 1:
            break
        rows, level = flown.where(is_open), level + 1
    out = done[0]
    for part in done[1:]:
        out = out.unionAll(part)
    copies = F.col("certain") + F.round("chance").cast("long")
    return out.select(F.col("id").alias(id_col), "source", "size", "source_size", "target",
                      copies.alias("copies"), (copies * F.col("size")).alias("taken"), *keep)
