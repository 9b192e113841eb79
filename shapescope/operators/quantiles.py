"""Exact per-group percentiles without sorting or gathering a whole group.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one buffer, and a window sort puts a whole group in one task; both break
on a hot group. Here each wanted order statistic is found by bracket
refinement instead:

1. One aggregation gives each group's count, minimum and maximum, which
   bracket every order statistic.
2. While a bracket still holds more than ``gather_max`` values, a pass
   counts the values in each of ``buckets`` equal-width buckets across the
   bracket (a grouped count with map-side combining, so a hot group is
   spread over all tasks) and narrows the bracket to the bucket holding the
   wanted rank, to that bucket's own minimum and maximum.
3. Once a bracket holds at most ``gather_max`` values they are gathered,
   sorted and indexed: at most ``gather_max`` values reach any one task.

Percentiles interpolate linearly between order statistics at position
``(n - 1) p``, as ``percentile`` and ``quantile_cont`` do.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shapescope.operators.attach import attach
from shapescope.operators.blocks import NUMBERS, matrix, record
from shapescope.operators.materialize import materialize

GATHER_MAX = 50_000
BUCKETS = 1024
#: For values in parts: how many are gathered per bracket at most, and about how many are drawn to narrow one.
PART_GATHER_MAX, SAMPLE = 4096, 1024
#: Places in the sorted sample, from the wanted rank, whose values bracket it.
EDGE_PLACES = np.arange(-64, 65, 8)
# Share of a group's size by which approximate percentiles may be off in rank.
RANK_SLACK = 0.001
#: Per wanted place of a sorted column: the value lies between ``lo`` and ``hi``, as do ``count`` in all, with ``below`` values before them.
BRACKETS = record(col=T.ArrayType(T.IntegerType()), rank=T.ArrayType(T.LongType()), below=T.ArrayType(T.LongType()),
                  count=T.ArrayType(T.LongType()), lo=NUMBERS, hi=NUMBERS)


def stack_values(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Long form: keys, ``col`` (0-based index into ``cols``) and value ``v``."""
    pairs = F.array(*[F.struct(F.lit(i).alias("col"), F.col(c).cast("double").alias("v"))
                      for i, c in enumerate(cols)])
    return df.select(*keys, F.inline(pairs)).where(F.col("v").isNotNull())


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    probs: Sequence[float],
    gather_max: int = GATHER_MAX,
    buckets: int = BUCKETS,
) -> DataFrame:
    """keys, ``col`` (index into ``cols``), ``p`` and the exact percentile ``value``."""
    keys = list(keys)
    return exact_long(stack_values(df, keys, cols), keys, probs, gather_max, buckets)


def exact_long(
    long: DataFrame, keys: Sequence[str], probs: Sequence[float],
    gather_max: int = GATHER_MAX, buckets: int = BUCKETS, slack: float = 0.0,
) -> DataFrame:
    """:func:`exact_percentiles` over long-form values (keys, ``col``, ``v``).

    With ``slack`` nothing is gathered: brackets are refined until they hold
    at most that share of the group's values (or one value), and their lower
    end is the answer.
    """
    keys = list(keys)
    spans = long.groupBy(*keys, "col").agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")
    )

    def inside(brackets: DataFrame) -> DataFrame:
        return attach(long, brackets, [*keys, "col"]).where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))

    def count(brackets: DataFrame) -> DataFrame:
        bucket = F.least(
            F.floor((F.col("v") / 2 - F.col("lo") / 2) / (F.col("hi") / 2 - F.col("lo") / 2)
                    * F.lit(buckets)),
            F.lit(buckets - 1),
        ).cast("int")
        return inside(brackets).withColumn("b", bucket).groupBy(*keys, "col", "rank", "below", "n", "b").agg(
            F.count(F.lit(1)).alias("c"), F.min("v").alias("bmin"), F.max("v").alias("bmax")
        )

    return _search(spans, keys, probs, count, inside, gather_max, slack)


def _brackets_of(width: int, probs: Sequence[float]):
    """The first bracket of every wanted rank, given a group's size: all its values."""

    @F.pandas_udf(BRACKETS)
    def opened(size: pd.Series) -> pd.DataFrame:
        found = []
        for n in size:
            ranks = np.unique([f((n - 1) * p) for p in probs for f in (np.floor, np.ceil)]).astype(np.int64)
            count = width * len(ranks)
            found.append((np.repeat(np.arange(width, dtype=np.int32), len(ranks)), np.tile(ranks, width), np.zeros(count, np.int64),
                          np.full(count, n), np.full(count, -np.inf), np.full(count, np.inf)))
        return pd.DataFrame(found, columns=BRACKETS.names)

    return opened


def _drawn_values(turn: int):
    """Every bracket's values in a part, each taken with the bracket's probability ``share``."""

    @F.pandas_udf(T.ArrayType(NUMBERS))
    def drawn(block: pd.Series, size: pd.Series, cols: pd.Series, lows: pd.Series, highs: pd.Series, shares: pd.Series) -> pd.Series:
        found = []
        for packed, n, *brackets in zip(block, size, cols, lows, highs, shares):
            x, u = matrix(packed, n), np.random.default_rng([turn, crc32(packed)]).random(n)
            found.append([x[col][(x[col] > lo) & (x[col] < hi) & (u < share)] if share > 0 else np.empty(0)
                          for col, lo, hi, share in zip(*brackets)])
        return pd.Series(found)

    return drawn


@F.pandas_udf(T.ArrayType(NUMBERS))
def _edges(samples: pd.Series, rank: pd.Series, below: pd.Series, count: pd.Series) -> pd.Series:
    """A few sampled values on both sides of every wanted rank."""
    found = []
    for sample, *brackets in zip(samples, rank, below, count):
        own = []
        for i, (r, b, n) in enumerate(zip(*brackets)):
            v = np.sort(np.concatenate([part[i] for part in sample]))
            places = int((r - b) / max(n, 1) * len(v)) + EDGE_PLACES
            own.append(np.unique(v[np.clip(places, 0, len(v) - 1)]) if len(v) else v)
        found.append(own)
    return pd.Series(found)


@F.pandas_udf(NUMBERS)
def _ranks(block: pd.Series, size: pd.Series, cols: pd.Series, edges: pd.Series) -> pd.Series:
    """For every bracket's edges, how many of a part's values lie below each, then how many do not lie above."""
    found = []
    for packed, n, col, own in zip(block, size, cols, edges):
        x = np.sort(matrix(packed, n), axis=1)
        found.append(np.concatenate([np.searchsorted(x[c], e, side) for c, e in zip(col, own) for side in ("left", "right")]).astype(float))
    return pd.Series(found)


def _narrowed(slack: float):
    """The brackets between the edges next to the wanted ranks; one that ends on its value holds no others."""

    @F.pandas_udf(BRACKETS)
    def narrowed(of: pd.DataFrame, edges: pd.Series, counts: pd.Series, size: pd.Series) -> pd.DataFrame:
        found = []
        for *brackets, own, ranks, n in zip(*(of[name] for name in BRACKETS.names), edges, counts, size):
            start, rows = 0, []
            for (col, rank, below, count, lo, hi), e in zip(zip(*brackets), own):
                less, most = np.rint(ranks[start:start + 2 * len(e)]).astype(np.int64).reshape(2, -1)
                start += 2 * len(e)
                left, right = int((most <= rank).sum()), int((less <= rank).sum())
                above = below + count
                if left < right:
                    lo = hi = e[left]
                    below, above = rank, rank
                else:
                    if left:
                        lo, below = e[left - 1], most[left - 1]
                    if right < len(e):
                        hi, above = e[right], less[right]
                    if above - below <= slack * n and np.isfinite(lo):
                        hi, above = lo, below
                rows.append((col, rank, below, above - below, lo, hi))
            found.append([np.array(c, kind) for c, kind in zip(zip(*rows), (np.int32, *[np.int64] * 3, float, float))])
        return pd.DataFrame(found, columns=BRACKETS.names)

    return narrowed


def _interpolated(probs: Sequence[float]):
    """The percentiles of a group from its brackets and the values in them."""

    @F.pandas_udf(T.ArrayType(record(col=T.IntegerType(), p=T.DoubleType(), value=T.DoubleType())))
    def percentiles(of: pd.DataFrame, values: pd.Series, size: pd.Series) -> pd.Series:
        found = []
        for *brackets, parts, n in zip(*(of[name] for name in BRACKETS.names), values, size):
            at = {}
            for i, (col, rank, below, count, lo, _) in enumerate(zip(*brackets)):
                at[col, rank] = np.sort(np.concatenate([part[i] for part in parts]))[rank - below] if count else lo
            rows = []
            for col in dict.fromkeys(brackets[0]):
                for p in probs:
                    place = (n - 1) * p
                    low, high = at[col, int(np.floor(place))], at[col, int(np.ceil(place))]
                    share = place - np.floor(place)
                    rows.append({"col": int(col), "p": p, "value": low + share * (high - low) if share > 0 else low})
            found.append(rows)
        return pd.Series(found)

    return percentiles


def exact_parts(parts: DataFrame, keys: Sequence[str], width: int, probs: Sequence[float],
                gather_max: int = PART_GATHER_MAX, slack: float = 0.0) -> DataFrame:
    """:func:`exact_long` over packed values: the keys, ``size`` and ``block``, a matrix with ``width`` rows.

    ``col`` counts the rows of the matrix. See :mod:`shapescope.operators.blocks`.
    Brackets end on values drawn at random near the wanted rank, and all values
    are counted against these. So a pass narrows a bracket about a hundredfold
    however the values are spread, and far strays do not slow it. With
    ``slack``, brackets that hold at most that share of the group's values are
    answered by their lower end.
    """
    keys, few = list(keys), parts.sparkSession.sparkContext.defaultParallelism
    # Tables with one row per group are small: they need no more tasks than there are cores.
    state = materialize(parts.groupBy(*keys).agg(F.sum("size").alias("n")).select(
        *keys, "n", _brackets_of(width, probs)("n").alias("of")).repartition(few, *keys))

    def values(brackets: DataFrame, share: Column, turn: int) -> DataFrame:
        """The brackets with ``values``, those drawn from every part."""
        wanted = brackets.select(*keys, "of.col", "of.lo", "of.hi", F.transform("of.count", share).alias("share"))
        drawn = attach(parts, wanted, keys).select(
            *keys, _drawn_values(turn)("block", "size", "col", "lo", "hi", "share").alias("drawn"))
        return brackets.join(drawn.where(F.exists("drawn", lambda v: F.size(v) > 0)).groupBy(*keys).agg(
            F.collect_list("drawn").alias("values")), keys, "left")

    def wide(count: Column) -> Column:
        return count > gather_max

    turn = 0
    while not (open_ := state.where(F.exists("of.count", wide))).isEmpty():
        turn += 1
        sampled = values(open_, lambda count: F.when(wide(count), SAMPLE / count).otherwise(0.0), turn).where("values IS NOT NULL")
        edged = materialize(sampled.select(*keys, _edges("values", "of.rank", "of.below", "of.count").alias("edges")).repartition(few, *keys))
        # Kept, since both halves of the next state read it.
        ranks = materialize(attach(parts, edged.join(open_.select(*keys, "of.col"), keys), keys).select(
            *keys, _ranks("block", "size", "col", "edges").alias("ranks")).groupBy(*keys).agg(
            vector_to_array(Summarizer.sum(array_to_vector("ranks"))).alias("ranks")).repartition(few, *keys))
        found = state.join(edged, keys, "left").join(ranks, keys, "left")
        state = materialize(found.where("ranks IS NOT NULL").select(
            *keys, "n", _narrowed(slack)("of", "edges", "ranks", "n").alias("of")).unionByName(
            found.where("ranks IS NULL").select(*keys, "n", "of")).repartition(few, *keys))
    full = values(state, lambda count: F.when(count > 0, 1.0).otherwise(0.0), 0)
    return full.select(*keys, F.inline(_interpolated(probs)("of", F.coalesce("values", F.array()), "n")))


def _search(spans: DataFrame, keys: list[str], probs: Sequence[float], count: Callable[[DataFrame], DataFrame],
            inside: Callable[[DataFrame], DataFrame], gather_max: int, slack: float) -> DataFrame:
    """Refine brackets from ``spans``; ``count`` fills their buckets and ``inside`` lists their values."""
    tkeys = [*keys, "col", "rank"]
    wanted = F.array(*[F.lit(float(p)) for p in probs])
    per_p = spans.select(*keys, "col", "n", "lo", "hi", F.explode(wanted).alias("p"))
    per_p = per_p.withColumn("pos", (F.col("n") - 1).cast("double") * F.col("p"))
    ranks = per_p.select(
        *keys, "col", "lo", "hi", "n",
        F.explode(F.array_distinct(F.array(F.floor("pos"), F.ceil("pos")))).alias("rank"),
    ).distinct()
    state = materialize(
        ranks.select(
            *keys, "col", F.col("rank").cast("long").alias("rank"), "lo", "hi",
            F.lit(0).cast("long").alias("below"), F.col("n").alias("cnt"), "n",
        )
    )

    most = F.greatest(F.lit(1.0), F.col("n") * slack) if slack else F.lit(gather_max)
    # The ends of an open bracket fall into its first and last bucket, so every
    # pass divides its width by the number of buckets at least.
    while True:
        open_ = state.where((F.col("cnt") > most) & (F.col("hi") > F.col("lo")))
        if open_.isEmpty():
            break
        counts = count(open_)
        w = Window.partitionBy(*tkeys).orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
        cum = counts.withColumn("cum", F.sum("c").over(w))
        hit = cum.where(
            (F.col("below") + F.col("cum") > F.col("rank"))
            & (F.col("below") + F.col("cum") - F.col("c") <= F.col("rank"))
        ).select(
            *tkeys, F.col("bmin").alias("lo"), F.col("bmax").alias("hi"),
            (F.col("below") + F.col("cum") - F.col("c")).alias("below"), F.col("c").alias("cnt"), "n",
        )
        kept = state.join(open_.select(*tkeys), tkeys, "left_anti")
        state = materialize(kept.unionByName(hit))

    done = F.lit(True) if slack else F.col("hi") == F.col("lo")
    settled = state.where(done).select(*tkeys, F.col("lo").alias("value"))
    pending = state.where(~done)
    gathered = (
        inside(pending)
        .groupBy(*tkeys, "below")
        .agg(F.sort_array(F.collect_list("v")).alias("vals"))
        .select(*tkeys, F.element_at("vals", (F.col("rank") - F.col("below") + 1).cast("int"))
                .alias("value"))
    )
    stats = settled.unionByName(gathered)

    lo_r = stats.select(*keys, "col", F.col("rank").alias("r_lo"), F.col("value").alias("v_lo"))
    hi_r = stats.select(*keys, "col", F.col("rank").alias("r_hi"), F.col("value").alias("v_hi"))
    out = (
        per_p.select(*keys, "col", "p", "pos")
        .withColumn("r_lo", F.floor("pos").cast("long"))
        .withColumn("r_hi", F.ceil("pos").cast("long"))
        .join(lo_r, [*keys, "col", "r_lo"])
        .join(hi_r, [*keys, "col", "r_hi"])
    )
    frac = F.col("pos") - F.col("r_lo").cast("double")
    return out.select(
        *keys, "col", "p",
        F.when(frac > 0, F.col("v_lo") + frac * (F.col("v_hi") - F.col("v_lo")))
        .otherwise(F.col("v_lo")).alias("value"),
    )


def approx_percentiles(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str], probs: Sequence[float],
    slack: float = RANK_SLACK,
) -> DataFrame:
    """As :func:`exact_percentiles`, off by at most ``slack`` of the group's size in rank.

    No group is sorted or gathered, whatever its size. Groups of up to
    1 / ``slack`` values get the exact percentile.
    """
    keys = list(keys)
    return exact_long(stack_values(df, keys, cols), keys, probs, slack=slack)
