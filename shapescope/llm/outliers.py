"""Quality rules for texts: fixed rules, then robust multivariate outliers.

Texts are described by a few statistics. For every language and source, a
minimum-covariance-determinant estimate gives the centre and covariance of
the three quarters of its texts that lie closest together. Texts whose
Mahalanobis distance from them is too large are rejected. Everything is
built-in DataFrame functions; no text leaves its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapescope.llm.joins import attach

SYMBOLS = "#*$%&|<>"
SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5
PLACE_BITS = 24
CORE = 0.75
STEPS = 4
#: Four normal statistics exceed it five times in a million texts.
CUTOFF = 30.0
BORROWED = 20.0

#: The statistics that are compared, and the least spread that each is given:
#: differences below it say nothing about quality, even where all texts agree.
STATISTICS = {
    "word_length": ("ln(word_chars / n_words)", 0.15),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.04),
    "line_repeats": ("sqrt(n_dup_lines / (n_words / 10 + 5))", 0.12),
    "word_repeats": ("sqrt(n_repeat_words / n_words)", 0.12),
}


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _again(values: Column, same) -> Column:
    """The elements of a sorted array that are the ``same`` as a neighbour."""
    return F.filter(values, lambda x, i: (i > 0) & same(x, F.get(values, F.greatest(i - 1, F.lit(0))))
                    | F.coalesce(same(x, F.get(values, i + 1)), F.lit(False)))


def _covered(hashes: Column) -> Column:
    """The number of words in windows whose hash occurs twice or more."""
    high, low = F.lit(-(1 << PLACE_BITS)), F.lit((1 << PLACE_BITS) - 1)

    def candidates(packed: Column) -> Column:
        """Windows that agree in the upper bits of their hashes, with the whole hash."""
        close = _again(packed, lambda x, y: x.bitwiseXOR(y).bitwiseAND(high) == 0)
        return F.sort_array(F.transform(close, lambda x: F.struct(
            F.get(hashes, x.bitwiseAND(low).cast("int")).alias("hash"), x.bitwiseAND(low).cast("int").alias("at"))))

    def words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda x, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

    # Plain numbers sort much faster than pairs, so the hash's upper bits and the place share one.
    packed = F.sort_array(F.transform(hashes, lambda x, i: x.bitwiseAND(high).bitwiseOR(i.cast("long"))))
    return _let(packed, lambda p: _let(candidates(p), lambda marked: _let(
        F.sort_array(F.transform(_again(marked, lambda x, y: x["hash"] == y["hash"]), lambda x: x["at"])), words)))


def _repeated(words: Column) -> Column:
    """How many of ``words`` lie in five-word windows found twice or more."""
    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                           lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))))

    return F.when(F.size(words) <= WINDOW, 0).otherwise(
        _let(F.transform(words, lambda w: F.xxhash64(w)), lambda each: _let(windows(each), lambda h: F.when(
            F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_covered(h)))))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that the rules use to ``docs``; a null text counts as empty.

    Adds ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in five-word windows found twice or more).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = _let(F.filter(F.split(text, SPACE), lambda w: w != ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated(words).cast("long").alias("n_repeat_words")))
    return docs.select("*", F.inline(F.array(counts)))


def _moments(names: list[str]) -> list[Column]:
    return [F.count("*").alias("n"), *(F.avg(a).alias(f"m_{a}") for a in names), *(
        F.coalesce(F.covar_pop(a, b), F.lit(0.0)).alias(f"c_{a}_{b}")
        for i, a in enumerate(names) for b in names[:i + 1])]


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance from the group's centre, given the factor of its covariance."""
    solved: list[Column] = []
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"m_{a}")
        for k, b in enumerate(names[:i]):
            rest = rest - F.col(f"l_{a}_{b}") * solved[k]
        solved.append(rest / F.col(f"l_{a}_{a}"))
    return sum((z * z for z in solved), F.lit(0.0))


def _factors(groups: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Cholesky factors of the groups' covariances, in columns ``l_*``."""
    for i, a in enumerate(names):
        for j, b in enumerate(names[:i + 1]):
            rest = F.col(f"c_{a}_{b}")
            for c in names[:j]:
                rest = rest - F.col(f"l_{a}_{c}") * F.col(f"l_{b}_{c}")
            value = F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l_{b}_{b}")
            groups = groups.withColumn(f"l_{a}_{b}", value)
    return groups.select(*keys, *(f"m_{a}" for a in names),
                         *(f"l_{a}_{b}" for i, a in enumerate(names) for b in names[:i + 1]))


def robust_distances(rows: DataFrame, keys: list[str], spreads: dict[str, float], core: float = CORE,
                     steps: int = STEPS) -> DataFrame:
    """Add ``distance``, the squared robust Mahalanobis distance of each row within its group.

    ``spreads`` names the columns and the least spread of each. A row without
    values keeps a null distance. Groups borrow from the centre and
    covariance of all rows as if BORROWED rows had them, so small groups are
    judged like the rest and large ones by themselves.
    """
    names = list(spreads)
    usual = [F.percentile_approx(a, 0.5, 1000).alias(f"m_{a}") for a in names]
    groups = rows.groupBy(*keys).agg(*usual)
    for a, least in spreads.items():
        for b in names[:names.index(a) + 1]:
            groups = groups.withColumn(f"l_{a}_{b}", F.lit(least if a == b else 0.0))
    for _ in range(steps):
        measured = attach(rows, groups, keys).withColumn("distance", _distance(names)).select(
            *keys, *names, "distance")
        # Texts that tie with the last one inside belong to the core as well.
        edge = measured.groupBy(*keys).agg(F.percentile_approx("distance", core, 1000).alias("edge"))
        inside = attach(measured, edge, keys).where("distance <= edge")
        found = inside.groupBy(*keys).agg(*_moments(names)).checkpoint()
        whole = inside.agg(*_moments(names)).first()
        share = F.col("n") / (F.col("n") + BORROWED)
        blend = {f"m_{a}": share * F.col(f"m_{a}") + (1 - share) * F.lit(float(whole[f"m_{a}"] or 0)) for a in names}
        for i, a in enumerate(names):
            for b in names[:i + 1]:
                floor = spreads[a] ** 2 if a == b else 0.0
                blend[f"c_{a}_{b}"] = share * F.col(f"c_{a}_{b}") + (1 - share) * F.lit(
                    float(whole[f"c_{a}_{b}"])) + floor
        groups = _factors(found.withColumns(blend), keys, names)
    return attach(rows, groups, keys).withColumn("distance", _distance(names)).drop(
        *(f"m_{a}" for a in names), *(f"l_{a}_{b}" for i, a in enumerate(names) for b in names[:i + 1]))


def judge_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                source_col: str = "source", cutoff: float = CUTOFF) -> DataFrame:
    """Apply the rules to every text; one row per row of ``docs``.

    Returns the id, the counts of :func:`text_statistics`, ``base_failed``
    (fewer than ten words, or over a fifth of the words in repeated windows),
    ``distance`` (null for texts that failed) and ``kept``: the text passed and
    its squared robust distance within its language and source is at most
    ``cutoff``. Rows without a language or source form groups of their own.
    Null and empty texts fail.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                       F.col(text_col).alias("text"))
    counted = text_statistics(rows).drop("text").withColumn("base_failed", failed).checkpoint()
    passed = counted.where(~F.col("base_failed")).withColumns({a: F.expr(x) for a, (x, _) in STATISTICS.items()})
    spreads = {a: least for a, (_, least) in STATISTICS.items()}
    judged = robust_distances(passed, ["lang", "source"], spreads).drop(*STATISTICS)
    out = judged.unionByName(counted.where("base_failed").withColumn("distance", F.lit(None).cast("double")))
    return out.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                      "n_repeat_words", "base_failed", "distance",
                      F.coalesce(F.col("distance") <= cutoff, F.lit(False)).alias("kept"))
