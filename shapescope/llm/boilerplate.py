"""Removing lines that a site repeats over its pages.

For every site, the number of its different pages that contain a line is
divided by the number of its different pages. Lines above a ratio are the
site's boilerplate and are cut from all its pages. All of it is built-in
DataFrame functions; lines travel as 64-bit hashes, texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapescope.llm.joins import attach, unused

RATIO = 0.01
MIN_PAGES = 3

_HAS_WORD = r"[^\x20\x09-\x0D]"


def _key(line):
    return F.xxhash64(F.trim(line))


def site_boilerplate(pages: DataFrame, site_col: str = "source", text_col: str = "text",
                     ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """The boilerplate of every site: one row per site, with the hashes of its lines.

    A page delivered several times counts once. A page has few lines on
    average, so at most (mean lines per page / ``ratio``) lines of a site can
    exceed the ratio: the list of a site stays short however large the site is.
    """
    seen = pages.where(F.col(text_col).isNotNull()).select(
        F.col(site_col).alias("site"), F.xxhash64(text_col).alias("page"), F.col(text_col).alias("text"))
    lines = F.array_distinct(F.transform(
        F.filter(F.split("text", "\n"), lambda x: x.rlike(_HAS_WORD)), _key))
    counts = (
        seen.select("site", "page", F.explode(lines).alias("line")).distinct()
        .groupBy("site", "line").count().where(F.col("count") >= min_pages)
    )
    totals = seen.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages"))
    totals = totals.withColumnRenamed("site", "of_site")
    return (
        counts.join(totals, counts["site"].eqNullSafe(totals["of_site"]))
        .where(F.col("count") > ratio * F.col("pages"))
        .groupBy("site").agg(F.collect_set("line").alias("boilerplate"))
    )


def drop_boilerplate(pages: DataFrame, site_col: str = "source", text_col: str = "text",
                     ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` without their sites' boilerplate lines; adds ``n_lines`` and ``n_dropped``.

    A line is boilerplate of a site if more than ``ratio`` of the site's
    different pages, and at least ``min_pages``, contain it. Blanks around a
    line do not count, and blank lines are never dropped. A page that would lose all its
    words is left whole: repeated pages are the business of de-duplication.
    Rows without a site form one site. A null text stays null with no lines.
    Both added columns replace columns of the same name.
    """
    listed, left = unused(pages, "_boilerplate"), unused(pages, "_kept")
    found = site_boilerplate(pages, site_col, text_col, ratio, min_pages).select(
        F.col("site").alias(site_col), F.col("boilerplate").alias(listed))
    joined = attach(pages, found, [site_col])
    lines = F.split(text_col, "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains(listed, _key(x)) | ~x.rlike(_HAS_WORD))
    kept = F.when(F.col(listed).isNull(), lines).otherwise(kept)
    joined = joined.withColumn(left, kept)
    whole = ~F.exists(left, lambda x: x.rlike(_HAS_WORD))
    joined = joined.withColumn(left, F.when(whole, lines).otherwise(F.col(left)))
    return joined.withColumns({
        "n_lines": F.when(F.col(text_col).isNull(), 0).otherwise(F.size(lines)),
        "n_dropped": F.when(F.col(text_col).isNull(), 0).otherwise(F.size(lines) - F.size(left)),
    }).withColumn(text_col, F.array_join(left, "\n")).drop(left, listed)
