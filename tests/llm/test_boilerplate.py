"""Lines that a site repeats are cut; lines of its own pages stay."""

from __future__ import annotations

from shapescope.llm import boilerplate


def texts(spark, rows: list[tuple]) -> dict:
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    return {r["doc_id"]: r["text"] for r in boilerplate.drop_boilerplate(docs).collect()}


def test_line_on_a_fiftieth_of_a_large_site(spark):
    rows = [(k, "a", f"Own line {k}.\nShared by two {k // 2}." + "\nAll rights reserved." * (k % 50 == 0))
            for k in range(1000)]
    assert texts(spark, rows) == {k: f"Own line {k}.\nShared by two {k // 2}." for k in range(1000)}
