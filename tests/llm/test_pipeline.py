"""The stages of the corpus pipeline, chained over a small table with nulls and copies."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_whole_clean_documents(spark, sf0001, scratch):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = spark.createDataFrame(
        [(10**6, None, None, None, None), (10**6 + 1, "", "en", "src0", 0)], docs.schema)
    docs.union(odd).write.parquet(f"{scratch}/documents.parquet")
    for name in ("labels", "benchmark"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{scratch}/{name}.parquet")
    mixed = corpus_pipeline.run(spark, scratch)
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    after = mixed.collect()
    assert mixed.columns == [*docs.columns, "copies"]
    assert len({r["doc_id"] for r in after}) == len(after) > 0.5 * len(before)
    assert all(r["copies"] in (1, 2) and set(r["text"].split("\n")) <= set(before[r["doc_id"]].split("\n"))
               for r in after)
    items = [r["text"] for r in spark.read.parquet(f"{scratch}/benchmark.parquet").collect()]
    assert not any(item in r["text"] for r in after for item in items)


def test_mix_counts_rows_with_null_and_repeated_ids_by_themselves(spark, scratch):
    rows = [(None if k < 20 else 7 if k < 40 else k, f"w{k} " * 10, "en", "a", 40) for k in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/docs")
    mixed = corpus_pipeline.mix_by_source(spark, spark.read.parquet(f"{scratch}/docs"), scratch).collect()
    # One source takes one and a half times its words: every row once or twice, 90 in all.
    assert sorted(r["text"] for r in mixed) == sorted(r[1] for r in rows)
    assert {r["copies"] for r in mixed} <= {1, 2} and sum(r["copies"] for r in mixed) == 90
