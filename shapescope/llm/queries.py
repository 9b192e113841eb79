"""The text operations applied to the tables of a folder, one function per job.

Each function takes (spark, root), reads whole tables of the folder ``root``
and returns a DataFrame.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shapescope.llm import (
    boilerplate,
    decontaminate,
    language,
    main_text,
    manifest,
    mixing,
    near_duplicates,
    outliers,
    pseudonyms,
    quality,
    repeated_passages,
    token_alignment,
    toxicity,
)

PSEUDONYM_KEY = "replace this key with a secret of your own"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group the documents that share four fifths of their five-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"))


def _dealt(parts: int) -> Column:
    """A document's share of the rows, 0 to ``parts`` - 1, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of the rows is held out from training."""
    docs = _table(spark, root, "documents")
    held_out = _dealt(4) == 2
    model = language.train(docs.where(~held_out))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), F.coalesce("language", F.lit("und")).alias("lang_pred"),
                        F.col("certainty").alias("score"), "rejected")


def pseudonymous_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with personal data replaced by format-preserving pseudonyms."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, PSEUDONYM_KEY)


def text_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by fixed rules and by its distance from its language and source."""
    return outliers.judge_texts(_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity; a third of the labels is held out from training."""
    docs = _table(spark, root, "documents")
    held_out = _dealt(3) == 1
    model = toxicity.train(docs, _table(spark, root, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, root, "pages"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document enter a mix of the sources by weight."""
    mixed = mixing.mix_sources(_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that occur in each document, exactly or with small edits."""
    return decontaminate.find_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that its source repeats on many pages."""
    cleaned = boilerplate.drop_boilerplate(_table(spark, root, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_dropped")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality from its text and its metadata."""
    return quality.score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def aligned_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Align every document's tokens under a byte-level BPE and a SentencePiece vocabulary.

    ``tokenizers`` is the folder of the vocabulary files, by default the one
    that TOKENIZER_DIR names. ``groups_sha256`` stands for the aligned ids.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_tokens(
        _table(spark, root, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    groups = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    scored = token_alignment.score_alignments(aligned.withColumn("groups_sha256", groups).drop("groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat 13 words or more of an earlier one, and a digest of the rest."""
    kept = repeated_passages.drop_repeated_passages(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, with every proof tried on a text that may have been altered.

    For a fifth of the documents the text is put into lower case (A to Z only)
    before its proof is checked, which must fail if that changes anything.
    """
    docs = _table(spark, root, "documents")
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "source", manifest.row_digest([*fields, F.col("text")]).alias("leaf"),
                         F.when(_dealt(5) == 0, manifest.row_digest([*fields, lowered])).alias("altered"))
    proven = manifest.prove_rows(leaves, "source", "doc_id")
    folded = manifest.fold(F.coalesce("altered", "leaf"), F.col("proof"))
    return proven.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
