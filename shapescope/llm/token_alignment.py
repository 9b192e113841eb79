"""Aligning the tokens that two tokenizers make of the same text.

Both tokenizers cover a text from its first byte to its last, so every token
is an interval of bytes. The intervals of both are sorted together by start,
and the running maximum of their ends is kept: where a token starts at that
maximum, nothing reaches across, and a new group begins. Inside a group the
overlaps are expanded to links, one for every pair of tokens that share a
byte. Counted over a corpus, links show which token of one vocabulary stands
for which of the other.

Texts are encoded with a leading space, so that a first word is treated like
any other. The first tokenizer is a byte-level BPE (a ``tokenizers`` JSON
file), the second a SentencePiece model.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shapescope.operators.materialize import work_dir

#: How a byte-level BPE cuts a text into words before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 1 << 18
#: Pairs that are broadcast with their counts: at most so many can each hold that share of all links.
FREQUENT = 1 << 20

_GAP = re.compile(r"(?<=\S) (?=\S)")
_LONG_WORD = re.compile(r"\S{1024}|\s{1024}")


def pieces(text: str, size: int = CHUNK_CHARS) -> list[str]:
    """Cut a long text at single spaces between words, about every ``size`` characters.

    No token of either tokenizer reaches across such a space, and each encodes
    a space before every piece, so the pieces' tokens are the text's.
    """
    found, start = [], 0
    while len(text) - start > size:
        gap = _GAP.search(text, start + size)
        if gap is None:
            break
        found.append(text[start:gap.start()])
        start = gap.end()
    return [*found, text[start:]]


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others are numbered from U+0100.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def byte_level(model: bytes) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """An encoder for a byte-level BPE without special tokens, and the bytes of every id."""
    import tiktoken
    import tokenizers

    held = json.loads(model)
    special = {t["content"] for t in held["added_tokens"]}
    alphabet, vocabulary = byte_alphabet(), held["model"]["vocab"]
    ranks = {bytes(alphabet[c] for c in token): k for token, k in vocabulary.items() if token not in special}
    table = [b""] * (1 + max(*vocabulary.values(), *(t["id"] for t in held["added_tokens"])))
    for token, k in ranks.items():
        table[k] = token
    quick = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    patient = []

    def encode(text: str) -> list[int]:
        # Merging by rank gives the same ids, faster, but takes quadratic time within one word.
        if not _LONG_WORD.search(text):
            return quick.encode_ordinary(text)
        if not patient:
            patient.append(tokenizers.Tokenizer.from_str(model.decode()))
            patient[0].encode_special_tokens = True
        return patient[0].encode(text, add_special_tokens=False).ids

    return encode, table


def sentence_pieces(model: bytes) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """An encoder for a SentencePiece model, which adds the leading space, and the bytes of every id."""
    import sentencepiece

    held = sentencepiece.SentencePieceProcessor(model_proto=model)
    table = [bytes([int(p[3:5], 16)]) if held.is_byte(k) else p.replace("▁", " ").encode()
             for k, p in enumerate(held.id_to_piece(list(range(held.get_piece_size()))))]
    return lambda text: held.encode(text, num_threads=1), table


def coalesce(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group the tokens of two tilings of the same bytes, given where each token ends.

    Returns the group of every A token and of every B token, counted from 0,
    and the links as places in A and places in B, in order.
    """
    a_starts, b_starts = (np.concatenate([[0], e[:-1]]) if len(e) else e for e in (a_ends, b_ends))
    start, end = np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends])
    of_b = np.repeat([False, True], [len(a_ends), len(b_ends)])
    order = np.lexsort((of_b, start))
    start, end, of_b = start[order], end[order], of_b[order]
    reached = np.maximum.accumulate(end)
    opens = np.ones(len(start), bool)
    opens[1:] = start[1:] >= reached[:-1]
    group = np.cumsum(opens) - 1
    # Between two neighbouring starts lies exactly one token of each side: the last that began.
    settled = np.ones(len(start), bool)
    settled[:-1] = start[1:] > start[:-1]
    b_at = np.cumsum(of_b)
    a_at = np.arange(1, len(start) + 1) - b_at
    return group[~of_b], group[of_b], a_at[settled] - 1, b_at[settled] - 1


def _digits(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of 0 to n - 1 as right-aligned bytes, and which of them are written."""
    width = len(str(n - 1))
    places = np.arange(n)[:, None] // 10 ** np.arange(width - 1, -1, -1)
    written = places > 0
    written[:, -1] = True
    return (places % 10 + ord("0")).astype(np.uint8), written


def _write_groups(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, last: np.ndarray,
                  digits: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All groups as text, ``a1,a2|b1;a3|b2``, and how many bytes each token takes in it.

    ``last`` marks the B tokens that end a text; nothing is written behind them.
    """
    n_groups = int(a_group[-1]) + 1
    in_a, in_b = np.bincount(a_group, minlength=n_groups), np.bincount(b_group, minlength=n_groups)
    a_place = np.arange(len(a)) + (np.cumsum(in_b) - in_b)[a_group]
    b_place = np.arange(len(b)) + np.cumsum(in_a)[b_group]
    ids = np.empty(len(a) + len(b), np.int64)
    ids[a_place], ids[b_place] = a, b
    comma, bar, semicolon = b",|;"
    mark = np.full(len(ids), comma, np.uint8)
    mark[a_place[np.cumsum(in_a) - 1]] = bar
    mark[b_place[np.cumsum(in_b) - 1]] = semicolon
    shown, written = digits
    text = np.column_stack([shown[ids], mark])
    kept = np.column_stack([written[ids], np.ones(len(ids), bool)])
    kept[b_place[last], -1] = False
    return text[kept], kept.sum(axis=1)


def _align(byte_level_model: bytes, piece_model: bytes, text: str, keep: list[str]):
    """The Arrow function behind ``align_tokens``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encode_a, bytes_a), (encode_b, bytes_b) = byte_level(byte_level_model), sentence_pieces(piece_model)
        size_a, size_b = (np.array([len(t) for t in table]) for table in (bytes_a, bytes_b))
        digits = _digits(max(len(bytes_a), len(bytes_b)))

        def tokens(value: str | None) -> tuple[list[int], list[int]]:
            if not value:
                return [], []
            parts = pieces(value)
            a = [k for p in parts for k in encode_a(" " + p)]
            b = [k for p in parts for k in encode_b(p)]
            whole = (" " + value).encode()
            same = all(b"".join(map(table.__getitem__, ids)) == whole for table, ids in ((bytes_a, a), (bytes_b, b)))
            return (a, b) if same else ([], [])

        def aligned(rows: pa.RecordBatch, both: list[tuple[list[int], list[int]]]) -> pa.RecordBatch:
            n = len(both)
            n_a, n_b = (np.array([len(x[side]) for x in both], np.int64) for side in (0, 1))
            a, b = (np.fromiter((k for x in both for k in x[side]), np.int64) for side in (0, 1))
            groups, links, where = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n + 1, np.int32)
            written, pairs, count, sizes = b"", np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(n, np.int64)
            if len(a):
                # Texts lie one behind the other, so no group reaches from one into the next.
                a_group, b_group, a_at, b_at = coalesce(np.cumsum(size_a[a]), np.cumsum(size_b[b]))
                doc = np.repeat(np.arange(n), n_a)
                groups = np.bincount(doc[np.flatnonzero(np.diff(a_group, prepend=-1))], minlength=n)
                links = np.bincount(doc[a_at], minlength=n)
                ends = np.cumsum(n_b)[n_b > 0] - 1
                shown, width = _write_groups(a, b, a_group, b_group, ends, digits)
                written = shown.tobytes()
                where[1:] = np.concatenate([[0], np.cumsum(width)])[np.cumsum(n_a + n_b)]
                keys, count = np.unique((doc[a_at] * len(bytes_a) + a[a_at]) * len(bytes_b) + b[b_at],
                                        return_counts=True)
                pairs = keys % (len(bytes_a) * len(bytes_b))
                sizes = np.bincount(keys // (len(bytes_a) * len(bytes_b)), minlength=n)
            link = pa.StructArray.from_arrays(
                [pa.array(x.astype(np.int32)) for x in (pairs // len(bytes_b), pairs % len(bytes_b), count)],
                ["a_id", "b_id", "n"])
            return pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in keep), *map(pa.array, (n_a, n_b, groups, links)),
                 pa.StringArray.from_buffers(n, pa.py_buffer(where), pa.py_buffer(written)),
                 pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), link)],
                [*keep, "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

        for batch in batches:
            first, held, chars = 0, [], 0
            for row, value in enumerate(batch.column(text)):
                value = value.as_py()
                held.append(tokens(value))
                chars += len(value or "")
                if chars >= CHUNK_CHARS or row == batch.num_rows - 1:
                    yield aligned(batch.slice(first, len(held)), held)
                    first, held, chars = row + 1, [], 0

    return run


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, text: str = "text",
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Align the tokens of every text under two tokenizers.

    Returns one row per row of ``docs``: the columns ``keep``; ``n_a`` and
    ``n_b``, tokens of each; ``n_groups``; ``n_links``; ``groups``, the aligned
    ids as text (``a1,a2|b1;a3|b2``: A ids, a bar, B ids); and ``links``, the
    different linked pairs (``a_id``, ``b_id``) with their number ``n``. A text
    that is null, empty or not returned byte for byte by both tokenizers has
    no tokens: zeros, an empty ``groups`` and no links. Other columns of
    ``docs`` are not read. The files are read where this is called and travel
    with the job.
    """
    models = [Path(f).read_bytes() for f in (byte_level_file, piece_file)]
    rows = docs.select(*keep, F.col(text).alias("_text"))
    kept = [f for f in rows.schema.fields if f.name != "_text"]
    link = T.StructType([T.StructField(c, T.IntegerType()) for c in ("a_id", "b_id", "n")])
    schema = T.StructType([*kept, *(T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")),
                           T.StructField("groups", T.StringType()), T.StructField("links", T.ArrayType(link))])
    return rows.mapInArrow(_align(*models, "_text", list(keep)), schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links hold each pair of ids, and whether that is the most for its B id.

    Takes rows with ``links`` as ``align_tokens`` gives them. Returns ``a_id``,
    ``b_id``, ``count`` and ``is_best`` (ties are all best).
    """
    counts = aligned.select(F.inline("links")).groupBy("a_id", "b_id").agg(F.sum("n").alias("count"))
    most = F.max("count").over(Window.partitionBy("b_id"))
    return counts.withColumn("is_best", F.col("count") == most)


def score_alignments(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum``: how well each text's links agree with the corpus.

    ``n_best`` counts links whose pair is the most frequent for its B id,
    ``count_sum`` sums the corpus-wide counts of all links; both are 0 without
    links. The aligned rows are written once under the shared checkpoint
    folder. Pairs with at least one link in FREQUENT of the corpus (so at most
    FREQUENT pairs) are broadcast; the links of rarer pairs, none of which is
    a hot key, are joined by a shuffle.
    """
    spark = aligned.sparkSession
    path = work_dir(spark, "alignment")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    counts = pair_counts(rows).checkpoint()
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = F.col("count") >= total / FREQUENT
    links = rows.select("_row", F.inline("links"))
    found = links.join(F.broadcast(counts.where(frequent)), ["a_id", "b_id"]).unionByName(
        links.join(F.broadcast(counts.where(frequent).select("a_id", "b_id")), ["a_id", "b_id"], "left_anti").join(
            counts.where(~frequent), ["a_id", "b_id"]))
    scores = found.groupBy("_row").agg(
        F.sum(F.when(F.col("is_best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("count") * F.col("n")).alias("count_sum"))
    return rows.drop("links").join(scores, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
