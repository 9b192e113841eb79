"""Token alignment, repeated passages and the manifest, each against a brute-force version.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from shapescope.llm import manifest, queries, repeated_passages, token_alignment

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " ", "word", "  two  spaces ", "a\n\n\tb \r\n", "naïve café — “quoted” 日本語 🙂", "▁ block",
             "<|endoftext|> and </s> <0x41>", "x" * 3000, "12345 67890 " * 40, "don't we'll I'd", "\x00\x01 zero", "é"]


def _folder() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabulary files")
    return folder


def _docs(spark, rows):
    return spark.createDataFrame([(k, t, "en", s, len(t or "")) for k, t, s in rows], SCHEMA)


def _sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# --- token alignment


def _tokens_by_definition(text):
    """Both tokenizers' ids with their byte ranges, from the files alone."""
    import sentencepiece
    import tokenizers

    if not text:
        return [], []
    a_model = tokenizers.Tokenizer.from_file(f"{_folder()}/byte_bpe_50k.json")
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=f"{_folder()}/piece_bpe_32k.model")
    alphabet = token_alignment.byte_alphabet()
    both = []
    a = a_model.encode(" " + text, add_special_tokens=False)
    parts = [(k, bytes(alphabet[c] for c in token)) for k, token in zip(a.ids, a.tokens)]
    both.append(parts)
    parts = []
    for k in b_model.encode(text):
        piece = b_model.id_to_piece(k)
        parts.append((k, bytes([int(piece[3:5], 16)]) if b_model.is_byte(k) else piece.replace("▁", " ").encode()))
    both.append(parts)
    placed = []
    for parts in both:
        if b"".join(p for _, p in parts) != (" " + text).encode():
            return [], []
        at, found = 0, []
        for k, p in parts:
            found.append((k, at, at + len(p)))
            at += len(p)
        placed.append(found)
    return placed


def _alignment_by_definition(texts):
    links, rows = [], []
    for text in texts:
        a, b = _tokens_by_definition(text)
        links.append([(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]])
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        groups, start = [], 0
        for end in cuts:
            inside = [",".join(str(k) for k, lo, hi in side if start <= lo and hi <= end) for side in (a, b)]
            groups.append("|".join(inside))
            start = end
        rows.append((len(a), len(b), groups))
    counts = Counter(pair for found in links for pair in found)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(n_a, n_b, len(groups), len(found), sum(counts[p] == best[p[1]] for p in found),
             sum(counts[p] for p in found), ";".join(groups)) for (n_a, n_b, groups), found in zip(rows, links)]


def test_alignment_equals_its_definition(spark, tmp_path):
    draw = random.Random(5)
    words = ["the", "Überraschung", "don't", "x1y2", "été", "—", "antidisestablishment", "日本", "\n", "  "]
    texts = ODD_TEXTS + [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(25)]
    docs = _docs(spark, [(k, t, "s") for k, t in enumerate(texts)])
    docs.withColumnRenamed("lang", "groups").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.aligned_tokens(spark, str(tmp_path), _folder()).orderBy("doc_id").collect()
    expected = _alignment_by_definition(texts)
    for row, text, (*counts, groups) in zip(found, texts, expected, strict=True):
        assert list(row)[1:-1] == counts, text
        assert row.groups_sha256 == (_sha(groups) if groups else ""), text


def test_rare_pairs_are_joined_as_frequent_ones(spark, monkeypatch):
    docs = _docs(spark, [(k, f"common words and number {k} {'z' * k}", "s") for k in range(40)])
    files = (f"{_folder()}/byte_bpe_50k.json", f"{_folder()}/piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(docs, *files)
    every = token_alignment.score_alignments(aligned).orderBy("doc_id").collect()
    monkeypatch.setattr(token_alignment, "FREQUENT", 20)
    assert token_alignment.score_alignments(aligned).orderBy("doc_id").collect() == every


def test_long_texts_are_cut_where_no_token_crosses():
    encode_a, _ = token_alignment.byte_level(open(f"{_folder()}/byte_bpe_50k.json", "rb").read())
    encode_b, _ = token_alignment.sentence_pieces(open(f"{_folder()}/piece_bpe_32k.model", "rb").read())
    draw = random.Random(3)
    text = "".join(draw.choices(["word", "é", "12", " ", "  ", "\n", ".", "'s", " The"], k=3000)) + " end "
    parts = token_alignment.pieces(text, 50)
    assert len(parts) > 50
    assert [k for p in parts for k in encode_a(" " + p)] == encode_a(" " + text)
    assert [k for p in parts for k in encode_b(p)] == encode_b(text)


@pytest.mark.parametrize("word", ["q" + "ab" * 300, "antidisestablishment" * 25, "é🙂" * 200, "=" * 700])
def test_long_words_have_the_same_tokens_from_both_encoders(monkeypatch, word):
    model = open(f"{_folder()}/byte_bpe_50k.json", "rb").read()
    encode, _ = token_alignment.byte_level(model)
    quick = encode(word)
    monkeypatch.setattr(token_alignment, "_LONG_WORD", re.compile(r"\S{100}"))
    assert encode(word) == quick
    assert token_alignment.pieces(word, 50) == [word]


def test_no_documents_align_to_no_rows(spark, tmp_path):
    _docs(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.aligned_tokens(spark, str(tmp_path), _folder()).count() == 0
    assert queries.documents_without_repeats(spark, str(tmp_path)).count() == 0
    assert queries.document_manifest(spark, str(tmp_path)).count() == 0


# --- repeated passages


def _passages_by_definition(rows, window):
    words = [(k, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t in rows]
    order = lambda k: float("inf") if k is None else k
    first = {}
    for k, w in words:
        for at in range(len(w) - window + 1):
            key = tuple(w[at:at + window])
            first[key] = min(first.get(key, float("inf")), order(k))
    found = []
    for k, w in words:
        gone = set()
        for at in range(len(w) - window + 1):
            if first[tuple(w[at:at + window])] < order(k):
                gone.update(range(at, at + window))
        found.append((k, " ".join(x for at, x in enumerate(w) if at not in gone), len(w), len(gone)))
    return found


@pytest.mark.parametrize("window", [3, 13, 40])
def test_passages_equal_their_definition(spark, monkeypatch, window):
    monkeypatch.setattr(repeated_passages, "BATCH_BYTES", 3000)
    monkeypatch.setattr(repeated_passages, "RANGE_HASHES", 500)
    draw = random.Random(window)
    new = lambda n: draw.choices("a b c d e f g h Ähre 🙂 x,".split(), k=n)
    shared = [new(60) for _ in range(3)]
    rows = [(None, None), (1, ""), (2, "one two"), (3, "same " * 50), (3, "same " * 50), (9, "same " * 12)]
    for k in draw.sample(range(10, 500), 70):
        passage = draw.choice(shared)
        cut = draw.randint(0, 30)
        rows.append((k, "  ".join([" ".join(new(draw.randint(0, 30))), "\n".join(passage[cut:]), "\t".join(new(9))])))
    rows += [(None, rows[-1][1]), (None, " ".join(new(45))), (rows[-1][0], rows[-2][1])]
    draw.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, ids string").repartition(4)
    found = [tuple(r) for r in repeated_passages.drop_repeated_passages(docs, window).collect()]
    assert sorted(found, key=str) == sorted(_passages_by_definition(rows, window), key=str)


def test_levels_double_up_to_the_window():
    assert repeated_passages.levels(13) == [7, 13]
    assert repeated_passages.levels(50) == [7, 13, 25, 50]
    assert repeated_passages.levels(3) == [3]


# --- manifest


def _tree_by_definition(nodes):
    """The last digest and, for every first node, its run's others per level: (before, behind)."""
    paths, below = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    paths[leaf].append(("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k)))
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        nodes = [_sha(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


def _manifest_by_definition(rows):
    def leaf(row, lower=False):
        key, text, lang, source, n = row
        if lower and text:
            text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        return _sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, source, lang, n, text)))

    by_source = defaultdict(list)
    for row in rows:
        by_source[row[3]].append((row[0], leaf(row), row))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in names:
        by_source[s].sort(key=lambda x: (x[0] is not None, *x[:1] * (x[0] is not None), x[1]))
        trees[s] = _tree_by_definition([x[1] for x in by_source[s]])
    root, upper = _tree_by_definition([trees[s][0] for s in names])
    found = []
    for s, above in zip(names, upper):
        for (key, own, row), path in zip(by_source[s], trees[s][1]):
            path = path + above
            now = leaf(row, lower=key is not None and zlib.crc32(str(key).encode()) % 5 == 0)
            for before, behind in path:
                now = _sha(before, now, behind)
            found.append((key, own, trees[s][0], root, _sha(*(a + b for a, b in path)), now, now == root))
    return found


@pytest.mark.parametrize("case", ["many", "one source", "one row"])
def test_manifest_equals_its_definition(spark, tmp_path, case):
    draw = random.Random(1)
    names = [None, "", "a", "B", "é", "\U0001f642", "￮", *(f"s{k}" for k in range(12))]
    rows = [(k, draw.choice([None, "", "Text É", "lower", f"Row {k}"]), None, "hot" if k % 3 else draw.choice(names), k)
            for k in range(700)]
    rows += [(5, "twin", "en", "hot", None)] * 3 + [(None, "No id", "en", "hot", 4)]
    if case != "many":
        rows = [(k, "Some Text", "en", "only", 9) for k in range(257 if case == "one source" else 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.withColumn("root", docs.lang).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(r) for r in queries.document_manifest(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted(_manifest_by_definition(rows), key=str)


def test_proofs_keep_columns_with_clashing_names(spark):
    rows = spark.range(40).selectExpr("id", "'g' AS tree", "sha2(string(id), 256) AS leaf", "id AS place", "1 AS size",
                                      "2 AS node", "id AS `a.b`")
    proven = manifest.prove_rows(rows, "tree", "id")
    assert proven.where("place = id AND size = 1 AND node = 2 AND `a.b` = id").count() == 40
    assert proven.where(manifest.fold(proven.leaf, proven.proof) == proven.root).count() == 40
