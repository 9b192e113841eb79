"""Near duplicates, boilerplate, benchmark passages and mixing on small built corpora."""

from __future__ import annotations

import random
import re

import pytest

from shapescope.llm import boilerplate, decontaminate, mixing, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(n))


def changed(rng: random.Random, text: str, n: int) -> str:
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = sentence(rng, 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    """Families of near copies with one to five changed words, copies, short and empty texts."""
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = sentence(rng, rng.randint(40, 160))
        texts += [base] + [changed(rng, base, rng.randint(1, 5)) for _ in range(6)]
    texts += [texts[0], texts[0], texts[8], None, None, "", " \n ", "one two", "one two", "one  two", "one", "two one"]
    return [(k * 3, t, "extra") for k, t in enumerate(texts)]


def expected_links(rows, threshold=0.8):
    sets = []
    for _, text, _ in rows:
        w = WORD.findall(text or "")
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root, links = list(range(len(rows))), [0] * len(rows)

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= threshold * len(a | b):
                links[i] += 1
                links[j] += 1
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {rows[k][0]: (rows[find(k)][0], links[k]) for k in range(len(rows))}


@pytest.mark.parametrize("block", [1024, 3])
def test_links_and_groups_equal_brute_force(spark, corpus, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    docs = spark.createDataFrame(corpus, "doc_id long, text string, key string").repartition(5)
    got = near_duplicates.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in got} == expected_links(corpus)
    kept = {r["doc_id"] for r in near_duplicates.one_of_each(docs).collect()}
    assert kept == {c for c, _ in expected_links(corpus).values()}


def test_near_duplicates_of_odd_tables(spark):
    schema = "doc_id long, text string"
    assert near_duplicates.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    text = "the same nine words are in all of these"
    rows = [(1, text), (1, text), (None, text), (None, None)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["class_id"] or 0, r["n_links"]) for r in got) == [(0, 0), (1, 2), (1, 2), (1, 2)]


def test_pruning_keeps_pairs_at_the_threshold():
    least = near_duplicates.least_matches(0.8, 1e-6)
    assert len(least) == 5 and all(0 < m < 0.8 * 20 * (k + 1) for k, m in enumerate(least))


def test_lines_on_many_pages_of_a_site_go(spark):
    rows = [(k, f"own line {k}\nSubscribe now \n\nend {k}", "a", k) for k in range(20)]
    rows += [(100 + k, "Subscribe now\nhere", "b", k) for k in range(20)]  # one page, delivered 20 times
    rows += [(200, "Subscribe now", "a", 0), (201, None, "a", 0), (202, "Subscribe now\nx", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, count long")
    got = {r["doc_id"]: r for r in boilerplate.drop_boilerplate(docs).collect()}
    assert got[3]["text"] == "own line 3\n\nend 3" and got[3]["n_dropped"] == 1 and got[3]["count"] == 3
    assert got[105]["text"] == "Subscribe now\nhere"
    assert got[200]["text"] == "Subscribe now" and got[200]["n_dropped"] == 0
    assert got[201]["text"] is None and got[201]["n_lines"] == 0
    assert got[202]["text"] == "Subscribe now\nx"
    assert boilerplate.drop_boilerplate(docs.limit(0)).count() == 0


def test_benchmark_items_are_found_with_small_edits_only(spark):
    rng = random.Random(9)
    items = [(k, sentence(rng, 30)) for k in range(8)] + [(97, "?!"), (98, "Quite short"), (99, None)]
    docs, want = [], set()
    for k in range(40):
        around = sentence(rng, 200), sentence(rng, 50)
        item = rng.randrange(8)
        kind = k % 4
        inside = {0: items[item][1], 1: changed(rng, items[item][1], 1).upper().replace(" ", ",\n"),
                  2: changed(rng, items[item][1], 20), 3: ""}[kind]
        docs.append((k, " ".join((around[0], inside, around[1]))))
        if kind < 2:
            want.add((k, item))
    docs += [(50, None), (51, ""), (52, "not quite, SHORT"), (53, items[3][1]),
             (54, "not quite shorter"), (55, "quite a short text")]
    want |= {(53, 3), (52, 98)}
    table = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_items(table, bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want
    assert all(r["edits"] == 0 for r in found if r["doc_id"] % 4 == 0)
    assert decontaminate.drop_contaminated(table, bench).count() == len(docs) - len(want)
    assert decontaminate.find_items(table, bench.limit(0)).count() == 0


def test_banded_alignment_equals_full_edit_distance():
    import numpy as np

    rng = random.Random(3)
    for _ in range(30):
        item = sentence(rng, 8).replace(" ", "")
        text = sentence(rng, 3) + "".join(c for c in item if rng.random() > 0.05) + sentence(rng, 3)
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item):
            after = [i + 1]
            for j, d in enumerate(text):
                after.append(min(row[j] + (c != d), row[j + 1] + 1, after[j] + 1))
            row = after
        a, b = (np.frombuffer(t.encode(), np.uint8) for t in (item, text))
        assert decontaminate.aligned_edits(a, b, -len(a), len(a) + len(b)) == min(row)


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    sizes = {"a": 400, "b": 300, "c": 500, "d": 20, None: 60}
    rows = [(k, " ".join("w" * rng.choice([1, 5, 30, 80])), s, 1.0)
            for k, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(5000, None, "a", None), (5001, "", "e", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target double")
    got = mixing.mix_sources(docs).toPandas()
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    assert got.sort_values("doc_id")["taken"].tolist() == again.sort_values("doc_id")["taken"].tolist()
    assert (got["taken"] <= 2 * got["size"]).all() and len(got) == len(rows)
    by = got.groupby("source", dropna=False).agg(
        taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert by["target"].sum() == pytest.approx(1.5 * got["size"].sum())
    assert (by["target"] <= 2 * by["size"] + 1e-6).all()
    assert (abs(by["taken"] - by["target"]) <= 2).all()
    # Below the stop, targets are in proportion to the weights 5, 2, 1, 5, 2, 1.
    free = by[by["target"] < 2 * by["size"] - 1e-6]["target"] / [
        {"a": 5, "b": 2, "c": 1, "d": 5, "e": 2}.get(s, 1) for s in by[by["target"] < 2 * by["size"] - 1e-6].index]
    assert free.max() == pytest.approx(free.min())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_flight_keeps_both_sums():
    import numpy as np

    rng = np.random.default_rng(1)
    chance, size = rng.random(500).tolist(), rng.integers(1, 900, 500).astype(float).tolist()
    before = sum(chance), sum(c * s for c, s in zip(chance, size))
    left = mixing.flight(chance, size, rng)
    assert len(left) <= 2 and all(chance[k] in (0, 1) for k in range(500) if k not in left)
    assert (sum(chance), sum(c * s for c, s in zip(chance, size))) == pytest.approx(before)
