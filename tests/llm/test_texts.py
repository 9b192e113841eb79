"""Language, toxicity, quality, outliers, pseudonyms and page texts on small built rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shapescope.llm import language, main_text, outliers, pseudonyms, quality, toxicity

#: Syllables for two made-up languages.
SOUNDS = {"xa": ["ka", "to", "mi", "ren", "sul"], "xb": ["oei", "schu", "ül", "ger", "pf"]}


def text_of(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(k, text_of(rng, lang, rng.randint(5, 60)), lang) for k in range(200) for lang in [rng.choice(["xa", "xb"])]]
    model = language.train(spark.createDataFrame(rows + [(900, None, "xa"), (901, "mi", None)], "id long, text string, lang string"))
    fresh = [(k, text_of(rng, lang, 20), lang) for k, lang in enumerate(["xa", "xb"] * 20)]
    odd = [(100, None, None), (101, "12 - 34 !", None), (102, "жшщ ыъэ " * 20, None)]
    docs = spark.createDataFrame(fresh + odd, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language.identify_languages(docs, model).collect()}
    assert all(got[k]["language"] == lang and not got[k]["rejected"] for k, _, lang in fresh)
    assert got[100]["language"] is None and got[101]["language"] is None
    assert got[102]["rejected"] and all(0 <= r["certainty"] <= 1 for r in got.values())
    assert language.train(docs.limit(0)) is None
    assert language.identify_languages(docs, None).where("language is not null").count() == 0


def test_character_model_is_a_distribution():
    rng = random.Random(4)
    grams, counts = np.unique(language.sequences([text_of(rng, "xa", 500)])[0], return_counts=True)
    model = language.kneser_ney(grams, counts)
    for context in grams[::40] >> np.uint64(16):
        every = np.arange(1 << 16, dtype=np.uint64) | context << np.uint64(16)
        assert np.exp(model.log_chance(every)).sum() == pytest.approx(1.0)


def test_language_models_keep_rare_sequences(spark):
    rng = random.Random(5)
    rows = [(text_of(rng, "xa", 4000) + f" {chr(0x4E00 + k)}{chr(0x9000 + k)}", "xa") for k in range(120)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    part = F.xxhash64("text")
    last = docs.agg(F.max(part)).first()[0]
    counted = [r["text"] for r in docs.where((F.pmod(part, F.lit(language.HELD_OUT)) != 0) | (part == last)).collect()]
    grams, counts = np.unique(language.sequences(counted)[0], return_counts=True)
    assert counts.min() == 1 and counts.sum() > 2_000_000
    model, whole = language.train(docs).models[0], language.kneser_ney(grams, counts)
    assert [len(x) for x in model.seen] == [len(x) for x in whole.seen] and model.discount == whole.discount
    assert np.allclose(model.log_chance(grams), whole.log_chance(grams))


def test_all_texts_beyond_the_calibration_are_counted(spark):
    rng = random.Random(12)
    rows = [(text_of(rng, "xa", 60), "xa") for _ in range(200)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    part = F.xxhash64("text")
    held = docs.where(F.pmod(part, F.lit(language.HELD_OUT)) == 0).orderBy(part).collect()
    assert len(held) > 3
    seen = language.train(docs, calibration_rows=2).models[0].seen[-1]
    counted = [t for t, _ in rows if t not in {r["text"] for r in held[:2]}]
    assert len(seen) == len(np.unique(language.sequences(counted)[0]))
    # A language with a single text is learned wherever its hash falls.
    single = docs.where(part == F.xxhash64(F.lit(held[0]["text"])))
    assert language.train(single).langs == ["xa"]


def test_toxicity_from_labels_and_disguises(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for k in range(300):
        words = text_of(rng, "xa", 40).split()
        if k % 5 == 0:  # "blorp" stands for an insult that only the labels teach
            words[rng.randrange(40)] = "blorp"
        rows.append((k, " ".join(words)))
        labels.append((k, int(k % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame([*labels, (7, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, marks)
    assert "biorp" in model.weights
    texts = ["mi BL0RP, to", "you 1d!ot іdіоt", "the trash can is full", "kato miren", None, "", "trashy idiots"]
    got = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    score = {r["doc_id"]: r["score"] for r in got.collect()}
    assert score[0] > 0.7 and score[1] > 0.7
    assert all(score[k] < 0.3 for k in (2, 3, 4, 5, 6))
    assert toxicity.train(docs, marks.limit(0)).score(["idiot", "mi"]).round().tolist() == [1, 0]


def test_quality_of_unlabelled_documents(spark):
    rng = random.Random(8)
    rows, labels = [], []
    for k in range(400):
        good = rng.random() < 0.7
        text = text_of(rng, "xa", rng.randint(20, 80)).capitalize() + "."
        if not good:
            text = " ".join(w + "###" for w in text.split())
        rows.append((k, text, "xa", "s1" if good else "s2", len(text), good))
        if k < 150:
            labels.append((k, int(good)))
    odd = [(900, None, None, None, None, True), (901, "", "xa", "s1", 0, True)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string, n_chars long, truth boolean")
    marks = spark.createDataFrame(labels + [(3, None)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality.score_quality(docs, marks).collect()}
    right = [got[r[0]]["good"] == r[5] for r in rows if r[0] >= 150]
    assert sum(right) >= 0.97 * len(right) and len(got) == 402
    assert quality.keep_good(docs, marks.limit(0)).count() == 402
    assert quality.score_quality(docs.limit(0), marks).count() == 0


def counted(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(inside))


def test_text_statistics_and_outliers(spark):
    rng = random.Random(3)
    texts = [text_of(rng, "xa", rng.randint(15, 90)) for _ in range(150)]
    odd = ["a b c d e " * 9, "x y\nx y\n\n \nx y", "a b c d e f a b c d e", "ü|é" * 20, None, "", "\x0b\x0c", "a a a a a a a"]
    junk = [" ".join(w + "#%" for w in t.split()) for t in texts[:4]]
    rows = [(k, t, "xa" if k % 3 else None, "s") for k, t in enumerate(texts + odd + junk)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r["doc_id"]: r for r in outliers.judge_texts(docs).collect()}
    for k, text, _, _ in rows:
        r = got[k]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counted(text)
    assert all(got[k]["kept"] for k in range(150))
    assert not any(got[k]["kept"] for k in range(158, 162))
    assert got[154]["base_failed"] and not got[154]["kept"]
    assert outliers.judge_texts(docs.limit(0)).count() == 0


def luhn(number: str) -> bool:
    digits = [int(c) for c in reversed(number)]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_pseudonyms_keep_formats_and_links(spark):
    # All of this personal data is made up for the test.
    rows = [(1, "Card 4111 1111 1111 1111, mail jo.li7@mail.example.com."), (2, "4111111111111111 on 2024-02-29"),
            (3, "29/02/2024, call +1 (017) 555-7713 or 10.20.30.40!"), (4, "version 4.0.1 of 1999, 2023-13-45 äöü\n"),
            (5, None), (6, ""), (7, "jo.li7@mail.example.com")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", got[1]["text"])[0].replace(" ", "")
    assert luhn(card) and card != "4111111111111111" and card in got[2]["text"]
    year, month, day = re.search(r"(\d{4})-(\d\d)-(\d\d)$", got[2]["text"]).groups()
    assert got[3]["text"].startswith(f"{day}/{month}/{year}, call +1 (") and "555-7713" not in got[3]["text"]
    assert re.search(r" (\d{1,3}\.){3}\d{1,3}!$", got[3]["text"]) and "10.20.30.40" not in got[3]["text"]
    assert got[4]["text"] == rows[3][1] and got[5]["text"] is None and got[6]["text"] == ""
    assert got[7]["text"] in got[1]["text"] and got[7]["text"].endswith("@mail.example.com") and got[7]["n_replaced"] == 1
    other = pseudonyms.pseudonymise(docs, "other key").where("doc_id = 7").first()["text"]
    assert other != got[7]["text"]


def test_feistel_networks_are_permutations(spark):
    numbers = spark.range(12 * 7).select(pseudonyms.permute_number(F.col("id"), 12, 7, "k", "t").alias("v"))
    assert sorted(r["v"] for r in numbers.collect()) == list(range(84))
    texts = spark.range(1000).select(F.format_string("%03d", "id").alias("s"))
    moved = [r["v"] for r in texts.select(pseudonyms.permute_text(F.col("s"), "k", "t").alias("v")).collect()]
    assert len(set(moved)) == 1000 and all(re.fullmatch(r"\d{3}", v) for v in moved)


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>{body}
<section id="comments"><p>First! What a long comment this reader has left below the page.</p></section>
<footer>&copy; me</footer></body></html>"""


@pytest.mark.parametrize("body", [
    "<article><header><h1>A &amp; B</h1></header><p>Some\n text<b>ual</b>  line.<p>x<div class='ad'>Buy</div><p>End &lt;p&gt;</article>",
    "<div><h1>A &amp; B</h1><p>Some\n text<b>ual</b>  line.<p>x<div class='ad'>Buy</div><p>End &lt;p&gt;</div>",
])
def test_main_text_of_pages(spark, body):
    rows = [(1, "u", PAGE.format(body=body)), (2, None, None), (3, "u", "<nav>only a menu</nav>"), (4, "u", "bare words")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in main_text.extract_main_text(pages).collect()}
    assert got[1][0] == "A & B\nSome textual line.\nx\nEnd <p>" and got[1][1] == len(got[1][0])
    assert got[2] == ("", 0) and got[3] == ("", 0) and got[4][0] == "bare words"


def test_blocks_of_links_in_an_article_are_not_text():
    links = "".join(f"<li><a href='/{k}'>Another page of this site, number {k}</a></li>" for k in range(5))
    body = (f"<article><h1><a href='/'>Title</a></h1><p>By me</p><p>{'Some text. ' * 20}</p><ul>{links}</ul>"
            "<p>Short end.</p></article><div>Printed on paper</div>")
    assert main_text.extract(PAGE.format(body=body)).split("\n") == [
        "Title", "By me", ("Some text. " * 20).strip(), "Short end."]


def test_long_text_beside_a_marked_teaser_is_kept():
    body = f"<article><p>A teaser.</p></article><div><p>{'The whole story. ' * 40}</p></div>"
    assert main_text.extract(PAGE.format(body=body)).endswith("The whole story.")


def test_topics_in_an_article_are_not_furniture():
    body = ("<article><h2 id='side-effects'>Side effects</h2><p class='search-results'>None were found.</p>"
            "<section id='related-work'><p>Others tried.</p></section><section id='search'><h3 id='notice'>How</h3>"
            "</section><div class='box ad'>Buy</div><div id='comments'>First!</div></article>")
    assert main_text.extract(PAGE.format(body=body)).split("\n") == [
        "Side effects", "None were found.", "Others tried.", "How"]
