"""Ordinary web text that is not tidy: typographic marks, unclosed tags, long runs, missing ids.

All texts and personal data are made up for the tests.
"""

from __future__ import annotations

import re
import time

import pytest
from pyspark.sql import functions as F

from shapescope.llm import boilerplate, decontaminate, main_text, mixing, pseudonyms

PARAGRAPHS = [f"Paragraph {k} tells the reader more about the matter at hand." for k in range(4)]


def page(body: str) -> list[str]:
    menu = "<nav><a href='/'>Home</a> <a href='/b'>More</a></nav>"
    return main_text.extract(f"<html><body>{menu}{body}<footer>Imprint</footer></body></html>").split("\n")


def test_unclosed_anchors_do_not_swallow_the_article():
    text = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
    assert page(f"<article><h1>Title</h1><a name='top'>{text}</article>") == ["Title", *PARAGRAPHS]
    assert page(f"<article><h1>Title</h1><p><a href='/x'>A link</p>{text}</article>")[-4:] == PARAGRAPHS


def test_linked_references_and_formulas_stay_in_the_article():
    references = [f"Author {k}: A long title of a work that this article cites, part {k}" for k in range(5)]
    items = "".join(f"<li><a href='/{k}'>{r}</a></li>" for k, r in enumerate(references))
    formula = "<p>Here <math><msup><mi>x</mi><mn>2</mn></msup><mo>=</mo><mn>4</mn></math> holds.</p>"
    assert page(f"<article><p>{PARAGRAPHS[0]}</p>{formula}<h2>References</h2><ul>{items}</ul></article>") == [
        PARAGRAPHS[0], "Here x2=4 holds.", "References", *references]


def test_headings_and_short_paragraphs_stay_without_an_article_mark():
    links = "".join(f"<li><a href='/{k}'>Item {k}</a></li>" for k in range(6))
    blocks = ["A heading", PARAGRAPHS[0] * 3, "Yes.", "No.", "Maybe.", "So.", PARAGRAPHS[1] * 3]
    body = "".join(f"<p>{b}</p>" for b in blocks)
    assert page(f"<div><ul>{links}</ul>{body}<ul>{links}</ul></div>") == blocks


def test_typographic_marks_and_capitals_cost_no_edits(spark):
    item = "It's the miller's élan – not \"luck\" – that décides où Jörg's façade ends, isn't it?"
    fancy = item.replace("'", "’").replace('"', "“").upper()
    docs = spark.createDataFrame([(1, f"Before. {item} After."), (2, f"Before. {fancy} After."), (3, "И ещё " * 30)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "Совсем другой вопрос о том, как устроена эта мельница у реки")],
                                  "item_id long, text string")
    assert sorted(map(tuple, decontaminate.find_items(docs, items, edit_rate=0.0).collect())) == [(1, 7, 0), (2, 7, 0)]


def test_folding_reads_every_length_of_character():
    import numpy as np

    data = np.frombuffer("Aß-É’日🙂𝒳9".encode(), np.uint8)
    found, where = decontaminate.letters(data, np.array([0, 3, len(data)]), decontaminate.fold_table())
    assert "".join(map(chr, found)) == "aßé日𝒳9" and where.tolist() == [0, 2, 6]


def test_mix_returns_long_ids_beside_a_null(spark):
    ids = [None, *(2**60 + 2 * k + 1 for k in range(40))]
    docs = spark.createDataFrame([(i, "word " * (3 + k % 5), "a" if k % 2 else "b") for k, i in enumerate(ids)],
                                 "doc_id long, text string, source string")
    found = [r["doc_id"] for r in mixing.mix_sources(docs).collect()]
    assert sorted(found, key=str) == sorted(ids, key=str)


def replaced(spark, *texts: str) -> list[str]:
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, _found string")
    found = pseudonyms.pseudonymise(rows, "key", "_found").orderBy("k").collect()
    return [r["_found"] for r in found]


def test_long_runs_are_searched_once(spark):
    replaced(spark, "warm up 1")
    start = time.time()
    texts = ["x" * 1_000_000 + " 1", "a.b-" * 250_000 + "@"]
    assert replaced(spark, *texts) == texts
    assert time.time() - start < 30  # a second try per letter would take hours


def test_bank_numbers_stay_valid_and_spacing_breaks_no_link(spark):
    def is_valid(iban: str) -> bool:
        return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1

    spaced, plain, wrong, phone, close, stamp = replaced(
        spark, "GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432", "GB83WEST12345698765432", "+1 555 123 4567",
        "+15551234567", "1700000000000")
    assert is_valid("GB82WEST12345698765432") and is_valid(plain) and not is_valid(wrong)
    assert spaced.replace(" ", "") == plain != "GB82WEST12345698765432" and spaced.count(" ") == 5
    assert re.sub(r"\D", "", phone) == close[1:] != "15551234567" and close.startswith("+1")
    assert stamp == "1700000000000"


def test_no_two_dates_share_a_pseudonym(spark):
    day = F.date_add(F.lit("1990-01-01").cast("date"), F.col("id").cast("int"))
    dates = spark.range(3000).select(F.explode(F.array(
        *(F.date_format(day, form) for form in ("dd/MM/yyyy", "MM/dd/yyyy")))).alias("text")).distinct()
    assert pseudonyms.pseudonymise(dates, "key").select("text").distinct().count() == dates.count()


@pytest.mark.parametrize("pages, cut", [(2, False), (3, True), (9, True)])
def test_boilerplate_of_small_sites(spark, pages, cut):
    rows = [("s", f"Own text {k}.\nSubscribe now", "kept") for k in range(pages)]
    docs = spark.createDataFrame(rows, "source string, text string, _boilerplate string")
    found = boilerplate.drop_boilerplate(docs).collect()
    assert all(("Subscribe" in r["text"]) != cut and r["_boilerplate"] == "kept" for r in found)
