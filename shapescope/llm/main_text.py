"""The main text of web pages, by the distribution of text over lines.

Markup is stripped to one line per block, without the lines of menus, adverts,
forms and other furniture. Every line weighs what its text is long, less its
links, and the weights are summed over a sliding window. Text surges where the
sum rises above a threshold and dives where it falls below; what lies between is
kept. Where a page marks its article, the mark adds to the weight of lines inside
and takes from that of lines outside.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 3
THRESHOLD = 40
#: Beside a marked article, a line weighs this share of its text.
OUTSIDE = 0.1

#: Elements whose content is never text of the page.
SILENT = {"script", "style", "noscript", "template", "svg", "annotation", "annotation-xml", "iframe", "object", "canvas", "head", "title",
          "select", "textarea", "button", "audio", "video", "map"}
#: Elements that hold a page's furniture.
FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog"}
#: Elements that run on within a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "input", "ins", "kbd", "label", "mark", "math", "menclose", "mfenced", "mfrac", "mi", "mmultiscripts",
          "mn", "mo", "mover", "mpadded", "mphantom", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub",
          "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder", "munderover", "q", "rp", "rt", "ruby", "s", "samp",
          "semantics", "small", "span",
          "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements whose id names their topic, for links to it.
ANCHORED = {"section", "h1", "h2", "h3", "h4", "h5", "h6"}
#: Words in class, id or role that mark furniture; in an article only as whole names.
HINTS = {"ad", "ads", "advert", "advertisement", "adsense", "banner", "sponsor", "sponsored", "promo", "promotion",
         "cookie", "cookies", "consent", "gdpr", "notice", "popup", "modal", "overlay", "newsletter", "subscribe",
         "subscription", "share", "sharing", "social", "sidebar", "side", "widget", "menu", "nav", "navbar",
         "navigation", "breadcrumb", "breadcrumbs", "header", "masthead", "footer", "comment", "comments", "respond",
         "disqus", "replies", "related", "recommended", "recommendations", "pagination", "pager", "login", "signup",
         "search", "toolbar", "copyright", "contentinfo", "complementary", "hidden"}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title|select)\b[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|</?[a-zA-Z][^>]*>",
    re.S | re.I)
_MARKS = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
_UNSEEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?false)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
_TARGET = re.compile(r"\bhref\s*=", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in FURNITURE or name == "header" and not in_article:
        return True
    if not attributes or name in ("html", "body", "article", "main"):
        return False
    marks = [(kind.lower(), "".join(values)) for kind, *values in _MARKS.findall(attributes)]
    if in_article:
        # Whole names only, and no anchors: "side-effects" and "related-work" are topics here.
        words = {w.lower() for kind, value in marks if kind != "id" or name not in ANCHORED for w in value.split()}
        if name == "header":
            words.discard("header")
    else:
        words = {w.lower() for _, value in marks for w in _PARTS.findall(value)}
    return bool(words & HINTS) or bool(_UNSEEN.search(re.sub(r"=\s*(\"[^\"]*\"|'[^']*')", lambda m: m[0]
                                                          if "none" in m[0] or "true" in m[0] else "", attributes)))


def lines(page: str) -> list[tuple[str, int, bool, bool]]:
    """The blocks of a page: text, length of its links, whether furniture, whether in an article."""
    out: list[tuple[str, int, bool, bool]] = []
    parts: list[str] = []
    linked = 0
    hidden: tuple[str, int] | None = None
    article: tuple[str, int] | None = None
    in_link = False

    def text(raw: str) -> None:
        nonlocal linked
        if raw:
            raw = html.unescape(raw)
            parts.append(raw)
            if in_link:
                linked += len(raw.strip())

    def close() -> None:
        nonlocal linked, in_link
        in_link = False  # a link that is not closed ends with its block
        block = " ".join("".join(parts).split())
        if block:
            out.append((block, min(linked, len(block)), hidden is not None, article is not None))
        parts.clear()
        linked = 0

    at = 0
    for token in _TOKEN.finditer(page):
        text(page[at:token.start()])
        at = token.end()
        name, closing = (token[3] or "").lower(), token[2] == "/"
        if not name:
            if token[1] and token[1].lower() != "svg":
                close()
            continue
        if name not in INLINE:
            close()
        if name == "br":
            parts.append(" ")
        elif name == "a":
            # An anchor without a target is a place in the text, not a link.
            in_link = not closing and bool(_TARGET.search(token[4]))
        if name in VOID or token[4].endswith("/") and name not in ("article", "main"):
            continue
        if name in ("article", "main") and hidden is None or name == "article" and hidden and hidden[0] in (
                "nav", "head", "header") and not closing:
            # An article opens here even if an element before it was never closed.
            hidden = None
            if not closing:
                if not _is_furniture("div", token[4], article is not None):
                    article = (name, 1) if article is None else (article[0], article[1] + (name == article[0]))
                else:
                    hidden = (name, 1)
            elif article and name == article[0]:
                article = (name, article[1] - 1) if article[1] > 1 else None
            continue
        if hidden is not None:
            if name == hidden[0]:
                depth = hidden[1] + (-1 if closing else 1)
                close()
                hidden = (name, depth) if depth else None
            elif name == "body" and hidden[0] == "head":
                hidden = None
        elif not closing and (name in SILENT or _is_furniture(name, token[4], article is not None)):
            if name in INLINE:
                close()
            hidden = (name, 1)
    text(page[at:])
    close()
    return out


def _sums(weight: list[float], window: int, beyond: float = 0) -> list[float]:
    """The sum of the window around every line; ``beyond`` is the weight of what lies before and after."""
    half = window // 2
    padded = [beyond] * half + weight + [beyond] * half
    return [sum(padded[k:k + 2 * half + 1]) for k in range(len(weight))]


def _in_article(blocks: list[tuple[str, int, bool, bool]], window: int, threshold: int) -> list[bool]:
    """Which lines of a marked article are text.

    The mark lifts every line of text to the threshold, however short. A
    shorter line that is mostly links pulls its window down as much, so a
    linked heading stands among text and a block of links does not. A linked
    line as long as the threshold, such as a reference, is text.
    """
    weight = [threshold if 2 * linked <= len(text) or len(text) >= threshold else -threshold
              for text, linked, _, _ in blocks]
    # A line counts as much as all others in its window, so links around a paragraph don't take it along.
    own = max(0, 2 * (window // 2) - 1)
    return [total + own * w >= 0 for total, w in zip(_sums(weight, window, threshold), weight)]


def _joined(blocks: list[tuple[str, int, bool, bool]], chosen: list[bool]) -> list[bool]:
    """``chosen`` with the edges of its stretches mended; lines that are mostly links are no text of their own.

    Short lines between two stretches and the heading before one are added,
    links right behind one are taken off.
    """
    plain = [2 * linked <= len(text) for text, linked, _, _ in blocks]
    out = list(chosen)
    for keep, part in groupby(range(len(chosen)), key=chosen.__getitem__):
        run = list(part)
        if keep:
            while run and not plain[run[-1]]:
                out[run.pop()] = False
        elif run[-1] < len(chosen) - 1:
            if run[0] and all(plain[k] for k in run):
                out[run[0]:run[-1] + 1] = [True] * len(run)
            out[run[-1]] = plain[run[-1]]
    return out


def extract(page: str | None, window: int = WINDOW, threshold: int = THRESHOLD) -> str:
    """The main text of a page, one line per block; empty if there is none."""
    blocks = [block for block in lines(page or "") if not block[2]]
    marked = any(inside for _, _, _, inside in blocks)
    kept: list[str] = []
    for inside, part in groupby(blocks, key=lambda block: block[3]):
        stretch = list(part)
        if inside:
            chosen = _in_article(stretch, window, threshold)
        else:
            sums = _sums([(len(text) - linked) * (OUTSIDE if marked else 1) for text, linked, _, _ in stretch], window)
            # A short page without a marked article lowers the threshold.
            least = threshold if marked else max(1, min(threshold, max(sums) // 5))
            chosen = [total >= least for total in sums]
            if not marked:
                chosen = _joined(stretch, chosen)
        kept += [text for (text, *_), keep in zip(stretch, chosen) if keep]
    return "\n".join(kept)


def _run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [extract(page) for page in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), *batch.columns[1:]],
                                         ["text", *batch.schema.names[1:]])


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The main text of every page: the columns ``keep``, ``text`` and ``n_chars``.

    One row per row of ``pages``. A null or empty page, and one without main
    text, has an empty text. Character references are decoded, white space
    within a block becomes one space, and blocks are joined by line feeds in
    page order.
    """
    names = [f"_{k}" for k in range(len(keep))]
    rows = pages.select(F.col(html_col).alias("text"), *(F.col(c).alias(n) for c, n in zip(keep, names)))
    schema = T.StructType([T.StructField("text", T.StringType()), *rows.schema.fields[1:]])
    return rows.mapInArrow(_run, schema).select(
        *(F.col(n).alias(c) for c, n in zip(keep, names)), "text", F.length("text").cast("long").alias("n_chars"))
