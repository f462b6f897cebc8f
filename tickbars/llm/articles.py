"""Extract the main text of web pages as the best-scoring stretch of words and tags.

Words score positive and tags negative; a linear scan finds the contiguous
stretch with the highest total. What a tag costs is learned from pages that mark
their main text with ``<article>`` or ``<main>``: tags that stand outside it cost as much as
the text that is found there, tags inside it next to nothing. The weights
then find the main text of pages with and without such marks.

Elements that never hold main text (menus, forms, scripts, adverts, comments and so on)
score nothing and are left out, also where they stand inside an article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.text import slices

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)
    |<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    |<(?P<end2>/?)(?P<name2>[a-zA-Z][^\s/>]*)(?P<rest2>[^>]*)(?:>|\Z)""", re.S | re.X)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is not markup.
RAW = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp"}
#: Elements that never hold main text.
NOISE = {"nav", "footer", "aside", "form", "button", "select", "noscript", "template", "svg", "math", "canvas",
         "object", "audio", "video", "dialog", "menu"}
#: Words in a class, id or role that mark an element as something else than main text.
NOISE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner",
    "cookie", "cookies", "consent", "gdpr", "notice", "notices", "notification", "alert", "popup", "modal", "overlay",
    "comment", "comments", "disqus", "replies", "respond", "sidebar", "complementary", "nav", "navbar", "navigation", "menu",
    "breadcrumb", "breadcrumbs", "pagination", "pager", "footer", "contentinfo", "share", "sharing", "social", "related",
    "recommended", "newsletter", "subscribe", "subscription", "signup", "login", "search", "toolbar", "widget"}
#: Elements and names that are noise unless they stand inside an article.
HEADERS = {"header", "masthead"}
MAIN = {"article", "main"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hgroup", "hr", "html", "legend",
          "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "tbody", "td", "tfoot", "th",
          "thead", "tr", "ul"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "picture", "q", "s", "samp", "small", "source", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that the next one of their name ends; a paragraph ends at any block.
ENDED_BY_NEXT = {"li", "dt", "dd", "td", "th", "tr"}
#: The share of stretches of text outside articles that a tag's full cost outweighs.
COVERED = 0.99
_RUN = "words:"


def _is_noise(name: str, rest: str, in_main: bool) -> bool:
    if name in VOID or name in ("html", "body"):
        return False
    if name in NOISE or (name in HEADERS and not in_main):
        return True
    if "=" not in rest:
        return False
    words = {w.lower() for value in _NAMED.findall(rest) for w in _PART.findall(value)}
    return not words.isdisjoint(NOISE_NAMES) or (not in_main and not words.isdisjoint(HEADERS))


def read_page(html: str) -> list[tuple[str, str, int, bool, bool]]:
    """A page as ``(tag, text, block, noise, in_main)`` in order: either a tag's name or a text, and where it stands."""
    items, at, block, main = [], 0, 0, 0
    noise, depth = "", 0  # the element left out at this point, and how many of its name are open

    def add_text(text: str) -> None:
        if text:
            items.append(("", text, block, bool(noise), main > 0))

    while token := _TOKEN.search(html, at):
        add_text(html[at : token.start()])
        at = token.end()
        name = (token["name"] or token["name2"] or "").lower()
        if not name:
            continue
        rest, ends = token["rest"] or token["rest2"] or "", bool(token["end"] or token["end2"])
        if name in RAW:
            if not ends:
                close = re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.I).search(html, at)
                at = close.end() if close else len(html)
            continue
        if name in BLOCKS:
            block += 1
        if noise == "p" and name in BLOCKS or noise in ENDED_BY_NEXT and name == noise and not ends or noise and name in MAIN and (ends or not main):
            noise = ""
        if noise:
            if name == noise:
                depth += -1 if ends else 1
                if not depth:
                    noise = ""
            continue
        if not ends and _is_noise(name, rest, main > 0):
            noise, depth = name, 1
            continue
        if name in MAIN and ends:
            main = max(0, main - 1)
        items.append((name, "", block, False, main > 0))
        if name in MAIN and not ends:
            main += 1
    add_text(html[at:])
    return items


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each tag stands inside and outside the main text, and how long stretches of text outside it are."""
    inside, outside = Counter(), Counter()
    for batch in slices(batches, "html"):
        for html in batch["html"].to_pylist():
            items = read_page(html or "")
            if not any(tag in MAIN for tag, *_ in items):
                continue
            for tag, text, _, _, in_main in items:
                if tag:
                    (inside if in_main else outside)[tag if tag in BLOCKS or tag in INLINE else "other"] += 1
                elif not in_main and (words := len(text.split())):
                    outside[f"{_RUN}{words.bit_length()}"] += 1
    names = sorted({*inside, *outside})
    yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([inside[n] for n in names], pa.int64()),
                                      pa.array([outside[n] for n in names], pa.int64())], ["name", "inside", "outside"])


def learn_weights(pages: DataFrame) -> dict[str, float]:
    """What each tag costs, in words, by all ``pages`` that mark their main text. Without such pages tags cost nothing."""
    counts = pages.select("html").mapInArrow(_count, "name string, inside long, outside long").groupBy("name").agg(
        F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect()  # one row for each element of HTML
    runs = sorted((int(r["name"].removeprefix(_RUN)), r["outside"]) for r in counts if r["name"].startswith(_RUN))
    total, seen, longest = sum(n for _, n in runs), 0, 0
    for bits, n in runs:
        if seen < COVERED * total:
            longest = 2**bits
        seen += n
    return {r["name"]: -(1.0 + longest) * r["outside"] / (r["inside"] + r["outside"] + 1)
            for r in counts if not r["name"].startswith(_RUN)}


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The text of the best-scoring stretch: its blocks in page order, with an empty line between them."""
    items = read_page(html or "")
    if not items:
        return ""
    texts = [unescape(text) if text and not noise else "" for _, text, _, noise, _ in items]
    other = weights.get("other", 0.0)
    scores = [weights.get(item[0], other if item[0] not in BLOCKS and item[0] not in INLINE else 0.0) if item[0] else float(len(text.split()))
              for item, text in zip(items, texts, strict=True)]
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    gains = sums - np.minimum.accumulate(sums)
    end = int(np.argmax(gains))
    start = int(np.argmin(sums[: end + 1]))
    blocks: dict[int, list[str]] = {}
    for item, text in zip(items[start:end], texts[start:end], strict=True):
        if item[0] == "br":
            text = " "
        if text:
            blocks.setdefault(item[2], []).append(text)
    return "\n\n".join(filter(None, (" ".join("".join(parts).split()) for parts in blocks.values())))


def extract(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every page's ``html``; '' for a null or empty page.

    Character references are decoded and white space inside a block becomes one space.
    Repeated rows stay; other columns are ignored.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(html, weights) for html in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select("page_id", "url", "html")
    ids = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(read, f"page_id {ids}, url string, text string, n_chars long")
