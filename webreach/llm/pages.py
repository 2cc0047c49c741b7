"""Main text of web pages: the maximum-scoring run of words and tags.

A page is read as a sequence of words and start tags. Every word scores 1, and
every tag costs as much as labelled pages say: nothing for tags found inside the
main text, many words for tags found around it. One linear scan finds the
contiguous run with the highest total, and the blocks of that run are the text.

Pages label themselves where they mark their main text with ``<article>`` or
``<main>``. A bounded sample of such pages teaches the tag costs, which then
apply to every page, marked or not.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webreach.llm.texts import map_rows
from webreach.session import table_path

#: Elements that mark the main text.
MARKS = {"article", "main"}
#: Elements that never hold main text, wherever they stand.
NEVER = {"head", "title", "style", "script", "noscript", "template", "nav", "footer", "button", "select", "textarea", "iframe", "svg", "menu"}
#: Elements that seldom hold main text, but can be wrapped around it.
SELDOM = {"aside", "form", "header", "dialog"}
#: Words in a class, id or role that name a part around the main text.
ASIDE = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share",
    "sidebar", "sponsored", "subscribe",
}
#: Elements that do not end a block of text.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Cost of a tag that no labelled page has, in words.
UNKNOWN = 1.0


class PageReader(HTMLParser):
    """Reads a page into ``items``: ``(tag, inside)`` for a start tag, ``(None, inside, text)`` for a block's text.

    ``inside`` tells whether the page marks the place as main text. Text of
    parts that are never main text is left out. So is text of parts whose tag or
    class speaks against it, unless such a part holds most of the marked text, or
    of all text if none is marked: then it is a wrapper, and only its tag counts.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.items: list[tuple] = []
        self._open: list[tuple[str, bool, bool]] = []
        self._count: Counter[str] = Counter()
        self._hidden = 0
        self._doubted: list[int] = []
        self._doubts: dict[int, tuple[int, ...]] = {}
        self._block: list[str] = []

    def _inside(self) -> bool:
        return any(self._count[m] for m in MARKS)

    def _end_block(self) -> None:
        text = " ".join("".join(self._block).split())
        if text:
            self._doubts[len(self.items)] = tuple(self._doubted)
            self.items.append((None, self._inside(), text))
        self._block = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._block.append(" ")
        if tag not in INLINE and tag != "br":
            self._end_block()
        names = {part for key, value in attrs if key in ("class", "id", "role") for part in (value or "").lower().replace("-", " ").replace("_", " ").split()}
        hidden = tag in NEVER
        doubted = not hidden and ((tag in SELDOM and not (tag == "header" and self._inside())) or (tag not in MARKS | {"html", "body"} and bool(names & ASIDE)))
        if doubted and tag in INLINE:
            hidden, doubted = True, False
        if doubted and tag not in VOID:
            self._doubted.append(len(self.items))
        if tag not in MARKS:
            self.items.append((tag + ".aside" * (hidden or doubted), self._inside()))
        if tag not in VOID:
            self._open.append((tag, hidden, doubted))
            self._count[tag] += 1
            self._hidden += hidden

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        while self._count[tag]:
            last, hidden, doubted = self._open.pop()
            if doubted:
                self._end_block()
                self._doubted.pop()
            self._count[last] -= 1
            self._hidden -= hidden
            if last == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._block.append(data)

    def read(self, html: str | None) -> list[tuple]:
        self.feed(html or "")
        self.close()
        self._end_block()
        marked = any(self.items[i][1] for i in self._doubts)
        sizes: Counter[int] = Counter()
        total = 0
        for i, parts in self._doubts.items():
            if self.items[i][1] or not marked:
                size = len(self.items[i][2].split())
                total += size
                sizes.update(dict.fromkeys(parts, size))
        return [item for i, item in enumerate(self.items) if all(2 * sizes[part] > total for part in self._doubts.get(i, ()))]


def best_run(scores: list[float]) -> tuple[int, int]:
    """First and past-the-end position of the run with the highest positive sum; the earliest and longest of equals."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total < 0:
            total, start = 0.0, i
        total += score
        if total > best or (total == best and start == found[0] and best > 0):
            best, found = total, (start, i + 1)
    return found


def main_text(html: str | None, costs: Mapping[str, float]) -> str:
    """The main text of a page, one line for each block; empty for a null page or one without words."""
    items = PageReader().read(html)
    start, stop = best_run([-costs.get(item[0], UNKNOWN) if item[0] else float(len(item[2].split())) for item in items])
    return "\n".join(item[2] for item in items[start:stop] if item[0] is None)


def learn_tag_costs(pages: DataFrame, sample: int = 1000) -> dict[str, float]:
    """The cost of each tag in words, from at most ``sample`` pages that mark their main text.

    A tag costs ten words for each doubling of its odds to stand outside the main text, and nothing if it mostly stands inside.
    """
    labelled = pages.where(F.lower("html").rlike("<(article|main)[ >]")).select("page_id", "html")
    labelled = labelled.orderBy(F.xxhash64("page_id"), "page_id").limit(sample).select("html")

    def places(html: str) -> tuple[list[str], list[str]]:
        tags = [item for item in PageReader().read(html) if item[0]]
        return [t for t, inside in tags if inside], [t for t, inside in tags if not inside]

    seen = map_rows(labelled, places, "inside array<string>, outside array<string>")
    counts: dict[str, list[int]] = {}
    for side, column in enumerate(("inside", "outside")):
        for tag, n in seen.select(F.explode(column).alias("tag")).groupBy("tag").count().collect():
            counts.setdefault(tag, [0, 0])[side] = n
    return {tag: 10 * max(0.0, math.log2((outside + 0.5) / (inside + 0.5))) for tag, (inside, outside) in counts.items()}


def extract_main_text(pages: DataFrame, costs: Mapping[str, float] | None = None) -> DataFrame:
    """Each page's ``page_id, url`` and main ``text``, from its whole html. Every row gives one row."""
    known = dict(learn_tag_costs(pages) if costs is None else costs)
    return map_rows(
        pages.select("page_id", "url", "html"),
        lambda page_id, url, html: (page_id, url, main_text(html, known)),
        "page_id bigint, url string, text string",
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page, with its length in code points."""
    texts = extract_main_text(spark.read.parquet(table_path(tables, "pages")))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
