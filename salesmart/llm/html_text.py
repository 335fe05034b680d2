"""Main text of web pages.

The standard library's streaming parser turns a page into lines, one per
block element. Each line has a text-to-tag ratio; the ratios are smoothed with
a Gaussian, and the lines above the threshold form the clusters that mark the
content region: the articles that hold them or, on a page without articles, the
smallest element around them all, with the page's title. Headings and other
short lines of the region belong to it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text import text_slices, whole

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q "
             "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that hold no main text wherever they stand.
APART = set("head script style noscript template nav footer aside button select textarea "
            "iframe object svg canvas dialog menu".split())
APART_ROLES = {"navigation", "banner", "complementary", "contentinfo", "search", "dialog", "alert",
               "menu"}
# Words in class and id names that mark such parts, unless they hold the main text.
APART_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related share sharing sidebar skip social sponsor sponsored "
    "subscribe toolbar widget".split())
# Words that say nothing about what a part holds. Inside an article a name marks a
# part only if it has no other words: "social-links" does, "social-history" does not.
LAYOUT_NAMES = set(
    "area bar block body bottom box button buttons container content form group icons inner item "
    "items left link links list outer panel right section slot top unit wrap wrapper".split())
MAIN = {"article", "main"}
# A start tag of these ends an open paragraph.
_ENDS_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
              "header hr main nav ol p pre section table ul".split())


class _Lines(HTMLParser):
    """Collects (text, tags, article, element) for each block outside the parts set apart.

    Block elements are numbered as they open; ``parents`` has the number of the
    one around each, 0 is the page, and ``titles`` are those of first rank.
    ``parts`` has the page and every form and named part, with its parent, its
    position, and its own text in all and inside articles. Those whose
    positions are in ``kept`` are not set apart.
    """

    def __init__(self, kept: frozenset = frozenset()):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int]] = []
        self.parents: list[int] = [0]
        self.titles: set[int] = set()
        self.parts: list[list] = [[0, None, 0, 0]]
        self._kept = kept
        self._open: list[tuple[str, bool, int | None, int]] = []
        self._names: Counter[str] = Counter()
        self._apart = 0
        self._main: list[int] = []
        self._named_main: list[bool] = []
        self._mains = 0
        self._text: list[str] = []
        self._tags = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append((text, self._tags, self._main[0] if self._main else 0, self._element()))
            self._tags = 0
        self._text = []

    def _is_apart(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in APART or tag == "header" and not self._main:
            return True
        if tag in MAIN or tag == "body" or tag == "html":
            return False
        for name, value in attrs:
            value = (value or "").lower()
            if name == "role" and value in APART_ROLES or name == "hidden":
                return True
        return False

    def _is_named(self, attrs: list[tuple[str, str | None]]) -> bool:
        in_article = bool(self._main) and not any(self._named_main)
        for name, value in attrs:
            for part in (value or "").lower().split() if name in ("class", "id") else ():
                words = set(re.split(r"[^a-z]+", part)) - {""}
                if APART_NAMES & words and not (in_article and words - APART_NAMES - LAYOUT_NAMES):
                    return True
        return False

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self._end_line()
        self._tags += not self._apart and tag not in ("html", "body")
        if tag in VOID:
            return
        if tag in _ENDS_P and any(name == "p" for name, *_ in self._open[-8:]):
            self._close("p")
        if tag == "body":
            self._close("head")
        apart, part = self._is_apart(tag, attrs), self._part()
        named = self._is_named(attrs)
        if apart:
            part = None
        elif part is not None and (tag == "form" or named and tag not in MAIN | {"body", "html"}):
            self.parts.append([part, self.getpos(), 0, 0])
            part = len(self.parts) - 1
            apart = self.getpos() not in self._kept
        element = self._element()
        if tag not in INLINE:
            self.parents.append(element)
            element = len(self.parents) - 1
            if tag == "h1":
                self.titles.add(element)
        self._open.append((tag, apart, part, element))
        self._names[tag] += 1
        self._apart += apart
        if tag in MAIN:
            self._mains += 1
            self._main.append(self._mains)
            self._named_main.append(named)

    def handle_startendtag(self, tag, attrs):
        if tag not in INLINE:
            self._end_line()
        self._tags += not self._apart

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_line()
        self._tags += not self._apart
        self._close(tag)

    def _close(self, tag: str) -> None:
        """End the innermost open ``tag`` and whatever was left open inside it."""
        if not self._names[tag]:
            return
        for at in range(len(self._open) - 1, -1, -1):
            name, apart, *_ = self._open[at]
            if name == tag:
                break
            if tag == "p" and name not in INLINE or apart and tag in INLINE:
                return
        else:
            return
        for name, apart, *_ in self._open[at:]:
            self._names[name] -= 1
            self._apart -= apart
            if name in MAIN:
                self._main.pop()
                self._named_main.pop()
        del self._open[at:]

    def _element(self) -> int:
        return self._open[-1][3] if self._open else 0

    def _part(self) -> int | None:
        """The innermost open part; none inside elements that never hold main text."""
        return self._open[-1][2] if self._open else 0

    def handle_data(self, data):
        part = self._part()
        if part is not None:
            size = len(data.strip())
            self.parts[part][2] += size
            # An article named as a comment or the like is none of the page's own.
            self.parts[part][3] += size * (bool(self._main) and not any(self._named_main))
        if not self._apart:
            self._text.append(data)

    def close(self):
        super().close()
        self._end_line()


def main_parts(parts: list[list]) -> frozenset:
    """Positions of the forms and named parts that hold the page's main text.

    Layout wrappers are often named after the sidebar or comments they make
    room for. A part holds the main text if it has more text in articles than
    there is around it or, on a page without articles, most of all text.
    """
    in_articles = any(part[3] for part in parts)
    own = [part[3 if in_articles else 2] for part in parts]
    inside = own.copy()
    for i in range(len(parts) - 1, 0, -1):
        inside[parts[i][0]] += inside[i]
    around = {0: own[0]}
    for i, (parent, *_) in enumerate(parts[1:], 1):
        if parent in around and inside[i] > (around[parent] if in_articles else inside[0] / 2):
            around[i] = around[parent] + own[i]
    return frozenset(parts[i][1] for i in around if i)


def content_lines(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Which lines lie in a cluster of high smoothed text-to-tag ratio."""
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    smooth = np.convolve(np.pad(ratios, reach, mode="edge"), kernel / kernel.sum(), mode="valid")
    return smooth >= min(smooth.std(), smooth.max())


def common_element(parents: list[int], elements: list[int]) -> tuple[int, int]:
    """First and last number of the elements in the smallest one that holds all of ``elements``."""
    inside, last = Counter(elements), list(range(len(parents)))
    for i in range(len(parents) - 1, 0, -1):
        inside[parents[i]] += inside[i]
        last[parents[i]] = max(last[parents[i]], last[i])
    first = max(i for i, n in inside.items() if n == len(elements))
    return first, last[first]


def _parsed(html: str, kept: frozenset = frozenset()) -> _Lines:
    parser = _Lines(kept)
    parser.feed(html)
    parser.close()
    return parser


def main_text(html: str) -> str:
    """Main text of one page, its blocks joined by one space; empty if there is none.

    Character references are decoded and white space inside a block becomes
    one space. A page whose text all lies in menus, adverts and the like has
    no main text.
    """
    parser = _parsed(html)
    kept = main_parts(parser.parts)
    parser = _parsed(html, kept) if kept else parser
    lines = parser.lines
    if not lines:
        return ""
    ratios = np.array([len(text) / max(1, tags) for text, tags, *_ in lines])
    marked = np.flatnonzero(content_lines(ratios))
    mains = {lines[i][2] for i in marked} - {0}
    if mains:
        chosen = [text for text, _, main, _ in lines if main in mains]
    else:
        around = [parser.parents[lines[i][3]] for i in marked]
        first, last = common_element(parser.parents, around)
        # The page's title may stand before the element that holds its text.
        chosen = [text for text, *_, element in lines if first <= element <= last or element in parser.titles]
    return " ".join(chosen)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    A null page is empty; repeated rows are each extracted.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in text_slices(batch, "html"):
                yield pd.DataFrame({"page_id": rows["page_id"], "url": rows["url"],
                                    "text": [main_text(html) for html in rows["html"]]})

    texts = pages.select("page_id", "url", whole("html").alias("html")).mapInPandas(
        extract, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
