"""Take the article out of web pages by the density of text among their tags.

The standard library's parser streams a page's events. They are gathered into
lines, one per block of text, each with its ratio of characters to tags.
Menus and other page furniture have short lines full of tags; an article does
not. The ratios are smoothed over neighbouring lines with a Gaussian kernel and
split at a threshold between two clusters. A region (an article, or else the
element around the blocks) belongs to the main text if it reaches the upper
cluster, and then keeps its short lines too, such as headings. Elements that
say they are furniture, by tag, role or class, never count.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that start a line of their own.
BLOCKS = HEADINGS | set(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form head header hr html iframe legend li main menu nav noscript ol option p pre script search section select "
    "style summary svg table tbody td template textarea tfoot th thead title tr ul".split()
)
VOID = {"hr"}
FURNITURE_TAGS = set(
    "aside button dialog footer head iframe menu nav noscript option script search select style svg template textarea".split()
)
# These may also wrap a whole article.
WRAPPER_TAGS = {"form", "header"}
FURNITURE_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "menu", "navigation", "search"}
# Words in the class or id of furniture.
FURNITURE_WORDS = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices outbrain pagination popup "
    "promo promotion recommended related replies share sharing sidebar signup skip social sponsor sponsored subscribe taboola "
    "toolbar widget".split()
)
# "has-sidebar" and the like describe the page around an element.
ABOUT_OTHERS = {"has", "no", "with", "without"}
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
CUT_TAG = re.compile("<[A-Za-z/!?]")
TEXT_TAGS = HEADINGS | {"p", "blockquote", "pre", "li", "dd", "dt", "td", "th", "figcaption"}
# Opening one of these ends an open one of the same kind.
SELF_CLOSING = {"p", "li", "dd", "dt", "td", "th", "tr", "option"}
# A stray end tag does not reach beyond these.
BARRIERS = {"article", "main", "body", "td", "table"}
# The smoothing weighs the neighbours up to two lines away, with a standard deviation of one line.
KERNEL = np.exp(-np.arange(-2, 3) ** 2 / 2)
KERNEL /= KERNEL.sum()

# How far an element is from the article: its text counts, it wraps others, or it is furniture.
OPEN, WRAPPED, CLOSED = range(3)


class Element(NamedTuple):
    tag: str
    number: int
    kind: int
    region: int  # the article or main element around it, else 0
    parent: int


class Line(NamedTuple):
    text: str
    tags: int
    linked: int
    tag: str
    kind: int
    region: int
    in_article: bool


def _is_furniture(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    if tag in FURNITURE_TAGS:
        return True
    for name, value in attributes:
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if name == "role" and value in FURNITURE_ROLES:
            return True
        if name in ("class", "id") and value and tag not in ("html", "body", "main"):
            for label in value.split():
                words = [w.lower() for w in WORDS.findall(label)]
                if words and words[0] not in ABOUT_OTHERS and not FURNITURE_WORDS.isdisjoint(words):
                    return True
    return False


class PageLines(HTMLParser):
    """The lines of a page, in order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open = [Element("body", 0, OPEN, 0, 0)]
        self.elements = self.tags = self.links = self.linked = 0
        self.parts: list[str] = []
        # A tag that the end of the page cuts off is no text.
        ended = html.rfind(">") + 1
        cut = CUT_TAG.search(html, ended)
        self.feed(html[: cut.start()] if cut else html)
        self.close()
        self._end_line()

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            own = self.open[-1]
            # Paragraphs lie in the region of the element around them.
            region = own.region or (own.parent if own.tag in TEXT_TAGS else own.number)
            self.lines.append(Line(text, max(self.tags, 1), self.linked, own.tag, own.kind, region, own.region > 0))
            self.tags = self.linked = 0
        self.parts.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in BLOCKS:
            self.tags += 1
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        self._end_line()
        self.tags += 1
        if tag in VOID:
            return
        if tag in SELF_CLOSING and self.open[-1].tag == tag:
            self.open.pop()
        around = self.open[-1]
        self.elements += 1
        kind, region = around.kind, around.region
        if _is_furniture(tag, attrs):
            kind = CLOSED
        elif tag in ("article", "main"):
            # An article in a wrapper counts, and so does one behind a menu that was never closed.
            if kind == WRAPPED or around.tag in ("nav", "ul", "li"):
                kind = OPEN
            region = self.elements
        elif tag in WRAPPER_TAGS:
            kind = max(kind, WRAPPED)
        elif tag in HEADINGS and region and kind == WRAPPED:
            kind = OPEN
        self.open.append(Element(tag, self.elements, kind, region, around.number))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A slash at the end of a start tag means nothing in HTML.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in BLOCKS:
            self.tags += 1
            self.links -= tag == "a" and self.links > 0
            return
        self._end_line()
        self.tags += 1
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break
            if self.open[i].tag in BARRIERS and tag not in BARRIERS:
                break

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.links:
            self.linked += len(data)


def _upper_cluster(values: np.ndarray) -> np.ndarray:
    """Which values lie nearer to the mean of the upper of two clusters."""
    low, high = values.min(), values.max()
    while low < high:
        upper = values * 2 >= low + high
        means = values[~upper].mean(), values[upper].mean()
        if means == (low, high):
            return upper
        low, high = means
    return np.ones(len(values), bool)


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by one space."""
    lines = PageLines(html).lines if html else []
    usable = [line.kind == OPEN for line in lines]
    if not any(usable):
        # The whole page may be wrapped in a form.
        usable = [line.kind != CLOSED for line in lines]
        if not any(usable):
            return ""
    ratios = np.array([len(line.text) / line.tags for line in lines])
    smooth = np.convolve(np.pad(ratios, 2, "edge"), KERNEL, "valid")
    dense = np.zeros(len(lines), bool)
    dense[usable] = _upper_cluster(smooth[usable])
    articles = {line.region for line, d in zip(lines, dense) if d and line.in_article}
    regions = articles or {line.region for line, d in zip(lines, dense) if d}
    chosen = []
    for line, use, d in zip(lines, usable, dense):
        menu = line.linked * 2 > len(line.text) and line.tag not in HEADINGS and line.tag != "p"
        if use and line.region in regions and not menu and (articles or d or line.tag in TEXT_TAGS):
            chosen.append(line.text)
    return " ".join(chosen)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, and its length ``n_chars`` in characters.

    A null or empty page has an empty text. Other columns stay; ones named
    ``text`` or ``n_chars`` are replaced. Equal pages give equal texts.
    """

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.withColumn("text", extracted("html")).withColumn("n_chars", F.length("text").cast("bigint"))
