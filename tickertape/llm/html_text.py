"""Main text of web pages, selected by the density of text among tags.

The standard library's parser streams a page's events into lines: runs of text between block elements.
Elements that by name, class, id or role are menus, notices, adverts, comments and the like are left
out, unless they turn out to be wrapped around the page's content. Of each remaining line, the ratio of text to
tags is smoothed along the page with a Gaussian, and two clusters of ratios give the threshold above which lines
are content. The main text is everything in the article or main element that holds nearly all of that content, so
short lines of an article stay with it. On pages without one, it is the region around the content lines with the
title before it; blocks without content at the region's edges, such as unnamed footers and notices, are left out.

Every step takes time in proportion to the page, however deeply its elements are nested.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.sources.tables import read_table

# Elements that run inside a line of text; any other element starts a new line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold main text.
APART = frozenset(
    "aside audio button canvas dialog footer head iframe math menu nav noscript object script select "
    "style svg template textarea title video".split())
# Words in a class, id or role that mark such parts.
APART_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer form gdpr login masthead menu modal "
    "nav navbar navigation newsletter notice notification pagination popup promo promotion related replies "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Those among them that hold readers' words or other pages' teasers, at times in article elements.
TEASER_WORDS = frozenset("comment comments disqus related replies".split())
# Elements of running text: without content lines of their own they still belong to the text around them.
FLOW = frozenset("p h1 h2 h3 h4 h5 h6 blockquote dd dl dt figcaption figure li ol pre table tbody td th tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Characters to a tag from which on a line counts as fully dense, so that one huge paragraph outshines no other.
DENSE = 100
# An opening tag of the key closes an open element of the value, where the page omits the end tag.
_IMPLIED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}


@dataclass(eq=False)
class Element:
    """An open or closed element of a page; `apart` if it never holds main text, or is inside such a one.

    `words` are those that set it apart unless it is wrapped around the content. `marks` are the kinds of article
    and main elements that it is or lies in, `named` is the innermost element with words that it is or lies in.
    """

    tag: str
    parent: Element | None
    apart: bool
    words: frozenset[str] = frozenset()
    marks: frozenset[str] = field(init=False)
    named: Element | None = field(init=False)

    def __post_init__(self) -> None:
        above = self.parent.marks if self.parent else frozenset()
        self.marks = above | {self.tag} if self.tag in ("article", "main") else above
        self.named = self if self.words or not self.parent else self.parent.named


@dataclass
class Line:
    """The text of one block, the tags and characters of links inside it, and the element around it."""

    text: str
    tags: int
    linked: int
    element: Element


class _Lines(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._open = Element("", None, False)
        self.elements = [self._open]  # parents before their children
        self._tags_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._tags = self._linked = 0
        self._in_link = False

    def end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text and not self._open.apart:
            self.lines.append(Line(text, self._tags, self._linked, self._open))
        self._parts, self._tags, self._linked, self._in_link = [], 0, 0, False

    def _element(self, tag: str, attrs: list[tuple[str, str | None]]) -> Element:
        if self._open.apart or tag in APART:
            return Element(tag, self._open, True)
        if tag in ("html", "body", "main", "article"):
            comment = any(k == "class" and "comment" in (v or "").lower().split() for k, v in attrs)
            return Element(tag, self._open, False, frozenset(["comment"] if comment else []))
        inside = bool(self._open.marks)
        if tag == "header" and not inside:
            return Element(tag, self._open, True)
        words = {word for key, value in attrs if key in ("class", "id", "role")
                 for word in re.split(r"[^a-z0-9]+", (value or "").lower())} | ({tag} & {"form"})
        return Element(tag, self._open, False, frozenset(words & (APART_WORDS if inside else APART_WORDS | {"header"})))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._parts.append(" ")
        if tag in VOID:
            self._tags += 1
            if tag not in INLINE:
                self.end_line()
            return
        element = self._element(tag, attrs)
        if tag in INLINE and element.apart == self._open.apart and not element.words:
            self._tags += 1
            self._in_link |= tag == "a"
            return
        self.end_line()
        if self._open.tag in _IMPLIED.get(tag, ()) or self._open.tag == "p":
            self._close()
            element = self._element(tag, attrs)
        self._open = element
        self.elements.append(element)
        self._tags_open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # as browsers do: the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if not self._tags_open[tag]:
            self._tags += 1
            return
        self.end_line()
        while self._open.tag != tag:
            self._close()
        self._close()

    def _close(self) -> None:
        self._tags_open[self._open.tag] -= 1
        self._open = self._open.parent

    def handle_data(self, data: str) -> None:
        self._parts.append(data)
        if self._in_link:
            self._linked += len("".join(data.split()))


def lines_not_apart(lines: list[Line], elements: list[Element]) -> list[Line]:
    """The lines outside of elements that their words set apart.

    Such an element counts as a wrapper, and only what is set apart inside it is left out, if no article or main
    element with text stands outside of it and it holds a main element, an article and more text than stands
    outside, or most of the page's text. One of readers' words or teasers must hold nearly all of the text.
    """
    # Text and marks of the lines right inside each named element, and then of all that it holds.
    own: Counter[Element] = Counter()
    own_marks: dict[Element, frozenset[str]] = {}
    for line in lines:
        named = line.element.named
        own[named] += len(line.text)
        own_marks[named] = own_marks.get(named, frozenset()) | line.element.marks
    held, marks, inner = own.copy(), own_marks.copy(), {}
    for element in reversed(elements[1:]):
        if element.named is element and held[element]:
            outer = element.parent.named
            held[outer] += held[element]
            marks[outer] = marks.get(outer, frozenset()) | marks[element]
            inner.setdefault(outer, []).append(element)

    root = elements[0]
    wrappers, opened = {root}, [root]
    total, outside, free_marks = held[root], 0, frozenset()
    while opened:
        outside += sum(own[element] for element in opened)
        free_marks = free_marks.union(*(own_marks.get(element, frozenset()) for element in opened))
        if free_marks:
            break
        closed = [element for outer in opened for element in inner.get(outer, ())]
        opened = []
        for element in closed:
            within = marks[element] - element.parent.marks
            least = total / 2
            if element.words & TEASER_WORDS:
                least = 0.9 * total
            elif "main" in within:
                least = 0
            elif "article" in within:
                least = min(least, outside)
            if held[element] > least:
                opened.append(element)
        wrappers.update(opened)
    return [line for line in lines if line.element.named in wrappers]


def content_lines(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Which lines are content: those in the upper of two clusters of smoothed text-to-tag ratios.

    Smoothing lifts short lines beside long ones, such as a footer after the last paragraph. So a line must also be
    at least half as dense by itself as the text of its cluster is on average. If all lines are, all are content.
    """
    ratios = np.minimum(ratios, DENSE)
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * sigma**2))
    smooth = np.convolve(np.pad(ratios, 3, mode="edge"), kernel / kernel.sum(), mode="valid")
    low, high = smooth.min(), smooth.max()
    for _ in range(20):
        upper = smooth >= (low + high) / 2
        centres = smooth[~upper].mean() if not upper.all() else low, smooth[upper].mean()
        if centres == (low, high):
            break
        low, high = centres
    upper = smooth >= (low + high) / 2
    dense = 2 * ratios >= np.average(ratios[upper], weights=ratios[upper])
    return dense & upper if (dense & upper).any() and not dense.all() else dense


def main_text(html: str | None, share: float = 0.8) -> str:
    """The page's main text: blocks in page order, with single spaces inside and between them.

    It is the text of the article or main element that holds at least `share` of the content lines' text. Without
    one, it is the text of the innermost container around all content lines, and the title and lead right before
    it. Of the container's blocks, those that are mostly links are left out, and so are inner containers without
    content lines that come before or after all content. A page that is null or has no text gives an empty text.
    """
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = lines_not_apart(parser.lines, parser.elements)
    if not lines:
        return ""
    content = content_lines(np.array([len(line.text) / (line.tags + 1) for line in lines]))
    held: Counter[Element] = Counter()
    for line, chosen in zip(lines, content, strict=True):
        held[line.element] += len(line.text) * bool(chosen)
    for element in reversed(parser.elements[1:]):
        held[element.parent] += held[element]
    most = held[parser.elements[0]]
    # Elements that hold over half of the content lie inside each other, so the last is the innermost.
    region = next(element for element in reversed(parser.elements) if held[element] >= share * most)
    while region and region.tag not in ("article", "main"):
        region = region.parent
    if region:
        inside = _blocks(parser.elements, region)
        return " ".join(line.text for line in lines if line.element in inside)
    region = next(element for element in reversed(parser.elements) if held[element] == most)
    while region.parent and (region.tag in FLOW or region.tag in INLINE):
        region = region.parent
    return " ".join(line.text for line in _region_lines(lines, content, region, _blocks(parser.elements, region)))


def _blocks(elements: list[Element], region: Element) -> dict[Element, Element]:
    """For the region and every element in it: the region's child that it is or lies in, or the region."""
    blocks = {region: region}
    for element in elements:
        if element.parent in blocks:
            blocks[element] = element if element.parent is region else blocks[element.parent]
    return blocks


def _region_lines(lines: list[Line], content: np.ndarray, region: Element,
                  blocks: dict[Element, Element]) -> list[Line]:
    """The title and lead before the region, and the region's lines without menus, notices and footers."""
    places = [at for at, line in enumerate(lines) if line.element in blocks]
    start = first = places[0]
    while start and lines[start - 1].element.tag in HEADINGS | {"p"}:
        start -= 1
    while start < first and lines[start].element.tag not in HEADINGS:
        start += 1
    kept = lines[start:first]

    first, last = np.flatnonzero(content)[[0, -1]]
    groups: dict[object, list[int]] = {}
    for at in places:
        block = blocks[lines[at].element]
        groups.setdefault(at if block is region else block, []).append(at)
    chosen = set()
    for block, inside in groups.items():
        if 2 * sum(lines[at].linked for at in inside) > sum(len(lines[at].text) for at in inside):
            continue
        edge = inside[-1] < first or inside[0] > last
        titled = any(lines[at].element.tag in HEADINGS for at in inside) and inside[-1] < first
        if not edge or titled or not isinstance(block, Element) or block.tag in FLOW:
            chosen.update(inside)
    return kept + [lines[at] for at in places if at in chosen]


def extract_pages(pages: DataFrame) -> DataFrame:
    """`pages` (html) with text, the main text of each page, and n_chars, its length in code points.

    Every row and column stays; columns of `pages` that are named text or n_chars are replaced.
    """

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.withColumn("text", extract("html")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    return extract_pages(pages).drop("html")
