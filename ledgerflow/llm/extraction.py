"""The main text of web pages, by tag-path ratios.

Every block of text has a path of tags from the root. Paths are scored by how much text and
punctuation their blocks hold on average; the scores are smoothed over the page's order, fused,
and those over the threshold select content. The element around it is the article, and all its
blocks belong to the text, short ones too.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm.arrow import add_columns

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
#: Elements that never hold article text.
DROPPED = frozenset("aside button canvas datalist dialog footer head iframe math menu nav noscript object script select style svg template textarea title video audio".split())
DROPPED_ROLES = frozenset("alert banner complementary contentinfo dialog navigation search".split())
#: Words in class names and ids that mark such elements, or wrappers around them and the article.
DROPPED_NAMES = frozenset("ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus footer menu modal nav navbar navigation newsletter pagination popup promo promotion recommended related replies share sharing sidebar signup sponsor sponsored subscribe toolbar widget".split())
#: Words that say so only at the end of a name: a social-history is no list of social links.
DROPPED_ENDINGS = frozenset("notice notices social".split())
COPYRIGHT = re.compile(r"^(©|\(c\)|copyright\b)|\ball rights reserved\b", re.IGNORECASE)
#: An article is a teaser if the longest is more than so many times as long.
TEASER = 4
ROOTS = frozenset("html body main article".split())
#: An opening tag ends an open element of its own kind of row, up to the container around it.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
CONTAINERS = frozenset("ul ol dl table div section article body".split())
#: What an article can be the whole content of.
AROUND = frozenset("article main body div section td".split())
PUNCTUATION = re.compile(r"[.,;:!?。，、]")


class Page(HTMLParser):
    """Blocks of text, each with the innermost element around it.

    Elements are numbered as they open. What lies around an element is kept once, with the element itself, so memory
    grows with the page and not with how deep it is nested. Number 0 is the page.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents = [""], [0]
        self.paths = [0]  # equal for elements with equal tags from the root
        self.names: dict[tuple[int, str], int] = {}
        self.marks = [0]  # the innermost element at or around it that may be dropped: a form, or one with a name for what is
        self.articles, self.mains = [0], [0]  # the outermost article and main element at or around it
        self.dropped = [False]
        self.open = [0]
        self.count: Counter = Counter()  # of open elements by tag
        self.inline: list[tuple[str, int]] = []  # dropped inline elements, and how deep they stand
        self.words: list[str] = []
        self.blocks: list[tuple[str, int]] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.blocks.append((text, self.open[-1]))
        self.words = []

    def leave(self, depth: int) -> None:
        self.end_block()
        self.count.subtract(self.tags[e] for e in self.open[depth:])
        del self.open[depth:]
        while self.inline and self.inline[-1][1] > depth:
            self.inline.pop()

    def is_dropped(self, tag: str, attributes: list) -> bool:
        if tag in DROPPED:
            return True
        if tag in ROOTS:
            return False
        values = {k: v or "" for k, v in attributes}
        return tag == "header" and not self.articles[self.open[-1]] or (
            values.get("role", "").lower() in DROPPED_ROLES or "hidden" in values or values.get("aria-hidden") == "true"
            or "display:none" in values.get("style", "").replace(" ", "").lower())

    def is_marked(self, tag: str, attributes: list) -> bool:
        if tag == "form":
            return True
        if tag in ROOTS:
            return False
        values = {k: v or "" for k, v in attributes}
        for name in re.sub(r"([a-z])([A-Z])", r"\1-\2", f"{values.get('class', '')} {values.get('id', '')}").lower().split():
            words = re.findall(r"[a-z]+", name)
            if "header" in words and not self.articles[self.open[-1]] or not DROPPED_NAMES.isdisjoint(words) or words and words[-1] in DROPPED_ENDINGS:
                return True
        return False

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            self.words.append(" " if tag in ("br", "hr") else "")
            return
        if tag in INLINE:
            if attributes and (self.is_dropped(tag, attributes) or self.is_marked(tag, attributes)):
                self.inline.append((tag, len(self.open)))
            return
        if self.tags[self.open[-1]] == "p":  # a paragraph holds no other block
            self.leave(len(self.open) - 1)
        if any(self.count[t] for t in CLOSES.get(tag, ())):
            for depth in range(len(self.open) - 1, 0, -1):
                if self.tags[self.open[depth]] in CONTAINERS:
                    break
                if self.tags[self.open[depth]] in CLOSES[tag]:
                    self.leave(depth)
        self.end_block()
        above, number = self.open[-1], len(self.tags)
        self.marks.append(number if self.is_marked(tag, attributes) else self.marks[above])
        self.dropped.append(self.dropped[above] or self.is_dropped(tag, attributes))
        self.articles.append(self.articles[above] or (tag == "article") * number)
        self.mains.append(self.mains[above] or (tag == "main") * number)
        self.paths.append(self.names.setdefault((self.paths[above], tag), len(self.names) + 1))
        self.tags.append(tag)
        self.parents.append(above)
        self.open.append(number)
        self.count[tag] += 1

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        self.handle_starttag(tag, attributes)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            if self.inline and self.inline[-1][0] == tag:
                self.inline.pop()
        elif self.count[tag]:
            self.leave(next(depth for depth in range(len(self.open) - 1, 0, -1) if self.tags[self.open[depth]] == tag))

    def handle_data(self, data: str) -> None:
        if not self.inline and not self.dropped[self.open[-1]]:
            self.words.append(data)


def selected(page: Page, blocks: list[tuple[str, int]]) -> np.ndarray:
    """Which blocks the scores of their paths select."""
    path = np.unique([page.paths[e] for _, e in blocks], return_inverse=True)[1]
    size = [len(t) for t, _ in blocks], [len(PUNCTUATION.findall(t)) for t, _ in blocks]
    scores = [(np.bincount(path, s) / np.bincount(path))[path] for s in size]
    window = np.array([1, 2, 1]) / 4
    smooth = np.array([np.convolve(np.pad(s, 1, mode="edge"), window, "valid") for s in scores])
    fused = smooth[0] * (1 + smooth[1])
    return fused >= min(fused.mean(), fused.max() / 2)


def without_marked(page: Page) -> list[tuple[str, int]]:
    """The blocks outside marked elements, and those in wrappers.

    Wrappers are the marked elements around a main element, and those around the most selected text that has the same ones
    around it. There are none if text of an article or main element lies outside all marked elements.
    """
    blocks = page.blocks
    if any(not page.marks[e] and (page.articles[e] or page.mains[e]) for _, e in blocks):
        return [(text, e) for text, e in blocks if not page.marks[e]]
    size: Counter = Counter()
    for k in np.flatnonzero(selected(page, blocks)):
        size[page.marks[blocks[k][1]]] += len(blocks[k][0])
    wrappers = {0}
    for mark in (max(size, key=size.__getitem__), *{page.marks[page.parents[page.mains[e]]] for _, e in blocks if page.mains[e]}):
        while mark not in wrappers:
            wrappers.add(mark)
            mark = page.marks[page.parents[mark]]
    return [(text, e) for text, e in blocks if page.marks[e] in wrappers]


def around_all(page: Page, first: int, last: int) -> int:
    """The smallest element that can hold an article and is around all elements from one number to another."""
    while first != last:  # the later of two elements is never around the earlier one
        first, last = sorted((first, page.parents[last]))
    while first and page.tags[first] not in AROUND:
        first = page.parents[first]
    return first


def main_text(html: str) -> str:
    """The article's blocks in page order, joined by spaces.

    The article is what the article or main elements around selected blocks hold, with all other selected blocks. Articles
    much shorter than the longest are teasers of other stories. On a page without such elements it is the smallest element
    that holds all selected blocks. Copyright lines outside articles belong to the footer.
    """
    page = Page(html)
    blocks = [(text, e) for text, e in without_marked(page) if page.articles[e] or not COPYRIGHT.search(text)] if page.blocks else []
    if not blocks:
        return ""
    size: Counter = Counter()
    for text, e in blocks:
        size[page.articles[e]] += len(text)
    longest = max((n for article, n in size.items() if article), default=0)
    blocks = [(text, e) for text, e in blocks if not page.articles[e] or TEASER * size[page.articles[e]] >= longest]
    chosen = selected(page, blocks)
    own = [blocks[k][1] for k in np.flatnonzero(chosen)]
    roots = {page.articles[e] or page.mains[e] for e in own} - {0}
    if roots:
        return " ".join(text for (text, e), is_chosen in zip(blocks, chosen) if is_chosen or page.articles[e] in roots or page.mains[e] in roots)
    article = around_all(page, min(own), max(own))
    last = len(page.tags)
    if article:  # elements inside have the numbers up to the next one that isn't
        inside = [False] * last
        for e in range(article, last):
            inside[e] = e == article or inside[page.parents[e]]
        blocks = [(text, e) for text, e in blocks if inside[e]]
    return " ".join(text for text, _ in blocks)


def extract(pages: DataFrame, html: str = "html", keep_html: bool = True) -> DataFrame:
    """``pages`` with ``main_text``; the empty string if a page is null or has none."""
    def start():
        return lambda column: [pa.array([main_text(h or "") for h in column.to_pylist()], pa.string())]

    return add_columns(pages, html, "main_text string", start, keep_html)
