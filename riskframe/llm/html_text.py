"""Main text of web pages by tag-path ratios.

Blocks of an article share their path of tags from the root, and so do the entries of a menu.
For every path of a page the mean text length and the mean punctuation of its blocks are taken,
so a short sentence of the article counts as much as its long neighbours.  Both series are
smoothed along the page and fused; the paths above the page's threshold mark where the content
lies, and the element around them gives the text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from riskframe.session import ship_package

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)(?P<end>>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？；：]")
_SPACE = re.compile(r"\s+")

INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small source span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base col embed hr input link meta param track".split())
ASIDE = frozenset("aside button dialog footer head header menu nav select".split())
"""Elements that never hold the article; a header inside one does."""
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies consent "
    "disqus footer form masthead menu modal nav navbar navigation newsletter notice notices notification pagination popup promo promoted "
    "related reply replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
"""Words in a class, id or role that mark menus, notices, adverts and reader comments, unless the article lies inside."""
MOST = 0.9
"""Share of the page's text from which an element holds the content, whatever its names say."""
MAIN = frozenset(("article", "main"))
GROUPING = frozenset("div section td".split())
CLOSED_BY = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
SPREAD = (0.25, 0.5, 0.25)
"""Weights of a block and its two neighbours when the ratios are smoothed."""
THRESHOLD = 0.5
"""Share of the page's mean fused ratio that marks content."""


class _Element:
    __slots__ = ("tag", "parent", "order", "path", "in_article", "aside", "doubtful", "nearest")

    def __init__(self, tag: str, parent: _Element | None, order: int, path: int, names: str = ""):
        self.tag, self.parent, self.order, self.path = tag, parent, order, path
        around = parent.in_article if parent else False
        words = set(re.split(r"[^a-z]+", names))
        self.in_article = around or tag in MAIN
        self.aside = bool(parent and parent.aside) or (tag in ASIDE and not (tag == "header" and around))
        self.doubtful = tag == "form" or (tag not in ("html", "body") and bool(words & ASIDE_WORDS))
        self.nearest = self if tag in MAIN or self.doubtful else parent and parent.nearest


def above(element: _Element | None) -> Iterator[_Element]:
    """The element and those around it, outwards."""
    while element:
        yield element
        element = element.parent


class _Page:
    """A page's elements, each after the one around it, and its pieces of text.

    A piece is text that no block element interrupts, with the element it stands in.  What an
    element holds, or inherits from those around it, is found in one pass over the elements, so
    the time grows with the page's length however deep its elements nest.
    """

    def __init__(self, html: str):
        self.elements: list[_Element] = []
        self.pieces: list[tuple[_Element, str]] = []
        self._paths: dict[tuple, int] = {}
        opened: Counter[str] = Counter()
        element, text, at = self._open("", None), [], 0
        for found in _MARKUP.finditer(html):
            tag = (found["tag"] or "").lower()
            if tag and not found["end"]:  # the page ends before the tag does: it is text
                break
            text.append(html[at : found.start()])
            at = found.end()
            if not tag or tag in INLINE:
                if tag in ("br", "img"):
                    text.append(" ")
                continue
            self.pieces.append((element, "".join(text)))
            text = []
            if found["close"]:
                while opened[tag]:
                    opened[element.tag] -= 1
                    done, element = element.tag == tag, element.parent
                    if done:
                        break
            elif tag not in VOID:
                ended = CLOSED_BY.get(tag, "").split()
                if element.tag == "p" or element.tag in ended:
                    opened[element.tag] -= 1
                    element = element.parent
                    if element.tag in ended:
                        opened[element.tag] -= 1
                        element = element.parent
                names = " ".join(a or b or c for a, b, c in _NAMES.findall(found["attributes"])).lower()
                element = self._open(tag, element, names)
                opened[tag] += 1
        text.append(html[at:])
        self.pieces.append((element, "".join(text)))

    def _open(self, tag: str, parent: _Element | None, names: str = "") -> _Element:
        path = self._paths.setdefault((parent and parent.path, tag, names), len(self._paths))
        self.elements.append(_Element(tag, parent, len(self.elements), path, names))
        return self.elements[-1]

    def held(self, blocks: list[tuple[_Element, str]]) -> list[int]:
        """Characters of the blocks inside each element."""
        sizes = [0] * len(self.elements)
        for element, text in blocks:
            sizes[element.order] += len(text)
        for element in reversed(self.elements[1:]):
            sizes[element.parent.order] += sizes[element.order]
        return sizes

    def inherited(self, own: Callable[[_Element], bool | None], outermost: bool) -> list[bool]:
        """For each element what ``own`` says, or, where that is None, what holds for the one around it."""
        state: list[bool] = []
        for element in self.elements:
            said = own(element)
            state.append(said if said is not None else state[element.parent.order] if element.parent else outermost)
        return state


def _without_asides(page: _Page, blocks: list[tuple[_Element, str]]) -> list[tuple[_Element, str]]:
    """The blocks outside forms and elements named like an aside; those around the article or most of the text are none."""
    articles: dict[_Element, int] = defaultdict(int)
    for element, text in blocks:
        if element.nearest and element.nearest.tag in MAIN:
            articles[element.nearest] += len(text)
    held = page.held(blocks)
    around = set(above(max(articles, key=articles.__getitem__))) if articles else set()
    dropped = page.inherited(lambda e: True if e.doubtful and held[e.order] < MOST * held[0] and e not in around else None, False)
    return [(element, text) for element, text in blocks if not dropped[element.order]]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one a line; '' for null, empty and text-free pages."""
    page, blocks = _Page(html or ""), []
    for element, raw in page.pieces:
        if not element.aside and (text := _SPACE.sub(" ", unescape(raw)).strip()):
            blocks.append((element, text))
    blocks = _without_asides(page, blocks)
    if not blocks:
        return ""

    sizes = np.array([(len(text), len(_PUNCTUATION.findall(text))) for _, text in blocks], dtype=float).T
    _, path = np.unique([element.path for element, _ in blocks], return_inverse=True)

    def by_path(values: np.ndarray) -> np.ndarray:
        return (np.bincount(path, weights=values) / np.bincount(path))[path]

    ratios = [by_path(size) for size in sizes]
    smooth = np.array([np.convolve(np.pad(r, 1, mode="edge"), SPREAD, mode="valid") for r in ratios])
    fused = (smooth / np.maximum(smooth.mean(axis=1, keepdims=True), 1e-9)).mean(axis=0)
    fused = by_path(fused)  # a menu's entry beside the article counts as its menu
    content = [blocks[k] for k in np.flatnonzero(fused >= THRESHOLD * fused.mean())]

    root = _content_root(page, content)
    marked = page.held(content)

    def belongs(e: _Element) -> bool | None:
        """Whether text there lies in the root, and in no group of elements there without marked text."""
        if e is root:
            return True
        return False if e.tag in GROUPING and not marked[e.order] and root.tag not in MAIN else None

    kept = page.inherited(belongs, False)
    return "\n".join(text for element, text in blocks if kept[element.order])


def _content_root(page: _Page, content: list[tuple[_Element, str]]) -> _Element:
    """The innermost element that holds all marked text, or the article or main element around it."""
    longest = max(content, key=lambda block: len(block[1]))[0]
    around = [e for e in above(longest) if e.tag in MAIN]
    if around:
        return around[-1]
    held = page.held(content)
    return next(e for e in above(longest.parent or longest) if held[e.order] == held[0])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``id_col``, ``url_col``, ``text`` and ``n_chars``, its code points.

    Null keys and repeated rows stay as they are, each with its text; other columns are ignored.
    """
    ship_package(pages.sparkSession)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(html) for html in batch["html"]]
            yield batch[["id", "url"]].assign(text=text, n_chars=[len(t) for t in text])

    key = pages.schema[id_col].dataType.simpleString()
    rows = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url"), pages[html_col].alias("html"))
    found = rows.mapInPandas(extract, f"id {key}, url string, text string, n_chars long")
    return found.withColumnsRenamed({"id": id_col, "url": url_col})
