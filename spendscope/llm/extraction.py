"""The main text of web pages, without menus, adverts, comments and other surroundings.

A page is read as a flat row of text blocks, as browsers would break its lines.  Each block
is described by its number of words and its share of linked words, by those of the blocks
before and after it (Kohlschuetter, Fankhauser and Nejdl, "Boilerplate Detection using
Shallow Text Features", 2010), and by whether its element says what it is for.  A small
decision tree, trained on the labelled blocks below, decides which blocks are main text.  It
looks at links first, and at what elements say where texts look alike, as articles and readers'
comments do.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never shown as text, or belongs to a control.
HIDDEN = {"script", "style", "title", "template", "noscript", "svg", "select", "textarea", "iframe", "object"}

#: Elements that run on within a line.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}

#: Elements that have no end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

#: Elements whose end tag is often left out: the table or list they belong to, and which open ones in it they end.
_CELLS, _GROUPS = ("td", "th"), ("thead", "tbody", "tfoot", "caption", "colgroup")
ENDS = {
    **dict.fromkeys(_CELLS, ("table", _CELLS)), "tr": ("table", ("tr", *_CELLS)),
    **dict.fromkeys(_GROUPS, ("table", (*_GROUPS, "tr", *_CELLS))), **dict.fromkeys(("dt", "dd"), ("dl", ("dt", "dd"))),
}

#: Elements, and words in a class, id or role, that name surroundings or main text.
ASIDE_TAGS = {"nav", "aside", "footer", "form", "header", "menu", "button", "dialog", "label"}
MAIN_TAGS = {"article", "main"}
ASIDE_WORDS = set("""
    ad ads adv advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies
    discussion disqus footer form header login masthead menu modal nav navbar navigation newsletter notice notices pager
    pagination popup promo promoted recommended related replies reply respond search share sharing sidebar signup social
    sponsor sponsored subscribe subscription teaser toolbar widget
""".split())
#: Those of ``ASIDE_WORDS`` that name texts which are often articles themselves.
OTHERS_WORDS = set("""
    ad ads adv advert advertisement adverts comment comments discussion disqus promo promoted recommended related replies
    reply respond sponsor sponsored teaser
""".split())
MAIN_WORDS = set("article body content entry main post story text".split())

#: Labelled blocks of 27 made-up pages: what its element says (m main text, a surroundings, - nothing), words,
#: linked words, and 1 for main text.
LABELLED = """
a 6 6 0; a 9 0 0; m 8 0 1; m 45 0 1; m 120 2 1; m 7 0 1; m 64 0 1; a 12 0 0
a 5 5 0; m 6 0 1; m 3 0 1; m 80 4 1; a 9 1 0; m 95 0 1; a 30 0 0; a 14 3 0
a 4 4 0; a 22 0 0; m 10 0 1; m 150 3 1; a 40 2 0; a 65 0 0; a 8 8 0
- 5 5 0; - 3 3 0; - 7 0 1; - 60 1 1; - 85 0 1; - 40 2 1; - 4 4 0; - 9 2 0
- 2 2 0; - 3 3 0; - 2 2 0; - 110 5 1; - 72 0 1; - 33 0 1; - 6 6 0; - 5 0 0
- 8 8 0; - 9 0 1; - 48 0 1; - 12 0 1; - 90 3 1; - 3 3 0; - 4 4 0; - 10 1 0
m 9 0 1; m 2 0 1; m 1 0 1; m 5 0 1; m 14 14 1; m 31 6 1; a 20 0 0; a 3 0 0
a 1 1 0; a 1 1 0; a 1 1 0; a 55 0 0; - 38 0 1; - 77 2 1; - 5 5 0; a 18 0 0
a 7 0 0; a 90 1 0; m 12 0 1; m 200 8 1; a 70 0 0; a 45 0 0; a 33 1 0; a 6 2 0
- 1 1 0; - 1 1 0; - 26 1 1; - 55 0 1; - 20 0 1; - 31 0 1; - 2 2 0; - 2 2 0
m 4 4 1; m 3 0 1; m 28 1 1; m 9 9 1; m 44 0 1; a 2 2 0; a 25 0 0; a 11 0 0
- 4 0 0; - 6 6 0; - 5 5 0; - 130 2 1; - 66 1 1; - 7 7 0; - 3 0 0; - 2 2 0
- 5 0 1; - 14 0 1; - 14 0 1
- 2 0 1; - 14 0 1; - 14 0 1
- 3 0 1; - 9 0 1; - 21 0 1; - 5 0 1
- 1 1 0; - 1 1 0; - 2 2 0; - 8 0 0; - 6 0 1; - 12 0 1; - 9 0 1; - 15 0 1; - 7 0 0
- 2 2 0; - 2 2 0; - 9 0 1; - 31 0 1; - 2 0 1; - 3 0 1; - 18 0 1; - 10 0 0
- 3 3 0; - 1 1 0; - 5 0 0; - 8 0 1; - 22 0 1; - 1 0 1; - 64 2 1; - 4 0 1; - 9 0 1; - 12 0 0
- 1 1 0; - 1 1 0; - 12 0 0; - 11 0 1; - 7 0 1; - 5 0 1; - 90 0 1; - 13 0 1; - 2 0 1; - 25 0 1; - 8 0 0
- 2 2 0; - 4 4 0; - 7 0 1; - 46 0 1; - 3 0 1; - 10 0 1; - 41 1 1; - 6 6 0; - 11 0 0
- 1 1 0; - 1 1 0; - 10 0 0; - 9 0 1; - 35 0 1; - 16 0 1; - 8 0 1; - 14 0 1; - 9 0 0
a 1 1 0; m 2 0 1; m 2 0 1; m 1 0 1; m 9 0 1; m 1 0 1; m 3 0 1; m 8 0 1; a 9 0 0
a 1 1 0; a 1 1 0; m 8 0 1; m 5 0 1; m 1 0 1; m 12 0 1; m 2 0 1; a 1 1 0
m 1 1 1; m 7 0 1; m 4 0 1; m 1 1 1; m 2 0 1; m 6 0 1; a 5 0 0; a 2 2 0
- 2 0 1
- 6 0 1
- 40 0 1
"""


class _Blocks(HTMLParser):
    """Collects ``hint, words, linked words, text`` of each block of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, int, int, str]] = []
        self.open: list[tuple[str, int, bool]] = []  # block elements, what they say of their text, and if articles start afresh
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where in ``open`` the elements of a name are
        self.seen_main = False
        self.parts: list[str] = []
        self.linked = self.links = 0
        self.hidden = ""

    def _hint(self, tag: str, attributes: list[tuple[str, str | None]]) -> tuple[int, bool]:
        """1 for main text, -1 for surroundings, and whether an article inside may still be main text.

        Those within an element stay so.  But a form or a class such as ``has-sidebar`` may also wrap
        the whole page, so <main> and <article> start afresh there.  A form that opens the page says nothing.
        """
        _, outer, afresh = self.open[-1] if self.open else ("", 0, True)
        names = " ".join(value for name, value in attributes if name in ("class", "id", "role") and value)
        named = set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())) if names else set()
        if tag in ("body", "html"):
            return 0, True
        if afresh and (tag == "main" or ("role", "main") in attributes or tag == "article" and not named & OTHERS_WORDS):
            return 1, True
        if tag == "form" and not self.blocks and outer == 0 and not named & ASIDE_WORDS - {"form"}:
            return 0, True
        if outer > 0:
            named -= {"header"}  # an article's own, with its title
        if outer < 0 or tag in ASIDE_TAGS and not (tag == "header" and outer > 0) or named & ASIDE_WORDS:
            firm = tag in ASIDE_TAGS - {"form"} or self.seen_main and named & OTHERS_WORDS
            return -1, afresh and not firm
        return 1 if outer > 0 or named & MAIN_WORDS else 0, True

    def _close(self, at: int) -> None:
        """Close the open element at a place and all within it."""
        while len(self.open) > at:
            self.places[self.open.pop()[0]].pop()

    def _end_earlier(self, owner: str, tags: tuple[str, ...]) -> None:
        """Close the open elements of these names that are in the innermost ``owner``."""
        start = self.places[owner][-1] if self.places[owner] else -1
        ended = [self.places[tag][-1] for tag in tags if self.places[tag] and self.places[tag][-1] > start]
        if ended:
            self._close(min(ended))

    def end_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            hint = self.open[-1][1] if self.open else 0
            self.seen_main |= hint > 0
            self.blocks.append((hint, len(words), min(self.linked, len(words)), " ".join(words)))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            return
        if tag in HIDDEN:
            self.hidden = tag
        elif tag == "a":
            self.links += 1
        elif tag == "br":
            self.parts.append(" ")
        elif tag not in INLINE:
            self.end_block()
            self.links = 0
            if tag not in VOID and tag not in ("p", "li"):  # these may lack an end tag
                if tag in ENDS:
                    self._end_earlier(*ENDS[tag])
                hint = self._hint(tag, attributes)
                self.places[tag].append(len(self.open))
                self.open.append((tag, *hint))

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            self.hidden = "" if tag == self.hidden else self.hidden
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag not in INLINE:
            self.end_block()
            if self.places[tag]:
                self._close(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.split())


def page_blocks(html: str) -> list[tuple[int, int, int, str]]:
    """The text blocks of a page in order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def features(blocks: list[tuple]) -> np.ndarray:
    """Per block: hint, then words and link density of the block, the one before and the one after."""
    own = np.array([(words, linked / words) for _, words, linked, *_ in blocks])
    around = np.concatenate([np.zeros((1, 2)), own, np.zeros((1, 2))])
    return np.column_stack([[x[0] for x in blocks], own, around[:-2], around[2:]])


def train_tree(x: np.ndarray, y: np.ndarray, depth: int = 8) -> tuple | bool:
    """A classification tree of ``(feature, limit, low branch, high branch)``, split by Gini impurity."""
    share = y.mean()
    if depth == 0 or share in (0, 1):
        return bool(share > 0.5)
    best = (len(y) * share * (1 - share), 0, 0.0)
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= limit
            best = min(best, (sum(side.sum() * y[side].mean() * (1 - y[side].mean()) for side in (low, ~low)), feature, limit))
    _, feature, limit = best
    low = x[:, feature] <= limit
    if low.all() or not low.any():
        return bool(share > 0.5)
    return feature, limit, train_tree(x[low], y[low], depth - 1), train_tree(x[~low], y[~low], depth - 1)


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the labelled blocks."""
    pages = [[b.split() for b in line.split(";")] for line in LABELLED.strip().splitlines()]
    x = [features([({"m": 1, "a": -1, "-": 0}[hint], int(words), int(linked)) for hint, words, linked, _ in page]) for page in pages]
    return np.concatenate(x), np.array([int(label) for page in pages for *_, label in page])


@cache
def _tree() -> tuple | bool:
    return train_tree(*labelled_blocks())


def is_main(tree: tuple | bool, row: np.ndarray) -> bool:
    """Whether the tree takes a block for main text."""
    while isinstance(tree, tuple):
        feature, limit, low, high = tree
        tree = low if row[feature] <= limit else high
    return tree


def main_text(html: str | None) -> str:
    """The main text of a page: white space within blocks as one space, blocks joined by one space."""
    blocks = page_blocks(html) if html else []
    if not blocks:
        return ""
    return " ".join(block[3] for block, row in zip(blocks, features(blocks)) if is_main(_tree(), row))


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            some = batch.iloc[start:start + 256]
            yield pd.DataFrame({"page_id": some["page_id"], "url": some["url"], "text": [main_text(x) for x in some["html"]]})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page.

    Pages with null or empty html, or without main text, get an empty text.  Null ids and urls
    stay null, and repeated rows give a row each.  Other columns are ignored.
    """
    columns = [F.col("page_id").cast("long").alias("page_id"), *(F.col(x).cast("string").alias(x) for x in ("url", "html"))]
    return pages.select(*columns).mapInPandas(_extract, "page_id long, url string, text string")
