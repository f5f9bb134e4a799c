"""Main text of web pages by minimum-cut labelling.

A page is read into blocks of text.  A classifier leans each block towards
content or boilerplate from the elements around it, their class names, its
length and its links; these costs are the capacities to the two terminals.
Neighbouring blocks and blocks of one parent are linked, so a short line inside
an article goes with the article.  The minimum cut parts content from the rest.

Edge cases: missing or empty html, and pages without content, give an empty
text; unclosed and stray tags are read as browsers do, as far as blocks need.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from accesslens.llm.batches import text_slices
from accesslens.llm.cut import cut_labels

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([A-Za-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([A-Za-z][^\s/>]*+)([^>]*+)>""",
    re.S,
)
#: Elements whose content is no text of the page.
SILENT = frozenset("head script style noscript template textarea select button svg math iframe object canvas video audio title".split())
#: Of these, the ones that reach to the end of a page if they are not closed, and those that ``/>`` closes.
RAW = frozenset("script style noscript template textarea title".split())
DRAWN = frozenset("svg math".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag closes an open element of its own group.
CLOSES = {x: group for group in ({"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"p"}) for x in group}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

BOILERPLATE_TAGS = frozenset("nav footer aside form dialog menu header".split())
CONTENT_TAGS = frozenset("article main".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads adv advert adverts advertisement adsbygoogle sponsor sponsored promo promotion banner cookie cookies consent
    gdpr notice alert popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar header
    masthead footer copyright sidebar aside widget related recommended recommendations share sharing social follow newsletter
    subscribe subscription signup login search form comment comments respond reply replies disqus discussion tags skip
    complementary contentinfo""".split()
)
CONTENT_NAMES = frozenset("article content post entry story main body text prose".split())
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

BOILERPLATE = -9.0
CONTENT = 4.0
NEXT_BLOCK = 0.5
SAME_PARENT = 1.0


@dataclass
class Element:
    tag: str
    own: float
    named: bool = False
    above: Element | None = None
    number: int = 0
    size: int = 0
    cue: float | None = None

    def settle(self, page_size: int) -> float:
        """The cue for the element's text, its own or inherited.

        Names such as ``with-sidebar`` or ``social`` also stand on wrappers of
        the whole page.  A name therefore counts only for an element with less
        than half of the page's text.
        """
        if self.cue is None:
            above = self.above.settle(page_size) if self.above else 0.0
            wraps = self.named and 2 * self.size >= page_size
            own = 0.0 if wraps or (self.tag == "header" and above == CONTENT) else self.own
            self.cue = min(above, own) if min(above, own) < 0 else max(above, own)
        return self.cue


@dataclass
class Block:
    parent: int
    element: Element
    heading: bool
    cue: float = 0.0
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


@lru_cache(maxsize=4096)
def element_cue(tag: str, attributes: str) -> tuple[float, bool]:
    """What an element says about its text (boilerplate, content or nothing),
    and whether it is boilerplate only by a name that wrappers also have."""
    values = " ".join(m[1] or m[2] or m[3] or "" for m in _NAMES.finditer(attributes))
    names = {w.lower() for w in _WORD.findall(values)}
    bad, good = not names.isdisjoint(BOILERPLATE_NAMES), not names.isdisjoint(CONTENT_NAMES)
    if tag in BOILERPLATE_TAGS or (bad and not good) or "comment" in names or "comments" in names:
        comments = any(value.startswith("comment") for value in values.lower().split())
        return BOILERPLATE, tag not in BOILERPLATE_TAGS and not comments
    return (CONTENT if tag in CONTENT_TAGS or (good and not bad) else 0.0), False


class _Reader:
    """Collects the blocks of one page."""

    def __init__(self):
        self.open: list[Element] = [Element("", 0.0)]
        self.blocks: list[Block] = []
        self.block: Block | None = None
        self.links = self.elements = 0

    def text(self, raw: str) -> None:
        if self.block is None:
            if not raw.strip():
                return
            top = self.open[-1]
            parent = self.open[-2] if top.tag in ("p", "li", *HEADINGS) and len(self.open) > 1 else top
            self.block = Block(parent.number, top, top.tag in HEADINGS)
            self.blocks.append(self.block)
        self.block.parts.append(raw)
        if self.links:
            self.block.linked += len(raw)

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.text(" ")
            return
        if tag == "a":
            self.links = 1
        cue, named = element_cue(tag, attributes) if tag not in ("html", "body") else (0.0, False)
        if tag in VOID:
            self.block = self.block if tag in ("img", "wbr", "input") else None
            return
        if tag in INLINE and cue != BOILERPLATE:
            return
        self.block = None
        if group := CLOSES.get(tag):
            self._close(group, {"ul", "ol", "dl", "table"} - group)
        if tag not in INLINE and self.open[-1].tag == "p":
            self.open.pop()
        self.elements += 1
        self.open.append(Element(tag, cue, named, self.open[-1], self.elements))

    def _close(self, tags: set[str], fence: set[str]) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                del self.open[k:]
                return
            if self.open[k].tag in fence:
                return

    def end(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if tag not in INLINE or any(e.tag == tag for e in self.open[-3:]):
            self.block = None
            self._close({tag}, set())


def page_blocks(html: str) -> list[Block]:
    reader, at = _Reader(), 0
    while match := _TOKEN.search(html, at):
        if match.start() > at:
            reader.text(html[at : match.start()])
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        if not tag:
            continue
        if match[1] or match[4]:
            reader.end(tag)
        elif tag in DRAWN and (match[3] or match[6] or "").endswith("/"):
            continue
        elif tag in SILENT:
            close = re.compile(rf"</{re.escape(tag)}\b[^>]*+>", re.I).search(html, at)
            at = close.end() if close else (len(html) if tag in RAW else at)
        else:
            reader.start(tag, match[3] or match[6] or "")
    reader.text(html[at:])
    for block in reader.blocks:
        block.text = " ".join(unescape("".join(block.parts)).split())
        element = block.element
        while element:
            element.size += len(block.text)
            element = element.above
    page_size = reader.open[0].size
    for block in reader.blocks:
        block.cue = block.element.settle(page_size)
    return [b for b in reader.blocks if b.text]


def leaning(block: Block, framed: bool) -> float:
    """Log-odds of content.  ``framed``: the page marks its content, so text
    outside of it is unlikely to belong."""
    if block.cue < 0:
        return block.cue
    score = math.log2(1 + block.text.count(" ") + 1) / 2 - 0.75 + block.heading
    if 2 * block.linked > len(block.text):
        score -= 3
    return score + (block.cue or (-2 * CONTENT if framed else 0))


def main_text(html: str | None) -> str:
    blocks = page_blocks(html or "")
    framed = any(b.cue > 0 for b in blocks)
    links: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for k, block in enumerate(blocks):
        if k:
            links[k - 1, k] = NEXT_BLOCK
        if (before := last.get(block.parent)) is not None:
            links[before, k] = links.get((before, k), 0) + SAME_PARENT
        last[block.parent] = k
    keep = cut_labels([leaning(b, framed) for b in blocks], links)
    return "\n".join(b.text for b, kept in zip(blocks, keep) if kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "html"):
            texts = [main_text(h) for h in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text for every row of ``pages`` (page_id, url, html)."""
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string")
