"""Main text of web pages by minimum-cut labelling of their text blocks.

A page is a row of text blocks.  A linear classifier weighs each block's signs
of being content or boilerplate; its score is the capacity of the block's edge
to one of two terminals.  Blocks that follow each other or share a parent are
tied by edges that are the stronger the nearer the blocks are in the document
tree.  The minimum cut between the terminals is the cheapest labelling: it
follows the classifier unless a block's neighbours outweigh it.

What an element's name says is checked against the page: a wrapper that holds the
article, or a form around most of the text, is no boilerplate whatever its name.

A null or empty page, or one without content, has an empty text.  Equal pages
have equal texts, and a page of any length is read whole.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Elements whose text is never shown as part of a page's text.
HIDDEN = frozenset("head script style noscript template iframe object svg textarea select button".split())

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that stay within a block of text.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)

#: An element of the first kind ends an open one of the second.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}

#: Elements and words in class, id or role that speak for content ...
CONTENT = frozenset("article main content post entry story articlebody".split())

#: ... and for boilerplate.
BOILERPLATE = frozenset(
    "nav navigation navbar menu footer aside sidebar form ad ads advert advertisement advertising sponsor sponsored promo banner "
    "notice cookie cookies consent alert popup modal overlay comment comments disqus reply replies respond related recommended "
    "share sharing social subscribe newsletter signup login search breadcrumb breadcrumbs pagination pager copyright legal "
    "masthead toolbar widget dialog complementary contentinfo".split()
)

#: Words beside one of those in a name, as in has-sidebar, that make it describe the layout.
MODIFIERS = frozenset("has no with without open closed enabled disabled layout".split())

#: Names of what readers wrote, which may well be longer than the article.
READERS = frozenset("comment comments disqus reply replies respond".split())

#: Elements that hold the main part of a page.
MAIN = frozenset("article main h1".split())

#: Weights of the classifier, in hundredths of a log-odds unit.
IN_CONTENT, IN_BOILERPLATE, ALL_LINKS, LONG_TEXT, SHORT_TEXT, SENTENCE = 500, -1500, -300, 200, -100, 100

#: Capacity between adjacent parts of one block element; paragraphs side by side have a third of it.
TIE = 450

_WORDS = re.compile(r"[a-z]+")
_SENTENCE = re.compile(r"\S+ \S+ \S+[.!?…。！？][\"'”’»)]*(?:\s|$)")


@dataclass
class Element:
    tag: str
    parent: Element | None
    depth: int
    #: Its tag and the words of its class, id and role.
    signs: set[str]
    hidden: bool
    #: What it adds to the score of the blocks inside, together with the elements around it.
    evidence: int = 0
    #: Characters of text inside, and whether one of ``MAIN`` is.
    size: int = 0
    holds_main: bool = False


@dataclass
class Block:
    parent: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def _signs(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """The tag and all words in an element's names, without those that only modify."""
    signs = {tag}
    for name in " ".join(attributes.get(a) or "" for a in ("class", "id", "role")).split():
        words = set(_WORDS.findall(re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower()))
        signs |= words if not words & MODIFIERS else set()
    return signs


def _is_wrapper(element: Element, page_size: int) -> bool:
    """Whether an element with a name of boilerplate is just what the page is wrapped in."""
    named = element.tag not in BOILERPLATE and element.holds_main and not element.signs & READERS
    return 2 * element.size >= page_size and (named or element.tag == "form")


def weigh(elements: list[Element]) -> None:
    """Set the evidence of all elements, of which parents come before their children."""
    for element in reversed(elements[1:]):
        element.parent.size += element.size
        main = element.tag in MAIN and not element.signs & BOILERPLATE
        element.parent.holds_main |= element.holds_main or main
    for element in elements[1:]:
        in_content = element.parent.evidence > 0
        own = IN_CONTENT if element.signs & CONTENT and not in_content else 0
        # An article's own header holds its headline; a page's is boilerplate.
        if element.signs & BOILERPLATE and element.tag not in ("body", "html") or "header" in element.signs and not in_content:
            own = 0 if _is_wrapper(element, elements[0].size) else IN_BOILERPLATE
        element.evidence = element.parent.evidence + own


class PageBlocks(HTMLParser):
    """Text blocks of a page, with the elements that hold them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", None, 0, set(), False)]
        self.elements = list(self.open)
        self.blocks: list[Block] = []
        self.block: Block | None = None
        self.links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag not in INLINE:
            self.block = None
            # A paragraph ends at the next element that isn't inline.
            self._close({"p"} | ENDS.get(tag, set()))
        if tag in VOID:
            return
        top = self.open[-1]
        self.open.append(Element(tag, top, top.depth + 1, _signs(tag, dict(attrs)), top.hidden or tag in HIDDEN))
        self.elements.append(self.open[-1])
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block = None
        if any(e.tag == tag for e in self.open[1:]):
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        top = self.open[-1]
        if top.hidden:
            return
        if self.block is None:
            if data.isspace():
                return
            while top.tag in INLINE:
                top = top.parent
            self.block = Block(top)
            self.blocks.append(self.block)
        self.block.parts.append(data)
        top.size += len(data)
        self.block.linked += len(data) if self.links else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>``, which browsers take for a comment."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def _pop(self) -> str:
        tag = self.open.pop().tag
        self.links -= tag == "a"
        return tag

    def _close(self, tags: set[str]) -> None:
        """End the innermost of ``tags`` that is open since the last other block element."""
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag in tags:
                while len(self.open) > place:
                    self._pop()
                return
            if self.open[place].tag not in INLINE:
                return


def score(block: Block, text: str) -> int:
    """Log-odds in hundredths that the block is content."""
    length = LONG_TEXT if len(text) >= 80 else SHORT_TEXT if len(text) < 25 else 0
    sentence = SENTENCE if _SENTENCE.search(text) else 0
    return block.parent.evidence + length + sentence + ALL_LINKS * min(block.linked, len(text)) // len(text)


def tie(a: Element, b: Element) -> int:
    """Capacity between blocks in ``a`` and ``b``, less for each step between them."""
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return TIE // (1 + steps)


def source_side(scores: list[int], ties: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay with the source in the minimum cut.

    A positive score is the capacity from the source, a negative one that to
    the sink, and ``ties`` (a, b, capacity) go both ways.  Flow is pushed along
    shortest paths.  Where a search ends without a path to the sink, all that
    it reached is cut off for good and never searched again."""
    left, kept = list(scores), [False] * len(scores)
    room: list[dict[int, int]] = [{} for _ in scores]
    for a, b, capacity in ties:
        room[a][b] = room[a].get(b, 0) + capacity
        room[b][a] = room[b].get(a, 0) + capacity
    for source in range(len(scores)):
        while left[source] > 0 and not kept[source]:
            came, queue, end = {source: source}, deque([source]), None
            while queue and end is None:
                node = queue.popleft()
                for onward, capacity in room[node].items():
                    if capacity > 0 and onward not in came and not kept[onward]:
                        came[onward] = node
                        if left[onward] < 0:
                            end = onward
                            break
                        queue.append(onward)
            if end is None:
                for node in came:
                    kept[node] = True
                break
            path = [end]
            while path[-1] != source:
                path.append(came[path[-1]])
            flow = min(left[source], -left[end], *(room[a][b] for b, a in zip(path, path[1:])))
            left[source] -= flow
            left[end] += flow
            for b, a in zip(path, path[1:]):
                room[a][b] -= flow
                room[b][a] += flow
    return kept


def main_text(html: str | None) -> str:
    """The content blocks of a page, parted by a blank line."""
    page = PageBlocks()
    page.feed(html or "")
    page.close()
    weigh(page.elements)
    blocks = [(block, text) for block in page.blocks if (text := block.text)]
    ties, last_in = [], {}
    for i, (block, _) in enumerate(blocks):
        if i:
            ties.append((i - 1, i, tie(blocks[i - 1][0].parent, block.parent)))
        sibling = last_in.get(id(block.parent.parent))
        if sibling is not None and sibling != i - 1:
            ties.append((sibling, i, tie(blocks[sibling][0].parent, block.parent)))
        last_in[id(block.parent.parent)] = i
    kept = source_side([score(block, text) for block, text in blocks], ties)
    return "\n\n".join(text for (_, text), keep in zip(blocks, kept) if keep)


@F.pandas_udf(T.StringType())
def extract_text(pages: pd.Series) -> pd.Series:
    """The main text of each page."""
    return pages.map(main_text, na_action=None)
