"""Lenient parsing of HTML into text blocks and their enclosing elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_LEVEL_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
# Maps a start tag to the open tags it implicitly closes and the container tags that stop the search for them.
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, {"td", "th"}),
}
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict[str, str | None]
    parent: Element | None


@dataclass(eq=False)
class Block:
    """The text between two block-level tags: its enclosing element and its ``(element, text)`` fragments."""

    holder: Element
    pieces: list[tuple[Element, str]] = field(default_factory=list)


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return all elements and blocks in document order. The root comes first, and parents precede children."""
    builder = _TreeBuilder()
    # HTMLParser may reject marked sections, which browsers treat as comments, and very long numeric references.
    builder.feed(_LONG_CHARREF_PATTERN.sub(r"&#\1", html.replace("<![", "<! [")))
    builder.close()
    return builder.elements, builder.blocks


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("body", {}, None)
        self.elements = [root]
        self.blocks: list[Block] = []
        self._open = [root]
        self._holders = [root]
        self._open_tags: Counter[str] = Counter()
        self._in_block = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self.handle_endtag("p")
        if tag in _IMPLICIT_CLOSE_RULES:
            self._end_sibling(*_IMPLICIT_CLOSE_RULES[tag])
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS and tag not in _IMPLIED_TAGS:
            element = Element(tag, dict(attrs), self._open[-1])
            self.elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1
            if tag in _BLOCK_LEVEL_TAGS:
                self._holders.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self._in_block = False
        while self._open_tags[tag]:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._holders[-1]:
                self._holders.pop()
                self._in_block = False
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._in_block:
            self.blocks.append(Block(self._holders[-1]))
            self._in_block = True
        self.blocks[-1].pieces.append((self._open[-1], data))

    def _end_sibling(self, sibling_tags: set[str], scope_tags: set[str]) -> None:
        if any(self._open_tags[tag] for tag in sibling_tags):
            nearest_tag = next(
                element.tag
                for element in reversed(self._open)
                if element.tag in sibling_tags or element.tag in scope_tags
            )
            if nearest_tag in sibling_tags:
                self.handle_endtag(nearest_tag)
