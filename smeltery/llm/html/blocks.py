"""Parse an HTML page into leaf text blocks, each with its ancestor elements."""

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# HTML tags grouped by how they handle text: void (no content), not rendered, or inline.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre table tbody thead tr ul".split()
)

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
_ATTRIBUTE_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Element(NamedTuple):
    """An HTML element. ``names`` holds the tokens from its class, id, role and itemprop attributes."""

    tag: str
    names: tuple[str, ...]


class Block(NamedTuple):
    """A text block. ``path`` holds its distinct block-level ancestors, and ``leaf`` is the innermost one's tag.

    ``container`` is the ID of the leaf's nearest ancestor that is not a prose element such as a list or quotation.
    """

    text: str
    path: tuple[Element, ...]
    leaf: str
    container: int
    link_share: float


def parse_blocks(html: str) -> list[Block]:
    """Split a page's text at block-level tags, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open: list[Element] = []
        self._containers, self._numbers = [0, 0], count(1)
        self._open_tags, self._path = Counter(), Counter()
        self._hidden_from: int | None = None
        self._texts = []
        self._in_link = False
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE_TAGS:
            self._in_link |= tag == "a"
            if tag == "br":
                self.handle_data(" ")
            return
        if tag not in NON_CONTENT_TAGS:
            self.end_block()
            while self._open and self._open[-1].tag in (
                "p",
                "head",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._leave()
        if tag not in VOID_TAGS:
            self._enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE_TAGS:
            self._in_link &= tag != "a"
            return
        self.end_block()
        if self._open_tags[tag]:
            while self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._hidden_from is None:
            self._texts.append(data)
            self._linked += self._in_link * len(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as HTML does. The base class fails on all but a few keywords."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if self._hidden_from is not None or not self._texts:
            return
        raw_text = "".join(self._texts)
        if text := " ".join(raw_text.split()):
            leaf_tag = self._open[-1].tag if self._open else "body"
            self.blocks.append(
                Block(
                    text,
                    tuple(self._path),
                    leaf_tag,
                    self._containers[-2],
                    self._linked / len(raw_text),
                )
            )
            self._in_link = False
        self._texts, self._linked = [], 0

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        style = attributes.get("style", "").replace(" ", "")
        is_hidden = (
            tag in NON_CONTENT_TAGS or "hidden" in attributes or "display:none" in style
        )
        if is_hidden and self._hidden_from is None:
            self._hidden_from = len(self._open)
        attribute_text = " ".join(
            attributes[name]
            for name in ("class", "id", "role", "itemprop")
            if name in attributes
        )
        element = Element(
            tag, tuple(map(str.lower, _ATTRIBUTE_WORD_PATTERN.findall(attribute_text)))
        )
        self._open.append(element)
        self._containers.append(
            self._containers[-1] if tag in PROSE_TAGS else next(self._numbers)
        )
        self._open_tags[tag] += 1
        self._path[element] += 1

    def _leave(self) -> str:
        element = self._open.pop()
        self._containers.pop()
        self._open_tags[element.tag] -= 1
        self._path[element] -= 1
        if not self._path[element]:
            self._path.pop(element)
        if self._hidden_from == len(self._open):
            self._hidden_from = None
        return element.tag
