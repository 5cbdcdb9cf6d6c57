"""Lenient HTML parser that produces text blocks and their enclosing elements.

Inline markup is flattened, so a block is what a browser would render as a paragraph: one line break
becomes a space, and two end the block. Missing and unmatched end tags are tolerated. Time and
memory are linear in page size, regardless of nesting depth.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from html import unescape
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that begin and end a block.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup legend li main menu nav ol p pre section select"
    " summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose children, including custom elements, are treated as inline text.
_TEXT_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes (those with optional end tags).
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}
# Elements whose content is excluded from the page text.
_NON_TEXT_TAG_PATTERN = (
    "script|style|title|textarea|noscript|template|iframe|svg|object|canvas|video|audio"
)
_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_RE = re.compile(
    r"([^<]++|<(?![a-z/!?]))"
    rf"|<({_NON_TEXT_TAG_PATTERN})(?=[\s/>]){_TAG_BODY_PATTERN}(?:(?<=/)>|>(.*?)(?:</\2(?=[\s/>])[^>]*+>?|\Z))"
    rf"|<(/?)([a-z][^\s/>]*+)({_TAG_BODY_PATTERN})>?"
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_DECIMAL_CHARREF_RE = re.compile(r"&#0*+(\d{1,8})\d*+")


class Element(NamedTuple):
    """A block-level element. ``parent`` is an index into the page's elements; the body is 0."""

    parent: int
    tag: str
    attributes: dict[str, str]


class Block(NamedTuple):
    """Whitespace-normalized text with its element index and the number of characters in links."""

    element: int
    text: str
    link_chars: int


class Page(NamedTuple):
    """A parsed page: elements (parents first), blocks in document order, links and metadata."""

    elements: list[Element]
    blocks: list[Block]
    links: list[str]
    properties: dict[str, str]


def parse_page(
    html: str, should_exclude: Callable[[Element], bool] = lambda element: False
) -> Page:
    """Parse a page. Its ``properties`` may include ``title``, ``language`` and ``base``.

    Between blocks, custom elements are treated as block-level, and inline elements matching
    ``should_exclude`` are skipped. Hidden inline elements are always skipped.
    """
    parser = _PageParser(should_exclude)
    for text, non_text_tag, content, closing, tag, attributes in _TOKEN_RE.findall(
        html.lstrip("\ufeff")
    ):
        if text:
            parser.text(text)
        elif closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(
                tag.lower(), _parse_attributes(attributes) if attributes else {}
            )
        elif non_text_tag.lower() == "title":
            parser.page.properties.setdefault(
                "title", " ".join(_decode_entities(content).split())
            )
    parser.end_block()
    return parser.page


def is_hidden(attributes: dict[str, str]) -> bool:
    """Return whether the ``hidden`` attribute or an inline style hides the element."""
    style = attributes.get("style", "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


class _PageParser:
    def __init__(self, should_exclude: Callable[[Element], bool]) -> None:
        self.page = Page([Element(-1, "body", {})], [], [], {})
        self._is_unwanted = should_exclude
        self._open = [0]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._after_break = False
        self._has_words = False
        self._skipped_tag, self._skipped_depth = "", 0

    def text(self, text: str) -> None:
        if not self._skipped_depth:
            self._texts.append(_decode_entities(text))
            self._has_words = self._has_words or not text.isspace()
            self._after_break = self._after_break and text.isspace()
            if self._in_link:
                self._link_chars += len(self._texts[-1].strip())

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS or ("-" in tag and self._is_between_blocks()):
            self.end_block()
            while (
                last_tag := self._last_tag()
            ) == "p" or last_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self.page.elements.append(Element(self._open[-1], tag, attributes))
            self._open.append(len(self.page.elements) - 1)
            self._open_tags[tag] += 1
            return
        if self._skipped_depth:
            self._skipped_depth += tag == self._skipped_tag
        elif attributes and self._is_left_out(Element(self._open[-1], tag, attributes)):
            self._skipped_tag, self._skipped_depth = tag, 1
        if tag == "a" and "href" in attributes:
            self._in_link = True
            self.page.links.append(attributes["href"].strip())
        elif tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self._texts.append(" ")
            self._after_break = True
        elif tag == "html" and "lang" in attributes:
            self.page.properties.setdefault("language", attributes["lang"])
        elif tag == "base" and "href" in attributes:
            self.page.properties.setdefault("base", attributes["href"])

    def end(self, tag: str) -> None:
        if self._skipped_depth and tag == self._skipped_tag:
            self._skipped_depth -= 1
        if tag == "a":
            self._in_link = False
        elif self._open_tags.get(tag):
            self.end_block()
            self._in_link = False
            while self._close() != tag:
                pass
        elif tag == "p":
            self.end_block()

    def end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            self.page.blocks.append(
                Block(self._open[-1], text, min(self._link_chars, len(text)))
            )
        self._texts, self._link_chars, self._skipped_depth, self._has_words = (
            [],
            0,
            0,
            False,
        )

    def _is_between_blocks(self) -> bool:
        return not self._has_words and self._last_tag() not in _TEXT_TAGS

    def _is_left_out(self, element: Element) -> bool:
        if element.tag in _VOID_TAGS or element.tag in ("html", "body"):
            return False
        between_blocks = self._is_between_blocks()
        return is_hidden(element.attributes) or (
            between_blocks and self._is_unwanted(element)
        )

    def _last_tag(self) -> str:
        return self.page.elements[self._open[-1]].tag

    def _close(self) -> str:
        tag = self.page.elements[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag


def _parse_attributes(text: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE_RE.findall(text))
    return {
        name.lower(): _decode_entities(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in matches
    }


def _decode_entities(text: str) -> str:
    """Decode character references.

    Decimal references are truncated to eight significant digits, which is already out of range.
    """
    return unescape(_DECIMAL_CHARREF_RE.sub(r"&#\1", text)) if "&" in text else text
