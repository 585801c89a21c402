"""Parse an HTML page into text lines, each annotated with its page zone and block style."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple
from zlib import crc32

# Page zones, from least to most likely to contain the main content. FURNITURE is boilerplate.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)
# Style id for paragraphs, headings and similar tags. Other blocks use a hash of their start tag.
PROSE = 0

# HTML elements, grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form header "
    "hgroup html main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
# Keywords in classes, ids and roles that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)
# Classes with these prefixes describe the element's context or topic rather than its role.
_QUALIFIER_WORDS = frozenset("category has layout no tag with".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | [!?][^>]*>?
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Eight digits already exceed the Unicode range; thousands exceed Python's int conversion limit.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Line(NamedTuple):
    """The text of a block element, or of one segment of it between line breaks."""

    text: str
    zone: int
    style: int


def page_lines(html: str | None) -> list[Line]:
    """Return the visible lines in order, with character references decoded and whitespace collapsed.

    Malformed markup is tolerated: unmatched end tags are ignored and unclosed elements are closed
    at the end of the page. Runs in time linear in the page length.
    """
    parser = _PageParser()
    tokens = _MARKUP_PATTERN.split(html or "")
    parser.add_text(tokens[0])
    for closing, tag, attributes, text in zip(
        *(tokens[n::5] for n in range(2, 6)), strict=True
    ):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_line()
    return parser.lines


def _extract_attribute_words(attributes: str) -> set[str] | None:
    """Return the words in an element's class, id, role and itemprop, or None if it is hidden."""
    words = set()
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        if name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            return None
        if name in ("class", "id", "role", "itemprop"):
            for label in value.strip("\"'").replace("_", "-").split():
                parts = label.split("-")
                words.update(
                    [] if parts[0] in _QUALIFIER_WORDS else parts, [f"{name}={label}"]
                )
    return words


def _classify_zone(tag: str, attributes: str, parent_zone: int) -> int:
    words = (
        _extract_attribute_words(attributes)
        if attributes and tag not in ("html", "body")
        else set()
    )
    if words is None or tag in _BOILERPLATE_TAGS:
        return FURNITURE
    if tag == "main" or "role=main" in words:
        return max(parent_zone, MAIN)
    is_heading = len(tag) == 2 and tag[0] == "h"
    is_page_header = parent_zone == UNMARKED and (tag == "header" or "header" in words)
    if parent_zone == FURNITURE or (
        not is_heading and (is_page_header or words & _BOILERPLATE_KEYWORDS)
    ):
        return FURNITURE
    return (
        ARTICLE if tag == "article" or "itemprop=articlebody" in words else parent_zone
    )


class _PageParser:
    """Incremental parser that tracks a page's open elements and completed lines."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._elements = [("", UNMARKED)]
        self._blocks = [("", "", UNMARKED)]
        self._open = Counter({"a": 0})
        self._pieces: list[str] = []
        self._only_links = True

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            if tag in ("br", "hr"):
                self.end_line()
            return
        if tag in _BLOCK_TAGS:
            self.end_line()
            current_block = self._blocks[-1][0]
            if current_block == "p" or (
                current_block in _SIBLING_CLOSED_TAGS and tag in _SIBLING_CLOSED_TAGS
            ):
                self.close(current_block)
        zone = _classify_zone(tag, attributes, self._elements[-1][1])
        self._elements.append((tag, zone))
        self._open[tag] += 1
        if tag in _BLOCK_TAGS:
            self._blocks.append((tag, attributes, zone))

    def close(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag, _ = self._elements.pop()
            self._open[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self.end_line()
                self._blocks.pop()

    def add_text(self, text: str) -> None:
        if self._elements[-1][1] != FURNITURE or self._blocks[-1][2] == FURNITURE:
            text = unescape(
                _LONG_CHAR_REF_PATTERN.sub(r"&#\1", text) if "&#" in text else text
            )
            self._pieces.append(text)
            self._only_links &= self._open["a"] > 0 or not any(map(str.isalnum, text))

    def end_line(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            tag, attributes, zone = self._blocks[-1]
            is_menu = self._only_links and zone == UNMARKED
            style = (
                PROSE
                if tag in _PROSE_TAGS
                else crc32(f"<{tag}{attributes}".encode()) + 1
            )
            self.lines.append(Line(text, FURNITURE if is_menu else zone, style))
        self._pieces, self._only_links = [], True
