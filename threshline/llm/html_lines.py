"""Parse HTML into lines of text with tag counts, using the standard library parser.

Lines break where a browser would break them, regardless of how the source is wrapped.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Groups of HTML elements.
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
PROSE_TAGS = HEADING_TAGS | _name_set(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary tbody tfoot th thead "
    "tr ul"
)
_BOILERPLATE_TAGS = _name_set("address aside dialog footer form header menu nav search")
_LAYOUT_TAGS = _name_set(
    "article body center details div fieldset hr html main section table td"
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _LAYOUT_TAGS
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_FORMATTING_TAGS = _name_set("b big em font i mark s small strike strong sub sup tt u")
_SKIPPED_TAGS = _name_set(
    "audio button canvas datalist iframe label noembed noframes noscript object script select "
    "style svg template textarea title video"
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in class, id and role attributes that indicate boilerplate.
_AD_KEYWORDS = _name_set(
    "ad ads adsbygoogle advert adverts advertisement promo sponsor sponsored"
)
_COMMENT_KEYWORDS = _name_set(
    "comment commentlist comments discussion replies reply respond"
)
_BOILERPLATE_KEYWORDS = (
    (_BOILERPLATE_TAGS - {"address"})
    | _AD_KEYWORDS
    | _COMMENT_KEYWORDS
    | _name_set(
        "alert alertdialog banner breadcrumb breadcrumbs byline complementary consent contentinfo "
        "cookie cookies copyright disclaimer foot gdpr login masthead menubar modal navbar navigation "
        "newsletter notice pager pagination popup recommended related share sharing sidebar signup "
        "social subscribe toolbar topbar trending widget"
    )
)
_STATE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|is|no|tag|with|without)[-_]\S*"
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# The parser raises on a decimal character reference with thousands of digits.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element with its line range and the hints and flags derived from its markup."""

    tag: str
    parent: Element | None
    first_line: int
    end_line: int = 0
    classes: str = ""
    hints: frozenset[str] = frozenset()
    block: Element | None = None
    unread: bool = False
    linked: bool = False


class Line(NamedTuple):
    """Whitespace-normalized text, the tag count since the previous line, and its parent block."""

    text: str
    n_tags: int
    link_share: float
    block: Element


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._top = Element("html", None, 0)
        self._top.block = self._top
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._n_tags = self._n_linked = 0
        self.blocks = [self._top]
        self.lines: list[Line] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (tag in _BLOCK_TAGS or tag == "br") and not self._top.unread:
            self._end_line()
        if tag in _BLOCK_TAGS and self._top.unread == self._top.block.unread:
            while (
                block := self._top.block.tag
            ) == "p" or block in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(block)
        elif tag == "a" and self._top.tag == "a":
            self._close("a")
        self._n_tags += 1
        if tag not in _VOID_TAGS and tag not in _FORMATTING_TAGS:
            self._open(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._top.block.tag in HEADING_TAGS:
            tag = self._top.block.tag
        if self._n_open[tag]:
            self._close(tag)
        elif tag in ("p", "br") and not self._top.unread:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._top.unread:
            self._parts.append(data)
            if self._top.linked:
                self._n_linked += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![...]>`` as a comment, as browsers do. The base class can raise on it."""
        return self.parse_bogus_comment(start, report)

    def finish(self) -> None:
        """Finish parsing, discarding any truncated tag or comment at the end of the input."""
        if not re.match(r"<[!/?a-zA-Z]", self.rawdata):
            self.close()
        self._end_line()
        while self._top:
            self._top.end_line, self._top = len(self.lines), self._top.parent

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._top
        element = Element(
            tag, parent, len(self.lines), classes=attributes.get("class") or ""
        )
        element.linked = parent.linked or (tag == "a" and "href" in attributes)
        element.unread = parent.unread or tag in _SKIPPED_TAGS
        element.hints = _BOILERPLATE_TAGS & {tag}
        if attributes and not (self._n_open["pre"] or self._n_open["code"]):
            self._read_attributes(element, attributes)
        element.block = element if tag in _BLOCK_TAGS else parent.block
        if tag in _BLOCK_TAGS:
            self.blocks.append(element)
        self._top = element
        self._n_open[tag] += 1

    @staticmethod
    def _read_attributes(element: Element, attributes: dict[str, str | None]) -> None:
        if element.tag in ("html", "body", "main"):
            return
        # Ignore heading ids, which are usually slugs of the heading text.
        element_id = None if element.tag in HEADING_TAGS else attributes.get("id")
        names = " ".join(
            filter(None, [element.classes, element_id, attributes.get("role")])
        )
        words = map(
            str.lower, _WORD_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", names))
        )
        element.hints |= _BOILERPLATE_KEYWORDS.intersection(words)
        element.unread |= bool(
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            or (element.tag not in _BLOCK_TAGS and element.hints & _AD_KEYWORDS)
        )

    def _close(self, tag: str) -> None:
        while True:
            element = self._top
            if element.block is element and not element.parent.unread:
                self._end_line()
            element.end_line, self._top = len(self.lines), element.parent
            self._n_open[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_density = min(self._n_linked / len(text), 1)
            self.lines.append(Line(text, self._n_tags, link_density, self._top.block))
            self._n_tags = 0
        self._parts, self._n_linked = [], 0


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and its block elements in document order."""
    parser = _LineParser()
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
    parser.finish()
    return parser.lines, parser.blocks
