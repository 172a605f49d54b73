"""Event-driven HTML parser that splits a page into text lines with their enclosing markup."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

# HTML tags grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption".split()
)
_BOILERPLATE_TAGS = frozenset("nav header footer aside menu dialog".split())
_BLOCK_TAGS = (PROSE_TAGS | _BOILERPLATE_TAGS).union(
    "html body main article section div center form fieldset address details summary hgroup "
    "table thead tbody tfoot tr td th br hr".split()
)
_IGNORED_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object video audio "
    "select textarea button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "a": {"a"},
}

# Keywords in a class, id or role attribute that indicate ads and other boilerplate.
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising promo".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS.union(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar
    header masthead banner footer contentinfo copyright sidebar aside complementary widget related
    recommended share sharing social notice alert cookie cookies consent gdpr popup modal dialog
    newsletter subscribe signup login search sponsor sponsored comment comments reply
    replies""".split()
)
# Classes such as "has-sidebar" or "tag-social" describe an element's state or topic, not its role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_FEED_CHARS = 65_536


class Element:
    """An HTML element and the range of lines it spans, ``first:end``."""

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: Element | None
    ):
        self.tag, self.parent = tag, parent
        self.first = self.end = 0
        keywords = (
            _find_boilerplate_words(tag, attributes) if attributes else frozenset()
        )
        self.is_block = tag in _BLOCK_TAGS or ("-" in tag and bool(keywords))
        self.is_furniture = tag in _BOILERPLATE_TAGS
        self.seems_furniture = tag == "form" or (
            bool(keywords) and tag not in ("html", "body")
        )
        self.is_header = tag == "header" or keywords == {"header"}
        self.unseen = bool(
            (parent and parent.unseen)
            or tag in _IGNORED_TAGS
            or "hidden" in attributes
            or (not self.is_block and keywords & _ADVERT_WORDS)
            or _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        self.in_link = (tag == "a" and "href" in attributes) or bool(
            parent and parent.in_link
        )
        self.article = self if tag in ("article", "main") else parent and parent.article
        self.block = self if self.is_block else parent.block
        self.container = (
            self if self.is_block and tag not in PROSE_TAGS else parent.container
        )


def _find_boilerplate_words(
    tag: str, attributes: dict[str, str | None]
) -> frozenset[str]:
    """Return the boilerplate keywords in an element's class, id and role attributes.

    Heading ids are ignored because they only repeat the heading text.
    """
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    attribute_text = _MODIFIER_CLASS.sub(
        "", " ".join(attributes.get(key) or "" for key in keys)
    )
    return _BOILERPLATE_WORDS.intersection(
        map(str.lower, _NAME_WORD.findall(attribute_text))
    )


class Line:
    """The ``text`` of one block.

    ``linked`` counts its characters inside links, and ``tags`` the tags since the previous line.
    """

    def __init__(self, text: str, link_chars: int, tag_count: int, block: Element):
        self.text = text
        self.linked = link_chars
        self.tags = tag_count
        self.block = block


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Element("html", {}, None)]
        self._open = list(self.blocks)
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._end_line()
            if tag != "br":
                self._close("p")
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop()
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        element = Element(tag, dict(attrs), self._open[-1])
        if element.is_block and not element.unseen:
            self._end_line()
        element.first = len(self.lines)
        self._open.append(element)
        self._open_tags[tag] += 1
        if element.is_block:
            self.blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._open[-1].in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The base class raises on unknown marked sections."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        if not re.match(r"<[a-zA-Z/!?]", self.rawdata):
            super().close()
        while self._open:
            self._pop()

    def _close(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop().tag != tag:
                pass

    def _pop(self) -> Element:
        if self._open[-1].is_block and not self._open[-1].unseen:
            self._end_line()
        element = self._open.pop()
        element.end = len(self.lines)
        self._open_tags[element.tag] -= 1
        return element

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._linked, len(text))
            self.lines.append(Line(text, link_chars, self._tags, self._open[-1].block))
            self._tags = 0
        self._pieces, self._linked = [], 0


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Parse a page into its visible lines and block elements, both in document order.

    Unclosed and unmatched tags are tolerated. A truncated tag at the end of the page is discarded.
    """
    parser = _LineParser()
    for start in range(0, len(html), _FEED_CHARS):
        parser.feed(html[start : start + _FEED_CHARS])
    parser.close()
    return parser.lines, parser.blocks
