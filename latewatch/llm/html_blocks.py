"""Segment HTML pages into text blocks annotated with metadata from the markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from enum import IntEnum
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# HTML tags grouped by their effect on text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th"
    " thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset("blockquote dd dl dt li ol p pre ul".split())
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment"
    " commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr"
    " header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies"
    " reply respond search share sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Prefixed classes such as "has-sidebar" or "tag-cookies" describe an element's layout or topic, not its purpose.
_QUALIFIERS = frozenset("category has no tag with without".split())
# A class such as "entry-header" identifies the article's own header.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*+(?:(?:reader |user )?comments?|replies|leave a (?:comment|reply)|kommentare?|commentaires?|comentarios?)"
    r"[\W\d]*+",
    re.IGNORECASE,
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Region(IntEnum):
    """Page region inferred from markup, ordered from least to most likely to contain the main content."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


@dataclass(slots=True, eq=False)
class Section:
    """A block-level element spanning the text blocks from ``first`` (inclusive) to ``stop`` (exclusive).

    ``role`` is its declared region, ``marks`` are its boilerplate keywords, and ``region`` is the effective region
    derived from both and from its ancestors. ``container`` is the nearest ancestor that is not a prose element.
    """

    tag: str = ""
    classes: str = ""
    role: Region = Region.UNMARKED
    marks: frozenset[str] = frozenset()
    parent: Section | None = field(default=None, repr=False)
    container: Section | None = field(default=None, repr=False)
    first: int = 0
    stop: int = 0
    region: Region = Region.UNMARKED

    @property
    def may_wrap_the_page(self) -> bool:
        """Whether this apparent boilerplate may wrap the whole page, as a form or "sidebar-left" element can."""
        return bool(self.marks) and (
            self.tag == "form" or self.tag not in _BOILERPLATE_TAGS
        )


class Block(NamedTuple):
    text: str
    link_density: float
    section: Section

    @property
    def region(self) -> Region:
        return self.section.region

    @property
    def is_headline(self) -> bool:
        return self.section.tag == "h1"

    @property
    def is_heading(self) -> bool:
        return self.section.tag in _HEADING_TAGS

    @property
    def is_running_text(self) -> bool:
        return self.section.tag in _PROSE_TAGS

    @property
    def siblings(self) -> tuple:
        """Grouping key shared by prose blocks in the same container, or by sibling elements with the same tag."""
        return self.section.container, (
            None if self.is_running_text else self.section.tag
        )


class Page(NamedTuple):
    """A parsed page: visible blocks in document order, and sections in start-tag order with the root first."""

    blocks: list[Block]
    sections: list[Section]

    def totals(self, metric: Callable[[Block], int]) -> Callable[[Section], int]:
        """Return a function that sums ``metric`` over a section's blocks in O(1), regardless of nesting depth."""
        prefix_sums = [0, *accumulate(map(metric, self.blocks))]
        return lambda section: prefix_sums[section.stop] - prefix_sums[section.first]

    def assign_regions(self) -> None:
        """Propagate regions from each section to its descendants. Call again after changing marks or roles."""
        for section in self.sections[1:]:
            parent_region = section.parent.region
            marks = (
                section.marks - {"header"}
                if parent_region > Region.UNMARKED
                else section.marks
            )
            is_boilerplate = section.role != Region.MAIN and (
                marks or parent_region == Region.FURNITURE
            )
            section.region = (
                Region.FURNITURE if is_boilerplate else max(parent_region, section.role)
            )


def parse_page(html: str) -> Page:
    """Parse HTML, decoding character references and collapsing whitespace. Malformed markup is accepted."""
    parser = _PageParser()
    # HTMLParser raises on character references with thousands of digits and on unknown marked sections.
    parser.feed(
        _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html).replace(
            "<![", "<!-["
        )
    )
    parser.close()
    _mark_comments(parser.page)
    parser.page.assign_regions()
    return parser.page


class _Element(NamedTuple):
    """An open element and the state it inherits from its ancestors."""

    tag: str
    section: Section
    is_unseen: bool = False
    is_link: bool = False


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = Page([], [Section()])
        self._open = [_Element("", self.page.sections[0])]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._after_line_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._break_line()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            enclosing_tag = self._open[-1].section.tag
            if enclosing_tag == "p" or tag in _IMPLICITLY_CLOSED_BY.get(
                enclosing_tag, ()
            ):
                self._close(enclosing_tag)
        elif tag == "a" and self._open[-1].tag == "a":
            self._close("a")
        if tag not in _VOID_TAGS:
            self._open.append(
                _create_element(tag, dict(attrs), self._open[-1], len(self.page.blocks))
            )
            self._open_tags[tag] += 1
            if tag in _BLOCK_TAGS:
                self.page.sections.append(self._open[-1].section)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unseen:
            self._parts.append(data)
            self._after_line_break &= data.isspace()
            if element.is_link:
                self._linked += len(" ".join(data.split()))

    def close(self) -> None:
        super().close()
        self._end_block()
        for element in self._open:
            element.section.stop = len(self.page.blocks)

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.page.blocks.append(
                Block(text, self._linked / len(text), self._open[-1].section)
            )
        self._parts, self._linked, self._after_line_break = [], 0, False

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and two consecutive line breaks as a block boundary."""
        if self._after_line_break:
            self._end_block()
        self._parts.append(" ")
        self._after_line_break = True

    def _close(self, tag: str) -> None:
        """Close an element and any unclosed descendants. An unmatched inline end tag never closes a block element."""
        is_inline = tag not in _BLOCK_TAGS and tag not in _HIDDEN_TAGS
        while not (is_inline and self._open[-1].tag in _BLOCK_TAGS):
            closed = self._open.pop()
            closed.section.stop = len(self.page.blocks)
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                return


def _create_element(
    tag: str,
    attributes: dict[str, str | None],
    parent: _Element,
    first_block_index: int,
) -> _Element:
    is_hidden = parent.is_unseen or tag in _HIDDEN_TAGS
    marks = _BOILERPLATE_TAGS & {tag}
    if attributes and tag not in ("html", "body", "main"):
        is_hidden |= "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        marks |= _find_boilerplate_words(tag, attributes)
    if tag not in _BLOCK_TAGS:
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        # Syntax highlighters use the "comment" class for code comments, so it is not boilerplate on inline elements.
        return _Element(
            tag,
            parent.section,
            is_hidden or bool(marks - {"comment", "header"}),
            is_link,
        )

    role = Region.UNMARKED
    parent_section = parent.section
    if tag == "main" or attributes.get("role") == "main":
        role = Region.MAIN
    elif tag == "article" or attributes.get("itemprop") == "articleBody":
        role = Region.ARTICLE
    container = (
        parent_section.container
        if parent_section.tag in _PROSE_TAGS
        else parent_section
    )
    section = Section(
        tag,
        attributes.get("class") or "",
        role,
        marks,
        parent_section,
        container,
        first_block_index,
    )
    return _Element(tag, section, is_hidden, parent.is_link)


def _find_boilerplate_words(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Return the boilerplate keywords in the attributes. Heading ids are ignored, as they derive from heading text."""
    keys = ("class", "role") if tag in _HEADING_TAGS else ("class", "role", "id")
    found = {"hidden"} if attributes.get("aria-hidden") == "true" else set()
    for name in " ".join(attributes.get(key) or "" for key in keys).split():
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        if _QUALIFIERS.isdisjoint(words[:-1]):
            marks = _BOILERPLATE_WORDS.intersection(words)
            found |= marks if _ARTICLE_WORDS.isdisjoint(words) else marks - {"header"}
    return found


def _mark_comments(page: Page) -> None:
    """Mark elements that start with a heading such as "3 comments" as comment sections, regardless of class."""
    for index, block in enumerate(page.blocks):
        is_leading_heading = (
            block.is_heading and 0 < index == block.section.parent.first
        )
        if (
            is_leading_heading
            and not block.is_headline
            and _COMMENTS_HEADING.fullmatch(block.text)
        ):
            block.section.parent.marks |= {"comments"}
