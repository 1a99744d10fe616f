"""Main text extraction from web pages using two-pass, rule-based block classification (after Pomikálek 2011).

The first pass labels each block independently by length, stop word density and link density. The second resolves blocks
that are too short to classify from their nearest classified neighbours. Comments and teasers look like ordinary prose,
so the markup determines which blocks are considered. Pages are processed independently, so there is no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

import pyarrow as pa
from pyspark.sql import Column

from latewatch.llm.batches import map_texts
from latewatch.llm.html_blocks import Block, Page, Region, Section, parse_page

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his i if in is it its not of on or she
    that the their there they this to was we were which who will with would you
    aber als am auch auf aus bei das dem den der des die ein eine einer er es für hat im ist mit nach nicht sich sie
    sind und von war wie wird zu
    à au avec ce dans de du elle en est et il la le les mais ne ou par pas plus pour que qui se sont sur un une
    al como con del el la las lo los más no o para pero por su sus una y
    """.split())

# Ignore the markup if the ratio of excluded to included prose exceeds this value.
_DISBELIEF = 5


class Label(Enum):
    GOOD = auto()
    NEARLY_GOOD = auto()
    AMBIGUOUS = auto()
    BAD = auto()


@dataclass(frozen=True)
class BlockRules:
    """Block classification rules. Lengths are in characters; densities are fractions of a block's words or characters."""

    short_length: int = 70
    long_length: int = 200
    low_stop_word_density: float = 0.10
    high_stop_word_density: float = 0.20
    max_link_density: float = 0.3
    max_article_link_density: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS

    def main_blocks(self, html: str) -> list[str]:
        """Return the text of each block in the main article."""
        page = parse_page(html)
        self._unmark_wrappers(page)
        region = self._main_region(page)

        # If the markup identifies the article, exclude outside blocks as neighbours and treat its boundaries as good.
        is_marked = region > Region.UNMARKED
        blocks = page.blocks[self._around_headline(page, region)]
        blocks = [
            block
            for block in blocks
            if not is_marked or _belongs_to_region(block, region)
        ]
        labels = _resolve_undecided_labels(
            blocks,
            [self.label(block) for block in blocks],
            Label.GOOD if is_marked else Label.BAD,
        )
        return [
            block.text
            for block, label in zip(blocks, labels, strict=True)
            if label is Label.GOOD
        ]

    def label(self, block: Block) -> Label:
        """Return the first-pass label. In a paragraph or marked article, few stop words may just mean another language."""
        if block.region == Region.FURNITURE or self._is_link(block):
            return Label.BAD
        is_unmarked = block.region == Region.UNMARKED
        if is_unmarked and "©" in block.text:
            return Label.BAD
        if len(block.text) < self.short_length or (
            is_unmarked and block.link_density > self.max_link_density
        ):
            return Label.AMBIGUOUS
        words = block.text.lower().split()
        density = sum(
            [word.strip(string.punctuation) in self.stop_words for word in words]
        ) / len(words)
        if (
            density >= self.high_stop_word_density
            and len(block.text) >= self.long_length
        ):
            return Label.GOOD
        if density >= self.low_stop_word_density:
            return Label.NEARLY_GOOD
        return (
            Label.BAD if is_unmarked and not block.is_running_text else Label.AMBIGUOUS
        )

    def _is_link(self, block: Block) -> bool:
        if block.region > Region.UNMARKED or block.section.tag == "p":
            return block.link_density > self.max_article_link_density
        return block.link_density > self.max_link_density

    def _prose(self, block: Block) -> int:
        return 0 if block.is_heading or self._is_link(block) else len(block.text)

    def _unmark_wrappers(self, page: Page) -> None:
        """Clear boilerplate marks from wrappers that contain a headline and nearly all of the prose.

        Only applies if that prose is long or an article was classified as boilerplate.
        """
        headline_count = page.totals(lambda block: block.is_headline)
        wrappers = [
            section
            for section in page.sections
            if section.may_wrap_the_page and headline_count(section)
        ]
        if not wrappers:
            return
        prose_length = page.totals(self._prose)
        included_length = sum(
            self._prose(block)
            for block in page.blocks
            if block.region != Region.FURNITURE
        )
        articles = (
            section
            for section in page.sections
            if section.role == Region.ARTICLE and headline_count(section)
        )
        has_excluded_article = any(
            section.region == Region.FURNITURE for section in articles
        )
        for section in wrappers:
            if prose_length(section) > max(
                _DISBELIEF * included_length,
                0 if has_excluded_article else self.long_length,
            ):
                section.marks = frozenset()
        page.assign_regions()

    def _main_region(self, page: Page) -> Region:
        """Return the main content region.

        Teasers are also marked up as articles, so content regions are reset if far more prose lies outside them.
        """
        region = max(
            [
                Region.UNMARKED,
                *(block.region for block in page.blocks if not self._is_link(block)),
            ]
        )
        region_length = sum(
            len(block.text) for block in page.blocks if block.region == region
        )
        outside_blocks = (
            block
            for block in page.blocks
            if block.region < region and self.label(block) is Label.GOOD
        )
        if sum(len(block.text) for block in outside_blocks) <= _DISBELIEF * max(
            region_length, self.long_length
        ):
            return region
        for section in page.sections:
            section.region = min(section.region, Region.UNMARKED)
        return Region.UNMARKED

    def _around_headline(self, page: Page, region: Region) -> slice:
        """Return the slice of blocks associated with the headline.

        Uses the only article with a headline, or else the innermost section with a headline and most of the prose.
        Falls back to the whole page if there is no headline.
        """
        headline_count = page.totals(
            lambda block: block.is_headline and block.region == region
        )
        prose_length = page.totals(
            lambda block: self._prose(block) if block.region == region else 0
        )
        headline_sections = [
            section for section in page.sections if headline_count(section)
        ]
        total_length = prose_length(page.sections[0])
        if region == Region.ARTICLE:
            articles = [
                section for section in headline_sections if section.tag == "article"
            ]
            return (
                slice(articles[0].first, articles[0].stop)
                if len(articles) == 1
                else slice(None)
            )
        containers = [
            section
            for section in headline_sections
            if 2 * prose_length(section) > total_length
        ]
        return (
            slice(containers[-1].first, _find_continuation_end(page, containers[-1]))
            if containers
            else slice(None)
        )


def main_text(html: Column | str, rules: BlockRules = BlockRules()) -> Column:
    """Extract each page's article, one block per line in page order, with whitespace collapsed and entities decoded.

    Removes menus, page headers and footers, sidebars, notices, ads, forms, scripts, styles and reader comments. Pages
    are parsed in full, regardless of length or malformed markup. Returns an empty string if the page is null, empty
    or has no article.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            ["\n".join(rules.main_blocks(page)) for page in pages.to_pylist()],
            pa.string(),
        )

    return map_texts(extract, html, "string")


def _belongs_to_region(block: Block, region: Region) -> bool:
    """Return whether the block is in ``region``. A headline in the main region counts even if outside the article."""
    return block.region == region or (block.is_headline and block.region == Region.MAIN)


def _find_continuation_end(page: Page, section: Section) -> int:
    """Return the end index of an article, which may continue in siblings with the same tag and classes."""
    siblings = (other for other in page.sections if other.parent is section.parent)
    return max(
        other.stop
        for other in siblings
        if (other.tag, other.classes) == (section.tag, section.classes)
    )


def _resolve_undecided_labels(
    blocks: Sequence[Block], labels: list[Label], boundary_label: Label
) -> list[Label]:
    """Resolve undecided labels from context (second pass). ``boundary_label`` applies beyond the first and last blocks.

    An undecided block is good if its nearest classified sibling on either side is good. Otherwise it needs good
    neighbours on both sides, or just a following one if it is a heading. If the page has no good blocks, the nearly
    good ones are promoted, falling back to the longest block of running text.
    """
    if Label.GOOD not in labels:
        labels = [
            Label.GOOD if label is Label.NEARLY_GOOD else label for label in labels
        ]
    prose_indices = [
        i
        for i, block in enumerate(blocks)
        if block.is_running_text and labels[i] is not Label.BAD
    ]
    if prose_indices and Label.GOOD not in labels:
        labels[max(prose_indices, key=lambda i: len(blocks[i].text))] = Label.GOOD

    for undecided in (Label.NEARLY_GOOD, Label.AMBIGUOUS):
        sibling_flags = _good_neighbor_flags(
            labels, [block.siblings for block in blocks], boundary_label
        )
        for i, (prev_good, next_good) in enumerate(
            _good_neighbor_flags(labels, [None] * len(blocks), boundary_label)
        ):
            if labels[i] is undecided:
                is_good = any(sibling_flags[i]) or (
                    next_good and (prev_good or blocks[i].is_heading)
                )
                labels[i] = Label.GOOD if is_good else Label.BAD
    return labels


def _good_neighbor_flags(
    labels: Sequence[Label], groups: Sequence[Hashable], boundary_label: Label
) -> list[list[bool]]:
    """Return, for each block, whether the previous and next classified blocks in its group are good."""
    flags = [[] for _ in labels]
    for indices in (range(len(labels)), reversed(range(len(labels)))):
        last_label_by_group = {}
        for i in indices:
            flags[i].append(
                last_label_by_group.get(groups[i], boundary_label) is Label.GOOD
            )
            if labels[i] in (Label.GOOD, Label.BAD):
                last_label_by_group[groups[i]] = labels[i]
    return flags
