"""Locates the article slots in a site's wrapper (its induced page template) and extracts their text from a page."""

from collections.abc import Iterator
from typing import NamedTuple

from stationlake.llm.page_structure import LAYOUT_TAGS, PROSE_TAGS, Page, tag_from_key
from stationlake.llm.wrappers import TEXT_KEY, Node, align

_MENU_LINK_DENSITY = 0.8
_VARIABLE_TEXT_RATIO = 0.6
_LANDMARK_RATIO = 0.1


class _Region(NamedTuple):
    """A wrapper node present on the page, pruned to its content slots. Sizes are site-wide averages."""

    key: str
    chars: float
    parts: tuple["_Region", ...] = ()
    blocks: tuple[int, ...] = ()
    repeats: float = 1.0
    """Average number of consecutive occurrences."""

    @property
    def tag(self) -> str:
        return tag_from_key(self.key)

    @property
    def total(self) -> float:
        return self.chars * self.repeats

    @property
    def is_box(self) -> bool:
        """Whether this is a layout container. A repeated text-only element counts as a paragraph instead."""
        return self.tag in LAYOUT_TAGS and not (
            self.repeats > 1 and all(child.key == TEXT_KEY for child in self.parts)
        )

    @property
    def record(self) -> "_Region | None":
        """The repeated multi-field element that holds most of this region's text, or None."""
        if (
            self.repeats > 1
            and len(self.parts) > 1
            and self.tag in ("article", "div", "li")
        ):
            return self
        return next(
            (child.record for child in self.parts if 2 * child.total > self.chars), None
        )

    @property
    def is_list_of_records(self) -> bool:
        """Whether most of the text is in a repeated multi-field element, such as comments or teasers."""
        return self.record is not None

    @property
    def is_plain_item(self) -> bool:
        """Whether this element has direct text and no CSS class, such as a list item with a second paragraph."""
        return (
            self.tag != "article"
            and "." not in self.key
            and any(child.key == TEXT_KEY for child in self.parts)
        )

    @property
    def running_text(self) -> float:
        """The length of the body text directly in this region, excluding containers and record lists."""
        return sum(
            child.total
            for child in self.parts
            if not (child.is_box or child.is_list_of_records)
        )

    @property
    def longest_running_text(self) -> float:
        return max(
            [
                self.running_text,
                *(child.longest_running_text for child in self.parts if child.is_box),
            ]
        )

    def tagged(self, *tags: str) -> Iterator["_Region"]:
        if self.tag in tags:
            yield self
        for child in self.parts:
            yield from child.tagged(*tags)


def extract_article_blocks(page: Page, wrapper: Node | None) -> list[str]:
    """Return the page's text blocks from the wrapper region that holds the site's variable body text.

    Elements missing from the wrapper are evaluated using this page alone.
    """
    root = _build_slot_region(
        align(wrapper, page.wrapper) if wrapper else page.wrapper, "page"
    )
    block_indexes = (
        index
        for region in _find_article_regions(root)
        for slot in region.tagged(TEXT_KEY)
        for index in slot.blocks
    )
    return [page.blocks[index] for index in sorted(block_indexes)]


def _build_slot_region(
    node: Node, parent_tag: str, with_constants: bool = False
) -> _Region:
    if node.key == TEXT_KEY:
        is_menu = (
            parent_tag not in PROSE_TAGS
            and node.link_chars > _MENU_LINK_DENSITY * node.chars
        )
        is_template = node.is_template_text and not with_constants
        return _Region(
            TEXT_KEY,
            0 if is_menu or is_template else node.chars / node.seen,
            blocks=node.blocks,
        )
    tag = parent_tag if node.is_group else tag_from_key(node.key)
    parts: list[_Region] = []
    for child in node.children:
        is_title = tag == "article" and child.key.startswith("h1")
        if (
            child.blocks is not None
            and (
                part := _build_slot_region(child, tag, with_constants or is_title)
            ).chars
        ):
            repeats = child.seen / node.seen if node.is_group else 1
            parts += (
                item._replace(repeats=item.repeats * repeats)
                for item in (part.parts if child.is_group else [part])
            )
    region = _Region(node.key, sum(part.total for part in parts), tuple(parts))
    if tag != "article" or node.is_group or with_constants:
        return region
    # A mostly constant article was only seen on near-duplicate pages, so its constant text is not boilerplate.
    full_region = _build_slot_region(node, parent_tag, with_constants=True)
    return (
        region
        if region.chars >= _VARIABLE_TEXT_RATIO * full_region.chars
        else full_region
    )


def _find_article_regions(region: _Region) -> list[_Region]:
    """Recurse into the article's container, and include any title and lead paragraphs that precede it."""
    container = _find_article_container(region)
    if container is None:
        return _drop_trailing_records(region)
    is_named = "." in container.key or container.tag == "section"
    matching_parts = [
        part for part in region.parts if is_named and part.key == container.key
    ]
    article_regions = (
        matching_parts if len(matching_parts) > 1 else _find_article_regions(container)
    )
    if any(title for part in article_regions for title in part.tagged("h1")):
        return article_regions
    preceding_parts = region.parts[: region.parts.index(container)]
    for index, part in reversed(list(enumerate(preceding_parts))):
        if titles := list(part.tagged("h1")):
            return [
                titles[-1],
                *(
                    lead
                    for lead in preceding_parts[index + 1 :]
                    if lead.tag in PROSE_TAGS
                ),
                *article_regions,
            ]
    return article_regions


def _find_article_container(region: _Region) -> _Region | None:
    """Return the child that contains the article, or None if the region is the article itself."""
    containers = [part for part in region.parts if part.is_box]
    if region.tag == "article" or not containers:
        return None
    landmarks = [
        box
        for box in containers
        if any(box.tagged("article", "main"))
        and (
            any(box.tagged("h1"))
            or box.total >= _LANDMARK_RATIO * region.chars
            and not box.is_list_of_records
        )
    ]
    best = max(landmarks or containers, key=_content_score)
    return (
        best
        if landmarks or best.longest_running_text > 2 * region.running_text
        else None
    )


def _content_score(box: _Region) -> float:
    """Score a container, weighting contiguous text above fragmented text. A title doubles the score."""
    fragment_score = 0 if box.is_list_of_records else box.total / 4
    return (box.longest_running_text + fragment_score) * (
        2 if any(box.tagged("h1")) else 1
    )


def _drop_trailing_records(region: _Region) -> list[_Region]:
    """Drop record lists (comments or teasers) after the article's paragraphs, except an <article>'s plain items."""
    parts = list(region.parts)
    has_paragraphs = sum(part.repeats for part in parts if part.tag == "p") > 1
    while has_paragraphs and parts[-1].is_list_of_records:
        if region.tag == "article" and parts[-1].record.is_plain_item:
            break
        parts.pop()
    return parts
