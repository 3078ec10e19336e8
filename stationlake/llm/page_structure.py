"""Parses an HTML page into a tree of text blocks."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple
from zlib import crc32

from stationlake.llm.html_tokens import (
    BLOCK_TAGS,
    CLOSE,
    OPEN,
    TEXT,
    VOID_TAGS,
    parse_attributes,
    block_text,
    tokens,
)
from stationlake.llm.wrappers import TEXT_KEY, Node

# Markup that identifies an element as boilerplate: its tag, its ARIA role, or a word in its class or id.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_BOILERPLATE_MARKER = "!"

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = _HEADING_TAGS | {"p", "blockquote", "pre"}
LAYOUT_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)

# Open elements that each start tag implicitly closes. In addition, any block tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}, "p": _HEADING_TAGS} | dict.fromkeys(
    _HEADING_TAGS, _HEADING_TAGS
)

# More deeply nested text is kept and attached to its ancestor at this depth.
_MAX_DEPTH = 40

_SENTENCE_CHARS = 40
_LINE_BREAK = "\N{LINE SEPARATOR}"
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TOPIC_CLASS_RE = re.compile(r"(?<!\S)(?:category|tag|has|with|no)-\S*")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Page(NamedTuple):
    """A page's text blocks in document order, and the wrapper built from this page alone."""

    blocks: list[str]
    wrapper: Node


@dataclass(slots=True)
class _Element:
    tag: str
    key: str
    is_furniture: bool
    children: list = field(default_factory=list)
    """Child elements and text block indices."""
    chars: int = 0
    has_title: bool = False


class _PageParser:
    """Builds a page's element tree. Inline markup is flattened to text, and missing end tags are inferred."""

    def __init__(self) -> None:
        self.blocks: list[str] = []
        self.link_chars: list[int] = []
        self._open = [_Element("page", "page", False)]
        self._open_tags = dict.fromkeys(BLOCK_TAGS, 0)
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False
        self._skipped_tag = ""
        self._skipped_depth = 0
        self._nesting = 0

    def read(self, html: str) -> _Element:
        for kind, tag, data in tokens(html):
            if kind == TEXT and not self._skipped_tag:
                self._pieces.append(data)
                self._linked += len(data.strip()) * self._in_link
            elif kind == OPEN:
                (self._open_block if tag in BLOCK_TAGS else self._open_inline)(
                    tag, data
                )
            elif kind == CLOSE:
                (self._close_block if tag in BLOCK_TAGS else self._close_inline)(tag)
        self._end_text()
        while len(self._open) > 1:
            self._pop()
        return self._open[0]

    def _open_inline(self, tag: str, attribute_text: str) -> None:
        self._in_link |= tag == "a" and "href" in attribute_text.lower()
        if tag == "br":
            self._break_line()
        elif (
            tag in VOID_TAGS
            or attribute_text.endswith(("'/", '"/', " /"))
            or attribute_text == "/"
        ):
            return
        elif not self._skipped_tag and _classify_element(tag, attribute_text)[1]:
            self._skipped_tag, self._skipped_depth, self._nesting = (
                tag,
                len(self._open),
                1,
            )
        elif tag == self._skipped_tag:
            self._nesting += 1

    def _break_line(self) -> None:
        """Treat a single line break as whitespace, and two consecutive ones as the end of a block."""
        previous_pieces = (
            piece
            for piece in reversed(self._pieces)
            if piece == _LINE_BREAK or piece.strip()
        )
        if next(previous_pieces, "") == _LINE_BREAK:
            self._end_text()
        self._pieces.append(_LINE_BREAK)

    def _close_inline(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag == self._skipped_tag:
            self._nesting -= 1
            self._skipped_tag = tag if self._nesting else ""

    def _open_block(self, tag: str, attribute_text: str) -> None:
        self._end_text()
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        if tag not in ("hr", "html", "body"):
            key, is_boilerplate = _classify_element(
                tag, attribute_text, in_article=self._open_tags["article"] > 0
            )
            too_deep = len(self._open) > _MAX_DEPTH
            element = _Element(
                tag, key, is_boilerplate or too_deep and self._open[-1].is_furniture
            )
            if not too_deep:
                self._open[-1].children.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1

    def _close_block(self, tag: str) -> None:
        self._end_text()
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        self._open[-1].chars += element.chars
        self._open[-1].has_title |= element.has_title or element.tag in ("h1", "main")
        self._in_link = False
        if len(self._open) < self._skipped_depth:
            self._skipped_tag = ""
        return element.tag

    def _end_text(self) -> None:
        if not self._pieces:
            return
        text = block_text(self._pieces)
        link_chars = self._linked
        self._pieces, self._linked = [], 0
        parent = self._open[min(len(self._open) - 1, _MAX_DEPTH)]
        if text and (parent is self._open[-1] or not self._open[-1].is_furniture):
            parent.children.append(len(self.blocks))
            parent.chars += len(text)
            self.blocks.append(text)
            self.link_chars.append(min(link_chars, len(text)))


def read_page(html: str | None) -> Page:
    """Parse any string as HTML and return its page structure. Null is treated as empty."""
    parser = _PageParser()
    root = parser.read(html or "")
    blocks = parser.blocks

    def is_excluded(element: _Element) -> bool:
        """Exclude boilerplate, except a layout container that holds the title and most of the page's text."""
        is_main_container = (
            element.has_title
            and 2 * element.chars > root.chars
            and element.tag in LAYOUT_TAGS
        )
        return element.is_furniture and not is_main_container

    def iter_long_blocks(element: _Element) -> Iterator[str]:
        for child in () if is_excluded(element) else element.children:
            if not isinstance(child, int):
                yield from iter_long_blocks(child)
            elif len(blocks[child]) >= _SENTENCE_CHARS:
                yield blocks[child]

    # Pages that differ only in dates, counters or ads contain the same article, so they share a fingerprint.
    fingerprint = (_hash("".join(iter_long_blocks(root))),)

    def build_node(item: _Element | int) -> Node:
        if isinstance(item, int):
            text = blocks[item]
            return Node(
                TEXT_KEY,
                (),
                False,
                1,
                len(text),
                parser.link_chars[item],
                _hash(text),
                fingerprint,
                (item,),
            )
        if is_excluded(item):
            return Node(_BOILERPLATE_MARKER + item.key, blocks=())
        children = tuple(
            build_node(child)
            for child in item.children
            if isinstance(child, int) or child.chars
        )
        # Key containers with no class or id by their first child, so unrelated ones are not mistaken for repeats.
        if item.key in ("div", "table", "td", "tr") and children:
            return Node(
                f"{item.key}:{children[0].key.partition('.')[0][:40]}",
                children,
                blocks=(),
            )
        return Node(item.key, children, blocks=())

    return Page(blocks, build_node(root))


def tag_from_key(key: str) -> str:
    """Extract the tag name from an element key."""
    return key.partition(".")[0].partition(":")[0]


def _hash(text: str) -> int:
    return crc32(text.encode(errors="replace"))


def _classify_element(
    tag: str, attribute_text: str, in_article: bool = False
) -> tuple[str, bool]:
    """Return an element's key (its tag plus first class or id, without digits) and whether it is boilerplate.

    A header inside an article contains the title, so it is treated as content.
    """
    is_boilerplate = tag in _BOILERPLATE_TAGS and not (tag == "header" and in_article)
    if not attribute_text:
        return tag, is_boilerplate
    attributes = parse_attributes(attribute_text)
    class_and_id = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    # Ignore the id of a heading or paragraph, since it is an anchor derived from the element's text.
    names_to_check = attributes.get("class", "") if tag in PROSE_TAGS else class_and_id
    words = set(
        map(str.lower, _NAME_WORD_RE.findall(_TOPIC_CLASS_RE.sub("", names_to_check)))
    )
    is_boilerplate = (
        is_boilerplate
        or not _BOILERPLATE_WORDS.isdisjoint(words)
        or (
            "header" in words
            and tag in LAYOUT_TAGS
            and not (in_article or words & {"entry", "post", "article"})
        )
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE_RE.search(attributes.get("style", "")))
    )
    name = "-".join(_NAME_WORD_RE.findall((class_and_id.split() or [""])[0]))[:40]
    return f"{tag}.{name}" if name else tag, is_boilerplate
