"""Wrapper induction with union-free regular expressions over page tokens (Crescenzi, Mecca and Merialdo, 2001).

A single page is a wrapper that matches only itself. Aligning two wrappers produces one that matches the pages of
both. A text mismatch becomes a slot; a tag mismatch becomes a repeated group if repetition explains it, and an
optional group otherwise.
"""

import json
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import groupby, islice, pairwise
from typing import NamedTuple

TEXT_KEY = "#text"

# A text counts as template text once it has appeared unchanged alongside this many distinct articles.
TEMPLATE_MIN_SUPPORT = 3

# Wrappers with more nodes than this are sent once for many pages instead of being copied to every page of the host.
MAX_NODES = 2000

_MAX_GROUP_LENGTH = 4
_GROUPS_PER_MISMATCH = 12


class Node(NamedTuple):
    """A wrapper tree node: an element with its children, a text node, or a repeated group of siblings."""

    key: str
    children: tuple["Node", ...] = ()
    optional: bool = False
    seen: int = 1
    """Occurrence count across the aligned pages. A group counts once per consecutive run of its members."""
    chars: int = 0
    """For text nodes, the total length across all aligned pages."""
    link_chars: int = 0
    constant: int | None = None
    """For text nodes, the text hash if it is identical on all pages. None marks a slot."""
    witnesses: tuple[int, ...] = ()
    """Hashes of a few distinct articles that the constant text appeared with."""
    blocks: tuple[int, ...] | None = None
    """Set only on nodes present in the current page. For text nodes, the indices of the matched page blocks."""

    @property
    def is_group(self) -> bool:
        return self.key.startswith("(")

    @property
    def is_template_text(self) -> bool:
        return len(self.witnesses) >= TEMPLATE_MIN_SUPPORT


def align(one: Node, other: Node) -> Node:
    """Merge two nodes with the same key into a node that matches everything either one matches."""
    optional = one.optional or other.optional
    blocks = other.blocks if one.blocks is None else one.blocks + (other.blocks or ())
    occurrences = one.seen + other.seen
    if one.key != TEXT_KEY:
        return Node(
            one.key,
            _align_siblings(one.children, other.children),
            optional,
            occurrences,
            blocks=blocks,
        )
    constant = one.constant if one.constant == other.constant else None
    article_hashes = (
        ()
        if constant is None
        else tuple(sorted({*one.witnesses, *other.witnesses})[:TEMPLATE_MIN_SUPPORT])
    )
    chars = one.chars + other.chars
    link_chars = one.link_chars + other.link_chars
    return Node(
        TEXT_KEY,
        (),
        optional,
        occurrences,
        chars,
        link_chars,
        constant,
        article_hashes,
        blocks,
    )


def align_nodes(nodes: Sequence[Node]) -> Node:
    """Align one or more nodes with the same key, using divide and conquer."""
    mid = len(nodes) // 2
    return (
        align(align_nodes(nodes[:mid]), align_nodes(nodes[mid:])) if mid else nodes[0]
    )


def expression(node: Node) -> str:
    """Render the wrapper as a readable expression, such as ``<ul>(<li>#slot</li>)+</ul>(<p>#constant</p>)?``."""
    inner = "".join(map(expression, node.children))
    if node.is_group:
        return f"({inner}){'*' if node.optional else '+'}"
    if node.key == TEXT_KEY:
        rendered = "#slot" if node.constant is None else "#constant"
    else:
        rendered = f"<{node.key}>{inner}</{node.key}>"
    return f"({rendered})?" if node.optional else rendered


def to_json(wrapper: Node) -> str:
    """Serialise a wrapper as its node count, tree structure and node values, omitting page-specific blocks.

    Consecutive siblings with the same structure are run-length encoded. Each still keeps its own values.
    """
    values: list[int | None] = []
    node_count = 0

    def encode_node(node: Node) -> list:
        nonlocal node_count
        node_count += 1
        values.extend((int(node.optional), node.seen))
        if node.key == TEXT_KEY:
            values.extend(
                (
                    node.chars,
                    node.link_chars,
                    node.constant,
                    len(node.witnesses),
                    *node.witnesses,
                )
            )
        return [
            node.key,
            *(
                [len(list(run)), *child]
                for child, run in groupby(map(encode_node, node.children))
            ),
        ]

    root = encode_node(wrapper)
    return json.dumps([node_count, root, values], separators=(",", ":"))


def from_json(stored: str) -> Node:
    """Deserialise a wrapper written by ``to_json``."""
    _, root, flat_values = json.loads(stored)
    values = iter(flat_values)

    def decode_node(key: str, *runs: list) -> Node:
        optional = bool(next(values))
        occurrences = next(values)
        if key != TEXT_KEY:
            return Node(
                key,
                tuple(
                    [
                        decode_node(*child)
                        for run_length, *child in runs
                        for _ in range(run_length)
                    ]
                ),
                optional,
                occurrences,
            )
        chars, link_chars, constant, num_articles = islice(values, 4)
        return Node(
            key,
            (),
            optional,
            occurrences,
            chars,
            link_chars,
            constant,
            tuple(islice(values, num_articles)),
        )

    return decode_node(*root)


class IndexedWrapper:
    """A wrapper indexed by node key, to avoid comparing a page against all of its site's other markup."""

    def __init__(self, node: Node):
        self._node = node
        self._children = list(map(IndexedWrapper, node.children))
        self._places: dict[str, list[int]] = {}
        for index, child in enumerate(self._children):
            for key in child._places if child._node.is_group else [child._node.key]:
                self._places.setdefault(key, []).append(index)

    def as_met_by(self, *elements: Node) -> Node:
        """Prune the wrapper to nodes that ``elements`` could match, with a gap node for each skipped sibling run."""
        if not self._children:
            return self._node
        page_nodes_by_key: dict[str, list[Node]] = {}
        for element in elements:
            for page_node in element.children:
                page_nodes_by_key.setdefault(page_node.key, []).append(page_node)
        keys = self._places if self._node.is_group else page_nodes_by_key
        children = []
        for prev_index, index in pairwise(
            [
                -1,
                *sorted({index for key in keys for index in self._places.get(key, ())}),
            ]
        ):
            if index > prev_index + 1:
                children.append(Node(f"#gap{index}", optional=True))
            child = self._children[index]
            children.append(
                child.as_met_by(
                    *(
                        elements
                        if child._node.is_group
                        else page_nodes_by_key.get(child._node.key, ())
                    )
                )
            )
        return self._node._replace(children=tuple(children))


def _get_keys(nodes: Sequence[Node]) -> tuple[str, ...]:
    return tuple([node.key for node in nodes])


def _align_siblings(left: Sequence[Node], right: Sequence[Node]) -> tuple[Node, ...]:
    if _get_keys(left) != _get_keys(right):
        left, right = _group_repeated_siblings(left, right)
    if _get_keys(left) == _get_keys(right):
        return tuple(map(align, left, right))
    merged: list[Node] = []
    for opcode, left_start, left_end, right_start, right_end in SequenceMatcher(
        None, _get_keys(left), _get_keys(right)
    ).get_opcodes():
        if opcode == "equal":
            merged += map(
                align, left[left_start:left_end], right[right_start:right_end]
            )
        else:
            merged += (
                node._replace(optional=True)
                for node in (*left[left_start:left_end], *right[right_start:right_end])
            )
    return tuple(merged)


def _group_repeated_siblings(
    left: Sequence[Node], right: Sequence[Node]
) -> tuple[Sequence[Node], Sequence[Node]]:
    """Apply the existing groups of either side to both, then add groups where their repeat counts differ."""
    for body in dict.fromkeys(_iter_group_bodies([*left, *right])):
        left = _collapse_repeats(left, body)
        right = _collapse_repeats(right, body)
    for _ in range(_GROUPS_PER_MISMATCH):
        body = next(_find_mismatched_repeats(_get_keys(left), _get_keys(right)), None)
        if body is None:
            break
        left = _collapse_repeats(left, body)
        right = _collapse_repeats(right, body)
    return left, right


def _iter_group_bodies(nodes: Sequence[Node]) -> Iterator[tuple[str, ...]]:
    for node in nodes:
        if node.is_group and node.children:
            yield from _iter_group_bodies(node.children)
            yield _get_keys(node.children)


def _find_mismatched_repeats(
    left: tuple[str, ...], right: tuple[str, ...]
) -> Iterator[tuple[str, ...]]:
    """Yield key n-grams that repeat consecutively on one side and differ in count between sides, shortest first."""
    for size in range(1, _MAX_GROUP_LENGTH + 1 if left != right else 0):
        count_diffs: dict[tuple[str, ...], int] = {}
        tandem_repeats = {}
        for keys, sign in ((left, 1), (right, -1)):
            for start in range(len(keys) - size + 1):
                ngram = keys[start : start + size]
                count_diffs[ngram] = count_diffs.get(ngram, 0) + sign
                if ngram == keys[start + size : start + 2 * size]:
                    tandem_repeats[ngram] = True
        yield from filter(count_diffs.get, tandem_repeats)


def _collapse_repeats(nodes: Sequence[Node], body: tuple[str, ...]) -> list[Node]:
    """Replace each run of one or more occurrences of ``body`` with a single group node."""
    keys = _get_keys(nodes)
    size = len(body)
    group_key = f"({' '.join(body)})"
    result: list[Node] = []
    start = 0
    while start < len(nodes):
        end = start
        while keys[end : end + size] == body:
            end += size
        node = nodes[start]
        if end > start:
            members = tuple(
                align_nodes(nodes[start + offset : end : size])
                for offset in range(size)
            )
            blocks = (
                () if any(member.blocks is not None for member in members) else None
            )
            run_count = max(member.seen for member in nodes[start:end])
            node = Node(
                group_key,
                members,
                all(member.optional for member in members),
                run_count,
                blocks=blocks,
            )
        result.append(
            align(result.pop(), node)
            if result and result[-1].key == node.key == group_key
            else node
        )
        start = max(end, start + 1)
    return result
