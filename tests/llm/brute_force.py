"""Slow and plain versions of the operators, to compare results with."""

import re
from collections import Counter
from hashlib import sha256

import xxhash

from tests.llm.corpora import Document


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda letters: letters[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def windows(sequence: list[str], size: int) -> list[tuple[str, ...]]:
    return [tuple(sequence[at : at + size]) for at in range(len(sequence) - size + 1)]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def simhash(text: str | None) -> int:
    own = words(lowercase_ascii(text))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle), 42)
        for shingle in windows(own, min(3, len(own)) or 1)
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def simhash_groups(docs: list[Document]) -> list[tuple[int | None, int, int | None]]:
    """Each document's id, fingerprint and smallest reachable id."""
    prints = [simhash(text) for _, text in docs]
    result = []
    for (doc_id, _), own in zip(docs, prints):
        reached = {own}
        while (
            more := {
                other
                for other in prints
                for one in reached
                if (one ^ other).bit_count() <= 2
            }
            - reached
        ):
            reached |= more
        ids = [
            number
            for (number, _), other in zip(docs, prints)
            if other in reached and number is not None
        ]
        result.append((doc_id, own, min(ids, default=None)))
    return result


def remove_repeated_passages(docs: list[Document], size: int) -> list[list[str]]:
    """Each document's words outside the windows that a smaller id has."""
    first: dict[tuple[str, ...], int] = {}
    for doc_id, text in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: doc[0]
    ):
        for window in windows(words(text), size):
            first.setdefault(window, doc_id)
    result = []
    for doc_id, text in docs:
        own = words(text)
        starts = [
            at
            for at, window in enumerate(windows(own, size))
            if doc_id is not None and first[window] < doc_id
        ]
        removed = {at + offset for at in starts for offset in range(size)}
        result.append([word for at, word in enumerate(own) if at not in removed])
    return result


def find_benchmark_hits(
    docs: list[Document], items: list[Document], size: int
) -> list[tuple[set[int], set[str]]]:
    """Each document's words inside windows of the items, and those items."""
    owners: dict[tuple[str, ...], set[str]] = {}
    for item_id, text in items:
        for window in windows(terms(text), min(size, len(terms(text))) or 1):
            owners.setdefault(window, set()).add(str(item_id))
    lengths, result = set(map(len, owners)), []
    for _, text in docs:
        hit, quoted = set(), set()
        for length in lengths:
            for at, window in enumerate(windows(terms(text), length)):
                if window in owners:
                    hit.update(range(at, at + length))
                    quoted |= owners[window]
        result.append((hit, quoted))
    return result


def compute_base_metrics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    own = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(own, 3))
    repeated = len(
        {
            at + step
            for at, phrase in enumerate(windows(own, 3))
            if counts[phrase] > 1
            for step in range(3)
        }
    )
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(own) < 50 or 100 * repeated > 50 * len(own)
    return (
        len(own),
        sum(map(len, own)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )
