"""Text quality metrics and rules for filtering out non-prose, all implemented as Spark expressions.

Most thresholds come from Rae et al. (2021) and Raffel et al. (2020). None of the default rules depends on a
language-specific word list.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    xxhash64,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_PHRASE_WORDS = 3
_BULLETS = "•●▪‣*-"

# Common English insults.
_ABUSIVE_WORDS = (
    "asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jerk loser moron pathetic scum scumbag "
    "stupid trash worthless"
).split()


class TokenizedText(NamedTuple):
    """A non-null text with its words and non-blank lines."""

    raw: Column
    words: Column
    lines: Column


class Rule(NamedTuple):
    """A named rejection predicate. A null result does not reject the document."""

    name: str
    rejects: Callable[[TokenizedText], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return get(transform(array(value), lambda bound_value: body(bound_value)), 0)


def split_text(text: Column) -> Column:
    """Build a struct with the ``TokenizedText`` fields. Words are split on ASCII whitespace; null is treated as empty."""
    raw = coalesce(text, lit(""))
    words = array_remove(split(regexp_replace(raw, r"[\x09-\x0D]", " "), " "), "")
    lines = F.filter(split(raw, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return struct(raw.alias("raw"), words.alias("words"), lines.alias("lines"))


def apply_to_text(text: Column, func: Callable[[TokenizedText], Column]) -> Column:
    """Tokenize ``text`` once and apply ``func`` to the result."""
    return let(
        split_text(text),
        lambda parts: func(
            TokenizedText(*(parts[name] for name in TokenizedText._fields))
        ),
    )


def word_count(text: TokenizedText) -> Column:
    """Count the words in the text."""
    return size(text.words).cast("long")


def word_chars(text: TokenizedText) -> Column:
    """Count the code points across all words."""
    return length(array_join(text.words, "")).cast("long")


def symbol_count(text: TokenizedText) -> Column:
    """Count the characters that are typical of markup rather than prose."""
    return _count_matching_chars(text, r"[#*$%&|<>]+")


def duplicate_lines(text: TokenizedText) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return (size(text.lines) - size(array_distinct(text.lines))).cast("long")


def repeated_word_count(text: TokenizedText) -> Column:
    """Count the words covered by repeated trigrams, including each trigram's first occurrence.

    Sorting packed (hash, position) integers yields a small set of candidates, which are then verified by sorting
    their text to rule out hash collisions.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [get(text.words, start + offset) for offset in range(_PHRASE_WORDS)]

    start_words = F.slice(
        text.words, 1, greatest(size(text.words) - _PHRASE_WORDS + 1, lit(0))
    )
    packed_hashes = transform(
        start_words, lambda _, start: shiftleft(xxhash64(*ngram_at(start)), 31) + start
    )
    candidate_starts = transform(
        _filter_duplicate_keys(packed_hashes, lambda packed: shiftright(packed, 31)),
        lambda packed: packed.bitwiseAND(2**31 - 1).cast("int"),
    )
    candidates = transform(
        candidate_starts,
        lambda pos: struct(
            concat_ws(" ", *ngram_at(pos)).alias("phrase"), pos.alias("at")
        ),
    )
    starts = _filter_duplicate_keys(candidates, lambda entry: entry["phrase"])["at"]
    covered_positions = flatten(
        transform(
            starts,
            lambda pos: array(*(pos + offset for offset in range(_PHRASE_WORDS))),
        )
    )
    return size(array_distinct(covered_positions)).cast("long")


def is_too_repetitive(n_repeated: Column, n_words: Column) -> Column:
    """Return whether repeated phrases cover more than ``MAX_REPEATED_PERCENT`` percent of the words."""
    return 100 * n_repeated > MAX_REPEATED_PERCENT * n_words


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: key(x).isin(
                *(key(get(sorted_values, i + offset)) for offset in (-1, 1))
            ),
        )

    return let(sort_array(values), keep_adjacent_duplicates)


def _count_matching_chars(text: TokenizedText, pattern: str) -> Column:
    return length(array_join(regexp_extract_all(text.raw, lit(pattern), 0), "")).cast(
        "long"
    )


def _char_ratio_above(
    pattern: str, threshold: float
) -> Callable[[TokenizedText], Column]:
    return lambda text: _count_matching_chars(text, pattern) > threshold * (
        length(text.raw) - size(text.words) + 1
    )


def _line_ratio_above(
    predicate: Callable[[Column], Column], threshold: float
) -> Callable[[TokenizedText], Column]:
    return lambda text: size(F.filter(text.lines, predicate)) > threshold * size(
        text.lines
    )


def _has_abnormal_word_length(text: TokenizedText) -> Column:
    return let(
        try_divide(word_chars(text), word_count(text)),
        lambda mean_length: ~mean_length.between(3, 10),
    )


def _has_excess_non_alpha_words(text: TokenizedText) -> Column:
    non_alpha_words = F.filter(
        text.words, lambda word: ~(word.between("a", "zzz") | word.rlike(r"\p{L}"))
    )
    return size(non_alpha_words) > 0.2 * size(text.words)


def _is_bullet(line: Column) -> Column:
    return substring(ltrim(line), 1, 1).isin(*_BULLETS)


def _ends_with_ellipsis(line: Column) -> Column:
    return rtrim(line, lit(" \r")).endswith("...") | rtrim(line, lit(" \r")).endswith(
        "…"
    )


BASE_RULES = (
    Rule("too_short", lambda text: word_count(text) < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda text: is_too_repetitive(repeated_word_count(text), word_count(text)),
    ),
)

STYLE_RULES = (
    Rule("odd_word_length", _has_abnormal_word_length),
    Rule("symbols", lambda text: symbol_count(text) > 0.1 * word_count(text)),
    Rule("words_without_letters", _has_excess_non_alpha_words),
    Rule(
        "duplicate_lines", lambda text: duplicate_lines(text) > 0.5 * size(text.lines)
    ),
    Rule("shouting", _char_ratio_above(r"\p{Lu}+", 0.5)),
    Rule("bullet_list", _line_ratio_above(_is_bullet, 0.9)),
    Rule("teasers", _line_ratio_above(_ends_with_ellipsis, 0.3)),
    Rule("placeholder", lambda text: text.raw.contains("orem ipsum")),
    Rule(
        "broken_encoding",
        lambda text: text.raw.contains("�") & _char_ratio_above("�+", 0.01)(text),
    ),
)

DEFAULT_RULES = BASE_RULES + STYLE_RULES

# Opt-in, because abusive text can still be well written. Add this rule to reject such documents too.
# The word list is English-only, so the rule does not detect abuse in other languages.
ABUSIVE_RULE = Rule(
    "abusive",
    lambda text: regexp_count(
        text.raw, lit(rf"(?i)\b(?:{'|'.join(_ABUSIVE_WORDS)})s?\b")
    )
    >= 2,
)
