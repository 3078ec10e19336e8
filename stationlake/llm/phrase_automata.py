"""Per-shard duplicate passage detection: find candidates, build an Aho-Corasick automaton, and scan the text."""

from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa

from stationlake.llm.words import WHITESPACE_SPLIT_TABLE, Words, split_words

MATCH_SCHEMA = "route long, digest long, shift int, length int, source_doc_id long"


def hash_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a hash for every n-gram of ``size`` consecutive words."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left ^ (left >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + right

    return sliding_reduce(word_hashes, size, combine_hashes)


def sliding_reduce(
    values: np.ndarray,
    size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``size`` values by repeated doubling. The last two halves may overlap."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values


def match_shard(excerpts: pa.Table, window: int) -> pa.Table:
    """Return every occurrence in the excerpts of a passage shared by at least two documents.

    ``excerpts`` has columns (route, digest, text, first_doc_id, last_doc_id). The automaton compares text rather
    than hashes, and only its matches determine a passage's positions and its earliest source document.
    """
    words = split_words(excerpts["text"].combine_chunks(), WHITESPACE_SPLIT_TABLE)
    first_doc_ids = excerpts["first_doc_id"].to_numpy()
    last_doc_ids = excerpts["last_doc_id"].to_numpy()
    starts, lengths = _find_duplicate_passages(
        words, window, first_doc_ids, last_doc_ids
    )
    excerpt_idx, passage_idx, ends = _find_occurrences(
        words.phrases(starts, lengths), words.phrases(words.bounds[:-1], words.counts)
    )

    source_doc_ids, max_doc_ids = _group_min_max(
        passage_idx, first_doc_ids[excerpt_idx], last_doc_ids[excerpt_idx]
    )
    matches = excerpts.select(["route", "digest"]).take(excerpt_idx)
    matches = matches.append_column(
        "shift", pa.array(ends - lengths[passage_idx], pa.int32())
    )
    matches = matches.append_column(
        "length", pa.array(lengths[passage_idx], pa.int32())
    )
    return matches.append_column("source_doc_id", pa.array(source_doc_ids)).filter(
        source_doc_ids < max_doc_ids
    )


def _find_duplicate_passages(
    words: Words, window: int, first_doc_ids: np.ndarray, last_doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and length of each distinct passage shared by at least two documents.

    Consecutive windows that always occur together are merged into one passage. Every occurrence of a duplicate
    window then lies within an occurrence of a passage, so the automaton does not need a pattern per window.
    """
    excerpt_idx, starts = words.windows(window)
    _, ngram_ids, counts = np.unique(
        hash_ngrams(words.hashes(), window)[starts],
        return_inverse=True,
        return_counts=True,
    )
    next_ids = np.where(
        np.diff(excerpt_idx, append=-1) == 0, np.roll(ngram_ids, -1), -1
    )
    _, pair_ids, pair_counts = np.unique(
        ngram_ids * (len(counts) + 1) + next_ids,
        return_inverse=True,
        return_counts=True,
    )
    merges_with_next = (
        (next_ids >= 0)
        & (pair_counts[pair_ids] == counts[ngram_ids])
        & (pair_counts[pair_ids] == counts[next_ids])
    )

    run_ends = np.flatnonzero(~merges_with_next)
    run_starts = np.concatenate([[0], run_ends[:-1] + 1])
    min_doc_ids, max_doc_ids = _group_min_max(
        ngram_ids, first_doc_ids[excerpt_idx], last_doc_ids[excerpt_idx]
    )
    unique_runs = np.unique(ngram_ids[run_starts], return_index=True)[1]
    shared_runs = unique_runs[(min_doc_ids < max_doc_ids)[run_starts[unique_runs]]]
    return (
        starts[run_starts[shared_runs]],
        (run_ends - run_starts)[shared_runs] + window,
    )


def _find_occurrences(passages: list[bytes], texts: list[bytes]) -> np.ndarray:
    """Return a (3, n_matches) array of text index, passage index and exclusive end position in words."""
    if not passages:
        return np.empty((3, 0), np.int64)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_idx, passage in enumerate(passages):
        automaton.add_word(_to_padded_pattern(passage), passage_idx)
    automaton.make_automaton()
    matches = [
        (text_idx, passage_idx, text.count(" ", 0, end))
        for text_idx, text in enumerate(map(_to_padded_pattern, texts))
        for end, passage_idx in automaton.iter(text)
    ]
    return np.array(matches, np.int64).T


def _to_padded_pattern(phrase: bytes) -> str:
    """Decode to one character per byte and pad with spaces so that only whole words match."""
    return f" {phrase.decode('latin-1')} "


def _group_min_max(
    group_ids: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each row, the minimum of ``lows`` and the maximum of ``highs`` within its group."""
    n_groups = group_ids.max(initial=-1) + 1
    group_min = np.full(n_groups, np.iinfo(np.int64).max)
    group_max = np.full(n_groups, np.iinfo(np.int64).min)
    np.minimum.at(group_min, group_ids, lows)
    np.maximum.at(group_max, group_ids, highs)
    return group_min[group_ids], group_max[group_ids]
