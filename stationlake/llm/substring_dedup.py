"""Cross-document substring deduplication using sharded Aho-Corasick automata.

Matching every document against every shard would be quadratic in corpus size. Instead, each window of words gets
an anchor: the minimum hash of its n-grams (winnowing; Schleimer, Wilkerson and Aiken, 2003). Identical windows
have identical anchors, so each span of a document is sent only to the shard for its anchor:

1. Split documents into spans of consecutive windows with the same anchor. Discard spans whose anchor appears in
   no other document, since they cannot match.
2. Partition the spans of a hot anchor by individual window, so that a frequent passage does not skew a shard.
3. In each shard, verify the duplicate passages, compile them into an automaton, and scan the spans with it.
   Identical spans are scanned once and share the resulting matches.

Words are split on ASCII whitespace and compared exactly. A null text has no words. Rows with the same doc_id are
not duplicates of each other, and rows with a null doc_id are excluded from matching.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, pmod, struct, xxhash64

from stationlake.llm.arrays import concat_ranges, find_run_starts, slice_batches
from stationlake.llm.documents import (
    DOCUMENT_KEY_TYPE,
    to_keyed_documents,
    from_keyed_documents,
)
from stationlake.llm.phrase_automata import (
    MATCH_SCHEMA,
    hash_ngrams,
    match_shard,
    sliding_reduce,
)
from stationlake.llm.words import (
    WHITESPACE_SPLIT_TABLE,
    Words,
    hash_byte_strings,
    split_words,
)
from stationlake.sources.storage import Scratch, materialize

WINDOW_WORDS = 50

# An anchor with more spans than this is treated as a hot key and flagged in the ``crowded`` column.
ANCHOR_MAX_SPANS = 64

_SPANS_PER_SHARD = 500
_WINDOWS_PER_SPAN = 128


def find_duplicate_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    anchor_max_spans: int = ANCHOR_MAX_SPANS,
) -> DataFrame:
    """Return (doc_id, start, length, source_doc_id) for each occurrence of a passage found in multiple documents.

    Passages have at least ``window`` words and may overlap. ``start`` is a zero-based word offset, and
    ``source_doc_id`` is the smallest doc_id containing the passage. Occurrences in that document are included.
    """
    occurrences = _find_occurrences(to_keyed_documents(docs), window, anchor_max_spans)
    return occurrences.select(
        col("key.id").alias("doc_id"), "start", "length", "source_doc_id"
    ).distinct()


def remove_duplicate_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    anchor_max_spans: int = ANCHOR_MAX_SPANS,
) -> DataFrame:
    """Remove duplicate passages, returning one (doc_id, n_words, n_removed, text, others) row per document.

    A word is removed if it is in a window that also appears in a document with a smaller doc_id. All windows are
    compared against the original input. Each word is removed with its trailing whitespace; the remaining text
    keeps its formatting. ``others`` holds the document's other columns.
    """
    keyed_docs = to_keyed_documents(docs)
    duplicates = (
        _find_occurrences(keyed_docs, window, anchor_max_spans)
        .filter("key.id > source_doc_id")
        .drop("source_doc_id")
    )
    docs_with_spans = _join_spans(keyed_docs, duplicates, "left")
    count_cols = [
        lit(None).cast("long").alias(name) for name in ("n_words", "n_removed")
    ]
    return docs_with_spans.mapInArrow(
        _remove_spans,
        docs_with_spans.select("doc_id", *count_cols, "text", "others").schema,
    )


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Apply ``remove_duplicate_passages``, keeping the input columns and dropping documents that lose every word."""
    return from_keyed_documents(
        remove_duplicate_passages(docs, window).filter(
            "n_removed = 0 OR n_removed < n_words"
        ),
        docs,
    )


def _find_occurrences(
    keyed_docs: DataFrame, window: int, anchor_max_spans: int
) -> DataFrame:
    if window < 1:
        raise ValueError("A window needs at least one word")
    candidates = _find_candidate_spans(keyed_docs, window, anchor_max_spans)
    spans = _join_spans(keyed_docs, candidates, "inner").mapInArrow(
        partial(_assign_shuffle_keys, window),
        f"key {DOCUMENT_KEY_TYPE}, start int, length int, route long, digest long",
    )
    distinct_spans = (
        spans.groupBy("route", "digest")
        .agg(
            F.min(struct("key", "start", "length")).alias("first"),
            F.max("key.id").alias("last_doc_id"),
        )
        .filter("route != digest OR first.key.id < last_doc_id")
        .select("first.*", "route", "digest", "last_doc_id")
    )
    span_texts = _join_spans(keyed_docs, distinct_spans, "inner").mapInArrow(
        _extract_span_text,
        "route long, digest long, text binary, first_doc_id long, last_doc_id long",
    )

    def find_matches(shard: pa.Table) -> pa.Table:
        return match_shard(shard, window)

    shard_id = pmod(xxhash64("route"), lit(candidates.count() // _SPANS_PER_SHARD + 1))
    matches = (
        span_texts.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(find_matches, MATCH_SCHEMA)
    )
    matched_spans = spans.drop("length").join(matches, ["route", "digest"])
    return matched_spans.select(
        "key", (col("start") + col("shift")).alias("start"), "length", "source_doc_id"
    )


def _find_candidate_spans(
    keyed_docs: DataFrame, window: int, anchor_max_spans: int
) -> DataFrame:
    """Return the spans (anchor, key, start, length, crowded) whose anchor appears in multiple documents."""
    docs_with_id = keyed_docs.filter("doc_id IS NOT NULL").select("key", "text")
    raw_spans = docs_with_id.mapInArrow(
        partial(_split_into_spans, window),
        f"key {DOCUMENT_KEY_TYPE}, start int, length int, anchor long",
    )
    with Scratch(keyed_docs.sparkSession) as scratch:
        spans = scratch.materialize(raw_spans, "stretches")
        anchors = spans.groupBy("anchor").agg(
            (F.min("key.id") < F.max("key.id")).alias("shared"),
            (count("*") > anchor_max_spans).alias("crowded"),
        )
        shared_anchors = scratch.materialize(
            anchors.filter("shared").drop("shared"), "anchors"
        )
        return materialize(spans.join(shared_anchors, "anchor"), "suspects")


def _join_spans(keyed_docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join each document to an array of its spans (``places``). All calls reuse a single shuffle of the texts."""
    spans_by_key = spans.groupBy("key").agg(
        collect_set(struct(*spans.drop("key").columns)).alias("places")
    )
    return keyed_docs.repartition("key").join(spans_by_key.hint("merge"), "key", how)


def _unpack_spans(
    batch: pa.RecordBatch,
) -> tuple[Words, np.ndarray, dict[str, np.ndarray]]:
    """Unpack a batch from ``_join_spans`` into its words, each span's row index, and the span fields."""
    spans = batch["places"].flatten()
    rows = np.repeat(
        np.arange(len(batch)),
        pc.list_value_length(batch["places"]).fill_null(0).to_numpy(),
    )
    fields = {
        field.name: spans.field(field.name).to_numpy(zero_copy_only=False)
        for field in spans.type
    }
    return split_words(batch["text"], WHITESPACE_SPLIT_TABLE), rows, fields


def _build_span_batch(
    keys: pa.Array, starts: np.ndarray, lengths: np.ndarray, **hashes: np.ndarray
) -> pa.RecordBatch:
    columns = {
        "key": keys,
        "start": starts.astype(np.int32),
        "length": lengths.astype(np.int32),
    }
    return pa.record_batch(
        columns | {name: values.view(np.int64) for name, values in hashes.items()}
    )


def _split_into_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Longer n-grams would produce more spans, while shorter ones would match by chance.
    ngram_size = max(1, 2 * window // 5)
    for batch in slice_batches(batches):
        words = split_words(batch["text"], WHITESPACE_SPLIT_TABLE)
        rows, starts = words.windows(window)
        anchors = sliding_reduce(
            hash_ngrams(words.hashes(), ngram_size), window - ngram_size + 1, np.minimum
        )[starts]
        run_starts = find_run_starts(rows, anchors)
        offset_in_run = concat_ranges(
            np.zeros_like(run_starts), np.diff(run_starts, append=len(rows))
        )
        boundaries = np.flatnonzero(offset_in_run % _WINDOWS_PER_SPAN == 0)
        span_rows = rows[boundaries]
        lengths = np.diff(boundaries, append=len(rows)) + window - 1
        yield _build_span_batch(
            batch["key"].take(span_rows),
            starts[boundaries] - words.bounds[span_rows],
            lengths,
            anchor=anchors[boundaries],
        )


def _assign_shuffle_keys(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Key each span by its anchor. Spans with a hot anchor are split into windows, each keyed by its own digest."""
    for batch in slice_batches(batches, limit=1 << 18):
        words, rows, spans = _unpack_spans(batch)
        part_counts = np.where(spans["crowded"], spans["length"] - window + 1, 1)
        part_rows = np.repeat(rows, part_counts)
        starts = concat_ranges(spans["start"], part_counts)
        lengths = np.repeat(
            np.where(spans["crowded"], window, spans["length"]), part_counts
        )
        digests = hash_byte_strings(
            words.phrases(words.bounds[part_rows] + starts, lengths)
        ).view(np.int64)
        shuffle_keys = np.where(
            np.repeat(spans["crowded"], part_counts),
            digests,
            np.repeat(spans["anchor"], part_counts),
        )
        yield _build_span_batch(
            batch["key"].take(part_rows),
            starts,
            lengths,
            route=shuffle_keys,
            digest=digests,
        )


def _extract_span_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words, rows, spans = _unpack_spans(batch)
        yield pa.record_batch(
            {
                "route": spans["route"],
                "digest": spans["digest"],
                "text": pa.array(
                    words.phrases(words.bounds[rows] + spans["start"], spans["length"]),
                    pa.binary(),
                ),
                "first_doc_id": batch["doc_id"].take(rows),
                "last_doc_id": spans["last_doc_id"],
            }
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words, rows, spans = _unpack_spans(batch)
        starts = words.bounds[rows] + spans["start"]
        size = words.bounds[-1] + 1
        coverage_deltas = np.bincount(starts, minlength=size) - np.bincount(
            starts + spans["length"], minlength=size
        )
        is_removed = np.cumsum(coverage_deltas) > 0
        n_removed = np.diff(np.concatenate([[0], np.cumsum(is_removed)])[words.bounds])
        texts = batch["text"].cast(pa.binary()).to_pylist()
        for row in np.flatnonzero(n_removed):
            texts[row] = _remove_words(
                texts[row], is_removed[words.bounds[row] : words.bounds[row + 1]]
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": n_removed,
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "others": batch["others"],
            }
        )


def _remove_words(text: bytes, is_removed: np.ndarray) -> bytes:
    """Remove the words flagged in ``is_removed``, along with their trailing whitespace."""
    in_word = np.frombuffer(
        b" " + text.translate(WHITESPACE_SPLIT_TABLE), np.uint8
    ) != ord(" ")
    segment_lengths = np.diff(
        np.flatnonzero(in_word[1:] & ~in_word[:-1]), prepend=0, append=len(text)
    )
    remaining_text = np.frombuffer(text, np.uint8)[
        np.repeat(np.concatenate([[True], ~is_removed]), segment_lengths)
    ].tobytes()
    return remaining_text.rstrip() if is_removed[-1] else remaining_text
