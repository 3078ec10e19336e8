"""A positional inverted index over documents, with phrase and proximity search.

The index is partitioned by document: each segment covers a few megabytes of text and has one posting list per
term. Posting list size is therefore independent of corpus size, even for frequent terms, and building the index
needs no shuffle. The index is a regular table that can be persisted once and reused across benchmarks.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    lit,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stationlake.llm.arrays import (
    iter_chunk_ranges,
    from_binary_array,
    concat_ranges,
    slice_batches,
    to_binary_array,
)
from stationlake.llm.documents import to_keyed_documents
from stationlake.llm.words import LOWERCASE_PUNCTUATION_SPLIT_TABLE, split_words

WINDOW_WORDS = 10
SEGMENT_BYTES = 6 << 20

# Size limit for the item text in one broadcast. Larger item sets are searched block by block.
BLOCK_BYTES = 4 << 20

_KEY_TYPE = pa.struct([("id", pa.int64()), ("version", pa.int64())])
_DOCUMENT_TYPE = pa.struct(
    [("key", _KEY_TYPE), ("doc_id", pa.int64()), ("n_words", pa.int64())]
)
_INDEX_SCHEMA = pa.schema(
    [
        ("segment", pa.int64()),
        ("term", pa.binary()),
        ("gaps", pa.binary()),
        ("documents", pa.list_(_DOCUMENT_TYPE)),
    ]
)
_POSITION_BITS = 32


class _Windows(NamedTuple):
    """Query windows for a block of items, stored as ranges into the block's word array."""

    item_ids: pa.Array
    terms: pa.Array
    words: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Index every word into rows of (segment, term, gaps, documents). Persist the result before searching it.

    ``gaps`` holds a term's delta-encoded positions within its segment, as little-endian 32-bit integers.
    Each segment also has one metadata row with a null term, whose ``documents`` column defines the document boundaries.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, batch in enumerate(
            slice_batches(batches, limit=segment_bytes), first_segment_id
        ):
            yield from _invert_segment(segment_id, batch)

    return (
        to_keyed_documents(docs)
        .drop("others")
        .mapInArrow(index_partition, from_arrow_schema(_INDEX_SCHEMA))
    )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return (segment, slot, key, doc_id, n_words) for each indexed row, uniquely keyed by segment and slot."""
    exploded_df = index.where("term IS NULL").select(
        "segment", posexplode("documents").alias("slot", "document")
    )
    return exploded_df.select("segment", "slot", "document.*")


def search(
    index: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the spans (segment, slot, doc_id, item_id, exact, start, length) that match the items' windows.

    ``items`` has columns item_id (returned as a string) and text. A window is ``window`` consecutive words of an
    item, or the whole item if it is shorter; null or wordless items have no windows. An exact match has the words
    adjacent, and a proximity match has them in order with 1 to ``slop`` other words in between. Overlapping or
    adjacent matches of the same item and match type are merged into one span. ``start`` is a 0-based word offset.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive, and slop must not be negative")
    queries_df = (
        items.select(col("item_id").cast("string"), "text")
        .where("text IS NOT NULL")
        .distinct()
    )
    match_dfs = (
        _search_block(index, _build_windows(block, window), slop)
        for block in _iter_item_blocks(queries_df, block_bytes)
    )
    return reduce(DataFrame.unionByName, match_dfs)


def _invert_segment(segment_id: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words = split_words(batch["text"], LOWERCASE_PUNCTUATION_SPLIT_TABLE)
    documents = pa.StructArray.from_arrays(
        [batch["key"], batch["doc_id"], words.counts], type=_DOCUMENT_TYPE
    )
    doc_list = pa.ListArray.from_arrays([0, len(batch)], documents)
    yield pa.record_batch(
        [[segment_id], [None], [None], doc_list], schema=_INDEX_SCHEMA
    )

    terms, term_ids = words.vocabulary()
    positions = np.sort(
        term_ids.astype(np.int64) << _POSITION_BITS | np.arange(len(term_ids))
    ).astype("<u4")
    term_offsets = np.concatenate([[0], np.cumsum(np.bincount(term_ids))])
    gaps = positions - np.roll(positions, 1)
    gaps[term_offsets[:-1]] = positions[term_offsets[:-1]]
    columns = [
        values.cast(pa.binary())
        for values in (terms, to_binary_array(gaps, 4 * term_offsets))
    ]
    yield pa.record_batch(
        [
            np.full(len(terms), segment_id),
            *columns,
            pa.nulls(len(terms), doc_list.type),
        ],
        schema=_INDEX_SCHEMA,
    )


def _iter_item_blocks(
    items: DataFrame, block_bytes: int, depth: int = 0
) -> Iterator[pa.Table]:
    """Yield all items in blocks, recursively hash-partitioning until each fits ``block_bytes`` or is a single item."""
    total_bytes, n_items = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text"))), count("*")
    ).first()
    if n_items <= 1 or total_bytes <= block_bytes:
        yield items.toArrow()
        return
    n_buckets = 5 * total_bytes // (4 * block_bytes) + 1
    for bucket in range(n_buckets):
        in_bucket = (
            pmod(xxhash64("item_id", lit(depth), "text"), lit(n_buckets)) == bucket
        )
        yield from filter(
            len, _iter_item_blocks(items.where(in_bucket), block_bytes, depth + 1)
        )


def _build_windows(block: pa.Table, window: int) -> _Windows:
    words = split_words(
        block["text"].combine_chunks(), LOWERCASE_PUNCTUATION_SPLIT_TABLE
    )
    window_counts = np.maximum(words.counts - window + 1, np.minimum(words.counts, 1))
    item_idx = np.repeat(np.arange(len(block)), window_counts)
    starts = concat_ranges(words.bounds[:-1], window_counts)
    lengths = np.minimum(words.counts, window)[item_idx]
    return _Windows(
        block["item_id"].combine_chunks(),
        *words.vocabulary(),
        item_idx,
        starts,
        lengths
    )


def _search_block(index: DataFrame, windows: _Windows, slop: int) -> DataFrame:
    spark = index.sparkSession
    terms_df = spark.createDataFrame(
        pa.table({"term": windows.terms.cast(pa.binary())})
    )
    postings_df = index.join(broadcast(terms_df), "term", "left_semi").drop("documents")
    segments_df = postings_df.unionByName(
        index.where("term IS NULL").drop("gaps"), allowMissingColumns=True
    )
    broadcast_windows = spark.sparkContext.broadcast(tuple(windows))

    def search_group(segment: pa.Table) -> pa.Table:
        return _search_segment(segment, _Windows(*broadcast_windows.value), slop)

    return segments_df.groupBy("segment").applyInArrow(
        search_group,
        "segment long, slot int, doc_id long, item_id string, exact boolean, start long, length long",
    )


def _search_segment(segment: pa.Table, windows: _Windows, slop: int) -> pa.Table:
    documents = segment["documents"].combine_chunks().flatten()
    doc_offsets = np.concatenate(
        [[0], np.cumsum(documents.field("n_words").to_numpy())]
    )
    postings, term_offsets = _decode_postings(
        segment.filter(pc.is_valid(segment["term"])), windows.terms
    )
    term_freqs = np.diff(term_offsets)

    spans = [np.empty((3, 0), np.int64)]
    for length in np.unique(windows.lengths):
        window_idx = np.flatnonzero(windows.lengths == length)
        phrases = windows.words[windows.starts[window_idx, None] + np.arange(length)]
        min_freqs = term_freqs[phrases].min(axis=1)
        candidate_idx = np.flatnonzero(min_freqs)
        for chunk_start, chunk_end in iter_chunk_ranges(
            min_freqs[candidate_idx], 1 << 18
        ):
            chunk_idx = candidate_idx[chunk_start:chunk_end]
            phrase_idx, first_pos, last_pos = _intersect_postings(
                postings, term_offsets, phrases[chunk_idx], slop
            )
            slot = np.searchsorted(doc_offsets, first_pos, "right") - 1
            span_key = (
                windows.items[window_idx[chunk_idx[phrase_idx]]] * len(doc_offsets)
                + slot
            ) * 2 + (last_pos - first_pos + 1 == length)
            spans.append(
                _merged(
                    np.stack([span_key, first_pos, last_pos + 1])[
                        :, last_pos < doc_offsets[slot + 1]
                    ]
                )
            )

    span_key, start, end = _merged(np.concatenate(spans, axis=1))
    item_idx, slot = np.divmod(span_key // 2, len(doc_offsets))
    return pa.table(
        {
            "segment": pa.repeat(segment["segment"][0], len(span_key)),
            "slot": slot.astype(np.int32),
            "doc_id": documents.field("doc_id").take(slot),
            "item_id": windows.item_ids.take(item_idx),
            "exact": span_key % 2 == 1,
            "start": start - doc_offsets[slot],
            "length": end - start,
        }
    )


def _decode_postings(
    posting_lists: pa.Table, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted postings packed as (term id, position) between two sentinels, and each term's start offset."""
    data, offsets = from_binary_array(posting_lists["gaps"].combine_chunks())
    prefix_sums = np.concatenate([[0], np.cumsum(data.view("<u4"), dtype=np.int64)])
    sizes = np.diff(offsets) // 4
    term_ids = (
        pc.index_in(posting_lists["term"].cast(terms.type), terms)
        .to_numpy()
        .astype(np.int64)
    )
    postings = prefix_sums[1:] + np.repeat(
        (term_ids << _POSITION_BITS) - prefix_sums[offsets[:-1] // 4], sizes
    )
    postings = np.concatenate([[-1 << 60], np.sort(postings), [1 << 60]])
    return postings, np.searchsorted(
        postings, np.arange(len(terms) + 1) << _POSITION_BITS
    )


def _intersect_postings(
    postings: np.ndarray, term_offsets: np.ndarray, phrases: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (phrase index, first position, last position) of the shortest match around each rarest-term posting."""
    term_bases = phrases.astype(np.int64) << _POSITION_BITS
    term_freqs = np.diff(term_offsets)
    rarity_order = np.argsort(term_freqs[phrases], axis=1, kind="stable")
    rarest_terms = phrases[np.arange(len(phrases)), rarity_order[:, 0]]
    phrase_idx = np.repeat(np.arange(len(phrases)), term_freqs[rarest_terms])
    anchor = postings[
        concat_ranges(term_offsets[rarest_terms], term_freqs[rarest_terms])
    ] & ((1 << _POSITION_BITS) - 1)

    # Prune candidates: every other term must occur within the slop of its expected offset from the rarest term.
    for offsets in rarity_order.T[1:]:
        shift = (offsets - rarity_order[:, 0])[phrase_idx]
        lower_bound = (
            term_bases[phrase_idx, offsets[phrase_idx]]
            + anchor
            + shift
            - slop * (shift < 0)
        )
        has_posting = (
            postings[np.searchsorted(postings, lower_bound)] <= lower_bound + slop
        )
        phrase_idx = phrase_idx[has_posting]
        anchor = anchor[has_posting]

    # Extend the remaining candidates in both directions, taking the nearest posting of each successive term.
    length = phrases.shape[1]
    pivot = rarity_order[phrase_idx, 0]
    first_pos, last_pos = anchor, anchor
    for offset in range(length):
        next_base = term_bases[phrase_idx, offset]
        prev_base = term_bases[phrase_idx, length - 1 - offset]
        next_pos = (
            postings[np.searchsorted(postings, next_base + last_pos + 1)] - next_base
        )
        prev_pos = (
            postings[np.searchsorted(postings, prev_base + first_pos) - 1] - prev_base
        )
        last_pos = np.where(
            offset > pivot, np.minimum(next_pos, anchor + length + slop), last_pos
        )
        first_pos = np.where(
            length - 1 - offset < pivot,
            np.maximum(prev_pos, anchor - length - slop),
            first_pos,
        )
    is_match = last_pos - first_pos < length + slop
    return _filter_minimal_matches(
        phrase_idx[is_match], first_pos[is_match], last_pos[is_match]
    )


def _filter_minimal_matches(
    phrase_idx: np.ndarray, first_pos: np.ndarray, last_pos: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop matches that contain another match, so the result does not depend on which term was the rarest."""
    phrase_idx, first_pos, last_pos = np.unique(
        np.stack([phrase_idx, first_pos, last_pos]), axis=1
    )
    same_phrase = np.diff(phrase_idx) == 0
    contains_other = np.zeros(len(phrase_idx), bool)
    contains_other[1:] |= same_phrase & (np.diff(first_pos) == 0)
    contains_other[:-1] |= same_phrase & (np.diff(last_pos) == 0)
    return (
        phrase_idx[~contains_other],
        first_pos[~contains_other],
        last_pos[~contains_other],
    )


def _merged(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent (key, start, end) spans that have the same key."""
    if not spans.size:
        return spans
    key, start, end = spans[:, np.lexsort(spans[::-1])]
    key_offset = np.cumsum(np.diff(key, prepend=key[0]) != 0) << _POSITION_BITS
    running_max_end = np.maximum.accumulate(end + key_offset)
    run_starts = np.flatnonzero(
        np.concatenate([[True], (start + key_offset)[1:] > running_max_end[:-1]])
    )
    return np.stack(
        [key[run_starts], start[run_starts], np.maximum.reduceat(end, run_starts)]
    )
