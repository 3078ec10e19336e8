"""Packs tokenized documents into fixed-length training sequences, aiming to minimize the sequence count.

Only a length histogram is collected to the driver, where ``packing_plan`` computes the packing patterns. Each piece
is then assigned a slot based on its rank among pieces of the same length.

Null or empty text is encoded as just the EOS token. Every input row is packed, including duplicates and rows with
a null doc_id.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stationlake.llm.arrays import concat_ranges, slice_batches, to_binary_array
from stationlake.llm.documents import texts
from stationlake.llm.packing_plan import Pattern, plan_sequences
from stationlake.llm.tokenizer import CachingTokenizer, read_tokenizer_definition
from stationlake.sources.storage import materialize

MAX_SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2

# Pieces of the same length are ranked in hash buckets, each holding at most about this fraction of all pieces.
_BUCKET_FRACTION = 1 / 20_000


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into rows (doc_id, piece, start, length, ids).

    Only documents longer than ``capacity`` are split, and every piece after the first is full length. ``ids`` holds
    little-endian uint32 token ids, and ``start`` is the piece's token offset within the document.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": read_tokenizer_definition(tokenizer_file)}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the tokenizer there preserves its word cache.
        if "tokenizer" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["tokenizer"] = CachingTokenizer(
                tokenizer_broadcast.value["definition"]
            )
        for batch in slice_batches(batches):
            ids, bounds = tokenizer_broadcast.value["tokenizer"].encode(batch["text"])
            yield _pieces(
                batch["doc_id"],
                np.insert(ids, bounds[1:], eos_id),
                np.diff(bounds) + 1,
                capacity,
            )

    return texts(docs).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (doc_id, piece, length, ...), overwriting them if present.

    Sequence ids start at 0, and the pieces in each sequence are contiguous from offset 0.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in materialized.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")

    slots = broadcast(_slots(pieces.sparkSession, plan_sequences(histogram)))
    candidates = (
        _rank_within_length(materialized, histogram)
        .join(slots, "length")
        .withColumn("nth", col("rank") - col("first_rank"))
    )
    return candidates.filter("nth >= 0 AND nth < places").select(
        "row.*",
        expr("first_sequence + nth div per_sequence").alias("sequence_id"),
        expr("first_offset + nth % per_sequence * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row (sequence_id, n_tokens, ids, segments) per sequence. Segments mask cross-document attention."""
    segment = struct("offset", "length", "doc_id", "piece").alias("segment")
    sorted_pieces = sort_array(collect_list(struct(segment, "ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["segment"].alias("segments"),
    )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary_array(
                ids, 4 * np.concatenate([[0], np.cumsum(lengths)])
            ).cast(pa.binary()),
        }
    )


def _rank_within_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Return each piece as a ``row`` struct, with its length and zero-based rank among pieces of that length.

    The broadcast offset table has at most one row per length, plus ``1 / _BUCKET_FRACTION`` additional rows.
    """
    bucket_counts = np.ceil(
        histogram / max(16, histogram.sum() * _BUCKET_FRACTION)
    ).astype(int)
    num_buckets = get(
        expr(f"array({', '.join(map(str, bucket_counts))})"), col("length").cast("int")
    )
    bucket = pmod(xxhash64(struct("*")), num_buckets)
    bucketed = pieces.select(struct("*").alias("row"), "length", bucket.alias("bucket"))

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", preceding_count.alias("earlier"))
    )
    bucket_window = Window.partitionBy("length", "bucket").orderBy(
        "row.doc_id", "row.piece", xxhash64("row")
    )
    numbered = bucketed.withColumn("number", row_number().over(bucket_window)).join(
        broadcast(bucket_offsets), ["length", "bucket"]
    )
    return numbered.select(
        "row", "length", (col("earlier") + col("number") - 1).alias("rank")
    )


def _slots(spark: SparkSession, plan: dict[Pattern, int]) -> DataFrame:
    """Build a lookup table of the piece rank range for each (pattern, length). Its size depends on the capacity."""
    rows = []
    next_rank_by_length = {}
    first_sequence = 0
    for pattern, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, group in groupby(pattern):
            per_sequence = len(list(group))
            first_rank = next_rank_by_length.get(length, 0)
            rows.append(
                (
                    length,
                    first_rank,
                    per_sequence * count,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            next_rank_by_length[length] = first_rank + per_sequence * count
            offset += per_sequence * length
        first_sequence += count
    columns = [
        "length",
        "first_rank",
        "places",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ]
    return spark.createDataFrame(
        pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)
    )
