"""Read and write WARC files (ISO 28500). DataFrames store each complete record as a single binary value."""

import base64
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from stationlake.llm.arrays import SLICE_BYTES, slice_batches

RECORD_END = b"\r\n\r\n"

_VERSION_START = b"WARC/1."
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_NUMBER = re.compile(r"[0-9]{1,18}")

_POSITION_FIELDS = [
    ("file", pa.string()),
    ("share", pa.int64()),
    ("number", pa.int64()),
]
_SIZE_SCHEMA = pa.schema(
    [*_POSITION_FIELDS, ("length", pa.int64()), ("missing", pa.int64())]
)
_SPAN_SCHEMA = pa.schema(
    [*_POSITION_FIELDS, ("last", pa.int64()), ("owner", pa.int64())]
)
_CROSS_SPLIT_SCHEMA = pa.schema(
    [*_POSITION_FIELDS, ("owner", pa.int64()), ("piece", pa.binary())]
)
_RECORD_SCHEMA = pa.schema([("file", pa.string()), ("record", pa.binary())])
_BATCH_ROWS = 10_000


class Message(NamedTuple):
    """A parsed WARC record or HTTP response, consisting of a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    """Headers in their original order and case, including duplicates."""
    values: dict[str, str]
    """The first value of each header, keyed by lowercase name."""
    body: bytes

    @property
    def declared_length(self) -> int | None:
        length = self.values.get("content-length", "")
        return int(length) if _NUMBER.fullmatch(length) else None


def parse_message(data: bytes) -> Message:
    """Split arbitrary bytes into headers and body at the first blank line.

    Header lines without a colon are skipped, and folded lines are unfolded.
    """
    header, *body = _BLANK_LINE.split(data, maxsplit=1)
    try:
        text = header.decode()
    except UnicodeDecodeError:
        text = header.decode("latin-1")
    first_line, *lines = _FOLDED_LINE.sub(" ", text).replace("\r", "").split("\n")
    fields = [
        (name.strip(), value.strip())
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    ]
    return Message(
        first_line,
        fields,
        {name.lower(): value for name, value in reversed(fields)},
        b"".join(body),
    )


def digest(data: bytes) -> str:
    """Return the conventional WARC labelled digest: Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(labelled_digest: str | None, data: bytes) -> bool | None:
    """Check a hex or Base32 digest against the data. Return None if it is missing or its algorithm is unsupported."""
    algorithm, _, expected = (
        (labelled_digest or "").lower().replace("sha-", "sha").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return expected == actual.hex() or expected.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def build_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is None and appending a Content-Length header."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            RECORD_END,
        ]
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Stream the plain or gzipped WARC files under ``path`` into (file, record) rows, without loading whole files.

    Files are divided into fragments at every apparent record boundary. Because a record may contain nested
    records, fragments are then reassembled using Content-Length. Large plain files are read as multiple input
    splits (the ``share`` column), so plain files are scanned once up front to find records that cross splits.
    Only those records' fragments are shuffled. A gzipped file is always read by a single task.
    """
    lines = spark.read.option("lineSep", (RECORD_END + _VERSION_START).decode()).text(
        path
    )
    fragments = lines.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("share"),
        col("value").cast("binary").alias("piece"),
    )
    sizes = _map_rows(
        fragments.where(~col("file").endswith(".gz")),
        _compute_fragment_sizes,
        _SIZE_SCHEMA,
    )
    sorted_sizes = sizes.repartition("file").sortWithinPartitions(
        "file", "share", "number"
    )
    # Each input split has at most two spans, one at each end.
    spans: dict[tuple[str, int], list[tuple[int, int, int]]] = {}
    for file, split, first, last, owner in _map_rows(
        sorted_sizes, _find_cross_split_spans, _SPAN_SCHEMA
    ).collect():
        spans.setdefault((file, split), []).append((first, last, owner))

    def assign_owners(rows: Iterable[tuple]) -> Iterator[tuple]:
        for file, split, index, fragment in _enumerate_fragments(rows):
            owners = (
                owner
                for first, last, owner in spans.get((file, split), ())
                if first <= index <= last
            )
            yield file, split, index, next(owners, None), fragment

    def reassemble_within_splits(rows: Iterable[tuple]) -> Iterator[tuple]:
        return _reassemble_records(
            (file, split, fragment)
            for file, split, _, owner, fragment in assign_owners(rows)
            if owner is None
        )

    def reassemble_across_splits(rows: Iterable[tuple]) -> Iterator[tuple]:
        return _reassemble_records(
            (file, owner, fragment) for file, _, _, owner, fragment in rows
        )

    records = _map_rows(fragments, reassemble_within_splits, _RECORD_SCHEMA)
    if not spans:
        return records
    candidates = fragments.where(col("file").isin(*{file for file, _ in spans}))
    cross_split_fragments = _map_rows(
        candidates,
        lambda rows: (row for row in assign_owners(rows) if row[3] is not None),
        _CROSS_SPLIT_SCHEMA,
    )
    sorted_fragments = cross_split_fragments.repartition(
        "file", "owner"
    ).sortWithinPartitions("file", "share", "number")
    return records.unionByName(
        _map_rows(sorted_fragments, reassemble_across_splits, _RECORD_SCHEMA)
    )


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the ``record`` column as WARC files, one per task. The output directory must not already exist."""
    unterminated_record = expr(
        f"cast(substring(record, 1, length(record) - {len(RECORD_END)}) AS string)"
    )
    records.where("record IS NOT NULL").select(unterminated_record).write.text(
        path, compression, lineSep=RECORD_END.decode()
    )


def _map_rows(
    df: DataFrame, func: Callable[[Iterable[tuple]], Iterable[tuple]], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each partition's rows as tuples. Only the last input or output column may be large."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_batches = slice_batches(batches, "piece") if has_fragments else batches
        buffer, buffered_bytes = [], 0
        for row in func(
            row for batch in input_batches for row in zip(*batch.to_pydict().values())
        ):
            buffer.append(row)
            buffered_bytes += len(row[-1]) if isinstance(row[-1], bytes) else 0
            if buffered_bytes >= SLICE_BYTES or len(buffer) >= _BATCH_ROWS:
                yield pa.record_batch(list(zip(*buffer)), schema=schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)

    has_fragments = "piece" in df.columns
    return df.mapInArrow(map_partition, from_arrow_schema(schema))


def _enumerate_fragments(pieces: Iterable[tuple]) -> Iterator[tuple]:
    """Index (file, split, fragment) rows within each split, restoring the prefix consumed by the line separator."""
    for (file, split), rows in groupby(pieces, itemgetter(0, 1)):
        for index, (_, _, fragment) in enumerate(rows):
            yield file, split, index, (
                _VERSION_START + fragment if index or split else fragment
            )


def _count_missing_bytes(fragment: bytes) -> int:
    message = parse_message(fragment)
    return (
        0
        if message.declared_length is None
        else message.declared_length - len(message.body)
    )


def _compute_fragment_sizes(pieces: Iterable[tuple]) -> Iterator[tuple]:
    return (
        (*position, len(fragment), _count_missing_bytes(fragment))
        for *position, fragment in _enumerate_fragments(pieces)
    )


def _find_cross_split_spans(sizes: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the first and last fragment index in each split for every record that crosses a split boundary.

    A record's owner is the split in which it starts.
    """

    def assign_record_starts() -> Iterator[tuple]:
        record_start, missing_bytes = (None,), 0
        for file, split, index, length, fragment_missing_bytes in sizes:
            if file == record_start[0] and missing_bytes >= length:
                missing_bytes -= len(RECORD_END) + length
            else:
                record_start = (file, split, index)
                missing_bytes = fragment_missing_bytes
            yield record_start, split, index

    for (file, owner, first), fragments in groupby(
        assign_record_starts(), itemgetter(0)
    ):
        last_by_split = {split: index for _, split, index in fragments}
        if len(last_by_split) > 1:
            yield from (
                (file, split, first if split == owner else 0, last, owner)
                for split, last in last_by_split.items()
            )


def _reassemble_records(pieces: Iterable[tuple]) -> Iterator[tuple]:
    """Merge consecutive (file, split in which the record starts, fragment) rows into (file, record) rows."""
    buffer: list[bytes] = []
    source, missing_bytes = None, 0

    def build_row() -> tuple[str, bytes]:
        terminator = RECORD_END if missing_bytes == 0 else b""
        return source[0], RECORD_END.join(buffer) + terminator

    for file, split, fragment in pieces:
        if (file, split) == source and missing_bytes >= len(fragment):
            buffer.append(fragment)
            missing_bytes -= len(RECORD_END) + len(fragment)
            continue
        if buffer:
            yield build_row()
        buffer, source, missing_bytes = (
            [fragment],
            (file, split),
            _count_missing_bytes(fragment),
        )
    if buffer:
        yield build_row()
