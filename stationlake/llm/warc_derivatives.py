"""Derive a metadata (WAT) record and a plain-text conversion (WET) record from each WARC response.

Both reference the response through WARC-Refers-To and copy its URI, date and digests. The metadata record's JSON
preserves all WARC and HTTP headers in order and includes the conversion record's id. Record ids are derived
deterministically from the response, so task retries and duplicate rows yield identical records. No shuffle is needed.

Other record types are skipped. A response without extractable text yields only a metadata record, and a null or
malformed input yields one row with a null ``record``. In both cases, ``problem`` gives the reason.
"""

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from stationlake.llm.arrays import slice_batches
from stationlake.llm.http_payload import (
    ParsedContent,
    UnreadablePayloadError,
    parse_content,
    dechunk_body,
)
from stationlake.llm.warc import (
    RECORD_END,
    Message,
    build_record,
    digest,
    digest_matches,
    parse_message,
    write_warc,
)
from stationlake.sources.storage import Scratch

_TEXT_COLUMNS = "warc_type record_id refers_to target_uri block_digest source_payload_digest problem".split()
_SCHEMA = pa.schema(
    [*((name, pa.string()) for name in _TEXT_COLUMNS), ("record", pa.binary())]
)
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}


def derive_records(records: DataFrame) -> DataFrame:
    """Return the records derived from the ``record`` column, with lineage columns linking each to its response.

    ``problem`` is null, bad_record, truncated, digest_mismatch, not_http, or the reason text extraction failed.
    Corrupt responses are converted on a best-effort basis, and missing digests are computed.
    """

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "record"):
            rows = [
                row
                for record in batch["record"].to_pylist()
                for row in _build_derivatives(record or b"")
            ]
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    return records.select(col("record").cast("binary")).mapInArrow(
        derive_batches, from_arrow_schema(_SCHEMA)
    )


def write_derivatives(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the metadata records as WARC files under ``path``/wat, and the conversion records under ``path``/wet."""
    with Scratch(records.sparkSession) as scratch:
        derived = scratch.materialize(derive_records(records), "derivatives")
        for warc_type, subdir in (("metadata", "wat"), ("conversion", "wet")):
            write_warc(
                derived.where(col("warc_type") == warc_type),
                f"{path}/{subdir}",
                compression,
            )


class _Response:
    """A WARC response record with its parsed HTTP message and digest verification results."""

    def __init__(self, warc: Message, record: bytes):
        self.warc = warc
        self.id = warc.values.get("warc-record-id") or _make_record_id(digest(record))
        length = warc.declared_length
        block = (
            warc.body.removesuffix(RECORD_END) if length is None else warc.body[:length]
        )
        self.is_http = block.startswith(b"HTTP/")
        self.http = parse_message(block) if self.is_http else Message("", [], {}, block)

        block_digest = warc.values.get("warc-block-digest")
        payload_digest = warc.values.get("warc-payload-digest")
        self.block_digest = block_digest or digest(block)
        self.payload_digest = payload_digest or digest(dechunk_body(self.http))
        # Crawlers differ on whether the payload digest is computed before or after dechunking, so accept either.
        payload_ok = digest_matches(payload_digest, self.http.body)
        payload_ok = payload_ok or digest_matches(
            payload_digest, dechunk_body(self.http)
        )
        self.verified = {
            "Block": digest_matches(block_digest, block),
            "Payload": payload_ok,
        }
        self.is_truncated = (
            len(block) < (length or 0) or "warc-truncated" in warc.values
        )

    def content(self) -> tuple[ParsedContent | None, str | None]:
        """Return the parsed content (None if unreadable) and a problem code (None if the response is valid)."""
        if not self.is_http:
            return None, "not_http"
        try:
            content = parse_content(self.http)
        except UnreadablePayloadError as exc:
            return None, str(exc)
        if self.is_truncated:
            return content, "truncated"
        return content, "digest_mismatch" if False in self.verified.values() else None


def _build_derivatives(record: bytes) -> list[dict]:
    warc = parse_message(record)
    if not warc.first_line.startswith("WARC/") or "warc-type" not in warc.values:
        return [{"problem": "bad_record"}]
    if warc.values["warc-type"].lower() != "response":
        return []
    response = _Response(warc, record)
    content, problem = response.content()
    conversions = (
        [
            _build_derived_row(
                response, "conversion", content.text.encode(errors="replace"), problem
            )
        ]
        if content
        else []
    )
    envelope = {
        "WARC-Headers": warc.fields,
        "Digests-Verified": response.verified,
        "HTTP-Status-Line": response.http.first_line,
        "HTTP-Headers": response.http.fields,
        "Payload-Length": len(response.http.body),
        "HTML-Metadata": content
        and {"Title": content.title, "Metas": content.metas, "Links": content.links},
        "Conversion-Record-ID": conversions[0]["record_id"] if conversions else None,
        "Problem": problem,
    }
    return [
        _build_derived_row(
            response, "metadata", json.dumps({"Envelope": envelope}).encode(), problem
        ),
        *conversions,
    ]


def _build_derived_row(
    response: _Response, warc_type: str, block: bytes, problem: str | None
) -> dict:
    record_id = _make_record_id(f"{warc_type} {response.id} {response.block_digest}")
    target_uri = response.warc.values.get("warc-target-uri")
    block_digest = digest(block)
    fields = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", response.warc.values.get("warc-date")),
        ("WARC-Target-URI", target_uri),
        ("WARC-Refers-To", response.id),
        ("WARC-Source-Block-Digest", response.block_digest),
        ("WARC-Source-Payload-Digest", response.payload_digest),
        ("WARC-Block-Digest", block_digest),
        ("Content-Type", _CONTENT_TYPES[warc_type]),
    ]
    column_values = (
        warc_type,
        record_id,
        response.id,
        target_uri,
        block_digest,
        response.payload_digest,
        problem,
    )
    return dict(zip(_TEXT_COLUMNS, column_values), record=build_record(fields, block))


def _make_record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
