"""Tests for WARC I/O and WAT/WET derivatives. All records are synthetic, and some are deliberately corrupt."""

import gzip
import json
from collections import Counter

import pytest

from stationlake.llm.warc import (
    build_record,
    digest,
    parse_message,
    read_warc,
    write_warc,
)
from stationlake.llm.warc_derivatives import derive_records, write_derivatives
from tests.builders import make_df, values
from tests.llm.corpora import with_conflicting_columns

PAGE_HTML = b"<title>Tea &amp; cake</title><meta name=robots content=all><p>One <a href='/x?a&amp;b'>link</a><p>Two"


def response(number, body=PAGE_HTML, headers=("Content-Type: text/html",), **fields):
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    default_fields = {
        "Type": "response",
        "Record-ID": f"<urn:test:{number}>",
        "Date": "2026-06-23T01:00:00Z",
        "Target-URI": f"https://example.org/{number}",
        "Block-Digest": digest(block),
        "Payload-Digest": digest(body),
    }
    return build_record(
        ((f"WARC-{name}", value) for name, value in (default_fields | fields).items()),
        block,
    )


def archive(spark, records):
    return with_conflicting_columns(make_df(spark, "record binary", zip(records)))


def get_record_block(record):
    message = parse_message(bytes(record))
    assert message.body[message.declared_length :] == b"\r\n\r\n"
    return message.body[: message.declared_length]


def test_derivatives_reference_source_response_and_preserve_headers_and_digests(spark):
    source = response(1, headers=["Set-Cookie: a", "Set-Cookie: b,", "\tc"])
    metadata, conversion = rows = derive_records(archive(spark, [source])).collect()
    for row in rows:
        fields = parse_message(bytes(row.record)).values
        assert fields["warc-refers-to"] == row.refers_to == "<urn:test:1>"
        assert (fields["warc-date"], fields["warc-target-uri"]) == (
            "2026-06-23T01:00:00Z",
            "https://example.org/1",
        )
        assert (
            fields["warc-block-digest"]
            == row.block_digest
            == digest(get_record_block(row.record))
        )
        assert (fields["warc-source-payload-digest"], row.problem) == (
            digest(PAGE_HTML),
            None,
        )

    envelope = json.loads(get_record_block(metadata.record))["Envelope"]
    assert envelope["WARC-Headers"] == [
        list(field) for field in parse_message(source).fields
    ]
    assert envelope["HTTP-Headers"] == [["Set-Cookie", "a"], ["Set-Cookie", "b, c"]]
    assert envelope["HTML-Metadata"] == {
        "Title": "Tea & cake",
        "Metas": [{"name": "robots", "content": "all"}],
        "Links": [{"path": "A@/href", "url": "/x?a&b"}],
    }
    assert (
        envelope["Conversion-Record-ID"] == conversion.record_id != metadata.record_id
    )
    assert get_record_block(conversion.record) == b"One link\nTwo"
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_decodes_payloads_and_reports_corrupt_records(spark):
    compressed = gzip.compress("<p>Grüße".encode("latin-1"))
    chunked = b"5;note\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    encoding_headers = [
        "Content-Type: text/html; charset=latin-1",
        "Transfer-Encoding: chunked",
        "Content-Encoding: gzip",
    ]
    cases = [
        (response(0, chunked, encoding_headers), None, "Grüße"),
        (
            response(1, b"<p>\xff", ["Content-Type: text/plain; charset=nonsense"]),
            None,
            "<p>�",
        ),
        (response(2, b""), None, ""),
        (response(3, b"word " * 200_000), None, " ".join(["word"] * 200_000)),
        (response(4, b"\x89PNG", ["Content-Type: image/png"]), "not_text", None),
        (
            response(5, b"\xff\xff", ["Content-Encoding: gzip"]),
            "bad_content_encoding",
            None,
        ),
        (response(6, b"<p>cut off")[:-8], "truncated", "cut"),
        (response(7, b"<p>good").replace(b"good", b"evil"), "digest_mismatch", "evil"),
        (response(8).replace(b"HTTP/", b"DNS: "), "not_http", None),
    ]
    rows = derive_records(archive(spark, [case[0] for case in cases])).collect()
    problems = {
        row.refers_to: row.problem for row in rows if row.warc_type == "metadata"
    }
    texts = {
        row.refers_to: get_record_block(row.record).decode()
        for row in rows
        if row.warc_type == "conversion"
    }
    assert [
        (problems[record_id], texts.get(record_id)) for record_id in sorted(problems)
    ] == [case[1:] for case in cases]


def test_handles_edge_case_rows_and_empty_input(spark):
    minimal_record = response(
        1,
        **dict.fromkeys(["Record-ID", "Target-URI", "Block-Digest", "Payload-Digest"]),
    )
    rows = derive_records(
        archive(
            spark,
            [
                None,
                b"",
                b"junk",
                response(2, Type="request"),
                minimal_record,
                minimal_record,
            ],
        )
    ).collect()
    assert Counter(row.problem for row in rows) == {"bad_record": 3, None: 4}
    assert set(Counter(bytes(row.record) for row in rows if row.record).values()) == {2}
    assert {row.source_payload_digest for row in rows if row.record} == {
        digest(PAGE_HTML)
    }
    assert derive_records(archive(spark, [])).isEmpty()


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_records_round_trip_byte_for_byte(spark, tmp_path, compression):
    nested = response(1, b"\r\n\r\n" + response(8) + response(9))
    empty_block_record = build_record([("WARC-Type", "revisit")], b"")
    records = [
        response(0, bytes(range(256))),
        nested,
        response(2, b"\r\n"),
        empty_block_record,
    ]
    write_warc(archive(spark, records * 2).coalesce(1), f"{tmp_path}/out", compression)
    assert Counter(
        map(bytes, values(read_warc(spark, f"{tmp_path}/out"), "record"))
    ) == Counter(records * 2)


@pytest.mark.parametrize("share_bytes", [700, 3000])
def test_nested_records_are_read_intact_across_file_splits(
    spark, tmp_path, session_settings, share_bytes
):
    session_settings({"spark.sql.files.maxPartitionBytes": str(share_bytes)})
    nested = response(1, b"\r\n\r\n" + b"".join(map(response, range(10, 25))))
    # An inner record whose declared length exceeds its actual size must not consume data past the outer record.
    truncated = response(2, b"x" * 5000)[:-4900] + b"\r\n\r\n"
    records = [
        nested,
        response(3),
        response(4, b"\r\n\r\n" + nested + truncated),
        response(5),
        nested,
        nested,
    ]
    for name in ("a", "b"):
        (tmp_path / f"{name}.warc").write_bytes(b"".join(records))
    assert Counter(
        map(bytes, values(read_warc(spark, str(tmp_path)), "record"))
    ) == Counter(records * 2)


def test_writes_derivatives_from_split_and_multi_member_gzip_files(
    spark, tmp_path, session_settings
):
    session_settings({"spark.sql.files.maxPartitionBytes": "3000"})
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl/a.warc").write_bytes(b"".join(map(response, range(20))))
    (tmp_path / "crawl/b.warc.gz").write_bytes(
        b"".join(gzip.compress(response(number)) for number in range(20, 30))
    )
    write_derivatives(read_warc(spark, f"{tmp_path}/crawl"), f"{tmp_path}/out")
    for folder, warc_type in (("wat", "metadata"), ("wet", "conversion")):
        records = values(read_warc(spark, f"{tmp_path}/out/{folder}"), "record")
        record_headers = [parse_message(bytes(record)).values for record in records]
        reference_counts = Counter(
            (fields["warc-type"], fields["warc-refers-to"]) for fields in record_headers
        )
        assert reference_counts == {
            (warc_type, f"<urn:test:{number}>"): 1 for number in range(30)
        }
