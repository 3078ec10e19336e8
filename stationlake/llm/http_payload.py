"""Extracts the text, title and links from an archived HTTP response."""

import re
import zlib
from typing import NamedTuple

from stationlake.llm.html_tokens import (
    BLOCK_TAGS,
    OPEN,
    RAW,
    TEXT,
    parse_attributes,
    block_text,
    tokens,
)
from stationlake.llm.warc import Message

# Bodies that decompress beyond this limit raise an error, since they could exhaust a worker's memory.
MAX_DECOMPRESSED_BYTES = 256 << 20

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "base": "href",
    "form": "action",
    "img": "src",
    "link": "href",
}
_CHUNK_HEADER_RE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})(?:[ \t;][^\n]*)?\r?\n")
_CHARSET_RE = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    b"\xef\xbb": b"utf-8-sig",
    b"\xff\xfe": b"utf-16",
    b"\xfe\xff": b"utf-16",
}


class UnreadablePayloadError(ValueError):
    """Raised when the body cannot be decoded to text. The message is a short reason code."""


class ParsedContent(NamedTuple):
    """The visible text of a response, one line per block, and the metadata from its markup."""

    text: str
    title: str | None = None
    metas: tuple[dict[str, str], ...] = ()
    links: tuple[dict[str, str], ...] = ()


def dechunk_body(response: Message) -> bytes:
    """Decode chunked transfer encoding. Crawlers often dechunk the body but keep the header, which is tolerated."""
    if "chunked" not in response.values.get("transfer-encoding", "").lower():
        return response.body
    chunks, offset = [], 0
    while (header := _CHUNK_HEADER_RE.match(response.body, offset)) and (
        size := int(header[1], 16)
    ):
        offset = min(header.end() + size, len(response.body))
        chunks.append(response.body[header.end() : offset])
    return b"".join(chunks) if header or chunks else response.body


def parse_content(response: Message) -> ParsedContent:
    """Parse an HTML or plain-text response. A missing media type defaults to HTML."""
    content_type = response.values.get("content-type") or "text/html"
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in _HTML_TYPES and not media_type.startswith("text/"):
        raise UnreadablePayloadError("not_text")
    text = _decode_body(
        _decompress_body(
            dechunk_body(response), response.values.get("content-encoding", "").lower()
        ),
        content_type,
    )
    return _parse_html(text) if media_type in _HTML_TYPES else ParsedContent(text)


def _decompress_body(body: bytes, content_encoding: str) -> bytes:
    if content_encoding in ("", "identity") or not body:
        return body
    if content_encoding not in ("gzip", "x-gzip", "deflate"):
        raise UnreadablePayloadError("unknown_content_encoding")
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        try:
            decompressed = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
        except zlib.error:
            continue
        if decompressor.unconsumed_tail:
            raise UnreadablePayloadError("inflates_too_far")
        return decompressed
    raise UnreadablePayloadError("bad_content_encoding")


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode using the first usable of: byte order mark, header charset, charset declared in the page, UTF-8."""
    declared_charsets = [
        *_CHARSET_RE.findall(content_type.encode()),
        *_CHARSET_RE.findall(body[:1024]),
    ]
    for charset in filter(None, [_BYTE_ORDER_MARKS.get(body[:2]), *declared_charsets]):
        try:
            return body.decode(charset.decode(), errors="replace")
        except (LookupError, UnicodeError):
            continue
    return body.decode(errors="replace")


def _parse_html(html: str) -> ParsedContent:
    blocks: list[list[str]] = [[]]
    title, metas, links = None, [], []
    for kind, tag, data in tokens(html):
        if kind == TEXT:
            blocks[-1].append(data)
        elif blocks[-1] and (tag in BLOCK_TAGS or tag == "br"):
            blocks.append([])
        if kind == RAW and tag == "title" and title is None:
            title = block_text([data])
        elif kind == OPEN and tag == "meta":
            metas.append(parse_attributes(data))
        elif (
            kind == OPEN
            and tag in _LINK_ATTRIBUTES
            and (url := parse_attributes(data).get(_LINK_ATTRIBUTES[tag]))
        ):
            links.append(
                {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
            )
    return ParsedContent(
        "\n".join(filter(None, map(block_text, blocks))),
        title,
        tuple(metas),
        tuple(links),
    )
