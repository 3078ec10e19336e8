"""Detects license statements in documents using an ordered table of signatures.

A signature is a regular expression over normalized words, so it ignores case, punctuation and line breaks. As a
prefilter, it runs only on documents that contain all its keywords. Overlapping detections are resolved by priority
and containment. See ``license_signatures.txt`` for the table and its format.

Null text is treated as empty. Every input row produces a result, including duplicates and rows with a null doc_id.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from stationlake.llm.arrays import slice_batches, to_binary_array
from stationlake.llm.documents import texts
from stationlake.llm.words import LOWERCASE_PUNCTUATION_SPLIT_TABLE, Words, split_words

# Evidence kinds, highest priority first, each with the confidence that a match identifies the document's license.
CONFIDENCE_BY_KIND = {
    "denial": 0.0,
    "tag": 1.0,
    "text": 0.95,
    "url": 0.9,
    "versioned": 0.85,
    "name": 0.7,
    "base": 0.6,
    "mention": 0.3,
}

_PATTERN_MACROS = {
    "{v}": "(?: |)(?:v|v |ver |version |)",
    "{license}": "licen[cs]e",
    "{gpl}": "general public licen[cs]e",
}
_DETECTION_TYPE = pa.struct(
    {
        "label": pa.string(),
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "confidence": pa.float64(),
        "suppressed": pa.bool_(),
    }
)
_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "detections": pa.list_(_DETECTION_TYPE),
    }
)


class Signature(NamedTuple):
    """A regex over lowercase words separated by single spaces. Every match must contain all the keywords."""

    label: str
    kind: str
    keywords: tuple[str, ...]
    pattern: str


def read_signatures(table_text: str | None = None) -> list[Signature]:
    """Parse signatures from the text of a signature table, defaulting to the bundled table."""
    if table_text is None:
        table_text = (
            files(__package__)
            .joinpath("license_signatures.txt")
            .read_text(encoding="utf-8")
        )
    for macro, expansion in _PATTERN_MACROS.items():
        table_text = table_text.replace(macro, expansion)
    rows = (
        line.split(maxsplit=3)
        for line in map(str.strip, table_text.splitlines())
        if line and not line.startswith("#")
    )
    return [
        Signature(label, kind, tuple(keywords.split("+")), pattern)
        for label, kind, keywords, pattern in rows
    ]


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Return one row (doc_id, n_words, detections) per document, with detections sorted by position.

    Each detection has a label, kind, confidence, and zero-based word range [``start``, ``end``). It is
    ``suppressed`` if it overlaps an unsuppressed detection of higher priority, or is contained in one of equal
    priority. Ties on priority and range are resolved in favor of the earlier signature.
    """
    signature_table = read_signatures() if signatures is None else list(signatures)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(signature_table)
        for batch in slice_batches(batches):
            words = split_words(batch["text"], LOWERCASE_PUNCTUATION_SPLIT_TABLE)
            yield pa.record_batch(
                [batch["doc_id"], words.counts, scanner.detect(words)], schema=_SCHEMA
            )

    return texts(docs).mapInArrow(scan_batches, from_arrow_schema(_SCHEMA))


class LicenseScanner:
    """Matches license signatures against a batch of tokenized texts."""

    def __init__(self, signatures: Sequence[Signature]):
        self._signatures = signatures
        self._priorities = [
            list(CONFIDENCE_BY_KIND).index(signature.kind) for signature in signatures
        ]
        self._patterns = [
            re.compile(f"(?<![^ ])(?:{signature.pattern}) ".encode())
            for signature in signatures
        ]
        self._keywords = sorted(
            {keyword for signature in signatures for keyword in signature.keywords}
        )
        self._gated_by = defaultdict(list)
        for signature_idx, signature in enumerate(signatures):
            self._gated_by[signature.keywords[0]].append(signature_idx)

    def detect(self, words: Words) -> list[list[dict]]:
        """Return the detections for each text in the batch."""
        detections: list[list[dict]] = [[] for _ in words.counts]
        for row, row_keywords in self._keywords_present(words).items():
            offsets = words.offsets[words.bounds[row] : words.bounds[row + 1] + 1]
            matches = [
                (signature_idx, *np.searchsorted(offsets, match.span()).tolist())
                for keyword in row_keywords
                for signature_idx in self._gated_by[keyword]
                if row_keywords.issuperset(self._signatures[signature_idx].keywords)
                for match in self._patterns[signature_idx].finditer(
                    words.data, offsets[0], offsets[-1]
                )
            ]
            detections[row] = sorted(
                self._resolve(matches, len(offsets)),
                key=lambda detection: detection["start"],
            )
        return detections

    def _keywords_present(self, words: Words) -> dict[int, set[str]]:
        keywords = pa.array(
            [f"{keyword} " for keyword in self._keywords], pa.large_binary()
        )
        keyword_indices = pc.index_in(
            to_binary_array(words.data, words.offsets), keywords
        )
        rows = (
            np.searchsorted(
                words.bounds,
                pc.indices_nonzero(keyword_indices.is_valid()).to_numpy().astype(int),
                "right",
            )
            - 1
        )
        keywords_by_row = defaultdict(set)
        for row, keyword_idx in zip(
            rows.tolist(), keyword_indices.drop_null().to_pylist()
        ):
            keywords_by_row[row].add(self._keywords[keyword_idx])
        return keywords_by_row

    def _resolve(
        self, matches: list[tuple[int, int, int]], n_words: int
    ) -> Iterator[dict]:
        """Resolve overlaps, processing matches by priority, then left to right, then longest first."""
        priority_by_word = np.full(n_words, len(CONFIDENCE_BY_KIND), np.int8)
        max_end_by_kind = dict.fromkeys(CONFIDENCE_BY_KIND, 0)
        sorted_matches = sorted(
            (self._priorities[signature_idx], start, -end, signature_idx)
            for signature_idx, start, end in matches
        )
        for priority, start, negated_end, signature_idx in sorted_matches:
            (label, kind, *_), end = self._signatures[signature_idx], -negated_end
            suppressed = end <= max_end_by_kind[kind] or bool(
                priority_by_word[start:end].min() < priority
            )
            if not suppressed:
                priority_by_word[start:end], max_end_by_kind[kind] = priority, end
            yield dict(
                zip(
                    _DETECTION_TYPE.names,
                    (label, kind, start, end, CONFIDENCE_BY_KIND[kind], suppressed),
                )
            )
