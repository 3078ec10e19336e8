"""Tests for license signatures on synthetic statements, and for base phrases against a brute-force scan."""

from collections import Counter

import pyarrow as pa
import pytest

from stationlake.llm import queries
from stationlake.llm.licenses import (
    CONFIDENCE_BY_KIND,
    LicenseScanner,
    read_signatures,
    scan_licenses,
)
from stationlake.llm.words import LOWERCASE_PUNCTUATION_SPLIT_TABLE, split_words
from tests.llm import brute_force
from tests.llm.corpora import documents

BASE_SIGNATURES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
SCANNER = LicenseScanner(read_signatures())


def get_unsuppressed_labels(text, scanner=SCANNER):
    (findings,) = scanner.detect(
        split_words(pa.array([text]), LOWERCASE_PUNCTUATION_SPLIT_TABLE)
    )
    return [finding["label"] for finding in findings if not finding["suppressed"]]


def test_base_phrase_positions_match_brute_force_scan(spark, corpus):
    expected = Counter()
    for doc_id, text in corpus.documents:
        terms = brute_force.terms(text)
        phrases = (
            (pos, " ".join(ngram))
            for size in (2, 4)
            for pos, ngram in enumerate(brute_force.windows(terms, size))
        )
        label_by_pos = {
            pos: BASE_SIGNATURES[phrase]
            for pos, phrase in phrases
            if phrase in BASE_SIGNATURES
        }
        pos_bounds = min(label_by_pos, default=None), max(label_by_pos, default=None)
        expected[
            doc_id,
            len(terms),
            len(label_by_pos),
            *pos_bounds,
            ",".join(sorted(set(label_by_pos.values()))),
        ] += 1

    rows = queries.license_findings(spark, corpus.folder).collect()
    assert Counter(row[:6] for row in rows) == expected and any(
        row.n_base for row in rows
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert all(0 < row.score <= 1 if row.labels else row.score == 0 for row in rows)


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Released under the MIT\nLicense.", ["mit"]),
        ("Licensed under CC BY-NC-SA 4.0; photos CC BY.", ["cc-by-nc-sa", "cc-by"]),
        ("the GNU General Public License, version 3", ["gpl-3.0"]),
        ("GNU Lesser General Public License v2.1", ["lgpl-2.1"]),
        ("// SPDX-License-Identifier: MIT-0", ["mit-0"]),
        ("https://creativecommons.org/licenses/by-nd/4.0/", ["cc-by-nd"]),
        ("This is not licensed under the MIT License.", ["none"]),
        ("Tous droits réservés. All rights reserved.", ["all-rights-reserved"] * 2),
        ("Please submit license forms, acc by Friday, to Apache Junction.", []),
    ],
)
def test_most_specific_match_takes_precedence(text, labels):
    assert get_unsuppressed_labels(text) == labels


def test_overlaps_are_resolved_by_priority_containment_and_order():
    signature_table = "low mention a a b c d\nhigh tag b b\nleft name x x y\nright name y y z\ntwin name y y z\ninner name z z"
    assert get_unsuppressed_labels(
        "a b c d x y z", LicenseScanner(read_signatures(signature_table))
    ) == ["high", "left", "right"]


def test_pattern_requires_its_keywords_and_does_not_match_across_texts():
    assert (
        get_unsuppressed_labels(
            "open sesame",
            LicenseScanner(read_signatures("door name open+key open sesame")),
        )
        == []
    )
    assert SCANNER.detect(
        split_words(
            pa.array(["license mit", "license mit"]), LOWERCASE_PUNCTUATION_SPLIT_TABLE
        )
    ) == [[], []]


def test_signature_table_is_well_formed():
    signatures = read_signatures()
    assert len({signature.pattern for signature in signatures}) == len(signatures) > 250
    for signature in signatures:
        assert signature.kind in CONFIDENCE_BY_KIND and all(
            keyword in signature.pattern for keyword in signature.keywords
        )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
