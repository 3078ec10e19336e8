"""Check token IDs against the reference tokenizer, and sequence packing against its constraints and lower bound."""

import os
from collections import Counter
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stationlake.llm import queries
from stationlake.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from stationlake.llm.packing_plan import (
    fit_repeat_counts,
    enumerate_full_patterns,
    pack_residuals,
    plan_sequences,
)
from stationlake.llm.tokenizer import CachingTokenizer, read_tokenizer_definition
from tests.builders import make_df
from tests.llm.corpora import documents, generate_text

FRAGMENTS = [*"aZé日1 \n\t.,!'  　\u0085😀", "'s", "  ", "the", "<|endoftext|>"]


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_tokenizer_matches_reference_tokenizer(file_name):
    definition = read_tokenizer_definition(
        os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    )
    reference_tokenizer = Tokenizer.from_str(definition)
    caching_tokenizer = CachingTokenizer(definition)

    @settings(max_examples=200, deadline=None, database=None)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
            min_size=1,
        )
    )
    def assert_same_ids(texts):
        ids, offsets = caching_tokenizer.encode(pa.array(texts, pa.string()))
        expected = [
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_same_ids()


def test_packing_is_lossless_contiguous_and_near_lower_bound(spark, corpus):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    expected = Counter()
    for doc_id, text in corpus.documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        starts = [0, *range(len(ids) % 1024 or 1024, len(ids), 1024)]
        for piece, (start, piece_ids) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected[doc_id, piece, start, len(piece_ids), crc32(piece_ids)] += 1

    rows = sorted(
        queries.packed_pieces(spark, corpus.folder).collect(),
        key=lambda row: (row.sequence_id, row.offset),
    )
    assert Counter(row[:5] for row in rows) == expected
    for _, pieces in groupby(rows, lambda row: row.sequence_id):
        offsets, lengths = np.array([(row.offset, row.length) for row in pieces]).T
        assert (
            offsets.tolist() == (lengths.cumsum() - lengths).tolist()
            and lengths.sum() <= 1024
        )
    assert rows[-1].sequence_id + 1 <= 1.03 * sum(row.length for row in rows) / 1024


def test_assembled_sequences_decode_to_original_documents(spark):
    rows = [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(40)]
    pieces = {}
    for sequence in assemble_sequences(
        pack_pieces(tokenize_and_split(documents(spark, rows), capacity=32), 32)
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.n_tokens <= 32
        pieces |= {
            (seg.doc_id, seg.piece): ids[seg.offset : seg.offset + seg.length]
            for seg in sequence.segments
        }
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    for doc_id, text in rows:
        *ids, eos_id = (
            token for key in sorted(pieces) if key[0] == doc_id for token in pieces[key]
        )
        assert (tokenizer.decode(ids), eos_id) == (text, 2)


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            make_df(
                spark,
                "doc_id long, piece int, length long",
                [(1, 0, 33), (2, 0, None), (3, 0, 4)],
            ),
            32,
        )


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=40)
)
def test_plan_has_exactly_one_slot_per_piece(counts):
    histogram = np.array([0, *counts])
    slot_counts = np.zeros(len(counts) + 1, np.int64)
    for pattern, count in plan_sequences(histogram).items():
        assert count > 0 and sum(pattern) <= len(counts)
        np.add.at(slot_counts, list(pattern), count)
    assert slot_counts.tolist() == histogram.tolist()


def test_repeat_counts_satisfy_nonnegative_least_squares_optimality_conditions():
    histogram = np.random.default_rng(1).integers(0, 500, 49)
    weights = np.sqrt(np.arange(49) / 48)
    patterns = enumerate_full_patterns(np.arange(49) % 48 > 0)
    matrix = np.stack(
        [np.bincount(pattern, minlength=49) * weights for pattern in patterns], axis=1
    )
    repeat_counts = fit_repeat_counts(patterns, histogram, weights)
    gradient = matrix.T @ (histogram * weights - matrix @ repeat_counts)
    assert (
        repeat_counts.min() >= 0
        and gradient.max() < 1e-5
        and np.abs(gradient[repeat_counts > 0]).max() < 1e-5
    )


def test_plan_finds_perfect_packing_missed_by_best_fit():
    histogram = np.zeros(101, np.int64)
    histogram[[40, 33, 27]] = 6000
    assert plan_sequences(histogram) == {(40, 33, 27): 6000}
    assert pack_residuals(histogram).total() == 7000
