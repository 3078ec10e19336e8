"""Tests for decontamination and positional index search, checked against brute-force scans."""

import random
from collections import Counter

import numpy as np

from stationlake.llm import queries
from stationlake.llm.decontamination import drop_contaminated
from stationlake.llm.positional_index import build_index, search
from stationlake.sources.storage import materialize
from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.corpora import CONFLICTING_COLUMNS, count_row_occurrences, documents


def test_benchmark_hits_match_brute_force_scan(spark, corpus):
    expected = Counter()
    for (doc_id, text), (hit_positions, item_ids) in zip(
        corpus.documents, brute_force.find_benchmark_hits(*corpus[1:], size=10)
    ):
        items_digest = brute_force.digest(",".join(sorted(item_ids)))
        expected[
            doc_id,
            len(brute_force.terms(text)),
            len(hit_positions),
            len(item_ids),
            items_digest,
            bool(hit_positions),
        ] += 1
    assert (
        count_row_occurrences(
            queries.benchmark_contamination(spark, corpus.folder).drop("n_near_items")
        )
        == expected
    )


def test_posting_lists_decode_to_all_term_positions(spark):
    docs_df = make_df(
        spark,
        "doc_id long, text string",
        [(1, "To be, or not"), (2, None), (3, "to BE")],
    )
    posting_lists = (
        build_index(docs_df.coalesce(1))
        .filter("term IS NOT NULL")
        .select("term", "gaps")
        .collect()
    )
    positions = {
        bytes(term): np.frombuffer(gaps, "<u4").cumsum().tolist()
        for term, gaps in posting_lists
    }
    assert positions == {b"to": [0, 4], b"be": [1, 5], b"or": [2], b"not": [3]}


def find_minimal_matches(tokens, ngram, slop):
    def contains_subsequence(start, end):
        remaining = iter(tokens[start:end])
        return all(word in remaining for word in ngram)

    for start in range(len(tokens)):
        for end in range(
            start + len(ngram), min(start + len(ngram) + slop, len(tokens)) + 1
        ):
            if (
                contains_subsequence(start, end)
                and not contains_subsequence(start + 1, end)
                and not contains_subsequence(start, end - 1)
            ):
                yield start, end


def test_phrase_and_proximity_search_matches_brute_force_across_segments_and_blocks(
    spark,
):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("abcde", [6, 3, 2, 1, 1], k=rng.randrange(30))))
        for doc_id in range(60)
    ]
    items = [
        (item_id, " ".join(rng.choices("abcdef", k=rng.randint(1, 7))))
        for item_id in range(20)
    ]
    expected = {
        (doc_id, str(item_id), end - start == len(ngram), position)
        for doc_id, text in rows
        for item_id, item_text in items
        for ngram in brute_force.windows(
            item_text.split(), min(4, len(item_text.split()))
        )
        for start, end in find_minimal_matches(text.split(), ngram, slop=2)
        for position in range(start, end)
    }

    index_df = materialize(
        build_index(documents(spark, rows), segment_bytes=300), "index"
    )
    spans = search(
        index_df,
        make_df(spark, "item_id long, text string", items),
        window=4,
        slop=2,
        block_bytes=160,
    ).collect()
    actual = [
        (s.doc_id, s.item_id, s.exact, position)
        for s in spans
        for position in range(s.start, s.start + s.length)
    ]
    assert sorted(actual) == sorted(expected)


def test_drops_only_contaminated_rows_when_ids_are_duplicated_or_null(spark):
    clean_rows = [
        (1, "the red"),
        (2, "fox ran"),
        (None, "red old fox"),
        (3, None),
        (3, None),
    ]
    benchmark_df = make_df(
        spark, "item_id long, text string", [(None, "Red fox"), (1, None)]
    )
    decontaminated_df = drop_contaminated(
        documents(spark, [*clean_rows, (1, "a RED-fox"), (None, "red fox")]),
        benchmark_df,
    )
    assert count_row_occurrences(decontaminated_df) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in clean_rows
    )
