"""Check substring deduplication against a brute-force index of all word windows."""

import random
import re
from collections import Counter

import pytest

from stationlake.llm import queries
from stationlake.llm.substring_dedup import (
    drop_repeated_passages,
    find_duplicate_passages,
    remove_duplicate_passages,
)
from tests.llm import brute_force
from tests.llm.corpora import CONFLICTING_COLUMNS, count_row_occurrences, documents


def test_removed_words_match_brute_force(spark, corpus):
    expected = Counter()
    for (doc_id, text), retained_words in zip(
        corpus.documents, brute_force.remove_repeated_passages(corpus.documents, 50)
    ):
        n_words = len(brute_force.words(text))
        expected[
            doc_id,
            n_words,
            n_words - len(retained_words),
            brute_force.digest(" ".join(retained_words)),
        ] += 1
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert (
        count_row_occurrences(queries.repeated_passage_removal(spark, corpus.folder))
        == expected
    )


@pytest.mark.parametrize("window, anchor_stretches", [(6, 10_000), (8, 60)])
def test_overlapping_and_periodic_repeats_match_brute_force_with_and_without_skewed_anchors(
    spark, window, anchor_stretches
):
    rng = random.Random(window)
    rows = [
        (
            doc_id,
            " ".join(rng.choices(["a", "aa", "b"], [5, 2, 1], k=rng.randrange(60))),
        )
        for doc_id in range(150)
    ]
    deduplicated_df = remove_duplicate_passages(
        documents(spark, rows), window, anchor_stretches
    )
    assert count_row_occurrences(deduplicated_df, "doc_id", "text") == Counter(
        enumerate(map(" ".join, brute_force.remove_repeated_passages(rows, window)))
    )


def test_preserves_whitespace_and_columns_and_shuffles_text_once(spark, capsys):
    rows = [
        (1, "a b c"),
        (2, " x\n\ty a\nb  c\nz\n"),
        (3, "a b c"),
        (4, "A b c"),
        (5, "q\na b c"),
        (6, None),
    ]
    deduplicated_df = drop_repeated_passages(documents(spark, rows), window=3)
    expected = [(1, "a b c"), (2, " x\n\ty z\n"), (4, "A b c"), (5, "q"), (6, None)]
    assert count_row_occurrences(deduplicated_df) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )

    deduplicated_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert (
        len(
            re.findall(
                r"- Exchange hashpartitioning\(key.*REPARTITION_BY_COL", final_plan
            )
        )
        == 1
    )
    assert "hashpartitioning(cast(key" not in final_plan


def test_reports_each_occurrence_with_its_first_doc_id(spark):
    rows = [(7, "x a b c y a b c"), (4, "a b c"), (9, "k l m k l m")]
    assert count_row_occurrences(
        find_duplicate_passages(documents(spark, rows), window=3)
    ) == Counter([(4, 0, 3, 4), (7, 1, 3, 4), (7, 5, 3, 4)])
