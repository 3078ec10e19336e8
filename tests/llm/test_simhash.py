"""Check SimHash grouping and the trie self-join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

from stationlake.llm import queries
from stationlake.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    trie_self_join,
)
from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    count_row_occurrences,
    documents,
    generate_text,
)


def test_groups_match_brute_force(spark, corpus):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force.simhash_groups(
            corpus.documents
        )
    ]
    assert count_row_occurrences(
        queries.simhash_groups(spark, corpus.folder)
    ) == Counter(expected)


def test_trie_join_finds_each_near_pair_once_including_in_split_clusters(spark):
    rng = random.Random(1)
    fingerprints = {
        0,
        1,
        2**63,
        2**64 - 1,
        2**63 - 1,
        *(rng.getrandbits(64) for _ in range(200)),
    }
    for centre, size in ((0, 300), (rng.getrandbits(64), 40)):
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
            for _ in range(size)
        }
    signed_rows = [(value - (value >> 63 << 64),) for value in fingerprints]

    pairs = trie_self_join(
        make_df(spark, "fingerprint long", [*signed_rows, *signed_rows, (None,)]),
        3,
        task_leaves=200,
    ).collect()
    expected = [
        (a, b, (a ^ b).bit_count())
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= 3
    ]
    assert (
        sorted((a % 2**64, b % 2**64, distance) for a, b, distance in pairs) == expected
    )


def test_removes_transitive_near_duplicates_and_exact_duplicates(spark):
    chain, words = [], generate_text(1, 1500).split()
    for step in range(60):
        words[step * 20] = "changed"
        if not chain or (
            brute_force.simhash(" ".join(words)) ^ brute_force.simhash(chain[-1])
        ).bit_count() in (1, 2):
            chain.append(" ".join(words))
        words = chain[-1].split()
    assert (
        brute_force.simhash(chain[0]) ^ brute_force.simhash(chain[-1])
    ).bit_count() > 2

    duplicate_rows = [
        (3, "a b"),
        (3, "a b"),
        (None, "A  b"),
        (None, "no id"),
        (None, "no id"),
        (5, None),
        (6, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*enumerate(chain, start=10), *duplicate_rows])
    )
    assert count_row_occurrences(deduplicated_df) == Counter(
        (*row, *CONFLICTING_COLUMNS)
        for row in [(10, chain[0]), (3, "a b"), (None, "no id"), (5, None)]
    )


def test_large_duplicate_group_is_spread_across_tasks(spark, session_settings):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    duplicates_df = documents(
        spark, [(doc_id, generate_text(0, 20)) for doc_id in range(5, 405)]
    )
    groups_df = find_near_duplicate_groups(duplicates_df).selectExpr(
        "component_id", "spark_partition_id() AS task"
    )
    assert count_row_occurrences(groups_df, "component_id") == {(5,): 400}
    assert max(count_row_occurrences(groups_df).values()) < 200
