"""Near-duplicate document detection using SimHash (Charikar, 2002) and a binary trie self-join.

Distinct fingerprints form the leaves of a trie whose nodes are bit prefixes. The join traverses pairs of nodes,
accumulates the Hamming distance between their prefixes, and prunes a pair once it exceeds the threshold. Spark
joins handle the upper levels until both subtries of a pair are small; a single task then traverses the rest.
To limit skew, dense clusters of fingerprints are therefore split further, and exact duplicates share one leaf.

Null texts and texts without words get fingerprint zero and match like any other. Duplicate rows get equal results.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
)

from stationlake.llm.arrays import concat_ranges, slice_batches
from stationlake.llm.documents import (
    DOCUMENT_KEY_TYPE,
    to_keyed_documents,
    from_keyed_documents,
)
from stationlake.llm.words import LOWERCASE_WHITESPACE_SPLIT_TABLE, Words, split_words
from stationlake.operators.combine import create_local_df
from stationlake.operators.components import connected_components
from stationlake.operators.salting import salted_lookup
from stationlake.sources.storage import materialize

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Maximum number of leaves in a subtrie assigned to a task. Each leaf needs about 300 bytes of memory.
LEAVES_PER_TASK = 100_000

_LEVELS_PER_JOIN = 4
_BATCH_SIZE = 1 << 16


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Compute SimHash fingerprints, returning one (key, doc_id, fingerprint) row per document.

    A bit is set if it is set in the XXH64 hash of more than half of the text's shingles. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            fingerprints = _simhash(
                split_words(batch["text"], LOWERCASE_WHITESPACE_SPLIT_TABLE),
                shingle_words,
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints)
            )

    keyed_docs = to_keyed_documents(docs).drop("others")
    return keyed_docs.mapInArrow(
        fingerprint_batches, f"key {DOCUMENT_KEY_TYPE}, doc_id long, fingerprint long"
    )


def trie_self_join(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    task_leaves: int = LEAVES_PER_TASK,
) -> DataFrame:
    """Return one (a, b, distance) row per pair of distinct fingerprints within Hamming distance ``max_distance``."""
    if task_leaves < 1 or max_distance < 0:
        raise ValueError(
            "task_leaves must be positive, and max_distance must not be negative"
        )
    leaves = materialize(
        fingerprints.select("fingerprint").dropna().distinct(), "trie-leaves"
    )
    pairs = create_local_df(
        leaves.sparkSession, "left long, right long, errors int", [(0, 0, 0)]
    )
    fits_in_task = col("leaves") <= task_leaves
    assignments = []
    for depth in range(_LEVELS_PER_JOIN, FINGERPRINT_BITS + 1, _LEVELS_PER_JOIN):
        node_leaves = leaves.withColumn(
            "node", shiftrightunsigned("fingerprint", FINGERPRINT_BITS - depth)
        )
        expanded = materialize(
            _expand_node_pairs(pairs, node_leaves, max_distance), "trie-pairs"
        )
        task_nodes = expanded.filter(fits_in_task).withColumn(
            "node", explode(array_distinct(array("left", "right")))
        )
        assignments.append(
            node_leaves.join(task_nodes, "node")
            .withColumn("depth", lit(depth))
            .drop("node", "leaves")
        )
        pairs = expanded.filter(~fits_in_task)
        if pairs.isEmpty():
            break

    def join_group(group: pa.Table) -> pa.Table:
        return _join_subtries(group, max_distance)

    subtries = reduce(DataFrame.unionByName, assignments).groupBy(
        "depth", "left", "right", "errors"
    )
    return subtries.applyInArrow(join_group, "a long, b long, distance int")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicates, returning one (key, doc_id, fingerprint, component_id, is_first) row per document.

    ``component_id`` is the smallest doc_id in the connected component, and ``is_first`` flags that document. Null
    doc_ids sort last, so ``component_id`` is null only if every doc_id in the group is null. Lookups are salted
    to spread large groups across tasks.
    """
    fingerprints = materialize(
        fingerprint_documents(docs, shingle_words), "fingerprints"
    )
    edges = trie_self_join(fingerprints, max_distance).select(
        lit(0).alias("graph"), "a", "b"
    )
    components = connected_components(edges).select(
        col("node").alias("fingerprint"), "component"
    )
    labelled = salted_lookup(fingerprints, components, "fingerprint", col("key"))
    members = materialize(
        labelled.withColumn("component", coalesce("component", "fingerprint")),
        "members",
    )

    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "key")
    representatives = members.groupBy("component").agg(F.min(sort_key).alias("first"))
    return salted_lookup(members, representatives, "component", col("key")).select(
        "key",
        "doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("key") == col("first.key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the first document of each group, with all its columns. Rows with equal id and text are deduplicated."""
    first_keys = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .filter("is_first")
        .select("key")
    )
    keyed_docs = to_keyed_documents(docs)
    row_num = row_number().over(Window.partitionBy("key").orderBy(to_json("others")))
    return from_keyed_documents(
        keyed_docs.withColumn("copy", row_num)
        .filter("copy = 1")
        .join(first_keys, "key", "left_semi"),
        docs,
    )


def _simhash(words: Words, shingle_words: int) -> np.ndarray:
    word_counts = words.counts
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    rows = np.repeat(np.arange(len(word_counts)), shingle_counts)
    bit_counts = np.zeros((len(word_counts), FINGERPRINT_BITS), np.int64)
    for offset in range(0, len(starts), _BATCH_SIZE):
        batch_rows = rows[offset : offset + _BATCH_SIZE]
        shingles = words.phrases(
            starts[offset : offset + _BATCH_SIZE],
            np.minimum(word_counts[batch_rows], shingle_words),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            "<u8",
            len(shingles),
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
            -1, FINGERPRINT_BITS
        )
        boundaries = np.flatnonzero(np.diff(batch_rows)) + 1
        for row, row_bits in zip(
            batch_rows[np.r_[0, boundaries]], np.split(bits, boundaries)
        ):
            bit_counts[row] += row_bits.sum(axis=0, dtype=np.int32)
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _expand_node_pairs(
    pairs: DataFrame, node_leaves: DataFrame, max_distance: int
) -> DataFrame:
    """Return pairs ``_LEVELS_PER_JOIN`` levels down within ``max_distance``, with the larger node's leaf count."""
    nodes = node_leaves.groupBy("node").agg(count("*").alias("leaves"))
    children_by_parent = nodes.groupBy(
        shiftrightunsigned("node", _LEVELS_PER_JOIN).alias("parent")
    ).agg(collect_list(struct("node", "leaves")).alias("children"))
    child_pairs = (
        pairs.join(children_by_parent.toDF("left", "lefts"), "left")
        .join(children_by_parent.toDF("right", "rights"), "right")
        .withColumn("a", explode("lefts"))
        .withColumn("b", explode("rights"))
    )
    differing_bits = (
        col("a.node").bitwiseXOR(col("b.node")).bitwiseAND((1 << _LEVELS_PER_JOIN) - 1)
    )
    return (
        child_pairs.filter("left != right OR a.node <= b.node")
        .select(
            col("a.node").alias("left"),
            col("b.node").alias("right"),
            (col("errors") + bit_count(differing_bits)).alias("errors"),
            greatest("a.leaves", "b.leaves").alias("leaves"),
        )
        .filter(col("errors") <= max_distance)
    )


def _join_subtries(group: pa.Table, max_distance: int) -> pa.Table:
    """Find the matching leaves under one node pair. Each node is represented as a range of the sorted leaves."""
    depth, left, right, prefix_distance = (
        group[name][0].as_py() for name in ("depth", "left", "right", "errors")
    )
    leaves = np.sort(group["fingerprint"].to_numpy().view(np.uint64))
    cumulative_ones = np.zeros((FINGERPRINT_BITS, len(leaves) + 1), np.int32)
    for level in range(depth, FINGERPRINT_BITS):
        cumulative_ones[level, 1:] = np.cumsum(
            (leaves >> (FINGERPRINT_BITS - 1 - level)) & 1
        )

    left_end = np.count_nonzero((leaves ^ leaves[0]) >> (FINGERPRINT_BITS - depth) == 0)
    root = [0, left_end, 0 if left == right else left_end, len(leaves), prefix_distance]
    stack = [(depth, np.array(root, np.int32)[:, None])]
    matches = []
    while stack:
        level, pairs = stack.pop()
        # When both nodes have a single leaf, skip the remaining levels and compute the Hamming distance directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        leaf_pairs = leaves[pairs[[0, 2]].compress(is_leaf_pair, axis=1)]
        distance = np.bitwise_count(leaf_pairs[0] ^ leaf_pairs[1])
        matches.append(leaf_pairs[:, (distance > 0) & (distance <= max_distance)])
        if not is_leaf_pair.all():
            children = _descend_one_level(
                pairs.compress(~is_leaf_pair, axis=1),
                cumulative_ones[level],
                max_distance,
            )
            stack += [
                (level + 1, children[:, i : i + _BATCH_SIZE])
                for i in range(0, children.shape[1], _BATCH_SIZE)
            ]
    a, b = np.concatenate(matches, axis=1)
    distance = np.bitwise_count(a ^ b).astype(np.int32)
    return pa.table(
        {"a": a.astype(np.int64), "b": b.astype(np.int64), "distance": distance}
    )


def _descend_one_level(
    pairs: np.ndarray, cumulative_ones: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the non-empty child pairs within ``max_distance``. Siblings are paired only once."""
    a_begin, a_end, b_begin, b_end, prefix_distance = pairs
    a_split = a_end - (cumulative_ones[a_end] - cumulative_ones[a_begin])
    b_split = b_end - (cumulative_ones[b_end] - cumulative_ones[b_begin])
    children = []
    for a_bit, a_child in enumerate([(a_begin, a_split), (a_split, a_end)]):
        for b_bit, b_child in enumerate([(b_begin, b_split), (b_split, b_end)]):
            distance = prefix_distance + (a_bit != b_bit)
            non_empty = (a_child[0] < a_child[1]) & (b_child[0] < b_child[1])
            valid_indices = np.flatnonzero(
                non_empty & (a_child[0] <= b_child[0]) & (distance <= max_distance)
            )
            children.append(
                np.stack(
                    [column[valid_indices] for column in (*a_child, *b_child, distance)]
                )
            )
    return np.concatenate(children, axis=1)
