"""Detects benchmark contamination by searching a positional index of the corpus for benchmark items.

Every input row produces a result, including duplicates and rows with a null doc_id. Null text has zero words.
Benchmark rows that share an item_id form one item; rows with a null item_id still count as contamination, but
are not listed in the results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from stationlake.llm.documents import to_keyed_documents, from_keyed_documents
from stationlake.llm.positional_index import (
    WINDOW_WORDS,
    build_index,
    get_indexed_documents,
    search,
)
from stationlake.sources.storage import Scratch, materialize

# Maximum number of extra words a proximity match allows between the words of a window.
SLOP_WORDS = 2


def contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = SLOP_WORDS,
) -> DataFrame:
    """Return one row (key, doc_id, n_words, n_hit, item_ids, near_item_ids) per document in a materialized index.

    ``n_hit`` counts the words covered by exact matches of benchmark windows. ``item_ids`` lists the items with an
    exact match, and ``near_item_ids`` the items with only proximity matches; both are sorted lexicographically.
    """
    is_exact = col("exact")
    spans = collect_set(
        when(is_exact, struct("start", (col("start") + col("length")).alias("end")))
    )
    exact_item_ids = collect_set(when(is_exact, col("item_id")))
    hits = (
        search(index, benchmark, window, slop)
        .groupBy("segment", "slot")
        .agg(
            _count_covered_words(sort_array(spans)).alias("n_hit"),
            sort_array(exact_item_ids).alias("item_ids"),
            sort_array(array_except(collect_set("item_id"), exact_item_ids)).alias(
                "near_item_ids"
            ),
        )
    )
    item_id_cols = [
        coalesce(name, array()).alias(name) for name in ("item_ids", "near_item_ids")
    ]
    joined = get_indexed_documents(index).join(hits, ["segment", "slot"], "left")
    return joined.select(
        "key",
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        *item_id_cols
    )


def scan_for_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = SLOP_WORDS,
) -> DataFrame:
    """Run ``contamination`` on unindexed documents, materializing a temporary index for the search."""
    with Scratch(docs.sparkSession) as scratch:
        index = scratch.materialize(build_index(docs), "postings")
        return materialize(
            contamination(index, benchmark, window, slop), "contamination"
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain an exact match of any benchmark window, preserving all columns."""
    contaminated = (
        scan_for_contamination(docs, benchmark, window, slop=0)
        .filter("n_hit > 0")
        .select("key")
    )
    return from_keyed_documents(
        to_keyed_documents(docs).join(
            materialize(contaminated, "contaminated"), "key", "left_anti"
        ),
        docs,
    )


def _count_covered_words(sorted_spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        covered = acc["covered"] + max_end - greatest(acc["reach"], span["start"])
        return struct(covered.alias("covered"), max_end.alias("reach"))

    return aggregate(
        sorted_spans, expr("struct(0L AS covered, 0L AS reach)"), merge_span
    )["covered"]
