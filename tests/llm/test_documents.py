"""Tests for the document keys that map operator results back to input rows. All texts are synthetic."""

import pytest

from stationlake.llm.documents import to_keyed_documents, from_keyed_documents
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, count_row_occurrences, documents


@pytest.mark.parametrize("doc_id", ["NULL", "7"])
def test_distinct_texts_with_same_id_get_unique_keys(spark, doc_id):
    # A 32-bit hash would produce about ten collisions at this row count.
    docs_df = spark.range(300_000).selectExpr(
        f"CAST({doc_id} AS long) AS doc_id", "md5(CAST(id AS string)) AS text"
    )
    assert to_keyed_documents(docs_df).select("key.*").distinct().count() == 300_000


def test_round_trip_preserves_schema_and_rows(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    restored_df = from_keyed_documents(to_keyed_documents(docs_df), docs_df)
    assert restored_df.dtypes == docs_df.dtypes and count_row_occurrences(
        restored_df
    ) == count_row_occurrences(docs_df)
