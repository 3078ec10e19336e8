"""Check SQL-expressible columns against independent DuckDB queries, on sample data and edge-case rows."""

import pytest

from stationlake.crosscheck import load_crosscheck_sql
from stationlake.llm import queries
from tests.compare import assert_same_rows, run_sql

QUERY_BY_STATEMENT = {
    "repeated_passage_removal": queries.repeated_passage_removal,
    "exact_benchmark_hits": queries.benchmark_contamination,
    "license_name_places": queries.license_findings,
    "text_measures": queries.quality_verdicts,
}


@pytest.mark.parametrize("statement", QUERY_BY_STATEMENT)
def test_query_matches_sql(spark, corpus, data_dir, statement):
    for folder in (corpus.folder, data_dir("sf0.01")):
        expected = run_sql(load_crosscheck_sql(statement), folder)
        assert_same_rows(
            QUERY_BY_STATEMENT[statement](spark, folder).select(*expected.column_names),
            expected,
        )
