"""Corpus fixture for the training-data queries: the smallest sample dataset plus edge-case rows."""

from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from tests.builders import make_arrow_table
from tests.conftest import get_sample_folder
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, Document, generate_text

EDGE_CASE_BENCHMARK_ITEMS = [
    (1000, None),
    (1001, "?!"),
    (1002, "two words"),
    (1003, "echo " * 12),
    (99, "TWO"),
    (99, generate_text(9013, 20)),
]


class Corpus(NamedTuple):
    folder: str
    documents: list[Document]
    benchmark: list[Document]


@pytest.fixture(scope="session")
def corpus(tmp_path_factory: pytest.TempPathFactory) -> Corpus:
    """Write the documents and benchmark tables, and return their directory and rows."""
    corpus_dir = tmp_path_factory.mktemp("corpus")

    def write_extended_table(
        name: str, id_column: str, extra_rows: list[Document]
    ) -> list[Document]:
        sample = pq.read_table(f"{get_sample_folder('sf0.001')}/{name}.parquet")
        rows = [
            *zip(sample[id_column].to_pylist(), sample["text"].to_pylist()),
            *extra_rows,
        ]
        records = ({id_column: row_id, "text": text} for row_id, text in rows)
        pq.write_table(
            make_arrow_table(f"{id_column} long, text string", records),
            corpus_dir / f"{name}.parquet",
        )
        return rows

    benchmark = write_extended_table("benchmark", "item_id", EDGE_CASE_BENCHMARK_ITEMS)
    return Corpus(
        str(corpus_dir),
        write_extended_table("documents", "doc_id", EDGE_CASE_DOCUMENTS),
        benchmark,
    )
