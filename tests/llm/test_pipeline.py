"""Tests for the corpus pipeline, using a synthetic corpus with one seeded case per stage."""

from pyspark.sql.functions import length

import corpus_pipeline
from stationlake.sources.storage import materialize
from tests.builders import make_df, values
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    count_row_occurrences,
    documents,
    generate_text,
)

PASSAGE = generate_text(100, 60)
QUESTION = generate_text(101, 15)
SEEDED_DOCUMENTS = [
    (1, f"{generate_text(1, 300)}\n{PASSAGE}"),
    *[(2, generate_text(2, 3000))] * 2,
    (3, generate_text(2, 3000).capitalize() + " indeed"),
    (4, f"{generate_text(4, 200)}\n{PASSAGE}\n{generate_text(40, 200)}"),
    (5, f"{generate_text(5, 300)} {QUESTION}"),
    (6, "buy now " * 100),
    (7, None),
    (8, ""),
    (None, generate_text(9, 80)),
]


def write_tables(spark, output_dir, doc_rows, benchmark_rows):
    docs_df = documents(spark, doc_rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    make_df(spark, "item_id long, text string", benchmark_rows).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{output_dir}/documents.parquet")


def test_each_stage_removes_its_seeded_case_and_preserves_schema(spark, tmp_path):
    source_df = docs_df = write_tables(
        spark, tmp_path, SEEDED_DOCUMENTS, [(1, QUESTION)]
    )
    doc_ids_per_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert docs_df.dtypes == source_df.dtypes
        doc_ids_per_stage.append(sorted(values(docs_df, "doc_id"), key=str))
    assert doc_ids_per_stage == [
        [1, 2, 2, 3, 4, 5, None],
        [1, 2, 4, 5, None],
        [1, 2, 4, 5, None],
        [1, 2, 4, None],
    ]

    expected = [
        SEEDED_DOCUMENTS[0],
        SEEDED_DOCUMENTS[1],
        (4, f"{generate_text(4, 200)}\n{generate_text(40, 200)}"),
        SEEDED_DOCUMENTS[-1],
    ]
    assert count_row_occurrences(docs_df) == {
        (doc_id, text, *CONFLICTING_COLUMNS, len(text)): 1 for doc_id, text in expected
    }
    assert set(
        values(corpus_pipeline.pack(spark, docs_df, str(tmp_path)), "doc_id")
    ) == {1, 2, 4, None}


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    ]
    assert packed_df.isEmpty()
