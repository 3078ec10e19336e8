"""End-to-end CLI tests that feed each command's output to the next. All pages, texts and turns are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from stationlake.llm.cli import main
from stationlake.llm.warc import build_record, read_warc
from tests.builders import make_df
from tests.llm.corpora import generate_text


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command and returns its output directory, which is named after the command."""

    def run_command(command: str, input_path: str, *options: str) -> str:
        main([command, input_path, str(tmp_path / command), *options], spark)
        return str(tmp_path / command)

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    """Return a function that writes rows as Parquet and returns the output directory."""

    def write_parquet(name: str, ddl: str, rows: list[tuple]) -> str:
        make_df(spark, ddl, rows).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_parquet


def test_pipeline_converts_pages_to_training_sequences(spark, run, stored):
    first, second, contaminated, abusive = (
        " ".join(generate_text(seed, 70).split()) for seed in range(4)
    )
    texts = [
        first,
        first,
        f"{first} {second}",
        "too short",
        contaminated,
        f"{abusive} you stupid idiot",
    ]
    rows = [
        (page_id, f"https://site{page_id}.example/", f"<nav>Home</nav><p>{text}")
        for page_id, text in enumerate(texts)
    ]
    benchmark_path = stored(
        "benchmark",
        "item_id long, text string",
        [(1, " ".join(contaminated.split()[5:20]))],
    )

    docs_path = run(
        "extract", stored("pages", "page_id long, url string, html string", rows)
    )
    docs_path = run(
        "dedup-passages",
        run("dedup-documents", run("filter", docs_path, "--drop-abusive")),
    )
    docs_path = run("decontaminate", docs_path, "--benchmark", benchmark_path)
    assert {
        row.doc_id: row.text for row in spark.read.parquet(docs_path).collect()
    } == {0: first, 2: second}

    sequences = spark.read.parquet(run("pack", docs_path, "--tokens", "128")).collect()
    assert all(
        len(sequence.ids) == 4 * sequence.n_tokens <= 4 * 128 for sequence in sequences
    )
    assert {
        segment.doc_id for sequence in sequences for segment in sequence.segments
    } == {0, 2}


def test_scores_documents_detects_licenses_and_refuses_to_overwrite_output(
    spark, run, stored
):
    docs_path = stored(
        "docs",
        "doc_id long, text string",
        [(1, generate_text(1, 80)), (2, "Under the MIT License")],
    )
    scores = spark.read.parquet(
        run("score", docs_path, "--model", run("train", docs_path))
    ).collect()
    assert {
        row.doc_id: row.n_tokens for row in scores if row.pseudo_log_likelihood < 0
    } == {1: 80, 2: 4}

    license_rows = spark.read.parquet(run("licenses", docs_path)).collect()
    assert {
        (row.doc_id, detection.label)
        for row in license_rows
        for detection in row.detections
    } == {(2, "mit")}
    with pytest.raises(AnalysisException, match="already exists"):
        run("licenses", docs_path)


def test_rotate_uses_specified_speaker_column(spark, run, stored):
    rows = [
        (1, turn, speaker, "hello") for turn, speaker in enumerate(["ana", "bo", "cy"])
    ]
    turns_path = stored(
        "turns", "conv_id long, turn int, who string, text string", rows
    )
    perspectives = spark.read.parquet(
        run("rotate", turns_path, "--speaker", "who")
    ).collect()
    assert sorted(row.perspective for row in perspectives) == ["ana", "bo", "cy"]


def test_derive_writes_wat_and_wet_from_warc(spark, run, tmp_path):
    headers = [
        ("WARC-Type", "response"),
        ("WARC-Record-ID", "<urn:page:1>"),
        ("WARC-Date", "2025-01-01T00:00:00Z"),
    ]
    http_response = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>plain words"
    (tmp_path / "crawl.warc").write_bytes(build_record(headers, http_response))
    output_dir = run("derive", str(tmp_path / "crawl.warc"))
    (wat_row,), (wet_row,) = (
        read_warc(spark, f"{output_dir}/{kind}").collect() for kind in ("wat", "wet")
    )
    assert all(
        b"WARC-Refers-To: <urn:page:1>" in row.record for row in (wat_row, wet_row)
    )
    assert b"plain words" in wet_row.record
