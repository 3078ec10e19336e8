"""Tests for restarting a stream when input files are missing."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stationlake.streaming.runner import read_table_stream, start_foreach_batch
from tests.builders import values


def test_restart_fails_until_missing_file_of_uncommitted_batch_is_restored(
    spark, tmp_path
):
    input_dir, processed_ids = tmp_path / "in box", []
    input_dir.mkdir()

    def write_input_file(fetch_id):
        pq.write_table(
            pa.table({"fetch_id": [fetch_id]}), input_dir / f"{fetch_id}.parquet"
        )
        return input_dir / f"{fetch_id}.parquet"

    def run_stream(
        batch_handler=lambda batch_df, _: processed_ids.extend(
            values(batch_df, "fetch_id")
        )
    ):
        stream_df = read_table_stream(spark, str(input_dir), "hourly_readings")
        start_foreach_batch(
            stream_df, batch_handler, str(tmp_path / "checkpoint")
        ).awaitTermination()

    def fail_batch(batch_df, batch_id):
        raise RuntimeError("made-up fault")

    committed_file = write_input_file(1)
    run_stream()
    committed_file.unlink()
    uncommitted_file = write_input_file(2)
    with pytest.raises(StreamingQueryException, match="made-up fault"):
        run_stream(fail_batch)
    uncommitted_file.unlink()
    with pytest.raises(FileNotFoundError, match=r"finished: [^,]*/2\.parquet$"):
        run_stream()
    write_input_file(2)
    run_stream()
    assert processed_ids == [1, 2]
