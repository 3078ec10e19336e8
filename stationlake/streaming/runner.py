"""Helpers for reading input tables as file streams and running ``foreachBatch`` queries."""

import json
import re
from collections.abc import Callable, Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationlake.sources import storage
from stationlake.sources.tables import INPUT_SCHEMAS

# By default, Spark ignores files modified more than a week before the newest file it has seen.
ALL_FILES_OPTIONS = {"maxFileAge": "365000d"}


def read_table_stream(
    spark: SparkSession, source_dir: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files in ``source_dir`` using the declared schema of the input table ``table``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table]).options(**ALL_FILES_OPTIONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def start_foreach_batch(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
    files_may_vanish: bool = False,
) -> StreamingQuery:
    """Run ``handle_batch`` on each micro-batch, resuming from ``checkpoint``.

    ``every`` is the trigger interval, such as ``"5 minutes"``. Without it, the query processes the available
    data and stops. Spark replays the last batch after a failure, so ``handle_batch`` must be idempotent.

    A replayed batch would silently skip any files deleted since the failure. This function raises
    ``FileNotFoundError`` instead, unless ``files_may_vanish`` is set.
    """
    spark = stream.sparkSession
    if not files_may_vanish:
        missing_files = [
            path
            for path in _list_uncommitted_files(spark, checkpoint)
            if not storage.exists(spark, path)
        ]
        if missing_files:
            raise FileNotFoundError(
                f"Lost before their batch was finished: {', '.join(sorted(missing_files))}"
            )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).foreachBatch(handle_batch).start()


def _list_uncommitted_files(spark: SparkSession, checkpoint: str) -> Iterator[str]:
    """Yield the files that the checkpoint lists for batches after the last committed one."""
    last_commit = max(
        map(int, storage.list_names(spark, f"{checkpoint}/commits")), default=None
    )
    # An offsets file has a version line and a metadata line, followed by one line per source.
    offsets = (
        []
        if last_commit is None
        else storage.read_text(spark, f"{checkpoint}/offsets/{last_commit}").split(
            "\n"
        )[2:]
    )
    for source in storage.list_names(spark, f"{checkpoint}/sources"):
        offset_match = (
            re.search(r'"logOffset":(\d+)', offsets[int(source)]) if offsets else None
        )
        committed_offset, log_dir = (
            int(offset_match[1]) if offset_match else -1
        ), f"{checkpoint}/sources/{source}"
        for name in storage.list_names(spark, log_dir):
            if int(name.removesuffix(".compact")) > committed_offset:
                lines = storage.read_text(spark, f"{log_dir}/{name}").split("\n")
                entries = (
                    json.loads(line) for line in lines if line.startswith('{"path":"')
                )
                yield from (
                    unquote(entry["path"])
                    for entry in entries
                    if entry["batchId"] > committed_offset
                )
