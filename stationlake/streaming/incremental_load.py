"""Incrementally load batches into the warehouse as they land."""

import json

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stationlake.functions.clock import DEFAULT_TIME_ZONE
from stationlake.sources import storage
from stationlake.sources.landing import read_landed_files
from stationlake.streaming.runner import ALL_FILES_OPTIONS, start_foreach_batch
from stationlake.warehouse.loader import load_records
from stationlake.warehouse.store import Warehouse

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def start_incremental_load(
    warehouse: Warehouse,
    landing_dir: str,
    every: str | None = None,
    time_zone: str = DEFAULT_TIME_ZONE,
) -> StreamingQuery:
    """Load the batch folders and array files that have landed since the last run, in landing order.

    Records are deduplicated against the stored tables rather than in stream state. As a result there is no
    watermark, data that arrives months late is still loaded, and replaying a batch is idempotent. A file that
    is deleted before it is loaded fails the stream, unless its batch has landed again.
    """
    spark = warehouse.spark
    checkpoint = f"{warehouse.location}/checkpoints/incremental_load"

    def load_batch(files: DataFrame, batch_id: int) -> None:
        # Persist the file list: when Spark replays a batch, it silently skips files that were deleted since.
        manifest_path = f"{checkpoint}/listed/{batch_id}"
        if not storage.exists(spark, manifest_path):
            storage.create_marker(
                spark, manifest_path, json.dumps([path for (path,) in files.collect()])
            )
        records = read_landed_files(
            spark,
            landing_dir,
            json.loads(storage.read_text(spark, manifest_path)),
            time_zone,
        )
        load_records(
            warehouse, storage.repartition_small_scan(records), arrived_at="landed_at"
        )

    reader = (
        spark.readStream.format("binaryFile")
        .schema(_LISTING_SCHEMA)
        .options(**ALL_FILES_OPTIONS)
    )
    listing = reader.load(landing_dir, recursiveFileLookup=True).select("path")
    return start_foreach_batch(
        listing, load_batch, checkpoint, every, files_may_vanish=True
    )
