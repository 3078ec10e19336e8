"""Compact the small files that daily and late-arriving loads leave in the silver tables."""

import logging
from itertools import accumulate

from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod

from stationlake.functions.dates import is_in_dates
from stationlake.warehouse.store import Warehouse
from stationlake.warehouse.tables import Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact_table(
    warehouse: Warehouse, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Rewrite the date partitions that have too many files for their size, and return the superseded directories.

    Rows are copied unchanged into new directories, which are then committed with a single marker, so compaction
    is atomic. Nothing is deleted, so readers of the old files are unaffected. A partition is not rewritten again
    until a load has appended to it.
    """
    if target_bytes < 1:
        raise ValueError("The target file size must be positive")
    relocations = warehouse.relocations(table)
    file_counts = {}
    for day, file_sizes in warehouse.files_by_date(table).items():
        num_files = -(-sum(file_sizes.values()) // target_bytes)
        if len(file_sizes) > max(
            num_files, relocations[day].files if day in relocations else 0
        ):
            file_counts[day] = num_files
    if not file_counts:
        return []

    # Assign each date a range of tasks. Each task writes one file, and a place's rows for a date share a file.
    task_ranges_sql = ", ".join(
        f"DATE'{day}', array({first_task}, {num_files})"
        for (day, num_files), first_task in zip(
            file_counts.items(), accumulate(file_counts.values(), initial=0)
        )
    )
    task_range = expr(f"map({task_ranges_sql})[{table.partition}]")
    task_id = task_range[0] + pmod(F.hash(table.cluster_by), task_range[1])
    rows = warehouse.read_fresh(table).filter(is_in_dates(table.partition, file_counts))
    repartitioned = rows.repartitionById(
        sum(file_counts.values()), task_id
    ).sortWithinPartitions(table.partition, *table.key)

    superseded_dirs = [
        directory
        for day, directory in warehouse.date_folders(table).items()
        if day in file_counts
    ]
    warehouse.relocate(table, repartitioned)
    log.info(
        "Compacted %d dates of %s into at most %d files",
        len(file_counts),
        table.name,
        sum(file_counts.values()),
    )
    return superseded_dirs
