"""Shuffle partition sizing based on input volume.

Spark sizes scans and shuffles by compressed bytes. A reading takes a few bytes on disk but over a hundred in a sort
buffer or hash table, so a default-sized task would need gigabytes of memory.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 1_000_000

_MAX_FAN_OUT = 8


def estimate_task_count(spark: SparkSession, amount: int, per_task: int) -> int:
    """Return the number of tasks needed to process ``amount`` with at most ``per_task`` each.

    If more than one task is needed, the count is scaled up by at most ``_MAX_FAN_OUT`` times to use idle cores.
    """
    min_tasks = math.ceil(amount / per_task)
    return (
        max(
            min_tasks,
            min(spark.sparkContext.defaultParallelism, _MAX_FAN_OUT * min_tasks),
        )
        if min_tasks > 1
        else 1
    )


def estimate_tasks_for_row_count(spark: SparkSession, count: int) -> int:
    """Estimate the number of tasks needed to sort or aggregate ``count`` rows."""
    return estimate_task_count(spark, count, ROWS_PER_TASK)


def estimate_tasks_for_df(rows: DataFrame) -> int:
    """Estimate the number of tasks needed to sort or aggregate a DataFrame.

    Triggers a ``count()``, which reads no column data for a Parquet table.
    """
    return estimate_tasks_for_row_count(rows.sparkSession, rows.count())


def repartition_if_needed(
    rows: DataFrame, keys: Sequence[str], tasks: int
) -> DataFrame:
    """Hash-partition into ``tasks`` partitions so windows, aggregations and joins on ``keys`` need no further shuffle.

    Input that fits in one task is returned unchanged, since none of its partitions can be too large.
    """
    return rows.repartition(tasks, *keys) if tasks > 1 else rows
