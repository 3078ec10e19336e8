"""Order-dependent operations on groups of any size, using balanced range partitions (segments)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from stationlake.sources.storage import materialize


def with_segments(
    df: DataFrame, order: Sequence[str], num_segments: int | None = None
) -> DataFrame:
    """Range-partition by ``order`` into roughly equal partitions and add the partition ID as ``segment``.

    Range boundaries are sampled, so they may differ between evaluations. Use the result only once, or
    materialize it. If ``num_segments`` is omitted, Spark chooses the number of segments.
    """
    partitioned = (
        df.repartitionByRange(num_segments, *order)
        if num_segments
        else df.repartitionByRange(*order)
    )
    return partitioned.withColumn("segment", spark_partition_id())


def with_preceding_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    order: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``amount`` within each ``group_cols`` group.

    An amount of 1 produces consecutive zero-based row numbers. Each segment (one per shuffle partition) is
    summed independently and then offset by the totals of the preceding segments.
    """
    prepared = df.withColumns(
        {"_group": struct(*(group_cols or [lit(0)])), "_amount": amount}
    )
    segmented = materialize(with_segments(prepared, [*group_cols, *order]), "segments")

    def sum_preceding(window: Window) -> Column:
        return coalesce(
            F.sum("_amount").over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    totals = segmented.groupBy("_group", "segment").agg(
        F.sum("_amount").alias("_amount")
    )
    offsets = totals.select(
        "_group",
        "segment",
        sum_preceding(Window.partitionBy("_group").orderBy("segment")).alias("_offset"),
    )
    local_sum = sum_preceding(Window.partitionBy("_group", "segment").orderBy(*order))
    return segmented.join(offsets, ["_group", "segment"]).select(
        *df.columns, (col("_offset") + local_sum).alias(output_col)
    )
