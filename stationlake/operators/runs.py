"""Helpers for consecutive-day runs (gaps and islands) and look-back windows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, explode, row_number, sequence, unix_date

from stationlake.functions.wall_time import (
    MICROS_PER_HOUR,
    period_index,
    to_wall_micros,
)

_SLICE_HOURS = 30 * 24


def consecutive_day_group_id(place_col: str, date_col: str) -> Column:
    """Return a group ID shared by all rows in a run of consecutive dates for a place."""
    return unix_date(date_col) - row_number().over(
        Window.partitionBy(place_col).orderBy(date_col)
    )


def with_time_slices(df: DataFrame, time_col: str, look_back_hours: int) -> DataFrame:
    """Split time series into 30-day slices to bound the size of windows partitioned by place and ``slice``.

    Rows near the end of a slice are duplicated into the next one so that look-back windows can include them.
    Also adds ``micros`` for ordering, and ``is_own``, which is false for the duplicated rows.
    """
    micros = col("micros")
    own_slice = period_index(micros, _SLICE_HOURS)
    last_slice = period_index(micros + look_back_hours * MICROS_PER_HOUR, _SLICE_HOURS)
    return (
        df.withColumn("micros", to_wall_micros(col(time_col)))
        .withColumn("slice", explode(sequence(own_slice, last_slice)))
        .withColumn("is_own", col("slice") == own_slice)
    )
