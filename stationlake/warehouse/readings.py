"""Deduplicate a log of typed readings, where several fetches may share a key, into rows for the silver tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, extract, hour, lit, minute

from stationlake.functions.wall_time import wall_time_literal
from stationlake.operators.dedupe import first_per_key
from stationlake.operators.sizing import (
    repartition_if_needed,
    estimate_tasks_for_df,
    estimate_tasks_for_row_count,
)
from stationlake.schemas import DAY_KEY, HOUR_KEY
from stationlake.sources.tables import read_table
from stationlake.warehouse.silver import (
    with_derived_day_columns,
    with_derived_hour_columns,
)
from stationlake.warehouse.store import Warehouse
from stationlake.warehouse.tables import DERIVED_DAY_TYPE, WEATHER_HOURLY, Table


def kept_hours(readings: DataFrame) -> DataFrame:
    """Deduplicate hourly readings by place and timestamp, keeping the first row loaded.

    The single shuffle co-locates the rows for each place and date, so a downstream daily aggregation shuffles one
    row per day instead of one per hour. Small inputs drop duplicates before the shuffle. That sorts whole file splits,
    so large inputs are instead range-partitioned by date, place and timestamp, which also splits up skewed places.
    """
    hourly_df = with_derived_hour_columns(readings)
    tasks = estimate_tasks_for_df(readings)
    if tasks > 1:
        dedup_key = ["weather_date", *HOUR_KEY]
        hourly_df = hourly_df.repartitionByRange(tasks, *dedup_key)
    else:
        dedup_key = [*DAY_KEY, *_time_of_day_key(col("recorded_at"))]
    return first_per_key(hourly_df, dedup_key, ["fetch_id"])


def _time_of_day_key(timestamp: Column) -> list[Column]:
    """Return key columns that are unique per time of day but hash all on-the-hour times to the same partition.

    The hour is encoded as an array of that many nulls, whose length affects comparisons but not the hash.
    """
    encoded_hour = array_repeat(lit(None).cast("boolean"), hour(timestamp))
    return [encoded_hour, minute(timestamp), extract(lit("SECOND"), timestamp)]


def kept_days(readings: DataFrame, tasks: int | None = None) -> DataFrame:
    """Deduplicate daily readings by place and date, keeping the first row loaded.

    A downstream join on place and date reuses the same ``tasks``, which defaults to an estimate for the readings alone.
    """
    daily_df = repartition_if_needed(
        readings, DAY_KEY, tasks or estimate_tasks_for_df(readings)
    )
    return with_derived_day_columns(first_per_key(daily_df, DAY_KEY, ["fetch_id"]))


def read_deduped_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the hourly readings in ``data_dir``."""
    return kept_hours(read_table(spark, data_dir, "hourly_readings"))


def read_deduped_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the daily readings in ``data_dir``."""
    return kept_days(read_table(spark, data_dir, "daily_readings"))


def get_latest_date(daily_df: DataFrame) -> DataFrame:
    """Return a single row with ``latest_date``, which is null if the input is empty."""
    return daily_df.agg(F.max("weather_date").alias("latest_date"))


def split_at_load_time(
    readings: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split readings into those loaded before ``cutoff`` and the rest, including those with a null load time."""
    is_before_cutoff = (col("loaded_at") < wall_time_literal(cutoff)).eqNullSafe(True)
    return readings.filter(is_before_cutoff), readings.filter(~is_before_cutoff)


def import_readings(warehouse: Warehouse, table: Table, readings: DataFrame) -> None:
    """Deduplicate a readings log and insert its new rows into a silver table, e.g. to migrate from another system."""
    incoming_count = readings.count()
    tasks = warehouse.tasks_to_merge(table, incoming_count)
    # Deduplication already range-partitions large hourly inputs by date and place.
    clustered = (
        table is WEATHER_HOURLY
        and estimate_tasks_for_row_count(warehouse.spark, incoming_count) > 1
    )
    warehouse.append_new(
        table,
        build_imported_rows(table, readings, tasks),
        clustered=clustered,
        tasks=tasks,
    )


def build_imported_rows(
    table: Table, readings: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Deduplicate readings and convert them to rows for a silver table.

    Load times are preserved. ``file_name``, ``record_id`` and the hourly ``is_daytime`` flag are null, as is any
    derived value that overflows its column type. ``tasks`` is passed to ``kept_days``.
    """
    if table is WEATHER_HOURLY:
        deduped_df = kept_hours(readings).withColumn(
            "is_daytime", lit(None).cast("boolean")
        )
    else:
        derived_columns = ("temperature_range_c", "daylight_duration_h")
        cast_exprs = {
            name: col(name).try_cast(DERIVED_DAY_TYPE) for name in derived_columns
        }
        deduped_df = kept_days(readings, tasks).withColumns(cast_exprs)
    return deduped_df.withColumns(
        {"file_name": lit(None).cast("string"), "record_id": lit(None).cast("bigint")}
    )
