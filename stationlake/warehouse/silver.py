"""Build silver rows by exploding each fetch's parallel arrays into one typed row per place and hour or date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
)

from stationlake.functions.numbers import exact_sum
from stationlake.functions.weather import (
    daylight_hours,
    is_daytime,
    is_rainy,
    temperature_range,
    weather_description,
)
from stationlake.operators.combine import disable_broadcast
from stationlake.operators.dedupe import first_per_key
from stationlake.operators.sizing import repartition_if_needed
from stationlake.schemas import DAILY, DAY_KEY, HOUR_KEY, HOURLY, PLACE_COLUMNS, Block

_FETCH_COLUMNS = (
    "municipality_id",
    *PLACE_COLUMNS,
    "file_name",
    "record_id",
    "arrival",
)
_DEDUP_ORDER = ("arrival", "position")


def build_hourly_rows(fetches_df: DataFrame, tasks: int = 1) -> DataFrame:
    """Explode accepted fetches into one row per place and timestamp, keeping the first to arrive.

    ``is_daytime`` uses the sunrise and sunset that the same fetch reports for the row's date.
    If ``tasks`` is greater than 1, the exploded rows are repartitioned by key before sorting.
    """
    recorded_at = col("element.recorded_at")
    day_index = (
        array_position("daily.weather_date", recorded_at.cast("date")) - 1
    ).cast("int")
    daytime_flag = is_daytime(
        recorded_at,
        get("daily.sunrise_at", "own_day"),
        get("daily.sunset_at", "own_day"),
    )
    exploded_df = (
        explode_block(fetches_df, HOURLY)
        .withColumn("own_day", day_index)
        .select(
            *_FETCH_COLUMNS, "position", "element.*", daytime_flag.alias("is_daytime")
        )
    )
    return with_derived_hour_columns(
        first_per_key(
            repartition_if_needed(exploded_df, HOUR_KEY, tasks), HOUR_KEY, _DEDUP_ORDER
        )
    )


def build_daily_rows(fetches_df: DataFrame, tasks: int = 1) -> DataFrame:
    """Explode accepted fetches into one row per place and date, keeping the first to arrive.

    Measures are the daily values reported by the weather service, not aggregates of the hourly data.
    If ``tasks`` is greater than 1, the exploded rows are repartitioned by key before sorting.
    """
    exploded_df = explode_block(fetches_df, DAILY).select(
        *_FETCH_COLUMNS, "position", "elevation_m", "element.*"
    )
    return with_derived_day_columns(
        first_per_key(
            repartition_if_needed(exploded_df, DAY_KEY, tasks), DAY_KEY, _DEDUP_ORDER
        )
    )


def with_derived_hour_columns(hourly_df: DataFrame) -> DataFrame:
    """Add ``weather_date`` and ``is_rainy``. The flag uses the rounded, stored amount, so 0.004 mm counts as dry."""
    return hourly_df.withColumns(
        {
            "weather_date": col("recorded_at").cast("date"),
            "is_rainy": is_rainy("precipitation_mm"),
        }
    )


def with_derived_day_columns(daily_df: DataFrame) -> DataFrame:
    """Add the temperature range, daylight hours and weather description."""
    return daily_df.withColumns(
        {
            "temperature_range_c": temperature_range(
                col("temperature_max_c"), col("temperature_min_c")
            ),
            "daylight_duration_h": daylight_hours(col("daylight_duration_s")),
            "weather_description": weather_description(col("weathercode")),
        }
    )


def with_daytime_flag(hourly_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Add ``is_daytime`` to hourly rows by joining daily rows on place and date; null if there is no match."""
    sun_times_df = disable_broadcast(
        daily_df.select(*DAY_KEY, "sunrise_at", "sunset_at")
    )
    flag = is_daytime(col("recorded_at"), col("sunrise_at"), col("sunset_at"))
    return (
        hourly_df.join(sun_times_df, list(DAY_KEY), "left")
        .withColumn("is_daytime", flag)
        .drop("sunrise_at", "sunset_at")
    )


def summarize_daily_coverage(hourly_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Summarize the hourly and daily silver data for each place and date present in either table."""
    count_columns = ["hour_count", "rainy_hours", "daytime_hours"]
    hourly_stats_df = hourly_df.groupBy(*DAY_KEY).agg(
        count("*").alias("hour_count"),
        count_if("is_rainy").alias("rainy_hours"),
        count_if("is_daytime").alias("daytime_hours"),
        exact_sum("temperature_c").alias("temperature_sum_c"),
    )
    daily_values_df = daily_df.select(
        *DAY_KEY,
        lit(True).alias("has_day"),
        "temperature_max_c",
        "precipitation_sum_mm",
        "weather_description",
    )
    return (
        hourly_stats_df.join(daily_values_df, list(DAY_KEY), "full")
        .fillna(0, count_columns)
        .fillna(False, ["has_day"])
    )


def explode_block(fetches_df: DataFrame, block: Block) -> DataFrame:
    """Explode a block into one row per fetch and timestamp, adding its ``position`` and an ``element`` struct of values."""
    arrays = (
        col(f"{block.name}.{series.column}").alias(series.column)
        for series in block.series
    )
    return fetches_df.select(
        "*", posexplode(arrays_zip(*arrays)).alias("position", "element")
    )
