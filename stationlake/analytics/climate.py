"""Climate aggregates for locations and provinces by month, hour of day and weather condition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    hour,
    trunc,
    try_divide,
    when,
)

from stationlake.functions.numbers import exact_mean, exact_sum, mean_from_totals
from stationlake.functions.weather import is_rainy
from stationlake.schemas import DAY_KEY


def _month_start_column() -> Column:
    return trunc("weather_date", "month").alias("month_start")


def _partial_mean_aggregates(*columns: str) -> list[Column]:
    """Return the partial sums and counts that ``_merge_partial_means`` combines into exact means at a coarser grain."""
    return [
        agg
        for name in columns
        for agg in (
            exact_sum(name).alias(f"{name}_sum"),
            count(name).alias(f"{name}_n"),
        )
    ]


def _merge_partial_means(column: str) -> Column:
    return mean_from_totals(F.sum(f"{column}_sum"), F.sum(f"{column}_n"))


def compute_monthly_rollup(daily_df: DataFrame) -> DataFrame:
    """Roll up monthly temperature and rainfall by location, province and nation, weighting all days equally."""
    location_months_df = daily_df.groupBy(
        _month_start_column(), "province", "municipality_id"
    ).agg(
        *_partial_mean_aggregates("temperature_max_c", "temperature_min_c"),
        count("*").alias("place_days"),
        F.max("temperature_max_c").alias("highest_c"),
        F.min("temperature_min_c").alias("lowest_c"),
        exact_sum("precipitation_sum_mm").alias("total_rain_mm"),
        count_if(is_rainy("precipitation_sum_mm")).alias("rainy_days"),
    )
    keys = ["month_start", "province", "municipality_id"]
    area_level = (
        when(grouping_id() == 0, "place")
        .when(grouping_id() == 1, "province")
        .otherwise("nation")
    )
    rollup_df = (
        location_months_df.withColumn("member_id", col("municipality_id"))
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            area_level.alias("area_level"),
            count_distinct("member_id").alias("places"),
            F.sum("place_days").alias("place_days"),
            _merge_partial_means("temperature_max_c").alias("avg_max_c"),
            F.max("highest_c").alias("highest_c"),
            _merge_partial_means("temperature_min_c").alias("avg_min_c"),
            F.min("lowest_c").alias("lowest_c"),
            F.sum("total_rain_mm").alias("total_rain_mm"),
            F.sum("rainy_days").alias("rainy_days"),
        )
    )
    return rollup_df.select(
        "month_start",
        "area_level",
        *rollup_df.drop("month_start", "area_level").columns,
    )


def summarize_day_night(hourly_df: DataFrame) -> DataFrame:
    """Aggregate hourly readings by location, date and period (day, night or unknown, from ``is_daytime``)."""
    period = (
        when(col("is_daytime"), "day")
        .when(~col("is_daytime"), "night")
        .otherwise("unknown")
    )
    return hourly_df.groupBy(*DAY_KEY, period.alias("day_period")).agg(
        count("*").alias("hour_count"),
        exact_mean("temperature_c").alias("avg_temp_c"),
        exact_mean("humidity_pct", summed_as="bigint").alias("avg_humidity_pct"),
        exact_sum("precipitation_mm").alias("rain_mm"),
    )


def compute_diurnal_profile(hourly_df: DataFrame) -> DataFrame:
    """Aggregate temperature, wind, UV and rain frequency by province and hour of day.

    The exact median is computed from a temperature histogram. The histogram is bounded in size and also
    holds the partial aggregates for all other metrics, so the input is scanned only once.
    """
    keys = ["province", "hour_of_day"]
    histogram_df = hourly_df.groupBy(
        "province", hour("recorded_at").alias("hour_of_day"), "temperature_c"
    ).agg(
        *_partial_mean_aggregates("temperature_c", "windspeed_kmh", "uv_index"),
        count("*").alias("readings"),
        count_if("is_rainy").alias("rainy"),
        count("is_rainy").alias("rain_known"),
    )
    group_window = Window.partitionBy(*keys)
    cumulative_df = histogram_df.withColumns(
        {
            "up_to_level": F.sum("temperature_c_n").over(
                group_window.orderBy("temperature_c")
            ),
            "all_levels": F.sum("temperature_c_n").over(group_window),
        }
    )
    midpoint_offset = 2 * col("up_to_level") - col("all_levels")
    lower_median = F.min(when(midpoint_offset >= 0, col("temperature_c")))
    upper_median = F.min(when(midpoint_offset > 0, col("temperature_c")))
    return cumulative_df.groupBy(*keys).agg(
        F.sum("readings").alias("readings"),
        _merge_partial_means("temperature_c").alias("avg_temp_c"),
        ((lower_median + upper_median) / 2).alias("median_temp_c"),
        _merge_partial_means("windspeed_kmh").alias("avg_windspeed_kmh"),
        _merge_partial_means("uv_index").alias("avg_uv_index"),
        try_divide(F.sum("rainy"), F.sum("rain_known")).alias("rain_share"),
    )


def compute_condition_frequencies(daily_df: DataFrame) -> DataFrame:
    """Compute the frequency of each weather condition per province and month."""
    total_days = F.sum("place_days").over(Window.partitionBy("province", "month_start"))
    return (
        daily_df.groupBy("province", _month_start_column(), "weather_description")
        .agg(
            count("*").alias("place_days"),
            count_distinct("municipality_id").alias("places"),
        )
        .withColumn("day_share", col("place_days") / total_days)
    )
