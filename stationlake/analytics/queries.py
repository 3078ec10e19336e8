"""Analytics queries over the readings tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stationlake.analytics import climate, forecasts, rain, sketches, temperature
from stationlake.functions.numbers import cast_decimals_to_double
from stationlake.operators.sizing import estimate_tasks_for_df
from stationlake.sources.tables import read_table
from stationlake.warehouse.readings import (
    kept_hours,
    read_deduped_days,
    read_deduped_hours,
)
from stationlake.warehouse.silver import with_daytime_flag


def monthly_climate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly temperature and rainfall at the location, province and national levels."""
    return cast_decimals_to_double(
        climate.compute_monthly_rollup(read_deduped_days(spark, data_dir))
    )


def day_night_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daytime and nighttime temperature, humidity and rainfall per location and date."""
    hourly_df = with_daytime_flag(
        read_deduped_hours(spark, data_dir), read_deduped_days(spark, data_dir)
    )
    return cast_decimals_to_double(climate.summarize_day_night(hourly_df))


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather statistics by province and hour of day."""
    return cast_decimals_to_double(
        climate.compute_diurnal_profile(read_deduped_hours(spark, data_dir))
    )


def weather_condition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each weather condition per province and month."""
    return climate.compute_condition_frequencies(read_deduped_days(spark, data_dir))


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest and current dry spell for each location."""
    return rain.find_longest_dry_spells(read_deduped_days(spark, data_dir))


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rain event with its duration, total and peak rainfall."""
    return cast_decimals_to_double(
        rain.find_rain_events(read_deduped_hours(spark, data_dir))
    )


def peak_24h_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's wettest rolling 24-hour window, which daily totals would split at midnight."""
    readings_df = read_table(spark, data_dir, "hourly_readings")
    return cast_decimals_to_double(
        rain.find_wettest_24_hours(
            kept_hours(readings_df), tasks=estimate_tasks_for_df(readings_df)
        )
    )


def antecedent_rain_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily antecedent precipitation index per location, for flood and drought monitoring."""
    return rain.compute_antecedent_rain_index(read_deduped_days(spark, data_dir))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of at least three consecutive days that are unusually hot for their location."""
    return cast_decimals_to_double(
        temperature.find_heat_waves(read_deduped_days(spark, data_dir))
    )


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-score of each daily maximum against the location's previous 30 days."""
    return cast_decimals_to_double(
        temperature.score_anomalies(read_deduped_days(spark, data_dir))
    )


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interpolated temperatures for short gaps in the hourly series."""
    readings_df = read_table(spark, data_dir, "hourly_readings")
    return cast_decimals_to_double(
        temperature.interpolate_gaps(
            kept_hours(readings_df), tasks=estimate_tasks_for_df(readings_df)
        )
    )


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly temperature forecast error against the archive, by province and lead time in days."""
    return forecasts.compute_error_by_lead_time(
        read_table(spark, data_dir, "hourly_readings")
    )


def rain_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits, misses and false alarms of daily rain forecasts by province."""
    return forecasts.compute_rain_forecast_skill(
        read_table(spark, data_dir, "daily_readings")
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of revisions to the forecast maximum per location and date."""
    return cast_decimals_to_double(
        forecasts.summarize_forecast_revisions(
            read_table(spark, data_dir, "daily_readings")
        )
    )


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p5, p50 and p95 hourly temperatures per province and date."""
    return cast_decimals_to_double(
        sketches.compute_temperature_percentiles(read_deduped_hours(spark, data_dir))
    )


def approx_reporting_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts of reporting and rainy locations per province, by day and trailing week."""
    return sketches.estimate_reporting_locations(
        read_table(spark, data_dir, "daily_readings")
    )


def approx_most_fetched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter locations whose repeated fetches dominate the hourly feed."""
    return sketches.find_most_fetched_locations(
        read_table(spark, data_dir, "hourly_readings")
    )
