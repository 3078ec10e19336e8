"""Gold-layer queries over the deduplicated hourly and daily readings in a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stationlake.functions.numbers import cast_decimals_to_double
from stationlake.gold import views
from stationlake.gold.reports import (
    summarize_provinces_for_date,
    rank_hottest_by_province,
)
from stationlake.gold.stored_trends import (
    ROLLING_COLUMNS,
    refresh_trends,
    get_trends_table,
)
from stationlake.operators.combine import label_changes
from stationlake.schemas import DAY_KEY
from stationlake.sources.storage import create_scratch_folder
from stationlake.sources.tables import read_table
from stationlake.warehouse.readings import (
    kept_days,
    get_latest_date,
    read_deduped_days,
    read_deduped_hours,
    split_at_load_time,
)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature, rain, humidity, wind, cloud cover and UV by municipality and date."""
    return cast_decimals_to_double(
        views.DAILY_SUMMARY.over(hours=read_deduped_hours(spark, data_dir))
    )


def province_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly readings by province and date, including the number of reporting municipalities."""
    return cast_decimals_to_double(
        views.PROVINCE_SUMMARY.over(hours=read_deduped_hours(spark, data_dir))
    )


def hottest_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all municipalities by maximum temperature for each date."""
    return cast_decimals_to_double(
        views.HOTTEST_MUNICIPALITIES.over(days=read_deduped_days(spark, data_dir))
    )


def rainiest_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the municipalities that had rain by total rainfall for each date."""
    return cast_decimals_to_double(
        views.RAINIEST_MUNICIPALITIES.over(days=read_deduped_days(spark, data_dir))
    )


def weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling temperature and rain metrics over each municipality's last seven reported days."""
    return cast_decimals_to_double(
        views.WEEKLY_TRENDS.over(days=read_deduped_days(spark, data_dir))
    )


def city_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily readings to hourly aggregates by municipality and date, with provincial and national ranks."""
    hourly_df = read_deduped_hours(spark, data_dir)
    daily_df = read_deduped_days(spark, data_dir)
    return cast_decimals_to_double(
        views.CITY_COMPARISON.over(hours=hourly_df, days=daily_df)
    )


def province_summary_for_date(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the province summary for ``day``, warmest first. Defaults to the latest date in the daily readings."""
    return cast_decimals_to_double(
        summarize_provinces_for_date(
            read_deduped_hours(spark, data_dir),
            day or _get_latest_date(spark, data_dir),
        )
    )


def city_comparison_for_date(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the city comparison for ``day`` (default: the latest date), filtering by date before ranking."""
    date_filter = col("weather_date") == lit(day or _get_latest_date(spark, data_dir))
    hourly_df = read_deduped_hours(spark, data_dir)
    daily_df = read_deduped_days(spark, data_dir)
    return cast_decimals_to_double(
        views.CITY_COMPARISON.over(
            hours=hourly_df.filter(date_filter), days=daily_df.filter(date_filter)
        )
    )


def _get_latest_date(spark: SparkSession, data_dir: str) -> date | None:
    return (
        get_latest_date(read_table(spark, data_dir, "daily_readings"))
        .first()
        .latest_date
    )


def top_hottest_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three hottest municipalities per province and date, with their difference from the province mean."""
    return cast_decimals_to_double(
        rank_hottest_by_province(read_deduped_days(spark, data_dir))
    )


def weekly_trends_refresh(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2025, 4, 21)
) -> DataFrame:
    """Incrementally refresh the weekly trends with readings loaded from ``since`` on, and label each row's change."""
    readings_df = read_table(spark, data_dir, "daily_readings")
    initial_df, incremental_df = split_at_load_time(readings_df, since)
    table = get_trends_table(spark, create_scratch_folder(spark, "weekly-trends"))
    first_revision = refresh_trends(table, kept_days(initial_df))
    refresh_trends(table, kept_days(readings_df), arrived=incremental_df)
    changes_df = label_changes(
        table.read(), table.read(as_of=first_revision), DAY_KEY, ROLLING_COLUMNS
    )
    return cast_decimals_to_double(
        changes_df.select(*DAY_KEY, *ROLLING_COLUMNS, "outcome")
    )
