"""Queries that build the dashboard datasets from the input tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stationlake.dashboard.datasets import (
    get_readings_stat_sources,
    fetch_latest_weather,
    build_province_overview,
    compute_run_statistics,
)
from stationlake.extract.queries import load_recorded_service
from stationlake.sources.tables import DEFAULT_RUN_DATE, read_table


def read_stat_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the run statistics' source rows from the dimension and readings tables in ``data_dir``."""
    table_names = ("dim_municipalities", "hourly_readings", "daily_readings")
    return get_readings_stat_sources(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def latest_weather(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return today's weather for each dashboard location that was fetched successfully."""
    return fetch_latest_weather(*load_recorded_service(spark, data_dir), run_date)


def dashboard_province_summary(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Summarize today's temperature, rain and wind per province across the dashboard locations."""
    return build_province_overview(latest_weather(spark, data_dir, run_date))


def dashboard_run_stats(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the warehouse's size and coverage and the number of locations fetched today."""
    return compute_run_statistics(
        latest_weather(spark, data_dir, run_date),
        read_stat_sources(spark, data_dir),
        run_date,
    )
