"""Spatial queries over the municipality dimension and deduplicated daily readings in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from stationlake.functions.numbers import cast_decimals_to_double
from stationlake.sources.tables import read_table
from stationlake.spatial.neighbours import (
    estimate_missing_maxima,
    find_nearest_places,
    find_outlier_maxima,
)
from stationlake.spatial.storms import find_storm_regions
from stationlake.warehouse.readings import read_deduped_days


def nearest_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each place."""
    return find_nearest_places(read_table(spark, data_dir, "dim_municipalities"))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily maxima that are outliers relative to neighbouring places, which fixed range checks miss."""
    neighbours_df = nearest_municipalities(spark, data_dir)
    return cast_decimals_to_double(
        find_outlier_maxima(read_deduped_days(spark, data_dir), neighbours_df)
    )


def neighbour_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed daily maxima for places with missing readings."""
    daily_df = read_deduped_days(spark, data_dir)
    dim_df = read_table(spark, data_dir, "dim_municipalities")
    return cast_decimals_to_double(
        estimate_missing_maxima(daily_df, dim_df, find_nearest_places(dim_df))
    )


def storm_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regions of neighbouring places with heavy rain on the same date."""
    daily_df = read_deduped_days(spark, data_dir)
    dim_df = read_table(spark, data_dir, "dim_municipalities")
    return cast_decimals_to_double(
        find_storm_regions(daily_df, dim_df, find_nearest_places(dim_df))
    )
