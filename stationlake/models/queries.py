"""Queries that train and apply the models on the daily readings in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stationlake.models.bias import correct_forecasts
from stationlake.models.codes import impute_codes
from stationlake.models.lapse_rate import fit_lapse_rates
from stationlake.models.next_day import predict_next_days, predict_maxima, predict_rain
from stationlake.models.zones import assign_zones, climate_profiles
from stationlake.sources.tables import read_table
from stationlake.warehouse.readings import read_deduped_days

# Models train on days before the split date and predict from that date on. Forecasts and archived
# observations only start to overlap in April, so bias correction needs a later split.
DEFAULT_SPLIT_DATE = date(2025, 4, 1)
DEFAULT_CORRECTION_SPLIT_DATE = date(2025, 4, 15)


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster municipalities into five zones by mean temperature and rainfall."""
    return assign_zones(climate_profiles(read_deduped_days(spark, data_dir)))


def next_day_max_temperature(
    spark: SparkSession, data_dir: str, split: date = DEFAULT_SPLIT_DATE
) -> DataFrame:
    """Return each municipality's predicted next-day maximum temperature and the actual value."""
    return predict_maxima(read_deduped_days(spark, data_dir), split)


def next_day_rain_probability(
    spark: SparkSession, data_dir: str, split: date = DEFAULT_SPLIT_DATE
) -> DataFrame:
    """Return each municipality's predicted next-day rain probability and whether it rained."""
    return predict_rain(read_deduped_days(spark, data_dir), split)


def next_day_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the maximum temperature and rain probability for tomorrow and the first day of every data gap."""
    return predict_next_days(read_deduped_days(spark, data_dir))


def forecast_bias_correction(
    spark: SparkSession, data_dir: str, split: date = DEFAULT_CORRECTION_SPLIT_DATE
) -> DataFrame:
    """Return bias-corrected forecast maximum temperatures, with the archived value where available."""
    return correct_forecasts(read_table(spark, data_dir, "daily_readings"), split)


def weather_code_imputation(
    spark: SparkSession, data_dir: str, split: date = DEFAULT_SPLIT_DATE
) -> DataFrame:
    """Predict a weather code for every day outside the training set."""
    return impute_codes(read_deduped_days(spark, data_dir), split)


def lapse_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the maximum temperature on elevation and latitude for each date."""
    return fit_lapse_rates(
        read_deduped_days(spark, data_dir),
        read_table(spark, data_dir, "dim_municipalities"),
    )
