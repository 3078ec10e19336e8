"""Summary reports built on the gold layer."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_first, lit

from stationlake.functions.numbers import mean_from_totals
from stationlake.functions.weather import is_plausible_temperature
from stationlake.gold.views import PROVINCE_SUMMARY
from stationlake.operators.combine import shared
from stationlake.schemas import DAY_KEY, PLACE_KEY


def summarize_provinces_for_date(hourly_df: DataFrame, day: date | None) -> DataFrame:
    """Return the province summary for ``day``, warmest first. The result is empty if ``day`` is None."""
    return (
        PROVINCE_SUMMARY.over(hours=hourly_df.filter(col("weather_date") == lit(day)))
        .select(
            "weather_date",
            "province",
            "total_municipalities",
            "avg_temp_c",
            "max_temp_c",
            "min_temp_c",
            "total_precipitation_mm",
        )
        .orderBy(desc_nulls_first("avg_temp_c"), "province")
    )


def rank_hottest_by_province(daily_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` hottest municipalities per province and date, compared with the province mean.

    Ties are included and implausible maximum temperatures are ignored. Ranks and means are computed from
    row counts per temperature, so no single task has to hold all of a province's rows.
    """
    columns = [*PLACE_KEY, "temperature_max_c"]
    valid_df = shared(
        daily_df.filter(is_plausible_temperature("temperature_max_c")), DAY_KEY, columns
    )
    group_keys = ["province", "weather_date", "temperature_max_c"]
    province_date_window = Window.partitionBy("province", "weather_date")
    cumulative_count = F.sum("count").over(
        province_date_window.orderBy(desc("temperature_max_c"))
    )
    temperature_sum = F.sum(col("temperature_max_c") * col("count")).over(
        province_date_window
    )
    top_temperatures_df = (
        valid_df.groupBy(*group_keys)
        .count()
        .withColumn("temp_rank", cumulative_count - col("count") + 1)
        .withColumn(
            "province_avg_max_c",
            mean_from_totals(
                temperature_sum, F.sum("count").over(province_date_window)
            ),
        )
        .filter(col("temp_rank") <= top_n)
    )
    return valid_df.join(top_temperatures_df, group_keys).select(
        "province",
        "weather_date",
        "municipality_id",
        "municipality",
        "temperature_max_c",
        "temp_rank",
        "province_avg_max_c",
        (col("temperature_max_c") - col("province_avg_max_c")).alias(
            "above_province_c"
        ),
    )
