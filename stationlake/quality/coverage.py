"""Completeness and freshness checks on the daily history of each place in the dimension."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    lag,
    lit,
)

from stationlake.schemas import DAY_KEY, PLACE_KEY
from stationlake.warehouse.readings import get_latest_date


def compute_freshness(dimension: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Return each place's latest date, its lag behind the warehouse's latest date, and its distinct date count."""
    date_stats = daily_df.groupBy("municipality_id").agg(
        F.max("weather_date").alias("latest_date"),
        count_distinct("weather_date").alias("days_held"),
    )
    return (
        dimension.join(date_stats, "municipality_id", "left")
        .withColumn("warehouse_latest_date", get_latest_date(daily_df).scalar())
        .select(
            "municipality_id",
            *PLACE_KEY,
            "warehouse_latest_date",
            "latest_date",
            datediff("warehouse_latest_date", "latest_date").alias("days_behind"),
            coalesce("days_held", lit(0)).alias("days_held"),
        )
    )


def find_missing_ranges(dimension: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Return each place's missing date ranges between the warehouse's earliest and latest dates.

    Gaps are derived by comparing each existing date with the previous one, so the missing dates are never
    generated. A sentinel date after the end of the period closes each place's trailing gap.
    """
    first_date = daily_df.agg(F.min("weather_date")).scalar()
    sentinel_date = date_add(get_latest_date(daily_df).scalar(), 1)
    existing_dates = (
        daily_df.select(*DAY_KEY)
        .distinct()
        .join(dimension, "municipality_id", "left_semi")
    )
    dates_with_sentinel = existing_dates.unionByName(
        dimension.select("municipality_id", sentinel_date.alias("weather_date"))
    )

    previous_date = lag("weather_date").over(
        Window.partitionBy("municipality_id").orderBy("weather_date")
    )
    return (
        dates_with_sentinel.withColumn(
            "start_date", coalesce(date_add(previous_date, 1), first_date)
        )
        .select(
            "municipality_id",
            "start_date",
            date_sub("weather_date", 1).alias("end_date"),
            datediff("weather_date", "start_date").cast("bigint").alias("missing_days"),
        )
        .filter(col("missing_days") > 0)
    )
