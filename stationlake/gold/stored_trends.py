"""Materialized weekly trends, refreshed incrementally from new and late-arriving daily readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stationlake.gold.views import WEEKLY_TRENDS
from stationlake.operators.combine import label_changes
from stationlake.schemas import DAY_KEY, PLACE_DDL
from stationlake.sources.revised_table import UpsertTable

ROLLING_COLUMNS = (
    "rolling_7d_avg_max_temp_c",
    "rolling_7d_avg_min_temp_c",
    "rolling_7d_total_rain_mm",
    "rolling_7d_rainy_days",
    "days_in_window",
)

_TRENDS_DDL = (
    f"municipality_id bigint, {PLACE_DDL}, weather_date date, temperature_max_c decimal(5,2), "
    "temperature_min_c decimal(5,2), precipitation_sum_mm decimal(7,2), rolling_7d_avg_max_temp_c decimal(5,2), "
    "rolling_7d_avg_min_temp_c decimal(5,2), rolling_7d_total_rain_mm decimal(8,2), "
    "rolling_7d_rainy_days bigint, days_in_window bigint"
)


def get_trends_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the weekly trends table at ``location``."""
    key_columns = ("weather_date", "municipality_id")
    return UpsertTable(
        spark,
        location,
        StructType.fromDDL(_TRENDS_DDL),
        key_columns,
        dated_by="weather_date",
    )


def refresh_trends(
    table: UpsertTable, daily_df: DataFrame, arrived: DataFrame | None = None
) -> int:
    """Refresh the table from the silver ``daily_df`` and return the new revision.

    ``arrived`` holds the municipalities and dates loaded since the last refresh; omit it for a full refresh.
    A reading only affects its own municipality from its date onward, so only those rows are recomputed,
    and only new or changed rows are upserted.
    """
    if arrived is None:
        return table.upsert(WEEKLY_TRENDS.over(days=daily_df))

    affected_df = arrived.groupBy("municipality_id").agg(
        F.min("weather_date").alias("affected_from")
    )
    history_df = daily_df.join(affected_df, "municipality_id", "left_semi")
    trends_df = WEEKLY_TRENDS.over(days=history_df).join(affected_df, "municipality_id")
    recomputed_df = trends_df.filter(col("weather_date") >= col("affected_from")).to(
        table.schema
    )

    earliest_date = arrived.agg(F.min("weather_date").cast("string")).first()[0]
    existing_df = table.read(
        dates=[day for day in table.dates() if earliest_date and day >= earliest_date]
    )
    value_columns = [name for name in table.schema.names if name not in DAY_KEY]
    return table.upsert(
        label_changes(recomputed_df, existing_df, DAY_KEY, value_columns).filter(
            col("outcome") != "unchanged"
        )
    )
