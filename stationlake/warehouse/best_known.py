"""A table of the best-known daily readings. Unlike silver, which is first-write-wins, it accepts corrections."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from stationlake.sources.revised_table import UpsertTable
from stationlake.sources.tables import INPUT_SCHEMAS


def open_best_known_table(spark: SparkSession, location: str) -> UpsertTable:
    """Open the upsert table of daily readings at ``location``.

    Archive rows take precedence over forecasts, and otherwise the latest fetch wins. Upserts are therefore
    idempotent and order-independent.
    """
    return UpsertTable(
        spark,
        location,
        StructType.fromDDL(INPUT_SCHEMAS["daily_readings"]),
        key=("weather_date", "municipality_id"),
        dated_by="weather_date",
        precedence=(col("feed") != "archive", desc("fetched_at"), desc("fetch_id")),
    )
