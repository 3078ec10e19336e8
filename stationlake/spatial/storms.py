"""Storm regions: neighbouring places that had heavy rain on the same date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct

from stationlake.functions.numbers import exact_sum
from stationlake.operators.combine import disable_broadcast
from stationlake.operators.components import connected_components
from stationlake.schemas import DAY_KEY
from stationlake.sources.storage import materialize

HEAVY_RAIN_DAY_MM = 10


def find_storm_regions(
    daily: DataFrame,
    dimension: DataFrame,
    neighbours: DataFrame,
    threshold_mm: int = HEAVY_RAIN_DAY_MM,
) -> DataFrame:
    """Return one row per date and storm region, identified by the region's smallest place id.

    Two places with heavy rain share an edge if either is the other's neighbour, and a region is a connected
    component of that graph. A place with heavy rain and no edges forms its own region.
    """
    heavy_rain = daily.filter(col("precipitation_sum_mm") >= threshold_mm).select(
        *DAY_KEY, "precipitation_sum_mm"
    )
    wet_days = materialize(
        heavy_rain.join(
            dimension.select("municipality_id", "province"), "municipality_id"
        ),
        "wet-days",
    )
    wet_neighbours = wet_days.select(
        col("municipality_id").alias("neighbour_id"), "weather_date"
    )
    edges = (
        wet_days.join(disable_broadcast(neighbours), "municipality_id")
        .join(
            disable_broadcast(wet_neighbours),
            ["neighbour_id", "weather_date"],
            "left_semi",
        )
        .select("weather_date", "municipality_id", "neighbour_id")
    )
    regions = connected_components(edges.toDF("graph", "a", "b")).toDF(
        "weather_date", "municipality_id", "region"
    )
    return (
        wet_days.join(disable_broadcast(regions), list(DAY_KEY), "left")
        .groupBy("weather_date", coalesce("region", "municipality_id").alias("region"))
        .agg(
            F.min("municipality_id").alias("region_id"),
            count("*").alias("places"),
            count_distinct("province").alias("provinces"),
            exact_sum("precipitation_sum_mm").alias("total_rain_mm"),
            F.max("precipitation_sum_mm").alias("peak_rain_mm"),
        )
        .drop("region")
    )
