"""Nearest-neighbour search, outlier detection and imputation of daily readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    isnotnull,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    try_element_at,
)

from stationlake.functions.evaluation import prevent_pushdown
from stationlake.functions.numbers import to_hundredths
from stationlake.functions.weather import is_plausible_temperature
from stationlake.operators.combine import skew_safe_lookup, disable_broadcast
from stationlake.operators.nearest import nearest_neighbours
from stationlake.operators.spreading import propagate_means
from stationlake.schemas import DAY_KEY
from stationlake.sources.storage import materialize

NEIGHBOUR_COUNT = 5


def find_nearest_places(dim_df: DataFrame, k: int = NEIGHBOUR_COUNT) -> DataFrame:
    """Find each place's ``k`` nearest neighbours, regardless of province or distance.

    Returns (municipality_id, neighbour_rank, neighbour_id, distance_m) rows.
    """
    points_df = dim_df.select(col("municipality_id").alias("id"), "lat", "lon")
    return nearest_neighbours(points_df, k).withColumnRenamed("id", "municipality_id")


def find_outlier_maxima(
    daily_df: DataFrame,
    neighbours_df: DataFrame,
    tolerance_c: int = 10,
    min_neighbours: int = 3,
) -> DataFrame:
    """Return the days whose maximum temperature differs from the neighbour median by more than ``tolerance_c``.

    Daily maxima are packed into one row per place and month, so the neighbour join does not fan out daily rows.
    """
    month_key = ["municipality_id", "month"]
    monthly_df = materialize(
        daily_df.filter(isnotnull("temperature_max_c"))
        .groupBy("municipality_id", trunc("weather_date", "month").alias("month"))
        .agg(
            map_from_entries(
                collect_list(struct("weather_date", "temperature_max_c"))
            ).alias("maxima")
        ),
        "months",
    )
    neighbour_months_df = (
        join_neighbour_months(monthly_df, neighbours_df)
        .groupBy(*month_key)
        .agg(collect_list("maxima").alias("their_months"))
    )
    neighbour_maxima = transform(
        "their_months", lambda maxima: try_element_at(maxima, col("weather_date"))
    )
    median = expr(
        "(get(theirs, int((size(theirs) - 1) / 2)) + get(theirs, int(size(theirs) / 2))) / 2"
    )
    return (
        monthly_df.join(disable_broadcast(neighbour_months_df), month_key)
        .select(
            "municipality_id",
            "their_months",
            explode("maxima").alias("weather_date", "temperature_max_c"),
        )
        .withColumn(
            "theirs", prevent_pushdown(sort_array(array_compact(neighbour_maxima)))
        )
        .select(
            *DAY_KEY,
            "temperature_max_c",
            size("theirs").cast("bigint").alias("neighbour_count"),
            median.alias("neighbour_median_c"),
        )
        .withColumn(
            "difference_c", col("temperature_max_c") - col("neighbour_median_c")
        )
        .filter(
            (col("neighbour_count") >= min_neighbours)
            & (F.abs("difference_c") > tolerance_c)
        )
    )


def join_neighbour_months(monthly_df: DataFrame, neighbours_df: DataFrame) -> DataFrame:
    """Join each (municipality_id, month, ...) row to its neighbours' rows for the same month, where they exist.

    Co-located places share the same neighbours, which skews the join key. Building the lookup keys first means the
    lookup has no fan-out, so a hot key is visible in the input partition sizes and AQE can split it.
    """
    keys_df = monthly_df.select("municipality_id", "month").join(
        disable_broadcast(neighbours_df), "municipality_id"
    )
    return skew_safe_lookup(
        keys_df,
        monthly_df.withColumnRenamed("municipality_id", "neighbour_id"),
        ["neighbour_id", "month"],
    )


def estimate_missing_maxima(
    daily_df: DataFrame, dim_df: DataFrame, neighbours_df: DataFrame
) -> DataFrame:
    """Impute missing or implausible daily maxima from neighbours, for every known place and reported date.

    Estimates propagate iteratively: places with a reporting neighbour are filled first (``fill_round`` 1), then
    places with a filled neighbour, and so on. A place with no path to a reporting place stays null.
    """
    valid_df = daily_df.filter(is_plausible_temperature("temperature_max_c"))
    valid_dates_df = valid_df.groupBy("municipality_id").agg(
        collect_list("weather_date").alias("held_dates")
    )
    all_dates = daily_df.agg(collect_set("weather_date")).scalar()
    missing_dates = array_except(all_dates, coalesce("held_dates", array()))
    gaps_df = materialize(
        dim_df.join(valid_dates_df, "municipality_id", "left").select(
            "municipality_id", explode(missing_dates).alias("weather_date")
        ),
        "empty-days",
    )

    values_df = valid_df.select(
        "weather_date", "municipality_id", to_hundredths(col("temperature_max_c"))
    )
    edges_df = gaps_df.join(disable_broadcast(neighbours_df), "municipality_id").select(
        col("weather_date").alias("graph"),
        col("municipality_id").alias("node"),
        col("neighbour_id").alias("source"),
    )
    edge_values_df = skew_safe_lookup(
        edges_df, values_df.toDF("graph", "source", "value"), ["graph", "source"]
    )
    estimates_df = propagate_means(edge_values_df).select(
        col("node").alias("municipality_id"),
        col("graph").alias("weather_date"),
        (col("value").cast("decimal(7,0)") / 100)
        .cast("decimal(5,2)")
        .alias("filled_max_c"),
        col("step").alias("fill_round"),
        col("sources").alias("neighbours_used"),
    )
    return gaps_df.join(disable_broadcast(estimates_df), list(DAY_KEY), "left").fillna(
        0, ["neighbours_used"]
    )
