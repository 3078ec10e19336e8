"""Approximate aggregates using fixed-size, mergeable sketches to avoid shuffling raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
)

from stationlake.functions.weather import is_rainy

QUANTILES = {"p05_c": 0.05, "p50_c": 0.5, "p95_c": 0.95}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14


def compute_temperature_percentiles(hourly_df: DataFrame) -> DataFrame:
    """Estimate p5, p50 and p95 hourly temperatures per province and date. Each is an observed value."""
    percentiles = percentile_approx(
        "temperature_c", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        hourly_df.filter(isnotnull("temperature_c"))
        .groupBy("province", "weather_date")
        .agg(
            count("*").alias("readings"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def estimate_reporting_locations(daily_readings: DataFrame) -> DataFrame:
    """Estimate reporting locations (daily and 7-day) and rainy locations (7-day) per province and date.

    The trailing 7-day counts merge daily HyperLogLog sketches, so the readings are scanned only once.
    """
    rainy_location_id = when(is_rainy("precipitation_sum_mm"), col("municipality_id"))
    daily_sketches_df = daily_readings.groupBy("province", "weather_date").agg(
        hll_sketch_agg("municipality_id", _HLL_BITS).alias("places"),
        hll_sketch_agg(rainy_location_id, _HLL_BITS).alias("rainy_places"),
    )
    return (
        daily_sketches_df.withColumn("days_ago", explode(sequence(lit(0), lit(6))))
        .groupBy("province", date_add("weather_date", "days_ago").alias("weather_date"))
        .agg(
            F.max(when(col("days_ago") == 0, hll_sketch_estimate("places"))).alias(
                "places_today"
            ),
            hll_sketch_estimate(hll_union_agg("places")).alias("places_7d"),
            hll_sketch_estimate(hll_union_agg("rainy_places")).alias("rainy_places_7d"),
        )
        .filter(isnotnull("places_today"))
    )


def find_most_fetched_locations(
    hourly_readings: DataFrame, min_percent: int = 2
) -> DataFrame:
    """Return the locations that account for at least ``min_percent`` of all rows.

    A frequent-items sketch produces a small candidate set with no false negatives, and a second pass counts
    only those candidates. Neither pass needs a counter for every location.
    """
    candidates = hourly_readings.freqItems(
        ["municipality_id"], min_percent / 200
    ).first()[0]
    candidate_id = when(col("municipality_id").isin(candidates), col("municipality_id"))
    counts_df = hourly_readings.groupBy(candidate_id.alias("municipality_id")).agg(
        count("*").alias("estimated_rows")
    )
    all_counts = collect_list(struct(*counts_df.columns)).alias("counts")
    return (
        counts_df.agg(all_counts, F.sum("estimated_rows").alias("total_rows"))
        .select(inline("counts"), "total_rows")
        .filter(
            isnotnull("municipality_id")
            & (100 * col("estimated_rows") >= min_percent * col("total_rows"))
        )
    )
