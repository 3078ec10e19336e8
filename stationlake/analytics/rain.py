"""Rainfall time series: dry spells, rain events, peak 24-hour totals and the antecedent precipitation index.

Inputs have one row per location and date or timestamp, so a daily window partition is bounded by the number
of calendar days. Hourly data is pre-aggregated into time buckets or split into time slices before windowing.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    lag,
    lead,
    lit,
    min_by,
    pmod,
    struct,
    unix_date,
    when,
)

from stationlake.functions.numbers import exact_sum
from stationlake.functions.wall_time import (
    MICROS_PER_HOUR,
    hours_interval,
    period_index,
    to_wall_micros,
)
from stationlake.operators.dedupe import first_per_key
from stationlake.operators.runs import consecutive_day_group_id, with_time_slices
from stationlake.operators.sizing import repartition_if_needed
from stationlake.schemas import DAY_KEY

# Weights grow by at most e^430 (about 10^187). Decay at twice that exponent underflows to zero in a double.
_WEIGHT_EXPONENT = 430


def find_longest_dry_spells(daily_df: DataFrame) -> DataFrame:
    """Return the number of dry spells, the longest spell and the current spell for each location.

    A missing date or null precipitation ends a spell.
    """
    is_dry = col("precipitation_sum_mm").eqNullSafe(0)
    is_last = (
        lead("weather_date")
        .over(Window.partitionBy("municipality_id").orderBy("weather_date"))
        .isNull()
    )
    # Keep the last day even if it is not dry, so locations with no dry spells still appear in the output.
    flagged_df = daily_df.select(
        *DAY_KEY, is_dry.alias("is_dry"), is_last.alias("is_last")
    ).filter("is_dry OR is_last")
    spells_df = (
        flagged_df.withColumn("run", consecutive_day_group_id(*DAY_KEY))
        .groupBy("municipality_id", "is_dry", "run")
        .agg(
            count_if("is_dry").alias("length"),
            F.min("weather_date").alias("first"),
            F.max("weather_date").alias("last"),
            bool_or("is_last").alias("is_current"),
        )
    )
    longest_then_earliest = when(col("is_dry"), struct(-col("length"), "first"))
    return spells_df.groupBy("municipality_id").agg(
        count_if("is_dry").alias("spell_count"),
        F.max("length").alias("longest_days"),
        min_by("first", longest_then_earliest).alias("longest_start"),
        min_by("last", longest_then_earliest).alias("longest_end"),
        F.max(when(col("is_current"), col("length"))).alias("current_days"),
    )


def find_rain_events(hourly_df: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Sessionize each location's rainy hours into events, splitting on gaps longer than ``max_gap_hours``.

    Rainy hours in one time bucket of that length always belong to the same event, so only buckets are sessionized.
    """
    time_bucket = period_index(to_wall_micros(col("recorded_at")), max_gap_hours).alias(
        "slot"
    )
    buckets_df = (
        hourly_df.filter("is_rainy")
        .groupBy("municipality_id", time_bucket)
        .agg(
            F.min("recorded_at").alias("started_at"),
            F.max("recorded_at").alias("ended_at"),
            count("*").alias("rainy_hours"),
            exact_sum("precipitation_mm").alias("total_rain_mm"),
            F.min(
                struct((-col("precipitation_mm")).alias("dryness"), "recorded_at")
            ).alias("peak"),
        )
    )
    window = Window.partitionBy("municipality_id").orderBy("slot")
    is_new_event = col("started_at") - lag("ended_at").over(window) > hours_interval(
        max_gap_hours
    )
    return (
        buckets_df.withColumn("after_break", is_new_event)
        .withColumn("event", count_if("after_break").over(window))
        .groupBy("municipality_id", "event")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("rainy_hours").alias("rainy_hours"),
            F.sum("total_rain_mm").alias("total_rain_mm"),
            (-F.min("peak")["dryness"]).alias("peak_mm"),
            F.min("peak")["recorded_at"].alias("peak_at"),
        )
        .drop("event")
    )


def find_wettest_24_hours(hourly_df: DataFrame, tasks: int = 1) -> DataFrame:
    """Return each location's wettest rolling 24-hour window, ignoring null and negative precipitation.

    Rolling totals are the difference of two cumulative sums, which avoids re-summing every window. ``tasks`` sets
    the sort parallelism (see ``estimate_tasks_for_df``); by default Spark chooses the number of partitions.
    """
    valid_df = hourly_df.filter(col("precipitation_mm") >= 0).select(
        "municipality_id", "recorded_at", "precipitation_mm"
    )
    cumulative_window = Window.partitionBy("municipality_id", "slice").orderBy("micros")
    lagged_window = cumulative_window.rangeBetween(
        Window.unboundedPreceding, -24 * MICROS_PER_HOUR
    )

    def rolling_24h(aggregate: Column) -> Column:
        return aggregate.over(cumulative_window) - coalesce(
            aggregate.over(lagged_window), lit(0)
        )

    sliced_df = with_time_slices(valid_df, "recorded_at", look_back_hours=24)
    rolling_df = repartition_if_needed(
        sliced_df, ["municipality_id", "slice"], tasks
    ).select(
        "municipality_id",
        col("recorded_at").alias("window_end"),
        rolling_24h(F.sum("precipitation_mm")).alias("rain_24h_mm"),
        rolling_24h(count("*")).alias("hours_in_window"),
        "is_own",
    )
    wettest_first = [desc("rain_24h_mm"), "window_end"]
    return first_per_key(
        rolling_df.filter("is_own").drop("is_own"), ["municipality_id"], wettest_first
    )


def compute_antecedent_rain_index(daily_df: DataFrame, decay: float = 0.9) -> DataFrame:
    """Compute each location's exponentially decayed rainfall total, applying ``decay`` per calendar day.

    Dividing each day's rainfall by its decay factor turns the recurrence into a cumulative sum. To avoid
    overflow, the factor resets at the start of each block (a few thousand days at the default decay).
    """
    if not 0 < decay < 1:
        raise ValueError("The decay must lie between 0 and 1")
    block_days = math.ceil(_WEIGHT_EXPONENT / -math.log(decay))
    block_decay = decay**block_days
    epoch_day = unix_date("weather_date")
    weighted_df = daily_df.select(
        *DAY_KEY,
        greatest(col("precipitation_sum_mm").cast("double"), lit(0.0)).alias("rain_mm"),
        floor(epoch_day / block_days).alias("block"),
        F.pow(lit(decay), pmod(epoch_day, lit(block_days))).alias("faded"),
    )
    scaled_rain_sum = F.sum(col("rain_mm") / col("faded"))
    location_window = Window.partitionBy("municipality_id")

    def lagged_block_sum(offset: int) -> Column:
        return coalesce(
            scaled_rain_sum.over(
                location_window.orderBy("block").rangeBetween(-offset, -offset)
            ),
            lit(0.0),
        )

    block_window = Window.partitionBy("municipality_id", "block")
    prior_days_window = block_window.orderBy("weather_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_rain = col("carried") + coalesce(
        scaled_rain_sum.over(prior_days_window), lit(0.0)
    )
    return weighted_df.withColumn(
        "carried",
        (lagged_block_sum(2) * block_decay + lagged_block_sum(1)) * block_decay,
    ).select(
        *DAY_KEY,
        "rain_mm",
        (col("rain_mm") + prior_rain * col("faded")).alias("rain_index_mm"),
    )
