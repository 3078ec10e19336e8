"""Temperature time series: heat waves, anomaly scores and gap interpolation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    min_by,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from stationlake.functions.numbers import to_hundredths
from stationlake.functions.wall_time import (
    MICROS_PER_HOUR,
    from_hour_index,
    period_index,
)
from stationlake.functions.weather import is_plausible_temperature
from stationlake.operators.runs import consecutive_day_group_id, with_time_slices
from stationlake.operators.sizing import repartition_if_needed
from stationlake.schemas import DAY_KEY, HOUR_KEY


def filter_plausible_maxima(daily_df: DataFrame) -> DataFrame:
    """Keep rows whose maximum temperature is within the plausible range."""
    return daily_df.filter(is_plausible_temperature("temperature_max_c"))


def find_heat_waves(
    daily_df: DataFrame, percentile: int = 90, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days at or above the location's ``percentile`` of maxima."""
    location_window = Window.partitionBy("municipality_id")
    temp_rank = row_number().over(location_window.orderBy("temperature_max_c"))
    reaches_percentile = 100 * temp_rank >= percentile * F.count("*").over(
        location_window
    )
    hot_days_df = (
        filter_plausible_maxima(daily_df)
        .withColumn("high_value", when(reaches_percentile, col("temperature_max_c")))
        .withColumn("threshold_c", F.min("high_value").over(location_window))
        .filter(col("temperature_max_c") >= col("threshold_c"))
    )
    return (
        hot_days_df.withColumn("run", consecutive_day_group_id(*DAY_KEY))
        .groupBy("municipality_id", "run")
        .agg(
            F.min("weather_date").alias("start_date"),
            F.max("weather_date").alias("end_date"),
            F.count("*").alias("day_count"),
            F.min("threshold_c").alias("threshold_c"),
            F.max("temperature_max_c").alias("peak_c"),
            min_by(
                "weather_date", struct(-col("temperature_max_c"), "weather_date")
            ).alias("peak_date"),
        )
        .filter(col("day_count") >= min_days)
        .drop("run")
    )


def score_anomalies(
    daily_df: DataFrame, look_back_days: int = 30, min_baseline_days: int = 14
) -> DataFrame:
    """Compute the z-score of each daily maximum against the location's preceding ``look_back_days`` calendar days.

    Sums use integer arithmetic, so a zero-variance baseline and a value equal to the mean are detected exactly.
    """
    baseline_window = (
        Window.partitionBy("municipality_id")
        .orderBy(unix_date("weather_date"))
        .rangeBetween(-look_back_days, -1)
    )
    value, count, total, sum_squares = map(
        col, ("value", "baseline_days", "total", "squares")
    )
    baseline_stats_df = (
        filter_plausible_maxima(daily_df)
        .withColumn("value", to_hundredths(col("temperature_max_c")))
        .withColumns(
            {
                "baseline_days": F.count("*").over(baseline_window),
                "total": F.sum(value).over(baseline_window),
                "squares": F.sum(value * value).over(baseline_window),
            }
        )
    )
    stddev = sqrt(try_divide(count * sum_squares - total * total, count * (count - 1)))
    return baseline_stats_df.filter(count >= min_baseline_days).select(
        *DAY_KEY,
        "temperature_max_c",
        count,
        (total / (100 * count)).alias("baseline_mean_c"),
        (stddev / 100).alias("baseline_stddev_c"),
        try_divide(count * value - total, count * stddev).alias("z_score"),
    )


def interpolate_gaps(
    hourly_df: DataFrame, max_span_hours: int = 6, tasks: int = 1
) -> DataFrame:
    """Linearly interpolate hourly temperatures between plausible readings at most ``max_span_hours`` apart.

    ``cause`` records why the hour was filled: absent, null or implausible. ``tasks`` sets the sort parallelism
    (see ``estimate_tasks_for_df``); by default Spark chooses the number of partitions.
    """
    micros = col("micros")
    prev_anchor = col("before")
    next_anchor = col("after")
    anchor = when(
        is_plausible_temperature("temperature_c"),
        struct(micros, "temperature_c", "is_own"),
    )
    window = Window.partitionBy("municipality_id", "slice").orderBy(micros)
    gap_bounds = {
        "before": expr("lag(anchor) IGNORE NULLS").over(window),
        "after": coalesce("anchor", expr("lead(anchor) IGNORE NULLS").over(window)),
        # Each row covers the clock hours since the previous row, including its own unless it is an anchor.
        "first_hour": period_index(lag(micros).over(window), hours=1) + 1,
        "last_hour": period_index(micros - isnotnull("anchor").cast("int"), hours=1),
    }
    is_short_gap = (
        next_anchor["micros"] - prev_anchor["micros"]
        <= max_span_hours * MICROS_PER_HOUR
    )
    sliced_df = with_time_slices(
        hourly_df.select(*HOUR_KEY, "temperature_c"), "recorded_at", max_span_hours
    )
    gaps_df = (
        repartition_if_needed(sliced_df, ["municipality_id", "slice"], tasks)
        .withColumn("anchor", anchor)
        .withColumns(gap_bounds)
        .filter(
            next_anchor["is_own"]
            & is_short_gap
            & (col("first_hour") <= col("last_hour"))
        )
        .withColumn("hour", explode(sequence("first_hour", "last_hour")))
    )
    hour_micros = col("hour") * MICROS_PER_HOUR
    since_prev = hour_micros - prev_anchor["micros"]
    until_next = next_anchor["micros"] - hour_micros
    weighted_sum = (
        prev_anchor["temperature_c"] * until_next
        + next_anchor["temperature_c"] * since_prev
    ).cast("decimal(18,2)")
    cause = (
        when(hour_micros != micros, "absent")
        .when(isnull("temperature_c"), "null")
        .otherwise("implausible")
    )
    return gaps_df.select(
        "municipality_id",
        from_hour_index(col("hour")).alias("recorded_at"),
        F.round(weighted_sum / (since_prev + until_next), 2).alias("temperature_c"),
        cause.alias("cause"),
    )
