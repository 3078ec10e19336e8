"""Forecast accuracy and stability metrics, computed from all fetched rows before deduplication."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    datediff,
    greatest,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    sqrt,
    try_divide,
    when,
)

from stationlake.functions.numbers import to_hundredths
from stationlake.functions.weather import is_rainy, is_plausible_temperature
from stationlake.operators.combine import disable_broadcast
from stationlake.operators.dedupe import first_per_key
from stationlake.operators.segments import with_segments
from stationlake.operators.sizing import repartition_if_needed, estimate_tasks_for_df
from stationlake.schemas import DAY_KEY, HOUR_KEY


def compute_error_by_lead_time(hourly_readings: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE of hourly temperature forecasts by province and lead time in days.

    The ground truth for each hour is the first archive row loaded for it.
    """
    readings_df = repartition_if_needed(
        hourly_readings, HOUR_KEY, estimate_tasks_for_df(hourly_readings)
    )
    is_plausible = is_plausible_temperature("temperature_c")
    temp_hundredths = to_hundredths(col("temperature_c"))
    archive_df = first_per_key(
        readings_df.filter(col("feed") == "archive"), HOUR_KEY, ["fetch_id"]
    )
    actuals_df = archive_df.filter(is_plausible).select(
        *HOUR_KEY, temp_hundredths.alias("truth")
    )

    lead_days = datediff(
        col("recorded_at").cast("date"), col("fetched_at").cast("date")
    )
    # Pre-aggregate identical forecasts so that repeatedly fetched hours do not skew the join.
    forecasts_df = (
        readings_df.filter((col("feed") == "forecast") & is_plausible)
        .groupBy(
            *HOUR_KEY,
            "province",
            lead_days.alias("lead_days"),
            temp_hundredths.alias("forecast"),
        )
        .agg(count_distinct("fetch_id").alias("fetches"))
    )
    error = (col("forecast") - col("truth")).cast("double")
    fetch_count = col("fetches")
    pair_count = F.sum(fetch_count)
    return (
        forecasts_df.join(disable_broadcast(actuals_df), list(HOUR_KEY))
        .groupBy("province", "lead_days")
        .agg(
            pair_count.alias("pairs"),
            (F.sum(fetch_count * error) / (100 * pair_count)).alias("bias_c"),
            (F.sum(fetch_count * F.abs(error)) / (100 * pair_count)).alias("mae_c"),
            (sqrt(F.sum(fetch_count * error * error) / pair_count) / 100).alias(
                "rmse_c"
            ),
        )
    )


def compute_rain_forecast_skill(daily_readings: DataFrame) -> DataFrame:
    """Score each day's first rain forecast against the archive, aggregated by province.

    ``detection_rate`` is the fraction of rainy days that were forecast, and ``false_alarm_ratio`` is the fraction
    of rain forecasts that were wrong. Days with null or negative precipitation in either feed are excluded.
    """
    rain_flag = when(col("precipitation_sum_mm") >= 0, is_rainy("precipitation_sum_mm"))

    def first_from_feed(feed: str, value: Column) -> Column:
        return min_by(value, when(col("feed") == feed, col("fetch_id")))

    outcomes_df = daily_readings.groupBy(*DAY_KEY).agg(
        first_from_feed("forecast", col("province")).alias("province"),
        first_from_feed("forecast", rain_flag).alias("said"),
        first_from_feed("archive", rain_flag).alias("fell"),
    )
    predicted, observed = col("said"), col("fell")
    hits = count_if(predicted & observed)
    misses = count_if(~predicted & observed)
    false_alarms = count_if(predicted & ~observed)
    return (
        outcomes_df.dropna()
        .groupBy("province")
        .agg(
            hits.alias("hits"),
            misses.alias("misses"),
            false_alarms.alias("false_alarms"),
            count_if(~predicted & ~observed).alias("correct_dry_days"),
            try_divide(hits, hits + misses).alias("detection_rate"),
            try_divide(false_alarms, hits + false_alarms).alias("false_alarm_ratio"),
        )
    )


def summarize_forecast_revisions(daily_readings: DataFrame) -> DataFrame:
    """Summarize revisions to the forecast maximum for each location and date with multiple forecasts.

    The number of versions per key is unbounded, so aggregation runs in two stages: first within balanced
    segments, then across segments using the same merge function.
    """
    sort_cols = [*DAY_KEY, "fetched_at", "fetch_id"]
    forecasts_df = daily_readings.filter(
        (col("feed") == "forecast") & isnotnull("temperature_max_c")
    )
    versions_df = with_segments(
        forecasts_df.select(*sort_cols, "temperature_max_c").distinct(), sort_cols
    ).select(
        *sort_cols,
        "segment",
        lit(1).alias("version_count"),
        col("temperature_max_c").alias("first_max_c"),
        col("temperature_max_c").alias("last_max_c"),
        lit(0).alias("revisions"),
        lit(0).alias("largest_step_c"),
    )
    segments_df = _merge_revision_summaries(
        versions_df, [*DAY_KEY, "segment"], ["fetched_at", "fetch_id"]
    )
    return _merge_revision_summaries(segments_df, list(DAY_KEY), ["segment"]).filter(
        col("version_count") >= 2
    )


def _merge_revision_summaries(
    summaries_df: DataFrame, keys: list[str], sort_cols: list[str]
) -> DataFrame:
    """Merge partial summaries of consecutive version ranges, including revisions at the range boundaries."""
    window = Window.partitionBy(*keys).orderBy(*sort_cols)
    delta = F.abs(col("first_max_c") - lag("last_max_c").over(window))
    return (
        summaries_df.withColumns({"step": delta, "turn": row_number().over(window)})
        .groupBy(*keys)
        .agg(
            F.sum("version_count").alias("version_count"),
            min_by("first_max_c", "turn").alias("first_max_c"),
            max_by("last_max_c", "turn").alias("last_max_c"),
            (F.sum("revisions") + count_if(col("step") > 0)).alias("revisions"),
            F.max(greatest("largest_step_c", "step")).alias("largest_step_c"),
        )
    )
