"""Diagnostic reports for failed rules: row-level violations, discarded duplicates and reconciliation mismatches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from stationlake.functions.numbers import exact_sum
from stationlake.functions.weather import (
    MAX_TEMPERATURE_C,
    MIN_TEMPERATURE_C,
    is_plausible_humidity,
    is_plausible_temperature,
)
from stationlake.operators.sizing import repartition_if_needed, estimate_tasks_for_df
from stationlake.quality.suites import HOURS_PER_DAY
from stationlake.schemas import DAY_KEY

# Maps each rule name to (checked column, violation condition).
_RowRules = Mapping[str, tuple[str, Column]]


def find_rule_violations(
    hourly_df: DataFrame, daily_df: DataFrame, lineage_column: str = "file_name"
) -> DataFrame:
    """Return one row per silver row and violated rule, with the offending value and the row's ``lineage_column``."""
    hourly_rules = {
        "temperature_missing": ("temperature_c", isnull("temperature_c")),
        "temperature_range": (
            "temperature_c",
            ~is_plausible_temperature("temperature_c"),
        ),
        "humidity_range": ("humidity_pct", ~is_plausible_humidity("humidity_pct")),
        "negative_rain": ("precipitation_mm", col("precipitation_mm") < 0),
        "negative_wind": ("windspeed_kmh", col("windspeed_kmh") < 0),
        "negative_uv": ("uv_index", col("uv_index") < 0),
    }
    daily_rules = {
        "max_missing": ("temperature_max_c", isnull("temperature_max_c")),
        "min_missing": ("temperature_min_c", isnull("temperature_min_c")),
        "code_missing": ("weathercode", isnull("weathercode")),
        "max_below_min": (
            "temperature_max_c",
            col("temperature_max_c") < col("temperature_min_c"),
        ),
        "min_too_low": (
            "temperature_min_c",
            col("temperature_min_c") < MIN_TEMPERATURE_C,
        ),
        "max_too_high": (
            "temperature_max_c",
            col("temperature_max_c") > MAX_TEMPERATURE_C,
        ),
        "negative_rain": ("precipitation_sum_mm", col("precipitation_sum_mm") < 0),
        "no_daylight": ("daylight_duration_s", col("daylight_duration_s") <= 0),
    }
    return _find_grain_violations(
        hourly_df, "hourly", "recorded_at", hourly_rules, lineage_column
    ).union(
        _find_grain_violations(
            daily_df, "daily", "weather_date", daily_rules, lineage_column
        )
    )


def _find_grain_violations(
    df: DataFrame, grain: str, time_column: str, rules: _RowRules, lineage_column: str
) -> DataFrame:
    rule_results = (
        struct(
            lit(name).alias("rule"),
            col(column).cast("double").alias("bad_value"),
            condition.alias("broken"),
        )
        for name, (column, condition) in rules.items()
    )
    invalid_df = df.filter(greatest(*(condition for _, condition in rules.values())))
    return (
        invalid_df.select("*", inline(array(*rule_results)))
        .filter("broken")
        .select(
            lit(grain).alias("grain"),
            "municipality_id",
            col(time_column).cast("timestamp_ntz").alias("reading_time"),
            "rule",
            lineage_column,
            "bad_value",
        )
    )


def count_discarded_duplicates(
    hourly_readings: DataFrame, daily_readings: DataFrame
) -> DataFrame:
    """Count rows dropped by first-write-wins deduplication and keys with conflicting values, per grain and place."""
    return _count_grain_duplicates(
        hourly_readings, "hourly", "recorded_at", "temperature_c"
    ).union(
        _count_grain_duplicates(
            daily_readings, "daily", "weather_date", "temperature_max_c"
        )
    )


def _count_grain_duplicates(
    readings: DataFrame, grain: str, time_column: str, value_column: str
) -> DataFrame:
    row_count = count("*")
    non_null_count = count(value_column)
    key_columns = ["municipality_id", time_column]
    per_key = (
        repartition_if_needed(readings, key_columns, estimate_tasks_for_df(readings))
        .groupBy(*key_columns)
        .agg(
            row_count.alias("rows"),
            count_distinct("fetch_id").alias("fetches"),
            (
                (non_null_count > 0)
                & (
                    (non_null_count < row_count)
                    | (F.min(value_column) < F.max(value_column))
                )
            ).alias("conflicting"),
        )
    )
    per_place = per_key.groupBy("municipality_id").agg(
        F.sum("rows").alias("offered_rows"),
        count("*").alias("distinct_keys"),
        count_if(col("rows") > 1).alias("repeated_keys"),
        F.sum(col("rows") - 1).alias("discarded_rows"),
        F.sum(col("rows") - col("fetches")).alias("copied_rows"),
        count_if("conflicting").alias("conflicting_keys"),
    )
    return per_place.select(lit(grain).alias("grain"), "*")


def reconcile_hourly_with_daily(hourly_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Return the API's daily values minus the hourly aggregates, for each place and date in either input."""
    hourly_aggregates = hourly_df.groupBy(*DAY_KEY).agg(
        count("*").alias("hour_count"),
        F.max("temperature_c").alias("warmest"),
        F.min("temperature_c").alias("coldest"),
        exact_sum("precipitation_mm").alias("rain"),
    )
    differences = {
        "max_diff_c": col("temperature_max_c") - col("warmest"),
        "min_diff_c": col("temperature_min_c") - col("coldest"),
        "rain_diff_mm": col("precipitation_sum_mm") - col("rain"),
    }
    total_difference = sum(F.abs(name) for name in differences)
    status = (
        when(col("hour_count") == 0, "no_hourly")
        .when(isnull("has_day"), "no_daily")
        .when(
            (col("hour_count") != HOURS_PER_DAY) | total_difference.isNull(),
            "incomplete",
        )
        .when(total_difference > 0, "mismatch")
        .otherwise("match")
    )
    return (
        hourly_aggregates.join(
            daily_df.withColumn("has_day", lit(True)), list(DAY_KEY), "full"
        )
        .fillna(0, ["hour_count"])
        .withColumns(differences)
        .select(*DAY_KEY, "hour_count", *differences, status.alias("status"))
    )
