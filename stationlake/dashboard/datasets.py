"""Dashboard datasets, built directly from the API responses using doubles throughout."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    col,
    count,
    count_if,
    desc_nulls_last,
    isnotnull,
    lit,
    min_by,
    rint,
    struct,
    transform,
    try_divide,
    when,
)

from stationlake.extract.fetch import fetch
from stationlake.extract.runs import DEFAULT_ATTEMPTS, build_dashboard_run
from stationlake.extract.transports import Transport
from stationlake.functions.clock import DEFAULT_TIME_ZONE, Clock, make_system_clock
from stationlake.functions.json_text import (
    get_json_text,
    get_json_value,
    with_parsed_json,
)
from stationlake.functions.numbers import array_mean, round_float, to_number
from stationlake.functions.wall_time import wall_time_literal
from stationlake.functions.weather import is_rainy, weather_description
from stationlake.operators.combine import count_rows_per_relation
from stationlake.operators.ordered_sum import ordered_sums
from stationlake.schemas import DAY_KEY, HOUR_KEY
from stationlake.sources.storage import materialize
from stationlake.warehouse.store import Warehouse
from stationlake.warehouse.tables import (
    DIM_MUNICIPALITIES,
    RAW_DAILY,
    RAW_HOURLY,
    WEATHER_DAILY,
    WEATHER_HOURLY,
)

_EMPTY_OBJECT_PATTERN = r"^\s*\{\s*\}\s*$"
_SUMMED_COLUMNS = ("avg_temp", "precipitation", "windspeed_max")
_STATISTIC_NAMES = (
    "total_municipalities",
    "total_provinces",
    "municipalities_today",
    "days_of_history",
    "silver_hourly_rows",
    "silver_daily_rows",
    "bronze_rows",
)


def fetch_latest_weather(
    catalog: DataFrame,
    transport: Transport,
    run_date: date,
    time_zone: str = DEFAULT_TIME_ZONE,
    max_attempts: int = DEFAULT_ATTEMPTS,
) -> DataFrame:
    """Fetch today's weather for the catalog's ``on_dashboard`` locations and materialize it for reuse."""
    run = build_dashboard_run(run_date, time_zone).with_attempts(max_attempts)
    outcomes = fetch(catalog.filter("on_dashboard"), run, transport)
    return materialize(latest_weather(outcomes), "latest-weather")


def latest_weather(outcomes: DataFrame) -> DataFrame:
    """Return one row per fetched location, with the response's first day and aggregates over all its hours.

    Failed fetches and empty responses are skipped. Missing or unparseable values are null.
    """

    def first_daily_value(field: str) -> Column:
        return get_json_text(f"daily.{field}[0]")

    def hourly_values(field: str) -> Column:
        return array_compact(
            transform(get_json_value(f"hourly.{field}", "array<string>"), to_number)
        )

    responses = outcomes.filter(
        col("succeeded") & ~col("reply").rlike(_EMPTY_OBJECT_PATTERN)
    )
    code = to_number(first_daily_value("weathercode"))
    parsed = with_parsed_json(responses, "reply").withColumns(
        {
            "precipitation": to_number(first_daily_value("precipitation_sum")),
            "weathercode": when(code == rint(code), code.try_cast("int")),
            "temperatures": hourly_values("temperature_2m"),
            "humidities": hourly_values("relativehumidity_2m"),
        }
    )
    return parsed.select(
        "ordinal",
        "municipality",
        "province",
        col("municipality_type").alias("type"),
        "lat",
        "lon",
        first_daily_value("time").alias("date"),
        to_number(first_daily_value("temperature_2m_max")).alias("temp_max"),
        to_number(first_daily_value("temperature_2m_min")).alias("temp_min"),
        "precipitation",
        to_number(first_daily_value("windspeed_10m_max")).alias("windspeed_max"),
        "weathercode",
        weather_description(col("weathercode")).alias("weather_desc"),
        first_daily_value("sunrise").alias("sunrise"),
        first_daily_value("sunset").alias("sunset"),
        round_float(array_mean(col("temperatures")), 2).alias("avg_temp"),
        round_float(array_mean(col("humidities")), 1).alias("avg_humidity"),
        array_max(hourly_values("uv_index")).alias("max_uv"),
        is_rainy("precipitation").alias("is_rainy"),
    )


def build_province_overview(latest: DataFrame) -> DataFrame:
    """Aggregate ``latest_weather`` by province, warmest first. Sums use catalog order to be deterministic."""
    province_stats = latest.groupBy("province").agg(
        min_by("date", "ordinal").alias("date"),
        F.min("ordinal").alias("first_ordinal"),
        count("*").alias("municipality_count"),
        F.max("temp_max").alias("max_temp_c"),
        F.min("temp_min").alias("min_temp_c"),
        count_if("is_rainy").alias("rainy_municipalities"),
        count("avg_temp").alias("temperatures"),
        count("windspeed_max").alias("windspeeds"),
    )
    terms = latest.unpivot(
        ["province", "ordinal"], list(_SUMMED_COLUMNS), "measure", "term"
    ).filter(isnotnull("term"))
    group_key = struct("province", "measure").alias("group")
    sums = (
        ordered_sums(terms.select(group_key, col("ordinal").alias("position"), "term"))
        .groupBy(col("group.province").alias("summed_province"))
        .agg(
            *(
                F.max(when(col("group.measure") == name, col("total"))).alias(name)
                for name in _SUMMED_COLUMNS
            )
        )
    )
    return (
        province_stats.join(
            sums, col("province").eqNullSafe(col("summed_province")), "left"
        )
        .withColumn(
            "avg_temp_c", round_float(try_divide("avg_temp", "temperatures"), 2)
        )
        .orderBy(desc_nulls_last("avg_temp_c"), "first_ordinal")
        .select(
            "province",
            "date",
            "municipality_count",
            "avg_temp_c",
            "max_temp_c",
            "min_temp_c",
            round_float(col("precipitation"), 2).alias("total_precipitation"),
            round_float(try_divide("windspeed_max", "windspeeds"), 1).alias(
                "avg_windspeed"
            ),
            "rainy_municipalities",
        )
    )


def compute_run_statistics(
    latest: DataFrame,
    stat_sources: Mapping[str, DataFrame],
    run_date: date,
    clock: Clock = make_system_clock(),
) -> DataFrame:
    """Return one row with the warehouse's size and coverage and the number of locations fetched today.

    ``stat_sources`` comes from ``get_warehouse_stat_sources`` or ``get_readings_stat_sources``.
    """
    counts = count_rows_per_relation(
        {**stat_sources, "municipalities_today": latest}, "statistic"
    )
    return counts.agg(
        wall_time_literal(clock()).alias("generated_at"),
        lit(run_date.isoformat()).alias("date"),
        *(
            F.max(when(col("statistic") == name, col("row_count"))).alias(name)
            for name in _STATISTIC_NAMES
        ),
    )


def get_warehouse_stat_sources(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Map each statistic to the rows that it counts in a persisted warehouse."""
    dimension, hourly, daily, raw_hourly, raw_daily = (
        warehouse.read(table.name)
        for table in (
            DIM_MUNICIPALITIES,
            WEATHER_HOURLY,
            WEATHER_DAILY,
            RAW_HOURLY,
            RAW_DAILY,
        )
    )
    return _build_stat_sources(dimension, hourly, daily, raw_hourly.union(raw_daily))


def get_readings_stat_sources(
    dimension: DataFrame, hourly: DataFrame, daily: DataFrame
) -> dict[str, DataFrame]:
    """Map each statistic to the rows that it would count in a warehouse loaded with these readings."""
    fetches = (
        hourly.select("fetch_id").distinct().union(daily.select("fetch_id").distinct())
    )
    return _build_stat_sources(
        dimension,
        hourly.select(*HOUR_KEY).distinct(),
        daily.select(*DAY_KEY).distinct(),
        fetches,
    )


def _build_stat_sources(
    dimension: DataFrame, hourly: DataFrame, daily: DataFrame, bronze: DataFrame
) -> dict[str, DataFrame]:
    return {
        "total_municipalities": dimension,
        "total_provinces": dimension.select("province").distinct(),
        "days_of_history": daily.select("weather_date").distinct(),
        "silver_hourly_rows": hourly,
        "silver_daily_rows": daily,
        "bronze_rows": bronze,
    }
