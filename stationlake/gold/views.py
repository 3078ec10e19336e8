"""Definitions of the six gold views.

Each view is a single Spark SQL query over ``{hours}`` and ``{days}``, the deduplicated silver tables.
The same SQL defines the catalog view and runs directly on DataFrames with matching schemas.

Ranks are computed from row counts per value and joined back to the rows. Both sides reuse one shuffle, so each
table is scanned once, and Spark prunes the ranking from queries that do not use a rank column.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from stationlake.functions.numbers import exact_mean_sql, exact_sum_sql
from stationlake.operators.combine import build_reusable_shuffle_sql
from stationlake.operators.ranking import build_score_ranks_sql
from stationlake.schemas import DAY_KEY, PLACE_COLUMNS


@dataclass(frozen=True)
class GoldView:
    """A named SQL query. Spark eliminates its ``ORDER BY`` when the downstream query does not depend on the order."""

    name: str
    sql: str

    def definition(self, hours: str, days: str) -> str:
        """Return the view's SQL with the given silver table names substituted."""
        return self.sql.format(hours=hours, days=days)

    def over(self, **silver_dfs: DataFrame) -> DataFrame:
        """Run the view's query on the DataFrames passed as ``hours``, ``days`` or both."""
        return next(iter(silver_dfs.values())).sparkSession.sql(self.sql, **silver_dfs)


_HOURLY_AGGREGATES = {
    "avg_temp_c": exact_mean_sql("temperature_c"),
    "max_temp_c": "max(temperature_c)",
    "min_temp_c": "min(temperature_c)",
    "total_precipitation_mm": exact_sum_sql("precipitation_mm"),
    "rainy_hours": "count_if(is_rainy)",
    "avg_humidity_pct": exact_mean_sql("humidity_pct", summed_as="bigint"),
    "avg_windspeed_kmh": exact_mean_sql("windspeed_kmh"),
    "max_windspeed_kmh": "max(windspeed_kmh)",
    "avg_cloudcover_pct": exact_mean_sql("cloudcover_pct", summed_as="bigint"),
    "max_uv_index": "max(uv_index)",
}

# Rank null maximums first so that missing data is visible. The sentinel 1000 exceeds any stored temperature.
_MAX_TEMP_SORT_KEY = "coalesce(temperature_max_c, 1000.00)"

_DAY_COLUMNS = (
    *PLACE_COLUMNS,
    "temperature_max_c",
    "temperature_min_c",
    "weathercode",
    "weather_description",
)


def _aggregates_sql(*names: str) -> str:
    return ", ".join(f"{_HOURLY_AGGREGATES[name]} AS {name}" for name in names)


DAILY_SUMMARY = GoldView(
    "daily_summary",
    f"""
    SELECT municipality, province, municipality_type, weather_date,
           {_aggregates_sql(*_HOURLY_AGGREGATES)},
           count(*) AS total_readings
    FROM {{hours}}
    GROUP BY municipality, province, municipality_type, weather_date
    """,
)

PROVINCE_SUMMARY = GoldView(
    "province_summary",
    f"""
    SELECT province, weather_date,
           count(DISTINCT municipality) AS total_municipalities,
           {_aggregates_sql("avg_temp_c", "max_temp_c", "min_temp_c", "total_precipitation_mm", "avg_humidity_pct")},
           {_aggregates_sql("avg_windspeed_kmh", "max_windspeed_kmh", "avg_cloudcover_pct", "max_uv_index")},
           count_if(is_rainy) AS total_rainy_readings,
           count(*) AS total_readings
    FROM {{hours}}
    GROUP BY province, weather_date
    """,
)

HOTTEST_MUNICIPALITIES = GoldView(
    "hottest_municipalities",
    f"""
    WITH scored AS ({build_reusable_shuffle_sql("{days}", DAY_KEY, [*_DAY_COLUMNS, "temperature_range_c", f"{_MAX_TEMP_SORT_KEY} AS heat"])}),
         ranks AS ({build_score_ranks_sql("scored", ["weather_date"], "heat")})
    SELECT weather_date, municipality_id, municipality, province, municipality_type,
           temperature_max_c, temperature_min_c, temperature_range_c, weathercode, weather_description,
           score_rank AS temp_rank
    FROM scored LEFT JOIN ranks USING (weather_date, heat)
    ORDER BY weather_date DESC, temperature_max_c DESC NULLS FIRST, municipality_id
    """,
)

RAINIEST_MUNICIPALITIES = GoldView(
    "rainiest_municipalities",
    f"""
    WITH rainy AS (SELECT * FROM {{days}} WHERE precipitation_sum_mm > 0),
         wet AS ({build_reusable_shuffle_sql("rainy", DAY_KEY, [*_DAY_COLUMNS, "precipitation_sum_mm", "windspeed_max_kmh"])}),
         ranks AS ({build_score_ranks_sql("wet", ["weather_date"], "precipitation_sum_mm")})
    SELECT weather_date, municipality_id, municipality, province, municipality_type,
           precipitation_sum_mm, temperature_max_c, temperature_min_c, windspeed_max_kmh,
           weathercode, weather_description, score_rank AS rain_rank
    FROM wet LEFT JOIN ranks USING (weather_date, precipitation_sum_mm)
    ORDER BY weather_date DESC, precipitation_sum_mm DESC, municipality_id
    """,
)

# The window frame is seven rows, so it spans gaps in the dates. Each municipality has one row per date, so
# its window partition is bounded by the number of dates, no matter how often the data was fetched.
WEEKLY_TRENDS = GoldView(
    "weekly_trends",
    f"""
    SELECT municipality_id, municipality, province, municipality_type, weather_date,
           temperature_max_c, temperature_min_c, precipitation_sum_mm,
           {exact_mean_sql("temperature_max_c", "decimal(5,2)", over="OVER week")} AS rolling_7d_avg_max_temp_c,
           {exact_mean_sql("temperature_min_c", "decimal(5,2)", over="OVER week")} AS rolling_7d_avg_min_temp_c,
           sum(precipitation_sum_mm) OVER week AS rolling_7d_total_rain_mm,
           count_if(precipitation_sum_mm > 0) OVER week AS rolling_7d_rainy_days,
           count(*) OVER week AS days_in_window
    FROM {{days}}
    WINDOW week AS (PARTITION BY municipality_id ORDER BY weather_date ROWS 6 PRECEDING)
    ORDER BY municipality, weather_date DESC, municipality_id
    """,
)

# Hourly rows are aggregated by day before the join, and both ranks share one row count per maximum temperature.
# Ranks are keyed on both tables' (equal) date columns, so a date filter also prunes both tables in the rank subqueries.
_DATE_COLUMNS = ["weather_date", "daily_date"]
_HOURLY_MEANS = (
    "avg_temp_c",
    "avg_humidity_pct",
    "avg_windspeed_kmh",
    "avg_cloudcover_pct",
)
_HOURLY_METRICS = (*_HOURLY_MEANS, "rainy_hours", "max_uv_index")
_DAILY_METRICS = (
    "temperature_range_c",
    "precipitation_sum_mm",
    "sunrise_at",
    "sunset_at",
    "daylight_duration_h",
)
_COMPARISON_COLUMNS = (
    *_DAY_COLUMNS,
    *_HOURLY_METRICS,
    *_DAILY_METRICS,
    f"{_MAX_TEMP_SORT_KEY} AS heat",
)
CITY_COMPARISON = GoldView(
    "city_comparison",
    f"""
    WITH from_hours AS (
             SELECT municipality_id, municipality, province, municipality_type, weather_date,
                    {_aggregates_sql(*_HOURLY_METRICS)}
             FROM {{hours}}
             GROUP BY municipality_id, municipality, province, municipality_type, weather_date),
         from_days AS (
             SELECT municipality_id, weather_date, temperature_max_c, temperature_min_c, temperature_range_c,
                    precipitation_sum_mm, sunrise_at, sunset_at, daylight_duration_h, weathercode, weather_description
             FROM {{days}}),
         joined AS (
             SELECT /*+ MERGE(from_days) */ *, from_days.weather_date AS daily_date
             FROM from_hours JOIN from_days USING (municipality_id, weather_date)),
         compared AS ({build_reusable_shuffle_sql("joined", ["municipality_id", *_DATE_COLUMNS], _COMPARISON_COLUMNS)}),
         tallies AS (
             SELECT weather_date, daily_date, province, heat, count(*) AS places
             FROM compared GROUP BY weather_date, daily_date, province, heat),
         provincial AS ({build_score_ranks_sql("tallies", [*_DATE_COLUMNS, "province"], "heat", weight="places")}),
         national AS ({build_score_ranks_sql("tallies", _DATE_COLUMNS, "heat", weight="places")})
    SELECT municipality_id, municipality, province, municipality_type, weather_date,
           temperature_max_c, temperature_min_c, temperature_range_c,
           avg_temp_c, avg_humidity_pct, avg_windspeed_kmh, avg_cloudcover_pct,
           precipitation_sum_mm AS total_rain_mm, rainy_hours, max_uv_index,
           sunrise_at, sunset_at, daylight_duration_h, weathercode, weather_description,
           provincial.score_rank AS temp_rank_in_province, national.score_rank AS temp_rank_national
    FROM compared
    LEFT JOIN provincial USING (weather_date, daily_date, province, heat)
    LEFT JOIN national USING (weather_date, daily_date, heat)
    ORDER BY weather_date DESC, temperature_max_c DESC NULLS FIRST, municipality_id
    """,
)

GOLD_VIEWS = (
    DAILY_SUMMARY,
    PROVINCE_SUMMARY,
    HOTTEST_MUNICIPALITIES,
    RAINIEST_MUNICIPALITIES,
    WEEKLY_TRENDS,
    CITY_COMPARISON,
)
