"""Flag incoming hourly readings as day or night using the sunrise and sunset from the same fetch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from stationlake.functions.dates import collect_distinct_dates
from stationlake.functions.weather import is_daytime
from stationlake.operators.combine import disable_broadcast
from stationlake.sources.revised_table import UpsertTable
from stationlake.sources.tables import create_empty_table
from stationlake.streaming.runner import start_foreach_batch

_DAY_FETCH_KEY = ["weather_date", "fetch_id"]
_HOUR_FETCH_KEY = [*_DAY_FETCH_KEY, "recorded_at"]
_HOUR_COLUMNS = [*_DAY_FETCH_KEY, "municipality_id", "recorded_at", "temperature_c"]
_DAY_COLUMNS = [
    *_DAY_FETCH_KEY,
    "municipality_id",
    "sunrise_at",
    "sunset_at",
    "weathercode",
]


class DaytimeJoin:
    """Joins the hourly and daily streams regardless of arrival order, and stores each joined row once.

    A matching row can arrive arbitrarily late, so a stream-stream join would need unbounded state on both
    sides. Instead, both sides are Parquet tables at ``location``, and each micro-batch reads only its own
    dates. An hourly row that arrives before its daily row is stored as unmatched, then again once matched.
    """

    def __init__(self, spark: SparkSession, location: str):
        empty_hours = _select_hour_columns(create_empty_table(spark, "hourly_readings"))
        empty_days = create_empty_table(spark, "daily_readings").select(_DAY_COLUMNS)
        hour_schema = _with_daytime_flag(empty_hours, empty_days).schema
        self._checkpoint = f"{location}/checkpoint"
        open_table = partial(
            UpsertTable, spark, dated_by="weather_date", inserts_only=True
        )
        self._days = open_table(f"{location}/days", empty_days.schema, _DAY_FETCH_KEY)
        self._hours = open_table(
            f"{location}/hours", hour_schema, ["met", *_HOUR_FETCH_KEY]
        )

    def start(
        self, hourly: DataFrame, daily: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query over the hourly and daily reading streams."""
        combined = _select_hour_columns(hourly).unionByName(
            daily.select(_DAY_COLUMNS), allowMissingColumns=True
        )
        return start_foreach_batch(combined, self._absorb, self._checkpoint, every)

    def read(self) -> DataFrame:
        """Return the hourly rows matched to a daily row, as of the last completed micro-batch."""
        return self._hours.read().filter("met").drop("weather_date", "met")

    def _absorb(self, batch: DataFrame, batch_id: int) -> None:
        days = batch.filter(isnull("recorded_at")).select(_DAY_COLUMNS)
        day_dates = collect_distinct_dates(days.select("weather_date"))
        existing_days = self._days.read(
            dates=day_dates, matching=days.select("fetch_id")
        )
        new_days = self._days.changes(
            self._days.upsert(
                _filter_new_rows(days, existing_days, _DAY_FETCH_KEY), batch_id
            )
        )
        unmatched_hours = (
            self._hours.read(dates=day_dates).filter(~col("met")).select(_HOUR_COLUMNS)
        )
        newly_matched = _with_daytime_flag(unmatched_hours, new_days).filter("met")

        hours = batch.filter(isnotnull("recorded_at")).select(_HOUR_COLUMNS)
        hour_dates = collect_distinct_dates(hours.select("weather_date"))
        existing_hours = self._hours.read(
            dates=hour_dates, matching=hours.select("fetch_id")
        )
        new_hours = _with_daytime_flag(
            _filter_new_rows(hours, existing_hours, _HOUR_FETCH_KEY),
            self._days.read(dates=hour_dates),
        )
        self._hours.upsert(new_hours.union(newly_matched), batch_id)


def _select_hour_columns(hourly: DataFrame) -> DataFrame:
    return hourly.withColumn("weather_date", col("recorded_at").cast("date")).select(
        _HOUR_COLUMNS
    )


def _filter_new_rows(df: DataFrame, existing: DataFrame, key: list[str]) -> DataFrame:
    """Deduplicate and drop existing keys. Rows that share a key are identical, so any of them can be kept."""
    return df.dropDuplicates(key).join(disable_broadcast(existing), key, "left_anti")


def _with_daytime_flag(hours: DataFrame, days: DataFrame) -> DataFrame:
    """Left-join hours to days to add the weather code and daytime flag. ``met`` marks the matched rows."""
    day_lookup = disable_broadcast(days.withColumn("met", lit(True)))
    return hours.join(day_lookup, [*_DAY_FETCH_KEY, "municipality_id"], "left").select(
        *_HOUR_COLUMNS,
        "weathercode",
        is_daytime(col("recorded_at"), col("sunrise_at"), col("sunset_at")).alias(
            "is_daytime"
        ),
        isnotnull("met").alias("met"),
    )
