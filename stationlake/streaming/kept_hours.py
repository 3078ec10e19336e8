"""Tables derived from a deduplicated hourly stream, which keeps the first reading loaded per place and time.

A reading can arrive any number of times and arbitrarily late, so deduplication needs the full history of keys.
That is far too large for stream state. The deduplicated readings are stored in a Parquet table instead, and each
micro-batch reads only the places and dates that it affects.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, window
from pyspark.sql.streaming import StreamingQuery

from stationlake.functions.dates import collect_distinct_dates, is_in_dates
from stationlake.functions.numbers import exact_mean, exact_sum
from stationlake.functions.weather import is_rainy
from stationlake.operators.dedupe import first_per_key
from stationlake.schemas import DAY_KEY, HOUR_KEY
from stationlake.sources.revised_table import UpsertTable
from stationlake.sources.tables import create_empty_table
from stationlake.streaming.runner import start_foreach_batch

HEAVY_RAIN_WINDOW_MM = 20


class DedupedHoursSink(ABC):
    """Maintains the deduplicated hourly readings, and a result table derived from them, at ``location``."""

    key: tuple[str, ...]
    """Key columns of the result table. The first must be its date column."""

    def __init__(self, spark: SparkSession, location: str):
        empty_hours = _select_required_columns(
            create_empty_table(spark, "hourly_readings")
        )
        self._checkpoint = f"{location}/checkpoint"
        self._hours = UpsertTable(
            spark,
            f"{location}/kept_hours",
            empty_hours.schema,
            ("weather_date", *HOUR_KEY),
            "weather_date",
            ["fetch_id"],
        )
        self._result = UpsertTable(
            spark,
            f"{location}/result",
            self._derive(empty_hours).schema,
            self.key,
            self.key[0],
        )

    def start(self, readings: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query over a stream of hourly readings."""
        return start_foreach_batch(
            _select_required_columns(readings), self._absorb, self._checkpoint, every
        )

    def _absorb(self, batch: DataFrame, batch_id: int) -> None:
        changed_hours = self._hours.changes(self._hours.upsert(batch, batch_id))
        self._result.upsert(self._updates(changed_hours), batch_id)

    @abstractmethod
    def _derive(self, hours: DataFrame) -> DataFrame:
        """Compute result rows from deduplicated hourly readings."""

    @abstractmethod
    def _updates(self, changed_hours: DataFrame) -> DataFrame:
        """Return the result rows to upsert after ``changed_hours`` has been stored."""


class LiveDailySummary(DedupedHoursSink):
    """Daily temperature and rainfall aggregates for each place."""

    key = ("weather_date", "municipality_id")

    def read(self) -> DataFrame:
        """Return the summary as of the last completed micro-batch."""
        return self._result.read()

    def _derive(self, hours: DataFrame) -> DataFrame:
        return hours.groupBy(*DAY_KEY).agg(
            exact_mean("temperature_c").alias("avg_temp_c"),
            F.max("temperature_c").alias("max_temp_c"),
            F.min("temperature_c").alias("min_temp_c"),
            exact_sum("precipitation_mm").alias("total_precipitation_mm"),
            count_if(is_rainy("precipitation_mm")).alias("rainy_hours"),
            count("*").alias("total_readings"),
        )

    def _updates(self, changed_hours: DataFrame) -> DataFrame:
        dates = collect_distinct_dates(changed_hours.select("weather_date"))
        return self._derive(
            self._hours.read(dates=dates, matching=changed_hours.select(*DAY_KEY))
        )


class HeavyRainAlerts(DedupedHoursSink):
    """One alert per place and 6-hour window, sliding every 3 hours, with at least ``threshold_mm`` of rain.

    An alert is retracted if an earlier fetch arrives late and brings the total below the threshold.
    """

    key = ("start_date", "municipality_id", "window_start")

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        threshold_mm: int = HEAVY_RAIN_WINDOW_MM,
    ):
        self._threshold_mm = threshold_mm
        super().__init__(spark, location)

    def read(self) -> DataFrame:
        """Return the active alerts as of the last completed micro-batch."""
        return self._result.read().filter("stands").drop("start_date", "stands")

    def _derive(self, hours: DataFrame) -> DataFrame:
        windows = (
            hours.filter(is_rainy("precipitation_mm"))
            .groupBy("municipality_id", window("recorded_at", "6 hours", "3 hours"))
            .agg(
                exact_sum("precipitation_mm").alias("rain_mm"),
                count("*").alias("rainy_hours"),
                F.max("precipitation_mm").alias("peak_mm"),
            )
        )
        return windows.filter(col("rain_mm") >= self._threshold_mm).select(
            "municipality_id",
            col("window.start").cast("date").alias("start_date"),
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "rain_mm",
            "rainy_hours",
            "peak_mm",
            lit(True).alias("stands"),
        )

    def _updates(self, changed_hours: DataFrame) -> DataFrame:
        # A date's last window crosses midnight, so adjacent dates must also be recomputed and read.
        places = changed_hours.select("municipality_id")
        affected_dates = collect_distinct_dates(
            changed_hours.select("weather_date"), offsets=(-1, 0)
        )
        input_dates = collect_distinct_dates(
            changed_hours.select("weather_date"), offsets=(-1, 0, 1)
        )
        current_alerts = self._derive(
            self._hours.read(dates=input_dates, matching=places)
        ).filter(is_in_dates("start_date", affected_dates))
        previous_alerts = self._result.read(
            dates=affected_dates, matching=places
        ).filter("stands")
        return first_per_key(
            current_alerts.union(previous_alerts.withColumn("stands", lit(False))),
            self.key,
            [desc("stands")],
        )


def _select_required_columns(readings: DataFrame) -> DataFrame:
    weather_date = col("recorded_at").cast("date").alias("weather_date")
    return readings.select(
        weather_date, *HOUR_KEY, "fetch_id", "temperature_c", "precipitation_mm"
    )
