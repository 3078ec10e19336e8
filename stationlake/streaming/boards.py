"""Streaming aggregations for live dashboards. State grows with the number of output rows, not readings."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    isnull,
    least,
    max_by,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from stationlake.functions.wall_time import truncate_to_hour, hours_interval
from stationlake.functions.weather import (
    is_rainy,
    is_plausible_humidity,
    is_plausible_temperature,
)
from stationlake.sources.revised_table import UpsertTable
from stationlake.sources.tables import create_empty_table
from stationlake.streaming.runner import start_foreach_batch

DELAY_LIMIT_HOURS = 24


class StreamingAggregate(ABC):
    """An aggregate of hourly readings, stored at ``location`` and updated after every micro-batch.

    Late data is never dropped, and the result does not depend on micro-batch boundaries.
    """

    key: tuple[str, ...]
    dated_by: str | None = None

    def __init__(self, spark: SparkSession, location: str):
        self._checkpoint = f"{location}/checkpoint"
        schema = self.aggregate(create_empty_table(spark, "hourly_readings")).schema
        self._table = UpsertTable(
            spark, f"{location}/board", schema, self.key, self.dated_by
        )

    @staticmethod
    @abstractmethod
    def aggregate(readings: DataFrame) -> DataFrame:
        """Aggregate a streaming or batch DataFrame of readings into the output rows."""

    def start(self, readings: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query over a stream of hourly readings."""
        return start_foreach_batch(
            self.aggregate(readings),
            self._store,
            self._checkpoint,
            every,
            output_mode="update",
        )

    def read(self) -> DataFrame:
        """Return the aggregate as of the last completed micro-batch."""
        return self._table.read()

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        if batch_id > self._table.latest_revision():
            self._table.upsert(updates, batch_id)
        else:
            # A replayed batch is already stored, but it must still be consumed for the aggregation state to advance.
            updates.write.format("noop").mode("append").save()


class LatestConditions(StreamingAggregate):
    """The latest reading for each place. Ties on the same hour go to the reading loaded first."""

    key = ("municipality_id",)

    @staticmethod
    def aggregate(readings: DataFrame) -> DataFrame:
        """Return one row per place with its latest reading."""
        conditions = struct(
            "municipality",
            "province",
            "recorded_at",
            "fetch_id",
            "temperature_c",
            "humidity_pct",
            "windspeed_kmh",
            is_rainy("precipitation_mm").alias("is_rainy"),
        )
        ordering_key = struct("recorded_at", bitwise_not("fetch_id").alias("earliness"))
        return (
            readings.groupBy("municipality_id")
            .agg(
                max_by(conditions, ordering_key).alias("shown"),
                count("*").alias("rows_seen"),
            )
            .select("municipality_id", "shown.*", "rows_seen")
        )


class QualityMonitor(StreamingAggregate):
    """Counts of missing, out-of-range and delayed readings per feed and fetch hour."""

    key = ("feed", "window_start")
    dated_by = "window_start"

    @staticmethod
    def aggregate(readings: DataFrame) -> DataFrame:
        """Return one row per feed and hour. The counts include duplicate readings."""
        return readings.groupBy(
            "feed", truncate_to_hour(col("fetched_at")).alias("window_start")
        ).agg(
            count("*").alias("readings"),
            count_if(isnull("temperature_c")).alias("missing_temperature"),
            count_if(~is_plausible_temperature("temperature_c")).alias(
                "bad_temperature"
            ),
            count_if(~is_plausible_humidity("humidity_pct")).alias("bad_humidity"),
            count_if(least("precipitation_mm", "windspeed_kmh", "uv_index") < 0).alias(
                "negative_values"
            ),
            count_if(
                col("loaded_at") - col("fetched_at") > hours_interval(DELAY_LIMIT_HOURS)
            ).alias("delayed"),
        )
