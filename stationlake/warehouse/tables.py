"""Warehouse table definitions: schemas, keys and partitioning."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from stationlake.schemas import (
    COORDINATE_TYPE,
    DAILY,
    DAY_KEY,
    ELEVATION_TYPE,
    HOUR_KEY,
    HOURLY,
    PLACE_DDL,
    PLACE_KEY,
)
from stationlake.sources.storage import PAYLOAD_ROW_GROUP_BYTES
from stationlake.sources.tables import INPUT_SCHEMAS

DERIVED_DAY_TYPE = "decimal(5,2)"
FETCH_KEY = (*PLACE_KEY, "fetched_at")
RECORD_KEY = ("file_name", "record_id", "envelope_hash")

_ROW_GROUP_BYTES = 128 * 1024 * 1024
_LINEAGE_DDL = "file_name string, record_id bigint, loaded_at timestamp_ntz"
_BRONZE_DDL = (
    f"id bigint, {PLACE_DDL}, lat {COORDINATE_TYPE}, lon {COORDINATE_TYPE}, elevation_m {ELEVATION_TYPE}, "
    f"fetched_at timestamp_ntz, weather_date date, raw_json string, {_LINEAGE_DDL}, arrived_at timestamp_ntz, "
    "fetch_date date"
)


@dataclass(frozen=True)
class Table:
    """A Parquet table with one row per ``key``.

    The ``partition`` date is derived from the key, so a load finds duplicates by reading only the affected partitions.
    Each file covers a narrow range of ``cluster_by``. This co-locates a place's hourly rows, which enables data
    skipping by place and partial aggregation by day before a shuffle.
    """

    layer: str
    name: str
    columns: str
    key: tuple[str, ...]
    partition: str | None = None
    cluster_by: str | None = None

    @property
    def schema(self) -> StructType:
        """The table schema, parsed from the ``columns`` DDL."""
        return StructType.fromDDL(self.columns)

    @property
    def row_group_bytes(self) -> int:
        """The Parquet row group size, which is smaller for bronze tables because they store JSON payloads."""
        return PAYLOAD_ROW_GROUP_BYTES if self.layer == "bronze" else _ROW_GROUP_BYTES


RAW_HOURLY = Table(
    "bronze", "raw_weather_hourly", _BRONZE_DDL, FETCH_KEY, partition="fetch_date"
)
RAW_DAILY = Table(
    "bronze", "raw_weather_daily", _BRONZE_DDL, FETCH_KEY, partition="fetch_date"
)

DIM_MUNICIPALITIES = Table(
    "silver", "dim_municipalities", INPUT_SCHEMAS["dim_municipalities"], PLACE_KEY
)

WEATHER_HOURLY = Table(
    "silver",
    "weather_hourly",
    f"id bigint, municipality_id bigint, {PLACE_DDL}, recorded_at timestamp_ntz, {HOURLY.measure_ddl}, "
    f"is_rainy boolean, is_daytime boolean, {_LINEAGE_DDL}, weather_date date",
    HOUR_KEY,
    partition="weather_date",
    cluster_by="municipality_id",
)

WEATHER_DAILY = Table(
    "silver",
    "weather_daily",
    f"id bigint, municipality_id bigint, {PLACE_DDL}, elevation_m {ELEVATION_TYPE}, {DAILY.measure_ddl}, "
    f"temperature_range_c {DERIVED_DAY_TYPE}, daylight_duration_h {DERIVED_DAY_TYPE}, "
    f"weather_description string, {_LINEAGE_DDL}, weather_date date",
    DAY_KEY,
    partition="weather_date",
    cluster_by="municipality_id",
)

# A re-extracted batch reuses its record IDs, so the envelope hash is part of the key. The table is append-only:
# replaying a record adds a second row with ``replayed`` set, whose reason is null if the replay succeeded.
QUARANTINE = Table(
    "bronze",
    "quarantine",
    "id bigint, municipality string, province string, reason string, envelope string, "
    f"envelope_hash bigint, replayed boolean, {_LINEAGE_DDL}",
    (*RECORD_KEY, "replayed"),
)

LAYER_TABLES = (
    RAW_HOURLY,
    RAW_DAILY,
    DIM_MUNICIPALITIES,
    WEATHER_HOURLY,
    WEATHER_DAILY,
)
ALL_TABLES = (*LAYER_TABLES, QUARANTINE)
