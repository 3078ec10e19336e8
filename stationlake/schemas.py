"""Envelope and payload schemas, and the mapping from payload arrays to warehouse columns."""

from dataclasses import dataclass

PLACE_KEY = ("municipality", "province")
PLACE_COLUMNS = ("municipality", "province", "municipality_type")
HOUR_KEY = ("municipality_id", "recorded_at")
DAY_KEY = ("municipality_id", "weather_date")

PLACE_DDL = "municipality string, province string, municipality_type string"
COORDINATE_TYPE = "decimal(9,6)"
ELEVATION_TYPE = "decimal(8,2)"

# Maximum length, in characters, that the warehouse accepts for each place column.
PLACE_TEXT_LIMITS = {"municipality": 100, "province": 100, "municipality_type": 50}

# Parse header fields as strings and blocks as variants, so one malformed value cannot affect other fields.
ENVELOPE_SCHEMA = """struct<
    municipality: string, province: string, type: string, lat: string, lon: string,
    fetched_at: string, start_date: string, end_date: string,
    data: struct<elevation: string, hourly: variant, daily: variant>
>"""


@dataclass(frozen=True)
class Series:
    """Mapping from one array in a payload block to its target column and SQL type."""

    field: str
    column: str
    sql_type: str

    @property
    def is_temporal(self) -> bool:
        """Whether the elements are ISO date or timestamp strings rather than numbers."""
        return self.sql_type in ("date", "timestamp_ntz")


@dataclass(frozen=True)
class Block:
    """A payload object of parallel arrays, where each measure is aligned by index with the ``time`` array."""

    name: str
    time: Series
    measures: tuple[Series, ...]

    @property
    def series(self) -> tuple[Series, ...]:
        """The time series followed by all measure series."""
        return (self.time, *self.measures)

    @property
    def measure_fields(self) -> tuple[str, ...]:
        """The payload field names of the measures."""
        return tuple(measure.field for measure in self.measures)

    @property
    def measure_ddl(self) -> str:
        """The DDL string for the measure columns."""
        return ", ".join(
            f"{measure.column} {measure.sql_type}" for measure in self.measures
        )


HOURLY = Block(
    name="hourly",
    time=Series("time", "recorded_at", "timestamp_ntz"),
    measures=(
        Series("temperature_2m", "temperature_c", "decimal(5,2)"),
        Series("precipitation", "precipitation_mm", "decimal(6,2)"),
        Series("windspeed_10m", "windspeed_kmh", "decimal(6,2)"),
        Series("relativehumidity_2m", "humidity_pct", "int"),
        Series("cloudcover", "cloudcover_pct", "int"),
        Series("visibility", "visibility_m", "decimal(10,2)"),
        Series("uv_index", "uv_index", "decimal(4,2)"),
        Series("surface_pressure", "surface_pressure_hpa", "decimal(7,2)"),
    ),
)

DAILY = Block(
    name="daily",
    time=Series("time", "weather_date", "date"),
    measures=(
        Series("temperature_2m_max", "temperature_max_c", "decimal(5,2)"),
        Series("temperature_2m_min", "temperature_min_c", "decimal(5,2)"),
        Series("precipitation_sum", "precipitation_sum_mm", "decimal(7,2)"),
        Series("windspeed_10m_max", "windspeed_max_kmh", "decimal(6,2)"),
        Series("sunrise", "sunrise_at", "timestamp_ntz"),
        Series("sunset", "sunset_at", "timestamp_ntz"),
        Series("daylight_duration", "daylight_duration_s", "decimal(10,2)"),
        Series("weathercode", "weathercode", "int"),
    ),
)

BLOCKS = (HOURLY, DAILY)
