"""Weather code labels, plausibility checks and derived column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_element_at, when

# WMO weather interpretation codes and their labels.
WEATHER_LABELS = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Icy fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Heavy drizzle",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    71: "Slight snow",
    73: "Moderate snow",
    75: "Heavy snow",
    80: "Slight showers",
    81: "Moderate showers",
    82: "Heavy showers",
    95: "Thunderstorm",
    96: "Thunderstorm with hail",
    99: "Thunderstorm with heavy hail",
}
UNKNOWN_LABEL = "Unknown"

# Inclusive bounds for a plausible reading.
MIN_TEMPERATURE_C, MAX_TEMPERATURE_C = -20, 60
MIN_HUMIDITY_PCT, MAX_HUMIDITY_PCT = 0, 100


def weather_description(code: Column) -> Column:
    """Map a weather code to its label. Unrecognized and null codes map to ``Unknown``."""
    map_entries = ", ".join(
        f"{wmo_code}, '{label}'" for wmo_code, label in WEATHER_LABELS.items()
    )
    return coalesce(
        try_element_at(expr(f"map({map_entries})"), code), lit(UNKNOWN_LABEL)
    )


def is_plausible_temperature(column: str) -> Column:
    """Return whether the temperature is within the plausible range, or null for null input."""
    return col(column).between(MIN_TEMPERATURE_C, MAX_TEMPERATURE_C)


def is_plausible_humidity(column: str) -> Column:
    """Return whether the relative humidity is within the plausible range, or null for null input."""
    return col(column).between(MIN_HUMIDITY_PCT, MAX_HUMIDITY_PCT)


def is_rainy(column: str) -> Column:
    """Return whether precipitation is above zero, or null for null input."""
    return col(column) > 0


def is_daytime(timestamp: Column, sunrise: Column, sunset: Column) -> Column:
    """Return whether the timestamp is between sunrise and sunset (inclusive), or null if either is null."""
    return when(
        sunrise.isNotNull() & sunset.isNotNull(), timestamp.between(sunrise, sunset)
    )


def temperature_range(maximum: Column, minimum: Column) -> Column:
    """Return the daily maximum minus the minimum. The result is negative if the source swapped them."""
    return maximum - minimum


def daylight_hours(seconds: Column) -> Column:
    """Convert decimal seconds to hours, rounded half away from zero to 2 decimal places."""
    return F.round(seconds / 3600, 2)
