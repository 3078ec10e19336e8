"""Arithmetic on local wall times (``timestamp_ntz``) that is independent of the session time zone.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert to zoned timestamps, which shifts
wall times that fall in a daylight-saving gap of the session time zone. These expressions avoid that.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod, translate

MICROS_PER_HOUR = 3_600_000_000

_EPOCH_SQL = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_ISO_TIME_PATTERN = r"^(?!0000)(\d{4}-\d\d-\d\d(?:$|[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?))(?:Z|[+-]\d\d(?::?\d\d)?)?$"


def parse_wall_time_sql(text_sql: str) -> str:
    """Build SQL to parse an ISO string as a wall time, or null. A bare date means midnight; UTC offsets are ignored."""
    return f"try_cast(regexp_extract({text_sql}, r'{_ISO_TIME_PATTERN}', 1) AS timestamp_ntz)"


def parse_wall_time(column: str) -> Column:
    """Parse a column of ISO strings as wall times."""
    return expr(parse_wall_time_sql(column))


def format_iso_time(timestamp: Column) -> Column:
    """Format a wall time as an ISO string, with fractional seconds only if they are non-zero."""
    return translate(timestamp.cast("string"), " ", "T")


def wall_time_literal(timestamp: datetime) -> Column:
    """Convert a Python datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_wall_micros(timestamp: Column) -> Column:
    """Convert a wall time to wall-clock microseconds since the 1970 epoch."""
    return call_function(
        "div", timestamp - expr(_EPOCH_SQL), expr("INTERVAL '0.000001' SECOND")
    )


def period_index(micros: Column, hours: int) -> Column:
    """Return the index of the epoch-aligned period of ``hours`` hours that contains a ``to_wall_micros`` value."""
    period_micros = lit(hours * MICROS_PER_HOUR)
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def from_hour_index(hour_index: Column) -> Column:
    """Return the wall time at which the one-hour period with this index starts."""
    return expr(_EPOCH_SQL) + hours_interval(hours=1) * hour_index


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a wall time to the start of its hour."""
    return from_hour_index(period_index(to_wall_micros(timestamp), hours=1))


def hours_interval(hours: int) -> Column:
    """Return an interval literal of ``hours`` hours."""
    return expr(f"INTERVAL {hours} HOURS")
