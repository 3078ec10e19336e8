"""Injectable clocks for the timestamps that jobs write."""

from collections.abc import Callable
from datetime import datetime
from zoneinfo import ZoneInfo

DEFAULT_TIME_ZONE = "Africa/Johannesburg"

Clock = Callable[[], datetime]
"""A callable that returns the local wall time as a naive datetime."""


def make_system_clock(time_zone: str = DEFAULT_TIME_ZONE) -> Clock:
    """Create a clock that returns the current time in ``time_zone``, regardless of the host's time zone."""
    return lambda: datetime.now(ZoneInfo(time_zone)).replace(tzinfo=None)


def make_fixed_clock(timestamp: datetime) -> Clock:
    """Create a clock that always returns ``timestamp``, for replaying a run."""
    return lambda: timestamp
