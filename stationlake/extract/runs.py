"""Request parameters and retry policies for each type of extract run."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from urllib.parse import urlencode

from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string, lit

from stationlake.functions.clock import DEFAULT_TIME_ZONE
from stationlake.schemas import DAILY, HOURLY

DEFAULT_ATTEMPTS = 3
DEFAULT_BACKFILL_DAYS = 90

# The fields that the dashboard shows.
DASHBOARD_HOURLY_FIELDS = (
    "temperature_2m",
    "precipitation",
    "relativehumidity_2m",
    "uv_index",
)
DASHBOARD_DAILY_FIELDS = tuple(
    name for name in DAILY.measure_fields if name != "daylight_duration"
)


@dataclass(frozen=True)
class RetryPolicy:
    """Attempt limit and backoff per location. Timeouts back off exponentially from 2s; other failures wait 2s.

    With ``impatient`` set, every failure backs off exponentially, but there is no wait after the last attempt.
    """

    count: int = DEFAULT_ATTEMPTS
    first: int = 1
    impatient: bool = False

    def __post_init__(self) -> None:
        if self.count < 1:
            raise ValueError("A fetch needs at least one attempt")

    @property
    def attempts(self) -> range:
        """The attempt numbers."""
        return range(self.first, self.first + self.count)

    def wait_seconds(self, attempt: int, timed_out: bool) -> int:
        """Return the backoff delay after a failed attempt."""
        if self.impatient and attempt == self.attempts[-1]:
            return 0
        return 2 ** (attempt - self.first + 1) if timed_out or self.impatient else 2


@dataclass(frozen=True)
class FetchRun:
    """Configuration for one extract run. ``period`` holds the request parameters that set the date range."""

    feed: str
    run_date: date
    period: Mapping[str, str]
    timeout_s: int
    time_zone: str = DEFAULT_TIME_ZONE
    hourly_fields: tuple[str, ...] = HOURLY.measure_fields
    daily_fields: tuple[str, ...] = DAILY.measure_fields
    retry: RetryPolicy = field(default_factory=RetryPolicy)

    def with_attempts(self, count: int, first: int = 1) -> "FetchRun":
        """Return a copy of this run with ``count`` attempts per location, numbered from ``first``."""
        return replace(self, retry=replace(self.retry, count=count, first=first))

    def requests(self, locations: DataFrame) -> DataFrame:
        """Return one row (ordinal, query) per location, where ``query`` is the request's URL query string."""
        common_params = {
            "hourly": ",".join(self.hourly_fields),
            "daily": ",".join(self.daily_fields),
            "timezone": self.time_zone,
            **self.period,
        }
        query = format_string(
            "latitude=%s&longitude=%s&%s",
            "lat",
            "lon",
            lit(urlencode(common_params, safe=",")),
        )
        return locations.select("ordinal", query.alias("query"))


def build_forecast_run(
    run_date: date, forecast_days: int = 1, time_zone: str = DEFAULT_TIME_ZONE
) -> FetchRun:
    """Build the daily forecast run, which requests every field that the warehouse stores."""
    return FetchRun(
        "forecast",
        run_date,
        {"forecast_days": str(forecast_days)},
        timeout_s=30,
        time_zone=time_zone,
    )


def build_archive_run(
    run_date: date,
    days: int = DEFAULT_BACKFILL_DAYS,
    time_zone: str = DEFAULT_TIME_ZONE,
) -> FetchRun:
    """Build an archive run from ``days`` days before the run date through the run date, inclusive."""
    period = {
        "start_date": (run_date - timedelta(days=days)).isoformat(),
        "end_date": run_date.isoformat(),
    }
    return FetchRun("archive", run_date, period, timeout_s=60, time_zone=time_zone)


def build_dashboard_run(run_date: date, time_zone: str = DEFAULT_TIME_ZONE) -> FetchRun:
    """Build today's forecast run for the dashboard fields. It backs off after every failure but the last."""
    return FetchRun(
        "dashboard",
        run_date,
        {"forecast_days": "1"},
        timeout_s=30,
        time_zone=time_zone,
        hourly_fields=DASHBOARD_HOURLY_FIELDS,
        daily_fields=DASHBOARD_DAILY_FIELDS,
        retry=RetryPolicy(impatient=True),
    )
