"""Extract jobs for daily forecasts and historical date ranges."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from stationlake.extract.envelopes import build_envelopes
from stationlake.extract.fetch import fetch, limit_catalog
from stationlake.extract.runs import (
    DEFAULT_ATTEMPTS,
    DEFAULT_BACKFILL_DAYS,
    FetchRun,
    build_archive_run,
    build_forecast_run,
)
from stationlake.extract.summary import summarize_outcomes
from stationlake.extract.transports import Transport
from stationlake.functions.clock import DEFAULT_TIME_ZONE, Clock, make_system_clock
from stationlake.sources import landing
from stationlake.sources.storage import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractResult:
    """Result of an extract. ``outcomes`` has one row per requested place, whether or not its fetch succeeded."""

    landing_dir: str
    batch_name: str
    outcomes: DataFrame

    def records(self) -> DataFrame:
        """Read the batch back from the landing directory."""
        return landing.read_batch(
            self.outcomes.sparkSession, self.landing_dir, self.batch_name
        )

    def skipped(self) -> DataFrame:
        """Return the places for which every fetch attempt failed."""
        return self.outcomes.filter(~col("succeeded"))

    def summary(self) -> DataFrame:
        """Return success rates overall, by place type and by province."""
        return summarize_outcomes(self.outcomes)


def extract_forecast(
    catalog: DataFrame,
    transport: Transport,
    landing_dir: str,
    run_date: date,
    sample_size: int | None = None,
    forecast_days: int = 1,
    time_zone: str = DEFAULT_TIME_ZONE,
    attempts: int = DEFAULT_ATTEMPTS,
    clock: Clock | None = None,
) -> ExtractResult:
    """Fetch the forecast for each catalog place and land the batch for ``run_date``, overwriting any existing one."""
    run = build_forecast_run(run_date, forecast_days, time_zone).with_attempts(attempts)
    batch_name = landing.forecast_batch_name(run_date)
    return fetch_and_land(
        limit_catalog(catalog, sample_size),
        run,
        transport,
        landing_dir,
        batch_name,
        clock,
    )


def extract_history(
    catalog: DataFrame,
    transport: Transport,
    landing_dir: str,
    run_date: date,
    sample_size: int | None = None,
    days: int = DEFAULT_BACKFILL_DAYS,
    time_zone: str = DEFAULT_TIME_ZONE,
    attempts: int = DEFAULT_ATTEMPTS,
    clock: Clock | None = None,
) -> ExtractResult:
    """Fetch the last ``days`` days of archive data for each catalog place and land the batch for that date range."""
    run = build_archive_run(run_date, days, time_zone).with_attempts(attempts)
    batch_name = landing.historical_batch_name(
        run_date - timedelta(days=days), run_date
    )
    return fetch_and_land(
        limit_catalog(catalog, sample_size),
        run,
        transport,
        landing_dir,
        batch_name,
        clock,
    )


def fetch_and_land(
    places: DataFrame,
    run: FetchRun,
    transport: Transport,
    landing_dir: str,
    batch_name: str,
    clock: Clock | None = None,
    extend: bool = False,
) -> ExtractResult:
    """Fetch data for ``places`` and land the envelopes, overwriting the batch or appending to it if ``extend`` is set.

    The outcomes are materialized before writing, so a job that fails while fetching leaves the existing batch intact.
    """
    outcomes = materialize(fetch(places, run, transport), "replies")
    clock = clock or make_system_clock(run.time_zone)
    landing.write_batch(
        build_envelopes(outcomes, run), landing_dir, batch_name, clock, extend
    )

    total, landed = outcomes.agg(count("*"), count_if("succeeded")).first()
    log_level = logging.INFO if landed == total else logging.WARNING
    log.log(
        log_level,
        "%s: landed %d of %d places, skipped %d",
        batch_name,
        landed,
        total,
        total - landed,
    )
    return ExtractResult(landing_dir, batch_name, outcomes.drop("reply"))
