"""Fetch queries and extract reports for the location catalog in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stationlake.extract.fetch import fetch
from stationlake.extract.runs import build_forecast_run
from stationlake.extract.summary import (
    summarize_failure_causes,
    summarize_recorded_runs,
)
from stationlake.extract.transports import HttpTransport, RecordedTransport
from stationlake.functions.clock import make_system_clock
from stationlake.schemas import PLACE_KEY
from stationlake.sources.tables import create_empty_table, read_table

log = logging.getLogger(__name__)

SERVICE_URL_SETTING = "spark.stationlake.forecastUrl"


def load_recorded_service(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RecordedTransport]:
    """Return the location catalog and a transport that replays the recorded API responses."""
    recording = read_table(spark, data_dir, "api_responses")
    return read_table(spark, data_dir, "location_catalog"), RecordedTransport(recording)


def extraction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fetch success rates for each recorded run: overall, by municipality type and by province."""
    catalog, transport = load_recorded_service(spark, data_dir)
    return summarize_recorded_runs(catalog, transport.recording)


def fetch_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why attempts failed in each recorded run, and how often a retry succeeded."""
    catalog, transport = load_recorded_service(spark, data_dir)
    return summarize_failure_causes(catalog, transport.recording)


def live_service_fetch(
    spark: SparkSession, data_dir: str, transport: HttpTransport | None = None
) -> DataFrame:
    """Fetch today's forecast from the live API and return each location's request and response.

    The endpoint comes from ``transport`` or from the session config ``spark.stationlake.forecastUrl``.
    Without either, this is a dry run: nothing is sent, and every location has 0 attempts.
    """
    catalog = read_table(spark, data_dir, "location_catalog")
    run = build_forecast_run(make_system_clock()().date())
    if transport is None and (url := spark.conf.get(SERVICE_URL_SETTING, None)):
        transport = HttpTransport({run.feed: url})
    if transport:
        outcomes = fetch(catalog, run, transport)
    else:
        log.warning(
            "%s is not set, so the requests are listed but not sent",
            SERVICE_URL_SETTING,
        )
        dry_run_outcomes = fetch(
            catalog, run, RecordedTransport(create_empty_table(spark, "api_responses"))
        )
        outcomes = dry_run_outcomes.withColumns(
            {"attempts": lit(0), "wait_seconds": lit(0)}
        )
    return outcomes.join(run.requests(catalog), "ordinal").select(
        "ordinal",
        *PLACE_KEY,
        "query",
        "attempts",
        "succeeded",
        "wait_seconds",
        "fetched_at",
        "reply",
    )
