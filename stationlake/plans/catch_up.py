"""Catch-up job: fetch and load only the places that a day's extract skipped."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stationlake.extract.runs import DEFAULT_ATTEMPTS, build_forecast_run
from stationlake.extract.transports import Transport
from stationlake.functions.clock import DEFAULT_TIME_ZONE, Clock
from stationlake.plans.extract import ExtractResult, fetch_and_land
from stationlake.sources import landing
from stationlake.sources.storage import repartition_small_scan
from stationlake.warehouse.loader import load_records
from stationlake.warehouse.store import Warehouse


def catch_up(
    warehouse: Warehouse,
    catalog: DataFrame,
    transport: Transport,
    landing_dir: str,
    run_date: date,
    attempts: int = DEFAULT_ATTEMPTS,
    previous_attempts: int = DEFAULT_ATTEMPTS,
    clock: Clock | None = None,
    time_zone: str = DEFAULT_TIME_ZONE,
) -> ExtractResult:
    """Retry catalog entries missing from the day's batch up to ``attempts`` times, and append the successes to it.

    Attempt numbers continue from ``previous_attempts``. The whole batch is then reloaded, with existing warehouse
    rows taking precedence. The job is therefore idempotent, and a rerun recovers from a failure between landing and
    loading. Timestamps come from ``clock``, which defaults to the warehouse's. Raises if the batch does not exist.
    """
    warehouse = warehouse.with_clock(clock or warehouse.clock)
    batch_name = landing.forecast_batch_name(run_date)
    landed_ids = landing.read_landed_record_ids(
        warehouse.spark, landing_dir, batch_name
    )
    missing_places = catalog.join(
        landed_ids, col("ordinal") == col("record_id"), "left_anti"
    )

    run = build_forecast_run(run_date, time_zone=time_zone).with_attempts(
        attempts, first=previous_attempts + 1
    )
    result = fetch_and_land(
        missing_places,
        run,
        transport,
        landing_dir,
        batch_name,
        warehouse.clock,
        extend=True,
    )
    load_records(warehouse, repartition_small_scan(result.records()))
    return result
