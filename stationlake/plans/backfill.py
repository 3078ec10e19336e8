"""Backfill job: fetch historical data and load it unless it is already in the warehouse."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, isnull, lit, when

from stationlake.extract.runs import DEFAULT_ATTEMPTS, DEFAULT_BACKFILL_DAYS
from stationlake.extract.transports import Transport
from stationlake.functions.clock import DEFAULT_TIME_ZONE
from stationlake.functions.dates import collect_distinct_dates, is_in_dates
from stationlake.operators.combine import disable_broadcast
from stationlake.plans.extract import extract_history
from stationlake.schemas import DAY_KEY
from stationlake.sources import landing
from stationlake.sources.storage import repartition_small_scan
from stationlake.warehouse.envelopes import validate_envelopes, is_accepted
from stationlake.warehouse.loader import (
    LoadResult,
    validate_and_cache,
    write_validated_records,
)
from stationlake.warehouse.store import Warehouse
from stationlake.warehouse.tables import WEATHER_DAILY
from stationlake.warehouse.verify import verify

log = logging.getLogger(__name__)


def run_backfill(
    warehouse: Warehouse,
    catalog: DataFrame,
    transport: Transport,
    landing_dir: str,
    run_date: date,
    days: int = DEFAULT_BACKFILL_DAYS,
    sample_size: int | None = None,
    time_zone: str = DEFAULT_TIME_ZONE,
    attempts: int = DEFAULT_ATTEMPTS,
) -> DataFrame:
    """Extract ``days`` days of history, load the latest historical batch, and return the verification results.

    Backfills skip the quality gates. The next daily load validates the whole warehouse.
    """
    extract_history(
        catalog,
        transport,
        landing_dir,
        run_date,
        sample_size,
        days,
        time_zone,
        attempts,
        warehouse.clock,
    )
    load_history(warehouse, landing_dir)
    return verify(warehouse)


def load_history(warehouse: Warehouse, landing_dir: str) -> LoadResult | None:
    """Load the latest historical batch, or return None if silver already has all of its (place, date) keys.

    The coverage check reads the daily table, so that table is written last. This prevents an interrupted
    backfill from being mistaken for a completed one.
    """
    batch_name = landing.find_latest_historical_batch(warehouse.spark, landing_dir)
    records = repartition_small_scan(
        landing.read_batch(warehouse.spark, landing_dir, batch_name)
    )
    with validate_and_cache(warehouse, records) as validated:
        date_filter = is_in_dates(
            "weather_date",
            collect_distinct_dates(validated.select(explode("daily.weather_date"))),
        )
        coverage = _compute_coverage(
            validated, warehouse.read_fresh(WEATHER_DAILY).filter(date_filter)
        )
        place_days, uncovered_days = coverage.agg(
            F.sum("place_days"), F.sum("uncovered_days")
        ).first()
        if place_days and not uncovered_days:
            log.info("%s is already loaded", batch_name)
            return None
        return write_validated_records(warehouse, validated, last=WEATHER_DAILY)


def plan_backfill(
    records: DataFrame, dimension: DataFrame, existing_daily: DataFrame
) -> DataFrame:
    """Return one row per historical file in ``records`` with its coverage and a load, skip or ignore decision.

    Only the file with the latest date range is considered. It is loaded if it has a (place, date) key that is
    missing from ``existing_daily``, and skipped otherwise.
    """
    date_columns = {
        name: landing.parse_file_name_date(
            col("file_name"), landing.HISTORICAL_BATCH_PATTERN, group_index
        )
        for group_index, name in enumerate(("start_date", "end_date"), start=1)
    }
    historical = records.withColumns(date_columns).dropna(subset=list(date_columns))
    files = historical.select("file_name", *date_columns).distinct()
    coverage = _compute_coverage(
        validate_envelopes(repartition_small_scan(historical), dimension),
        existing_daily,
    )
    decision = (
        when(~col("is_latest"), "ignore")
        .when(col("uncovered_days") == 0, "skip")
        .otherwise("load")
    )
    return (
        files.join(coverage, "file_name", "left")
        .fillna(0, ["place_days", "uncovered_days"])
        .withColumn(
            "is_latest", col("file_name") == files.agg(F.max("file_name")).scalar()
        )
        .withColumn("decision", decision)
    )


def _compute_coverage(validated: DataFrame, existing_daily: DataFrame) -> DataFrame:
    """For each file with accepted records, count its distinct (place, date) keys and how many are not yet loaded."""
    dates = explode(when(is_accepted(), col("daily.weather_date"))).alias(
        "weather_date"
    )
    incoming_keys = validated.select("file_name", "municipality_id", dates).distinct()
    existing_keys = existing_daily.select(
        *DAY_KEY, lit(True).alias("is_stored")
    ).distinct()
    return (
        incoming_keys.join(disable_broadcast(existing_keys), list(DAY_KEY), "left")
        .groupBy("file_name")
        .agg(
            count("*").alias("place_days"),
            count_if(isnull("is_stored")).alias("uncovered_days"),
        )
    )
