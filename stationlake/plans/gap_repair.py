"""Gap repair job: fetch and load archive data for places with missing dates, and report the outcome of each gap."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    sequence,
    when,
    xxhash64,
)

from stationlake.extract.runs import (
    DEFAULT_ATTEMPTS,
    DEFAULT_BACKFILL_DAYS,
    build_archive_run,
)
from stationlake.extract.transports import Transport
from stationlake.functions.clock import DEFAULT_TIME_ZONE
from stationlake.operators.combine import disable_broadcast
from stationlake.plans.extract import ExtractResult, fetch_and_land
from stationlake.schemas import DAY_KEY, PLACE_KEY
from stationlake.sources import landing
from stationlake.sources.storage import materialize, repartition_small_scan
from stationlake.warehouse.bronze import get_unresolved_rejections
from stationlake.warehouse.loader import validate_and_cache, write_validated_records
from stationlake.warehouse.store import Warehouse
from stationlake.warehouse.tables import (
    DIM_MUNICIPALITIES,
    QUARANTINE,
    RECORD_KEY,
    WEATHER_DAILY,
    WEATHER_HOURLY,
    Table,
)

_REPORT_COLUMNS = ("temperature_max_c", "temperature_min_c", "precipitation_sum_mm")


def repair_gaps(
    warehouse: Warehouse,
    catalog: DataFrame,
    transport: Transport,
    landing_dir: str,
    run_date: date,
    days: int = DEFAULT_BACKFILL_DAYS,
    attempts: int = DEFAULT_ATTEMPTS,
    time_zone: str = DEFAULT_TIME_ZONE,
) -> DataFrame:
    """Backfill gaps in the last ``days`` days and return one row per gap. Existing rows are never updated.

    A gap is a date between the warehouse's earliest and latest dates for which a place in the dimension has no
    daily row. Each place is fetched using its first catalog entry. ``outcome`` is the first match among unlisted,
    fetch_failed, rejected, not_supplied and filled. Reads are limited to the requested date range.
    """
    period = run_date - timedelta(days=days), run_date
    first_ordinals = catalog.groupBy(*PLACE_KEY).agg(F.min("ordinal").alias("ordinal"))
    places = warehouse.read_fresh(DIM_MUNICIPALITIES).join(
        first_ordinals, list(PLACE_KEY), "left"
    )
    gaps = materialize(
        _with_hour_counts(
            _find_gaps(warehouse, places, period), warehouse, period, "hours_before"
        ),
        "gaps",
    )

    places_to_fetch = catalog.join(gaps, "ordinal", "left_semi")
    run = build_archive_run(run_date, days, time_zone).with_attempts(attempts)
    batch_name = landing.repair_batch_name(*period)
    extract = fetch_and_land(
        places_to_fetch, run, transport, landing_dir, batch_name, warehouse.clock
    )
    # Gaps are detected from the daily table, so write it last: a retry after a partial failure still finds them.
    with validate_and_cache(
        warehouse, repartition_small_scan(extract.records())
    ) as validated:
        write_validated_records(warehouse, validated, last=WEATHER_DAILY)
    report = _build_gap_report(gaps, extract, warehouse, period)
    return materialize(
        _with_hour_counts(report, warehouse, period, "hours_after"), "gaps"
    )


def _read_period(
    warehouse: Warehouse, table: Table, period: tuple[date, date]
) -> DataFrame:
    return warehouse.read_fresh(table).filter(col("weather_date").between(*period))


def _find_gaps(
    warehouse: Warehouse, places: DataFrame, period: tuple[date, date]
) -> DataFrame:
    stored_dates = [
        date.fromisoformat(day)
        for day, files in warehouse.files_by_date(WEATHER_DAILY).items()
        if files
    ]
    start_date = max(min(stored_dates, default=date.max), period[0])
    end_date = min(max(stored_dates, default=date.min), period[1])
    expected_dates = (
        sequence(lit(start_date), lit(end_date))
        if start_date <= end_date
        else array().cast("array<date>")
    )
    dates_by_place = (
        _read_period(warehouse, WEATHER_DAILY, period)
        .groupBy("municipality_id")
        .agg(collect_list("weather_date").alias("held"))
    )
    missing_date = explode(
        array_except(expected_dates, coalesce("held", array()))
    ).alias("weather_date")
    return places.join(
        disable_broadcast(dates_by_place), "municipality_id", "left"
    ).select("municipality_id", missing_date, "ordinal")


def _with_hour_counts(
    gaps: DataFrame, warehouse: Warehouse, period: tuple[date, date], count_column: str
) -> DataFrame:
    counts = (
        _read_period(warehouse, WEATHER_HOURLY, period)
        .groupBy(*DAY_KEY)
        .agg(count("*").alias(count_column))
    )
    return gaps.join(disable_broadcast(counts), list(DAY_KEY), "left").fillna(
        0, [count_column]
    )


def _build_gap_report(
    gaps: DataFrame,
    extract: ExtractResult,
    warehouse: Warehouse,
    period: tuple[date, date],
) -> DataFrame:
    landed_keys = (
        extract.records()
        .withColumn("envelope_hash", xxhash64("envelope"))
        .select(*RECORD_KEY)
    )
    validation_results = landed_keys.join(
        get_unresolved_rejections(warehouse.read_fresh(QUARANTINE)),
        list(RECORD_KEY),
        "left",
    ).select(col("record_id").alias("ordinal"), isnull("reason").alias("accepted"))
    daily_df = _read_period(warehouse, WEATHER_DAILY, period).select(
        *DAY_KEY, *_REPORT_COLUMNS, lit(True).alias("is_stored")
    )
    outcome = (
        when(isnull("ordinal"), "unlisted")
        .when(isnull("accepted"), "fetch_failed")
        .when(~col("accepted"), "rejected")
        .when(isnull("is_stored"), "not_supplied")
        .otherwise("filled")
    )
    return (
        gaps.join(validation_results, "ordinal", "left")
        .join(disable_broadcast(daily_df), list(DAY_KEY), "left")
        .select(
            *DAY_KEY,
            "ordinal",
            outcome.alias("outcome"),
            *_REPORT_COLUMNS,
            "hours_before"
        )
    )
