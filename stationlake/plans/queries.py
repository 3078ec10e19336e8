"""Run pipeline jobs against the recorded API responses in a data directory and report on their output."""

from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, row_number, when

from stationlake.dashboard.queries import read_stat_sources
from stationlake.extract.envelopes import parse_envelope_metadata
from stationlake.extract.queries import load_recorded_service
from stationlake.functions.clock import make_fixed_clock
from stationlake.functions.numbers import cast_decimals_to_double
from stationlake.functions.wall_time import parse_wall_time
from stationlake.gold.views import CITY_COMPARISON
from stationlake.operators.combine import disable_broadcast, run_concurrently, union_all
from stationlake.plans.acceptance import run_acceptance
from stationlake.plans.backfill import load_history, plan_backfill
from stationlake.plans.bootstrap import bootstrap
from stationlake.plans.catch_up import catch_up
from stationlake.plans.dashboard_export import export_dashboard
from stationlake.plans.extract import ExtractResult, extract_forecast, extract_history
from stationlake.plans.gap_repair import repair_gaps
from stationlake.schemas import PLACE_COLUMNS, PLACE_KEY
from stationlake.sources import landing
from stationlake.sources.storage import create_scratch_folder, repartition_small_scan
from stationlake.sources.tables import DEFAULT_RUN_DATE, read_table
from stationlake.warehouse.loader import load_records
from stationlake.warehouse.queries import create_empty_warehouse, read_landed_records
from stationlake.warehouse.readings import import_readings
from stationlake.warehouse.store import Warehouse
from stationlake.warehouse.tables import (
    DIM_MUNICIPALITIES,
    QUARANTINE,
    WEATHER_DAILY,
    WEATHER_HOURLY,
)
from stationlake.warehouse.verify import get_relation_stats, verify


def warehouse_bootstrap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a new warehouse twice and return its relation stats. The second run is a no-op."""
    warehouse = Warehouse.temporary(spark)
    for _ in range(2):
        bootstrap(warehouse, read_table(spark, data_dir, "location_catalog"))
    return get_relation_stats(warehouse).select(
        "layer", "relation_name", "kind", "row_count"
    )


def daily_extract_job(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the daily extract and return the fetch outcome and landed metadata for each catalog entry."""
    extract = extract_forecast(
        *load_recorded_service(spark, data_dir),
        create_scratch_folder(spark, "landing"),
        run_date,
    )
    landed = _read_landed_headers(extract).select(
        "ordinal", lit(True).alias("landed"), "fetched_at", "hourly_count"
    )
    return (
        extract.outcomes.drop("fetched_at")
        .join(disable_broadcast(landed), "ordinal", "left")
        .fillna(False, ["landed"])
        .select(
            "ordinal",
            *PLACE_KEY,
            "landed",
            "attempts",
            "wait_seconds",
            "fetched_at",
            "hourly_count",
        )
    )


def backfill_extract(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the historical extract and return one row per landed envelope."""
    extract = extract_history(
        *load_recorded_service(spark, data_dir),
        create_scratch_folder(spark, "landing"),
        run_date,
    )
    return _read_landed_headers(extract).select(
        "ordinal",
        *PLACE_COLUMNS,
        "lat",
        "lon",
        "fetched_at",
        col("start_date").cast("date"),
        col("end_date").cast("date"),
        lit(extract.batch_name).alias("batch_name"),
        "daily_count",
        "hourly_count",
    )


def _read_landed_headers(extract: ExtractResult) -> DataFrame:
    headers = parse_envelope_metadata(
        extract.records(), own_extract=True
    ).withColumnRenamed("record_id", "ordinal")
    return headers.withColumn("fetched_at", parse_wall_time("fetched_at"))


def sample_extract(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    forecast_sample: int = 10,
    archive_sample: int = 3,
) -> DataFrame:
    """Run both extracts on the first few catalog entries and return the landing status per feed and entry."""
    extract_args = (
        *load_recorded_service(spark, data_dir),
        create_scratch_folder(spark, "landing"),
        run_date,
    )
    tasks_by_feed = {
        "forecast": partial(
            extract_forecast, *extract_args, sample_size=forecast_sample
        ),
        "archive": partial(extract_history, *extract_args, sample_size=archive_sample),
    }
    extracts = zip(tasks_by_feed, run_concurrently(spark, list(tasks_by_feed.values())))
    outcomes = union_all(
        extract.outcomes.withColumn("feed", lit(feed)) for feed, extract in extracts
    )
    position = (
        row_number()
        .over(Window.partitionBy("feed").orderBy("ordinal"))
        .alias("list_position")
    )
    return outcomes.select(
        "feed",
        position,
        "ordinal",
        *PLACE_KEY,
        col("succeeded").alias("landed"),
        "fetched_at",
    )


def backfill_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed historical file a backfill would select and whether it still needs to be loaded."""
    table_names = ("landing_records", "dim_municipalities", "daily_readings")
    return plan_backfill(*(read_table(spark, data_dir, name) for name in table_names))


def backfill_job(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run a backfill and return each relation's row count and date range. The second load is skipped."""
    warehouse = create_empty_warehouse(spark, data_dir).create_views()
    landing_dir = create_scratch_folder(spark, "landing")
    extract_history(*load_recorded_service(spark, data_dir), landing_dir, run_date)
    for _ in range(2):
        load_history(warehouse, landing_dir)
    return verify(warehouse).select(
        "layer", "relation_name", "row_count", "first_date", "last_date"
    )


def extract_to_gold_job(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Extract and load the previous day and then the run date, and return the place rankings from the gold layer."""
    warehouse = create_empty_warehouse(spark, data_dir).create_views()
    landing_dir = create_scratch_folder(spark, "landing")
    for day in (run_date - timedelta(days=1), run_date):
        extract_forecast(*load_recorded_service(spark, data_dir), landing_dir, day)
        load_records(
            warehouse,
            repartition_small_scan(
                landing.read_batch(spark, landing_dir, landing.forecast_batch_name(day))
            ),
        )
    return cast_decimals_to_double(warehouse.read(CITY_COMPARISON.name)).select(
        "municipality_id",
        *PLACE_COLUMNS,
        "weather_date",
        "temperature_max_c",
        "avg_temp_c",
        "total_rain_mm",
        "rainy_hours",
        "weather_description",
        "temp_rank_in_province",
        "temp_rank_national",
    )


def warehouse_acceptance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the acceptance tests against one warehouse at three stages: blank, seeded and loaded."""
    warehouse = Warehouse.temporary(spark)
    expected_places = read_table(spark, data_dir, "location_catalog").count()

    def run_stage_checks(stage: str) -> DataFrame:
        acceptance = run_acceptance(
            spark, warehouse.location, expected_places, warehouse.prefix
        )
        return acceptance.results.select(lit(stage).alias("stage"), "*")

    blank_results = run_stage_checks("blank")
    warehouse.create_tables().create_views().append(
        DIM_MUNICIPALITIES, read_table(spark, data_dir, "dim_municipalities")
    )
    seeded_results = run_stage_checks("seeded")
    load_records(warehouse, read_landed_records(spark, data_dir))
    return union_all([blank_results, seeded_results, run_stage_checks("loaded")])


def extract_catch_up_job(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    further_attempts: int = 2,
) -> DataFrame:
    """Extract and load at 07:00, catch up at noon, and return the outcome and silver rows added per catalog entry."""
    morning_clock, noon_clock = (
        make_fixed_clock(datetime.combine(run_date, time(hour))) for hour in (7, 12)
    )
    warehouse = create_empty_warehouse(spark, data_dir).with_clock(morning_clock)
    extract_args = (
        *load_recorded_service(spark, data_dir),
        create_scratch_folder(spark, "landing"),
        run_date,
    )
    initial_run = extract_forecast(*extract_args, clock=morning_clock)
    load_records(warehouse, repartition_small_scan(initial_run.records()))
    catch_up_run = catch_up(
        warehouse, *extract_args, further_attempts, clock=noon_clock
    )

    final_outcomes = union_all(
        outcomes.withColumn("landed_in", when(col("succeeded"), run_number))
        for run_number, outcomes in enumerate(
            [initial_run.outcomes.filter("succeeded"), catch_up_run.outcomes], start=1
        )
    )
    outcome = (
        when(col("succeeded"), coalesce("reason", lit("loaded")))
        .otherwise("skipped")
        .alias("outcome")
    )
    return (
        final_outcomes.join(
            disable_broadcast(_count_stored_rows_per_record(warehouse)),
            col("ordinal") == col("record_id"),
            "left",
        )
        .select(
            "ordinal",
            "attempts",
            "landed_in",
            "fetched_at",
            outcome,
            "hourly_added",
            "daily_added",
            "loaded_at",
        )
        .fillna(0, ["hourly_added", "daily_added"])
    )


def _count_stored_rows_per_record(warehouse: Warehouse) -> DataFrame:
    silver = union_all(
        warehouse.read(table.name).select(
            "record_id", "loaded_at", lit(table.name).alias("relation")
        )
        for table in (WEATHER_HOURLY, WEATHER_DAILY)
    )
    rejected = warehouse.read(QUARANTINE.name).select("record_id", "reason")
    return (
        silver.unionByName(rejected, allowMissingColumns=True)
        .groupBy("record_id")
        .agg(
            count_if(col("relation") == WEATHER_HOURLY.name).alias("hourly_added"),
            count_if(col("relation") == WEATHER_DAILY.name).alias("daily_added"),
            F.max("loaded_at").alias("loaded_at"),
            F.max("reason").alias("reason"),
        )
    )


def gap_repair_job(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Populate a warehouse from the readings tables, run the gap repair, and return the outcome of each gap."""
    warehouse = create_empty_warehouse(spark, data_dir)
    sources = {WEATHER_HOURLY: "hourly_readings", WEATHER_DAILY: "daily_readings"}
    run_concurrently(
        spark,
        [
            partial(
                import_readings,
                warehouse,
                target,
                read_table(spark, data_dir, sources[target]),
            )
            for target in sources
        ],
    )
    service = load_recorded_service(spark, data_dir)
    landing_dir = create_scratch_folder(spark, "landing")
    return cast_decimals_to_double(
        repair_gaps(warehouse, *service, landing_dir, run_date)
    )


def dashboard_export_job(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Export the three dashboard datasets and return the latest weather per place, read back from the export."""
    stat_sources = read_stat_sources(spark, data_dir)
    output_dir = create_scratch_folder(spark, "dashboard")
    return export_dashboard(
        *load_recorded_service(spark, data_dir), stat_sources, output_dir, run_date
    )["latest_weather"]
