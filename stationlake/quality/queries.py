"""Data quality checks and reports on the input tables in a data directory. Failures are returned, not raised."""

from pyspark.sql import DataFrame, SparkSession

from stationlake.functions.numbers import cast_decimals_to_double
from stationlake.gold.views import DAILY_SUMMARY, PROVINCE_SUMMARY
from stationlake.operators.combine import shared
from stationlake.quality import acceptance, coverage, diagnostics, drift
from stationlake.quality.rule_table import evaluate_rule_table
from stationlake.quality.rules import evaluate_suite
from stationlake.quality.suites import GOLD_SUITE, check_layer, build_silver_suite
from stationlake.schemas import DAY_KEY, PLACE_COLUMNS
from stationlake.sources.tables import read_table
from stationlake.warehouse.queries import read_landed_records, load_landed_records
from stationlake.warehouse.readings import read_deduped_days, read_deduped_hours
from stationlake.warehouse.tables import (
    DIM_MUNICIPALITIES,
    RAW_DAILY,
    RAW_HOURLY,
    WEATHER_DAILY,
    WEATHER_HOURLY,
)

# Maps the dataset names used in a rule table to input table names.
RULE_DATASETS = {
    "hourly": "hourly_readings",
    "daily": "daily_readings",
    "dimension": "dim_municipalities",
}


def bronze_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed records into new raw tables and evaluate the bronze rules."""
    return check_layer(
        load_landed_records(spark, data_dir, [RAW_HOURLY, RAW_DAILY]).warehouse,
        "bronze",
    )


def silver_checks(
    spark: SparkSession, data_dir: str, expected_places: int | None = None
) -> DataFrame:
    """Evaluate the silver rules. The expected dimension row count defaults to the location catalog's row count."""
    if expected_places is None:
        expected_places = read_table(spark, data_dir, "location_catalog").count()
    relations = {
        WEATHER_HOURLY.name: read_deduped_hours(spark, data_dir),
        WEATHER_DAILY.name: read_deduped_days(spark, data_dir),
        DIM_MUNICIPALITIES.name: read_table(spark, data_dir, "dim_municipalities"),
    }
    return evaluate_suite(build_silver_suite(expected_places), relations)


def gold_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the gold rules on the daily and province summaries of the deduplicated hourly readings."""
    return evaluate_suite(GOLD_SUITE, _build_hourly_and_summaries(spark, data_dir))


def _build_hourly_and_summaries(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    """Build the deduplicated hourly rows and both summaries in one scan. Measures not used by any rule are null."""
    checked_columns = (*PLACE_COLUMNS, "temperature_c", "precipitation_mm", "is_rainy")
    hourly_df = shared(
        read_deduped_hours(spark, data_dir), DAY_KEY, checked_columns
    ).to(WEATHER_HOURLY.schema)
    summaries = {
        view.name: view.over(hours=hourly_df)
        for view in (DAILY_SUMMARY, PROVINCE_SUMMARY)
    }
    return {WEATHER_HOURLY.name: hourly_df, **summaries}


def rule_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the data directory's rule table against all readings and the dimension."""
    datasets = {
        name: read_table(spark, data_dir, table)
        for name, table in RULE_DATASETS.items()
    }
    return evaluate_rule_table(read_table(spark, data_dir, "check_rules"), datasets)


def validate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the location catalog's required fields, types, coordinates, uniqueness, provinces and row count."""
    catalog = read_table(spark, data_dir, "location_catalog")
    return acceptance.validate_catalog(
        catalog, read_table(spark, data_dir, "dim_municipalities")
    )


def warehouse_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the counts of invalid rows and distinct provinces in the silver and gold layers."""
    daily_relations = {WEATHER_DAILY.name: read_deduped_days(spark, data_dir)}
    return acceptance.check_invariants(
        _build_hourly_and_summaries(spark, data_dir) | daily_relations
    )


def failed_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated rows that violate a rule, so they can be refetched or repaired."""
    return diagnostics.find_rule_violations(
        read_deduped_hours(spark, data_dir),
        read_deduped_days(spark, data_dir),
        "fetch_id",
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count discarded duplicate rows and keys with conflicting values, per grain and place."""
    hourly = read_table(spark, data_dir, "hourly_readings")
    return diagnostics.count_discarded_duplicates(
        hourly, read_table(spark, data_dir, "daily_readings")
    )


def hourly_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the API's daily values with aggregates of its hourly values."""
    return cast_decimals_to_double(
        diagnostics.reconcile_hourly_with_daily(
            read_deduped_hours(spark, data_dir), read_deduped_days(spark, data_dir)
        )
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload fields in each landed file to detect schema drift."""
    return drift.profile_fields(read_landed_records(spark, data_dir))


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse's latest date and how far each place lags behind it."""
    dimension = read_table(spark, data_dir, "dim_municipalities")
    return coverage.compute_freshness(
        dimension, read_table(spark, data_dir, "daily_readings")
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing date ranges for each place in the dimension, for use in planning a backfill."""
    dimension = read_table(spark, data_dir, "dim_municipalities")
    return coverage.find_missing_ranges(
        dimension, read_table(spark, data_dir, "daily_readings")
    )
