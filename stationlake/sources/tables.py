"""Schemas and readers for the input tables in a data folder, each stored as ``<name>.parquet``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stationlake.operators.combine import create_empty_df
from stationlake.schemas import (
    COORDINATE_TYPE,
    DAILY,
    ELEVATION_TYPE,
    HOURLY,
    PLACE_DDL,
)

# Default run date replayed by queries over a data folder.
DEFAULT_RUN_DATE = date(2025, 4, 30)

_READING_LINEAGE_DDL = "feed string, fetched_at timestamp_ntz, loaded_at timestamp_ntz"

INPUT_SCHEMAS = {
    # Ordered list of places to fetch.
    "location_catalog": f"ordinal bigint, {PLACE_DDL}, lat double, lon double, on_dashboard boolean",
    # Dimension table of the places in the warehouse.
    "dim_municipalities": (
        f"municipality_id bigint, {PLACE_DDL}, lat {COORDINATE_TYPE}, lon {COORDINATE_TYPE}, "
        "created_at timestamp_ntz"
    ),
    # Recorded weather API responses, one row per attempt.
    "api_responses": (
        "ordinal bigint, feed string, run_date date, attempt int, timed_out boolean, http_status int, "
        "responded_at timestamp_ntz, reply string"
    ),
    # Landed envelopes waiting to be loaded; record_id increases in arrival order.
    "landing_records": "record_id bigint, file_name string, landed_at timestamp_ntz, envelope string",
    # All typed rows from previous loads, including duplicates; fetch_id increases in load order.
    "hourly_readings": (
        f"fetch_id bigint, municipality_id bigint, {PLACE_DDL}, recorded_at timestamp_ntz, "
        f"{HOURLY.measure_ddl}, {_READING_LINEAGE_DDL}"
    ),
    "daily_readings": (
        f"fetch_id bigint, municipality_id bigint, {PLACE_DDL}, weather_date date, "
        f"elevation_m {ELEVATION_TYPE}, {DAILY.measure_ddl}, {_READING_LINEAGE_DDL}"
    ),
    # User-defined data quality rules.
    "check_rules": (
        "rule_id bigint, dataset string, metric string, column_names array<string>, comparator string, "
        "threshold double"
    ),
}


def read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read ``path`` with the declared schema of the input table ``table_name``.

    A manually maintained table may be a ``.csv`` file, whose header must list the columns in schema order.
    """
    reader = spark.read.schema(INPUT_SCHEMAS[table_name])
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
        )
    return reader.parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from a data folder."""
    return read_input(spark, f"{data_dir}/{table_name}.parquet", table_name)


def create_empty_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Create an empty DataFrame with the schema of an input table."""
    return create_empty_df(spark, StructType.fromDDL(INPUT_SCHEMAS[table_name]))
