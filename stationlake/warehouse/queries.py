"""Queries that load a data directory's landing records into a temporary warehouse and report on its tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get_json_object,
    isnull,
    json_array_length,
    json_object_keys,
    lit,
    when,
)

from stationlake.functions.numbers import cast_decimals_to_double, exact_sum
from stationlake.operators.combine import label_changes
from stationlake.schemas import DAY_KEY, HOURLY, PLACE_COLUMNS, PLACE_KEY
from stationlake.sources.storage import (
    materialize,
    create_scratch_folder,
    repartition_small_scan,
)
from stationlake.sources.tables import read_table
from stationlake.warehouse.best_known import open_best_known_table
from stationlake.warehouse.bronze import failed_places
from stationlake.warehouse.dimension import (
    insert_new_places,
    find_drifted_places,
    count_unmatched_places,
)
from stationlake.warehouse.envelopes import is_accepted
from stationlake.warehouse.loader import (
    LOADED_TABLES,
    LoadResult,
    validate_and_cache,
    load_and_report,
    load_records,
    replay_quarantine,
    write_validated_records,
)
from stationlake.warehouse.readings import (
    import_readings,
    get_latest_date,
    split_at_load_time,
)
from stationlake.warehouse.rebuild import build_readings_log, rebuild_silver
from stationlake.warehouse.silver import summarize_daily_coverage
from stationlake.warehouse.store import Warehouse
from stationlake.warehouse.tables import (
    DIM_MUNICIPALITIES,
    QUARANTINE,
    RAW_DAILY,
    RAW_HOURLY,
    WEATHER_DAILY,
    WEATHER_HOURLY,
    Table,
)
from stationlake.warehouse.verify import verify


def create_empty_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse containing only the dimension table from ``data_dir``."""
    return Warehouse.temporary_with(read_table(spark, data_dir, "dim_municipalities"))


def read_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing records, repartitioning if needed so that parsing uses all cores."""
    return repartition_small_scan(read_table(spark, data_dir, "landing_records"))


def load_landed_records(
    spark: SparkSession, data_dir: str, tables: Sequence[Table] = LOADED_TABLES
) -> LoadResult:
    """Load all landing records in ``data_dir`` into ``tables`` of a new temporary warehouse."""
    return load_records(
        create_empty_warehouse(spark, data_dir),
        read_landed_records(spark, data_dir),
        tables,
    )


def seed_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new catalog places into the dimension and return it. The insert runs twice to show it is idempotent."""
    warehouse = create_empty_warehouse(spark, data_dir)
    for _ in range(2):
        insert_new_places(warehouse, read_table(spark, data_dir, "location_catalog"))
    max_existing_id = (
        read_table(spark, data_dir, "dim_municipalities")
        .agg(F.max("municipality_id"))
        .scalar()
    )
    is_new = coalesce(col("municipality_id") > max_existing_id, lit(True)).alias(
        "is_new"
    )
    dimension_df = warehouse.read(DIM_MUNICIPALITIES.name)
    return cast_decimals_to_double(
        dimension_df.select("municipality_id", *PLACE_COLUMNS, "lat", "lon", is_new)
    )


def unmatched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places in the catalog, landing records and readings that have no match in the dimension."""
    return count_unmatched_places(
        read_table(spark, data_dir, "dim_municipalities"),
        read_table(spark, data_dir, "location_catalog"),
        read_landed_records(spark, data_dir),
        read_table(spark, data_dir, "hourly_readings"),
        read_table(spark, data_dir, "daily_readings"),
    )


def dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension's places that are missing from the catalog or differ from it in type or coordinates."""
    catalog_df = read_table(spark, data_dir, "location_catalog")
    return find_drifted_places(
        catalog_df, read_table(spark, data_dir, "dim_municipalities")
    )


def envelope_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each landing record, and write rejected records to the quarantine table."""
    warehouse = create_empty_warehouse(spark, data_dir)
    with validate_and_cache(
        warehouse, read_landed_records(spark, data_dir)
    ) as validated_df:
        write_validated_records(warehouse, validated_df, [QUARANTINE])
        accepted = is_accepted().alias("accepted")
        return materialize(
            validated_df.select(
                "record_id", "file_name", "municipality_id", accepted, "reason"
            ),
            "verdicts",
        )


def landing_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landing records and report the input and inserted counts per file."""
    return load_and_report(
        create_empty_warehouse(spark, data_dir), read_landed_records(spark, data_dir)
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places that failed to load from each landing file, with the rejection reason and record count."""
    return failed_places(
        load_landed_records(spark, data_dir, [QUARANTINE]).warehouse.read(
            QUARANTINE.name
        )
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new catalog places to the dimension, replay quarantined records, and report the inserts per file."""
    warehouse = load_landed_records(spark, data_dir).warehouse
    insert_new_places(warehouse, read_table(spark, data_dir, "location_catalog"))
    return replay_quarantine(warehouse)


def verify_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landing records and return the row count of every table and view, with totals by layer."""
    stats_df = verify(load_landed_records(spark, data_dir).warehouse.create_views())
    return stats_df.select(
        "layer", "relation_name", "row_count", "is_empty", "layer_total"
    )


def bronze_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bronze hourly table and return the stored block of every accepted fetch."""
    return _load_bronze_blocks(spark, data_dir, RAW_HOURLY)


def bronze_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bronze daily table and return the stored block of every accepted fetch."""
    return _load_bronze_blocks(spark, data_dir, RAW_DAILY)


def _load_bronze_blocks(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    bronze_df = load_landed_records(spark, data_dir, [table]).warehouse.read(table.name)
    return cast_decimals_to_double(bronze_df).select(
        *PLACE_COLUMNS,
        "lat",
        "lon",
        "elevation_m",
        "fetched_at",
        "weather_date",
        "raw_json",
        array_size(json_object_keys("raw_json")).alias("field_count"),
        json_array_length(get_json_object("raw_json", "$.time")).alias("time_count"),
    )


def silver_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accepted records into the silver hourly table and return one row per place and timestamp."""
    hourly_df = load_landed_records(spark, data_dir, [WEATHER_HOURLY]).warehouse.read(
        WEATHER_HOURLY.name
    )
    measure_columns = (measure.column for measure in HOURLY.measures)
    return cast_decimals_to_double(hourly_df).select(
        "municipality_id",
        *PLACE_COLUMNS,
        "recorded_at",
        "weather_date",
        *measure_columns,
        "is_rainy",
        "is_daytime",
    )


def silver_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accepted records into the silver daily table and return one row per place and date."""
    daily_df = load_landed_records(spark, data_dir, [WEATHER_DAILY]).warehouse.read(
        WEATHER_DAILY.name
    )
    return cast_decimals_to_double(daily_df).select(
        "municipality_id",
        *PLACE_COLUMNS,
        "weather_date",
        "elevation_m",
        "temperature_max_c",
        "temperature_min_c",
        "temperature_range_c",
        "precipitation_sum_mm",
        "windspeed_max_kmh",
        "sunrise_at",
        "sunset_at",
        "daylight_duration_s",
        "daylight_duration_h",
        "weathercode",
        "weather_description",
    )


def append_new_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landing records into an hourly table seeded from the readings, and count inserts per place and date."""
    merged_df = _merge_twice(spark, data_dir, WEATHER_HOURLY, "hourly_readings")
    return merged_df.groupBy(*DAY_KEY).agg(
        count_if(isnull("file_name")).alias("rows_before"),
        count("file_name").alias("rows_added"),
        count("*").alias("rows_after"),
        exact_sum("temperature_c").cast("double").alias("temperature_sum_c"),
    )


def append_new_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landing records into a daily table seeded from the readings, and return each row with its origin."""
    merged_df = _merge_twice(spark, data_dir, WEATHER_DAILY, "daily_readings")
    origin = when(isnull("file_name"), "existing").otherwise("inserted").alias("origin")
    return cast_decimals_to_double(merged_df).select(
        *DAY_KEY,
        *PLACE_KEY,
        "temperature_max_c",
        "temperature_min_c",
        "precipitation_sum_mm",
        "weathercode",
        origin,
    )


def _merge_twice(
    spark: SparkSession, data_dir: str, table: Table, readings_table_name: str
) -> DataFrame:
    warehouse = create_empty_warehouse(spark, data_dir)
    import_readings(warehouse, table, read_table(spark, data_dir, readings_table_name))
    with validate_and_cache(
        warehouse, read_landed_records(spark, data_dir)
    ) as validated_df:
        for _ in range(2):
            write_validated_records(warehouse, validated_df, [table])
    return warehouse.read(table.name)


def silver_rebuild_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from bronze alone and summarize its coverage per place and date."""
    warehouse = load_landed_records(spark, data_dir, [RAW_HOURLY, RAW_DAILY]).warehouse
    rebuild_silver(warehouse)
    coverage_df = summarize_daily_coverage(
        warehouse.read(WEATHER_HOURLY.name), warehouse.read(WEATHER_DAILY.name)
    )
    return cast_decimals_to_double(coverage_df).select(
        *DAY_KEY,
        "hour_count",
        "daytime_hours",
        "rainy_hours",
        "temperature_sum_c",
        "has_day",
        "temperature_max_c",
        "weather_description",
    )


def daily_readings_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rows of every bronze fetch as a readings log, including duplicates that silver drops."""
    warehouse = load_landed_records(spark, data_dir, [RAW_DAILY]).warehouse
    return cast_decimals_to_double(
        build_readings_log(warehouse)["daily_readings"].drop("loaded_at")
    )


def archive_upsert_daily(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2025, 4, 15)
) -> DataFrame:
    """Return the best-known daily table, labeling how the upsert of readings loaded from ``since`` changed each row."""
    initial_df, updates_df = split_at_load_time(
        read_table(spark, data_dir, "daily_readings"), since
    )
    table = open_best_known_table(spark, create_scratch_folder(spark, "best-known"))
    first_revision = table.upsert(initial_df)
    table.upsert(updates_df)
    labeled_df = label_changes(
        table.read(), table.read(as_of=first_revision), DAY_KEY, ["fetch_id"]
    )
    return cast_decimals_to_double(labeled_df).select(
        *DAY_KEY,
        "fetch_id",
        "feed",
        "temperature_max_c",
        "temperature_min_c",
        "precipitation_sum_mm",
        "outcome",
    )


def latest_weather_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date in the daily readings, or null if there are none."""
    return get_latest_date(read_table(spark, data_dir, "daily_readings"))
