"""Rebuild silver, or a full readings log, from the raw JSON in bronze without the landing files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get_json_object, json_array_length, lit, when
from pyspark.sql.types import StructType

from stationlake.functions.wall_time import wall_time_literal
from stationlake.operators.combine import disable_broadcast, run_concurrently
from stationlake.operators.dedupe import first_per_key
from stationlake.operators.segments import with_preceding_total
from stationlake.operators.sizing import estimate_tasks_for_row_count
from stationlake.schemas import BLOCKS, DAILY, HOURLY, PLACE_KEY, Block
from stationlake.sources.landing import ARCHIVE_BATCH_PATTERN
from stationlake.sources.tables import INPUT_SCHEMAS
from stationlake.warehouse import silver
from stationlake.warehouse.series import with_series
from stationlake.warehouse.store import Warehouse
from stationlake.warehouse.tables import (
    DIM_MUNICIPALITIES,
    FETCH_KEY,
    RAW_DAILY,
    RAW_HOURLY,
    WEATHER_DAILY,
    WEATHER_HOURLY,
)


def build_silver_from_bronze(
    raw_hourly_df: DataFrame, raw_daily_df: DataFrame, dimension_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the silver hourly and daily rows from bronze, keeping the earliest fetch for each duplicate key."""
    place_ids_df = dimension_df.select(*PLACE_KEY, "municipality_id")

    def with_fetch_columns(blocks_df: DataFrame) -> DataFrame:
        return blocks_df.join(place_ids_df, list(PLACE_KEY)).withColumn(
            "arrival", col("fetched_at")
        )

    daily_blocks_df = raw_daily_df.withColumnRenamed("raw_json", "daily_json")
    joined_df = raw_hourly_df.withColumnRenamed("raw_json", "hourly_json").join(
        disable_broadcast(daily_blocks_df.select(*FETCH_KEY, "daily_json")),
        list(FETCH_KEY),
        "left",
    )
    hourly_df = silver.build_hourly_rows(
        with_series(with_series(with_fetch_columns(joined_df), DAILY), HOURLY),
        _estimate_tasks_for_blocks(raw_hourly_df),
    )
    daily_df = silver.build_daily_rows(
        with_series(with_fetch_columns(daily_blocks_df), DAILY),
        _estimate_tasks_for_blocks(raw_daily_df),
    )
    return hourly_df, daily_df


def _estimate_tasks_for_blocks(blocks_df: DataFrame) -> int:
    """Estimate the number of tasks needed to sort the readings in these bronze rows."""
    readings_per_block = json_array_length(get_json_object("raw_json", "$.time"))
    return estimate_tasks_for_row_count(
        blocks_df.sparkSession, blocks_df.agg(F.sum(readings_per_block)).first()[0] or 0
    )


def rebuild_silver(warehouse: Warehouse) -> None:
    """Overwrite both silver fact tables from bronze. Rows that bypassed bronze, such as imported ones, are lost.

    Bronze is not modified, so an interrupted rebuild is safe to rerun. Silver is incomplete until it finishes.
    """
    source_dfs = (
        warehouse.read(table.name)
        for table in (RAW_HOURLY, RAW_DAILY, DIM_MUNICIPALITIES)
    )
    rebuilt_tables = zip(
        (WEATHER_HOURLY, WEATHER_DAILY), build_silver_from_bronze(*source_dfs)
    )
    loaded_at = wall_time_literal(warehouse.clock())
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.replace, table, df.withColumn("loaded_at", loaded_at))
            for table, df in rebuilt_tables
        ],
    )


def build_readings_log(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build ``hourly_readings`` and ``daily_readings`` from every fetch, including duplicates that silver dropped.

    These tables feed the forecast and duplicate analyses. Fetches are numbered from 0 in load order, so for each
    key the lowest ``fetch_id`` identifies the row that the load kept.
    """
    load_order = ["loaded_at", "arrived_at", "record_id", "file_name", *FETCH_KEY]
    fetches_df = warehouse.read(RAW_DAILY.name).select(load_order)
    fetch_ids_df = with_preceding_total(
        fetches_df, "fetch_id", lit(1), load_order
    ).select(*FETCH_KEY, "fetch_id")
    id_lookup_df = fetch_ids_df.join(
        warehouse.read(DIM_MUNICIPALITIES.name).select(*PLACE_KEY, "municipality_id"),
        list(PLACE_KEY),
    )
    feed = when(col("file_name").rlike(ARCHIVE_BATCH_PATTERN), "archive").otherwise(
        "forecast"
    )

    def extract_readings(block: Block) -> DataFrame:
        blocks_df = warehouse.read(f"raw_weather_{block.name}").withColumnRenamed(
            "raw_json", f"{block.name}_json"
        )
        parsed_df = with_series(
            blocks_df.drop("weather_date").join(id_lookup_df, list(FETCH_KEY)), block
        )
        exploded_df = silver.explode_block(parsed_df, block).select(
            "*", "element.*", feed.alias("feed")
        )
        columns = StructType.fromDDL(INPUT_SCHEMAS[f"{block.name}_readings"]).names
        return first_per_key(
            exploded_df, ["fetch_id", block.time.column], ["position"]
        ).select(columns)

    return {f"{block.name}_readings": extract_readings(block) for block in BLOCKS}
