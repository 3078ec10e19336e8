"""Compaction job: merge small files in the silver fact tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from stationlake.functions.numbers import exact_sum
from stationlake.operators.combine import create_local_df, run_concurrently, union_all
from stationlake.warehouse.compaction import TARGET_FILE_BYTES, compact_table
from stationlake.warehouse.store import Warehouse
from stationlake.warehouse.tables import WEATHER_DAILY, WEATHER_HOURLY

_TEMPERATURE_COLUMN_BY_TABLE = {
    WEATHER_HOURLY: "temperature_c",
    WEATHER_DAILY: "temperature_max_c",
}


@dataclass(frozen=True)
class CompactionResult:
    """Result of a compaction. The ``superseded`` directories can be deleted once no earlier query still reads them."""

    warehouse: Warehouse
    files_before: dict[tuple[str, str], int]
    superseded: list[str]

    def report(self) -> DataFrame:
        """Return summary statistics and before/after file counts for each silver table and date partition."""
        file_counts = create_local_df(
            self.warehouse.spark,
            "relation_name string, weather_date string, files_before bigint, files_after bigint",
            [
                (*key, self.files_before.get(key), after)
                for key, after in _count_files_by_partition(self.warehouse).items()
            ],
        )
        partition_stats = union_all(
            self.warehouse.read(table.name)
            .groupBy(lit(table.name).alias("relation_name"), "weather_date")
            .agg(
                count("*").alias("row_count"),
                count_distinct("municipality_id").alias("places"),
                exact_sum(temperature_col).alias("temperature_sum_c"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
            for table, temperature_col in _TEMPERATURE_COLUMN_BY_TABLE.items()
        )
        typed_file_counts = file_counts.withColumn(
            "weather_date", col("weather_date").cast("date")
        )
        return partition_stats.join(
            typed_file_counts, ["relation_name", "weather_date"]
        )


def compact_silver(
    spark: SparkSession,
    location: str,
    target_bytes: int = TARGET_FILE_BYTES,
    prefix: str = "",
) -> CompactionResult:
    """Compact both silver fact tables of an existing warehouse towards ``target_bytes`` per file. Data is unchanged."""
    warehouse = Warehouse(spark, location, prefix)
    if not {table.name for table in _TEMPERATURE_COLUMN_BY_TABLE} <= warehouse.attach():
        raise FileNotFoundError(f"{location} holds no silver tables")
    files_before = _count_files_by_partition(warehouse)
    compactions = [
        partial(compact_table, warehouse, table, target_bytes)
        for table in _TEMPERATURE_COLUMN_BY_TABLE
    ]
    superseded = run_concurrently(spark, compactions)
    return CompactionResult(
        warehouse, files_before, [path for paths in superseded for path in paths]
    )


def _count_files_by_partition(warehouse: Warehouse) -> dict[tuple[str, str], int]:
    return {
        (table.name, partition_date): len(files)
        for table in _TEMPERATURE_COLUMN_BY_TABLE
        for partition_date, files in warehouse.files_by_date(table).items()
    }
