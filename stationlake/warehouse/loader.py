"""Load landed records into the bronze, silver and quarantine tables."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_union,
    col,
    collect_set,
    count,
    count_if,
    lit,
    posexplode_outer,
    when,
)

from stationlake.functions.dates import is_in_dates
from stationlake.functions.wall_time import wall_time_literal
from stationlake.operators.combine import run_concurrently, union_all
from stationlake.schemas import DAILY, HOURLY, PLACE_KEY
from stationlake.sources.storage import cached, materialize
from stationlake.warehouse import bronze, silver
from stationlake.warehouse.envelopes import validate_envelopes, is_accepted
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

# Functions that build each table's rows from validated records. The silver builders also take a task count.
_ROW_BUILDERS: dict[Table, Callable[..., DataFrame]] = {
    RAW_HOURLY: partial(bronze.bronze_rows, block=HOURLY),
    RAW_DAILY: partial(bronze.bronze_rows, block=DAILY),
    WEATHER_HOURLY: lambda validated, tasks: silver.build_hourly_rows(
        validated.filter(is_accepted()), tasks
    ),
    WEATHER_DAILY: lambda validated, tasks: silver.build_daily_rows(
        validated.filter(is_accepted()), tasks
    ),
    QUARANTINE: bronze.quarantine_rows,
}
LOADED_TABLES = tuple(_ROW_BUILDERS)


@dataclass(frozen=True)
class LoadResult:
    """The result of a completed load. An accepted record counts as ``loaded`` even if it added no new rows.

    ``dates`` maps each partition column to the values that the load affected.
    """

    warehouse: Warehouse
    loaded_at: datetime
    loaded: int
    rejected: int
    dates: Mapping[str, set[str]]

    def added_to(self, table: Table) -> DataFrame:
        """Return the rows that this load inserted into ``table``."""
        rows = self.warehouse.read(table.name).filter(
            col("loaded_at") == wall_time_literal(self.loaded_at)
        )
        return (
            rows.filter(is_in_dates(table.partition, self.dates[table.partition]))
            if table.partition
            else rows
        )


def load_records(
    warehouse: Warehouse,
    records: DataFrame,
    tables: Sequence[Table] = LOADED_TABLES,
    arrived_at: str | None = None,
) -> LoadResult:
    """Load ``records`` of (record_id, file_name, envelope), parsing each once for all ``tables``.

    Invalid records are quarantined and never fail the load. The first write of a key wins: the earliest
    arrival within a load, and the stored row across loads. Reloading the same records is therefore idempotent.
    """
    with validate_and_cache(warehouse, records, arrived_at) as validated:
        return write_validated_records(warehouse, validated, tables)


def load_and_report(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Load records like ``load_records``, and return a report with one row per file.

    Each row has the file's total ``records``, its ``loaded`` and ``rejected`` counts, and the number of rows it
    added to the hourly bronze table and to each silver table.
    """
    with validate_and_cache(warehouse, records) as validated:
        return _build_load_report(
            validated, write_validated_records(warehouse, validated)
        )


def _build_load_report(validated: DataFrame, result: LoadResult) -> DataFrame:
    status_counts = count_if(is_accepted()).alias("loaded"), count("reason").alias(
        "rejected"
    )
    record_counts = materialize(
        validated.groupBy("file_name").agg(count("*").alias("records"), *status_counts),
        "load-counts",
    )
    counter_tables = {
        "bronze_added": RAW_HOURLY,
        "hourly_added": WEATHER_HOURLY,
        "daily_added": WEATHER_DAILY,
    }
    added_rows = union_all(
        result.added_to(table).select("file_name", lit(name).alias("counter"))
        for name, table in counter_tables.items()
    )
    added_counts = added_rows.groupBy("file_name").agg(
        *(count_if(col("counter") == name).alias(name) for name in counter_tables)
    )
    return record_counts.join(added_counts, "file_name", "left").fillna(
        0, list(counter_tables)
    )


def replay_quarantine(warehouse: Warehouse) -> DataFrame:
    """Reprocess the records rejected as ``unknown_location`` whose place is now in the dimension.

    Records are processed in their original arrival order. Outcomes are appended to the quarantine only after all
    other tables are written, so a record is retried until a replay completes, and never afterwards. Returns the
    same report as ``load_and_report``.
    """
    pending = bronze.get_unresolved_rejections(warehouse.read_fresh(QUARANTINE)).filter(
        col("reason") == "unknown_location"
    )
    replayable = materialize(
        pending.join(
            warehouse.read_fresh(DIM_MUNICIPALITIES), list(PLACE_KEY), "left_semi"
        ),
        "replayed",
    )
    with validate_and_cache(warehouse, replayable, arrived_at="loaded_at") as validated:
        result = write_validated_records(
            warehouse,
            validated,
            [table for table in LOADED_TABLES if table is not QUARANTINE],
        )
        outcomes = bronze.quarantine_rows(validated, replayed=True)
        warehouse.append_new(
            QUARANTINE,
            outcomes.withColumn("loaded_at", wall_time_literal(result.loaded_at)),
        )
        return _build_load_report(validated, result)


def validate_and_cache(
    warehouse: Warehouse, records: DataFrame, arrived_at: str | None = None
) -> AbstractContextManager[DataFrame]:
    """Validate records against the warehouse's dimension, and cache the result for the duration of a ``with`` block."""
    return cached(
        validate_envelopes(
            records, warehouse.read_fresh(DIM_MUNICIPALITIES), arrived_at
        )
    )


def write_validated_records(
    warehouse: Warehouse,
    validated: DataFrame,
    tables: Sequence[Table] = LOADED_TABLES,
    last: Table | None = None,
) -> LoadResult:
    """Write the output of ``validate_and_cache`` to all ``tables`` concurrently.

    The ``last`` table, if given, is written only after all other writes have completed.
    """
    loaded_at = warehouse.clock()
    stats = _compute_load_stats(validated)
    dates = {name: set(stats[name]) for name in ("fetch_date", "weather_date")}
    input_row_counts = {
        WEATHER_HOURLY: stats.hours or 0,
        WEATHER_DAILY: stats.days or 0,
    }

    def write_table(table: Table) -> None:
        affected_dates = dates.get(table.partition)
        task_kwargs = (
            {
                "tasks": warehouse.tasks_to_merge(
                    table, input_row_counts[table], affected_dates
                )
            }
            if table in input_row_counts
            else {}
        )
        rows = _ROW_BUILDERS[table](validated, **task_kwargs).withColumn(
            "loaded_at", wall_time_literal(loaded_at)
        )
        warehouse.append_new(table, rows, affected_dates, **task_kwargs)

    run_concurrently(
        warehouse.spark,
        [partial(write_table, table) for table in tables if table is not last],
    )
    if last:
        write_table(last)
    return LoadResult(warehouse, loaded_at, stats.loaded, stats.rejected, dates)


def _compute_load_stats(validated: DataFrame) -> Row:
    """Return a load's row counts and affected dates as ISO strings. Distinct dates are few enough to collect."""
    affected_dates = array_union(
        col("hourly.recorded_at").cast("array<date>"), "daily.weather_date"
    )
    is_first_date = col("position") == 0
    array_sizes = array_size("hourly.recorded_at").alias("hours"), array_size(
        "daily.weather_date"
    ).alias("days")
    return (
        validated.select(
            "reason", "fetched_at", *array_sizes, affected_dates.alias("touched")
        )
        .select("*", posexplode_outer("touched").alias("position", "day"))
        .agg(
            count_if(is_first_date).alias("loaded"),
            count("reason").alias("rejected"),
            *(
                F.sum(when(is_first_date, col(name))).alias(name)
                for name in ("hours", "days")
            ),
            collect_set(col("fetched_at").cast("date"))
            .cast("array<string>")
            .alias("fetch_date"),
            collect_set("day").cast("array<string>").alias("weather_date"),
        )
        .first()
    )
