"""Warehouse storage: Parquet tables under one root location, registered in the Spark catalog."""

import json
import uuid
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from stationlake.functions.clock import Clock, make_system_clock
from stationlake.functions.dates import collect_distinct_dates, is_in_dates
from stationlake.gold.views import GOLD_VIEWS
from stationlake.operators.combine import disable_broadcast
from stationlake.operators.sizing import (
    repartition_if_needed,
    estimate_tasks_for_row_count,
)
from stationlake.sources import storage
from stationlake.warehouse.tables import (
    ALL_TABLES,
    DIM_MUNICIPALITIES,
    WEATHER_DAILY,
    WEATHER_HOURLY,
    Table,
)

LAYERS = ("bronze", "silver", "gold")
LAYER_BY_RELATION = {table.name: table.layer for table in ALL_TABLES} | {
    view.name: "gold" for view in GOLD_VIEWS
}

_RELOCATION_PROPERTY = "stationlake.relocation"


class Relocation(NamedTuple):
    """A relocated date partition: its folder relative to the warehouse root, and its file count when it was moved."""

    folder: str
    files: int


class Warehouse:
    """The ``bronze``, ``silver`` and ``gold`` databases, with an optional prefix to namespace each warehouse.

    Only one writer at a time is supported. Loads check for existing rows before appending, so an
    interrupted job can be completed by rerunning it. All load timestamps come from ``clock``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        prefix: str = "",
        clock: Clock | None = None,
    ):
        self.spark = spark
        self.location = storage.qualify_path(spark, location)
        self.prefix = prefix
        self.clock = clock or make_system_clock()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Return an uninitialized warehouse in shared scratch storage that lasts for the application's lifetime."""
        return cls(
            spark,
            storage.create_scratch_folder(spark, "warehouse"),
            prefix=f"w{uuid.uuid4().hex[:12]}_",
        )

    @classmethod
    def temporary_with(cls, dimension_df: DataFrame) -> "Warehouse":
        """Create a temporary warehouse with a copy of ``dimension_df`` and all other tables empty."""
        warehouse = cls.temporary(dimension_df.sparkSession).create_tables()
        warehouse.append(DIM_MUNICIPALITIES, dimension_df)
        return warehouse

    def with_clock(self, clock: Clock) -> "Warehouse":
        """Return a handle to the same warehouse that takes load timestamps from ``clock``."""
        return type(self)(self.spark, self.location, self.prefix, clock)

    def name_of(self, relation: str) -> str:
        """Return the qualified name of a table or view, such as ``gold.daily_summary``."""
        return f"{self.prefix}{LAYER_BY_RELATION[relation]}.{relation}"

    def read(self, relation: str) -> DataFrame:
        """Read a table or view by its unqualified name."""
        return self.spark.table(self.name_of(relation))

    def read_fresh(self, table: Table) -> DataFrame:
        """Refresh a table's metadata and read it, picking up writes from other sessions."""
        self._register_stored_dates(table)
        self.spark.catalog.refreshTable(self.name_of(table.name))
        return self.read(table.name)

    def create_tables(self) -> "Warehouse":
        """Create any databases and tables missing from the catalog. Existing data files are preserved."""
        for layer in LAYERS:
            self._create_database(layer)
        for table in ALL_TABLES:
            storage.make_folder(self.spark, self._folder(table))
            self._declare(table)
        return self

    def attach(self) -> set[str]:
        """Register existing layers and relations in the catalog without creating storage, and return their names."""
        layers = [
            layer
            for layer in LAYERS
            if storage.exists(self.spark, f"{self.location}/{layer}")
        ]
        tables = [
            table
            for table in ALL_TABLES
            if storage.exists(self.spark, self._folder(table))
        ]
        for layer in layers:
            self._create_database(layer)
        for table in tables:
            self._declare(table)
            self.spark.catalog.refreshTable(self.name_of(table.name))
        registered_names = {*layers, *(table.name for table in tables)}
        if {"gold", WEATHER_HOURLY.name, WEATHER_DAILY.name} <= registered_names:
            self.create_views()
            registered_names |= {view.name for view in GOLD_VIEWS}
        return registered_names

    def create_views(self) -> "Warehouse":
        """Create or replace the gold views over the silver tables. The views always reflect the current data."""
        silver_tables = {
            "hours": self.name_of(WEATHER_HOURLY.name),
            "days": self.name_of(WEATHER_DAILY.name),
        }
        for view in GOLD_VIEWS:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.name_of(view.name)} AS {view.definition(**silver_tables)}"
            )
        return self

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows without checking for existing keys."""
        self._write(table, rows, overwrite=False)

    def tasks_to_merge(
        self, table: Table, incoming_count: int, dates: set[str] | None = None
    ) -> int:
        """Estimate the tasks needed to join ``incoming_count`` rows with those stored on ISO ``dates`` (default: all)."""
        stored_dates = {
            day for day in self.date_folders(table) if dates is None or day in dates
        }
        stored_count = (
            self.read_fresh(table)
            .filter(is_in_dates(table.partition, stored_dates))
            .count()
            if stored_dates
            else 0
        )
        return estimate_tasks_for_row_count(self.spark, incoming_count + stored_count)

    def append_new(
        self,
        table: Table,
        rows: DataFrame,
        dates: set[str] | None = None,
        clustered: bool = False,
        tasks: int = 1,
    ) -> None:
        """Insert rows whose key is not yet in the table. ``rows`` must be unique by key; existing rows never change.

        Only the key columns of the affected partitions are read. Passing their ISO ``dates`` avoids an extra
        pass over ``rows``. Set ``clustered`` if the rows are already range-partitioned by the table's date and
        ``cluster_by`` columns; they are then written without a shuffle, provided all their dates are new.

        Reading keys compress so well that Spark would sort many millions of them in one task, so pass ``tasks``
        from ``tasks_to_merge``. Rows already partitioned by key keep their partition count, so use the same number.
        """
        overlapping_dates = self._register_stored_dates(table)
        if overlapping_dates:
            overlapping_dates &= (
                collect_distinct_dates(rows.select(table.partition))
                if dates is None
                else dates
            )
        self.spark.catalog.refreshTable(self.name_of(table.name))
        existing_df = self.read(table.name)
        if table.partition:
            existing_df = existing_df.filter(
                is_in_dates(table.partition, overlapping_dates)
            )
        new_df = rows.join(
            disable_broadcast(repartition_if_needed(existing_df, table.key, tasks)),
            list(table.key),
            "left_anti",
        )
        if clustered and not overlapping_dates:
            self._write(table, new_df, overwrite=False, clustered=True)
        else:
            self.append(table, new_df)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        if relocations := self.relocations(table):
            self._publish_relocations(table, {})
            partition_specs = ", ".join(
                f"PARTITION ({table.partition} = '{day}')" for day in relocations
            )
            self.spark.sql(
                f"ALTER TABLE {self.name_of(table.name)} DROP IF EXISTS {partition_specs}"
            )
        self._write(table, rows, overwrite=True)

    def date_folders(self, table: Table) -> dict[str, str]:
        """Map each ISO date to its active partition folder. The result is empty for an unpartitioned table."""
        if table.partition is None:
            return {}
        folder = self._folder(table)
        default_folders = {
            name.partition("=")[2]: f"{folder}/{name}"
            for name in storage.list_names(self.spark, folder)
        }
        return default_folders | {
            day: f"{self.location}/{relocation.folder}"
            for day, relocation in self.relocations(table).items()
        }

    def files_by_date(self, table: Table) -> dict[str, dict[str, int]]:
        """Return the active file names and sizes per ISO date, refreshing the table so the next read uses those files."""
        self.read_fresh(table)
        return {
            day: storage.get_file_sizes(self.spark, folder)
            for day, folder in self.date_folders(table).items()
        }

    def relocate(self, table: Table, rows: DataFrame) -> None:
        """Write complete date partitions to new folders, then switch to them by committing a single marker file."""
        folder = f"{table.layer}/{table.name}_compacted/{uuid.uuid4().hex}"
        rows.write.partitionBy(table.partition).parquet(f"{self.location}/{folder}")
        relocations = self.relocations(table)
        for name in storage.list_names(self.spark, f"{self.location}/{folder}"):
            files = storage.list_names(self.spark, f"{self.location}/{folder}/{name}")
            relocations[name.partition("=")[2]] = Relocation(
                f"{folder}/{name}", len(files)
            )
        self._publish_relocations(table, relocations)
        self.read_fresh(table)

    def relocations(self, table: Table) -> dict[str, Relocation]:
        """Return the partitions that were moved out of the table's own folder, keyed by ISO date."""
        markers = storage.list_names(self.spark, self._markers(table))
        entries = (
            json.loads(
                storage.read_text(self.spark, f"{self._markers(table)}/{markers[-1]}")
            )
            if markers
            else {}
        )
        return {day: Relocation(*entry) for day, entry in entries.items()}

    def _publish_relocations(
        self, table: Table, relocations: dict[str, Relocation]
    ) -> None:
        version = len(storage.list_names(self.spark, self._markers(table)))
        storage.create_marker(
            self.spark, f"{self._markers(table)}/{version:09d}", json.dumps(relocations)
        )

    def _markers(self, table: Table) -> str:
        return f"{self._folder(table)}_compacted/published"

    def _declare(self, table: Table) -> None:
        partition_clause = (
            f"PARTITIONED BY ({table.partition})" if table.partition else ""
        )
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.name_of(table.name)} ({table.columns})
            USING parquet OPTIONS (partitionOverwriteMode 'static', parquet.block.size {table.row_group_bytes})
            {partition_clause} LOCATION {_quote_sql_string(self._folder(table))}
            """)
        self._register_stored_dates(table)

    def _create_database(self, layer: str) -> None:
        """Create a layer's database. Raise if it exists at another location, since writes would go to its tables."""
        name = f"{self.prefix}{layer}"
        location = f"{self.location}/{layer}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_sql_string(location)}"
        )
        actual_location = unquote(self.spark.catalog.getDatabase(name).locationUri)
        if storage.qualify_path(self.spark, actual_location) != storage.qualify_path(
            self.spark, location
        ):
            raise ValueError(
                f"The database {name} already exists at {actual_location}; give this warehouse its own prefix"
            )

    def _folder(self, table: Table) -> str:
        return f"{self.location}/{table.layer}/{table.name}"

    def _register_stored_dates(self, table: Table) -> set[str]:
        """Register any stored partitions missing from the catalog, and return all stored partition dates.

        A new session may start with an empty catalog, and a write can fail between writing files and registering them.
        """
        if table.partition is None:
            return set()
        name = self.name_of(table.name)
        self._register_relocations(table)
        dates = set(self.date_folders(table))
        if dates and dates - {
            row[0].partition("=")[2]
            for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }:
            self.spark.catalog.recoverPartitions(name)
        return dates

    def _register_relocations(self, table: Table) -> None:
        """Update partition locations in the catalog, unless a table property shows the latest marker was applied."""
        name = self.name_of(table.name)
        markers = storage.list_names(self.spark, self._markers(table))
        applied_marker_sql = f"SHOW TBLPROPERTIES {name} ('{_RELOCATION_PROPERTY}')"
        if (
            not markers
            or self.spark.sql(applied_marker_sql).first().value == markers[-1]
        ):
            return
        registered_partitions = {
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        for day, folder in self.date_folders(table).items():
            partition_spec = f"PARTITION ({table.partition} = '{day}')"
            alter_clause = (
                f"{partition_spec} SET"
                if f"{table.partition}={day}" in registered_partitions
                else f"ADD {partition_spec}"
            )
            self.spark.sql(
                f"ALTER TABLE {name} {alter_clause} LOCATION {_quote_sql_string(folder)}"
            )
        self.spark.sql(
            f"ALTER TABLE {name} SET TBLPROPERTIES ('{_RELOCATION_PROPERTY}' = '{markers[-1]}')"
        )

    def _write(
        self, table: Table, rows: DataFrame, overwrite: bool, clustered: bool = False
    ) -> None:
        name = self.name_of(table.name)
        options = ", ".join(
            f"'{option}' = '{value}'"
            for option, value in storage.unique_attempt_options().items()
        )
        rows.sparkSession.sql(
            f"INSERT {'OVERWRITE' if overwrite else 'INTO'} {name} WITH ({options}) SELECT * FROM {{rows}}",
            rows=_repartition_and_sort(table, conform_to_table(table, rows), clustered),
        )
        # The DataFrame may belong to another session (e.g. a streaming micro-batch), which only refreshes its own cache.
        self.spark.catalog.refreshTable(name)


def conform_to_table(table: Table, rows: DataFrame) -> DataFrame:
    """Select the columns in the table's schema. ``id`` is a hash of the key, so it is stable across retries."""
    return rows.withColumn("id", xxhash64(*table.key)).select(*table.schema.names)


def _repartition_and_sort(table: Table, rows: DataFrame, clustered: bool) -> DataFrame:
    """Repartition and sort rows to write a few well-sized, sorted files per date, even when dates are skewed."""
    partition_columns = [table.partition] if table.partition else []
    if clustered:
        partitioned_df = rows
    elif table.cluster_by:
        partitioned_df = rows.repartitionByRange(*partition_columns, table.cluster_by)
    else:
        partitioned_df = rows.hint("rebalance", *partition_columns)
    return partitioned_df.sortWithinPartitions(*partition_columns, *table.key)


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
