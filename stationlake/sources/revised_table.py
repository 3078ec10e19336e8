"""Merge-on-read upserts on plain Parquet."""

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit
from pyspark.sql.types import LongType, StructField, StructType

from stationlake.operators.combine import create_empty_df
from stationlake.operators.dedupe import first_per_key
from stationlake.operators.sizing import repartition_if_needed, estimate_tasks_for_df
from stationlake.sources import storage

_DATE_FOLDER, _UNDATED = "folder_date", "undated"
_MARKERS_PER_FOLDER = 1000


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, stored as date partitions plus a folder per recent upsert.

    An upsert writes a new folder and then commits it with a marker file, so an interrupted upsert loses no rows
    and the cost is proportional to the size of the change. Reads deduplicate each key by ``precedence``, breaking
    ties by latest revision. Once more than ``compact_after`` upserts accumulate, compaction rewrites the date
    partitions they touched without reading any others.

    ``dated_by`` is the date or timestamp key column to partition by; without it, all rows share one partition.
    Set ``inserts_only`` if no key is ever written twice, which lets reads skip deduplication.
    """

    spark: SparkSession
    location: str
    schema: StructType
    key: Sequence[str]
    dated_by: str | None = None
    precedence: Sequence[str | Column] = ()
    inserts_only: bool = False
    compact_after: int = 64
    _written: set[str] = field(default_factory=set, init=False, repr=False)

    def latest_revision(self) -> int:
        """Return the latest committed revision number, or -1 if there is none."""
        for bucket in reversed(
            storage.list_names(self.spark, f"{self.location}/published")
        ):
            if names := storage.list_names(
                self.spark, f"{self.location}/published/{bucket}"
            ):
                return int(names[-1])
        return -1

    def read(
        self,
        as_of: int | None = None,
        dates: Collection[str] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot as of an earlier committed revision.

        ``dates`` limits listing and scanning to the folders for those ISO dates. ``matching`` holds a subset of
        the key columns and filters the rows with a semi join before deduplication.
        """
        return self._merged(
            self._state(self.latest_revision() if as_of is None else as_of),
            dates,
            matching,
        )

    def dates(self) -> set[str]:
        """Return the ISO dates for which the table has rows."""
        return set().union(
            *self._live_folders(self._state(self.latest_revision())).values()
        ) - {_UNDATED}

    def changes(self, revision: int) -> DataFrame:
        """Return the rows written by the given revision's upsert."""
        return self._scan([self._state(revision)["upserted"]]).drop("_revision")

    def upsert(self, df: DataFrame, revision: int | None = None) -> int:
        """Upsert the rows as a new revision and return its number. Keys must be unique unless ``precedence`` is set.

        Streaming callers pass their batch ID as ``revision``. An already committed revision is skipped, so
        replaying a batch is idempotent.
        """
        latest = self.latest_revision()
        revision = latest + 1 if revision is None else revision
        if revision <= latest:
            return revision
        folder = f"{revision:012d}-changes-{uuid.uuid4().hex}"
        deduped_df = (
            self._first(df, self.precedence, estimate_tasks_for_df(df))
            if self.precedence
            else df
        )
        self._stamped(deduped_df, revision).sortWithinPartitions(
            *self.key
        ).write.parquet(self._path(folder))
        self._written.add(folder)

        state = self._state(latest) | {"upserted": folder}
        state["recent"][folder] = [
            day
            for (day,) in self._scan([folder]).select(self._date()).distinct().collect()
        ]
        if len(state["recent"]) > self.compact_after:
            state |= {
                "recent": {},
                "compacted_at": revision,
                "by_date": self._compact(state, revision),
            }
        storage.create_marker(self.spark, self._marker(revision), json.dumps(state))
        return revision

    def superseded_folders(self) -> list[str]:
        """List the folders that are needed only by earlier revisions or were orphaned by interrupted upserts."""
        all_folders = []
        for name in storage.list_names(self.spark, self._path("")):
            partitions = (
                storage.list_names(self.spark, self._path(name))
                if "-dates-" in name
                else None
            )
            all_folders += (
                [name]
                if partitions is None
                else (f"{name}/{day}" for day in partitions)
            )
        return [
            self._path(folder)
            for folder in sorted(set(all_folders) - self._needed_folders())
        ]

    def clean_up(self) -> None:
        """Delete the superseded folders written by this instance. Earlier revisions become unreadable."""
        for folder in self._written - self._needed_folders():
            storage.remove_temp_folder(self.spark, self._path(folder))
            self._written.remove(folder)

    def _compact(self, state: dict, revision: int) -> dict[str, str]:
        """Rewrite the recently changed date partitions and return the full date-to-folder mapping."""
        changed_dates = set().union(*state["recent"].values())
        name = f"{revision:012d}-dates-{uuid.uuid4().hex}"
        df = self._stamped(self._merged(state, changed_dates), revision).withColumn(
            _DATE_FOLDER, self._date()
        )
        sorted_df = df.repartitionByRange(_DATE_FOLDER, *self.key).sortWithinPartitions(
            _DATE_FOLDER, *self.key
        )
        sorted_df.write.partitionBy(_DATE_FOLDER).parquet(self._path(name))
        folders = {day: f"{name}/{_DATE_FOLDER}={day}" for day in changed_dates}
        self._written.update(folders.values())
        return self._folder_by_date(state) | folders

    def _merged(
        self,
        state: dict,
        dates: Collection[str] | None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        dates_by_folder = self._live_folders(state)
        folders = [
            name
            for name, days in dates_by_folder.items()
            if dates is None or not set(days).isdisjoint(dates)
        ]
        df = scanned_df = self._scan(folders)
        if folders and dates is not None:
            df = df.filter(self._date().isin(*dates))
        if folders and matching is not None:
            df = df.join(matching.distinct(), matching.columns, "left_semi")
        if (
            len(folders) > 1
            and not self.inserts_only
            and not state["recent"].keys().isdisjoint(folders)
        ):
            df = self._first(
                df,
                [*self.precedence, desc("_revision")],
                estimate_tasks_for_df(scanned_df),
            )
        return df.select(*self.schema.names)

    def _first(
        self, df: DataFrame, order_by: Sequence[str | Column], num_tasks: int
    ) -> DataFrame:
        return first_per_key(
            repartition_if_needed(df, self.key, num_tasks), self.key, order_by
        )

    def _state(self, revision: int) -> dict:
        """Load a revision's metadata: ``upserted`` folder, ``recent`` dates by folder and ``compacted_at`` revision."""
        if revision < 0:
            return {"upserted": None, "recent": {}, "compacted_at": None}
        state = json.loads(storage.read_text(self.spark, self._marker(revision)))
        return {name: value for name, value in state.items() if name != "by_date"}

    def _folder_by_date(self, state: dict) -> dict[str, str]:
        if state["compacted_at"] is None:
            return {}
        return json.loads(
            storage.read_text(self.spark, self._marker(state["compacted_at"]))
        )["by_date"]

    def _live_folders(self, state: dict) -> dict[str, list[str]]:
        return {
            folder: [day] for day, folder in self._folder_by_date(state).items()
        } | state["recent"]

    def _needed_folders(self) -> set[str]:
        """Return the live folders plus the last upsert's, which a replayed batch rereads even after compaction."""
        state = self._state(self.latest_revision())
        return {*self._live_folders(state), state["upserted"]}

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType(
            [*self.schema.toNullable(), StructField("_revision", LongType())]
        )
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(self._path, folders))

    def _stamped(self, df: DataFrame, revision: int) -> DataFrame:
        return df.to(self.schema.toNullable()).withColumn(
            "_revision", lit(revision).cast("long")
        )

    def _date(self) -> Column:
        day = (
            col(self.dated_by).cast("date").cast("string")
            if self.dated_by
            else lit(None)
        )
        return coalesce(day, lit(_UNDATED))

    def _path(self, folder: str) -> str:
        return f"{self.location}/rows/{folder}"

    def _marker(self, revision: int) -> str:
        return f"{self.location}/published/{revision // _MARKERS_PER_FOLDER:09d}/{revision:012d}"
