"""Read and write the landing zone, which holds one batch of envelopes per extract run.

A batch is a folder of JSON Lines files that can be written and read in parallel. Each line holds one
``envelope``, its position in the batch (``record_id``) and its landing timestamp (``landed_at``). A batch may
also be a single ``<name>.json`` file containing a JSON array of envelopes.
"""

import logging
import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    replace,
    xxhash64,
)
from pyspark.sql.types import StructType

from stationlake.functions.clock import DEFAULT_TIME_ZONE, Clock, make_system_clock
from stationlake.functions.wall_time import wall_time_literal
from stationlake.operators.combine import create_empty_df, union_all
from stationlake.sources import storage
from stationlake.sources.json_arrays import read_array_files

log = logging.getLogger(__name__)

_DATE_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"
FORECAST_BATCH_PATTERN = rf"weather_municipalities_{_DATE_PATTERN}"
HISTORICAL_BATCH_PATTERN = rf"weather_historical_{_DATE_PATTERN}_to_{_DATE_PATTERN}"
ARCHIVE_BATCH_PATTERN = (
    rf"weather_(?:historical|repair)_{_DATE_PATTERN}_to_{_DATE_PATTERN}"
)

_RECORD_SCHEMA = (
    "record_id bigint, file_name string, landed_at timestamp_ntz, envelope string"
)
_LINE_SCHEMA = (
    "record_id bigint, landed_at timestamp_ntz, envelope string, damaged_line string"
)
_LINE_OPTIONS = {"columnNameOfCorruptRecord": "damaged_line"}


def forecast_batch_name(run_date: date) -> str:
    """Return the forecast batch name for a run date."""
    return f"weather_municipalities_{run_date.isoformat()}"


def historical_batch_name(start_date: date, end_date: date) -> str:
    """Return the historical batch name for a date range."""
    return f"weather_historical_{start_date.isoformat()}_to_{end_date.isoformat()}"


def repair_batch_name(start_date: date, end_date: date) -> str:
    """Return the repair batch name for a date range. Backfills skip these batches, which cover only some places."""
    return f"weather_repair_{start_date.isoformat()}_to_{end_date.isoformat()}"


def parse_file_name_date(
    file_name: Column, batch_pattern: str, group_index: int = 1
) -> Column:
    """Extract a date from a ``<batch>.json`` file name, or null if the name does not match or the date is invalid."""
    return regexp_extract(
        file_name, rf"\A{batch_pattern}\.json\z", group_index
    ).try_cast("date")


def find_latest_historical_batch(spark: SparkSession, landing_dir: str) -> str:
    """Return the latest historical batch name by start date, then end date, regardless of landing time."""
    names = (
        name.removesuffix(".json") for name in storage.list_names(spark, landing_dir)
    )
    batches = [name for name in names if _is_historical_batch(name)]
    if not batches:
        raise FileNotFoundError(
            f"{landing_dir} holds no historical batch; run the backfill extract first"
        )
    return max(batches)


def _is_historical_batch(name: str) -> bool:
    match = re.fullmatch(HISTORICAL_BATCH_PATTERN, name)
    try:
        return match is not None and all(map(date.fromisoformat, match.groups()))
    except ValueError:
        return False


def write_batch(
    envelopes_df: DataFrame,
    landing_dir: str,
    batch_name: str,
    clock: Clock | None = None,
    append: bool = False,
) -> None:
    """Write (record_id, envelope) rows to one batch, leaving other batches untouched.

    Every envelope must be valid JSON. The batch is overwritten unless ``append`` is set.
    """
    if not re.fullmatch(r"[\w-]+", batch_name):
        raise ValueError(f"{batch_name!r} is not the name of a batch")
    # Valid JSON only has line breaks between tokens, so it is safe to replace them with spaces.
    single_line_json = replace(
        replace("envelope", lit("\n"), lit(" ")), lit("\r"), lit(" ")
    )
    line = concat(
        lit('{"record_id":'),
        col("record_id").cast("string"),
        lit(
            f',"landed_at":"{(clock or make_system_clock())().isoformat()}","envelope":'
        ),
        single_line_json,
        lit("}"),
    )
    writer = envelopes_df.select(line).write.options(**storage.unique_attempt_options())
    writer.mode("append" if append else "overwrite").text(f"{landing_dir}/{batch_name}")


def read_landed_record_ids(
    spark: SparkSession, landing_dir: str, batch_name: str
) -> DataFrame:
    """Read the record_id of each envelope in a batch folder, even if a later write to it was interrupted."""
    if not storage.exists(spark, f"{landing_dir}/{batch_name}"):
        raise FileNotFoundError(
            f"No extract has landed the batch {batch_name} in {landing_dir}"
        )
    return _read_json_lines(spark, [f"{landing_dir}/{batch_name}"]).select("record_id")


def read_batch(spark: SparkSession, landing_dir: str, batch_name: str) -> DataFrame:
    """Read one batch as (record_id, file_name, envelope) rows. Raise if the batch is missing or incomplete."""
    path = f"{landing_dir}/{batch_name}"
    if storage.exists(spark, f"{path}/_temporary"):
        raise FileNotFoundError(
            f"The batch {batch_name} is still being written, or its extract was interrupted"
        )
    if storage.exists(spark, path):
        return _read_json_lines(spark, [path]).drop("landed_at")
    if storage.exists(spark, f"{path}.json"):
        return read_array_files(spark, f"{path}.json").withColumnRenamed(
            "record_position", "record_id"
        )
    raise FileNotFoundError(f"The batch {batch_name} has not landed in {landing_dir}")


def read_landed_files(
    spark: SparkSession,
    landing_dir: str,
    paths: Collection[str],
    time_zone: str = DEFAULT_TIME_ZONE,
) -> DataFrame:
    """Read the given JSON Lines or JSON array files as (record_id, file_name, landed_at, envelope) rows.

    Array files use their modification time as ``landed_at``. A missing file raises an error unless its batch was
    overwritten, which is assumed when the batch folder contains only new files.
    """
    landing_root = storage.qualify_path(spark, landing_dir)
    part_paths = []
    array_paths = []
    names_by_folder: dict[str, set[str]] = {}
    for folder, _, name in (path.rpartition("/") for path in paths):
        names_by_folder.setdefault(folder, set()).add(name)
    for folder, names in names_by_folder.items():
        existing, is_batch = (
            set(storage.list_names(spark, folder)),
            storage.qualify_path(spark, folder) != landing_root,
        )
        if not is_batch and (
            non_json_names := {name for name in names if not name.endswith(".json")}
        ):
            log.warning(
                "Not a batch, and not loaded: %s", ", ".join(sorted(non_json_names))
            )
            names -= non_json_names
        was_overwritten = is_batch and existing and existing.isdisjoint(names)
        if names - existing and not was_overwritten:
            raise FileNotFoundError(
                f"Lost from {folder} before being loaded: {', '.join(sorted(names - existing))}"
            )
        (part_paths if is_batch else array_paths).extend(
            f"{folder}/{name}" for name in sorted(names & existing)
        )

    def read_array(path: str) -> DataFrame:
        landed_at = wall_time_literal(
            storage.get_modification_time(spark, path, time_zone)
        )
        records_df = read_array_files(spark, path).withColumnRenamed(
            "record_position", "record_id"
        )
        return records_df.withColumn("landed_at", landed_at)

    lines_df = (
        _read_json_lines(spark, part_paths)
        if part_paths
        else create_empty_df(spark, StructType.fromDDL(_RECORD_SCHEMA))
    )
    return union_all([lines_df, *map(read_array, array_paths)])


def _read_json_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read JSON Lines records, keeping a corrupt line's raw text as its envelope so it can be quarantined."""
    lines_df = spark.read.schema(_LINE_SCHEMA).options(**_LINE_OPTIONS).json(paths)
    batch_name = regexp_extract("_metadata.file_path", r"([^/]+)/[^/]+$", 1)
    envelope = coalesce("damaged_line", "envelope")
    return lines_df.select(
        coalesce("record_id", xxhash64(envelope)).alias("record_id"),
        concat(batch_name, lit(".json")).alias("file_name"),
        "landed_at",
        envelope.alias("envelope"),
    )
