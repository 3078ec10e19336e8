"""Build bronze rows (each fetch's raw JSON blocks with typed header columns) and quarantine rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, get, lit

from stationlake.operators.dedupe import first_per_key
from stationlake.schemas import PLACE_COLUMNS, PLACE_KEY, Block
from stationlake.warehouse.envelopes import is_accepted
from stationlake.warehouse.tables import FETCH_KEY, RECORD_KEY


def bronze_rows(checked: DataFrame, block: Block) -> DataFrame:
    """Return one row per accepted fetch with the raw JSON of ``block``, keeping the first arrival of duplicates."""
    rows = checked.filter(is_accepted()).select(
        *PLACE_COLUMNS,
        "lat",
        "lon",
        "elevation_m",
        "fetched_at",
        get(f"{block.name}.{block.time.column}", 0).cast("date").alias("weather_date"),
        col(f"{block.name}_json").alias("raw_json"),
        col("fetched_at").cast("date").alias("fetch_date"),
        "file_name",
        "record_id",
        "arrived_at",
        "arrival",
    )
    return first_per_key(rows, FETCH_KEY, ["arrival"])


def quarantine_rows(checked: DataFrame, replayed: bool = False) -> DataFrame:
    """Return rejected records with their raw text and reason. If ``replayed``, include accepted records too."""
    rows = checked.filter(~is_accepted() | replayed).select(
        "record_id",
        "file_name",
        *PLACE_KEY,
        "reason",
        "envelope",
        "envelope_hash",
        lit(replayed).alias("replayed"),
    )
    return first_per_key(rows, RECORD_KEY, ["reason"])


def get_unresolved_rejections(quarantine: DataFrame) -> DataFrame:
    """Return the quarantined records that are still not loaded, each with its latest rejection reason."""
    return first_per_key(quarantine, RECORD_KEY, [desc("replayed")]).filter(
        ~is_accepted()
    )


def failed_places(quarantine: DataFrame) -> DataFrame:
    """Count unresolved rejections per landed file, reason and place."""
    return (
        get_unresolved_rejections(quarantine)
        .groupBy("file_name", "reason", *PLACE_KEY)
        .agg(count("*").alias("records"))
    )
