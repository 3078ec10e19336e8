"""Validate landed records before anything is written.

Parquet has no transactions to roll back, so each envelope is validated against the constraints of every table
up front. It is then written either to all of them or only to the quarantine.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    exists,
    isnotnull,
    isnull,
    length,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stationlake.functions.evaluation import prevent_pushdown
from stationlake.functions.json_text import (
    json_as_struct,
    extract_raw_object,
    with_parsed_json,
)
from stationlake.functions.numbers import clamp_exponents
from stationlake.functions.wall_time import parse_wall_time
from stationlake.functions.weather import daylight_hours, temperature_range
from stationlake.schemas import (
    BLOCKS,
    COORDINATE_TYPE,
    ELEVATION_TYPE,
    ENVELOPE_SCHEMA,
    PLACE_COLUMNS,
    PLACE_KEY,
    PLACE_TEXT_LIMITS,
)
from stationlake.warehouse.series import with_series
from stationlake.warehouse.tables import DERIVED_DAY_TYPE

_TYPED_HEADER_COLUMNS = ("lat", "lon", "elevation_m", "fetched_at")
_PAYLOAD_COLUMNS = ("hourly_json", "daily_json", "hourly", "daily")


def validate_envelopes(
    records: DataFrame, dimension: DataFrame, arrived_at: str | None = None
) -> DataFrame:
    """Parse and validate ``records`` of (record_id, file_name, envelope), returning one row per record.

    An accepted record has a null ``reason``, its typed header, and both blocks as raw JSON and as typed
    arrays. A rejected record has its raw ``envelope`` text instead, and ``reason`` is the first failed
    check: bad_json, unknown_location, missing_field, bad_series or bad_value.

    ``arrival`` is the sort key for deduplication, where the earliest record wins. It orders by ``record_id``,
    preceded by the timestamp column named in ``arrived_at`` if one is given.
    """
    place_lookup = dimension.select(*PLACE_KEY, "municipality_id")
    # Extract the blocks after the join so that each payload is shuffled only once.
    enriched = (
        _parse_headers(records, arrived_at)
        .join(place_lookup, list(PLACE_KEY), "left")
        .withColumns(
            {
                f"{name}_json": when(
                    col(f"has_{name}"),
                    extract_raw_object(col("envelope"), "data", name),
                )
                for name in (block.name for block in BLOCKS)
            }
        )
    )
    typed = reduce(with_series, BLOCKS, enriched).withColumns(
        {
            "lat": clamp_exponents("lat_text").try_cast(COORDINATE_TYPE),
            "lon": clamp_exponents("lon_text").try_cast(COORDINATE_TYPE),
            "elevation_m": clamp_exponents("elevation_m_text").try_cast(ELEVATION_TYPE),
            "fetched_at": parse_wall_time("fetched_at_text"),
        }
    )
    return typed.withColumn("reason", prevent_pushdown(_rejection_reason())).select(
        "record_id",
        "file_name",
        "arrived_at",
        "arrival",
        "reason",
        "municipality_id",
        *PLACE_COLUMNS,
        *_TYPED_HEADER_COLUMNS,
        *(when(is_accepted(), col(name)).alias(name) for name in _PAYLOAD_COLUMNS),
        when(~is_accepted(), col("envelope")).alias("envelope"),
        xxhash64("envelope").alias("envelope_hash"),
    )


def is_accepted() -> Column:
    """Return whether a row from ``validate_envelopes`` passed validation."""
    return col("reason").isNull()


def _parse_headers(records: DataFrame, arrived_at: str | None) -> DataFrame:
    arrival_expr = (
        f"struct({arrived_at}, record_id, file_name)" if arrived_at else "record_id"
    )
    return (
        with_parsed_json(records, "envelope")
        .withColumn("parsed", json_as_struct(ENVELOPE_SCHEMA))
        .selectExpr(
            "record_id",
            "file_name",
            f"CAST({arrived_at or 'NULL'} AS timestamp_ntz) AS arrived_at",
            f"{arrival_expr} AS arrival",
            "envelope",
            "is_object",
            "parsed.municipality",
            "parsed.province",
            "parsed.type AS municipality_type",
            "parsed.lat AS lat_text",
            "parsed.lon AS lon_text",
            "parsed.data.elevation AS elevation_m_text",
            "parsed.fetched_at AS fetched_at_text",
            *(
                f"try_variant_get(parsed.data.{block.name}, '$.time', 'variant') IS NOT NULL AS has_{block.name}"
                for block in BLOCKS
            ),
        )
    )


def _rejection_reason() -> Column:
    required_columns = ("municipality_type", "lat_text", "lon_text", "fetched_at_text")
    return (
        when(~col("is_object"), "bad_json")
        .when(isnull("municipality_id"), "unknown_location")
        .when(reduce(or_, map(isnull, required_columns)), "missing_field")
        .when(~(col("hourly_aligned") & col("daily_aligned")), "bad_series")
        .when(_has_bad_value(), "bad_value")
    )


def _has_bad_value() -> Column:
    def overflows(value: Column) -> Column:
        return value.isNotNull() & value.try_cast(DERIVED_DAY_TYPE).isNull()

    violations = [
        length("municipality_type") > PLACE_TEXT_LIMITS["municipality_type"],
        *(isnotnull(f"{name}_text") & isnull(name) for name in _TYPED_HEADER_COLUMNS),
        *(~col(f"{block.name}_readable") for block in BLOCKS),
        exists(
            zip_with(
                "daily.temperature_max_c", "daily.temperature_min_c", temperature_range
            ),
            overflows,
        ),
        exists(transform("daily.daylight_duration_s", daylight_hours), overflows),
    ]
    return reduce(or_, violations)
