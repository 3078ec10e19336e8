"""The location dimension: insert new places from the catalog, and detect drifted or unmatched places."""

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit

from stationlake.functions.geo import haversine_distance_m
from stationlake.functions.json_text import get_json_text, with_parsed_json
from stationlake.functions.wall_time import wall_time_literal
from stationlake.operators.combine import union_all
from stationlake.operators.dedupe import first_per_key
from stationlake.operators.segments import with_preceding_total
from stationlake.schemas import (
    COORDINATE_TYPE,
    PLACE_COLUMNS,
    PLACE_KEY,
    PLACE_TEXT_LIMITS,
)
from stationlake.warehouse.store import Warehouse
from stationlake.warehouse.tables import DIM_MUNICIPALITIES


def get_valid_places(catalog: DataFrame) -> DataFrame:
    """Return each place's first catalog entry that fits the dimension schema, with coordinates cast to match."""
    coordinates = [
        col(name).try_cast(COORDINATE_TYPE).alias(name) for name in ("lat", "lon")
    ]
    within_length_limits = reduce(
        and_, (length(name) <= limit for name, limit in PLACE_TEXT_LIMITS.items())
    )
    valid_entries = (
        catalog.select("ordinal", *PLACE_COLUMNS, *coordinates)
        .filter(within_length_limits)
        .dropna()
    )
    return first_per_key(valid_entries, PLACE_KEY, ["ordinal"])


def build_new_place_rows(
    catalog: DataFrame, dimension: DataFrame, now: datetime
) -> DataFrame:
    """Build rows for valid places not in ``dimension``, with consecutive ids after its maximum, in catalog order."""
    new_places = get_valid_places(catalog).join(dimension, list(PLACE_KEY), "left_anti")
    max_id = dimension.agg(coalesce(F.max("municipality_id"), lit(0))).scalar()
    return with_preceding_total(
        new_places, "listed_before", lit(1), order=["ordinal"]
    ).select(
        (max_id + col("listed_before") + 1).alias("municipality_id"),
        *PLACE_COLUMNS,
        "lat",
        "lon",
        wall_time_literal(now).alias("created_at"),
    )


def insert_new_places(warehouse: Warehouse, catalog: DataFrame) -> None:
    """Append new catalog places to the stored dimension. Existing rows are never updated."""
    warehouse.append(
        DIM_MUNICIPALITIES,
        build_new_place_rows(
            catalog, warehouse.read(DIM_MUNICIPALITIES.name), warehouse.clock()
        ),
    )


def find_drifted_places(catalog: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return dimension rows that differ from the catalog. Seeding is insert-only, so these need manual review.

    ``listed_type`` and ``moved_m`` are null for a place without a valid catalog entry.
    """
    catalog_places = get_valid_places(catalog).withColumnsRenamed(
        {"municipality_type": "listed_type", "lat": "listed_lat", "lon": "listed_lon"}
    )
    distance_m = F.round(
        haversine_distance_m(*map(col, ("lat", "lon", "listed_lat", "listed_lon")))
    ).cast("bigint")
    return (
        dimension.join(catalog_places, list(PLACE_KEY), "left")
        .select(
            "municipality_id",
            *PLACE_COLUMNS,
            "listed_type",
            distance_m.alias("moved_m"),
        )
        .filter(
            ~col("listed_type").eqNullSafe(col("municipality_type"))
            | (col("moved_m") > 0)
        )
    )


def count_unmatched_places(
    dimension: DataFrame,
    catalog: DataFrame,
    records: DataFrame,
    hourly: DataFrame,
    daily: DataFrame,
) -> DataFrame:
    """Count the rows with no matching dimension row, per origin and place.

    The catalog and landed records are joined on the exact natural key, and readings on the surrogate key. Rows
    are aggregated before the join, so a heavily skewed place is looked up only once.
    """
    landed_places = (
        with_parsed_json(records, "envelope")
        .filter("is_object")
        .select(*(get_json_text(n).alias(n) for n in PLACE_KEY))
    )
    natural_key = list(PLACE_KEY)
    surrogate_key = ["municipality_id"]

    def count_unmatched(origin: str, df: DataFrame, join_keys: list[str]) -> DataFrame:
        counts = df.groupBy(*dict.fromkeys([*join_keys, *PLACE_KEY])).count()
        return counts.join(dimension, join_keys, "left_anti").select(
            lit(origin).alias("origin"), *PLACE_KEY, "count"
        )

    unmatched_counts = [
        count_unmatched("catalog", catalog, natural_key),
        count_unmatched("landing", landed_places, natural_key),
        count_unmatched("hourly", hourly, surrogate_key),
        count_unmatched("daily", daily, surrogate_key),
    ]
    return (
        union_all(unmatched_counts)
        .groupBy("origin", *PLACE_KEY)
        .agg(F.sum("count").alias("row_count"))
    )
