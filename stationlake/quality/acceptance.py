"""Acceptance tests for the pipeline's input (the location catalog) and output (a loaded warehouse)."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, isnotnull, lit

from stationlake.functions.weather import MAX_TEMPERATURE_C, MIN_TEMPERATURE_C
from stationlake.operators.combine import union_all
from stationlake.quality.rules import Suite, distinct_count, evaluate_suite, failed_rows
from stationlake.quality.suites import HOURS_PER_DAY, PROVINCE_COUNT
from stationlake.schemas import PLACE_COLUMNS, PLACE_KEY

# Valid municipality types and the country's bounding box in degrees.
PLACE_TYPES = ("Metropolitan", "District", "Local")
LATITUDE_BOUNDS = (-35, -22)
LONGITUDE_BOUNDS = (16, 33)


def validate_catalog(
    catalog: DataFrame,
    dimension: DataFrame,
    latitude_bounds: tuple[float, float] = LATITUDE_BOUNDS,
    longitude_bounds: tuple[float, float] = LONGITUDE_BOUNDS,
) -> DataFrame:
    """Return one row (rule, violations, passed) per catalog rule. Nulls violate only ``required_fields``."""
    any_null = expr(
        " OR ".join(f"{name} IS NULL" for name in (*PLACE_COLUMNS, "lat", "lon"))
    )
    field_violations = _aggregate_counts(
        catalog,
        required_fields=count_if(any_null),
        valid_type=count_if(~col("municipality_type").isin(*PLACE_TYPES)),
        latitude_range=count_if(~col("lat").between(*latitude_bounds)),
        longitude_range=count_if(~col("lon").between(*longitude_bounds)),
    )
    key_counts = catalog.dropna(subset=list(PLACE_KEY)).groupBy(*PLACE_KEY).count()
    uniqueness_violations = _aggregate_counts(
        key_counts, unique_place=count_if(col("count") > 1)
    )

    catalog_provinces = catalog.select(
        "province", lit(1).alias("listed"), lit(0).alias("known")
    )
    dim_provinces = dimension.select(
        "province", lit(0).alias("listed"), lit(1).alias("known")
    )
    by_province = (
        catalog_provinces.union(dim_provinces)
        .groupBy("province")
        .agg(*(F.sum(c).alias(c) for c in ("listed", "known")))
    )
    province_violations = _aggregate_counts(
        by_province,
        unexpected_province=count_if(isnotnull("province") & (col("known") == 0)),
        missing_province=count_if(col("listed") == 0),
        expected_count=coalesce(F.abs(F.sum("listed") - F.sum("known")), lit(0)),
    )
    results = union_all(
        [field_violations, uniqueness_violations, province_violations]
    ).toDF("rule", "violations")
    return results.withColumn("passed", col("violations") == 0)


def build_invariant_suite(province_count: int = PROVINCE_COUNT) -> Suite:
    """Build the silver and gold invariants: no invalid rows, and every province present in both layers."""
    out_of_range = (
        f"temperature_c NOT BETWEEN {MIN_TEMPERATURE_C} AND {MAX_TEMPERATURE_C}"
    )
    return {
        "weather_hourly": [
            failed_rows("municipality IS NULL", "null_municipality").equals(0),
            failed_rows("temperature_c IS NULL", "null_temperature").equals(0),
            failed_rows(out_of_range, "temperature_range").equals(0),
            failed_rows("precipitation_mm < 0", "negative_precipitation").equals(0),
            distinct_count("province", "silver_provinces").equals(province_count),
        ],
        "weather_daily": [
            failed_rows(
                "temperature_max_c < temperature_min_c", "max_below_min"
            ).equals(0)
        ],
        "daily_summary": [
            failed_rows(
                f"rainy_hours NOT BETWEEN 0 AND {HOURS_PER_DAY}", "rainy_hours_range"
            ).equals(0)
        ],
        "province_summary": [
            distinct_count("province", "gold_provinces").equals(province_count)
        ],
    }


def check_invariants(
    relations: Mapping[str, DataFrame], province_count: int = PROVINCE_COUNT
) -> DataFrame:
    """Return one row (invariant, observed, expected, passed) per rule in ``build_invariant_suite``."""
    return evaluate_suite(build_invariant_suite(province_count), relations).selectExpr(
        "check_name AS invariant",
        "bigint(observed) AS observed",
        "bigint(threshold) AS expected",
        "passed",
    )


def _aggregate_counts(df: DataFrame, **counts: Column) -> DataFrame:
    """Compute the aggregates in a single pass and unpivot them to one (name, count) row each."""
    return df.agg(*(count.alias(name) for name, count in counts.items())).unpivot(
        [], list(counts), "name", "count"
    )
