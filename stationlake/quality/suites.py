"""Data quality rule suites for each warehouse layer."""

from pyspark.sql import DataFrame

from stationlake.functions.weather import (
    MAX_HUMIDITY_PCT,
    MAX_TEMPERATURE_C,
    MIN_HUMIDITY_PCT,
    MIN_TEMPERATURE_C,
)
from stationlake.operators.combine import create_local_df
from stationlake.quality.rules import (
    Rule,
    Suite,
    duplicate_count,
    failed_rows,
    maximum,
    meets_threshold,
    minimum,
    missing_count,
    row_count,
)
from stationlake.warehouse.measurements import compute_stored_metrics
from stationlake.warehouse.store import Warehouse

PROVINCE_COUNT = 9
HOURS_PER_DAY = 24


def _build_completeness_rules(*columns: str) -> list[Rule]:
    """Build rules that require a non-empty relation with no missing values in the given columns."""
    return [
        row_count().above(0),
        *(missing_count(column).equals(0) for column in columns),
    ]


BRONZE_SUITE: Suite = {
    "raw_weather_hourly": _build_completeness_rules(
        "municipality", "province", "fetched_at", "raw_json", "weather_date"
    ),
    "raw_weather_daily": _build_completeness_rules(
        "municipality", "province", "raw_json", "weather_date"
    ),
}


def build_silver_suite(expected_places: int) -> Suite:
    """Build the silver suite, expecting ``expected_places`` rows in the municipality dimension."""
    return {
        "weather_hourly": [
            *_build_completeness_rules(
                "municipality",
                "province",
                "recorded_at",
                "weather_date",
                "temperature_c",
            ),
            minimum("temperature_c").at_least(MIN_TEMPERATURE_C),
            maximum("temperature_c").at_most(MAX_TEMPERATURE_C),
            minimum("humidity_pct").at_least(MIN_HUMIDITY_PCT),
            maximum("humidity_pct").at_most(MAX_HUMIDITY_PCT),
            minimum("precipitation_mm").at_least(0),
            minimum("windspeed_kmh").at_least(0),
            minimum("uv_index").at_least(0),
        ],
        "weather_daily": [
            *_build_completeness_rules(
                "municipality",
                "province",
                "weather_date",
                "temperature_max_c",
                "temperature_min_c",
                "weathercode",
            ),
            failed_rows("temperature_max_c < temperature_min_c").equals(0),
            minimum("temperature_min_c").at_least(MIN_TEMPERATURE_C),
            maximum("temperature_max_c").at_most(MAX_TEMPERATURE_C),
            minimum("precipitation_sum_mm").at_least(0),
            minimum("daylight_duration_s").above(0),
        ],
        "dim_municipalities": [
            row_count().equals(expected_places),
            duplicate_count("municipality", "province").equals(0),
        ],
    }


GOLD_SUITE: Suite = {
    "daily_summary": [
        row_count().above(0),
        minimum("avg_temp_c").at_least(MIN_TEMPERATURE_C),
        maximum("avg_temp_c").at_most(MAX_TEMPERATURE_C),
        minimum("total_precipitation_mm").at_least(0),
        minimum("rainy_hours").at_least(0),
        maximum("rainy_hours").at_most(HOURS_PER_DAY),
        minimum("total_readings").equals(HOURS_PER_DAY),
        maximum("total_readings").equals(HOURS_PER_DAY),
    ],
    "province_summary": [row_count().above(0), row_count().at_least(PROVINCE_COUNT)],
}


def check_layer(
    warehouse: Warehouse, layer: str, expected_places: int | None = None
) -> DataFrame:
    """Evaluate a layer's rules over the whole warehouse, scanning only the dates that changed.

    ``expected_places`` is required for the silver layer.
    """
    if layer == "silver" and expected_places is None:
        raise ValueError("The silver rules need the expected number of places")
    suite = {
        "bronze": BRONZE_SUITE,
        "silver": build_silver_suite(expected_places),
        "gold": GOLD_SUITE,
    }[layer]
    observed = compute_stored_metrics(
        warehouse,
        {name: [rule.metric for rule in rules] for name, rules in suite.items()},
    )
    results_df = create_local_df(
        warehouse.spark,
        "relation_name string, check_name string, comparator string, threshold double, observed double",
        [
            (name, rule.metric.name, rule.comparator, rule.threshold, value)
            for name, rules in suite.items()
            for rule, value in zip(rules, observed[name])
        ],
    )
    return results_df.withColumn(
        "passed", meets_threshold("observed", "comparator", "threshold")
    )
