"""Tests for the physical plan properties that determine whether a query scales on a large cluster."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, explode, lit, spark_partition_id, struct

from stationlake.analytics import queries as analytics
from stationlake.gold import queries as gold
from stationlake.operators.combine import skew_safe_lookup
from stationlake.quality import queries as quality
from stationlake.sources.storage import cached, materialize
from stationlake.sources.tables import read_table
from stationlake.spatial import queries as spatial
from stationlake.spatial.neighbours import find_nearest_places, join_neighbour_months
from stationlake.warehouse.envelopes import validate_envelopes, is_accepted
from stationlake.warehouse.loader import load_records
from stationlake.warehouse.readings import kept_hours, read_deduped_hours
from stationlake.warehouse.tables import WEATHER_HOURLY
from tests.builders import envelope, place, records, table, values, make_warehouse

QUERIES = [
    query
    for module in (gold, analytics, quality)
    for name, query in vars(module).items()
    if not name.startswith("_")
    and getattr(query, "__module__", None) == module.__name__
] + [spatial.nearest_municipalities, spatial.neighbour_temperature_check]


@pytest.fixture
def plan_of(capsys, session_settings):
    """Disable automatic broadcast joins and return a function that captures a DataFrame's physical plan."""
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_no_cross_join_forced_broadcast_python_udf_or_global_window(
    spark, data_dir, plan_of, query
):
    plan = plan_of(query(spark, data_dir("sf0.001")))
    assert not re.search("CartesianProduct|Broadcast|EvalPython|InPandas", plan)
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
    )


def test_deduplicates_before_shuffle_and_prunes_columns(spark, data_dir, plan_of):
    plan = plan_of(analytics.rain_events(spark, data_dir("sf0.001")))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)
    assert re.findall(r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan)[1]) == [
        "fetch_id",
        "municipality_id",
        "recorded_at",
        "precipitation_mm",
    ]


def test_deduplication_partitions_by_municipality_and_date(
    spark, data_dir, many_partitions
):
    hourly_df = read_deduped_hours(spark, data_dir("sf0.001"))
    assignments = set(
        hourly_df.select(
            struct("municipality_id", "weather_date"), spark_partition_id()
        ).collect()
    )
    day_keys, partition_ids = map(set, zip(*assignments))
    assert len(assignments) == len(day_keys) and len(partition_ids) == 8


def test_deduplication_keeps_distinct_timestamps_within_a_day(spark):
    # The session time zone skips the hour starting at 02:00 on this date (DST transition).
    times = [
        "00:00:00",
        "01:00:00",
        "02:00:00",
        "03:00:00",
        "03:00:00.000001",
        "03:00:01",
        "03:01:00",
        "23:00:00",
    ]
    input_df = spark.range(2).select(
        col("id").alias("fetch_id"), explode(lit(times)).alias("time")
    )
    recorded_at = "CAST('2025-03-09 ' || time AS timestamp_ntz) AS recorded_at"
    deduped_df = kept_hours(
        input_df.selectExpr(
            "*", recorded_at, "1 AS municipality_id", "0 AS precipitation_mm"
        )
    )
    assert sorted(deduped_df.select("time", "fetch_id").collect()) == [
        (time, 0) for time in times
    ]


@pytest.mark.parametrize(
    "query",
    [
        gold.hottest_municipalities,
        gold.rainiest_municipalities,
        gold.city_comparison,
        gold.top_hottest_per_province,
    ],
)
def test_rankings_avoid_single_task_sort_per_date(spark, data_dir, plan_of, query):
    assert " rank(" not in plan_of(query(spark, data_dir("sf0.001"))).replace("[", " ")


def test_date_filter_is_pushed_down_to_readings_scan(spark, data_dir, plan_of):
    plan = plan_of(
        gold.province_summary_for_date(spark, data_dir("sf0.001"), date(2025, 4, 20))
    )
    assert "GreaterThanOrEqual(recorded_at,2025-04-20T00:00)" in plan


def test_envelope_is_shuffled_once_and_blocks_are_extracted_once_when_filtered(
    spark, data_dir, plan_of
):
    inputs = (
        read_table(spark, data_dir("sf0.001"), name)
        for name in ("landing_records", "dim_municipalities")
    )
    above_join, _, below_join = plan_of(
        validate_envelopes(*inputs).where(is_accepted())
    ).partition("SortMergeJoin")
    assert below_join.count("parseJson") == 1 and "_json#" not in below_join
    assert above_join.count("regexp_extract_all(envelope") == 2


def get_scanned_tables(df, plan_of):
    df.collect()
    return sorted(
        re.findall(
            r"FileScan parquet .*?(hourly|daily)",
            plan_of(df).partition("Initial Plan")[0],
        )
    )


@pytest.mark.parametrize(
    "query, tables",
    [
        (gold.hottest_municipalities, ["daily"]),
        (gold.rainiest_municipalities, ["daily"]),
        (gold.top_hottest_per_province, ["daily"]),
        (gold.city_comparison, ["daily", "hourly"]),
        (quality.gold_checks, ["hourly"]),
        (quality.warehouse_invariants, ["daily", "hourly"]),
    ],
)
def test_each_readings_table_is_scanned_once(spark, data_dir, plan_of, query, tables):
    assert get_scanned_tables(query(spark, data_dir("sf0.001")), plan_of) == tables


def test_ranked_catalog_views_scan_each_silver_table_once(spark, plan_of):
    warehouse = load_records(
        make_warehouse(spark).create_views(), records(spark, [envelope(days=2)])
    ).warehouse
    for name in (
        "hottest_municipalities",
        "rainiest_municipalities",
        "city_comparison",
    ):
        for df in (
            warehouse.read(name),
            warehouse.read(name).where("weather_date = DATE'2026-06-24'"),
        ):
            assert (
                get_scanned_tables(df, plan_of)
                == ["daily", "hourly"][: 1 + (name == "city_comparison")]
            )


def test_loads_and_gold_views_prune_date_partitions(spark, plan_of, monkeypatch):
    warehouse = make_warehouse(spark).create_views()
    load_records(warehouse, records(spark, [envelope(days=3)]))

    plan = plan_of(
        warehouse.read("city_comparison").where("weather_date = DATE'2026-06-24'")
    )
    partition_filters = re.findall(r"PartitionFilters: \[(.*?)\]", plan)
    assert partition_filters and all(
        "2026-06-24" in filters for filters in partition_filters
    )

    plans = []
    monkeypatch.setattr(
        warehouse, "append", lambda target, df: plans.append(plan_of(df))
    )
    load_records(warehouse, records(spark, [envelope()]), [WEATHER_HOURLY])
    assert re.search(r"PartitionFilters: \[[^]]*= 2026-06-23", plans[0])
    assert (
        "ReadSchema: struct<municipality_id:bigint,recorded_at:timestamp_ntz>"
        in plans[0]
    )


@pytest.fixture
def small_is_large(session_settings):
    """Disable automatic broadcast joins and lower the AQE thresholds so that a few kilobytes count as skew."""
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        }
    )


def max_partition_row_count(df):
    return max(values(df.groupBy(spark_partition_id()).count(), "count"))


def test_hot_key_is_split_when_joining_to_aggregate(spark, small_is_large):
    df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "id"
    )
    joined_df = skew_safe_lookup(df, df.groupBy("key").count(), ["key"]).where(
        "count <> id"
    )
    assert max_partition_row_count(joined_df) < 10_000


def test_hot_key_is_split_when_dimension_is_too_large_to_broadcast(
    spark, small_is_large
):
    places = [place(i) for i in range(8)]
    payloads = [envelope(of=entry) for entry in places] + [
        envelope({"data.elevation": n}) for n in range(800)
    ]
    landing_df = records(spark, payloads).repartition(8)
    with cached(
        validate_envelopes(landing_df, table(spark, "dim_municipalities", places))
    ) as validated_df:
        assert max_partition_row_count(validated_df) < len(payloads) / 3


def test_neighbour_join_splits_hot_keys_from_colocated_places(
    spark, small_is_large, many_partitions, session_settings
):
    places_df = spark.range(3000).selectExpr(
        "id AS municipality_id", "if(id < 1000, 0, id / 100) AS lat", "0D AS lon"
    )
    neighbours_df = materialize(find_nearest_places(places_df), "neighbours")
    session_settings({"spark.sql.shuffle.partitions": "100"})
    months_df = places_df.selectExpr(
        "municipality_id", "explode(sequence(1, 24)) AS month", "lat AS maxima"
    )
    # Five places are each a neighbour of 1,000 others, so each of these hot keys produces 24,000 joined rows.
    assert (
        max_partition_row_count(
            join_neighbour_months(months_df, neighbours_df).where(
                "maxima <=> maxima + 0"
            )
        )
        < 10_000
    )
