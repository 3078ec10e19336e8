"""Partition sizes stay bounded as the input grows. All readings and envelopes here are synthetic."""

import re
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, input_file_name, spark_partition_id

from stationlake.analytics import queries as analytics
from stationlake.gold import queries as gold
from stationlake.operators import sizing
from stationlake.quality import queries as quality
from stationlake.sources import json_arrays
from stationlake.sources.revised_table import UpsertTable
from stationlake.sources.tables import read_table
from stationlake.warehouse import readings
from stationlake.warehouse.loader import load_records
from stationlake.warehouse.rebuild import build_silver_from_bronze
from stationlake.warehouse.tables import (
    DIM_MUNICIPALITIES,
    RAW_DAILY,
    RAW_HOURLY,
    WEATHER_DAILY,
    WEATHER_HOURLY,
)
from tests import builders

ROWS_PER_TASK = 200
REPARTITION_BY_NUM = "REPARTITION_BY_NUM"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write 1,368 hourly and 1,368 daily readings for five municipalities, with duplicates. The first has over half."""

    def make_row(municipality_id, fetch_index, offset):
        temperature = (
            None
            if offset % 11 == municipality_id
            else (offset * municipality_id + fetch_index) % 70
        )
        return builders.make_reading(
            municipality_id,
            fetch_id=fetch_index * 10 + municipality_id,
            feed="archive" if fetch_index % 2 else "forecast",
            recorded_at=datetime(2026, 6, 23) + timedelta(hours=offset),
            weather_date=builders.DAY + timedelta(days=offset),
            temperature_c=temperature,
            temperature_max_c=temperature,
            precipitation_mm=(offset + fetch_index) % 5,
        )

    fetches = [(1, index) for index in range(9, 0, -1)] + [
        (n, index) for index in (1, 0) for n in range(1, 6)
    ]
    rows = [make_row(*fetch, offset) for fetch in fetches for offset in range(72)]
    return builders.write_data_folder(
        tmp_path_factory.mktemp("log"), hourly_readings=rows, daily_readings=rows
    )


@pytest.fixture
def small_tasks(monkeypatch):
    """Return a callable that lowers the rows-per-task target so the test data is treated as a large input."""
    return lambda: monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def assert_repartitioned_after_scan(df, capsys):
    """Assert that every readings scan is repartitioned to an explicit count before any sort or aggregation."""
    nodes = [
        line
        for line in get_query_plan(df, capsys).splitlines()
        if not re.search("- (Project|Filter) ", line)
    ]
    parents = [
        parent
        for parent, child in zip(nodes, nodes[1:])
        if re.search("FileScan.*fetch_id", child)
    ]
    assert parents and all("REPARTITION_BY_NUM" in parent for parent in parents)


def test_hourly_deduplication_balances_partitions_despite_key_skew(
    spark, folder, small_tasks
):
    small_tasks()
    log_df = read_table(spark, folder, "hourly_readings")
    deduped = (
        readings.kept_hours(log_df).withColumn("task", spark_partition_id()).collect()
    )
    partition_by_key = {
        (row.municipality_id, row.recorded_at): row.task for row in deduped
    }
    assert len(deduped) == len(partition_by_key) == 5 * 72 and all(
        row.fetch_id == row.municipality_id for row in deduped
    )
    partition_sizes = Counter(
        partition_by_key[row.municipality_id, row.recorded_at]
        for row in log_df.collect()
    )
    assert max(partition_sizes.values()) < 1.5 * ROWS_PER_TASK


@pytest.mark.parametrize(
    "query",
    [
        analytics.approx_temperature_percentiles,
        analytics.forecast_error_by_lead,
        quality.silver_checks,
        quality.failed_rows_report,
        quality.gold_checks,
        quality.warehouse_invariants,
        analytics.diurnal_profile,
        quality.duplicate_key_report,
        analytics.hourly_gap_fill,
        analytics.peak_24h_rain,
        gold.province_summary,
    ],
)
def test_large_input_is_repartitioned_first_and_results_are_unchanged(
    spark, folder, small_tasks, capsys, query
):
    expected = Counter(query(spark, folder).collect())
    small_tasks()
    result_df = query(spark, folder)
    assert_repartitioned_after_scan(result_df, capsys)
    assert expected and Counter(result_df.collect()) == expected


def test_large_upserts_are_written_and_merged_in_bounded_partitions(
    spark, folder, small_tasks, capsys, tmp_path
):
    small_tasks()
    log_df = read_table(spark, folder, "hourly_readings")
    key_columns = ["municipality_id", "recorded_at"]
    target = UpsertTable(
        spark, str(tmp_path), log_df.schema, key_columns, "recorded_at", ["fetch_id"]
    )
    for feed in ("forecast", "archive"):
        changes_df = target.changes(target.upsert(log_df.filter(col("feed") == feed)))
        assert (
            max(builders.values(changes_df.groupBy(input_file_name()).count(), "count"))
            < ROWS_PER_TASK
        )
    assert_repartitioned_after_scan(target.read(), capsys)
    assert Counter(builders.values(target.read(), "fetch_id")) == dict.fromkeys(
        range(1, 6), 72
    )


def test_array_files_are_partitioned_by_bytes_not_record_count(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(json_arrays, "SEGMENT_BYTES", 200_000)
    json_strings = [
        f'{{"n": {n}, "text": "{"x" * (2_000 if n < 400 else 50_000)}"}}'
        for n in range(420)
    ]
    json_arrays.write_array_files(
        builders.records(spark, json_strings), f"{tmp_path}/out"
    )
    assert max(part.stat().st_size for part in tmp_path.rglob("part-*.txt")) < 400_000
    result_df = json_arrays.read_array_files(spark, f"{tmp_path}/out")
    assert sorted(builders.values(result_df, "record_position", "envelope")) == list(
        enumerate(json_strings, 1)
    )


@pytest.mark.parametrize("query", [analytics.hourly_gap_fill, analytics.peak_24h_rain])
def test_time_series_sort_uses_estimated_partition_count(
    spark, folder, small_tasks, capsys, query
):
    small_tasks()
    num_partitions = sizing.estimate_tasks_for_df(
        read_table(spark, folder, "hourly_readings")
    )
    shuffles = re.findall(
        r"Exchange \S+ slice\S+ (\d+)\), (\w+)",
        get_query_plan(query(spark, folder), capsys),
    )
    assert shuffles == [(str(num_partitions), "REPARTITION_BY_NUM")]


def test_large_hourly_import_shuffles_once_and_is_idempotent(
    spark, folder, small_tasks, capsys, monkeypatch
):
    small_tasks()
    warehouse = builders.make_warehouse(spark)
    original_sql = spark.sql
    plans = []

    def capture_plans_and_run_sql(statement, **dataframes):
        plans.extend(get_query_plan(df, capsys) for df in dataframes.values())
        return original_sql(statement, **dataframes)

    monkeypatch.setattr(spark, "sql", capture_plans_and_run_sql)
    for _ in range(2):
        readings.import_readings(
            warehouse, WEATHER_HOURLY, read_table(spark, folder, "hourly_readings")
        )
        assert warehouse.read(WEATHER_HOURLY.name).count() == 5 * 72
    assert plans[0].count("Exchange") == 1


@pytest.mark.parametrize(
    "table, log",
    [(WEATHER_HOURLY, "hourly_readings"), (WEATHER_DAILY, "daily_readings")],
)
def test_large_input_is_repartitioned_before_silver_import(
    spark, folder, small_tasks, capsys, table, log
):
    source_df = read_table(spark, folder, log)
    expected = Counter(readings.build_imported_rows(table, source_df).collect())
    small_tasks()
    result_df = readings.build_imported_rows(table, source_df)
    assert_repartitioned_after_scan(result_df, capsys)
    assert Counter(result_df.collect()) == expected


def make_fetches(spark, *day_counts):
    """Build one envelope per day count for one municipality, using that count as the first hourly and daily temperature."""

    def make_envelope(days):
        overrides = {
            "data.hourly.temperature_2m.0": days,
            "data.daily.temperature_2m_max.0": days,
        }
        return builders.envelope(
            {"fetched_at": f"2026-06-23T01:00:00.{days:06d}", **overrides}, days=days
        )

    return builders.records(spark, map(make_envelope, day_counts))


def appended_plans(warehouse, capsys, monkeypatch):
    """Patch `warehouse.append` and return a list that collects the query plan of each appended DataFrame."""
    append, plans = warehouse.append, []
    monkeypatch.setattr(
        warehouse,
        "append",
        lambda target, df: plans.append(get_query_plan(df, capsys))
        or append(target, df),
    )
    return plans


def find_hash_shuffles(plan):
    matches = re.findall(
        r"Exchange hashpartitioning\(municipality_id\S+ \S+ (\d+)\), (\w+)", plan
    )
    return [(int(num_partitions), origin) for num_partitions, origin in matches]


def assert_exploded_rows_are_repartitioned(plan):
    nodes = [
        line for line in plan.splitlines() if not re.search("- (Project|Filter) ", line)
    ]
    parents = [
        parent
        for parent, child in zip(nodes, nodes[1:])
        if "Generate posexplode(arrays_zip" in child
    ]
    assert parents and all(REPARTITION_BY_NUM in parent for parent in parents)


@pytest.mark.parametrize(
    "table, measure, per_day",
    [(WEATHER_HOURLY, "temperature_c", 24), (WEATHER_DAILY, "temperature_max_c", 1)],
)
def test_load_partition_count_covers_incoming_and_existing_rows(
    spark, capsys, monkeypatch, table, measure, per_day
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", per_day)
    monkeypatch.setattr(sizing, "_MAX_FAN_OUT", 1)
    warehouse = builders.make_warehouse(spark)
    plans = appended_plans(warehouse, capsys, monkeypatch)
    for day_counts in ([3, 2], [5, 4], [1]):
        load_records(warehouse, make_fetches(spark, *day_counts), [table])

    # One partition per day of rows: 5 incoming, then 9 incoming + 3 existing, then 1 incoming + 1 existing for that date.
    for plan, partition_counts in zip(plans, ([5], [12, 12], [2, 2]), strict=True):
        assert find_hash_shuffles(plan) == [
            (count, REPARTITION_BY_NUM) for count in partition_counts
        ]
        assert_exploded_rows_are_repartitioned(plan)
    stored_rows = builders.values(
        warehouse.read(table.name).orderBy(*table.key), "record_id", measure
    )
    assert [record_id for record_id, _ in stored_rows] == [
        0
    ] * 5 * per_day and stored_rows[0] == (0, 3)


def test_import_partition_count_covers_incoming_and_existing_rows(
    spark, capsys, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 5)
    monkeypatch.setattr(sizing, "_MAX_FAN_OUT", 1)
    warehouse = builders.make_warehouse(spark)
    plans = appended_plans(warehouse, capsys, monkeypatch)
    for municipality_ids in (range(40), range(35, 45)):
        log_df = builders.table(
            spark,
            "daily_readings",
            [
                builders.make_reading(n, weather_date=builders.DAY)
                for n in municipality_ids
            ],
        )
        readings.import_readings(warehouse, WEATHER_DAILY, log_df)
    assert find_hash_shuffles(plans[1]) == [(10, REPARTITION_BY_NUM)] * 2
    assert sorted(
        builders.values(warehouse.read(WEATHER_DAILY.name), "municipality_id")
    ) == list(range(45))


def test_large_rebuild_is_repartitioned_first_and_results_are_unchanged(
    spark, capsys, monkeypatch
):
    warehouse = load_records(
        builders.make_warehouse(spark),
        make_fetches(spark, 3, 2),
        [RAW_HOURLY, RAW_DAILY],
    ).warehouse
    source_dfs = [
        warehouse.read(table.name)
        for table in (RAW_HOURLY, RAW_DAILY, DIM_MUNICIPALITIES)
    ]
    expected = [Counter(df.collect()) for df in build_silver_from_bronze(*source_dfs)]
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 4)
    monkeypatch.setattr(sizing, "_MAX_FAN_OUT", 1)
    for df, expected_rows, num_partitions in zip(
        build_silver_from_bronze(*source_dfs), expected, (30, 2), strict=True
    ):
        plan = get_query_plan(df, capsys)
        assert find_hash_shuffles(plan) == [(num_partitions, REPARTITION_BY_NUM)]
        assert_exploded_rows_are_repartitioned(plan)
        assert expected_rows and Counter(df.collect()) == expected_rows
