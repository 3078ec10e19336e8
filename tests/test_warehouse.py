"""Tests for warehouse loads, reloads, failure recovery and rebuilds."""

import json
import logging
import shutil
from datetime import date
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from stationlake.analytics.climate import summarize_day_night
from stationlake.analytics.rain import find_rain_events
from stationlake.quality.diagnostics import (
    find_rule_violations,
    reconcile_hourly_with_daily,
)
from stationlake.schemas import DAILY, HOURLY
from stationlake.sources import landing
from stationlake.warehouse.bronze import failed_places
from stationlake.warehouse.dimension import insert_new_places
from stationlake.warehouse.loader import (
    LOADED_TABLES,
    load_and_report,
    load_records,
    replay_quarantine,
)
from stationlake.warehouse.queries import load_landed_records
from stationlake.warehouse.readings import kept_days, kept_hours
from stationlake.warehouse.rebuild import build_readings_log, rebuild_silver
from stationlake.warehouse.store import Warehouse
from stationlake.warehouse.tables import (
    QUARANTINE,
    RAW_DAILY,
    RAW_HOURLY,
    WEATHER_DAILY,
    WEATHER_HOURLY,
)
from stationlake.warehouse.verify import count_rows_and_keys, verify
from tests.builders import (
    DAY,
    envelope,
    make_payload,
    place,
    records,
    table,
    values,
    make_warehouse,
)

# The last record is deliberately malformed JSON.
BATCH = [envelope(), envelope(), envelope(of=place(2)), "cut off {"]
EXPECTED_ROW_COUNTS = {
    "raw_weather_hourly": 1,
    "raw_weather_daily": 1,
    "weather_hourly": 24,
    "weather_daily": 1,
    "quarantine": 2,
}


def get_row_counts(warehouse):
    counts = values(count_rows_and_keys(warehouse, LOADED_TABLES))
    assert all(row_count == key_count for _, row_count, key_count in counts)
    return {name: row_count for name, row_count, _ in counts}


@pytest.fixture(scope="module")
def first_load(spark):
    return load_records(make_warehouse(spark).create_views(), records(spark, BATCH))


def test_envelope_is_either_loaded_to_all_tables_or_quarantined(first_load):
    assert get_row_counts(first_load.warehouse) == EXPECTED_ROW_COUNTS
    assert (
        first_load.loaded,
        first_load.rejected,
        first_load.added_to(WEATHER_HOURLY).count(),
    ) == (2, 2, 24)
    rejected = values(
        first_load.warehouse.read("quarantine"), "record_id", "reason", "envelope"
    )
    assert sorted(rejected) == [
        (2, "unknown_location", BATCH[2]),
        (3, "bad_json", BATCH[3]),
    ]


def test_bronze_preserves_raw_blocks_and_rows_have_audit_columns(first_load):
    for name, block in (
        ("raw_weather_hourly", "hourly"),
        ("raw_weather_daily", "daily"),
    ):
        row = first_load.warehouse.read(name).first()
        assert (json.loads(row.raw_json), row.weather_date) == (
            make_payload()[block],
            DAY,
        )
    audit_values = values(
        first_load.warehouse.read("weather_hourly"), "id", "loaded_at"
    )
    assert len(set(audit_values)) == 24
    assert {loaded_at for _, loaded_at in audit_values} == {first_load.loaded_at}


def test_gold_views_are_queryable_by_name(spark, first_load):
    def query_view(view, columns):
        return values(
            spark.sql(f"SELECT {columns} FROM {first_load.warehouse.name_of(view)}")
        )

    summary = query_view(
        "daily_summary", "* EXCEPT (municipality, province, municipality_type)"
    )
    assert summary == [
        (DAY, 20.75, 26.5, 15.0, 0.4, 3, 71.5, 12.3, 14.6, 20.0, 5.0, 24)
    ]
    assert query_view(
        "province_summary", "total_municipalities, avg_temp_c, total_rainy_readings"
    ) == [(1, 20.75, 3)]
    assert query_view("hottest_municipalities", "temperature_range_c, temp_rank") == [
        (14.5, 1)
    ]
    assert query_view("rainiest_municipalities", "precipitation_sum_mm, rain_rank") == [
        (0.4, 1)
    ]
    assert query_view(
        "weekly_trends",
        "rolling_7d_avg_max_temp_c, rolling_7d_rainy_days, days_in_window",
    ) == [(26.5, 1, 1)]
    assert query_view(
        "city_comparison",
        "temperature_min_c, temp_rank_in_province, temp_rank_national",
    ) == [(12.0, 1, 1)]


def test_analytics_run_on_stored_silver_tables(first_load):
    hourly_df, daily_df = (
        first_load.warehouse.read(name) for name in ("weather_hourly", "weather_daily")
    )
    assert values(
        find_rain_events(hourly_df), "rainy_hours", "total_rain_mm", "peak_mm"
    ) == [(3, 0.4, 0.2)]
    assert sorted(
        values(summarize_day_night(hourly_df), "day_period", "hour_count")
    ) == [("day", 11), ("night", 13)]
    assert values(
        reconcile_hourly_with_daily(hourly_df, daily_df), "min_diff_c", "status"
    ) == [(-3, "mismatch")]
    assert find_rule_violations(hourly_df, daily_df).isEmpty()


def test_reload_is_idempotent_and_later_fetch_only_inserts_new_keys(spark):
    warehouse = make_warehouse(spark).create_views()
    load_records(warehouse, records(spark, BATCH))
    assert warehouse.read("daily_summary").count() == 1

    later_fetch = envelope(
        {"fetched_at": "2026-06-23T09:00", "data.daily.temperature_2m_max": [40, 41]},
        days=2,
    )
    report = load_and_report(warehouse, records(spark, [*BATCH, later_fetch]))
    assert values(report) == [("batch.json", 5, 3, 2, 1, 24, 1)]
    assert sorted(values(warehouse.read("weather_daily"), "temperature_max_c")) == [
        26.5,
        41,
    ]
    assert warehouse.read("daily_summary").count() == 2


@pytest.mark.parametrize(
    "failing", [(RAW_HOURLY, WEATHER_DAILY), (RAW_DAILY, WEATHER_HOURLY, QUARANTINE)]
)
def test_new_session_completes_partially_failed_load(spark, monkeypatch, failing):
    interrupted = make_warehouse(spark)
    append = interrupted.append
    monkeypatch.setattr(
        interrupted,
        "append",
        lambda target, *args: 1 / 0 if target in failing else append(target, *args),
    )
    with pytest.raises(ZeroDivisionError):
        load_records(interrupted, records(spark, BATCH))

    # A new prefix simulates a restart: the catalog has no metadata for the existing files.
    reopened = Warehouse(
        spark, interrupted.location, f"{interrupted.prefix}again_"
    ).create_tables()
    load_records(reopened, records(spark, BATCH))
    assert get_row_counts(reopened) == EXPECTED_ROW_COUNTS


def test_orphaned_task_output_from_killed_job_is_not_committed(spark, first_load):
    def get_hourly_table_dir(warehouse):
        return Path(urlsplit(warehouse.location).path) / "silver" / "weather_hourly"

    # Unlike a failed job, a killed job leaves the output of its completed tasks under _temporary.
    killed_warehouse = make_warehouse(spark)
    shutil.copytree(
        get_hourly_table_dir(first_load.warehouse),
        get_hourly_table_dir(killed_warehouse)
        / "_temporary/0/task_20260623_0001_m_000000",
    )
    load_records(killed_warehouse, records(spark, BATCH))
    assert get_row_counts(killed_warehouse) == EXPECTED_ROW_COUNTS


def test_rebuild_overwrites_silver_and_keeps_earliest_fetch(spark):
    warehouse = make_warehouse(spark)
    earlier_fetch = envelope(
        {"fetched_at": "2026-06-22T23:00", "data.daily.temperature_2m_max.0": 30}
    )
    load_records(warehouse, records(spark, [envelope(), earlier_fetch]))
    load_records(
        warehouse,
        records(spark, [envelope(first_day=date(2020, 1, 1))]),
        [WEATHER_DAILY],
    )

    rebuild_silver(warehouse)
    assert values(
        warehouse.read("weather_daily"), "weather_date", "temperature_max_c"
    ) == [(DAY, 30)]
    assert sum(values(warehouse.read("weather_hourly"), "is_daytime")) == 11


def test_new_municipalities_get_sequential_ids_in_catalog_order(spark):
    warehouse = make_warehouse(spark, [place(7)])
    catalog_rows = [
        place(7, lat=0.0),
        place(30),
        place(10, lon=None),
        place(20, lat=-25.0000005),
        place(20, ordinal=21, lat=0.0),
        place(10, ordinal=40),
    ]
    for _ in range(2):
        insert_new_places(warehouse, table(spark, "location_catalog", catalog_rows))
    assert sorted(
        values(
            warehouse.read("dim_municipalities"),
            "municipality_id",
            "municipality",
            "lat",
        )
    ) == [
        (7, "Town 7", -25.7479),
        (8, "Town 20", -25.000001),
        (9, "Town 30", -25.7479),
        (10, "Town 10", -25.7479),
    ]


def test_create_tables_rejects_prefix_of_another_warehouse(spark, tmp_path):
    with pytest.raises(ValueError, match="its own prefix"):
        Warehouse(spark, str(tmp_path), make_warehouse(spark).prefix).create_tables()


def test_verify_only_warns_on_empty_relations(spark, caplog):
    with caplog.at_level(logging.WARNING):
        report = verify(make_warehouse(spark).create_views())
    assert sum(values(report, "is_empty")) == 10
    assert "gold.city_comparison is empty" in caplog.text


def test_quarantine_replay_updates_record_outcomes(spark):
    warehouse = make_warehouse(spark)
    unmatched_envelopes = [
        envelope(of=place(2)),
        envelope({"data.hourly.time": []}, of=place(3)),
        envelope(of=place(4)),
    ]
    load_records(warehouse, records(spark, unmatched_envelopes))
    insert_new_places(warehouse, table(spark, "location_catalog", [place(2), place(3)]))

    assert values(replay_quarantine(warehouse)) == [("batch.json", 2, 1, 1, 1, 24, 1)]
    assert replay_quarantine(warehouse).isEmpty()
    still_failed = values(
        failed_places(warehouse.read("quarantine")), "municipality", "reason"
    )
    assert sorted(still_failed) == [
        ("Town 3", "bad_series"),
        ("Town 4", "unknown_location"),
    ]


def test_deduplicated_readings_log_matches_silver(spark, data_dir):
    warehouse = load_landed_records(spark, data_dir("sf0.01")).warehouse
    log_dfs = build_readings_log(warehouse)
    for block, deduplicate in ((HOURLY, kept_hours), (DAILY, kept_days)):
        columns = ["municipality_id", *(series.column for series in block.series)]
        deduped_df = deduplicate(log_dfs[f"{block.name}_readings"])
        silver_df = warehouse.read(f"weather_{block.name}")
        assert set(values(deduped_df, *columns)) == set(values(silver_df, *columns))


def test_json_array_and_json_lines_produce_same_tables(spark, tmp_path):
    envelope_json = envelope({"data.hourly.precipitation.0": "HERE"}).replace(
        '"HERE"', "0.00499999999999999999"
    )
    (tmp_path / "array.json").write_text(f"[{envelope_json}]")
    landing.write_batch(records(spark, [envelope_json]), str(tmp_path), "lines")

    def load_and_collect(batch_name):
        batch_df = landing.read_batch(spark, str(tmp_path), batch_name)
        warehouse = load_records(
            make_warehouse(spark), batch_df, [RAW_HOURLY, WEATHER_HOURLY]
        ).warehouse
        hourly_df = warehouse.read("weather_hourly").orderBy("recorded_at")
        return values(hourly_df, "precipitation_mm", "is_rainy"), values(
            warehouse.read("raw_weather_hourly"), "raw_json"
        )

    from_array = load_and_collect("array")
    assert from_array == load_and_collect("lines") and from_array[0][0] == (0, False)
