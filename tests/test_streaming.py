"""Streaming results match batch results for any split of the input, including after restarts and batch replays."""

import os
import random
import time
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stationlake.crosscheck import load_crosscheck_sql
from stationlake.functions.numbers import cast_decimals_to_double
from stationlake.sources import landing, storage
from stationlake.sources.tables import INPUT_SCHEMAS
from stationlake.streaming.boards import LatestConditions, QualityMonitor
from stationlake.streaming.daytime import DaytimeJoin
from stationlake.streaming.incremental_load import start_incremental_load
from stationlake.streaming.kept_hours import HeavyRainAlerts, LiveDailySummary
from stationlake.streaming.runner import read_table_stream
from tests.awkward import build_edge_case_tables
from tests.builders import (
    DAY,
    make_arrow_table,
    envelope,
    make_reading,
    records,
    values,
    make_warehouse,
)
from tests.compare import assert_same_rows, run_sql


class StreamInputFolder:
    """Streaming source directory for one input table. The second file is backdated 30 days to simulate late arrival."""

    def __init__(self, spark, parent_dir, name):
        self.folder, self.name = parent_dir / name, name
        self.folder.mkdir()
        self.stream = read_table_stream(spark, str(self.folder), name)

    def deliver(self, rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(INPUT_SCHEMAS[self.name], rows),
            self.folder / f"{file_index}.parquet",
        )
        if file_index == 1:
            backdate_files(self.folder / "1.parquet")


def backdate_files(*paths):
    for path in paths:
        os.utime(path, (time.time() - 30 * 86_400,) * 2)


def split_into_shuffled_batches(name):
    rows = build_edge_case_tables()[name]
    random.Random(1).shuffle(rows)
    return [rows[offset::3] for offset in range(3)]


def fail_after_first_write(monkeypatch, start_query):
    """Run a streaming query that fails right after publishing a table, before Spark commits the micro-batch."""
    create_marker = storage.create_marker
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            storage, "create_marker", lambda *args: create_marker(*args) or 1 / 0
        )
        start_query().awaitTermination()


@pytest.mark.parametrize(
    "job_type, statement",
    [
        (LiveDailySummary, "live_daily_summary"),
        (HeavyRainAlerts, "heavy_rain_alerts"),
        (LatestConditions, "latest_conditions"),
        (QualityMonitor, "quality_counts"),
    ],
)
def test_hourly_jobs_do_not_depend_on_order_or_failures(
    spark, data_dir, tmp_path, monkeypatch, job_type, statement
):
    source = StreamInputFolder(spark, tmp_path, "hourly_readings")

    def start_query():
        return job_type(spark, f"{tmp_path}/job").start(source.stream)

    for batch_index, rows in enumerate(split_into_shuffled_batches("hourly_readings")):
        source.deliver(rows)
        if batch_index == 1:
            fail_after_first_write(monkeypatch, start_query)
        start_query().awaitTermination()

    result_df = cast_decimals_to_double(job_type(spark, f"{tmp_path}/job").read())
    assert_same_rows(
        result_df, run_sql(load_crosscheck_sql(statement), data_dir("awkward"))
    )


def test_daytime_join_does_not_depend_on_arrival_order(
    spark, data_dir, tmp_path, monkeypatch
):
    hourly, daily = (
        StreamInputFolder(spark, tmp_path, name)
        for name in ("hourly_readings", "daily_readings")
    )
    job = DaytimeJoin(spark, f"{tmp_path}/job")
    for batch_index, (hourly_rows, daily_rows) in enumerate(
        zip(
            split_into_shuffled_batches(hourly.name),
            split_into_shuffled_batches(daily.name),
        )
    ):
        hourly.deliver(hourly_rows)
        daily.deliver(daily_rows)
        if batch_index == 1:
            fail_after_first_write(
                monkeypatch, lambda: job.start(hourly.stream, daily.stream)
            )
        job.start(hourly.stream, daily.stream).awaitTermination()
    assert_same_rows(
        cast_decimals_to_double(job.read()),
        run_sql(load_crosscheck_sql("daytime_flags"), data_dir("awkward")),
    )


def test_alert_spans_midnight_and_is_retracted_by_earlier_fetch(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path, "hourly_readings")
    job = HeavyRainAlerts(spark, f"{tmp_path}/job")

    def ingest_and_get_alerts(fetch_id, recorded_at, rain_mm):
        source.deliver(
            [
                make_reading(
                    1, fetch_id, recorded_at=recorded_at, precipitation_mm=rain_mm
                )
            ]
        )
        job.start(source.stream).awaitTermination()
        return values(job.read(), "window_start", "rain_mm")

    assert ingest_and_get_alerts(5, datetime(2026, 6, 23, 23), 12) == []
    assert ingest_and_get_alerts(6, datetime(2026, 6, 24, 2), 8) == [
        (datetime(2026, 6, 23, 21), 20)
    ]
    assert ingest_and_get_alerts(4, datetime(2026, 6, 24, 2), 0) == []


def test_running_stream_processes_one_new_file_per_trigger(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path, "hourly_readings")
    job = LiveDailySummary(spark, f"{tmp_path}/job")
    query = job.start(
        read_table_stream(spark, str(source.folder), source.name, max_files=1),
        every="100 milliseconds",
    )
    try:
        for hour in range(3):
            source.deliver(
                [
                    make_reading(
                        recorded_at=datetime(2026, 6, 23, hour), temperature_c=10 * hour
                    )
                ]
            )
        query.processAllAvailable()
        assert query.isActive
        assert values(job.read(), "avg_temp_c", "total_readings") == [(10, 3)]
    finally:
        query.stop()


def test_batches_load_in_landing_order_including_old_backfills(spark, tmp_path):
    warehouse = make_warehouse(spark)

    def land_batch(name, max_temp, first_day=DAY):
        overrides = {
            "fetched_at": f"2026-06-23T01:{max_temp}",
            "data.daily.temperature_2m_max.0": max_temp,
        }
        landing.write_batch(
            records(spark, [envelope(overrides, first_day=first_day), "{}"]),
            str(tmp_path),
            name,
        )

    def load_and_read_daily():
        start_incremental_load(warehouse, str(tmp_path)).awaitTermination()
        return sorted(
            values(warehouse.read("weather_daily"), "temperature_max_c", "file_name")
        )

    land_batch("z_first", 30)
    land_batch("a_second", 31)
    assert load_and_read_daily() == [(30, "z_first.json")]
    land_batch("history", 32, first_day=date(1999, 1, 1))
    backdate_files(*tmp_path.glob("history/*"))
    assert (
        load_and_read_daily()
        == load_and_read_daily()
        == [(30, "z_first.json"), (32, "history.json")]
    )
    assert [
        warehouse.read(name).count() for name in ("raw_weather_daily", "quarantine")
    ] == [3, 3]


def test_backdated_array_file_loads_to_silver_and_missing_file_fails_stream(
    spark, tmp_path, monkeypatch
):
    warehouse = make_warehouse(spark)
    landing_dir = tmp_path / "landing 100%"

    def start_query():
        return start_incremental_load(warehouse, str(landing_dir))

    def land_batch(name, day):
        landing.write_batch(
            records(spark, [envelope(first_day=date(2026, 6, day))]),
            str(landing_dir),
            name,
        )

    land_batch("replaced", 1)
    fail_after_first_write(monkeypatch, start_query)
    land_batch("replaced", 2)
    start_query().awaitTermination()

    (landing_dir / "notes.txt").write_text("no batch")
    (landing_dir / "array.json").write_text(f"[{envelope()}]")
    backdate_files(landing_dir / "array.json")
    start_query().awaitTermination()
    assert sorted(values(warehouse.read("weather_daily"), "weather_date")) == [
        date(2026, 6, 2),
        DAY,
    ]

    (landing_dir / "lost.json").write_text("[]")
    fail_after_first_write(monkeypatch, start_query)
    (landing_dir / "lost.json").unlink()
    with pytest.raises(StreamingQueryException, match="before being loaded: lost.json"):
        start_query().awaitTermination()
