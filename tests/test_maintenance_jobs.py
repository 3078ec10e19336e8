"""Tests for the catch-up, gap repair, compaction and acceptance jobs, using synthetic locations."""

import json
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from stationlake.cli import main
from stationlake.extract.transports import RecordedTransport
from stationlake.functions.clock import make_fixed_clock
from stationlake.plans.acceptance import run_acceptance
from stationlake.plans.catch_up import catch_up
from stationlake.plans.compaction import compact_silver
from stationlake.plans.extract import extract_forecast
from stationlake.plans.gap_repair import repair_gaps
from stationlake.quality.rules import QualityGateError
from stationlake.sources import storage
from stationlake.warehouse.compaction import compact_table
from stationlake.warehouse.loader import load_records
from stationlake.warehouse.rebuild import rebuild_silver
from stationlake.warehouse.store import Warehouse
from stationlake.warehouse.tables import WEATHER_HOURLY
from stationlake.warehouse.verify import count_rows_and_keys
from tests.builders import (
    DAY,
    envelope,
    make_payload,
    place,
    records,
    response,
    table,
    values,
    make_warehouse,
)

PLACES = [place(number, province=f"Province {number}") for number in range(1, 10)]
YESTERDAY = DAY - timedelta(days=1)


class SpyWeatherService:
    """Transport spy that replays recorded responses and tracks the catalog ordinals requested by each fetch."""

    def __init__(self, spark, recording):
        self.transport = RecordedTransport(table(spark, "api_responses", recording))
        self.asked = []

    def attempts(self, requests_df, run):
        self.asked.append(sorted(values(requests_df, "ordinal")))
        return self.transport.attempts(requests_df, run)


def list_warehouse_files(warehouse):
    return set(Path(urlsplit(warehouse.location).path).rglob("*"))


def test_catch_up_fetches_only_skipped_locations_and_is_idempotent(spark, tmp_path):
    morning, noon, evening = (datetime(2026, 6, 23, hour) for hour in (7, 12, 18))
    service = SpyWeatherService(
        spark, [response(1), response(2, 5), response(3, 4, reply="{}"), response(4, 6)]
    )
    warehouse = make_warehouse(spark, PLACES).with_clock(make_fixed_clock(morning))
    extract_args = (
        table(spark, "location_catalog", PLACES[:4]),
        service,
        str(tmp_path),
        DAY,
    )
    with pytest.raises(FileNotFoundError):
        catch_up(warehouse, *extract_args)
    load_records(warehouse, extract_forecast(*extract_args).records())

    for run_time in (noon, evening):
        extract = catch_up(
            warehouse, *extract_args, attempts=2, clock=make_fixed_clock(run_time)
        )
        assert sorted(values(extract.records(), "record_id")) == [1, 2, 3]
        load_times = values(
            warehouse.read("weather_daily"), "municipality_id", "loaded_at"
        )
        assert sorted(load_times) == [(1, morning), (2, noon)]
        assert values(warehouse.read("quarantine"), "record_id", "loaded_at") == [
            (3, noon)
        ]
    assert service.asked == [[1, 2, 3, 4], [2, 3, 4], [4]]


def test_repair_fetches_only_incomplete_locations_and_reports_outcome_per_gap(
    spark, tmp_path
):
    warehouse = make_warehouse(spark, PLACES[:6])
    initial_envelopes = [
        envelope(of=PLACES[0], first_day=YESTERDAY),
        *(envelope(of=location) for location in PLACES[:6]),
    ]
    load_records(warehouse, records(spark, initial_envelopes))

    colder_payload = make_payload(YESTERDAY, days=2)
    colder_payload["daily"]["temperature_2m_max"] = [20, 20]
    payloads = {1: colder_payload, 2: colder_payload, 3: make_payload(), 4: {}}
    run_date = DAY + timedelta(days=1)
    recording = [
        response(n, feed="archive", run_date=run_date, reply=json.dumps(payloads[n]))
        for n in payloads
    ]
    service = SpyWeatherService(spark, recording)
    catalog_df = table(spark, "location_catalog", PLACES[:5])

    gaps_df = repair_gaps(
        warehouse, catalog_df, service, str(tmp_path), run_date, days=5
    )
    assert sorted(
        values(
            gaps_df,
            "municipality_id",
            "weather_date",
            "outcome",
            "temperature_max_c",
            "hours_after",
        )
    ) == [
        (2, YESTERDAY, "filled", 20, 24),
        (3, YESTERDAY, "not_supplied", None, 0),
        (4, YESTERDAY, "rejected", None, 0),
        (5, YESTERDAY, "fetch_failed", None, 0),
        (6, YESTERDAY, "unlisted", None, 0),
    ]
    assert set(values(gaps_df, "hours_before")) == {0}
    assert values(warehouse.read("weather_daily"), "temperature_max_c").count(20) == 1

    counts_before = values(count_rows_and_keys(warehouse))
    assert (
        repair_gaps(
            warehouse, catalog_df, service, str(tmp_path), run_date, days=5
        ).count()
        == 4
    )
    assert (values(count_rows_and_keys(warehouse)), service.asked) == (
        counts_before,
        [[2, 3, 4, 5], [3, 4, 5]],
    )
    assert not list(tmp_path.glob("weather_historical_*"))


def test_compaction_preserves_rows_recovers_from_crash_and_keeps_warehouse_usable(
    spark, monkeypatch
):
    warehouse = make_warehouse(spark, PLACES).create_views()
    load_records(warehouse, records(spark, [envelope(of=PLACES[0], days=2)]))
    load_records(warehouse, records(spark, [envelope(of=PLACES[1])]))
    rows_before = sorted(values(warehouse.read("weather_hourly")))
    files_before = list_warehouse_files(warehouse)

    original_create_marker = storage.create_marker
    for failing_create_marker in (
        lambda *_: 1 / 0,
        lambda *args: original_create_marker(*args) or 1 / 0,
    ):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(storage, "create_marker", failing_create_marker)
            compact_table(warehouse, WEATHER_HOURLY)
        assert sorted(values(warehouse.read("weather_hourly"))) == rows_before

    report_df = compact_silver(
        spark, warehouse.location, prefix=warehouse.prefix
    ).report()
    assert ("weather_daily", DAY, 2, 2, 1) in values(
        report_df.drop("places", "temperature_sum_c", "last_loaded_at")
    )
    assert sorted(values(warehouse.read("weather_hourly"))) == rows_before
    assert len(
        warehouse.read("weather_hourly").inputFiles()
    ) == 2 and files_before < list_warehouse_files(warehouse)

    files_before = list_warehouse_files(warehouse)
    assert (
        compact_silver(spark, warehouse.location, prefix=warehouse.prefix).superseded
        == []
    )
    assert list_warehouse_files(warehouse) == files_before

    # Simulate a restart: under a new prefix, the catalog has no record of the compaction.
    reopened = (
        Warehouse(spark, warehouse.location, f"{warehouse.prefix}again_")
        .create_tables()
        .create_views()
    )
    load_records(
        reopened, records(spark, [envelope(of=location) for location in PLACES[:3]])
    )
    assert (
        reopened.read("daily_summary").count()
        == warehouse.read_fresh(WEATHER_HOURLY).count() / 24
        == 4
    )
    rebuild_silver(reopened)
    assert (
        reopened.read("weather_hourly").count()
        == warehouse.read_fresh(WEATHER_HOURLY).count()
        == 4 * 24
    )


def test_compaction_skips_files_at_target_size(spark):
    warehouse = make_warehouse(spark, PLACES)
    for locations in (PLACES[:3], PLACES[3:6], PLACES[6:]):
        load_records(
            warehouse,
            records(spark, [envelope(of=location) for location in locations]),
            [WEATHER_HOURLY],
        )
    total_bytes = sum(warehouse.files_by_date(WEATHER_HOURLY)[DAY.isoformat()].values())
    assert compact_table(warehouse, WEATHER_HOURLY, total_bytes // 3) == []
    assert len(compact_table(warehouse, WEATHER_HOURLY, total_bytes - 1)) == 1
    assert compact_table(warehouse, WEATHER_HOURLY, total_bytes - 1) == []
    assert len(warehouse.files_by_date(WEATHER_HOURLY)[DAY.isoformat()]) == 2


def test_acceptance_is_read_only_and_reports_rejected_locations(
    spark, tmp_path, capsys
):
    with pytest.raises(QualityGateError, match="24 quality rules failed"):
        run_acceptance(spark, f"{tmp_path}/nowhere", 9, "nowhere_").enforce()
    assert not list(tmp_path.iterdir())

    warehouse = make_warehouse(spark, PLACES)
    load_records(
        warehouse,
        records(spark, [envelope(of=location) for location in (*PLACES, place(77))]),
    )
    files_before = list_warehouse_files(warehouse)
    command = [
        "accept",
        "--warehouse",
        warehouse.location,
        "--prefix",
        f"{warehouse.prefix}new_",
        "--expected-places",
    ]
    assert (main([*command, "9"], spark), main([*command, "10"], spark)) == (0, 1)
    assert "|batch.json|unknown_location|Town 77 " in capsys.readouterr().out
    assert list_warehouse_files(warehouse) == files_before
