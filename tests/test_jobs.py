"""End-to-end tests for the scheduled jobs, using one synthetic location in each of nine provinces."""

import json
import uuid

import pytest

from stationlake.cli import main
from stationlake.plans.backfill import load_history
from stationlake.plans.daily_load import LoadAbortedError, run_daily_load
from stationlake.sources import landing
from stationlake.warehouse.tables import WEATHER_HOURLY
from tests.builders import (
    DAY,
    envelope,
    make_payload,
    place,
    records,
    response,
    values,
    make_warehouse,
    write_data_folder,
)

PLACES = [place(number, province=f"Province {number}") for number in range(1, 10)]


def test_cli_runs_daily_pipeline_end_to_end(spark, tmp_path, capsys):
    archive_json = json.dumps(make_payload(DAY.replace(day=21), days=3))
    recording = [
        *(
            response(location["ordinal"], feed=feed)
            for location in PLACES
            for feed in ("forecast", "dashboard")
        ),
        *(
            response(location["ordinal"], 2, feed="archive", reply=archive_json)
            for location in PLACES
        ),
    ]
    data_path = write_data_folder(
        tmp_path, location_catalog=PLACES, api_responses=recording
    )
    prefix = f"cli{uuid.uuid4().hex}_"
    warehouse_args = ["--warehouse", f"{data_path}/o'clock house", "--prefix", prefix]
    places_args = ["--places", f"{data_path}/location_catalog.parquet"]
    date_args = ["--run-date", DAY.isoformat()]
    fetch_args = [
        *places_args,
        *date_args,
        "--recording",
        f"{data_path}/api_responses.parquet",
    ]
    landing_args = ["--landing", f"{data_path}/landing"]
    load_command = [
        "load",
        *warehouse_args,
        *date_args,
        *landing_args,
        "--expected-places",
        "9",
    ]

    assert main(["bootstrap", *warehouse_args, *places_args], spark) == 0
    assert main(load_command, spark) == 1
    for command in (
        ["extract", *fetch_args, *landing_args],
        load_command,
        ["backfill", *warehouse_args, *fetch_args, *landing_args, "--days", "2"],
        ["catch-up", *warehouse_args, *fetch_args, *landing_args, "--attempts", "1"],
        [
            "repair",
            *warehouse_args,
            *fetch_args,
            *landing_args,
            "--output",
            f"{data_path}/gaps",
        ],
        ["compact", *warehouse_args],
        ["stream", *warehouse_args, *landing_args],
        ["replay", *warehouse_args],
        ["rebuild", *warehouse_args],
        ["dashboard", *warehouse_args, *fetch_args, "--output", f"{data_path}/site"],
        ["provinces", *warehouse_args],
        ["export", *warehouse_args, "--output", f"{data_path}/log"],
        [
            "query",
            "analytics.rain_forecast_skill",
            "--data",
            f"{data_path}/log",
            "--output",
            f"{data_path}/skill",
        ],
    ):
        assert main(command, spark) == 0
    assert main(["check", *warehouse_args, "--expected-places", "10"], spark) == 1

    assert spark.table(f"{prefix}gold.city_comparison").count() == 27
    assert values(spark.read.parquet(f"{data_path}/skill"), "hits") == [1] * 9
    assert (
        spark.read.parquet(f"{data_path}/log/hourly_readings.parquet").count()
        == 9 * (1 + 3) * 24
    )
    assert "|2026-06-23  |Province 9|1 " in capsys.readouterr().out
    [pipeline_stats] = [
        json.loads(part_file.read_text())
        for part_file in tmp_path.glob("site/pipeline_stats/part-*")
    ]
    del pipeline_stats["generated_at"]
    assert pipeline_stats == {
        "date": "2026-06-23",
        "total_municipalities": 9,
        "total_provinces": 9,
        "municipalities_today": 9,
        "days_of_history": 3,
        "silver_hourly_rows": 648,
        "silver_daily_rows": 27,
        "bronze_rows": 36,
    }


@pytest.mark.parametrize(
    "edits, failed_rules, stored_hours",
    [
        ({"data": None}, {"bronze": 2}, 0),
        ({"data.hourly.temperature_2m.0": 61}, {"bronze": 0, "silver": 1}, 9 * 24),
        (
            {"data.hourly.time.1": "2026-06-23T00:00"},
            {"bronze": 0, "silver": 0, "gold": 2},
            9 * 23,
        ),
    ],
)
def test_daily_load_aborts_at_first_failing_layer(
    spark, tmp_path, edits, failed_rules, stored_hours
):
    warehouse = make_warehouse(spark, PLACES).create_views()
    batch_df = records(spark, [envelope(edits, of=location) for location in PLACES])
    landing.write_batch(batch_df, str(tmp_path), landing.forecast_batch_name(DAY))

    with pytest.raises(LoadAbortedError) as exc_info:
        run_daily_load(warehouse, str(tmp_path), DAY, expected_places=9)
    assert exc_info.value.run.failed_rules == failed_rules
    assert exc_info.value.run.status == f"stopped_{list(failed_rules)[-1]}"
    assert warehouse.read("weather_hourly").count() == stored_hours


def test_daily_load_accepts_json_array_file(spark, tmp_path):
    # The last envelope contains a synthetic NaN, which Python serializes even though it is not valid JSON.
    texts = [
        *(envelope(of=location) for location in PLACES),
        envelope({"data.elevation": float("nan")}, of=PLACES[0]),
    ]
    array_file = tmp_path / f"{landing.forecast_batch_name(DAY)}.json"
    array_file.write_text(json.dumps([json.loads(text) for text in texts], indent=2))

    warehouse = make_warehouse(spark, PLACES).create_views()
    run = run_daily_load(warehouse, str(tmp_path), DAY, expected_places=9)
    assert (run.loaded, run.rejected, run.status) == (9, 1, "verified")
    assert values(warehouse.read("quarantine"), "record_id", "reason") == [
        (10, "bad_json")
    ]


def test_backfill_is_skipped_only_after_it_completes(spark, tmp_path, monkeypatch):
    warehouse = make_warehouse(spark)
    landing.write_batch(
        records(spark, [envelope(days=2)]),
        str(tmp_path),
        landing.historical_batch_name(DAY, DAY),
    )

    original_append = warehouse.append
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            warehouse,
            "append",
            lambda target, *args: (
                1 / 0 if target is WEATHER_HOURLY else original_append(target, *args)
            ),
        )
        load_history(warehouse, str(tmp_path))

    assert load_history(warehouse, str(tmp_path)).loaded == 1
    assert load_history(warehouse, str(tmp_path)) is None
    assert warehouse.read("weather_hourly").count() == 48
