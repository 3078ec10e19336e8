"""Tests for API requests, retries and rate limiting, using a stub service with synthetic responses."""

import io
import json
import urllib.error
import urllib.request
from datetime import datetime
from urllib.parse import parse_qs, urlsplit

import pytest

from stationlake.extract.envelopes import parse_envelope_metadata
from stationlake.extract.fetch import fetch, limit_catalog
from stationlake.extract.queries import fetch_failure_causes, live_service_fetch
from stationlake.extract.runs import (
    build_archive_run,
    build_dashboard_run,
    build_forecast_run,
)
from stationlake.extract.transports import HttpTransport, RecordedTransport, http_get
from stationlake.functions.clock import make_fixed_clock
from stationlake.plans.extract import extract_forecast, extract_history
from stationlake.plans.queries import daily_extract_job
from tests.builders import (
    DAY,
    make_payload,
    place,
    records,
    response,
    table,
    values,
    write_data_folder,
)

ENDPOINTS = dict.fromkeys(
    ("forecast", "archive", "dashboard"), "https://weather.invalid/v1"
)


def catalog(spark, *ordinals):
    return table(
        spark,
        "location_catalog",
        [place(ordinal, lat=float(ordinal)) for ordinal in ordinals],
    )


@pytest.mark.parametrize(
    "run, hourly_fields, daily_fields, period, timeout_s",
    [
        (build_forecast_run(DAY), 8, 8, {"forecast_days": "1"}, 30),
        (
            build_archive_run(DAY),
            8,
            8,
            {"start_date": "2026-03-25", "end_date": "2026-06-23"},
            60,
        ),
        (build_dashboard_run(DAY), 4, 7, {"forecast_days": "1"}, 30),
    ],
)
def test_request_includes_coordinates_fields_timezone_and_period(
    spark, run, hourly_fields, daily_fields, period, timeout_s
):
    params = {
        name: value
        for name, [value] in parse_qs(
            run.requests(catalog(spark, 5)).first().query
        ).items()
    }
    assert (
        len(params.pop("hourly").split(",")),
        len(params.pop("daily").split(",")),
    ) == (hourly_fields, daily_fields)
    assert params == {
        "latitude": "5.0",
        "longitude": "28.2293",
        "timezone": "Africa/Johannesburg",
        **period,
    }
    assert run.timeout_s == timeout_s


def test_fetch_stops_at_first_success_or_after_three_attempts(spark):
    recording = [
        *[response(1), response(1), response(1, 2, timed_out=True)],
        *[
            response(2, 1, http_status=500),
            response(2, 2, timed_out=True),
            response(2, 3),
        ],
        *[
            response(3, 1, reply='{"cut": '),
            response(3, 3, timed_out=True),
            response(3, 4),
        ],
        response(4, feed="archive"),
    ]
    transport = RecordedTransport(table(spark, "api_responses", recording))
    outcomes_df = fetch(
        catalog(spark, 1, 2, 3, 4), build_forecast_run(DAY), transport
    ).orderBy("ordinal")
    assert values(
        outcomes_df, "succeeded", "attempts", "wait_seconds", "fetched_at"
    ) == [
        (True, 1, 0, datetime(2026, 6, 23, 1, 1)),
        (True, 3, 2 + 4, datetime(2026, 6, 23, 1, 3)),
        (False, 3, 2 + 2 + 8, None),
        (False, 3, 2 + 2 + 2, None),
    ]


@pytest.mark.parametrize(
    "run, expected_sleeps",
    [
        (build_forecast_run(DAY), [0.5, 2, 4, 8, 0.5, 2, 2, 0.5]),
        (build_dashboard_run(DAY), [0.5, 2, 4, 0, 0.5, 2, 4, 0.5]),
    ],
)
def test_connection_applies_backoff_and_rate_limit(run, expected_sleeps):
    side_effects = iter(
        [
            *[TimeoutError()] * 3,
            ConnectionError(),
            (200, '{"a": NaN}'),
            (200, "{}"),
            (200, "{}"),
        ]
    )
    sleeps = []

    def fake_get(url, timeout_s):
        result = next(side_effects)
        if isinstance(result, OSError):
            raise result
        return result

    transport = HttpTransport(
        ENDPOINTS, connections=1, get=fake_get, sleep=sleeps.append
    )
    attempts = [
        attempt[:4]
        for attempt in transport.send_in_turn([(1, ""), (2, ""), (3, "")], run)
    ]
    assert attempts == [
        *[(1, 1, True, None), (1, 2, True, None), (1, 3, True, None)],
        *[(2, 1, False, None), (2, 2, False, 200), (2, 3, False, 200)],
        (3, 1, False, 200),
    ]
    assert sleeps == expected_sleeps


@pytest.mark.parametrize(
    "failure, expected",
    [
        (urllib.error.URLError(TimeoutError()), TimeoutError),
        (urllib.error.URLError("no such host"), OSError),
    ],
)
def test_http_get_distinguishes_timeouts_from_other_errors(
    monkeypatch, failure, expected
):
    def fake_urlopen(url, timeout):
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    with pytest.raises(OSError) as exc_info:
        http_get(ENDPOINTS["forecast"], 1)
    assert isinstance(exc_info.value, TimeoutError) == (expected is TimeoutError)


def test_http_get_returns_error_status_without_raising(monkeypatch):
    def fake_urlopen(url, timeout):
        raise urllib.error.HTTPError(url, 429, "Too Many Requests", {}, io.BytesIO())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get(ENDPOINTS["forecast"], 1) == (429, "Too Many Requests")


def test_live_extract_fetches_each_location_once_across_tasks_and_batches(
    spark, tmp_path
):
    request_log = tmp_path / "requests.log"
    body = json.dumps(make_payload())

    def fake_get(url, timeout_s):
        latitude = parse_qs(urlsplit(url).query)["latitude"][0]
        with request_log.open("a") as log:
            log.write(f"{latitude}\n")
        if latitude == "2.0":
            raise TimeoutError
        return 200, body

    transport = HttpTransport(
        ENDPOINTS, connections=3, wave_size=2, get=fake_get, sleep=lambda seconds: None
    )
    extract = extract_forecast(
        catalog(spark, 9, 1, 2, 3, 4),
        transport,
        f"{tmp_path}/landing",
        DAY,
        sample_size=4,
    )

    assert sorted(values(extract.records(), "record_id")) == [1, 3, 4]
    assert values(extract.skipped(), "municipality", "wait_seconds") == [("Town 2", 14)]
    assert ("all", None, 4, 3, 1, 75.0) in values(extract.summary())
    assert sorted(request_log.read_text().split()) == [
        "1.0",
        "2.0",
        "2.0",
        "2.0",
        "3.0",
        "4.0",
    ]


def test_archive_envelope_includes_date_range(spark, tmp_path):
    transport = RecordedTransport(
        table(spark, "api_responses", [response(1, feed="archive")])
    )
    extract = extract_history(catalog(spark, 1), transport, str(tmp_path), DAY, days=2)
    assert extract.batch_name == "weather_historical_2026-06-21_to_2026-06-23"
    assert json.loads(extract.records().first().envelope) == {
        "municipality": "Town 1",
        "province": "Highveld",
        "type": "Local",
        "lat": 1.0,
        "lon": 28.2293,
        "fetched_at": "2026-06-23T01:01:00",
        "start_date": "2026-06-21",
        "end_date": "2026-06-23",
        "data": make_payload(),
    }


@pytest.mark.parametrize(
    "size, expected", [(None, [1, 2, 3]), (0, [1, 2, 3]), (2, [1, 2]), (9, [1, 2, 3])]
)
def test_limit_catalog_keeps_lowest_ordinals(spark, size, expected):
    assert (
        sorted(values(limit_catalog(catalog(spark, 3, 1, 2), size), "ordinal"))
        == expected
    )


def test_live_query_sends_requests_only_when_endpoint_is_configured(spark, tmp_path):
    data_path = write_data_folder(tmp_path, location_catalog=[place(1), place(2)])
    transport = HttpTransport(
        ENDPOINTS, get=lambda url, timeout_s: (200, "{}"), rate=1000
    )
    assert (
        values(live_service_fetch(spark, data_path), "attempts", "reply")
        == [(0, None)] * 2
    )
    assert (
        values(live_service_fetch(spark, data_path, transport), "attempts", "reply")
        == [(1, "{}")] * 2
    )


def test_connections_are_staggered_to_meet_global_rate_limit():
    send_times = []
    for connection_index in range(3):
        sleeps = []
        transport = HttpTransport(
            ENDPOINTS,
            3,
            rate=4,
            get=lambda *_: send_times.append(sum(sleeps)) or (200, "{}"),
            sleep=sleeps.append,
        )
        list(
            transport.send_in_turn(
                [(1, ""), (2, "")], build_forecast_run(DAY), connection_index
            )
        )
    assert sorted(send_times) == [0.25, 0.5, 0.75, 1, 1.25, 1.5]


def test_attempts_and_clock_are_configurable(spark, tmp_path):
    noon = datetime(2026, 6, 23, 12)
    transport = HttpTransport(
        ENDPOINTS,
        get=lambda *_: (500, ""),
        sleep=lambda _: None,
        clock=make_fixed_clock(noon),
    )
    attempts = transport.send_in_turn(
        [(1, "")], build_forecast_run(DAY).with_attempts(2, first=4)
    )
    assert [(attempt.attempt, attempt.responded_at) for attempt in attempts] == [
        (4, noon),
        (5, noon),
    ]

    recorded_transport = RecordedTransport(
        table(spark, "api_responses", [response(1, 5), response(2, 6)])
    )
    catalog_df = catalog(spark, 1, 2)
    clock = make_fixed_clock(noon)
    extract = extract_forecast(
        catalog_df, recorded_transport, str(tmp_path), DAY, attempts=5, clock=clock
    )
    assert sorted(values(extract.outcomes, "ordinal", "succeeded", "attempts")) == [
        (1, True, 5),
        (2, False, 5),
    ]
    assert values(spark.read.json(f"{tmp_path}/{extract.batch_name}"), "landed_at") == [
        "2026-06-23T12:00:00"
    ]


def test_failure_cause_counts_reconcile_with_failed_extract_attempts(spark, data_dir):
    causes_df = fetch_failure_causes(spark, data_dir("sf0.01")).filter(
        "feed = 'forecast' AND run_date = '2025-04-30'"
    )
    attempts_by_cause = dict(values(causes_df, "cause", "attempts"))
    extract_rows = values(
        daily_extract_job(spark, data_dir("sf0.01")), "attempts", "landed"
    )
    assert attempts_by_cause["unrecorded"] and sum(attempts_by_cause.values()) == sum(
        attempts - landed for attempts, landed in extract_rows
    )


def test_nan_and_infinity_metadata_values_parse_as_null(spark):
    records_df = records(
        spark, ['{"lat": "NaN", "lon": "Infinity", "data": {"elevation": "NaN"}}']
    )
    assert values(parse_envelope_metadata(records_df), "lat", "lon", "elevation") == [
        (None, None, None)
    ]
