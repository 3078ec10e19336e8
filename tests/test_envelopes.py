"""Tests for envelope validation and the resulting silver rows. All invalid data is synthetic."""

import json
from datetime import date, datetime

from stationlake.warehouse import silver
from stationlake.warehouse.envelopes import validate_envelopes, is_accepted
from tests.builders import (
    ABSENT,
    DAY,
    envelope,
    make_payload,
    place,
    records,
    table,
    values,
)

REJECTION_CASES = [
    ({}, None),
    ({"municipality": "town 1"}, "unknown_location"),
    ({"municipality": ABSENT, "lat": None}, "unknown_location"),
    ({"lat": None, "data": None}, "missing_field"),
    ({"fetched_at": ABSENT}, "missing_field"),
    ({"data": None}, "bad_series"),
    ({"data.hourly.time": [], "lat": "north"}, "bad_series"),
    ({"data.daily.sunrise": ABSENT}, "bad_series"),
    ({"data.hourly.uv_index": [1] * 23}, "bad_series"),
    ({"data.hourly.uv_index": "[1]"}, "bad_series"),
    ({"data.hourly.uv_index": {"0": 1}}, "bad_series"),
    ({"type": "x" * 51}, "bad_value"),
    ({"lat": 999.9999995}, "bad_value"),
    ({"fetched_at": 20260623}, "bad_value"),
    ({"data.elevation": {}}, "bad_value"),
    ({"data.hourly.time.23": None}, "bad_value"),
    ({"data.hourly.time.0": "2026-06-23T25:00"}, "bad_value"),
    ({"data.hourly.temperature_2m.0": 1000}, "bad_value"),
    ({"data.hourly.temperature_2m.0": "1,5"}, "bad_value"),
    ({"data.hourly.temperature_2m.0": ""}, "bad_value"),
    ({"data.hourly.temperature_2m.0": "NaN"}, "bad_value"),
    ({"data.hourly.temperature_2m.0": "5 degrees"}, "bad_value"),
    ({"data.hourly.temperature_2m.0": False}, "bad_value"),
    ({"data.hourly.temperature_2m.0": {"precipitation": [1]}}, "bad_value"),
    ({"data.hourly.cloudcover.0": 2**31 - 0.5}, "bad_value"),
    ({"data.hourly.uv_index.0": 99.995}, "bad_value"),
    ({"data.daily.sunset.0": "dusk"}, "bad_value"),
    (
        {
            "data.daily.temperature_2m_max.0": 500,
            "data.daily.temperature_2m_min.0": -500,
        },
        "bad_value",
    ),
    ({"data.daily.daylight_duration.0": 3_600_000}, "bad_value"),
    ({"data.hourly.uv_index.0": 99.994, "data.hourly.temperature_2m.0": None}, None),
    ({"data.hourly.uv_index": [1] * 24 + ["surplus", 1e9]}, None),
    (
        {
            "data.hourly.visibility.0": " +1.5e3 ",
            "lat": "-25.5",
            "data.elevation": ABSENT,
        },
        None,
    ),
    ({"data.hourly.pollen": "high", "data.daily.sunrise.0": None}, None),
]


def run_envelope_checks(spark, *texts):
    return validate_envelopes(
        records(spark, texts), table(spark, "dim_municipalities", [place()])
    )


def build_hourly_df(spark, *texts):
    return silver.build_hourly_rows(
        run_envelope_checks(spark, *texts).filter(is_accepted())
    ).orderBy("recorded_at")


def test_assigns_first_matching_rejection_reason(spark):
    texts = [envelope(edits) for edits, _ in REJECTION_CASES]
    reasons = values(
        run_envelope_checks(spark, *texts, texts[0][:-1], None).orderBy("record_id"),
        "reason",
    )
    assert (
        list(zip((edits for edits, _ in REJECTION_CASES), reasons)) == REJECTION_CASES
    )
    assert reasons[-2:] == ["bad_json", "bad_json"]


def test_rounds_numbers_from_exact_decimal_literals(spark):
    literals = [
        "1.005",
        "-1.005",
        "1.00499999999999999999",
        '"2.675"',
        "1e-999999999",
        '"1E-99999999"',
        "12e-1",
    ]
    text = envelope({"data.hourly.temperature_2m": ["HERE"] + [0] * 24}).replace(
        '"HERE"', ", ".join(literals)
    )
    assert values(build_hourly_df(spark, text), "temperature_c")[:7] == [
        1.01,
        -1.01,
        1.0,
        2.68,
        0,
        0,
        1.2,
    ]


def test_numeric_overflow_rejects_record_without_failing_job(spark):
    texts = [
        envelope({"data.hourly.uv_index.0": "HERE"}).replace('"HERE"', n)
        for n in ("1e99999999", '"1E99999999"')
    ]
    assert values(run_envelope_checks(spark, *texts), "reason") == [
        "bad_value",
        "bad_value",
    ]


def test_integer_measures_are_rounded_and_is_rainy_uses_stored_value(spark):
    edits = {
        "data.hourly.precipitation": [0.004, 0.005, None] * 8,
        "data.hourly.relativehumidity_2m": [60.5, "60.49", -0.5] * 8,
    }
    actual = values(build_hourly_df(spark, envelope(edits)), "is_rainy", "humidity_pct")
    assert actual[:3] == [(False, 61), (True, 60), (None, -1)]


def test_is_daytime_uses_sunrise_and_sunset_of_matching_date(spark):
    edits = {
        "data.daily.sunrise.1": "2026-06-24T12:00",
        "data.daily.sunset.1": "2026-06-24T13:00",
        "data.daily.time.2": "2026-06-24",
    }
    flags = values(build_hourly_df(spark, envelope(edits, days=3)), "is_daytime")
    assert flags[:24] == [7 <= hour <= 17 for hour in range(24)]
    assert flags[24:48] == [hour in (12, 13) for hour in range(24)]
    assert flags[48:] == [None] * 24


def test_deduplication_keeps_first_record_then_first_array_position(spark):
    with_duplicate_hour = envelope(
        {"data.hourly.time.1": "2026-06-23T00:00", "data.hourly.temperature_2m.0": None}
    )
    later_envelope = envelope({"data.hourly.temperature_2m": [40] * 24})
    assert values(
        build_hourly_df(spark, with_duplicate_hour, later_envelope), "temperature_c"
    )[:3] == [None, 40, 16]


def test_daily_rows_derive_temperature_range_daylight_and_description(spark):
    daily_df = silver.build_daily_rows(
        run_envelope_checks(spark, envelope({"data.daily.weathercode.1": 999}, days=2))
    )
    columns = (
        "weather_date",
        "elevation_m",
        "temperature_range_c",
        "daylight_duration_h",
        "weather_description",
    )
    assert sorted(values(daily_df, *columns, "sunset_at")) == [
        (DAY, 1339, 14.5, 10.75, "Partly cloudy", datetime(2026, 6, 23, 17, 30)),
        (
            date(2026, 6, 24),
            1339,
            14.5,
            10.75,
            "Unknown",
            datetime(2026, 6, 24, 17, 30),
        ),
    ]


def test_magnitude_check_combines_mantissa_and_exponent(spark):
    literals = [
        f'"0.{"0" * 999}5e1001"',
        f'"7{"0" * 2000}e-2000"',
        f'"7{"0" * 2000}e-99999999"',
    ]
    text = envelope({"data.hourly.temperature_2m": ["HERE"] + [0] * 24}).replace(
        '"HERE"', ", ".join(literals)
    )
    assert values(build_hourly_df(spark, text), "temperature_c")[:3] == [50, 7, 0]


def test_preserves_raw_block_json(spark):
    extra_fields = f'{{ "huge" :1e400, "long": {"1234567890" * 4}123, "text": "}}]\\"{{", "inner": {{"daily": [1.50]}},'
    block = extra_fields + json.dumps(make_payload()["daily"])[1:]
    base_text = envelope({"data.daily": "HERE", "daily": {"time": []}}).replace(
        '"HERE"', block
    )
    with_escaped_duplicate_key = base_text.replace(
        f": {block}", f': {{"time": [0]}}, "d\\u0061i\\u006Cy" :\n{block}'
    )
    assert (
        values(
            run_envelope_checks(spark, base_text, with_escaped_duplicate_key),
            "daily_json",
        )
        == [block] * 2
    )

    deeply_nested = envelope({"data.daily.deep": json.loads("[" * 100 + "]" * 100)})
    assert (
        json.loads(run_envelope_checks(spark, deeply_nested).first().daily_json)
        == json.loads(deeply_nested)["data"]["daily"]
    )
