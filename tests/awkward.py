"""Synthetic dataset of schema-valid edge cases. All values, including the malformed JSON, are made up.

Covers cases missing from the sample data: extreme ids and measurements, timestamps that are not on the hour,
dates before 1970 and decades apart, a daylight-saving gap, both poles and the date line, and a skewed location
that has a third of all readings.
"""

import json
import random
from datetime import date, datetime, timedelta
from itertools import count

from tests.builders import ABSENT, apply_edits, envelope, make_payload, place, response

RUN_DATE = date(2025, 4, 30)

PLACES = [
    place(1, municipality="Twin", province="North"),
    place(2, municipality="Twin", province="South", lat=-33.5, lon=18.25),
    place(0, municipality="", province=""),
    place(-7, municipality='Ëlm "Ford", O\'Neil\\', province="north", lat=-25.747901),
    place(2**60 + 1, lat=90, lon=10),
    place(2**60 + 2, lat=90, lon=-170),
    place(20, lat=-90, lon=0),
    place(21, lat=0.5, lon=179.999999),
    place(22, lat=0.5, lon=-179.999999),
    *(place(number) for number in range(30, 37)),
    *(
        place(40 + step, province="South", lat=-30, lon=20 + step**2 / 100)
        for step in range(10)
    ),
]
UNKNOWN_PLACE = place(999, province="Nowhere")

# Each entry is a set of edits to apply to a valid envelope.
ENVELOPE_EDITS = [
    {},
    {"municipality": ABSENT},
    {"province": "NORTH"},
    {"type": None},
    {"type": "x" * 51},
    {"type": "é" * 50},
    {"lat": "-25.1234565"},
    {"lon": 1000},
    {"fetched_at": "at dawn"},
    {"data": [1]},
    {"data.elevation": ABSENT},
    {"data.elevation": "high"},
    {"data.hourly": {}},
    {"data.hourly.time": []},
    {"data.hourly.time": "[1, 2]"},
    {"data.hourly.time.3": None},
    {"data.hourly.time.3": "2025-03-09T02:30"},
    {
        "data.hourly.time.5": "1969-12-31T23:59:59.5",
        "data.hourly.time.6": "1969-12-31T23:59:59.5",
    },
    {"data.hourly.cloudcover": [20] * 23},
    {"data.hourly.cloudcover": [20.5] * 72 + ["overcast", None]},
    {"data.hourly.cloudcover.0": 2**31},
    {"data.hourly.temperature_2m.1": -1.005, "data.hourly.precipitation.1": 0.004},
    {"data.hourly.temperature_2m.1": 999.995},
    {"data.hourly.temperature_2m.1": "1,5"},
    {"data.hourly.temperature_2m.1": True},
    {"data.hourly.uv_index.2": [1]},
    {"data.hourly.uv_index.2": "1e1", "data.hourly.visibility.0": None},
    {
        "data.hourly.Time": [None],
        "data.hourly.remark": {"time": [1]},
        "data.daily.extra": None,
    },
    {"data.daily.sunrise.0": None},
    {"data.daily.sunset": None},
    {"data.daily.time.0": "2025-02-30"},
    {"data.daily.temperature_2m_max.0": 600, "data.daily.temperature_2m_min.0": -400},
    {"data.daily.daylight_duration.0": 3599981.99},
    {"data.daily.daylight_duration.0": 3599982},
    {"data.daily.weathercode.0": 60.5},
]
MALFORMED_ENVELOPES = [
    None,
    "",
    "null",
    "[]",
    '"text"',
    '{"municipality": "Twin"',
    '{"a": 1} trailing',
    "{}{}",
    "{'a': 1}",
]

FILE_NAMES = [
    "weather_municipalities_2025-04-29.json",
    "weather_historical_2025-04-20_to_2025-04-29.json",
    "weather_municipalities_2025-04-28.json",
    "weather_historical_2025-04-01_to_2025-04-30.json",
    "weather_historical_2025-04-31_to_2025-05-01.json",
    "weather_municipalities_2025-04-27.json\n",
    "100% ödd/name+1.json",
]


def build_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    catalog = _build_catalog()
    return {
        "dim_municipalities": PLACES,
        "location_catalog": catalog,
        "api_responses": _build_responses(rng, catalog),
        "landing_records": _build_landing_records(rng),
        "hourly_readings": _readings(rng, _hours),
        "daily_readings": _readings(rng, _days),
        "check_rules": _build_rules(),
    }


def _build_catalog() -> list[dict]:
    new_location = {"municipality": "Newcomer", "province": "East"}
    return [
        *PLACES[:-3],
        place(100, **new_location, lat=float("nan")),
        place(101, **new_location, lat=-22.0000005, municipality_type="local"),
        place(102, **new_location, lon=float("inf"), on_dashboard=None),
        place(103, municipality=None, province=None, municipality_type=None, lat=None),
        place(104, municipality="x" * 101),
        place(105, municipality="é" * 100, lon=999.9999994),
        place(106, lon=999.9999995, on_dashboard=False),
        place(-(2**62), municipality="Twin ", province="North"),
    ]


def _build_responses(rng: random.Random, catalog: list[dict]) -> list[dict]:
    payload_edits = [
        {path.removeprefix("data."): value for path, value in edits.items()}
        for edits in ENVELOPE_EDITS[:-1]
        if all(path.startswith("data.") for path in edits)
    ]
    runs = [
        ("forecast", -1),
        ("forecast", 0),
        ("archive", 0),
        ("dashboard", 0),
        ("tides", 0),
    ]
    rows = []
    for feed, day_offset in runs:
        run_date = RUN_DATE + timedelta(days=day_offset)
        for ordinal in [entry["ordinal"] for entry in catalog] + [5000]:
            for attempt in rng.sample(range(5), 4):
                payload = make_payload(run_date, days=3 if feed == "archive" else 1)
                payload["daily"]["temperature_2m_max"][0] = rng.choice(
                    [None, 20.25, 30, 30]
                )
                body = json.dumps(
                    apply_edits(payload, rng.choice(payload_edits + [{}] * 30)),
                    indent=rng.choice([None, 1]),
                )
                row = response(
                    ordinal,
                    attempt,
                    feed=feed,
                    run_date=run_date,
                    timed_out=rng.random() < 0.15,
                    http_status=rng.choice([200] * 8 + [429, None]),
                    responded_at=datetime(
                        2025, 3, 9, 2, 30, day_offset + 1, rng.choice([0, 120000])
                    ),
                    reply=rng.choice([body] * 30 + [" { } ", *MALFORMED_ENVELOPES]),
                )
                rows += [row] * rng.choice([1, 1, 2])
    return rows


def _build_landing_records(rng: random.Random) -> list[dict]:
    def generate_envelope(edits: dict) -> str:
        fetched_at = (
            f"2025-04-28T0{rng.randrange(9)}:00:00{rng.choice(['', '.000', '.5'])}"
        )
        all_edits = {
            "fetched_at": fetched_at,
            "data.hourly.temperature_2m.0": rng.randrange(300) / 10,
            **edits,
        }
        first_day = date(2025, 4, rng.randrange(26, 30))
        return envelope(
            all_edits,
            of=rng.choice(PLACES[:6]),
            first_day=first_day,
            days=rng.choice([1, 3]),
        )

    envelopes = [
        *map(generate_envelope, ENVELOPE_EDITS + [{}] * 25),
        *MALFORMED_ENVELOPES,
        "{}",
        "\r\n " + generate_envelope({}).replace(", ", ",\r\n"),
    ]
    envelopes += rng.sample(envelopes, 10)
    rng.shuffle(envelopes)
    return [
        {
            "record_id": (index - 5) * 10**15,
            "file_name": FILE_NAMES[index * len(FILE_NAMES) // len(envelopes)],
            "landed_at": datetime(2025, 4, 30),
            "envelope": envelope_json,
        }
        for index, envelope_json in enumerate(envelopes)
    ]


def _readings(rng: random.Random, generate_rows) -> list[dict]:
    fetched_locations = [*PLACES[:-6], PLACES[-1], UNKNOWN_PLACE] * 2 + [PLACES[0]] * 20
    rng.shuffle(fetched_locations)
    rows = []
    for fetch_id, location in zip(count(-3), fetched_locations):
        fetched_at = rng.choice(
            [
                datetime(2025, 3, 9, 2, 30),
                datetime(2025, 4, 14),
                datetime(1969, 12, 31, 23, 30),
            ]
        )
        fetch_metadata = {
            **location,
            "fetch_id": fetch_id,
            "feed": rng.choice(["forecast", "forecast", "archive", "manual"]),
            "fetched_at": fetched_at,
            "loaded_at": rng.choice(
                [
                    None,
                    datetime(2025, 4, 15),
                    datetime(2025, 3, 10, 2, 45),
                    datetime(2025, 5, 1),
                ]
            ),
            **rng.choice(
                [{}] * 6 + [{"municipality_type": "District"}, {"province": "Moved"}]
            ),
        }
        for row in generate_rows(rng):
            rows += [{**fetch_metadata, **row}] * rng.choice([0, 1, 1, 1, 1, 2])
    return rows


def _random_measure(rng: random.Random, typical_values: list, outliers: list) -> object:
    return rng.choice(typical_values if rng.random() < 0.85 else [None, *outliers])


def _hours(rng: random.Random) -> list[dict]:
    start_times = [
        datetime(1969, 12, 31, 12),
        datetime(2025, 3, 9),
        datetime(2025, 4, 27),
    ]
    timestamps = [
        start + timedelta(hours=hour)
        for start in rng.sample(start_times, 2)
        for hour in range(30)
    ]
    timestamps += [
        timestamp + timedelta(minutes=20, microseconds=1)
        for timestamp in rng.sample(timestamps, 3)
    ]
    return [
        {
            "recorded_at": timestamp,
            "temperature_c": _random_measure(
                rng, [-0.01, 0, 0.02, 17.25, -20, 60], [-999.99, 999.99, 60.01]
            ),
            "precipitation_mm": _random_measure(
                rng, [0, 0, 0, 0, 0.01, 10], [-0.5, 9999.99]
            ),
            "windspeed_kmh": _random_measure(rng, [3.33, 12], [-1, 9999.99]),
            "humidity_pct": _random_measure(rng, [0, 55, 100], [-1, 2**31 - 1]),
            "cloudcover_pct": _random_measure(rng, [0, 1], [-(2**31)]),
            "uv_index": _random_measure(rng, [None, 4.5], [-0.01, 99.99]),
        }
        for timestamp in timestamps
    ]


def _days(rng: random.Random) -> list[dict]:
    date_ranges = [
        (date(1969, 12, 28), 8),
        (date(1981, 3, 17), 6),
        (date(2025, 3, 5), 54),
    ]
    dates = [
        start + timedelta(days=offset)
        for start, num_days in rng.sample(date_ranges, 2)
        for offset in range(num_days)
    ]
    max_temperatures = rng.choice([[21.5], [21.5, 21.5, 33.01], [-3.33, 12, 25.75, 60]])
    return [
        {
            "weather_date": day,
            "elevation_m": _random_measure(rng, [0, 812.5, 1500], [999999.99]),
            "temperature_max_c": _random_measure(
                rng, max_temperatures, [999.99, -20.01]
            ),
            "temperature_min_c": _random_measure(rng, [-4, 9.99], [-999.99, 40]),
            "precipitation_sum_mm": _random_measure(
                rng, [0, 0, 0, 9.99, 10, 42], [-1, 99999.99]
            ),
            "windspeed_max_kmh": _random_measure(rng, [18], []),
            "sunrise_at": _random_measure(
                rng,
                [datetime.combine(day, datetime.min.time()) + timedelta(hours=2)],
                [],
            ),
            "sunset_at": _random_measure(
                rng,
                [datetime.combine(day, datetime.min.time()) + timedelta(hours=18)],
                [],
            ),
            "daylight_duration_s": _random_measure(
                rng, [38718, 40000.5], [0, -18, 99999999.99]
            ),
            "weathercode": _random_measure(rng, [0, 3, 61], [-1, 999]),
        }
        for day in dates
    ]


def _build_rules() -> list[dict]:
    rules = [
        ("hourly", "row_count", ["no such column"], ">", 0.0),
        ("hourly", "row_count", None, "<", float("inf")),
        ("hourly", "row_count", None, "=", float("nan")),
        ("Hourly", "row_count", None, ">", 0.0),
        ("hourly", "missing_count", ["Temperature_C"], "=", 0.0),
        ("hourly", "missing_count", ["uv_index", "uv_index"], "=", 0.0),
        ("hourly", "min", ["visibility_m"], "<=", 5.0),
        ("hourly", "min", ["recorded_at"], ">", 0.0),
        ("hourly", "max", ["uv_index"], "=", 99.99),
        ("daily", "duplicate_count", ["weathercode", "weathercode"], ">=", 1.0),
        ("daily", "duplicate_count", ["sunrise_at", "loaded_at"], "<", 1.0),
        ("daily", "duplicate_count", [], "=", 0.0),
        ("daily", "duplicate_count", ["feed", None], "=", 0.0),
        ("dimension", "max", ["lat"], "!=", 0.0),
        (None, None, None, None, None),
    ]
    columns = (
        "rule_id",
        "dataset",
        "metric",
        "column_names",
        "comparator",
        "threshold",
    )
    return [dict(zip(columns, (rule_id, *rule))) for rule_id, rule in enumerate(rules)]
