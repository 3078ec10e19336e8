"""Fuzz envelope validation against a pure Python reference implementation. All corruption is synthetic."""

import json
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from stationlake.schemas import BLOCKS, COORDINATE_TYPE, ELEVATION_TYPE
from stationlake.warehouse.envelopes import validate_envelopes
from tests.builders import envelope, place, records, table

EDGE_CASE_VALUES = [
    *[
        None,
        True,
        False,
        0,
        -0.005,
        99.995,
        999.994,
        1e4,
        2**31 - 1,
        2**31,
        -(2**31),
        1e300,
        1e-300,
    ],
    *[
        "",
        " ",
        "7",
        "-7.125",
        "7e1",
        "1,000",
        "1'000",
        "NaN",
        "Infinity",
        "0x1F",
        "7f",
        "[1]",
        "{}",
        "null",
    ],
    *[
        "2026-06-23",
        "2026-06-23T23:59:59.999999",
        "2026-06-23T24:01",
        "2026-6-3",
        "06:45",
        "0000-01-01",
    ],
    *[
        [],
        {},
        [1],
        [[1]],
        [None] * 24,
        {"time": ["2026-06-23"]},
        [{"uv_index": [1]}],
        ["calm"] * 30,
    ],
]


def damaged(rng):
    document = json.loads(envelope())
    for _ in range(rng.choice([1, 1, 2, 3])):
        node = document
        for key in ["data", rng.choice(BLOCKS).name, None][
            : rng.choice([0, 1, 2, 2, 3, 3, 3, 3, 3])
        ]:
            child = (
                node.get(key or rng.choice([*node, "none"]))
                if isinstance(node, dict)
                else None
            )
            node = child if isinstance(child, dict | list) else node
        value = json.loads(json.dumps(rng.choice(EDGE_CASE_VALUES)))
        if isinstance(node, dict):
            node[rng.choice([*node, "extra"])] = value
        else:
            node.insert(rng.choice([0, len(node)]), value)
    text = json.dumps(document)
    if rng.random() < 0.2:
        offset = rng.randrange(len(text) + 1)
        text = (
            text[:offset]
            + rng.choice(["", *'{}[],:"\\ \n0-.e'])
            + text[offset + rng.randrange(2) :]
        )
    return text


def cast_to_stored_type(value, sql_type):
    """Cast a value to its stored SQL type. Raise ValueError or ArithmeticError if it is invalid or overflows."""
    if value is None:
        return None
    if not isinstance(value, str | Decimal):
        raise ValueError(value)
    if sql_type in ("date", "timestamp_ntz"):
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(-\d\d)?)?", str(value)
        ):
            raise ValueError(value)
        timestamp = datetime.fromisoformat(value).replace(tzinfo=None)
        return timestamp.date() if sql_type == "date" else timestamp
    precision, scale = map(int, re.findall(r"\d+", sql_type) or (10, 0))
    number = Decimal(value).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
    if abs(number) >= 10 ** (precision - scale) or (
        sql_type == "int" and not -(2**31) <= number < 2**31
    ):
        raise ValueError(value)
    return number


def get_expected_result(text):
    """Return the envelope's rejection reason, or its hourly and daily blocks cast to their stored types."""
    try:
        document = json.loads(text, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return "bad_json"
    if (document.get("municipality"), document.get("province")) != (
        "Town 1",
        "Highveld",
    ):
        return "unknown_location"
    if any(document.get(name) is None for name in ("type", "lat", "lon", "fetched_at")):
        return "missing_field"

    def get_array(block, series):
        node = document
        for key in ("data", block.name, series.field):
            node = node.get(key) if isinstance(node, dict) else None
        return node if isinstance(node, list) else []

    lengths = {block: len(get_array(block, block.time)) for block in BLOCKS}
    if not all(
        0 < lengths[block] <= len(get_array(block, series))
        for block in BLOCKS
        for series in block.series
    ):
        return "bad_series"
    try:
        for name, sql_type in (
            ("lat", COORDINATE_TYPE),
            ("lon", COORDINATE_TYPE),
            ("fetched_at", "timestamp_ntz"),
        ):
            cast_to_stored_type(document[name], sql_type)
        cast_to_stored_type(document["data"].get("elevation"), ELEVATION_TYPE)
        hourly, daily = (
            {
                s.column: [
                    cast_to_stored_type(value, s.sql_type)
                    for value in get_array(block, s)[:length]
                ]
                for s in block.series
            }
            for block, length in lengths.items()
        )
        for high, low, daylight_s in zip(
            daily["temperature_max_c"],
            daily["temperature_min_c"],
            daily["daylight_duration_s"],
        ):
            cast_to_stored_type(
                None if None in (high, low) else high - low, "decimal(5,2)"
            )
            cast_to_stored_type(daylight_s and daylight_s / 3600, "decimal(5,2)")
    except (ValueError, ArithmeticError):
        return "bad_value"
    location_type = document["type"]
    if (
        None in hourly["recorded_at"] + daily["weather_date"]
        or len(location_type if isinstance(location_type, str) else str(location_type))
        > 50
    ):
        return "bad_value"
    return hourly, daily


def test_validation_of_corrupted_envelopes_matches_reference_implementation(spark):
    rng = random.Random(1)
    texts = [damaged(rng) for _ in range(4000)]
    validated_df = validate_envelopes(
        records(spark, texts), table(spark, "dim_municipalities", [place()])
    )
    for row in (
        validated_df.select("record_id", "reason", "hourly", "daily")
        .toArrow()
        .to_pylist()
    ):
        text = texts[row["record_id"]]
        assert (row["reason"] or (row["hourly"], row["daily"])) == get_expected_result(
            text
        ), text
