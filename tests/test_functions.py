"""Tests for the shared column expressions."""

import random
from datetime import datetime

from pyspark.sql.functions import col, lit, to_json

from stationlake.functions.json_text import (
    array_length,
    json_as_struct,
    get_json_text,
    with_parsed_json,
)
from stationlake.functions.numbers import array_mean, exact_mean, round_float, to_number
from stationlake.functions.wall_time import (
    truncate_to_hour,
    format_iso_time,
    parse_wall_time,
)
from stationlake.functions.weather import (
    WEATHER_LABELS,
    daylight_hours,
    is_daytime,
    is_plausible_humidity,
    is_plausible_temperature,
    weather_description,
)
from tests.builders import make_df, values


def evaluate_expression(spark, sql_type, inputs, expression):
    """Load the inputs into column ``x``, evaluate the expression and return the results."""
    return values(
        make_df(spark, f"x {sql_type}", [(x,) for x in inputs]).select(
            expression.alias("y")
        ),
        "y",
    )


def test_exact_mean_avoids_double_rounding(spark):
    inputs_with_mean_just_below_tie = [0.01] * 5000 + [0] * 5001
    assert evaluate_expression(
        spark, "decimal(5,2)", inputs_with_mean_just_below_tie, exact_mean("x")
    ) == [0.0]


def test_exact_mean_rounds_ties_away_from_zero(spark):
    assert evaluate_expression(
        spark, "decimal(5,2)", [-0.01, 0, None], exact_mean("x")
    ) == [-0.01]
    assert evaluate_expression(
        spark, "int", [1] + [0] * 7, exact_mean("x", summed_as="bigint")
    ) == [0.13]
    assert evaluate_expression(spark, "decimal(5,2)", [None], exact_mean("x")) == [None]


def test_round_float_matches_python_round(spark):
    rng = random.Random(1)
    near_ties = [thousandths / 1000 for thousandths in range(-30_000, 30_000, 5)]
    numbers = [
        *near_ties,
        *(rng.uniform(-1e7, 1e7) for _ in range(2000)),
        1e-9,
        5e-4,
        1234567.125,
        1e22,
    ]
    for scale in (1, 2):
        assert evaluate_expression(
            spark, "double", numbers, round_float(col("x"), scale)
        ) == [round(x, scale) for x in numbers]


def test_array_mean_sums_left_to_right(spark):
    arrays = [[1e16, 1.0, -1e16, 1.0], [1.0, 1.0, 1e16, -1e16], [], None]
    assert evaluate_expression(
        spark, "array<double>", arrays, array_mean(col("x"))
    ) == [0.25, 0.5, None, None]


def test_to_number_parses_only_plain_numeric_strings(spark):
    expected = {
        "1.5": 1.5,
        " -2e3 ": -2000.0,
        ".5": 0.5,
        "1d": None,
        "NaN": None,
        "1,5": None,
        "": None,
    }
    assert evaluate_expression(spark, "string", expected, to_number(col("x"))) == list(
        expected.values()
    )


def test_parses_iso_strings_as_wall_clock_time(spark):
    expected = {
        "2025-03-09T02:30": datetime(2025, 3, 9, 2, 30),
        "2025-03-09 02:30:01.25": datetime(2025, 3, 9, 2, 30, 1, 250_000),
        "2025-03-09T02:30+05:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09": datetime(2025, 3, 9),
        "2025": None,
        "2025-03-09-02:30": None,
        "2025-02-30T00:00": None,
        "2025-03-09T02:30 or so": None,
    }
    assert evaluate_expression(spark, "string", expected, parse_wall_time("x")) == list(
        expected.values()
    )


def test_truncate_to_hour_handles_dst_gap_and_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    truncated = evaluate_expression(
        spark, "timestamp_ntz", timestamps, format_iso_time(truncate_to_hour(col("x")))
    )
    assert truncated == ["2025-03-09T02:00:00", "1969-12-31T23:00:00"]


def test_maps_weather_codes_to_labels(spark):
    expected = {
        0: "Clear sky",
        45: "Fog",
        63: "Moderate rain",
        95: "Thunderstorm",
        999: "Unknown",
        None: "Unknown",
    }
    assert evaluate_expression(
        spark, "int", expected, weather_description(col("x"))
    ) == list(expected.values())
    assert len(set(WEATHER_LABELS.values())) == 21


def test_plausible_range_bounds_are_inclusive(spark):
    temperatures = [-20.01, -20, 60, 60.01, None]
    humidities = [-1, 0, 100, 101, None]
    expected = [False, True, True, False, None]
    assert (
        evaluate_expression(
            spark, "decimal(5,2)", temperatures, is_plausible_temperature("x")
        )
        == expected
    )
    assert (
        evaluate_expression(spark, "int", humidities, is_plausible_humidity("x"))
        == expected
    )


def test_is_daytime_is_inclusive_and_null_when_a_bound_is_null(spark):
    daytime_expr = is_daytime(col("x"), lit(6), lit(18))
    assert evaluate_expression(spark, "int", [5, 6, 18, 19], daytime_expr) == [
        False,
        True,
        True,
        False,
    ]
    assert evaluate_expression(
        spark, "int", [19], is_daytime(col("x"), lit(None), lit(18))
    ) == [None]


def test_converts_daylight_seconds_to_rounded_hours(spark):
    assert evaluate_expression(
        spark, "decimal(10,2)", [38700, 18, 17.99], daylight_hours(col("x"))
    ) == [10.75, 0.01, 0.0]


def test_is_object_requires_single_well_formed_json_object(spark):
    # The malformed JSON strings are synthetic.
    valid_texts = ["{}", '{"a": 1, "a": 2}', ' \n{"a": [1, {"b": null}]}\n']
    invalid_texts = [
        None,
        "",
        "[{}]",
        "null",
        '{"a": 1',
        '{"a": 1} x',
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    df = make_df(
        spark, "text string", [(text,) for text in valid_texts + invalid_texts]
    )
    assert values(with_parsed_json(df, "text"), "is_object") == [True] * len(
        valid_texts
    ) + [False] * len(invalid_texts)


def test_json_path_extraction_preserves_precision(spark):
    df = make_df(
        spark,
        "text string",
        [('{"a": {"b": [1.00499999999999999999, null], "c": "[1]"}}',)],
    )
    parsed_df = with_parsed_json(df, "text").withColumn(
        "a", json_as_struct("struct<a: variant>")["a"]
    )
    extracted_df = parsed_df.select(
        get_json_text("a.b[0]"),
        get_json_text("a.d.e"),
        array_length("a", "b"),
        array_length("a", "c"),
    )
    assert tuple(extracted_df.first()) == ("1.00499999999999999999", None, 2, None)
    assert (
        parsed_df.select(to_json("a")).first()[0]
        == '{"b":[1.00499999999999999999,null],"c":"[1]"}'
    )
