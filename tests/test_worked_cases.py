"""Boundary and tie-breaking tests with hand-computed expected results. All readings are synthetic."""

import json
from datetime import date, datetime, timedelta

import pytest

from stationlake.analytics import queries as analytics
from stationlake.quality import queries as quality
from stationlake.warehouse import queries as warehouse
from tests.builders import place, make_reading, values, write_data_folder


def day(offset):
    return date(2026, 1, 1) + timedelta(days=offset)


def hour(offset):
    return datetime(2026, 1, 1) + timedelta(hours=offset)


def days(municipality_id, measure, values_by_day):
    return [
        make_reading(municipality_id, weather_date=day(offset), **{measure: value})
        for offset, value in dict(values_by_day).items()
    ]


def hours(municipality_id, measure, values_by_hour):
    return [
        make_reading(municipality_id, recorded_at=hour(offset), **{measure: value})
        for offset, value in values_by_hour.items()
    ]


@pytest.fixture
def result(spark, tmp_path):
    return lambda query, **tables: sorted(
        values(query(spark, write_data_folder(tmp_path, **tables)))
    )


def test_heat_wave_requires_three_consecutive_days_at_or_above_90th_percentile(result):
    mild_days = {10 + i: 20 + i / 10 for i in range(26)}
    readings = [
        *days(1, "temperature_max_c", {0: 30, 1: 31, 2: 31, 3: 60.01} | mild_days),
        *days(2, "temperature_max_c", {0: 30, 1: 31, 3: 31} | mild_days),
    ]
    assert result(analytics.heat_waves, daily_readings=readings) == [
        (1, day(0), day(2), 3, 30, 31, day(1))
    ]


def test_dry_spell_ends_on_rain_null_or_missing_date_and_ties_keep_earliest(result):
    readings = [
        *days(
            1,
            "precipitation_sum_mm",
            {0: 0, 1: 0, 2: None, 3: 0, 4: 0, 6: 0, 7: 0.01, 8: 0},
        ),
        *days(2, "precipitation_sum_mm", {0: -0.01}),
    ]
    spells = result(analytics.dry_spells, daily_readings=readings)
    assert spells == [(1, 4, 2, day(0), day(1), 1), (2, 0, 0, None, None, 0)]


def test_peak_24h_rain_window_excludes_lower_bound_and_ties_keep_earliest(result):
    readings = hours(1, "precipitation_mm", {12: 5, 20: -1, 35: 2, 36: 4, 100: 7})
    assert result(analytics.peak_24h_rain, hourly_readings=readings) == [
        (1, hour(35), 7, 2)
    ]


def test_gaps_are_interpolated_between_valid_readings_up_to_six_hours_apart(result):
    readings = hours(
        1, "temperature_c", {21: 0, 22: None, 23: 60.01, 27: -0.03, 34: 10}
    )
    assert result(analytics.hourly_gap_fill, hourly_readings=readings) == [
        (1, hour(22), -0.01, "null"),
        (1, hour(23), -0.01, "implausible"),
        (1, hour(24), -0.02, "absent"),
        (1, hour(25), -0.02, "absent"),
        (1, hour(26), -0.03, "absent"),
    ]


def test_anomaly_baseline_requires_14_of_previous_30_days(result):
    baseline = dict(enumerate([15, 25, 19, 21] + [20] * 10))
    readings = [
        *days(1, "temperature_max_c", baseline | {30: 23}),
        *days(2, "temperature_max_c", baseline | {31: 23}),
        *days(3, "temperature_max_c", dict.fromkeys(range(14), 20) | {14: 23}),
    ]
    assert result(analytics.temperature_anomalies, daily_readings=readings) == [
        (1, day(30), 23, 14, 20, 2, 1.5),
        (3, day(14), 23, 14, 20, 0, None),
    ]


def test_coverage_gaps_extend_to_date_range_bounds_set_by_unknown_municipalities(
    result,
):
    readings = [
        *days(1, "temperature_max_c", {1: None, 4: 20}),
        *days(99, "temperature_max_c", {0: 20, 5: 20}),
    ]
    assert result(
        quality.coverage_gaps,
        daily_readings=readings,
        dim_municipalities=[place(1), place(2)],
    ) == [
        (1, day(0), day(0), 1),
        (1, day(2), day(3), 2),
        (1, day(5), day(5), 1),
        (2, day(0), day(5), 6),
    ]


def test_field_drift_distinguishes_missing_null_and_misaligned_series(result):
    blocks = [
        {"time": [1, 2], "Sunrise": [None]},
        {"time": None, "Sunrise": [None, None]},
        {},
    ]
    landing_rows = [
        {
            "record_id": record_id,
            "file_name": "f",
            "envelope": json.dumps({"data": {"daily": block, "hourly": []}}),
        }
        for record_id, block in enumerate(blocks)
    ]
    assert result(quality.payload_field_drift, landing_records=landing_rows) == [
        ("f", "daily", "Sunrise", False, 2, 1, 0, 1, 3),
        ("f", "daily", "time", True, 2, 1, 1, 0, 0),
    ]


def test_dimension_drift_uses_first_valid_catalog_entry(result):
    catalog_rows = [
        place(1),
        place(1, ordinal=10, lat=0.0),
        place(2, lat=None),
        place(2, ordinal=20, lat=-25.7489),
        place(3, municipality_type="District"),
    ]
    drift_rows = result(
        warehouse.dimension_drift,
        location_catalog=catalog_rows,
        dim_municipalities=[*map(place, range(1, 5))],
    )
    assert [(row[0], *row[4:]) for row in drift_rows] == [
        (2, "Local", 111),
        (3, "District", 0),
        (4, None, None),
    ]
