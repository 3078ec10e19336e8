"""Tests for gold-layer ranking, window frames, sort order and incremental refresh, and dashboard aggregations."""

from datetime import timedelta

import pytest

from stationlake.dashboard.datasets import build_province_overview
from stationlake.gold import queries
from stationlake.gold.stored_trends import refresh_trends, get_trends_table
from stationlake.gold.views import (
    HOTTEST_MUNICIPALITIES,
    RAINIEST_MUNICIPALITIES,
    WEEKLY_TRENDS,
)
from stationlake.warehouse.readings import kept_days
from tests.builders import DAY, make_df, make_reading, table, values


def build_daily_df(spark, rows):
    return kept_days(table(spark, "daily_readings", rows))


def series(municipality_id, day_offsets, **measures):
    return [
        make_reading(
            municipality_id, weather_date=DAY + timedelta(days=offset), **measures
        )
        for offset in day_offsets
    ]


def test_temperature_rank_puts_nulls_first_and_leaves_gaps_after_ties(spark):
    rows = [
        make_reading(municipality_id, weather_date=DAY, temperature_max_c=t)
        for municipality_id, t in enumerate([20, 30, None, 30])
    ]
    ranked_df = HOTTEST_MUNICIPALITIES.over(days=build_daily_df(spark, rows))
    assert values(ranked_df, "temperature_max_c", "temp_rank") == [
        (None, 1),
        (30, 2),
        (30, 2),
        (20, 4),
    ]


def test_rain_rank_ignores_precipitation_from_later_duplicate_fetch(spark):
    readings = [(1, 1, 0), (1, 2, 50), (2, 3, None), (3, 4, 0.01)]
    rows = [
        make_reading(
            municipality_id, fetch_id, weather_date=DAY, precipitation_sum_mm=rain_mm
        )
        for municipality_id, fetch_id, rain_mm in readings
    ]
    assert values(
        RAINIEST_MUNICIPALITIES.over(days=build_daily_df(spark, rows)),
        "municipality_id",
        "rain_rank",
    ) == [(3, 1)]


def test_weekly_window_spans_seven_rows_per_municipality(spark):
    rows_with_gap = series(
        1, [0, 1, 2, 3, 20, 21, 22, 23], precipitation_sum_mm=1, municipality="Twin"
    )
    same_name_rows = series(
        2, [23], precipitation_sum_mm=100, municipality="Twin", province="Elsewhere"
    )
    trends_df = WEEKLY_TRENDS.over(
        days=build_daily_df(spark, rows_with_gap + same_name_rows)
    )
    latest_rows = values(
        trends_df, "municipality_id", "rolling_7d_total_rain_mm", "days_in_window"
    )[:2]
    assert latest_rows == [(1, 7, 7), (2, 100, 1)]


def test_late_arriving_data_rewrites_only_affected_rows(spark, tmp_path):
    initial_rows = series(1, [0, 1, *range(3, 15)], precipitation_sum_mm=1) + series(
        2, range(15), precipitation_sum_mm=1
    )
    late_rows = series(1, [2], precipitation_sum_mm=50)
    trends_table = get_trends_table(spark, str(tmp_path))
    refresh_trends(trends_table, build_daily_df(spark, initial_rows))

    daily_df = build_daily_df(spark, initial_rows + late_rows)
    late_df = table(spark, "daily_readings", late_rows)
    first_changes_df, rerun_changes_df = (
        trends_table.changes(refresh_trends(trends_table, daily_df, late_df))
        for _ in range(2)
    )
    assert sorted(values(first_changes_df, "weather_date")) == [
        DAY + timedelta(days=offset) for offset in range(2, 9)
    ]
    assert rerun_changes_df.isEmpty()
    assert set(values(trends_table.read())) == set(
        values(WEEKLY_TRENDS.over(days=daily_df))
    )


@pytest.mark.parametrize(
    "query, order",
    [
        (
            queries.hottest_municipalities,
            lambda row: (-row.weather_date.toordinal(), row.temp_rank),
        ),
        (
            queries.rainiest_municipalities,
            lambda row: (-row.weather_date.toordinal(), row.rain_rank),
        ),
        (
            queries.city_comparison,
            lambda row: (-row.weather_date.toordinal(), row.temp_rank_national),
        ),
        (
            queries.weekly_trends,
            lambda row: (row.municipality, -row.weather_date.toordinal()),
        ),
        (queries.province_summary_for_date, lambda row: -row.avg_temp_c),
    ],
)
def test_query_results_have_expected_sort_order(spark, data_dir, query, order):
    sort_keys = [order(row) for row in query(spark, data_dir("awkward")).collect()]
    assert len(set(sort_keys)) > 1
    assert sort_keys == sorted(sort_keys)


def test_province_overview_rounds_float_mean_and_sorts_warmest_first(spark):
    schema = (
        "ordinal bigint, province string, date string, avg_temp double, temp_max double, temp_min double, "
        "precipitation double, windspeed_max double, is_rainy boolean"
    )
    latest_rows = [
        (1, None, None, None, None, None, None, None, None),
        (2, "Coast", "first", 13.9, 17.7, 11.4, 0.6, 15.4, True),
        (3, "Coast", "other", 13.97, 17.8, 10.8, 0.6, None, True),
        *(
            (4 + n, "Inland", "day", t, 28.9, 6.4, 0.0, 26.0, False)
            for n, t in enumerate([20.1, 18.35, 13.11, 20.1])
        ),
    ]
    assert values(build_province_overview(make_df(spark, schema, latest_rows))) == [
        ("Inland", "day", 4, 17.91, 28.9, 6.4, 0.0, 26.0, 0),
        ("Coast", "first", 2, round((13.9 + 13.97) / 2, 2), 17.8, 10.8, 1.2, 15.4, 2),
        (None, None, 1, None, None, None, None, None, 0),
    ]
