"""Check approximate aggregates against exact results, and partitioned analyses across segment boundaries."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from stationlake.analytics import queries, rain, sketches
from stationlake.crosscheck import load_crosscheck_sql
from stationlake.warehouse.readings import kept_days
from tests.builders import make_df, make_reading, table, values, write_data_folder
from tests.compare import DATASET_NAMES, assert_same_rows, run_sql


@pytest.mark.parametrize("folder", DATASET_NAMES)
def test_approx_percentiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir, folder
):
    groups = run_sql(load_crosscheck_sql("measured_temperatures"), data_dir(folder))
    exact = {
        (group["province"], group["weather_date"]): group["measured"]
        for group in groups.to_pylist()
    }
    estimates = queries.approx_temperature_percentiles(
        spark, data_dir(folder)
    ).collect()

    assert {row[:2]: row.readings for row in estimates} == {
        key: len(temperatures) for key, temperatures in exact.items()
    }
    for row in estimates:
        temperatures = exact[row[:2]]
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in temperatures
            assert (
                sum(value < row[name] for value in temperatures)
                <= (quantile + 0.01) * row.readings + 1
            )
            assert (
                sum(value <= row[name] for value in temperatures)
                >= (quantile - 0.01) * row.readings - 1
            )


@pytest.mark.parametrize("folder", DATASET_NAMES)
def test_approx_reporting_location_counts_are_within_five_percent(
    spark, data_dir, folder
):
    counts = run_sql(load_crosscheck_sql("exact_reporting_locations"), data_dir(folder))
    exact = {
        (province, day): location_counts
        for province, day, *location_counts in zip(*counts.to_pydict().values())
    }
    estimates = {
        row[:2]: row[2:]
        for row in queries.approx_reporting_locations(spark, data_dir(folder)).collect()
    }

    assert estimates.keys() == exact.keys()
    for key, true_counts in exact.items():
        for estimate, count in zip(estimates[key], true_counts):
            assert abs(estimate - count) <= max(2, 0.05 * count)
            assert (estimate == 0) == (count == 0)


def test_distinct_count_estimates_are_accurate_when_cardinality_exceeds_sketch_size(
    spark,
):
    readings_df = spark.range(300_000).selectExpr(
        "id AS municipality_id",
        "'Highveld' AS province",
        "date_add(DATE'2026-06-23', int(id / 100000)) AS weather_date",
        "0 AS precipitation_sum_mm",
    )
    last_day = (
        sketches.estimate_reporting_locations(readings_df)
        .orderBy("weather_date")
        .collect()[-1]
    )
    assert last_day[2:] == pytest.approx((100_000, 300_000, 0), rel=0.05)


@pytest.mark.parametrize("shuffled", [False, True])
def test_finds_all_heavy_hitters_at_two_percent_threshold(spark, shuffled):
    ids = [1] * 3000 + [2] * 200 + [3] * 149 + list(range(10, 6661))
    if shuffled:
        random.Random(1).shuffle(ids)
    heavy_hitters_df = sketches.find_most_fetched_locations(
        make_df(
            spark, "municipality_id bigint", [(location_id,) for location_id in ids]
        )
    )
    assert sorted(values(heavy_hitters_df)) == [
        (location_id, count, 10_000)
        for location_id, count in Counter(sorted(ids)).most_common(2)
    ]


def test_empty_input_has_no_heavy_hitters(spark, data_dir):
    assert queries.approx_most_fetched(spark, data_dir("empty")).isEmpty()


def test_revisions_are_counted_across_segments(spark, tmp_path, many_partitions):
    rng = random.Random(2)
    versions = [
        make_reading(
            fetch_id=fetch_id,
            weather_date=date(2026, 6, 23),
            fetched_at=datetime(2026, 6, 22, rng.randrange(3)),
            temperature_max_c=rng.choice([None, 20, 20, 20.5, rng.randrange(40)]),
        )
        for fetch_id in range(500)
    ]
    folder = write_data_folder(tmp_path, daily_readings=versions + versions[:50])
    assert_same_rows(
        queries.forecast_revisions(spark, folder),
        run_sql(load_crosscheck_sql("forecast_revisions"), folder),
    )


@pytest.mark.parametrize("decay", [0.9, 0.5])
def test_antecedent_rain_index_matches_recurrence_over_a_century(spark, decay):
    rng = random.Random(3)
    day = date(1930, 1, 1)
    rain_index = 0.0
    rows = []
    expected = []
    while day.year < 2030:
        gap_days = rng.choice([1, 1, 1, 2, 30, 400])
        precipitation_mm = rng.choice([0, 0, 0.01, 12.5, 99999.99])
        day = day + timedelta(days=gap_days)
        rain_index = precipitation_mm + rain_index * decay**gap_days
        rows.append(
            make_reading(weather_date=day, precipitation_sum_mm=precipitation_mm)
        )
        expected.append(rain_index)

    result_df = rain.compute_antecedent_rain_index(
        kept_days(table(spark, "daily_readings", rows)), decay
    ).orderBy("weather_date")
    assert values(result_df, "rain_index_mm") == pytest.approx(
        expected, rel=1e-10, abs=1e-300
    )
