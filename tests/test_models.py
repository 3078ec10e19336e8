"""Tests for model accuracy on held-out days, data leakage and edge-case input."""

import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, dayofweek, isnotnull, when

from stationlake.analytics.temperature import filter_plausible_maxima
from stationlake.crosscheck import load_crosscheck_sql
from stationlake.functions.weather import WEATHER_LABELS
from stationlake.models import queries
from stationlake.models.bias import correct_forecasts
from stationlake.models.codes import impute_codes
from stationlake.models.lapse_rate import fit_lapse_rates
from stationlake.models.next_day import predict_next_days, predict_maxima, predict_rain
from stationlake.models.zones import assign_zones
from stationlake.schemas import DAY_KEY
from stationlake.sources.tables import read_table
from stationlake.warehouse.readings import kept_days, read_deduped_days
from tests.builders import DAY, make_df, place, make_reading, table, values
from tests.compare import assert_same_rows, run_sql

MEAN_COLUMNS = ["avg_max_c", "avg_min_c", "avg_rain_mm"]

# (model query, cross-check SQL for the expected rows, prediction column, predicate for valid predictions)
MODELS = [
    (
        queries.next_day_max_temperature,
        "temperature_cases",
        "predicted_max_c",
        math.isfinite,
    ),
    (
        queries.next_day_rain_probability,
        "rain_cases",
        "rain_probability",
        lambda p: 0 <= p <= 1,
    ),
    (
        queries.forecast_bias_correction,
        "correction_cases",
        "corrected_max_c",
        math.isfinite,
    ),
    (
        queries.weather_code_imputation,
        "code_cases",
        "predicted_code",
        WEATHER_LABELS.__contains__,
    ),
    (queries.climate_zones, "climate_profiles", "zone", range(5).__contains__),
]


@pytest.mark.parametrize("folder", ["sf0.001", "awkward", "empty"])
@pytest.mark.parametrize(
    "query, statement, estimate, is_allowed", MODELS, ids=[model[1] for model in MODELS]
)
def test_every_row_has_valid_prediction(
    spark, data_dir, folder, query, statement, estimate, is_allowed
):
    result = query(spark, data_dir(folder))
    assert_same_rows(
        result.drop(estimate),
        run_sql(load_crosscheck_sql(statement), data_dir(folder)),
        unrounded=MEAN_COLUMNS,
    )
    assert all(map(is_allowed, values(result, estimate)))


def test_max_temperature_model_beats_persistence_baseline(spark, data_dir):
    pdf = queries.next_day_max_temperature(spark, data_dir("sf0.01")).toPandas()
    rmse = (
        pdf[["predicted_max_c", "previous_max_c"]]
        .sub(pdf.actual_max_c, axis=0)
        .pow(2)
        .mean()
        ** 0.5
    )
    assert rmse.predicted_max_c <= 0.95 * rmse.previous_max_c


def test_rain_model_beats_constant_baseline(spark, data_dir):
    pdf = queries.next_day_rain_probability(spark, data_dir("sf0.01")).toPandas()
    assert ((pdf.rain_probability - pdf.rained) ** 2).mean() <= 0.9 * pdf.rained.var(
        ddof=0
    )


def test_fallback_beats_persistence_baseline_on_held_out_days(spark, data_dir):
    daily_df = filter_plausible_maxima(read_deduped_days(spark, data_dir("sf0.01")))
    is_held_out = dayofweek("weather_date") == 3
    observed, held_out = (
        {
            (place_id, day): t
            for place_id, day, t in values(
                daily_df.where(condition), *DAY_KEY, "temperature_max_c"
            )
        }
        for condition in (~is_held_out, is_held_out)
    )
    predictions_df = predict_next_days(daily_df.where(~is_held_out)).where(
        isnotnull("predicted_max_c")
    )
    predicted = {
        (place_id, day): t
        for place_id, day, t in values(predictions_df, *DAY_KEY, "predicted_max_c")
    }

    baseline = {
        (place_id, day + timedelta(days=1)): t
        for (place_id, day), t in observed.items()
    }
    assert predicted.keys() == baseline.keys() - observed.keys()
    model_error, baseline_error = (
        sum((preds[key] - held_out[key]) ** 2 for key in predicted.keys() & held_out)
        for preds in (predicted, baseline)
    )
    assert model_error <= 0.9 * baseline_error


@pytest.mark.parametrize("folder", ["awkward", "empty"])
def test_every_fallback_row_has_prediction(spark, data_dir, folder):
    predictions = values(
        queries.next_day_fallback(spark, data_dir(folder)),
        "predicted_max_c",
        "rain_probability",
    )
    assert bool(predictions) == (folder != "empty")
    assert (None, None) not in predictions


def test_bias_correction_reduces_forecast_error(spark, data_dir):
    pdf = (
        queries.forecast_bias_correction(spark, data_dir("sf0.01")).toPandas().dropna()
    )
    corrected_mae, raw_mae = (
        (pdf[c] - pdf.archive_max_c).abs().mean()
        for c in ("corrected_max_c", "forecast_max_c")
    )
    assert corrected_mae <= 0.6 * raw_mae


def test_code_imputation_beats_majority_class_baseline(spark, data_dir):
    pdf = queries.weather_code_imputation(spark, data_dir("sf0.01")).toPandas().dropna()
    assert (pdf.predicted_code == pdf.known_code).mean() >= pdf.known_code.value_counts(
        normalize=True
    ).max() + 0.3


@pytest.mark.parametrize(
    "predict, measure, estimate",
    [
        (predict_maxima, "temperature_max_c", "predicted_max_c"),
        (predict_rain, "precipitation_sum_mm", "rain_probability"),
        (impute_codes, "weathercode", "predicted_code"),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, data_dir, predict, measure, estimate
):
    daily_df = read_deduped_days(spark, data_dir("sf0.001"))
    target_date = date(2025, 4, 10)
    is_perturbed = (col("weather_date") >= target_date) & col(measure).between(0, 60)
    perturbed_df = daily_df.withColumn(
        measure, when(is_perturbed, 45).otherwise(col(measure))
    )

    def get_predictions(df):
        predictions_df = predict(df, queries.DEFAULT_SPLIT_DATE).where(
            col("weather_date") == target_date
        )
        return dict(values(predictions_df, "municipality_id", estimate))

    assert (
        get_predictions(perturbed_df)
        == pytest.approx(get_predictions(daily_df), abs=1e-6)
        != {}
    )


def test_models_fall_back_without_training_data(spark, data_dir):
    readings_df = read_table(spark, data_dir("awkward"), "daily_readings")
    split_date = date(1900, 1, 1)
    daily_df = kept_days(readings_df)
    assert (
        predict_maxima(daily_df, split_date)
        .where("NOT predicted_max_c <=> previous_max_c")
        .isEmpty()
    )
    assert (
        correct_forecasts(readings_df, split_date)
        .where("NOT corrected_max_c <=> forecast_max_c")
        .isEmpty()
    )
    assert set(values(predict_rain(daily_df, split_date), "rain_probability")) == {0.5}
    assert set(values(impute_codes(daily_df, split_date), "predicted_code")) == {0}


def test_models_train_on_single_example(spark):
    overcast = {"precipitation_sum_mm": 0, "weathercode": 3}
    rows = [
        make_reading(
            1,
            fetch_id,
            feed=feed,
            weather_date=DAY + timedelta(days=n),
            temperature_max_c=t,
            **overcast
        )
        for n in range(3)
        for fetch_id, feed, t in ((1, "forecast", 21), (2, "archive", 20))
    ]
    readings_df = table(spark, "daily_readings", rows)
    split_date = DAY + timedelta(days=2)
    assert values(
        predict_maxima(kept_days(readings_df), split_date), "predicted_max_c"
    ) == pytest.approx([21])
    assert values(
        predict_rain(kept_days(readings_df), split_date), "rain_probability"
    ) == pytest.approx([0])
    assert values(
        correct_forecasts(readings_df, split_date), "corrected_max_c"
    ) == pytest.approx([20])
    assert values(
        impute_codes(kept_days(readings_df), split_date), "predicted_code"
    ) == [3]


def test_zones_are_compact_converged_and_independent_of_partitioning(spark, data_dir):
    zones_df = queries.climate_zones(spark, data_dir("sf0.01"))
    pdf = zones_df.toPandas()
    points = (
        (pdf[MEAN_COLUMNS] - pdf[MEAN_COLUMNS].mean()) / pdf[MEAN_COLUMNS].std(ddof=0)
    ).to_numpy()
    centroids = np.array([points[pdf.zone == zone].mean(axis=0) for zone in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert (distances.argmin(axis=1) == pdf.zone).mean() >= 0.98
    assert distances[np.arange(len(pdf)), pdf.zone].sum() <= (points**2).sum() / 2
    reassigned_df = assign_zones(zones_df.drop("zone").repartition(5))
    assert dict(values(reassigned_df, "municipality_id", "zone")) == dict(
        zip(pdf.municipality_id, pdf.zone)
    )


@pytest.mark.parametrize("distinct_points", [1, 3, 5])
def test_few_distinct_points_get_one_zone_each(spark, distinct_points):
    maxima = [20.0] * 200 + [
        20.0 + 0.01 * 4**step for step in range(1, distinct_points)
    ]
    schema = (
        "municipality_id bigint, avg_max_c double, avg_min_c double, avg_rain_mm double"
    )
    zones_df = assign_zones(
        make_df(
            spark,
            schema,
            [(place_id, t, 9.1, 0.0) for place_id, t in enumerate(maxima)],
        )
    )
    assert sorted(set(values(zones_df, "zone", "avg_max_c"))) == list(
        enumerate(sorted(set(maxima)))
    )


@pytest.mark.parametrize("folder", ["sf0.01", "awkward", "empty"])
def test_lapse_rates_match_numpy_least_squares(spark, data_dir, folder):
    points = defaultdict(list)
    for point in run_sql(
        load_crosscheck_sql("lapse_rate_points"), data_dir(folder)
    ).to_pylist():
        points[point["weather_date"]].append(
            (1, point["elevation_km"], point["lat"], point["temperature_max_c"])
        )
    fits = {
        row.weather_date: row[1:]
        for row in queries.lapse_rate_fit(spark, data_dir(folder)).collect()
    }

    assert fits.keys() == {day for day, rows in points.items() if len(rows) >= 5}
    for day, fit in fits.items():
        design_matrix, maxima = np.hsplit(np.array(points[day]), [3])
        coefficients, residual, rank, _ = np.linalg.lstsq(design_matrix, maxima.ravel())
        r_squared = (
            1 - residual.sum() / (len(maxima) * maxima.var())
            if np.ptp(maxima)
            else None
        )
        expected = (*coefficients, r_squared) if rank == 3 else (None,) * 4
        assert fit == pytest.approx((len(maxima), *expected), rel=1e-5, abs=1e-6)


def test_lapse_rate_fit_is_null_for_collinear_features(spark):
    places = [place(place_id, lat=-25 - place_id / 10) for place_id in range(6)]
    rows = [
        make_reading(n, weather_date=DAY, elevation_m=130 * n, temperature_max_c=n * n)
        for n in range(6)
    ]
    fit_df = fit_lapse_rates(
        table(spark, "daily_readings", rows), table(spark, "dim_municipalities", places)
    )
    assert values(fit_df) == [(DAY, 6, None, None, None, None)]
