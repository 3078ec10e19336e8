"""Next-day maximum temperature and rain probability predictions, used as a fallback when a fetch fails.

An example is a day whose municipality also reported on the previous day. Features are computed as of that
previous day to prevent target leakage.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    log1p,
    when,
)

from stationlake.analytics.temperature import filter_plausible_maxima
from stationlake.functions.weather import is_rainy
from stationlake.models.training import train_and_predict
from stationlake.schemas import DAY_KEY
from stationlake.sources.storage import materialize

_HISTORY_FEATURES = ("trend", "off_week", "off_month", "province_off_month")
# Just enough to keep the fit stable when features are constant or collinear.
_REGULARISATION = 1e-4


def predict_maxima(days: DataFrame, learn_before: date) -> DataFrame:
    """Train on examples before ``learn_before``, and predict the maximum temperature from that date on."""
    return _predict_max_temperature(
        *_train_test_split(_build_temperature_features(days), learn_before)
    ).select(
        *DAY_KEY,
        col("actual").alias("actual_max_c"),
        col("previous").alias("previous_max_c"),
        "predicted_max_c",
    )


def predict_rain(days: DataFrame, learn_before: date) -> DataFrame:
    """Train on examples before ``learn_before``, and predict the rain probability from that date on."""
    predictions_df = _predict_rain_probability(
        *_train_test_split(_build_rain_features(days), learn_before)
    )
    return predictions_df.select(
        *DAY_KEY, (col("actual") > 0).alias("rained"), "rain_probability"
    )


def predict_next_days(days: DataFrame) -> DataFrame:
    """Train on all examples, and predict each missing day that follows a reported day, including tomorrow.

    A prediction is null if the day already has that measurement, or if the previous day also lacks it.
    """
    max_temp_df, rain_df = (
        predict_fn(
            features_df.filter(isnotnull("actual")),
            features_df.filter(isnull("actual")),
        ).select(*DAY_KEY, prediction_col)
        for predict_fn, features_df, prediction_col in (
            (
                _predict_max_temperature,
                _build_temperature_features(days),
                "predicted_max_c",
            ),
            (_predict_rain_probability, _build_rain_features(days), "rain_probability"),
        )
    )
    return max_temp_df.join(rain_df, list(DAY_KEY), "full")


def _predict_max_temperature(training: DataFrame, wanted: DataFrame) -> DataFrame:
    """Regress the day-over-day change on the previous day's local and province-wide temperature anomalies."""
    predictions_df = train_and_predict(
        LinearRegression(regParam=_REGULARISATION),
        _HISTORY_FEATURES,
        training.withColumn("label", col("actual") - col("previous")),
        wanted,
        untrained=lit(0.0),
    )
    return predictions_df.withColumn(
        "predicted_max_c", col("previous") + col("estimate")
    )


def _predict_rain_probability(training: DataFrame, wanted: DataFrame) -> DataFrame:
    predictions_df = train_and_predict(
        LogisticRegression(family="binomial", regParam=_REGULARISATION, tol=1e-4),
        ["previous", "log_amount", *_HISTORY_FEATURES],
        training.withColumn("label", col("actual")),
        wanted,
        untrained=lit(0.5),
        output=vector_to_array(col("probability"))[1],
    )
    return predictions_df.withColumnRenamed("estimate", "rain_probability")


def _train_test_split(
    features_df: DataFrame, split_date: date
) -> tuple[DataFrame, DataFrame]:
    examples_df = features_df.filter(isnotnull("actual"))
    return examples_df.filter(col("weather_date") < split_date), examples_df.filter(
        col("weather_date") >= split_date
    )


def _build_temperature_features(days: DataFrame) -> DataFrame:
    return _build_lag_features(filter_plausible_maxima(days), col("temperature_max_c"))


def _build_rain_features(days: DataFrame) -> DataFrame:
    valid_df = days.filter(col("precipitation_sum_mm") >= 0)
    return _build_lag_features(
        valid_df,
        is_rainy("precipitation_sum_mm"),
        log1p("precipitation_sum_mm").alias("log_amount"),
    )


def _build_lag_features(
    days: DataFrame, target: Column, *extra_features: Column
) -> DataFrame:
    """Build a row for the date after each day, with the ``previous`` value, history features and ``actual`` if known."""
    date_window = Window.partitionBy("municipality_id").orderBy("weather_date")
    previous = col("previous")
    has_next_day = datediff(lead("weather_date").over(date_window), "weather_date") == 1
    lagged_df = days.select(
        "municipality_id",
        "province",
        date_add("weather_date", 1).alias("weather_date"),
        target.cast("double").alias("previous"),
        *extra_features,
    ).withColumns(
        {
            "trend": previous - coalesce(lag(previous).over(date_window), previous),
            "off_week": previous - avg(previous).over(date_window.rowsBetween(-6, 0)),
            "off_month": previous - avg(previous).over(date_window.rowsBetween(-29, 0)),
            "actual": when(has_next_day, lead(previous).over(date_window)),
        }
    )
    features_df = materialize(lagged_df, "cases")
    join_keys = ["province", "weather_date"]
    province_anomaly = avg("off_month").alias("province_off_month")
    return features_df.join(
        materialize(
            features_df.groupBy(join_keys).agg(province_anomaly), "province-days"
        ),
        join_keys,
    )
