"""Imputation of missing or unknown weather codes."""

from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    when,
)

from stationlake.functions.weather import WEATHER_LABELS
from stationlake.models.training import repartition_deterministically, train_and_predict
from stationlake.schemas import DAY_KEY
from stationlake.sources.storage import materialize

_MEASURES = (
    "precipitation_sum_mm",
    "temperature_max_c",
    "temperature_min_c",
    "temperature_range_c",
    "windspeed_max_kmh",
)
# Lower than any storable value, so the tree can split missing values into their own branch.
_MISSING_SENTINEL = -1e6


def impute_codes(days: DataFrame, learn_before: date) -> DataFrame:
    """Train on labelled days before ``learn_before``, and predict a weather code for all remaining days.

    Codes are defined by thresholds on rain, wind and temperature, which a decision tree recovers well.
    """
    codes = lit(list(WEATHER_LABELS))
    known_code = when(array_contains(codes, col("weathercode")), col("weathercode"))
    features_df = days.select(
        *DAY_KEY,
        known_code.alias("known_code"),
        (array_position(codes, known_code) - 1).cast("double").alias("label"),
        *(
            coalesce(col(name).cast("double"), lit(_MISSING_SENTINEL)).alias(name)
            for name in _MEASURES
        ),
    )
    is_training_row = (col("weather_date") < learn_before) & isnotnull("known_code")
    examples_df = materialize(features_df, "cases")
    predictions_df = train_and_predict(
        DecisionTreeClassifier(maxDepth=7, maxBins=64, seed=0),
        _MEASURES,
        training=repartition_deterministically(
            examples_df.filter(is_training_row), DAY_KEY
        ),
        wanted=examples_df.filter(~is_training_row),
        untrained=lit(0.0),
    )
    return predictions_df.select(
        *DAY_KEY,
        "known_code",
        get(codes, col("estimate").cast("int")).alias("predicted_code"),
    )
