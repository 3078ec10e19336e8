"""Bias correction of forecast maximum temperatures, using archived observations as ground truth."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from stationlake.analytics.temperature import filter_plausible_maxima
from stationlake.models.training import train_and_predict
from stationlake.operators.dedupe import first_per_key
from stationlake.schemas import DAY_KEY
from stationlake.sources.storage import materialize

# No inhabited place lies outside this elevation range, so out-of-range values are treated as unknown.
_ELEVATION_BOUNDS_M = (-500, 6_000)


def correct_forecasts(daily_readings: DataFrame, learn_before: date) -> DataFrame:
    """Fit the forecast error on days before ``learn_before``, and correct forecasts from that date on.

    Forecasts have a warm bias that grows with elevation, so the error is regressed on elevation. Each
    feed is deduplicated to the first row loaded per municipality and date.
    """
    readings_df = daily_readings.filter(col("feed").isin("forecast", "archive"))
    deduped_df = filter_plausible_maxima(
        first_per_key(readings_df, [*DAY_KEY, "feed"], ["fetch_id"])
    )
    is_forecast = col("feed") == "forecast"
    max_temp = col("temperature_max_c").cast("double")
    elevation = when(
        col("elevation_m").between(*_ELEVATION_BOUNDS_M),
        col("elevation_m").cast("double"),
    )
    pivoted_df = deduped_df.groupBy(*DAY_KEY).agg(
        F.max(when(is_forecast, max_temp)).alias("forecast_max_c"),
        F.max(when(~is_forecast, max_temp)).alias("archive_max_c"),
        F.max(when(is_forecast, elevation)).alias("elevation"),
    )
    features = {
        "elevation_km": coalesce(col("elevation") / 1000, lit(0.0)),
        "elevation_unknown": isnull("elevation"),
    }
    error = col("archive_max_c") - col("forecast_max_c")
    forecasts_df = pivoted_df.filter(isnotnull("forecast_max_c"))
    examples_df = materialize(
        forecasts_df.withColumns({**features, "label": error}), "cases"
    )
    predictions_df = train_and_predict(
        LinearRegression(regParam=1e-3),
        list(features),
        training=examples_df.filter(
            (col("weather_date") < learn_before) & isnotnull("label")
        ),
        wanted=examples_df.filter(col("weather_date") >= learn_before),
        untrained=lit(0.0),
    )
    return predictions_df.select(
        *DAY_KEY,
        "forecast_max_c",
        "archive_max_c",
        (col("forecast_max_c") + col("estimate")).alias("corrected_max_c"),
    )
