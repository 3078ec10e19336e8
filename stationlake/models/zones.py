"""Climate zones: municipalities clustered by mean temperature and rainfall."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    lit,
    stddev_pop,
    struct,
)

from stationlake.functions.numbers import exact_sum
from stationlake.functions.weather import is_plausible_temperature
from stationlake.models.training import repartition_deterministically
from stationlake.sources.storage import cached, materialize

_MEAN_COLUMNS = {
    "avg_max_c": "temperature_max_c",
    "avg_min_c": "temperature_min_c",
    "avg_rain_mm": "precipitation_sum_mm",
}
_SEEDS = range(8)


def climate_profiles(days: DataFrame, min_days: int = 28) -> DataFrame:
    """Average the daily maximum, minimum and rainfall of each municipality with at least ``min_days`` valid days."""
    valid_df = days.filter(
        is_plausible_temperature("temperature_max_c")
        & is_plausible_temperature("temperature_min_c")
        & (col("temperature_min_c") <= col("temperature_max_c"))
        & (col("precipitation_sum_mm") >= 0)
    )
    mean_exprs = (
        (exact_sum(column) / count("*")).cast("double").alias(name)
        for name, column in _MEAN_COLUMNS.items()
    )
    profiles_df = valid_df.groupBy("municipality_id").agg(
        *mean_exprs, count("*").alias("days")
    )
    return profiles_df.filter(col("days") >= min_days).drop("days")


def assign_zones(profiles_df: DataFrame, num_zones: int = 5) -> DataFrame:
    """Add a ``zone`` column using k-means on the standardised profiles. Zone 0 has the lowest daily maxima."""
    materialized_df = materialize(profiles_df, "climate-profiles")
    num_profiles, features = _standardise_features(materialized_df)
    if features is None:
        return materialized_df.withColumn("zone", lit(0))

    points_df = repartition_deterministically(
        materialized_df.groupBy(*_MEAN_COLUMNS).count(), list(_MEAN_COLUMNS)
    )
    with cached(
        points_df.select(features.alias("features"), "count")
    ) as weighted_points_df:
        model = _fit_kmeans(weighted_points_df, num_zones, num_profiles)
    centroids = model.clusterCenters()
    clusters_by_temp = sorted(
        range(len(centroids)), key=lambda index: tuple(centroids[index])
    )
    zone = (array_position(lit(clusters_by_temp), col("prediction")) - 1).cast("int")
    return model.transform(materialized_df.withColumn("features", features)).select(
        *materialized_df.columns, zone.alias("zone")
    )


def _standardise_features(profiles_df: DataFrame) -> tuple[int, Column | None]:
    """Return the row count and a vector of non-constant features scaled to unit variance (None if all are constant)."""
    stat_exprs = (
        struct(F.min(name), F.max(name), stddev_pop(name).cast("float"))
        for name in _MEAN_COLUMNS
    )
    num_profiles, *column_stats = profiles_df.agg(count("*"), *stat_exprs).first()
    scaled_cols = [
        (col(name) - min_value) / stddev
        for name, (min_value, max_value, stddev) in zip(_MEAN_COLUMNS, column_stats)
        if min_value != max_value
    ]
    return num_profiles, array_to_vector(array(*scaled_cols)) if scaled_cols else None


def _fit_kmeans(points_df: DataFrame, num_zones: int, num_profiles: int) -> KMeansModel:
    """Return the first fit with no empty clusters and at least 50% explained variance, else the best of all seeds."""
    expected_clusters = min(num_zones, points_df.count())
    models_by_score = {}
    for seed in _SEEDS:
        model = KMeans(
            k=num_zones,
            weightCol="count",
            seed=seed,
            initSteps=num_zones,
            maxIter=100,
            tol=1e-3,
        ).fit(points_df)
        empty_clusters = expected_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        unexplained_variance = model.summary.trainingCost / (
            num_profiles * len(model.clusterCenters()[0])
        )
        if not empty_clusters and unexplained_variance <= 0.5:
            return model
        models_by_score[empty_clusters, unexplained_variance] = model
    return models_by_score[min(models_by_score)]
