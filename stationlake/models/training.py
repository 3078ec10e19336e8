"""Shared helpers for model training and prediction."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# Every input gets a base number of partitions, plus one per 500,000 rows.
_BASE_TASKS, _TASK_ROWS = 8, 500_000


def train_and_predict(
    estimator: Estimator,
    feature_cols: Sequence[str],
    training: DataFrame,
    wanted: DataFrame,
    untrained: Column,
    output: Column | None = None,
) -> DataFrame:
    """Fit the estimator to the ``label`` column of ``training``, and return ``wanted`` with an ``estimate`` column.

    ``output`` selects the estimate from the model's output columns and defaults to ``prediction``. If ``training``
    is empty, the estimate falls back to ``untrained``. Fitting scans ``training`` repeatedly, so materialize it first.
    """
    if training.isEmpty():
        return wanted.withColumn("estimate", untrained)
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    model = estimator.fit(assembler.transform(training))
    estimate = col("prediction") if output is None else output
    return model.transform(assembler.transform(wanted)).select(
        *wanted.columns, estimate.alias("estimate")
    )


def repartition_deterministically(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Repartition and sort by the unique key ``key_cols``, so the row layout depends only on the data.

    Estimators that sample select rows by position. With this layout and a fixed seed, the same rows produce
    the same model regardless of storage layout or cluster.
    """
    return df.repartition(
        _BASE_TASKS + df.count() // _TASK_ROWS, *key_cols
    ).sortWithinPartitions(*key_cols)
