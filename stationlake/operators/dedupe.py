"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, ranked by ``order_by``, with a 1-based row number in ``rank_col``.

    Spark applies the row-number limit both before and after the shuffle, so each task shuffles at most
    ``n`` rows per key regardless of skew.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``. Its nulls are not filled from other rows."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")
