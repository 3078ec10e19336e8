"""Literal date filters, which Spark can use for partition pruning and file skipping."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit


def collect_distinct_dates(df: DataFrame, offsets: Collection[int] = (0,)) -> set[str]:
    """Collect the distinct values of a single date column as ISO strings, shifted by each of ``offsets`` in days.

    The result size is bounded by the date range, not by the data volume.
    """
    shifted_sql = ", ".join(f"string(date_add(day, {offset}))" for offset in offsets)
    return {
        row[0]
        for row in df.toDF("day")
        .dropna()
        .distinct()
        .selectExpr(f"explode(array({shifted_sql}))")
        .collect()
    }


def is_in_dates(column: str, dates: Collection[str]) -> Column:
    """Return a predicate that checks whether a date column matches one of the given ISO dates."""
    literals = ", ".join(f"DATE'{day}'" for day in sorted(dates))
    return expr(f"{column} IN ({literals})") if dates else lit(False)
