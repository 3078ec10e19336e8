"""Helpers for combining DataFrames and running Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from joins and unions."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_local_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so reading it starts no Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def build_reusable_shuffle_sql(
    relation: str, keys: Sequence[str], value_cols: Sequence[str]
) -> str:
    """Build SQL that shuffles ``relation`` once by ``keys`` for reuse within a plan. Rows with null keys are dropped.

    Spark only reuses an exchange when its consumers push down the same columns and filters. Packing ``value_cols``
    blocks both column pruning and predicate pushdown; filters on a key still reach the scan.
    """
    key_list = ", ".join(keys)
    not_null_filter = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return f"""
        SELECT {key_list}, inline(packed)
        FROM (SELECT /*+ REPARTITION({key_list}) */ {key_list}, array(struct({", ".join(value_cols)})) AS packed
              FROM {relation} WHERE {not_null_filter})
    """


def shared(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Apply ``build_reusable_shuffle_sql`` to a DataFrame."""
    return df.sparkSession.sql(
        build_reusable_shuffle_sql("{rows}", keys, value_cols), rows=df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def count_rows_per_relation(
    relations: Mapping[str, DataFrame], name_col: str
) -> DataFrame:
    """Return one row per relation, including empty ones, with its name in ``name_col`` and its ``row_count``."""
    return union_all(
        df.agg(lit(name).alias(name_col), count("*").alias("row_count"))
        for name, df in relations.items()
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Use on one side of a join where both sides grow with the readings.

    Spark decides whether to broadcast from the compressed size. Readings compress so well that millions of rows
    can be estimated at a few megabytes, then take up hundreds of megabytes on every executor.
    """
    return df.hint("merge")


def skew_safe_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``lookup_df``, which has one row per key, to a possibly skewed ``df``. Keys must not be null.

    Adaptive query execution only splits a skewed partition if both sides were shuffled for the join itself, not if
    the lookup table is still partitioned from an aggregation. Joining on a struct of the keys forces that shuffle.
    """
    struct_key = {"_key": struct(*keys)}
    keyed_lookup_df = disable_broadcast(lookup_df.withColumns(struct_key).drop(*keys))
    return df.withColumns(struct_key).join(keyed_lookup_df, "_key", "left").drop("_key")


def label_changes(
    current_df: DataFrame,
    previous_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Add an ``outcome`` column to ``current_df``: inserted, updated (in any of ``compare_cols``) or unchanged."""
    before_df = previous_df.select(*keys, struct(*compare_cols).alias("_before"))
    outcome = (
        when(col("_before").isNull(), "inserted")
        .when(col("_before").eqNullSafe(struct(*compare_cols)), "unchanged")
        .otherwise("updated")
    )
    return (
        current_df.join(disable_broadcast(before_df), list(keys), "left")
        .withColumn("outcome", outcome)
        .drop("_before")
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently, so a small job does not leave the cluster idle.

    Waits for all actions to finish, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
