"""Helpers for asserting that Spark results match DuckDB's in both schema and rows."""

import json
import math
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stationlake.operators.combine import run_concurrently

Query = Callable[[SparkSession, str], DataFrame]

DATASET_NAMES = ("sf0.01", "awkward", "empty")

# Unrounded results depend on the order of floating-point operations, so they are compared with a tolerance.
# All other columns must match exactly.
UNROUNDED_COLUMNS = {
    "bias_c",
    "mae_c",
    "rmse_c",
    "rain_index_mm",
    "baseline_mean_c",
    "baseline_stddev_c",
    "z_score",
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 4}) as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(sql).to_arrow_table()


def assert_query_matches(
    spark: SparkSession, query: Query, sql: str, data_dirs: Sequence[str]
) -> None:
    """Assert that the Spark query matches the reference SQL on each dataset, ignoring the ``generated_at`` timestamp."""

    def compare(data_dir: str) -> None:
        try:
            assert_same_rows(
                query(spark, data_dir).drop("generated_at"), run_sql(sql, data_dir)
            )
        except Exception as error:
            error.add_note(f"on the data in {data_dir}")
            raise

    run_concurrently(spark, [partial(compare, data_dir) for data_dir in data_dirs])


def assert_same_rows(
    actual_df: DataFrame, expected: pa.Table, unrounded: Sequence[str] = ()
) -> None:
    """Assert that both results have the same columns, types and rows, ignoring row order."""
    actual = actual_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    approx_columns = {*UNROUNDED_COLUMNS, *unrounded}
    sort_keys = [
        (name, "ascending")
        for name in actual.column_names
        if name not in {*approx_columns, "raw_json"}
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(
                name, actual_value, expected_value, name in approx_columns
            ), f"{name}: {actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"


def _values_match(
    column: str, actual: object, expected: object, approximate: bool
) -> bool:
    if column == "raw_json":
        return json.loads(actual) == json.loads(expected)
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-10 if approximate else 0
        )
    return actual == expected
