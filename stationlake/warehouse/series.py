"""Parse a payload block's parallel JSON arrays and cast them to their storage types."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, when

from stationlake.functions.numbers import clamp_exponents
from stationlake.functions.wall_time import parse_wall_time_sql
from stationlake.schemas import Block, Series

# This locale uses a decimal point and no comma as a thousands separator. The default locale parses "1,5" as 15.
_STRICT_NUMBER_OPTIONS = {"locale": "de-CH"}


def with_series(rows: DataFrame, block: Block) -> DataFrame:
    """Parse the ``<block>_json`` column and add three columns.

    * ``<block>``: a struct of typed arrays, named after the table columns.
    * ``<block>_aligned``: whether the time array is non-empty and every measure has an element per timestamp.
    * ``<block>_readable``: whether all those elements cast to their types. Measures may be null; timestamps may not.

    Numbers are parsed directly as decimals, which is fast and rounds from the original text. However, one invalid
    element nulls out its whole array, even if it is past the last timestamp. Only those blocks are reparsed as
    strings and cast element by element.
    """
    json_text = clamp_exponents(f"{block.name}_json")
    typed_schema = ", ".join(
        f"{series.field} array<{_get_parse_type(series)}>" for series in block.series
    )
    string_schema = ", ".join(
        f"{field} array<string>" for field in block.measure_fields
    )
    has_null_array = expr(
        " OR ".join(f"_parsed.{field} IS NULL" for field in block.measure_fields)
    )
    temp_columns = {
        "_texts": when(has_null_array, from_json(json_text, string_schema)),
        "_length": expr("coalesce(array_size(_parsed.time), 0)"),
    }
    struct_fields = ", ".join(
        f"{_cast_series_sql(series)} AS {series.column}" for series in block.series
    )
    length_checks = (
        f"array_size({block.name}.{measure.column}) <=> _length"
        for measure in block.measures
    )
    validation_flags = {
        f"{block.name}_aligned": expr(" AND ".join(["_length > 0", *length_checks])),
        f"{block.name}_readable": expr(
            " AND ".join(
                _is_lossless_cast_sql(block, series) for series in block.series
            )
        ),
    }
    return (
        rows.withColumn(
            "_parsed", from_json(json_text, typed_schema, _STRICT_NUMBER_OPTIONS)
        )
        .withColumns(temp_columns)
        .withColumn(block.name, expr(f"struct({struct_fields})"))
        .withColumns(validation_flags)
        .drop("_parsed", *temp_columns)
    )


def _get_parse_type(series: Series) -> str:
    """Return the SQL type used for parsing. Integers are parsed as decimals so fractions round instead of truncating."""
    if series.is_temporal:
        return "string"
    return "decimal(10,0)" if series.sql_type == "int" else series.sql_type


def _cast_series_sql(series: Series) -> str:
    """Return SQL that truncates the series to the length of the time array and casts it to its storage type."""
    if series.is_temporal:
        values_sql = f"transform(slice(_parsed.{series.field}, 1, _length), text -> {parse_wall_time_sql('text')})"
    else:
        fallback_sql = (
            f"try_cast(_texts.{series.field} AS array<{_get_parse_type(series)}>)"
        )
        values_sql = (
            f"slice(coalesce(_parsed.{series.field}, {fallback_sql}), 1, _length)"
        )
    return f"try_cast({values_sql} AS array<{series.sql_type}>)"


def _is_lossless_cast_sql(block: Block, series: Series) -> str:
    """Return a SQL predicate that checks the cast introduced no nulls. The time series must have no nulls at all."""

    def count_non_null_sql(array_sql: str) -> str:
        return f"array_size(array_compact(slice({array_sql}, 1, _length)))"

    cast_count = count_non_null_sql(f"{block.name}.{series.column}")
    if series is block.time:
        return f"{cast_count} = _length"
    parsed_array = f"_parsed.{series.field}"
    string_array = f"_texts.{series.field}"
    needs_cast = _get_parse_type(series) != series.sql_type
    parsed_check = (
        f"{cast_count} = {count_non_null_sql(parsed_array)}" if needs_cast else "true"
    )
    return f"if({parsed_array} IS NULL, {cast_count} = {count_non_null_sql(string_array)}, {parsed_check})"
