"""Strict, single-pass parsing of JSON text with an untrusted schema.

``with_parsed_json`` parses a text column once. The accessors read from the parsed result, by schema or by a
path such as ``daily.time[0]``, and return null for missing or mistyped values.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_extract_all,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

from stationlake.functions.evaluation import prevent_pushdown

_DOCUMENT_COLUMN = "_document"
_END_SENTINEL = "stationlake:end-of-text"

# Spark's parsers re-serialize numbers via doubles. These patterns extract a verbatim fragment from JSON that is
# known to be valid. Values nested beyond this depth fall back to the parser's output.
_MAX_NESTING_DEPTH = 24
_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_FLAT_PATTERN = rf'[^"\[\]{{}}]++|{_STRING_PATTERN}'
_NESTED_PATTERN = reduce(
    lambda inner, _: rf"[\[{{](?:{_FLAT_PATTERN}|{inner})*+[\]}}]",
    range(_MAX_NESTING_DEPTH),
    "(?!)",
)


def with_parsed_json(df: DataFrame, text_column: str) -> DataFrame:
    """Parse ``text_column`` and add ``is_object``: whether it is exactly one complete JSON object.

    Spark's parsers stop after the first value and ignore trailing content. The text is therefore parsed as the
    first element of an array, and is complete only if the next element is a sentinel. Parsing to a variant
    preserves decimal numbers exactly.

    For duplicate keys, the last value is kept. This requires a session config, which is set as a side effect.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = col(text_column)
    document = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    is_complete = try_variant_get(_DOCUMENT_COLUMN, "$[1]", "string").eqNullSafe(
        _END_SENTINEL
    )
    parsed = df.withColumn(_DOCUMENT_COLUMN, prevent_pushdown(document))
    return parsed.withColumn("is_object", is_complete & text.rlike(r"^\s*\{"))


def json_as_struct(schema: str) -> Column:
    """Cast the parsed object to ``schema``. String fields accept any value as text; variant fields preserve it."""
    return when(col("is_object"), try_variant_get(_DOCUMENT_COLUMN, "$[0]", schema))


def get_json_value(path: str, sql_type: str) -> Column:
    """Return the value at ``path``, cast to ``sql_type``."""
    return try_variant_get(_DOCUMENT_COLUMN, f"$[0].{path}", sql_type)


def get_json_text(path: str) -> Column:
    """Return the value at ``path`` as a decoded string, so quoted and unquoted numbers read the same."""
    return get_json_value(path, "string")


def extract_raw_object(text: Column, *path: str) -> Column:
    """Extract the raw text of the object at a path of field names. The JSON must be valid and contain that object."""
    pattern = f"({_NESTED_PATTERN})"
    for name in reversed(path):
        key_pattern = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
        pattern = rf'\{{(?:"{key_pattern}"\s*+:\s*+{pattern}|{_FLAT_PATTERN}|{_NESTED_PATTERN})*+\}}'
    reserialized = to_json(
        try_variant_get(try_parse_json(text), ".".join(["$", *path]), "variant")
    )
    return coalesce(
        get(regexp_extract_all(text, lit(rf"\A\s*+{pattern}"), 1), 0), reserialized
    )


def array_length(column: str, field: str) -> Column:
    """Return the length of an array field in a variant column, or null if there is no such array."""
    return array_size(try_variant_get(column, f"$.{field}", "array<variant>"))


def array_elements(text: Column) -> Column:
    """Split a JSON array into strings, keeping objects verbatim. Null unless the text is exactly one complete array.

    This does not require ``with_parsed_json``, and tolerates NaN or duplicate keys inside an element.
    """
    wrapped = concat(lit("["), text, lit(f',["{_END_SENTINEL}"]]'))
    parsed = array(
        from_json(wrapped, "array<array<string>>", {"allowSingleQuotes": "false"})
    )
    raw_objects = regexp_extract_all(
        text,
        lit(rf"\G\s*+[\[,]\s*+(?:({_NESTED_PATTERN})|{_STRING_PATTERN}|[^,\[\]{{]++)"),
        1,
    )

    def restore_raw_text(elements: Column) -> Column:
        return zip_with(
            raw_objects,
            elements,
            lambda raw, element: when(raw != "", raw).otherwise(element),
        )

    def unwrap_if_complete(pair: Column) -> Column:
        return when(
            get(get(pair, 1), 0) == _END_SENTINEL, restore_raw_text(get(pair, 0))
        )

    return transform(parsed, unwrap_if_complete)[0]
