"""Schema drift detection for weather API payloads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    transform_values,
    try_element_at,
)

from stationlake.functions.json_text import get_json_value, with_parsed_json
from stationlake.schemas import BLOCKS, Block


def profile_fields(records: DataFrame) -> DataFrame:
    """Count occurrences, non-array values, length mismatches and null elements per file, block and observed field.

    Every envelope that is a JSON object is profiled, whether or not it can be loaded.
    """
    block_profiles = array(
        *(
            struct(lit(block.name).alias("block"), _profile_arrays(block))
            for block in BLOCKS
        )
    )
    blocks = (
        with_parsed_json(records, "envelope")
        .filter("is_object")
        .select("file_name", inline(block_profiles))
    )
    # Use an outer explode so that an empty block keeps a row and counts as missing every field.
    fields = blocks.filter(isnotnull("shapes")).select(
        "file_name",
        "block",
        try_element_at("shapes", lit("time"))["length"].alias("time_length"),
        posexplode_outer("shapes").alias("position", "field_name", "shape"),
    )
    per_field = fields.groupBy("file_name", "block", "field_name").agg(
        count_if(coalesce("position", lit(0)) == 0).alias("blocks_begun"),
        count("*").alias("present_in"),
        count_if(isnull("shape.length")).alias("not_array"),
        count_if(col("shape.length") != col("time_length")).alias("length_mismatch"),
        coalesce(F.sum("shape.nulls"), lit(0)).alias("null_elements"),
    )
    expected_fields = [
        f"{block.name}.{series.field}" for block in BLOCKS for series in block.series
    ]
    block_count = F.sum("blocks_begun").over(Window.partitionBy("file_name", "block"))
    return per_field.select(
        "file_name",
        "block",
        "field_name",
        concat_ws(".", "block", "field_name")
        .isin(expected_fields)
        .alias("is_expected"),
        "present_in",
        (block_count - col("present_in")).alias("absent_from"),
        "not_array",
        "length_mismatch",
        "null_elements",
    ).filter(isnotnull("field_name"))


def _profile_arrays(block: Block) -> Column:
    """Return a map from each field in the block to its array length and null count."""

    def profile_array(_: Column, elements: Column) -> Column:
        nulls = F.filter(elements, lambda element: is_variant_null(element))
        return struct(
            array_size(elements).alias("length"), array_size(nulls).alias("nulls")
        )

    return transform_values(
        get_json_value(f"data.{block.name}", "map<string,array<variant>>"),
        profile_array,
    ).alias("shapes")
