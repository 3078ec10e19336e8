"""Build and parse envelopes, which wrap an API response with its location and fetch time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
)

from stationlake.extract.runs import FetchRun
from stationlake.functions.json_text import (
    array_length,
    json_as_struct,
    with_parsed_json,
)
from stationlake.functions.numbers import to_number
from stationlake.functions.wall_time import format_iso_time
from stationlake.schemas import ENVELOPE_SCHEMA

_RANGE_FIELDS = ("start_date", "end_date")


def build_envelopes(outcomes: DataFrame, run: FetchRun) -> DataFrame:
    """Return (record_id, envelope) per successful fetch, keyed by catalog ordinal, with the response verbatim."""
    header = struct(
        "municipality",
        "province",
        col("municipality_type").alias("type"),
        "lat",
        "lon",
        format_iso_time(col("fetched_at")).alias("fetched_at"),
        *(
            lit(run.period[name]).alias(name)
            for name in _RANGE_FIELDS
            if name in run.period
        ),
    )
    json_prefix = regexp_replace(
        to_json(header, {"ignoreNullFields": "false"}), r"\}\z", ""
    )
    envelope = concat(json_prefix, lit(',"data":'), "reply", lit("}"))
    return outcomes.filter("succeeded").select(
        col("ordinal").alias("record_id"), envelope.alias("envelope")
    )


def parse_envelope_metadata(records: DataFrame, own_extract: bool = False) -> DataFrame:
    """Replace ``envelope`` with its header fields and the lengths of its hourly and daily time arrays.

    No validation is done. A missing or mistyped value becomes null without affecting other fields. JSON numbers
    cannot represent the non-finite coordinates that a bad catalog may contain, so the extract writes them as
    strings. These are parsed back only if ``own_extract`` marks the records as this pipeline's own output.
    """
    parse_coordinate = _parse_coordinate if own_extract else to_number
    parsed = with_parsed_json(records, "envelope").withColumn(
        "parsed", json_as_struct(ENVELOPE_SCHEMA)
    )
    return parsed.select(
        *records.drop("envelope").columns,
        "parsed.municipality",
        "parsed.province",
        col("parsed.type").alias("municipality_type"),
        *(f"parsed.{name}" for name in ("fetched_at", *_RANGE_FIELDS)),
        *(
            parse_coordinate(col(f"parsed.{name}")).alias(name)
            for name in ("lat", "lon")
        ),
        to_number(col("parsed.data.elevation")).alias("elevation"),
        array_length("parsed.data.hourly", "time").alias("hourly_count"),
        array_length("parsed.data.daily", "time").alias("daily_count"),
    )


def _parse_coordinate(text: Column) -> Column:
    return when(
        text.isin("NaN", "Infinity", "-Infinity"), text.try_cast("double")
    ).otherwise(to_number(text))
