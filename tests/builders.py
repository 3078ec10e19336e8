"""Test data builders. All locations, readings and API responses are synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationlake.sources.tables import INPUT_SCHEMAS
from stationlake.warehouse.store import Warehouse

DAY = date(2026, 6, 23)
UV_CURVE = [0] * 6 + [0.5, 1, 2, 3, 4, 5, 4, 3, 2, 1, 0.5] + [0] * 7


def make_arrow_table(ddl: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema.

    Unknown keys are dropped, missing keys become null, and values in decimal columns are cast to ``Decimal``.
    """
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    decimal_columns = [
        field.name for field in schema if pa.types.is_decimal(field.type)
    ]

    def cast_decimals(row: Mapping) -> dict:
        return {
            **row,
            **{
                name: Decimal(str(row[name]))
                for name in decimal_columns
                if row.get(name) is not None
            },
        }

    return pa.Table.from_pylist([cast_decimals(row) for row in rows], schema)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        make_arrow_table(ddl, (dict(zip(schema.names, row)) for row in rows)), schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(INPUT_SCHEMAS[name], rows), INPUT_SCHEMAS[name]
    )


def write_data_folder(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``data_dir`` as Parquet and return the path. Omitted tables are written empty."""
    for name, ddl in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def place(number: int = 1, **changes) -> dict:
    """Build a location row with the columns of both the location catalog and the municipality dimension."""
    return {
        "municipality_id": number,
        "ordinal": number,
        "municipality": f"Town {number}",
        "province": "Highveld",
        "municipality_type": "Local",
        "lat": -25.7479,
        "lon": 28.2293,
        "on_dashboard": True,
        **changes,
    }


def make_reading(number: int = 1, fetch_id: int | None = None, **changes) -> dict:
    """Build an hourly or daily reading for a location. Measurements are null unless provided."""
    fetch_metadata = {
        "fetch_id": number if fetch_id is None else fetch_id,
        "feed": "forecast",
    }
    return {
        **place(number),
        **fetch_metadata,
        "fetched_at": datetime(2026, 6, 23, 1),
        **changes,
    }


def make_payload(first_day: date = DAY, days: int = 1) -> dict:
    """Build an API payload in which every day is identical: warming by half a degree per hour, with evening rain."""
    dates = [(first_day + timedelta(days=offset)).isoformat() for offset in range(days)]
    hours = list(range(24)) * days
    return {
        "elevation": 1339,
        "hourly": {
            "time": [f"{day}T{hour:02d}:00" for day in dates for hour in range(24)],
            "temperature_2m": [15 + hour / 2 for hour in hours],
            "precipitation": [
                {20: 0.1, 21: 0.2, 22: 0.1}.get(hour, 0) for hour in hours
            ],
            "windspeed_10m": [(50 + hour) / 5 for hour in hours],
            "relativehumidity_2m": [60 + hour for hour in hours],
            "cloudcover": [20] * len(hours),
            "visibility": [40000] * len(hours),
            "uv_index": UV_CURVE * days,
            "surface_pressure": [(10130 + hour) / 10 for hour in hours],
        },
        "daily": {
            "time": dates,
            "temperature_2m_max": [26.5] * days,
            "temperature_2m_min": [12.0] * days,
            "precipitation_sum": [0.4] * days,
            "windspeed_10m_max": [18.0] * days,
            "sunrise": [f"{day}T06:45" for day in dates],
            "sunset": [f"{day}T17:30" for day in dates],
            "daylight_duration": [38700] * days,
            "weathercode": [2] * days,
        },
    }


ABSENT = object()


def apply_edits(document: dict, edits: Mapping[str, object]) -> dict:
    """Set values by dotted path, such as ``data.hourly.time.0``. The value ``ABSENT`` removes one."""
    for path, value in edits.items():
        *parent_keys, leaf_key = (
            int(key) if key.isdigit() else key for key in path.split(".")
        )
        node = document
        for key in parent_keys:
            node = node[key]
        if value is ABSENT:
            del node[leaf_key]
        else:
            node[leaf_key] = value
    return document


def envelope(
    edits: Mapping[str, object] | None = None,
    of: Mapping | None = None,
    **payload_kwargs,
) -> str:
    """Build the JSON envelope around a ``make_payload`` result for the location ``of``, with ``edits`` applied."""
    location = of or place()
    document = {
        "municipality": location["municipality"],
        "province": location["province"],
        "type": location["municipality_type"],
        "lat": location["lat"],
        "lon": location["lon"],
        "fetched_at": "2026-06-23T01:00:00",
        "data": make_payload(**payload_kwargs),
    }
    return json.dumps(apply_edits(document, edits or {}))


def records(
    spark: SparkSession, envelopes: Iterable[str | None], file_name: str = "batch.json"
) -> DataFrame:
    """Build a DataFrame of landing records from envelope strings, assigning record ids in input order."""
    rows = (
        (record_id, file_name, envelope_json)
        for record_id, envelope_json in enumerate(envelopes)
    )
    return make_df(spark, "record_id bigint, file_name string, envelope string", rows)


def response(ordinal: int, attempt: int = 1, **changes) -> dict:
    """Build the API response row for one request attempt. Defaults to a successful forecast request."""
    return {
        "ordinal": ordinal,
        "feed": "forecast",
        "run_date": DAY,
        "attempt": attempt,
        "timed_out": False,
        "http_status": 200,
        "responded_at": datetime(2026, 6, 23, 1, attempt),
        "reply": json.dumps(make_payload()),
        **changes,
    }


def make_warehouse(
    spark: SparkSession, places: Iterable[Mapping] = (place(),)
) -> Warehouse:
    """Create a temporary warehouse whose municipality dimension is seeded with ``places``."""
    return Warehouse.temporary_with(table(spark, "dim_municipalities", places))


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in order, converting decimals to floats. Return scalars if one column is given, else tuples."""
    rows = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in df.select(*(columns or df.columns)).collect()
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows
