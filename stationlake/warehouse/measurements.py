"""Compute table and view metrics incrementally, scanning only the date partitions that changed.

Counts, minima and maxima are mergeable, so each is cached per date under a signature of its source files.
Writers never need to invalidate the cache: a load, crash, backfill, rebuild or compaction changes the files of
the affected dates, and only those dates are recomputed.
"""

import json
from collections.abc import Mapping, Sequence
from functools import cache, partial
from hashlib import sha256

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stationlake.functions.dates import is_in_dates
from stationlake.gold.views import GOLD_VIEWS
from stationlake.operators.combine import run_concurrently
from stationlake.quality.rules import Metric, first_date, last_date, measure, row_count
from stationlake.sources import storage
from stationlake.warehouse.store import Warehouse
from stationlake.warehouse.tables import ALL_TABLES, WEATHER_DAILY, WEATHER_HOURLY

# Computed on every partition scan, so that verifying a relation after running its rules needs no second scan.
EXTENT_METRICS = (row_count(), first_date("weather_date"), last_date("weather_date"))

_VIEW_DEFINITIONS = {
    view.name: view.definition(WEATHER_HOURLY.name, WEATHER_DAILY.name)
    for view in GOLD_VIEWS
}
_SOURCE_TABLES = {table.name: [table] for table in ALL_TABLES} | {
    name: [table for table in (WEATHER_HOURLY, WEATHER_DAILY) if table.name in view_sql]
    for name, view_sql in _VIEW_DEFINITIONS.items()
}


def compute_stored_metrics(
    warehouse: Warehouse, metrics: Mapping[str, Sequence[Metric]]
) -> dict[str, list[float | None]]:
    """Compute each metric over its entire table or view. ``metrics`` is keyed by relation name.

    A metric must not reference a view's rolling-window columns, since those depend on earlier dates.
    """
    list_files = cache(warehouse.files_by_date)
    signatures = {
        name: _signatures(name, [*map(list_files, _SOURCE_TABLES[name])])
        for name in metrics
    }

    def compute_values(name: str) -> list[float | None]:
        if _SOURCE_TABLES[name][0].partition and all(
            metric.merge for metric in metrics[name]
        ):
            return _merge_partition_metrics(
                warehouse, name, metrics[name], signatures[name]
            )
        return [
            row.observed
            for row in sorted(measure(warehouse.read(name), metrics[name]).collect())
        ]

    return dict(
        zip(
            metrics,
            run_concurrently(
                warehouse.spark, [partial(compute_values, name) for name in metrics]
            ),
        )
    )


def _signatures(
    name: str, listings: Sequence[Mapping[str, Mapping[str, int]]]
) -> dict[str, str]:
    def compute_signature(day: str) -> str:
        inputs = [
            _VIEW_DEFINITIONS.get(name),
            *(listing.get(day) for listing in listings),
        ]
        return sha256(json.dumps(inputs, sort_keys=True).encode()).hexdigest()

    return {day: compute_signature(day) for day in set().union(*listings)}


def _merge_partition_metrics(
    warehouse: Warehouse,
    name: str,
    metrics: Sequence[Metric],
    signatures: Mapping[str, str],
) -> list[float | None]:
    path = f"{warehouse.location}/measurements/{name}.json"
    metrics_cache = _read_metrics_cache(warehouse, path)
    values = {
        day: metrics_cache.get(f"{day} {signature}", {})
        for day, signature in signatures.items()
    }
    stale_dates = [
        day
        for day, day_values in values.items()
        if any(metric.sql not in day_values for metric in metrics)
    ]
    if stale_dates:
        all_metrics = [
            *metrics,
            *(metric for metric in EXTENT_METRICS if metric not in metrics),
        ]
        computed = dict(
            _per_date(
                warehouse.read(name),
                _SOURCE_TABLES[name][0].partition,
                stale_dates,
                all_metrics,
            ).collect()
        )
        for day in stale_dates:
            values[day].update(
                zip(
                    (metric.sql for metric in all_metrics),
                    computed.get(day, [None] * len(all_metrics)),
                )
            )
        updated_cache = {
            f"{day} {signature}": values[day] for day, signature in signatures.items()
        }
        storage.write_text(warehouse.spark, path, json.dumps(updated_cache))
    return [
        metric.merge(
            [
                value
                for day_values in values.values()
                if (value := day_values[metric.sql]) is not None
            ]
        )
        for metric in metrics
    ]


def _read_metrics_cache(warehouse: Warehouse, path: str) -> dict[str, dict]:
    """Read the metrics cache. It is only an optimisation, so a missing or truncated file is treated as empty."""
    try:
        return json.loads(storage.read_text(warehouse.spark, path))
    except (Py4JJavaError, ValueError):
        return {}


def _per_date(
    rows: DataFrame, partition: str, dates: Sequence[str], metrics: Sequence[Metric]
) -> DataFrame:
    observed = expr(
        f"array({', '.join(f'CAST({metric.sql} AS double)' for metric in metrics)})"
    ).alias("observed")
    per_date = (
        rows.filter(is_in_dates(partition, dates)).groupBy(partition).agg(observed)
    )
    return per_date.select(col(partition).cast("string"), "observed")
