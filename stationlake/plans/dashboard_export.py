"""Dashboard export job: fetch today's weather once and export the three JSON datasets."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from stationlake.dashboard.datasets import (
    fetch_latest_weather,
    build_province_overview,
    compute_run_statistics,
)
from stationlake.extract.runs import DEFAULT_ATTEMPTS
from stationlake.extract.transports import Transport
from stationlake.functions.clock import DEFAULT_TIME_ZONE, Clock, make_system_clock
from stationlake.operators.combine import run_concurrently


def export_dashboard(
    catalog: DataFrame,
    transport: Transport,
    stat_sources: Mapping[str, DataFrame],
    output_dir: str,
    run_date: date,
    time_zone: str = DEFAULT_TIME_ZONE,
    attempts: int = DEFAULT_ATTEMPTS,
    clock: Clock | None = None,
) -> dict[str, DataFrame]:
    """Write latest_weather, province_summary and pipeline_stats under ``output_dir``, overwriting existing output.

    ``stat_sources`` holds the DataFrames to count for the statistics (see ``get_warehouse_stat_sources``).
    Returns the datasets by name, read back from the exported files.
    """
    spark = catalog.sparkSession
    latest_weather = fetch_latest_weather(
        catalog, transport, run_date, time_zone, attempts
    )
    datasets = {
        "latest_weather": latest_weather.orderBy("ordinal"),
        "province_summary": build_province_overview(latest_weather),
        "pipeline_stats": compute_run_statistics(
            latest_weather,
            stat_sources,
            run_date,
            clock or make_system_clock(time_zone),
        ),
    }

    def export_dataset(name: str) -> DataFrame:
        df, path = datasets[name], f"{output_dir}/{name}"
        df.write.mode("overwrite").json(path, ignoreNullFields=False)
        return spark.read.schema(df.schema).json(path)

    return dict(
        zip(
            datasets,
            run_concurrently(
                spark, [partial(export_dataset, name) for name in datasets]
            ),
        )
    )
