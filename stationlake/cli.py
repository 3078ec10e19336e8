"""Command-line interface with one subcommand per job. Exits with status 1 on a failed quality gate or missing batch."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from stationlake.dashboard.datasets import get_warehouse_stat_sources
from stationlake.extract.runs import DEFAULT_ATTEMPTS, DEFAULT_BACKFILL_DAYS
from stationlake.extract.transports import HttpTransport, RecordedTransport, Transport
from stationlake.functions.clock import DEFAULT_TIME_ZONE, Clock, make_system_clock
from stationlake.gold.reports import summarize_provinces_for_date
from stationlake.operators.combine import union_all
from stationlake.plans.acceptance import run_acceptance
from stationlake.plans.backfill import run_backfill
from stationlake.plans.bootstrap import bootstrap
from stationlake.plans.catch_up import catch_up
from stationlake.plans.compaction import compact_silver
from stationlake.plans.daily_load import LoadAbortedError, run_daily_load
from stationlake.plans.dashboard_export import export_dashboard
from stationlake.plans.extract import extract_forecast
from stationlake.plans.gap_repair import repair_gaps
from stationlake.quality.rules import QualityGateError, enforce
from stationlake.quality.suites import check_layer
from stationlake.session import build_session
from stationlake.sources.storage import materialize
from stationlake.sources.tables import read_input
from stationlake.streaming.incremental_load import start_incremental_load
from stationlake.warehouse.compaction import TARGET_FILE_BYTES
from stationlake.warehouse.loader import replay_quarantine
from stationlake.warehouse.readings import get_latest_date
from stationlake.warehouse.rebuild import build_readings_log, rebuild_silver
from stationlake.warehouse.store import LAYERS, Warehouse
from stationlake.warehouse.tables import (
    DIM_MUNICIPALITIES,
    WEATHER_DAILY,
    WEATHER_HOURLY,
)
from stationlake.warehouse.verify import verify

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 100


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    package, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"stationlake.{package}.queries"), function_name)
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name}") from error


_OPTIONS = {
    "name": {
        "type": _resolve_query,
        "help": "package and name of the query, such as analytics.heat_waves",
    },
    "--data": {"required": True, "help": "folder of input tables"},
    "--warehouse": {"required": True, "help": "folder of the warehouse's tables"},
    "--prefix": {
        "default": "",
        "help": "prefix of the bronze, silver and gold database names",
    },
    "--places": {
        "required": True,
        "help": "the list of places, as Parquet or as CSV with a header",
    },
    "--landing": {"required": True, "help": "folder of the landed batches"},
    "--output": {"required": True, "help": "folder to write to"},
    "--run-date": {
        "type": date.fromisoformat,
        "help": "by default, today in the time zone",
    },
    "--time-zone": {"default": DEFAULT_TIME_ZONE, "help": "zone of all local times"},
    "--service-url": {"help": "endpoint of the weather service for this job's feed"},
    "--recording": {
        "help": "Parquet table of recorded replies, to use in place of the service"
    },
    "--connections": {
        "type": int,
        "default": HttpTransport.connections,
        "help": "requests under way at once",
    },
    "--rate": {
        "type": float,
        "default": HttpTransport.rate,
        "help": "places a second, over all connections",
    },
    "--attempts": {
        "type": int,
        "default": DEFAULT_ATTEMPTS,
        "help": "times that a place is asked at most",
    },
    "--file-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "size towards which files are merged",
    },
    "--sample": {
        "type": int,
        "help": "fetch only this many places, from the top of the list",
    },
    "--forecast-days": {"type": int, "default": 1, "help": "days of forecast to fetch"},
    "--days": {
        "type": int,
        "default": DEFAULT_BACKFILL_DAYS,
        "help": "days of history to fetch",
    },
    "--expected-places": {
        "type": int,
        "required": True,
        "help": "rows that the dimension should have",
    },
    "--every": {
        "help": "keep running and look for batches this often, such as '5 minutes'"
    },
    "--date": {
        "type": date.fromisoformat,
        "help": "by default, the warehouse's newest date",
    },
}
_WAREHOUSE_OPTIONS = ("--warehouse", "--prefix")
_RUN_OPTIONS = ("--run-date", "--time-zone")
_FETCH_OPTIONS = (
    "--places",
    "--service-url",
    "--recording",
    "--connections",
    "--rate",
    "--attempts",
    *_RUN_OPTIONS,
)


def _bootstrap(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the warehouse and load the location catalog into the dimension table."""
    bootstrap(
        _open_warehouse(spark, args), read_input(spark, args.places, "location_catalog")
    )


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch the forecast for every location in the catalog and land the daily batch."""
    extract_result = extract_forecast(
        read_input(spark, args.places, "location_catalog"),
        _build_transport(spark, args, "forecast"),
        args.landing,
        _resolve_run_date(args),
        args.sample,
        args.forecast_days,
        args.time_zone,
        args.attempts,
    )
    extract_result.summary().orderBy("breakdown", "group_value").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    extract_result.skipped().orderBy("ordinal").show(_MAX_DISPLAY_ROWS, truncate=False)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the daily batch, enforce each layer's quality gate, and verify."""
    run_daily_load(
        _open_warehouse(spark, args),
        args.landing,
        _resolve_run_date(args),
        args.expected_places,
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch history from the archive, load it unless it is already loaded, and verify."""
    run_backfill(
        _open_warehouse(spark, args),
        read_input(spark, args.places, "location_catalog"),
        _build_transport(spark, args, "archive"),
        args.landing,
        _resolve_run_date(args),
        args.days,
        args.sample,
        args.time_zone,
        args.attempts,
    )


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch the locations skipped by the daily extract, append them to its batch, and load them."""
    catalog_df = read_input(spark, args.places, "location_catalog")
    transport = _build_transport(spark, args, "forecast")
    job_args = (
        _open_warehouse(spark, args),
        catalog_df,
        transport,
        args.landing,
        _resolve_run_date(args),
        args.attempts,
    )
    catch_up(*job_args, time_zone=args.time_zone).skipped().orderBy("ordinal").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill missing days from the archive and write the repair outcome for each day."""
    catalog_df = read_input(spark, args.places, "location_catalog")
    transport = _build_transport(spark, args, "archive")
    job_args = (
        _open_warehouse(spark, args),
        catalog_df,
        transport,
        args.landing,
        _resolve_run_date(args),
        args.days,
        args.attempts,
    )
    gaps_df = repair_gaps(*job_args, args.time_zone)
    gaps_df.write.parquet(args.output)
    gaps_df.groupBy("outcome").count().show()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in the silver tables and print the superseded directories."""
    print(
        *compact_silver(spark, args.warehouse, args.file_bytes, args.prefix).superseded,
        sep="\n",
    )


def _run_acceptance_tests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show acceptance test results and locations that failed to load, and fail if any test failed."""
    acceptance = run_acceptance(
        spark, args.warehouse, args.expected_places, args.prefix
    )
    acceptance.results.show(_MAX_DISPLAY_ROWS, truncate=False)
    acceptance.failed_places.orderBy(acceptance.failed_places.columns).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    acceptance.enforce()


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch today's weather and export the dashboard's three JSON datasets."""
    export_dashboard(
        read_input(spark, args.places, "location_catalog"),
        _build_transport(spark, args, "dashboard"),
        get_warehouse_stat_sources(_open_warehouse(spark, args)),
        args.output,
        _resolve_run_date(args),
        args.time_zone,
        args.attempts,
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load every batch that has landed since the last run."""
    start_incremental_load(
        _open_warehouse(spark, args), args.landing, args.every, args.time_zone
    ).awaitTermination()


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay quarantined records whose location has since been added to the dimension table."""
    replay_quarantine(_open_warehouse(spark, args)).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild both silver tables from bronze."""
    rebuild_silver(_open_warehouse(spark, args))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the dimension table and the readings from all fetches to a new data directory for querying."""
    warehouse = _open_warehouse(spark, args)
    for name, df in {
        DIM_MUNICIPALITIES.name: warehouse.read(DIM_MUNICIPALITIES.name),
        **build_readings_log(warehouse),
    }.items():
        df.write.parquet(f"{args.output}/{name}.parquet")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query on a data directory and write its result to a new Parquet table."""
    args.name(spark, args.data).write.parquet(args.output)


def _run_quality_checks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the results of all data quality rules, and fail if any rule failed."""
    warehouse = _open_warehouse(spark, args)
    results_df = materialize(
        union_all(
            check_layer(warehouse, layer, args.expected_places) for layer in LAYERS
        ),
        "rules",
    )
    results_df.show(_MAX_DISPLAY_ROWS, truncate=False)
    enforce(results_df)


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the size and date range of every table and view."""
    verify(_open_warehouse(spark, args)).show(_MAX_DISPLAY_ROWS, truncate=False)


def _show_provinces(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the province summary for one date, warmest first."""
    warehouse = _open_warehouse(spark, args)
    report_date = (
        args.date
        or get_latest_date(warehouse.read(WEATHER_DAILY.name)).first().latest_date
    )
    summarize_provinces_for_date(warehouse.read(WEATHER_HOURLY.name), report_date).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, argparse.Namespace], None], tuple[str, ...]]
] = {
    "bootstrap": (_bootstrap, (*_WAREHOUSE_OPTIONS, "--places", "--time-zone")),
    "extract": (
        _extract,
        (*_FETCH_OPTIONS, "--landing", "--sample", "--forecast-days"),
    ),
    "load": (
        _load,
        (*_WAREHOUSE_OPTIONS, *_RUN_OPTIONS, "--landing", "--expected-places"),
    ),
    "backfill": (
        _backfill,
        (*_WAREHOUSE_OPTIONS, *_FETCH_OPTIONS, "--landing", "--sample", "--days"),
    ),
    "catch-up": (_catch_up, (*_WAREHOUSE_OPTIONS, *_FETCH_OPTIONS, "--landing")),
    "repair": (
        _repair,
        (*_WAREHOUSE_OPTIONS, *_FETCH_OPTIONS, "--landing", "--days", "--output"),
    ),
    "compact": (_compact, (*_WAREHOUSE_OPTIONS, "--file-bytes")),
    "accept": (_run_acceptance_tests, (*_WAREHOUSE_OPTIONS, "--expected-places")),
    "dashboard": (_dashboard, (*_WAREHOUSE_OPTIONS, *_FETCH_OPTIONS, "--output")),
    "stream": (_stream, (*_WAREHOUSE_OPTIONS, "--landing", "--every", "--time-zone")),
    "replay": (_replay, (*_WAREHOUSE_OPTIONS, "--time-zone")),
    "rebuild": (_rebuild, (*_WAREHOUSE_OPTIONS, "--time-zone")),
    "export": (_export, (*_WAREHOUSE_OPTIONS, "--output")),
    "query": (_run_query, ("name", "--data", "--output")),
    "check": (_run_quality_checks, (*_WAREHOUSE_OPTIONS, "--expected-places")),
    "verify": (_verify, _WAREHOUSE_OPTIONS),
    "provinces": (_show_provinces, (*_WAREHOUSE_OPTIONS, "--date")),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the exit status."""
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stationlake").setLevel(logging.INFO)
    try:
        args.job(spark or build_session(f"stationlake {args.command}"), args)
    except (FileNotFoundError, LoadAbortedError, QualityGateError) as error:
        log.error("%s", error)
        return 1
    return 0


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="stationlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    if "recording" in args and bool(args.recording) == bool(args.service_url):
        parser.error("give either --service-url or --recording")
    return args


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return (
        Warehouse(spark, args.warehouse, args.prefix, _build_clock(args))
        .create_tables()
        .create_views()
    )


def _build_clock(args: argparse.Namespace) -> Clock:
    return make_system_clock(getattr(args, "time_zone", DEFAULT_TIME_ZONE))


def _resolve_run_date(args: argparse.Namespace) -> date:
    return args.run_date or _build_clock(args)().date()


def _build_transport(
    spark: SparkSession, args: argparse.Namespace, feed: str
) -> Transport:
    if args.recording:
        return RecordedTransport(read_input(spark, args.recording, "api_responses"))
    return HttpTransport({feed: args.service_url}, args.connections, args.rate)
