"""Daily load job: load the day's batch, enforce each layer's quality gate, then verify the warehouse."""

import logging
from dataclasses import dataclass, field
from datetime import date

from stationlake.quality.rules import QualityGateError, enforce
from stationlake.quality.suites import check_layer
from stationlake.sources import landing
from stationlake.sources.storage import repartition_small_scan
from stationlake.warehouse.bronze import failed_places
from stationlake.warehouse.loader import load_records
from stationlake.warehouse.store import LAYERS, Warehouse
from stationlake.warehouse.tables import QUARANTINE
from stationlake.warehouse.verify import verify

log = logging.getLogger(__name__)

# Maximum number of failed places to log. The quarantine table has the full list.
_MAX_REPORTED_FAILURES = 20


@dataclass
class DailyLoadResult:
    """Result of a daily load. ``failed_rules`` maps each checked layer to its number of failed rules."""

    run_date: date
    loaded: int
    rejected: int
    failed_rules: dict[str, int] = field(default_factory=dict)

    @property
    def status(self) -> str:
        """``stopped_<layer>`` if a layer failed its quality rules, otherwise ``verified``."""
        return next(
            (
                f"stopped_{layer}"
                for layer, failed in self.failed_rules.items()
                if failed
            ),
            "verified",
        )


class LoadAbortedError(RuntimeError):
    """Raised when a layer fails its quality gate. Loaded rows are not rolled back; ``run`` holds the partial result."""

    def __init__(self, run: DailyLoadResult, cause: QualityGateError):
        super().__init__(f"The load of {run.run_date} ended as {run.status}. {cause}")
        self.run = run


def run_daily_load(
    warehouse: Warehouse, landing_dir: str, run_date: date, expected_places: int
) -> DailyLoadResult:
    """Load the batch for ``run_date`` and validate the whole warehouse layer by layer, scanning only changed dates.

    Raises ``FileNotFoundError`` if the batch is missing, and ``LoadAbortedError`` at the first layer with a failed
    rule. ``expected_places`` is the expected row count of the dimension table. Retries do not add duplicate rows.
    """
    records = landing.read_batch(
        warehouse.spark, landing_dir, landing.forecast_batch_name(run_date)
    )
    load_result = load_records(warehouse, repartition_small_scan(records))
    run = DailyLoadResult(run_date, load_result.loaded, load_result.rejected)
    log.info(
        "%s: loaded %d records, quarantined %d", run_date, run.loaded, run.rejected
    )
    if run.rejected and log.isEnabledFor(logging.INFO):
        for failure in failed_places(load_result.added_to(QUARANTINE)).take(
            _MAX_REPORTED_FAILURES
        ):
            log.info(
                "Not loaded: %s, %s (%s)",
                failure.municipality,
                failure.province,
                failure.reason,
            )

    for layer in LAYERS:
        try:
            enforce(check_layer(warehouse, layer, expected_places))
        except QualityGateError as error:
            run.failed_rules[layer] = len(error.failures)
            raise LoadAbortedError(run, error) from error
        run.failed_rules[layer] = 0
    verify(warehouse)
    return run
