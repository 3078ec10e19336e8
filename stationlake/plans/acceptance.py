"""Acceptance job: read-only validation of an existing warehouse that does not require its landing files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators.combine import create_local_df, create_empty_df
from stationlake.quality.acceptance import build_invariant_suite
from stationlake.quality.rules import QualityGateError, evaluate_suite, row_count
from stationlake.warehouse.bronze import failed_places
from stationlake.warehouse.store import LAYERS, Warehouse
from stationlake.warehouse.tables import DIM_MUNICIPALITIES, LAYER_TABLES, QUARANTINE

_NON_EMPTY_RELATIONS = (
    *(table.name for table in LAYER_TABLES if table is not DIM_MUNICIPALITIES),
    "daily_summary",
    "province_summary",
    "hottest_municipalities",
)


@dataclass(frozen=True)
class AcceptanceResult:
    """Acceptance test ``results`` (test, subject, observed, passed) and the places whose records failed to load."""

    results: DataFrame
    failed_places: DataFrame

    def enforce(self) -> None:
        """Raise ``QualityGateError`` listing the failed tests, if any."""
        if failures := self.results.filter("NOT passed").collect():
            raise QualityGateError(failures, "{test} {subject}: observed {observed}")


def run_acceptance(
    spark: SparkSession, location: str, expected_places: int, prefix: str = ""
) -> AcceptanceResult:
    """Check that the layers and tables exist, that tables and views are non-empty, and that the invariants hold.

    ``expected_places`` is the expected row count of the dimension table. Data checks on a missing relation fail
    with a null observed value. Failures are returned, not raised.
    """
    warehouse = Warehouse(spark, location, prefix)
    existing = warehouse.attach()
    tests = [
        *(
            ("has_rows", name, name, row_count().above(0))
            for name in _NON_EMPTY_RELATIONS
        ),
        (
            "size",
            DIM_MUNICIPALITIES.name,
            DIM_MUNICIPALITIES.name,
            row_count().equals(expected_places),
        ),
        *(
            ("invariant", rule.metric.name, name, rule)
            for name, rules in build_invariant_suite().items()
            for rule in rules
        ),
    ]
    suite: dict[str, list] = {}
    for _, _, relation, rule in tests:
        if relation in existing:
            suite.setdefault(relation, []).append(rule)
    evaluated = (
        evaluate_suite(suite, {name: warehouse.read(name) for name in suite}).collect()
        if suite
        else []
    )
    outcomes = {
        (row.relation_name, row.check_name): (int(row.observed), row.passed)
        for row in evaluated
    }

    required_names = (*LAYERS, *(table.name for table in LAYER_TABLES))
    rows = [
        ("exists", name, int(name in existing), name in existing)
        for name in required_names
    ]
    rows += [
        (test, name, *outcomes.get((rel, rule.metric.name), (None, False)))
        for test, name, rel, rule in tests
    ]
    has_quarantine = QUARANTINE.name in existing
    quarantine = (
        warehouse.read(QUARANTINE.name)
        if has_quarantine
        else create_empty_df(spark, QUARANTINE.schema)
    )
    results = create_local_df(
        spark, "test string, subject string, observed bigint, passed boolean", rows
    )
    return AcceptanceResult(results, failed_places(quarantine))
