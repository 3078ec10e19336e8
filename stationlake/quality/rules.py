"""Data quality rules that compare a relation's metrics with thresholds.

Rules are declared as, for example, ``minimum("temperature_c").at_least(-20)``. Evaluation returns the results
as rows and never raises on a failed rule; call ``enforce`` to apply the quality gate.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count, expr, get, inline, lit

from stationlake.operators.combine import union_all

COMPARATORS = ("=", "<", "<=", ">", ">=")

_LEAST = partial(min, default=None)
_GREATEST = partial(max, default=None)


@dataclass(frozen=True)
class Metric:
    """A named SQL aggregate over a relation's rows, or over its row counts grouped by the ``per`` columns.

    ``merge`` combines partial results into the value for the whole relation. It is None for non-mergeable metrics.
    """

    name: str
    sql: str
    per: tuple[str, ...] = ()
    merge: Callable[[list[float]], float | None] | None = None

    def equals(self, threshold: float) -> "Rule":
        """Return a rule requiring this metric to equal the threshold."""
        return Rule(self, "=", threshold)

    def above(self, threshold: float) -> "Rule":
        """Return a rule requiring this metric to be greater than the threshold."""
        return Rule(self, ">", threshold)

    def at_least(self, threshold: float) -> "Rule":
        """Return a rule requiring this metric to be greater than or equal to the threshold."""
        return Rule(self, ">=", threshold)

    def at_most(self, threshold: float) -> "Rule":
        """Return a rule requiring this metric to be less than or equal to the threshold."""
        return Rule(self, "<=", threshold)


@dataclass(frozen=True)
class Rule:
    """A threshold check on a metric. A null metric value fails the check."""

    metric: Metric
    comparator: str
    threshold: float


Suite = Mapping[str, Sequence[Rule]]


class QualityGateError(ValueError):
    """Raised when rules fail. ``failures`` holds their result rows, and ``template`` formats each for the message."""

    def __init__(self, failures: Sequence[Row], template: str):
        details = "".join(
            f"\n  {template.format(**failure.asDict())}" for failure in failures
        )
        super().__init__(f"{len(failures)} quality rules failed:{details}")
        self.failures = failures


def row_count() -> Metric:
    """Return a metric that counts rows."""
    return Metric("row_count", "count(*)", merge=sum)


def missing_count(column: str) -> Metric:
    """Return a metric that counts nulls. Empty strings do not count as missing."""
    return Metric(
        f"missing_count({column})", f"count_if(`{column}` IS NULL)", merge=sum
    )


def minimum(column: str) -> Metric:
    """Return a metric for the minimum value, ignoring nulls."""
    return Metric(f"min({column})", f"min(`{column}`)", merge=_LEAST)


def maximum(column: str) -> Metric:
    """Return a metric for the maximum value, ignoring nulls."""
    return Metric(f"max({column})", f"max(`{column}`)", merge=_GREATEST)


def first_date(column: str) -> Metric:
    """Return a metric for the earliest date, in days since the Unix epoch."""
    return Metric(f"first_date({column})", f"min(unix_date(`{column}`))", merge=_LEAST)


def last_date(column: str) -> Metric:
    """Return a metric for the latest date, in days since the Unix epoch."""
    return Metric(
        f"last_date({column})", f"max(unix_date(`{column}`))", merge=_GREATEST
    )


def distinct_count(column: str, name: str) -> Metric:
    """Return a metric that counts distinct non-null values."""
    return Metric(name, f"count(DISTINCT `{column}`)")


def failed_rows(condition: str, name: str = "failed_rows") -> Metric:
    """Return a metric that counts rows matching a SQL condition."""
    return Metric(name, f"count_if({condition})", merge=sum)


def duplicate_count(*columns: str, name: str = "duplicate_count") -> Metric:
    """Return a metric that counts keys occurring more than once. Nulls are treated as equal."""
    return Metric(name, "count_if(occurrences > 1)", per=columns)


def meets_threshold(
    observed_column: str, comparator_column: str, threshold_column: str
) -> Column:
    """Return a boolean column comparing each row's observed value with its threshold, using the row's comparator."""
    cases = " ".join(
        f"WHEN '{op}' THEN {observed_column} {op} {threshold_column}"
        for op in COMPARATORS
    )
    return expr(f"coalesce(CASE {comparator_column} {cases} END, false)")


def measure(df: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Return one row (metric_index, observed) per metric. Metrics with the same ``per`` columns share one pass."""
    exprs_by_grouping: dict[tuple[str, ...], list[str]] = {}
    for index, metric in enumerate(metrics):
        metric_expr = (
            f"struct({index} AS metric_index, CAST({metric.sql} AS double) AS observed)"
        )
        exprs_by_grouping.setdefault(metric.per, []).append(metric_expr)

    def aggregate_metrics(
        group_columns: tuple[str, ...], exprs: list[str]
    ) -> DataFrame:
        input_df = (
            df.groupBy(*group_columns).agg(count("*").alias("occurrences"))
            if group_columns
            else df
        )
        return input_df.agg(expr(f"array({', '.join(exprs)})").alias("results")).select(
            inline("results")
        )

    return union_all(
        aggregate_metrics(group_columns, exprs)
        for group_columns, exprs in exprs_by_grouping.items()
    )


def evaluate_suite(suite: Suite, relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row (relation_name, check_name, comparator, threshold, observed, passed) per rule."""

    def evaluate_relation(name: str, rules: Sequence[Rule]) -> DataFrame:
        def lookup_by_index(values: list) -> Column:
            return get(lit(values), "metric_index")

        return measure(relations[name], [rule.metric for rule in rules]).select(
            lit(name).alias("relation_name"),
            lookup_by_index([rule.metric.name for rule in rules]).alias("check_name"),
            lookup_by_index([rule.comparator for rule in rules]).alias("comparator"),
            lookup_by_index([float(rule.threshold) for rule in rules]).alias(
                "threshold"
            ),
            "observed",
        )

    results = union_all(evaluate_relation(name, rules) for name, rules in suite.items())
    return results.withColumn(
        "passed", meets_threshold("observed", "comparator", "threshold")
    )


def enforce(results: DataFrame) -> None:
    """Compute all ``evaluate_suite`` results, then raise ``QualityGateError`` if any rule failed."""
    if failures := results.filter(~col("passed")).collect():
        raise QualityGateError(
            failures,
            "{relation_name}: {check_name} is {observed}, not {comparator} {threshold}",
        )
