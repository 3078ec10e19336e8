"""Success rates and failure causes for extract runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    format_string,
    get,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from stationlake.extract.fetch import with_success_flag
from stationlake.extract.runs import RetryPolicy
from stationlake.extract.transports import HTTP_OK
from stationlake.functions.numbers import round_float
from stationlake.operators.combine import disable_broadcast

_RUN_KEY = ("feed", "run_date")
_BREAKDOWN_COLUMNS = ("municipality_type", "province")
_EXTRACT_FEEDS = ("forecast", "archive")


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Compute the success rates of one run from the output of ``fetch``."""
    counts = outcomes.select(
        *_BREAKDOWN_COLUMNS, lit(1).alias("total"), col("succeeded").cast("int")
    )
    return _compute_success_rates(_explode_breakdowns(counts), run_key=())


def summarize_recorded_runs(catalog: DataFrame, recording: DataFrame) -> DataFrame:
    """Compute the success rates of every recorded forecast and archive run against the full catalog."""
    attempts = recording.filter(col("feed").isin(*_EXTRACT_FEEDS))
    runs = attempts.select(*_RUN_KEY).distinct()

    fetched = (
        with_success_flag(attempts, RetryPolicy())
        .filter("succeeded")
        .select(*_RUN_KEY, "ordinal")
        .distinct()
    )
    succeeded = fetched.join(catalog, "ordinal").select(
        *_RUN_KEY, *_BREAKDOWN_COLUMNS, lit(1).alias("succeeded")
    )

    # Aggregate the catalog once, then replicate its few group counts for each run (at most two runs a day).
    exploded_runs = inline(runs.agg(collect_list(struct(*_RUN_KEY))).scalar())
    totals = (
        catalog.groupBy(*_BREAKDOWN_COLUMNS)
        .agg(count("*").alias("total"))
        .select("*", exploded_runs)
    )

    counts = _explode_breakdowns(
        totals.unionByName(succeeded, allowMissingColumns=True)
    )
    placeholder_rows = runs.withColumn("breakdown", lit("all"))
    return _compute_success_rates(
        counts.unionByName(placeholder_rows, allowMissingColumns=True), _RUN_KEY
    )


def summarize_failure_causes(
    catalog: DataFrame, recording: DataFrame, retry: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Count failed attempts, affected locations and locations recovered by a retry, per recorded run and cause.

    Dashboard runs request only the dashboard locations; other runs request the full catalog. Attempts after a
    location's first success are ignored. An expected attempt missing from the recording fails as ``unrecorded``.
    """
    fetch_key = [*_RUN_KEY, "ordinal"]
    cause = (
        when(col("timed_out"), "timeout")
        .when(isnull("http_status"), "no_answer")
        .when(col("http_status") != HTTP_OK, format_string("http_%d", "http_status"))
        .otherwise("bad_body")
    )
    fetches = (
        with_success_flag(recording, retry)
        .groupBy(*fetch_key)
        .agg(
            F.min(when(col("succeeded"), col("attempt"))).alias("success"),
            collect_set(
                when(~col("succeeded"), struct("attempt", cause.alias("cause")))
            ).alias("failures"),
        )
    )
    exploded_runs = inline(recording.agg(collect_set(struct(*_RUN_KEY))).scalar())
    requested = catalog.select("ordinal", "on_dashboard", exploded_runs).filter(
        "feed != 'dashboard' OR on_dashboard"
    )
    recorded_failure = get(
        F.filter("failures", lambda failure: failure["attempt"] == col("attempt")), 0
    )
    return (
        requested.join(disable_broadcast(fetches), fetch_key, "left")
        .withColumn("attempt", explode(lit(list(retry.attempts))))
        .filter(isnull("success") | (col("attempt") < col("success")))
        .withColumn("cause", coalesce(recorded_failure["cause"], lit("unrecorded")))
        .groupBy(*fetch_key, "cause", "success")
        .count()
        .groupBy(*_RUN_KEY, "cause")
        .agg(
            F.sum("count").alias("attempts"),
            count("*").alias("places"),
            count("success").alias("rescued"),
        )
    )


def _explode_breakdowns(counts: DataFrame) -> DataFrame:
    groups = expr(
        "stack(3, 'all', NULL, 'type', municipality_type, 'province', province)"
    )
    return counts.select("*", groups.alias("breakdown", "group_value"))


def _compute_success_rates(counts: DataFrame, run_key: Sequence[str]) -> DataFrame:
    aggregations = (
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("total", "succeeded")
    )
    return (
        counts.groupBy(*run_key, "breakdown", "group_value")
        .agg(*aggregations)
        .withColumn("failed", col("total") - col("succeeded"))
        .withColumn(
            "success_rate", round_float(try_divide("succeeded", "total") * 100, 1)
        )
    )
