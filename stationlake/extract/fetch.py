"""Fetch weather for a set of locations and reduce the attempts to one outcome per location."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from stationlake.extract.runs import FetchRun, RetryPolicy
from stationlake.extract.transports import HTTP_OK, Transport
from stationlake.functions.json_text import with_parsed_json
from stationlake.operators.combine import disable_broadcast


def limit_catalog(catalog: DataFrame, sample_size: int | None) -> DataFrame:
    """Return the first ``sample_size`` catalog entries for a trial run. None or 0 means no limit."""
    return catalog.orderBy("ordinal").limit(sample_size) if sample_size else catalog


def with_success_flag(attempts: DataFrame, retry: RetryPolicy) -> DataFrame:
    """Keep the attempts that the retry policy allows and add ``succeeded``: a timely HTTP 200 with a JSON object."""
    allowed = attempts.filter(col("attempt").isin(*retry.attempts))
    is_http_ok = ~col("timed_out") & col("http_status").eqNullSafe(HTTP_OK)
    parsed = with_parsed_json(
        allowed.withColumn("reply", when(is_http_ok, col("reply"))), "reply"
    )
    return parsed.select(*attempts.columns, col("is_object").alias("succeeded"))


def fetch(locations: DataFrame, run: FetchRun, transport: Transport) -> DataFrame:
    """Return each location with the outcome of its fetch, which stops at the first successful attempt.

    Adds ``succeeded``, ``attempts``, ``wait_seconds`` (the total backoff for failed attempts) and, on
    success, ``fetched_at`` and ``reply``.
    """
    attempts = with_success_flag(
        transport.attempts(run.requests(locations), run), run.retry
    )
    successful_attempt = when(col("succeeded"), col("attempt"))
    outcomes = attempts.groupBy("ordinal").agg(
        min_by(struct("attempt", "responded_at", "reply"), successful_attempt).alias(
            "success"
        ),
        collect_set(when(col("timed_out"), col("attempt"))).alias("timeouts"),
    )
    return locations.join(disable_broadcast(outcomes), "ordinal", "left").select(
        *locations.columns,
        isnotnull("success").alias("succeeded"),
        coalesce("success.attempt", lit(run.retry.attempts[-1])).alias("attempts"),
        sum(
            _backoff_seconds(attempt, run.retry) for attempt in run.retry.attempts
        ).alias("wait_seconds"),
        col("success.responded_at").alias("fetched_at"),
        "success.reply",
    )


def _backoff_seconds(attempt: int, retry: RetryPolicy) -> Column:
    return (
        when(col("success.attempt") <= attempt, 0)
        .when(
            array_contains("timeouts", attempt),
            retry.wait_seconds(attempt, timed_out=True),
        )
        .otherwise(retry.wait_seconds(attempt, timed_out=False))
    )
