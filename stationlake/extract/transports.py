"""Transports that execute requests against the live API or replay recorded responses.

A transport turns requests (ordinal, query) into a log with one row per attempt. All downstream steps,
from selecting the successful attempt to landing it, are the same for every transport.
"""

import http.client
import json
import math
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from itertools import batched
from typing import NamedTuple, Protocol

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, inline, lit, pmod, struct, xxhash64

from stationlake.extract.runs import FetchRun
from stationlake.functions.clock import Clock, make_system_clock
from stationlake.sources.storage import materialize, create_scratch_folder

ATTEMPT_SCHEMA = "ordinal bigint, attempt int, timed_out boolean, http_status int, responded_at timestamp_ntz, reply string"
HTTP_OK = 200

# Responses can be large, so each task yields them to Spark in small batches.
_ATTEMPTS_PER_BATCH = 64


class Attempt(NamedTuple):
    """One row of ``ATTEMPT_SCHEMA``."""

    ordinal: int
    attempt: int
    timed_out: bool
    http_status: int | None
    responded_at: datetime
    reply: str | None


class Transport(Protocol):
    """Interface for executing requests."""

    def attempts(self, requests: DataFrame, run: FetchRun) -> DataFrame:
        """Return ``ATTEMPT_SCHEMA`` rows for these requests. An attempt without a row counts as failed."""


@dataclass(frozen=True)
class RecordedTransport:
    """Replays responses from a table of recorded attempts, which also has ``feed`` and ``run_date`` columns."""

    recording: DataFrame

    def attempts(self, requests: DataFrame, run: FetchRun) -> DataFrame:
        """Return this run's recorded attempts for the requested locations, deduplicated before the shuffle."""
        matches_run = (col("feed") == run.feed) & (col("run_date") == run.run_date)
        return (
            self.recording.where(matches_run & col("attempt").isin(*run.retry.attempts))
            .groupBy("ordinal")
            .agg(collect_set(struct(*Attempt._fields[1:])).alias("attempts"))
            .join(requests, "ordinal", "left_semi")
            .select("ordinal", inline("attempts"))
        )


def http_get(url: str, timeout_s: float) -> tuple[int, str]:
    """GET ``url`` and return (status, body). Raises ``TimeoutError`` or another ``OSError`` if there is no response."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as response:
            return response.status, response.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as http_error:
        return http_error.code, str(http_error.reason)
    except urllib.error.URLError as error:
        if isinstance(error.reason, TimeoutError):
            raise error.reason from error
        raise
    except http.client.HTTPException as error:
        raise ConnectionError(str(error)) from error


@dataclass(frozen=True)
class HttpTransport:
    """Calls the live API from ``connections`` concurrent tasks.

    ``endpoints`` maps each feed to its URL. Connections are staggered, including across waves, so requests are
    rate limited to ``rate`` locations per second regardless of cluster size. Responses are timestamped by
    ``clock``, which defaults to the system clock in the run's time zone.

    Requests are sent in sequential waves of about ``wave_size``, and each wave's responses are persisted before
    the next starts. Losing an executor therefore repeats only its share of one wave, not hours of throttled requests.
    """

    endpoints: Mapping[str, str]
    connections: int = 4
    rate: float = 2.0
    wave_size: int = 4_000
    get: Callable[[str, float], tuple[int, str]] = http_get
    sleep: Callable[[float], None] = time.sleep
    clock: Clock | None = None

    def attempts(self, requests: DataFrame, run: FetchRun) -> DataFrame:
        """Send the requests eagerly and return the persisted attempt log."""
        if run.feed not in self.endpoints:
            raise ValueError(f"No endpoint is configured for the {run.feed} feed")

        def send_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            pending = (
                request
                for batch in batches
                for request in zip(batch["ordinal"], batch["query"])
            )
            partition_id = TaskContext.get().partitionId()
            for attempts in batched(
                self.send_in_turn(pending, run, partition_id), _ATTEMPTS_PER_BATCH
            ):
                yield pd.DataFrame(attempts, columns=Attempt._fields).astype(
                    {"http_status": "Int32"}
                )

        spark = requests.sparkSession
        num_waves = math.ceil(requests.count() / self.wave_size)
        wave_id = pmod(xxhash64("ordinal"), lit(max(num_waves, 1)))
        queue = materialize(
            requests.withColumn("wave", wave_id).orderBy("wave"), "requests"
        )
        log_dir = create_scratch_folder(spark, "attempts")
        for wave in range(num_waves):
            wave_log = (
                queue.where(col("wave") == wave)
                .repartition(self.connections)
                .mapInPandas(send_partition, ATTEMPT_SCHEMA)
            )
            wave_log.write.mode("append").parquet(log_dir)
        return spark.read.schema(ATTEMPT_SCHEMA).parquet(log_dir)

    def send_in_turn(
        self,
        requests: Iterable[tuple[int, str]],
        run: FetchRun,
        connection_index: int = 0,
    ) -> Iterator[Attempt]:
        """Send one connection's requests with rate limiting, retrying each until it succeeds or runs out of attempts."""
        for index, (ordinal, query) in enumerate(requests):
            self.sleep(
                (self.connections if index else connection_index + 1) / self.rate
            )
            for attempt_number in run.retry.attempts:
                attempt = self._try_once(ordinal, attempt_number, query, run)
                yield attempt
                if attempt.http_status == HTTP_OK and _is_json_object(attempt.reply):
                    break
                self.sleep(run.retry.wait_seconds(attempt_number, attempt.timed_out))

    def _try_once(
        self, ordinal: int, attempt_number: int, query: str, run: FetchRun
    ) -> Attempt:
        timed_out, status, body = False, None, None
        try:
            status, body = self.get(
                f"{self.endpoints[run.feed]}?{query}", run.timeout_s
            )
        except OSError as error:
            timed_out = isinstance(error, TimeoutError)
        clock = self.clock or make_system_clock(run.time_zone)
        return Attempt(ordinal, attempt_number, timed_out, status, clock(), body)


def _is_json_object(text: str) -> bool:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False
