"""Fetch pages with retries and log every attempt. The log stores response bodies, so it is also the landing table."""

import math
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattvane.schemas import FEED_RESPONSES, PAGE_KEY
from wattvane.sources.payloads import FIRST_ERROR_STATUS, is_successful_response
from wattvane.sources.versioned import VersionedTable
from wattvane.workspace import pin, releasing_pins

# Possible outcomes of a fetch attempt.
OK = "ok"
NO_REPLY = "no_reply"
HTTP_ERROR = "http_error"
BAD_BODY = "bad_body"
INVALID_JSON_REASON = "the body is not one JSON value"
ATTEMPT_SCHEMA = (
    StructType(list(FEED_RESPONSES)).add("outcome", "string").add("reason", "string")
)


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts per page, request timeout and initial backoff, which doubles on each retry."""

    max_attempts: int = 3
    first_wait_s: int = 1
    timeout_s: int = 30

    def waits(self) -> list[int]:
        """Return the backoff in seconds before each attempt."""
        return [
            0,
            *(self.first_wait_s << retry for retry in range(self.max_attempts - 1)),
        ]

    def total_wait(self, attempt_count: Column) -> Column:
        """Return the cumulative backoff in seconds for ``attempt_count`` attempts."""
        return (
            self.first_wait_s * (F.pow(2, F.greatest(attempt_count - 1, F.lit(0))) - 1)
        ).cast("int")


class ResponseSource(Protocol):
    """A source of API responses, either live or recorded."""

    policy: RetryPolicy
    # Commit batch size, which limits refetching after an interrupted run. ``None`` if refetching is free.
    pages_per_commit: int | None

    def first_pages(self, requests: DataFrame) -> DataFrame:
        """Return the distinct pages known for these requests before any fetch."""

    def later_pages(
        self, requests: DataFrame, responses: DataFrame
    ) -> DataFrame | None:
        """Return the remaining pages based on the initial responses, or ``None`` if ``first_pages`` was complete."""

    def fetch(self, pages: DataFrame) -> DataFrame:
        """Return one ``ATTEMPT_SCHEMA`` row per attempt. Pages that cannot be requested get attempt 0 and never raise."""


@dataclass(frozen=True)
class RecordedResponseSource:
    """Replays a table of responses, one row per page and attempt, without backoff delays."""

    responses: DataFrame
    policy: RetryPolicy = RetryPolicy()
    pages_per_commit: int | None = None

    def all_pages(self) -> DataFrame:
        return self.responses.select(*PAGE_KEY).distinct()

    def first_pages(self, requests: DataFrame) -> DataFrame:
        recorded = self.responses.select(*PAGE_KEY).join(
            requests, ["feed", "feed_key"], "left_semi"
        )
        return (
            requests.select("feed", "feed_key", F.lit(0).alias("page_offset"))
            .unionByName(recorded)
            .distinct()
        )

    def later_pages(self, requests: DataFrame, responses: DataFrame) -> None:
        return None

    def fetch(self, pages: DataFrame) -> DataFrame:
        """Select the attempts to replay using only their outcomes, then join the payloads back in."""
        attempt_key = [*PAGE_KEY, "attempt_no"]
        status = F.col("http_status")
        failure = F.when(status < FIRST_ERROR_STATUS, BAD_BODY).when(
            status.isNotNull(), HTTP_ERROR
        )
        outcome = F.when(is_successful_response(), OK).otherwise(failure)
        first_success = F.min(F.when(F.col("outcome") == OK, F.col("attempt_no"))).over(
            Window.partitionBy(*PAGE_KEY)
        )
        attempt_numbers = F.sequence(F.lit(1), F.lit(self.policy.max_attempts))
        replayed = pin(
            pages.select(*PAGE_KEY, F.explode(attempt_numbers).alias("attempt_no"))
            .join(
                self.responses.withColumn("outcome", outcome).drop("payload"),
                attempt_key,
                "left",
            )
            .withColumn(
                "last_attempt",
                F.coalesce(first_success, F.lit(self.policy.max_attempts)),
            )
            .filter(F.col("attempt_no") <= F.col("last_attempt"))
            .fillna(NO_REPLY, "outcome")
        )
        with_payload = self.responses.select(*attempt_key, "payload").join(
            replayed.filter(status.isNotNull()), attempt_key
        )
        reason = (
            F.when(F.col("outcome") == NO_REPLY, "no reply was recorded")
            .when(F.col("outcome") == HTTP_ERROR, F.format_string("HTTP %d", status))
            .when(F.col("outcome") == BAD_BODY, INVALID_JSON_REASON)
        )
        attempts = with_payload.unionByName(
            replayed.filter(status.isNull()), allowMissingColumns=True
        )
        return attempts.withColumn("reason", reason).select(*ATTEMPT_SCHEMA.names)


def filter_successful_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.filter(F.col("outcome") == OK)


def fetch_payloads(
    requests: DataFrame,
    source: ResponseSource,
    log: VersionedTable,
    part: str = "pages",
) -> DataFrame:
    """Fetch all pages and return the last attempt for each. Requests shared by several sites are deduplicated."""
    initial = fetch_pages(source.first_pages(requests), source, log, part)
    remaining = source.later_pages(requests, filter_successful_attempts(initial))
    return (
        initial
        if remaining is None
        else initial.unionByName(fetch_pages(remaining, source, log, part))
    )


def fetch_pages(
    pages: DataFrame, source: ResponseSource, log: VersionedTable, part: str = "pages"
) -> DataFrame:
    """Fetch pages, append all attempts to the given ``part`` of the log, and return the last attempt per page.

    Results are read back from the log so downstream recomputation cannot repeat an API call. Pages that already
    succeeded in this part are skipped; previously failed pages are retried.
    """
    last_attempts = []
    if log.has_part(part):
        already_fetched = filter_successful_attempts(log.read([part]))
        last_attempts.append(already_fetched.join(pages, PAGE_KEY, "left_semi"))
        pages = pages.join(already_fetched, PAGE_KEY, "left_anti")
    attempt_no = F.col("attempt_no")
    succeeded = F.col("outcome") == OK
    retry_columns = {
        "wait_s": F.get(F.lit([0, *source.policy.waits()]), attempt_no),
        "gave_up": ~succeeded & attempt_no.isin(0, source.policy.max_attempts),
    }
    with releasing_pins():
        for batch in _split_into_batches(pages, source.pages_per_commit):
            logged = log.append(
                source.fetch(batch).withColumns(retry_columns), part=part
            )
            last_attempts.append(logged.filter(succeeded | F.col("gave_up")))
    return reduce(DataFrame.unionByName, last_attempts)


def summarize_page_outcomes(last_attempts: DataFrame, policy: RetryPolicy) -> DataFrame:
    """Return each page's attempt count and total backoff, plus the response ID and payload length on success."""
    succeeded = F.col("outcome") == OK
    return last_attempts.select(
        *PAGE_KEY,
        F.col("attempt_no").alias("attempts"),
        succeeded.alias("succeeded"),
        policy.total_wait(F.col("attempt_no")).alias("backoff_s"),
        F.when(succeeded, F.col("response_id")).alias("response_id"),
        F.when(succeeded, F.length("payload").cast("long")).alias("payload_chars"),
    )


def _split_into_batches(pages: DataFrame, batch_size: int | None) -> list[DataFrame]:
    """Hash-partition pages into batches of about ``batch_size``. Each batch reads only its own partition directory."""
    if batch_size is None:
        return [pages]
    num_batches = max(1, math.ceil(pages.count() / batch_size))
    partitioned = pin(
        pages.withColumn("wave", F.pmod(F.xxhash64(*PAGE_KEY), num_batches)).hint(
            "rebalance", "wave"
        ),
        split_by="wave",
    )
    return [
        partitioned.filter(F.col("wave") == batch_id) for batch_id in range(num_batches)
    ]
