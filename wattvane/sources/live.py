"""Call the live APIs in parallel from the executors.

Credentials are read from the executor environment at request time. They never appear in a query plan or table.
"""

import json
import os
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote_plus, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from wattvane.errors import ConfigurationError
from wattvane.functions.dates import DateWindow
from wattvane.schemas import PAGE_KEY
from wattvane.sources.fetch import (
    ATTEMPT_SCHEMA,
    BAD_BODY,
    HTTP_ERROR,
    NO_REPLY,
    INVALID_JSON_REASON,
    OK,
    RetryPolicy,
)
from wattvane.sources.requests import DAILY_PAGE_LENGTH, FEEDS, WEATHER_PAGE_LENGTH


@dataclass(frozen=True)
class Endpoint:
    """URL, authentication and pagination settings for an API."""

    url: str
    credential_variable: str
    credential_header: str | None = None
    credential_parameter: str | None = None
    page_length: int | None = None
    total_path: str | None = None
    first_record_no: int = 0


# The public NOAA climate and EIA electricity APIs.
PUBLIC_ENDPOINTS = {
    "weather": Endpoint(
        "https://www.ncei.noaa.gov/cdo-web/api/v2/data",
        "NOAA_API_KEY",
        credential_header="token",
        page_length=WEATHER_PAGE_LENGTH,
        total_path="$.metadata.resultset.count",
        first_record_no=1,
    ),
    "daily": Endpoint(
        "https://api.eia.gov/v2/electricity/rto/daily-region-data/data/",
        "EIA_API_KEY",
        credential_header="X-Api-Key",
        page_length=DAILY_PAGE_LENGTH,
        total_path="$.response.total",
    ),
    "hourly": Endpoint(
        "https://api.eia.gov/series/", "EIA_API_KEY", credential_parameter="api_key"
    ),
}


def resolve_endpoints(overrides: Mapping[str, str]) -> dict[str, Endpoint]:
    """Return the public endpoints with per-feed URL overrides applied, for example to use a mirror."""
    if unknown := sorted(overrides.keys() - PUBLIC_ENDPOINTS.keys()):
        raise ConfigurationError(
            f"There is no service {', '.join(unknown)}; choose from {', '.join(PUBLIC_ENDPOINTS)}"
        )
    return PUBLIC_ENDPOINTS | {
        feed: replace(PUBLIC_ENDPOINTS[feed], url=url)
        for feed, url in overrides.items()
    }


class Attempt(NamedTuple):
    """A single attempt to fetch a page. ``fetched_at`` is in UTC."""

    attempt_no: int
    fetched_at: datetime
    outcome: str
    reason: str | None = None
    http_status: int | None = None
    payload: str | None = None
    elapsed_ms: int | None = None


def http_get(url: str, headers: Mapping[str, str], timeout_s: int) -> tuple[int, str]:
    """Return the status and body of a successful GET. Headers contain credentials, so they are dropped on redirect."""
    request = Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    with urlopen(request, timeout=timeout_s) as response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class LiveResponseSource:
    """Fetches responses from the live APIs, with at most ``connections`` concurrent requests per feed."""

    endpoints: Mapping[str, Endpoint] = field(default_factory=PUBLIC_ENDPOINTS.copy)
    policy: RetryPolicy = RetryPolicy()
    connections: int = 4
    pages_per_commit: int | None = 10_000
    get: Callable[[str, Mapping[str, str], int], tuple[int, str]] = http_get
    sleep: Callable[[float], None] = time.sleep

    def first_pages(self, requests: DataFrame) -> DataFrame:
        return requests.distinct().withColumn("page_offset", F.lit(0).cast("long"))

    def later_pages(self, requests: DataFrame, responses: DataFrame) -> DataFrame:
        """Derive the remaining pages from the first page's total record count so they can be fetched in parallel."""
        offsets = F.lit(None).cast("array<long>")
        for feed, endpoint in self.endpoints.items():
            if endpoint.page_length:
                page_size = F.lit(endpoint.page_length).cast("long")
                total = F.get_json_object("payload", endpoint.total_path).try_cast(
                    "long"
                )
                has_more_pages = (F.col("feed") == feed) & (total > page_size)
                offsets = F.when(
                    has_more_pages, F.sequence(page_size, total - 1, page_size)
                ).otherwise(offsets)
        pages = responses.select(
            "feed", "feed_key", F.explode(offsets).alias("page_offset")
        )
        return pages.join(requests.distinct(), ["feed", "feed_key"])

    def fetch(self, pages: DataFrame) -> DataFrame:
        attempts = pages.repartition(self.connections, *PAGE_KEY).mapInArrow(
            self._fetch_batches, ATTEMPT_SCHEMA
        )
        return attempts.withColumn(
            "response_id", F.xxhash64(*PAGE_KEY, "attempt_no", "fetched_at")
        )

    def _fetch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(ATTEMPT_SCHEMA)
        for batch in batches:
            for page in batch.to_pylist():
                window = DateWindow(page["start_date"], page["end_date"])
                attempts = self.call(
                    page["feed"], page["feed_key"], window, page["page_offset"]
                )
                yield pa.RecordBatch.from_pylist(
                    [page | attempt._asdict() for attempt in attempts], schema
                )

    def call(
        self, feed: str, key: str, window: DateWindow, offset: int
    ) -> list[Attempt]:
        """Request one page until it succeeds or retries are exhausted."""
        endpoint = self.endpoints[feed]
        credential = os.environ.get(endpoint.credential_variable)
        if not credential:
            return [
                Attempt(
                    0,
                    _utc_now(),
                    NO_REPLY,
                    f"{endpoint.credential_variable} is not set on the executor",
                )
            ]
        query = FEEDS[feed].query(key, window)
        if offset:
            query["offset"] = str(offset + endpoint.first_record_no)
        if endpoint.credential_parameter:
            query[endpoint.credential_parameter] = credential
        headers = (
            {endpoint.credential_header: credential}
            if endpoint.credential_header
            else {}
        )
        url = endpoint.url + ("&" if "?" in endpoint.url else "?") + urlencode(query)

        attempts = []
        for attempt_no, backoff_s in enumerate(self.policy.waits(), start=1):
            if backoff_s:
                self.sleep(backoff_s)
            fetched_at = _utc_now()
            start_time = time.monotonic()
            outcome, reason, status, body = self._try(url, headers)
            if body:
                # Redact the credential, since some APIs echo the request in the response.
                body = body.replace(credential, "***").replace(
                    quote_plus(credential), "***"
                )
            elapsed_ms = round(1000 * (time.monotonic() - start_time))
            attempts.append(
                Attempt(
                    attempt_no, fetched_at, outcome, reason, status, body, elapsed_ms
                )
            )
            if outcome == OK:
                break
        return attempts

    def _try(
        self, url: str, headers: Mapping[str, str]
    ) -> tuple[str, str | None, int | None, str | None]:
        """Return one request's outcome, reason, status and body. Omit exception messages, which may leak the URL."""
        try:
            status, body = self.get(url, headers, self.policy.timeout_s)
        except HTTPError as error:
            return HTTP_ERROR, f"HTTP {error.code}", error.code, None
        except (OSError, HTTPException, ValueError) as error:
            return NO_REPLY, type(error).__name__, None, None
        try:
            # json.loads accepts NaN and Infinity, which are invalid JSON. Parsing them with int rejects them.
            json.loads(body, parse_constant=int)
        except (ValueError, RecursionError):
            return BAD_BODY, INVALID_JSON_REASON, status, body
        return OK, None, status, body


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
