"""HTTP client for the remote price service. Requests run in parallel on the executors."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, format_string, timestamp_micros

from pricetide.workspace import register_pickle_by_value

# API endpoint paths and the quote currency for price requests.
COIN_LIST_PATH = "/coins/list"
PRICE_RANGE_PATH = "/coins/%s/market_chart/range"
QUOTE_CURRENCY = "USD"

# Request Timeout and Too Many Requests are the only retryable 4xx statuses.
TRANSIENT_CLIENT_ERRORS = (408, 429)

_CALLS_PER_BATCH = 200
_RESULT_SCHEMA = pa.schema(
    [("fetched_us", pa.int64()), ("http_status", pa.int32()), ("body", pa.utf8())]
)


class Reply(NamedTuple):
    """The result of one request attempt. ``status`` is ``None`` if no response was received."""

    status: int | None
    body: str | None
    retry_after_s: float = 0.0


def http_get(url: str, headers: Mapping[str, str], timeout_s: float) -> Reply:
    """Send one GET request. HTTP error statuses are returned; only connection failures raise."""
    request = urllib.request.Request(url)
    for name, value in headers.items():
        # Headers contain the API key, which must not be forwarded on a redirect to another host.
        request.add_unredirected_header(name, value)
    try:
        response = urllib.request.urlopen(request, timeout=timeout_s)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        body = response.read().decode("utf-8", errors="replace")
        retry_after = response.headers.get("Retry-After", "")
        return Reply(
            response.status,
            body,
            float(retry_after) if retry_after.isdecimal() else 0.0,
        )


@dataclass(frozen=True)
class PriceService:
    """Connection, rate limit and retry settings for the price service.

    ``calls_per_second`` is the rate limit for the whole job, including retries, and is split
    evenly across ``connections`` tasks. ``history_days`` is the service's maximum lookback, if it
    has one.
    """

    base_url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    calls_per_second: float = 0.5
    connections: int = 4
    timeout_s: float = 30.0
    attempts: int = 4
    first_backoff_s: float = 2.0
    longest_backoff_s: float = 120.0
    history_days: int | None = None
    transport: Callable[[str, Mapping[str, str], float], Reply] = http_get

    def __post_init__(self) -> None:
        if (
            min(self.calls_per_second, self.connections, self.timeout_s, self.attempts)
            <= 0
        ):
            raise ValueError(
                "The rate, connections, timeout and attempts must be positive."
            )


class RateLimitedClient:
    """Per-task client that throttles requests and retries transient failures with backoff."""

    def __init__(self, service: PriceService) -> None:
        self._service = service
        self._interval_s = service.connections / service.calls_per_second
        self._next_call_at = time.monotonic()

    def get(self, resource: str) -> Reply:
        """Return the first non-retryable response, or the last one if retries are exhausted."""
        service = self._service
        for attempt in range(service.attempts):
            response = self._attempt(service.base_url.rstrip("/") + resource)
            if not _is_transient(response.status):
                break
            backoff_s = max(
                response.retry_after_s, service.first_backoff_s * 2**attempt
            )
            retry_at = time.monotonic() + min(backoff_s, service.longest_backoff_s)
            self._next_call_at = max(self._next_call_at, retry_at)
        return response

    def _attempt(self, url: str) -> Reply:
        wait_s = self._next_call_at - time.monotonic()
        if wait_s > 0:
            time.sleep(wait_s)
        self._next_call_at = time.monotonic() + self._interval_s
        try:
            return self._service.transport(
                url, self._service.headers, self._service.timeout_s
            )
        except (OSError, HTTPException):
            return Reply(None, None)


def _is_transient(status: int | None) -> bool:
    return status is None or status in TRANSIENT_CLIENT_ERRORS or status >= 500


def price_range_resource() -> Column:
    """Build the request path and query string for ``coin_id`` from ``from_s`` to ``to_s``."""
    return format_string(
        f"{PRICE_RANGE_PATH}?vs_currency={QUOTE_CURRENCY}&from=%d&to=%d",
        expr("replace(url_encode(coin_id), '+', '%20')"),
        "from_s",
        "to_s",
    )


def call_service(requests_df: DataFrame, service: PriceService) -> DataFrame:
    """Fetch each row's ``resource``, adding ``fetched_at``, ``http_status`` and ``body``.

    Failed requests are returned as rows, so one coin cannot fail the job. Every action on the
    result repeats the requests, so write it once and read from the stored copy.
    """
    register_pickle_by_value()

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = RateLimitedClient(service)
        for batch in batches:
            for start in range(0, batch.num_rows, _CALLS_PER_BATCH):
                chunk = batch.slice(start, _CALLS_PER_BATCH)
                responses = map(client.get, chunk["resource"].to_pylist())
                results = [
                    (time.time_ns() // 1000, resp.status, resp.body)
                    for resp in responses
                ]
                for column, values in zip(_RESULT_SCHEMA, zip(*results)):
                    chunk = chunk.append_column(column, pa.array(values, column.type))
                yield chunk

    schema = (
        f"{requests_df.schema.toDDL()}, fetched_us bigint, http_status int, body string"
    )
    return (
        requests_df.repartition(service.connections)
        .mapInArrow(fetch_partition, schema)
        .withColumn("fetched_at", timestamp_micros("fetched_us"))
        .drop("fetched_us")
    )
