"""Tests for price fetching with a stubbed transport. Hosts, API keys and responses are fake."""

import email.message
import io
import urllib.error
import urllib.response
from unittest import mock

import pytest

from pricetide import schemas
from pricetide.jobs.fetch import fetch_prices
from pricetide.sources import live, price_service
from pricetide.sources.price_service import (
    RateLimitedClient,
    PriceService,
    Reply,
    http_get,
)
from tests.support import assert_rows_equal, timestamp_at, day, create_df, epoch_ms_at

BASE_URL = "https://prices.invalid"
OK_REPLY = Reply(200, "fine")


@pytest.fixture
def call_times(monkeypatch):
    """Return a helper that sends mocked requests using a fake clock that advances only on sleep."""
    now = [0.0]
    clock = mock.Mock(
        monotonic=lambda: now[-1], sleep=lambda delay_s: now.append(now[-1] + delay_s)
    )
    monkeypatch.setattr(price_service, "time", clock)

    def send_requests(
        num_calls: int, outcomes: list, **settings
    ) -> tuple[list[Reply], list[float]]:
        request_times = []
        mock_send = mock.Mock(side_effect=outcomes)

        def transport(url, headers, timeout_s):
            request_times.append(now[-1])
            return mock_send()

        client = RateLimitedClient(
            PriceService(BASE_URL, transport=transport, **settings)
        )
        return [client.get("/x") for _ in range(num_calls)], request_times

    return send_requests


def test_rate_limit_is_divided_across_connections(call_times):
    assert call_times(3, [OK_REPLY] * 3, calls_per_second=2, connections=6) == (
        [OK_REPLY] * 3,
        [0, 3, 6],
    )


def test_transient_failures_are_retried_with_backoff(call_times):
    outcomes = [
        TimeoutError(),
        Reply(503, ""),
        Reply(429, "", retry_after_s=30),
        OK_REPLY,
    ]
    assert call_times(1, outcomes, calls_per_second=100) == ([OK_REPLY], [0, 2, 6, 36])


def test_attempts_and_backoff_are_capped(call_times):
    throttled_reply = Reply(429, "", retry_after_s=9999)
    settings = {"calls_per_second": 100, "attempts": 2, "longest_backoff_s": 10}
    assert call_times(1, [throttled_reply] * 5, **settings) == (
        [throttled_reply],
        [0, 10],
    )


def test_permanent_failure_is_not_retried(call_times):
    assert call_times(1, [Reply(404, ""), OK_REPLY]) == ([Reply(404, "")], [0])


def test_limits_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        PriceService(BASE_URL, attempts=0)


def test_http_get_sends_headers_and_converts_http_errors_to_replies():
    headers = email.message.Message()
    headers["Retry-After"] = "7"
    responses = [
        urllib.response.addinfourl(io.BytesIO("é".encode()), {}, BASE_URL, 200),
        urllib.error.HTTPError(BASE_URL, 429, "busy", headers, io.BytesIO(b"later")),
    ]
    with mock.patch("urllib.request.urlopen", side_effect=responses) as urlopen:
        replies = [http_get(BASE_URL, {"X-key": "made-up"}, 5) for _ in responses]
    assert replies == [Reply(200, "é"), Reply(429, "later", 7)]
    assert urlopen.call_args.args[0].get_header("X-key") == "made-up"
    assert urlopen.call_args.kwargs == {"timeout": 5}


@pytest.mark.parametrize("wave_s", [600, 0.001])
def test_fetch_deduplicates_requests_and_retries_only_failures_on_rerun(
    spark, lake, tmp_path, monkeypatch, wave_s
):
    monkeypatch.setattr("pricetide.jobs.fetch.WAVE_S", wave_s)
    request_log = tmp_path / "calls.txt"

    def transport(url, headers, timeout_s):
        with open(request_log, "a") as file:
            file.write(f"{url}\n")
        if "/down/" in url:
            raise ConnectionError
        return Reply(200, '{"prices":[]}')

    service = PriceService(
        BASE_URL, calls_per_second=1000, attempts=1, transport=transport
    )
    runs = [
        (1, 1, timestamp_at(0), "2024-03-01", "['a', 'down']"),
        (2, 2, timestamp_at(0), "2024-3-1", "['a']"),
    ]
    runs = create_df(
        spark, schemas.LOAD_RUNS, [*runs, (3, 2, timestamp_at(0), "today", "['a']")]
    )
    request = (1, "b /?", "2024-2-28", "2024-3-2", timestamp_at(0))
    requests_df = create_df(spark, schemas.BACKFILL_REQUESTS, [request])
    for _ in range(2):
        responses_df = fetch_prices(lake, service, runs, requests_df)

    query = "market_chart/range?vs_currency=USD&from=1709078400&to=1709337600"
    expected_urls = [
        f"{BASE_URL}/coins/{coin}/{query}"
        for coin in ("a", "b%20%2F%3F", "down", "down")
    ]
    assert sorted(request_log.read_text().split()) == expected_urls
    assert_rows_equal(
        responses_df.select("run_id", "request_id", "coin_id", "http_status"),
        [(1, None, "a", 200), (2, None, "a", 200), (None, 1, "b /?", 200)]
        + [(1, None, "down", None)] * 2,
    )
    assert responses_df.select("response_id").distinct().count() == 5


def test_fetch_skips_invalid_and_previously_rejected_requests(spark, lake):
    def transport(url, headers, timeout_s):
        return Reply(404, '{"error":"refused"}')

    service = PriceService(
        BASE_URL, calls_per_second=1000, history_days=30, transport=transport
    )
    lake.fill(catalog=create_df(spark, schemas.COIN_CATALOG, [("a", None, None)]))
    rows = [(1, "a", "2024-5-2"), (2, "a", "2024-5-1"), (3, "b", "2024-5-2")]
    requests_df = create_df(
        spark,
        schemas.BACKFILL_REQUESTS,
        [(*row, "2024-6-1", timestamp_at(0)) for row in rows],
    )
    for retry_refused, expected_calls in ((False, 1), (False, 1), (True, 2)):
        responses_df = fetch_prices(
            lake, service, requests=requests_df, retry_refused=retry_refused
        )
        assert_rows_equal(responses_df.select("request_id"), [(1,)] * expected_calls)
    invalid_df = lake["invalid_requests"].read().select("request_id", "problem")
    assert_rows_equal(invalid_df, [(2, "too_old"), (3, "unknown_coin")])


def test_service_can_be_read_without_a_lake(spark):
    def transport(url, headers, timeout_s):
        if url.endswith("/coins/list"):
            return Reply(200, '[{"id":"a","name":"Coin A"}]')
        if url.endswith(
            "/a/market_chart/range?vs_currency=USD&from=1717200000&to=1717286400"
        ):
            return Reply(200, '{"prices":[[1717200000000,1.5]]}')
        return Reply(404, '{"error":"no such coin"}')

    service = PriceService(BASE_URL, calls_per_second=1000, transport=transport)
    assert_rows_equal(live.coin_list(spark, service), [("a", None, "Coin A")])
    history_df = live.fetch_price_history(spark, service, ["a", "a"], day(1), day(2))
    assert_rows_equal(history_df, [("a", epoch_ms_at(0), day(1), 1.5)])
    with pytest.raises(
        live.InvalidResponseError, match="b: no_prices, HTTP status 404"
    ):
        live.fetch_price_history(spark, service, ["a", "b"], day(1), day(2))
