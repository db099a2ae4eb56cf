"""Test paginated API scans using fake transports, without network access."""

import io
import urllib.error
from datetime import date
from unittest.mock import MagicMock, patch

import pytest

from tests.support import shop
from tillhouse.sources import pages
from tillhouse.sources.fetching import (
    FetchPolicy,
    KeepAliveTransport,
    PageFetcher,
    http_get,
)
from tillhouse.sources.live_api import scan_api, build_shop_pulls

NO_BACKOFF_POLICY = FetchPolicy(page_size=2, first_wait_seconds=0)


def scan(spark, collections, failures=None):
    pulls_df = build_shop_pulls(spark, "https://shop.example/", date(2025, 1, 6))
    return scan_api(
        pulls_df,
        shop.transport(collections, failures),
        NO_BACKOFF_POLICY,
        connections=3,
    )


def test_reads_each_page_once_in_order_despite_transient_failures(spark):
    products = [{"id": product_id} for product_id in range(4007)]
    requests_df = scan(
        spark,
        {"products": products},
        {("products", 0): [None, 503], ("products", 6): [429]},
    )

    records = (
        pages.extract_page_records(requests_df)
        .orderBy("page_skip", "page_index")
        .collect()
    )
    assert [record.record_id for record in records] == list(range(4007))
    product_pages = 2004
    empty_collections = 2
    failures = 3
    assert requests_df.count() == product_pages + empty_collections + failures
    assert [
        pull.complete for pull in pages.compute_pull_completeness(requests_df).collect()
    ] == [True] * 3


def test_pull_is_incomplete_when_page_retries_are_exhausted(spark):
    collections = dict.fromkeys(["products", "users", "carts"], [{"id": 1}] * 5)
    requests_df = scan(
        spark, collections, {("users", 2): [500] * 3, ("carts", 0): [None] * 3}
    )
    pulls = (
        pages.compute_pull_completeness(requests_df)
        .select("entity", "records", "complete")
        .collect()
    )
    assert sorted(pulls) == [
        ("carts", 0, False),
        ("products", 5, True),
        ("users", 3, False),
    ]


def test_retries_use_exponential_backoff_capped_at_ten_seconds():
    transport = MagicMock(return_value=(500, "down"))
    sleep = MagicMock()
    fetcher = PageFetcher(
        transport, FetchPolicy(attempts=7), log_schema=None, sleep=sleep
    )
    list(
        fetcher.requests_for(
            {"url": "https://shop.example/users?all=1", "page_skip": 300}
        )
    )
    assert [call.args[0] for call in sleep.call_args_list] == [0, 1, 2, 4, 8, 10, 10]
    transport.assert_called_with(
        "https://shop.example/users?all=1&limit=100&skip=300", 10
    )


def test_http_get_returns_status_and_raises_on_undecodable_response():
    rate_limit_error = urllib.error.HTTPError(
        "https://shop.example", 429, "Slow down", {}, None
    )
    valid_response = io.BytesIO("é".encode())
    undecodable_response = io.BytesIO(b"\xff")
    valid_response.status = undecodable_response.status = 200
    with patch(
        "urllib.request.urlopen",
        side_effect=[valid_response, rate_limit_error, undecodable_response],
    ):
        assert http_get("https://shop.example", 1) == (200, "é")
        assert http_get("https://shop.example", 1) == (429, "Slow down")
        with pytest.raises(ConnectionError):
            http_get("https://shop.example", 1)


def test_keep_alive_transport_reuses_connection_and_reconnects_after_failure():
    get = KeepAliveTransport()
    url = "https://shop.example/users?skip=0"
    response = MagicMock(status=200, read=lambda: "é".encode())
    outcomes = [
        response,
        response,
        ConnectionResetError(),
        response,
        TimeoutError(),
        response,
    ]
    with patch("http.client.HTTPSConnection") as mock_connection, patch(
        "urllib.request.getproxies", dict
    ):
        mock_connection.return_value.getresponse.side_effect = outcomes
        assert [get(url, 1), get(url, 1)] == [
            (200, "é")
        ] * 2 and mock_connection.call_count == 1
        assert get(url, 1) == (200, "é") and mock_connection.call_count == 2
        with pytest.raises(OSError):
            get(url, 1)
        assert get(url, 1) == (200, "é") and mock_connection.call_count == 3
    mock_connection.return_value.request.assert_called_with("GET", "/users?skip=0")


def test_url_can_be_overridden_per_entity(spark):
    url_overrides = {"carts": "https://orders.example/v2/baskets"}
    pulls_df = build_shop_pulls(
        spark, "https://shop.example", date(2025, 1, 6), url_overrides
    )
    default_urls = {
        entity: f"https://shop.example/{entity}" for entity in ("products", "users")
    }
    assert (
        dict(pulls_df.select("entity", "url").collect()) == default_urls | url_overrides
    )
