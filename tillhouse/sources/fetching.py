"""Executor-side page fetching with retries. This module is pickled by value."""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import urlsplit, urlunsplit

import pyarrow as pa

HTTP_OK = 200

# Takes a URL and a timeout in seconds. Returns (status, body) or raises OSError.
Transport = Callable[[str, float], tuple[int, str]]


@dataclass(frozen=True)
class FetchPolicy:
    """Pagination, timeout and retry settings. Retries use exponential backoff."""

    page_size: int = 100
    timeout_seconds: float = 10
    attempts: int = 3
    first_wait_seconds: float = 1
    longest_wait_seconds: float = 10

    def wait_before(self, attempt: int) -> float:
        """Return the backoff delay in seconds before the given attempt (1-based)."""
        if attempt < 2:
            return 0
        return min(
            self.first_wait_seconds * 2 ** (attempt - 2), self.longest_wait_seconds
        )


def http_get(url: str, timeout_seconds: float) -> tuple[int, str]:
    """Send a GET request on a new connection, following redirects and honoring proxy settings."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
            return response.status, response.read().decode()
    except urllib.error.HTTPError as exc:
        return exc.code, str(exc.reason)
    except (http.client.HTTPException, UnicodeDecodeError) as exc:
        raise ConnectionError(f"Garbled response from {url}") from exc


class KeepAliveTransport:
    """Default transport. Each task reuses one connection per host and reconnects if it drops."""

    def __init__(self) -> None:
        self._connections: dict[tuple[str, str], http.client.HTTPConnection] = {}

    def __call__(self, url: str, timeout_seconds: float) -> tuple[int, str]:
        scheme, host, path, query, _ = urlsplit(url)
        if scheme in urllib.request.getproxies():
            return http_get(url, timeout_seconds)
        conn_cls = (
            http.client.HTTPSConnection
            if scheme == "https"
            else http.client.HTTPConnection
        )
        cached_conn = self._connections.pop((scheme, host), None)
        conn = cached_conn or conn_cls(host, timeout=timeout_seconds)
        try:
            conn.request("GET", urlunsplit(("", "", path or "/", query, "")))
            response = conn.getresponse()
            status = response.status
            body = response.read().decode()
        except (OSError, http.client.HTTPException, UnicodeDecodeError) as exc:
            conn.close()
            # A server may close an idle connection at any time; don't count it as a failed attempt.
            if cached_conn and isinstance(exc, ConnectionError):
                return self(url, timeout_seconds)
            raise ConnectionError(f"No readable response from {url}") from exc
        self._connections[scheme, host] = conn
        return http_get(url, timeout_seconds) if 300 <= status < 400 else (status, body)


@dataclass(frozen=True)
class PageFetcher:
    """Fetches the pages listed in each Arrow batch and yields request log batches."""

    transport: Transport
    policy: FetchPolicy
    log_schema: pa.Schema
    sleep: Callable[[float], None] = time.sleep

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    list(self.requests_for(page)), self.log_schema
                )

    def requests_for(self, page: dict) -> Iterator[dict]:
        """Fetch a page with retries, yielding one log row per attempt, including failures."""
        separator = "&" if "?" in page["url"] else "?"
        url = f"{page['url']}{separator}limit={self.policy.page_size}&skip={page['page_skip']}"
        for attempt in range(1, self.policy.attempts + 1):
            self.sleep(self.policy.wait_before(attempt))
            requested_at = datetime.now(UTC).replace(tzinfo=None)
            start_time = time.monotonic()
            try:
                status, body = self.transport(url, self.policy.timeout_seconds)
            except OSError:
                status, body = None, None
            yield page | {
                "page_limit": self.policy.page_size,
                "attempt": attempt,
                "requested_at": requested_at,
                "elapsed_ms": int((time.monotonic() - start_time) * 1000),
                "http_status": status,
                "body": body,
            }
            if status == HTTP_OK:
                return
