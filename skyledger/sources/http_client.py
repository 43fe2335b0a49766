"""Executor-side HTTP client that sends concurrent GET requests, one per row."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from http.client import HTTPException
from urllib.error import HTTPError, URLError
from urllib.request import urlopen

import pyarrow as pa

from skyledger.session import runs_on_executors

TIMEOUT_SECONDS = 30

# Takes a URL and a timeout, and returns (status, body) or raises.
Transport = Callable[[str, float], tuple[int, str]]

_MAX_BUFFERED_RESPONSES = 256
_RESPONSE_FIELDS = [
    pa.field("received_at", pa.timestamp("us")),
    pa.field("http_status", pa.int32()),
    pa.field("error_kind", pa.string()),
    pa.field("body", pa.string()),
]


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return its status and body, even for HTTP errors. This is the default transport."""
    try:
        with urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except HTTPError as http_error:
        with http_error:
            return http_error.code, http_error.read().decode("utf-8", errors="replace")


def _classify_error(error: BaseException | str) -> str:
    if isinstance(error, URLError):
        return _classify_error(error.reason)
    if isinstance(error, TimeoutError):
        return "timeout"
    if isinstance(error, OSError):
        return "connection"
    return "decoding" if isinstance(error, UnicodeError) else "request"


def attempt_once(
    url: str, transport: Transport
) -> tuple[datetime, int | None, str | None, str | None]:
    """Send one request and return its UTC completion time, status, error kind and body."""
    status = error_kind = body = None
    try:
        status, body = transport(url, TIMEOUT_SECONDS)
    except (OSError, HTTPException, ValueError) as error:
        error_kind = _classify_error(error)
    return datetime.now(timezone.utc).replace(tzinfo=None), status, error_kind, body


@runs_on_executors
def attempt_all(
    batches: Iterator[pa.RecordBatch], transport: Transport, threads: int
) -> Iterator[pa.RecordBatch]:
    """Request each row's ``url`` once and append the response columns."""
    with ThreadPoolExecutor(threads) as pool:
        for batch in batches:
            for offset in range(0, batch.num_rows, _MAX_BUFFERED_RESPONSES):
                chunk = batch.slice(offset, _MAX_BUFFERED_RESPONSES)
                responses = pool.map(
                    lambda url: attempt_once(url, transport), chunk["url"].to_pylist()
                )
                for field, values in zip(_RESPONSE_FIELDS, zip(*responses)):
                    chunk = chunk.append_column(field, pa.array(values, field.type))
                yield chunk
