"""Executor-side API client that sends rate-limited, authenticated requests from Spark tasks."""

import gzip
import itertools
import json
import os
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from time import monotonic, sleep

import pyarrow as pa

Response = tuple[int | None, str | None]
"""An HTTP status and body; both are None if no response was received."""
Transport = Callable[[str, Mapping[str, str], float], Response]
"""A callable that sends one GET request, given its URL, headers and timeout."""

_ROWS_PER_BATCH = 1_000


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> Response:
    """Send a GET request (the default transport). HTTP error statuses are returned, not raised."""
    request = urllib.request.Request(url)
    for name, value in headers.items():
        # A redirect must not leak the token to another host.
        request.add_unredirected_header(name, value)
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class Api:
    """Connection and rate limit settings for the web API.

    The bearer token is read on each executor from the environment variable `token_variable`, so it
    never appears in a plan or a log. `requests_per_second` is a cluster-wide limit, split evenly
    across the `connections` tasks of a fetch. Documents are fetched and landed in batches of
    `ids_per_step`.
    """

    base_url: str
    token_variable: str | None = "REELHOUSE_API_TOKEN"
    language: str = "pt-BR"
    requests_per_second: float = 10.0
    connections: int = 4
    ids_per_step: int = 5_000
    timeout: float = 10.0
    retry_delay: float = 10.0
    transport: Transport = http_get
    sleep: Callable[[float], None] = sleep


class Connection:
    """Per-task API client that enforces its share of the `Api` rate limit."""

    def __init__(self, api: Api):
        self._api = api
        self._ready_at = 0.0
        self._headers = {"Accept": "application/json"}
        if api.token_variable:
            if api.token_variable not in os.environ:
                raise RuntimeError(
                    f"Set {api.token_variable} in the executors' environment"
                )
            self._headers["Authorization"] = f"Bearer {os.environ[api.token_variable]}"

    def get(self, path: str, pause: float = 0.0) -> Response:
        """Request `path` within the rate limit, delaying the next request by at least `pause` seconds."""
        api = self._api
        if (wait_seconds := self._ready_at - monotonic()) > 0:
            api.sleep(wait_seconds)
        self._ready_at = monotonic() + max(
            pause, api.connections / api.requests_per_second
        )
        try:
            return api.transport(api.base_url + path, self._headers, api.timeout)
        except (OSError, HTTPException):
            return None, None

    def document(self, request: dict) -> Iterator[dict]:
        """Fetch a document, yielding one row per attempt. Retry once after a delay if throttled."""
        attempt = request.get("first_attempt", 1)
        status, body = self.get(request["request_path"])
        yield {**request, "attempt": attempt, "http_status": status, "body": body}
        if status == HTTPStatus.TOO_MANY_REQUESTS:
            self._api.sleep(self._api.retry_delay)
            status, body = self.get(request["request_path"])
            yield {
                **request,
                "attempt": attempt + 1,
                "http_status": status,
                "body": body,
            }

    def pages(self, request: dict) -> Iterator[dict]:
        """Yield the requested page and, if the request sets `read_on`, all subsequent pages."""
        for page in itertools.count(request["page"]):
            status, body = self.get(
                f"{request['request_path']}&page={page}", request["pause"]
            )
            yield {**request, "page": page, "http_status": status, "body": body}
            if not request["read_on"] or status != HTTPStatus.OK:
                return
            if not _has_next_page(body, page, request["stop_if_empty"]):
                return


def make_request_mapper(
    api: Api, method: Callable[[Connection, dict], Iterator[dict]], schema: pa.Schema
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that calls a `Connection` method for each request row."""

    def send_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connection = Connection(api)
        requests = (request for batch in batches for request in batch.to_pylist())
        return _to_record_batches(
            (row for request in requests for row in method(connection, request)), schema
        )

    return send_requests


def make_download_mapper(
    timeout: float, schema: pa.Schema
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that streams the lines of the gzip file at each row's `url`."""

    def stream_lines(file: dict) -> Iterator[dict]:
        with urllib.request.urlopen(file["url"], timeout=timeout) as response:
            for line in gzip.open(response, "rt", encoding="utf-8", newline="\n"):
                yield {**file, "json_line": line.rstrip("\r\n")}

    def download(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (file for batch in batches for file in batch.to_pylist())
        return _to_record_batches(
            (line for file in files for line in stream_lines(file)), schema
        )

    return download


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in itertools.batched(rows, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), schema)


def _has_next_page(body: str | None, page: int, stop_if_empty: bool) -> bool:
    try:
        payload = json.loads(body or "")
    except ValueError:
        return False
    if not isinstance(payload, dict) or (stop_if_empty and not payload.get("results")):
        return False
    total_pages = payload.get("total_pages")
    return isinstance(total_pages, int) and page < total_pages
