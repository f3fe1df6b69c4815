"""Transports for fetching a single URL within a task, with shared timeout enforcement."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future
from http.client import HTTPConnection, HTTPResponse, IncompleteRead
from io import BufferedReader, RawIOBase
from threading import Thread
from time import monotonic
from typing import Any
from urllib.error import HTTPError
from urllib.request import HTTPHandler, HTTPSHandler, Request, build_opener

from gridtide.operators.shipping import register_pickle_by_value
from gridtide.sources.documents import HTTP_OK
from gridtide.sources.landing import open_location

register_pickle_by_value(__name__)

HTTP_NOT_FOUND = 404
_READ_BUFFER_BYTES = 64 * 1024

# Takes a URL and a timeout in seconds; returns (status, body) or raises OSError.
Transport = Callable[[str, float], tuple[int, bytes]]


def http_transport(url: str, timeout: float) -> tuple[int, bytes]:
    """Send a single GET request without retries.

    The connection is closed once headers, redirects and body together exceed the timeout, so a
    response that never completes cannot leak a thread or connection.
    """
    deadline = monotonic() + timeout
    try:
        response = build_opener(_DeadlineHandler(deadline)).open(url, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        body = _read_with_deadline(response.read1, deadline)
        if remaining_bytes := getattr(response, "length", None):
            raise IncompleteRead(body, remaining_bytes)
        return response.status, body


def mirror_transport(location: str, timeout: float) -> tuple[int, bytes]:
    """Read from a landing directory instead of a web server. A missing file returns 404."""
    deadline = monotonic() + timeout
    fs, path = open_location(location)
    try:
        with fs.open_input_stream(path) as stream:
            return HTTP_OK, _read_with_deadline(stream.read, deadline)
    except FileNotFoundError:
        return HTTP_NOT_FOUND, b""


def fetch_with_timeout(
    transport: Transport, url: str, timeout: float
) -> tuple[int, bytes]:
    """Return the transport's response, or raise TimeoutError after `timeout` wall-clock seconds.

    Socket timeouts reset with every byte and don't cover DNS lookups, so a transport may not return
    in time. It runs in a daemon thread that is abandoned on timeout.
    """
    future: Future[tuple[int, bytes]] = Future()

    def run_transport() -> None:
        try:
            future.set_result(transport(url, timeout))
        except Exception as error:
            future.set_exception(error)

    Thread(target=run_transport, daemon=True).start()
    return future.result(timeout)


class _DeadlineStream(RawIOBase):
    """A raw stream wrapper that raises TimeoutError on reads after a deadline."""

    def __init__(self, raw_stream: RawIOBase, deadline: float) -> None:
        self._wire, self._deadline = raw_stream, deadline

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int | None:
        if monotonic() >= self._deadline:
            raise TimeoutError("The answer was still arriving when the time was up")
        return self._wire.readinto(buffer)

    def close(self) -> None:
        self._wire.close()
        super().close()


class _DeadlineHandler(HTTPHandler, HTTPSHandler):
    """An HTTP(S) handler that enforces one read deadline across a request and its redirects."""

    def __init__(self, deadline: float) -> None:
        super().__init__()
        self._deadline = deadline

    def do_open(
        self, http_class: type, request: Request, **kwargs: Any
    ) -> HTTPResponse:
        def connect(host: str, **connection_kwargs: Any) -> HTTPConnection:
            connection = http_class(host, **connection_kwargs)
            connection.response_class = self._timed_response
            return connection

        return super().do_open(connect, request, **kwargs)

    def _timed_response(self, *args: Any, **kwargs: Any) -> HTTPResponse:
        response = HTTPResponse(*args, **kwargs)
        response.fp = BufferedReader(
            _DeadlineStream(response.fp.detach(), self._deadline)
        )
        return response


def _read_with_deadline(read_block: Callable[[int], bytes], deadline: float) -> bytes:
    blocks = []
    while monotonic() < deadline:
        if not (block := read_block(_READ_BUFFER_BYTES)):
            return b"".join(blocks)
        blocks.append(block)
    raise TimeoutError("The body was still arriving when the time was up")
