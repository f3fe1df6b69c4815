"""Tests for fetch timeouts against misbehaving servers. Sockets are mocked; no port is opened."""

import io
import socket
import subprocess
import sys
import time
from http.client import IncompleteRead
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from gridtide.sources.transports import fetch_with_timeout, http_transport
from tests import rows

URL = "http://feeds.example/index_hour.json"
# Mock HTTP response headers.
OK_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Length: 200\r\n\r\n"
UNAVAILABLE_RESPONSE_HEADERS = (
    b"HTTP/1.1 503 Busy\r\nTransfer-Encoding: chunked\r\n\r\n"
)


class SlowSocket(io.RawIOBase):
    """A fake socket stream that delivers one packet every 50 milliseconds."""

    def __init__(self, packets):
        self.packets = iter(packets)

    def readable(self):
        return True

    def readinto(self, buffer):
        time.sleep(0.05)
        packet = next(self.packets, b"")
        buffer[: len(packet)] = packet
        return len(packet)


@pytest.fixture
def answer_with(monkeypatch):
    """Return a function that queues the response packets for the next connection."""
    connections = []

    def queue_response(*packets):
        sock = SlowSocket(packets)
        stubs = dict.fromkeys(["setsockopt", "sendall", "close"], lambda *args: None)
        connections.append(
            SimpleNamespace(makefile=lambda _: io.BufferedReader(sock), **stubs)
        )
        return sock

    monkeypatch.setattr(socket, "create_connection", lambda *args: connections.pop(0))
    return queue_response


def test_fragmented_response_is_reassembled_regardless_of_status(answer_with):
    answer_with(OK_RESPONSE_HEADERS, b"a" * 150, b"b" * 50)
    assert http_transport(URL, 20) == (200, b"a" * 150 + b"b" * 50)
    answer_with(UNAVAILABLE_RESPONSE_HEADERS, b"3\r\nlat\r\n", b"2\r\ner\r\n0\r\n\r\n")
    assert http_transport(URL, 20) == (503, b"later")


def test_body_shorter_than_content_length_raises(answer_with):
    answer_with(OK_RESPONSE_HEADERS, b"a" * 150)
    with pytest.raises(IncompleteRead):
        http_transport(URL, 20)


@pytest.mark.parametrize(
    ("head", "packet"),
    [(OK_RESPONSE_HEADERS, b"a"), (UNAVAILABLE_RESPONSE_HEADERS, b"1\r\na\r\n")],
)
def test_slow_body_times_out_and_closes_connection(answer_with, head, packet):
    sock = answer_with(head, *[packet] * 200)
    start_time = time.monotonic()
    with pytest.raises(TimeoutError):
        http_transport(URL, 0.3)
    assert time.monotonic() - start_time < 2 and sock.closed


@pytest.mark.parametrize(
    "head",
    [
        b"HTTP/1.1 200 ",
        b"HTTP/1.1 200 OK\r\nPadding: ",
        UNAVAILABLE_RESPONSE_HEADERS + b"1;",
    ],
)
def test_unterminated_line_before_body_times_out_and_closes_connection(
    answer_with, head
):
    sock = answer_with(head, *[b"a"] * 200)
    start_time = time.monotonic()
    with pytest.raises(TimeoutError):
        http_transport(URL, 0.3)
    assert time.monotonic() - start_time < 2 and sock.closed


def test_redirects_are_followed_with_shared_deadline(answer_with):
    redirect = [
        b"HTTP/1.1 302 Found\r\n",
        *[b"Padding: a\r\n"] * 4,
        b"Location: /new\r\n\r\n",
    ]
    answer_with(*redirect)
    answer_with(OK_RESPONSE_HEADERS, b"a" * 200)
    assert http_transport(URL, 20) == (200, b"a" * 200)

    *_, last_sock = (answer_with(*redirect) for _ in range(3))
    with pytest.raises(TimeoutError):
        http_transport(URL, 0.45)
    assert list(last_sock.packets) == redirect


def test_slow_headers_time_out(answer_with):
    answer_with(b"HTTP/1.1 200 OK\r\n", *[b"Padding: a\r\n"] * 90)
    start_time = time.monotonic()
    with pytest.raises(TimeoutError):
        fetch_with_timeout(http_transport, URL, 0.3)
    assert time.monotonic() - start_time < 2


def test_pickled_http_transport_runs_without_package_installed():
    code = "import pickle, sys; print(pickle.load(sys.stdin.buffer)('data:,hello', 5)[1].decode())"
    pickled = cloudpickle.dumps(http_transport)
    stdout = subprocess.check_output(
        [sys.executable, "-I", "-c", code], input=pickled, timeout=60
    )
    assert stdout.strip() == b"hello"
