"""Tests for WARC writing, reading and capture assembly. All URLs and records are synthetic."""

import gzip
from datetime import datetime

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from gridtide.llm import queries, sql
from gridtide.llm.warc_captures import assemble_captures, with_originals
from gridtide.llm.warc_files import read_records, write_archives
from tests import rows
from tests.comparing import assert_same_rows, sorted_records
from tests.llm.texts import run_duckdb, with_conflicting_columns

FETCHES_SCHEMA = (
    "fetch_id long, url string, fetched_at timestamp, content_type string, payload binary, "
    "metadata map<string, string>"
)
RECORDS_SCHEMA = "record_id string, record_type string, concurrent_to array<string>"


def collect_record_ids(captures):
    return sorted_records(
        captures.select(
            "response.record_id", "requests.record_id", "metadata.record_id"
        ).toDF("response", "requests", "metadata")
    )


def test_fetches_round_trip_to_captures_with_task_retries(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    large_body = bytes(range(256)) * 20_000
    warc_like_body = b"\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n"
    fetched_at = datetime(2025, 11, 2, 4, 45)
    epoch = datetime(1970, 1, 1)
    fetches = [
        (
            1,
            "http://a.example/x?q=1#top",
            fetched_at,
            "text/html",
            large_body,
            [("via", "a\r\nb")],
        ),
        (2, "http://b.example/ü", fetched_at, "x\r\n\r\ny", large_body, []),
        (
            3,
            "http://c.example/a b\r\nWARC-Type: x",
            fetched_at,
            None,
            warc_like_body,
            None,
        ),
        *[(4, "http://d.example", fetched_at, None, warc_like_body, None)] * 2,
        (None, None, None, None, None, None),
    ]
    fetches_df = with_conflicting_columns(rows.table(spark, FETCHES_SCHEMA, fetches))
    output_dir = str(tmp_path / "a folder")
    write_archives(
        fetches_df.mapInArrow(fail_first_attempt, fetches_df.schema), output_dir
    )
    captures = with_originals(
        assemble_captures(read_records(spark, output_dir))
    ).selectExpr(
        "response.url",
        "response.date",
        "response.payload",
        "original.response.url AS original",
        "transform(requests, request -> request.http_head) AS requests",
        "metadata.payload AS notes",
    )

    def expected_requests(path, host):
        return [
            f"GET {path} HTTP/1.1\r\nHost: {host}".encode().decode("latin-1").strip()
        ]

    escaped_path = "/a%20b%0D%0AWARC-Type:%20x"
    assert sorted_records(captures) == [
        ("about:blank", epoch, b"", None, expected_requests("/blank", ""), [b""]),
        (
            fetches[0][1],
            fetched_at,
            b"",
            fetches[1][1],
            expected_requests("/x?q=1", "a.example"),
            [b"via: a  b\r\n"],
        ),
        (
            fetches[1][1],
            fetched_at,
            large_body,
            None,
            expected_requests("/ü", "b.example"),
            [b""],
        ),
        (
            f"http://c.example{escaped_path}",
            fetched_at,
            warc_like_body,
            None,
            expected_requests(escaped_path, "c.example"),
            [b""],
        ),
        *[
            (
                "http://d.example",
                fetched_at,
                warc_like_body,
                None,
                expected_requests("/", "d.example"),
                [b""],
            )
        ]
        * 2,
    ]


def test_reads_third_party_archives_and_reports_truncated_file_name(spark, tmp_path):
    def make_record(*fields, block=b""):
        header = "\r\n".join(["WARC/1.0", *fields, f"content-length:{len(block)}"])
        return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    response = make_record(
        "warc-type: Response",
        "WARC-Record-ID: <r>",
        "WARC-Concurrent-To: <q>",
        "WARC-Concurrent-To:\r\n <m> ",
        "Content-Type: application/http; msgtype=response",
        block=b"HTTP/1.0 200 OK\n\nbody",
    )
    other_records = make_record("WARC-Type: warcinfo") + make_record(
        "WARC-Type: request", "WARC-Record-ID: <q>"
    )
    metadata = make_record("WARC-Type: metadata", "WARC-Record-ID: <m>")
    (tmp_path / "a.warc").write_bytes(response + metadata)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(other_records))
    captures = assemble_captures(read_records(spark, str(tmp_path)))
    assert collect_record_ids(captures) == [("r", ["q"], ["m"])]
    assert captures.first().response.payload == b"body"

    (tmp_path / "cut.warc").write_bytes(response[:-7])
    with pytest.raises(PythonException, match="cut.warc"):
        read_records(spark, str(tmp_path)).count()


def test_resolves_concurrent_to_links_bidirectionally_and_keeps_orphans(spark):
    records = [
        ("a", "response", []),
        *[("a-request", "request", ["a", "a"])] * 2,
        ("a-note", "metadata", ["a-request"]),
        ("b", "revisit", ["b-request", "missing", None]),
        ("b-request", "request", None),
        ("shared", "metadata", ["b", "c"]),
        ("c", "resource", ["c"]),
        ("bare", "response", None),
        ("stray", "request", ["missing"]),
        (None, "metadata", ["a"]),
        ("other", None, ["a"]),
    ]
    assert collect_record_ids(
        assemble_captures(
            with_conflicting_columns(rows.table(spark, RECORDS_SCHEMA, records))
        )
    ) == [
        (None, [], [None]),
        (None, ["stray"], []),
        ("a", ["a-request"], ["a-note"]),
        ("b", ["b-request"], ["shared"]),
        ("bare", [], []),
        ("c", [], ["shared"]),
    ]


def test_capture_is_single_row_despite_high_fan_in_and_long_chains(spark):
    metadata = [(f"note{n:04d}", "metadata", ["a"], None) for n in range(1500)]
    chain = [
        (f"step{n:03d}", "request", [f"step{n + 1:03d}"], None) for n in range(300)
    ]
    chain.append(("step300", "request", ["a"], None))
    cycle = [("x", "request", ["y"], None), ("y", "request", ["x"], None)]
    records = [
        ("a", "response", [], None),
        ("b", "revisit", [], "a"),
        *metadata,
        *chain,
        *cycle,
    ]
    records_df = rows.table(spark, f"{RECORDS_SCHEMA}, refers_to string", records)
    captures = with_originals(assemble_captures(records_df))
    full_capture = ("a", [row[0] for row in chain], [row[0] for row in metadata])
    assert collect_record_ids(captures) == [
        (None, ["x"], []),
        (None, ["y"], []),
        full_capture,
        ("b", [], []),
    ]
    assert collect_record_ids(
        captures.filter("original IS NOT NULL").select("original.*")
    ) == [full_capture]


@pytest.mark.parametrize("tables", ["data_dir", "odd_texts_dir", "no_texts_dir"])
def test_query_matches_reference_sql(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    assert_same_rows(
        queries.page_captures(spark, input_dir),
        run_duckdb(sql.PAGE_CAPTURES, input_dir),
    )


def test_empty_input_produces_no_captures(spark, tmp_path):
    write_archives(rows.table(spark, FETCHES_SCHEMA, []), str(tmp_path))
    assert with_originals(
        assemble_captures(read_records(spark, str(tmp_path)))
    ).isEmpty()
