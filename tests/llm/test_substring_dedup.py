"""Tests for suffix sorting and substring deduplication against brute-force Python references."""

import math
from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtide.llm import queries, sql, substring_dedup
from gridtide.llm.anchors import Segments
from gridtide.llm.substring_dedup import remove_duplicate_substrings
from gridtide.llm.suffix_sort import COVER, PERIOD, SuffixSorter
from tests.comparing import assert_same_rows, records
from tests.llm.texts import documents, replace_words, random_text, run_duckdb

REPETITIVE_TEXTS = st.lists(
    st.tuples(
        st.sampled_from([b"\0", b"a", b"ab", b"\xff\0a", b"abcdefg"]),
        st.integers(1, 90),
    ),
    max_size=8,
).map(lambda runs: b"".join(pattern * repeats for pattern, repeats in runs))


def brute_force(docs, width):
    encoded = [
        (math.inf if id_ is None else id_, (text or "").encode()) for id_, text in docs
    ]
    first_doc_by_substring, results = {}, []
    for doc_order, data in sorted(encoded, reverse=True):
        first_doc_by_substring |= {
            data[pos : pos + width]: doc_order for pos in range(len(data) - width + 1)
        }
    for (doc_id, _), (doc_order, data) in zip(docs, encoded):
        dup_mask = bytearray(len(data))
        for pos in range(len(data) - width + 1):
            if first_doc_by_substring[data[pos : pos + width]] < doc_order:
                dup_mask[pos : pos + width] = b"\1" * width
        runs = (
            [*run]
            for is_dup, run in groupby(range(len(data)), dup_mask.__getitem__)
            if is_dup
        )
        deduplicated = bytes(byte for byte, is_dup in zip(data, dup_mask) if not is_dup)
        results.append(
            (
                doc_id,
                len(data),
                tuple((run[0], run[-1] + 1) for run in runs),
                deduplicated,
            )
        )
    return Counter(results)


def collect_results(result):
    return Counter(
        (
            doc_id,
            size,
            tuple((span["start"], span["end"]) for span in spans),
            deduplicated,
        )
        for doc_id, size, spans, deduplicated in records(result)
    )


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None, database=None, max_examples=200)
@given(REPETITIVE_TEXTS | st.binary(max_size=200), st.integers(1, 3), st.integers(1, 3))
def test_concatenated_buckets_equal_suffix_array(data, copies, stride):
    data *= copies
    positions = np.arange(0, len(data), stride)
    actual = [
        pos for bucket in SuffixSorter(data).buckets(positions, 61) for pos in bucket
    ]
    assert actual == sorted(positions, key=lambda pos: data[pos:])


def test_bucket_sizes_stay_near_target_for_typical_text():
    data = random_text(20_000, 0).encode()
    sizes = [
        len(bucket) for bucket in SuffixSorter(data).buckets(np.arange(len(data)), 4000)
    ]
    assert sum(sizes) == len(data) and max(sizes) < 8000


def test_segments_cover_each_substring_once_and_duplicates_share_anchor():
    texts = [
        random_text(9000, 0).encode(),
        b"",
        b"short",
        b"0" * 5000,
        b"x" + random_text(9000, 0).encode(),
    ]
    data, anchors = b"".join(texts), {}
    substrings = Segments.of(data, np.array([*map(len, texts)]), 50).singly()
    assert len(set(substrings.starts)) == sum(max(len(text) - 49, 0) for text in texts)
    for start, anchor in zip(substrings.starts, substrings.anchors):
        assert anchors.setdefault(data[start : start + 50], anchor) == anchor


@pytest.mark.parametrize(
    ("width", "limits"),
    [
        (50, {}),
        (50, {"shard_bytes": 9000, "strings_per_anchor": 40}),
        (11, {"shard_bytes": 9000}),
    ],
)
def test_removes_only_substrings_seen_in_earlier_documents(spark, width, limits):
    rng, source = Random(width), random_text(400, 0)
    texts = [source, source, source[:49], replace_words(source, 30, 31, 200), None, ""]
    texts += [source[:49], source[:25], source[25:60]]
    texts += [
        "0" * 3000,
        "0" * 50,
        "é" * 40 + "😀",
        "é" * 40 + "😁",
        random_text(40, 1) * 3,
    ]
    texts += [f"{random_text(12_000, 2)} {source[500:700]}", "a" * 50, "b" * 50]
    for seed in range(3, 60):
        start = rng.randrange(900)
        texts.append(
            random_text(9, seed) + source[start : start + rng.randrange(40, 130)]
        )
    docs = [
        *zip(rng.sample(range(-50, 50), len(texts)), texts),
        (90, "a" * 50 + "b" * 50),
    ]
    docs += [(id_, random_text(30, 99)) for id_ in (-99, -99, None)] + [
        (None, random_text(9, 98))
    ]
    result = remove_duplicate_substrings(documents(spark, docs), width, **limits)
    assert collect_results(result) == brute_force(docs, width)


def test_substring_shared_by_all_documents_does_not_cause_task_skew(spark, monkeypatch):
    docs = [
        f"{random_text(9, n)} {random_text(12, -1)} {random_text(9, -n)}"
        for n in range(2, 1502)
    ]
    routes = []
    original_map_tasks = substring_dedup.map_tasks

    def spy_map_tasks(segments, *args):
        routes.extend(records(segments, "route"))
        return original_map_tasks(segments, *args)

    monkeypatch.setattr(substring_dedup, "map_tasks", spy_map_tasks)
    result = remove_duplicate_substrings(documents(spark, docs), strings_per_anchor=100)
    assert collect_results(result) == brute_force([*enumerate(docs)], 50)
    assert max(Counter(routes).values()) <= 100


@pytest.mark.parametrize("tables", ["data_root", "odd_texts_dir", "no_texts_dir"])
def test_query_matches_reference_sql(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    input_dir = str(input_dir / "sf0.001") if tables == "data_root" else input_dir
    expected = run_duckdb(sql.REPEATED_SUBSTRINGS, input_dir)
    assert_same_rows(queries.substring_dedup(spark, input_dir), expected)
