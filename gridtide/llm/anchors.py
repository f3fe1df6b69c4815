"""Use anchors (minimizers) to find candidate duplicate byte windows without shuffling every window.

A window's anchor is the minimum hash over its n-grams, where n is about half the window width.
Identical windows have the same anchor, and adjacent windows usually do too. A run of adjacent
windows with the same anchor is a *segment*. A segment whose anchor appears in no other document
cannot contain a cross-document duplicate, which rules out most segments.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from gridtide.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    combine_hashes,
    assign_dense_ids,
    map_tasks,
    expand_ranges,
    find_run_starts,
)
from gridtide.operators.joins import shuffle_partitions
from gridtide.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate amount of text whose anchors a task aggregates at a time.
TEXT_BYTES_PER_BUCKET = 8 * 1024**2
# An anchor and the number of windows that have it.
ANCHOR_COUNT_DTYPE = np.dtype([("anchor", "<u8"), ("uses", "<u4")])

_STRINGS_PER_STEP = 2**15
# Maximum windows per segment. Splits repetitive text that has the same anchor throughout.
_STRINGS_PER_SEGMENT = 2**10
# Fibonacci hashing constant (2**64 / golden ratio): an odd number with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Segments:
    """Parallel arrays of each segment's anchor, text index, start offset and window count."""

    anchors: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, data: bytes, lengths: np.ndarray, width: int) -> Segments:
        """Build segments covering every `width`-byte window that does not cross a text boundary."""
        window_count = len(data) - width + 1
        starts = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        offsets = lengths_to_offsets(lengths)
        boundaries = np.sort(np.concatenate([offsets, offsets - width + 1]))
        for chunk_start in range(0, window_count, _STRINGS_PER_STEP):
            min_hashes = _compute_min_hashes(
                data[chunk_start : chunk_start + _STRINGS_PER_STEP + width - 1], width
            )
            is_start = np.concatenate([[True], min_hashes[1:] != min_hashes[:-1]])
            is_start[::_STRINGS_PER_SEGMENT] = True
            is_start[
                boundaries[
                    (boundaries >= chunk_start)
                    & (boundaries < chunk_start + len(min_hashes))
                ]
                - chunk_start
            ] = True
            starts.append(chunk_start + np.flatnonzero(is_start))
            anchors.append(min_hashes[starts[-1] - chunk_start])
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)
        text_indexes = np.searchsorted(offsets, starts, "right") - 1
        counts = np.diff(starts, append=window_count)
        segments = cls(
            combine_hashes(anchors, np.uint64(0)), text_indexes, starts, counts
        )
        return segments.take(starts + width <= offsets[text_indexes + 1])

    def take(self, selection: np.ndarray) -> Segments:
        """Select segments by index array or boolean mask."""
        return Segments(*(column[selection] for column in vars(self).values()))

    def singly(self) -> Segments:
        """Explode the segments into one segment per window."""
        starts = expand_ranges(self.starts, self.counts)
        anchors = np.repeat(self.anchors, self.counts)
        text_indexes = np.repeat(self.owners, self.counts)
        return Segments(anchors, text_indexes, starts, np.ones_like(starts))


def find_shared_anchors(pages: DataFrame, width: int) -> DataFrame:
    """Find anchors shared by multiple documents, as rows of `page` and packed counts (`tallies`).

    Each row of `pages` has a `page` number, the concatenated text `data` and the text `lengths`.
    Anchors are pre-aggregated per page, which limits skew when many documents share a passage.
    """
    (total_bytes,) = (
        pages.select(explode("lengths").alias("length")).agg(F.sum("length")).first()
    )
    min_buckets = math.ceil((total_bytes or 0) / TEXT_BYTES_PER_BUCKET)
    bucket_count = max(min_buckets, 4 * shuffle_partitions(pages.sparkSession))

    def count_page_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page, data, lengths in zip(*batch.columns):
                segments = Segments.of(data.as_py(), lengths.values.to_numpy(), width)
                yield _bucket_anchor_counts(page, segments, bucket_count)

    schema = "bucket long, page long, tallies binary"
    partial_counts = map_tasks(
        pages.select("page", "data", "lengths"), count_page_anchors, schema
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        _aggregate_shared_anchors, "page long, tallies binary"
    )


def unpack_anchor_counts(packed: pa.ChunkedArray) -> np.ndarray:
    """Deserialize a column of packed anchor counts into a single structured array."""
    return np.frombuffer(b"".join(packed.to_pylist()), ANCHOR_COUNT_DTYPE)


def _compute_min_hashes(data: bytes, width: int) -> np.ndarray:
    """Return the minimum n-gram hash of each `width`-byte window. n is a multiple of 8 bytes."""
    ngram_size = max(width // 16, 1) * 8
    word_hashes = (
        np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * _HASH_MULTIPLIER
    )
    word_hashes ^= word_hashes >> np.uint64(32)
    ngram_count = len(data) - ngram_size + 1
    hashes = word_hashes[:ngram_count] * _HASH_MULTIPLIER
    for offset in range(8, ngram_size, 8):
        hashes += word_hashes[offset : offset + ngram_count]
        hashes *= _HASH_MULTIPLIER
    covered = 1
    ngrams_per_window = width - ngram_size + 1
    while step := min(covered, ngrams_per_window - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _bucket_anchor_counts(
    page: pa.Scalar, segments: Segments, bucket_count: int
) -> pa.RecordBatch:
    """Bucket a page's anchor counts. Anchors in multiple texts get an extra zero-count entry."""
    order = np.argsort(segments.anchors)
    anchors = segments.anchors[order]
    text_indexes = segments.owners[order]
    run_starts = find_run_starts(anchors)
    is_shared = np.minimum.reduceat(text_indexes, run_starts) < np.maximum.reduceat(
        text_indexes, run_starts
    )
    run_starts = np.repeat(run_starts, 1 + is_shared)
    prefix_sums = lengths_to_offsets(segments.counts[order])
    anchor_counts = _build_anchor_counts(
        anchors[run_starts], np.diff(prefix_sums[run_starts], append=prefix_sums[-1])
    )
    bucket_ids = (
        (anchor_counts["anchor"] >> np.uint64(32)).astype(np.int64) * bucket_count
    ) >> 32
    bucket_ids, packed = _pack_counts_by_key(bucket_ids, anchor_counts)
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "page": pa.repeat(page, len(bucket_ids)),
            "tallies": packed,
        }
    )


def _aggregate_shared_anchors(reports: pa.Table) -> pa.Table:
    """Return each page's anchors that have multiple entries in the bucket, with total counts."""
    reports = reports.sort_by("page")
    anchor_counts = unpack_anchor_counts(reports["tallies"])
    entries_per_row = (
        pc.binary_length(reports["tallies"]).to_numpy() // ANCHOR_COUNT_DTYPE.itemsize
    )
    anchor_ids = assign_dense_ids(anchor_counts["anchor"])
    shared_indexes = np.flatnonzero(np.bincount(anchor_ids)[anchor_ids] > 1)
    totals = np.minimum(np.bincount(anchor_ids, anchor_counts["uses"]), 2**32 - 1)[
        anchor_ids[shared_indexes]
    ]
    pages = np.repeat(reports["page"].to_numpy(), entries_per_row)[shared_indexes]
    pages, packed = _pack_counts_by_key(
        pages, _build_anchor_counts(anchor_counts["anchor"][shared_indexes], totals)
    )
    return pa.table({"page": pages, "tallies": packed})


def _build_anchor_counts(anchors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    anchor_counts = np.empty(len(anchors), ANCHOR_COUNT_DTYPE)
    anchor_counts["anchor"], anchor_counts["uses"] = anchors, counts
    return anchor_counts


def _pack_counts_by_key(
    keys: np.ndarray, anchor_counts: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the key and the serialized anchor counts for each run of equal keys."""
    run_starts = find_run_starts(keys)
    offsets = np.append(run_starts, len(keys)) * ANCHOR_COUNT_DTYPE.itemsize
    return keys[run_starts], to_binary_array(anchor_counts.tobytes(), offsets)
