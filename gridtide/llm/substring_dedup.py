"""Exact substring deduplication across documents, using suffix arrays.

A suffix array makes equal substrings adjacent. Building one for the whole corpus would shuffle
every suffix, so the corpus is split into many small shards without losing any match:

1. Texts are packed into pages, which are split into segments with one anchor each (see `anchors`).
2. Segments whose anchor occurs in several documents are shuffled by it, colocating duplicates.
3. Each task concatenates its segments into bounded shards and builds their suffix arrays one bucket
   at a time (see `suffix_sort`). Among equal substrings, those with the lowest `doc_id` are kept.
4. The other occurrences are cogrouped with their source pages and removed.

Among identical texts, only the first goes through these steps, as the rest add no new substrings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)

from gridtide.llm.anchors import Segments, find_shared_anchors, unpack_anchor_counts
from gridtide.llm.batches import (
    Texts,
    to_binary_array,
    lengths_to_offsets,
    hash_strings,
    to_list_array,
    map_batches,
    map_tasks,
    expand_ranges,
    split_batch_by_bytes,
)
from gridtide.llm.rows import (
    ROW_KEY,
    keyed_texts,
    anti_join_docs,
    materialize,
    materialize_large_rows,
    text_or_empty,
)
from gridtide.llm.suffix_sort import SuffixSorter
from gridtide.operators.joins import sized
from gridtide.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_BYTES = 50
SHARD_BYTES = 1024**2
# An anchor with more substrings is a hot key, so they are shuffled individually to avoid skew.
STRINGS_PER_ANCHOR = 2**15

_PAGE_SCHEMA = "doc_ids array<long>, lengths array<long>, data binary"
_SPAN_SCHEMA = "page long, start int, length int"
_SEGMENT_SCHEMA = f"{_SPAN_SCHEMA}, route int, doc_id long, bytes binary"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
)
_MAX_DOC_ID = 2**63 - 1


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    strings_per_anchor: int = STRINGS_PER_ANCHOR,
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs in a document with a lower id.

    Returns for each row: `doc_id`, the UTF-8 text length `n_bytes`, the maximal removed `spans` as
    [`start`, `end`), and the remaining bytes in `kept`. Spans may split a multibyte character.
    Substrings are matched against the original input and never cross document boundaries.
    `shard_bytes` and `strings_per_anchor` only limit memory use.

    Null text is treated as empty, and texts are never truncated. Duplicates within one document or
    between rows with the same id are kept, and each such row produces its own output row. Null ids
    sort last. Other columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 8:
        raise ValueError("Repeats must be at least 8 bytes long")
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    duplicate_docs = materialize(_find_exact_duplicates(texts, min_bytes))
    pages = map_batches(anti_join_docs(texts, duplicate_docs), _pack_page, _PAGE_SCHEMA)
    pages = materialize_large_rows(
        pages.withColumn("page", monotonically_increasing_id())
    )

    def apply_per_page(
        df: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        cogrouped = pages.groupBy("page").cogroup(df.groupBy("page"))
        return cogrouped.applyInArrow(
            lambda page, page_rows: func(page, page_rows), schema
        )

    extract = partial(
        _extract_candidate_segments, width=min_bytes, crowd=strings_per_anchor
    )
    shared_anchors = materialize(find_shared_anchors(pages, min_bytes))
    segments = materialize_large_rows(
        apply_per_page(shared_anchors, extract, _SEGMENT_SCHEMA)
    )
    partitioned = (
        segments.filter(isnotnull("route"))
        .drop("length")
        .repartition("route")
        .sortWithinPartitions("route", "doc_id")
    )
    find_spans = partial(
        _find_duplicate_spans, width=min_bytes, shard_bytes=shard_bytes
    )
    matches = materialize(map_tasks(partitioned, find_spans, _SPAN_SCHEMA))
    duplicate_spans = matches.union(
        segments.filter(isnull("route")).select(matches.columns)
    )
    full_span = array(struct(lit(0).alias("start"), col("n_bytes").alias("end")))
    fully_removed = duplicate_docs.select("doc_id", "n_bytes", full_span, lit(b""))
    return apply_per_page(duplicate_spans, _remove_spans, _RESULT_SCHEMA).union(
        fully_removed
    )


def _find_exact_duplicates(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the key and `n_bytes` of texts of `min_bytes` or more that a lower id also has."""
    size = octet_length("text").cast("long")
    second_hash = xxhash64(lit(1), "text")
    keys = ["text_hash", "second_hash"]
    sort_id = coalesce("doc_id", lit(_MAX_DOC_ID))
    digests = materialize(
        keyed_texts(texts)
        .select(*ROW_KEY, second_hash.alias("second_hash"), size.alias("n_bytes"))
        .filter(col("n_bytes") >= min_bytes)
    )
    groups = digests.groupBy(*keys).agg(
        F.min(sort_id).alias("first"), F.max(sort_id).alias("last")
    )
    repeated = sized(materialize(groups.filter(col("first") < col("last"))))
    return (
        digests.join(repeated, keys)
        .filter(sort_id > col("first"))
        .select(*ROW_KEY, "n_bytes")
    )


def _pack_page(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = Texts(batch["text"])
    doc_counts = [len(batch)]
    return pa.record_batch(
        {
            "doc_ids": to_list_array(batch["doc_id"], doc_counts),
            "lengths": to_list_array(np.diff(texts.offsets), doc_counts),
            "data": [texts.data],
        }
    )


def _unpack_page(page: pa.Table) -> tuple[pa.Array, np.ndarray, bytes]:
    return (
        page["doc_ids"][0].values,
        page["lengths"][0].values.to_numpy(),
        page["data"][0].as_py(),
    )


def _extract_candidate_segments(
    page: pa.Table, shared: pa.Table, width: int, crowd: int
) -> pa.Table:
    """Return the page's segments that may contain duplicates, with `route` as the partition key.

    Substrings of a hot anchor (count above `crowd`) are partitioned individually by their own hash.
    Those with an earlier copy in the same page are known duplicates, and get no route or bytes.
    """
    doc_ids, lengths, data = _unpack_page(page)
    ids = doc_ids.fill_null(_MAX_DOC_ID).to_numpy()
    anchor_counts = unpack_anchor_counts(shared["tallies"])
    page_id = page["page"][0]
    segments = Segments.of(data, lengths, width)
    anchor_indices = pc.index_in(
        segments.anchors, value_set=pa.array(anchor_counts["anchor"])
    )
    counts = (
        pa.array(anchor_counts["uses"]).take(anchor_indices).fill_null(0).to_numpy()
    )

    def to_table(selected: Segments) -> pa.Table:
        sizes = selected.counts + width - 1
        return pa.table(
            {
                **_span_columns(pa.repeat(page_id, len(sizes)), selected.starts, sizes),
                "route": selected.anchors.astype(np.int32),
                "doc_id": ids[selected.owners],
                "bytes": _slice_bytes(data, selected.starts, sizes),
            }
        )

    hot_segments = segments.take(counts > crowd)
    hot_rows = to_table(hot_segments)
    is_dup_segment = _has_earlier_occurrence(hot_rows)
    substrings = to_table(hot_segments.take(~is_dup_segment).singly())
    substrings = substrings.set_column(
        3, "route", [hash_strings(substrings["bytes"]).astype(np.int32)]
    )
    is_duplicate = _has_earlier_occurrence(substrings)
    duplicates = pa.concat_tables(
        [hot_rows.filter(is_dup_segment), substrings.filter(is_duplicate)]
    )
    starts, ends, _ = _merge_spans(duplicates, lengths_to_offsets(lengths))
    candidates = [
        to_table(segments.take((counts > 0) & (counts <= crowd))),
        substrings.filter(~is_duplicate),
    ]
    spans = _span_columns(pa.repeat(page_id, len(starts)), starts, ends - starts)
    return pa.concat_tables([*candidates, pa.table(spans)], promote_options="default")


def _slice_bytes(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    slices = map(slice, starts.tolist(), (starts + sizes).tolist())
    return pa.array(map(data.__getitem__, slices), pa.binary(), size=len(starts))


def _has_earlier_occurrence(segments: pa.Table) -> np.ndarray:
    encoded = segments["bytes"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    doc_ids = segments["doc_id"].to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], width: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in segments sorted by `route` and then `doc_id`.

    Later rows cannot change earlier results. When a route continues into the next shard, only its
    distinct segments need to be carried over as the earlier occurrences.
    """
    carryover, rng = [], np.random.default_rng(0)
    for batch in batches:
        for chunk in split_batch_by_bytes(batch, "bytes", shard_bytes):
            shard = pa.concat_batches([*carryover, chunk])
            # Randomize row order, as adjacent equal segments needlessly lengthen suffix ties.
            yield _find_shard_duplicates(shard.take(rng.permutation(len(shard))), width)
            tail = shard.filter(pc.equal(shard["route"], shard["route"][-1]))
            carryover = [
                tail.take(pc.index_in(tail["bytes"].unique(), value_set=tail["bytes"]))
            ]


def _find_shard_duplicates(shard: pa.RecordBatch, width: int) -> pa.RecordBatch:
    segments = Texts(shard["bytes"])
    sizes = np.diff(segments.offsets)
    doc_ids = np.repeat(shard["doc_id"].to_numpy(), sizes)
    sorter = SuffixSorter(segments.data)
    is_duplicate = np.zeros(len(segments.data), bool)
    for order in sorter.buckets(
        expand_ranges(segments.offsets[:-1], sizes - width + 1)
    ):
        group_starts = np.flatnonzero(
            np.append(True, ~sorter.agree_with_next(order, width))
        )
        ids = doc_ids[order]
        min_ids = np.minimum.reduceat(ids, group_starts)
        is_duplicate[order] = ids > np.repeat(
            min_ids, np.diff(group_starts, append=len(order))
        )

    starts, ends = np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    row_indices = np.searchsorted(segments.offsets, starts, "right") - 1
    page_offsets = (
        starts - segments.offsets[row_indices] + shard["start"].to_numpy()[row_indices]
    )
    return pa.record_batch(
        _span_columns(
            shard["page"].take(row_indices), page_offsets, ends - starts + width - 1
        )
    )


def _span_columns(pages: pa.Array, starts: np.ndarray, lengths: np.ndarray) -> dict:
    return {
        "page": pages,
        "start": starts.astype(np.int32),
        "length": lengths.astype(np.int32),
    }


def _merge_spans(spans: pa.Table, doc_offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans per document; return starts, ends and doc indices."""
    spans = spans.select(["start", "length"]).sort_by("start")
    starts = spans["start"].to_numpy().astype(np.int64)
    max_ends = np.maximum.accumulate(starts + spans["length"].to_numpy())
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    is_first = np.ones(len(starts), bool)
    is_first[1:] = (starts[1:] > max_ends[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    return starts[is_first], max_ends[np.roll(is_first, -1)], doc_indices[is_first]


def _remove_spans(page: pa.Table, repeats: pa.Table) -> pa.Table:
    doc_ids, lengths, data = _unpack_page(page)
    doc_offsets = lengths_to_offsets(lengths)
    starts, ends, doc_indices = _merge_spans(repeats, doc_offsets)
    gaps = map(slice, [0, *ends.tolist()], [*starts.tolist(), len(data)])
    n_removed = np.bincount(doc_indices, ends - starts, len(lengths)).astype(np.int64)
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets[doc_indices], ends - doc_offsets[doc_indices]],
        ["start", "end"],
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_bytes": lengths,
            "spans": to_list_array(
                spans, np.bincount(doc_indices, minlength=len(lengths))
            ),
            "kept": to_binary_array(
                b"".join(data[gap] for gap in gaps),
                lengths_to_offsets(lengths - n_removed),
            ),
        }
    )
