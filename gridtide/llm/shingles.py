"""Task-local helpers for building shingle sets and comparing two bounded-size blocks of them."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gridtide.llm.batches import (
    Texts,
    lengths_to_offsets,
    combine_hashes,
    assign_dense_ids,
    to_list_array,
)
from gridtide.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_COLUMN_BATCH_SIZE = 8192


def shingle_sets(batch: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

    ASCII letters are lowercased. A shorter text yields one shingle, or none if it has no words.
    """
    texts = Texts(pc.ascii_lower(batch))
    word_hashes = texts.word_hashes()
    offsets = lengths_to_offsets(texts.word_counts)
    remaining_words = offsets[1:][texts.owners] - np.arange(len(word_hashes)) - 1
    hashes = word_hashes
    for shift in range(1, width):
        hashes = combine_hashes(
            hashes, np.roll(word_hashes, -shift) * (remaining_words >= shift)
        )
    hashes = hashes.view(np.int64)
    counts = np.minimum(texts.word_counts, np.maximum(texts.word_counts - width + 1, 1))
    return [
        _sorted_distinct(hashes[start : start + n]) for start, n in zip(offsets, counts)
    ]


def compute_set_digests(sets: list[np.ndarray]) -> pa.Array:
    """Return a 128-bit digest for each set. Equal sets have equal digests."""
    return pa.array(
        [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
    )


def as_lists(sets: list[np.ndarray]) -> pa.ListArray:
    """Convert the sets to a single Arrow list array."""
    return to_list_array(np.concatenate(sets), np.fromiter(map(len, sets), np.int64))


def verify_tile(
    left: pa.Table, right: pa.Table | None, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix of the set pairs from two blocks that meet the Jaccard threshold.

    If `right` is None, each pair within `left` is reported once. Group pairs are first pruned by size
    and prefix filters. The remaining candidates are expanded to their members, whose intersection
    sizes are then computed exactly.
    """
    other = left if right is None else right
    (left_groups, left_inverse), (right_groups, right_inverse) = _extract_groups(
        left
    ), _extract_groups(other)
    min_sizes, max_sizes = (
        ufunc.outer(left_groups["size"].to_numpy(), right_groups["size"].to_numpy())
        for ufunc in (np.minimum, np.maximum)
    )
    candidates = _meets_threshold(min_sizes, max_sizes, threshold) & (
        _intersection_sizes(left_groups["prefix"], right_groups["prefix"]) > 0
    )
    pairs = candidates[np.ix_(left_inverse, right_inverse)]
    if right is None:
        pairs = np.triu(pairs, 1)

    rows = np.flatnonzero(pairs.any(axis=1))
    columns = np.flatnonzero(pairs.any(axis=0))
    intersections = _intersection_sizes(
        left["shingles"].take(rows), other["shingles"].take(columns)
    )
    size_sums = np.add.outer(
        left["size"].to_numpy()[rows], other["size"].to_numpy()[columns]
    )
    pairs[np.ix_(rows, columns)] &= _meets_threshold(
        intersections, size_sums - intersections, threshold
    )
    return pairs


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _extract_groups(block: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return one row per group in the block, and each member's index into those rows."""
    groups = block["group"].to_numpy()
    _, first_indices, inverse = np.unique(
        groups, return_index=True, return_inverse=True
    )
    return block.select(["size", "prefix"]).take(first_indices), inverse


def _meets_threshold(
    numerator: np.ndarray, denominator: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute pairwise intersection sizes of two set columns by multiplying incidence matrices."""
    sizes = np.zeros((len(left), len(right)), np.int64)
    if not sizes.size:
        return sizes
    sets = pa.concat_arrays([*left.chunks, *right.chunks])
    set_indices = sets.value_parent_indices().to_numpy()
    tokens = assign_dense_ids(sets.flatten().to_numpy())
    left_counts = np.bincount(tokens, set_indices < len(left))
    is_common = (left_counts > 0) & (left_counts < np.bincount(tokens))
    set_indices = set_indices[is_common[tokens]]
    columns = assign_dense_ids(tokens[is_common[tokens]])
    for start in range(0, width := is_common.sum(), _COLUMN_BATCH_SIZE):
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, width - start)), np.float32
        )
        incidence[set_indices[in_batch], columns[in_batch] - start] = 1
        sizes += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return sizes
