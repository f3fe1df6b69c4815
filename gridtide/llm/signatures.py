"""Task-local document blocks with bit-sliced Bloom signatures and exact term frequencies.

Each document has a Bloom filter of its terms. Filters of the same size are stored transposed:
*slice* i holds bit i of every filter, one bit per document. A term's candidate documents are the
bitwise AND of the few slices it hashes to.

A term is inserted once for each frequency tier it reaches. The slices therefore give an upper bound
on both term presence and term frequency: they may overestimate, but never underestimate.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridtide.llm.batches import (
    Texts,
    build_byte_classes,
    combine_hashes,
    hash_strings,
    find_run_starts,
)
from gridtide.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Minimum term frequency for each tier.
TIERS = (1, 2, 4, 8, 32)
BITS_PER_ENTRY = 8
NUM_HASHES = 4

BLOCK_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, filter_bits array<long>, slices binary, "
    "terms array<string>, holders array<int>, postings binary, frequencies binary"
)

_MIN_FILTER_BITS = 512
_TERM_BYTES = build_byte_classes(
    string.punctuation + "".join(map(chr, [*range(33), 127]))
)


def split_terms(texts: pa.Array) -> Texts:
    """Tokenize texts into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z."""
    return Texts(pc.ascii_lower(texts), _TERM_BYTES)


def compute_probes(term_hashes: np.ndarray, tier: int) -> np.ndarray:
    """Return a probe per hash function and term, whose low bits select the slice for `tier`."""
    salts = np.arange(tier * NUM_HASHES, (tier + 1) * NUM_HASHES, dtype=np.uint64)
    return combine_hashes(term_hashes[None, :], salts[:, None]).view(np.int64)


def build_block(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Build one `BLOCK_SCHEMA` row, with documents sorted by Bloom filter size.

    `holders` is the document frequency of each term in `terms`. `postings` concatenates the terms'
    posting lists, and `frequencies` stores the term frequency for each posting.
    """
    tokenized = split_terms(texts)
    num_docs = len(texts)
    posting_keys, frequencies = np.unique(
        tokenized.word_ids.astype(np.int64) * num_docs + tokenized.owners,
        return_counts=True,
    )
    terms, doc_indices = np.divmod(posting_keys, num_docs)
    entry_counts = np.bincount(
        doc_indices, np.searchsorted(TIERS, frequencies, "right"), num_docs
    )
    required_bits = np.maximum(entry_counts * BITS_PER_ENTRY, _MIN_FILTER_BITS)
    filter_bits = 1 << np.ceil(np.log2(required_bits)).astype(np.int64)

    order = np.argsort(filter_bits, kind="stable")
    filter_bits = filter_bits[order]
    doc_indices = np.argsort(order)[doc_indices]
    first_bit, slice_bits, total_bits = _compute_slice_layout(filter_bits)
    bits = np.zeros(total_bits, bool)
    hashes = hash_strings(tokenized.vocabulary)
    for tier, min_frequency in enumerate(TIERS):
        in_tier = frequencies >= min_frequency
        docs = doc_indices[in_tier]
        slice_indices = compute_probes(hashes[terms[in_tier]], tier) & (
            filter_bits[docs] - 1
        )
        bits[first_bit[docs] + slice_indices * slice_bits[docs]] = True

    posting_order = np.argsort(terms * num_docs + doc_indices)
    row = {
        "doc_ids": doc_ids.take(order),
        "lengths": pa.array(tokenized.word_counts[order]),
        "filter_bits": pa.array(filter_bits),
        "slices": np.packbits(bits).tobytes(),
        "terms": tokenized.vocabulary.cast(pa.string()),
        "holders": pa.array(np.bincount(terms), pa.int32()),
        "postings": doc_indices[posting_order].astype("<u2").tobytes(),
        "frequencies": frequencies[posting_order].astype("<u4").tobytes(),
    }
    return pa.record_batch(
        {name: _to_singleton_list(value) for name, value in row.items()}
    )


class SignatureBlock:
    """A decoded `BLOCK_SCHEMA` row. Documents and terms are addressed by block-local index."""

    def __init__(self, row: pa.RecordBatch) -> None:
        def read_array(name: str, dtype: str) -> np.ndarray:
            return np.frombuffer(row[name][0].as_buffer(), dtype)

        self.doc_ids, self.lengths, self.terms = (
            row[name][0].values for name in ("doc_ids", "lengths", "terms")
        )
        self._shelves = []
        slices = read_array("slices", "u1")
        for start, end, num_slices, slice_bytes in _shelves(
            row["filter_bits"][0].values.to_numpy()
        ):
            group_slices, slices = np.split(slices, [num_slices * slice_bytes])
            self._shelves.append(
                (group_slices.reshape(num_slices, slice_bytes), end - start)
            )
        term_offsets = np.arange(len(self.terms)) * len(self.doc_ids)
        self._cells = np.repeat(term_offsets, row["holders"][0].values) + read_array(
            "postings", "<u2"
        )
        self._frequencies = read_array("frequencies", "<u4")

    def may_hold(self, probes: np.ndarray) -> np.ndarray:
        """Return a (term, tier, document) mask: 1 if the frequency may reach the tier, else 0.

        `probes` is indexed by hash function, term and tier.
        """
        matches = []
        for slices, num_docs in self._shelves:
            bitmaps = np.bitwise_and.reduce(
                slices.take(probes & (len(slices) - 1), axis=0)
            )
            matches.append(np.unpackbits(bitmaps, axis=-1, count=num_docs))
        return np.concatenate(matches, axis=-1)

    def frequencies(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Return the exact frequency of each given term in each given document."""
        keys = terms[:, None] * len(self.doc_ids) + docs
        indices = np.minimum(np.searchsorted(self._cells, keys), len(self._cells) - 1)
        return self._frequencies[indices].astype(np.int64) * (
            self._cells[indices] == keys
        )


def _shelves(filter_bits: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Yield (start document, exclusive end, slice count, bytes per slice) for each filter size."""
    for start, end in pairwise([*find_run_starts(filter_bits), len(filter_bits)]):
        yield start, end, filter_bits[start], (end - start + 7) // 8


def _compute_slice_layout(
    filter_bits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each document's first bit offset and stride between slices, and the total bit count."""
    first_bit = np.empty_like(filter_bits)
    slice_bits = np.empty_like(filter_bits)
    total_bits = 0
    for start, end, num_slices, slice_bytes in _shelves(filter_bits):
        first_bit[start:end], slice_bits[start:end] = (
            total_bits + np.arange(end - start),
            8 * slice_bytes,
        )
        total_bits += 8 * slice_bytes * num_slices
    return first_bit, slice_bits, total_bits


def _to_singleton_list(value: bytes | pa.Array) -> pa.Array:
    if isinstance(value, bytes):
        return pa.array([value])
    return pa.ListArray.from_arrays([0, len(value)], value)
