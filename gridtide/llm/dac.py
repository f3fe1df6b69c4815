"""Directly addressable codes (DACs): variable-length integer encoding with random access.

Each value is split into chunks, low bits first. Level 0 holds every value's first chunk, level 1
the second chunk of those that have one, and so on. Each level but the last has a continuation
bitmap and a rank directory with the cumulative popcount before each 512-bit block. The rank of a
value's continuation bit is its index in the next level (Brisaboa et al., "DACs: Bringing Direct
Access to Variable-Length Codes", 2013).

The encoded format is an array of little-endian 64-bit words: the number of levels, each level's
chunk width and value count, then each level's packed chunks, bitmap and rank directory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from gridtide.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

WORD_DTYPE = np.dtype("<u8")

_WORDS_PER_RANK = 8
_CONTINUATION_BITS = 1 + 1 / _WORDS_PER_RANK


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size of `values`."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts_by_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)),
    ]
    best = {max_bits: (0.0, [])}
    for start in reversed(range(max_bits)):
        best[start] = min(
            (
                counts_by_bit[start]
                * (end - start + _CONTINUATION_BITS * (end < max_bits))
                + best[end][0],
                [end - start, *best[end][1]],
            )
            for end in range(start + 1, max_bits + 1)
        )
    return best[0][1]


def encode(values: np.ndarray, widths: Sequence[int] | None = None) -> np.ndarray:
    """Encode unsigned 32-bit values, using the optimal chunk widths by default."""
    widths = widths or find_optimal_widths(values)
    if int(values.max(initial=0)) >> sum(widths):
        raise ValueError(f"A value has more than {sum(widths)} bits")
    header, parts = [len(widths)], []
    for width in widths[:-1]:
        has_next = values >= 1 << width
        bitmap = _bits_to_words(has_next)
        popcounts = np.bitwise_count(bitmap)
        directory = (np.cumsum(popcounts, dtype=WORD_DTYPE) - popcounts)[
            ::_WORDS_PER_RANK
        ]
        header += [width, len(values)]
        parts += [_pack_values(values, width), bitmap, directory]
        values = np.compress(has_next, values) >> width
    header += [widths[-1], len(values)]
    return np.concatenate(
        [np.array(header, WORD_DTYPE), *parts, _pack_values(values, widths[-1])]
    )


class DacView:
    """A zero-copy view of a DAC-encoded array. Memory-mapped files are read only on demand."""

    def __init__(self, words: np.ndarray) -> None:
        self._levels = list(_levels(words))

    def __len__(self) -> int:
        return self._levels[0].count

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at the given positions, reading only a few words per value."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= len(self))).any():
            raise IndexError("A position lies outside the code")
        values = np.zeros(len(positions), np.uint32)
        pending, shift = np.arange(len(positions)), 0
        for level in self._levels[:-1]:
            values[pending] |= level.chunks_at(positions) << shift
            has_next = level.continues_at(positions)
            pending = pending[has_next]
            positions = level.rank(positions[has_next])
            shift += level.width
        values[pending] |= self._levels[-1].chunks_at(positions) << shift
        return values

    def to_array(self) -> np.ndarray:
        """Decode all values. Sequential decoding needs no rank queries."""
        values = self._levels[-1].all_chunks()
        for level in reversed(self._levels[:-1]):
            bits = np.unpackbits(level.bitmap.view(np.uint8), bitorder="little")
            high_bits, values = values, level.all_chunks()
            values[np.flatnonzero(bits.view(bool))] |= high_bits << level.width
        return values


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self.width
        return self._cut(
            self._from_every_byte()[bit_offsets >> 3],
            (bit_offsets & 7).view(WORD_DTYPE),
        )

    def all_chunks(self) -> np.ndarray:
        values = np.empty(self.count, np.uint32)
        # Every eighth chunk has the same bit offset within a byte, at a stride of `width` bytes.
        for lane in range(8):
            byte, bit = divmod(lane * self.width, 8)
            words = self._from_every_byte()[byte :: self.width]
            values[lane::8] = self._cut(words[: len(values[lane::8])], bit)
        return values

    def continues_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.bitmap[positions >> 6] >> (positions & 63).view(WORD_DTYPE)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each position."""
        word_index = positions >> 6
        block_index, word_offset = np.divmod(word_index, _WORDS_PER_RANK)
        low_mask = (np.uint64(1) << (positions & 63).view(WORD_DTYPE)) - np.uint64(1)
        ranks = self.directory[block_index] + np.bitwise_count(
            self.bitmap[word_index] & low_mask
        )
        for lookback in range(1, _WORDS_PER_RANK):
            ranks[word_offset >= lookback] += np.bitwise_count(
                self.bitmap[word_index[word_offset >= lookback] - lookback]
            )
        return ranks.astype(np.int64)

    def _from_every_byte(self) -> np.ndarray:
        """View the chunks as a 64-bit word at each byte offset, relying on the padding word."""
        return np.ndarray(self.chunks.nbytes - 7, WORD_DTYPE, self.chunks, strides=(1,))

    def _cut(self, words: np.ndarray, bit_offsets: np.ndarray | int) -> np.ndarray:
        return ((words >> bit_offsets) & ((1 << self.width) - 1)).astype(np.uint32)


def _levels(words: np.ndarray) -> Iterator[_Level]:
    n_levels = int(words[0])
    header = words[1 : 1 + 2 * n_levels].reshape(-1, 2).tolist()
    rest = words[1 + 2 * n_levels :]
    for index, (width, count) in enumerate(header):
        bitmap_words = -(-count // 64) if index < n_levels - 1 else 0
        lengths = (
            -(-count * width // 64) + 1,
            bitmap_words,
            -(-bitmap_words // _WORDS_PER_RANK),
        )
        *parts, rest = np.split(rest, np.cumsum(lengths))
        yield _Level(width, count, *parts)


def _pack_values(values: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the low `width` bits of each value and append one padding word."""
    lanes = (
        np.pad(values & ((1 << width) - 1), (0, -len(values) % 64 + 64))
        .reshape(-1, 64)
        .T
    )
    lanes = lanes.astype(WORD_DTYPE, order="C")
    # Each group of 64 chunks fills exactly `width` words.
    words = np.zeros((width, lanes.shape[1]), WORD_DTYPE)
    for lane, chunks in enumerate(lanes):
        word_index, bit = divmod(lane * width, 64)
        words[word_index] |= chunks << bit
        if bit + width > 64:
            words[word_index + 1] |= chunks >> (64 - bit)
    return words.T.ravel()[: -(-len(values) * width // 64) + 1]


def _bits_to_words(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8)).view(WORD_DTYPE)
