"""Blockwise suffix sorting within a task, using a difference cover to break long ties.

A difference cover is a small set of residues modulo a period such that, for any two positions, some
common shift smaller than the period moves both into the set. Only the suffixes at covered
positions, the *sample*, are ranked up front. Two suffixes whose first `PERIOD` bytes match can then
be ordered by comparing two sample ranks, however long their common prefix is. Each bucket can
therefore be sorted independently, and the full suffix array is never held in memory (Kärkkäinen,
"Fast BWT in small space by blockwise suffix sorting", 2007).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from gridtide.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

PERIOD = 32
# A minimum-size difference cover modulo 32.
COVER = (0, 1, 2, 3, 7, 11, 19)
SUFFIXES_PER_BUCKET = 2**15

_IN_COVER = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
_SHIFTED_COVER_MASKS = np.lib.stride_tricks.sliding_window_view(_IN_COVER, PERIOD)[
    :PERIOD
]
# For each pair of residues, the smallest shift that moves both into the cover.
_SHIFTS = (_SHIFTED_COVER_MASKS[:, None] & _SHIFTED_COVER_MASKS[None, :]).argmax(
    axis=-1
)
_SLOTS = np.cumsum(_IN_COVER[:PERIOD]) - 1
_SPLITTER_STRIDE = 61


class SuffixSorter:
    """Sorts the suffixes of a byte string. A suffix that is a prefix of another sorts first."""

    def __init__(self, data: bytes) -> None:
        self._size = len(data)
        padded = data + bytes(PERIOD + 8)
        # Overlapping view of the 64-bit word that starts at each byte offset.
        self._words = np.ndarray(len(data) + PERIOD, "<u8", padded, strides=(1,))
        sample = (np.arange(0, len(data), PERIOD)[:, None] + COVER).ravel()
        self._ranks = np.zeros(len(sample), np.int32)
        self._rank_sample(sample[sample < len(data)])

    def buckets(
        self, positions: np.ndarray, bucket_size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of `positions` in consecutive buckets of about `bucket_size`.

        Suffixes with the same first eight bytes are always in the same bucket.
        """
        prefixes = self._leads(positions)
        step = max(bucket_size // _SPLITTER_STRIDE, 1)
        splitters = np.unique(np.sort(prefixes[::_SPLITTER_STRIDE])[step::step])
        bucket_ids = np.searchsorted(splitters, prefixes).astype(
            np.min_scalar_type(len(splitters))
        )
        del prefixes
        for bucket_id in range(len(splitters) + 1):
            if len(bucket := positions[bucket_ids == bucket_id]):
                order, is_first = self._by_prefix(bucket)
                self._break_ties(order, is_first)
                yield order

    def agree_with_next(self, order: np.ndarray, length: int) -> np.ndarray:
        """Return whether each adjacent suffix pair shares its first `length` bytes (at least 8)."""
        matches = np.ones(len(order) - 1, bool)
        for offset in {*range(0, length - 8, 8), length - 8}:
            words = self._words[order + offset]
            matches &= words[:-1] == words[1:]
        return matches

    def _rank_sample(self, sample: np.ndarray) -> None:
        """Rank the sample by prefix doubling. Steps are whole periods, so they stay within it."""
        order, is_first = self._by_prefix(sample)
        active, depth = np.arange(len(order)), PERIOD
        while len(active):
            group_starts = np.maximum.accumulate(active * is_first[active])
            self._ranks[_sample_index(order[active])] = group_starts
            active = _filter_tied_positions(active, is_first)
            if len(active):
                _refine_tied_groups(
                    order, is_first, active, self._rank_at(order[active] + depth)
                )
            depth *= 2

    def _by_prefix(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort suffixes by their first `PERIOD` bytes; return the order and a group-start mask."""
        prefixes = self._leads(positions)
        sort_indices = np.argsort(prefixes)
        order = positions[sort_indices]
        prefixes = prefixes[sort_indices]
        is_first = np.concatenate([[True], prefixes[1:] != prefixes[:-1], [True]])
        tied = np.arange(len(order))
        for offset in range(8, PERIOD, 8):
            if len(tied := _filter_tied_positions(tied, is_first)):
                _refine_tied_groups(
                    order, is_first, tied, self._leads(order[tied] + offset)
                )
        return order, is_first

    def _break_ties(self, order: np.ndarray, is_first: np.ndarray) -> None:
        """Quicksort all tied groups at once. Sample ranks provide a comparator, not a sort key."""
        tied = np.arange(len(order))
        rng = np.random.default_rng(0)
        while len(tied := _filter_tied_positions(tied, is_first)):
            suffixes = order[tied]
            group_starts = np.flatnonzero(is_first[tied])
            sizes = np.diff(group_starts, append=len(tied))
            pivots = np.repeat(suffixes[group_starts + rng.integers(sizes)], sizes)
            shifts = _SHIFTS[suffixes % PERIOD, pivots % PERIOD]
            comparisons = np.sign(
                self._rank_at(suffixes + shifts) - self._rank_at(pivots + shifts)
            )
            keys = np.repeat(3 * group_starts, sizes) + comparisons
            sort_indices = np.argsort(keys, kind="stable")
            order[tied], keys = suffixes[sort_indices], keys[sort_indices]
            is_first[tied[1:]] = keys[1:] != keys[:-1]

    def _leads(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions].byteswap(inplace=True)

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the ranks of sampled suffixes. Past the end, ranks are negative and decreasing."""
        ranks = self._ranks.take(_sample_index(positions), mode="clip")
        return np.where(positions < self._size, ranks, self._size - 1 - positions)


def _sample_index(positions: np.ndarray) -> np.ndarray:
    periods = positions // PERIOD
    return periods * len(COVER) + _SLOTS[positions - periods * PERIOD]


def _filter_tied_positions(indices: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    return indices[~(is_first[:-1] & is_first[1:])[indices]]


def _refine_tied_groups(
    order: np.ndarray, is_first: np.ndarray, tied: np.ndarray, keys: np.ndarray
) -> None:
    """Sort the groups at the `tied` indices by `keys` in place, splitting where keys differ."""
    group_ids = np.cumsum(is_first[tied])
    needs_split = np.zeros(group_ids[-1] + 1, bool)
    needs_split[
        group_ids[1:][(keys[1:] != keys[:-1]) & (group_ids[1:] == group_ids[:-1])]
    ] = True
    to_sort = np.flatnonzero(needs_split[group_ids])
    targets = tied[to_sort]
    sort_indices = to_sort[np.lexsort((keys[to_sort], group_ids[to_sort]))]
    order[targets], keys = order[tied[sort_indices]], keys[sort_indices]
    is_first[targets[1:]] |= keys[1:] != keys[:-1]
