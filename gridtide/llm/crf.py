"""A linear-chain conditional random field (CRF) that labels each word as inside or outside a span.

With two labels, a sequence's score is the sum of the feature weights of the inside words, plus a
transition weight (`COUPLING`) for each adjacent pair of inside words. The other transitions are
absorbed into the bias. All operations are vectorized over a batch of texts.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridtide.llm.batches import Texts, build_byte_classes, combine_hashes, hash_strings
from gridtide.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

NUM_WEIGHTS = 2**21
BIAS, COUPLING = 0, 1
STEM_LENGTHS = (3, 4, 5, 6, 7)

_ALPHANUMERIC_BYTE_CLASSES = build_byte_classes(string.whitespace + string.punctuation)
_TOLERANCE = 1e-10


class SentenceBatch(Texts):
    """A batch of texts tokenized on ASCII whitespace and punctuation."""

    def __init__(self, array: pa.Array) -> None:
        super().__init__(array, _ALPHANUMERIC_BYTE_CLASSES)

    def cues(self) -> np.ndarray:
        """Hash each lowercased vocabulary word and its stems, using 0 if too short for a stem."""
        words = pc.utf8_lower(self.vocabulary.cast(pa.large_string()))
        lengths = pc.utf8_length(words).to_numpy()
        columns = [
            combine_hashes(hash_strings(words.cast(pa.large_binary())), np.uint64(0))
        ]
        for length in STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(words, 0, length).dictionary_encode()
            hashes = hash_strings(stems.dictionary.cast(pa.large_binary()))
            columns.append(hashes[stems.indices.to_numpy()] * (lengths >= length))
        return np.column_stack(columns)

    def code_point_spans(
        self, indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected words' 0-based start and end code point offsets in their texts."""
        continuation_bytes = self.find_bytes(range(0x80, 0xC0))
        text_starts, starts, ends = (
            offsets - np.searchsorted(continuation_bytes, offsets)
            for offsets in (
                self.offsets,
                *(bounds[indices] for bounds in self.word_spans),
            )
        )
        return (
            starts - text_starts[self.owners[indices]],
            ends - text_starts[self.owners[indices]],
        )


@dataclass(frozen=True)
class ChainFeatures:
    """Hashed features for each word in a batch: the word, its stems and its adjacent words.

    Attributes:
        slots: Weight indices for each vocabulary word: its own features, followed by the context
            features it contributes to the next word and to the previous word.
        word_ids: Each word's row index in `slots`.
        follows: Whether each word has a predecessor in the same text.
    """

    slots: np.ndarray
    word_ids: np.ndarray
    follows: np.ndarray

    @classmethod
    def of(cls, texts: SentenceBatch) -> ChainFeatures:
        """Extract features from a batch of texts."""
        lexical_hashes = texts.cues()
        # Each missing stem falls back to a separate word-specific feature.
        hashes = combine_hashes(
            lexical_hashes[:, :1],
            np.arange(lexical_hashes.shape[1] + 2, dtype=np.uint64),
        )
        hashes[:, :-2] = np.where(lexical_hashes == 0, hashes[:, :-2], lexical_hashes)
        weight_indices = (hashes % np.uint64(NUM_WEIGHTS - 2)).astype(np.int32) + 2
        return cls(
            weight_indices, texts.word_ids, np.diff(texts.owners, prepend=-1) == 0
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute each word's emission score for the inside label."""
        feature_weights = weights[self.slots]
        scores = (
            weights[BIAS]
            + feature_weights[:, :-2].sum(axis=1, dtype=float)[self.word_ids]
        )
        scores[1:] += feature_weights[:, -2][self.word_ids[:-1]] * self.follows[1:]
        scores[:-1] += feature_weights[:, -1][self.word_ids[1:]] * self.follows[1:]
        return scores

    def marginals(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return P(word is inside) and P(word and its predecessor are inside) for each word."""
        return forward_backward(self.scores(weights), weights[COUPLING], self.follows)

    def gradient(
        self, weights: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse log-likelihood gradient for `labels` as (weight indices, values)."""
        unary, pairwise = self.marginals(weights)
        residuals = labels - unary
        slot_residuals = [residuals] * (self.slots.shape[1] - 2) + [
            np.roll(residuals * self.follows, -1),
            np.roll(residuals, 1) * self.follows,
        ]
        slot_grads = np.column_stack(
            [np.bincount(self.word_ids, res) for res in slot_residuals]
        )
        active_indices, inverse = np.unique(self.slots, return_inverse=True)
        observed_pairs = np.count_nonzero(labels & np.roll(labels, 1) & self.follows)
        shared_grads = [residuals.sum(), observed_pairs - pairwise.sum()]
        feature_grads = np.bincount(inverse.ravel(), slot_grads.ravel())
        return np.append([BIAS, COUPLING], active_indices), np.append(
            shared_grads, feature_grads
        )


def forward_backward(
    scores: np.ndarray, coupling: float, has_previous: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each word's unary marginal and its pairwise marginal with the previous word."""
    odds = np.exp(np.clip(scores, -60, 60))
    transition = np.exp(float(coupling))
    forward = _compute_messages(odds, transition, has_previous)
    backward = _compute_messages(
        odds[::-1], transition, np.roll(has_previous, -1)[::-1]
    )[::-1]
    belief = odds * forward * backward
    unary = belief / (1 + belief)
    conditional_odds = transition * np.roll(odds * forward, 1)
    return unary, unary * conditional_odds / (1 + conditional_odds) * has_previous


def _compute_messages(
    odds: np.ndarray, transition: float, has_previous: np.ndarray
) -> np.ndarray:
    """Compute forward messages: the factor by which preceding words scale each word's inside odds.

    The recurrence is vectorized over all words, then reapplied to those whose predecessor changed.
    Influence decays with distance, so it converges in a few iterations.
    """
    messages = np.ones(len(odds))
    has_next = np.roll(has_previous, -1)
    pending = np.flatnonzero(has_previous)
    while len(pending):
        previous_odds = odds[pending - 1] * messages[pending - 1]
        updated = (1 + transition * previous_odds) / (1 + previous_odds)
        changed = pending[np.abs(updated - messages[pending]) > _TOLERANCE * updated]
        messages[pending] = updated
        pending = changed[has_next[changed]] + 1
    return messages
