"""Tokenizers whose tokens map to bytes, and a batch encoder that applies two of them at once.

Both tokenizer types encode a text with a prefix space, so that their tokens cover the same bytes.
"""

from __future__ import annotations

import os
import re
from abc import ABC, abstractmethod
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gridtide.llm.batches import (
    Texts,
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    find_run_starts,
)
from gridtide.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum words cached per worker. Very long words are skipped; frequent ones tend to appear early.
WORD_CACHE_SIZE = 500_000

_MAX_CACHED_WORD_LENGTH = 64
_WORDS_PER_CALL = 4096
_SPACE_MARKER = "▁"
# Lookup table by leading UTF-8 byte: True if the character cannot be whitespace.
_IS_VISIBLE = ~np.isin(np.arange(256), [*range(33), 0xC2, 0xE1, 0xE2, 0xE3])


class Vocabulary(ABC):
    """A tokenizer whose file is read on construction and parsed lazily where it is used."""

    def __init__(self, file: str) -> None:
        self._definition = Path(file).read_bytes()

    @abstractmethod
    def encode(self, prefixed_texts: list[str]) -> list[list[int]]:
        """Encode texts that already have the prefix space, without emitting special tokens."""

    @abstractmethod
    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token, indexed by id."""

    @abstractmethod
    def works_by_word(self) -> bool:
        """Return whether a text can be split before any single space without changing its ids."""


class ByteLevelBpe(Vocabulary):
    """A byte-level vocabulary in the JSON format of the `tokenizers` library."""

    def encode(self, prefixed_texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            prefixed_texts, add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    def token_bytes(self) -> list[bytes]:
        # Visible Latin-1 characters map to themselves; code points from U+0100 encode the rest.
        remapped_bytes = (
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        )
        unicode_to_byte = dict(enumerate(remapped_bytes, start=256))
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return [
            (token or "").translate(unicode_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]

    def works_by_word(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and self._tokenizer.normalizer is None
            and all(token.special for token in added_tokens.values())
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer threads, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class SentencePieces(Vocabulary):
    """A SentencePiece model that adds its own prefix space to each text."""

    def encode(self, prefixed_texts: list[str]) -> list[list[int]]:
        return self._model.encode([text[1:] for text in prefixed_texts], num_threads=1)

    def token_bytes(self) -> list[bytes]:
        return [
            (
                bytes.fromhex(piece[3:5])
                if self._model.is_byte(id_)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for id_, piece in enumerate(self._pieces())
        ]

    def works_by_word(self) -> bool:
        crosses_word_boundary = re.compile(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}").search
        return not any(map(crosses_word_boundary, self._pieces()))

    def _pieces(self) -> list[str]:
        return [
            self._model.id_to_piece(id_) for id_ in range(self._model.get_piece_size())
        ]

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)


class PairEncoder:
    """Encodes texts with two vocabularies, tokenizing each distinct word once if both support it.

    Internally, the second vocabulary's ids are offset by the size of the first, so that a single
    list holds a word's tokens from both.
    """

    def __init__(self, vocab_a: Vocabulary, vocab_b: Vocabulary) -> None:
        self._sides = vocab_a, vocab_b
        self._remembered: dict[bytes, bytes] = {}

    @cached_property
    def token_bytes(self) -> tuple[pa.Array, pa.Array]:
        """The token bytes of each vocabulary, indexed by id."""
        return tuple(
            pa.array(vocab.token_bytes(), pa.binary()) for vocab in self._sides
        )

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each text's ids per vocabulary; no ids if it is empty or either one is lossy."""
        prefixed_texts = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        batch = Texts(pc.if_else(pc.equal(texts, ""), "", prefixed_texts))
        boundaries = np.sort(
            np.append(batch.offsets, self._word_starts(batch.data)), kind="stable"
        )
        boundaries = boundaries[find_run_starts(boundaries)]
        words = to_binary_array(batch.data, boundaries).dictionary_encode()
        word_offsets = np.searchsorted(boundaries, batch.offsets)

        ids_per_vocab = self._ids_of_words(words.dictionary)
        is_lossy = False
        for ids, id_to_bytes in zip(ids_per_vocab, self.token_bytes):
            tokens = pa.ListArray.from_arrays(ids.offsets, id_to_bytes.take(ids.values))
            is_lossy |= np.asarray(
                pc.not_equal(pc.binary_join(tokens, b""), words.dictionary)
            )
        word_indices = words.indices.to_numpy()
        is_lossless_text = (
            np.diff(lengths_to_offsets(is_lossy[word_indices])[word_offsets]) == 0
        )
        word_indices = word_indices[np.repeat(is_lossless_text, np.diff(word_offsets))]
        word_offsets = lengths_to_offsets(np.diff(word_offsets) * is_lossless_text)
        ids_per_word = (ids.take(word_indices) for ids in ids_per_vocab)
        return tuple(
            pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)
            for ids in ids_per_word
        )

    @cached_property
    def _works_by_word(self) -> bool:
        return all(vocab.works_by_word() for vocab in self._sides)

    def _word_starts(self, data: bytes) -> np.ndarray:
        """Return the offsets of single spaces that are followed by a visible character."""
        codes = np.frombuffer(data if self._works_by_word else b"", np.uint8)
        spaces = np.flatnonzero(codes[1:-1] == 32) + 1
        return spaces[(codes[spaces - 1] != 32) & _IS_VISIBLE[codes[spaces + 1]]]

    def _ids_of_words(
        self, distinct_words: pa.Array
    ) -> tuple[pa.ListArray, pa.ListArray]:
        words = distinct_words.to_numpy(zero_copy_only=False)
        vocab_a_size = len(self.token_bytes[0])
        packed_ids = list(map(self._remembered.get, words))
        misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(misses), _WORDS_PER_CALL):
            indices = misses[start : start + _WORDS_PER_CALL]
            decoded = [word.decode() for word in words[indices]]
            for index, ids_a, ids_b in zip(
                indices, *(vocab.encode(decoded) for vocab in self._sides)
            ):
                packed_ids[index] = array(
                    "i", ids_a + [vocab_a_size + id_ for id_ in ids_b]
                ).tobytes()
        free_slots = max(WORD_CACHE_SIZE - len(self._remembered), 0)
        cacheable = (
            i for i in misses[:free_slots] if len(words[i]) <= _MAX_CACHED_WORD_LENGTH
        )
        self._remembered.update((words[i], packed_ids[i]) for i in cacheable)

        ids = np.frombuffer(b"".join(packed_ids), np.int32)
        counts = (
            np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // ids.itemsize
        )
        in_vocab_a = ids < vocab_a_size
        counts_a = np.diff(lengths_to_offsets(in_vocab_a)[lengths_to_offsets(counts)])
        return (
            to_list_array(ids[in_vocab_a], counts_a),
            to_list_array(ids[~in_vocab_a] - vocab_a_size, counts - counts_a),
        )
