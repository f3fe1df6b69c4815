"""Encode text batches to token ids using a `tokenizers` library vocabulary file."""

from __future__ import annotations

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from gridtide.llm.batches import Texts, lengths_to_offsets, to_list_array
from gridtide.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Size limit of each worker's word-to-ids cache. When it is exceeded, the newer half is evicted.
MEMO_BYTES = 96 * 1024**2

_WORDS_PER_CALL = 256
_PROBE_TEXT = " A probe,  with\twhite space\r\nof 2 or 3 kinds; isn't it? "


class TextEncoder:
    """Encodes texts without adding special tokens.

    Many tokenizers drop whitespace and never merge across it. For those, a text's ids are the
    concatenation of its words' ids, so a worker tokenizes each distinct word once, which is
    several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._memo = pa.table(
            {
                "word": pa.array([], pa.large_binary()),
                "ids": pa.array([], pa.list_(pa.uint32())),
            }
        )

    def encode(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the token count of each text."""
        if not self._works_by_word:
            ids = [self._ids(text) for text in batch.to_pylist()]
            return np.fromiter(chain(*ids), np.uint32), np.fromiter(
                map(len, ids), np.int64
            )
        texts = Texts(batch)
        ids_per_word = self._ids_of_words(texts.vocabulary).take(texts.word_ids)
        text_offsets = ids_per_word.offsets.to_numpy()[
            lengths_to_offsets(texts.word_counts)
        ]
        return ids_per_word.flatten().to_numpy(), np.diff(text_offsets).astype(np.int64)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer threads, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _works_by_word(self) -> bool:
        return self._ids(_PROBE_TEXT) == list(
            chain(*map(self._ids, _PROBE_TEXT.split()))
        )

    @cached_property
    def _word_end_id(self) -> int:
        """Register newline, which no word contains, as a delimiter token and return its id."""
        self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        return self._tokenizer.token_to_id("\n")

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        indices = pc.index_in(self._memo["word"], value_set=words)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        entries = pa.table(
            {"word": words.take(misses), "ids": self._tokenize(words.take(misses))}
        )
        ids = [
            *self._memo["ids"].filter(indices.is_valid()).chunks,
            *entries["ids"].chunks,
        ]
        self._remember(entries)
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate([hits, misses])))

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        delimiter_id, words = self._word_end_id, words.to_numpy(zero_copy_only=False)
        chunks = (
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        delimited_ids = chain.from_iterable(
            self._ids(b"\n".join(chunk).decode() + "\n") for chunk in chunks
        )
        ids = np.fromiter(delimited_ids, np.uint32)
        lengths = np.diff(np.flatnonzero(ids == delimiter_id), prepend=-1) - 1
        return to_list_array(ids[ids != delimiter_id], lengths)

    def _remember(self, entries: pa.Table) -> None:
        self._memo = pa.concat_tables([self._memo, entries])
        if self._memo.nbytes > MEMO_BYTES:
            # Keep the older half, since frequent words tend to be cached first.
            batches = self._memo.to_batches()
            self._memo = pa.Table.from_batches(
                batches[: len(batches) // 2], self._memo.schema
            )
