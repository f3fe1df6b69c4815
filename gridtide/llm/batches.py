"""Process size-limited Arrow batches of text as flat byte and word arrays within a Spark task."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from gridtide.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

BATCH_BYTES = 2 * 1024**2

_BATCH_LIMIT_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_byte_classes(separators: str, apart: str = "") -> bytes:
    """Build the byte class lookup table that `Texts` uses to split words.

    A word is either a run of `apart` bytes or a run of any other bytes not in `separators`.
    """
    return bytes(
        0 if chr(b) in separators else 2 if chr(b) in apart else 1 for b in range(256)
    )


WHITESPACE_BYTE_CLASSES = build_byte_classes(string.whitespace)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow input batches to `BATCH_BYTES`, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_LIMIT_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_LIMIT_CONFIG_KEY, str(BATCH_BYTES))


def map_batches(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `compute` to each size-limited Arrow batch of `rows`, producing the given schema."""
    return map_tasks(rows, lambda batches: map(compute, batches), schema)


def map_tasks(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `compute` to each partition's iterator of size-limited batches, producing `schema`."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from compute(filter(len, batches))
        release_memory()

    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers would otherwise retain it between tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class Texts:
    """A batch of UTF-8 texts. Words are split and dictionary-encoded lazily."""

    def __init__(
        self, array: pa.Array, byte_classes: bytes = WHITESPACE_BYTE_CLASSES
    ) -> None:
        self.array = array.cast(pa.large_binary())
        self.kinds = byte_classes
        _, offsets, data = self.array.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(array) + 1, 8 * self.array.offset
        )
        self.data = data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
        self.offsets = offsets - offsets[0]
        self.measured: dict[str, np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.array)

    def take(self, indexes: np.ndarray) -> Texts:
        """Select texts by index, along with their cached metrics in `measured`."""
        subset = Texts(self.array.take(indexes), self.kinds)
        subset.measured = {
            name: values[indexes] for name, values in self.measured.items()
        }
        return subset

    def find_bytes(self, byte_values: Iterable[int]) -> np.ndarray:
        """Return the offsets in `data` where any of `byte_values` occurs."""
        table = np.isin(np.arange(256), list(byte_values)).tobytes()
        return np.flatnonzero(np.frombuffer(self.data.translate(table), bool))

    def count_bytes(self, byte_values: Iterable[int]) -> np.ndarray:
        """Count the occurrences of `byte_values` in each text."""
        return np.diff(np.searchsorted(self.find_bytes(byte_values), self.offsets))

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end offsets of the words in `data`."""
        classes = np.frombuffer(
            b"\0" + self.data.translate(self.kinds) + b"\0", np.uint8
        )
        is_boundary = classes[1:] != classes[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return (
            boundaries[classes[boundaries + 1] != 0],
            boundaries[classes[boundaries] != 0],
        )

    @cached_property
    def word_counts(self) -> np.ndarray:
        """Number of words in each text."""
        return np.diff(np.searchsorted(self.word_spans[0], self.offsets))

    @cached_property
    def owners(self) -> np.ndarray:
        """Index of the text that contains each word."""
        return np.repeat(np.arange(len(self)), self.word_counts)

    @property
    def vocabulary(self) -> pa.Array:
        """Distinct words in the batch, as bytes."""
        return self._words.dictionary

    @property
    def word_ids(self) -> np.ndarray:
        """Index of each word in `vocabulary`."""
        return self._words.indices.to_numpy()

    def word_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return hash_strings(self.vocabulary)[self.word_ids]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every `width`-word window that lies within a single text."""
        end_text_indexes = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indexes)] == end_text_indexes)

    @cached_property
    def _words(self) -> pa.DictionaryArray:
        starts, ends = self.word_spans
        separators = bytes(
            byte for byte, byte_class in enumerate(self.kinds) if not byte_class
        )
        buffers = lengths_to_offsets(ends - starts), self.data.translate(
            None, separators
        )
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
        )
        return words.dictionary_encode()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into one flat array of indexes."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from `data` and `offsets`. The last offset marks the end."""
    buffers = map(pa.py_buffer, (offsets.astype(np.int32), data))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def split_batch_by_bytes(
    batch: pa.RecordBatch, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into row slices with about `target_bytes` of `column`, which must be non-null."""
    offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
    for start, end in pairwise([*find_run_starts(offsets // target_bytes), len(batch)]):
        yield batch[start:end]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    hashes = map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(strings))


def combine_hashes(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """Hash ordered pairs of 64-bit values."""
    # The constants come from the SplitMix64 generator.
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def assign_dense_ids(values: np.ndarray) -> np.ndarray:
    """Map values to dense ids 0, 1, ... in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
