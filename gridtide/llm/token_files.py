"""Store a tokenized corpus in binary files that allow reading any token without decoding others.

Each task writes one `.dac` file, a sequence of *pages* of whole documents. A page consists of
little-endian 64-bit words: the magic number, the document count, one entry per document (id,
non-null flag and token count), and then all token ids as a directly addressable code (DAC). The
Parquet index `pages` records each page's location and global token offset. It is written last, so
its presence marks the folder as complete.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    length,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)

from gridtide.llm.batches import to_list_array, map_tasks, release_memory
from gridtide.llm.dac import WORD_DTYPE, DacView, encode
from gridtide.llm.rows import materialize, text_or_empty
from gridtide.llm.task_files import create_output_folder, task_file_name, whole_file
from gridtide.llm.tokenizing import TextEncoder
from gridtide.operators.shipping import broadcast_by_value, register_pickle_by_value
from gridtide.sources.landing import open_location
from gridtide.store.folders import qualify_path

register_pickle_by_value(__name__)

PAGE_TOKENS = 2**19

_MAGIC_NUMBER = int.from_bytes(b"GTDAC001", "little")
_PAGE_INDEX_SCHEMA = "file string, offset long, length long, n_tokens long"
_PAGES_PER_READER = 64


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    page_tokens: int = PAGE_TOKENS,
) -> None:
    """Tokenize each text, append `eos_id`, and write the tokens to a new folder in `doc_id` order.

    A page is flushed once a batch of documents brings it to `page_tokens`. Null or empty text
    produces only `eos_id`, and long text is never truncated. Duplicate rows are kept. Null ids sort
    last, and rows with the same id are ordered by text hash. Other columns are ignored, and empty
    input produces no pages.
    """
    spark = docs.sparkSession
    root = create_output_folder(spark, folder)
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    encoder = broadcast_by_value(spark, TextEncoder(tokenizer_file))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name, index_rows = task_file_name(".dac"), []
        with whole_file(root, file_name) as stream:
            for page, n_tokens in _pages(batches, encoder.value, eos_id, page_tokens):
                location = {
                    "file": file_name,
                    "offset": stream.tell(),
                    "length": page.nbytes,
                }
                index_rows.append(location | {"n_tokens": n_tokens})
                stream.write(page)
                release_memory()
        if index_rows:
            yield pa.RecordBatch.from_pylist(index_rows)

    # Salt with the source partition id so that heavily duplicated rows spread across tasks.
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text"), "origin"]
    sorted_docs = (
        docs.select(
            col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
        )
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    pages = materialize(map_tasks(sorted_docs, write_partition, _PAGE_INDEX_SCHEMA))
    encoder.destroy()
    _with_token_offsets(pages).write.parquet(f"{root}/pages")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return `doc_id`, `start` (global token offset), `n_tokens` and token `ids` per document."""

    def to_lists(token_ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return to_list_array(token_ids.astype(np.int64), lengths)

    return _read_pages(spark, folder, "ids", "array<long>", to_lists)


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_token_files`, but return `ids_crc32`, the CRC-32 of little-endian uint32 ids."""

    def compute_checksums(token_ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        documents = np.split(
            token_ids.astype("<u4", copy=False), np.cumsum(lengths)[:-1]
        )
        return pa.array(map(zlib.crc32, documents), pa.int64())

    return _read_pages(spark, folder, "ids_crc32", "long", compute_checksums)


class TokenReader:
    """Random-access token reader for training. The folder must be on the local file system."""

    def __init__(self, folder: str) -> None:
        self._folder = folder
        self._pages = pq.read_table(f"{folder}/pages").sort_by("start")
        self._ends = np.cumsum(self._pages["n_tokens"].to_numpy())

    def __len__(self) -> int:
        return int(self._ends[-1]) if len(self._ends) else 0

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given corpus positions, using memory-mapped files."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= len(self))).any():
            raise IndexError("A position lies outside the corpus")
        token_ids = np.empty(len(positions), np.uint32)
        page_indices = np.searchsorted(self._ends, positions, side="right")
        for index in np.unique(page_indices):
            (page,), in_page = (
                self._pages.slice(index, 1).to_pylist(),
                page_indices == index,
            )
            words = np.memmap(
                f"{self._folder}/{page['file']}", WORD_DTYPE, "r", page["offset"]
            )
            token_ids[in_page] = _parse_page(words)[2].take(
                positions[in_page] - page["start"]
            )
        return token_ids


def _pages(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    eos_id: int,
    page_tokens: int,
) -> Iterator[tuple[np.ndarray, int]]:
    """Tokenize the batches and yield each encoded page with its token count."""
    entries, token_chunks = [], []
    for batch in batches:
        tokens, lengths = encoder.encode(batch["text"])
        token_chunks.append(np.insert(tokens, np.cumsum(lengths), eos_id))
        doc_ids = batch["doc_id"]
        entries.append(
            np.column_stack([doc_ids.fill_null(0), doc_ids.is_valid(), lengths + 1])
        )
        if sum(map(len, token_chunks)) >= page_tokens:
            yield _build_page(np.concatenate(entries), np.concatenate(token_chunks))
            entries, token_chunks = [], []
    if token_chunks:
        yield _build_page(np.concatenate(entries), np.concatenate(token_chunks))


def _build_page(entries: np.ndarray, token_ids: np.ndarray) -> tuple[np.ndarray, int]:
    header = (
        np.append([_MAGIC_NUMBER, len(entries)], entries).astype("<i8").view(WORD_DTYPE)
    )
    return np.concatenate([header, encode(token_ids)]), len(token_ids)


def _parse_page(words: np.ndarray) -> tuple[pa.Array, np.ndarray, DacView]:
    """Return a page's document ids, their token counts, and a view of its encoded tokens."""
    if words[0] != _MAGIC_NUMBER:
        raise ValueError("This is not a page of a token file")
    header_end = 2 + 3 * int(words[1])
    doc_ids, has_id, lengths = words[2:header_end].view("<i8").reshape(-1, 3).T
    return pa.array(doc_ids, mask=has_id == 0), lengths, DacView(words[header_end:])


def _with_token_offsets(pages: DataFrame) -> DataFrame:
    """Add each page's global token offset. The unpartitioned window sees only one row per file."""
    n_tokens = col("n_tokens")
    file_totals = pages.groupBy("file").agg(F.sum(n_tokens).alias("n_tokens"))
    file_start = F.sum(n_tokens).over(Window.orderBy(length("file"), "file")) - n_tokens
    offset_in_file = (
        F.sum(n_tokens).over(Window.partitionBy("file").orderBy("offset")) - n_tokens
    )
    return pages.join(
        file_totals.select("file", file_start.alias("start")), "file"
    ).withColumn("start", col("start") + offset_in_file)


def _read_pages(
    spark: SparkSession,
    folder: str,
    column: str,
    column_type: str,
    build_column: Callable[[np.ndarray, np.ndarray], pa.Array],
) -> DataFrame:
    location = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_location(location)
        for page in (page for batch in batches for page in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{page['file']}") as file:
                words = np.frombuffer(
                    file.read_at(page["length"], page["offset"]), WORD_DTYPE
                )
            doc_ids, lengths, encoded_tokens = _parse_page(words)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": page["start"] + np.cumsum(lengths) - lengths,
                    "n_tokens": lengths,
                    column: build_column(encoded_tokens.to_array(), lengths),
                }
            )

    pages = spark.read.schema(f"{_PAGE_INDEX_SCHEMA}, start long").parquet(
        f"{location}/pages"
    )
    n_partitions = max(
        pages.count() // _PAGES_PER_READER, spark.sparkContext.defaultParallelism
    )
    schema = f"doc_id long, start long, n_tokens long, {column} {column_type}"
    return map_tasks(pages.repartition(n_partitions), read_partition, schema)
