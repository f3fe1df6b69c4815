"""Align the tokens of two tokenizers to transfer labels or logits between them.

Tokens A and B are *linked* if their byte ranges overlap. One of them then starts inside the other,
so two as-of joins find all links by matching each token's start offset to the covering token on the
other side. A *group* ends where linked tokens share an end offset, so its tokens decode to the same
bytes on both sides.

Each task aligns its batches with pandas. Spark then counts the token id pairs across the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    count_if,
    explode,
    get,
    posexplode,
    shiftright,
    when,
    xxhash64,
)

from gridtide.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    map_tasks,
    find_run_starts,
)
from gridtide.llm.rows import null_safe_join, materialize, text_or_empty
from gridtide.llm.vocabularies import PairEncoder, Vocabulary
from gridtide.operators import joins
from gridtide.operators.ranks import with_position
from gridtide.operators.shipping import broadcast_by_value, register_pickle_by_value

register_pickle_by_value(__name__)

OUTPUT_TYPES = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "n_links": "long",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "links": "array<struct<a: int, b: int>>",
    "groups": "string",
    "pairs": "array<long>",
    "pair_links": "array<int>",
}
COUNT_OUTPUTS = ("n_a", "n_b", "n_groups", "n_links")
TOKEN_OUTPUTS = ("a_ids", "b_ids", "links", "groups")
PAIR_OUTPUTS = ("pairs", "pair_links")

_TOKENS_PER_MERGE = 2**16
_SEPARATORS = ",|;"


def align_tokens(
    docs: DataFrame,
    a_vocab: Vocabulary,
    b_vocab: Vocabulary,
    outputs: Sequence[str] = (*COUNT_OUTPUTS, *TOKEN_OUTPUTS),
) -> DataFrame:
    """Return `doc_id` and the requested `outputs` for each row. See `Alignment` for the outputs.

    Each text is encoded in full with a leading space, and special tokens are treated as plain text.
    A text that is null, empty or not losslessly encodable by both vocabularies has no tokens: its
    counts are 0 and its other outputs are empty. Duplicate rows and null ids are preserved, and
    other columns are ignored. Empty input returns no rows.
    """
    broadcast_encoder = broadcast_by_value(
        docs.sparkSession, PairEncoder(a_vocab, b_vocab)
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = broadcast_encoder.value
        token_sizes = [
            pc.binary_length(tokens).to_numpy() for tokens in encoder.token_bytes
        ]
        id_strings = _numerals(max(map(len, token_sizes)))
        for batch in batches:
            a_ids, b_ids = encoder.encode(batch["text"])
            chunk_starts = find_run_starts(
                a_ids.offsets.to_numpy()[:-1] // _TOKENS_PER_MERGE
            )
            for chunk in map(slice, chunk_starts, [*chunk_starts[1:], len(batch)]):
                alignment = Alignment(
                    a_ids[chunk], b_ids[chunk], *token_sizes, id_strings
                )
                columns = {name: getattr(alignment, name) for name in outputs}
                yield pa.record_batch({"doc_id": batch["doc_id"][chunk], **columns})

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    fields = ["doc_id long", *(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)]
    return map_tasks(texts, align_partition, ", ".join(fields))


def count_token_pairs(aligned: DataFrame) -> DataFrame:
    """Return each linked `pair` with `a_id`, `b_id`, its document count `documents` and `is_best`.

    `aligned` must have the `PAIR_OUTPUTS` columns, and each row counts as one document. `is_best`
    flags the pairs with the highest count per `a_id`, including ties. These pairs form a mapping
    from the first vocabulary to the second.
    """
    a_id = shiftright("pair", 32).cast("int")
    max_documents = F.max("documents").over(Window.partitionBy(a_id))
    return (
        aligned.select(explode("pairs").alias("pair"))
        .groupBy("pair")
        .agg(count("*").alias("documents"))
        .select(
            "pair",
            a_id.alias("a_id"),
            col("pair").bitwiseAND(2**32 - 1).cast("int").alias("b_id"),
            "documents",
            (col("documents") == max_documents).alias("is_best"),
        )
    )


def with_link_support(aligned: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """Replace the `PAIR_OUTPUTS` columns of materialized rows with link frequency metrics.

    `pair_counts` is the output of `count_token_pairs`. `n_best` counts a row's links whose pair is
    flagged `is_best`, and `count_sum` sums the pair's document count over all of the row's links.
    Both are 0 for rows without links. Pairs missing from `pair_counts` contribute nothing.
    """
    pair_counts = materialize(pair_counts.select("pair", "documents", "is_best"))
    link_count = col("links")
    # Rows with the same id and pairs have equal support, so sum it and divide by the row count.
    keyed = aligned.withColumn("pairs_hash", xxhash64(*PAIR_OUTPUTS))
    join_keys = ("doc_id", "pairs_hash")
    doc_pairs = (
        keyed.select(
            *join_keys, "pair_links", posexplode("pairs").alias("place", "pair")
        )
        .withColumn("links", get("pair_links", col("place")))
        .drop("pair_links")
    )

    def sum_per_row(value: Column) -> Column:
        return call_function("div", F.sum(value), count_if(col("place") == 0))

    support = (
        _join_pair_counts(doc_pairs, pair_counts)
        .groupBy(*join_keys)
        .agg(
            sum_per_row(when(col("is_best"), link_count)).alias("n_best"),
            sum_per_row(link_count * col("documents")).alias("count_sum"),
        )
    )
    passthrough = keyed.drop(*PAIR_OUTPUTS, "n_best", "count_sum")
    joined = null_safe_join(passthrough, joins.shuffled(support), join_keys, "left")
    return joined.drop("pairs_hash").fillna(0, ["n_best", "count_sum"])


class Alignment:
    """Token alignment for a batch of documents in a task. Outputs have one value per document."""

    def __init__(
        self,
        a_ids: pa.ListArray,
        b_ids: pa.ListArray,
        a_sizes: np.ndarray,
        b_sizes: np.ndarray,
        id_strings: pa.Array,
    ) -> None:
        self.a_ids = a_ids
        self.b_ids = b_ids
        self._numerals = id_strings
        self.n_a, self.n_b = (
            np.diff(ids.offsets).astype(np.int64) for ids in (a_ids, b_ids)
        )
        self._a, self._b = (ids.flatten().to_numpy() for ids in (a_ids, b_ids))
        a_spans = _build_token_offsets(a_sizes[self._a], self.n_a)
        b_spans = _build_token_offsets(b_sizes[self._b], self.n_b)

        # Tokens with the same start offset match in both directions. Keep only the match from A.
        covering_b = _find_covering_tokens(a_spans, b_spans)
        covering_a = _find_covering_tokens(b_spans, a_spans)
        unaligned_b = np.flatnonzero(
            a_spans["start"].to_numpy()[covering_a] != b_spans["start"].to_numpy()
        )
        links = np.append(
            a_spans["token"].to_numpy() << 32 | covering_b,
            covering_a[unaligned_b] << 32 | unaligned_b,
        )
        links.sort(kind="stable")
        self._from = links >> 32
        self._to = links & (2**32 - 1)
        self._owners = a_spans["document"].to_numpy()[self._from]
        a_ends = a_spans["end"].to_numpy()[self._from]
        b_ends = b_spans["end"].to_numpy()[self._to]
        self._closing = np.flatnonzero(a_ends == b_ends)

    @cached_property
    def n_links(self) -> np.ndarray:
        """Number of overlapping token pairs."""
        return self._per_document(self._owners)

    @property
    def n_groups(self) -> np.ndarray:
        """Number of token end offsets shared by both sides."""
        return self._per_document(self._owners[self._closing])

    @property
    def links(self) -> pa.Array:
        """Links in text order, as indexes `a` and `b` into `a_ids` and `b_ids`."""
        sides = (self._from, self.n_a), (self._to, self.n_b)
        positions = [
            (indexes - lengths_to_offsets(counts)[self._owners]).astype(np.int32)
            for indexes, counts in sides
        ]
        return to_list_array(
            pa.StructArray.from_arrays(positions, ["a", "b"]), self.n_links
        )

    @property
    def groups(self) -> pa.Array:
        """Token ids by group, serialized as `a1,a2|b1;a3|b2,b3`."""
        a_ends = self._from[self._closing] + 1
        b_ends = self._to[self._closing] + 1
        a_counts = np.diff(a_ends, prepend=0)
        b_counts = np.diff(b_ends, prepend=0)
        codes = np.empty(len(self._a) + len(self._b), np.int32)
        codes[np.arange(len(self._a)) + np.repeat(b_ends - b_counts, a_counts)] = (
            self._a
        )
        codes[np.arange(len(self._b)) + np.repeat(a_ends, b_counts)] = self._b
        codes *= len(_SEPARATORS)
        codes[a_ends + b_ends - b_counts - 1] += _SEPARATORS.index("|")
        codes[a_ends + b_ends - 1] += _SEPARATORS.index(";")
        serialized = pc.binary_join(
            to_list_array(self._numerals.take(codes), self.n_a + self.n_b), ""
        )
        return pc.ascii_rtrim(serialized, ";")

    @property
    def pairs(self) -> pa.Array:
        """Distinct pairs of linked token ids, packed with A's id in the upper 32 bits."""
        return self._distinct_pairs[0]

    @property
    def pair_links(self) -> pa.Array:
        """Number of links for each entry in `pairs`."""
        return self._distinct_pairs[1]

    @cached_property
    def _distinct_pairs(self) -> tuple[pa.Array, pa.Array]:
        pairs = self._a[self._from].astype(np.int64) << 32 | self._b[self._to]
        doc_offsets = lengths_to_offsets(self.n_links)
        for doc_pairs in np.split(pairs, doc_offsets[1:-1]):
            doc_pairs.sort()
        is_run_start = np.append(np.diff(pairs, prepend=-1) != 0, True)
        is_run_start[doc_offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        pairs_per_doc = np.diff(np.searchsorted(run_starts, doc_offsets))
        link_counts = np.diff(run_starts).astype(np.int32)
        return to_list_array(pairs[run_starts[:-1]], pairs_per_doc), to_list_array(
            link_counts, pairs_per_doc
        )

    def _per_document(self, doc_indexes: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(doc_indexes, np.arange(len(self.n_a) + 1)))


def _build_token_offsets(
    token_sizes: np.ndarray, tokens_per_doc: np.ndarray
) -> pd.DataFrame:
    """Build one side's token spans. Offsets accumulate across documents to keep join keys sorted."""
    offsets = lengths_to_offsets(token_sizes)
    columns = {
        "document": np.repeat(np.arange(len(tokens_per_doc)), tokens_per_doc),
        "start": offsets[:-1],
        "end": offsets[1:],
        "token": np.arange(len(token_sizes)),
    }
    return pd.DataFrame(columns, copy=False)


def _find_covering_tokens(
    tokens: pd.DataFrame, other_tokens: pd.DataFrame
) -> np.ndarray:
    """For each token, return the index of the token in `other_tokens` that contains its start."""
    merged = pd.merge_asof(
        tokens[["document", "start"]],
        other_tokens[["document", "start", "token"]],
        on="start",
        by="document",
    )
    return merged["token"].to_numpy(np.int64)


def _numerals(id_count: int) -> pa.Array:
    """Build a lookup table of decimal id strings, with one entry per id and trailing separator."""
    return pa.array([f"{id_}{sep}" for id_ in range(id_count) for sep in _SEPARATORS])


def _join_pair_counts(doc_pairs: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """Left join the pair counts. The most frequent pairs are always broadcast to avoid skew."""
    if joins.fits_broadcast(pair_counts.count()):
        return doc_pairs.join(broadcast(pair_counts), "pair", "left")
    ranked = with_position(pair_counts, (), ["documents", "pair"])
    is_frequent = col("group_size") - col("position") <= joins.MAX_BROADCAST_ROWS
    frequent = broadcast(
        materialize(ranked.where(is_frequent).select(pair_counts.columns))
    )
    rare = doc_pairs.join(frequent, "pair", "left_anti").join(
        joins.shuffled(pair_counts), "pair", "left"
    )
    return doc_pairs.join(frequent, "pair").unionByName(rare)
