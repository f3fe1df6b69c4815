"""Exact top-k BM25 search over an index of bit-sliced Bloom signatures.

The index is a table with one row per block of documents; see `signatures` for the row format. For a
query, the bit slices indicate which documents may contain each term, and at what frequency. The
weighted sum of those bitmaps is an upper bound on each document's score. A document is pruned only
if its bound is below the k-th best exact score found so far. All others are scored exactly, so the
result is identical to exhaustive scoring.

Queries are processed in blocks of bounded size, each against the whole index. Texts and postings are
never shuffled: only the query terms' document frequencies and each task's top k hits per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    log,
    pmod,
    row_number,
    xxhash64,
)

from gridtide.llm.batches import hash_strings, map_batches, map_tasks, find_run_starts
from gridtide.llm.rows import materialize, materialize_large_rows, text_or_empty
from gridtide.llm.signatures import (
    BLOCK_SCHEMA,
    TIERS,
    SignatureBlock,
    build_block,
    compute_probes,
    split_terms,
)
from gridtide.operators.joins import sized
from gridtide.operators.shipping import broadcast_by_value, register_pickle_by_value
from gridtide.store.scratch import scratch_folder, stage_observed

register_pickle_by_value(__name__)

DOCUMENTS_PER_BLOCK = 2048
TERMS_PER_PASS = 20_000

_HIT_SCHEMA = "query_id long, doc_id long, score long"
# Query terms are evaluated against a block in chunks of this size to bound a task's array sizes.
_TERMS_PER_STEP = 256


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores and ties don't depend on summation order.

    A term's weight is floor(1000 ln((2N + 2) / (2df + 1))), where N is the number of documents with
    at least one term and df is the term's document frequency. Each term contributes its weight
    times a saturation between 0 and one million.

    Attributes:
        k1_tenths: The k1 parameter in tenths. Higher values saturate term frequency more slowly.
        b_percent: The b parameter in percent. Higher values penalise long documents more.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def damping(
        self, lengths: list[int], documents: int, total_terms: int
    ) -> np.ndarray:
        """Return k1 times each document's length norm, in thousandths."""
        b = self.b_percent
        norms = [100 - b + b * length * documents // total_terms for length in lengths]
        return self.k1_tenths * np.array(norms, np.int64)

    @staticmethod
    def saturation(frequency: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency, which is non-decreasing in `frequency`."""
        return 10**9 * frequency // np.maximum(1000 * frequency + damping, 1)


DEFAULT_RANKING = Bm25()


def build_index(docs: DataFrame) -> DataFrame:
    """Index each document's full text. The result is staged and can be saved as Parquet for reuse.

    A null or empty text has no terms and never matches. Duplicate rows are indexed separately, null
    ids are preserved, and other columns are ignored. Empty input returns an empty index.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), DOCUMENTS_PER_BLOCK):
                yield build_block(*batch.slice(offset, DOCUMENTS_PER_BLOCK).columns)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return materialize_large_rows(map_tasks(texts, index_partition, BLOCK_SCHEMA))


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    ranking: Bm25 = DEFAULT_RANKING,
    terms_per_pass: int = TERMS_PER_PASS,
) -> DataFrame:
    """Return each query's top `k` documents scoring above 0: `query_id`, `rank`, `doc_id`, `score`.

    `queries` has a `query_id` of type long and a `text` of any length; other columns are ignored.
    Rows with the same id, including null, form one query, in which each term counts once. A query
    without terms has no hits. Ranks start at 1, and ties are broken by ascending `doc_id`, nulls
    last. Returns no rows if either table is empty.
    """
    if k < 1:
        raise ValueError("A search needs a k of at least 1")
    spark = index.sparkSession
    lengths = index.select(explode("lengths").alias("length"))
    n_docs, total_terms = lengths.agg(
        count_if(col("length") > 0), F.sum("length")
    ).first()
    weighted_terms, n_terms = _weight_query_terms(index, queries, n_docs)

    hits_dir = scratch_folder(spark, "hits")
    n_passes = max(math.ceil(n_terms / terms_per_pass), 1)
    for pass_idx in range(n_passes):
        terms = weighted_terms.filter(
            pmod(xxhash64("query_id"), lit(n_passes)) == pass_idx
        ).toArrow()
        queries_bc = broadcast_by_value(
            spark, QueryBlock(terms, k, ranking, n_docs, total_terms)
        )
        hits = map_tasks(
            index,
            lambda rows, queries_bc=queries_bc: queries_bc.value.best_hits(rows),
            _HIT_SCHEMA,
        )
        hits.write.mode("append").parquet(hits_dir)
        queries_bc.destroy()

    rank_window = Window.partitionBy("query_id").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return (
        spark.read.schema(_HIT_SCHEMA)
        .parquet(hits_dir)
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "doc_id", "score"
        )
        .filter(col("rank") <= k)
    )


class QueryBlock:
    """A batch of queries for tasks to evaluate, built from rows of `query_id`, `term` and `weight`."""

    def __init__(
        self, rows: pa.Table, k: int, ranking: Bm25, documents: int, total_terms: int
    ) -> None:
        rows = rows.sort_by("query_id")
        ids = (
            rows["query_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        terms = rows["term"].combine_chunks().dictionary_encode()
        query_offsets = find_run_starts(ids.indices.to_numpy())
        self.query_ids = ids.dictionary
        self.vocabulary = terms.dictionary
        self.terms = np.split(terms.indices.to_numpy(), query_offsets)[1:]
        self.weights = np.split(rows["weight"].to_numpy(), query_offsets)[1:]
        self.k = k
        self.ranking = ranking
        self.corpus_size = (documents, total_terms)

    def best_hits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each query's top k documents in one partition of the index."""
        top_hits = _build_hits_table(*[np.zeros(0, np.int64)] * 3)
        thresholds = np.ones(len(self.terms), np.int64)
        for batch in batches if self.terms else ():
            for row in range(len(batch)):
                top_hits = pa.concat_tables(
                    [
                        top_hits,
                        self._hits_in(SignatureBlock(batch.slice(row, 1)), thresholds),
                    ]
                )
                top_hits = top_hits.sort_by(
                    [(name, "ascending") for name in top_hits.column_names]
                )
                queries = top_hits["query"].to_numpy()
                ranks = np.arange(len(top_hits)) - np.searchsorted(queries, queries)
                is_kth = ranks == self.k - 1
                thresholds[queries[is_kth]] = -top_hits["negated_score"].to_numpy()[
                    is_kth
                ]
                top_hits = top_hits.filter(ranks < self.k)
        query_ids = self.query_ids.take(top_hits["query"])
        scores = pc.negate(top_hits["negated_score"])
        hits = pa.table(
            {"query_id": query_ids, "doc_id": top_hits["doc_id"], "score": scores}
        )
        yield from hits.to_batches()

    def upper_bounds(
        self, block: SignatureBlock, query: int, tier_gains: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on each document's score, using only the bit slices."""
        slice_sums = np.zeros_like(tier_gains)
        for terms, weights in self._steps(query):
            bitmaps = block.may_hold(self._probes[:, terms])
            slice_sums += np.einsum("t,tfd->fd", weights.astype(np.int32), bitmaps)
        return (slice_sums * tier_gains).sum(axis=0)

    def tier_gains(self, damping: np.ndarray) -> np.ndarray:
        """Return the maximum increase in term saturation from reaching each tier, per document."""
        max_saturations = self.ranking.saturation(
            np.array(TIERS[1:])[:, None] - 1, damping
        )
        return np.diff(max_saturations, axis=0, prepend=0, append=10**6)

    def _hits_in(self, block: SignatureBlock, thresholds: np.ndarray) -> pa.Table:
        """Return at least the block's top k hits per query, excluding any below its threshold."""
        damping = self.ranking.damping(block.lengths.to_pylist(), *self.corpus_size)
        term_indices = pc.index_in(self.vocabulary, value_set=block.terms).fill_null(-1)
        term_indices, gains, hits = (
            term_indices.to_numpy().astype(np.int64),
            self.tier_gains(damping),
            [],
        )

        def compute_exact_scores(query: int, docs: np.ndarray) -> np.ndarray:
            scores = np.zeros(len(docs), np.int64)
            for terms, weights in self._steps(query) if len(docs) else ():
                is_in_block = term_indices[terms] >= 0
                frequencies = block.frequencies(term_indices[terms][is_in_block], docs)
                scores += weights[is_in_block] @ self.ranking.saturation(
                    frequencies, damping[docs]
                )
            return scores

        for query, threshold in enumerate(thresholds):
            bounds = self.upper_bounds(block, query, gains)
            if np.count_nonzero(bounds >= threshold) > 4 * self.k:
                top_candidates = np.argpartition(bounds, -self.k)[-self.k :]
                threshold = max(
                    threshold, compute_exact_scores(query, top_candidates).min()
                )
            docs = np.flatnonzero(bounds >= threshold)
            scores = compute_exact_scores(query, docs)
            hits.append(
                np.stack([np.full(len(docs), query), scores, docs])[
                    :, scores >= threshold
                ]
            )
        queries, scores, docs = np.concatenate(hits, axis=1)
        return _build_hits_table(queries, scores, block.doc_ids.take(docs))

    def _steps(self, query: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for offset in range(0, len(self.terms[query]), _TERMS_PER_STEP):
            chunk = slice(offset, offset + _TERMS_PER_STEP)
            yield self.terms[query][chunk], self.weights[query][chunk]

    @cached_property
    def _probes(self) -> np.ndarray:
        hashes = hash_strings(self.vocabulary.cast(pa.binary()))
        return np.stack(
            [compute_probes(hashes, tier) for tier in range(len(TIERS))], axis=-1
        )


def _build_hits_table(
    queries: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray | pa.Array
) -> pa.Table:
    """Build a table of hits with its columns in sort key order for ranking."""
    return pa.table({"query": queries, "negated_score": -scores, "doc_id": doc_ids})


def _weight_query_terms(
    index: DataFrame, queries: DataFrame, documents: int
) -> tuple[DataFrame, int]:
    """Return `query_id`, `term` and `weight` for scoring terms, and an upper bound on their count."""
    texts = queries.select(col("query_id").cast("long"), text_or_empty().alias("text"))
    query_terms, metrics = stage_observed(
        map_batches(
            texts, _extract_query_terms, "query_id long, term string"
        ).distinct(),
        rows=count("*"),
    )
    doc_frequency = F.sum("holders")
    weights = (
        index.select(inline(arrays_zip(col("terms").alias("term"), "holders")))
        .join(sized(query_terms.select("term"), metrics["rows"]), "term", "left_semi")
        .groupBy("term")
        .agg(
            floor(1000 * log((2 * documents + 2) / (2 * doc_frequency + 1))).alias(
                "weight"
            )
        )
        .filter(col("weight") > 0)
    )
    return materialize(query_terms.join(weights, "term")), metrics["rows"]


def _extract_query_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    tokens = split_terms(batch["text"])
    terms = tokens.vocabulary.take(tokens.word_ids).cast(pa.string())
    return pa.record_batch(
        {"query_id": batch["query_id"].take(tokens.owners), "term": terms}
    )
