"""Select documents that resemble a target corpus using importance resampling.

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's
weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and
taking the top k samples k documents without replacement in proportion to their weights
(Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, log, shiftrightunsigned, xxhash64

from gridtide.llm.batches import (
    Texts,
    build_byte_classes,
    combine_hashes,
    map_batches,
    map_tasks,
)
from gridtide.llm.rows import ROW_KEY, keyed_texts, materialize, text_or_empty
from gridtide.operators.ranks import with_position
from gridtide.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

BUCKETS = 2**14
# Pseudocount per bucket for both models. The target's prior follows the raw distribution.
SMOOTHING = 1.0

_WORD_PUNCT_BYTE_CLASSES = build_byte_classes(
    string.whitespace, apart=string.punctuation
)


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, buckets: int = BUCKETS
) -> np.ndarray:
    """Return the log ratio of target to raw probability for each hash bucket.

    Both models count every feature in every row's `text`, including duplicate rows. Null or empty
    texts and other columns are ignored. If the target has no text, all ratios are 1 (log ratio 0).
    """
    target_counts = _count_features(target, buckets)
    raw_counts = _count_features(raw, buckets)
    prior_weight = SMOOTHING * buckets
    raw_probs = (raw_counts + SMOOTHING) / (raw_counts.sum() + prior_weight)
    target_probs = (target_counts + prior_weight * raw_probs) / (
        target_counts.sum() + prior_weight
    )
    return np.log(target_probs / raw_probs)


def resample(
    docs: DataFrame, log_ratios: np.ndarray, k: int, seed: int = 0
) -> DataFrame:
    """Sample `k` rows; return `doc_id`, `n_features`, `log_weight`, `rank` and `selected` per row.

    Ranks are 1-based, and exactly the top `k` rows are selected, or all rows if there are fewer.
    Noise is derived from the seed, ID and text, so sampling is deterministic. Texts without
    features, such as null or empty ones, have a log weight of 0 but rank last. Long texts are not
    truncated. Duplicate rows get consecutive ranks, other columns are ignored, and an empty input
    produces no rows.
    """
    weighted_docs = materialize(
        map_batches(
            keyed_texts(docs),
            lambda batch: _compute_log_weights(batch, log_ratios),
            "doc_id long, text_hash long, n_features long, log_weight double",
        )
    )
    uniform = (shiftrightunsigned(xxhash64(lit(seed), *ROW_KEY), 12) + 0.5) / 2**52
    sort_key = log(-log(uniform)) - col("log_weight")
    scored_docs = weighted_docs.withColumns(
        {"is_blank": col("n_features") == 0, "order": sort_key}
    )
    return with_position(scored_docs, (), ["is_blank", "order", *ROW_KEY]).select(
        "doc_id",
        "n_features",
        "log_weight",
        (col("position") + 1).alias("rank"),
        (col("position") < k).alias("selected"),
    )


def _count_features(docs: DataFrame, buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            counts += np.bincount(
                _extract_hashed_features(batch["text"], buckets)[1], minlength=buckets
            )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    partial_counts = map_tasks(
        docs.select(text_or_empty().alias("text")),
        count_partition,
        "bucket long, count long",
    )
    totals = np.zeros(buckets)
    for bucket, total in partial_counts.groupBy("bucket").sum("count").collect():
        totals[bucket] = total
    return totals


def _extract_hashed_features(
    batch: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram."""
    texts = Texts(batch, _WORD_PUNCT_BYTE_CLASSES)
    unigrams = texts.word_hashes()
    bigram_starts = texts.window_starts(2)
    hashes = np.concatenate(
        [unigrams, combine_hashes(unigrams[bigram_starts], unigrams[bigram_starts + 1])]
    )
    row_indices = np.concatenate([texts.owners, texts.owners[bigram_starts]])
    return row_indices, (hashes % np.uint64(buckets)).view(np.int64)


def _compute_log_weights(
    batch: pa.RecordBatch, log_ratios: np.ndarray
) -> pa.RecordBatch:
    row_indices, bucket_ids = _extract_hashed_features(batch["text"], len(log_ratios))
    log_weights = np.bincount(row_indices, log_ratios[bucket_ids], batch.num_rows)
    return (
        batch.select(ROW_KEY)
        .append_column(
            "n_features", pa.array(np.bincount(row_indices, minlength=batch.num_rows))
        )
        .append_column("log_weight", pa.array(log_weights, pa.float64()))
    )
