"""Infer word-level labels from document-level labels, for corpora without toxic span annotations.

A *cue* is a word or a stem. Cues that occur mostly in toxic documents are candidates. Many of them
merely co-occur with toxic terms, so each toxic document votes for its top-ranked candidates. Words
that match a cue with enough votes become the document's spans.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    length,
    lit,
    log,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from gridtide.llm.batches import to_list_array, map_batches
from gridtide.llm.crf import SentenceBatch
from gridtide.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_MIN_DOCUMENTS = 2
_MIN_PRECISION = 0.5
# Tests a cue's toxic rate against the base rate. About one cue in 100,000 passes by chance.
_MIN_LOG_LIKELIHOOD_RATIO = 10
_COUNTED_PER_DOCUMENT = 3
_VOTES_PER_DOCUMENT = 2


@dataclass(frozen=True)
class _Lexicon:
    """Cues ranked by descending precision."""

    cues: np.ndarray

    def ranks(self, texts: SentenceBatch) -> np.ndarray:
        """Return each word's best cue rank, or the lexicon size if no cue matches."""
        cues = texts.cues().view(np.int64)
        ranks = pc.index_in(cues.ravel(), value_set=pa.array(self.cues, pa.int64()))
        ranks = ranks.fill_null(len(self.cues)).to_numpy().reshape(cues.shape)
        return ranks.min(axis=1)[texts.word_ids]


def infer_toxic_spans(examples: DataFrame) -> DataFrame:
    """Add `spans` to rows with non-null `text` and boolean `toxic`. Non-toxic rows get no spans.

    All candidate cues are collected to the driver, so pass a training sample of bounded size.
    """
    candidates = _build_candidate_lexicon(examples)
    votes = map_batches(
        examples.filter("toxic"),
        lambda batch: _vote_for_cues(batch, candidates),
        "rank long",
    )
    selected = (
        votes.groupBy("rank").count().filter(col("count") >= _MIN_DOCUMENTS).collect()
    )
    lexicon = _Lexicon(candidates.cues[sorted(row.rank for row in selected)])
    return map_batches(
        examples.select("text", "toxic"),
        lambda batch: batch.append_column("spans", _find_cue_spans(batch, lexicon)),
        "text string, toxic boolean, spans array<struct<start: long, end: long>>",
    )


def _build_candidate_lexicon(examples: DataFrame) -> _Lexicon:
    counts = map_batches(
        examples, _count_cues, "cue long, toxic boolean, uses long, documents long"
    )
    n_toxic = F.sum(when(col("toxic"), col("uses")))
    total = F.sum("uses")
    # Wilson score lower bound (z = 2) on the fraction of occurrences that are in toxic documents.
    precision = (n_toxic + 2 - 2 * sqrt(n_toxic * (total - n_toxic) / total + 1)) / (
        total + 4
    )
    log_likelihood_ratio = _log_likelihood(
        n_toxic, total, n_toxic / total
    ) - _log_likelihood(n_toxic, total, lit(_toxic_char_fraction(examples)))
    ranked_cues = (
        counts.groupBy("cue")
        .agg(
            precision.alias("precision"),
            log_likelihood_ratio.alias("evidence"),
            F.sum(when(col("toxic"), col("documents"))).alias("documents"),
        )
        .filter(
            (col("precision") >= _MIN_PRECISION) & (col("documents") >= _MIN_DOCUMENTS)
        )
        .filter(col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO)
        .orderBy(desc("precision"), "cue")
    )
    return _Lexicon(ranked_cues.select("cue").toArrow()["cue"].to_numpy())


def _toxic_char_fraction(examples: DataFrame) -> float:
    toxic_chars = F.sum(when(col("toxic"), length("text")))
    return (
        examples.agg(try_divide(toxic_chars, F.sum(length("text")))).first()[0] or 0.0
    )


def _log_likelihood(n_toxic: Column, total: Column, rate: Column) -> Column:
    return zeroifnull(n_toxic * log(rate)) + zeroifnull(
        (total - n_toxic) * log(1 - rate)
    )


def _count_cues(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = SentenceBatch(batch["text"])
    cues = texts.cues().view(np.int64)
    unique_cues, cue_ids = np.unique(cues, return_inverse=True)
    pair_keys = (
        cue_ids.reshape(cues.shape)[texts.word_ids] * len(texts) + texts.owners[:, None]
    )
    pair_keys, counts = np.unique(
        pair_keys[cues[texts.word_ids] != 0], return_counts=True
    )
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
    bins = 2 * (pair_keys // len(texts)) + is_toxic[pair_keys % len(texts)]
    doc_counts = np.bincount(bins)
    counts = np.bincount(bins, np.minimum(counts, _COUNTED_PER_DOCUMENT)).astype(
        np.int64
    )
    nonempty_bins = np.flatnonzero(doc_counts)
    return pa.record_batch(
        {
            "cue": unique_cues[nonempty_bins // 2],
            "toxic": nonempty_bins % 2 == 1,
            "uses": counts[nonempty_bins],
            "documents": doc_counts[nonempty_bins],
        }
    )


def _vote_for_cues(batch: pa.RecordBatch, lexicon: _Lexicon) -> pa.RecordBatch:
    texts = SentenceBatch(batch["text"])
    ranks = lexicon.ranks(texts)
    matches = np.column_stack([texts.owners, ranks])[ranks < len(lexicon.cues)]
    doc_indices, ranks = np.unique(matches, axis=0).T
    rank_in_doc = np.arange(len(doc_indices)) - np.searchsorted(
        doc_indices, doc_indices
    )
    return pa.record_batch({"rank": ranks[rank_in_doc < _VOTES_PER_DOCUMENT]})


def _find_cue_spans(batch: pa.RecordBatch, lexicon: _Lexicon) -> pa.Array:
    texts = SentenceBatch(batch["text"])
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
    matches = np.flatnonzero(
        (lexicon.ranks(texts) < len(lexicon.cues)) & is_toxic[texts.owners]
    )
    spans = pa.StructArray.from_arrays(
        texts.code_point_spans(matches), ["start", "end"]
    )
    return to_list_array(
        spans, np.bincount(texts.owners[matches], minlength=len(texts))
    )
