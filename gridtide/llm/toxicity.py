"""Score toxicity and detect toxic spans with a word-level conditional random field (CRF).

The CRF is trained by iterative parameter mixing: tasks update the weights on shards of bounded
size, and Spark averages the deltas (McDonald et al., "Distributed Training Strategies for the
Structured Perceptron", 2010). Forward-backward then gives each word's marginal probability of being
toxic. Consecutive likely toxic words form the spans. The document score is a logistic regression
on the sum and maximum of the marginals and the document length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    isnotnull,
    length,
    lit,
    log1p,
    make_valid_utf8,
    pmod,
    when,
    xxhash64,
)

from gridtide.llm.batches import to_list_array, map_batches
from gridtide.llm.crf import BIAS, NUM_WEIGHTS, ChainFeatures, SentenceBatch
from gridtide.llm.rows import materialize, text_or_empty
from gridtide.llm.span_labels import infer_toxic_spans
from gridtide.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_TRAINING_CHARS = 48_000_000

_SHARD_CHARS = 4_000_000
_MIN_ROW_CHARS = 250
_MIXING_STEPS = 2
_PASSES_PER_STEP = 4
_MINIBATCH_ROWS = 16
_LEARNING_RATE = 0.5
_INITIAL_BIAS = -6.0
_MIN_WEIGHT_DELTA = 0.01
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """CRF `weights` and the calibration coefficients (`curve`) that map marginals to a score."""

    weights: np.ndarray
    curve: tuple[float, ...]


def fit_toxicity_model(
    examples: DataFrame, max_training_chars: int = MAX_TRAINING_CHARS
) -> ToxicityModel:
    """Fit a model on rows of `text` and `toxic` (0 or 1).

    If the input has `spans`, an array of `start` and `end` code point offsets, words that start
    within a span are labelled toxic. Otherwise `infer_toxic_spans` labels the words. Input larger
    than `max_training_chars` is hash-sampled to about that size, keeping texts whole. Unlabelled
    and duplicate rows are dropped. With no toxic rows, the model scores everything near 0.
    """
    sample = materialize(_training_sample(examples, max_training_chars))
    if "spans" not in sample.columns:
        sample = materialize(infer_toxic_spans(sample))
    weights = _fit_weights(sample)
    marginal_stats = _with_marginal_stats(
        sample.select("toxic", "text"), weights, "toxic boolean"
    )
    data = np.array(
        marginal_stats.select("toxic", *_calibration_features()).collect(), float
    )
    return ToxicityModel(
        weights, _fit_calibration(data.reshape(-1, 1 + len(_calibration_features())))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1), `n_words`, `expected_toxic_words` and `spans` per row.

    A span is a run of words that are each more likely toxic than not, with zero-based `start` and
    `end` code point offsets and its maximum `probability`. The score depends only on the text. Null
    text is treated as empty and gets no spans and a low score; long text is not truncated. Rows are
    scored independently, so duplicates and null ids are preserved, and empty input returns no rows.
    Other columns are ignored regardless of their names.
    """
    texts = docs.select(col("doc_id").cast("long"), _valid_text())
    logit = sum(
        coef * feature for coef, feature in zip(model.curve, _calibration_features())
    )
    score = when(col("n_words") > 0, 1 / (1 + exp(-logit))).otherwise(0.0)
    return _with_marginal_stats(texts, model.weights, "doc_id long").select(
        "doc_id", score.alias("score"), "n_words", "expected_toxic_words", "spans"
    )


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty()).alias("text")


def _training_sample(examples: DataFrame, max_chars: int) -> DataFrame:
    columns = [_valid_text(), col("toxic").cast("boolean")]
    if dict(examples.dtypes).get("spans", "").startswith("array<struct"):
        columns.append(col("spans"))
    labelled = examples.select(columns).filter(isnotnull("toxic"))
    (total_chars,) = labelled.agg(F.sum(_row_chars())).first()
    hash_fraction = pmod(xxhash64("text"), lit(2**32)) / 2**32
    return labelled.filter(hash_fraction < max_chars / (total_chars or 1)).distinct()


def _row_chars() -> Column:
    """Return the text length, clamped to a minimum so that a character limit also limits rows."""
    return greatest(length("text"), lit(_MIN_ROW_CHARS))


def _fit_weights(sample: DataFrame) -> np.ndarray:
    num_shards = math.ceil(
        (sample.agg(F.sum(_row_chars())).first()[0] or 1) / _SHARD_CHARS
    )
    sharded = sample.withColumn("lot", xxhash64("toxic", "text", "spans")).withColumn(
        "shard", pmod("lot", lit(num_shards))
    )
    weights = np.zeros(NUM_WEIGHTS, np.float32)
    weights[BIAS] = _INITIAL_BIAS
    for _ in range(_MIXING_STEPS):
        deltas = (
            sharded.groupBy("shard")
            .applyInArrow(
                lambda shard: _train_shard(shard, weights), "slot long, change double"
            )
            .groupBy("slot")
            # Sum as decimals so that the weights do not depend on the aggregation order.
            .agg(
                F.sum(col("change").cast("decimal(12,6)"))
                .cast("double")
                .alias("change")
            )
            .toArrow()
        )
        weights[deltas["slot"].to_numpy()] += deltas["change"].to_numpy() / num_shards
    return weights


def _train_shard(shard: pa.Table, initial_weights: np.ndarray) -> pa.Table:
    """Maximize a shard's log-likelihood with AdaGrad and return the sparse weight deltas."""
    minibatches = []
    for batch in shard.sort_by("lot").to_batches(_MINIBATCH_ROWS):
        texts = SentenceBatch(batch["text"])
        minibatches.append(
            (ChainFeatures.of(texts), _word_in_span_mask(texts, batch["spans"]))
        )
    weights = initial_weights.copy()
    squared_grad_sum = np.ones_like(initial_weights)
    for features, labels in minibatches * _PASSES_PER_STEP:
        indices, gradients = features.gradient(weights, labels)
        squared_grad_sum[indices] += gradients**2
        weights[indices] += (
            _LEARNING_RATE * gradients / np.sqrt(squared_grad_sum[indices])
        )
    changed = np.flatnonzero(np.abs(weights - initial_weights) > _MIN_WEIGHT_DELTA)
    return pa.table(
        {"slot": changed, "change": (weights - initial_weights)[changed].astype(float)}
    )


def _word_in_span_mask(texts: SentenceBatch, spans: pa.Array) -> np.ndarray:
    word_starts = texts.offsets[texts.owners] + texts.code_point_spans(slice(None))[0]
    in_span = np.zeros(len(word_starts), bool)
    for doc_start, doc_end, doc_spans in zip(
        texts.offsets, texts.offsets[1:], spans.to_pylist()
    ):
        for span in doc_spans or ():
            bounds = np.clip(
                [doc_start + span["start"], doc_start + span["end"]], doc_start, doc_end
            )
            in_span[slice(*np.searchsorted(word_starts, bounds))] = True
    return in_span


def _with_marginal_stats(
    df: DataFrame, weights: np.ndarray, passthrough_schema: str
) -> DataFrame:
    """Replace `text` with its word count, the sum and maximum of its marginals, and its spans."""

    def tag_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = SentenceBatch(batch["text"])
        features = ChainFeatures.of(texts)
        marginals, _ = features.marginals(weights)
        expected_counts, max_marginals = np.zeros((2, len(texts)))
        np.add.at(expected_counts, texts.owners, marginals)
        np.maximum.at(max_marginals, texts.owners, marginals)
        return (
            batch.drop_columns("text")
            .append_column("n_words", pa.array(texts.word_counts))
            .append_column("expected_toxic_words", pa.array(expected_counts))
            .append_column("peak", pa.array(max_marginals))
            .append_column(
                "spans", _extract_toxic_spans(texts, features.follows, marginals)
            )
        )

    spans_field = "spans array<struct<start: long, end: long, probability: double>>"
    schema = f"{passthrough_schema}, n_words long, expected_toxic_words double, peak double, {spans_field}"
    return map_batches(df, tag_batch, schema)


def _extract_toxic_spans(
    texts: SentenceBatch, has_previous: np.ndarray, marginals: np.ndarray
) -> pa.Array:
    is_toxic = marginals >= 0.5
    continues_span = is_toxic & np.roll(is_toxic, 1) & has_previous
    first_words = np.flatnonzero(is_toxic & ~continues_span)
    last_words = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
    spans = pa.StructArray.from_arrays(
        [
            texts.code_point_spans(first_words)[0],
            texts.code_point_spans(last_words)[1],
            np.maximum.reduceat(marginals, first_words),
        ],
        ["start", "end", "probability"],
    )
    return to_list_array(
        spans, np.bincount(texts.owners[first_words], minlength=len(texts))
    )


def _calibration_features() -> list[Column]:
    return [lit(1.0), log1p("expected_toxic_words"), col("peak"), log1p("n_words")]


def _fit_calibration(data: np.ndarray) -> tuple[float, ...]:
    """Fit a ridge logistic regression of the first column on the others, by Newton's method."""
    data = data[np.lexsort(data.T)]
    labels, features = data[:, 0], data[:, 1:]
    coefs = np.zeros(features.shape[1])
    if not labels.any():
        return (_INITIAL_BIAS, *coefs[1:].tolist())
    for _ in range(50):
        scores = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = (
            features.T * scores * (1 - scores)
        ) @ features + _RIDGE_PENALTY * np.eye(len(coefs))
        coefs += np.linalg.solve(
            hessian, features.T @ (labels - scores) - _RIDGE_PENALTY * coefs
        )
    return tuple(coefs.tolist())
