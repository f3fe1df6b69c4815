"""Tests for the CRF against brute force and the tagger on held-out data. Insults are synthetic."""

import math
import re
import string
from functools import cache
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridtide.llm import queries
from gridtide.llm.crf import (
    BIAS,
    COUPLING,
    NUM_WEIGHTS,
    ChainFeatures,
    SentenceBatch,
    forward_backward,
)
from gridtide.llm.tables import read_table
from gridtide.llm.toxicity import fit_toxicity_model, score_toxicity
from tests import rows
from tests.comparing import records
from tests.llm.texts import documents, random_text, with_conflicting_columns

WORD = re.compile(f"[^{re.escape(string.whitespace + string.punctuation)}]+")


def enumerate_taggings(scores, coupling, has_previous):
    """Return all tag sequences, their masks of adjacent in-span pairs, and their scores."""
    tags = np.array(list(product([False, True], repeat=len(scores))))
    pairs = tags & np.roll(tags, 1, axis=1) & has_previous
    return tags, pairs, tags @ scores + coupling * pairs.sum(axis=1)


@pytest.mark.parametrize("coupling", [-6, 0, 1.5, 9])
def test_marginals_match_brute_force_enumeration(coupling):
    scores = np.random.default_rng(0).normal(-coupling / 2, 3, 12)
    has_previous = ~np.isin(np.arange(12), [0, 7, 8])
    tags, pairs, sequence_scores = enumerate_taggings(scores, coupling, has_previous)
    probabilities = np.exp(sequence_scores) / np.exp(sequence_scores).sum()
    expected = [probabilities @ tags, probabilities @ pairs]
    assert np.allclose(forward_backward(scores, coupling, has_previous), expected)


def test_log_likelihood_gradient_matches_finite_differences():
    features = ChainFeatures.of(
        SentenceBatch(pa.array(["you Grobnik grobniks, you", "", "né you"]))
    )
    weights = np.random.default_rng(1).normal(0, 0.3, NUM_WEIGHTS)
    labels = np.array([0, 1, 1, 1, 1, 0], bool)

    def log_likelihood():
        tags, _, sequence_scores = enumerate_taggings(
            features.scores(weights), weights[COUPLING], features.follows
        )
        return sequence_scores[(tags == labels).all(axis=1)].item() - np.log(
            np.exp(sequence_scores).sum()
        )

    for index, gradient in zip(*features.gradient(weights, labels)):
        baseline = log_likelihood()
        weights[index] += 1e-7
        assert (log_likelihood() - baseline) / 1e-7 == pytest.approx(gradient, abs=1e-4)


def make_toxic_text(seed, insult):
    prefix = f"{random_text(5 + seed % 30, seed)} 😀 "
    span = {"start": len(prefix), "end": len(prefix) + len(insult)}
    return f"{prefix}{insult}! {random_text(20, -seed)}", span


@pytest.mark.parametrize(
    ("insult", "is_marked"), [("rotten grobnik", True), ("Grobnik", False)]
)
def test_learns_spans_from_span_annotations_or_document_labels(
    spark, insult, is_marked
):
    examples = [
        (text, 1, [span])
        for text, span in (make_toxic_text(seed, insult) for seed in range(60))
    ]
    examples += [
        (make_toxic_text(seed, "rotten apple")[0], 0, None) for seed in range(100, 200)
    ]
    examples += [(None, 0, []), ("grobnik", None, None), examples[0]]
    schema = "text string, toxic int, spans array<struct<start: long, end: long>>"
    train_df = rows.table(spark, schema, examples)
    model = fit_toxicity_model(
        with_conflicting_columns(train_df if is_marked else train_df.drop("spans"))
    )

    (toxic_text, span), long_text = make_toxic_text(999, insult), random_text(50_000, 0)
    texts = [
        toxic_text,
        toxic_text,
        make_toxic_text(998, "rotten pear")[0],
        None,
        "",
        f"{long_text} {insult}",
    ]
    docs = documents(spark, texts)
    scored = records(score_toxicity(docs, model).orderBy("doc_id"), "score", "spans")
    assert [score >= 0.5 for score, _ in scored[:5]] == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert (
        scored[5][0]
        > score_toxicity(documents(spark, [long_text]), model).first().score
    )
    actual_spans = [
        [(span["start"], span["end"]) for span in spans] for _, spans in scored
    ]
    insult_spans = [(span["start"], span["end"])]
    assert actual_spans == [
        insult_spans,
        insult_spans,
        [],
        [],
        [],
        [(len(long_text) + 1, len(texts[-1]))],
    ]


def test_training_is_independent_of_partitioning(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    examples = docs.join(labels, "doc_id")
    baseline, repartitioned = (
        fit_toxicity_model(df, 400_000) for df in (examples, examples.repartition(5))
    )
    assert (
        baseline.weights == repartitioned.weights
    ).all() and baseline.curve == pytest.approx(repartitioned.curve)


@cache
def slots_of(word):
    return ChainFeatures.of(SentenceBatch(pa.array([word]))).slots[0]


def reference_marginals(tokens, weights):
    """Compute marginals for one text using sequential forward-backward in log space."""
    feature_weights = np.array([weights[slots_of(word)] for word in tokens], float)
    scores = weights[BIAS] + feature_weights[:, :-2].sum(axis=1)
    scores[1:] += feature_weights[:-1, -2]
    scores[:-1] += feature_weights[1:, -1]
    transitions = [
        np.array([[0, score], [0, score + weights[COUPLING]]]) for score in scores[1:]
    ]
    forward = [np.array([0, scores[0]])]
    backward = [np.zeros(2)]
    for forward_step, backward_step in zip(transitions, reversed(transitions)):
        forward.append(np.logaddexp(*(forward_step + forward[-1][:, None])))
        backward.append(np.logaddexp(*(backward_step + backward[-1]).T))
    return np.exp(np.add(forward, backward[::-1])[:, 1] - np.logaddexp(*forward[-1]))


def reference_score(text, model):
    """Return the toxicity score and the start and end offsets of each predicted toxic span."""
    matches = list(WORD.finditer(text or ""))
    if not matches:
        return 0.0, []
    marginals = reference_marginals([match[0] for match in matches], model.weights)
    features = [
        1,
        math.log1p(marginals.sum()),
        marginals.max(),
        math.log1p(len(matches)),
    ]
    runs = groupby(range(len(matches)), lambda i: marginals[i] >= 0.5)
    toxic_runs = [list(run) for is_toxic, run in runs if is_toxic]
    spans = [(matches[run[0]].start(), matches[run[-1]].end()) for run in toxic_runs]
    return 1 / (1 + math.exp(-np.dot(model.curve, features))), spans


def test_query_matches_reference_tagger(spark, data_dir, monkeypatch):
    models = []

    def spy_fit(examples):
        models.append(fit_toxicity_model(examples))
        return models[-1]

    monkeypatch.setattr(queries, "fit_toxicity_model", spy_fit)
    scored = records(
        queries.toxic_spans(spark, data_dir), "doc_id", "score", "predicted", "spans"
    )
    texts = dict(
        records(pq.read_table(f"{data_dir}/documents.parquet"), "doc_id", "text")
    )
    assert sorted(doc_id for doc_id, *_ in scored) == sorted(texts)
    assert any(spans for *_, spans in scored)
    for doc_id, score, predicted, spans in scored:
        expected_score, expected_spans = reference_score(texts[doc_id], *models)
        assert score == pytest.approx(expected_score, abs=1e-6) and predicted == (
            expected_score >= 0.5
        )
        assert [(span["start"], span["end"]) for span in spans] == expected_spans


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    scored = queries.toxic_spans(spark, input_dir).join(
        read_table(spark, input_dir, "labels"), "doc_id"
    )
    toxic, predicted = np.array(
        records(scored.filter("held_out"), "toxic", "predicted"), bool
    ).T
    assert predicted[toxic].mean() >= 0.85 and predicted[~toxic].mean() <= 0.01


def test_query_handles_edge_case_rows_and_empty_input(
    spark, odd_texts_dir, no_texts_dir
):
    scores = records(queries.toxic_spans(spark, odd_texts_dir), "score")
    assert len(scores) == 70 and all(0 <= score <= 1 for (score,) in scores)
    assert queries.toxic_spans(spark, no_texts_dir).isEmpty()
