"""Heuristic quality rules, run as a cascade in which a rejected document meets no further rule.

Each rule is timed on a sample, and the rules are put in the order that rejects the most documents
per CPU second. The order decides only how long the job takes and which rule gets the blame: a
document is kept if it passes them all.
"""

from __future__ import annotations

import string
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, isnull

from gridtide.llm.batches import (
    Texts,
    build_byte_classes,
    assign_dense_ids,
    limit_arrow_batch_size,
    map_batches,
)
from gridtide.llm.rows import text_or_empty
from gridtide.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

Measure = Callable[[Texts], np.ndarray]

SAMPLE_DOCUMENTS = 2_000
_PROFILE_BATCH_SIZE = 250
SYMBOLS = b"#*$%&|<>"

_WINDOW_WORDS = 3
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_NON_NEWLINE_BYTES = build_byte_classes("\n")


def _remembered(measure: Measure) -> Measure:
    """Let all the rules that need a measure of a text share one taking of it."""

    @wraps(measure)
    def recall(texts: Texts) -> np.ndarray:
        if measure.__name__ not in texts.measured:
            texts.measured[measure.__name__] = measure(texts)
        return texts.measured[measure.__name__]

    return recall


@_remembered
def word_count(texts: Texts) -> np.ndarray:
    """Runs of anything but ASCII white space."""
    return texts.word_counts


@_remembered
def word_chars(texts: Texts) -> np.ndarray:
    """Code points in words."""
    uncounted = texts.count_bytes(string.whitespace.encode() + _UTF8_CONTINUATIONS)
    return np.diff(texts.offsets) - uncounted


@_remembered
def symbol_count(texts: Texts) -> np.ndarray:
    """Characters that are typical of markup, tables and spam."""
    return texts.count_bytes(SYMBOLS)


@_remembered
def duplicate_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    lines = Texts(texts.array, _NON_NEWLINE_BYTES)
    has_word = (Texts(lines.vocabulary).word_counts > 0)[lines.word_ids]
    owners = lines.owners[has_word]
    keys = owners * len(lines.vocabulary) + lines.word_ids[has_word]
    repeats = np.delete(owners, np.unique(keys, return_index=True)[1])
    return np.bincount(repeats, minlength=len(texts))


@_remembered
def repeated_words(texts: Texts) -> np.ndarray:
    """Words in three-word windows that their text has twice or more, the first included."""
    starts = texts.window_starts(_WINDOW_WORDS)
    base = len(texts.vocabulary)
    # A window is the number whose digits are its text and words, renumbered if it would overflow.
    windows = texts.owners[starts]
    for step in range(_WINDOW_WORDS):
        if int(windows.max(initial=0)) * base >= 2**62:
            windows = assign_dense_ids(windows)
        windows = windows * base + texts.word_ids[starts + step]
    ordered = np.sort(windows)
    is_repeated = pc.is_in(windows, pa.array(ordered[1:][ordered[1:] == ordered[:-1]]))
    repeated = starts[is_repeated.to_numpy(zero_copy_only=False)]
    covered = np.zeros(len(texts.owners), bool)
    covered[repeated[:, None] + np.arange(_WINDOW_WORDS)] = True
    return np.bincount(texts.owners[covered], minlength=len(texts))


MEASURES: Mapping[str, Measure] = {
    "n_words": word_count,
    "word_chars": word_chars,
    "n_symbols": symbol_count,
    "n_dup_lines": duplicate_lines,
    "n_repeat_words": repeated_words,
}


@dataclass(frozen=True)
class Rule:
    """A named test that gives, for a batch of texts, True for each one that it rejects."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


def _has_odd_word_length(texts: Texts) -> np.ndarray:
    chars = word_chars(texts)
    return (chars < 3 * word_count(texts)) | (chars > 12 * word_count(texts))


def _is_shouting(texts: Texts) -> np.ndarray:
    capitals = texts.count_bytes(string.ascii_uppercase.encode())
    return 10 * capitals > 3 * word_chars(texts)


def _has_few_letters(texts: Texts) -> np.ndarray:
    others = texts.count_bytes((string.digits + string.punctuation).encode())
    return 10 * others > 4 * word_chars(texts)


def _repeats_lines(texts: Texts) -> np.ndarray:
    return 2 * duplicate_lines(texts) > texts.count_bytes(b"\n") + 1


PROSE_RULES = (
    Rule("too_short", lambda texts: word_count(texts) < 50),
    Rule(
        "repeated_phrases", lambda texts: 2 * repeated_words(texts) > word_count(texts)
    ),
    Rule("repeated_lines", _repeats_lines),
    Rule("many_symbols", lambda texts: 10 * symbol_count(texts) > word_count(texts)),
    Rule("odd_word_length", _has_odd_word_length),
    Rule("shouting", _is_shouting),
    Rule("few_letters", _has_few_letters),
)


@dataclass(frozen=True)
class Step:
    """A rule's place in a cascade, with the estimates that earned it."""

    rule: Rule
    seconds_per_document: float
    rejected_share: float


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> list[Step]:
    """Order the rules by rejection per cost, as measured on about `sample_documents` documents.

    Rules overlap, so a step's `rejected_share` is that among the sampled documents which the steps
    before it let through. Ties go to the cheaper rule; without documents the order is as given.
    """
    share = min(1.0, sample_documents / max(docs.count(), 1))
    sample = docs.select(text_or_empty().alias("text")).sample(fraction=share, seed=0)
    # Left in its files, the sample is a text or two per task, and the timing mere call overhead.
    trials = map_batches(
        sample.repartition(max(sample_documents // _PROFILE_BATCH_SIZE, 1)),
        lambda batch: _profile_rules(batch["text"], rules),
        "seconds array<double>, rejects array<boolean>",
    ).collect()
    if not trials:
        return [Step(rule, 0.0, 0.0) for rule in rules]

    costs = np.maximum(np.mean([trial.seconds for trial in trials], axis=0), 1e-12)
    passing = np.array([trial.rejects for trial in trials])
    steps, waiting = [], list(range(len(rules)))
    while waiting:
        shares = passing.sum(axis=0) / max(len(passing), 1)
        best = max(
            waiting, key=lambda index: (shares[index] / costs[index], -costs[index])
        )
        steps.append(Step(rules[best], float(costs[best]), float(shares[best])))
        waiting.remove(best)
        passing = passing[~passing[:, best]]
    return steps


def evaluate_documents(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    measures: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Per row: `doc_id`, the `measures`, `rejected_by` (a rule's name, or null) and `kept`.

    Measures are taken of every document, however early it is rejected. A null text is an empty one,
    with all counts 0, and too short to keep. Texts of any length are read whole. Every row is
    judged alone, so repeated rows and null ids give a row each, and an empty table gives none.
    Other columns are ignored, whatever their names.
    """
    judged = docs.select(
        "doc_id", _evaluate_rules(docs, rules, measures or {}).alias("verdict")
    )
    return judged.select("doc_id", "verdict.*").withColumn(
        "kept", isnull("rejected_by")
    )


def filter_documents(docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES) -> DataFrame:
    """The rows that `judge_documents` keeps, with all their columns and without a shuffle."""
    return docs.filter(_evaluate_rules(docs, rules, {})["rejected_by"].isNull())


def _evaluate_rules(
    docs: DataFrame, rules: Sequence[Rule], measures: Mapping[str, Measure]
) -> Column:
    ordered = [step.rule for step in plan_cascade(docs, rules)]
    limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf("".join(f"`{name}` long, " for name in measures) + "rejected_by string")
    def verdict(batch: pa.Array) -> pa.Array:
        texts = Texts(batch)
        values = [pa.array(measure(texts), pa.int64()) for measure in measures.values()]
        return pa.StructArray.from_arrays(
            [*values, _first_failed_rules(texts, ordered)], [*measures, "rejected_by"]
        )

    return verdict(text_or_empty())


def _first_failed_rules(texts: Texts, rules: Sequence[Rule]) -> pa.Array:
    blame = np.full(len(texts), None, object)
    passing = np.arange(len(texts))
    for rule in rules:
        if len(passing) and (rejected := rule.rejects(texts)).any():
            blame[passing[rejected]] = rule.name
            passing = passing[~rejected]
            texts = texts.take(np.flatnonzero(~rejected))
    return pa.array(blame, pa.string())


def _profile_rules(batch: pa.Array, rules: Sequence[Rule]) -> pa.RecordBatch:
    """Run every rule on all texts. Each starts afresh, so it pays for the words that it needs."""
    seconds = np.zeros((len(batch), len(rules)))
    rejects = np.zeros(seconds.shape, bool)
    for index, rule in enumerate(rules):
        began = time.thread_time()
        rejects[:, index] = rule.rejects(Texts(batch))
        seconds[:, index] = (time.thread_time() - began) / len(batch)
    return pa.record_batch({"seconds": list(seconds), "rejects": list(rejects)})
