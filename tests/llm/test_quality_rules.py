"""Tests for the quality filter cascade: metrics, rejections, rule ordering and short-circuiting."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtide.llm import queries, sql
from gridtide.llm.batches import Texts
from gridtide.llm.quality_rules import (
    MEASURES,
    PROSE_RULES,
    Rule,
    evaluate_documents,
    filter_documents,
    plan_cascade,
)
from tests.comparing import assert_same_rows, physical_plan, records
from tests.llm.texts import documents, random_text, run_duckdb, words


def measure_plainly(text):
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("aaé# \0   \n\n\r\x0b", max_size=60), min_size=1, max_size=5))
def test_measures_match_reference_implementation(texts):
    batch = Texts(pa.array(["skipped", *texts])[1:])
    actual = zip(*(measure(batch) for measure in MEASURES.values()))
    assert list(actual) == list(map(measure_plainly, texts))


def test_repeat_count_is_exact_with_millions_of_distinct_words():
    text = " ".join(map(str, [*range(2_200_000), 7, 8, 9]))
    assert MEASURES["n_repeat_words"](Texts(pa.array([text]))) == [6]


def test_each_rule_rejects_low_quality_text_and_accepts_prose():
    # One synthetic low-quality text per rule.
    bad_texts = {
        "too_short": random_text(49, 0),
        "repeated_phrases": f"{random_text(30, 1)} " * 2,
        "repeated_lines": "\n".join(["menu"] * 9 + [random_text(60, 2)]),
        "many_symbols": " | ".join(words(60, 3)),
        "odd_word_length": " ".join(word * 4 for word in words(60, 4)),
        "shouting": random_text(60, 5).upper(),
        "few_letters": " ".join(f"{n}.50" for n in range(60)),
    }
    for rule in PROSE_RULES:
        assert list(
            rule.rejects(Texts(pa.array([bad_texts[rule.name], random_text(50, 6)])))
        ) == [True, False]


def test_cascade_orders_rules_by_rejections_per_cost_and_short_circuits(spark):
    def is_long(texts):
        sum(range(2_000_000))
        return texts.word_counts > 4

    rules = [
        Rule("never", lambda texts: np.zeros(len(texts), bool)),
        Rule("costly", is_long),
        Rule("cheap", lambda texts: texts.word_counts > 8),
    ]
    docs = documents(spark, [random_text(count, 0) for count in range(1, 11)])
    steps = [
        (step.rule.name, step.rejected_share) for step in plan_cascade(docs, rules)
    ]
    assert steps == [("cheap", 0.2), ("costly", 0.5), ("never", 0)]
    rejected_by = records(
        evaluate_documents(docs, rules).orderBy("doc_id"), "rejected_by"
    )
    assert rejected_by == [(None,)] * 4 + [("costly",)] * 4 + [("cheap",)] * 2


def test_filter_preserves_passing_rows_without_shuffle(spark):
    valid_text = random_text(60, 0)
    docs = documents(
        spark,
        [(1, valid_text), (1, valid_text), (None, valid_text), (2, None), (3, "")],
    )
    filtered = filter_documents(docs)
    assert_same_rows(filtered, docs.filter("length(text) > 0"))
    assert "Exchange" not in physical_plan(filtered)


@pytest.mark.parametrize("tables", ["data_dir", "odd_texts_dir", "no_texts_dir"])
def test_query_matches_reference_sql(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    expected = run_duckdb(sql.QUALITY_VERDICTS, input_dir)
    assert_same_rows(queries.quality_cascade(spark, input_dir), expected)
