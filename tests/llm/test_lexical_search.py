"""Tests for signature-based search against exhaustive BM25 scoring."""

import math
import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from gridtide.llm import lexical_search, queries, signatures, sql
from gridtide.llm.lexical_search import Bm25, QueryBlock, build_index, search
from gridtide.llm.signatures import SignatureBlock, build_block
from tests import rows
from tests.comparing import assert_same_rows, sorted_records
from tests.llm.texts import documents, run_duckdb, with_conflicting_columns, words


def count_terms(text):
    return Counter(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def reference_scores(texts, query_terms, ranking):
    term_counts = [count_terms(text) for text in texts]
    total_terms = sum(tf.total() for tf in term_counts)
    num_nonempty = sum(map(bool, term_counts))
    doc_freq = Counter(term for tf in term_counts for term in tf)
    weights = {
        t: math.floor(1000 * math.log((2 * num_nonempty + 2) / (2 * doc_freq[t] + 1)))
        for t in query_terms
    }

    def score(tf):
        norm = (
            100
            - ranking.b_percent
            + ranking.b_percent * tf.total() * num_nonempty // total_terms
        )
        return sum(
            weights[t] * (10**9 * tf[t] // (1000 * tf[t] + ranking.k1_tenths * norm))
            for t in query_terms & tf.keys()
        )

    return [score(tf) for tf in term_counts], weights, (num_nonempty, total_terms)


def skewed_texts(count, seed):
    rng, vocabulary = Random(seed), words(900, 0)
    weights = [1 / rank for rank in range(1, 901)]
    lengths = rng.choices([1, 8, 60, 400, 3000], [2, 5, 9, 4, 1], k=count)
    return [" ".join(rng.choices(vocabulary, weights, k=length)) for length in lengths]


@pytest.mark.parametrize(
    ("k", "ranking"), [(10, Bm25()), (2, Bm25(k1_tenths=0, b_percent=100))]
)
def test_top_k_matches_exhaustive_scoring(spark, monkeypatch, k, ranking):
    monkeypatch.setattr(lexical_search, "DOCUMENTS_PER_BLOCK", 70)
    texts = skewed_texts(300, 1)
    docs = [
        *enumerate(texts),
        (7, texts[7]),
        (None, texts[7]),
        (301, None),
        (302, ""),
        (303, "?!"),
    ]
    docs += [(400 - n, "Tied_É tied-é\x00\x7f😀") for n in range(60)] + [
        (None, "tied é")
    ]
    query_rows = [
        *enumerate(skewed_texts(9, 2)),
        (0, "TIED"),
        (20, None),
        (21, "unseen"),
        (22, "é"),
    ]
    query_rows += [(None, texts[7]), (None, texts[7]), (23, " ".join(texts))]

    terms_by_query, expected = defaultdict(set), []
    for query_id, text in query_rows:
        terms_by_query[query_id] |= count_terms(text).keys()
    for query_id, terms in terms_by_query.items():
        scores, _, _ = reference_scores([text for _, text in docs], terms, ranking)
        hits = sorted(
            (-s, id_ is None, id_) for s, (id_, _) in zip(scores, docs) if s > 0
        )[:k]
        expected += [
            (query_id, rank, id_, -s) for rank, (s, _, id_) in enumerate(hits, start=1)
        ]

    index = build_index(documents(spark, docs).repartition(2))
    queries_df = with_conflicting_columns(
        rows.table(spark, "query_id long, text string", query_rows)
    )
    actual = search(index, queries_df, k, ranking, terms_per_pass=600)
    assert Counter(sorted_records(actual)) == Counter(expected)


@pytest.mark.parametrize("bits_per_entry", [signatures.BITS_PER_ENTRY, 0.1])
def test_upper_bounds_hold_and_large_filters_prune_most_documents(
    monkeypatch, bits_per_entry
):
    monkeypatch.setattr(signatures, "BITS_PER_ENTRY", bits_per_entry)
    texts = skewed_texts(1000, 3)
    query_terms = count_terms(" ".join(words(900, 0)[::30])).keys()
    scores, weights, corpus_stats = reference_scores(texts, query_terms, Bm25())
    term_rows = [
        {"query_id": 0, "term": t.decode(), "weight": w} for t, w in weights.items()
    ]
    query_block = QueryBlock(pa.Table.from_pylist(term_rows), 10, Bm25(), *corpus_stats)
    block = SignatureBlock(build_block(pa.array(range(1000)), pa.array(texts)))
    gains = query_block.tier_gains(
        Bm25().damping(block.lengths.to_pylist(), *corpus_stats)
    )
    bounds = query_block.upper_bounds(block, 0, gains)
    assert (bounds >= np.array(scores)[block.doc_ids]).all()
    assert (np.count_nonzero(bounds >= sorted(scores)[-10]) < 200) == (
        bits_per_entry > 1
    )


def test_documents_without_terms_never_match(spark):
    queries_df = rows.table(spark, "query_id long, text string", [(1, "word")])
    assert search(
        build_index(documents(spark, [None, "", "..."])), queries_df
    ).isEmpty()


@pytest.mark.parametrize("tables", ["data_dir", "odd_texts_dir", "no_texts_dir"])
def test_query_matches_reference_sql(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    expected = run_duckdb(sql.BENCHMARK_NEIGHBOURS, input_dir)
    assert_same_rows(queries.benchmark_neighbours(spark, input_dir), expected)
