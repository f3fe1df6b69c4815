"""Test importance weights against unhashed models, and sampling against those weights."""

import math
import re
import struct
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import avg, col

from gridtide.llm import importance, queries
from gridtide.llm.importance import fit_log_ratios, resample
from gridtide.llm.tables import read_table
from tests.comparing import assert_same_rows, records, sorted_records
from tests.llm.texts import documents, spark_hash


def extract_features(text):
    tokens = re.findall(r"\w+|[^\w\s]+", text or "")
    return [*tokens, *zip(tokens, tokens[1:])]


def test_weights_equal_target_to_raw_likelihood_ratios(spark, monkeypatch):
    monkeypatch.setattr(importance, "SMOOTHING", 1e-12)
    target = ["a b, a b", "b a!! b"]
    raw = [*target, "a b", "a b", "b a b", None, ""]
    target_counts, raw_counts = (
        Counter(f for text in texts for f in extract_features(text))
        for texts in (target, raw)
    )
    expected = [
        sum(
            math.log(
                target_counts[f]
                / target_counts.total()
                / raw_counts[f]
                * raw_counts.total()
            )
            for f in extract_features(text)
        )
        for text in raw
    ]
    log_ratios = fit_log_ratios(documents(spark, target), documents(spark, raw))
    ranked = resample(documents(spark, raw), log_ratios, 3).orderBy("doc_id").toArrow()
    assert ranked["log_weight"].to_pylist() == pytest.approx(expected, abs=1e-6)
    assert sorted_records(ranked, "rank", "selected") == [
        (rank, rank <= 3) for rank in range(1, 8)
    ]


def test_sampling_is_proportional_to_weights_and_deterministic(spark):
    raw = documents(spark, ["wanted", "other"] * 10_000)
    log_ratios = fit_log_ratios(documents(spark, ["wanted"] * 30_000), raw)
    ranked = resample(raw, log_ratios, 1000)
    weights = np.exp(
        records(ranked.filter("doc_id < 2").orderBy("doc_id"), "log_weight")
    )
    share = ranked.filter("selected AND doc_id % 2 = 0").count() / 1000
    assert (
        share == pytest.approx(weights[0, 0] / weights.sum(), abs=0.04)
        and 0.7 < share < 0.95
    )
    assert_same_rows(resample(raw.repartition(3), log_ratios, 1000), ranked)


def test_prefers_held_out_high_quality_documents(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    target = docs.join(labels.filter("quality = 1 AND doc_id % 2 = 0"), "doc_id")
    ranked = resample(docs, fit_log_ratios(target, docs), 850)
    held_out = ranked.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    selection_rates = dict(
        records(held_out.groupBy("quality").agg(avg(col("selected").cast("int"))))
    )
    assert selection_rates[1] > 0.9 and selection_rates[0] < 0.3


def test_query_ranks_by_log_weight_plus_gumbel_noise(spark, data_dir):
    texts = dict(records(read_table(spark, data_dir, "documents"), "doc_id", "text"))
    ranked = (
        queries.importance_resampling(spark, data_dir)
        .filter("n_features > 0")
        .orderBy("rank")
    )
    sort_keys = []
    for doc_id, log_weight in records(ranked, "doc_id", "log_weight"):
        text_hash = xxhash.xxh64_intdigest(texts[doc_id].encode(), 42)
        row_hash = spark_hash(struct.pack("<q", doc_id), struct.pack("<Q", text_hash))
        sort_keys.append(
            log_weight - math.log(-math.log(((row_hash >> 12) + 0.5) / 2**52))
        )
    assert sort_keys == sorted(sort_keys, reverse=True) and len(sort_keys) > 900


def test_blank_texts_rank_last_and_duplicates_rank_consecutively(spark):
    docs = [
        (1, ""),
        (2, None),
        (3, " \n"),
        (4, "bad " * 99),
        (5, "fair"),
        (4, "bad " * 99),
    ]
    ranked = resample(documents(spark, docs), np.full(8, -1.0), 3).orderBy("rank")
    assert records(ranked.filter("selected"), "doc_id") == [(5,), (4,), (4,)]


def test_query_ranks_all_edge_case_rows_and_handles_empty_input(
    spark, odd_texts_dir, no_texts_dir
):
    ranked = sorted_records(
        queries.importance_resampling(spark, odd_texts_dir), "rank", "selected"
    )
    assert ranked == [(rank, rank <= round(70 * 2 / 3)) for rank in range(1, 71)]
    assert queries.importance_resampling(spark, no_texts_dir).isEmpty()
