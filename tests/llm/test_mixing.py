"""Tests for temperature mixing: solving for the exponent and sampling to per-source quotas."""

import math
import re
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest

from gridtide.llm import queries
from gridtide.llm.mixing import MixTarget, mix_sources, compute_source_quotas
from gridtide.llm.tables import read_table
from gridtide.operators import joins
from tests import rows
from tests.comparing import assert_same_rows, physical_plan, records, sorted_records
from tests.llm.texts import random_text, spark_hash, with_conflicting_columns

SIZES = np.array([1_000, 30_000, 969_000])


def solve_mixture(spark, **target_kwargs):
    sizes = rows.table(spark, "source_tokens long", [(size,) for size in [0, *SIZES]])
    quotas = compute_source_quotas(sizes, MixTarget(**target_kwargs))
    _, exponents, weights, tokens = np.array(sorted_records(quotas)).T
    assert np.allclose(weights, SIZES ** exponents[0] / (SIZES ** exponents[0]).sum())
    return -(weights * np.log(weights)).sum() / np.log(3), (tokens / SIZES).max()


def test_exponent_reaches_target_entropy_unless_capped_by_max_epochs(spark):
    entropy, epochs = solve_mixture(spark, entropy=0.8, max_epochs=1000)
    assert entropy == pytest.approx(0.8) and epochs < 1000
    entropy, epochs = solve_mixture(spark, entropy=0.8, max_epochs=4, budget=0.5)
    assert entropy < 0.8 and epochs == 4


def test_each_source_fills_quota_with_full_epochs_then_partial_epoch(spark):
    sources = ["large"] * 600 + ["small"] * 40 + [None] * 20
    doc_rows = [
        (n, random_text(n % 20, n) or None, source) for n, source in enumerate(sources)
    ]
    doc_rows.append((None, "", "without tokens"))
    docs = with_conflicting_columns(
        rows.table(spark, "doc_id long, text string, source string", doc_rows)
    )
    target = MixTarget(budget=0.9, entropy=0.7, max_epochs=10)
    mixed = mix_sources(docs, target)
    samples = mixed.toArrow().to_pandas().fillna({"source": "null"})
    assert set(samples.source) == {"large", "small", "null"} and set(samples.words) == {
        "extra"
    }
    budget = 0.9 * sum(n % 20 for n in range(len(sources)))
    for source, group in samples.groupby("source"):
        assert -1 < group.n_tokens.sum() - group.weight.max() * budget < 20
        assert not group.duplicated(["doc_id", "epoch"]).any()
        full_epoch_sizes = group.groupby("epoch").size()[:-1]
        assert set(full_epoch_sizes) <= {
            sources.count(None if source == "null" else source)
        }
        assert (len(full_epoch_sizes) == 0) == (source == "large")
        assert group.sort_values(["progress", "epoch"]).epoch.is_monotonic_increasing
    small_source = samples[samples.source == "small"].sort_values("progress")
    assert (
        len({tuple(group.block.unique()) for _, group in small_source.groupby("epoch")})
        > 2
    )
    assert_same_rows(mix_sources(docs.repartition(5), target), mixed)


def test_identity_mix_returns_each_row_once(spark, odd_texts_dir):
    docs = spark.read.parquet(f"{odd_texts_dir}/documents.parquet")
    mixed = mix_sources(docs, MixTarget(entropy=0))
    assert Counter(records(mixed, *docs.columns)) == Counter(records(docs))


def reference_sample(docs, exponent):
    by_source, samples = defaultdict(list), []
    for doc_id, text, source in docs:
        unsigned_hash = spark_hash(struct.pack("<q", doc_id), text.encode())
        signed_hash = unsigned_hash - (unsigned_hash >> 63 << 64)
        by_source[source].append((signed_hash, doc_id, len(text.encode().split())))
    sizes = {
        source: sum(row[2] for row in group) for source, group in by_source.items()
    }
    scale = sum(sizes.values()) / sum(size**exponent for size in sizes.values())
    for source, group in by_source.items():
        remaining_quota, num_blocks = round(
            sizes[source] ** exponent * scale
        ), math.ceil(math.sqrt(len(group)))
        for epoch in range(5):
            prefix = source.encode(), struct.pack("<i", epoch)
            block_sort_keys = [
                spark_hash(*prefix, struct.pack("<q", block))
                for block in range(num_blocks)
            ]
            for _, doc_id, num_tokens in sorted(
                group, key=lambda row: (block_sort_keys[row[0] % num_blocks], row)
            ):
                samples += [(doc_id, epoch)] * (remaining_quota > 0)
                remaining_quota -= num_tokens
    return sorted(samples), np.array([*sizes.values()], float)


def test_query_halves_kl_divergence_and_matches_reference_sample(spark, data_dir):
    samples = queries.temperature_mix(spark, data_dir).toArrow()
    ((exponent,),) = set(records(samples, "exponent"))
    docs = records(read_table(spark, data_dir, "documents"), "doc_id", "text", "source")
    expected, sizes = reference_sample(docs, exponent)
    assert sorted_records(samples, "doc_id", "epoch") == expected

    def kl_from_uniform(weights):
        return np.average(np.log(weights / weights.mean()), weights=weights)

    assert kl_from_uniform(sizes**exponent) == pytest.approx(kl_from_uniform(sizes) / 2)
    assert exponent < 0.9 and {epoch for _, epoch in expected} == {0, 1}


@pytest.mark.parametrize("sources", [["web"] * 9, ["web"] * 8 + ["books"]])
def test_mix_without_budget_keeps_all_rows_and_avoids_shuffle(
    spark, monkeypatch, sources
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    doc_rows = [
        (n, random_text(9, n), source) for n, source in enumerate(sources * 100)
    ]
    doc_rows += doc_rows[:1] * 50
    docs = rows.table(spark, "doc_id long, text string, source string", doc_rows)
    mixed = mix_sources(docs, MixTarget(budget=None, entropy=1, max_epochs=3))
    epochs_by_source = {"web": 1, "books": 3}
    expected = sorted(row for row in doc_rows for _ in range(epochs_by_source[row[2]]))
    assert sorted_records(mixed, *docs.columns) == expected
    assert not re.search(r"\) Exchange", physical_plan(mixed))


def test_empty_input_returns_no_samples(spark, no_texts_dir):
    assert queries.temperature_mix(spark, no_texts_dir).isEmpty()


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="max_epochs"):
        MixTarget(budget=2, max_epochs=1)
