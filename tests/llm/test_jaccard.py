"""Test the grouped prefix-filter Jaccard join against a brute-force all-pairs comparison."""

import re
import string
from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow.parquet as pq
import pytest

from gridtide.llm import jaccard, queries, tiles
from gridtide.llm.cliques import find_cliques
from gridtide.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    group_documents,
    link_documents,
)
from tests import rows
from tests.comparing import assert_same_rows, records, sorted_records
from tests.llm.texts import documents, replace_words, random_text, words

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_components(docs, width, threshold, counting_links=True):
    """Return each row's ID, shingle count, component ID and either link count or component size."""

    def extract_shingles(text):
        tokens = re.findall(
            r"[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
        )
        starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
        return {tuple(tokens[start : start + width]) for start in starts}

    shingle_sets = [extract_shingles(text) for _, text in docs]
    link_counts = [0] * len(docs)
    components = [{i} for i in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= Fraction(threshold) * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    min_ids = [
        min({docs[i][0] for i in members} - {None}, default=None)
        for members in components
    ]
    counts = link_counts if counting_links else map(len, components)
    linked = zip(
        (doc_id for doc_id, _ in docs), map(len, shingle_sets), min_ids, counts
    )
    return sorted(linked, key=lambda row: [(value is not None, value) for value in row])


def edge_case_corpus():
    rng = Random(0)
    base = random_text(100, 0)
    footer = random_text(60, 1)
    long_text = random_text(30_000, 2)
    texts = [None, "", " \n", "one", "ONE ", "one two", "É", "é", "a " * 9, "a " * 30]
    texts += [replace_words(base, *rng.sample(range(100), n % 4)) for n in range(120)]
    texts += [f"{random_text(n, 10 + n)} {footer}" for n in range(30)]
    texts += [" ".join(words(200, 3)[start : start + 60]) for start in range(0, 140, 3)]
    texts += [" ".join(words(n, 4)) for n in (19, 20, 23, 24)]
    texts += [" ".join(rng.choices("xy", k=rng.randint(3, 30))) for _ in range(80)]
    texts += [
        replace_words(random_text(240, 8), *rng.sample(range(240), n % 7))
        for n in range(170)
    ]
    texts += [
        f"{random_text(100, 9)} {random_text(n % 25, 100 + n)}" for n in range(100)
    ]
    texts += [
        long_text,
        replace_words(long_text, 29_000),
        f"{long_text[:100_000]} {random_text(15_000, 5)}",
    ]
    docs = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    return [
        *docs,
        docs[20],
        (None, base),
        (None, random_text(9, 6)),
        (docs[20][0], random_text(9, 7)),
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "block_sets"), [(4, "0.85", 16), (5, "0.8", 128)]
)
def test_links_and_components_match_brute_force(spark, width, threshold, block_sets):
    docs = edge_case_corpus()
    linked = link_documents(
        documents(spark, docs), SimilarityConfig(width, float(threshold)), block_sets
    )
    assert sorted_records(linked) == reference_components(docs, width, threshold)


@pytest.mark.usefixtures("with_and_without_broadcasts")
def test_large_clusters_skip_pairwise_block_comparisons(spark, monkeypatch):
    base = random_text(300, 0)
    template = random_text(100, 1)
    block_pairs = []
    near_duplicates = [replace_words(base, pos) for pos in range(160)]
    templated_texts = [f"{template} {random_text(12, 10 + n)}" for n in range(160)]
    outlier = replace_words(base, 0, 50, 100, 150, 200, 250)
    docs = list(
        enumerate([*near_duplicates, *near_duplicates[:9], *templated_texts, outlier])
    )

    def spy_all_tiles(postings):
        block_pairs.extend(records(candidate_tiles := tiles.all_tiles(postings)))
        return candidate_tiles

    monkeypatch.setattr(jaccard, "all_tiles", spy_all_tiles)
    linked = link_documents(
        documents(spark, docs), SimilarityConfig(4, 0.85), block_sets=4
    )
    assert sorted_records(linked) == reference_components(docs, 4, "0.85")
    # Each cluster fills 40 blocks, but only pairs involving the outlier's block are compared.
    assert 0 < len(set(map(frozenset, block_pairs))) <= 41


@pytest.fixture
def rows_sent(monkeypatch):
    """Return a list that records how many shingle sets each round sends to its tiles."""
    counts, original_verify = [], jaccard._verified

    def spy_verify(members, selected_tiles, *args):
        counts.append(members.join(selected_tiles, "block").count())
        return original_verify(members, selected_tiles, *args)

    monkeypatch.setattr(jaccard, "_verified", spy_verify)
    return counts


def partially_linked_duplicates(size):
    """Generate near-duplicates missing three words each, so only some pairs link (no clique)."""
    rng, base = Random(size), words(200, 0)
    deletions = [set(rng.sample(range(200), 3)) for _ in range(size)]
    return [
        " ".join(word for i, word in enumerate(base) if i not in deleted)
        for deleted in deletions
    ]


def test_multi_round_components_match_brute_force(spark, monkeypatch, rows_sent):
    monkeypatch.setattr(tiles, "SLICE_BLOCKS", 2)
    monkeypatch.setattr(jaccard, "_FIRST_REACH", 1)
    docs = [*edge_case_corpus(), *enumerate(partially_linked_duplicates(100), 2000)]
    grouped = group_documents(
        documents(spark, docs), SimilarityConfig(4, 0.85), block_sets=4
    )
    assert sorted_records(grouped) == reference_components(
        docs, 4, "0.85", counting_links=False
    )
    assert len(rows_sent) > 2


def test_cost_scales_linearly_for_partially_linked_cluster(spark, rows_sent):
    totals = []
    for size in (2000, 8000):
        grouped = group_documents(
            documents(spark, partially_linked_duplicates(size)),
            SimilarityConfig(4, 0.85),
        )
        assert set(records(grouped, "component_size")) == {(size,)}
        totals.append(sum(rows_sent))
        rows_sent.clear()
    assert totals[1] <= 5 * totals[0] and totals[1] <= 10 * 8000


@pytest.mark.usefixtures("with_and_without_broadcasts")
@pytest.mark.parametrize("reach", [1, 3, 100])
def test_each_tile_is_emitted_or_both_blocks_are_deferred(spark, monkeypatch, reach):
    monkeypatch.setattr(tiles, "SLICE_BLOCKS", 3)
    rng = Random(0)
    cliques = {block: rng.choice([tiles.NO_CLIQUE, 1, 2]) for block in range(-40, 40)}
    postings = [
        (shingle, cliques[block], block, size - 2, size, rng.random() < 0.5)
        for shingle, n_blocks in enumerate([30, 9, *[2] * 40, *[1] * 10])
        for block in rng.sample(sorted(cliques), n_blocks)
        for size in [rng.randint(10, 14)]
    ]
    expected = {
        pair
        for shingle, clique, block, min_size, size, is_lead in postings
        for other_shingle, other_clique, other_block, other_min_size, other_size, _ in postings
        if is_lead
        and shingle == other_shingle
        and min_size <= other_size
        and other_min_size <= size
        if clique != other_clique or clique == tiles.NO_CLIQUE
        for pair in [(block, other_block), (other_block, block)]
    }
    schema = (
        "shingle long, clique long, block long, needs long, has long, is_lead boolean"
    )
    df = rows.table(spark, schema, postings)
    assert sorted_records(tiles.all_tiles(df)) == sorted(expected)

    candidates, deferred = map(records, tiles.select_tiles(df, reach))
    emitted = {(block, other_block) for block, other_block, _ in candidates}
    selected = {frozenset(pair) for *pair, is_selected in candidates if is_selected}
    assert len(emitted) == len(candidates) and emitted <= expected
    assert 0 < len(selected) <= reach * len(cliques)
    assert {(block,) for block, _ in expected - emitted} <= set(deferred)
    assert bool(deferred) == (reach < 100)


def test_clique_radius_is_half_the_distance_threshold(spark):
    centre = list(range(20))
    cluster = [
        centre,
        centre,
        centre[2:],
        centre[:-2],
        centre[3:],
        [*centre, 20, 21, 22],
    ]
    shingle_sets = [
        (i, 7, len(cluster), i + 1, shingles) for i, shingles in enumerate(cluster)
    ]
    schema = "set_id long, anchor long, n_sets long, copies long, shingles array<long>"
    clusters = rows.table(spark, schema, [*shingle_sets, (9, 8, 1, 5, centre)])
    assert sorted_records(find_cliques(clusters, Fraction(4, 5))) == [
        (i, 7, 0, 10 - (i + 1)) for i in range(4)
    ]


@pytest.mark.usefixtures("with_and_without_broadcasts")
def test_deduplication_keeps_one_full_row_per_component(spark):
    text = random_text(200, 0)
    other_text = random_text(200, 1)
    expected = [
        (2, replace_words(text, 5)),
        (9, other_text),
        (None, random_text(9, 2)),
        (5, ""),
        (5, ""),
        (6, None),
    ]
    duplicates = [
        (2, replace_words(text, 5)),
        (9, text),
        (None, text),
        (10, other_text.upper().replace("É", "é")),
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, duplicates + expected)),
        documents(spark, expected),
    )


def test_query_matches_brute_force(spark, data_root, no_texts_dir):
    docs = records(
        pq.read_table(data_root / "sf0.001/documents.parquet"), "doc_id", "text"
    )
    grouped = queries.jaccard_join(spark, str(data_root / "sf0.001"))
    assert sorted_records(grouped) == reference_components(
        docs, 4, "0.85", counting_links=False
    )
    linked = link_documents(documents(spark, docs), SimilarityConfig(4, 0.85))
    assert sorted_records(linked) == reference_components(docs, 4, "0.85")
    assert queries.jaccard_join(spark, no_texts_dir).isEmpty()
