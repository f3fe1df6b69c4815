"""Test spaced-seed decontamination against a brute-force comparison of every alignment."""

from random import Random

import pytest

from gridtide.llm import decontamination, queries
from gridtide.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests import rows
from tests.comparing import assert_same_rows, records, sorted_records
from tests.llm.texts import (
    documents,
    replace_words,
    random_text,
    run_duckdb,
    with_conflicting_columns,
)

COLUMNS = ("doc_id", "item_id", "doc_start", "item_start", "n_words", "best_window")


def benchmark(spark, texts):
    return with_conflicting_columns(
        rows.table(spark, "item_id long, text string", list(enumerate(texts)))
    )


def reference_overlaps(document, item):
    min_matches = min(12, len(item) - len(item) // 5)
    for offset in range(-len(item), len(document)):
        aligned_positions = range(
            max(0, -offset), min(len(item), len(document) - offset)
        )
        matches = [
            pos for pos in aligned_positions if item[pos] == document[pos + offset]
        ]
        windows = [
            (a, b) for a, b in zip(matches, matches[min_matches - 1 :]) if b - a < 15
        ]
        if windows:
            span = range(windows[0][0], windows[-1][1] + 1)
            max_matches = max(
                sum(start <= pos < start + 15 for pos in matches) for start in matches
            )
            yield span[0] + offset, span[0], len(span), max_matches


def test_overlaps_match_brute_force(spark):
    rng = Random(0)
    items = [
        random_text(length, length)
        for length in (1, 2, 3, 4, 5, 7, 8, 11, 13, 15, 20, 60)
    ]
    items += [
        "la " * 20,
        *(f"{random_text(10, 99)} {random_text(8, 90 + n)}" for n in range(4)),
    ]
    texts = ["la " * 40]
    for seed in range(300):
        item = rng.choice(items).split()
        positions = rng.sample(range(len(item)), len(item) * (seed % 4) // 9)
        perturbed = replace_words(" ".join(item), *positions)
        excerpt = perturbed.split()[
            rng.choice([0, 0, 3]) : rng.choice([None, None, -2])
        ]
        texts.append(
            " ".join(
                [
                    random_text(seed % 3 * 9, 100 + seed),
                    *excerpt,
                    random_text(seed % 2 * 9, -seed),
                ]
            )
        )
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for overlap in reference_overlaps(text.split(), item.split())
    ]
    tables = documents(spark, texts), benchmark(spark, items)
    assert sorted_records(find_overlaps(*tables), *COLUMNS) == sorted(expected)
    best_items = {
        row[0]: row[1]
        for row in sorted(expected, key=lambda r: (r[5], -r[1]))
        if row[1] > 3
    }
    short_item_docs = {row[0] for row in expected if row[1] <= 3}
    flags = sorted_records(flag_contaminated(*tables).drop("longest_overlap"))
    assert flags == [
        (n, n in best_items, best_items.get(n), n in short_item_docs)
        for n in range(len(texts))
    ]
    assert 50 < len({row[0] for row in expected}) < 250


@pytest.mark.usefixtures("with_and_without_broadcasts")
def test_ignores_case_and_punctuation_and_preserves_clean_rows(spark):
    item = random_text(30, 0)
    perturbed = replace_words(item, *range(4, 30, 5)).upper().replace(" ", ",\n")
    clean = [(1, random_text(11, 0)), (1, random_text(11, 0)), (None, ""), (3, None)]
    contaminated = [
        (1, perturbed),
        (None, f"{random_text(50_000, 1)} {item}"),
        (2, item),
        (2, item),
    ]
    result = drop_contaminated(
        documents(spark, clean + contaminated), benchmark(spark, [item, None, ""])
    )
    assert_same_rows(result, documents(spark, clean))


def test_repetition_and_shared_prompts_do_not_inflate_candidate_pairs(
    spark, monkeypatch
):
    prompt = random_text(11, 0)
    pair_counts = []
    original_verify = decontamination._verify

    def spy_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(decontamination, "_verify", spy_verify)
    # A synthetic arithmetic question in Chinese, which has no spaces between words.
    question = "小明有三个苹果，又买了五个苹果，现在一共有多少个？"
    items = [
        "0 " * 100,
        question,
        *(f"{prompt} {random_text(20, n)}" for n in range(1, 1001)),
    ]
    clean = [(n, f"{prompt} unrelated {n} and so on") for n in range(50)]
    contaminated = [
        (50, "0 " * 20_000),
        (51, items[700]),
        (52, f"请回答{question.replace('三', '七')}谢谢"),
    ]
    result = drop_contaminated(
        documents(spark, clean + contaminated), benchmark(spark, items)
    )
    assert sorted_records(result, "doc_id", "text") == clean and pair_counts[0] < 5000


def test_ascii_fast_path_matches_unicode_tokenization(spark):
    rng = Random(0)
    # Generate random mixtures of scripts, combining marks, digits and separators.
    alphabet = "abZ09 \n_-'\0\x7féßİж٣\u0301\u00a0—，三のก😀"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(2000)]
    rules = OverlapRule(), OverlapRule(
        word_pattern=decontamination._UNICODE_WORD_PATTERN
    )
    docs = documents(spark, ["Café au-lait, 3个naïve", *texts]).orderBy("doc_id")
    tokenized = docs.select(*(rule.words() for rule in rules)).collect()
    assert tokenized[0][0] == ["café", "au", "lait", "3", "个", "naïve"]
    assert all(actual == expected for actual, expected in tokenized)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(mask_sets=(("11101011",), ("11",)))


def test_query_flags_documents_containing_a_benchmark_item(spark, data_dir):
    reference_sql = """
        SELECT doc_id, EXISTS (FROM benchmark b WHERE contains(d.text, b.text)) AS contaminated
        FROM documents d"""
    flags = queries.benchmark_contamination(spark, data_dir).select(
        "doc_id", "contaminated"
    )
    assert_same_rows(flags, run_duckdb(reference_sql, data_dir))


def test_query_preserves_row_count_for_edge_cases_and_empty_input(
    spark, odd_texts_dir, no_texts_dir
):
    flags = records(queries.benchmark_contamination(spark, odd_texts_dir))
    assert len(flags) == 70 and [row for row in flags if any(row[1:])] == [
        (3, True, 1, 30, False)
    ]
    assert queries.benchmark_contamination(spark, no_texts_dir).isEmpty()
