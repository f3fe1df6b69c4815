"""Tests for license scanning: name matching against reference SQL and fuzzy notice matching."""

import re
from random import Random

import pytest

from gridtide.llm import queries, sql
from gridtide.llm.license_templates import ADDITIONAL_TEMPLATES, LicenseTemplate
from gridtide.llm.licenses import find_license_spans, scan_licenses
from tests.comparing import assert_same_rows, sorted_records
from tests.llm.texts import documents, replace_words, random_text, run_duckdb, words


def test_merges_adjacent_diagonals_and_verifies_spans(spark):
    notice = words(40, 0)
    variants = [
        notice,
        notice[:10] + ["three", "more", "words"] + notice[10:25] + notice[27:],
        replace_words(" ".join(notice), 0, 12, 39).split(),
        notice + notice,
        notice[:30],
        notice[20:] + notice[:20],
        notice[:20] + words(9, 1) + notice[20:],
    ]
    docs = documents(
        spark,
        [
            " ".join([random_text(5, 2), *variant, random_text(20, 3)])
            for variant in variants
        ],
    )
    spans = find_license_spans(
        docs, [LicenseTemplate("made-up", "own", " ".join(notice), tolerance=0.2)]
    )
    assert sorted_records(spans, "doc_id", "first_word", "n_words", "score") == [
        (0, 5, 40, 1.0),
        (1, 5, 41, 1 - 5 / 40),
        (2, 5, 40, 1 - 3 / 40),
        (3, 5, 40, 1.0),
        (3, 45, 40, 1.0),
    ]


@pytest.mark.usefixtures("with_and_without_broadcasts")
def test_returns_match_positions_and_labels_for_every_row(spark):
    (notice,) = (
        template.text
        for template in ADDITIONAL_TEMPLATES
        if template.name == "mit-notice"
    )
    edited_notice = re.sub(r"\s+", "\n# ", notice.replace("hereby ", ""))
    docs = [
        (1, "CC BY cc-by-NC; apache_LICENSE"),
        (1, "CC BY cc-by-NC; apache_LICENSE"),
        (1, "mit licenses, émit license, mit license, gnu general license"),
        (2, edited_notice),
        (3, f"{random_text(50_000, 0)} GNU General Public License"),
        (4, ""),
        (None, None),
    ]
    assert sorted_records(scan_licenses(documents(spark, docs))) == [
        (None, 0, 0, None, None, "", "", 0),
        *[(1, 7, 3, 0, 5, "apache,cc-by", "apache,cc-by,cc-by-nc", 1)] * 2,
        (1, 8, 0, None, None, "", "", 0),
        (2, 48, 0, None, None, "", "mit", 1 - 1 / 49),
        (3, 50_004, 1, 50_000, 50_000, "gpl", "gpl", 1),
        (4, 0, 0, None, None, "", "", 0),
    ]


def substring_edit_distance(template, text):
    """Return the minimum edit distance between the template and any substring of the text."""
    column = list(range(len(template) + 1))
    min_distance = column[-1]
    for word in text:
        prev_column, column = column, [0]
        for i, template_word in enumerate(template):
            gap_cost = min(prev_column[i + 1], column[-1]) + 1
            column.append(min(prev_column[i] + (word != template_word), gap_cost))
        min_distance = min(min_distance, column[-1])
    return min_distance


def test_finds_all_matches_within_tolerance_with_minimum_edit_distance(spark):
    rng, notice, texts = Random(0), words(39, 0), []
    for seed in range(300):
        variant = list(notice)
        for _ in range(rng.randint(5, 9)):
            pos = rng.randrange(len(variant))
            num_deleted, num_inserted = rng.choice(
                [(1, 0), (0, 1), (1, 1)][: 1 + seed % 3]
            )
            variant[pos : pos + num_deleted] = ["other"] * num_inserted
        texts.append(words(seed % 2 * 9, -seed) + variant + words(seed % 5, seed + 1))
    template = LicenseTemplate("made-up", "own", " ".join(notice), tolerance=0.2)
    spans = find_license_spans(documents(spark, map(" ".join, texts)), [template])
    distances = [substring_edit_distance(notice, text) for text in texts]
    expected = [
        (doc_id, 1 - distance / 39)
        for doc_id, distance in enumerate(distances)
        if distance <= 7
    ]
    assert (
        sorted_records(spans, "doc_id", "score") == expected
        and 100 < len(expected) < 280
    )


def test_overlapping_licenses_use_most_specific_label(spark):
    notices = {template.name: template.text for template in ADDITIONAL_TEMPLATES}
    cases = {
        "Creative Commons Attribution 4.0": "cc-by",
        "Creative Commons Attribution-NonCommercial 4.0": "cc-by-nc",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": "cc-by-nc-nd",
        "Creative Commons Attribution-NoDerivs, or Mozilla Public License": "cc-by-nd,mpl",
        "Creative Commons Attribution-Share Alike 3.0": "cc-by-sa",
        "CC BY-NC-SA": "cc-by,cc-by-nc-sa",
        notices["gpl-notice"]: "gpl",
        notices["agpl-notice"]: "agpl",
        notices["lgpl-notice"]
        .replace("program", "library")
        .replace("3", "2.1"): "lgpl",
    }
    scanned = scan_licenses(documents(spark, cases))
    assert sorted_records(scanned, "doc_id", "labels") == [*enumerate(cases.values())]


@pytest.mark.parametrize("tables", ["data_dir", "odd_texts_dir", "no_texts_dir"])
def test_query_matches_reference_sql(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    expected = run_duckdb(sql.BASE_LICENSE_PLACES, input_dir)
    assert_same_rows(
        queries.license_scan(spark, input_dir).select(expected.column_names), expected
    )
