"""Detect license names and notices in documents by diagonal voting, using only built-in functions.

Every word n-gram in a document is hashed and joined to its positions in the templates. Each hit
votes for its *diagonal*, the document position at which the template would start. Inserted or
deleted words shift the rest of a notice to a nearby diagonal, so nearby diagonals are merged into a
band. A band with enough votes is verified using the minimum word-level edit distance of any span
that could start in it, so every match within a template's tolerance is found.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_position,
    array_sort,
    col,
    collect_set,
    contains,
    count,
    count_if,
    decode,
    explode,
    floor,
    greatest,
    inline,
    lag,
    least,
    levenshtein,
    lit,
    lpad,
    position,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    struct,
    substr,
    transform,
    translate,
    unhex,
    when,
)

from gridtide.llm.license_templates import (
    BASE_PHRASES,
    ADDITIONAL_TEMPLATES,
    LicenseTemplate,
)
from gridtide.llm.rows import (
    ROW_KEY,
    null_safe_join,
    keyed_texts,
    semi_join_docs,
    materialize,
)
from gridtide.llm.seeds import join_on_seed, seed_hashes
from gridtide.operators.joins import sized
from gridtide.operators.unions import union_all

NGRAM_SIZE = 3

# Matches runs of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = (*BASE_PHRASES, *ADDITIONAL_TEMPLATES),
) -> DataFrame:
    """Return one row for each template match in a document.

    The output has `doc_id`, `text_hash`, the template's `name` and `label`, the span's zero-based
    `first_word` and `n_words`, and a `score` of 1 - edits / template length. Only A to Z are
    lowercased. Licenses share much of their wording, so a span `is_specific` only if the best span
    covering its middle word, ranked by score and then length, has the same label.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows count once,
    and a null id is treated like any other. Other columns are ignored. Empty input returns no rows.
    """
    templates_df = _build_template_table(docs.sparkSession, templates)
    bands = materialize(
        _merge_diagonals(
            _count_diagonal_votes(keyed_texts(docs), templates_df), templates_df
        )
    )
    candidates = (
        keyed_texts(semi_join_docs(docs, bands))
        .distinct()
        .select(*ROW_KEY, _words().alias("found"))
    )
    spans = (
        null_safe_join(bands, candidates, ROW_KEY)
        .withColumn(
            "found", F.slice("found", col("start") + 1, col("end") - col("start"))
        )
        .join(templates_df, "name")
        .select(
            *ROW_KEY,
            "name",
            "label",
            "start",
            "length",
            "slack",
            inline(_best_alignment()),
        )
        .filter(col("edits") <= col("slack"))
        .select(
            *ROW_KEY,
            "name",
            "label",
            (col("start") + col("skipped")).cast("long").alias("first_word"),
            col("n_words").cast("long"),
            (1 - col("edits") / col("length")).alias("score"),
        )
    )
    first_word = col("first_word")
    n_words = col("n_words")
    best_span = F.max(struct("score", n_words, "label")).over(
        Window.partitionBy(*ROW_KEY, "word")
    )
    return (
        spans.withColumn(
            "word", explode(sequence(first_word, first_word + n_words - 1))
        )
        .withColumn("is_specific", best_span["label"] == col("label"))
        .filter(col("word") == first_word + shiftright(n_words, 1))
        .drop("word")
    )


def scan_licenses(
    docs: DataFrame,
    base_templates: Sequence[LicenseTemplate] = BASE_PHRASES,
    additional_templates: Sequence[LicenseTemplate] = ADDITIONAL_TEMPLATES,
) -> DataFrame:
    """Aggregate the matches from `find_license_spans` for each input row.

    The output has `doc_id` and `n_words`; for `base_templates`, the match count `n_base`, the
    minimum and maximum start positions (`first_word`, `last_word`, null if none) and `base_labels`;
    the `labels` of the base matches and of all specific spans; and the highest `score` (0 if none).
    Labels are deduplicated, sorted and comma-separated. A null text is treated as empty, and
    duplicate rows each produce an output row.
    """
    is_base = col("name").isin([template.name for template in base_templates])
    base_start = when(is_base, col("first_word"))
    match_summary = materialize(
        find_license_spans(docs, (*base_templates, *additional_templates))
        .groupBy(*ROW_KEY)
        .agg(
            count_if(is_base).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            _join_distinct_labels(when(is_base, col("label"))).alias("base_labels"),
            _join_distinct_labels(
                when(is_base | col("is_specific"), col("label"))
            ).alias("labels"),
            F.max("score").alias("score"),
        )
    )
    n_words = regexp_count("text", lit(_WORD_PATTERN)).cast("long")
    word_counts = keyed_texts(docs).select(*ROW_KEY, n_words.alias("n_words"))
    return (
        null_safe_join(word_counts, sized(match_summary), ROW_KEY, "left")
        .drop("text_hash")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )


def _words() -> Column:
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Build a table of each template's `words`, n-gram `width` and maximum edits (`slack`)."""
    if not templates or len({template.name for template in templates}) < len(templates):
        raise ValueError("A scan needs templates with distinct names")
    entries = [
        struct(*(lit(value).alias(field) for field, value in asdict(template).items()))
        for template in templates
    ]
    length = size("words")
    max_edits = floor(length * col("tolerance")).cast("int")
    # Wherever the edits occur, at least this many consecutive words remain unchanged.
    min_exact_run = floor(length / (max_edits + 1))
    return materialize(
        spark.range(1, numPartitions=1)
        .select(inline(array(*entries)))
        .withColumn("words", _words())
        .select(
            "name",
            "label",
            "words",
            length.alias("length"),
            least(greatest(min_exact_run, lit(1)), lit(NGRAM_SIZE)).alias("width"),
            max_edits.alias("slack"),
        )
    )


def _count_diagonal_votes(texts: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Count the n-gram matches (`votes`) per document, template and diagonal."""
    widths = [row.width for row in templates_df.select("width").distinct().collect()]
    index = union_all(
        seed_hashes(
            templates_df.filter(col("width") == width),
            col("words"),
            ["1" * width],
            "name",
        )
        for width in widths
    )
    hits = join_on_seed(
        seed_hashes(texts, _words(), ["1" * width for width in widths], *ROW_KEY),
        index.withColumnRenamed("position", "place"),
    )
    diagonal = (col("position") - col("place")).alias("diagonal")
    return hits.groupBy(*ROW_KEY, "name", diagonal).agg(count("*").alias("votes"))


def _merge_diagonals(votes: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands and return their word ranges, from `start` to `end`.

    Only bands with enough votes for a match within `slack` edits are kept.
    """
    diagonal_window = Window.partitionBy(*ROW_KEY, "name").orderBy("diagonal")
    starts_new_band = col("diagonal") - lag("diagonal").over(diagonal_window) > col(
        "slack"
    )
    # Each edit invalidates at most `width` of a template's n-grams.
    min_votes = col("length") + 1 - col("width") * (col("slack") + 1)
    return (
        votes.join(sized(templates_df.drop("words", "label")), "name")
        .withColumn("is_apart", starts_new_band)
        .withColumn("band", count_if("is_apart").over(diagonal_window))
        .groupBy(*ROW_KEY, "name", "band")
        .agg(
            greatest(F.min(col("diagonal") - col("slack")), lit(0)).alias("start"),
            F.max(col("diagonal") + col("length") + col("slack")).alias("end"),
            (F.sum("votes") >= F.max(min_votes)).alias("has_quorum"),
        )
        .filter(col("has_quorum") & (col("end") > col("start")))
        .select(*ROW_KEY, "name", "start", "end")
    )


def _best_alignment() -> Column:
    """Find the span of `found` with the minimum edit distance to the template.

    Returns a single-element array with the span's `edits`, word offset (`skipped`) and `n_words`.
    Ties are broken by closeness to the template's length, then by earliest offset.
    """
    length = col("length")
    max_edits = col("slack")

    def build_alignment(edits: Column, offset: Column, n_words: Column) -> Column:
        fields = struct(edits, F.abs(n_words - length), offset, n_words)
        return fields.cast(
            "struct<edits: int, stretch: int, skipped: int, n_words: int>"
        )

    def align(encoded: Column) -> Column:
        text = encoded["found"]
        template = encoded["words"]

        def align_at_offset(offset: Column) -> Column:
            def score_span(n_words: Column) -> Column:
                span = substr(text, offset + 1, n_words)
                return build_alignment(
                    levenshtein(span, template), offset, F.length(span)
                )

            return array_min(
                transform(sequence(length - max_edits, length + max_edits), score_span)
            )

        offsets = sequence(
            lit(0), greatest(F.length(text) - length + max_edits, lit(0))
        )
        exact_match = build_alignment(lit(0), position(template, text) - 1, length)
        fuzzy_match = array_min(transform(offsets, align_at_offset))
        return when(contains(text, template), exact_match).otherwise(fuzzy_match)

    encoded_pair = struct(
        *(_encode_words_as_chars(column).alias(column) for column in ("found", "words"))
    )
    return transform(array(encoded_pair), align)


def _encode_words_as_chars(column: str) -> Column:
    """Encode a word array as a string with one character per word.

    Each distinct template word gets its own character, and all other words share one.
    """

    def encode_word(word: Column) -> Column:
        code_point = 0x10000 + array_position("words", word)
        return decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")

    return array_join(transform(column, encode_word), "")


def _join_distinct_labels(label: Column) -> Column:
    return array_join(array_sort(collect_set(label)), ",")
