"""Predefined queries that take `(spark, data_dir)` and apply an operator to a full table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    crc32,
    create_map,
    get,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    when,
)

from gridtide.llm import importance, quality_rules
from gridtide.llm.alignment import (
    COUNT_OUTPUTS,
    PAIR_OUTPUTS,
    align_tokens,
    count_token_pairs,
    with_link_support,
)
from gridtide.llm.decontamination import flag_contaminated
from gridtide.llm.jaccard import SimilarityConfig, group_documents
from gridtide.llm.lexical_search import build_index, search
from gridtide.llm.licenses import scan_licenses
from gridtide.llm.mixing import MixTarget, mix_sources
from gridtide.llm.rows import materialize, materialize_large_rows
from gridtide.llm.substring_dedup import remove_duplicate_substrings
from gridtide.llm.tables import read_table
from gridtide.llm.token_files import token_checksums, write_token_files
from gridtide.llm.toxicity import fit_toxicity_model, score_toxicity
from gridtide.llm.vocabularies import ByteLevelBpe, SentencePieces
from gridtide.llm.warc_captures import assemble_captures, with_originals
from gridtide.llm.warc_files import read_records, write_archives
from gridtide.operators.joins import sized
from gridtide.store.scratch import scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and summarize each assembled capture.

    The page id is stored only in the metadata record, so it is recovered through capture assembly.
    Length and digest describe the payload read back; revisits use the original record's payload.
    """
    fetches = read_table(spark, data_dir, "pages").select(
        col("page_id").alias("fetch_id"),
        "url",
        lit(None).cast("timestamp").alias("fetched_at"),
        lit("text/html; charset=utf-8").alias("content_type"),
        col("html").cast("binary").alias("payload"),
        create_map(lit("page-id"), col("page_id").cast("string")).alias("metadata"),
    )
    folder = scratch_folder(spark, "archives")
    write_archives(fetches, folder)

    metadata_text = when(
        col("record_type") == "metadata", col("payload").cast("string")
    )
    records = read_records(spark, folder).select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        "payload_bytes",
        "payload_sha1",
        metadata_text.alias("notes"),
    )
    resolved_response = coalesce("original.response", "response")
    return with_originals(assemble_captures(records)).select(
        _page_id("metadata").alias("page_id"),
        resolved_response["payload_bytes"].alias("payload_bytes"),
        resolved_response["payload_sha1"].alias("payload_digest"),
        col("response.record_type").alias("record_type"),
        _page_id("original.metadata").alias("refers_to"),
        size("requests").alias("n_requests"),
        size("metadata").alias("n_metadata"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing for some word substitutions."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled high quality and flag if it is sampled.

    The sampling fraction is the fraction of positive labels, or 1 if there are no labels.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = _read_labels(spark, data_dir, "quality")
    target_docs = docs.join(sized(labels.filter("quality = 1")), "doc_id", "left_semi")
    (fraction,) = labels.agg(coalesce(avg("quality"), lit(1.0))).first()
    log_ratios = importance.fit_log_ratios(target_docs, docs)
    return importance.resample(docs, log_ratios, round(fraction * docs.count()))


def quality_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, short-or-repetitive flag and quality filter result."""
    docs = read_table(spark, data_dir, "documents")
    n_words = col("n_words")
    base_failed = (n_words < 50) | (100 * col("n_repeat_words") > 50 * n_words)
    return quality_rules.evaluate_documents(
        docs, measures=quality_rules.MEASURES
    ).select(
        "doc_id", *quality_rules.MEASURES, base_failed.alias("base_failed"), "kept"
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sample in a corpus-sized mix that halves the entropy gap to uniform."""
    mixed = mix_sources(
        read_table(spark, data_dir, "documents"), MixTarget(entropy=0, evening=0.5)
    )
    return mixed.drop("text", "lang", "n_chars")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components at 0.85 Jaccard similarity of four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return group_documents(docs, SimilarityConfig(width=4, threshold=0.85))


def toxic_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and spans from a model trained with a 20% holdout."""
    docs = read_table(spark, data_dir, "documents")
    labels = _read_labels(spark, data_dir, "toxic").filter(~_is_held_out())
    model = fit_toxicity_model(docs.join(sized(labels), "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "expected_toxic_words",
        "spans",
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table to token files and return each document's location, length and checksum."""
    return write_and_summarize_tokens(read_table(spark, data_dir, "documents"))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item by lexical search."""
    index = build_index(read_table(spark, data_dir, "documents"))
    items = read_table(spark, data_dir, "benchmark").withColumnRenamed(
        "item_id", "query_id"
    )
    return search(index, items).withColumnRenamed("query_id", "item_id")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, and hash the remaining text."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers' output per document and report how frequent the token pairs are."""
    aligned = align_tokens(
        read_table(spark, data_dir, "documents"),
        ByteLevelBpe(_tokenizer_path(BYTE_LEVEL_FILE, tokenizer_dir)),
        SentencePieces(_tokenizer_path(SENTENCE_PIECE_FILE, tokenizer_dir)),
        outputs=(*COUNT_OUTPUTS, "groups", *PAIR_OUTPUTS),
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    summaries = materialize_large_rows(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    )
    return with_link_support(summaries, count_token_pairs(summaries)).select(
        "doc_id", *COUNT_OUTPUTS, "n_best", "count_sum", "groups_sha256"
    )


def write_and_summarize_tokens(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and summarize each document as stored in them.

    `folder` defaults to a scratch directory and `tokenizer_dir` to `$TOKENIZER_DIR`.
    """
    spark = docs.sparkSession
    folder = folder or scratch_folder(spark, "tokens")
    write_token_files(
        docs, folder, _tokenizer_path(TOKENIZER_FILE, tokenizer_dir), EOS_TOKEN_ID
    )
    return token_checksums(spark, folder)


def _tokenizer_path(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _read_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return one label per labelled document, resolving conflicting labels to 1."""
    labels = read_table(spark, data_dir, "labels").dropna(subset=["doc_id", name])
    return materialize(labels.groupBy("doc_id").agg(F.max(name).alias(name)))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def _page_id(metadata: str) -> Column:
    return regexp_extract(get(metadata, 0)["notes"], r"page-id: (-?\d+)", 1).try_cast(
        "long"
    )
