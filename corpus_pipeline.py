"""From raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the data directory. Every stage except the last returns rows with the `documents` schema.

Stages never truncate text, and return an empty DataFrame for empty input. Any columns outside the
`documents` schema are dropped. To run all stages:

    spark-submit corpus_pipeline.py DATA_DIR NEW_TOKEN_FOLDER
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from gridtide.llm.decontamination import drop_contaminated
from gridtide.llm.jaccard import drop_near_duplicates
from gridtide.llm.mixing import MixTarget, mix_sources
from gridtide.llm.quality_rules import filter_documents
from gridtide.llm.queries import write_and_summarize_tokens
from gridtide.llm.tables import read_table
from gridtide.session import build_session
from gridtide.store.scratch import scratch_folder, short_lived_scratch

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
OUTPUT_CONFIG_KEY = "gridtide.corpus.output"

# Upsample small sources halfway to a uniform mix, for at most four epochs. No document is dropped.
DEFAULT_MIX_TARGET = MixTarget(budget=None, entropy=0.0, evening=0.5, max_epochs=4.0)


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return filter_documents(docs.select(*DOCUMENT_COLUMNS))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row per near-duplicate group. Documents with no words are always kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage. Keep all others, including duplicates."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample small sources according to `DEFAULT_MIX_TARGET`.

    Null counts as its own source. A corpus with a single source is not resampled.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), DEFAULT_MIX_TARGET).select(
        *DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return each document's location and checksum.

    Null text is encoded as the end-of-document token alone. Files are written to the new directory
    set by `OUTPUT_CONFIG_KEY` in the session config, or to scratch storage if it is unset.
    """
    return write_and_summarize_tokens(docs, spark.conf.get(OUTPUT_CONFIG_KEY, None))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("temperature_mix", mix),
    ("token_files", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    *transform_stages, (_, write_tokens) = STAGES
    for stage_name, apply_stage in transform_stages:
        with short_lived_scratch():
            apply_stage(spark, docs, sf_dir).write.parquet(
                f"{scratch_dir}/{stage_name}"
            )
        docs = spark.read.schema(docs.schema).parquet(f"{scratch_dir}/{stage_name}")
    return write_tokens(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline and print the number of documents and tokens written."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with the tables documents and benchmark")
    parser.add_argument("output", help="new folder for the token files")
    args = parser.parse_args()
    token_summary = run(
        build_session(settings={OUTPUT_CONFIG_KEY: args.output}), args.data
    )
    token_summary.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
