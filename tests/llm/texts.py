"""Test helpers for generating synthetic text and document DataFrames."""

import struct
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridtide.llm.tables import SCHEMAS
from tests import rows

# Names the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "text_hash",
    "key",
    "row",
    "count",
    "position",
    "seed",
    "words",
    "size",
    "digest",
    "block",
    "epoch",
    "weight",
    "n_words",
    "score",
    "kept",
    "verdict",
    "spans",
    "start",
    "right_doc_id",
)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vel",
    "dor",
    "né",
    "qui",
    "ber",
    "os",
)


def words(count: int, seed: int) -> list[str]:
    rng = Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(num_words: int, seed: int) -> str:
    return " ".join(words(num_words, seed))


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    tokens = text.split(" ")
    return " ".join(
        f"other{i}" if i in positions else word for i, word in enumerate(tokens)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    missing_columns = (name for name in CONFLICTING_COLUMNS if name not in df.columns)
    return df.withColumns(dict.fromkeys(missing_columns, lit("extra")))


def documents(spark: SparkSession, texts) -> DataFrame:
    """Build a DataFrame from texts or (doc_id, text) pairs, adding conflicting columns."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return with_conflicting_columns(
        rows.table(spark, "doc_id long, text string", pairs)
    )


def spark_hash(*values: bytes) -> int:
    """Compute Spark's `xxhash64(0, *values)` over byte-encoded values, as an unsigned integer."""
    result = 42
    for value in (struct.pack("<i", 0), *values):
        result = xxhash.xxh64_intdigest(value, result)
    return result


def run_duckdb(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the text tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(query).to_arrow_table()
