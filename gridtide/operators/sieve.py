"""Bitmap pre-filtering for joins whose other side is too large to broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, pmod

from gridtide.operators import bitmaps

# Maximum number of 64-bit rows in a bitmap filter, regardless of the number of hashes.
BITMAP_FILTER_ROWS = 2**21


def split_by_bitmap_filter(
    df: DataFrame, row_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches for the single-column `hashes`."""
    bitmap_df = bitmaps.pack(hashes, (), _bit_index(hashes[0]), 1).select(
        "word", "bits"
    )
    bit_index = _bit_index(row_hash)
    may_match = (bitmaps.word_index(bit_index) == bitmap_df["word"]) & bitmaps.is_set(
        bitmap_df["bits"], bit_index
    )
    return tuple(
        df.join(broadcast(bitmap_df), may_match, how) for how in ("semi", "anti")
    )


def _bit_index(value: Column) -> Column:
    return pmod(value, lit(BITMAP_FILTER_ROWS * bitmaps.WORD_BITS))
