"""Bitmaps for sets of evenly spaced integers, such as ids or hours, with one 64-bit word per row.

Values are packed before the shuffle, so exact distinct counts and gap detection shuffle only a
fraction of the rows, and duplicates add no overhead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    getbit,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    when,
    zip_with,
)

from gridtide.functions.numbers import floor_div

WORD_BITS = 64
FULL_WORD = -1


def pack(
    df: DataFrame, keys: Sequence[str], value: Column, stride: int, *extra_aggs: Column
) -> DataFrame:
    """Pack each key's values into bitmaps: the keys, `phase`, `word`, `bits` and any `extra_aggs`.

    Bit b of a row represents the value `(64 * word + b) * stride + phase`, so values that are not
    aligned to the stride are still encoded exactly.
    """
    slot = floor_div(value, stride)
    return df.groupBy(
        *keys, pmod(value, lit(stride)).alias("phase"), word_index(slot).alias("word")
    ).agg(bit_or(_bit_mask(slot)).alias("bits"), *extra_aggs)


def unpack(stride: int) -> Column:
    """Decode a row produced by `pack` into an ascending array of values."""
    start = col("word") * WORD_BITS
    slots = F.filter(
        sequence(start, start + WORD_BITS - 1), lambda s: is_set(col("bits"), s)
    )
    return transform(slots, lambda slot: slot * stride + col("phase"))


def word_index(slot: Column) -> Column:
    """Return the index of the word that contains a slot."""
    return shiftright(slot, 6)


def is_set(bits: Column, slot: Column) -> Column:
    """Check whether the slot's bit is set in `bits`, the word that contains it."""
    return bits.bitwiseAND(_bit_mask(slot)) != 0


def set_bit_runs(bits: Column) -> Column:
    """Return the runs of set bits in a word, as an array of (`first_bit`, `last_bit`) structs."""

    def find_edges(shifted: Column) -> Column:
        edges = bits.bitwiseAND(bitwise_not(shifted))
        positions = sequence(lit(0), lit(WORD_BITS - 1))
        return F.filter(positions, lambda position: getbit(edges, position) == 1)

    def make_run(first: Column, last: Column) -> Column:
        return struct(first.alias("first_bit"), last.alias("last_bit"))

    starts = find_edges(shiftleft(bits, 1))
    ends = find_edges(shiftrightunsigned(bits, 1))
    full_word_run = array(make_run(lit(0), lit(WORD_BITS - 1)))
    return when(bits == FULL_WORD, full_word_run).otherwise(
        zip_with(starts, ends, make_run)
    )


def count_duplicates(
    df: DataFrame, keys: Sequence[str], value: Column, stride: int = 1
) -> DataFrame:
    """Return one row with `repeats`: the row count minus the distinct count of (keys, value).

    Nulls are treated as equal.
    """
    distinct_count = coalesce(bit_count("bits"), lit(1))
    return pack(df, keys, value, stride, count("*").alias("rows")).agg(
        coalesce(F.sum(col("rows") - distinct_count), lit(0)).alias("repeats")
    )


def _bit_mask(slot: Column) -> Column:
    position = slot.bitwiseAND(WORD_BITS - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), position)
