"""Match short word patterns from a few texts against a large corpus, using only Spark built-ins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    get,
    lit,
    posexplode_outer,
    size,
    transform,
    when,
    xxhash64,
)

from gridtide.operators.joins import fits_broadcast, shuffled
from gridtide.operators.sieve import split_by_bitmap_filter


def seed_hashes(
    df: DataFrame, words: Column, masks: Sequence[str], *keys: str
) -> DataFrame:
    """Slide each mask over each row's words, returning `keys`, a zero-based `position` and `seed`.

    A mask such as "1101" defines a spaced seed: words at a 1 are hashed and words at a 0 are skipped.
    """
    hashed = df.select(
        *keys, transform(words, lambda word: xxhash64(word)).alias("hashes")
    )
    # posexplode_outer stops Spark from inferring a filter that would split every text a second time.
    exploded = hashed.select(
        *keys, "hashes", posexplode_outer("hashes").alias("position", "first")
    )
    seeds = explode(array(*map(_seed_hash, masks))).alias("seed")
    return exploded.select(*keys, "position", seeds).filter(col("seed").isNotNull())


def having_seed(probes: DataFrame, index: DataFrame, column: str = "seed") -> DataFrame:
    """Filter `probes` to rows whose hash is in `index`, without a shuffle.

    The result may include a few false positives if the index is too large to broadcast.
    """
    hashes = index.select(column)
    if fits_broadcast(hashes.count()):
        return probes.join(broadcast(hashes), column, "left_semi")
    return split_by_bitmap_filter(probes, col(column), hashes)[0]


def join_on_seed(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Join a large table to a smaller one on `seed`, avoiding a shuffle of most unmatched rows."""
    if fits_broadcast(index.count()):
        return probes.join(broadcast(index), "seed")
    return having_seed(probes, index).join(shuffled(index), "seed")


def _seed_hash(mask: str) -> Column:
    position = col("position")
    hashes = [
        get("hashes", position + offset)
        for offset, bit in enumerate(mask)
        if bit == "1"
    ]
    return when(
        position + len(mask) <= size("hashes"), xxhash64(lit(int(mask, 2)), *hashes)
    )
