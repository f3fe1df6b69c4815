"""Generate candidate block pairs, or *tiles*, for a prefix join. A block may pair with itself.

Both public functions take *postings*, one row per prefix `shingle` and `block` containing it, with:

- `clique`: blocks in the same clique need no comparison, unless it is `NO_CLIQUE`;
- `has` and `needs`: the block's maximum set size, and the minimum size required of a partner;
- `is_lead`: whether the shingle is early in a prefix, as it must be for one set of a matching pair.

Each tile is returned as (`block`, `partner`) rows in both directions. To avoid skew, the blocks of
a frequent shingle are partitioned into slices, so no single task has to pair them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    reverse,
    row_number,
    sequence,
    sort_array,
    xxhash64,
)

from gridtide.llm.rows import materialize
from gridtide.operators.joins import shuffled, sized

NO_CLIQUE = -1
SLICE_BLOCKS = 32

_POSTING_KEYS = ["shingle", "partner_clique"]


def all_tiles(postings: DataFrame) -> DataFrame:
    """Return every tile that may contain a match that has not been found yet."""
    leads, partners = _sides(postings)
    return _symmetrize_pairs(_candidate_pairs(leads, partners, col("n_slices")))


def select_tiles(postings: DataFrame, reach: int) -> tuple[DataFrame, DataFrame]:
    """Return tiles within `reach` slices of each lead posting, and the blocks that may have more.

    Each block selects up to `reach` of its tiles, self-pair first, and these are flagged
    `is_chosen`. Both blocks of any omitted tile are in the second DataFrame, so a caller that
    continues with those blocks misses no matches.
    """
    leads, partners = _sides(postings)
    pair_hash = xxhash64(
        least("block", "partner"), greatest("block", "partner"), lit(reach)
    )
    window = Window.partitionBy("block").orderBy(
        col("block") != col("partner"), pair_hash
    )
    candidates = materialize(
        _symmetrize_pairs(
            _candidate_pairs(leads, partners, least("n_slices", lit(reach)))
        )
        .withColumn("choice", row_number().over(window))
        .groupBy(array_distinct(sort_array(array("block", "partner"))).alias("ends"))
        .agg((F.min("choice") <= reach).alias("is_chosen"))
        .select("*", explode("ends").alias("block"))
    )
    partner_block = coalesce(get(array_remove("ends", col("block")), 0), "block")
    tiles = candidates.select("block", partner_block.alias("partner"), "is_chosen")

    capped_leads, capped_partners = (
        df.filter(col("n_slices") > reach) for df in (leads, partners)
    )
    pending = capped_partners.join(
        shuffled(capped_leads.select(_POSTING_KEYS).distinct()), _POSTING_KEYS
    )
    return (
        tiles,
        capped_leads.select("block").union(pending.select("partner")).distinct(),
    )


def _sides(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the join sides: lead postings, once per partner clique, and all postings as partners.

    Joining at the clique level first avoids generating block pairs within a clique.
    """
    partners = postings.select("shingle", "clique", "block", "needs", "has").toDF(
        *_POSTING_KEYS, "partner", "partner_needs", "partner_has"
    )
    slice_counts = materialize(
        partners.groupBy(_POSTING_KEYS).agg(
            ceil(count("*") / SLICE_BLOCKS).alias("n_slices")
        )
    )
    leads = (
        postings.filter("is_lead")
        .join(shuffled(slice_counts), "shingle")
        .filter((col("clique") != col("partner_clique")) | (col("clique") == NO_CLIQUE))
    )
    hot_keys = sized(slice_counts.filter(col("n_slices") > 1))
    return leads, partners.join(hot_keys, _POSTING_KEYS, "left").fillna({"n_slices": 1})


def _candidate_pairs(
    leads: DataFrame, partners: DataFrame, n_probes: Column
) -> DataFrame:
    """Join each lead to size-compatible partners in `n_probes` slices, starting with its own."""
    first_slice = pmod("block", "n_slices")
    return (
        leads.withColumn(
            "slice", explode(sequence(first_slice, first_slice + n_probes - 1))
        )
        .withColumn("slice", pmod("slice", "n_slices"))
        .join(
            shuffled(partners.withColumn("slice", pmod("partner", "n_slices"))),
            [*_POSTING_KEYS, "slice"],
        )
        .filter(
            (col("needs") <= col("partner_has")) & (col("partner_needs") <= col("has"))
        )
        .select("block", "partner")
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    pair = array("block", "partner")
    return (
        pairs.select(explode(array(pair, reverse(pair))).alias("ends"))
        .select(get("ends", 0).alias("block"), get("ends", 1).alias("partner"))
        .distinct()
    )
