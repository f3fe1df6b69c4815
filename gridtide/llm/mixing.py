"""Temperature-based source mixing, using only built-in Spark functions.

A source's weight is its token fraction raised to an exponent, then normalised. An exponent of 1
preserves the corpus distribution, and 0 weights all sources equally. The exponent is found by
bisection. Each source's documents are then hashed into blocks, which are sampled in a new random
order every epoch until the source's token quota is reached.

A block's sort key within an epoch is a hash that each row can compute independently. One cutoff per
source therefore filters all its rows, and no text is shuffled if the source table can be broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from gridtide.llm.rows import null_safe_join, materialize, text_or_empty
from gridtide.operators.joins import sized

BISECTIONS_PER_SCAN = 6
NUM_SCANS = 5

_ADDED_COLUMNS = ("n_tokens", "exponent", "weight", "epoch", "block", "progress")


@dataclass(frozen=True)
class MixTarget:
    """Targets and constraints for a source mix.

    Attributes:
        budget: Tokens to sample, as a multiple of the corpus token count. None uses the smallest
            budget that covers every source in full at its weight, so no document is dropped.
        entropy: Target entropy of the weights, as a fraction of the maximum entropy.
        evening: Fraction of the gap between the corpus entropy and the maximum entropy to close.
            Weights are flattened until both this target and `entropy` are met.
        max_epochs: Maximum number of passes over any source. Limits how far weights are flattened.
        seed: Random seed for block assignment and ordering.
    """

    budget: float | None = 1.0
    entropy: float = 0.95
    evening: float = 0.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0
            < (1 if self.budget is None else self.budget)
            <= self.max_epochs
            < math.inf
        ):
            raise ValueError("A mix needs 0 < budget <= max_epochs")
        if not (0 <= self.entropy <= 1 and 0 <= self.evening <= 1):
            raise ValueError("A mix's entropy and evening are shares from 0 to 1")


DEFAULT_TARGET = MixTarget()


def mix_sources(
    docs: DataFrame, target: MixTarget = DEFAULT_TARGET, tokens: Column | None = None
) -> DataFrame:
    """Resample `docs` by `source`, returning one row for each time a document is sampled.

    Adds these columns, replacing any with the same name: `n_tokens`, `exponent`, the source's
    `weight`, a zero-based `epoch`, `block`, and `progress`, the approximate fraction of the source's
    quota consumed before that block. Reading in `progress` order preserves the source weights.

    `tokens` is the token count per row and defaults to the word count. Documents are never
    truncated: one is sampled if it starts within the quota. A null source is treated as a separate
    source. Null and empty texts count as zero tokens and are sampled with their block, but sources
    with no tokens are excluded. Rows with the same id and text are sampled together, so they can
    exceed a quota by their combined token count, as can one very long text. Empty input returns no
    rows.
    """
    if tokens is None:
        tokens = regexp_count(text_or_empty(), lit(r"\S+"))
    input_cols = [
        docs[f"`{name}`"] for name in docs.columns if name.lower() not in _ADDED_COLUMNS
    ]
    rows = docs.select(
        struct(*input_cols).alias("row"),
        "source",
        xxhash64(lit(target.seed), "doc_id", text_or_empty()).alias("lot"),
        greatest(tokens.cast("long"), lit(0)).alias("n_tokens"),
    )
    doc_stats = materialize(rows.drop("row"))
    sizes = doc_stats.groupBy("source").agg(
        F.sum("n_tokens").alias("source_tokens"),
        # The square root keeps both the block count per source and the block size small.
        ceil(sqrt(count("*"))).alias("n_blocks"),
    )
    quotas = materialize(compute_source_quotas(materialize(sizes), target))
    plan = sized(materialize(_with_epoch_cutoffs(quotas, doc_stats, target.seed)))
    epoch = col("epoch")
    full_epochs = col("whole_epochs")
    cutoff = col("cut_off")
    position = _shuffle_position(epoch, target.seed)
    progress = try_divide(
        epoch + position["turn"], full_epochs + zeroifnull(cutoff["turn"])
    )
    return (
        null_safe_join(rows, plan, ["source"])
        .withColumn("epoch", explode(sequence(lit(0), full_epochs)))
        .filter((epoch < full_epochs) | (position <= cutoff))
        .withColumns({"block": position["block"], "progress": progress})
        .select("row.*", *_ADDED_COLUMNS)
    )


def compute_source_quotas(
    sizes: DataFrame, target: MixTarget = DEFAULT_TARGET
) -> DataFrame:
    """Return sources with `source_tokens` > 0, adding `exponent`, `weight` and a token `quota`."""
    size = col("source_tokens")
    sizes = sizes.filter(size > 0)
    exponent = _bisect_exponent(sizes, target)
    raw_weight = F.pow(size, exponent)
    norm, scale = sizes.agg(
        F.sum(raw_weight), _tokens_per_raw_weight(raw_weight, target)
    ).first()
    weight = F.round(raw_weight / lit(norm), 12)
    quota = least(F.round(raw_weight * lit(scale)), floor(size * target.max_epochs))
    return sizes.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota.cast("long")}
    )


def _bisect_exponent(sizes: DataFrame, target: MixTarget) -> float:
    """Find the smallest exponent that exceeds neither the target entropy nor the epoch limit.

    Entropy and epochs both decrease as the exponent grows. There may be too many sources to collect,
    so they stay in Spark. Each scan evaluates every midpoint the next few bisections could need.
    """
    low, high, num_intervals = 0.0, 1.0, 2**BISECTIONS_PER_SCAN
    for _ in range(NUM_SCANS):
        midpoints = [
            low + (high - low) * i / num_intervals for i in range(1, num_intervals)
        ]
        too_flat = _find_too_flat_exponents(sizes, midpoints, target)
        for _ in range(BISECTIONS_PER_SCAN):
            mid = (low + high) / 2
            low, high = (mid, high) if mid in too_flat else (low, mid)
    return high


def _find_too_flat_exponents(
    sizes: DataFrame, exponents: list[float], target: MixTarget
) -> set[float]:
    size = col("source_tokens")
    raw_weight = F.pow(size, "exponent")
    max_entropy = log(count("*"))
    interpolated = target.evening * max_entropy + (1 - target.evening) * _entropy(
        size.cast("double")
    )
    target_entropy = greatest(target.entropy * max_entropy, interpolated)
    peak_epochs = _tokens_per_raw_weight(raw_weight, target) * F.max(raw_weight / size)
    is_too_flat = (_entropy(raw_weight) > target_entropy) | (
        peak_epochs > target.max_epochs
    )
    evaluated = (
        sizes.withColumn("exponent", explode(lit(exponents)))
        .groupBy("exponent")
        .agg(is_too_flat.alias("is_too_flat"))
    )
    return {row.exponent for row in evaluated.filter("is_too_flat").collect()}


def _entropy(raw_weight: Column) -> Column:
    """Return an aggregate expression for the entropy of `raw_weight` after normalisation."""
    return log(F.sum(raw_weight)) - F.sum(raw_weight * log(raw_weight)) / F.sum(
        raw_weight
    )


def _tokens_per_raw_weight(raw_weight: Column, target: MixTarget) -> Column:
    """Return an aggregate expression for the scale factor from unnormalised weights to quotas."""
    size = col("source_tokens")
    if target.budget is None:
        return F.max(size / raw_weight)
    return target.budget * F.sum(size) / F.sum(raw_weight)


def _shuffle_position(epoch: Column, seed: int) -> Column:
    """Return a row's sort key within an epoch of its source.

    Rows sort by `turn` (a random key from 0 to 1 per block), `block`, then `lot` (the row hash).
    """
    block = pmod("lot", "n_blocks")
    block_key = (
        shiftrightunsigned(xxhash64(lit(seed), "source", epoch, block), 11) / 2**53
    )
    return struct(block_key.alias("turn"), block.alias("block"), "lot")


def _with_epoch_cutoffs(
    quotas: DataFrame, doc_stats: DataFrame, seed: int
) -> DataFrame:
    """Add each source's `whole_epochs` and the `cut_off` position of its partial epoch, if any."""
    tokens = col("n_tokens")
    quota = col("quota")
    size = col("source_tokens")
    full_epochs = call_function("div", quota, size).cast("int")
    quotas = quotas.withColumns({"whole_epochs": full_epochs, "room": quota % size})
    positions = null_safe_join(doc_stats, sized(quotas), ["source"]).select(
        "source",
        "n_tokens",
        "room",
        _shuffle_position(col("whole_epochs"), seed).alias("place"),
    )

    def take_within_quota(df: DataFrame, *sort_cols: str) -> DataFrame:
        """Sum tokens by `sort_cols` and keep groups that start within the remaining source quota."""
        totals = df.groupBy("source", "room", *sort_cols).agg(
            F.sum(tokens).alias("n_tokens")
        )
        consumed = (
            F.sum(tokens).over(Window.partitionBy("source").orderBy(*sort_cols))
            - tokens
        )
        return totals.withColumn("room", col("room") - consumed).filter(col("room") > 0)

    positions = positions.select("*", "place.turn", "place.block")
    cutoff_blocks = take_within_quota(positions, "turn", "block").filter(
        col("room") <= tokens
    )
    cutoff_blocks = sized(materialize(cutoff_blocks.select("source", "block", "room")))
    cutoff_block_rows = null_safe_join(
        positions.drop("room"), cutoff_blocks, ["source", "block"]
    )
    sampled = take_within_quota(cutoff_block_rows, "place")
    cutoffs = sampled.groupBy("source").agg(F.max("place").alias("cut_off"))
    return null_safe_join(quotas, cutoffs, ["source"], "left")
