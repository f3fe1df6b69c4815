"""An exact Jaccard self-join on word shingles, using grouped prefix filtering.

1. Documents with identical shingle sets are deduplicated into one *set*.
2. An extended prefix in hash order prunes the sets that cannot have a match, usually most of
   them (Wang et al., "Can We Beat the Prefix Filtering?", 2012).
3. The shingles of each remaining set are sorted by ascending frequency. Linked sets must share one
   of their first few shingles, the *prefix*. Sets with the same prefix and size form one *group*
   (Bouros et al., "Spatio-Textual Similarity Joins", 2012).
4. In a large family of near-duplicates, the sets close to the centre form a *clique*, whose links
   are guaranteed by their distances to that centre.
5. Groups are packed into *blocks* of bounded size. Blocks that share a prefix shingle form a
   *tile*, unless they belong to the same clique. A task filters a tile's group pairs, expands them
   to member pairs and verifies those.
6. Counting links requires every tile. To find only the connected components, tiles are verified in
   rounds, starting with a few per block, and sets that are already connected aren't compared again.

A tile returns one row per set rather than per pair, so a large family of near-duplicates is spread
over many tasks and its pairs are never materialized. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from gridtide.llm.batches import map_batches
from gridtide.llm.cliques import find_cliques
from gridtide.llm.rows import (
    ROW_KEY,
    null_safe_join,
    keyed_texts,
    semi_join_docs,
    anti_join_docs,
    materialize,
)
from gridtide.llm.shingles import (
    as_lists,
    compute_set_digests,
    shingle_sets,
    verify_tile,
)
from gridtide.llm.tiles import NO_CLIQUE, all_tiles, select_tiles
from gridtide.operators.components import (
    connected_components,
    local_connected_components,
)
from gridtide.operators.joins import shuffled, sized
from gridtide.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Target block size: about this many shingles or sets, whichever is reached first.
SHINGLES_PER_BLOCK = 2**17
SETS_PER_BLOCK = 128

# Extra length of the extended prefix over the standard prefix, as a fraction of the set size.
_PREFIX_EXTENSION_RATIO = Fraction(1, 10)

# The number of tiles a block may select in the first round, and its growth factor per round.
_FIRST_REACH = 4
_REACH_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents link if the Jaccard index of their `width`-word shingles is at least `threshold`."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A similarity needs a width of 1 or more and a threshold in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that pairs exactly at the threshold are linked."""
        return Fraction(self.threshold).limit_denominator(10**6)


DEFAULT_SIMILARITY = SimilarityConfig()

_LinkSearch = Callable[
    [DataFrame, DataFrame, DataFrame, SimilarityConfig], tuple[DataFrame, DataFrame]
]


def group_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns `doc_id`, `n_shingles`, `component_id` and `component_size` (in rows) per input row.

    The components and the handling of edge cases are identical to `link_documents`. Links within a
    component aren't counted, so the cost of a well-connected family of near-duplicates scales with
    its size rather than with its number of pairs.
    """
    return _link_rows(docs, similarity, block_sets, _find_spanning_links).select(
        *_component_columns(),
        coalesce("component_size", lit(1)).alias("component_size"),
    )


def link_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Find each document's connected component and count its near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` and `n_links` (the number of other rows it links
    to) per input row. The component id is the minimum `doc_id` in the component.

    Texts are split on ASCII whitespace, with A to Z lowercased; a text with fewer words than the
    shingle width is a single shingle. Null and empty texts have no links, and long texts are not
    truncated. Duplicate rows link to each other and each produce an output row. Rows are linked by
    text only, even if they share an id, and a null id is never the id of a component that has a
    non-null one. Other columns are ignored, whatever their names. Empty input returns no rows.
    """
    return _link_rows(docs, similarity, block_sets, _find_all_links).select(
        *_component_columns(), coalesce("n_links", lit(0)).alias("n_links")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one full row per `group_documents` component: the row with the minimum id."""
    is_leader = struct(*ROW_KEY) == col("leader").dropFields("lacks_id")
    duplicates = materialize(
        _link_rows(docs, similarity, SETS_PER_BLOCK, _find_spanning_links)
        .filter(col("component_size") > 1)
        .groupBy(*ROW_KEY, is_leader.alias("is_leader"))
        .count()
        .filter(~col("is_leader") | (col("count") > 1))
    )
    unique_docs = anti_join_docs(docs, duplicates)
    duplicate_leaders = duplicates.filter("is_leader")
    if duplicate_leaders.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_docs(docs, duplicate_leaders).dropDuplicates(["doc_id", "text"])
    )


def _component_columns() -> list[Column]:
    component_id = coalesce("leader.doc_id", "doc_id").alias("component_id")
    return [col("doc_id"), col("size").alias("n_shingles"), component_id]


def _link_rows(
    docs: DataFrame,
    similarity: SimilarityConfig,
    block_sets: int,
    find_links: _LinkSearch,
) -> DataFrame:
    """Return each row's key and `size`, plus its component and `n_links` if the size is non-zero.

    A component is described by its `leader` (representative row) and its `component_size`.
    """
    rows = materialize(_compute_fingerprints(docs, similarity))
    first_row = F.min(struct(isnull("doc_id").alias("lacks_id"), *ROW_KEY))
    sets = materialize(
        rows.filter(col("size") > 0)
        .groupBy("digest", "size")
        .agg(F.count("*").alias("copies"), first_row.alias("first_row"))
        .withColumn("set_id", monotonically_increasing_id())
    )
    candidates = _add_shingles(
        docs, materialize(_filter_candidate_sets(rows, sets, similarity)), similarity
    )
    grouped = _assign_groups(_compute_prefixes(candidates, similarity), block_sets)
    cliques = find_cliques(_find_large_families(grouped, candidates), similarity.ratio)
    links, components = find_links(grouped, cliques, candidates, similarity)

    match_counts = links.groupBy("set_id").agg(F.sum("partners").alias("partners"))
    set_components = materialize(
        sets.join(match_counts.join(components, "set_id"), "set_id", "left").select(
            "digest",
            "copies",
            "first_row",
            coalesce("component", "set_id").alias("component"),
            (col("copies") - 1 + coalesce("partners", lit(0))).alias("n_links"),
        )
    )
    leaders = materialize(
        set_components.groupBy("component").agg(
            F.min("first_row").alias("leader"), F.sum("copies").alias("component_size")
        )
    )
    set_results = set_components.join(sized(leaders), "component")
    set_results = materialize(
        set_results.select("digest", "leader", "component_size", "n_links")
    )
    return rows.drop("screen").join(sized(set_results), "digest", "left")


def _find_all_links(
    grouped: DataFrame,
    cliques: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> tuple[DataFrame, DataFrame]:
    """Return all links, counted once and aggregated as in `_verified`, and their sets' components."""
    members = _assign_blocks(grouped, cliques)
    tiles = materialize(all_tiles(_build_postings(members, similarity)))
    verified = _verified(members, tiles, sets, similarity)
    links = materialize(
        verified.unionByName(cliques.withColumnRenamed("clique", "root"))
    )
    return links, _find_components(links)


def _find_spanning_links(
    grouped: DataFrame,
    cliques: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> tuple[DataFrame, DataFrame]:
    """Like `_find_all_links`, but find only enough links to produce the same components.

    A set carries over to the next round if its block has pending tiles. The large components found
    so far then replace the cliques. The per-block tile limit (`reach`) grows until a round defers
    no tiles.
    """
    links = cliques.withColumnRenamed("clique", "root")
    components = None
    reach = _FIRST_REACH
    while True:
        members = _assign_blocks(grouped, cliques)
        tiles, pending_blocks = _plan_next_round(members, similarity, reach)
        if components is None or not tiles.isEmpty():
            links = links.unionByName(
                materialize(_verified(members, tiles, sets, similarity))
            )
            components = _find_components(links)
        if not (n_pending := pending_blocks.count()):
            return links, components
        grouped = members.join(sized(pending_blocks, n_pending), "block").select(
            grouped.columns
        )
        cliques = _find_large_components(grouped, components)
        reach *= _REACH_GROWTH_FACTOR


def _plan_next_round(
    members: DataFrame, similarity: SimilarityConfig, reach: int
) -> tuple[DataFrame, DataFrame]:
    """Return the tiles to verify in this round, and each `block` that still has pending tiles.

    All listed tiles are verified if that replicates a set to at most 2 * `reach` tiles on average,
    which is cheaper than another round.
    """
    tiles, pending_blocks = select_tiles(_build_postings(members, similarity), reach)
    if members.join(sized(tiles), "block").count() > 2 * reach * members.count():
        pending_blocks = pending_blocks.union(
            tiles.filter(~col("is_chosen")).select("block")
        ).distinct()
        tiles = tiles.filter("is_chosen")
    return tiles.drop("is_chosen"), materialize(pending_blocks)


def _find_components(links: DataFrame) -> DataFrame:
    edges = links.filter(col("set_id") != col("root")).select(
        col("set_id").alias("node"),
        col("root").alias("other"),
        col("anchor").alias("place"),
    )
    return connected_components(edges).withColumnRenamed("node", "set_id")


def _find_large_components(grouped: DataFrame, components: DataFrame) -> DataFrame:
    """Return each `set_id` with its component as `clique`, for components of half a block or more.

    Smaller components continue to share blocks, since dedicated blocks would create more tiles.
    """
    joined = materialize(
        grouped.select("set_id", "weight").join(shuffled(components), "set_id")
    )
    block_counts = joined.groupBy("component").agg(F.sum("weight").alias("n_blocks"))
    large_components = materialize(block_counts.filter(col("n_blocks") >= 0.5))
    return joined.join(sized(large_components), "component").withColumnRenamed(
        "component", "clique"
    )


def _compute_fingerprints(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key with its set's `size`, `digest` and extended prefix (`screen`)."""
    width = similarity.width
    max_distance = 1 - similarity.ratio

    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch["text"], width)
        prefixes = [
            s[
                : math.floor(len(s) * max_distance)
                + math.ceil(len(s) * _PREFIX_EXTENSION_RATIO)
            ]
            for s in sets
        ]
        return (
            batch.select(ROW_KEY)
            .append_column("size", pa.array(map(len, sets), pa.int64()))
            .append_column("digest", compute_set_digests(sets))
            .append_column("screen", as_lists(prefixes))
        )

    schema = "doc_id long, text_hash long, size long, digest binary, screen array<long>"
    return map_batches(keyed_texts(docs), fingerprint_batch, schema)


def _filter_candidate_sets(
    rows: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the sets that may link to another set.

    The first n common shingles of two linked sets lie in both extended prefixes, where n is the
    smaller set's extension length. A set is therefore pruned if fewer than n shingles of its
    extended prefix occur in those of other sets.
    """
    is_shared = F.min("set_id") < F.max("set_id")
    unshared_counts = (
        rows.join(sized(sets.select("digest", "set_id")), "digest")
        .select("set_id", explode("screen").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), is_shared.alias("is_shared"))
        .filter(~col("is_shared"))
        .groupBy("set_id")
        .agg(F.count("*").alias("n_lone"))
    )
    size = col("size")
    min_match_size = _ceil_multiply(size, similarity.ratio)
    extended_prefix_size = (
        size - min_match_size + _ceil_multiply(size, _PREFIX_EXTENSION_RATIO)
    )
    n_shared = extended_prefix_size - coalesce("n_lone", lit(0))
    return (
        sets.join(shuffled(unshared_counts), "set_id", "left")
        .filter(n_shared >= _ceil_multiply(min_match_size, _PREFIX_EXTENSION_RATIO))
        .select("set_id", "size", "copies", "first_row.doc_id", "first_row.text_hash")
    )


def _add_shingles(
    docs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Re-read one text per set and return `set_id`, `size`, `copies` and all `shingles`."""
    width = similarity.width

    def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles = as_lists(shingle_sets(batch["text"], width))
        return batch.drop_columns("text").append_column("shingles", shingles)

    texts = keyed_texts(semi_join_docs(docs, sets)).distinct()
    return materialize(
        map_batches(
            null_safe_join(sets, texts, ROW_KEY).drop(*ROW_KEY),
            shingle_batch,
            "set_id long, size long, copies long, shingles array<long>",
        )
    )


def _compute_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `set_id`, `size` and `prefix`, omitting the leading shingles unique to the set.

    A match of equal or greater size needs a larger overlap, so it must contain one of the first
    `n_leads` shingles of the prefix (Xiao et al., "Efficient Similarity Joins", 2008).
    """
    shingles = sets.select("set_id", "size", explode("shingles").alias("shingle"))
    frequencies = materialize(
        shingles.groupBy("shingle").count().filter(col("count") > 1)
    )
    ratio = similarity.ratio

    def prefix_length(overlap: Fraction) -> Column:
        return (F.size("shared") - _ceil_multiply(col("size"), overlap) + 1).cast("int")

    return materialize(
        shingles.join(shuffled(frequencies), "shingle")
        .groupBy("set_id", "size")
        .agg(collect_list(struct("count", "shingle")).alias("shared"))
        .filter(prefix_length(ratio) > 0)
        .select(
            "set_id",
            "size",
            F.slice(sort_array("shared")["shingle"], 1, prefix_length(ratio)).alias(
                "prefix"
            ),
            prefix_length(2 * ratio / (1 + ratio)).alias("n_leads"),
        )
    )


def _assign_groups(prefixes: DataFrame, block_sets: int) -> DataFrame:
    """Add each set's `weight` (in blocks), `group`, `piece` (a salt within the group) and `anchor`.

    The anchor is the minimum id of the groups that share a prefix shingle with the set, so
    near-duplicates usually have the same anchor.
    """
    weight = greatest(col("size") / SHINGLES_PER_BLOCK, lit(1 / block_sets))
    groups = materialize(
        prefixes.groupBy("size", "prefix").agg(
            F.min("set_id").alias("group"), ceil(4 * F.sum(weight)).alias("n_pieces")
        )
    )
    postings = groups.select("group", explode("prefix").alias("shingle"))
    shingle_anchors = materialize(
        postings.groupBy("shingle").agg(F.min("group").alias("anchor"))
    )
    anchors = postings.join(sized(shingle_anchors), "shingle").groupBy("group")
    return materialize(
        prefixes.join(shuffled(groups), ["size", "prefix"])
        .join(sized(materialize(anchors.agg(F.min("anchor").alias("anchor")))), "group")
        .withColumns({"weight": weight, "piece": pmod(xxhash64("set_id"), "n_pieces")})
        .drop("n_pieces")
    )


def _find_large_families(grouped: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the sets of anchors larger than one block, with the `anchor` and its `n_sets`."""
    large_families = materialize(
        grouped.groupBy("anchor")
        .agg(F.count("*").alias("n_sets"), F.sum("weight").alias("n_blocks"))
        .filter(col("n_blocks") > 1)
    )
    n_families, n_sets = large_families.agg(
        F.count("*"), zeroifnull(F.sum("n_sets"))
    ).first()
    members = grouped.join(sized(large_families, n_families), "anchor").select(
        "set_id", "anchor", "n_sets"
    )
    return sets.join(sized(members, n_sets), "set_id")


def _assign_blocks(grouped: DataFrame, cliques: DataFrame) -> DataFrame:
    """Add each set's `clique` and `block`.

    An anchor's groups are hash-partitioned into as many blocks as they fill, with large groups split
    by `piece`. The anchor's clique gets dedicated blocks, as do its sets without lead shingles,
    because neither needs to be compared with itself.
    """
    partition_keys = ["anchor", "clique", "has_leads"]
    members = (
        grouped.join(sized(cliques.select("set_id", "clique")), "set_id", "left")
        .fillna({"clique": NO_CLIQUE})
        .withColumn("has_leads", col("n_leads") > 0)
    )
    block_counts = materialize(
        members.groupBy(partition_keys).agg(ceil(F.sum("weight")).alias("n_blocks"))
    )
    block = xxhash64(
        *partition_keys, pmod(xxhash64("group", "piece"), "n_blocks")
    ).alias("block")
    return materialize(
        members.join(sized(block_counts), partition_keys).select(
            *grouped.columns, "clique", block
        )
    )


def _build_postings(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build one posting per prefix shingle and block, with the statistics used to pair blocks."""
    return materialize(
        members.select("*", posexplode("prefix").alias("place", "shingle"))
        .groupBy("shingle", "clique", "block")
        .agg(
            _ceil_multiply(F.min("size"), similarity.ratio).alias("needs"),
            F.max("size").alias("has"),
            bool_or(col("place") < col("n_leads")).alias("is_lead"),
        )
    )


def _verified(
    members: DataFrame, tiles: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify the candidate pairs in each tile and return one row per tile and linked set.

    `partners` is the number of rows the set links to in that tile, and `root` is the minimum set id
    of its connected component within the tile.
    """
    threshold = similarity.ratio

    def summarise_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        ids, copies, blocks = (
            tile[name].to_numpy() for name in ("set_id", "copies", "block")
        )
        split = np.count_nonzero(blocks < blocks[-1])
        sides = (tile[:split], tile[split:]) if split else (tile, None)
        left_idx, right_idx = np.nonzero(verify_tile(*sides, threshold))
        right_idx = right_idx + split
        match_counts = np.zeros(len(ids), np.int64)
        np.add.at(
            match_counts,
            np.append(left_idx, right_idx),
            copies[np.append(right_idx, left_idx)],
        )
        ranks = np.argsort(np.argsort(ids))
        roots = np.sort(ids)[
            local_connected_components(ranks[left_idx], ranks[right_idx], len(ids))[
                ranks
            ]
        ]
        columns = {
            "set_id": ids,
            "anchor": tile["anchor"],
            "root": roots,
            "partners": match_counts,
        }
        return pa.table(columns).filter(match_counts > 0)

    tiled_set_ids = members.join(sized(tiles), "block", "left_semi").select("set_id")
    tiled_sets = sets.join(sized(materialize(tiled_set_ids)), "set_id", "left_semi")
    return (
        members.select("set_id", "size", "prefix", "group", "anchor", "block")
        .join(shuffled(tiled_sets.drop("size")), "set_id")
        .join(sized(tiles), "block")
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy("low", "high")
        .applyInArrow(
            summarise_tile, "set_id long, anchor long, root long, partners long"
        )
    )


def _ceil_multiply(count: Column, share: Fraction) -> Column:
    """Return ceil(`count` * `share`) using exact integer arithmetic."""
    scaled = count * share.numerator + (share.denominator - 1)
    return call_function("div", scaled, lit(share.denominator))
