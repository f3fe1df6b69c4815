"""Find cliques of similar shingle sets without pairwise comparisons.

Jaccard distance satisfies the triangle inequality. Any two sets within half the maximum distance of
a centroid therefore match, so their pairs can be counted in linear time, however many there are.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    explode,
    size,
    zeroifnull,
)

from gridtide.llm.rows import materialize
from gridtide.operators.joins import sized


def find_cliques(clusters: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sets close enough to their cluster's centroid that every pair meets `threshold`.

    `clusters` has one row per set, with `set_id`, `shingles`, `copies`, the cluster ID (`anchor`)
    and the cluster size (`n_sets`). The result has `set_id`, `anchor`, `clique` (the minimum set ID
    in the clique) and `partners` (the total copies of its other sets). Singletons are excluded.
    """
    centroids = materialize(_compute_centres(clusters))
    (total_centroid_shingles,) = centroids.agg(
        zeroifnull(F.sum(size("centre")))
    ).first()
    min_similarity = (1 + threshold) / 2
    min_overlap = min_similarity / (1 + min_similarity)
    intersection_size = size(array_intersect("shingles", "centre")).cast("long")
    total_size = size("shingles").cast("long") + size("centre")
    members = materialize(
        clusters.join(sized(centroids, total_centroid_shingles), "anchor")
        .filter(
            intersection_size * min_overlap.denominator
            >= total_size * min_overlap.numerator
        )
        .select("set_id", "anchor", "copies")
    )
    cliques = materialize(
        members.groupBy("anchor").agg(
            F.min("set_id").alias("clique"), F.sum("copies").alias("total")
        )
    )
    return (
        members.join(sized(cliques), "anchor")
        .select(
            "set_id",
            "anchor",
            "clique",
            (col("total") - col("copies")).alias("partners"),
        )
        .filter(col("partners") > 0)
    )


def _compute_centres(clusters: DataFrame) -> DataFrame:
    """Compute each cluster's centroid as the shingles present in a majority of its sets.

    A centroid is always smaller than twice the cluster's mean set size.
    """
    return (
        clusters.select("anchor", "n_sets", explode("shingles").alias("shingle"))
        .groupBy("anchor", "n_sets", "shingle")
        .count()
        .filter(2 * col("count") > col("n_sets"))
        .groupBy("anchor")
        .agg(collect_list("shingle").alias("centre"))
    )
