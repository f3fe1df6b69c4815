"""Distributed k-means over the full dataset, with all restarts sharing each scan.

In each iteration, every task assigns its points for all restarts, and only per-cluster aggregates
are shuffled. Centres are initialised, and reinitialised if a cluster becomes empty, by sampling
from all points weighted by squared distance (k-means++). Sums use integers and sampling is
hash-based, so results are deterministic regardless of input partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, struct

from gridtide.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

NUM_RESTARTS = 16
# A restart has converged when an iteration reduces its cost by less than this fraction.
TOLERANCE = 1e-3
# Scale factor for summing coordinates and costs as fixed-point integers.
FIXED_POINT_SCALE = 10**9


@dataclass
class Clustering:
    """The `centres` used to assign points, and the `means` of the resulting clusters."""

    centres: np.ndarray
    means: np.ndarray | None = None
    cost: float = np.inf


def fit_k_means(points: DataFrame, num_dims: int, num_clusters: int) -> Clustering:
    """Run all restarts to convergence and return the lowest-cost clustering.

    The result has `num_clusters` non-empty clusters, or one per distinct point if fewer. `points`
    must have the array column `point`, quantized to 1 / `FIXED_POINT_SCALE`, and `lot`, a hash that
    identifies each row.
    """
    runs = [Clustering(np.empty((0, num_dims))) for _ in range(NUM_RESTARTS)]
    for iteration in count():
        active_runs = [run for run in runs if run.means is None]
        if not active_runs:
            return min(runs, key=lambda run: run.cost)
        stats = _scan(points, [run.centres for run in active_runs], num_dims, iteration)
        for run_index, run in enumerate(active_runs):
            _update_centres(
                run, [row for row in stats if row.start == run_index], num_clusters
            )


def _update_centres(run: Clustering, stats: list[Row], num_clusters: int) -> None:
    """Add a centre if one is missing; otherwise move centres to their means or mark convergence."""
    if not stats:
        run.means = run.centres
        return
    sampled = min((row.drawn for row in stats), key=lambda candidate: candidate.wait)
    used_centres = run.centres[[row.cluster for row in stats if row.cluster >= 0]]
    if len(used_centres) < num_clusters and sampled.wait < np.inf:
        run.centres, run.cost = np.vstack([used_centres, sampled.point]), np.inf
        return
    means = (
        np.rint([[int(total) / row.size for total in row.sums] for row in stats])
        / FIXED_POINT_SCALE
    )
    cost = float(sum(row.cost for row in stats))
    if cost >= run.cost * (1 - TOLERANCE):
        order = np.lexsort(used_centres.T[::-1])
        run.centres, run.means = used_centres[order], means[order]
    else:
        run.centres = means[np.lexsort(means.T[::-1])]
    run.cost = cost


def _scan(
    points: DataFrame, run_centres: list[np.ndarray], num_dims: int, seed: int
) -> list[Row]:
    partial_stats = points.select("point", "lot").mapInArrow(
        lambda batches: _assign_points(batches, run_centres, seed),
        "start long, cluster long, size long, cost long, sums array<long>, wait double, "
        "point array<double>",
    )
    decimal_type = "decimal(28,0)"
    sums = (F.sum(col("sums")[axis].cast(decimal_type)) for axis in range(num_dims))
    stats = partial_stats.groupBy("start", "cluster").agg(
        F.sum("size").alias("size"),
        F.sum(col("cost").cast(decimal_type)).alias("cost"),
        array(*sums).alias("sums"),
        F.min(struct("wait", "point")).alias("drawn"),
    )
    return sorted(stats.collect(), key=lambda row: row.cluster)


def _assign_points(
    batches: Iterator[pa.RecordBatch], run_centres: list[np.ndarray], seed: int
) -> Iterator[pa.RecordBatch]:
    salts = (
        np.random.default_rng(seed).integers(
            2**64, size=len(run_centres), dtype=np.uint64
        )
        | 1
    )
    for batch in filter(len, batches):
        points = batch["point"].flatten().to_numpy().reshape(len(batch), -1)
        scaled_points = np.rint(points * FIXED_POINT_SCALE).astype(np.int64)
        row_hashes = batch["lot"].to_numpy().view(np.uint64)
        rows = []
        for run_index, (centres, salt) in enumerate(zip(run_centres, salts)):
            labels, sq_dist = _find_nearest_centres(points, centres)
            # Weighted sampling: draw exponential keys with the squared distance as the rate, so a
            # point's probability of having the smallest key is proportional to that rate.
            with np.errstate(divide="ignore"):
                sampling_keys = (
                    -np.log((((row_hashes * salt) >> 12) + 0.5) / 2**52) / sq_dist
                )
            for cluster in np.unique(labels):
                members = np.flatnonzero(labels == cluster)
                sampled_index = members[sampling_keys[members].argmin()]
                rows.append(
                    {
                        "start": run_index,
                        "cluster": cluster,
                        "size": len(members),
                        "cost": np.rint(sq_dist[members] * FIXED_POINT_SCALE)
                        .astype(np.int64)
                        .sum(),
                        "sums": scaled_points[members].sum(axis=0),
                        "wait": sampling_keys[sampled_index],
                        "point": points[sampled_index],
                    }
                )
        yield pa.RecordBatch.from_pylist(rows)


def _find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre index and squared distance, or -1 and 1 if none exists."""
    if not len(centres):
        return np.full(len(points), -1), np.ones(len(points))
    sq_dist = np.array([((points - centre) ** 2).sum(axis=1) for centre in centres])
    return sq_dist.argmin(axis=0), sq_dist.min(axis=0)
