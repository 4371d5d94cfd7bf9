"""Full-batch k-means using Lloyd's algorithm, with one Spark job per iteration on cached rows."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from mailtide.functions.vectors import VectorBatch
from mailtide.models.base import Scorer
from mailtide.models.kmeans import (
    ClusterTotals,
    KMeans,
    compute_cluster_totals,
    find_nearest_centres,
    seed_centres,
    squared_distances,
)

CONVERGENCE_FRACTION = 0.05
MAX_ITERATIONS = 100


@dataclass(frozen=True, eq=False)
class Clustering(KMeans):
    """A converged clustering. The score is the squared distance to the assigned cluster's mean."""

    means: np.ndarray

    def scorer(self) -> Scorer:
        centres, means = self.centres, self.means

        def predict(vectors: VectorBatch) -> tuple[np.ndarray, np.ndarray]:
            clusters, _ = find_nearest_centres(vectors, centres)
            return (
                clusters,
                squared_distances(vectors, means)[np.arange(len(vectors)), clusters],
            )

        return predict


def iterations(df: DataFrame, centres: np.ndarray) -> Iterator[ClusterTotals]:
    """Yield the cluster totals of each Lloyd iteration until no row changes cluster."""
    (totals,) = compute_cluster_totals(df, [centres])
    yield totals
    while totals.joined.any():
        (totals,) = _refine_clusters(df, [totals])
        yield totals


def cluster(
    df: DataFrame,
    width: int,
    k_values: Sequence[int],
    settled_share: float = CONVERGENCE_FRACTION,
    max_iterations: int = MAX_ITERATIONS,
) -> dict[int, Clustering]:
    """Fit k-means for each of ``k_values`` on rows with ``features`` and a unique ``draw``.

    All runs share their initialization and data scans. A run converges when the fraction of rows
    closer to another cluster's mean is at most ``settled_share``; 0 requires a fixed point. Raises
    ``RuntimeError`` if any run has not converged after ``max_iterations``.
    """
    seeds, seed_rows = seed_centres(df, max(k_values), width)
    if not seed_rows:
        seeds = np.zeros((max(k_values), width))
    # k-means++ favours outliers, so initialize runs with smaller k from the largest clusters.
    (seed_totals,) = compute_cluster_totals(df, [seeds])
    initial_centres = seed_totals.means()[np.argsort(-seed_totals.sizes, kind="stable")]
    initial_totals = compute_cluster_totals(df, [initial_centres[:k] for k in k_values])
    totals_by_k = unconverged = dict(zip(k_values, initial_totals))
    for _ in range(max_iterations):
        refined = zip(unconverged, _refine_clusters(df, unconverged.values()))
        unconverged = {
            k: t for k, t in refined if t.joined.sum() > settled_share * t.sizes.sum()
        }
        if not unconverged:
            break
        totals_by_k = totals_by_k | unconverged
    else:
        raise RuntimeError(
            f"k = {list(unconverged)} did not settle in {max_iterations} iterations"
        )
    return {
        k: Clustering(
            int(totals.sizes.sum()), totals.centres, totals.sizes, totals.means()
        )
        for k, totals in totals_by_k.items()
    }


def _refine_clusters(
    df: DataFrame, run_totals: Collection[ClusterTotals]
) -> list[ClusterTotals]:
    """Advance each run by one Lloyd iteration.

    Assignments are not stored, so reassigned rows are found by also scoring the previous centres.
    """
    means = [totals.means() for totals in run_totals]
    centres = [totals.centres for totals in run_totals]
    return compute_cluster_totals(df, means, centres)
