"""Mini-batch k-means (Sculley 2010) with k-means++ seeding (Arthur and Vassilvitskii 2007)."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log

from mailtide.functions.draws import uniform
from mailtide.functions.vectors import VectorBatch
from mailtide.models.base import Model, Scorer, argmax_with_tolerance
from mailtide.models.scoring import score
from mailtide.operators.reduction import sum_partitions

N_CLUSTERS = 2

# Squared distances below this fraction of the squared norms are rounding error and treated as zero.
_ROUNDING_TOLERANCE = 1e-14
_PROPOSALS_PER_SEED = 4


@dataclass(frozen=True, eq=False)
class KMeans(Model):
    """Cluster centres and row counts. The score is the squared distance to the nearest centre."""

    kind = "kmeans"
    needs_labels = False

    centres: np.ndarray
    counts: np.ndarray

    @classmethod
    def untrained(cls, width: int, n_clusters: int = N_CLUSTERS) -> KMeans:
        return cls.at(np.zeros((n_clusters, width)))

    @classmethod
    def at(cls, centres: np.ndarray) -> KMeans:
        return cls(0, centres, np.zeros(len(centres), np.int64))

    @property
    def outputs(self) -> Sequence[str]:
        return [str(cluster) for cluster in range(len(self.centres))]

    def partial_fit(self, df: DataFrame, n_rows: int) -> KMeans:
        """Update each centre to its cluster's running mean, initializing on the first batch."""
        centres = (
            self.centres
            if self.counts.any()
            else seed_centres(df, *self.centres.shape)[0]
        )
        (totals,) = compute_cluster_totals(df, [centres])
        counts = self.counts + totals.sizes
        sums = centres * self.counts[:, np.newaxis] + totals.sums
        means = sums / np.maximum(counts, 1)[:, np.newaxis]
        new_centres = np.where(totals.sizes[:, np.newaxis] > 0, means, centres)
        return KMeans(self.rows_seen + n_rows, new_centres, counts)

    def scorer(self) -> Scorer:
        centres = self.centres
        return lambda vectors: find_nearest_centres(vectors, centres)

    def to_fields(self) -> dict[str, Any]:
        return {"counts": self.counts, "weights": self.centres}

    @classmethod
    def from_fields(cls, fields: Mapping[str, Any]) -> KMeans:
        return cls(fields["rows_seen"], fields["weights"], fields["counts"])


def squared_distances(vectors: VectorBatch, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances with shape (n_vectors, n_centres)."""
    squared_norms = vectors.row_sums(vectors.values**2)[:, np.newaxis] + (
        centres**2
    ).sum(axis=1)
    distances = squared_norms - 2 * vectors.dot(centres)
    return np.where(distances > _ROUNDING_TOLERANCE * squared_norms, distances, 0.0)


def find_nearest_centres(
    vectors: VectorBatch, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centre and the squared distance to it."""
    return nearest_from_distances(squared_distances(vectors, centres))


def nearest_from_distances(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    clusters = argmax_with_tolerance(-distances)
    return clusters, distances[np.arange(len(distances)), clusters]


@dataclass(frozen=True)
class ClusterTotals:
    """Aggregates of the rows assigned to each of ``centres``."""

    centres: np.ndarray
    sums: np.ndarray
    sizes: np.ndarray
    # Number of rows reassigned from another cluster. Without previous centres, all rows count.
    joined: np.ndarray
    inertia: np.ndarray

    def means(self) -> np.ndarray:
        """Return the mean of each cluster, or its current centre if it is empty."""
        sizes = self.sizes[:, np.newaxis]
        return np.where(sizes > 0, self.sums / np.maximum(sizes, 1), self.centres)


def compute_cluster_totals(
    df: DataFrame,
    centre_sets: Sequence[np.ndarray],
    previous_sets: Sequence[np.ndarray] = (),
) -> list[ClusterTotals]:
    """Assign all rows to each set of centres in one pass. Only per-cluster totals are shuffled."""
    all_sets = [*centre_sets, *previous_sets]
    all_centres = np.vstack(all_sets)
    ends = np.cumsum([len(centres) for centres in all_sets])
    n_sets = len(centre_sets)
    width = all_centres.shape[1]
    shape = (ends[n_sets - 1], width + 3)

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(shape)
        for batch in batches:
            vectors = VectorBatch.from_arrow(batch["features"])
            distances_by_set = np.split(
                squared_distances(vectors, all_centres), ends[:-1], axis=1
            )
            assignments = [
                nearest_from_distances(distances) for distances in distances_by_set
            ]
            for set_index, block in enumerate(np.split(totals, ends[: n_sets - 1])):
                clusters, distances = assignments[set_index]
                previous_clusters = (
                    assignments[n_sets + set_index][0]
                    if len(assignments) > n_sets
                    else -1
                )
                block[:, :width] += vectors.group_sums(clusters, len(block), width)
                for column, weights in enumerate(
                    [None, clusters != previous_clusters, distances], width
                ):
                    block[:, column] += np.bincount(clusters, weights, len(block))
        return totals

    def unpack_totals(centres: np.ndarray, block: np.ndarray) -> ClusterTotals:
        sizes, n_reassigned, inertia = block[:, width:].T
        counts = sizes.astype(np.int64), n_reassigned.astype(np.int64)
        return ClusterTotals(centres, block[:, :width], *counts, inertia)

    global_totals = sum_partitions(
        df.select("features"), aggregate_partition, np.zeros(shape)
    )
    return list(
        map(unpack_totals, centre_sets, np.split(global_totals, ends[: n_sets - 1]))
    )


def seed_centres(
    df: DataFrame, n_clusters: int, width: int, seed: int = 0
) -> tuple[np.ndarray, list[dict]]:
    """Sample initial centres with k-means++ and return them with their source rows.

    ``df`` must have a unique ``draw`` column. The first centre is sampled uniformly, and the rest
    in proportion to their squared distance from the nearest existing centre. The first centre is
    repeated only if no row has a positive distance. Empty input returns no centres.

    Rejection sampling lets one scan produce many centres: each pass samples several candidates
    using the distances at its start, then accepts each with probability equal to its current
    squared distance divided by the one it was sampled with.
    """
    rng = np.random.default_rng(seed)
    centres, seed_rows = np.zeros((0, width)), []
    candidates_df = df.selectExpr("*", "1d as score").orderBy(
        uniform("draw", seed=seed), "draw"
    )
    while len(seed_rows) < n_clusters:
        sample = candidates_df.limit(
            _PROPOSALS_PER_SEED * n_clusters if seed_rows else 1
        ).toArrow()
        if not sample.num_rows:
            pad_indices = [0] * (n_clusters - len(seed_rows)) if seed_rows else []
            return np.vstack([centres, centres[pad_indices]]), seed_rows + seed_rows[
                :1
            ] * len(pad_indices)
        vectors = VectorBatch.from_arrow(sample["features"].combine_chunks())
        for index, row in enumerate(sample.drop_columns("features").to_pylist()):
            vector = vectors.slice(index, index + 1)
            is_accepted = (
                not index
                or find_nearest_centres(vector, centres)[1]
                > rng.random() * row["score"]
            )
            if is_accepted and len(seed_rows) < n_clusters:
                centres = np.vstack([centres, vector.dense(width)])
                seed_rows.append(row)
        sampling_key = -log(uniform("draw", seed=seed + len(seed_rows))) / col("score")
        candidates_df = (
            score(df, KMeans.at(centres))
            .filter("score > 0")
            .orderBy(sampling_key, "draw")
        )
    return centres, seed_rows
