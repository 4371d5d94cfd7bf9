"""A linear support vector classifier trained with stochastic gradient descent (SGD)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from mailtide.functions.labels import CLASSES
from mailtide.functions.vectors import VectorBatch
from mailtide.models.base import Model, Scorer
from mailtide.models.sharding import Shards, run_averaged_pass

# L2 penalty strength. The learning rate after t examples is 1 / (penalty * (STEP_OFFSET + t)).
L2_PENALTY = 0.0001
STEP_OFFSET = 1000

# Small shards help: averaging them stabilizes the intercept, which is noisy during early steps.
ROWS_PER_SHARD = 1_000


@dataclass(frozen=True, eq=False)
class LinearSvm(Model):
    """Linear SVM with hinge loss and L2-regularized weights. The score is the margin."""

    kind = "svm"

    weights: np.ndarray
    intercept: float = 0.0
    penalty: float = L2_PENALTY
    rows_per_shard: int = ROWS_PER_SHARD

    @classmethod
    def untrained(cls, width: int) -> LinearSvm:
        return cls(0, np.zeros(width))

    def partial_fit(self, df: DataFrame, n_rows: int) -> LinearSvm:
        train_shards = partial(
            descend, positives=[1], seen=self.rows_seen, penalty=self.penalty
        )
        initial_state = np.append(self.weights, self.intercept)[:, np.newaxis]
        state = run_averaged_pass(
            df, n_rows, self.rows_per_shard, CLASSES, initial_state, train_shards
        )[:, 0]
        return replace(
            self,
            rows_seen=self.rows_seen + n_rows,
            weights=state[:-1],
            intercept=float(state[-1]),
        )

    def can_join(self, n_rows: int) -> bool:
        return n_rows <= self.rows_per_shard

    def scorer(self) -> Scorer:
        weights = self.weights[np.newaxis]
        intercept = self.intercept

        def predict(vectors: VectorBatch) -> tuple[np.ndarray, np.ndarray]:
            margins = vectors.dot(weights)[:, 0] + intercept
            return margins > 0, margins

        return predict

    def to_fields(self) -> dict[str, Any]:
        return {
            "weights": self.weights[np.newaxis],
            "biases": np.array([self.intercept]),
            "options": {"penalty": self.penalty, "rows_per_shard": self.rows_per_shard},
        }

    @classmethod
    def from_fields(cls, fields: Mapping[str, Any]) -> LinearSvm:
        intercept = float(fields["biases"][0])
        return cls(
            fields["rows_seen"], fields["weights"][0], intercept, **fields["options"]
        )


def descend(
    start: np.ndarray,
    shards: Shards,
    positives: Sequence[int],
    seen: int,
    penalty: float,
) -> np.ndarray:
    """Run sequential SGD on each shard and return the per-shard parameters.

    The learning rate schedule resumes after ``seen`` examples. ``start`` has one column per class
    in ``positives``, holding its weights followed by its intercept. Updates are vectorized across
    shards, so each step processes one example from every shard.
    """
    shard_sizes = np.diff(shards.offsets)
    learning_rates = 1 / (penalty * (STEP_OFFSET + seen + np.arange(shard_sizes.max())))
    # L2 decay shrinks all weights at every step, so apply it lazily as a cumulative scale factor.
    scales = np.append(1, np.cumprod(1 - learning_rates * penalty))

    shard_ids = np.repeat(np.arange(len(shard_sizes)), shard_sizes)
    step_ids = np.arange(len(shard_ids)) - shards.offsets[shard_ids]
    order = np.argsort(step_ids, kind="stable")
    shard_ids = shard_ids[order]
    step_ids = step_ids[order]
    vectors = VectorBatch.from_arrow(shards.features.take(order))
    signs = np.where(shards.classes[order, np.newaxis] == positives, 1.0, -1.0)

    # Treat the intercept as an extra feature with constant value 1 and no weight decay.
    ends = vectors.offsets[1:]
    sizes = np.diff(vectors.offsets) + 1
    state_indices = np.insert(vectors.indices, ends, len(start) - 1) + np.repeat(
        shard_ids * len(start), sizes
    )
    scaled_values = np.insert(
        vectors.values * vectors.per_entry(scales[step_ids]), ends, 1
    )[:, np.newaxis]
    updates = vectors.values * vectors.per_entry(
        learning_rates[step_ids] / scales[step_ids + 1]
    )
    updates = np.insert(updates, ends, learning_rates[step_ids])[:, np.newaxis]

    state = np.tile(start, (len(shard_sizes), 1))
    row_offsets = np.append(0, np.cumsum(sizes))
    for first, stop in pairwise(
        np.searchsorted(step_ids, np.arange(len(learning_rates) + 1)).tolist()
    ):
        entries = slice(row_offsets[first], row_offsets[stop])
        sign = signs[first:stop]
        weights = state.take(state_indices[entries], axis=0)
        margins = np.add.reduceat(
            weights * scaled_values[entries], row_offsets[first:stop] - entries.start
        )
        directions = sign * (sign * margins <= 1)
        state[state_indices[entries]] = (
            weights + directions.repeat(sizes[first:stop], axis=0) * updates[entries]
        )
    state = state.reshape(len(shard_sizes), *start.shape)
    state[:, :-1] *= scales[shard_sizes, np.newaxis, np.newaxis]
    return state
