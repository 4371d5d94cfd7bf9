"""A neural network with one hidden layer, trained with Adam (Kingma and Ba 2015)."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from mailtide.functions.vectors import VectorBatch
from mailtide.models.base import Model, Scorer
from mailtide.models.sharding import Shards, run_averaged_pass

# Network size and optimizer hyperparameters.
HIDDEN_UNITS = 100
L2_PENALTY = 0.0001
MINI_BATCH_ROWS = 200
LEARNING_RATE = 0.001
BETA_1, BETA_2, EPSILON = 0.9, 0.999, 1e-8

# Parameter averaging is no substitute for sequential updates, so each shard runs up to 30 steps.
ROWS_PER_SHARD = 6_000
_CACHED_VALUES = 1 << 15
# Weights of dead ReLUs decay indefinitely, and subnormal floats make steps several times slower.
# Periodically flush parameters and both Adam moments to zero when they fall below these magnitudes.
_FLUSH_THRESHOLDS = np.array([[1e-10], [1e-16], [1e-30]], np.float32)
_FLUSH_STEPS = 25


class Layers(NamedTuple):
    """Per-layer views into a flat parameter or gradient array."""

    weights: np.ndarray
    biases: np.ndarray
    out_weights: np.ndarray
    out_bias: np.ndarray


def _unflatten_layers(flat: np.ndarray, units: int, n_logits: int) -> Layers:
    matrix = flat[:-n_logits].reshape(-1, units)
    hidden = matrix[:-n_logits]
    out_weights = matrix[-n_logits:].ravel()
    return Layers(hidden[:-1], hidden[-1], out_weights, flat[-n_logits:])


@dataclass(frozen=True, eq=False)
class Network(Model):
    """MLP with ReLU hidden units, a sigmoid output and log loss. The score is the logit."""

    kind = "mlp"

    units: int
    parameters: np.ndarray
    # Adam's first and second moments and step count; empty until the first step.
    optimiser_state: np.ndarray
    rows_per_shard: int = ROWS_PER_SHARD

    @classmethod
    def untrained(cls, width: int, units: int = HIDDEN_UNITS, seed: int = 1) -> Network:
        """Initialize weights (Glorot and Bengio 2010), with a bias so an empty email scores 0."""
        rng = np.random.default_rng(seed)
        hidden = rng.uniform(-1, 1, (width + 1) * units) * math.sqrt(
            6 / (width + units)
        )
        out_weights = rng.uniform(-1, 1, units) * math.sqrt(6 / (units + 1))
        out_bias = -np.maximum(hidden[-units:], 0).dot(out_weights)
        parameters = np.concatenate([hidden, out_weights, [out_bias]])
        return cls(0, units, parameters, np.zeros(0, np.float32))

    @property
    def n_logits(self) -> int:
        return 1

    @property
    def layers(self) -> Layers:
        return _unflatten_layers(self.parameters, self.units, self.n_logits)

    @property
    def steps(self) -> int:
        return round(self.optimiser_state[-1]) if len(self.optimiser_state) else 0

    def partial_fit(self, df: DataFrame, n_rows: int) -> Network:
        n_params = len(self.parameters)
        optimiser_state = (
            self.optimiser_state if self.steps else np.zeros(2 * n_params + 1)
        )
        start = np.concatenate([self.parameters, optimiser_state], dtype=np.float32)
        train = partial(descend, units=self.units, n_logits=self.n_logits)
        state = run_averaged_pass(
            df, n_rows, self.rows_per_shard, self.outputs, start, train, MINI_BATCH_ROWS
        )
        return replace(
            self,
            rows_seen=self.rows_seen + n_rows,
            parameters=state[:n_params].astype(np.float64),
            optimiser_state=state[n_params:],
        )

    def can_join(self, n_rows: int) -> bool:
        return n_rows <= self.rows_per_shard

    def scorer(self) -> Scorer:
        weights, biases, out_weights, out_bias = self.layers

        def score_batch(vectors: VectorBatch) -> tuple[np.ndarray, np.ndarray]:
            hidden = np.maximum(vectors.dot(weights.T) + biases, 0, order="C")
            logits = (hidden * out_weights).sum(axis=1) + out_bias
            return logits > 0, logits

        return score_batch

    def to_fields(self) -> dict[str, Any]:
        weights, biases, out_weights, out_bias = self.layers
        return {
            "weights": weights.T,
            "biases": biases,
            "out_weights": out_weights,
            "out_bias": out_bias[0],
            "optimiser_state": self.optimiser_state,
            "options": {"rows_per_shard": self.rows_per_shard},
        }

    @classmethod
    def from_fields(cls, fields: Mapping[str, Any]) -> Network:
        parts = (
            fields["weights"].T,
            fields["biases"],
            fields["out_weights"],
            fields["out_bias"],
        )
        parameters = np.concatenate([np.ravel(part) for part in parts])
        units = len(fields["biases"])
        options = fields.get("options", {})
        return cls(
            fields["rows_seen"], units, parameters, fields["optimiser_state"], **options
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def write_gradient(
    out: Layers, layers: Layers, vectors: VectorBatch, classes: np.ndarray
) -> None:
    """Write the mean log loss gradient to ``out``, applying the L2 penalty once per mini-batch."""
    dtype = layers.weights.dtype
    active_buckets, columns = np.unique(vectors.indices, return_inverse=True)
    inputs = VectorBatch(vectors.offsets, columns, vectors.values).dense(
        len(active_buckets), dtype
    )
    hidden = np.maximum(inputs @ layers.weights[active_buckets] + layers.biases, 0)
    out_weights = layers.out_weights.reshape(len(layers.out_bias), -1)
    logits = hidden @ out_weights.T + layers.out_bias
    if len(out_weights) == 1:
        errors = 0.5 + 0.5 * np.tanh(0.5 * logits) - classes[:, np.newaxis]
    else:
        errors = softmax(logits) - (
            classes[:, np.newaxis] == np.arange(len(out_weights))
        )
    errors = (errors / len(classes)).astype(dtype)
    hidden_errors = (errors @ out_weights) * (hidden > 0)

    decay = L2_PENALTY / len(classes)
    np.multiply(layers.weights, decay, out=out.weights)
    out.weights[active_buckets] += inputs.T @ hidden_errors
    out.biases[:] = hidden_errors.sum(axis=0)
    out.out_weights[:] = (errors.T @ hidden).ravel() + decay * layers.out_weights
    out.out_bias[:] = errors.sum(axis=0)


def descend(
    start: np.ndarray, shards: Shards, units: int, n_logits: int
) -> Iterator[np.ndarray]:
    """Yield each shard's state after one Adam step per mini-batch, run in cache-sized blocks."""
    vectors = VectorBatch.from_arrow(shards.features)
    for shard_start, shard_stop in pairwise(shards.offsets.tolist()):
        state = start.copy()
        buffers = state[:-1].reshape(3, -1)
        steps, gradient = round(state[-1]), np.empty_like(buffers[0])
        grads, layers = (
            _unflatten_layers(flat, units, n_logits) for flat in (gradient, buffers[0])
        )
        for begin, end in _mini_batches(shards.batches, shard_start, shard_stop):
            steps += 1
            write_gradient(
                grads, layers, vectors.slice(begin, end), shards.classes[begin:end]
            )
            step_size = (
                LEARNING_RATE * math.sqrt(1 - BETA_2**steps) / (1 - BETA_1**steps)
            )
            for offset in range(0, len(gradient), _CACHED_VALUES):
                block = slice(offset, offset + _CACHED_VALUES)
                _adam_step(buffers[:, block], gradient[block], step_size)
            if steps % _FLUSH_STEPS == 0:
                buffers[np.abs(buffers) < _FLUSH_THRESHOLDS] = 0
        state[-1] = steps
        yield state


def _mini_batches(
    batches: np.ndarray, begin: int, stop: int
) -> Iterator[tuple[int, int]]:
    """Yield a shard's mini-batch row ranges, never crossing a training batch boundary."""
    while begin < stop:
        batch_ids = batches[begin : min(begin + MINI_BATCH_ROWS, stop)]
        end = begin + np.searchsorted(batch_ids, batch_ids[0], "right")
        yield begin, end
        begin = end


def _adam_step(buffers: np.ndarray, gradient: np.ndarray, step_size: float) -> None:
    """Update the parameters and moments in place, overwriting ``gradient`` as scratch space."""
    parameters, first_moment, second_moment = buffers
    _update_moving_average(first_moment, gradient, BETA_1)
    _update_moving_average(second_moment, np.square(gradient, out=gradient), BETA_2)
    update = np.sqrt(second_moment, out=gradient)
    update += EPSILON
    np.divide(first_moment, update, out=update)
    update *= step_size
    parameters -= update


def _update_moving_average(average: np.ndarray, value: np.ndarray, keep: float) -> None:
    average -= value
    average *= keep
    average += value
