"""Fit a linear SVM to within a guaranteed tolerance of the optimal objective.

Each pass over the examples is one Spark job that computes the gradient of a slightly smoothed hinge
loss for all penalties at once. L-BFGS picks the next weights, and the same aggregates give a
feasible point of the dual problem, whose value is a lower bound on the optimum. Spark's built-in
``LinearSVC`` offers no such bound, needs one fit per penalty, and depends on the partitioning.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mailtide.functions.labels import CLASS_INDEX
from mailtide.functions.vectors import VectorBatch
from mailtide.models.linear_svm import LinearSvm
from mailtide.operators.reduction import sum_partitions

MAX_PASSES = 1_000

# Smoothing the hinge over a width h adds at most h / 16 to the duality gap.
_SMOOTHING_PER_TOLERANCE = 12
# Scale the intercept by roughly a feature vector's norm so it is conditioned like the weights.
_INTERCEPT_UNIT = 0.05
_LBFGS_HISTORY_SIZE = 30
# Multiples of this step sum exactly in any order, so partitioning does not affect the optimization.
_QUANTIZATION_STEP = 2.0**-30


@dataclass(frozen=True)
class ConvergedFit:
    model: LinearSvm
    mean_hinge: float
    objective: float
    lower_bound: float


@dataclass(frozen=True)
class _LossStats:
    """Means over all examples. ``pull`` is the dual variable: the smoothed loss slope in [0, 1]."""

    n_rows: int
    hinge: float
    smooth_hinge: float
    pull_by_class: np.ndarray
    pulled_features_by_class: np.ndarray


def fit_converged(
    examples: DataFrame, n_features: int, penalties: Sequence[float], tolerance: float
) -> list[ConvergedFit]:
    """Fit one model per penalty, each with an objective within ``tolerance`` of the optimum.

    The objective is the mean hinge loss plus ``penalty / 2 * ||weights||^2``. Cache ``examples``,
    as it is read once per pass. Returns an empty list if there are no examples.
    """
    df = examples.selectExpr("features", f"{CLASS_INDEX} as class_index")
    smoothing = _SMOOTHING_PER_TOLERANCE * tolerance
    solvers = {
        penalty: _minimize_lbfgs(n_features, penalty, tolerance)
        for penalty in penalties
    }
    trials = {penalty: next(solver) for penalty, solver in solvers.items()}
    fits = {}
    for _ in range(MAX_PASSES):
        trial_stats = _evaluate_trials(df, list(trials.values()), smoothing)
        if not trial_stats:
            return []
        for penalty, stats in zip(list(trials), trial_stats):
            try:
                trials[penalty] = solvers[penalty].send(stats)
            except StopIteration as exc:
                fits[penalty] = exc.value
                del trials[penalty]
        if not trials:
            return [fits[penalty] for penalty in penalties]
    raise RuntimeError(
        f"penalties {list(trials)} did not converge in {MAX_PASSES} passes"
    )


def _evaluate_trials(
    df: DataFrame, trials: Sequence[np.ndarray], smoothing: float
) -> list[_LossStats]:
    """Compute loss statistics for all trial points (weights, then intercept) in one pass."""
    points = np.array(trials)
    n_features = points.shape[1] - 1
    shape = (len(points), 2, n_features + 4)

    def sum_stats(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(shape)
        for batch in batches:
            vectors = VectorBatch.from_arrow(batch["features"])
            classes = batch["class_index"].to_numpy()
            for total, margins in zip(
                totals, (vectors.dot(points[:, :-1]) + points[:, -1]).T
            ):
                violation = 1 - (2 * classes - 1) * margins
                alpha = np.clip(violation / smoothing + 0.5, 0, 1)
                weighted = vectors.with_values(
                    _quantize(vectors.per_entry(alpha) * vectors.values)
                )
                total[:, :n_features] += weighted.group_sums(classes, 2, n_features)
                smooth_hinge = alpha * violation + smoothing / 2 * alpha * (1 - alpha)
                terms = [
                    np.ones_like(alpha),
                    np.maximum(violation, 0),
                    smooth_hinge,
                    alpha,
                ]
                for column, term in enumerate(terms, n_features):
                    total[:, column] += np.bincount(classes, _quantize(term), 2)
        return totals

    def to_means(sums: np.ndarray) -> _LossStats:
        n_rows, hinge, smooth_hinge, _ = sums[:, n_features:].sum(axis=0)
        by_class = sums[:, -1] / n_rows, sums[:, :n_features] / n_rows
        return _LossStats(int(n_rows), hinge / n_rows, smooth_hinge / n_rows, *by_class)

    return [
        to_means(sums)
        for sums in sum_partitions(df, sum_stats, np.zeros(shape))
        if sums.any()
    ]


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def _minimize_lbfgs(
    n_features: int, penalty: float, tolerance: float
) -> Generator[np.ndarray, _LossStats, ConvergedFit]:
    """Run L-BFGS with a backtracking line search.

    Yields trial points to evaluate and returns the best fit once the duality gap is within
    ``tolerance``.
    """
    scales = np.append(np.ones(n_features), _INTERCEPT_UNIT)
    point = step = gradient = np.zeros(n_features + 1)
    loss, lower_bound, history = np.inf, 0.0, []
    best_objective, best_fit = np.inf, None
    while True:
        trial = (point + step) * scales
        stats = yield trial
        weights = trial[:-1]
        l2_term = penalty / 2 * weights.dot(weights)
        if stats.hinge + l2_term < best_objective:
            best_objective = float(stats.hinge + l2_term)
            best_fit = LinearSvm(
                stats.n_rows, weights, float(trial[-1]), penalty
            ), float(stats.hinge)
        lower_bound = max(lower_bound, _dual_objective(stats, penalty))
        if best_objective - lower_bound <= tolerance:
            return ConvergedFit(*best_fit, best_objective, lower_bound)

        ham, spam = np.column_stack(
            [stats.pulled_features_by_class, stats.pull_by_class]
        )
        new_gradient = (ham - spam + penalty * np.append(weights, 0)) * scales
        new_loss = stats.smooth_hinge + l2_term
        slope = gradient.dot(step)
        if new_loss > loss + 1e-4 * slope:
            step = step * np.clip(-slope / (2 * (new_loss - loss - slope)), 0.1, 0.5)
            continue
        if step.dot(new_gradient - gradient) > 0:
            history = [*history, (step, new_gradient - gradient)][-_LBFGS_HISTORY_SIZE:]
        point = point + step
        loss = new_loss
        gradient = new_gradient
        step = _lbfgs_direction(gradient, history, loss)


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]], loss: float
) -> np.ndarray:
    """Compute the search direction with the L-BFGS two-loop recursion.

    With no history, return the step at which the linearized loss would reach 0.
    """
    if not history:
        return -gradient * loss / gradient.dot(gradient)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step.dot(direction) / step.dot(grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * step.dot(grad_diff) / grad_diff.dot(grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff.dot(direction) / step.dot(grad_diff)) * step
        )
    return direction


def _dual_objective(stats: _LossStats, penalty: float) -> float:
    """Evaluate the dual objective, scaling down the dual variables so the two classes balance."""
    min_class_alpha = stats.pull_by_class.min()
    if min_class_alpha == 0:
        return 0.0
    ham, spam = (
        stats.pulled_features_by_class
        * (min_class_alpha / stats.pull_by_class)[:, np.newaxis]
    )
    linear_term = 2 * min_class_alpha
    quadratic_term = (spam - ham).dot(spam - ham) / penalty
    scale = linear_term / max(linear_term, quadratic_term)
    return float(scale * linear_term - scale**2 * quadratic_term / 2)
