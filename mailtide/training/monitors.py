"""Monitors that evaluate a model during training. Each turns a training step into metric rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from mailtide.concurrency import flat_map_concurrently
from mailtide.models import Model
from mailtide.models.scoring import measure, score
from mailtide.operators.frames import aggregate, create_small_dataframe
from mailtide.operators.metrics import N_CORRECT
from mailtide.training.batching import BatchedTable, TrainingStep


class Monitor:
    """Report row counts only, with no rows held out from training."""

    holds_out = False

    def schema(self, model: Model) -> str:
        return "n_train bigint, rows_seen bigint"

    def measure(self, step: TrainingStep) -> list[tuple]:
        return [(step.batch.n_train, step.after.rows_seen)]


class HoldoutMonitor(Monitor):
    """Evaluate the updated model on the batch's holdout set: accuracy, or inertia for clustering."""

    holds_out = True

    def schema(self, model: Model) -> str:
        count_fields = "n_train bigint, n_holdout bigint, rows_seen bigint"
        if model.needs_labels:
            return f"{count_fields}, accuracy double"
        size_fields = ", ".join(f"size_{cluster} bigint" for cluster in model.outputs)
        return f"{count_fields}, {size_fields}, neg_inertia double"

    def measure(self, step: TrainingStep) -> list[tuple]:
        batch, _, model = step
        counts = batch.n_train, batch.n_holdout, model.rows_seen
        if model.needs_labels:
            return [
                (*counts, _compute_accuracy(batch.holdout, batch.n_holdout, model)[1])
            ]
        neg_inertia = _aggregate_scores(batch.holdout, model, "0 - sum(score)")
        return [(*counts, *model.counts.tolist(), neg_inertia)]


class PrequentialMonitor(Monitor):
    """Evaluate on each full batch before training on it (test-then-train), so no rows are held out."""

    def schema(self, model: Model) -> str:
        return (
            "rows_before bigint, n_examples bigint, n_correct bigint, accuracy double"
        )

    def measure(self, step: TrainingStep) -> list[tuple]:
        batch, model, _ = step
        return [
            (
                model.rows_seen,
                batch.n_train,
                *_compute_accuracy(batch.train, batch.n_train, model),
            )
        ]


class CentreDriftMonitor(Monitor):
    """Report each cluster's assigned row count, pre-update inertia and centre shift."""

    def schema(self, model: Model) -> str:
        return "cluster int, n_assigned bigint, inertia double, total_count bigint, shift double"

    def measure(self, step: TrainingStep) -> list[tuple]:
        batch, before, after = step
        scored_df = score(batch.train, before)
        inertia = dict(
            aggregate(scored_df, ["int(prediction)"], "sum(score)").collect()
        )
        n_assigned = (after.counts - before.counts).tolist()
        counts = after.counts.tolist()
        shifts = np.linalg.norm(after.centres - before.centres, axis=1).tolist()
        return [
            (i, n_assigned[i], inertia.get(i, 0.0), counts[i], shifts[i])
            for i in range(len(n_assigned))
        ]


class ClassSizeMonitor(Monitor):
    """Report the index, row count and L2 norm of the feature sums for each naive Bayes class."""

    def schema(self, model: Model) -> str:
        return "label string, class_index int, class_rows bigint, weight_norm double"

    def measure(self, step: TrainingStep) -> list[tuple]:
        model = step.after
        norms = np.linalg.norm(model.feature_sums, axis=1).tolist()
        return list(
            zip(model.outputs, range(len(norms)), model.class_rows.tolist(), norms)
        )


def compute_holdout_scores(
    batches: BatchedTable, initial_models: Sequence[Model]
) -> DataFrame:
    """Train models concurrently and return their holdout metrics per ``kind`` and ``batch``.

    The models must be either all classifiers or all clustering models.
    """
    spark = batches.rows.sparkSession
    monitor = HoldoutMonitor()

    def iter_metrics(model: Model) -> Iterator[tuple]:
        for step in batches.steps(model):
            yield from (
                (model.kind, step.batch.key, *metrics)
                for metrics in monitor.measure(step)
            )

    schema = f"kind string, batch int, {monitor.schema(initial_models[0])}"
    return create_small_dataframe(
        spark, flat_map_concurrently(spark, iter_metrics, initial_models), schema
    )


def _compute_accuracy(
    df: DataFrame, n_rows: int, model: Model
) -> tuple[int | None, float | None]:
    n_correct = _aggregate_scores(df, model, N_CORRECT)
    return n_correct, None if n_correct is None else n_correct / n_rows


def _aggregate_scores(df: DataFrame, model: Model, agg_expr: str) -> float | None:
    """Evaluate a SQL aggregate over the scored rows, or return None if the model is untrained."""
    return measure(df, model, agg_expr) if model.rows_seen else None
