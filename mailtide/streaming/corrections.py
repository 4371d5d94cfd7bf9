"""Train naive Bayes on the latest version of each mail, retracting superseded versions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from mailtide.functions.features import FeatureSettings
from mailtide.functions.labels import CLASSES, HAS_KNOWN_LABEL
from mailtide.functions.vectors import PACKED_TYPE
from mailtide.models import Model
from mailtide.operators.frames import aggregate
from mailtide.sources.scratch import ScratchDir
from mailtide.streaming.resends import DELIVERY_SCHEMA, PayloadLog
from mailtide.streaming.ticks import iter_rows_by_tick
from mailtide.streaming.trainer import Trainer
from mailtide.training.batching import Batch, TrainingStep
from mailtide.training.monitors import Monitor


class UpsertTrainer(Trainer):
    """Applies upserts, so after each tick the model reflects only each mail's latest version.

    Mails are keyed by ``line_id`` and ``record_key``. The model is additive, so an update adds the
    new version and subtracts the previous one. A version labelled neither spam nor ham acts as a
    delete.
    """

    landed_schema = (
        f"{DELIVERY_SCHEMA}, tick bigint, label string, features {PACKED_TYPE}"
    )

    def __init__(self, spark: SparkSession, folder: str, settings: FeatureSettings):
        super().__init__(spark, folder, settings, ["nb"], ClassChangeMonitor())
        self._payloads = PayloadLog(spark, folder)

    def process(self, lines_df: DataFrame, epoch: int) -> None:
        super().process(self._payloads.record(lines_df, epoch), epoch)

    def needs_labels(self, model: Model) -> bool:
        return False

    def batches(self, updates_df: DataFrame, scratch: ScratchDir) -> Iterator[Batch]:
        min_tick, max_tick = updates_df.selectExpr("min(tick)", "max(tick)").collect()[
            0
        ]
        if min_tick is None:
            return
        older_df = self.features.read().filter(f"tick < {min_tick}")
        history_df = updates_df.unionByName(
            older_df.join(updates_df.select("line_id"), "line_id", "left_semi")
        )
        versions_df = self._payloads.latest(
            history_df, ["line_id", "record_key", "tick"]
        )
        lag_expr = "lag(struct(label, features)) over (partition by line_id, record_key order by tick)"
        changes_df = versions_df.selectExpr("*", f"{lag_expr} as old").selectExpr(
            "tick",
            "not label <=> old.label as changes_class",
            "false as is_holdout",
            "stack(2, 1, label, features, -1, old.label, old.features) as (sign, label, features)",
        )
        staged_df = scratch.store(
            changes_df.filter(f"tick >= {min_tick} and label is not null"), ["tick"]
        )
        counts_df = aggregate(staged_df, ["tick"], f"count_if({HAS_KNOWN_LABEL})")
        for tick, n_rows in iter_rows_by_tick(counts_df):
            yield Batch(
                tick,
                staged_df.filter(f"tick = {tick} and {HAS_KNOWN_LABEL}"),
                n_rows,
                0,
            )


class ClassChangeMonitor(Monitor):
    """Reports each class's row count, feature sum L2 norm, and counts of added and removed mail."""

    def schema(self, model: Model) -> str:
        return "label string, class_rows bigint, weight_norm double, n_joined bigint, n_left bigint"

    def measure(self, step: TrainingStep) -> list[tuple]:
        class_changes_df = step.batch.rows.filter("changes_class")
        model = step.after
        counts = dict(
            aggregate(class_changes_df, ["struct(label, sign)"], "count(*)").collect()
        )
        class_stats = zip(
            model.class_rows.tolist(),
            np.linalg.norm(model.feature_sums, axis=1).tolist(),
        )
        return [
            (label, *stats, counts.get((label, 1), 0), counts.get((label, -1), 0))
            for label, stats in zip(CLASSES, class_stats)
        ]
