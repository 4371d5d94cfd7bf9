"""Score the line stream with saved models and maintain per-tick metrics tables."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from mailtide.functions.labels import HAS_KNOWN_LABEL
from mailtide.models.scoring import PREDICTIONS_TYPE, verdicts
from mailtide.operators import metrics
from mailtide.operators.frames import aggregate
from mailtide.operators.wire import IS_VALID, IS_REJECTED
from mailtide.sources.model_store import ModelStore, ModelVersion
from mailtide.sources.sinks import TickTable, route
from mailtide.streaming.job import StreamJob
from mailtide.streaming.landing import featurise

_KEYS = ["model", "tick"]
_KEY_SCHEMA = "model string, tick bigint"
_PREDICTION_SCHEMA = f"line_id bigint, tick bigint, record_key string, label string, verdicts {PREDICTIONS_TYPE}"


class SummarySpec(NamedTuple):
    """Defines a summary table computed from the confusion counts per model and tick."""

    name: str
    schema: str
    compute: Callable[[DataFrame, Sequence[str]], DataFrame]


REPORTS = SummarySpec("reports", metrics.REPORT_SCHEMA, metrics.class_report)
ACCURACY = SummarySpec(
    "accuracy",
    "n_rows bigint, n_correct bigint, accuracy double",
    metrics.accuracy_totals,
)


class Evaluator(StreamJob):
    """Scores every valid record with frozen models that share the same feature settings.

    Predictions are appended to ``predictions``, and confusion counts per model and tick to
    ``counts``. Summaries for the affected ticks are then recomputed from all their counts and
    appended, so rows for a tick may arrive in any micro-batch or run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        versions: Sequence[ModelVersion],
        summaries: Sequence[SummarySpec] = (REPORTS,),
        strict: bool = False,
    ):
        super().__init__(spark, folder, strict)
        if len({version.settings for version in versions}) > 1:
            raise ValueError(
                "models that are evaluated together must share their feature settings"
            )
        self.versions = versions
        self.predictions = self.append_table("predictions", _PREDICTION_SCHEMA)
        count_schema = f"{_KEY_SCHEMA}, label string, prediction string, n bigint"
        self.counts = TickTable(spark, f"{folder}/counts", count_schema)
        self.summaries = {
            spec: self.append_table(spec.name, f"{_KEY_SCHEMA}, {spec.schema}")
            for spec in summaries
        }

    def process(self, lines_df: DataFrame, epoch: int) -> None:
        models = {version.name: version.model for version in self.versions}
        features_df = featurise(self.parse(lines_df), self.versions[0].settings)
        scored_df = features_df.withColumn("verdicts", verdicts(models))
        route(
            scored_df, epoch, {self.predictions: IS_VALID, self.quarantine: IS_REJECTED}
        )

        predictions_df = self.predictions.read_epochs(epoch).selectExpr(
            "tick", "label", "inline(verdicts)"
        )
        self.counts.append(
            _merge_counts(predictions_df.selectExpr("*", "1L as n")), epoch
        )
        if self.summaries and (tick_range := self.counts.note(epoch)):
            totals_df = _merge_counts(
                self.counts.since(tick_range[0]).filter(f"tick <= {tick_range[1]}")
            )
            for spec, table in self.summaries.items():
                table.append(spec.compute(totals_df, _KEYS), epoch)

    def summary(self, spec: SummarySpec) -> DataFrame:
        """Read a summary table, keeping only the latest rows for ticks updated by late data."""
        return self.summaries[spec].read_newest("tick")

    def running_outcomes(self) -> DataFrame:
        """Return cumulative confusion counts and accuracy on spam and ham, per model and tick."""
        labelled_df = self.counts.read().filter(HAS_KNOWN_LABEL)
        window = "over (partition by model order by tick)"
        running_sums = (
            f"sum({outcome}) {window} as {outcome}"
            for outcome in metrics.CONFUSION_CONDITIONS
        )
        cumulative_df = metrics.outcome_totals(labelled_df, _KEYS).selectExpr(
            *_KEYS, *running_sums
        )
        return cumulative_df.selectExpr("*", metrics.OUTCOME_ACCURACY)


class RefreshingEvaluator(Evaluator):
    """Scores each micro-batch with the latest model of a kind while a trainer writes to the store.

    The constructor blocks until a model is available, timing out after ``patience`` seconds.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        store: ModelStore,
        kind: str,
        summaries: Sequence[SummarySpec] = (REPORTS,),
        strict: bool = False,
        patience: float = 3600,
    ):
        deadline = time.monotonic() + patience
        while not (initial_version := store.latest(kind)):
            if time.monotonic() >= deadline:
                raise LookupError(f"no saved model of kind {kind} in {store.folder}")
            time.sleep(1)
        super().__init__(spark, folder, [initial_version], summaries, strict)
        self._store = store

    def process(self, lines_df: DataFrame, epoch: int) -> None:
        self.versions = [self._store.successor(self.versions[0])]
        super().process(lines_df, epoch)


def _merge_counts(counts_df: DataFrame) -> DataFrame:
    return aggregate(counts_df, [*_KEYS, "label", "prediction"], "sum(n) as n")
